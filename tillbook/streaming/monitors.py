"""Streaming jobs that alert on the quality and freshness of incoming data."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lead, lit, pmod
from pyspark.sql.types import BooleanType, LongType, StructType, TimestampNTZType

from tillbook.functions.parsing import identifier
from tillbook.operators.cleaning import invalid_sales_columns
from tillbook.operators.weekly import all_not_null
from tillbook.schemas import schema_of
from tillbook.sources.landing import Landing
from tillbook.sources.parquet import Period, PeriodTable, read_saved, save
from tillbook.streaming.job import StreamJob
from tillbook.workspace import checkpoint

WINDOW_COUNTS = schema_of(
    window_start=TimestampNTZType(),
    line_count=LongType(),
    bad_lines=LongType(),
    alert=BooleanType(),
)
INACTIVITY_GAPS = schema_of(
    store=LongType(), last_seen=TimestampNTZType(), resumed_at=TimestampNTZType()
)
# One row per store activity session, including the start time of the store's next session.
ACTIVITY_SESSIONS = StructType(
    [*INACTIVITY_GAPS, *schema_of(first_seen=TimestampNTZType())]
)


class WindowedQualityMonitor(StreamJob):
    """Counts invalid sales records in 24-hour arrival-time windows that slide every six hours.

    A window alerts when more than ``alert_percent`` of its records are invalid. State is only four
    rows per calendar day, so windows can stay open for late data indefinitely.
    """

    output_mode = "complete"
    # The state is too small to need a state store for each shuffle partition of a large cluster.
    settings = {"spark.sql.shuffle.partitions": "4"}

    def __init__(
        self,
        spark: SparkSession,
        source: Landing | str,
        folder: str,
        alert_percent: int = 5,
    ):
        super().__init__(spark, source, folder)
        self.alert_percent = alert_percent

    def stream(self) -> DataFrame:
        exceeds_threshold = (
            col("bad_lines") * 100 > col("line_count") * self.alert_percent
        )
        return (
            super()
            .stream()
            .select("arrived_at", (invalid_sales_columns() != "").alias("bad"))
            .groupBy(F.window("arrived_at", "24 hours", "6 hours"))
            .agg(count("*").alias("line_count"), count_if("bad").alias("bad_lines"))
            .withColumns(
                {"window_start": col("window.start"), "alert": exceeds_threshold}
            )
            .select(WINDOW_COUNTS.names)
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        save(checkpoint(batch), f"{self.folder}/windows")

    def result(self) -> DataFrame:
        return read_saved(self.spark, f"{self.folder}/windows", WINDOW_COUNTS)


class StoreInactivityMonitor(StreamJob):
    """Reports gaps longer than ``max_gap`` in which a store sent no sales records.

    An ongoing gap has a null ``resumed_at``. The current time is taken to be the latest arrival of
    any record. The job keeps one row per activity session in a table hash-partitioned by store;
    ``num_buckets`` must not change across restarts. Each batch extends or merges the sessions of
    its stores and rewrites only their buckets. Every session except a store's latest is followed
    by a closed gap, so only ongoing gaps depend on the current time and need to be recomputed.
    """

    settings = {
        **StreamJob.settings,
        # Merge sessions before the shuffle to avoid skew from high-volume stores.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }

    def __init__(
        self,
        spark: SparkSession,
        source: Landing | str,
        folder: str,
        max_gap: datetime.timedelta = datetime.timedelta(days=10),
        num_buckets: int = 16,
    ):
        bucket = Period(
            f"bucket_of_{num_buckets}",
            lambda store: pmod(F.hash(store), lit(num_buckets)),
        )
        super().__init__(spark, source, folder, bucket)
        self.patience = max_gap

    def update(self, batch: DataFrame, batch_id: int) -> None:
        session_window = F.session_window(
            "arrived_at", f"{self.patience.total_seconds()} seconds"
        )
        new_sessions_df = checkpoint(
            batch.select(identifier(col("store")).alias("store"), "arrived_at")
            .groupBy("store", session_window)
            .agg(
                F.min("arrived_at").alias("first_seen"),
                F.max("arrived_at").alias("last_seen"),
            )
            .to(ACTIVITY_SESSIONS)
        )

        def merge_sessions(existing_df: DataFrame) -> DataFrame:
            join_args = new_sessions_df.select(col("store").alias("named")), expr(
                "store <=> named"
            )
            merged_df = self._joined(
                existing_df.join(*join_args, "left_semi").unionByName(new_sessions_df)
            )
            return existing_df.join(*join_args, "left_anti").unionByName(merged_df)

        self._spells.rewrite(self._spells.periods_of(new_sessions_df), merge_sessions)
        latest_df = self._spells.read().filter(isnull("resumed_at"))
        idle_time = latest_df.agg(F.max("last_seen")).scalar() - col("last_seen")
        inactive_df = latest_df.filter(
            all_not_null("store") & (idle_time > lit(self.patience))
        )
        save(inactive_df.select(INACTIVITY_GAPS.names), f"{self.folder}/open_alerts")

    def result(self) -> DataFrame:
        closed_gaps_df = (
            self._spells.read()
            .filter(all_not_null("store", "resumed_at"))
            .select(INACTIVITY_GAPS.names)
        )
        return closed_gaps_df.union(
            read_saved(self.spark, f"{self.folder}/open_alerts", INACTIVITY_GAPS)
        )

    @property
    def _spells(self) -> PeriodTable:
        return PeriodTable(
            self.spark,
            f"{self.folder}/spells",
            ACTIVITY_SESSIONS,
            self.period,
            by="store",
        )

    def _joined(self, sessions_df: DataFrame) -> DataFrame:
        """Merge each store's sessions that overlap or are at most the maximum gap apart."""
        window = Window.partitionBy("store").orderBy("first_seen", "last_seen")
        previous_end = F.max("last_seen").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions_df.withColumn("pause", col("first_seen") - previous_end)
            .withColumn(
                "spell", count_if(col("pause") > lit(self.patience)).over(window)
            )
            .groupBy("store", "spell")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            .withColumn("resumed_at", lead("first_seen").over(window))
            .drop("spell")
        )
