"""Streaming jobs that maintain sales aggregates for dashboards.

Each micro-batch appends its new records, then recomputes the affected aggregates from the stored
rows. Existing totals are never incremented, so batch processing is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, zeroifnull
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tillbook.analyses.summaries import holiday_rows, type_averages, type_subtotals
from tillbook.operators.cleaning import (
    arrival_order,
    distinct_sales,
    latest_lines,
    latest_sales,
)
from tillbook.operators.joins import join_stored_lookup
from tillbook.operators.weekly import weekly_top_stores
from tillbook.plans.maintenance import append_missing, upsert
from tillbook.schemas import (
    MONEY,
    MONEY_TOTAL,
    SALES,
    SALES_KEY,
    STORE_WEEK_KEY,
    schema_of,
    with_source_metadata,
)
from tillbook.sources.landing import Landing
from tillbook.sources.parquet import (
    WEEK,
    Period,
    Periods,
    PeriodTable,
    read_saved,
    save,
)
from tillbook.streaming.job import StreamJob
from tillbook.workspace import checkpoint

# Each record that was ever the latest for its key, and the amount it replaced (null for the first).
LEDGER = with_source_metadata(SALES).add("replaced_sales", MONEY)
WEEK_TOTALS = schema_of(
    store=LongType(),
    date=DateType(),
    depts=LongType(),
    weekly_sales=MONEY_TOTAL,
    updated_at=TimestampNTZType(),
)
TOP_STORES = schema_of(
    date=DateType(), top_store=LongType(), total_sales=DoubleType(), stores=LongType()
)
TYPE_SUBTOTALS = schema_of(
    type=StringType(), date=DateType(), row_count=LongType(), amount=MONEY_TOTAL
)
TYPE_AVERAGES = schema_of(
    type=StringType(), row_count=LongType(), avg_sales=DoubleType()
)


def ledger_entries(updates_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return updates newer than all ledger entries for their key, adding ``replaced_sales``.

    ``updates_df`` must have one row per key.
    """
    current_df = latest_lines(
        ledger_df.join(updates_df, SALES_KEY, "left_semi"), SALES_KEY
    ).select(
        *SALES_KEY,
        col("weekly_sales").alias("replaced_sales"),
        arrival_order().alias("standing"),
    )
    is_newer = isnull("standing") | (arrival_order() > col("standing"))
    return (
        updates_df.join(current_df, SALES_KEY, "left").filter(is_newer).drop("standing")
    )


class CorrectedSalesJob(StreamJob):
    """Base class for jobs that use the latest sales record per store, department and week.

    Corrections go into an append-only ledger along with the amount they replace. No stored row is
    rewritten, and totals are plain sums that allow partial aggregation before the shuffle. Only
    strictly newer records are appended, so replaying a batch creates no duplicates.
    """

    @property
    def totals(self) -> PeriodTable:
        """The table of current sales totals per store and week."""
        return self.table("totals", WEEK_TOTALS)

    def book(self, batch: DataFrame, batch_id: int) -> Periods:
        """Append to the ledger, upsert the affected store-week totals and return their periods."""
        ledger = self.growing_table("ledger", LEDGER, batch_id)
        updates_df = checkpoint(latest_sales(self.source.numbered(batch)))
        periods = ledger.periods_of(updates_df)
        # The store range is pushed down to the scan, which can then skip other stores' files.
        in_store_range = col("store").between(
            *updates_df.agg(F.min("store"), F.max("store")).first()
        )
        ledger.extend(
            periods,
            lambda ledger_df: ledger_entries(
                updates_df, ledger_df.filter(in_store_range)
            ),
        )
        batch_keys_df = checkpoint(updates_df.select(*STORE_WEEK_KEY).distinct())
        totals_df = (
            join_stored_lookup(
                ledger.read(periods).filter(in_store_range),
                batch_keys_df,
                STORE_WEEK_KEY,
                "left_semi",
            )
            .groupBy(*STORE_WEEK_KEY)
            .agg(
                count_if(isnull("replaced_sales")).alias("depts"),
                F.sum(col("weekly_sales") - zeroifnull("replaced_sales")).alias(
                    "weekly_sales"
                ),
                F.max("arrived_at").alias("updated_at"),
            )
        )
        return upsert(self.totals, totals_df, STORE_WEEK_KEY)


class StoreWeekTotals(CorrectedSalesJob):
    """Maintains total sales, department count and last update time per store and week."""

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.book(batch, batch_id)

    def result(self) -> DataFrame:
        total_sales = col("weekly_sales").cast("double").alias("total_sales")
        return self.totals.read().select(
            *STORE_WEEK_KEY, "depts", total_sales, "updated_at"
        )


class WeeklyTopStore(CorrectedSalesJob):
    """Maintains each week's best-selling store, which can change after a late correction."""

    def update(self, batch: DataFrame, batch_id: int) -> None:
        top_stores_df = weekly_top_stores(
            self.totals.read(self.book(batch, batch_id))
        ).withColumns(
            {
                "top_store": col("store"),
                "total_sales": col("weekly_sales").cast("double"),
            }
        )
        self.table("board", TOP_STORES).overwrite_periods(top_stores_df)

    def result(self) -> DataFrame:
        return self.table("board", TOP_STORES).read()


class HolidayAverages(StreamJob):
    """Maintains the average of deduplicated holiday sales per type in a static store table."""

    def __init__(
        self,
        spark: SparkSession,
        source: Landing | str,
        stores: DataFrame,
        folder: str,
        period: Period = WEEK,
    ):
        super().__init__(spark, source, folder, period)
        self.stores = stores

    def update(self, batch: DataFrame, batch_id: int) -> None:
        sales_table = self.growing_table("rows", SALES, batch_id)
        subtotals_table = self.table("subtotals", TYPE_SUBTOTALS)
        periods = append_missing(
            sales_table, checkpoint(holiday_rows(distinct_sales(batch)))
        )
        subtotals_table.overwrite_periods(
            type_subtotals(sales_table.read(periods), self.stores, "date")
            .groupBy("type", "date")
            .agg(F.sum("row_count").alias("row_count"), F.sum("amount").alias("amount"))
        )
        save(type_averages(subtotals_table.read()), f"{self.folder}/averages")

    def result(self) -> DataFrame:
        return read_saved(self.spark, f"{self.folder}/averages", TYPE_AVERAGES)
