"""Stream-stream join of sales records with feature records that contain markdown offers."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillbook.functions.measures import total_markdown
from tillbook.operators.cleaning import parse_features, parse_sales
from tillbook.schemas import FEATURES, MONEY, SALES, STORE_WEEK_KEY, schema_of
from tillbook.sources.landing import Landing
from tillbook.sources.parquet import WEEK, Period, Periods
from tillbook.sources.textfiles import CSV_FILES
from tillbook.streaming.job import StreamJob
from tillbook.workspace import checkpoint

_SALES_LINE = {"sales_file": StringType(), "sales_line": IntegerType()}
_FEATURES_LINE = {"features_file": StringType(), "features_line": IntegerType()}
_SALE = {
    "store": LongType(),
    "dept": LongType(),
    "date": DateType(),
    "weekly_sales": MONEY,
}
_OFFER = {"store": LongType(), "date": DateType(), "total_markdown": DoubleType()}

SALES_LINES = schema_of(
    **_SALES_LINE, **_SALE, sales_at=TimestampNTZType(), batch=LongType()
)
OFFER_LINES = schema_of(
    **_FEATURES_LINE, **_OFFER, features_at=TimestampNTZType(), batch=LongType()
)
PAIRS = schema_of(**_SALES_LINE, **_FEATURES_LINE, **(_SALE | _OFFER), batch=LongType())


class OfferSales(StreamJob):
    """Joins sales to offers on store and week when they arrive at most ``within`` apart.

    Spark's stream-stream join would have to drop late records or keep every record in its state
    store, processing a whole store-week in one task. Instead, both sides are persisted as tables,
    and each micro-batch appends the pairs with at least one new record. Rows carry their batch ID
    so that a retry can skip those already written. Tables are partitioned by period and compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Landing | str,
        features_source: Landing | str,
        folder: str,
        period: Period = WEEK,
        within: datetime.timedelta = datetime.timedelta(days=14),
    ):
        super().__init__(spark, source, folder, period)
        self.features_source = Landing.of(features_source)
        self.within = within

    def stream(self) -> DataFrame:
        sales = self.source.stream(self.spark, SALES)
        features = self.features_source.stream(self.spark, FEATURES, CSV_FILES)
        return sales.select(struct("*").alias("sales")).unionByName(
            features.select(struct("*").alias("features")), allowMissingColumns=True
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        sales = parse_sales(
            _extract_stream_lines(batch_df, batch_id, "sales", self.source)
        )
        offers = (
            parse_features(
                _extract_stream_lines(
                    batch_df, batch_id, "features", self.features_source
                )
            )
            .withColumn("total_markdown", total_markdown())
            .filter(col("total_markdown") > 0)
        )
        sales = checkpoint(sales.dropna(subset=STORE_WEEK_KEY).to(SALES_LINES))
        offers = checkpoint(offers.dropna(subset=STORE_WEEK_KEY).to(OFFER_LINES))
        sales_periods = self._append_once("sales_lines", SALES_LINES, sales, batch_id)
        offer_periods = self._append_once("offer_lines", OFFER_LINES, offers, batch_id)

        all_offers = self.table("offer_lines", OFFER_LINES).read(sales_periods)
        all_sales = self.table("sales_lines", SALES_LINES).read(offer_periods)
        earlier_sales = all_sales.filter(col("batch") < batch_id).drop("batch")
        pairs = join_sales_to_offers(
            sales, all_offers.drop("batch"), self.within
        ).unionByName(join_sales_to_offers(earlier_sales, offers, self.within))
        self._append_once("pairs", PAIRS, checkpoint(pairs.to(PAIRS)), batch_id)

    def result(self) -> DataFrame:
        return self.table("pairs", PAIRS).read().drop("batch")

    def _append_once(
        self, table_name: str, schema: StructType, df: DataFrame, batch_id: int
    ) -> Periods:
        """Append this batch's rows idempotently and return the periods they cover."""

        def find_missing_rows(existing_df: DataFrame) -> DataFrame:
            already_written = existing_df.filter(col("batch") == batch_id)
            return df if already_written.isEmpty() else df.exceptAll(already_written)

        table = self.growing_table(table_name, schema, batch_id)
        periods = table.periods_of(df)
        table.extend(periods, find_missing_rows)
        return periods


def join_sales_to_offers(
    sales: DataFrame, offers: DataFrame, within: datetime.timedelta
) -> DataFrame:
    """Join sales to offers on store and week, keeping pairs that arrived at most ``within`` apart.

    Both sides are shuffled only for this join, so AQE can split skewed store-week partitions.
    """
    is_within_window = F.abs(col("sales_at") - col("features_at")) <= lit(within)
    return sales.join(offers, STORE_WEEK_KEY).filter(is_within_window)


def _extract_stream_lines(
    batch_df: DataFrame, batch_id: int, side: str, landing: Landing
) -> DataFrame:
    """Extract one side of a unioned batch, adding the batch ID and prefixed source metadata."""
    lines = landing.numbered(batch_df.filter(isnotnull(side)).select(f"{side}.*"))
    return lines.withColumns(
        {
            f"{side}_file": col("file_name"),
            f"{side}_line": col("line_no"),
            f"{side}_at": col("arrived_at"),
            "batch": lit(batch_id),
        }
    )
