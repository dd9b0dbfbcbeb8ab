"""Streaming ingestion jobs for the sales and features tables."""

from pyspark.sql import DataFrame

from tillbook.operators.cleaning import distinct_sales, latest_features
from tillbook.plans.maintenance import append_missing, upsert_latest
from tillbook.schemas import FEATURES, SALES, STORE_WEEK_KEY, with_source_metadata
from tillbook.sources.parquet import PeriodTable
from tillbook.sources.textfiles import CSV_FILES
from tillbook.streaming.job import StreamJob
from tillbook.workspace import checkpoint


class SalesIngest(StreamJob):
    """Appends each distinct cleaned sales row exactly once, even with duplicate or late data."""

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        sales_table = self.growing_table("sales", SALES, batch_id)
        append_missing(sales_table, checkpoint(distinct_sales(batch_df)))

    def result(self) -> DataFrame:
        return self.table("sales", SALES).read()


class FeaturesUpsert(StreamJob):
    """Upserts the latest record per store and week from the landing ``*.csv`` feature files.

    Rows keep their source metadata, so an older record read later cannot overwrite a newer one.
    """

    def stream(self) -> DataFrame:
        return self.source.stream(self.spark, FEATURES, CSV_FILES)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_latest(
            self._features,
            latest_features(self.source.numbered(batch_df)),
            STORE_WEEK_KEY,
        )

    def result(self) -> DataFrame:
        return self._features.read().select(FEATURES.names)

    @property
    def _features(self) -> PeriodTable:
        return self.table("features", with_source_metadata(FEATURES))
