"""Streaming job that scores actual department sales against expected sales."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, DoubleType, LongType

from tillbook.models.scoring import score_sales
from tillbook.operators.cleaning import latest_sales
from tillbook.plans.maintenance import upsert_latest
from tillbook.schemas import SALES_KEY, schema_of, with_source_metadata
from tillbook.sources.landing import Landing
from tillbook.sources.parquet import WEEK, Period
from tillbook.streaming.job import StreamJob

SCORES = schema_of(
    store=LongType(),
    dept=LongType(),
    date=DateType(),
    **dict.fromkeys(["actual_sales", "expected_sales", "deviation"], DoubleType()),
)


class SalesScores(StreamJob):
    """Scores the latest sales record per key for dates on or after ``since``.

    Uses the model that ``train_sales_model`` saved to ``model_folder`` and never modifies it.
    A correction overwrites the existing score for its key, however late it arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Landing | str,
        model_folder: str,
        since: datetime.date,
        folder: str,
        period: Period = WEEK,
    ):
        super().__init__(spark, source, folder, period)
        self.model_folder = model_folder
        self.since = since

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        sales = latest_sales(self.source.numbered(batch_df)).filter(
            col("date") >= self.since
        )
        scores = score_sales(sales, self.spark.read.parquet(self.model_folder))
        upsert_latest(
            self.table("scores", with_source_metadata(SCORES)), scores, SALES_KEY
        )

    def result(self) -> DataFrame:
        return self.table("scores", SCORES).read()
