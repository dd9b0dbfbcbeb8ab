"""Train and persist a sales model once, then score new sales against it."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.models.demand import (
    demand_histories,
    expected_sales,
    fit_demand,
    trading_conditions,
    weekly_demand,
    with_unknown_conditions,
)
from tillbook.schemas import FEATURES, SERIES_KEY
from tillbook.sources.parquet import empty_dataframe, save
from tillbook.workspace import checkpoint, stored


def train_sales_model(
    sales: DataFrame, cutoff: datetime.date, model_dir: str
) -> DataFrame:
    """Fit level, trend, seasonality and holidays to sales before ``cutoff`` and save the model.

    Overwrites ``model_dir`` with one row per series that has a sales amount before the cutoff.
    Local conditions are excluded because they may arrive later than the sales.
    """
    train_df = stored(weekly_demand(sales.filter(col("date") < cutoff)), "weeks")
    conditions = trading_conditions(
        train_df, empty_dataframe(sales.sparkSession, FEATURES)
    )
    model = fit_demand(
        checkpoint(demand_histories(train_df, SERIES_KEY)), conditions, cutoff
    )
    return save(model.withColumn("valid_from", lit(cutoff)), model_dir)


def score_sales(sales: DataFrame, model: DataFrame) -> DataFrame:
    """Score sales rows against a saved model.

    Adds ``actual_sales``, ``expected_sales`` and their ``deviation``; the last two are null for
    series not seen in training. Within a series, predictions depend only on date and holiday flag.
    """
    actual = col("weekly_sales").cast("double")
    return (
        with_unknown_conditions(sales.withColumn("holiday", col("isholiday")))
        .join(model, SERIES_KEY, "left")
        .select(
            *sales.columns,
            actual.alias("actual_sales"),
            expected_sales(col("valid_from")).alias("expected_sales"),
        )
        .withColumn("deviation", col("actual_sales") - col("expected_sales"))
    )
