"""Forecasts trained on the weeks before a cutoff and compared with actuals in the holdout period.

Sales amounts on or after the cutoff never leak into a forecast. Holiday flags and local conditions
for the holdout weeks are assumed to be known.
"""

import datetime
import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, percentile

from tillbook.functions.measures import HIGH_UNEMPLOYMENT
from tillbook.models.demand import (
    demand_histories,
    expected_sales,
    fit_demand,
    trading_conditions,
)
from tillbook.operators.joins import join_lookup
from tillbook.operators.weekly import series_weeks, store_weeks
from tillbook.schemas import SALES_KEY, SERIES_KEY, STORE_WEEK_KEY
from tillbook.workspace import checkpoint

logger = logging.getLogger(__name__)

_CALIBRATION_PERIOD = datetime.timedelta(weeks=26)
# Seasonality and trend are store-specific, so shrink them only weakly towards the chain's.
_STORE_PENALTY = 3.0


def high_unemployment_forecast(
    sales: DataFrame,
    features: DataFrame,
    cutoff: datetime.date,
    threshold: float = HIGH_UNEMPLOYMENT,
) -> DataFrame:
    """Return actual and predicted sales of fitted series in high-unemployment holdout weeks."""
    conditions = checkpoint(trading_conditions(sales, features))
    is_train = col("date") < cutoff
    histories = checkpoint(
        demand_histories(series_weeks(sales.filter(is_train)), SERIES_KEY)
    )
    model = fit_demand(histories, conditions.filter(is_train), cutoff)
    high_unemployment_weeks = conditions.filter(
        ~is_train & (col("unemployment") > threshold)
    )
    return (
        join_lookup(
            series_weeks(sales.filter(~is_train)),
            high_unemployment_weeks,
            STORE_WEEK_KEY,
        )
        .join(model, SERIES_KEY)
        .select(
            *SALES_KEY,
            "unemployment",
            col("weekly_sales").cast("double").alias("actual_sales"),
            expected_sales(cutoff).alias("predicted_sales"),
        )
    )


def store_forecast_intervals(
    sales: DataFrame,
    features: DataFrame,
    cutoff: datetime.date,
    coverage: float = 0.8,
    assumed_error: float = 0.2,
) -> DataFrame:
    """Return each fitted store's weekly holdout totals with a forecast and prediction interval.

    The interval is calibrated to ``coverage`` on out-of-sample errors from the 26 weeks before the
    cutoff, so it makes no distributional assumptions. If the history is too short, it falls back
    to a relative error of +/- ``assumed_error`` and logs a warning.
    """
    weekly_sales = checkpoint(
        store_weeks(sales).join(trading_conditions(sales, features), STORE_WEEK_KEY)
    )
    calibration_df = _store_forecasts(
        weekly_sales.filter(col("date") < cutoff), cutoff - _CALIBRATION_PERIOD
    )
    error_bounds = _relative_error_bounds(calibration_df, coverage)
    if not error_bounds:
        logger.warning(
            "too little history to measure errors; assuming %s", f"{assumed_error:.0%}"
        )
    lower, upper = error_bounds or (-assumed_error, assumed_error)
    predicted = col("predicted_sales")
    return _store_forecasts(weekly_sales, cutoff).withColumns(
        {
            "lower_sales": predicted + min(lower, 0.0) * F.abs(predicted),
            "upper_sales": predicted + max(upper, 0.0) * F.abs(predicted),
        }
    )


def _store_forecasts(weekly_sales: DataFrame, cutoff: datetime.date) -> DataFrame:
    train_df = weekly_sales.filter(col("date") < cutoff)
    histories = checkpoint(demand_histories(train_df, ["store"]))
    model = fit_demand(
        histories, train_df, cutoff, ["store"], pools=[[]], own_penalty=_STORE_PENALTY
    )
    return (
        weekly_sales.filter(col("date") >= cutoff)
        .join(model, "store")
        .select(
            *STORE_WEEK_KEY,
            col("weekly_sales").cast("double").alias("actual_sales"),
            expected_sales(cutoff).alias("predicted_sales"),
        )
    )


def _relative_error_bounds(forecasts: DataFrame, coverage: float) -> list[float]:
    """Return the quantiles that bound the central ``coverage`` fraction of relative errors."""
    error = (col("actual_sales") - col("predicted_sales")) / F.abs("predicted_sales")
    # Bin errors on an asinh scale so that exact percentiles need only a bounded histogram.
    binned_error = F.round(asinh(error), 3)
    tail = (1 - coverage) / 2
    nonzero_forecasts = forecasts.filter(col("predicted_sales") != 0)
    [bounds] = nonzero_forecasts.agg(percentile(binned_error, [tail, 1 - tail])).first()
    return [math.sinh(bound) for bound in bounds or []]
