"""Simple per-series baselines for evaluating the trained forecast models.

A series is one department of one store. Its history has at most one entry per date, so it is
aggregated as an array inside the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    lit,
    size,
    struct,
    transform,
    when,
)

from tillbook.functions.measures import exact_mean, safe_ratio
from tillbook.functions.vectors import let, vector_sum
from tillbook.operators.weekly import series_histories, year_on_year_weeks
from tillbook.schemas import SERIES_KEY


def seasonal_backtest(sales: DataFrame) -> DataFrame:
    """Compute per-department error metrics for a seasonal naive forecast (same week last year)."""
    error = col("prior_sales") - col("weekly_sales")
    return (
        year_on_year_weeks(sales)
        .groupBy("dept")
        .agg(
            F.count("*").alias("scored"),
            exact_mean(F.abs(error)).alias("mean_abs_error"),
            exact_mean(error).alias("bias"),
            safe_ratio(F.sum(F.abs(error)), F.sum(F.abs("weekly_sales"))).alias(
                "relative_error"
            ),
        )
    )


def smoothed_forecast(
    sales: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Forecast each series one week ahead with Holt's linear smoothing, ignoring date gaps."""

    def update(state: Column, value: Column) -> Column:
        level = level_weight * value + (1 - level_weight) * (state.level + state.trend)
        trend = trend_weight * (level - state.level) + (1 - trend_weight) * state.trend
        return struct(level.alias("level"), trend.alias("trend"))

    values = col("history.weekly_sales").cast("array<double>")
    initial = struct(values[0].alias("level"), lit(0.0).alias("trend"))
    return (
        series_histories(sales)
        .withColumn(
            "state", aggregate(F.slice(values, 2, size(values)), initial, update)
        )
        .select(
            *SERIES_KEY,
            size("history").cast("bigint").alias("weeks"),
            array_max("history.date").alias("last_date"),
            "state.level",
            (col("state.level") + col("state.trend")).alias("next_week_sales"),
        )
    )


def normal_week_baseline(
    sales: DataFrame, n_sigma: int = 3, max_passes: int = 10
) -> DataFrame:
    """Compute mean weekly sales per series after removing outliers by iterative sigma clipping.

    Each pass removes weeks more than ``n_sigma`` sample standard deviations from the current mean.
    The ``rounds`` column counts the passes that removed at least one week.
    """

    def clip(state: Column, pass_index: Column) -> Column:
        def update_state(inliers: Column) -> Column:
            passes = state.passes + (size(inliers) < size(state.kept)).cast("int")
            return struct(inliers.alias("kept"), passes.alias("passes"))

        converged = state.passes < pass_index
        return when(converged, state).otherwise(
            let(_within(state.kept, n_sigma), update_state)
        )

    cents = transform("history", lambda week: (week.weekly_sales * 100).cast("double"))
    initial = struct(cents.alias("kept"), lit(0).alias("passes"))
    inliers = col("state.kept")
    return (
        series_histories(sales)
        .withColumn("state", aggregate(lit(list(range(max_passes))), initial, clip))
        .select(
            *SERIES_KEY,
            size("history").cast("bigint").alias("weeks"),
            size(inliers).cast("bigint").alias("kept_weeks"),
            col("state.passes").alias("rounds"),
            (vector_sum(inliers) / size(inliers) / 100).alias("baseline_sales"),
        )
    )


def _within(cents: Column, n_sigma: int) -> Column:
    """Return the values within ``n_sigma`` sample standard deviations of their mean.

    The inequality is rearranged to use only whole numbers, so that rounding errors cannot
    misclassify a value on the boundary or make equal values appear different.
    """
    count = size(cents)

    def drop_outliers(total: Column) -> Column:
        def sq_dev(value: Column) -> Column:
            return F.pow(value * count - total, 2)

        return let(
            vector_sum(transform(cents, sq_dev)) * n_sigma**2,
            lambda limit: F.filter(
                cents, lambda value: sq_dev(value) * (count - 1) <= limit
            ),
        )

    return let(vector_sum(cents), drop_outliers)
