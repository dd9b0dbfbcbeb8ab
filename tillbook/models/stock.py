"""Stock levels from the seasonal forecast, with safety stock calibrated on a holdout period."""

import datetime
import logging
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from tillbook.functions.dates import WEEK_DAYS
from tillbook.models.demand import demand_multiplier, demand_histories
from tillbook.models.planning import CLOSED_AFTER, DemandHistory
from tillbook.operators.joins import join_lookup
from tillbook.operators.partitioning import dealt_by
from tillbook.operators.weekly import day_range_window
from tillbook.schemas import SALES_KEY, SERIES_KEY
from tillbook.workspace import checkpoint

logger = logging.getLogger(__name__)

# Shrinkage weight: after this many weeks, series and department variation are weighted equally.
_BORROWED_WEEKS = 6


def stock_levels(
    sales: DataFrame,
    features: DataFrame,
    as_of: datetime.date | None = None,
    cover_weeks: int = 2,
    service_level: float = 0.95,
    level_weeks: int = 13,
    backtest_weeks: int = 52,
    closed_after: datetime.timedelta = CLOSED_AFTER,
) -> DataFrame:
    """Compute the stock, at selling prices, each active series needs until its next delivery.

    ``expected_demand`` over ``cover_weeks`` is the series' level over its last ``level_weeks``
    times the model's trend, seasonal and holiday factors. The last ``backtest_weeks`` (at most a
    third of the history) are held out of training and used for a rolling-origin backtest.
    ``safety_stock`` is the multiple of the series' error scale that would have covered demand in
    the ``service_level`` fraction of backtest forecasts. New series fall back to their
    department's seasonality and variation. Weeks with net returns count as zero demand, and rows
    loaded twice are deduplicated.
    """
    history = DemandHistory.of(sales, as_of)
    holdout_weeks = min(
        backtest_weeks, history.weeks.select("date").distinct().count() // 3
    )
    backtest_start = history.week(-holdout_weeks)
    weekly_demand = _seasonal_weeks(
        history, features, holdout_weeks, level_weeks, cover_weeks
    )
    forecasts = checkpoint(
        _rolling_forecasts(weekly_demand, level_weeks, cover_weeks).filter(
            col("date").between(backtest_start, history.origin) & (col("weeks") > 0)
        )
    )
    with_scale = checkpoint(_with_error_scale(forecasts))

    scaled_error = try_divide(col("actual") - col("expected_demand"), col("scatter"))
    [safety_factor] = with_scale.agg(
        percentile_approx(scaled_error, service_level)
    ).first()
    if safety_factor is None:
        logger.warning(
            "too little history to measure the stock margin; assuming normal errors"
        )
        safety_factor = NormalDist().inv_cdf(service_level)
    safety_stock = max(safety_factor, 0.0) * col("scatter")
    is_active = col("last_date") > history.origin - closed_after
    return with_scale.filter((col("date") == history.origin) & is_active).select(
        *SERIES_KEY,
        "weeks",
        "last_date",
        "expected_demand",
        safety_stock.alias("safety_stock"),
        (col("expected_demand") + safety_stock).alias("order_up_to"),
    )


def _seasonal_weeks(
    history: DemandHistory,
    features: DataFrame,
    holdout_weeks: int,
    level_weeks: int,
    cover_weeks: int,
) -> DataFrame:
    """Build weekly ``demand`` (null if unreported) and ``season`` factors for each recent series.

    Each series is joined and shuffled as a single row, and only then exploded to one row per week
    of the lookback, holdout and cover periods.
    """
    offsets = range(1 - holdout_weeks - level_weeks, cover_weeks + 1)
    recent_weeks = history.weeks.filter(col("date") >= history.week(offsets[0]))
    training_cutoff = history.week(-holdout_weeks)
    model = history.fit(features, training_cutoff).select(
        *SERIES_KEY, "centre", "coefficients"
    )
    histories = checkpoint(
        demand_histories(recent_weeks, SERIES_KEY).select(
            *SERIES_KEY, "days", "amounts"
        )
    )
    series = checkpoint(histories.select(*SERIES_KEY).join(model, SERIES_KEY, "left"))
    series_multiplier = demand_multiplier(training_cutoff)
    dept_multipliers = (
        history.in_weeks(series.filter(isnotnull("coefficients")), offsets)
        .select("dept", "date", series_multiplier.alias("own"))
        .groupBy("dept", "date")
        .agg(avg("own").alias("usual"))
        .groupBy("dept")
        .agg(map_from_entries(collect_list(struct("date", "usual"))).alias("usual"))
    )
    new_series = join_lookup(
        series.filter(isnull("coefficients")), dept_multipliers, ["dept"], "left"
    )
    seasonality = series.filter(isnotnull("coefficients")).unionByName(
        new_series, allowMissingColumns=True
    )
    series_inputs = dealt_by(histories, SERIES_KEY, len(offsets)).join(
        seasonality, SERIES_KEY, "left"
    )
    amount = get("amounts", array_position("days", unix_date("date")).cast("int") - 1)
    return history.in_weeks(series_inputs, offsets).select(
        *SALES_KEY,
        coalesce(series_multiplier, try_element_at("usual", "date"), lit(1.0)).alias(
            "season"
        ),
        when(amount < 0, 0.0).otherwise(amount).alias("demand"),
    )


def _rolling_forecasts(
    weeks: DataFrame, level_weeks: int, cover_weeks: int
) -> DataFrame:
    """Compute the forecast, actual demand and trailing coefficient of variation per origin week.

    ``actual`` is null unless demand was reported for all of the next ``cover_weeks``.
    """
    lookback_window = day_range_window(*SERIES_KEY).rangeBetween(
        (1 - level_weeks) * WEEK_DAYS, 0
    )
    horizon_window = day_range_window(*SERIES_KEY).rangeBetween(
        1, cover_weeks * WEEK_DAYS
    )
    deseasonalised = col("demand") / col("season")
    level = avg(deseasonalised).over(lookback_window)
    has_all_actuals = count("demand").over(horizon_window) == cover_weeks
    return weeks.select(
        *SALES_KEY,
        count("demand").over(lookback_window).alias("weeks"),
        F.max(when(isnotnull("demand"), col("date")))
        .over(lookback_window)
        .alias("last_date"),
        (level * F.sum("season").over(horizon_window)).alias("expected_demand"),
        when(has_all_actuals, F.sum("demand").over(horizon_window)).alias("actual"),
        try_divide(stddev_samp(deseasonalised).over(lookback_window), level).alias(
            "variation"
        ),
    )


def _with_error_scale(forecasts: DataFrame) -> DataFrame:
    """Add the error scale ``scatter``: the forecast times its coefficient of variation.

    The coefficient is shrunk towards the department mean, itself shrunk towards the chain mean.
    """
    weight = when(isnotnull("variation"), col("weeks") - 1).otherwise(0)
    weighted_cv = weight * zeroifnull("variation")
    [chain_cv] = forecasts.agg(try_divide(F.sum(weighted_cv), F.sum(weight))).first()
    if chain_cv is None:
        logger.warning(
            "no series has two weeks of demand; assuming that it varies by its own size"
        )
        chain_cv = 1.0
    dept_cv = (F.sum(weighted_cv) + _BORROWED_WEEKS * chain_cv) / (
        F.sum(weight) + _BORROWED_WEEKS
    )
    dept_stats = forecasts.groupBy("dept", "date").agg(dept_cv.alias("usual"))
    shrunk_cv = (weighted_cv + _BORROWED_WEEKS * col("usual")) / (
        weight + _BORROWED_WEEKS
    )
    return join_lookup(forecasts, dept_stats, ["dept", "date"]).withColumn(
        "scatter", shrunk_cv * col("expected_demand")
    )
