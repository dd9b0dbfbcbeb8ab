"""Demand model used by the forecasts and the uplift estimate.

Sales are modelled as a level multiplied by trend, seasonality, holiday, promotion and local
condition effects, i.e. a log-linear model. It is fitted per series or per store.
"""

import datetime
import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_list,
    cos,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    exp,
    flatten,
    greatest,
    least,
    lit,
    log,
    log1p,
    sin,
    size,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from tillbook.functions.dates import WEEK_DAYS, nearest_friday_date, nearest_friday
from tillbook.functions.measures import finite_or_null
from tillbook.functions.vectors import vector_sum
from tillbook.operators.joins import join_calendar
from tillbook.operators.partitioning import dealt_by
from tillbook.operators.regression import linear_predictor, fit_pooled
from tillbook.operators.weekly import (
    distinct_dates,
    holiday_calendar,
    all_not_null,
    store_week_conditions,
)
from tillbook.schemas import MONEY, SALES_KEY, SERIES_KEY, STORE_WEEK_KEY
from tillbook.workspace import checkpoint

logger = logging.getLogger(__name__)

CONDITIONS = ["total_markdown", "unemployment", "fuel_price", "cpi", "temperature"]

# Series that share a department or a store behave similarly, so the penalty is set such that a
# series needs about a year of its own data to deviate from the pooled estimates.
SERIES_POOLS = [[], ["dept"], ["store"]]
SERIES_PENALTY = 50.0

_YEAR_DAYS = 365.25
# Markdown spend has a roughly linear effect up to this amount and diminishing returns above it.
_SPENDING_UNIT = 1000.0
_LEVEL_HALF_LIFE_YEARS = 0.25
# Tens of megabytes at Spark's default Arrow batch size of 10,000 rows.
_MAX_BUFFERED_BATCHES = 200

Origin = datetime.date | Column


@dataclass(frozen=True)
class OutlierBounds:
    """Bounds that prevent outlier dates and values from dominating a fit or a forecast.

    Each fit logs the number of affected weeks. Set a bound to None or infinity to disable it.

    Attributes:
        trend_years: The trend is flat beyond this many years from the forecast origin.
        largest_term: Scaled local condition terms are clamped to this absolute value.
        outlier_residuals: Weeks whose residual in an initial fit exceeds this multiple of the
            median residual are excluded from the final fit.
        largest_factor: Maximum factor by which a forecast can be above or below its series' level.
    """

    trend_years: float = 5.0
    largest_term: float = 100.0
    outlier_residuals: float | None = 6.0
    largest_factor: float = 20.0


def last_trading_week(sales: DataFrame, min_run_length: int = 3) -> datetime.date:
    """Return the last Friday of the latest run of sales weeks, or this week's if there are none.

    A run never skips two consecutive weeks and must have at least ``min_run_length`` weeks, capped
    at the longest run's length. Isolated future-dated records are therefore ignored with a
    warning, regardless of row counts.
    """
    friday = unix_date(nearest_friday(col("date")))
    days = sorted(
        day
        for [day] in sales.filter(all_not_null("date"))
        .select(friday)
        .distinct()
        .collect()
    )
    if not days:
        return nearest_friday_date(datetime.date.today())
    run_lengths = [1] * len(days)
    for i in range(1, len(days)):
        if days[i] - days[i - 1] <= 2 * WEEK_DAYS:
            run_lengths[i] += run_lengths[i - 1]
    required_length = min(min_run_length, max(run_lengths))
    last_index = max(
        i for i, length in enumerate(run_lengths) if length >= required_length
    )
    if isolated_count := len(days[last_index + 1 :]):
        logger.warning(
            "%d isolated weeks lie after the last trading week", isolated_count
        )
    return datetime.date(1970, 1, 1) + datetime.timedelta(days=days[last_index])


def weekly_demand(sales: DataFrame) -> DataFrame:
    """Deduplicate sales to one row per series and date by averaging duplicate keys.

    Each series stays in one partition, so ``demand_histories`` can collect it into arrays before
    the next shuffle.
    """
    total = F.sum("weekly_sales")
    row_count = count("*")
    # Decimal division is slow, and nearly all keys have a single row.
    mean = when(row_count == 1, total.cast(MONEY)).otherwise(
        (total / row_count).cast(MONEY)
    )
    return (
        dealt_by(sales.filter(all_not_null(*SALES_KEY, "weekly_sales")), SERIES_KEY)
        .groupBy(*SALES_KEY)
        .agg(
            mean.alias("weekly_sales"),
            (avg("isholiday") >= 0.5).cast("int").alias("isholiday"),
        )
    )


def trading_conditions(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Return each store week in the sales with ``holiday`` and ``CONDITIONS``, null if unknown."""
    weeks = distinct_dates(sales, "store")
    conditions = store_week_conditions(features).select(*STORE_WEEK_KEY, *CONDITIONS)
    return join_calendar(
        weeks.join(conditions, STORE_WEEK_KEY, "left"), holiday_calendar(sales)
    )


def demand_histories(weekly_sales: DataFrame, key: Sequence[str]) -> DataFrame:
    """Collect weekly sales into one row per key, with parallel ``days`` and ``amounts`` arrays.

    Non-positive sales cannot be log-transformed. They are accounted for through ``selling_share``
    (the fraction of weeks with positive sales) and the mean ``returns`` instead.
    """
    parts = collect_list(struct("days", "amounts")).alias("parts")
    flattened = [flatten(f"parts.{name}").alias(name) for name in ("days", "amounts")]
    histories = (
        _collect_within_partitions(weekly_sales, key)
        .groupBy(*key)
        .agg(parts)
        .select(*key, *flattened)
    )
    non_positive = F.filter("amounts", lambda amount: amount <= 0)
    return histories.select(
        "*",
        (1 - size(non_positive) / size("days")).alias("selling_share"),
        (vector_sum(non_positive) / size("days")).alias("returns"),
        date_from_unix_date(array_max("days")).alias("last_date"),
    )


def _collect_within_partitions(
    weekly_sales: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Collect ``days`` and ``amounts`` per key and partition, avoiding a ``collect_list`` sort."""
    array_cols = ["days", "amounts"]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _MAX_BUFFERED_BATCHES):
            groups = pa.Table.from_batches(chunk).group_by(list(key), use_threads=False)
            aggregated = groups.aggregate([(name, "list") for name in array_cols])
            reordered = aggregated.select(
                [*key, *[f"{name}_list" for name in array_cols]]
            )
            yield from reordered.rename_columns([*key, *array_cols]).to_batches()

    amount = col("weekly_sales").cast("double")
    values = weekly_sales.select(*key, unix_date("date"), amount).toDF(
        *key, *array_cols
    )
    schema = values.withColumns({name: array(name) for name in array_cols}).schema
    return values.mapInArrow(aggregate_batches, schema.toNullable())


def markdown_intensity() -> Column:
    """Return the regression term for weekly markdown spend: 0 if none, null if unknown."""
    spend = finite_or_null("total_markdown")
    return when(spend <= 0, 0.0).otherwise(log1p(spend / _SPENDING_UNIT))


def fit_demand(
    histories: DataFrame,
    conditions: DataFrame,
    origin: datetime.date,
    key: Sequence[str] = SERIES_KEY,
    pools: Sequence[Sequence[str]] = SERIES_POOLS,
    own_penalty: float = SERIES_PENALTY,
    guards: OutlierBounds = OutlierBounds(),
    markdown_terms: Sequence[tuple[Column, float]] = (),
) -> DataFrame:
    """Regress each of the ``demand_histories`` on ``trading_conditions``, for use near ``origin``.

    ``histories`` is read twice, so checkpoint it first. ``markdown_terms`` are (term, penalty)
    pairs that replace the first term, markdown spend; such a fit is not meant for forecasting.
    """
    log_sales = transform("amounts", lambda amount: log(when(amount > 0, amount)))
    samples = histories.withColumn("targets", log_sales).drop("amounts")
    default_markdown, *other_terms = [
        (term, own_penalty) for term in _regression_terms(origin, guards)
    ]
    columns, penalties = zip(*(markdown_terms or [default_markdown]), *other_terms)
    years = _years_from(origin)
    recency = F.pow(2.0, _clamp(years, guards.trend_years) / _LEVEL_HALF_LIFE_YEARS)
    terms = checkpoint(
        conditions.select(
            "store",
            unix_date("date").alias("day"),
            recency.alias("recency"),
            array(*columns).alias("terms"),
            (F.abs(years) > guards.trend_years).alias("remote"),
            (greatest(*map(F.abs, _local_terms())) > guards.largest_term).alias("wild"),
        )
    )
    model = fit_pooled(samples, terms, key, pools, penalties, guards.outlier_residuals)
    affected_counts = (
        *model.agg(zeroifnull(F.sum("outliers"))).first(),
        *terms.agg(count_if("remote"), count_if("wild")).first(),
    )
    if any(affected_counts):
        logger.warning(
            "the demand fit left out %d outlying weeks, flattened the trend in %d store weeks "
            "and cut the conditions of %d",
            *affected_counts,
        )
    return model


def with_unknown_conditions(df: DataFrame) -> DataFrame:
    """Add all ``CONDITIONS`` as null columns, so forecasts fall back to recent conditions."""
    return df.withColumns(dict.fromkeys(CONDITIONS, lit(None).cast("double")))


def demand_multiplier(
    origin: Origin, guards: OutlierBounds = OutlierBounds()
) -> Column:
    """Return the clamped multiplier on a key's level, for weeks joined to their key's model."""
    limit = math.log(guards.largest_factor)
    clamped = greatest(least(_log_multiplier(origin, guards), lit(limit)), lit(-limit))
    return when(all_not_null("coefficients"), exp(clamped))


def is_multiplier_clamped(
    origin: Origin, guards: OutlierBounds = OutlierBounds()
) -> Column:
    """Return whether ``demand_multiplier`` is clamped, for weeks joined to their key's model."""
    return F.abs(_log_multiplier(origin, guards)) > math.log(guards.largest_factor)


def expected_sales(origin: Origin, guards: OutlierBounds = OutlierBounds()) -> Column:
    """Forecast weeks joined to their key's model. Null conditions default to recent values."""
    positive_sales = zeroifnull(exp("level") * demand_multiplier(origin, guards))
    return positive_sales * col("selling_share") + col("returns")


def _log_multiplier(origin: Origin, guards: OutlierBounds) -> Column:
    return linear_predictor(_regression_terms(origin, guards))


def _regression_terms(origin: Origin, guards: OutlierBounds) -> list[Column]:
    """Build the regression terms, each scaled to its typical range of variation."""
    angle = unix_date("date") * (2 * math.pi / _YEAR_DAYS)
    fourier_terms = [
        trig_fn(angle * harmonic) for harmonic in (1, 2) for trig_fn in (sin, cos)
    ]
    trend = _clamp(_years_from(origin), guards.trend_years)
    local_terms = [_clamp(term, guards.largest_term) for term in _local_terms()]
    return [markdown_intensity(), col("holiday"), trend, *fourier_terms, *local_terms]


def _local_terms() -> list[Column]:
    log_cpi = log(when(col("cpi") > 0, col("cpi")))
    return [col("unemployment"), col("fuel_price"), log_cpi, col("temperature") / 20]


def _years_from(origin: Origin) -> Column:
    return datediff("date", lit(origin)) / _YEAR_DAYS


def _clamp(value: Column, limit: float) -> Column:
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
