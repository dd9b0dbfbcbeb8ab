"""Hierarchical demand planning with bottom-up reconciliation."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    grouping,
    lit,
    when,
    zeroifnull,
)

from tillbook.functions.dates import (
    TRADING_YEAR_DAYS,
    WEEK_DAYS,
    nearest_friday_date,
    nearest_friday,
)
from tillbook.functions.measures import exact_sum, safe_ratio
from tillbook.models.demand import (
    OutlierBounds,
    demand_histories,
    expected_sales,
    is_multiplier_clamped,
    fit_demand,
    last_trading_week,
    trading_conditions,
    weekly_demand,
    with_unknown_conditions,
)
from tillbook.operators.joins import join_calendar, join_lookup
from tillbook.operators.stores import store_attributes
from tillbook.operators.weekly import holiday_calendar
from tillbook.schemas import MONEY_TOTAL, SALES_KEY, SERIES_KEY
from tillbook.workspace import checkpoint, stored

logger = logging.getLogger(__name__)

# Grouping columns for each level of the hierarchy.
LEVELS = {
    "store_dept": ["type", "store", "dept"],
    "store": ["type", "store"],
    "dept": ["dept"],
    "type": ["type"],
    "chain": [],
}

# A series with no records for this long is considered closed.
CLOSED_AFTER = datetime.timedelta(weeks=6)


@dataclass(frozen=True)
class DemandHistory:
    """Sales history up to a given Friday, aggregated once as the input to all planning.

    Attributes:
        weeks: The materialized ``weekly_demand``, with dates aligned to the nearest Friday.
        origin: The Friday used as the forecast origin.
    """

    weeks: DataFrame
    origin: datetime.date

    @classmethod
    def of(
        cls, sales: DataFrame, as_of: datetime.date | None = None
    ) -> "DemandHistory":
        """Build the history up to the week of ``as_of``, by default the ``last_trading_week``."""
        origin = nearest_friday_date(as_of) if as_of else last_trading_week(sales)
        past_sales = sales.filter(col("date") <= origin + datetime.timedelta(days=3))
        aligned_sales = past_sales.withColumn("date", nearest_friday(col("date")))
        return cls(stored(weekly_demand(aligned_sales), "weeks"), origin)

    def week(self, offset: int) -> datetime.date:
        """Return the Friday ``offset`` weeks after the origin."""
        return self.origin + datetime.timedelta(weeks=offset)

    def fit(
        self,
        features: DataFrame,
        end_date: datetime.date,
        guards: OutlierBounds = OutlierBounds(),
    ) -> DataFrame:
        """Fit a demand model per series on the weeks up to and including ``end_date``, a Friday."""
        train_df = self.weeks.filter(col("date") <= end_date)
        conditions = trading_conditions(
            train_df, features.filter(col("date") <= end_date)
        )
        histories = checkpoint(demand_histories(train_df, SERIES_KEY))
        return fit_demand(histories, conditions, end_date, guards=guards)

    def in_weeks(self, series: DataFrame, offsets: range) -> DataFrame:
        """Explode series to one row per week offset, with the prior trading year's holidays."""
        fridays = explode(lit([self.week(offset) for offset in offsets]))
        next_year_date = date_add("date", TRADING_YEAR_DAYS)
        holidays = holiday_calendar(self.weeks).withColumn("date", next_year_date)
        weeks = with_unknown_conditions(series.withColumn("date", fridays))
        return join_calendar(weeks, holidays, "left").fillna({"holiday": 0})


def demand_plan(
    sales: DataFrame,
    features: DataFrame,
    stores: DataFrame,
    horizon: int = 13,
    as_of: datetime.date | None = None,
    closed_after: datetime.timedelta = CLOSED_AFTER,
    guards: OutlierBounds = OutlierBounds(),
) -> DataFrame:
    """Forecast the ``horizon`` weeks after ``as_of``, or the last trading week, at all ``LEVELS``.

    Only active series are forecast. Forecasts are rounded to cents and summed bottom-up, so the
    levels reconcile exactly. Store- and department-level trend and seasonality are shared with
    each series through the pooled fit rather than a post-hoc adjustment.
    ``cut_series`` counts the forecasts clamped by ``guards``.
    """
    history = DemandHistory.of(sales, as_of)
    forecasts = _series_forecasts(
        history, features, range(1, horizon + 1), closed_after, guards
    )
    agg_exprs = [
        count("*").alias("series"),
        count_if("cut").alias("cut_series"),
        exact_sum("forecast").alias("forecast_sales"),
    ]
    weeks_ahead = (datediff("date", lit(history.origin)) / WEEK_DAYS).cast("int")
    return _aggregate_all_levels(forecasts, stores, *agg_exprs).withColumn(
        "weeks_ahead", weeks_ahead
    )


def demand_plan_backtest(
    sales: DataFrame,
    features: DataFrame,
    stores: DataFrame,
    horizon: int = 13,
    as_of: datetime.date | None = None,
    closed_after: datetime.timedelta = CLOSED_AFTER,
    guards: OutlierBounds = OutlierBounds(),
) -> DataFrame:
    """Backtest the demand plan on the last ``horizon`` weeks and return error metrics per level.

    Errors are relative to actual sales and include series that opened or closed in that period.
    ``last_year_error`` is the error of a seasonal naive forecast (the same weeks of last year).
    """
    history = DemandHistory.of(sales, as_of)
    in_horizon = col("date").between(history.week(1 - horizon), history.origin)
    weekly_sales = history.weeks.drop("isholiday")
    actuals = weekly_sales.filter(in_horizon).withColumnRenamed(
        "weekly_sales", "actual"
    )
    last_year = (
        weekly_sales.filter(
            col("date").between(history.week(-51 - horizon), history.week(-52))
        )
        .withColumn("date", date_add("date", TRADING_YEAR_DAYS))
        .withColumnRenamed("weekly_sales", "last_year")
    )
    combined_df = (
        _series_forecasts(
            history, features, range(1 - horizon, 1), closed_after, guards
        )
        .unionByName(actuals, allowMissingColumns=True)
        .unionByName(last_year, allowMissingColumns=True)
    )
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("forecast", "actual", "last_year")
    ]
    total_abs_sales = F.sum(F.abs("actual"))
    error, last_year_error = (
        col(name) - col("actual") for name in ("forecast", "last_year")
    )
    return (
        _aggregate_all_levels(combined_df, stores, *sums)
        .groupBy("level")
        .agg(
            count("*").alias("figures"),
            safe_ratio(F.sum(F.abs(error)), total_abs_sales).alias("relative_error"),
            safe_ratio(F.sum(error), total_abs_sales).alias("relative_bias"),
            safe_ratio(F.sum(F.abs(last_year_error)), total_abs_sales).alias(
                "last_year_error"
            ),
        )
    )


def _series_forecasts(
    history: DemandHistory,
    features: DataFrame,
    offsets: range,
    closed_after: datetime.timedelta,
    guards: OutlierBounds,
) -> DataFrame:
    """Forecast active series at the given week offsets, training on all earlier weeks."""
    origin = history.week(offsets[0] - 1)
    model = history.fit(features, origin, guards)
    is_active = col("last_date") > origin - closed_after
    if closed_count := model.filter(~is_active).count():
        logger.warning(
            "%d series were silent for %s and are not forecast",
            closed_count,
            closed_after,
        )
    return history.in_weeks(model.filter(is_active), offsets).select(
        *SALES_KEY,
        expected_sales(origin, guards).cast(MONEY_TOTAL).alias("forecast"),
        is_multiplier_clamped(origin, guards).alias("cut"),
    )


def _aggregate_all_levels(
    rows: DataFrame, stores: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate weekly series rows by date at each hierarchy level, labelled in ``level``."""
    dimensions = LEVELS["store_dept"]
    grouped_by = concat_ws(
        ",", *[when(grouping(name) == 0, name) for name in dimensions]
    )
    level = coalesce(
        *[when(grouped_by == ",".join(cols), name) for name, cols in LEVELS.items()]
    )
    totals = (
        join_lookup(rows, store_attributes(stores), ["store"], "left")
        .groupingSets(
            [[*cols, "date"] for cols in LEVELS.values()], *dimensions, "date"
        )
        .agg(*agg_exprs, level.alias("level"))
    )
    return totals.select("level", *totals.drop("level").columns)
