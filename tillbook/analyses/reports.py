"""The eleven standard reports.

Inputs are the tables as loaded: rows are not deduplicated, null keys form their own group, and
a sales row counts once for every feature row of its store and week. To avoid join fan-out on
heavily duplicated keys, feature rows are aggregated into weights, which gives the same results.

Where supported, ``pre_aggregated`` indicates that the sales already have one row per store week.
The reports by month, year or holiday also accept the output of ``subtotals`` instead of raw sales.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    try_divide,
    when,
    year,
    zeroifnull,
)

from tillbook.functions.dates import calendar_month, calendar_year, is_leap_year
from tillbook.functions.measures import (
    HIGH_UNEMPLOYMENT,
    exact_mean,
    exact_sum,
    finite_or_null,
    sales_sum,
    total_markdown,
    valid_cpi_or_null,
)
from tillbook.operators.weekly import all_not_null, sum_sales_by, weekly_top_stores
from tillbook.schemas import SALES_KEY, STORE_WEEK_KEY

APRIL = 4

_FEW_FEATURE_ROWS = 8

# The column that identifies the grain of each ``subtotals`` row, and its values.
_GRAIN = "_grain"
_DEPT_MONTH, _STORE_HOLIDAYS, _STORE_OTHER_WEEKS = range(3)


def total_sales(sales: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return ``total_sales`` per group, or null if all of the group's amounts are null."""
    return sales.groupBy(*group_cols).agg(
        sales_sum(sales).cast("double").alias("total_sales")
    )


def subtotals(sales: DataFrame) -> DataFrame:
    """Aggregate sales by department and month, and by store and year, in a single scan.

    ``unit`` is the department or store, and ``period`` is the month or year. Store holiday sales
    are summed separately, with their non-null count in ``amounts``. Per-series sums are omitted
    because their high cardinality, combined with these wider rows, would increase task memory.
    """
    # Grouping sets would fill each grain's unused keys with nulls, which Spark groups more slowly.
    holiday_grains = [_DEPT_MONTH, _STORE_HOLIDAYS]
    other_grains = [_DEPT_MONTH, _STORE_OTHER_WEEKS]
    grains = when(_is_holiday(), lit(holiday_grains)).otherwise(lit(other_grains))
    is_dept_grain = col(_GRAIN) == _DEPT_MONTH
    unit = when(is_dept_grain, col("dept")).otherwise(col("store"))
    period = when(is_dept_grain, calendar_month(sales.columns)).otherwise(year("date"))
    holiday_count = count(when(col(_GRAIN) == _STORE_HOLIDAYS, col("weekly_sales")))
    return (
        sales.withColumn(_GRAIN, explode(grains))
        .groupBy(_GRAIN, unit.alias("unit"), period.alias("period"))
        .agg(sales_sum(sales).alias("weekly_sales"), holiday_count.alias("amounts"))
    )


def _select_store_year_subtotals(subtotals_df: DataFrame) -> DataFrame:
    """Select the store-level ``subtotals`` and rename their keys to ``store`` and ``year``."""
    store_subtotals = subtotals_df.filter(col(_GRAIN) != _DEPT_MONTH)
    return store_subtotals.withColumnsRenamed({"unit": "store", "period": "year"})


def _is_holiday() -> Column:
    return col("isholiday") == 1


def store_week_visits(
    sales: DataFrame,
    features: DataFrame,
    stores: DataFrame,
    store_type: str,
    month: int,
) -> DataFrame:
    """Return total ``visits`` and the count of ``estimates`` per store week for a type and month.

    Each sales row yields one estimate per feature row: the amount divided by the CPI, or 0
    if the CPI is invalid. ``store_type`` must exactly match the value in the store table.
    """
    matching_stores = stores.filter(col("type") == store_type)
    # Spark pushes this join below the aggregation if the stores can be broadcast. Otherwise it
    # joins after aggregating, which avoids shuffle skew from large stores.
    sales_totals = (
        sales.filter(calendar_month(sales.columns) == month)
        .groupBy(*STORE_WEEK_KEY)
        .agg(
            exact_sum("weekly_sales").alias("amount"),
            count("weekly_sales").alias("amounts"),
            count("*").alias("sales_rows"),
        )
        .join(matching_stores, "store", "left_semi")
    )
    cpi_stats = (
        features.filter(calendar_month(features.columns) == month)
        .join(matching_stores, "store", "left_semi")
        .groupBy(*STORE_WEEK_KEY)
        .agg(
            F.sum(1 / valid_cpi_or_null()).alias("visits_per_unit"),
            count(valid_cpi_or_null()).alias("priced"),
            count_if(valid_cpi_or_null().isNull()).alias("unpriced"),
        )
    )
    visits = zeroifnull(col("amount") * col("visits_per_unit"))
    estimate_count = col("amounts") * col("priced") + col("sales_rows") * col(
        "unpriced"
    )
    return sales_totals.join(cpi_stats, STORE_WEEK_KEY).select(
        *STORE_WEEK_KEY, visits.alias("visits"), estimate_count.alias("estimates")
    )


def mean_visits() -> Column:
    """Build the ``avg_customer_visits`` aggregate over the output of ``store_week_visits``."""
    return try_divide(F.sum("visits"), F.sum("estimates")).alias("avg_customer_visits")


def visits_by_store(
    sales: DataFrame,
    features: DataFrame,
    stores: DataFrame,
    store_type: str = "B",
    month: int = APRIL,
) -> DataFrame:
    """Return average customer visits per store for the given store type and month of the year."""
    weekly_visits = store_week_visits(sales, features, stores, store_type, month)
    return weekly_visits.groupBy("store").agg(mean_visits())


def holiday_avg_by_store(sales: DataFrame) -> DataFrame:
    """Return each store's average department sales in holiday weeks."""
    if _GRAIN in sales.columns:
        holiday_sales = _select_store_year_subtotals(sales).filter(
            col(_GRAIN) == _STORE_HOLIDAYS
        )
        count_col = "amounts"
    else:
        holiday_sales = sales.filter(_is_holiday())
        count_col = None
    return holiday_sales.groupBy("store").agg(
        exact_mean("weekly_sales", count_col).alias("avg_sales")
    )


def leap_year_sales_by_store(sales: DataFrame) -> DataFrame:
    """Return each store's total sales across all leap years.

    If the table is partitioned by year or month, partitions for other years are pruned.
    """
    if _GRAIN in sales.columns:
        sales = _select_store_year_subtotals(sales)
    return total_sales(
        sales.filter(is_leap_year(calendar_year(sales.columns))), "store"
    )


def high_unemployment_avg_sales(
    sales: DataFrame, features: DataFrame, threshold: float = HIGH_UNEMPLOYMENT
) -> DataFrame:
    """Return mean sales per store department for each unemployment rate at or above the threshold.

    Pre-aggregating sales into sums and feature rows into weights costs two shuffles and usually
    removes few rows, so it is done only if some store week has many feature rows.
    """
    rate = col("unemployment")
    amount = col("weekly_sales")
    weight = col("weight")
    high_unemployment = features.filter(
        all_not_null(*STORE_WEEK_KEY) & (rate >= threshold) & (rate < math.inf)
    )
    if (
        high_unemployment.groupBy(*STORE_WEEK_KEY)
        .count()
        .filter(col("count") > _FEW_FEATURE_ROWS)
        .isEmpty()
    ):
        joined = _join_by_quarter(
            sales, high_unemployment.select(*STORE_WEEK_KEY, "unemployment")
        )
        mean = try_divide(sales_sum(joined).cast("double"), count(amount))
    else:
        rate_weights = high_unemployment.groupBy(*STORE_WEEK_KEY, "unemployment").agg(
            count("*").alias("weight")
        )
        agg_exprs = F.sum(amount).alias("weekly_sales"), count(amount).alias("amounts")
        joined = (
            sales.groupBy(*SALES_KEY).agg(*agg_exprs).join(rate_weights, STORE_WEEK_KEY)
        )
        mean = try_divide(exact_sum(amount * weight), F.sum(col("amounts") * weight))
    return joined.groupBy("unemployment", "store", "dept").agg(
        mean.alias("avg_weekly_sales")
    )


def _join_by_quarter(sales: DataFrame, weekly_features: DataFrame) -> DataFrame:
    """Join on store and week, but shuffle by store and quarter.

    Feature values change slowly, so co-locating adjacent weeks makes partial aggregation effective.
    """
    right = weekly_features.withColumnsRenamed({"store": "_store", "date": "_date"})
    left_quarter, right_quarter = (
        expr(f"unix_date({date_col}) DIV 91") for date_col in ("date", "_date")
    )
    # Comparing the dates directly would make Spark add them to the shuffle key.
    same_week = datediff("date", "_date") == 0
    join_conditions = [
        col("store") == col("_store"),
        left_quarter == right_quarter,
        same_week,
    ]
    return sales.join(right, join_conditions).drop("_store", "_date")


def dept_month_sales(sales: DataFrame) -> DataFrame:
    """Return each department's sales by month number, across all years and stores."""
    if _GRAIN in sales.columns:
        return sales.filter(col(_GRAIN) == _DEPT_MONTH).selectExpr(
            "unit AS dept", "period AS month", "double(weekly_sales) AS total_sales"
        )
    return total_sales(sales, "dept", calendar_month(sales.columns).alias("month"))


def top_store_week_counts(sales: DataFrame, pre_aggregated: bool = False) -> DataFrame:
    """Count the weeks in which each store ranked first by sales, omitting stores that never did."""
    return (
        weekly_top_stores(_get_store_week_totals(sales, pre_aggregated))
        .groupBy(col("store").alias("top_store"))
        .agg(count("date").alias("weeks_as_top_store"))
    )


def store_dept_sales(sales: DataFrame) -> DataFrame:
    """Return all-time sales by store and department."""
    return total_sales(sales, "store", "dept")


def store_week_min_fuel(features: DataFrame) -> DataFrame:
    """Return the minimum finite fuel price by store and week."""
    min_price = F.min(finite_or_null("fuel_price"))
    return features.groupBy(*STORE_WEEK_KEY).agg(min_price.alias("min_fuel_price"))


def store_year_sales(sales: DataFrame) -> DataFrame:
    """Return each store's sales by calendar year."""
    if _GRAIN in sales.columns:
        return total_sales(_select_store_year_subtotals(sales), "store", "year")
    return total_sales(sales, "store", year("date").alias("year"))


def weekly_sales_with_offers(
    sales: DataFrame, features: DataFrame, pre_aggregated: bool = False
) -> DataFrame:
    """Return sales and markdown spend for store weeks with a positive markdown total."""
    totals = _get_store_week_totals(sales, pre_aggregated)
    return _get_offer_weeks(
        totals, features.filter(total_markdown() > 0), "total_sales_with_offers"
    )


def weekly_sales_without_offers(
    sales: DataFrame, features: DataFrame, pre_aggregated: bool = False
) -> DataFrame:
    """Return sales for store weeks whose markdowns total exactly 0, excluding negative totals."""
    totals = _get_store_week_totals(sales, pre_aggregated)
    return _get_offer_weeks(
        totals, features.filter(total_markdown() == 0), "total_sales_without_offers"
    )


def _get_store_week_totals(sales: DataFrame, pre_aggregated: bool) -> DataFrame:
    return sales if pre_aggregated else sum_sales_by(sales, *STORE_WEEK_KEY)


def _get_offer_weeks(
    totals: DataFrame, features: DataFrame, output_col: str
) -> DataFrame:
    spending = features.groupBy(*STORE_WEEK_KEY).agg(
        count("*").alias("weight"), F.max(total_markdown()).alias("total_markdown")
    )
    weighted_sales = (col("weekly_sales") * col("weight")).cast("double")
    joined = totals.join(spending, STORE_WEEK_KEY)
    return joined.select(
        *STORE_WEEK_KEY, weighted_sales.alias(output_col), "total_markdown"
    )
