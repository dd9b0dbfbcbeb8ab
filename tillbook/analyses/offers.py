"""Store sales during markdowns. Each store week counts once, even with multiple feature rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    max_by,
    min_by,
    try_divide,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from tillbook.functions.measures import exact_mean, safe_ratio
from tillbook.operators.weekly import (
    day_range_window,
    store_week_conditions,
    store_weeks,
    with_weekly_runs,
)
from tillbook.schemas import MARKDOWNS, STORE_WEEK_KEY


def offer_comparison_by_store(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Average weekly sales by store and offer class: ``with``, ``without`` or ``negative``."""
    spend = col("total_markdown")
    offer_class = (
        when(spend > 0, "with").when(spend == 0, "without").otherwise("negative")
    )
    return (
        store_weeks(sales)
        .join(store_week_conditions(features), STORE_WEEK_KEY)
        .groupBy("store", offer_class.alias("offer_class"))
        .agg(
            count("*").alias("weeks"),
            exact_mean("weekly_sales").alias("avg_weekly_sales"),
        )
    )


def markdown_kind_comparison(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Aggregate the count, spend and sales of active store weeks by markdown kind and year."""
    return (
        store_weeks(sales)
        .join(store_week_conditions(features), STORE_WEEK_KEY)
        .unpivot(["date", "weekly_sales"], MARKDOWNS, "kind", "spent")
        .filter(col("spent") > 0)
        .groupBy("kind", year("date").alias("year"))
        .agg(
            count("*").alias("store_weeks"),
            F.sum("spent").alias("total_spent"),
            exact_mean("weekly_sales").alias("avg_weekly_sales"),
            safe_ratio(F.sum("spent"), F.sum("weekly_sales")).alias("spend_share"),
        )
    )


def offer_campaigns(
    sales: DataFrame, features: DataFrame, window_days: int = 28
) -> DataFrame:
    """Return mean sales before, during and after each run of a store's consecutive offer weeks.

    Offer weeks and sales weeks form one time series per store. To avoid a range join, the before
    and after means use range frames, and campaign sales are the difference of two running totals.
    """
    offers = store_week_conditions(features).select(*STORE_WEEK_KEY, "total_markdown")
    store_window = day_range_window("store")
    cumulative_window = store_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offer_weeks = (
        store_weeks(sales)
        .join(offers, STORE_WEEK_KEY, "full")
        .withColumns(
            {
                "before": _mean_sales_over(store_window.rangeBetween(-window_days, -1)),
                "after": _mean_sales_over(store_window.rangeBetween(1, window_days)),
                "sold": zeroifnull(F.sum("weekly_sales").over(cumulative_window)),
                "sold_weeks": count("weekly_sales").over(cumulative_window),
            }
        )
        .filter(col("total_markdown") > 0)
    )
    campaign_sales = _running_total_delta("sold", zeroifnull("weekly_sales"))
    sales_week_count = _running_total_delta(
        "sold_weeks", isnotnull("weekly_sales").cast("int")
    )
    return (
        with_weekly_runs(offer_weeks)
        .groupBy("store", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("weeks"),
            F.sum("total_markdown").alias("total_markdown"),
            try_divide(campaign_sales.cast("double"), sales_week_count).alias(
                "avg_during"
            ),
            min_by("before", "date").alias("avg_before"),
            max_by("after", "date").alias("avg_after"),
        )
        .drop("run")
    )


def _mean_sales_over(frame: WindowSpec) -> Column:
    total = F.sum("weekly_sales").over(frame).cast("double")
    return try_divide(total, count("weekly_sales").over(frame))


def _running_total_delta(running_total: str, increment: Column) -> Column:
    """Build an aggregate for a running total's change, including the first and last dates."""
    return max_by(running_total, "date") - min_by(
        col(running_total) - increment, "date"
    )
