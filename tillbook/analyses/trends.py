"""Sales trend analyses. A series is the weekly sales of one (store, department) pair."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    date_add,
    explode,
    inline,
    lit,
    shiftright,
    sort_array,
    transform,
    when,
    year,
    zeroifnull,
)

from tillbook.functions.dates import TRADING_YEAR_DAYS, WEEK_DAYS
from tillbook.functions.measures import exact_sum, safe_ratio
from tillbook.functions.vectors import let, vector_literal
from tillbook.operators.joins import join_calendar
from tillbook.operators.partitioning import dealt_by
from tillbook.operators.weekly import (
    day_range_window,
    repartition_by_series,
    all_not_null,
    series_histories,
    series_weeks,
    year_on_year_weeks,
)
from tillbook.schemas import SALES_KEY, SERIES_KEY
from tillbook.workspace import checkpoint


def same_store_growth(sales: DataFrame) -> DataFrame:
    """Compute year-over-year growth per store, using departments and weeks in both years."""
    return (
        year_on_year_weeks(sales)
        .groupBy("store", year("date").alias("year"))
        .agg(
            count("*").alias("pairs"),
            exact_sum("weekly_sales").alias("total_sales"),
            exact_sum("prior_sales").alias("prior_sales"),
        )
        .withColumn("growth_ratio", safe_ratio(col("total_sales"), col("prior_sales")))
    )


def growth_bridge(sales: DataFrame) -> DataFrame:
    """Break down each store's year-over-year change into comparable, added and dropped sales.

    ``prior_sales + comparable_change + added_sales - dropped_sales = total_sales``. A series week
    is comparable if it has sales in both the current and prior trading year, added if only in the
    current year, and dropped if only in the prior year. Only dates on which the chain traded in
    both years are included, so a partial year is compared with the same period of the prior year.
    """
    valid_sales = sales.filter(all_not_null(*SALES_KEY, "weekly_sales"))
    date_counts = (
        _expand_to_next_year(valid_sales.select("date").distinct())
        .groupBy("date")
        .count()
    )
    sales_aggs = [
        F.sum(when(col("years_ago") == years_ago, col("weekly_sales"))).alias(name)
        for years_ago, name in enumerate(["now", "prior"])
    ]
    current, prior = col("now"), col("prior")
    components = {
        "prior_sales": prior,
        "comparable_change": current - prior,
        "added_sales": when(prior.isNull(), current),
        "dropped_sales": when(current.isNull(), prior),
        "total_sales": current,
    }
    by_series = dealt_by(valid_sales.select(*SALES_KEY, "weekly_sales"), SERIES_KEY)
    return (
        join_calendar(
            _expand_to_next_year(by_series), date_counts.filter(col("count") == 2)
        )
        .groupBy(*SALES_KEY)
        .agg(*sales_aggs)
        .groupBy("store", year("date").alias("year"))
        .agg(
            *[
                zeroifnull(exact_sum(expr)).alias(name)
                for name, expr in components.items()
            ]
        )
    )


def _expand_to_next_year(df: DataFrame) -> DataFrame:
    """Emit each row twice: on its own date (``years_ago`` 0) and a trading year later (1)."""
    shifted_date = date_add("date", col("years_ago") * TRADING_YEAR_DAYS)
    return df.withColumn("years_ago", explode(lit([0, 1]))).withColumn(
        "date", shifted_date
    )


def running_sales(sales: DataFrame) -> DataFrame:
    """Compute previous-week, four-week moving average and year-to-date sales per series week.

    The lookback frames use date ranges rather than row offsets, so a missing week is neither
    treated as zero nor replaced by an earlier week.
    """
    series_window = day_range_window(*SERIES_KEY)
    previous_week_window = series_window.rangeBetween(-WEEK_DAYS, -WEEK_DAYS)
    four_week_window = series_window.rangeBetween(1 - 4 * WEEK_DAYS, Window.currentRow)
    ytd_window = day_range_window(*SERIES_KEY, "year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.sum("weekly_sales")
    rolling_sales = series_weeks(repartition_by_series(sales)).withColumns(
        {
            "previous_week_sales": F.max("weekly_sales")
            .over(previous_week_window)
            .cast("double"),
            "avg_4_weeks": total.over(four_week_window).cast("double")
            / count("*").over(four_week_window),
            "year": year("date"),
        }
    )
    return rolling_sales.select(
        *SALES_KEY,
        col("weekly_sales").cast("double").alias("total_sales"),
        "previous_week_sales",
        "avg_4_weeks",
        total.over(ytd_window).cast("double").alias("year_to_date"),
    )


def outlier_weeks(
    sales: DataFrame, mad_threshold: int = 5, min_weeks: int = 8
) -> DataFrame:
    """Find weeks more than ``mad_threshold`` median absolute deviations from the series median.

    The median is scaled by 2 and the deviation by 4 to keep the comparison in whole cents.
    """
    amounts = col("history.weekly_sales")
    median_x2 = col("median_x2")
    deviation_x4 = col("deviation_x4")

    def abs_deviation_x2(amount: Column) -> Column:
        return F.abs(amount + amount - median_x2)

    def is_outlier(week: Column) -> Column:
        exceeds_threshold = (
            abs_deviation_x2(week.weekly_sales) * 2 > deviation_x4 * mad_threshold
        )
        return exceeds_threshold & (deviation_x4 > 0)

    direction = when(col("weekly_sales") * 2 > median_x2, "high").otherwise("low")
    return (
        series_histories(repartition_by_series(sales))
        .filter(F.size("history") >= min_weeks)
        .withColumn("median_x2", _twice_median(amounts))
        .withColumn("deviation_x4", _twice_median(transform(amounts, abs_deviation_x2)))
        # Filter before exploding, or Spark could inline both medians into a pushed-down predicate.
        .select(
            *SERIES_KEY,
            median_x2,
            deviation_x4,
            inline(F.filter("history", is_outlier)),
        )
        .select(
            *SALES_KEY,
            col("weekly_sales").cast("double").alias("total_sales"),
            (median_x2.cast("double") / 2).alias("median_sales"),
            (deviation_x4.cast("double") / 4).alias("median_deviation"),
            direction.alias("direction"),
        )
    )


def _twice_median(values: Column) -> Column:
    def sum_middle_values(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            sorted_values[shiftright(size - 1, 1)] + sorted_values[shiftright(size, 1)]
        )

    return let(sort_array(values), sum_middle_values)


def like_for_like_index(sales: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Compute a weekly chain-wide sales index with mean 1, adjusted for openings and closures.

    Positive sales are modelled as a per-series level times a per-date index, and the two are
    fitted alternately. Each series is aggregated into one row up front. Iterations reuse those
    rows without reshuffling them and exchange only the index, a vector with one value per date.
    """
    positive_sales = checkpoint(series_weeks(sales).filter(col("weekly_sales") > 0))
    date_totals = (
        positive_sales.groupBy("date")
        .agg(count("*").alias("series_count"), exact_sum("weekly_sales").alias("total"))
        .toArrow()
    )
    slots = pa.array(range(len(date_totals)), pa.int32())
    calendar = sales.sparkSession.createDataFrame(
        date_totals.append_column("slot", slots)
    )
    series_totals = checkpoint(
        join_calendar(positive_sales, calendar)
        .groupBy(*SERIES_KEY)
        .agg(
            exact_sum("weekly_sales").alias("total"),
            collect_list("slot").alias("slots"),
        )
    )
    index = [1.0] * len(date_totals)
    for _ in range(num_iterations):
        levels = _sum_levels_by_date(series_totals, vector_literal(index))
        index = [
            total / levels[slot]
            for slot, total in enumerate(date_totals["total"].to_pylist())
        ]
    scale = len(index) / (sum(index) or 1.0)
    sales_index = vector_literal(index)[col("slot")] * scale
    return calendar.select("date", "series_count", sales_index.alias("sales_index"))


def _sum_levels_by_date(series_totals: DataFrame, index: Column) -> dict[int, float]:
    exposure = aggregate("slots", lit(0.0), lambda acc, slot: acc + index[slot])
    return dict(
        series_totals.select("slots", (col("total") / exposure).alias("level"))
        .select(explode("slots").alias("slot"), "level")
        .groupBy("slot")
        .agg(F.sum("level"))
        .collect()
    )
