"""Weekly-grain aggregations that most analyses build on.

Data is aggregated to one row per key and date before any join or window. Map-side partial
aggregation prevents a single task from receiving every row of a hot key. Afterwards, each store or
series has at most one row per calendar day, regardless of the input row count.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    unix_date,
    weekday,
    xxhash64,
)
from pyspark.sql.window import WindowSpec

from tillbook.functions.dates import TRADING_YEAR_DAYS, WEEK_DAYS
from tillbook.functions.measures import finite_or_null, sales_sum, total_markdown
from tillbook.operators.partitioning import ROWS_PER_TASK
from tillbook.schemas import MEASURES, SALES_KEY, SERIES_KEY, STORE_WEEK_KEY

# A task that aggregates and then sorts its series holds up to four copies of each row.
SERIES_ROWS_PER_TASK = ROWS_PER_TASK // 4

_SERIES_BUCKETS = 4096
_WEEKS_PER_SET = 64


def all_not_null(*columns: str) -> Column:
    """Return a predicate that no column is null. Unlike ``dropna``, it pushes down to Parquet."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def day_range_window(*key: str) -> WindowSpec:
    """Return a window partitioned by key and ordered by date, with range frames in days."""
    return Window.partitionBy(*key).orderBy(unix_date("date"))


def sum_sales_by(sales: DataFrame, *key: str) -> DataFrame:
    """Sum ``weekly_sales`` per key as a decimal column of the same name, including null keys."""
    return sales.groupBy(*key).agg(sales_sum(sales).alias("weekly_sales"))


def date_bitsets(rows: DataFrame, *key: str) -> DataFrame:
    """Encode each key's dates as bitsets, with each bitset's input row count in ``rows``.

    Bit n of ``weeks`` represents the date n weeks after ``first_date``. One group therefore covers
    over a year of weekly rows, whereas grouping by date would create nearly one group per row.
    """
    week_index = (
        f"int(pmod(unix_date(date), {_WEEKS_PER_SET * WEEK_DAYS}) DIV {WEEK_DAYS})"
    )
    return (
        rows.filter(all_not_null(*key, "date"))
        .groupBy(
            *key, date_sub("date", expr(week_index) * WEEK_DAYS).alias("first_date")
        )
        .agg(
            bit_or(expr(f"shiftleft(1L, {week_index})")).alias("weeks"),
            count("*").alias("rows"),
        )
    )


def distinct_dates(rows: DataFrame, *key: str) -> DataFrame:
    """Return the distinct (key, date) rows with no nulls, shuffling only their ``date_bitsets``."""
    return (
        date_bitsets(rows, *key)
        .withColumn("week", explode(sequence(lit(0), lit(_WEEKS_PER_SET - 1))))
        .filter(bit_get("weeks", "week") == 1)
        .select(*key, date_add("first_date", col("week") * WEEK_DAYS).alias("date"))
    )


def store_weeks(sales: DataFrame) -> DataFrame:
    """Sum ``weekly_sales`` per store and date, excluding rows with a null store, date or amount."""
    return sum_sales_by(
        sales.filter(all_not_null(*STORE_WEEK_KEY, "weekly_sales")), *STORE_WEEK_KEY
    )


def series_weeks(sales: DataFrame) -> DataFrame:
    """Sum ``weekly_sales`` per series and date, where a series is one department of one store."""
    return sum_sales_by(
        sales.filter(all_not_null(*SALES_KEY, "weekly_sales")), *SALES_KEY
    )


def repartition_by_series(sales: DataFrame) -> DataFrame:
    """Repartition valid sales so that per-series aggregations and windows share one shuffle.

    Rows are filtered as in ``series_weeks``. A series normally has one row per week, so
    pre-aggregating would add a shuffle without reducing the data. It is applied only to series
    skewed enough to overload a task. Row counts over a fixed number of hash buckets detect that
    skew and determine the number of partitions.
    """
    bucket = pmod(xxhash64(*SERIES_KEY), lit(_SERIES_BUCKETS))
    bucket_sizes = dict(
        sales.filter(all_not_null(*SERIES_KEY)).groupBy(bucket).count().collect()
    )
    total_rows = sum(bucket_sizes.values())
    skew_threshold = total_rows / _SERIES_BUCKETS + SERIES_ROWS_PER_TASK
    valid_sales = sales.filter(all_not_null(*SALES_KEY, "weekly_sales")).select(
        *SALES_KEY, "weekly_sales"
    )
    if skewed_buckets := [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]:
        is_skewed = bucket.isin(skewed_buckets)
        valid_sales = valid_sales.filter(~is_skewed).unionByName(
            series_weeks(valid_sales.filter(is_skewed))
        )
    parallelism = sales.sparkSession.sparkContext.defaultParallelism
    return valid_sales.repartition(
        max(math.ceil(total_rows / SERIES_ROWS_PER_TASK), 2 * parallelism), *SERIES_KEY
    )


def series_histories(sales: DataFrame) -> DataFrame:
    """Return one row per series with a date-sorted ``history`` array of (date, weekly_sales)."""
    history = sort_array(collect_list(struct("date", "weekly_sales")))
    return series_weeks(sales).groupBy(*SERIES_KEY).agg(history.alias("history"))


def year_on_year_weeks(sales: DataFrame) -> DataFrame:
    """Return series weeks that have sales one trading year earlier, added as ``prior_sales``."""
    prior_year_window = day_range_window(*SERIES_KEY).rangeBetween(
        -TRADING_YEAR_DAYS, -TRADING_YEAR_DAYS
    )
    return (
        series_weeks(sales)
        .withColumn("prior_sales", F.max("weekly_sales").over(prior_year_window))
        .filter(all_not_null("prior_sales"))
    )


def store_week_conditions(features: DataFrame) -> DataFrame:
    """Aggregate features to one row per store and date with every measure and ``total_markdown``.

    Conflicts resolve to the maximum finite value. Joining sales to the result never causes
    fan-out, and Spark prunes any measure columns that the caller does not use.
    """
    max_measures = [F.max(finite_or_null(name)).alias(name) for name in MEASURES]
    return (
        features.filter(all_not_null(*STORE_WEEK_KEY))
        .groupBy(*STORE_WEEK_KEY)
        .agg(*max_measures, F.max(total_markdown()).alias("total_markdown"))
    )


def holiday_calendar(rows: DataFrame) -> DataFrame:
    """Derive a 0/1 ``holiday`` flag per date by majority vote, tolerating missing or wrong flags."""
    is_holiday = count_if(col("isholiday") == 1) * 2 > count("*")
    return (
        rows.filter(all_not_null("date"))
        .groupBy("date")
        .agg(is_holiday.cast("int").alias("holiday"))
    )


def weekly_top_stores(store_totals: DataFrame) -> DataFrame:
    """Return each date's top-selling ``store``, its ``weekly_sales`` and the count of ``stores``.

    Ties are broken by the lowest store ID. Nulls rank last for both total and store.
    """
    sort_key = struct("weekly_sales", bitwise_not("store").alias("priority"), "store")
    return (
        store_totals.groupBy("date")
        .agg(F.max(sort_key).alias("best"), count("*").alias("stores"))
        .select("date", "best.store", "best.weekly_sales", "stores")
    )


def with_weekly_runs(weeks: DataFrame) -> DataFrame:
    """Add a ``run`` ID shared by a store's consecutive weekly dates (gaps and islands).

    Expects one row per store and date. The window is partitioned by weekday, so an off-cycle
    mid-week date neither extends nor breaks a run of Fridays.
    """
    weekday_window = Window.partitionBy("store", weekday("date")).orderBy("date")
    row_number = F.row_number().over(weekday_window)
    return weeks.withColumn("run", unix_date("date") - WEEK_DAYS * row_number)
