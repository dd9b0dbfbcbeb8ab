"""Data quality checks for issues in the loaded tables that would distort the analyses.

Each check aggregates the tables to counts per key before joining, so the duplicate keys it
looks for cannot cause join fan-out in the check itself.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnull,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillbook.functions.dates import WEEK_DAYS, is_friday
from tillbook.functions.measures import exact_sum, has_multiple_values
from tillbook.operators.cleaning import nullify_non_finite_measures
from tillbook.operators.joins import join_calendar
from tillbook.operators.weekly import (
    day_range_window,
    date_bitsets,
    holiday_calendar,
    all_not_null,
    series_weeks,
)
from tillbook.schemas import ECONOMIC_MEASURES, MEASURES, SERIES_KEY, STORE_WEEK_KEY
from tillbook.sources.catalog import FEATURES_TABLE, SALES_TABLE, STORES_TABLE


def quality_report(
    sales: DataFrame, features: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return the matching row count, ``n``, for each table and check, including zero counts.

    ``duplicate_key`` counts rows after the first for each fully non-null key. ``orphan_store``
    counts rows whose store is not in the store table, and ``no_feature_row`` counts sales rows
    with no matching feature row.
    """
    feature_counts = _key_counts(
        nullify_non_finite_measures(features), STORE_WEEK_KEY, ECONOMIC_MEASURES
    )
    duplicate_count = (col("rows") - bit_count("weeks")).alias("duplicate_key")
    store_counts = _key_counts(stores, ["store"], ["type"])
    reports = [
        _totals(
            SALES_TABLE,
            _aggregate_by_store(_sales_week_counts(sales, features), stores),
        ),
        _totals(SALES_TABLE, date_bitsets(sales, *SERIES_KEY).select(duplicate_count)),
        _totals(FEATURES_TABLE, _aggregate_by_store(feature_counts, stores)),
        _totals(
            STORES_TABLE,
            store_counts.withColumn(
                "null_store", _row_count_if(~all_not_null("store"))
            ),
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def _row_counts(df: DataFrame, key_cols: list[str], count_col: str) -> DataFrame:
    return df.groupBy(*key_cols).agg(count("*").alias(count_col))


def _key_counts(
    df: DataFrame, key_cols: list[str], measure_cols: list[str]
) -> DataFrame:
    return df.groupBy(*key_cols).agg(
        count("*").alias("rows"),
        count_if(~all_not_null(*measure_cols)).alias("null_measure"),
        when(all_not_null(*key_cols), count("*") - 1).alias("duplicate_key"),
    )


def _row_count_if(condition: Column) -> Column:
    return when(condition, col("rows"))


def _sales_week_counts(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Compute sales check counts per store-week, unioning features to avoid a sort-merge join."""
    lacks_features = all_not_null(*STORE_WEEK_KEY) & (count("unpriced") == count("*"))
    return (
        sales.select(*STORE_WEEK_KEY, isnull("weekly_sales").alias("unpriced"))
        .unionByName(features.select(*STORE_WEEK_KEY), allowMissingColumns=True)
        .groupBy(*STORE_WEEK_KEY)
        .agg(
            count("unpriced").alias("rows"),
            count_if("unpriced").alias("null_measure"),
            when(lacks_features, count("*")).alias("no_feature_row"),
        )
    )


def _aggregate_by_store(week_counts: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up store-week counts by store, adding null date, null store and orphan store checks."""
    counts = week_counts.withColumn("null_date", _row_count_if(~all_not_null("date")))
    return (
        counts.groupBy("store")
        .agg(
            *[
                F.sum(check).alias(check)
                for check in counts.drop(*STORE_WEEK_KEY).columns
            ]
        )
        .join(_row_counts(stores, ["store"], "store_rows"), "store", "left")
        .withColumn("null_store", _row_count_if(~all_not_null("store")))
        .withColumn(
            "orphan_store",
            _row_count_if(all_not_null("store") & ~all_not_null("store_rows")),
        )
        .drop("store_rows")
    )


def _totals(table: str, counts: DataFrame) -> DataFrame:
    checks = counts.drop("store").columns
    return counts.agg(
        lit(table).alias("table_name"),
        *[zeroifnull(F.sum(check)).alias(check) for check in checks],
    ).unpivot("table_name", checks, "check_name", "n")


def feature_key_conflicts(features: DataFrame, sales: DataFrame) -> DataFrame:
    """Find duplicate feature keys, with their conflicting columns and affected sales row counts."""

    def has_conflict(col_name: str) -> Column:
        is_partly_null = count(col_name).between(1, count("*") - 1)
        return is_partly_null | has_multiple_values(col_name)

    conflicting_cols = [
        when(has_conflict(name), name) for name in [*MEASURES, "isholiday"]
    ]
    return (
        nullify_non_finite_measures(features.filter(all_not_null(*STORE_WEEK_KEY)))
        .groupBy(*STORE_WEEK_KEY)
        .agg(
            count("*").alias("feature_rows"),
            concat_ws(",", *conflicting_cols).alias("differing_columns"),
        )
        .filter(col("feature_rows") > 1)
        .join(_row_counts(sales, STORE_WEEK_KEY, "sales_rows"), STORE_WEEK_KEY, "left")
        .fillna({"sales_rows": 0})
    )


def join_loss_audit(
    sales: DataFrame, features: DataFrame, stores: DataFrame
) -> DataFrame:
    """Report sales per store that inner joins to features and stores would drop or duplicate."""
    fan_out = zeroifnull(col("feature_rows") * col("store_rows"))
    dropped_flag = when(fan_out == 0, 1)
    extra_copies = when(fan_out > 1, fan_out - 1)
    row_count = col("sales_rows")
    amount = col("amount")
    return (
        sales.groupBy(*STORE_WEEK_KEY)
        .agg(count("*").alias("sales_rows"), F.sum("weekly_sales").alias("amount"))
        .join(
            _row_counts(features, STORE_WEEK_KEY, "feature_rows"),
            STORE_WEEK_KEY,
            "left",
        )
        .join(_row_counts(stores, ["store"], "store_rows"), "store", "left")
        .groupBy("store")
        .agg(
            F.sum(row_count).alias("sales_rows"),
            zeroifnull(F.sum(dropped_flag * row_count)).alias("lost_rows"),
            zeroifnull(exact_sum(dropped_flag * amount)).alias("lost_sales"),
            zeroifnull(F.sum(extra_copies * row_count)).alias("extra_rows"),
            zeroifnull(exact_sum(extra_copies * amount)).alias("extra_sales"),
        )
    )


def holiday_flag_conflicts(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Find store-weeks where a sales holiday flag differs from the date's majority in features."""
    expected_flags = holiday_calendar(features).withColumnRenamed(
        "holiday", "expected_flag"
    )
    return (
        join_calendar(sales.filter(all_not_null("store")), expected_flags)
        .groupBy(*STORE_WEEK_KEY, "expected_flag")
        .agg(
            count("*").alias("sales_rows"),
            count_if(col("isholiday") != col("expected_flag")).alias("wrong_rows"),
        )
        .filter(col("wrong_rows") > 0)
    )


def store_reporting_gaps(sales: DataFrame) -> DataFrame:
    """Find ranges of Fridays with no sales amount between two of a store's reported Fridays."""
    reported = sales.filter(
        all_not_null("store", "weekly_sales") & is_friday(col("date"))
    )
    weeks_missing = (datediff("next_report", "date") / WEEK_DAYS).cast("int") - 1
    return (
        reported.select(*STORE_WEEK_KEY)
        .distinct()
        .withColumn("next_report", lead("date").over(day_range_window("store")))
        .filter(weeks_missing > 0)
        .select(
            "store",
            date_add("date", WEEK_DAYS).alias("first_missing"),
            date_sub("next_report", WEEK_DAYS).alias("last_missing"),
            weeks_missing.alias("weeks_missing"),
        )
    )


def incomplete_store_weeks(sales: DataFrame) -> DataFrame:
    """Find each store's reported Fridays that lack departments with sales in both adjacent weeks.

    A partially loaded week looks like low sales rather than a reporting gap. ``missing_sales``
    estimates the shortfall as the mean of those departments' two adjacent weeks. Some stores omit
    a few departments every week, so compare ``missing_share`` (the fraction of expected
    departments that are missing) with the store's baseline over all weeks, ``usual_missing_share``.
    """
    friday_sales = sales.filter(is_friday(col("date")))
    next_record = lead(struct("date", "weekly_sales")).over(
        day_range_window(*SERIES_KEY)
    )
    adjacent_sales = col("weekly_sales") + col("following.weekly_sales")
    missing_totals = (
        series_weeks(friday_sales)
        .withColumn("following", next_record)
        .filter(datediff("following.date", "date") == 2 * WEEK_DAYS)
        .groupBy("store", date_add("date", WEEK_DAYS).alias("date"))
        .agg(
            count("*").alias("missing_depts"),
            (exact_sum(adjacent_sales) / 2).alias("missing_sales"),
        )
    )
    missing_depts = zeroifnull("missing_depts")
    expected_depts = col("depts") + missing_depts
    store_window = Window.partitionBy("store")
    baseline = F.sum(missing_depts).over(store_window) / F.sum(expected_depts).over(
        store_window
    )
    return (
        series_weeks(friday_sales)
        .groupBy(*STORE_WEEK_KEY)
        .agg(
            count("*").alias("depts"), exact_sum("weekly_sales").alias("reported_sales")
        )
        .join(missing_totals, STORE_WEEK_KEY, "left")
        .select(
            *missing_totals.columns,
            "reported_sales",
            (missing_depts / expected_depts).alias("missing_share"),
            baseline.alias("usual_missing_share"),
        )
        .filter(all_not_null("missing_depts"))
    )
