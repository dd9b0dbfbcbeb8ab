"""Approximate analyses using sketches and samples of bounded size per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    isnull,
    lit,
    month,
    percentile_approx,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    year,
)

from tillbook.operators.weekly import all_not_null
from tillbook.schemas import SALES, SALES_KEY, SERIES_KEY, STORE_WEEK_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def dept_sales_quantiles(sales: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate each department's median and upper sales percentiles, for use as stocking levels.

    Each result is an observed value with a rank error of at most ``n / accuracy``.
    """
    amount = col("weekly_sales").cast("double")
    quantiles = percentile_approx(amount, list(QUANTILES.values()), accuracy)
    return (
        sales.filter(all_not_null("dept", "weekly_sales"))
        .groupBy("dept")
        .agg(
            count("*").alias("n"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def active_store_depts(sales: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the distinct store departments with positive sales per month, year and overall.

    Monthly theta sketches are built in one pass and unioned for the longer periods. Counts
    up to ``2 ** sketch_bits`` are exact; above that, the standard error is about 0.8 percent by
    default. Row order and duplicates do not affect the estimate.
    """
    monthly_sketches = (
        sales.filter(all_not_null(*SALES_KEY) & (col("weekly_sales") > 0))
        .groupBy(year("date").alias("year"), month("date").alias("month"))
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg(xxhash64(*SERIES_KEY), sketch_bits).alias("pairs"),
        )
    )
    period = (
        when(all_not_null("month"), format_string("%04d-%02d", "year", "month"))
        .when(all_not_null("year"), format_string("%04d", "year"))
        .otherwise("all")
    )
    return (
        monthly_sketches.rollup("year", "month")
        .agg(
            F.sum("row_count").alias("row_count"),
            theta_sketch_estimate(theta_union_agg("pairs", sketch_bits)).alias(
                "active_pairs"
            ),
        )
        .select(period.alias("period"), "row_count", "active_pairs")
    )


def audit_sample(sales: DataFrame, per_stratum: int = 10, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of distinct sales rows, stratified by store and year.

    Rows are selected by a hash of their values, so the sample depends on the seed but not on row
    order. Spark keeps only each task's top rows per stratum before the shuffle.
    """
    stratum_cols = ["store", "year"]
    distinct_sales = (
        sales.filter(all_not_null(*STORE_WEEK_KEY))
        .select(SALES.names)
        .distinct()
        .withColumn("year", year("date"))
    )
    # xxhash64 skips nulls, so a missing department needs an explicit null indicator.
    row_hash = xxhash64(lit(seed), isnull("dept"), *SALES.names)
    rank = row_number().over(
        Window.partitionBy(*stratum_cols).orderBy(row_hash, *SALES.names)
    )
    stratum_sizes = distinct_sales.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_rows")
    )
    return (
        distinct_sales.withColumn("draw", rank)
        .filter(col("draw") <= per_stratum)
        .join(stratum_sizes, stratum_cols)
        .drop("draw")
    )
