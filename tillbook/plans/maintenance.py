"""Idempotent table maintenance jobs: reapplying the same batch has no effect.

Each job reads and writes only the period partitions affected by the batch.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, struct, when, zeroifnull
from pyspark.sql.types import IntegerType, LongType

from tillbook.functions.measures import exact_sum
from tillbook.operators.cleaning import (
    REQUIRED_SALES_COLUMNS,
    distinct_sales,
    latest_features,
    latest_lines,
    latest_parsed_sales,
    latest_sales,
    parse_sales,
)
from tillbook.operators.joins import find_new_rows, upsert_by_key
from tillbook.operators.weekly import all_not_null
from tillbook.quality.deliveries import faulty_sales_lines
from tillbook.schemas import MONEY_TOTAL, SALES, SALES_KEY, STORE_WEEK_KEY, schema_of
from tillbook.sources.parquet import YEAR, Periods, PeriodTable, save
from tillbook.workspace import checkpoint, stored

DEPT_MONTH = ["dept", "year", "month"]
DEPT_MONTH_TOTALS = schema_of(
    dept=LongType(), year=IntegerType(), month=IntegerType(), total=MONEY_TOTAL
)


def append_missing(table: PeriodTable, incoming_df: DataFrame) -> Periods:
    """Append the rows of a materialised DataFrame that are not already in the table.

    Returns:
        The periods of all incoming rows, including those that were already present.
    """
    periods = table.periods_of(incoming_df)
    table.extend(periods, lambda existing_df: find_new_rows(incoming_df, existing_df))
    return periods


def append_new_sales(table: PeriodTable, lines: DataFrame) -> DataFrame:
    """Append and return the cleaned rows of a batch that are not already in the table.

    Rows are compared on all columns, so an existing key with a different amount is a new row.
    """
    incoming_df = checkpoint(distinct_sales(lines))
    periods = table.periods_of(incoming_df)
    return table.extend(
        periods, lambda existing_df: checkpoint(find_new_rows(incoming_df, existing_df))
    )


def compact(table: PeriodTable, target_file_bytes: int = 128 * 2**20) -> Periods:
    """Compact the small files left by frequent appends, and return the rewritten periods.

    A period's file limit is the number of files needed to hold its data at ``target_file_bytes``
    each. Periods over the limit are rewritten to at most that many files; others are untouched.
    """
    table.finish_interrupted_rewrites()
    file_limits = {
        period: max_files
        for period, (num_files, size_bytes) in table.usage().items()
        if num_files > (max_files := max(math.ceil(size_bytes / target_file_bytes), 1))
    }
    table.rewrite(list(file_limits), lambda df: df, file_limits)
    return list(file_limits)


def upsert(table: PeriodTable, changes: DataFrame, key: Sequence[str]) -> Periods:
    """Upsert ``changes``, replacing all rows with matching keys, and return the rewritten periods.

    Table columns missing from ``changes`` are set to null in the upserted rows.
    """
    changes = checkpoint(changes.to(table.schema))
    periods = table.periods_of(changes)
    table.rewrite(periods, lambda existing_df: upsert_by_key(existing_df, changes, key))
    return periods


def upsert_latest(table: PeriodTable, lines: DataFrame, key: Sequence[str]) -> None:
    """Upsert into a table with lineage columns, keeping the latest line for each key.

    An older line processed out of order does not overwrite a newer one.
    """
    lines = checkpoint(lines.to(table.schema))

    def merge_latest(existing_df: DataFrame) -> DataFrame:
        candidates = existing_df.join(lines, list(key), "left_semi").unionByName(lines)
        return existing_df.join(lines, list(key), "left_anti").unionByName(
            latest_lines(candidates, key)
        )

    table.rewrite(table.periods_of(lines), merge_latest)


def upsert_sales(table: PeriodTable, lines: DataFrame, quarantine_path: str) -> Periods:
    """Upsert new and corrected sales into the table, using the latest line for each key.

    Lines without a parseable store, department, date or amount are written to ``quarantine_path``.

    Returns:
        The periods that were rewritten.
    """
    # Reading and parsing dominate the cost, so do both once. Invalid lines retain their raw values.
    parsed = parse_sales(lines.withColumn("_sent", struct(*SALES.names)))
    raw_if_invalid = when(~all_not_null(*REQUIRED_SALES_COLUMNS), col("_sent"))
    staged_df = stored(parsed.withColumn("_sent", raw_if_invalid), "delivery")
    invalid_df = staged_df.filter(all_not_null("_sent")).select(
        "file_name", "line_no", "_sent.*"
    )
    save(faulty_sales_lines(invalid_df), quarantine_path)
    return upsert(table, latest_parsed_sales(staged_df.drop("_sent")), SALES_KEY)


def upsert_features(table: PeriodTable, lines: DataFrame) -> None:
    """Upsert new and revised features into the table, using the latest line for each key."""
    upsert(table, latest_features(lines), STORE_WEEK_KEY)


def rebuild_year(table: PeriodTable, lines: DataFrame, year: int) -> None:
    """Rewrite one year's partition as the deduplicated union of its existing and incoming sales."""
    if table.period is not YEAR:
        raise ValueError(
            f"{table.path} is partitioned by {table.period.name}, not by year"
        )
    incoming_df = parse_sales(lines).filter(F.year("date") == year).select(SALES.names)
    table.rewrite(
        [year], lambda existing_df: existing_df.unionByName(incoming_df).distinct()
    )


def repair_duplicate_loads(sales: DataFrame, output_path: str) -> DataFrame:
    """Deduplicate the sales rows and write them to ``output_path``.

    Returns:
        Per store, the row counts before and after deduplication and the overstated sales amount.
    """
    row_counts = checkpoint(sales.groupBy(SALES.names).agg(count("*").alias("copies")))
    save(row_counts.drop("copies"), output_path)
    duplicate_sales = when(col("copies") > 1, col("weekly_sales") * (col("copies") - 1))
    return row_counts.groupBy("store").agg(
        F.sum("copies").alias("rows_before"),
        count("*").alias("rows_after"),
        zeroifnull(exact_sum(duplicate_sales)).alias("sales_removed"),
    )


def dept_month_table(spark: SparkSession, path: str) -> PeriodTable:
    """Return the table of monthly department totals stored at ``path``."""
    return PeriodTable(spark, path, DEPT_MONTH_TOTALS, by="make_date(year, month, 1)")


def dept_month_totals(sales: DataFrame) -> DataFrame:
    """Compute the exact sales ``total`` per department and calendar month."""
    return (
        sales.filter(all_not_null("dept", "date", "weekly_sales"))
        .groupBy("dept", F.year("date").alias("year"), month("date").alias("month"))
        .agg(F.sum("weekly_sales").alias("total"))
    )


def refresh_dept_months(
    sales: PeriodTable, totals: PeriodTable, lines: DataFrame
) -> DataFrame:
    """Upsert a batch into a month-partitioned sales table and recompute those months' totals.

    Affected months are recomputed rather than adjusted by deltas, which a rerun would double-count.
    If no totals have been stored yet, they are first backfilled from the full sales table.

    Returns:
        The department months that are new or changed, with ``old_total`` and ``new_total``.
    """
    if sales.period is not totals.period:
        raise ValueError(
            f"{sales.path} is partitioned by {sales.period.name}, not by month"
        )
    if not totals.periods():
        totals.overwrite(dept_month_totals(sales.read()))
    months = upsert(sales, latest_sales(lines), SALES_KEY)
    old_totals = totals.read(months).withColumnRenamed("total", "old_total")
    comparison_df = checkpoint(
        dept_month_totals(sales.read(months)).join(old_totals, DEPT_MONTH, "left")
    )
    totals.overwrite_periods(comparison_df)
    return comparison_df.filter(~col("total").eqNullSafe(col("old_total"))).select(
        *DEPT_MONTH,
        col("old_total").cast("double"),
        col("total").cast("double").alias("new_total"),
    )
