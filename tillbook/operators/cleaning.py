"""Parse raw text lines into typed rows and deduplicate them.

The ``parse_`` functions cast the value columns in place, preserving all rows and other columns.
Deduplication then takes one of two forms: the ``distinct_`` functions drop exact duplicates, and
the ``latest_`` functions keep the most recently delivered record per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, max_by, nullif, struct, when
from pyspark.sql.types import StructType

from tillbook.functions import parsing
from tillbook.functions.measures import finite_or_null
from tillbook.schemas import (
    FEATURES,
    MEASURES,
    EMPTY_SCHEMA,
    SALES,
    SALES_KEY,
    STORE_WEEK_KEY,
    STORES,
)

# A sales record is invalid if any of these is null.
REQUIRED_SALES_COLUMNS = [*SALES_KEY, "weekly_sales"]


def typed_sales_columns() -> dict[str, Column]:
    """Return the parsing expression for each raw sales column."""
    return {
        "store": parsing.identifier(col("store")),
        "dept": parsing.identifier(col("dept")),
        "date": parsing.day(col("date")),
        "weekly_sales": parsing.amount(col("weekly_sales")),
        "isholiday": parsing.word_flag(col("isholiday")),
    }


def invalid_sales_columns() -> Column:
    """Return the comma-separated names of required columns that parse to null; empty if none."""
    parsed = typed_sales_columns()
    return concat_ws(
        ",", *[when(parsed[c].isNull(), c) for c in REQUIRED_SALES_COLUMNS]
    )


def parse_sales(raw_df: DataFrame) -> DataFrame:
    """Parse raw sales lines; invalid values become null."""
    return raw_df.withColumns(typed_sales_columns())


def parse_processed_sales(df: DataFrame) -> DataFrame:
    """Parse lines from processed sales files, which have ISO dates and 1/0 flags."""
    overrides = {
        "date": parsing.day(col("date"), parsing.ISO_DATE_FORMAT),
        "isholiday": parsing.digit_flag(col("isholiday")),
    }
    return df.withColumns(typed_sales_columns() | overrides)


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their ``schema`` types; empty or invalid values become null."""
    return df.withColumns(
        {
            name: nullif(name, lit("")).try_cast(schema[name].dataType)
            for name in schema.names
        }
    )


def filter_csv_lines(df: DataFrame) -> DataFrame:
    """Keep only lines from ``*.csv`` files; upstream senders use other extensions for drafts."""
    return df.filter(col("file_name").endswith(".csv"))


def parse_features(raw_df: DataFrame) -> DataFrame:
    """Parse raw feature lines, excluding draft files; invalid values become null."""
    return filter_csv_lines(raw_df).withColumns(
        {
            "store": parsing.identifier(col("store")),
            "date": parsing.day(col("date")),
            **{name: parsing.measure(col(name)) for name in MEASURES},
            "isholiday": parsing.word_flag(col("isholiday")),
        }
    )


def parse_stores(raw_df: DataFrame) -> DataFrame:
    """Parse raw store master lines; invalid values become null."""
    return raw_df.withColumns(
        {
            "store": parsing.identifier(col("store")),
            "type": parsing.store_type(col("type")),
            "size": parsing.floor_area(col("size")),
        }
    )


def nullify_non_finite_measures(features: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null in typed feature rows."""
    return features.withColumns({name: finite_or_null(name) for name in MEASURES})


def distinct_sales(
    raw_df: DataFrame, extra_schema: StructType = EMPTY_SCHEMA
) -> DataFrame:
    """Drop duplicate sales rows after parsing, so ``10.5`` and ``10.50`` compare equal."""
    return (
        cast_columns(parse_sales(raw_df), extra_schema)
        .select(*SALES.names, *extra_schema.names)
        .distinct()
    )


def distinct_features(
    raw_df: DataFrame, extra_schema: StructType = EMPTY_SCHEMA
) -> DataFrame:
    """Drop duplicate feature rows after parsing."""
    parsed_df = cast_columns(parse_features(raw_df), extra_schema)
    return parsed_df.select(*FEATURES.names, *extra_schema.names).distinct()


def arrival_order() -> Column:
    """Return the sort key for recency: arrival time, then file name, then line number."""
    return struct("arrived_at", "file_name", "line_no")


def latest_lines(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, with all its columns.

    Uses an aggregation rather than a window so that duplicate keys are reduced before the shuffle.
    """
    payload = struct(*[name for name in df.columns if name not in key])
    latest = max_by(payload, arrival_order()).alias("newest")
    return df.groupBy(*key).agg(latest).select(*key, "newest.*").select(df.columns)


def latest_sales(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid sales record per store, department and week, with source metadata."""
    return latest_parsed_sales(parse_sales(raw_df))


def latest_parsed_sales(parsed_df: DataFrame) -> DataFrame:
    """Like ``latest_sales``, but for rows already parsed by ``parse_sales``."""
    return latest_lines(parsed_df.dropna(subset=REQUIRED_SALES_COLUMNS), SALES_KEY)


def latest_features(raw_df: DataFrame) -> DataFrame:
    """Return the latest feature record per store and week, with source metadata."""
    return latest_lines(
        parse_features(raw_df).dropna(subset=STORE_WEEK_KEY), STORE_WEEK_KEY
    )


def latest_stores(raw_df: DataFrame) -> DataFrame:
    """Return the latest master record per store; nulls are not filled from older records."""
    return latest_lines(parse_stores(raw_df).dropna(subset="store"), ["store"]).select(
        STORES.names
    )
