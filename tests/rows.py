"""Helpers for building test rows, DataFrames and files."""

import datetime
import os
from collections.abc import Mapping
from contextlib import AbstractContextManager
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.schemas import (
    FEATURES,
    SALES,
    STORES,
    as_string_schema,
    with_source_metadata,
)
from tillbook.session import changed_settings

SALES_HEADER = "Store,Dept,Date,Weekly_Sales,IsHoliday"
FEATURES_HEADER = ",".join(name.title() for name in FEATURES.names)
STORES_HEADER = "Store,Type,Size"


def friday(week_offset: int) -> datetime.date:
    """Return the Friday ``week_offset`` weeks after 5 January 2024."""
    return datetime.date(2024, 1, 5) + datetime.timedelta(weeks=week_offset)


def hour(hour_offset: float) -> datetime.datetime:
    """Return the timestamp ``hour_offset`` hours after 00:00 on 1 March 2024."""
    return datetime.datetime(2024, 3, 1) + datetime.timedelta(hours=hour_offset)


def make_sale_row(
    store: int | None,
    dept: int | None,
    date: datetime.date | None,
    amount: float | None,
    is_holiday: int | None = 0,
) -> tuple:
    """Build a row of the sales table."""
    return (
        store,
        dept,
        date,
        None if amount is None else Decimal(f"{amount:.2f}"),
        is_holiday,
    )


def make_df(schema: StructType, rows: list[tuple | dict]) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return SparkSession.active().createDataFrame(table, schema)


def make_sales_df(*rows: tuple) -> DataFrame:
    """Build a sales DataFrame from tuples of ``make_sale_row`` arguments."""
    return make_df(SALES, [make_sale_row(*row) for row in rows])


def make_features_df(*rows: tuple) -> DataFrame:
    """Build a features DataFrame from (store, date, measures dict) tuples."""
    records = [
        {"store": store, "date": date, "isholiday": 0} | measures
        for store, date, measures in rows
    ]
    return make_df(FEATURES, records)


def make_stores_df(*rows: tuple) -> DataFrame:
    """Build a stores DataFrame from (store, type, size) tuples."""
    return make_df(STORES, list(rows))


def make_landed_lines_df(*lines: str, table: StructType = SALES) -> DataFrame:
    """Build a raw DataFrame from CSV lines as if read, in order, from a single landing file."""
    rows = [
        ("a.csv", line_no, hour(0), *line.split(","))
        for line_no, line in enumerate(lines, 2)
    ]
    return make_df(with_source_metadata(as_string_schema(table)), rows)


def make_feature_line(store: int, date: str, **measures: object) -> str:
    """Build a features CSV line, filling omitted measures with ``NA``."""
    values = {"store": store, "date": date, "isholiday": "FALSE", **measures}
    return ",".join(str(values.get(name, "NA")) for name in FEATURES.names)


def write_landing_file(path: Path, *lines: str, at_hour: float = 0) -> None:
    """Write a file and set its modification (arrival) time to ``hour(at_hour)`` in UTC."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    arrival_ts = hour(at_hour).replace(tzinfo=datetime.UTC).timestamp()
    os.utime(path, (arrival_ts, arrival_ts))


def list_data_files(directory: Path | str) -> set[Path]:
    """Return the Parquet files under a directory. A rewritten file gets a new name."""
    return set(Path(directory).rglob("*.parquet"))


def override_spark_conf(overrides: Mapping[str, str]) -> AbstractContextManager:
    """Return a context manager that temporarily overrides the active session's configuration."""
    return changed_settings(SparkSession.active(), overrides)
