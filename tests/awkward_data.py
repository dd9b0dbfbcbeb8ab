"""Generate a test dataset of edge-case rows. All values are synthetic.

Values are sampled from short lists, so ties, duplicate keys and boundary values are common. The
sales table is skewed: one duplicated row makes up a third of it.
"""

import datetime
import math
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.schemas import as_string_schema, with_source_metadata

STORE_IDS = [1, 2, 3, 4, 5, 6, 7, -8, 0, 10**17]
FRIDAYS = [
    datetime.date(2022, 3, 4) + datetime.timedelta(weeks=week) for week in range(104)
]
EDGE_CASE_DATES = [
    None,
    datetime.date.min,
    datetime.date.max,
    datetime.date(1900, 1, 1),
    datetime.date(2000, 1, 1),
    datetime.date(2023, 4, 8),
    datetime.date(2023, 4, 15),
    datetime.date(2023, 12, 31),
    datetime.date(2100, 4, 2),
]
AMOUNTS = ["100.00", "100.00", "100.01", "110.50", "120.00", "90.25"]
EDGE_CASE_AMOUNTS = [None, None, "0.00", "-100.00", "-0.01", "5000.00", "123456789.99"]
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
STORE_TYPE_VALUES = [
    "A",
    "B",
    "B",
    "C",
    "b",
    " B",
    "B ",
    "",
    " ",
    None,
    "\uff22",
    "\U0001d400",
]

MALFORMED_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "n/a",
    '"',
    "a,b",
    "1\n",
    "\t1",
    "\u00a01",
    "\uff17",
    "\\",
]
BAD_IDS = ["007", " 2 ", "7.0", "#7", "+7", "-7", "1e1", "9" * 18, "9" * 19]
BAD_DATES = [
    "31/02/2024",
    "2/2/2024",
    "2024-02-02",
    "02/02/24",
    "29/02/1900",
    "01/01/0000",
]
EXTREME_DATES = ["02/02/0024", "01/01/0001", "31/12/9999"]
BAD_NUMBERS = [
    "10.505",
    "-10.505",
    "-0.004",
    ".5",
    "5.",
    "1,5",
    "1E3",
    "NaN",
    "9" * 16,
    " 3 ",
]
BOOLEAN_STRINGS = ["True", "TRUE", " true ", "False", "False", "1", "Y", None]
HEADERS = [
    "Store,Dept,Date,Weekly_Sales,IsHoliday",
    "\ufeffStore,Dept,Date,Weekly_Sales,IsHoliday",
    ' WEEKLY_SALES ,"Date",dept,Store',
    "Store,Dept,Date,Weekly_Sales,IsHoliday,Remark",
    "Store,Dept,Date,Weekly_Sales,store",
    "Store;Dept;Date;Weekly_Sales;IsHoliday",
    "Store,Dept,Date",
]


def write(output_dir: Path, with_rows: bool = True) -> str:
    """Write all tables to ``output_dir`` as Parquet and return its path."""
    rng = Random(7)
    tables = {
        "sales_data": (schemas.SALES, _generate_sales(rng)),
        "features_data": (schemas.FEATURES, _features(rng)),
        "store_data": (schemas.STORES, _generate_stores(rng)),
        "sales_raw": (
            with_source_metadata(as_string_schema(schemas.SALES)),
            _lines(rng, schemas.SALES, 900),
        ),
        "features_raw": (
            with_source_metadata(as_string_schema(schemas.FEATURES)),
            _lines(rng, schemas.FEATURES, 200),
        ),
        "store_raw": (
            with_source_metadata(as_string_schema(schemas.STORES)),
            _lines(rng, schemas.STORES, 150),
        ),
        "sales_files": (schemas.LANDED_FILES, _generate_sales_files(rng)),
        "processed_files": (schemas.PROCESSED_FILES, _generate_processed_files(rng)),
    }
    for name, (schema, rows) in tables.items():
        records = [dict(zip(schema.names, row)) for row in rows if with_rows]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _weighted_choice(
    rng: Random, common: list, rare: list, rare_prob: float = 0.08
) -> object:
    return rng.choice(rare if rng.random() < rare_prob else common)


def _generate_sales(rng: Random) -> list[tuple]:
    rows = []
    for store in [*STORE_IDS, None]:
        for dept in [1, 2, 3, rng.randint(4, 9), None]:
            for week, date in enumerate(FRIDAYS + EDGE_CASE_DATES):
                for _ in range(_weighted_choice(rng, [1], [0, 0, 2], 0.2)):
                    amount = _weighted_choice(rng, AMOUNTS, EDGE_CASE_AMOUNTS)
                    is_holiday = _weighted_choice(
                        rng, [int(week % 26 in (0, 4, 5))], [0, 1]
                    )
                    rows.append(
                        (store, dept, date, amount and Decimal(amount), is_holiday)
                    )
    rows += [
        (11, dept, date, Decimal("33.33"), 0) for dept in (20, 21) for date in FRIDAYS
    ]
    rows += [(12, 1, date, None, 1) for date in FRIDAYS[50:60]]
    rows += [(13, 22, date, Decimal("-5.00"), 0) for date in FRIDAYS[-30:]]
    rows += [(1, 1, FRIDAYS[-2], Decimal("0.01"), 0)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _features(rng: Random) -> list[tuple]:
    rows = []
    for store in [*STORE_IDS[:-1], 11, 12, 99, None]:
        for week, date in enumerate(FRIDAYS + EDGE_CASE_DATES):
            for _ in range(_weighted_choice(rng, [1], [0, 2, 3], 0.2)):
                choices = [
                    [30.0, 55.5, 80.0],
                    [3.0] if store == 2 else [2.5, 3.0, 3.5],
                    *[[None] * 9 + [0.0, 5.0, -5.0, 800.0]] * 5,
                    [0.0, 130.0, 210.5, -1.0],
                    [7.0, 8.0, 8.1, 14.3],
                ]
                measures = [
                    _weighted_choice(rng, common, NULL_AND_NON_FINITE_VALUES)
                    for common in choices
                ]
                is_holiday = _weighted_choice(rng, [int(week % 26 == 0)], [0, 1], 0.6)
                rows.append((store, date, *measures, is_holiday))
    return rows


def _generate_stores(rng: Random) -> list[tuple]:
    sizes = [None, 0, -1, 100, 100, 200]
    rows = [
        (store, rng.choice(STORE_TYPE_VALUES), rng.choice(sizes))
        for store in [*STORE_IDS[2:], 11, 77, None]
        for _ in range(rng.randint(1, 3))
    ]
    return [*rows, (1, "B", 100), (1, "B", 100), (12, "B", 100)]


def _generate_field_value(
    rng: Random, column: str, date_format: str = "%d/%m/%Y"
) -> str | None:
    if column in ("store", "dept"):
        return _weighted_choice(
            rng, ["1", "1", "2", "3", "4", "40"], BAD_IDS + MALFORMED_STRINGS
        )
    if column == "date":
        days = [
            *FRIDAYS[-3:],
            FRIDAYS[-12],
            datetime.date(2024, 2, 29),
            datetime.date(2101, 1, 1),
        ]
        valid_dates = [day.strftime(date_format) for day in days]
        return _weighted_choice(
            rng, valid_dates, BAD_DATES + EXTREME_DATES + MALFORMED_STRINGS
        )
    if column == "isholiday":
        return rng.choice(BOOLEAN_STRINGS)
    if column == "type":
        return rng.choice(STORE_TYPE_VALUES)
    if column == "size":
        return _weighted_choice(rng, ["100", "100", "200"], BAD_IDS + MALFORMED_STRINGS)
    return _weighted_choice(
        rng, [*AMOUNTS, "110.5", "-120", "NA"], BAD_NUMBERS + MALFORMED_STRINGS, 0.15
    )


def _generate_arrival_time(rng: Random) -> datetime.datetime:
    """Return a timestamp in two-day steps, so gaps of exactly or nearly 10 and 14 days occur."""
    offset = datetime.timedelta(
        2 * rng.randrange(90), microseconds=rng.choice([0, 0, 1])
    )
    return datetime.datetime(2023, 11, 3) + offset


def _lines(rng: Random, schema: StructType, count: int) -> list[tuple]:
    extensions = [
        _weighted_choice(rng, [".csv"], [".CSV", ".csv.bak"]) for _ in range(50)
    ]
    files = [
        (f"file {index}{ext}", _generate_arrival_time(rng))
        for index, ext in enumerate(extensions)
    ]
    rows = []
    for line_no in range(2, count):
        name, arrived_at = rng.choice(files)
        rows.append(
            (
                name,
                line_no,
                arrived_at,
                *[_generate_field_value(rng, c) for c in schema.names],
            )
        )
    return rows


def _generate_csv(rng: Random, header: str, date_format: str) -> str:
    lines = [header]
    for _ in range(rng.randrange(8)):
        columns = [name.strip(' "\ufeff').lower() for name in header.split(",")]
        values = [
            _generate_field_value(rng, name, date_format) or "" for name in columns
        ]
        quoted = ['"' + value.replace('"', '""') + '"' for value in values]
        line = ",".join(
            quoted if '"' in "".join(values) or rng.random() < 0.3 else values
        )
        lines.append(_weighted_choice(rng, [line], ["", " ", f"{line},"]))
    newline = rng.choice(["\n", "\r\n"])
    return (
        _weighted_choice(rng, [""], [newline])
        + newline.join(lines)
        + rng.choice(["", newline])
    )


def _path(rng: Random, roots: list[str], index: int) -> str:
    name = _weighted_choice(
        rng, ["part.csv"], ["a b+c%20.csv", "part.CSV", "part.csv.tmp"], 0.3
    )
    return f"{rng.choice(roots)}/{index}/{name}"


def _generate_sales_files(rng: Random) -> list[tuple]:
    contents = [_generate_csv(rng, header, "%d/%m/%Y") for header in HEADERS * 6]
    contents += [*contents[:6], "", "", "\n\r\n", "\ufeff"]
    return [
        (
            _path(rng, ["backfill", "backfill/year=2020"], index),
            _generate_arrival_time(rng),
            content,
        )
        for index, content in enumerate(contents)
    ]


def _generate_processed_files(rng: Random) -> list[tuple]:
    contents = [_generate_csv(rng, HEADERS[0], "%Y-%m-%d") for _ in range(40)]
    roots = ["processed", "processed", "processed/retry", "processed_old"]
    return [
        (_path(rng, roots, index), content)
        for index, content in enumerate([*contents, *contents[:3], ""])
    ]
