"""Test parsing of raw landing text. The malformed values are synthetic."""

import csv
import datetime
import io
from decimal import Decimal

import pytest
from hypothesis import settings
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from tests.compare import assert_rows_equal
from tests.rows import (
    make_df,
    friday,
    hour,
    make_landed_lines_df,
    make_sale_row,
    override_spark_conf,
)
from tillbook.functions import dates, parsing
from tillbook.operators.cleaning import distinct_sales, latest_sales, latest_stores
from tillbook.schemas import (
    SALES,
    STORES,
    as_string_schema,
    schema_of,
    with_source_metadata,
)

FULL_WIDTH_SEVEN = "\N{FULLWIDTH DIGIT SEVEN}"
UNPARSEABLE_CASES = dict.fromkeys(
    [None, "", " ", "NA", "7\n", "\t7", FULL_WIDTH_SEVEN, "7 7"]
)
CASES = {
    parsing.identifier: {
        " 007 ": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "7.0": None,
        "-7": None,
    },
    parsing.floor_area: {"0": 0, "9" * 9: 10**9 - 1, "1" * 10: None, "1,000": None},
    parsing.day: {
        " 29/02/2000": datetime.date(2000, 2, 29),
        "01/01/0001": datetime.date(1, 1, 1),
        "29/02/1900": None,
        "31/04/2024": None,
        "2/2/2024": None,
        "02/02/24": None,
        "2024-02-02": None,
    },
    parsing.amount: {
        "10.5": Decimal("10.50"),
        "10.505": Decimal("10.51"),
        "-10.505": Decimal("-10.51"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "9" * 15 + ".999": Decimal(10**15),
        "9" * 16: None,
        "1E3": None,
        ".5": None,
        "(5)": None,
    },
    parsing.measure: {
        "-3.25": -3.25,
        "NaN": None,
        "Infinity": None,
        "3,5": None,
        "1d": None,
    },
    parsing.digit_flag: {"0": 0, " 1": 1, "2": None, "01": None},
}


def apply_parser(parser, texts):
    df = make_df(schema_of(text=StringType()), [(text,) for text in texts])
    return [value for (value,) in df.select(parser(col("text"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser", CASES, ids=lambda parser: parser.__name__)
def test_parsers_accept_only_well_formed_values(parser, ansi):
    cases = CASES[parser] | UNPARSEABLE_CASES
    with override_spark_conf({"spark.sql.ansi.enabled": ansi}):
        assert apply_parser(parser, cases) == list(cases.values())


def test_word_flag_is_set_only_for_true_literal():
    texts = ["TRUE", "True", " true ", "FALSE", "1", "Y", "true\n", None]
    assert apply_parser(parsing.word_flag, texts) == [1, 1, 1, 0, 0, 0, 0, 0]


def test_store_type_is_trimmed_and_uppercased():
    assert apply_parser(parsing.store_type, [" b ", "A", "  ", None]) == [
        "B",
        "A",
        None,
        None,
    ]


def test_is_leap_year_handles_century_years():
    years = ["1900", "2000", "2023", "2024"]
    actual = apply_parser(lambda year: dates.is_leap_year(year.cast("int")), years)
    assert actual == [False, True, False, True]


def test_dates_round_to_nearest_friday():
    days = [str(friday(0) + datetime.timedelta(offset)) for offset in range(-4, 5)]
    actual = apply_parser(lambda text: dates.nearest_friday(text.cast("date")), days)
    assert actual == [friday(-1), *[friday(0)] * 7, friday(1)]


def test_distinct_sales_deduplicates_after_parsing():
    lines_df = make_landed_lines_df(
        "7,1,05/01/2024,10.5,True", "007,1,05/01/2024,10.50,TRUE", "x,,,,", ",y,,,"
    )
    expected = [
        make_sale_row(7, 1, friday(0), 10.5, 1),
        make_sale_row(None, None, None, None),
    ]
    assert_rows_equal(distinct_sales(lines_df), expected)


def test_latest_sales_orders_by_arrival_then_file_then_line_number():
    source_metadata = [
        ("z.csv", 99, hour(0)),
        ("a.csv", 99, hour(1)),
        ("b.csv", 9, hour(1)),
    ]
    rows = [
        (*metadata, "1", "1", "05/01/2024", "1", "") for metadata in source_metadata
    ]
    rows.append(("b.csv", 10, hour(1), "1", "1", "05/01/2024", "2", ""))
    rows.append(("b.csv", 11, hour(1), "1", "1", "05/01/2024", "unreadable", ""))
    latest_df = latest_sales(
        make_df(with_source_metadata(as_string_schema(SALES)), rows)
    )
    assert_rows_equal(
        latest_df.select(SALES.names), [make_sale_row(1, 1, friday(0), 2)]
    )


def test_latest_stores_keeps_latest_record_including_nulls():
    lines_df = make_landed_lines_df("7,A,100", "007, b ,", "x,C,1", table=STORES)
    assert_rows_equal(latest_stores(lines_df), [(7, "B", None)])
