"""Tests for jobs that read directories of files. All malformed files are synthetic."""

import pytest

from tests.compare import assert_rows_equal
from tests.rows import (
    SALES_HEADER,
    hour,
    write_landing_file,
    override_spark_conf,
)
from tillbook.quality.files import sales_file_audit
from tillbook.schemas import SALES
from tillbook.sources import textfiles
from tillbook.sources.hidden import FileTree, HiddenFilesError
from tillbook.sources.landing import Landing
from tillbook.sources.textfiles import read_files, read_lines


def read_csv_lines(directory):
    return [
        line
        for file in directory.glob("*.csv")
        for line in file.read_text().splitlines()
    ]


def test_lines_include_file_name_line_number_and_arrival_time_in_any_time_zone(
    spark, landing
):
    write_landing_file(
        landing / "north" / "a b+c.csv", SALES_HEADER, "1,,,,", "2,,,,", at_hour=5
    )
    write_landing_file(landing / "south" / "a b+c.csv", SALES_HEADER, "3,,,,")
    source = Landing(str(landing))
    with override_spark_conf({"spark.sql.session.timeZone": "Asia/Kolkata"}):
        lines_df = source.numbered(source.read(spark, SALES))
    expected = [
        ("north/a b+c.csv", 2, hour(5), "1"),
        ("north/a b+c.csv", 3, hour(5), "2"),
        ("south/a b+c.csv", 2, hour(0), "3"),
    ]
    assert_rows_equal(
        lines_df.select("file_name", "line_no", "arrived_at", "store"), expected
    )


def test_line_numbers_are_consecutive_across_input_splits(spark, landing):
    line_numbers = range(1, 3001)
    write_landing_file(landing / "long.csv", *map(str, line_numbers))
    with override_spark_conf({"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, FileTree(spark, str(landing)))
    assert_rows_equal(
        lines_df.select("line_no", "line"),
        [(line_no, str(line_no)) for line_no in line_numbers],
    )


@pytest.fixture
def backfill(landing):
    standard_lines = [
        "\N{ZERO WIDTH NO-BREAK SPACE}" + SALES_HEADER,
        "1,2,05/01/2024,3,True",
    ]
    write_landing_file(landing / "june" / "a.csv", *standard_lines, at_hour=1)
    write_landing_file(landing / "july" / "a.csv", *standard_lines, at_hour=2)
    reordered_lines = [
        " WEEKLY_SALES ,Remark,Date,Dept,Store\r",
        '4,"a, b",12/01/2024,2,1\r',
        "5,cut",
    ]
    write_landing_file(landing / "b.csv", "", *reordered_lines)
    write_landing_file(
        landing / "semicolons.csv",
        SALES_HEADER.replace(",", ";"),
        "1;2;05/01/2024;6;True",
    )
    write_landing_file(landing / "nothing.csv")
    write_landing_file(landing / "note.txt", SALES_HEADER, "1,2,05/01/2024,7,True")
    return str(landing)


def test_file_audit_lists_every_file(spark, backfill):
    expected = [
        ("june/a.csv", "standard", 1, 0, None),
        ("july/a.csv", "standard", 1, 0, "june/a.csv"),
        ("b.csv", "other_layout", 2, 1, None),
        ("semicolons.csv", "bad_header", 1, 0, None),
        ("nothing.csv", "empty", 0, 0, None),
        ("note.txt", "not_csv", 1, 0, None),
    ]
    assert_rows_equal(sales_file_audit(read_files(spark, backfill)), expected)


@pytest.fixture
def hidden(tmp_path):
    """Create a directory with four data files (three hidden), marker files and an incomplete upload."""
    directory = tmp_path / "week 7"
    for store, name in enumerate(
        ["a.csv", "_b.csv", "_retry/c.csv", "north/far/.d.csv"], 1
    ):
        write_landing_file(
            directory / name, SALES_HEADER, f"{store},1,05/01/2024,5,", at_hour=store
        )
    for name in [
        "_temporary/0/e.csv",
        "_retry/_temporary/e.csv",
        "_SUCCESS",
        "north/.upload",
    ]:
        write_landing_file(directory / name, SALES_HEADER, "9,1,05/01/2024,5,")
    return str(directory)


def test_stream_raises_on_hidden_data_files(spark, hidden):
    with pytest.raises(HiddenFilesError, match="_retry/c.csv"):
        Landing(hidden).stream(spark, SALES)


def test_whole_file_and_split_reads_return_same_lines(spark, landing, monkeypatch):
    bom = b"\xef\xbb\xbf"
    large_content = "\n".join(map(str, range(3000))).encode()
    contents = [
        b"",
        b"\n",
        bom,
        bom + b"a\r\n\r\nb\r",
        b"a\rb\n\n",
        b"\xe2\x80\n\0\n",
        large_content,
    ]
    for index, content in enumerate(contents):
        (landing / f"{index} +.csv").write_bytes(content)
    results = []
    for threshold in (0, 100, 100_000):
        monkeypatch.setattr(textfiles, "_SMALL_FILE_BYTES", threshold)
        with override_spark_conf({"spark.sql.files.maxPartitionBytes": "1000"}):
            results.append(
                sorted(read_lines(spark, FileTree(spark, str(landing))).collect())
            )
    assert len(results[0]) == 3008
    assert results[0] == results[1] == results[2]
