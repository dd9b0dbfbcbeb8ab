"""Tests for table maintenance: affected partitions, failure recovery and idempotency."""

import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from tests.compare import assert_rows_equal
from tests.rows import (
    list_data_files,
    make_feature_line,
    make_features_df,
    friday,
    make_landed_lines_df,
    make_sale_row,
    make_sales_df,
)
from tillbook.plans import maintenance
from tillbook.schemas import FEATURES, SALES
from tillbook.sources.parquet import WEEK, YEAR, PeriodTable

DECEMBER = friday(-1)
JANUARY = friday(0)
FEBRUARY = friday(4)
EXISTING_ROWS = [
    (1, 1, DECEMBER, 5),
    (1, 1, DECEMBER, 5),
    (1, 1, JANUARY, 6),
    (1, 1, JANUARY, 6),
]


@pytest.fixture
def table(spark, tmp_path):
    sales_table = PeriodTable(spark, f"{tmp_path}/sales", SALES)
    sales_table.overwrite(make_sales_df(*EXISTING_ROWS))
    return sales_table


def assert_table_rows(table, *rows):
    assert_rows_equal(table.read(), [make_sale_row(*row) for row in rows])


def test_append_adds_only_new_rows_and_is_idempotent(table):
    files_before = list_data_files(table.path)
    lines_df = make_landed_lines_df(
        "1,1,05/01/2024,6.0,False", "1,1,05/01/2024,7,False", "1,1,,7,", "1,1,,7,"
    )
    new_rows = [(1, 1, JANUARY, 7), (1, 1, None, 7)]
    assert_rows_equal(
        maintenance.append_new_sales(table, lines_df),
        [make_sale_row(*row) for row in new_rows],
    )
    assert_rows_equal(maintenance.append_new_sales(table, lines_df), [])
    assert_table_rows(table, *EXISTING_ROWS, *new_rows)
    assert files_before < list_data_files(table.path)


def test_append_rerun_excludes_uncommitted_files_from_killed_job(table):
    stale_task_dir = f"{table.path}/_temporary/0/task_202403010000_0001_m_000000"
    make_sales_df((1, 1, JANUARY, 7)).write.parquet(
        f"{stale_task_dir}/year_month=202401"
    )
    maintenance.append_new_sales(table, make_landed_lines_df("1,1,05/01/2024,7,"))
    assert_table_rows(table, *EXISTING_ROWS, (1, 1, JANUARY, 7))


def test_upsert_rewrites_only_affected_partitions_and_quarantines_invalid_lines(
    spark, table, tmp_path
):
    december_files = list_data_files(f"{table.path}/year_month=202312")
    lines_df = make_landed_lines_df(
        "1,1,05/01/2024,7,", "1,1,05/01/2024,8,", "1,1,02/02/2024,9,", "1,1,,1,"
    )
    for _ in range(2):
        maintenance.upsert_sales(table, lines_df, f"{tmp_path}/aside")
        assert_table_rows(
            table, *EXISTING_ROWS[:2], (1, 1, JANUARY, 8), (1, 1, FEBRUARY, 9)
        )
    assert list_data_files(f"{table.path}/year_month=202312") == december_files != set()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/aside").select("line_no", "reasons"),
        [(5, "date")],
    )


def test_feature_upsert_replaces_entire_row(spark, tmp_path):
    table = PeriodTable(spark, f"{tmp_path}/features", FEATURES)
    table.overwrite(
        make_features_df((1, JANUARY, {"cpi": 200.0}), (2, JANUARY, {"cpi": 210.0}))
    )
    updates_df = make_landed_lines_df(
        make_feature_line(1, "05/01/2024", fuel_price=3), table=FEATURES
    )
    maintenance.upsert_features(table, updates_df)
    expected = [(1, 3.0, None), (2, None, 210.0)]
    assert_rows_equal(table.read().select("store", "fuel_price", "cpi"), expected)


def test_failed_rewrite_leaves_table_unchanged(spark, table):
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.rewrite(
            [202401], lambda df: df.withColumn("dept", raise_error("disk full"))
        )
    table.rewrite([202312], lambda df: df)
    assert_table_rows(table, *EXISTING_ROWS)
    assert spark.read.parquet(table.path).count() == len(EXISTING_ROWS)


def test_interrupted_partition_swap_reads_consistently_and_is_completed_once(
    table, monkeypatch
):
    def fail_mid_write(self, *_, **options):
        for file in list_data_files(f"{self.path}/year_month=202401"):
            file.unlink()
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PeriodTable, "_write", fail_mid_write)
        table.rewrite([202401], lambda df: df.distinct())
    assert_table_rows(table, *EXISTING_ROWS[:3])
    assert_rows_equal(
        table.read([202312]), [make_sale_row(*row) for row in EXISTING_ROWS[:2]]
    )
    maintenance.append_new_sales(
        table, make_landed_lines_df("1,1,05/01/2024,6,", "1,1,05/01/2024,7,")
    )
    table.rewrite([202312], lambda df: df)
    assert_table_rows(table, *EXISTING_ROWS[:3], (1, 1, JANUARY, 7))


def test_rebuild_year_preserves_files_in_other_partitions(spark, tmp_path):
    table = PeriodTable(spark, f"{tmp_path}/sales", SALES, YEAR)
    table.overwrite(make_sales_df(*EXISTING_ROWS, (1, 1, None, 1)))
    other_files = list_data_files(table.path) - list_data_files(
        f"{table.path}/year=2024"
    )
    maintenance.rebuild_year(
        table, make_landed_lines_df("2,2,02/02/2024,9,", "2,2,29/12/2023,9,"), 2024
    )
    assert_table_rows(table, *EXISTING_ROWS[:3], (1, 1, None, 1), (2, 2, FEBRUARY, 9))
    assert other_files < list_data_files(table.path)


def test_append_rejects_mismatched_partition_column(spark, table):
    with pytest.raises(ValueError, match="not partitioned by year_week"):
        maintenance.append_new_sales(
            PeriodTable(spark, table.path, SALES, WEEK), make_landed_lines_df(",,,,")
        )


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(ValueError, match="notes.txt"):
        PeriodTable(spark, str(tmp_path), SALES).overwrite(
            make_sales_df(*EXISTING_ROWS)
        )
    assert (tmp_path / "notes.txt").exists()


def test_week_spanning_year_boundary_maps_to_one_partition(spark, tmp_path):
    days = [datetime.date(2020, 12, 31), datetime.date(2021, 1, 1)]
    sales_df = make_sales_df(*[(1, 1, day, 1) for day in days])
    assert PeriodTable(spark, str(tmp_path), SALES, WEEK).periods_of(sales_df) == [
        202053
    ]


def test_compaction_merges_only_fragmented_partitions(table):
    maintenance.append_new_sales(table, make_landed_lines_df("1,1,05/01/2024,7,"))
    assert maintenance.compact(table) == [202401]
    assert len(list_data_files(table.path)) == 2
    assert maintenance.compact(table) == []
    assert_table_rows(table, *EXISTING_ROWS, (1, 1, JANUARY, 7))


def test_compaction_respects_target_file_count_per_partition(table):
    new_rows = [(store, 1, day, 1) for store in range(4) for day in (JANUARY, None)]
    for offset in range(0, len(new_rows), 2):
        maintenance.append_missing(table, make_sales_df(*new_rows[offset : offset + 2]))
    usage_before = table.usage()
    assert set(maintenance.compact(table, usage_before[202401].size // 2 + 1)) == {
        202401,
        None,
    }
    assert all(n_files <= 2 for n_files, _ in table.usage().values())
    assert_table_rows(table, *EXISTING_ROWS, *new_rows)


def test_compaction_uses_one_task_per_partition_without_shuffle(spark, table):
    new_rows = [(2, 1, DECEMBER, 1), (2, 1, JANUARY, 1)]
    maintenance.append_missing(table, make_sales_df(*new_rows))
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    maintenance.compact(table)
    compaction_job_ids = set(tracker.getJobIdsForGroup()) - job_ids_before
    assert {
        len(tracker.getJobInfo(job_id).stageIds) for job_id in compaction_job_ids
    } == {1}
    write_task_ids = sorted(
        int(file.name.split("-")[1]) for file in list_data_files(table.path)
    )
    assert write_task_ids == [0, 1]
    assert_table_rows(table, *EXISTING_ROWS, *new_rows)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch
):
    def fail_mid_write(self, *_, **options):
        min(list_data_files(f"{self.path}/year_month=202401")).unlink()
        raise ConnectionError

    new_rows = [(2, 1, JANUARY, 1), (2, 1, None, 1), (3, 1, None, 1)]
    for row in new_rows:
        maintenance.append_missing(table, make_sales_df(row))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PeriodTable, "_write", fail_mid_write)
        maintenance.compact(table)
    assert_table_rows(table, *EXISTING_ROWS, *new_rows)
    maintenance.compact(table)
    assert [n_files for n_files, _ in table.usage().values()] == [1, 1, 1]
    on_disk_df = spark.read.parquet(table.path).select(SALES.names)
    assert_rows_equal(
        on_disk_df, [make_sale_row(*row) for row in EXISTING_ROWS + new_rows]
    )


def test_monthly_totals_refresh_is_incremental_and_idempotent(spark, table, tmp_path):
    totals_table = maintenance.dept_month_table(spark, f"{tmp_path}/totals")
    lines_df = make_landed_lines_df("1,1,05/01/2024,7,", "1,2,02/02/2024,9,")
    changes_df = maintenance.refresh_dept_months(table, totals_table, lines_df)
    assert_rows_equal(changes_df, [(1, 2024, 1, 12.0, 7.0), (2, 2024, 2, None, 9.0)])

    december_files = list_data_files(f"{totals_table.path}/year_month=202312")
    assert_rows_equal(
        maintenance.refresh_dept_months(table, totals_table, lines_df), []
    )
    assert (
        list_data_files(f"{totals_table.path}/year_month=202312")
        == december_files
        != set()
    )
    assert_rows_equal(
        totals_table.read(), maintenance.dept_month_totals(table.read()).collect()
    )


def test_duplicate_load_repair_is_idempotent(spark, tmp_path):
    first_report_df = maintenance.repair_duplicate_loads(
        make_sales_df(*EXISTING_ROWS), f"{tmp_path}/once"
    )
    assert_rows_equal(first_report_df, [(1, 4, 2, 11.0)])
    repaired_df = spark.read.parquet(f"{tmp_path}/once")
    assert_rows_equal(
        maintenance.repair_duplicate_loads(repaired_df, f"{tmp_path}/twice"),
        [(1, 2, 2, 0.0)],
    )
