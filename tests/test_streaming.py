"""Test streams on real files. Most read one file per batch and replay a batch after a crash."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows_equal
from tests.rows import (
    FEATURES_HEADER,
    SALES_HEADER,
    list_data_files,
    make_feature_line,
    friday,
    hour,
    write_landing_file,
    make_sale_row,
    make_sales_df,
    make_stores_df,
)
from tillbook.models.scoring import train_sales_model
from tillbook.sources.landing import Landing
from tillbook.streaming import boards
from tillbook.streaming.boards import HolidayAverages, StoreWeekTotals, WeeklyTopStore
from tillbook.streaming.monitors import WindowedQualityMonitor, StoreInactivityMonitor
from tillbook.streaming.offers import OfferSales
from tillbook.streaming.scores import SalesScores
from tillbook.streaming.tables import FeaturesUpsert, SalesIngest

DAY = "05/01/2024"


@pytest.fixture
def source(landing):
    return Landing(str(landing), options={"maxFilesPerTrigger": "1"})


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


def run_with_crash_recovery(job):
    """Fail the next batch between write and commit, then restart the job and return its result."""
    original_update = job.update

    def update_then_fail(batch_df, batch_id):
        original_update(batch_df, batch_id)
        raise ConnectionError("lost before the commit")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "update", update_then_fail)
        with pytest.raises(StreamingQueryException, match="lost before the commit"):
            job.catch_up()
    return job.catch_up().result()


def test_distinct_sales_rows_are_ingested_exactly_once(spark, landing, source, folder):
    job = SalesIngest(spark, source, folder)
    assert_rows_equal(job.catch_up().result(), [])
    write_landing_file(
        landing / "a.csv", SALES_HEADER, f"1,1,{DAY},5,", ",,,,", at_hour=9000
    )
    job.catch_up()
    write_landing_file(
        landing / "a year older.csv",
        SALES_HEADER,
        f"1,1,{DAY},5.0,",
        f"1,1,{DAY},6,",
        ",,,,",
    )
    expected = [
        make_sale_row(1, 1, friday(0), 5),
        make_sale_row(1, 1, friday(0), 6),
        make_sale_row(None, None, None, None),
    ]
    assert_rows_equal(
        run_with_crash_recovery(SalesIngest(spark, source, folder)), expected
    )


def test_invalid_header_fails_stream_until_file_is_fixed(
    spark, landing, source, folder
):
    job = SalesIngest(spark, source, folder)
    write_landing_file(
        landing / "a.csv", "Dept,Store,Date,Weekly_Sales,IsHoliday", f"2,1,{DAY},5,"
    )
    with pytest.raises(StreamingQueryException, match="a.csv"):
        job.catch_up()
    write_landing_file(landing / "a.csv", SALES_HEADER, f"1,2,{DAY},5.00,False")
    assert_rows_equal(job.catch_up().result(), [make_sale_row(1, 2, friday(0), 5)])


def test_running_stream_ingests_new_files(spark, landing, source, folder):
    job = SalesIngest(spark, source, folder)
    query = job.follow("100 milliseconds")
    try:
        write_landing_file(landing / ".uploading", SALES_HEADER, f"1,1,{DAY},5,")
        (landing / ".uploading").rename(landing / "a.csv")
        # The first call may return after a directory listing that started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result(), [make_sale_row(1, 1, friday(0), 5)])


def test_running_stream_logs_hidden_file_until_renamed(spark, landing, folder, caplog):
    def rename_and_process(name, new_name):
        (landing / name).rename(landing / new_name)
        for _ in range(2):
            query.processAllAvailable()

    job = SalesIngest(spark, str(landing), folder)
    query = job.follow("100 milliseconds")
    try:
        write_landing_file(landing / "_late.csv", SALES_HEADER, f"2,1,{DAY},7,")
        write_landing_file(landing / ".uploading", SALES_HEADER, f"1,1,{DAY},5,")
        rename_and_process(".uploading", "a.csv")
        rename_and_process("_late.csv", "late.csv")
    finally:
        query.stop()
    assert caplog.text.count("_late.csv") == 1
    assert_rows_equal(
        job.result(),
        [make_sale_row(1, 1, friday(0), 5), make_sale_row(2, 1, friday(0), 7)],
    )


def test_features_upsert_ignores_stale_out_of_order_records(
    spark, landing, source, folder
):
    job = FeaturesUpsert(spark, source, folder)
    write_landing_file(
        landing / "b.csv",
        FEATURES_HEADER,
        *[make_feature_line(n, DAY, cpi=2) for n in (1, 2)],
    )
    job.catch_up()
    write_landing_file(
        landing / "older.csv",
        FEATURES_HEADER,
        make_feature_line(1, DAY, cpi=1),
        at_hour=-1,
    )
    write_landing_file(
        landing / "newer.csv", FEATURES_HEADER, make_feature_line(2, DAY), at_hour=1
    )
    write_landing_file(
        landing / "draft.txt", FEATURES_HEADER, make_feature_line(3, DAY), at_hour=2
    )
    assert_rows_equal(
        run_with_crash_recovery(job).select("store", "cpi"), [(1, 2.0), (2, None)]
    )


@pytest.mark.parametrize(
    "job_class, first, last",
    [
        (
            StoreWeekTotals,
            [(1, friday(0), 2, 11.0, hour(0)), (2, friday(0), 1, 8.0, hour(0))],
            [(1, friday(0), 2, 4.0, hour(2)), (2, friday(0), 2, 8.0, hour(0))],
        ),
        (WeeklyTopStore, [(friday(0), 1, 11.0, 2)], [(friday(0), 2, 8.0, 2)]),
    ],
)
def test_aggregates_apply_corrections_and_ignore_stale_records(
    spark, landing, source, folder, job_class, first, last
):
    job = job_class(spark, source, folder)
    write_landing_file(
        landing / "a.csv",
        SALES_HEADER,
        f"1,1,{DAY},10,",
        f"1,2,{DAY},1,",
        f"2,1,{DAY},8,",
    )
    assert_rows_equal(job.catch_up().result(), first)
    write_landing_file(
        landing / "correction.csv",
        SALES_HEADER,
        f"1,1,{DAY},99,",
        f"1,1,{DAY},0,",
        at_hour=1,
    )
    run_with_crash_recovery(job)
    write_landing_file(
        landing / "stale.csv",
        SALES_HEADER,
        f"1,1,{DAY},50,",
        f"2,2,{DAY},0,",
        at_hour=-1,
    )
    write_landing_file(
        landing / "final.csv",
        SALES_HEADER,
        f"1,1,{DAY},3,",
        f"1,1,{DAY},NA,",
        at_hour=2,
    )
    assert_rows_equal(job.catch_up().result(), last)


def test_long_running_stream_compacts_small_files(
    spark, landing, source, folder, monkeypatch
):
    monkeypatch.setattr(StoreWeekTotals, "batches_per_compaction", 3)
    for amount in range(4):
        write_landing_file(
            landing / f"{amount}.csv",
            SALES_HEADER,
            f"1,1,{DAY},{amount},",
            at_hour=amount,
        )
    totals_df = StoreWeekTotals(spark, source, folder).catch_up().result()
    assert_rows_equal(totals_df, [(1, friday(0), 1, 3.0, hour(3))])
    assert len(list_data_files(f"{folder}/ledger")) == 2


def test_holiday_averages_deduplicate_redelivered_rows(spark, landing, source, folder):
    job = HolidayAverages(
        spark, source, make_stores_df((1, " a", 1), (1, "B", 1)), folder
    )
    write_landing_file(
        landing / "a.csv", SALES_HEADER, f"1,1,{DAY},10,True", f"1,2,{DAY},99,False"
    )
    assert_rows_equal(job.catch_up().result(), [("A", 1, 10.0)])
    write_landing_file(
        landing / "b.csv",
        SALES_HEADER,
        f"1,1,{DAY},10,True",
        "1,1,,20,True",
        f"7,1,{DAY},5,True",
    )
    assert_rows_equal(run_with_crash_recovery(job), [("A", 2, 15.0), (None, 1, 5.0)])


def test_sales_join_offers_within_time_bound_in_either_arrival_order(
    spark, landing, folder
):
    def make_offer_line(store):
        return make_feature_line(store, DAY, markdown1=5)

    job = OfferSales(spark, str(landing / "sales"), str(landing / "features"), folder)
    write_landing_file(landing / "sales" / "early.csv", SALES_HEADER, f"1,1,{DAY},10,")
    write_landing_file(
        landing / "features" / "early.csv",
        FEATURES_HEADER,
        make_offer_line(2),
        make_feature_line(1, DAY),
    )
    assert_rows_equal(job.catch_up().result(), [])
    write_landing_file(
        landing / "sales" / "late.csv",
        SALES_HEADER,
        f"2,,{DAY},,",
        f"1,1,{DAY},4,",
        at_hour=1,
    )
    write_landing_file(
        landing / "features" / "near.csv",
        FEATURES_HEADER,
        make_offer_line(1),
        at_hour=336,
    )
    write_landing_file(
        landing / "features" / "far.csv",
        FEATURES_HEADER,
        make_offer_line(1),
        at_hour=338,
    )
    expected = [
        ("early.csv", 2, "near.csv", 2),
        ("late.csv", 2, "early.csv", 2),
        ("late.csv", 3, "near.csv", 2),
    ]
    assert_rows_equal(
        [row[:4] for row in run_with_crash_recovery(job).collect()], expected
    )


def test_quality_monitor_alerts_above_five_percent_invalid_including_late_data(
    spark, landing, source, folder
):
    job = WindowedQualityMonitor(spark, source, folder)
    write_landing_file(
        landing / "a.csv", SALES_HEADER, *[f"1,1,{DAY},5,"] * 19, ",,,,", at_hour=24
    )
    assert_rows_equal(
        job.catch_up().result(),
        [(hour(start), 20, 1, False) for start in (6, 12, 18, 24)],
    )
    write_landing_file(landing / "b.csv", SALES_HEADER, ",,,,", at_hour=11)
    expected = [
        *[(hour(start), 1, 1, True) for start in (-12, -6, 0)],
        (hour(6), 21, 2, True),
        *[(hour(start), 20, 1, False) for start in (12, 18, 24)],
    ]
    assert_rows_equal(run_with_crash_recovery(job), expected)


def test_late_activity_cancels_or_splits_inactivity_period(spark, landing, folder):
    def write_store_activity(store, at_hour):
        write_landing_file(
            landing / f"{store} {at_hour}.csv",
            SALES_HEADER,
            f"{store},,,,",
            at_hour=at_hour,
        )

    job = StoreInactivityMonitor(spark, str(landing), folder)
    for store, at_hour in [(1, 0), (1, 480), (2, 0), ("unreadable", 720)]:
        write_store_activity(store, at_hour)
    assert_rows_equal(
        job.catch_up().result(), [(1, hour(0), hour(480)), (2, hour(0), None)]
    )
    write_store_activity(1, 240)
    write_store_activity(2, 241)
    assert_rows_equal(
        run_with_crash_recovery(job), [(2, hour(0), hour(241)), (2, hour(241), None)]
    )


def test_totals_are_recomputed_only_for_updated_store(
    spark, landing, folder, monkeypatch
):
    job = WeeklyTopStore(spark, str(landing), folder)
    original_upsert = boards.upsert
    upserted_stores = []

    def capture_stores_and_upsert(table, totals_df, key):
        upserted_stores.extend(row.store for row in totals_df.collect())
        return original_upsert(table, totals_df, key)

    write_landing_file(
        landing / "a.csv",
        SALES_HEADER,
        *[f"{store},1,{DAY},{store}," for store in range(9)],
    )
    job.catch_up()
    monkeypatch.setattr(boards, "upsert", capture_stores_and_upsert)
    write_landing_file(landing / "b.csv", SALES_HEADER, f"8,1,{DAY},0,", at_hour=1)
    assert_rows_equal(job.catch_up().result(), [(friday(0), 7, 7.0, 9)])
    assert upserted_stores == [8]


def test_store_activity_rewrites_only_affected_bucket(spark, landing, folder):
    job = StoreInactivityMonitor(spark, str(landing), folder)
    write_landing_file(
        landing / "a.csv", SALES_HEADER, *[f"{store},,,," for store in range(30)]
    )
    job.catch_up()
    files_before = list_data_files(f"{folder}/spells")
    write_landing_file(landing / "b.csv", SALES_HEADER, "0,,,,", at_hour=300)
    inactivity_periods = [
        (store, hour(0), None if store else hour(300)) for store in range(30)
    ]
    assert_rows_equal(job.catch_up().result(), inactivity_periods)
    assert (
        len(files_before - list_data_files(f"{folder}/spells")) == 1 < len(files_before)
    )


def test_offer_sales_tables_are_partitioned_by_week_and_compacted(
    spark, landing, folder, monkeypatch
):
    monkeypatch.setattr(OfferSales, "batches_per_compaction", 3)
    write_landing_file(
        landing / "features" / "a.csv",
        FEATURES_HEADER,
        make_feature_line(1, DAY, markdown1=5),
    )
    for dept in range(4):
        write_landing_file(
            landing / "sales" / f"{dept}.csv", SALES_HEADER, f"1,{dept},{DAY},5,"
        )
    sales_source = Landing(f"{landing}/sales", options={"maxFilesPerTrigger": "1"})
    assert (
        OfferSales(spark, sales_source, f"{landing}/features", folder)
        .catch_up()
        .result()
        .count()
        == 4
    )
    for table in ("sales_lines", "pairs"):
        files = list_data_files(f"{folder}/{table}")
        assert (len(files), len({file.parent for file in files})) == (2, 1)


def test_scores_reflect_corrections_without_modifying_model(
    spark, landing, folder, tmp_path
):
    model_path = f"{tmp_path}/model"
    constant_sales = [(1, 1, friday(-week), 100) for week in range(1, 30)]
    train_sales_model(
        make_sales_df(*constant_sales, *constant_sales[:5], (1, 2, friday(0), 7)),
        friday(0),
        model_path,
    )
    job = SalesScores(spark, str(landing), model_path, friday(0), folder)
    model_files = list_data_files(model_path)
    write_landing_file(
        landing / "a.csv",
        SALES_HEADER,
        f"1,1,{DAY},900,",
        f"1,2,{DAY},5,",
        "1,1,29/12/2023,1,",
    )
    job.catch_up()
    write_landing_file(landing / "b.csv", SALES_HEADER, f"1,1,{DAY},90,", at_hour=1)
    write_landing_file(landing / "stale.csv", SALES_HEADER, f"1,2,{DAY},6,", at_hour=-1)
    expected = [
        (1, 1, friday(0), 90.0, 100.0, -10.0),
        (1, 2, friday(0), 5.0, None, None),
    ]
    assert_rows_equal(run_with_crash_recovery(job), expected)
    assert list_data_files(model_path) == model_files
