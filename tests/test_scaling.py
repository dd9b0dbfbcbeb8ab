"""Test the physical plan properties that queries need to scale on a large cluster."""

import datetime
import re
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, localtimestamp, spark_partition_id

from tests.compare import assert_rows_equal
from tests.rows import (
    make_features_df,
    make_df,
    friday,
    write_landing_file,
    make_landed_lines_df,
    make_sale_row,
    make_sales_df,
    override_spark_conf,
    make_stores_df,
)
from tillbook.analyses import reports, trends
from tillbook.cli.results import QUERIES
from tillbook.models import demand, planning, stock
from tillbook.operators import weekly
from tillbook.operators.joins import cogroup_in_shards, join_lookup, join_stored_lookup
from tillbook.operators.weekly import sum_sales_by
from tillbook.plans.maintenance import upsert_sales
from tillbook.quality.tables import quality_report
from tillbook.schemas import SALES
from tillbook.sources import filesystem
from tillbook.sources.hidden import FileTree
from tillbook.sources.parquet import PeriodTable
from tillbook.sources.textfiles import list_files, read_lines
from tillbook.streaming.offers import join_sales_to_offers
from tillbook.workspace import checkpoint, shared_folder

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def get_physical_plan(df):
    with override_spark_conf({"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df)


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("holiday_avg_by_store", "EqualTo(isholiday,1)"),
        ("type_b_april_visits", "EqualTo(type,B)"),
        ("high_unemployment_avg_sales", "GreaterThanOrEqual(unemployment,8.0)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, awkward, name, pushed):
    assert pushed in get_physical_plan(QUERIES[name](spark, awkward.folder))


def test_visits_filter_stores_before_aggregation_only_when_broadcastable(awkward):
    def filters_before_aggregation():
        plan = get_physical_plan(
            reports.visits_by_store(awkward.sales, awkward.features, awkward.stores)
        )
        above_scan = plan.partition("sales_data.parquet")[0]
        return above_scan.rindex("LeftSemi") > above_scan.rindex("partial_sum")

    assert filters_before_aggregation()
    with override_spark_conf(NO_BROADCAST_CONF):
        assert not filters_before_aggregation()


def test_offer_report_join_reuses_aggregation_partitioning(awkward):
    with override_spark_conf(NO_BROADCAST_CONF):
        plan = get_physical_plan(
            reports.weekly_sales_with_offers(awkward.sales, awkward.features)
        )
    assert plan.count("Exchange") == 2


def test_demand_history_scans_sales_once_with_date_pushdown(awkward, monkeypatch):
    materialize, plans = planning.stored, []

    def capture_plan_and_materialize(df, label):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(planning, "stored", capture_plan_and_materialize)
    history = planning.DemandHistory.of(awkward.sales, friday(0))
    [plan] = plans
    assert plan.count("sales_data.parquet") == 1
    assert "LessThanOrEqual(date,2024-01-08)" in plan
    assert "sales_data.parquet" not in get_physical_plan(history.weeks)


@pytest.fixture
def crowded_sales(spark):
    """Return skewed sales in which one store-week holds a third of the rows."""
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 1, id) AS store",
        "id AS dept",
        f"DATE '{friday(0)}' AS date",
        "CAST(id AS DECIMAL(18, 2)) AS weekly_sales",
        "0 AS isholiday",
    )


def test_join_with_own_aggregate_splits_skewed_key(crowded_sales):
    counts_df = crowded_sales.groupBy("store").agg(count("*"))
    with override_spark_conf(LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in get_final_plan(
            join_lookup(crowded_sales, counts_df, ["store"])
        )


def test_stored_lookup_is_broadcast_only_when_small(spark):
    with override_spark_conf(NO_BROADCAST_CONF):
        small_lookup_plan, large_lookup_plan = (
            get_physical_plan(
                join_stored_lookup(spark.range(10), spark.range(size), ["id"])
            )
            for size in (1000, 1_000_000)
        )
    assert "Broadcast" in small_lookup_plan
    assert "Broadcast" not in large_lookup_plan


def test_streaming_offer_join_splits_skewed_store_week(crowded_sales):
    sales_df = checkpoint(crowded_sales.withColumn("sales_at", localtimestamp()))
    offers_df = checkpoint(
        sales_df.filter("dept < 3").selectExpr("store", "date", "sales_at features_at")
    )
    with override_spark_conf(LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in get_final_plan(
            join_sales_to_offers(sales_df, offers_df, datetime.timedelta(days=1))
        )


def test_sales_are_aggregated_before_many_to_many_join():
    sales_df = make_sales_df(
        *[(1, 1, friday(0), amount) for amount in (1, 3, None) * 100]
    )
    rates = [8 + step / 8 for step in range(100)]
    features_df = make_features_df(
        *[(1, friday(0), {"unemployment": rate}) for rate in rates]
    )
    report_df = reports.high_unemployment_avg_sales(sales_df, features_df)
    assert re.search(r"keys=\[store\S+ dept\S+ date", get_physical_plan(report_df))
    assert_rows_equal(report_df, [(rate, 1, 1, 2.0) for rate in rates])


def test_checkpoint_uses_configured_directory(spark):
    checkpoint(spark.range(1))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_duplicate_sales_keys_are_counted_without_grouping_by_full_key():
    days = [
        datetime.date(1969, 1, 1) + datetime.timedelta(days=day) for day in range(1000)
    ]
    rows = [(1, 1, day, 1) for day in [*days, *days[::10], None, None]]
    report_df = quality_report(
        make_sales_df(*rows), make_features_df(), make_stores_df()
    )
    assert not re.search(r"keys=\[store\S+ dept\S+ date#", get_physical_plan(report_df))
    assert ("sales_data", "duplicate_key", 100) in report_df.collect()


def test_list_files_covers_many_directories_with_few_tasks(spark, landing, monkeypatch):
    monkeypatch.setattr(filesystem, "_PATHS_PER_CALL", 7)
    paths = [f"run{run}/{name}" for run in range(100) for name in ("a.csv", "_upload")]
    for path in paths:
        write_landing_file(landing / path, "line")
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert_rows_equal(
        list_files(spark, FileTree(spark, str(landing))), [(path,) for path in paths]
    )
    [listing_stage_id] = tracker.getJobInfo(
        min(set(tracker.getJobIdsForGroup()) - previous_job_ids)
    ).stageIds
    assert tracker.getStageInfo(listing_stage_id).numTasks <= 16


def test_small_files_are_read_in_few_partitions_regardless_of_session_open_cost(
    spark, landing
):
    for number in range(400):
        write_landing_file(landing / f"{number}.csv", "first", "second")
    with override_spark_conf({"spark.sql.files.openCostInBytes": "4m"}):
        lines_df = read_lines(spark, FileTree(spark, str(landing)))
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "4m"
    assert lines_df.rdd.getNumPartitions() <= 5
    assert_rows_equal(
        lines_df.groupBy("line_no", "line").count(),
        [(1, "first", 400), (2, "second", 400)],
    )


def test_stock_forecasts_do_not_shuffle_after_exploding_series(awkward, monkeypatch):
    plans = []

    def capture_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(stock, "checkpoint", capture_plan_and_checkpoint)
    with override_spark_conf(NO_BROADCAST_CONF):
        stock.stock_levels(awkward.sales, awkward.features)
    [window_plan] = [plan for plan in plans if "Window" in plan]
    assert "Exchange" not in window_plan.partition("Generate")[0]


def test_demand_multiplier_avoids_higher_order_functions_and_is_null_without_model(
    spark,
):
    weeks_df = spark.range(-1, 3).selectExpr(
        f"DATE '{friday(0)}' AS date",
        "1 AS holiday",
        "array_repeat(0D, 11) AS centre",
        "if(id < 2, array_insert(array_repeat(0D, 10), 2, 9D * id), NULL) AS coefficients",
    )
    multipliers_df = demand.with_unknown_conditions(weeks_df).select(
        demand.demand_multiplier(friday(0))
    )
    assert "lambdafunction" not in get_physical_plan(multipliers_df)
    assert_rows_equal(multipliers_df, [(0.05,), (1.0,), (20.0,), (None,)])


INCOMPLETE_SALES = [
    (None, 1, friday(0), 5),
    (1, None, friday(0), 5),
    (1, 1, None, 5),
    (1, 1, friday(0), None),
    (1, 1, friday(20), None),
]


@pytest.mark.parametrize("rows_per_task, shuffles", [(1000, 1), (50, 2)])
def test_running_sales_adds_second_shuffle_only_for_skewed_series(
    monkeypatch, rows_per_task, shuffles
):
    monkeypatch.setattr(weekly, "SERIES_ROWS_PER_TASK", rows_per_task)
    duplicate_rows = [(1, 1, friday(0), 0.03)] * 100
    other_rows = [(1, 1, friday(-1), 5), (1, 1, friday(2), -2), (1, 2, friday(0), 0)]
    running_df = trends.running_sales(
        make_sales_df(*duplicate_rows, *other_rows, *INCOMPLETE_SALES)
    )
    assert get_physical_plan(running_df).count("Exchange") == shuffles
    expected = [
        (1, 1, friday(-1), 5.0, None, 5.0, 5.0),
        (1, 1, friday(0), 3.0, 5.0, 4.0, 3.0),
        (1, 1, friday(2), -2.0, None, 2.0, 1.0),
        (1, 2, friday(0), 0.0, None, 0.0, 0.0),
    ]
    assert_rows_equal(running_df, expected)
    assert_rows_equal(trends.running_sales(make_sales_df(*INCOMPLETE_SALES)), [])
    assert_rows_equal(trends.running_sales(make_sales_df()), [])


@pytest.mark.parametrize("rows_per_task, shuffles", [(1000, 1), (50, 2)])
def test_outlier_weeks_adds_second_shuffle_only_for_skewed_series(
    monkeypatch, rows_per_task, shuffles
):
    monkeypatch.setattr(weekly, "SERIES_ROWS_PER_TASK", rows_per_task)
    amounts = [4.99, 9, 9, 10, 10, 11, 11, 15]
    weekly_rows = [(1, 1, friday(week), amount) for week, amount in enumerate(amounts)]
    duplicate_rows = [(1, 1, friday(8), 0.1)] * 100
    short_series = [(1, 2, friday(week), 10**week) for week in range(7)] * 2
    outliers_df = trends.outlier_weeks(
        make_sales_df(*weekly_rows, *duplicate_rows, *short_series, *INCOMPLETE_SALES)
    )
    assert get_physical_plan(outliers_df).count("Exchange") == shuffles
    assert_rows_equal(outliers_df, [(1, 1, friday(0), 4.99, 10.0, 1.0, "low")])
    assert_rows_equal(trends.outlier_weeks(make_sales_df(*INCOMPLETE_SALES)), [])
    assert_rows_equal(trends.outlier_weeks(make_sales_df()), [])


def test_repartition_by_series_bounds_partition_size_under_skew(spark, monkeypatch):
    monkeypatch.setattr(weekly, "SERIES_ROWS_PER_TASK", 1000)
    for size in (10_000, 40_000):
        sales_df = spark.range(size).selectExpr(
            "1L AS store",
            "if(id % 5 = 0, 0, id) AS dept",
            f"DATE '{friday(0)}' AS date",
            "CAST(1 AS DECIMAL(18, 2)) AS weekly_sales",
        )
        by_partition = weekly.repartition_by_series(sales_df).groupBy(
            spark_partition_id()
        )
        _, counts, totals = zip(
            *by_partition.agg(count("*"), F.sum("weekly_sales")).collect()
        )
        assert sum(totals) == size
        assert max(counts) < 1200


def test_cogroup_in_shards_shuffles_each_input_once(spark):
    df, context_df = (
        spark.range(size).selectExpr("id % 3 AS team", "id") for size in (900, 6)
    )
    with override_spark_conf(NO_BROADCAST_CONF):
        shards = cogroup_in_shards(df, context_df, "team", ["id"], 100)
        plan = get_physical_plan(
            shards.applyInArrow(lambda shard, _: shard.select(["id"]), "id long")
        )
    assert plan.count("Exchange hashpartitioning") == 2


def test_weekly_demand_shuffles_without_partial_aggregation():
    rows = [(1, 1, friday(0), 0.01, 1), (1, 1, friday(0), 0.02), (1, 1, friday(1), -3)]
    demand_df = demand.weekly_demand(make_sales_df(*rows))
    assert "Aggregate" not in get_physical_plan(demand_df).partition("Exchange")[2]
    assert_rows_equal(
        demand_df,
        [make_sale_row(1, 1, friday(0), 0.02, 1), make_sale_row(1, 1, friday(1), -3)],
    )


def test_upsert_reads_each_line_once_and_quarantines_raw_invalid_lines(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)
    lines_df = make_landed_lines_df("1,1,05/01/2024,7,", "007,1,05/01/2024, NA ,True")
    instrumented_df = lines_df.rdd.map(lambda line: read_count.add(1) or line).toDF(
        lines_df.schema
    )
    table = PeriodTable(spark, f"{tmp_path}/sales", SALES)
    upsert_sales(table, instrumented_df, f"{tmp_path}/aside")
    assert read_count.value == 2
    assert_rows_equal(table.read(), [make_sale_row(1, 1, friday(0), 7)])
    quarantined_row = (
        "a.csv",
        3,
        "007",
        "1",
        "05/01/2024",
        " NA ",
        "True",
        "weekly_sales",
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/aside"), [quarantined_row])


def test_sum_sales_by_uses_integer_sums_without_overflow():
    max_amount = Decimal("9999999999999999.99")
    cent = Decimal("0.01")
    amounts = {
        1: [max_amount] * 20,
        2: [-max_amount] * 20 + [cent],
        3: [-cent, None],
        4: [None],
    }
    rows = [
        (store, 1, friday(0), amount, 0)
        for store in amounts
        for amount in amounts[store]
    ]
    totals_df = sum_sales_by(make_df(SALES, rows), "store")
    assert "sum(weekly_sales" not in get_physical_plan(totals_df)
    assert dict(totals_df.collect()) == {
        1: 20 * max_amount,
        2: cent - 20 * max_amount,
        3: -cent,
        4: None,
    }


def test_unemployment_joins_by_quarter_but_applies_only_to_matching_week():
    sales_df = make_sales_df(
        *[(1, 1, friday(week), 10**week) for week in range(4)], (1, 1, None, 5)
    )
    rates = [(0, 8.0), (0, 8.0), (1, 8.0), (1, 9.0), (2, 7.9)]
    features_df = make_features_df(
        *[(1, friday(week), {"unemployment": rate}) for week, rate in rates]
    )
    with override_spark_conf(NO_BROADCAST_CONF):
        report_df = reports.high_unemployment_avg_sales(sales_df, features_df)
        assert not re.search(
            r"hashpartitioning\(store\S+ date", get_physical_plan(report_df)
        )
        assert_rows_equal(report_df, [(8.0, 1, 1, 4.0), (9.0, 1, 1, 10.0)])


def test_conf_is_restored_only_after_last_overlapping_override_exits(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    first_override = override_spark_conf({conf_key: "16"})
    first_override.__enter__()
    with override_spark_conf({conf_key: "16"}):
        first_override.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "16"
    assert spark.conf.get(conf_key) == "0"
