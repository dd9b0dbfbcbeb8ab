"""Test the models on holdout weeks, on simulated effects and against brute-force references."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.rows import make_features_df, friday, make_sales_df, make_stores_df
from tillbook.models import forecasts, planning, stock
from tillbook.models.demand import OutlierBounds, last_trading_week
from tillbook.models.queries import HOLDOUT_START_DATE
from tillbook.operators.sql import SERIES_WEEKS, STORE_WEEK_CONDITIONS, STORE_WEEKS
from tillbook.schemas import MONEY

BEFORE_CUTOFF_SQL = f"date < DATE '{HOLDOUT_START_DATE}'"
HIGH_UNEMPLOYMENT_WEEKS_SQL = f"""
    SELECT store, dept, date, unemployment, CAST(weekly_sales AS DOUBLE), usual
    FROM {SERIES_WEEKS} JOIN {STORE_WEEK_CONDITIONS} USING (store, date)
    JOIN (SELECT store, dept, avg(weekly_sales) AS usual FROM {SERIES_WEEKS}
          WHERE {BEFORE_CUTOFF_SQL} GROUP BY ALL) USING (store, dept)
    WHERE NOT {BEFORE_CUTOFF_SQL} AND unemployment > 8 ORDER BY ALL"""
HOLDOUT_STORE_WEEKS_SQL = f"""
    SELECT store, date, CAST(weekly_sales AS DOUBLE),
        avg(weekly_sales) FILTER ({BEFORE_CUTOFF_SQL}) OVER (PARTITION BY store) AS usual
    FROM {STORE_WEEKS} QUALIFY NOT {BEFORE_CUTOFF_SQL} AND usual IS NOT NULL ORDER BY ALL"""


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def compute_relative_error(forecast_rows, expected_rows):
    """Return the ratio of the forecast's absolute error to that of a pre-cutoff mean baseline."""
    baseline_error = sum(
        abs(actual - baseline) for *_, actual, baseline in expected_rows
    )
    return (
        sum(abs(row.actual_sales - row.predicted_sales) for row in forecast_rows)
        / baseline_error
    )


def compute_store_profiles(dataset):
    monthly_means_sql = f"""
        SELECT store, list(mean ORDER BY month)
        FROM (SELECT store, month(date) AS month, avg(weekly_sales) AS mean FROM {STORE_WEEKS}
              GROUP BY ALL HAVING mean > 0)
        GROUP BY store HAVING count(*) = 12"""
    return {
        store: np.array(means) / np.mean(means)
        for store, means in fetch_sql_rows(monthly_means_sql, dataset.folder)
    }


def test_high_unemployment_forecast_covers_all_weeks_and_beats_mean_baseline(
    data, sample
):
    rows = forecasts.high_unemployment_forecast(
        data.sales, data.features, HOLDOUT_START_DATE
    ).collect()
    expected = fetch_sql_rows(HIGH_UNEMPLOYMENT_WEEKS_SQL, data.folder)
    assert_rows_equal([row[:5] for row in rows], [row[:5] for row in expected])
    assert all(math.isfinite(row.predicted_sales) for row in rows)
    if data is sample:
        assert compute_relative_error(rows, expected) <= 0.9


def test_store_forecast_intervals_cover_about_80_percent_of_holdout_weeks(data, sample):
    rows = forecasts.store_forecast_intervals(
        data.sales, data.features, HOLDOUT_START_DATE
    ).collect()
    expected = fetch_sql_rows(HOLDOUT_STORE_WEEKS_SQL, data.folder)
    assert_rows_equal([row[:3] for row in rows], [row[:3] for row in expected])
    for row in rows:
        assert (
            -math.inf
            < row.lower_sales
            <= row.predicted_sales
            <= row.upper_sales
            < math.inf
        )
    if data is sample:
        covered = [
            row.lower_sales <= row.actual_sales <= row.upper_sales for row in rows
        ]
        assert 0.7 <= np.mean(covered) <= 0.9
        assert compute_relative_error(rows, expected) <= 0.85


@pytest.mark.parametrize(
    "forecast",
    [forecasts.high_unemployment_forecast, forecasts.store_forecast_intervals],
)
def test_holdout_sales_do_not_leak_into_forecasts(awkward, forecast):
    amount = col("weekly_sales")
    perturbed_amount = (
        when(col("date") >= HOLDOUT_START_DATE, 7 - amount * 3)
        .otherwise(amount)
        .cast(MONEY)
    )
    original_rows, perturbed_rows = (
        forecast(sales_df, awkward.features, HOLDOUT_START_DATE)
        .drop("actual_sales")
        .collect()
        for sales_df in (
            awkward.sales,
            awkward.sales.withColumn("weekly_sales", perturbed_amount),
        )
    )
    assert original_rows
    assert_rows_equal(original_rows, perturbed_rows)


CONSTANT_SALES = [
    (store, 1, friday(week), 10) for store in range(9) for week in range(12)
]
IRREGULAR_SALES_CASES = {
    "shrunken": [row for row in CONSTANT_SALES if row[0] == 0 or row[2] < friday(4)],
    "crowded date": CONSTANT_SALES + [(1, 1, friday(2), 10)] * 500,
    "future posting": CONSTANT_SALES
    + [(store, 1, friday(500), 1) for store in range(50)],
}


@pytest.mark.parametrize("chain", IRREGULAR_SALES_CASES)
def test_demand_plan_starts_after_last_trading_week(chain):
    sales_df = make_sales_df(*IRREGULAR_SALES_CASES[chain])
    assert last_trading_week(sales_df) == friday(11)
    plan_df = planning.demand_plan(
        sales_df, make_features_df(), make_stores_df()
    ).filter("level = 'store_dept'")
    actual_df = plan_df.select("date", "forecast_sales").distinct()
    assert_rows_equal(actual_df, [(friday(week), 10.0) for week in range(12, 25)])


def test_demand_plan_as_of_date_reports_clipped_and_inactive_series(caplog):
    growing_sales = [(1, 1, friday(week), 100 * 1.05**week) for week in range(40)]
    sales_df = make_sales_df(*growing_sales, (2, 1, friday(-6000), 5))
    bounds = OutlierBounds(largest_factor=1.01)
    plan_df = planning.demand_plan(
        sales_df, make_features_df(), make_stores_df(), 1, friday(30), guards=bounds
    )
    assert_rows_equal(
        plan_df.filter("level = 'chain'").select("date", "cut_series"),
        [(friday(31), 1)],
    )
    assert "flattened the trend in 1 store weeks" in caplog.text
    assert "1 series were silent" in caplog.text


def test_forecast_intervals_log_fallback_to_default_width(caplog):
    actual_df = forecasts.store_forecast_intervals(
        make_sales_df(*CONSTANT_SALES), make_features_df(), friday(11)
    )
    assert_rows_equal(actual_df.select("lower_sales", "upper_sales"), [(8.0, 12.0)] * 9)
    assert "assuming 20%" in caplog.text


def test_stock_levels_meet_95_percent_service_level_over_a_year_of_cutoffs(sample):
    weekly_sales_sql = (
        "SELECT store, dept, date, avg(weekly_sales) FROM sales_data GROUP BY ALL"
    )
    sales_by_key = {
        tuple(key): amount or 0
        for *key, amount in fetch_sql_rows(weekly_sales_sql, sample.folder)
    }
    service_levels = []
    for cutoff in range(-45, 6, 10):
        stock_rows = stock.stock_levels(
            sample.sales, sample.features, friday(cutoff)
        ).collect()
        actual_demand = [
            sum(sales_by_key.get((*row[:2], friday(cutoff + n)), 0) for n in (1, 2))
            for row in stock_rows
        ]
        service_levels.append(
            np.mean(
                [
                    row.order_up_to >= demand
                    for row, demand in zip(stock_rows, actual_demand)
                ]
            )
        )
    assert 0.93 <= np.mean(service_levels) <= 0.97


def test_stock_levels_include_new_series_and_ignore_duplicate_loads():
    varying_sales = [(1, 1, friday(week), 90 + week % 3 * 10) for week in range(30)]
    without_duplicates, with_duplicates = (
        stock.stock_levels(
            make_sales_df(*rows, (2, 1, friday(29), 50)), make_features_df()
        ).collect()
        for rows in (varying_sales, varying_sales + varying_sales[-4:])
    )
    assert_rows_equal(with_duplicates, without_duplicates)
    [new_series] = [row for row in without_duplicates if row.store == 2]
    assert new_series.expected_demand == pytest.approx(100, rel=0.1)
    assert 0 < new_series.safety_stock < 30


def test_demand_plan_totals_reconcile_at_every_level(awkward):
    plan_rows = planning.demand_plan(
        awkward.sales, awkward.features, awkward.stores
    ).collect()
    weeks = {(row.weeks_ahead, row.date) for row in plan_rows}
    assert weeks == {(horizon, friday(7 + horizon)) for horizon in range(1, 14)}
    series_rows = [row for row in plan_rows if row.level == "store_dept"]
    for level, level_cols in planning.LEVELS.items():
        key_cols, totals = ["date", *level_cols], defaultdict(float)
        for row in series_rows:
            totals[tuple(row[name] for name in key_cols)] += row.forecast_sales
        actual = [
            [row[c] for c in [*key_cols, "forecast_sales"]]
            for row in plan_rows
            if row.level == level
        ]
        assert_rows_equal(actual, [(*group, total) for group, total in totals.items()])


def test_demand_plan_beats_seasonal_naive_baseline(sample):
    errors = planning.demand_plan_backtest(
        sample.sales, sample.features, sample.stores
    ).collect()
    assert {row.level for row in errors} == set(planning.LEVELS)
    assert all(row.relative_error < row.last_year_error for row in errors)


def simulate_sales_with_offers(effect):
    """Simulate mostly peak-season offers; return the tables and incremental sales per series.

    ``effect`` is the uplift as a fraction of sales, or a function of (store, dept) returning it.
    """
    rng = np.random.default_rng(3)
    sales = []
    features = []
    incremental_sales = defaultdict(float)
    for store in range(8):
        for week in range(-110, 0):
            season = math.cos(2 * math.pi * week / 52.18)
            holiday = int(week % 13 == 0)
            on_offer = rng.random() < 0.3 + 0.25 * season + 0.4 * holiday
            markdown = on_offer * rng.uniform(2000, 9000)
            features.append((store, friday(week), {"markdown2": markdown}))
            for dept in range(1, 5):
                baseline = (
                    1000 * dept * rng.lognormal(0.3 * season + 0.4 * holiday, 0.03)
                )
                uplift = (
                    baseline
                    * on_offer
                    * (effect(store, dept) if callable(effect) else effect)
                )
                incremental_sales[store, dept] += uplift
                sales.append((store, dept, friday(week), baseline + uplift, holiday))
    return (
        make_sales_df(*sales),
        make_features_df(*features),
        make_stores_df((0, "A", 1)),
    ), incremental_sales
