"""Tests for the analyses, using inputs small enough to verify by hand."""

import datetime
import math
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.compare import assert_rows_equal
from tests.rows import (
    make_features_df,
    make_df,
    friday,
    hour,
    make_sales_df,
    make_stores_df,
)
from tillbook.analyses import offers, reports, summaries, trends
from tillbook.models import baselines
from tillbook.quality import tables
from tillbook.schemas import SALES, STORES, as_string_schema, with_source_metadata

APRIL = datetime.date(2024, 4, 5)


def test_invalid_cpi_counts_as_zero_visits():
    sales_df = make_sales_df(
        (1, 1, APRIL, 100), (1, 2, APRIL, None), (2, 1, APRIL, 100)
    )
    features_df = make_features_df(
        (1, APRIL, {"cpi": 50.0}),
        (1, APRIL, {"cpi": math.nan}),
        (2, APRIL, {"cpi": 50.0}),
    )
    stores_df = make_stores_df((1, "B", 1), (1, "B", 1), (2, "b", 1))
    assert_rows_equal(
        reports.visits_by_store(sales_df, features_df, stores_df),
        [(1, (2 + 0 + 0) / 3)],
    )


def test_top_store_tie_is_broken_by_lowest_store_id():
    sales_df = make_sales_df(
        (4, 1, friday(0), 5), (2, 1, friday(0), 5), (None, 1, friday(0), 5)
    )
    null_date_df = make_sales_df((9, 1, None, 1))
    assert_rows_equal(
        reports.top_store_week_counts(sales_df.union(null_date_df)), [(2, 1), (9, 0)]
    )


def test_zero_net_markdown_is_no_offer_and_negative_total_is_excluded():
    sales_df = make_sales_df(*[(1, 1, friday(week), 10) for week in range(4)])
    features_df = make_features_df(
        (1, friday(0), {"markdown1": 5.0, "markdown2": -5.0}),
        (1, friday(1), {"markdown3": -3.0}),
        (1, friday(2), {"markdown4": 1.0}),
        (1, friday(2), {"markdown5": 2.0, "markdown1": math.nan}),
    )
    assert_rows_equal(
        reports.weekly_sales_without_offers(sales_df, features_df),
        [(1, friday(0), 10.0, 0.0)],
    )
    assert_rows_equal(
        reports.weekly_sales_with_offers(sales_df, features_df),
        [(1, friday(2), 20.0, 2.0)],
    )


def test_totals_preserve_cent_precision_with_maximum_amounts():
    max_amount = Decimal("9" * 16 + ".99")
    amounts = [max_amount] * 20 + [Decimal("0.01")] + [-max_amount] * 20
    sales_df = make_df(SALES, [(1, 1, friday(0), amount, 0) for amount in amounts])
    assert reports.store_dept_sales(sales_df).first().total_sales == 0.01


def test_campaign_is_compared_with_four_weeks_before_and_after():
    sales_df = make_sales_df(
        *[(1, 1, friday(week), week) for week in range(12) if week != 6]
    )
    features_df = make_features_df(
        *[(1, friday(week), {"markdown1": 1.5}) for week in (5, 6)]
    )
    expected = [(1, friday(5), friday(6), 2, 3.0, 5.0, 2.5, 8.5)]
    assert_rows_equal(offers.offer_campaigns(sales_df, features_df), expected)


def test_new_store_does_not_affect_like_for_like_index():
    existing_store_rows = [(1, 1, friday(week), 100) for week in range(6)]
    new_store_rows = [(2, 1, friday(week), 60) for week in range(2, 6)]
    for row in trends.like_for_like_index(
        make_sales_df(*existing_store_rows, *new_store_rows)
    ).collect():
        assert math.isclose(row.sales_index, 1, abs_tol=1e-6)


def test_growth_bridge_reconciles_prior_and_current_year_sales(awkward):
    residual = expr(
        "prior_sales + comparable_change + added_sales - dropped_sales - total_sales"
    )
    assert (
        trends.growth_bridge(awkward.sales).agg(F.max(F.abs(residual))).first()[0]
        < 0.005
    )


def test_week_between_two_holidays_is_assigned_to_next_holiday():
    amounts = {0: 10, 5: 30, 6: 5, 7: 30}
    sales_df = make_sales_df(
        *[
            (1, 1, friday(week), amount, int(amount == 30))
            for week, amount in amounts.items()
        ]
    )
    assert_rows_equal(
        summaries.holiday_week_profile(sales_df),
        [(1, 10.0, None, 0.5, 3.0, None, None)],
    )


def test_partially_loaded_week_is_incomplete_and_missing_week_is_a_gap():
    constant_rows = [(1, 1, friday(week), 7) for week in (0, 1, 2, 4)]
    sales_df = make_sales_df(
        *constant_rows, (1, 2, friday(0), 10), (1, 2, friday(2), 20)
    )
    assert_rows_equal(
        tables.incomplete_store_weeks(sales_df),
        [(1, friday(1), 1, 15.0, 7.0, 1 / 2, 1 / 7)],
    )
    assert_rows_equal(
        tables.store_reporting_gaps(sales_df), [(1, friday(3), friday(3), 1)]
    )


def make_series_df(*amounts):
    return make_sales_df(
        *[(1, 1, friday(week), amount) for week, amount in enumerate(amounts)]
    )


def test_join_audit_reports_unmatched_sales_and_duplicate_key_fanout():
    features_df = make_features_df(
        (1, friday(0), {"cpi": 1.0}), (1, friday(0), {"cpi": 2.0})
    )
    audit_df = tables.join_loss_audit(
        make_series_df(10, 7), features_df, make_stores_df(*[(1, "A", 1)] * 2)
    )
    assert_rows_equal(audit_df, [(1, 2, 1, 7.0, 3, 30.0)])


def test_store_type_is_effective_from_arrival_date():
    store_rows = [
        ("a", 2, hour(23), "1", "a", "5"),
        ("b", 2, hour(8 * 24), "1", "B", "5"),
    ]
    sales_df = make_sales_df(*[(1, 1, friday(week), week) for week in (7, 8, 9, 10)])
    actual_df = summaries.sales_by_type_as_of(
        sales_df, make_df(with_source_metadata(as_string_schema(STORES)), store_rows)
    )
    assert_rows_equal(
        actual_df,
        [(None, 2024, 1, 1, 7.0), ("A", 2024, 1, 2, 17.0), ("B", 2024, 1, 1, 10.0)],
    )


def test_outliers_exceed_five_median_absolute_deviations():
    actual_df = trends.outlier_weeks(make_series_df(5, 9, 9, 10, 10, 10, 11, 11, 15.01))
    assert_rows_equal(actual_df, [(1, 1, friday(8), 15.01, 10.0, 1.0, "high")])


def test_baseline_removes_masked_outlier_on_next_iteration():
    actual_df = baselines.normal_week_baseline(make_series_df(*[10] * 12, 20, 1000))
    assert_rows_equal(actual_df, [(1, 1, 14, 12, 2, 10.0)])


def test_forecast_applies_level_and_trend_smoothing_factors():
    actual_df = baselines.smoothed_forecast(make_series_df(100, 200, 133))
    assert_rows_equal(actual_df, [(1, 1, 3, friday(2), 133.0, 136.0)])


def test_partially_loaded_week_is_detected_against_store_baseline():
    complete_rows = [
        (1, dept, friday(week), 10) for dept in range(4) for week in range(5)
    ]
    sales_df = make_sales_df(
        *[row for row in complete_rows if row[2] != friday(2) or row[1] == 0]
    )
    assert_rows_equal(
        tables.incomplete_store_weeks(sales_df),
        [(1, friday(2), 3, 30.0, 10.0, 0.75, 0.15)],
    )
