"""Tests that compare sketches and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import rand

from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.rows import friday
from tillbook.analyses import estimates


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(data):
    amounts_by_dept = dict(
        fetch_sql_rows(
            """SELECT dept, list_sort(list(CAST(weekly_sales AS DOUBLE))) FROM sales_data
            WHERE dept IS NOT NULL AND weekly_sales IS NOT NULL GROUP BY dept""",
            data.folder,
        )
    )
    rows = estimates.dept_sales_quantiles(data.sales.repartition(7)).collect()
    assert {row.dept: row.n for row in rows} == {
        dept: len(amounts) for dept, amounts in amounts_by_dept.items()
    }
    for row in rows:
        amounts, tolerance = amounts_by_dept[row.dept], 0.001 * row.n + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row.n <= max_rank + tolerance


def test_active_pair_count_is_exact_at_low_cardinality(data):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT (store, dept))
        FROM (
            SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
            FROM sales_data)
        WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL AND weekly_sales > 0
        GROUP BY period"""
    assert_rows_equal(
        estimates.active_store_depts(data.sales), fetch_sql_rows(exact_sql, data.folder)
    )


def test_active_pair_estimate_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    n_pairs = 300_000
    sales_df = spark.range(n_pairs).selectExpr(
        "id % 7 AS store",
        "id AS dept",
        f"DATE '{friday(0)}' AS date",
        "1 AS weekly_sales",
    )
    estimate, estimate_with_duplicates = (
        estimates.active_store_depts(df).filter("period = 'all'").first().active_pairs
        for df in (sales_df, sales_df.union(sales_df).repartition(3))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(n_pairs, rel=0.03)


def test_audit_sample_draws_uniformly_from_each_stratum(data):
    ranked_sql = """
        SELECT *, row_number() OVER (stratum ORDER BY date, dept, weekly_sales, isholiday),
            count(*) OVER stratum
        FROM (SELECT DISTINCT * FROM sales_data WHERE store IS NOT NULL AND date IS NOT NULL)
        WINDOW stratum AS (PARTITION BY store, year(date))"""
    rank_and_size = {
        row[:5]: row[5:] for row in fetch_sql_rows(ranked_sql, data.folder)
    }
    sampled_rows = {
        (row.store, row.dept, row.date, row.weekly_sales, row.isholiday): row
        for row in estimates.audit_sample(data.sales).collect()
    }
    expected_counts = {
        (row[0], row[2].year): min(size, 10) for row, (_, size) in rank_and_size.items()
    }
    assert (
        Counter((row.store, row.year) for row in sampled_rows.values())
        == expected_counts
    )
    assert all(
        row.stratum_rows == rank_and_size[key][1] for key, row in sampled_rows.items()
    )
    assert (
        0.45
        < mean(
            (rank - 0.5) / size for rank, size in map(rank_and_size.get, sampled_rows)
        )
        < 0.55
    )


def test_audit_sample_depends_on_seed_but_not_row_order(awkward):
    sampled_rows = estimates.audit_sample(awkward.sales).collect()
    assert_rows_equal(
        estimates.audit_sample(awkward.sales.orderBy(rand(1)).repartition(3)),
        sampled_rows,
    )
    assert set(estimates.audit_sample(awkward.sales, seed=1).collect()) != set(
        sampled_rows
    )
