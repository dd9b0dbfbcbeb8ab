"""DuckDB SQL reference implementations of the baseline models, for comparison in tests."""

from tillbook.operators.sql import SERIES_WEEKS, YEAR_ON_YEAR_WEEKS

SEASONAL_FORECAST_BACKTEST = f"""
SELECT dept, count(*) AS scored, avg(abs(prior_sales - weekly_sales)) AS mean_abs_error,
    avg(prior_sales - weekly_sales) AS bias,
    sum(abs(prior_sales - weekly_sales)) / nullif(sum(abs(weekly_sales)), 0) AS relative_error
FROM {YEAR_ON_YEAR_WEEKS} GROUP BY dept"""

SMOOTHED_SALES_FORECAST = f"""
WITH RECURSIVE sold AS MATERIALIZED (
    SELECT store, dept, date, CAST(weekly_sales AS DOUBLE) AS value,
        row_number() OVER (PARTITION BY store, dept ORDER BY date) AS step
    FROM {SERIES_WEEKS}),
states AS (
    SELECT store, dept, date, step, value AS level, CAST(0 AS DOUBLE) AS trend
    FROM sold WHERE step = 1
    UNION ALL
    SELECT store, dept, sold.date, sold.step, 0.3 * value + 0.7 * (level + trend) AS new_level,
        0.1 * (new_level - level) + 0.9 * trend
    FROM states JOIN sold USING (store, dept) WHERE sold.step = states.step + 1)
SELECT store, dept, step AS weeks, date AS last_date, level, level + trend AS next_week_sales
FROM states QUALIFY step = max(step) OVER (PARTITION BY store, dept)"""

_CLIPPING_PASSES = ",".join(f"""
kept_{step + 1} AS MATERIALIZED (
    SELECT store, dept, weekly_sales, weeks,
        passes + CAST(bool_or(extreme) OVER (PARTITION BY store, dept) AS INTEGER) AS passes
    FROM (
        SELECT *, coalesce(abs(weekly_sales - avg(weekly_sales) OVER series)
            > 3 * nullif(stddev_samp(weekly_sales) OVER series, 0), false) AS extreme
        FROM kept_{step} WINDOW series AS (PARTITION BY store, dept))
    QUALIFY NOT extreme)""" for step in range(10))
NORMAL_WEEK_BASELINE = f"""
WITH kept_0 AS (
    SELECT *, count(*) OVER (PARTITION BY store, dept) AS weeks, 0 AS passes FROM {SERIES_WEEKS}),
{_CLIPPING_PASSES}
SELECT store, dept, weeks, count(*) AS kept_weeks, passes AS rounds,
    avg(weekly_sales) AS baseline_sales
FROM kept_10 GROUP BY ALL"""
