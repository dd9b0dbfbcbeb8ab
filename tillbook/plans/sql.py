"""DuckDB reference queries that compute each job's expected results for the tests."""

from tillbook.analyses import sql as analyses
from tillbook.operators.sql import (
    CLEAN_TYPE,
    DISTINCT_SALES,
    FEATURE_COLUMNS,
    LATEST_FEATURES,
    LATEST_SALES,
    MARKDOWN_TOTAL,
    MEASURE_NAMES,
    PARSED_SALES,
    PARSED_STORES,
    SALES_COLUMNS,
    TOTAL,
    finite_or_null,
    latest,
)

# Metric column and sort order for each standard report.
_PRESENTATION = {
    "type_b_april_visits": ("avg_customer_visits", "value DESC"),
    "holiday_avg_by_store": ("avg_sales", "value DESC"),
    "leap_year_sales_by_store": ("total_sales", "value NULLS FIRST"),
    "high_unemployment_avg_sales": ("avg_weekly_sales", "unemployment DESC"),
    "dept_month_sales": ("total_sales", "dept NULLS FIRST, month NULLS FIRST"),
    "top_store_week_counts": ("weeks_as_top_store", "value DESC"),
    "store_dept_sales": ("total_sales", "value DESC"),
    "store_week_min_fuel": ("min_fuel_price", "value NULLS FIRST"),
    "store_year_sales": ("total_sales", "year NULLS FIRST, value DESC"),
    "weekly_sales_with_offers": ("total_sales_with_offers", "value DESC"),
    "weekly_sales_without_offers": ("total_sales_without_offers", "value DESC"),
}
STANDARD_REPORTS = {
    name: (getattr(analyses, name.upper()), metric, order_by)
    for name, (metric, order_by) in _PRESENTATION.items()
}

ANALYSIS_SUITE_RUN = " UNION ALL ".join(
    f"""(
SELECT '{name}' AS report,
    CAST(row_number() OVER (ORDER BY {order_by}, store NULLS FIRST, dept NULLS FIRST, date NULLS FIRST)
        AS INTEGER) AS position,
    store, dept, date, year, month, unemployment, value
FROM (
    SELECT * REPLACE (coalesce(store, top_store) AS store), CAST({metric} AS DOUBLE) AS value
    FROM (({query}) UNION ALL BY NAME
          SELECT NULL::BIGINT AS store, NULL::BIGINT AS top_store, NULL::BIGINT AS dept,
              NULL::DATE AS date, NULL::INTEGER AS year, NULL::INTEGER AS month,
              NULL::DOUBLE AS unemployment
          WHERE false))
QUALIFY position <= 20)"""
    for name, (query, metric, order_by) in STANDARD_REPORTS.items()
)

STORE_WEEK_TOTALS_EXPORT = f"""
SELECT store, date, {TOTAL} AS total_sales FROM sales_data GROUP BY ALL"""

SALES_ENRICHED_PUBLISH = f"""
SELECT store, dept, date, weekly_sales, sales_data.isholiday, type,
    {finite_or_null("fuel_price")} AS fuel_price, {finite_or_null("cpi")} AS cpi,
    {finite_or_null("unemployment")} AS unemployment, {analyses.VISITS} AS customer_visits,
    {MARKDOWN_TOTAL} AS total_markdown
FROM sales_data JOIN features_data USING (store, date) JOIN store_data USING (store)"""

STORE_TABLE_CLEAN = f"""
SELECT *, count(*) OVER (PARTITION BY store) AS source_rows
FROM (SELECT store, {CLEAN_TYPE} AS type, size FROM store_data WHERE store IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY store ORDER BY type NULLS LAST, size DESC NULLS LAST) = 1"""

STORE_TYPE_HISTORY = f"""
SELECT store, CAST(row_number() OVER timeline AS INTEGER) AS version, type, size,
    arrived_at AS valid_from, lead(arrived_at) OVER timeline AS valid_to
FROM (
    FROM {latest(PARSED_STORES, "store, arrived_at")}
    WINDOW arrivals AS (PARTITION BY store ORDER BY arrived_at)
    QUALIFY row_number() OVER arrivals = 1
        OR type IS DISTINCT FROM lag(type) OVER arrivals
        OR size IS DISTINCT FROM lag(size) OVER arrivals)
WINDOW timeline AS (PARTITION BY store ORDER BY arrived_at)"""

SALES_APPEND_NEW_ROWS = f"FROM {DISTINCT_SALES} EXCEPT FROM sales_data"

SALES_UPSERT = f"""
FROM sales_data ANTI JOIN {LATEST_SALES} USING (store, dept, date)
UNION ALL SELECT {SALES_COLUMNS} FROM {LATEST_SALES}"""

FEATURES_UPSERT = f"""
SELECT * REPLACE ({", ".join(f"{finite_or_null(name)} AS {name}" for name in MEASURE_NAMES)})
FROM features_data ANTI JOIN {LATEST_FEATURES} USING (store, date)
UNION ALL SELECT {FEATURE_COLUMNS} FROM {LATEST_FEATURES}"""

SALES_YEAR_PARTITION_REFRESH = f"""
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS row_count, {TOTAL} AS total_sales
FROM (
    FROM sales_data WHERE year(date) IS DISTINCT FROM 2024
    UNION ALL FROM (FROM sales_data UNION FROM {DISTINCT_SALES}) WHERE year(date) = 2024)
GROUP BY ALL"""

SALES_DOUBLE_LOAD_REPAIR = f"""
SELECT store, count(*) AS rows_before, count(*) FILTER (copy_no = 1) AS rows_after,
    CAST(coalesce(sum(weekly_sales) FILTER (copy_no > 1), 0) AS DOUBLE) AS sales_removed
FROM (SELECT *, row_number() OVER (PARTITION BY {SALES_COLUMNS}) AS copy_no FROM sales_data)
GROUP BY store"""

_DEPT_MONTH_TOTALS = """
SELECT dept, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    sum(weekly_sales) AS total
WHERE dept IS NOT NULL AND date IS NOT NULL AND weekly_sales IS NOT NULL GROUP BY ALL"""
DEPT_MONTH_INCREMENTAL_REFRESH = f"""
SELECT dept, year, month, CAST(earlier.total AS DOUBLE) AS old_total,
    CAST(later.total AS DOUBLE) AS new_total
FROM (FROM ({SALES_UPSERT}) {_DEPT_MONTH_TOTALS}) later
LEFT JOIN (FROM sales_data {_DEPT_MONTH_TOTALS}) earlier USING (dept, year, month)
WHERE later.total IS DISTINCT FROM earlier.total"""

SALES_REFRESH_RESUME = f"""
SELECT store, CAST(year(date) AS INTEGER) AS year, count(*) AS row_count, {TOTAL} AS total_sales
FROM (FROM sales_data UNION ALL ({SALES_APPEND_NEW_ROWS})) GROUP BY ALL"""

_STORE_WEEK_KNOWN = "store IS NOT NULL AND date IS NOT NULL"
_ECONOMY_KNOWN = "isfinite(fuel_price) AND isfinite(cpi) AND isfinite(unemployment)"
_ORPHAN = "store IS NOT NULL AND NOT EXISTS (FROM store_data m WHERE m.store = t.store)"
_NO_FEATURES = (
    "NOT EXISTS (FROM features_data f WHERE f.store = t.store AND f.date = t.date)"
)
_ANY_TABLE = {"rows": "true", "null_store": "store IS NULL"}
_WEEKLY_TABLE = _ANY_TABLE | {"null_date": "date IS NULL", "orphan_store": _ORPHAN}
# Maps (table, key columns) to the predicate that selects the rows counted by each check.
_FAULTS = {
    ("sales_data", "store, dept, date"): _WEEKLY_TABLE
    | {
        "null_measure": "weekly_sales IS NULL",
        "duplicate_key": f"copy_no > 1 AND {_STORE_WEEK_KNOWN} AND dept IS NOT NULL",
        "no_feature_row": f"{_STORE_WEEK_KNOWN} AND {_NO_FEATURES}",
    },
    ("features_data", "store, date"): _WEEKLY_TABLE
    | {
        "null_measure": f"({_ECONOMY_KNOWN}) IS NOT TRUE",
        "duplicate_key": f"copy_no > 1 AND {_STORE_WEEK_KNOWN}",
    },
    ("store_data", "store"): _ANY_TABLE
    | {
        "null_measure": "type IS NULL",
        "duplicate_key": "copy_no > 1 AND store IS NOT NULL",
    },
}
QUALITY_REPORT = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS n
FROM (SELECT *, row_number() OVER (PARTITION BY {key}) AS copy_no FROM {table}) t
WHERE {condition}"""
    for (table, key), checks in _FAULTS.items()
    for check, condition in checks.items()
)

SALES_QUARANTINE = f"""
SELECT sent.* EXCLUDE (arrived_at),
    concat_ws(',',
        CASE WHEN typed.store IS NULL THEN 'store' END,
        CASE WHEN typed.dept IS NULL THEN 'dept' END,
        CASE WHEN typed.date IS NULL THEN 'date' END,
        CASE WHEN typed.weekly_sales IS NULL THEN 'weekly_sales' END) AS reasons
FROM sales_raw sent JOIN {PARSED_SALES} typed USING (file_name, line_no) WHERE reasons <> ''"""
