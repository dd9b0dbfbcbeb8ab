"""DuckDB reference queries that compute each quality check's expected results for the tests."""

from tillbook.operators.sql import (
    LATEST_SALES,
    MEASURE_NAMES,
    PARSED_SALES,
    SALES_FILE_LINES,
    SERIES_WEEKS,
    VALID_SALES_PREDICATE,
    finite_or_null,
    number,
)

SALES_FILE_AUDIT = f"""
SELECT path,
    CASE WHEN NOT ends_with(path, '.csv') THEN 'not_csv'
         WHEN len(lines) = 0 THEN 'empty'
         WHEN NOT list_has_all(header, ['store', 'dept', 'date', 'weekly_sales']) THEN 'bad_header'
         WHEN header = ['store', 'dept', 'date', 'weekly_sales', 'isholiday'] THEN 'standard'
         ELSE 'other_layout' END AS status,
    len(lines[2:]) AS data_lines,
    len(list_filter(lines[2:], lambda line: len(line) <> len(header))) AS ragged_lines,
    nullif(first_value(path) OVER (PARTITION BY content ORDER BY arrived_at, path), path) AS copy_of
FROM {SALES_FILE_LINES}"""

FEATURES_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) FILTER (text IS NULL OR text = '') AS empty_count,
    count(*) FILTER (text = 'NA') AS na_count, count(value) AS number_count,
    count(*) - empty_count - na_count - number_count AS junk_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    CASE WHEN number_count > 0 AND na_count = 0 AND junk_count = 0 THEN 'double' ELSE 'string' END
        AS inferred_type
FROM (SELECT trim({name}, ' ') AS text, {number(name, "DOUBLE")} AS value
      FROM features_raw WHERE ends_with(file_name, '.csv'))""" for name in MEASURE_NAMES
)

DELIVERY_LATENESS = f"""
SELECT store, count(*) AS weeks, count(*) FILTER (delay > 3) AS late_weeks,
    avg(delay) AS avg_delay_days, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT store, CAST(min(arrived_at) AS DATE) - date AS delay FROM {PARSED_SALES}
      WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY store, date)
GROUP BY store"""

SALES_CORRECTIONS = f"""
WITH earliest AS (
    FROM {PARSED_SALES} WHERE {VALID_SALES_PREDICATE}
    QUALIFY row_number() OVER (
        PARTITION BY store, dept, date ORDER BY arrived_at, file_name, line_no) = 1)
SELECT store, count(*) AS figures, count(*) FILTER (change <> 0) AS corrected,
    CAST(sum(change) AS DOUBLE) AS net_change, CAST(sum(abs(change)) AS DOUBLE) AS gross_change,
    CAST(max(delay) FILTER (change <> 0) AS INTEGER) AS max_delay_days
FROM (
    SELECT store, newest.weekly_sales - earliest.weekly_sales AS change,
        CAST(newest.arrived_at AS DATE) - CAST(earliest.arrived_at AS DATE) AS delay
    FROM earliest JOIN {LATEST_SALES} newest USING (store, dept, date))
GROUP BY store"""

SALES_RECONCILE = f"""
WITH loaded AS (FROM sales_data WHERE {VALID_SALES_PREDICATE})
SELECT store, dept, date, CAST(sent.weekly_sales AS DOUBLE) AS delivered_sales,
    count(loaded.weekly_sales) AS loaded_rows,
    CAST(sum(loaded.weekly_sales) AS DOUBLE) AS loaded_sales,
    CASE loaded_rows WHEN 0 THEN 'not_loaded' WHEN 1 THEN 'amount_differs'
        ELSE 'loaded_repeatedly' END AS status
FROM {LATEST_SALES} sent LEFT JOIN loaded USING (store, dept, date)
WHERE date <= (SELECT max(date) FROM loaded)
GROUP BY store, dept, date, sent.weekly_sales
HAVING loaded_rows <> 1 OR sum(loaded.weekly_sales) <> sent.weekly_sales"""

_DIFFERING = ", ".join(
    f"CASE WHEN count(DISTINCT [{finite_or_null(name)}]) > 1 THEN '{name}' END"
    for name in [*MEASURE_NAMES, "isholiday"]
)
FEATURE_KEY_CONFLICTS = f"""
SELECT store, date, count(*) AS feature_rows, concat_ws(',', {_DIFFERING}) AS differing_columns,
    (SELECT count(*) FROM sales_data s WHERE s.store = f.store AND s.date = f.date) AS sales_rows
FROM features_data f WHERE store IS NOT NULL AND date IS NOT NULL
GROUP BY store, date HAVING feature_rows > 1"""

JOIN_LOSS_AUDIT = """
SELECT store, count(*) AS sales_rows, count(*) FILTER (weight = 0) AS lost_rows,
    CAST(coalesce(sum(weekly_sales) FILTER (weight = 0), 0) AS DOUBLE) AS lost_sales,
    CAST(sum(greatest(weight - 1, 0)) AS BIGINT) AS extra_rows,
    CAST(coalesce(sum(greatest(weight - 1, 0) * weekly_sales), 0) AS DOUBLE) AS extra_sales
FROM (
    SELECT *, (SELECT count(*) FROM features_data f WHERE f.store = s.store AND f.date = s.date)
        * (SELECT count(*) FROM store_data m WHERE m.store = s.store) AS weight
    FROM sales_data s)
GROUP BY store"""

HOLIDAY_FLAG_CONFLICTS = """
SELECT store, date, expected_flag, count(*) AS sales_rows,
    count(*) FILTER (isholiday <> expected_flag) AS wrong_rows
FROM sales_data JOIN (
    SELECT date, CAST(avg(CAST(isholiday = 1 AS INTEGER)) > 0.5 AS INTEGER) AS expected_flag
    FROM features_data GROUP BY date) USING (date)
WHERE store IS NOT NULL GROUP BY ALL HAVING wrong_rows > 0"""

STORE_REPORTING_GAPS = """
SELECT store, previous + 7 AS first_missing, date - 7 AS last_missing,
    CAST((date - previous) // 7 - 1 AS INTEGER) AS weeks_missing
FROM (
    SELECT store, date, lag(date) OVER (PARTITION BY store ORDER BY date) AS previous
    FROM sales_data
    WHERE store IS NOT NULL AND weekly_sales IS NOT NULL AND dayname(date) = 'Friday')
WHERE date - previous > 7"""

INCOMPLETE_STORE_WEEKS = f"""
WITH sold AS (FROM {SERIES_WEEKS} WHERE dayname(date) = 'Friday'),
reported AS (
    SELECT store, date, count(*) AS depts, CAST(sum(weekly_sales) AS DOUBLE) AS reported_sales
    FROM sold GROUP BY ALL),
missing AS (
    SELECT store, earlier.date + 7 AS date, count(*) AS missing_depts,
        sum(earlier.weekly_sales + later.weekly_sales) / 2 AS missing_sales
    FROM sold earlier JOIN sold later USING (store, dept)
    WHERE later.date = earlier.date + 14 AND NOT EXISTS (
        FROM sold WHERE store = earlier.store AND dept = earlier.dept AND date = earlier.date + 7)
    GROUP BY ALL)
SELECT store, date, missing_depts, missing_sales, reported_sales,
    missing_depts / (missing_depts + depts) AS missing_share,
    sum(missing_depts) OVER weeks / (sum(missing_depts) OVER weeks + sum(depts) OVER weeks)
        AS usual_missing_share
FROM reported LEFT JOIN missing USING (store, date)
WINDOW weeks AS (PARTITION BY store) QUALIFY missing_depts IS NOT NULL"""
