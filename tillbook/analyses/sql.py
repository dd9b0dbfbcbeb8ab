"""DuckDB SQL reference implementations of the analyses, used to verify results in tests."""

from tillbook.operators.sql import (
    MARKDOWN_NAMES,
    MARKDOWN_TOTAL,
    PARSED_STORES,
    SERIES_WEEKS,
    STORE_ATTRIBUTES,
    STORE_WEEK_CONDITIONS,
    STORE_WEEKS,
    TOTAL,
    YEAR_ON_YEAR_WEEKS,
    finite_or_null,
)

VISITS = "CASE WHEN isfinite(cpi) AND cpi <> 0 THEN weekly_sales / cpi ELSE 0 END"

_TYPE_B_APRIL_PAIRS = """
sales_data JOIN features_data USING (store, date)
WHERE month(date) = 4 AND store IN (SELECT store FROM store_data WHERE type = 'B')"""
_IN_LEAP_YEAR = "dayofyear(make_date(year(date), 12, 31)) = 366"

TYPE_B_APRIL_VISITS = f"""
SELECT store, avg({VISITS}) AS avg_customer_visits FROM {_TYPE_B_APRIL_PAIRS} GROUP BY store"""

HOLIDAY_AVG_BY_STORE = """
SELECT store, avg(weekly_sales) AS avg_sales FROM sales_data WHERE isholiday = 1 GROUP BY store"""

LEAP_YEAR_SALES_BY_STORE = f"""
SELECT store, {TOTAL} AS total_sales FROM sales_data WHERE {_IN_LEAP_YEAR} GROUP BY store"""

HIGH_UNEMPLOYMENT_AVG_SALES = """
SELECT unemployment, store, dept, avg(weekly_sales) AS avg_weekly_sales
FROM sales_data JOIN features_data USING (store, date)
WHERE isfinite(unemployment) AND unemployment >= 8 GROUP BY ALL"""

DEPT_MONTH_SALES = f"""
SELECT dept, CAST(month(date) AS INTEGER) AS month, {TOTAL} AS total_sales
FROM sales_data GROUP BY ALL"""

TOP_STORE_WEEK_COUNTS = """
SELECT store AS top_store, count(date) AS weeks_as_top_store
FROM (
    SELECT store, date FROM sales_data GROUP BY store, date
    QUALIFY row_number() OVER (
        PARTITION BY date ORDER BY sum(weekly_sales) DESC NULLS LAST, store NULLS LAST) = 1)
GROUP BY store"""

STORE_DEPT_SALES = (
    f"SELECT store, dept, {TOTAL} AS total_sales FROM sales_data GROUP BY ALL"
)

STORE_WEEK_MIN_FUEL = f"""
SELECT store, date, min({finite_or_null("fuel_price")}) AS min_fuel_price FROM features_data GROUP BY ALL"""

STORE_YEAR_SALES = f"""
SELECT store, CAST(year(date) AS INTEGER) AS year, {TOTAL} AS total_sales
FROM sales_data GROUP BY ALL"""

WEEKLY_SALES_WITH_OFFERS = f"""
SELECT store, date, {TOTAL} AS total_sales_with_offers, max({MARKDOWN_TOTAL}) AS total_markdown
FROM sales_data JOIN features_data USING (store, date) WHERE {MARKDOWN_TOTAL} > 0 GROUP BY ALL"""

WEEKLY_SALES_WITHOUT_OFFERS = f"""
SELECT store, date, {TOTAL} AS total_sales_without_offers, CAST(0 AS DOUBLE) AS total_markdown
FROM sales_data JOIN features_data USING (store, date) WHERE {MARKDOWN_TOTAL} = 0 GROUP BY ALL"""

TYPE_B_APRIL_VISITS_OVERALL = f"""
SELECT 'B' AS type, count(DISTINCT store) AS stores, avg({VISITS}) AS avg_customer_visits
FROM {_TYPE_B_APRIL_PAIRS}"""

HOLIDAY_AVG_BY_TYPE = f"""
SELECT type, count(*) AS row_count, avg(weekly_sales) AS avg_sales
FROM sales_data LEFT JOIN {STORE_ATTRIBUTES} USING (store)
WHERE isholiday = 1 AND weekly_sales IS NOT NULL GROUP BY type"""

DEPT_CALENDAR_MONTH_SALES = f"""
SELECT dept, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    {TOTAL} AS total_sales
FROM sales_data WHERE date IS NOT NULL GROUP BY ALL"""

SALES_ROLLUP = f"""
SELECT CASE grouping(year, type, store)
        WHEN 0 THEN 'store' WHEN 1 THEN 'type' WHEN 3 THEN 'year' ELSE 'all' END AS level,
    year, type, store, count(*) AS row_count, {TOTAL} AS total_sales
FROM (SELECT *, CAST(year(date) AS INTEGER) AS year
      FROM sales_data LEFT JOIN {STORE_ATTRIBUTES} USING (store))
GROUP BY ROLLUP (year, type, store)"""

SALES_BY_TYPE_AS_OF = f"""
SELECT type, CAST(year(date) AS INTEGER) AS year, count(DISTINCT store) AS stores,
    count(*) AS row_count, {TOTAL} AS total_sales
FROM (
    SELECT *, (
        SELECT type FROM {PARSED_STORES} line
        WHERE line.store = sale.store AND type IS NOT NULL AND CAST(arrived_at AS DATE) <= sale.date
        ORDER BY arrived_at DESC, file_name DESC, line_no DESC LIMIT 1) AS type
    FROM sales_data sale WHERE store IS NOT NULL AND date IS NOT NULL AND weekly_sales IS NOT NULL)
GROUP BY ALL"""

HOLIDAY_UPLIFT_BY_DEPT = """
SELECT dept,
    count(*) FILTER (isholiday = 1) AS holiday_rows,
    count(*) FILTER (isholiday <> 1) AS regular_rows,
    avg(weekly_sales) FILTER (isholiday = 1) AS holiday_avg,
    avg(weekly_sales) FILTER (isholiday <> 1) AS regular_avg,
    CASE WHEN regular_avg > 0 THEN holiday_avg / regular_avg END AS uplift_ratio
FROM sales_data WHERE dept IS NOT NULL AND weekly_sales IS NOT NULL GROUP BY dept"""

HOLIDAY_WEEK_PROFILE = """
WITH dates AS (
    SELECT date, avg(if(isholiday = 1, 1, 0)) > 0.5 AS holiday FROM sales_data GROUP BY date),
placed AS (
    SELECT date, (
        SELECT own.date - date AS gap FROM dates WHERE holiday AND abs(gap) IN (0, 7, 14)
        ORDER BY abs(gap), gap LIMIT 1) AS days_after
    FROM dates own)
SELECT dept, avg(weekly_sales) FILTER (days_after IS NULL) AS regular_avg,
    avg(weekly_sales) FILTER (days_after = -14) / base AS two_weeks_before,
    avg(weekly_sales) FILTER (days_after = -7) / base AS week_before,
    avg(weekly_sales) FILTER (days_after = 0) / base AS holiday_week,
    avg(weekly_sales) FILTER (days_after = 7) / base AS week_after,
    avg(weekly_sales) FILTER (days_after = 14) / base AS two_weeks_after
FROM (
    SELECT *, nullif(greatest(
        avg(weekly_sales) FILTER (days_after IS NULL) OVER (PARTITION BY dept), 0), 0) AS base
    FROM sales_data JOIN placed USING (date) WHERE dept IS NOT NULL AND weekly_sales IS NOT NULL)
GROUP BY dept, base"""

_MONTH_INDEXES = ", ".join(
    f"avg(weekly_sales) FILTER (month(date) = {number}) / avg_sales AS index_{name}"
    for number, name in enumerate(
        "jan feb mar apr may jun jul aug sep oct nov dec".split(), 1
    )
)
DEPT_SEASONALITY_PIVOT = f"""
SELECT dept, avg(weekly_sales) AS avg_sales, {_MONTH_INDEXES}
FROM sales_data WHERE dept IS NOT NULL AND date IS NOT NULL GROUP BY dept HAVING avg_sales > 0"""

_WINNERS = f"""(
FROM {STORE_WEEKS}
QUALIFY row_number() OVER (PARTITION BY date ORDER BY weekly_sales DESC, store) = 1)"""

WEEKLY_TOP_STORE = f"""
SELECT date, store AS top_store, CAST(weekly_sales AS DOUBLE) AS total_sales FROM {_WINNERS}"""

# Recursive CTE that builds each run of consecutive ``weeks`` from the week with no predecessor.
_CHAINS = """
chains AS (
    SELECT date AS start_date, * FROM weeks later
    WHERE NOT EXISTS (FROM weeks WHERE store = later.store AND date = later.date - 7)
    UNION ALL
    SELECT start_date, weeks.*
    FROM chains JOIN weeks ON weeks.store = chains.store AND weeks.date = chains.date + 7)"""

TOP_STORE_STREAKS = f"""
WITH RECURSIVE weeks AS {_WINNERS}, {_CHAINS}
SELECT start_date, store, max(date) AS end_date, CAST(count(*) AS INTEGER) AS weeks,
    {TOTAL} AS total_sales
FROM chains GROUP BY ALL"""

WORST_LEAP_YEAR_STORE = f"""
SELECT store, {TOTAL} AS total_sales FROM sales_data
WHERE store IS NOT NULL AND weekly_sales IS NOT NULL AND {_IN_LEAP_YEAR}
GROUP BY store ORDER BY sum(weekly_sales), store LIMIT 1"""

WEEKLY_CHEAPEST_FUEL_STORE = """
SELECT date, min(store) AS store, min(fuel_price) AS min_fuel_price,
    count(DISTINCT store) AS tied_stores
FROM (
    FROM features_data WHERE store IS NOT NULL AND date IS NOT NULL AND isfinite(fuel_price)
    QUALIFY fuel_price = min(fuel_price) OVER (PARTITION BY date))
GROUP BY date"""

DEPT_PERFORMANCE = f"""
SELECT dept, {TOTAL} AS total_sales, count(DISTINCT date) AS weeks, count(DISTINCT store) AS stores,
    total_sales / weeks AS avg_weekly_sales,
    rank() OVER (ORDER BY sum(weekly_sales) DESC) AS sales_rank
FROM sales_data WHERE dept IS NOT NULL AND date IS NOT NULL AND weekly_sales IS NOT NULL
GROUP BY dept"""

DEPT_ABC_CLASSES = """
SELECT store, dept, CAST(amount AS DOUBLE) AS total_sales, CAST(place AS INTEGER) AS position,
    so_far / whole AS cumulative_share,
    CASE WHEN (so_far - amount) * 100 < whole * 80 THEN 'A'
         WHEN (so_far - amount) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS place, sum(amount) OVER best_first AS so_far,
        sum(amount) OVER (PARTITION BY store) AS whole
    FROM (SELECT store, dept, sum(weekly_sales) AS amount FROM sales_data
          WHERE store IS NOT NULL AND dept IS NOT NULL GROUP BY ALL HAVING amount > 0)
    WINDOW best_first AS (PARTITION BY store ORDER BY amount DESC, dept))"""

STORE_PEER_RANKING = f"""
SELECT *, count(*) OVER (PARTITION BY type, year) AS peers,
    row_number() OVER (PARTITION BY type, year ORDER BY sales_per_area DESC, store) AS peer_position
FROM (
    SELECT store, CAST(year(date) AS INTEGER) AS year, type, count(*) AS weeks,
        sum(weekly_sales * 100) / (count(*) * max(size) * 100) AS sales_per_area
    FROM {STORE_WEEKS} JOIN {STORE_ATTRIBUTES} USING (store)
    WHERE type IS NOT NULL AND size > 0 GROUP BY ALL)"""

_WEEKS_WITH_CONDITIONS = (
    f"(FROM {STORE_WEEKS} JOIN {STORE_WEEK_CONDITIONS} USING (store, date))"
)

OFFER_COMPARISON_BY_STORE = f"""
SELECT store,
    CASE sign(total_markdown) WHEN 1 THEN 'with' WHEN 0 THEN 'without' ELSE 'negative' END
        AS offer_class,
    count(*) AS weeks, avg(weekly_sales) AS avg_weekly_sales
FROM {_WEEKS_WITH_CONDITIONS} GROUP BY ALL"""

MARKDOWN_KIND_COMPARISON = f"""
SELECT kind, CAST(year(date) AS INTEGER) AS year, count(*) AS store_weeks,
    sum(spent) AS total_spent, avg(weekly_sales) AS avg_weekly_sales,
    CASE WHEN sum(weekly_sales) > 0 THEN sum(spent) / {TOTAL} END AS spend_share
FROM {_WEEKS_WITH_CONDITIONS} UNPIVOT (spent FOR kind IN ({", ".join(MARKDOWN_NAMES)}))
WHERE spent > 0 GROUP BY ALL"""

OFFER_CAMPAIGNS = f"""
WITH RECURSIVE weeks AS (FROM {STORE_WEEK_CONDITIONS} WHERE total_markdown > 0), {_CHAINS},
campaigns AS (
    SELECT store, start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS weeks,
        sum(total_markdown) AS total_markdown
    FROM chains GROUP BY store, start_date)
SELECT campaigns.*,
    avg(weekly_sales) FILTER (date BETWEEN start_date AND end_date) AS avg_during,
    avg(weekly_sales) FILTER (start_date - date BETWEEN 1 AND 28) AS avg_before,
    avg(weekly_sales) FILTER (date - end_date BETWEEN 1 AND 28) AS avg_after
FROM campaigns LEFT JOIN {STORE_WEEKS} USING (store) GROUP BY ALL"""

FEATURES_FILL_FORWARD = f"""
SELECT store, date,
    last_value(fuel IGNORE NULLS) OVER so_far AS fuel_price,
    last_value(prices IGNORE NULLS) OVER so_far AS cpi,
    last_value(jobless IGNORE NULLS) OVER so_far AS unemployment,
    CAST(list_count([fuel_price, cpi, unemployment]) - list_count([fuel, prices, jobless])
        AS INTEGER) AS filled
FROM (
    SELECT store, date, max({finite_or_null("fuel_price")}) AS fuel,
        max(nullif({finite_or_null("cpi")}, 0)) AS prices, max({finite_or_null("unemployment")}) AS jobless
    FROM features_data WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
WINDOW so_far AS (PARTITION BY store ORDER BY date)"""

EXPECTED_SALES_ABOVE_8_UNEMPLOYMENT = f"""
SELECT store, dept,
    count(*) FILTER (unemployment > 8) AS high_weeks,
    avg(weekly_sales) FILTER (unemployment > 8) AS expected_sales,
    count(*) FILTER (unemployment <= 8) AS other_weeks,
    avg(weekly_sales) FILTER (unemployment <= 8) AS other_avg_sales
FROM {SERIES_WEEKS} JOIN {STORE_WEEK_CONDITIONS} USING (store, date)
GROUP BY ALL HAVING high_weeks > 0"""

SALES_DRIVER_CORRELATIONS = f"""
SELECT store, driver, count(*) AS weeks,
    CASE WHEN count(DISTINCT weekly_sales) > 1 AND count(DISTINCT value) > 1
        THEN corr(weekly_sales, value) END AS correlation
FROM {_WEEKS_WITH_CONDITIONS}
    UNPIVOT (value FOR driver IN (temperature, fuel_price, cpi, unemployment, total_markdown))
GROUP BY ALL HAVING weeks >= 10"""

SAME_STORE_GROWTH = f"""
SELECT store, CAST(year(date) AS INTEGER) AS year, count(*) AS pairs, {TOTAL} AS total_sales,
    CAST(sum(prior_sales) AS DOUBLE) AS prior_sales,
    CASE WHEN sum(prior_sales) > 0 THEN sum(weekly_sales) / sum(prior_sales) END AS growth_ratio
FROM {YEAR_ON_YEAR_WEEKS} GROUP BY ALL"""

SALES_GROWTH_BRIDGE = f"""
WITH later AS (SELECT store, dept, date, weekly_sales AS now FROM {SERIES_WEEKS}),
earlier AS (SELECT store, dept, date + 364 AS date, now AS prior FROM later)
SELECT store, CAST(year(date) AS INTEGER) AS year,
    CAST(coalesce(sum(prior), 0) AS DOUBLE) AS prior_sales,
    CAST(coalesce(sum(now - prior), 0) AS DOUBLE) AS comparable_change,
    CAST(coalesce(sum(now) FILTER (prior IS NULL), 0) AS DOUBLE) AS added_sales,
    CAST(coalesce(sum(prior) FILTER (now IS NULL), 0) AS DOUBLE) AS dropped_sales,
    CAST(coalesce(sum(now), 0) AS DOUBLE) AS total_sales
FROM later FULL JOIN earlier USING (store, dept, date)
WHERE date IN (SELECT date FROM later INTERSECT SELECT date FROM earlier) GROUP BY ALL"""

STORE_DEPT_RUNNING_SALES = f"""
SELECT store, dept, now.date, CAST(now.weekly_sales AS DOUBLE) AS total_sales,
    CAST(max(past.weekly_sales) FILTER (now.date - past.date = 7) AS DOUBLE) AS previous_week_sales,
    avg(past.weekly_sales) FILTER (now.date - past.date <= 27) AS avg_4_weeks,
    CAST(sum(past.weekly_sales) FILTER (year(past.date) = year(now.date)) AS DOUBLE) AS year_to_date
FROM {SERIES_WEEKS} now JOIN {SERIES_WEEKS} past USING (store, dept)
WHERE now.date - past.date BETWEEN 0 AND 366 GROUP BY ALL"""

SALES_OUTLIER_WEEKS = f"""
WITH centred AS (
    SELECT *, median(CAST(weekly_sales AS DECIMAL(38, 4))) OVER series AS middle
    FROM {SERIES_WEEKS} WINDOW series AS (PARTITION BY store, dept)
    QUALIFY count(*) OVER series >= 8),
scaled AS (
    SELECT *, median(abs(weekly_sales - middle)) OVER (PARTITION BY store, dept) AS deviation
    FROM centred)
SELECT store, dept, date, CAST(weekly_sales AS DOUBLE) AS total_sales,
    CAST(middle AS DOUBLE) AS median_sales, CAST(deviation AS DOUBLE) AS median_deviation,
    CASE WHEN weekly_sales > middle THEN 'high' ELSE 'low' END AS direction
FROM scaled WHERE deviation > 0 AND abs(weekly_sales - middle) > 5 * deviation"""

_INDEX_PASSES = ",".join(
    f"""
levels_{step} AS (
    SELECT store, dept, {TOTAL} / sum(factor) AS level
    FROM sold JOIN index_{step} USING (date) GROUP BY ALL),
index_{step + 1} AS (
    SELECT date, count(*) AS series_count, {TOTAL} / sum(level) AS factor
    FROM sold JOIN levels_{step} USING (store, dept) GROUP BY ALL)"""
    for step in range(10)
)
LIKE_FOR_LIKE_SALES_INDEX = f"""
WITH sold AS MATERIALIZED (FROM {SERIES_WEEKS} WHERE weekly_sales > 0),
index_0 AS (SELECT DISTINCT date, 1 AS factor FROM sold), {_INDEX_PASSES}
SELECT date, series_count, factor / avg(factor) OVER () AS sales_index FROM index_10"""
