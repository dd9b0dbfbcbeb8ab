"""DuckDB SQL equivalents of the shared operators, as subqueries over a data directory's tables.

The ``sql`` modules are simple reference implementations that define the expected results. They
share no code with the Spark implementation, and the tests compare the two.
"""


def parse_integer(column: str, max_digits: int = 18, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses an unsigned integer of up to ``max_digits`` digits, else null."""
    return f"CAST(nullif(regexp_extract({column}, '^ *([0-9]{{1,{max_digits}}}) *$', 1), '') AS {sql_type})"


def number(column: str, sql_type: str) -> str:
    """Return SQL that parses a plain decimal number as ``sql_type``, else null."""
    extracted = f"regexp_extract({column}, '^ *(-?[0-9]{{1,15}}([.][0-9]+)?) *$', 1)"
    return f"CAST(nullif({extracted}, '') AS {sql_type})"


def day(column: str, date_format: str = "%d/%m/%Y") -> str:
    """Return SQL that parses a date if the text round-trips through ``date_format``, else null."""
    parsed = f"CAST(try_strptime({column}, '{date_format}') AS DATE)"
    is_valid = f"strftime({parsed}, '{date_format}') = trim({column}, ' ') AND year({parsed}) > 0"
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def finite_or_null(column: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def latest(relation: str, key: str) -> str:
    """Return a subquery that selects the latest line for each key."""
    window_spec = (
        f"PARTITION BY {key} ORDER BY arrived_at DESC, file_name DESC, line_no DESC"
    )
    return f"(FROM {relation} QUALIFY row_number() OVER ({window_spec}) = 1)"


def parsed_sales(relation: str) -> str:
    """Return a subquery that parses raw sales lines into typed columns."""
    return f"""(
    SELECT * REPLACE (
        {parse_integer("store")} AS store, {parse_integer("dept")} AS dept, {day("date")} AS date,
        {number("weekly_sales", "DECIMAL(18, 2)")} AS weekly_sales, {HOLIDAY_FLAG} AS isholiday)
    FROM {relation})"""


def csv_fields(line: str) -> str:
    """Return SQL that splits a CSV line into a list of unquoted fields."""
    return f"""list_transform(
    regexp_extract_all(',' || {line}, ',(("([^"]|"")*"?)?[^,]*)', 1),
    lambda field: CASE WHEN starts_with(field, '"')
        THEN replace(regexp_replace(field, '^"(([^"]|"")*)"?', '\\1'), '""', '"') ELSE field END)"""


MARKDOWN_NAMES = ["markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]
MEASURE_NAMES = ["temperature", "fuel_price", *MARKDOWN_NAMES, "cpi", "unemployment"]

HOLIDAY_FLAG = "CASE WHEN lower(trim(isholiday, ' ')) = 'true' THEN 1 ELSE 0 END"
CLEAN_TYPE = "nullif(upper(trim(type, ' ')), '')"
MARKDOWN_TOTAL = (
    "("
    + " + ".join(f"coalesce({finite_or_null(name)}, 0)" for name in MARKDOWN_NAMES)
    + ")"
)
TOTAL = "CAST(sum(weekly_sales) AS DOUBLE)"
VALID_SALES_PREDICATE = "store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL AND weekly_sales IS NOT NULL"
SALES_COLUMNS = "store, dept, date, weekly_sales, isholiday"
FEATURE_COLUMNS = f"store, date, {', '.join(MEASURE_NAMES)}, isholiday"

PARSED_SALES = parsed_sales("sales_raw")
DISTINCT_SALES = f"(SELECT DISTINCT {SALES_COLUMNS} FROM {PARSED_SALES})"
LATEST_SALES = latest(
    f"(FROM {PARSED_SALES} WHERE {VALID_SALES_PREDICATE})", "store, dept, date"
)

PARSED_FEATURES = f"""(
SELECT * REPLACE (
    {parse_integer("store")} AS store, {day("date")} AS date, {HOLIDAY_FLAG} AS isholiday,
    {", ".join(f"{number(name, 'DOUBLE')} AS {name}" for name in MEASURE_NAMES)})
FROM features_raw WHERE ends_with(file_name, '.csv'))"""
DISTINCT_FEATURES = f"(SELECT DISTINCT {FEATURE_COLUMNS} FROM {PARSED_FEATURES})"
LATEST_FEATURES = latest(
    f"(FROM {PARSED_FEATURES} WHERE store IS NOT NULL AND date IS NOT NULL)",
    "store, date",
)

PARSED_STORES = f"""(
FROM (
    SELECT * REPLACE (
        {parse_integer("store")} AS store, {CLEAN_TYPE} AS type,
        {parse_integer("size", 9, "INTEGER")} AS size)
    FROM store_raw)
WHERE store IS NOT NULL)"""

STORE_ATTRIBUTES = f"""(
SELECT store, min({CLEAN_TYPE}) AS type, max(size) AS size FROM store_data GROUP BY store)"""

STORE_WEEKS = """(
SELECT store, date, sum(weekly_sales) AS weekly_sales FROM sales_data
WHERE store IS NOT NULL AND date IS NOT NULL AND weekly_sales IS NOT NULL GROUP BY store, date)"""

SERIES_WEEKS = f"""(
SELECT store, dept, date, sum(weekly_sales) AS weekly_sales FROM sales_data
WHERE {VALID_SALES_PREDICATE} GROUP BY store, dept, date)"""

YEAR_ON_YEAR_WEEKS = f"""(
SELECT now.*, prior.weekly_sales AS prior_sales
FROM {SERIES_WEEKS} now JOIN {SERIES_WEEKS} prior
    ON prior.store = now.store AND prior.dept = now.dept AND prior.date = now.date - 364)"""

STORE_WEEK_CONDITIONS = f"""(
SELECT store, date, {", ".join(f"max({finite_or_null(name)}) AS {name}" for name in MEASURE_NAMES)},
    max({MARKDOWN_TOTAL}) AS total_markdown
FROM features_data WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY store, date)"""

SALES_FILE_LINES = f"""(
SELECT path, arrived_at, content, lines,
    list_transform(lines[1], lambda name: lower(trim(name, ' '))) AS header
FROM (
    SELECT *, list_transform(
        list_filter(
            string_split(
                replace(regexp_replace(content, '^' || chr(65279), ''), e'\\r\\n', e'\\n'), e'\\n'),
            lambda line: line <> ''),
        lambda line: {csv_fields("line")}) AS lines
    FROM sales_files))"""
