"""Totals and averages by store type, department and period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    explode,
    grouping,
    last,
    lit,
    min_by,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tillbook.analyses.reports import APRIL, mean_visits, store_week_visits, total_sales
from tillbook.functions.dates import WEEK_DAYS
from tillbook.functions.measures import exact_mean, exact_sum, safe_ratio
from tillbook.operators.cleaning import latest_lines, parse_stores
from tillbook.operators.joins import join_calendar
from tillbook.operators.stores import store_attributes
from tillbook.operators.weekly import holiday_calendar, all_not_null
from tillbook.schemas import STORE_WEEK_KEY

MONTH_NAMES = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
# Maps each week offset from a holiday to its column name in the holiday profile.
HOLIDAY_OFFSET_LABELS = {
    -2: "two_weeks_before",
    -1: "week_before",
    0: "holiday_week",
    1: "week_after",
    2: "two_weeks_after",
}


def subtotals(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate sales into a ``row_count`` and a decimal ``amount`` per group."""
    return sales.groupBy(*group_cols).agg(
        count("*").alias("row_count"), F.sum("weekly_sales").alias("amount")
    )


def visits_overall(
    sales: DataFrame,
    features: DataFrame,
    stores: DataFrame,
    store_type: str = "B",
    month: int = APRIL,
) -> DataFrame:
    """Return average customer visits across all sales rows for a store type and month."""
    return store_week_visits(sales, features, stores, store_type, month).agg(
        lit(store_type).alias("type"),
        count_distinct("store").alias("stores"),
        mean_visits(),
    )


def holiday_rows(sales: DataFrame) -> DataFrame:
    """Filter sales to holiday-week rows with a non-null amount."""
    return sales.filter((col("isholiday") == 1) & all_not_null("weekly_sales"))


def type_subtotals(sales: DataFrame, stores: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``subtotals`` by store and ``group_cols``, with store ``type`` (null if unknown)."""
    store_types = store_attributes(stores).select("store", "type")
    return subtotals(sales, "store", *group_cols).join(store_types, "store", "left")


def type_averages(subtotals_df: DataFrame) -> DataFrame:
    """Aggregate subtotals into ``row_count`` and ``avg_sales`` per store type."""
    return subtotals_df.groupBy("type").agg(
        F.sum("row_count").alias("row_count"),
        (exact_sum("amount") / F.sum("row_count")).alias("avg_sales"),
    )


def holiday_avg_by_type(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Average holiday-week sales rows by store type; unknown stores have a null type."""
    return type_averages(type_subtotals(holiday_rows(sales), stores))


def dept_calendar_month_sales(sales: DataFrame) -> DataFrame:
    """Return each department's sales by year and month, excluding rows with a null date."""
    year = F.year("date").alias("year")
    month = F.month("date").alias("month")
    return total_sales(sales.filter(all_not_null("date")), "dept", year, month)


def sales_rollup(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return yearly sales per store, with subtotals per type and year and a grand total.

    ``level`` distinguishes subtotals from groups whose year, type or store is null in the data.
    """
    sales_with_year = sales.withColumn("year", F.year("date"))
    agg_exprs = [
        zeroifnull(F.sum("row_count")).alias("row_count"),
        exact_sum("amount").alias("total_sales"),
    ]
    group_cols = ["year", "type", "store"]
    level = when(grouping("store") == 0, "store").when(grouping("type") == 0, "type")
    yearly_totals = (
        type_subtotals(sales_with_year, stores, "year")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(level.otherwise("year").alias("level"), *agg_exprs)
    )
    # A rollup emits no grand total for empty input. This aggregation reuses the shuffle above.
    grand_total = subtotals(sales_with_year, "store", "year").agg(
        lit("all").alias("level"), *agg_exprs
    )
    return yearly_totals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", *group_cols, "row_count", "total_sales"
    )


def sales_by_type_as_of(sales: DataFrame, store_lines: DataFrame) -> DataFrame:
    """Return yearly sales by store type as of the sale date.

    A type is effective from the start of the day its master record arrived. To avoid a range join,
    changes and sales are each reduced to one row per store and day, then unioned to forward-fill
    the type.
    """
    type_records = parse_stores(store_lines).filter(all_not_null("store", "type"))
    changes = latest_lines(
        type_records.withColumn("date", to_date("arrived_at")), STORE_WEEK_KEY
    )
    totals = subtotals(
        sales.filter(all_not_null(*STORE_WEEK_KEY, "weekly_sales")), *STORE_WEEK_KEY
    )
    as_of_window = Window.partitionBy("store").orderBy("date")
    return (
        totals.unionByName(
            changes.select(*STORE_WEEK_KEY, "type"), allowMissingColumns=True
        )
        .withColumn("type", last("type", ignorenulls=True).over(as_of_window))
        .filter(all_not_null("row_count"))
        .groupBy("type", F.year("date").alias("year"))
        .agg(
            count_distinct("store").alias("stores"),
            F.sum("row_count").alias("row_count"),
            exact_sum("amount").alias("total_sales"),
        )
    )


def holiday_uplift_by_dept(sales: DataFrame) -> DataFrame:
    """Return each department's mean sales in holiday and regular weeks, and their ratio."""
    is_holiday = col("isholiday").eqNullSafe(1)
    holiday_sales = when(is_holiday, col("weekly_sales"))
    regular_sales = when(~is_holiday, col("weekly_sales"))
    return (
        sales.filter(all_not_null("dept", "weekly_sales"))
        .groupBy("dept")
        .agg(
            count(holiday_sales).alias("holiday_rows"),
            count(regular_sales).alias("regular_rows"),
            exact_mean(holiday_sales).alias("holiday_avg"),
            exact_mean(regular_sales).alias("regular_avg"),
        )
        .withColumn("uplift_ratio", safe_ratio(col("holiday_avg"), col("regular_avg")))
    )


def holiday_week_profile(sales: DataFrame) -> DataFrame:
    """Return each department's mean sales around holidays, relative to its ``regular_avg``.

    This shows whether a holiday adds sales or only shifts them from adjacent weeks. A date is a
    holiday if most of its rows are flagged. A week near two holidays is assigned to the nearer one,
    with ties going to the upcoming holiday. All other dates are regular.
    """
    offset = col("offset")
    holiday_offsets = (
        holiday_calendar(sales)
        .filter(col("holiday") == 1)
        .withColumn("offset", explode(lit(list(HOLIDAY_OFFSET_LABELS))))
        .groupBy(date_add("date", offset * WEEK_DAYS).alias("date"))
        .agg(min_by(offset, struct(F.abs(offset), offset)).alias("offset"))
    )

    def mean_at_offset(week_offset: int | None) -> Column:
        return exact_mean(when(offset.eqNullSafe(week_offset), col("weekly_sales")))

    regular_avg = mean_at_offset(None)
    indexes = [
        safe_ratio(mean_at_offset(week_offset), regular_avg).alias(name)
        for week_offset, name in HOLIDAY_OFFSET_LABELS.items()
    ]
    return (
        join_calendar(
            sales.filter(all_not_null("dept", "date", "weekly_sales")),
            holiday_offsets,
            "left",
        )
        .groupBy("dept")
        .agg(regular_avg.alias("regular_avg"), *indexes)
    )


def dept_seasonality_pivot(sales: DataFrame) -> DataFrame:
    """Return each department's ratio of monthly to overall mean sales, with one column per month.

    Departments whose overall mean is not positive have no meaningful index and are excluded.
    """
    valid_sales = sales.filter(all_not_null("dept", "date", "weekly_sales"))
    monthly_totals = subtotals(
        valid_sales.withColumn("month", F.month("date")), "dept", "month"
    )
    month_mean = col("amount").cast("double") / col("row_count")
    overall_mean = exact_sum("amount") / F.sum("row_count")
    indexes = [
        safe_ratio(F.max(when(col("month") == number, month_mean)), overall_mean).alias(
            f"index_{name}"
        )
        for number, name in enumerate(MONTH_NAMES, start=1)
    ]
    return (
        monthly_totals.groupBy("dept")
        .agg(overall_mean.alias("avg_sales"), *indexes)
        .filter(col("avg_sales") > 0)
    )
