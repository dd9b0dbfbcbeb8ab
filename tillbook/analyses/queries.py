"""Entry points that run each analysis on a data directory with its default parameters."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analyses import estimates, offers, reports, summaries, trends
from tillbook.sources.dataset import Dataset


def type_b_april_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average April customer visits for each type B store."""
    data = Dataset(spark, data_dir)
    return reports.visits_by_store(data.sales, data.features, data.stores)


def holiday_avg_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's average department sales in holiday weeks."""
    return reports.holiday_avg_by_store(Dataset(spark, data_dir).sales)


def leap_year_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's sales in leap years."""
    return reports.leap_year_sales_by_store(Dataset(spark, data_dir).sales)


def high_unemployment_avg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales per store department at each unemployment rate of 8 percent or more."""
    data = Dataset(spark, data_dir)
    return reports.high_unemployment_avg_sales(data.sales, data.features)


def dept_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's sales by month of the year."""
    return reports.dept_month_sales(Dataset(spark, data_dir).sales)


def top_store_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weeks in which each store had the chain's highest sales."""
    return reports.top_store_week_counts(Dataset(spark, data_dir).sales)


def store_dept_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales by store and department."""
    return reports.store_dept_sales(Dataset(spark, data_dir).sales)


def store_week_min_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum fuel price by store and week."""
    return reports.store_week_min_fuel(Dataset(spark, data_dir).features)


def store_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's sales by calendar year."""
    return reports.store_year_sales(Dataset(spark, data_dir).sales)


def weekly_sales_with_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and markdown spend for store weeks with offers."""
    data = Dataset(spark, data_dir)
    return reports.weekly_sales_with_offers(data.sales, data.features)


def weekly_sales_without_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for store weeks without offers."""
    data = Dataset(spark, data_dir)
    return reports.weekly_sales_without_offers(data.sales, data.features)


def type_b_april_visits_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average April customer visits across all type B stores."""
    data = Dataset(spark, data_dir)
    return summaries.visits_overall(data.sales, data.features, data.stores)


def holiday_avg_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average holiday-week sales by store type."""
    data = Dataset(spark, data_dir)
    return summaries.holiday_avg_by_type(data.sales, data.stores)


def dept_calendar_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's sales by year and month."""
    return summaries.dept_calendar_month_sales(Dataset(spark, data_dir).sales)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales by store, with subtotals and a grand total."""
    data = Dataset(spark, data_dir)
    return summaries.sales_rollup(data.sales, data.stores)


def sales_by_type_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales by store type as of the sale date."""
    data = Dataset(spark, data_dir)
    return summaries.sales_by_type_as_of(data.sales, data.store_lines)


def holiday_uplift_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's sales uplift in holiday weeks."""
    return summaries.holiday_uplift_by_dept(Dataset(spark, data_dir).sales)


def holiday_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's sales profile from two weeks before a holiday to two weeks after."""
    return summaries.holiday_week_profile(Dataset(spark, data_dir).sales)


def dept_seasonality_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's seasonal index, with one column per month."""
    return summaries.dept_seasonality_pivot(Dataset(spark, data_dir).sales)


def offer_comparison_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's average weekly sales with and without offers."""
    data = Dataset(spark, data_dir)
    return offers.offer_comparison_by_store(data.sales, data.features)


def markdown_kind_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five markdown kinds by yearly usage, spend and sales."""
    data = Dataset(spark, data_dir)
    return offers.markdown_kind_comparison(data.sales, data.features)


def offer_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales before, during and after each run of consecutive offer weeks."""
    data = Dataset(spark, data_dir)
    return offers.offer_campaigns(data.sales, data.features)


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's year-over-year growth for comparable departments and weeks."""
    return trends.same_store_growth(Dataset(spark, data_dir).sales)


def sales_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each store's year-over-year change into comparable, added and dropped sales."""
    return trends.growth_bridge(Dataset(spark, data_dir).sales)


def store_dept_running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly, prior-week, four-week mean and year-to-date sales per store department."""
    return trends.running_sales(Dataset(spark, data_dir).sales)


def sales_outlier_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store department's weeks with unusually high or low sales."""
    return trends.outlier_weeks(Dataset(spark, data_dir).sales)


def like_for_like_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weekly index of chain sales, adjusted for openings and closures."""
    return trends.like_for_like_index(Dataset(spark, data_dir).sales)


def dept_sales_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each department's weekly sales."""
    return estimates.dept_sales_quantiles(Dataset(spark, data_dir).sales)


def active_store_depts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active store departments per month, per year and overall."""
    return estimates.active_store_depts(Dataset(spark, data_dir).sales)


def sales_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to ten sales rows per store and year."""
    return estimates.audit_sample(Dataset(spark, data_dir).sales)
