"""Queries that run each model on the tables in a data directory with default parameters."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import baselines, forecasts, planning, stock
from tillbook.sources.dataset import Dataset

# Models are trained on the weeks before this date and evaluated on the rest.
HOLDOUT_START_DATE = datetime.date(2023, 9, 1)


def seasonal_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the seasonal naive forecast (same week last year) per department."""
    return baselines.seasonal_backtest(Dataset(spark, data_dir).sales)


def smoothed_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's sales for each store department from its smoothed level and trend."""
    return baselines.smoothed_forecast(Dataset(spark, data_dir).sales)


def normal_week_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline weekly sales for each store department, excluding outlier weeks."""
    return baselines.normal_week_baseline(Dataset(spark, data_dir).sales)


def high_unemployment_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast department sales for holdout weeks with unemployment above 8 percent."""
    dataset = Dataset(spark, data_dir)
    return forecasts.high_unemployment_forecast(
        dataset.sales, dataset.features, HOLDOUT_START_DATE
    )


def store_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast store sales for the holdout weeks, with 80 percent prediction intervals."""
    dataset = Dataset(spark, data_dir)
    return forecasts.store_forecast_intervals(
        dataset.sales, dataset.features, HOLDOUT_START_DATE
    )


def reconciled_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 13 weeks by store department, store, department, store type and chain."""
    dataset = Dataset(spark, data_dir)
    return planning.demand_plan(dataset.sales, dataset.features, dataset.stores)


def demand_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the demand plan on the last 13 weeks and return error metrics per level."""
    dataset = Dataset(spark, data_dir)
    return planning.demand_plan_backtest(
        dataset.sales, dataset.features, dataset.stores
    )


def store_dept_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two weeks' stock cover per active store department at a 95 percent service level."""
    dataset = Dataset(spark, data_dir)
    return stock.stock_levels(dataset.sales, dataset.features)
