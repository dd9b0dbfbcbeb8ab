"""Calendar helpers. A trading week is identified by the date of its Friday."""

import datetime
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, month, next_day, weekday, when

WEEK_DAYS = 7
# Exactly 52 weeks, so that the matching date in the prior year falls on the same weekday.
TRADING_YEAR_DAYS = 364

_FRIDAY = 4


def is_leap_year(year: Column) -> Column:
    """Return whether the year is a leap year."""
    return when(year % 100 == 0, year % 400 == 0).otherwise(year % 4 == 0)


def calendar_year(columns: Collection[str]) -> Column:
    """Return the year, using a partition column if available to enable partition pruning."""
    if "year" in columns:
        return col("year")
    return expr("year_month DIV 100") if "year_month" in columns else F.year("date")


def calendar_month(columns: Collection[str]) -> Column:
    """Return the month number, using a partition column if available; see ``calendar_year``."""
    return (
        expr("int(pmod(year_month, 100))") if "year_month" in columns else month("date")
    )


def is_friday(date: Column) -> Column:
    """Return whether the date is a Friday, and so identifies a trading week."""
    return weekday(date) == _FRIDAY


def nearest_friday(date: Column) -> Column:
    """Map a date to its trading week by rounding to the nearest Friday, up to three days away."""
    return next_day(date_sub(date, 4), "Fri")


def nearest_friday_date(date: datetime.date) -> datetime.date:
    """Round a Python date to the nearest Friday; see ``nearest_friday``."""
    return date + datetime.timedelta(
        days=(_FRIDAY - date.weekday() + 3) % WEEK_DAYS - 3
    )
