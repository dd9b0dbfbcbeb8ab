"""Business measures and shared numeric helpers.

Monetary amounts are summed as decimals and cast to double only at the end, so totals do not
depend on partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    expr,
    shiftright,
    stddev_pop,
    try_divide,
    when,
)

from tillbook.schemas import MARKDOWNS, MONEY, MONEY_TOTAL

HIGH_UNEMPLOYMENT = 8.0

# The largest amount, expressed in cents, needs 60 bits.
_HALF_BITS = 30


def _is_finite(column: str) -> str:
    # Spark orders NaN above infinity.
    return f"abs({column}) < double('Infinity')"


def finite_or_null(column: str) -> Column:
    """Return the column's value, or null if it is NaN or infinite."""
    return expr(f"if({_is_finite(column)}, {column}, NULL)")


def valid_cpi_or_null() -> Column:
    """Return the CPI, or null if it is missing, non-finite or the placeholder 0."""
    return expr(f"if({_is_finite('cpi')} AND cpi != 0, cpi, NULL)")


def customer_visits() -> Column:
    """Estimate customer visits as sales divided by CPI, or 0 if there is no valid CPI."""
    return when(valid_cpi_or_null().isNull(), 0.0).otherwise(
        col("weekly_sales") / valid_cpi_or_null()
    )


def total_markdown() -> Column:
    """Sum a feature row's markdown columns, treating null and non-finite values as 0."""
    return expr(
        " + ".join(f"if({_is_finite(column)}, {column}, 0)" for column in MARKDOWNS)
    )


def sales_sum(sales: DataFrame) -> Column:
    """Aggregate: return the decimal sum of ``weekly_sales``, or null if there are no values.

    High-precision decimal sums are slow in Spark, so amounts are converted to cents and their
    high and low bits are summed as separate integers. This supports 8 billion amounts of any size
    per group without overflow.
    """
    amount = col("weekly_sales")
    if sales.select(amount).schema[0].dataType != MONEY:
        return F.sum(amount)
    cents = (amount * 100).cast("bigint")
    high_sum = F.sum(shiftright(cents, _HALF_BITS))
    low_sum = F.sum(cents.bitwiseAND(2**_HALF_BITS - 1))
    total_cents = high_sum.cast("decimal(19, 0)") * 2**_HALF_BITS + low_sum
    return (total_cents * expr("0.01BD")).cast(MONEY_TOTAL)


def exact_sum(amount: Column | str) -> Column:
    """Aggregate: return the sum of non-null amounts as a double, or null if there are none."""
    return F.sum(amount).cast("double")


def exact_mean(amount: Column | str, count_col: Column | str | None = None) -> Column:
    """Aggregate: return the mean of non-null amounts. ``avg`` would round to six decimal places.

    For pre-aggregated rows, ``count_col`` gives the number of non-null amounts in each sum.
    """
    return try_divide(
        exact_sum(amount), count(amount) if count_col is None else F.sum(count_col)
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return numerator.cast("double") / when(denominator > 0, denominator.cast("double"))


def has_multiple_values(column: Column | str) -> Column:
    """Aggregate: return whether the group has at least two distinct non-null values."""
    return F.min(column) != F.max(column)


def correlation(x_col: str, y_col: str) -> Column:
    """Aggregate: Pearson correlation of two non-null columns, or null if either is constant."""
    stddev_product = stddev_pop(x_col) * stddev_pop(y_col)
    return when(
        has_multiple_values(x_col) & has_multiple_values(y_col),
        try_divide(covar_pop(x_col, y_col), stddev_product),
    )
