"""Column expressions for calculating and aggregating monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMALS = 4


def line_amount() -> Column:
    """Return quantity times unit price, or null if the price is missing."""
    return F.col("quantity") * F.col("price")


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def round_money(amount: Column | str) -> Column:
    """Round an amount to remove floating-point noise, so that equal sums rank as ties."""
    return F.round(amount, MONEY_DECIMALS)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def average_order_value() -> Column:
    """Return ``revenue / order_count``, or null if there are no orders."""
    return safe_ratio(F.col("revenue"), F.col("order_count"))
