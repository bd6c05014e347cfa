"""Aggregation and formatting of monetary amounts stored as doubles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, format_number, lit, rint, when

from tillhouse.functions import ColumnOrName, as_column


def is_finite(amount: ColumnOrName) -> Column:
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(amount) < math.inf


def finite_or_null(amount: ColumnOrName) -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    return when(is_finite(amount), as_column(amount))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to cents, or null if it is not finite. Amounts with cent precision become whole numbers.

    Doubles add whole numbers exactly up to 2**53, so their sums are independent of row order and partitioning,
    and much cheaper than decimal arithmetic. Fractional cents are preserved without rounding.
    """
    amount = as_column(amount)
    cents = amount * 100
    rounded_cents = rint(cents)
    return when(
        is_finite(amount),
        when(rounded_cents / 100 == amount, rounded_cents).otherwise(cents),
    )


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the finite amounts in a group, including negative values. Return 0 if there are none."""
    return coalesce(F.sum(to_cents(amount)) / 100, lit(0.0))


def to_rounded_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to the nearest whole number of cents for ranking and comparison."""
    return F.round(as_column(amount) * 100)


def dollar_text(amount: ColumnOrName) -> Column:
    """Format an amount as a dollar string, such as ``$1,234.50``."""
    return concat(lit("$"), format_number(amount, 2))
