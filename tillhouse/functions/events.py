"""Predicates and aggregate expressions for event rows."""

from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_distinct,
    isnull,
    when,
    xxhash64,
)

from tillhouse.functions import ColumnOrName
from tillhouse.functions.money import money_sum
from tillhouse.schemas import CART, PURCHASE, VIEW


def is_view() -> Column:
    return col("event_type") == VIEW


def is_cart() -> Column:
    return col("event_type") == CART


def is_purchase() -> Column:
    return col("event_type") == PURCHASE


def has(*columns: str) -> Column:
    """Return true where all ``columns`` are non-null. Empty strings count as non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def is_in_null_safe(column: str, values: Collection) -> Column:
    """Return true where ``column`` is in ``values``, which may include ``None`` to match nulls."""
    in_values = col(column).isin([value for value in values if value is not None])
    return in_values | col(column).isNull() if None in values else in_values


def purchase_revenue() -> Column:
    """Sum the purchase revenue in a group, ignoring other event types."""
    return money_sum(when(is_purchase(), col("price")))


def distinct_count(column: ColumnOrName, exact: bool) -> Column:
    """Count distinct non-null values, either exactly or using HyperLogLog with a 5% standard error."""
    return count_distinct(column) if exact else approx_count_distinct(column)


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash of ``columns``. Spark's hash skips nulls, so each column's null flag is hashed too."""
    return xxhash64(*columns, *(isnull(name) for name in columns))
