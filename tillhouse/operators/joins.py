"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col


def lookup(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``summary`` that has one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle,
    which is not the case when one side was just grouped by the join keys. Null-safe keys hash differently from
    plain keys, forcing another shuffle of the summary so that a hot key's rows can be split across tasks. Spark
    still broadcasts the summary if its runtime size is small enough.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(summary.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(
    side: DataFrame, entries: int, max_entries: int = 2_000_000
) -> DataFrame:
    """Add a broadcast hint to ``side`` if ``entries <= max_entries``; otherwise leave it for a shuffle join.

    An entry is a row or array element holding a few numbers or a short key, so the count bounds the broadcast size.
    """
    return broadcast(side) if entries <= max_entries else side
