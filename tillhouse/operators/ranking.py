"""Skew-resistant ranking and running totals that avoid shuffling an entire group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from tillhouse.functions import ColumnOrName
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize


def top(df: DataFrame, order: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with a 1-based rank in ``place``."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each map task emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group by ``order``, keeping all columns."""
    return top_per_group(df, keys, order, 1).drop("place")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum for each of ``measures``. ``order`` must have no ties.

    Rows are range-partitioned into roughly equal partitions regardless of group size. Each partition's sums are
    computed independently, then offset by the group's total from preceding partitions. If ``keys`` is empty, all
    rows form one group.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )
    range_keys = ["_range", *keys]
    offset_cols = {name: f"_before_{name}" for name in measures}

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
        .select(
            *range_keys,
            *(
                F.sum(name).over(preceding_window).alias(alias)
                for name, alias in offset_cols.items()
            ),
        )
        .filter(coalesce(*offset_cols.values()).isNotNull())
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(expr).over(running_window) + coalesce(offset_cols[name], lit(0))
        for name, expr in measures.items()
    }
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    return (
        lookup(partitioned, broadcast(offsets), range_keys, "left")
        .withColumns(totals)
        .select(*df.columns, *measures)
    )
