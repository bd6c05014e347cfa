"""Ordered per-key operators for skewed keys with too many rows to sort in one task.

Each key's rows are partitioned into segments, such as hours, that are sorted independently. Only one or two
boundary rows per segment are then shuffled to a single task to link each segment to the previous one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnull,
    lag,
    last,
    lead,
    struct,
    when,
)

from tillhouse.functions import ColumnOrName


def neighbours(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], segment: Column
) -> DataFrame:
    """Return each pair of consecutive rows per key, with their ``order`` columns in ``before`` and ``after``.

    ``segment`` must be non-decreasing when rows are sorted by ``order``.
    """
    segment_window = Window.partitionBy(*keys, "_segment").orderBy(*order)
    pairs = (
        df.withColumn("_segment", segment)
        .withColumns(
            {
                "before": lag(struct(*order)).over(segment_window),
                "_next": lead("_segment").over(segment_window),
            }
        )
        .select(
            *keys,
            "before",
            struct(*order).alias("after"),
            isnull("_next").alias("_closes")
        )
    )
    is_segment_start = col("before").isNull()
    cross_segment_pairs = (
        pairs.filter(is_segment_start | col("_closes"))
        .withColumn(
            "_previous", lag("after").over(Window.partitionBy(*keys).orderBy("after"))
        )
        .filter(is_segment_start & col("_previous").isNotNull())
        .select(*keys, col("_previous").alias("before"), "after")
    )
    return (
        pairs.filter(~is_segment_start).drop("_closes").unionByName(cross_segment_pairs)
    )


def with_last_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    segment: Column,
    value: Column,
    wanted: Column,
) -> DataFrame:
    """Forward-fill ``value`` per key into ``latest`` and return the rows matching ``wanted``.

    This is an as-of join between the ``wanted`` rows and the rows with a non-null value. Keys must not be null, and
    ``segment`` must be non-decreasing when rows are sorted by ``order``.
    """
    segment_window = Window.partitionBy(*keys, "_segment")
    is_segment_end = col("_closes")
    running_window = segment_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    filled = df.withColumn("_segment", segment).withColumns(
        {
            "latest": last(value, ignorenulls=True).over(running_window),
            "_asked": F.max(wanted).over(running_window),
            "_closes": lead("_segment").over(segment_window.orderBy(*order)).isNull(),
        }
    )
    # A key's segment-end rows share one window partition to carry values forward from earlier segments.
    # All other rows stay partitioned by segment.
    boundary_window = Window.partitionBy(
        *keys, when(~is_segment_end, col("_segment"))
    ).orderBy("_segment")
    previous_value = last("latest", ignorenulls=True).over(
        boundary_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        filled.filter(wanted | is_segment_end)
        .withColumn("_before", when(is_segment_end, previous_value))
        .filter("_asked")
        .withColumn(
            "latest",
            coalesce("latest", first("_before", ignorenulls=True).over(segment_window)),
        )
        .filter(wanted)
        .select(*df.columns, "latest")
    )
