"""Watermark helpers that handle timestamps from producers with an unset clock.

Spark initializes every watermark to the Unix epoch and drops rows timestamped at or before it, even in the first batch.
Event times are therefore shifted forward 2,000 years while they pass through a stateful operator. That is a whole
number of Gregorian cycles, so windows stay aligned, and progress reports differ only in the year: 2025 appears as 4025.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame

from tillhouse.functions import ColumnOrName
from tillhouse.functions.times import MINUTE, format_duration, add_duration

ALLOWED_LATENESS = 10 * MINUTE

_FOUR_CENTURIES = timedelta(days=146_097)
_WATERMARK_OFFSET = 5 * _FOUR_CENTURIES


def with_shifted_watermark(
    df: DataFrame, column: str, lateness: timedelta
) -> DataFrame:
    """Shift ``column`` forward and set a watermark on it.

    Afterwards, apply :func:`restore_timestamp` to the column and any timestamps derived from it.
    """
    return df.withColumn(column, add_duration(column, _WATERMARK_OFFSET)).withWatermark(
        column, format_duration(lateness)
    )


def restore_timestamp(column: ColumnOrName) -> Column:
    return add_duration(column, -_WATERMARK_OFFSET)


def get_window_bounds() -> list[Column]:
    """Return the unshifted start and end of a windowed aggregate's ``window`` column."""
    return [
        restore_timestamp("window.start").alias("window_start"),
        restore_timestamp("window.end").alias("window_end"),
    ]
