"""Map-side combining of duplicate rows before a streaming shuffle.

Streaming aggregations do this automatically, but streaming deduplication and joins send every row for a key to one
task. These helpers work within each Arrow batch, so they are stateless, use little memory and reduce duplicates by
up to a factor of the batch size. Their UDFs are nested so that executors don't need this package installed.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType


def deduplicate_within_batch(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` in each Arrow batch."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)


def collect_duplicates_within_batch(df: DataFrame, column: str) -> DataFrame:
    """Collect ``column`` into an array within each Arrow batch, grouping by all other columns. Explode it to undo."""
    group_schema = df.drop(column).schema
    group_cols = group_schema.names

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(group_cols, use_threads=False)
                .aggregate([(column, "list")])
            )
            yield from aggregated.rename_columns([*group_cols, column]).to_batches()

    array_field = StructField(column, ArrayType(df.schema[column].dataType))
    return df.mapInArrow(aggregate_batches, StructType([*group_schema, array_field]))
