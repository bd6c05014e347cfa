"""Shared operator helpers: vectorised text processing, deduplication by id and training data sampling."""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import chunk_slices
from tillhouse.operators.ranking import first_per_group

Columns = Sequence[np.ndarray | pa.Array | list]
MeasureFn = Callable[[list[bytes]], Columns]
FlatMapFn = Callable[[list[bytes], pa.RecordBatch], Columns]
T = TypeVar("T")

# Texts are processed in chunks of about this size, which bounds memory use regardless of Spark's batch size.
CHUNK_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 128


def encode_utf8(text: Column) -> Column:
    """Encode ``text`` as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    signed = (
        c.view(np.int64) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else c
        for c in columns
    )
    return pa.record_batch(
        [pa.array(c, field.type) for c, field in zip(signed, schema, strict=True)],
        schema=schema,
    )


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _chunk_texts(texts: pa.Array, piece_bytes: int) -> Iterator[slice]:
    return chunk_slices(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, piece_bytes
    )


def with_measures(
    docs: DataFrame, func: MeasureFn, ddl: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add the columns in ``ddl``, computed by ``func`` from whole texts. Columns with the same names are replaced."""
    schema = arrow_schema(ddl)

    def measure_batch(texts: pa.Array) -> pa.Array:
        batches = (
            to_record_batch(func(texts[chunk].to_pylist()), schema)
            for chunk in _chunk_texts(texts, piece_bytes)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    measures = arrow_udf(measure_batch, ddl)(encode_utf8(col("text")))
    # Filters on a generator's output are not pushed down, so the UDF runs once per text for any downstream query.
    return docs.select(*_columns_except(docs, schema.names), inline(array(measures)))


def _columns_except(df: DataFrame, excluded: Sequence[str]) -> list[Column]:
    return [
        col("`" + name.replace("`", "``") + "`") for name in df.drop(*excluded).columns
    ]


def flat_map_texts(
    df: DataFrame, func: FlatMapFn, ddl: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``func`` to each chunk of whole texts and its record batch, producing any number of output rows."""
    schema = arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunk_texts(batch["text"], piece_bytes):
                yield to_record_batch(
                    func(batch["text"][chunk].to_pylist(), batch[chunk]), schema
                )

    return df.withColumn("text", encode_utf8(col("text"))).mapInArrow(map_batches, ddl)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing one whose text sorts last. All rows with a null id are kept.

    Only the ids and the duplicated rows are shuffled.
    """
    id_counts = docs.where(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = id_counts.where(col("count") > 1).select("doc_id")
    if not duplicate_ids.count():
        return docs
    duplicates = docs.join(duplicate_ids, "doc_id", "semi").select(
        "doc_id", "text", struct("*").alias("row")
    )
    deduplicated = first_per_group(duplicates, ["doc_id"], [desc("text")]).select(
        "row.*"
    )
    return (
        docs.join(duplicate_ids, "doc_id", "anti")
        .unionByName(deduplicated)
        .select(*_columns_except(docs, []))
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from the rows with a non-null id."""
    return docs.select(col("doc_id").cast("long"), "text").where(
        col("doc_id").isNotNull()
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``text`` and a 0/1 ``label``.

    Null labels are ignored. A document with multiple labels is labelled 1 if any of them is greater than 0.
    """
    binarised = labels.select(
        "doc_id", (col(label_col).cast("double") > 0).cast("int").alias("label")
    ).dropna()
    doc_labels = (
        binarised.join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return deduplicate_by_id(select_texts_with_id(docs)).join(
        broadcast(sampled_labels), "doc_id"
    )


def lazy_per_task(factory: Callable[[], T]) -> Callable[[], T]:
    """Call ``factory`` on first use in each task and cache the result, for large or non-serialisable objects."""
    cache = []

    def get() -> T:
        if not cache:
            cache.append(factory())
        return cache[0]

    return get
