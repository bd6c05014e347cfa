"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes its own documents, so postings are never shuffled. Only term statistics are aggregated across the
corpus. All shards score with these global statistics, so merging their top hits matches the result of a single index.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
    log,
    log1p,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.llm.arrays import Ragged, find_sorted, counts_to_offsets, run_offsets
from tillhouse.llm.documents import (
    Columns,
    select_texts_with_id,
    flat_map_texts,
    deduplicate_by_id,
)
from tillhouse.llm.wand import ShardSearcher, Shard
from tillhouse.llm.words import terms
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_per_group
from tillhouse.sources.literal import create_dataframe
from tillhouse.sources.scratch import (
    Materializer,
    materialize,
    new_scratch_path,
    stored_steps,
)

_SHARD_SCHEMA = "doc_ids array<long>, lengths array<long>, terms array<long>, sizes array<int>, docs binary, frequencies binary"
_HIT_SCHEMA = "query_id long, doc_id long, score double"
# Shards are searched in groups (waves), each larger than the previous one by roughly this factor.
_WAVE_GROWTH = 4.0


@dataclass(frozen=True)
class SearchIndex:
    """Persisted index ``shards``, their ``waves`` in ascending order, and corpus-level statistics."""

    shards: DataFrame
    waves: tuple[int, ...]
    document_frequencies: DataFrame
    documents: int
    mean_length: float

    @classmethod
    def load(cls, spark: SparkSession, index_dir: str) -> "SearchIndex":
        """Load the index that :func:`build_index` wrote to ``index_dir``."""
        shards = spark.read.schema(f"{_SHARD_SCHEMA}, wave int").parquet(
            f"{index_dir}/shards"
        )
        frequencies = spark.read.schema("term long, documents long").parquet(
            f"{index_dir}/terms"
        )
        lengths = shards.select("wave", explode("lengths").alias("length"))
        num_docs, num_words, waves = lengths.agg(
            count("*"), F.sum("length"), collect_set("wave")
        ).first()
        return cls(
            shards,
            tuple(sorted(waves)),
            frequencies,
            num_docs,
            num_words / num_docs if num_words else 1.0,
        )


def build_index(
    docs: DataFrame, index_dir: str | None = None, shard_bytes: int = 1 << 23
) -> SearchIndex:
    """Build a full-text index in a new ``index_dir``, which defaults to a path under the checkpoint directory.

    Terms are words, ignoring case and punctuation. Each shard covers about ``shard_bytes`` of text. Null and empty
    texts count as documents but never match. Rows are deduplicated by id, keeping the maximum text, and rows with a
    null id are dropped.
    """

    def build_shard(texts: list[bytes], rows: pa.RecordBatch) -> Columns:
        shard = Shard.build(rows["doc_id"].to_numpy(), terms(texts))
        array_cols = (
            shard.doc_ids,
            shard.lengths,
            shard.terms.view(np.int64),
            np.int32(shard.postings.counts()),
        )
        return [
            [column]
            for column in (
                *array_cols,
                shard.postings.values.tobytes(),
                shard.frequencies.tobytes(),
            )
        ]

    spark = docs.sparkSession
    index_dir = index_dir or new_scratch_path(spark, "index")
    shards = flat_map_texts(
        deduplicate_by_id(select_texts_with_id(docs)),
        build_shard,
        _SHARD_SCHEMA,
        shard_bytes,
    )
    shard_hash = shiftrightunsigned(xxhash64("doc_ids"), 2) + 1
    writer = shards.withColumn(
        "wave", log(_WAVE_GROWTH, shard_hash).cast("int")
    ).write.partitionBy("wave")
    # Each row holds an entire shard, so the Parquet writer must check its buffer size after every row.
    writer.option("parquet.page.size.row.check.min", 1).parquet(f"{index_dir}/shards")
    term_counts = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{index_dir}/shards")
        .select(inline(arrays_zip("terms", "sizes")))
    )
    term_counts.groupBy(col("terms").alias("term")).agg(
        F.sum("sizes").alias("documents")
    ).write.parquet(f"{index_dir}/terms")
    return SearchIndex.load(spark, index_dir)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` hits per ``query_id``, with ``doc_id``, ``score`` and rank (``place``).

    Ties are broken by lowest document id. Each term in a query's ``text`` counts once per occurrence. A document
    must share a term with the query to match, so null and empty queries return no hits. Duplicate and null query ids
    are handled like document ids. Queries run in blocks of about ``block_terms`` terms to limit the broadcast size.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with stored_steps(queries.sparkSession) as store:
        weighted_terms = store(_weight_query_terms(index, queries))
        num_blocks = max(math.ceil(weighted_terms.count() / block_terms), 1)
        blocks = (
            weighted_terms.filter(pmod(xxhash64("query_id"), num_blocks) == block_id)
            for block_id in range(num_blocks)
        )
        results = [
            _search_block(index, block.toArrow(), (index.mean_length, k1, b), k, store)
            for block in blocks
        ]
        return materialize(reduce(DataFrame.union, results))


def _weight_query_terms(index: SearchIndex, queries: DataFrame) -> DataFrame:
    def count_terms(texts: list[bytes], rows: pa.RecordBatch) -> Columns:
        unique_terms, counts = terms(texts).tally()
        return rows["doc_id"].take(unique_terms.owners()), unique_terms.values, counts

    texts = deduplicate_by_id(
        select_texts_with_id(queries.select(col("query_id").alias("doc_id"), "text"))
    )
    query_terms = flat_map_texts(
        texts, count_terms, "query_id long, term long, occurrences long"
    )
    idf = log1p((index.documents - col("documents") + 0.5) / (col("documents") + 0.5))
    weight = (col("occurrences") * idf).alias("weight")
    return lookup(query_terms, index.document_frequencies, ["term"]).select(
        "query_id", "term", weight
    )


def _search_block(
    index: SearchIndex,
    block: pa.Table,
    bm25_params: tuple[float, ...],
    k: int,
    store: Materializer,
) -> DataFrame:
    """Search each wave in turn, using the current k-th best score as a pruning threshold to reduce work and output."""
    spark = index.shards.sparkSession
    top_hits = create_dataframe(spark, [], f"{_HIT_SCHEMA}, place int")
    if not len(block):
        return top_hits
    term_query_ids, hashes, weights = (
        c.to_numpy()
        for c in block.sort_by([("query_id", "ascending"), ("term", "ascending")])
    )
    vocabulary, term_idx = np.unique(hashes.view(np.uint64), return_inverse=True)
    offsets = run_offsets(term_query_ids)
    query_ids = term_query_ids[offsets[:-1]]
    broadcast_queries = spark.sparkContext.broadcast(
        (query_ids, vocabulary, np.int32(term_idx), offsets, weights)
    )
    kth_scores = np.zeros(len(query_ids))
    kth_doc_ids = np.zeros(len(query_ids), np.int64)
    for wave in index.waves:
        if wave != index.waves[0]:
            kth_hits = top_hits.filter(col("place") == k).toArrow()
            query_idx = find_sorted(query_ids, kth_hits["query_id"].to_numpy())
            kth_scores[query_idx], kth_doc_ids[query_idx] = (
                kth_hits["score"].to_numpy(),
                kth_hits["doc_id"].to_numpy(),
            )
        hits = _search_shards(
            index.shards.filter(col("wave") == wave),
            broadcast_queries,
            kth_scores,
            kth_doc_ids,
            bm25_params,
            k,
        )
        top_hits = store(
            top_per_group(
                hits.union(top_hits.drop("place")),
                ["query_id"],
                [desc("score"), "doc_id"],
                k,
            )
        )
    broadcast_queries.destroy()
    return top_hits


def _search_shards(
    shards: DataFrame,
    queries: Broadcast,
    kth_scores: np.ndarray,
    kth_doc_ids: np.ndarray,
    bm25_params: tuple[float, ...],
    k: int,
) -> DataFrame:
    """Return each shard's hits that outrank the current k-th hit, given by ``kth_scores`` and ``kth_doc_ids``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, vocabulary, term_idx, offsets, weights = queries.value
        for shard in (
            _deserialise_shard(batch, row_idx)
            for batch in batches
            for row_idx in range(len(batch))
        ):
            searcher = ShardSearcher(shard, *bm25_params)
            for query_idx, doc_ids, scores in searcher.top(
                vocabulary, Ragged(term_idx, offsets), weights, kth_scores, k
            ):
                hits = pa.record_batch(
                    {
                        "query_id": query_ids[query_idx],
                        "doc_id": doc_ids,
                        "score": scores,
                    }
                )
                yield hits.filter(
                    (scores > kth_scores[query_idx])
                    | (doc_ids < kth_doc_ids[query_idx])
                )

    return shards.mapInArrow(search_partition, _HIT_SCHEMA)


def _deserialise_shard(batch: pa.RecordBatch, row_idx: int) -> Shard:
    array_cols = (
        batch[name][row_idx].values for name in ("doc_ids", "lengths", "terms", "sizes")
    )
    doc_ids, lengths, hashes, sizes = (values.to_numpy() for values in array_cols)
    postings, frequencies = (
        np.frombuffer(batch[name][row_idx].as_buffer(), np.int32)
        for name in ("docs", "frequencies")
    )
    return Shard(
        doc_ids,
        lengths,
        hashes.view(np.uint64),
        Ragged(postings, counts_to_offsets(sizes)),
        frequencies,
    )
