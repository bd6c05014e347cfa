"""Near-duplicate document detection using HyperMinHash, with matches verified on full shingle sets."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.llm import hyperminhash
from tillhouse.llm.documents import (
    Columns,
    select_texts_with_id,
    flat_map_texts,
    deduplicate_by_id,
)
from tillhouse.llm.linking import (
    Banding,
    PairFilter,
    SimilarityConfig,
    compute_set_digests,
    find_first_doc_ids,
)
from tillhouse.llm.words import shingle_sets, split_words
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.sources.scratch import limit_output_files, materialize, stored_steps

# Skip exact verification when a pair's estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    block_rows: int = 128,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``component_id`` (its cluster's minimum id) and a ``kept`` flag.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased. Documents are linked if the Jaccard similarity of
    their shingle sets is at least ``threshold``, and clusters are the connected components. Links have no false
    positives. The false negative rate is at most ``miss_rate`` at the threshold, and much lower above it.

    A text shorter than one shingle counts as a single shingle. A null, empty or blank text has no shingles and forms
    its own cluster. Rows are deduplicated by id, keeping the maximum text; rows with a null id are dropped.
    """
    similarity = SimilarityConfig(
        shingle_words, threshold, _make_pair_filter(threshold), block_rows
    )
    texts = deduplicate_by_id(select_texts_with_id(docs))
    with stored_steps(docs.sparkSession) as store:
        sketches = store(
            _compute_sketches(
                texts,
                shingle_words,
                Banding.tuned(hyperminhash.BUCKETS, threshold, miss_rate),
            )
        )
        n_docs = sketches.count()
        spans = sketches.filter(col("n_shingles") > 0).withColumns(
            {"id": col("doc_id"), "start": lit(0)}
        )
        first_doc_ids = find_first_doc_ids(
            spans, texts, similarity, limit_output_files(store, n_docs)
        )
        component_id = coalesce("first_doc_id", "doc_id")
        cluster_cols = component_id.alias("component_id"), (
            component_id == col("doc_id")
        ).alias("kept")
        clustered = lookup(sketches, first_doc_ids, ["digest"], "left").select(
            "doc_id", "n_shingles", *cluster_cols
        )
        return limit_output_files(materialize, n_docs)(clustered)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one unchanged row of ``docs`` per near-duplicate cluster. Rows with a null id are all kept."""
    duplicate_ids = (
        near_duplicates(docs, shingle_words, threshold)
        .filter(~col("kept"))
        .select("doc_id")
    )
    distinct_docs = deduplicate_by_id(docs)
    return distinct_docs.join(
        broadcast_if_small(duplicate_ids, duplicate_ids.count()),
        distinct_docs["doc_id"] == duplicate_ids["doc_id"],
        "anti",
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    def sketch_batch(documents: list[bytes], batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(split_words(documents).hashes, shingle_words)
        registers = hyperminhash.sketch(sets)
        bands = banding.keys(hyperminhash.densify(registers)).to_arrow()
        end_offsets = [len(text) for text in documents]
        sketch_bytes = [row.tobytes() for row in registers]
        return (
            batch["doc_id"],
            end_offsets,
            sets.counts(),
            compute_set_digests(sets),
            sketch_bytes,
            bands,
        )

    schema = "doc_id long, end int, n_shingles long, digest binary, sketch binary, bands array<long>"
    return flat_map_texts(texts, sketch_batch, schema)


def _make_pair_filter(threshold: float) -> PairFilter:
    def may_be_similar(
        sketches: np.ndarray, sizes: np.ndarray, member: int, candidates: np.ndarray
    ) -> np.ndarray:
        registers = sketches.view(np.uint16)
        estimates, n_filled = hyperminhash.estimate_jaccard(
            registers[member], sizes[member], registers[candidates], sizes[candidates]
        )
        return (
            estimates
            >= threshold
            - _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_filled)
            - 1 / n_filled
        )

    return may_be_similar
