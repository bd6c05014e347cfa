"""Cluster similar texts from MinHash LSH band collisions without enumerating all pairs in a large cluster.

1. Deduplicate text spans with identical shingle sets, so any number of copies costs one row.
2. Merge overlapping LSH buckets into candidate groups, so each set is shuffled about once instead of once per band.
3. Compare each oversized group with its most central member (the pivot), which links most near duplicates in linear
   time. Then regroup it with an exact prefix filter to separate texts that only share boilerplate.
4. Compare the remaining candidates in tiles of bounded size. A tile emits only links that merge two components.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import Ragged, find_sorted, mix64, run_offsets, salts
from tillhouse.llm.documents import Columns, flat_map_texts
from tillhouse.llm.words import shingle_sets, split_words
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.ranking import first_per_group
from tillhouse.sources.scratch import Materializer

# Takes a tile's sketches and set sizes, a member index and candidate indices. Returns a boolean mask of the
# candidates that may be similar to that member.
PairFilter = Callable[[np.ndarray, np.ndarray, int, np.ndarray], np.ndarray]

_BLOCK_SHINGLES = 1 << 20


@dataclass(frozen=True)
class Banding:
    """LSH banding of a signature into ``bands`` of ``rows`` values. Two sets collide if any band matches in full."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, length: int, threshold: float, miss_rate: float) -> "Banding":
        """Return the most selective banding of ``length`` values with a false negative rate within ``miss_rate``."""
        for rows in range(length, 0, -1):
            if (banding := cls(length // rows, rows)).miss_rate(threshold) <= miss_rate:
                return banding
        raise ValueError(
            f"{length} values can't find similarities of {threshold} with a miss rate of {miss_rate}"
        )

    def miss_rate(self, similarity: float) -> float:
        return (1 - similarity**self.rows) ** self.bands

    def keys(self, signatures: np.ndarray) -> Ragged:
        used_length = self.bands * self.rows
        salted = (signatures[:, :used_length].astype(np.uint64) + 1) * (
            salts(used_length, seed=1) | 1
        )
        keys = mix64(salted.reshape(-1, self.rows).sum(axis=1))
        return Ragged(keys, np.arange(len(signatures) + 1) * self.bands)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose ``shingle_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``screen`` optionally prefilters pairs by their sketches. A tile compares two blocks of about ``block_rows`` sets.
    """

    shingle_words: int
    threshold: float
    screen: PairFilter | None = None
    block_rows: int = 128

    def fraction(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def holds(
        self, intersection_size: Column | np.ndarray, union_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold in integer arithmetic, so rounding never drops a pair exactly at it."""
        numerator, denominator = self.fraction()
        return intersection_size * denominator >= union_size * numerator

    def blocks(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by the rows matching ``condition``."""
        weight = greatest("size", lit(_BLOCK_SHINGLES // self.block_rows))
        return ceil(
            F.sum(when(condition, least(weight, lit(_BLOCK_SHINGLES))).otherwise(0))
            / _BLOCK_SHINGLES
        )


def compute_set_digests(sets: Ragged) -> list[bytes]:
    """Return a 128-bit digest for each set. Equal sets have equal digests."""
    return [
        halves.tobytes()
        for halves in np.column_stack(
            [sets.sums(sets.values), sets.sums(mix64(sets.values))]
        )
    ]


def find_first_doc_ids(
    spans: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Map each ``digest`` to ``first_doc_id``, the minimum ``doc_id`` in its connected component of similar spans.

    Each row of ``spans`` is the byte range ``start`` to ``end`` of document ``doc_id`` in ``texts``. It must have a
    unique ``id`` and the ``digest``, ``bands`` and ``sketch`` of its shingle set, which must not be empty.
    """
    distinct_spans = store(first_per_group(spans, ["digest"], ["doc_id", "id"]))
    candidates = _assign_candidate_groups(
        distinct_spans.select("id", col("bands").alias("keys")), store
    )
    candidates = store(
        candidates.join(
            distinct_spans.select("id", "doc_id", "start", "end", "sketch"), "id"
        )
    )
    members = store(
        _build_shingle_sets(candidates, texts, similarity).join(
            candidates.drop("doc_id", "start", "end"), "id"
        )
    )
    links = _find_verified_links(
        members.withColumn("home", explode("homes")).drop("homes"), similarity, store
    )

    components = connected_components(links, store=store).toDF("id", "component")
    labelled = distinct_spans.select("id", "digest", "doc_id").join(
        components, "id", "left"
    )
    labelled = store(
        labelled.select(
            "digest", "doc_id", coalesce("component", "id").alias("component")
        )
    )
    first_doc_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("first_doc_id")
    )
    return lookup(labelled, first_doc_ids, ["component"]).select(
        "digest", "first_doc_id"
    )


def _assign_candidate_groups(keys_df: DataFrame, store: Materializer) -> DataFrame:
    """Assign candidate groups (``homes``) to each ``id`` that shares one of its ``keys`` with another id.

    Ids that share a key also share a group. A key's group id is the minimum id within two hops of it.
    ``centrality`` is the total size of an id's buckets.
    """
    postings = keys_df.select("id", explode("keys").alias("key"))
    buckets = postings.groupBy("key").agg(
        F.min("id").alias("leader"), count("*").alias("members")
    )
    collisions = store(
        lookup(postings, buckets.filter(col("members") > 1), ["key"])
        .groupBy("id")
        .agg(
            F.min("leader").alias("leader"),
            F.sum("members").alias("centrality"),
            collect_list("key").alias("keys"),
        )
    ).select("id", "leader", "centrality", explode("keys").alias("key"))
    groups = collisions.groupBy("key").agg(F.min("leader").alias("home"))
    return (
        lookup(collisions, groups, ["key"])
        .groupBy("id", "centrality")
        .agg(collect_set("home").alias("homes"))
    )


def _build_shingle_sets(
    wanted: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def shingle_batch(documents: list[bytes], batch: pa.RecordBatch) -> Columns:
        text_spans = [
            (text, span)
            for text, spans in zip(documents, batch["places"].to_pylist())
            for span in spans
        ]
        words = split_words(
            [text[span["start"] : span["end"]] for text, span in text_spans]
        )
        sets = shingle_sets(words.hashes, similarity.shingle_words)
        return [span["id"] for _, span in text_spans], sets.counts(), sets.to_arrow()

    spans_by_doc = wanted.groupBy("doc_id").agg(
        collect_list(struct("id", "start", "end")).alias("places")
    )
    texts_with_spans = texts.join(
        broadcast_if_small(spans_by_doc, wanted.count()), "doc_id"
    )
    return flat_map_texts(
        texts_with_spans, shingle_batch, "id long, size long, shingles array<long>"
    )


def _find_verified_links(
    members: DataFrame, similarity: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Return enough verified links to connect all similar members within each candidate group."""
    block_counts = members.groupBy("home").agg(
        similarity.blocks(lit(True)).alias("blocks")
    )
    oversized_groups = store(block_counts.filter(col("blocks") > 1).select("home"))
    single_tile_cols = {
        "tile": lit(0).cast("long"),
        "left": lit(True),
        "right": lit(True),
        "core": lit(False),
    }
    tiles = (
        members.join(oversized_groups, "home", "anti")
        .select("home", "id", "sketch", "shingles")
        .withColumns(single_tile_cols)
    )
    if oversized_groups.isEmpty():
        return _compare(tiles, similarity)

    pivot_results = store(
        _compare_with_pivots(members.join(oversized_groups, "home", "semi"), similarity)
    )
    regrouped = _assign_candidate_groups(
        pivot_results.select(col("member").alias("id"), "keys"), store
    )
    remaining = store(
        pivot_results.drop("keys").join(
            regrouped.select(col("id").alias("member"), "homes"), "member"
        )
    )
    tiles = tiles.unionByName(
        _build_tiles(remaining.withColumn("home", explode("homes")), similarity).select(
            tiles.columns
        )
    )
    return _compare(tiles, similarity).union(
        pivot_results.filter("core").select("id", "pivot")
    )


def _compare_with_pivots(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Flag members similar to their group's ``pivot`` as ``core``, and compute prefix filter ``keys`` for all members.

    Shingles are ordered by hash, with the pivot's shingles last, so the first shingle shared by two similar sets
    falls in both prefixes. A single key represents all of the pivot's shingles.
    """
    most_central = first_per_group(members, ["home"], [desc("centrality"), "id"])
    pivots = most_central.select(
        "home", col("id").alias("pivot"), col("shingles").alias("common")
    )
    compared = lookup(members, pivots, ["home"]).withColumn(
        "own", array_except("shingles", "common")
    )

    (numerator, denominator), size, non_pivot_count = (
        similarity.fraction(),
        col("size"),
        F.size("own").cast("long"),
    )
    prefix_length = (size - ceil(size * numerator / denominator) + 1).cast("int")
    ordered = array_append("own", lit(0).cast("long"))
    return compared.select(
        xxhash64("home", "id").alias("member"),
        *("id", "pivot", "size", "sketch", "shingles"),
        similarity.holds(
            size - non_pivot_count, F.size("common") + non_pivot_count
        ).alias("core"),
        transform(
            F.slice(ordered, 1, prefix_length),
            lambda shingle: xxhash64("home", shingle),
        ).alias("keys"),
    )


def _build_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash each candidate group into blocks and pair them as tiles, skipping the already connected core-core pairs."""
    is_core = col("core")
    n_non_core_blocks = col("outer")
    n_core_blocks = col("inner")
    block_counts = similarity.blocks(~is_core).alias("outer"), similarity.blocks(
        is_core
    ).alias("inner")
    layouts = members.groupBy("home").agg(*block_counts)
    block = when(
        is_core, n_non_core_blocks + pmod(xxhash64("id"), n_core_blocks)
    ).otherwise(pmod(xxhash64("id"), n_non_core_blocks))
    partner_blocks = sequence(
        lit(0),
        when(is_core, n_non_core_blocks).otherwise(n_non_core_blocks + n_core_blocks)
        - 1,
    )
    paired = lookup(
        members, layouts.filter(n_non_core_blocks > 0), ["home"]
    ).withColumn("partner", explode(partner_blocks))
    low = least(block, "partner")
    high = greatest(block, "partner")
    return paired.withColumns(
        {
            "tile": low * (n_non_core_blocks + n_core_blocks) + high,
            "left": block == low,
            "right": block == high,
        }
    )


def _compare(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            bounds = run_offsets(
                batch["home"].to_numpy(), batch["tile"].to_numpy()
            ).tolist()
            links = [
                link
                for start, end in pairwise(bounds)
                for link in _spanning_links(batch[start:end], similarity)
            ]
            yield pa.record_batch(
                list(np.array(links, np.int64).reshape(-1, 2).T), ["source", "target"]
            )

    # Assign each group's tiles to consecutive partitions to avoid skew from large groups.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = tiles.repartitionById(
        n_partitions, pmod(F.hash("home") + col("tile"), n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("home", "tile").mapInArrow(
        compare_partition, "source long, target long"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = int(
            run_offsets(combined["home"].to_numpy(), combined["tile"].to_numpy())[-2]
        )
        yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _spanning_links(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    ids, is_left, is_right, is_core = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("id", "left", "right", "core")
    )
    sets = Ragged.from_arrow(tile["shingles"]).unsigned()
    unvisited = is_right.copy()
    sizes = sets.counts()
    components = np.where(is_core, -1, np.arange(len(ids)))
    if similarity.screen:
        sketches = np.frombuffer(
            b"".join(tile["sketch"].to_pylist()), np.uint8
        ).reshape(len(ids), -1)
    for member in np.flatnonzero(is_left):
        unvisited[member] = False
        candidates = np.flatnonzero(unvisited & (components != components[member]))
        if similarity.screen and len(candidates):
            candidates = candidates[
                similarity.screen(sketches, sizes, member, candidates)
            ]
        if not len(candidates):
            continue
        candidate_sets = sets.take(candidates)
        overlaps = candidate_sets.sums(
            find_sorted(sets[member], candidate_sets.values) >= 0
        )
        for candidate in candidates[
            similarity.holds(overlaps, sizes[member] + sizes[candidates] - overlaps)
        ]:
            if components[candidate] != components[member]:
                components[components == components[candidate]] = components[member]
                yield ids[member], ids[candidate]
