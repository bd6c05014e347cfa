"""Benchmark decontamination: detect exact and near-duplicate copies of benchmark items in a training corpus.

Each document is scanned with sliding windows of roughly item length. Windows whose SimHash is within a Hamming
radius of an item's window become candidates, which are verified against the full item by weighted shingle overlap.
Each item is indexed at up to two window sizes: one for the full item and one for the shortest excerpt that matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.llm import simhash
from tillhouse.llm.arrays import Ragged, find_sorted, chunk_slices, salts
from tillhouse.llm.documents import Columns, FlatMapFn, flat_map_texts, lazy_per_task
from tillhouse.llm.words import shingles
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.sources.scratch import materialize, stored_steps


@dataclass(frozen=True)
class MatchRules:
    """Match settings. A passage matches an item if it contains at least ``threshold`` of the item's shingle weight.

    Shingles are weighted by inverse item frequency, so a shared question template alone does not match. Case and
    punctuation are ignored. Exact copies and excerpts covering ``threshold`` of an item's length are always
    candidates; an edited copy is a candidate if a window's 64-bit SimHash differs by at most ``radius`` bits. Large
    benchmarks are split over multiple corpus passes to keep each index under roughly ``index_entries`` entries.
    """

    shingle_words: int = 3
    threshold: float = 0.6
    radius: int = 8
    index_entries: int = 12_000_000

    def window_sizes(self, lengths: np.ndarray) -> np.ndarray:
        """Return two rows of window sizes for items of ``lengths`` words: full item and shortest matching excerpt."""
        overlap = self.shingle_words - 1
        excerpt_lengths = (
            np.maximum(np.ceil(self.threshold * (lengths - overlap)), 1) + overlap
        )
        return simhash.window_size(np.stack([lengths, excerpt_lengths]))


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per matching (``doc_id``, ``item_id``) pair, with the best ``similarity`` and its ``first_word``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Texts that are null, empty or shorter than a shingle
    never match. Rows with the same id, including null, are grouped together. The corpus is never shuffled.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    schema = f"doc_id long, item_id {dict(benchmark.dtypes)['item_id']}, similarity double, first_word int"
    with stored_steps(docs.sparkSession) as store:
        items = store(
            _add_shingle_weights(store(_tokenise_items(benchmark, rules.shingle_words)))
        )
        n_entries = (
            2
            * (items.agg(F.sum(F.size("words"))).first()[0] or 0)
            * len(simhash.bit_flip_masks(rules.radius))
        )
        n_passes = max(math.ceil(n_entries / rules.index_entries), 1)
        blocks = (
            items.filter(pmod(xxhash64("serial"), n_passes) == block).toArrow()
            for block in range(n_passes)
        )
        matches = [
            store(
                flat_map_texts(
                    texts, _make_search_fn(block, rules), schema, piece_bytes=1 << 18
                )
            )
            for block in blocks
        ]
        first_word = min_by(
            "first_word", struct(-col("similarity"), "first_word")
        ).alias("first_word")
        grouped = reduce(DataFrame.union, matches).groupBy("doc_id", "item_id")
        return materialize(
            grouped.agg(F.max("similarity").alias("similarity"), first_word)
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows of ``docs`` that match a benchmark item, and all rows with the same id, including null."""
    contaminated_ids = benchmark_matches(docs, benchmark, rules).select("doc_id")
    join_condition = docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"])
    return docs.join(
        broadcast_if_small(contaminated_ids, contaminated_ids.count()),
        join_condition,
        "anti",
    )


def _tokenise_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    def tokenise(texts: list[bytes], batch: pa.RecordBatch) -> Columns:
        words = simhash.weighted_terms(texts)
        return (
            batch["item_id"],
            words.to_arrow(),
            shingles(words, shingle_words).distinct().to_arrow(),
        )

    schema = f"item_id {dict(benchmark.dtypes)['item_id']}, words array<long>, shingles array<long>"
    items = flat_map_texts(
        benchmark.select("item_id", "text").distinct(), tokenise, schema
    )
    return items.withColumn("serial", monotonically_increasing_id())


def _add_shingle_weights(items: DataFrame) -> DataFrame:
    """Weight each shingle by 1 / (number of items containing it). Items without shingles are dropped."""
    exploded = items.select("serial", explode("shingles").alias("shingle"))
    weights = exploded.groupBy("shingle").agg((1 / count("*")).alias("weight"))
    weighted = collect_list(struct("shingle", "weight")).alias("weighted")
    items = items.drop("shingles").join(
        lookup(exploded, weights, ["shingle"]).groupBy("serial").agg(weighted), "serial"
    )
    return items.select(
        "serial", "item_id", "words", "weighted.shingle", "weighted.weight"
    )


def _make_search_fn(items: pa.Table, rules: MatchRules) -> FlatMapFn:
    get_index = lazy_per_task(lambda: _ItemIndex(items, rules))

    def search(texts: list[bytes], batch: pa.RecordBatch) -> Columns:
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for text, item, similarity, start in (
            get_index().matches(simhash.weighted_terms(texts)) if len(items) else ()
        ):
            best[text, item] = max(
                best.get((text, item), (0.0, 0)), (similarity, -start)
            )
        pairs = np.array(list(best), np.int64).reshape(-1, 2)
        values = np.array(list(best.values())).reshape(-1, 2)
        return (
            batch["doc_id"].take(pairs[:, 0]),
            items["item_id"].take(pairs[:, 1]),
            values[:, 0],
            -np.int32(values[:, 1]),
        )

    return search


class _ItemIndex:
    """Index of benchmark items: SimHash fingerprints at each item's window sizes, plus its weighted shingles."""

    def __init__(self, items: pa.Table, rules: MatchRules):
        words, item_shingles = (
            Ragged.from_arrow(items[name]).unsigned() for name in ("words", "shingle")
        )
        self.rules = rules
        self.lengths = words.counts()
        self.salts = salts(len(items), seed=3)
        sizes = rules.window_sizes(self.lengths)
        self.sizes = set(sizes.ravel().tolist())
        windows = [
            [
                column[(sizes[:, item_idx] == size).any(axis=0)]
                for column in (item_idx, offsets, fingerprints)
            ]
            for size, item_idx, offsets, fingerprints in simhash.fingerprints(
                words, self.sizes, strided=False
            )
        ]
        self.items, self.firsts, fingerprints = map(np.concatenate, zip(*windows))
        self.hamming = simhash.HammingIndex(fingerprints, rules.radius)

        keys = item_shingles.values ^ self.salts[item_shingles.owners()]
        weights = Ragged.from_arrow(items["weight"]).values
        order = keys.argsort()
        self.keys = keys[order]
        self.shares = (weights / item_shingles.sums(weights)[item_shingles.owners()])[
            order
        ]

    def matches(self, words: Ragged) -> Iterator[tuple[int, int, float, int]]:
        """Yield (text index, item index, similarity, first word offset) for each candidate that passes verification."""
        text_shingles = shingles(words, self.rules.shingle_words)
        windows = (
            columns
            for _, *columns in simhash.fingerprints(words, self.sizes, strided=True)
        )
        row_idx, offsets, fingerprints = map(np.concatenate, zip(*windows))
        for queries, hits in self.hamming.neighbours(fingerprints):
            candidates = np.unique(
                [
                    row_idx[queries],
                    self.items[hits],
                    offsets[queries] - self.firsts[hits],
                ],
                axis=1,
            )
            for chunk in chunk_slices(self.lengths[candidates[1]], 1 << 20):
                text_idx, item_idx, starts = candidates[:, chunk]
                similarities, first_words = self._verify(
                    text_shingles, text_idx, item_idx, starts
                )
                columns = text_idx, item_idx, similarities, first_words
                yield from zip(
                    *(
                        column[similarities >= self.rules.threshold].tolist()
                        for column in columns
                    )
                )

    def _verify(
        self,
        text_shingles: Ragged,
        text_idx: np.ndarray,
        item_idx: np.ndarray,
        starts: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the fraction of each item's weight in its candidate passage, and the first matching shingle's offset.

        The passage is extended by a quarter of the item's length on each side to allow for inserted words.
        """
        lengths = self.lengths[item_idx]
        limits = text_shingles.counts()[text_idx]
        begins = np.clip(starts - lengths // 4, 0, limits)
        ends = np.clip(starts + lengths + lengths // 4, 0, limits)
        passages = text_shingles.cut(
            text_shingles.offsets[text_idx] + begins, ends - begins
        )
        positions = find_sorted(
            self.keys, passages.values ^ self.salts[item_idx][passages.owners()]
        )
        matched = Ragged(positions, passages.offsets).keep(positions >= 0)
        first_hits = np.append(np.flatnonzero(positions >= 0), 0)[matched.offsets[:-1]]
        matched = matched.distinct()
        return [
            matched.sums(self.shares[matched.values]).round(9),
            begins + first_hits - passages.offsets[:-1],
        ]
