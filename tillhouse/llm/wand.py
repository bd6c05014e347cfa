"""Inverted index shards and exact BM25 top-k retrieval with block-max WAND (Ding and Suel 2011).

WAND scores a document only if the summed upper bounds of its query terms reach the threshold, the k-th best score so
far. Block-max WAND takes those bounds from small blocks of the posting lists. This implementation vectorises the check
across a superblock and a batch of queries instead of advancing one cursor at a time. Short lists use each posting's
exact score as its bound. Long lists, which dominate the cost, are read only for documents that pass the check.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import (
    Ragged,
    factorize_hashes,
    find_sorted,
    counts_to_offsets,
    chunk_slices,
    concat_ranges,
)

_BLOCK_DOCS = 8
_SUPERBLOCK_DOCS = 16 * _BLOCK_DOCS
# A posting list is long if it covers at least 1 / _LONG_LIST_SPACING of the shard's documents.
_LONG_LIST_SPACING = 20
# Queries are batched so that the working arrays have about this many cells.
_BATCH_CELLS = 1 << 21
# Scores are rounded to float32 so that identical documents tie across shards. Bounds must allow for this rounding.
_ROUNDING_SAFETY_FACTOR = 1 + 1e-6


@dataclass(frozen=True)
class Shard:
    """An index shard. ``postings`` lists document positions for each of the sorted ``terms``, with ``frequencies``."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    postings: Ragged
    frequencies: np.ndarray

    @classmethod
    def build(cls, doc_ids: np.ndarray, words: Ragged) -> "Shard":
        """Build a shard, clustering documents by most frequent term and length to keep block bounds tight."""
        doc_terms, frequencies = words.tally()
        term_freqs = Ragged(frequencies, doc_terms.offsets)
        top_terms = [
            doc_terms[row][term_freqs[row].argmax()] if len(doc_terms[row]) else 0
            for row in range(len(doc_terms))
        ]
        order = np.lexsort([-words.counts(), np.array(top_terms, np.uint64)])
        terms, term_ids = factorize_hashes(doc_terms.values)
        positions = order.argsort()[doc_terms.owners()]
        posting_order = (term_ids * len(doc_terms) + positions).argsort()
        postings = Ragged(
            np.int32(positions[posting_order]), counts_to_offsets(np.bincount(term_ids))
        )
        return cls(
            doc_ids[order],
            words.counts()[order],
            terms,
            postings,
            np.int32(frequencies[posting_order]),
        )


class ShardSearcher:
    """Searches a shard using BM25 impacts and block maxima. ``scored`` counts fully evaluated query-document pairs."""

    def __init__(self, shard: Shard, mean_length: float, k1: float, b: float):
        self.shard, self.scored = shard, 0
        self.width = -(-len(shard.doc_ids) // _BLOCK_DOCS) * _BLOCK_DOCS
        length_norms = k1 * (1 - b + b * shard.lengths / mean_length)
        impacts = (
            shard.frequencies
            * (k1 + 1)
            / (shard.frequencies + length_norms[shard.postings.values])
        )
        self.impacts = Ragged(impacts, shard.postings.offsets)

        # short_sizes and long_columns end with a sentinel entry for terms missing from the shard.
        self.short_sizes = np.append(shard.postings.counts(), 0)
        long_terms = np.flatnonzero(
            self.short_sizes >= max(self.width / _LONG_LIST_SPACING, _BLOCK_DOCS)
        )
        self.long_columns = np.full(len(self.short_sizes), -1)
        self.long_columns[long_terms], self.short_sizes[long_terms] = (
            np.arange(len(long_terms)),
            0,
        )

        self.long_impacts = np.zeros((self.width, len(long_terms)))
        long_postings = shard.postings.take(long_terms)
        self.long_impacts[long_postings.values, long_postings.owners()] = (
            self.impacts.take(long_terms).values
        )
        self.block_maxima = self.long_impacts.reshape(
            self.width // _BLOCK_DOCS, _BLOCK_DOCS, len(long_terms)
        ).max(axis=1)

    def top(
        self,
        vocabulary: np.ndarray,
        queries: Ragged,
        weights: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the query index, ``doc_id`` and score of each query's top ``k`` documents that meet its minimum score.

        ``queries`` holds indices into the sorted ``vocabulary``, aligned with ``weights``. Ties go to the lowest id.
        """
        terms = Ragged(
            find_sorted(self.shard.terms, vocabulary)[queries.values], queries.offsets
        )
        cells_per_query = (
            terms.sums(self.short_sizes[terms.values])
            + sum(self.long_impacts.shape)
            + k
        )
        for chunk in chunk_slices(cells_per_query, _BATCH_CELLS):
            batch = np.arange(chunk.start, chunk.stop)
            batch_weights = weights[
                queries.offsets[chunk.start] : queries.offsets[chunk.stop]
            ]
            if hits := list(
                self._traverse(terms.take(batch), batch_weights, min_scores[chunk], k)
            ):
                query_ids, docs, scores = map(np.concatenate, zip(*hits))
                doc_ids = self.shard.doc_ids[docs]
                order = np.lexsort([doc_ids, -scores, query_ids])
                top_k = order[
                    np.arange(len(order))
                    - query_ids[order].searchsorted(query_ids[order])
                    < k
                ]
                yield batch[query_ids[top_k]], doc_ids[top_k], scores[top_k]

    def _traverse(
        self, terms: Ragged, weights: np.ndarray, min_scores: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Scan the documents in order, raising each query's threshold as higher scores are found."""
        short_scores, long_weights = self._split(terms, weights)
        block_bounds = long_weights @ self.block_maxima.T
        top_scores = np.repeat(
            np.maximum(min_scores, np.finfo(float).tiny)[:, None], k, axis=1
        )
        for start in range(0, self.width, _SUPERBLOCK_DOCS):
            superblock = slice(start, start + _SUPERBLOCK_DOCS)
            bounds = block_bounds[
                :, start // _BLOCK_DOCS : superblock.stop // _BLOCK_DOCS
            ]
            pivots = short_scores[:, superblock] >= np.repeat(
                top_scores[:, :1] / _ROUNDING_SAFETY_FACTOR - bounds,
                _BLOCK_DOCS,
                axis=1,
            )
            active_queries = np.flatnonzero(pivots.any(axis=1))
            docs = start + np.flatnonzero(pivots.any(axis=0))
            if not len(active_queries):
                continue
            self.scored += len(active_queries) * len(docs)
            long_scores = long_weights[active_queries] @ self.long_impacts[docs].T
            scores = np.float32(
                short_scores[active_queries, superblock][:, docs - start] + long_scores
            )
            meets_threshold = scores.max(axis=1) >= top_scores[active_queries, 0]
            active_queries = active_queries[meets_threshold]
            scores = scores[meets_threshold]
            top_scores[active_queries] = np.sort(
                np.hstack([top_scores[active_queries], scores]), axis=1
            )[:, -k:]
            rows, columns = np.nonzero(scores >= top_scores[active_queries, :1])
            yield active_queries[rows], docs[columns], scores[rows, columns].astype(
                float
            )

    def _split(
        self, terms: Ragged, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's partial document scores from short posting lists and its weight for each long list."""
        query_ids = terms.owners()
        columns = self.long_columns[terms.values]
        sizes = self.short_sizes[terms.values]
        long_idx = np.flatnonzero(columns >= 0)
        short_idx = np.flatnonzero(sizes)
        long_weights = np.zeros((len(terms), self.long_impacts.shape[1]))
        long_weights[query_ids[long_idx], columns[long_idx]] = weights[long_idx]

        postings = concat_ranges(
            self.impacts.offsets[terms.values[short_idx]], sizes[short_idx]
        )
        flat_idx = (
            np.repeat(query_ids[short_idx] * self.width, sizes[short_idx])
            + self.shard.postings.values[postings]
        )
        term_scores = (
            np.repeat(weights[short_idx], sizes[short_idx])
            * self.impacts.values[postings]
        )
        return (
            np.bincount(flat_idx, term_scores, len(terms) * self.width).reshape(
                len(terms), self.width
            ),
            long_weights,
        )
