"""Test sharded search with pruning against brute-force BM25 scoring."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.compare import sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    reference_terms,
    random_words,
)
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.search import build_index, search
from tillhouse.llm.wand import ShardSearcher, Shard
from tillhouse.llm.words import terms


def reference_ranking(
    docs: list[Counter], query: Counter, k: int
) -> list[tuple[int, float]]:
    doc_freqs = Counter(term for doc in docs for term in doc)
    mean_length = np.mean([doc.total() for doc in docs])
    weights = {
        t: n * math.log1p((len(docs) - doc_freqs[t] + 0.5) / (doc_freqs[t] + 0.5))
        for t, n in query.items()
    }

    def score(doc: Counter) -> np.float32:
        length_norm = 1.2 * (0.25 + 0.75 * doc.total() / mean_length)
        return np.float32(
            sum(
                weight * doc[term] * 2.2 / (doc[term] + length_norm)
                for term, weight in weights.items()
            )
        )

    return sorted(
        (hit for hit in enumerate(map(score, docs)) if hit[1]), key=lambda hit: -hit[1]
    )[:k]


@pytest.mark.parametrize(
    ("shard_bytes", "block_terms"), [(1 << 20, 1 << 20), (8000, 400)]
)
def test_search_matches_brute_force_ranking(spark, shard_bytes, block_terms):
    rng = Random(0)
    vocabulary = random_words(rng, 800)
    weights = [1 / rank for rank in range(1, 801)]
    texts = [
        ", ".join(rng.choices(vocabulary, weights, k=rng.randrange(80))).title()
        for _ in range(500)
    ]
    texts += [texts[20]] * 40
    rng.shuffle(texts)
    queries = [
        *texts[::20],
        max(texts, key=texts.count),
        vocabulary[0],
        vocabulary[-1],
        "unheard-of",
        "",
    ]

    index = build_index(documents(spark, texts), shard_bytes=shard_bytes)
    hits = search(
        index,
        documents(spark, queries).toDF("query_id", "text"),
        k=7,
        block_terms=block_terms,
    )
    term_counts = [Counter(reference_terms(text)) for text in texts]
    assert sorted_rows(hits.select("query_id", "place", "doc_id", "score")) == [
        (query_id, rank, *hit)
        for query_id, query in enumerate(queries)
        for rank, hit in enumerate(
            reference_ranking(term_counts, Counter(reference_terms(query)), 7), start=1
        )
    ]


def test_prunes_blocks_below_score_threshold():
    doc_terms = terms(
        [b"common filler" + b" rare" * (doc_id % 100 == 0) for doc_id in range(5000)]
    )
    searcher = ShardSearcher(
        Shard.build(np.arange(5000), doc_terms), mean_length=2.0, k1=1.2, b=0.75
    )
    query = terms([b"common rare"]).values
    vocabulary, positions = np.unique(query, return_inverse=True)
    ((_, doc_ids, _),) = searcher.top(
        vocabulary,
        Ragged(positions, np.array([0, 2])),
        np.array([0.1, 4.0]),
        np.zeros(1),
        3,
    )
    assert list(doc_ids) == [0, 100, 200] and searcher.scored < 200


def test_search_handles_edge_cases_and_empty_inputs(spark):
    docs = make_edge_case_documents(spark, "score", "place", "wave")
    index = build_index(docs)
    queries = docs.withColumn("query_id", docs["doc_id"])
    assert index.documents == 7
    assert sorted_rows(search(index, queries).select("query_id", "doc_id")) == [
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
    ]
    assert (
        search(index, queries.limit(0)).isEmpty()
        and search(build_index(docs.limit(0)), queries).isEmpty()
    )
