"""Tests for detecting verbatim and edited benchmark items inserted into documents."""

from random import Random

import pytest

from tests.compare import sorted_rows
from tests.llm.corpora import (
    documents,
    edited,
    make_edge_case_documents,
    reference_shingles,
    random_words,
)
from tillhouse.llm.decontamination import (
    MatchRules,
    benchmark_matches,
    drop_contaminated,
)
from tillhouse.sources.literal import create_dataframe


def make_benchmark_df(spark, items):
    return documents(spark, items).toDF("item_id", "text")


@pytest.mark.parametrize("index_entries", [12_000_000, 500_000])
def test_detects_all_verbatim_items_at_any_length_and_offset(spark, index_entries):
    rng = Random(0)
    items = [random_words(rng, length) for length in [*range(3, 85), 158, 159, 400]]
    insertions = [
        (item_id, offset)
        for item_id in range(len(items))
        for offset in rng.sample(range(33), 9)
    ]
    texts = [
        " ".join(
            [
                *random_words(rng, offset),
                ",\n".join(items[item_id]).upper(),
                *random_words(rng, offset % 3),
            ]
        )
        for item_id, offset in insertions
    ]
    docs = documents(spark, texts + [random_words(rng, 300) for _ in range(50)])
    matches_df = benchmark_matches(
        docs, make_benchmark_df(spark, items), MatchRules(index_entries=index_entries)
    )
    assert sorted_rows(matches_df) == [
        (doc_id, item_id, 1.0, offset)
        for doc_id, (item_id, offset) in enumerate(insertions)
    ]


def test_detects_most_edited_items_and_reports_exact_similarity(spark):
    rng = Random(1)
    items = [random_words(rng, rng.randint(15, 90)) for _ in range(300)]
    texts = [
        random_words(rng, 30)
        + edited(rng, item, 1 + len(item) // 30)
        + random_words(rng, 30)
        for item in items
    ]
    shingles = [
        (reference_shingles(item, 3), reference_shingles(text, 3))
        for item, text in zip(items, texts)
    ]
    matches = sorted_rows(
        benchmark_matches(documents(spark, texts), make_benchmark_df(spark, items))
    )
    assert len(matches) >= 0.98 * len(items)
    for doc_id, item_id, similarity, _ in matches:
        item_shingles, doc_shingles = shingles[doc_id]
        assert doc_id == item_id and similarity == pytest.approx(
            len(item_shingles & doc_shingles) / len(item_shingles)
        )


def test_excerpt_matches_iff_it_meets_containment_threshold(spark):
    rng = Random(3)
    items = [random_words(rng, length) for length in range(12, 170)]
    excerpts = [
        item[len(item) // 5 :][: len(item) * tenths // 10 + 1]
        for tenths in (7, 5)
        for item in items
    ]
    docs = documents(
        spark,
        [
            random_words(rng, rng.randrange(40)) + excerpt + random_words(rng, 20)
            for excerpt in excerpts
        ],
    )
    matches_df = benchmark_matches(docs, make_benchmark_df(spark, items)).select(
        "doc_id", "item_id"
    )
    assert sorted_rows(matches_df) == [
        (item_id, item_id) for item_id in range(len(items))
    ]


def test_shared_template_alone_does_not_match(spark):
    rng = Random(2)
    template = random_words(rng, 30)
    items = [template + random_words(rng, 10) for _ in range(20)]
    matches_df = benchmark_matches(
        documents(spark, [template + random_words(rng, 10), items[7]]),
        make_benchmark_df(spark, items),
    )
    assert sorted_rows(matches_df) == [(1, 7, 1.0, 0)]


def test_handles_edge_case_rows_and_empty_benchmark(spark):
    docs = make_edge_case_documents(spark, "item_id", "similarity")
    items = [
        ("a", None),
        ("b", ""),
        ("too short", "one"),
        (None, "again " * 20),
        (None, "again " * 20),
    ]
    benchmark_df = create_dataframe(spark, items, "item_id string, text string")
    assert sorted_rows(drop_contaminated(docs, benchmark_df)) == sorted_rows(
        docs.filter("doc_id IS DISTINCT FROM 6")
    )
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == 9
