"""Tests for near-duplicate detection and duplicate span removal, checked against brute-force references."""

from contextlib import nullcontext
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, run_sql, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    reference_component_labels,
    make_edge_case_documents,
    reference_shingles,
    plain_words,
    random_words,
)
from tillhouse.llm import linking, queries, repeats
from tillhouse.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tillhouse.llm.repeats import DeduplicationRules, remove_duplicate_spans
from tillhouse.sources.literal import create_dataframe
from tillhouse.sources.scratch import materialize


@pytest.mark.parametrize("block_rows", [1024, 8])
def test_near_duplicate_groups_match_brute_force(spark, block_rows):
    rng = Random(0)
    base = random_words(rng, 120)
    boilerplate = random_words(rng, 70)
    chain = [random_words(rng, 100)]
    for _ in range(40):
        chain.append(edited(rng, chain[-1], 2))
    variants = [edited(rng, base, rng.randrange(7)) for _ in range(150)]
    boilerplate_texts = [
        boilerplate + random_words(rng, rng.randint(6, 40)) for _ in range(60)
    ]
    boundary_cases = [
        base[:8],
        base[:7],
        base[20:27],
        base[20:26],
        ["A", "b"],
        ["a", "B"],
        ["É"],
        ["é"],
    ]
    texts = (
        chain
        + variants
        + boilerplate_texts
        + [edited(rng, text, 1) for text in boilerplate_texts]
        + boundary_cases
    )
    rng.shuffle(texts)

    shingles = [reference_shingles(plain_words(" ".join(text)), 4) for text in texts]
    expected = [
        (n, len(shingles[n]), label, n == label)
        for n, label in enumerate(reference_component_labels(shingles))
    ]
    assert (
        sorted_rows(
            near_duplicates(
                documents(spark, texts), shingle_words=4, block_rows=block_rows
            )
        )
        == expected
    )


def test_avoids_all_pairs_comparison_for_large_near_duplicate_and_boilerplate_groups(
    spark, monkeypatch
):
    rng = Random(1)
    tile_counts = []
    compare = linking._compare
    base = random_words(rng, 200)
    boilerplate = random_words(rng, 70)
    texts = [edited(rng, base, 1) for _ in range(1500)] + [
        boilerplate + random_words(rng, 30) for _ in range(1500)
    ]
    monkeypatch.setattr(
        linking,
        "_compare",
        lambda tiles, config: tile_counts.append(tiles.count())
        or compare(tiles, config),
    )
    retained_df = (
        near_duplicates(documents(spark, texts)).filter("kept").select("doc_id")
    )
    assert sorted_rows(retained_df) == [(0,), *((n,) for n in range(1500, 3000))]
    assert tile_counts[0] < 300


def test_near_duplicate_groups_match_reference_sql_on_sample_data(spark, data_root):
    expected = run_sql(data_root / "sf0.01", queries.NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_rows(
        queries.near_duplicate_groups(spark, str(data_root / "sf0.01")), expected
    )


def test_keeps_texts_without_words_and_deduplicates_ids(spark):
    extra_docs = create_dataframe(
        spark,
        [(7, "ONE"), (8, "again " * 9), (4, "a lesser text")],
        "doc_id long, text string",
    )
    docs = make_edge_case_documents(spark, "kept", "component_id", "place")
    assert sorted_rows(
        drop_near_duplicates(docs.unionByName(extra_docs, allowMissingColumns=True))
    ) == sorted_rows(docs.distinct())


def reference_deduplicate(texts: list[str], width: int) -> list[list[bytes]]:
    """Return each text's words, excluding duplicate windows and near-duplicate paragraphs seen in earlier texts."""
    words, removed_positions, first_doc_by_window, paragraphs = (
        list(map(plain_words, texts)),
        set(),
        {},
        [],
    )
    for doc_id, text in enumerate(texts):
        for start in range(len(words[doc_id]) - width + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[doc_id][start : start + width]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(
                    (doc_id, pos) for pos in range(start, start + width)
                )
        start = 0
        for line in map(plain_words, text.split("\n")):
            paragraphs += [
                (doc_id, range(start, start + len(line)), reference_shingles(line, 5))
            ] * (len(line) >= width)
            start += len(line)
    for (doc_id, positions, _), label in zip(
        paragraphs,
        reference_component_labels([shingles for _, _, shingles in paragraphs]),
    ):
        removed_positions.update(
            (doc_id, pos) for pos in positions if paragraphs[label][0] < doc_id
        )
    return [
        [word for pos, word in enumerate(row) if (doc_id, pos) not in removed_positions]
        for doc_id, row in enumerate(words)
    ]


def test_span_removal_matches_brute_force(spark):
    rng = Random(2)
    passages = [random_words(rng, length) for length in (12, 49, 50, 51, 60, 80, 200)]

    def make_paragraph() -> str:
        passage = rng.choice(passages)
        filler = random_words(rng, rng.randint(1, 60))
        split_passage = [*passage[:9], "\n", *passage[9:]]
        excerpt = passage[rng.randrange(20) :][: rng.randint(40, 120)]
        return " ".join(
            rng.choice(
                [
                    filler,
                    filler,
                    edited(rng, passage, 1),
                    filler + excerpt + random_words(rng, 9),
                    split_passage,
                ]
            )
        )

    texts = [
        "\n".join(make_paragraph() for _ in range(rng.randint(1, 4)))
        for _ in range(150)
    ]
    deduped_rows = sorted_rows(remove_duplicate_spans(documents(spark, texts)))
    assert [
        plain_words(text) for _, text, _, _ in deduped_rows
    ] == reference_deduplicate(texts, 50)
    for (doc_id, text, n_removed, source_ids), original in zip(deduped_rows, texts):
        assert n_removed == len(original.split()) - len(text.split())
        assert (
            max(source_ids) < doc_id
            if n_removed
            else (text, source_ids) == (original, [])
        )


def test_avoids_per_window_matching_for_heavily_duplicated_passages_and_documents(
    spark, monkeypatch
):
    rng = Random(3)
    matches_by_key = {}
    find_shared = repeats._shared_by_documents
    shared_passage = random_words(rng, 70)
    duplicated_doc = random_words(rng, 120)
    texts = [
        [
            *random_words(rng, 40),
            f"a{n}",
            *shared_passage,
            f"z{n}",
            *random_words(rng, 40),
        ]
        for n in range(200)
    ]
    texts = [
        " ".join(text)
        for text in [
            *texts,
            duplicated_doc[:75] + random_words(rng, 60),
            *[duplicated_doc] * 200,
        ]
    ]
    monkeypatch.setattr(
        repeats,
        "_shared_by_documents",
        lambda *args: matches_by_key.setdefault(args[1], find_shared(*args)),
    )
    monkeypatch.setattr(repeats, "stored_steps", lambda _: nullcontext(materialize))

    deduped_rows = sorted_rows(remove_duplicate_spans(documents(spark, texts)))
    assert [
        plain_words(text) for _, text, _, _ in deduped_rows
    ] == reference_deduplicate(texts, 50)
    assert [source_ids for *_, source_ids in deduped_rows] == [
        [],
        *[[0]] * 199,
        [],
        *[[200]] * 200,
    ]
    assert matches_by_key["window"].count() < 100


def test_span_removal_cleans_up_whitespace_and_preserves_edge_case_rows(spark):
    texts = {
        10: "é b c",
        11: " x  é B\tc  y\n",
        12: "u\né b c v é b c",
        13: "é b c\n",
        14: "p q r p q r",
    }
    edge_case_docs = make_edge_case_documents(
        spark, "cuts", "edited", "n_removed_words", "copied_from", "start"
    )
    docs = edge_case_docs.unionByName(
        create_dataframe(spark, texts.items(), "doc_id long, text string"),
        allowMissingColumns=True,
    )
    deduped_df = remove_duplicate_spans(docs, DeduplicationRules(min_words=3))
    assert deduped_df.columns == docs.columns
    assert sorted_rows(deduped_df.select("doc_id", "text", "n_removed_words")) == [
        (None, "one", 0),
        *((doc_id, text, 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (10, "é b c", 0),
        (11, " x y\n", 3),
        (12, "u\nv", 6),
        (13, "", 3),
        (14, "p q r p q r", 0),
    ]
    assert deduped_df.filter(col("`odd.name`") == "extra").count() == 8
