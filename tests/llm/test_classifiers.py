"""Tests for the toxicity, quality and language classifiers: learned patterns, held-out accuracy and edge cases."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, struct

from tests.compare import records, sorted_rows
from tests.llm.corpora import (
    documents,
    make_labels_df,
    make_edge_case_documents,
    random_words,
)
from tillhouse.llm import language, quality, queries, toxicity
from tillhouse.llm.rules import fit_rules
from tillhouse.sources.literal import create_dataframe


def test_toxicity_learns_nonlinear_term_interactions(spark):
    # XOR labels: the synthetic insult "grub" is toxic only with the second target word, "slug" only with the first.
    rng = Random(0)
    cases = [(rng.randrange(2), rng.randrange(2)) for _ in range(600)]
    docs = documents(
        spark,
        [
            [["grub", "slug"][a], *random_words(rng, 20), ["Beetles!", "Martians,"][b]]
            for a, b in cases
        ],
    )
    labels = [a ^ b for a, b in cases]

    def held_out_accuracy(rank: int) -> float:
        model = toxicity.fit_toxicity(
            docs, make_labels_df(spark, "toxic", labels[:400]), rank=rank
        )
        predictions = sorted_rows(
            toxicity.score_toxicity(docs, model).select("doc_id", "predicted")
        )
        return np.mean(
            [predicted == labels[doc_id] for doc_id, predicted in predictions[400:]]
        )

    assert held_out_accuracy(rank=8) > 0.97 and held_out_accuracy(rank=0) < 0.8


def test_toxicity_handles_unseen_suffixes_and_term_frequency(spark):
    # The synthetic insult "grubb" gets a random suffix each time. One occurrence is non-toxic; three are toxic.
    rng = Random(1)
    insult_counts = [rng.choice([0, 1, 3]) for _ in range(450)]
    docs = documents(
        spark,
        [
            random_words(rng, 30)
            + [f"grubb{suffix}" for suffix in random_words(rng, n)]
            for n in insult_counts
        ],
    )
    labels = [int(n > 1) for n in insult_counts]
    model = toxicity.fit_toxicity(docs, make_labels_df(spark, "toxic", labels[:300]))
    assert sorted_rows(
        toxicity.score_toxicity(docs, model).select("doc_id", "predicted")
    ) == list(enumerate(labels))


@pytest.mark.parametrize(
    ("query", "table", "predicted", "truth", "least_recall"),
    [
        (queries.toxicity_scores, "labels", "predicted", "toxic", 0.88),
        (queries.quality_scores, "labels", "predicted", "quality", 0.97),
        (queries.document_languages, "documents", "lang_pred", "lang", 0.99),
    ],
)
def test_every_class_meets_minimum_held_out_recall(
    spark, data_root, query, table, predicted, truth, least_recall
):
    sf_dir = str(data_root / "sf0.1")
    held_out_df = (
        query(spark, sf_dir)
        .filter("held_out")
        .join(queries.load_table(spark, sf_dir, table), "doc_id")
    )
    recall_df = held_out_df.groupBy(truth).agg(
        avg((col(predicted) == col(truth)).cast("int"))
    )
    assert min(recall for _, recall in sorted_rows(recall_df)) >= least_recall


@pytest.mark.parametrize(
    ("fit", "score"),
    [
        (toxicity.fit_toxicity, toxicity.score_toxicity),
        (quality.fit_quality, quality.score_quality),
    ],
)
def test_scores_every_edge_case_row(spark, fit, score):
    docs = make_edge_case_documents(spark, "score", "predicted", "label", "statistics")
    labels_df = create_dataframe(
        spark,
        [(0, 1), (3, 0), (3, 1), (4, None), (None, 1), (6, 0), (99, 1)],
        "doc_id long, y int",
    )
    scored_rows = records(score(docs, fit(docs, labels_df, "y")))
    assert len(scored_rows) == 9 and all(
        0 <= row["score"] <= 1 and row["odd.name"] == "extra" for row in scored_rows
    )
    empty_model = fit(docs.limit(0), labels_df, "y")
    assert (
        set(sorted_rows(score(docs, empty_model).select("score"))) == {(0.5,)}
        and score(docs.limit(0), empty_model).isEmpty()
    )
    assert set(
        sorted_rows(
            score(docs, fit(docs, make_labels_df(spark, "y", [0, 0]), "y")).select(
                "predicted"
            )
        )
    ) == {(0,)}


def test_fits_conjunction_with_few_rules_and_scores_as_column_expression(spark):
    features = np.random.default_rng(0).random((3, 3000))
    labels = (features[0] > 0.6) & (features[1] <= 0.3)
    model = fit_rules(
        dict(zip("abc", features[:, :2000])),
        labels[:2000].astype(int),
        trees=30,
        depth=3,
        penalty=0.002,
    )
    assert len(model.rules) <= 12 and {
        condition.feature for condition in model.rules[0][0]
    } == {"a", "b"}
    assert " and " in str(model)
    test_df = create_dataframe(
        spark,
        zip(*features[:, 2000:], labels[2000:].tolist()),
        "a double, b double, c double, y boolean",
    )
    assert (
        test_df.filter(
            (model.probability(struct("a", "b", "c")) > 0.5) != col("y")
        ).count()
        < 10
    )


def test_quality_filter_preserves_columns(spark):
    docs = make_edge_case_documents(spark, "score", "statistics")
    assert sorted_rows(
        quality.filter_by_quality(docs, quality.RuleEnsemble(0.0))
    ) == sorted_rows(docs)
    assert quality.filter_by_quality(docs, quality.RuleEnsemble(-1.0)).isEmpty()


def test_identifies_many_languages_and_flags_mixed_texts(spark):
    rng = Random(0)
    alphabets = {
        f"l{n}": "".join(rng.sample("abcdefghijklmnopqrstuvwxyzéñжя", 9))
        for n in range(12)
    }
    samples = [
        (lang, " ".join(random_words(rng, 40, alphabet)))
        for _ in range(40)
        for lang, alphabet in alphabets.items()
    ]
    docs = create_dataframe(
        spark,
        [(n, *row) for n, row in enumerate(samples)],
        "doc_id long, lang string, text string",
    )
    model = language.fit_languages(docs.filter("doc_id < 360"))
    assert (
        language.identify_languages(docs, model)
        .filter("lang <> lang_pred OR ambiguous")
        .isEmpty()
    )

    mixed_texts = [
        random_words(rng, n, alphabets["l0"])
        + random_words(rng, 100 - n, alphabets["l1"])
        for n in range(101)
    ]
    ambiguous = sorted_rows(
        language.identify_languages(documents(spark, mixed_texts), model)
        .filter("ambiguous")
        .select("doc_id")
    )
    assert ambiguous and all(25 < l0_percent < 75 for (l0_percent,) in ambiguous)

    margins = 2.0 * model.codewords
    margins[:, :4] *= -1
    assert list(model.decode(margins).argmax(axis=1)) == list(range(12))


def test_language_is_undetermined_for_texts_without_letters(spark):
    docs = make_edge_case_documents(spark, "lang", "score", "lang_pred", "place")
    predictions_df = language.identify_languages(docs, language.fit_languages(docs))
    predictions = sorted_rows(predictions_df.select("doc_id", "lang_pred", "score"))
    assert predictions == [
        (n, "und", 0.0) if n in (0, 1, 2) else (n, "extra", 1.0)
        for n in (None, 0, 1, 2, 3, 3, 4, 5, 6)
    ]
    empty_model = language.fit_languages(docs.limit(0))
    assert set(
        sorted_rows(
            language.identify_languages(docs, empty_model).select("lang_pred", "score")
        )
    ) == {("und", 0.0)}
    assert language.identify_languages(docs.limit(0), empty_model).isEmpty()
