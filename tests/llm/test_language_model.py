"""Test the Kneser-Ney model against a dictionary-based reference implementation."""

import math
from collections import Counter
from random import Random

import pytest
from pyarrow import fs

from tests.compare import records, sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    plain_words,
    random_words,
)
from tillhouse.llm import hash_arrays, queries
from tillhouse.llm.kneser_ney import fit_kneser_ney, load_model, score_texts
from tillhouse.sources.scratch import materialize


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = ["begin"] * (order - 1) + plain_words(text) + ["end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceModel:
    def __init__(self, counts: Counter):
        self.counts = counts
        self.totals = Counter()
        self.reserved = Counter()
        self.lower = (
            ReferenceModel(Counter(ngram[1:] for ngram in counts))
            if len(next(iter(counts))) > 1
            else None
        )
        n = Counter(counts.values())
        estimates = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        self.discounts = [0, *estimates]
        for ngram, count in counts.items():
            self.totals[ngram[:-1]] += count
            self.reserved[ngram[:-1]] += self.discounts[min(count, 3)]

    def chance(self, ngram: tuple) -> float:
        lower_prob = (
            self.lower.chance(ngram[1:]) if self.lower else 1 / (len(self.counts) + 1)
        )
        count = self.counts[ngram]
        total = self.totals[ngram[:-1]]
        return (
            (
                count
                - self.discounts[min(count, 3)]
                + self.reserved[ngram[:-1]] * lower_prob
            )
            / total
            if total
            else lower_prob
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order):
    rng = Random(order)
    vocabulary = random_words(rng, 1500)
    weights = [rank**-1.4 for rank in range(1, 1501)]
    texts = [
        None,
        "",
        "É\tA a",
        *(" ".join(rng.choices(vocabulary, weights, k=n % 90)) for n in range(400)),
    ]
    docs = documents(spark, texts)
    model = fit_kneser_ney(docs.filter("doc_id < 330"), order, shard_bytes=20_000)
    reference = ReferenceModel(
        Counter(ngram for text in texts[:330] for ngram in extract_ngrams(text, order))
    )
    unigrams = Counter(
        ngram for text in texts[:330] for ngram in extract_ngrams(text, 1)
    )
    assert (model.tokens, model.vocabulary) == (
        unigrams.total(),
        len(unigrams),
    ) and len(model.tables[0].filled) > 1
    context = extract_ngrams(texts[40], order)[5][:-1]
    assert sum(
        reference.chance(context + word) for word in [*unigrams, ("unknown",)]
    ) == pytest.approx(1)

    for row in records(score_texts(docs, model)):
        counts = [unigrams[ngram] for ngram in extract_ngrams(row["text"], 1)]
        assert (row["n_tokens"], row["n_known"]) == (
            len(counts),
            sum(map(bool, counts)),
        )
        baseline = sum(
            math.log10((count + 0.5) / (unigrams.total() + 0.5 * (len(unigrams) + 1)))
            for count in counts
        )
        assert row["base_score"] == pytest.approx(baseline, rel=1e-12)
        expected = sum(
            math.log10(reference.chance(ngram))
            for ngram in extract_ngrams(row["text"], order)
        )
        assert row["score"] == pytest.approx(expected, rel=1e-5)


def test_saved_model_round_trips_and_scores_edge_cases(spark, tmp_path):
    docs = make_edge_case_documents(spark, "score", "n_tokens")
    model_dir = str(tmp_path / "my model")
    model = fit_kneser_ney(docs, 2, model_dir)
    assert load_model(spark, model_dir) == model and model.tokens == 40_007 + 9
    scored = sorted_rows(
        materialize(score_texts(docs, model)).select(
            "n_tokens", "n_known", "perplexity"
        )
    )
    assert len(scored) == 9
    assert all(
        n_tokens == n_known and 1 <= perplexity < math.inf
        for n_tokens, n_known, perplexity in scored
    )
    with pytest.raises(FileExistsError):
        fit_kneser_ney(docs, 2, model_dir)
    assert score_texts(docs.limit(0), model).isEmpty()
    assert set(
        sorted_rows(
            score_texts(docs, fit_kneser_ney(docs.limit(0))).select(
                "score", "base_score"
            )
        )
    ) == {(0.0, 0.0)}


def test_model_outperforms_unigram_baseline_on_held_out_samples(spark, data_root):
    held_out = records(
        queries.perplexity_scores(spark, str(data_root / "sf0.01")).filter("held_out")
    )
    assert sum(row["score"] for row in held_out) > 0.95 * sum(
        row["base_score"] for row in held_out
    )


def test_remote_shard_is_fetched_once_per_executor(spark, tmp_path, monkeypatch):
    (tmp_path / "shard").write_bytes(b"first")
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(hash_arrays, "file_system", lambda uri: (remote_fs, "shard"))
    cached_path = hash_arrays.ensure_local_path("store://shard")
    (tmp_path / "shard").write_bytes(b"later")
    with open(hash_arrays.ensure_local_path("store://shard"), "rb") as cached_file:
        assert cached_file.name == cached_path and cached_file.read() == b"first"
