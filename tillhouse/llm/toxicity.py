"""Toxicity scoring with a factorization machine over hashed terms (Rendle 2010).

Each term has a weight and a latent vector. A text's logit sums its term weights and the dot products of all term
pairs, so the model can learn that two terms are harmless on their own but toxic together, such as an insult and the
name of a group. A linear model cannot capture these interactions.

The terms of a text are its words and their stems, so the model generalises to word forms missing from the training
data. A repeated word or stem adds a second term, which distinguishes repeated use from a single mention.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, log, when

from tillhouse.llm.arrays import Ragged, factorize_hashes, find_sorted, mix64, sigmoid
from tillhouse.llm.documents import (
    Columns,
    sample_labelled_documents,
    flat_map_texts,
    with_measures,
)
from tillhouse.llm.words import terms_and_stems
from tillhouse.sources.scratch import stored_steps

# Critical value of the G-test at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83
_BATCH_ROWS = 256
_STEM_BYTES = (4, 5, 6, 7)


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. ``weights`` and ``factors`` have one row per term hash in the sorted ``vocabulary``."""

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        term_ids = _known_terms(self.vocabulary, texts)
        vectors = self.factors[term_ids.values]
        interactions = (term_ids.sums(vectors) ** 2 - term_ids.sums(vectors**2)).sum(
            axis=1
        ) / 2
        return sigmoid(
            self.bias
            + term_ids.sums(self.weights[term_ids.values])
            + interactions * _pair_scale(term_ids.counts())
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    rank: int = 8,
    max_rows: int = 50_000,
    telling_terms: int = 4096,
    common_terms: int = 256,
    steps: int = 1200,
) -> FactorizationMachine:
    """Train a model on up to ``max_rows`` documents labelled 0 or 1 in the ``label`` column of ``labels``.

    Spark counts every term in the sample by label. The vocabulary holds up to ``telling_terms`` terms associated
    with one label, plus the ``common_terms`` most frequent terms, which may matter only in interactions. Training
    then needs one bit per document and term. ``rank`` is the latent dimension; 0 gives a linear model. If there are
    no labelled documents, every score is 0.5.
    """
    with stored_steps(docs.sparkSession) as store:
        sample_df = store(sample_labelled_documents(docs, labels, label, max_rows))
        num_rows, num_positives = sample_df.agg(count("*"), F.sum("label")).first()
        if not num_rows:
            return FactorizationMachine(
                np.zeros(0, np.uint64), 0.0, np.zeros(0), np.zeros((0, rank))
            )
        counts_df = store(
            _term_counts(sample_df).withColumn(
                "evidence", _g_statistic(num_rows, num_positives)
            )
        )
        significant_df = counts_df.filter(
            col("evidence") > _G_TEST_CRITICAL_VALUE
        ).orderBy(desc("evidence"), "term")
        frequent_df = counts_df.orderBy(desc("documents"), "term")
        selected_terms = (
            significant_df.limit(telling_terms)
            .union(frequent_df.limit(common_terms))
            .toArrow()
        )
        vocabulary, first_indices = np.unique(
            selected_terms["term"].to_numpy().view(np.uint64), return_index=True
        )
        examples = (
            _encode_term_presence(sample_df, vocabulary).toArrow().sort_by("doc_id")
        )
    bits = np.frombuffer(b"".join(examples["bits"].to_pylist()), np.uint8).reshape(
        num_rows, (len(vocabulary) + 7) // 8
    )
    params = _fit_adagrad(
        bits,
        examples["label"].to_numpy(),
        selected_terms.take(first_indices),
        rank,
        steps,
    )
    return FactorizationMachine(vocabulary, *params)


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and a ``predicted`` label, which is 1 when ``score >= threshold``.

    Each text is scored as a whole. Null or empty text scores the same as text with no known terms. Duplicate rows
    are each scored, and existing columns with these two names are overwritten. No shuffle is required.
    """
    scored_df = with_measures(
        docs, lambda texts: [model.probabilities(texts)], "score double"
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _distinct_terms(texts: list[bytes]) -> Ragged:
    unique_terms, frequencies = terms_and_stems(texts, _STEM_BYTES).tally()
    with_repeat_terms = Ragged(
        np.column_stack([unique_terms.values, mix64(unique_terms.values)]).ravel(),
        2 * unique_terms.offsets,
    )
    return with_repeat_terms.keep((frequencies[:, None] >= (1, 2)).ravel())


def _known_terms(vocabulary: np.ndarray, texts: list[bytes]) -> Ragged:
    unique_terms = _distinct_terms(texts)
    term_ids = find_sorted(vocabulary, unique_terms.values)
    return Ragged(term_ids, unique_terms.offsets).keep(term_ids >= 0)


def _pair_scale(counts: np.ndarray) -> np.ndarray:
    """Return a damping factor for the interaction sum, since the number of pairs is quadratic in the term count."""
    return 1 / np.sqrt(np.maximum(counts, 1))


def _term_counts(sample_df: DataFrame) -> DataFrame:
    def count_terms(texts: list[bytes], batch: pa.RecordBatch) -> Columns:
        unique_terms = _distinct_terms(texts)
        hashes, term_ids = factorize_hashes(unique_terms.values)
        is_positive = batch["label"].to_numpy()[unique_terms.owners()] == 1
        return (
            hashes,
            np.bincount(term_ids),
            np.bincount(term_ids[is_positive], minlength=len(hashes)),
        )

    partial_df = flat_map_texts(
        sample_df,
        count_terms,
        "term long, documents long, positives long",
        piece_bytes=1 << 22,
    )
    return partial_df.groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("positives").alias("positives")
    )


def _g_statistic(num_rows: int, num_positives: int) -> Column:
    """Return the G-test statistic for independence between term presence and the label."""

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0.0)
            for n in (successes, trials - successes)
        )

    successes = col("positives")
    trials = col("documents")
    alt_log_likelihood = log_likelihood(successes, trials) + log_likelihood(
        num_positives - successes, num_rows - trials
    )
    return 2 * (alt_log_likelihood - log_likelihood(lit(num_positives), lit(num_rows)))


def _encode_term_presence(sample_df: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    def encode(texts: list[bytes], batch: pa.RecordBatch) -> Columns:
        term_ids = _known_terms(vocabulary, texts)
        matrix = np.zeros((len(texts), len(vocabulary)), bool)
        matrix[term_ids.owners(), term_ids.values] = True
        return (
            batch["doc_id"],
            batch["label"],
            [row.tobytes() for row in np.packbits(matrix, axis=1)],
        )

    return flat_map_texts(sample_df, encode, "doc_id long, label int, bits binary")


def _fit_adagrad(
    bits: np.ndarray, labels: np.ndarray, term_counts: pa.Table, rank: int, steps: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit the bias, weights and factors with proximal AdaGrad on the logistic loss.

    Weights are initialised from per-term log-odds, so a rare insult gets weight even if it only co-occurs with common
    ones. A lasso penalty, which grows with document frequency, keeps uninformative weights and vectors at zero.
    """
    rng = np.random.default_rng(0)
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    doc_freqs, positives = (
        term_counts[name].to_numpy()[:, None] for name in ("documents", "positives")
    )
    bias = np.float32([[np.log(prior / (1 - prior))]])
    weights = np.float32(
        np.log((positives + 2 * prior) / (doc_freqs - positives + 2 * (1 - prior)))
        - bias
    )
    factors = rng.normal(0, 0.1, (len(term_counts), rank)).astype(np.float32)
    # Each parameter group has its own learning rate, penalty and squared-gradient accumulator.
    param_groups = [
        (bias, 1.0, 0.0),
        (weights, 1.0, 0.04 * np.sqrt(doc_freqs) / len(labels)),
        (factors, 0.3, 1 / len(labels)),
    ]
    accumulators = [
        np.full((len(params), 1), 1e-8, np.float32) for params, _, _ in param_groups
    ]
    for _ in range(steps):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        features = np.unpackbits(bits[batch], axis=1, count=len(term_counts)).astype(
            np.float32
        )
        scale = _pair_scale(features.sum(axis=1, keepdims=True))
        factor_sums = features @ factors
        interactions = (
            (factor_sums**2).sum(axis=1, keepdims=True)
            - features @ (factors**2).sum(axis=1, keepdims=True)
        ) / 2
        errors = (
            sigmoid(bias + features @ weights + scale * interactions)
            - np.float32(labels[batch, None])
        ) / _BATCH_ROWS
        factor_gradient = (
            features.T @ (scale * errors * factor_sums)
            - (features.T @ (scale * errors)) * factors
        )
        gradients = errors.sum(keepdims=True), features.T @ errors, factor_gradient
        for (params, learning_rate, penalty), accumulator, gradient in zip(
            param_groups, accumulators, gradients
        ):
            accumulator += (gradient**2).sum(axis=1, keepdims=True)
            step_size = learning_rate / np.sqrt(accumulator)
            params -= step_size * gradient
            params *= np.maximum(
                1
                - step_size
                * penalty
                / (np.linalg.norm(params, axis=1, keepdims=True) + 1e-12),
                0,
            )
    return bias.item(), weights[:, 0].astype(float), factors.astype(float)
