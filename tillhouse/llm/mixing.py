"""Rebalance a corpus to target token shares by iterative proportional fitting, or raking (Deming and Stephan 1940).

Targets are marginal shares for dimensions such as source, language and topic. Raking fits one factor per dimension
value, so that sampling each document with probability equal to the product of its factors meets all targets at once.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    greatest,
    least,
    lit,
    nullif,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.llm.documents import Columns, with_measures
from tillhouse.llm.words import split_words
from tillhouse.sources.scratch import stored_steps

# Maps each dimension column to the target token share of each of its values.
Targets = Mapping[str, Mapping[Hashable, float]]

_CONTENT_WORD_BYTES = 7
_MAX_LOG_FACTOR = 40.0


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``factors`` per dimension: one for each value in ``targets``, then one for all other values.

    ``expected_tokens`` is the expected token count of the sample. ``error`` is the maximum absolute difference
    between a value's expected and target token counts, as a share of the budget. It is 0 unless the corpus can't
    meet the targets.
    """

    targets: Targets
    factors: Mapping[str, list[float]]
    expected_tokens: float
    error: float

    def probability(self) -> Column:
        product = lit(1.0)
        for dimension, factors in self.factors.items():
            product *= lit(factors)[_value_index(dimension, self.targets[dimension])]
        return least(product, lit(1.0))


def with_tokens_and_topic(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` (the word count) and a zero-based ``topic`` to ``docs``, for corpora without topic labels.

    Each long word votes for or against each topic using one bit of its hash, and the top-scoring topic is assigned.
    This is a random projection of the vocabulary, so texts with the same content words get the same topic. Null and
    empty texts get 0 tokens and topic 0. Existing columns with these two names are overwritten.
    """
    if not 1 <= topics <= 64:
        raise ValueError("topics must be from 1 to 64")

    def measure_batch(texts: list[bytes]) -> Columns:
        words = split_words(texts)
        content_hashes = words.hashes.keep(
            words.ends - words.starts >= _CONTENT_WORD_BYTES
        )
        votes = [
            content_hashes.sums(content_hashes.values >> topic & 1)
            for topic in range(topics)
        ]
        return words.hashes.counts(), np.argmax(votes, axis=0)

    return with_measures(docs, measure_batch, "n_tokens long, topic int")


def compute_tempered_targets(
    docs: DataFrame, exponents: Mapping[str, float], min_share: float = 0.001
) -> Targets:
    """Compute target shares proportional to each value's total ``n_tokens`` raised to its dimension's exponent.

    An exponent of 1 preserves the corpus distribution and 0 makes it uniform. Nulls and values with less than
    ``min_share`` of the tokens are pooled under one target, so a dimension has at most ``1 / min_share`` targets.
    """
    total_tokens = docs.agg(F.sum(_token_count())).first()[0] or 0
    targets = {}
    for dimension, exponent in exponents.items():
        token_counts = (
            docs.groupBy(col(dimension).alias("value"))
            .agg(F.sum(_token_count()).alias("tokens"))
            .dropna()
        )
        tokens_by_value = dict(
            sorted(
                token_counts.filter(
                    col("tokens") >= max(min_share * total_tokens, 1)
                ).collect()
            )
        )
        total_weight = sum(
            tokens**exponent
            for tokens in [
                *tokens_by_value.values(),
                total_tokens - sum(tokens_by_value.values()),
            ]
            if tokens
        )
        targets[dimension] = {
            value: tokens**exponent / total_weight
            for value, tokens in tokens_by_value.items()
        }
    return targets


def calibrate(
    docs: DataFrame, targets: Targets, keep_share: float, max_iterations: int = 500
) -> Mixture:
    """Fit sampling factors to ``targets`` by raking, within a budget of ``keep_share`` of the total ``n_tokens``.

    Values not listed in a dimension's targets, including null, are pooled and get the remaining share. The targets
    therefore bound the size of the token count table that Spark aggregates over all documents. Null or negative
    ``n_tokens`` count as 0. Documents are never upsampled: a value with too few tokens is kept in full, and the
    shortfall is reflected in ``error``.
    """
    for dimension, shares in targets.items():
        if (
            None in shares
            or min(shares.values(), default=0) < 0
            or sum(shares.values()) > 1 + 1e-9
        ):
            raise ValueError(
                f"the targets of {dimension} must name values, with shares that add up to at most 1"
            )
    index_cols = [
        _value_index(name, shares).alias(f"at_{i}")
        for i, (name, shares) in enumerate(targets.items())
    ]
    cells = (
        docs.groupBy(*index_cols)
        .agg(coalesce(F.sum(_token_count()), lit(0.0)).alias("tokens"))
        .toArrow()
    )
    *value_indices, tokens = (
        c.to_numpy()
        for c in cells.sort_by([(name, "ascending") for name in cells.column_names])
    )
    budget = keep_share * tokens.sum()
    target_marginals = [
        budget * np.array([*s.values(), max(1 - sum(s.values()), 0)])
        for s in targets.values()
    ]
    log_factors, expected_tokens = _rake(
        value_indices, tokens, target_marginals, max_iterations
    )
    error = max(
        (
            np.abs(np.bincount(indices, expected_tokens, len(target)) - target).max()
            for indices, target in zip(value_indices, target_marginals)
        ),
        default=0.0,
    )
    factors = {
        dimension: np.exp(logs).tolist()
        for dimension, logs in zip(targets, log_factors)
    }
    return Mixture(
        targets, factors, float(expected_tokens.sum()), float(error / max(budget, 1))
    )


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add a sampling ``probability`` and a ``selected`` flag to ``docs``, overwriting columns with those names.

    Sampling uses a hash of ``doc_id`` and ``seed``, so it is deterministic across reruns and task retries. Rows with
    the same id, including null, get the same random value. No shuffle or join is needed.
    """
    uniform = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / 2.0**53
    docs_with_probability = docs.withColumn("probability", mixture.probability())
    return docs_with_probability.withColumn("selected", uniform < col("probability"))


def rebalance_corpus(
    docs: DataFrame, exponents: Mapping[str, float], keep_share: float, seed: int = 0
) -> DataFrame:
    """Count tokens, assign topics, calibrate to :func:`compute_tempered_targets` and apply :func:`sample_mixture`.

    The texts are read twice and never shuffled. Empty input returns an empty DataFrame.
    """
    annotated_docs = with_tokens_and_topic(docs)
    with stored_steps(docs.sparkSession) as store:
        cells = store(
            annotated_docs.groupBy(*exponents).agg(F.sum("n_tokens").alias("n_tokens"))
        )
        return sample_mixture(
            annotated_docs,
            calibrate(cells, compute_tempered_targets(cells, exponents), keep_share),
            seed,
        )


def _token_count() -> Column:
    return greatest(col("n_tokens"), lit(0))


def _value_index(dimension: str, shares: Mapping[Hashable, float]) -> Column:
    """Return the zero-based index of a row's ``dimension`` value in ``shares``, or ``len(shares)`` if unlisted."""
    if not shares:
        return lit(0)
    position = nullif(array_position(lit(list(shares)), col(dimension)), lit(0))
    return coalesce(position - 1, lit(len(shares))).cast("int")


def _rake(
    value_indices: Sequence[np.ndarray],
    tokens: np.ndarray,
    target_marginals: Sequence[np.ndarray],
    max_iterations: int,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Scale each dimension to its target marginals in turn. Return the log factors and expected tokens per cell."""
    log_factors = [np.where(target > 0, 0.0, -np.inf) for target in target_marginals]

    def compute_expected_tokens() -> np.ndarray:
        return tokens * np.exp(
            np.minimum(
                sum(logs[indices] for logs, indices in zip(log_factors, value_indices)),
                0,
            )
        )

    for _ in range(max_iterations):
        previous_tokens = compute_expected_tokens()
        for logs, indices, target in zip(log_factors, value_indices, target_marginals):
            marginal = np.bincount(indices, compute_expected_tokens(), len(target))
            nonzero = (marginal > 0) & (target > 0)
            logs[nonzero] = np.clip(
                logs[nonzero] + np.log(target[nonzero] / marginal[nonzero]),
                -_MAX_LOG_FACTOR,
                _MAX_LOG_FACTOR,
            )
        if np.allclose(previous_tokens, compute_expected_tokens(), rtol=1e-10, atol=0):
            break
    return log_factors, compute_expected_tokens()
