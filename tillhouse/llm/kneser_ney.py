"""Perplexity scoring with an unpruned, interpolated modified Kneser-Ney n-gram model (Chen and Goodman 1998).

Each order is counted in one pass over the corpus, from highest to lowest. Lower orders need continuation counts:
the number of distinct (n+1)-grams that extend each n-gram. To avoid shuffling the (n+1)-grams again, each
occurrence contributes 1 / count, read from the table already on disk, so each distinct (n+1)-gram adds exactly 1.
"""

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tillhouse.llm.arrays import Ragged, mix64, salts
from tillhouse.llm.documents import Columns, lazy_per_task, encode_utf8, with_measures
from tillhouse.llm.hash_arrays import (
    HashArrays,
    ExtractCountsFn,
    HashArrayReader,
    count_hashes,
)
from tillhouse.llm.words import split_words
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import new_scratch_path, stored_steps

_BEGIN, _END = salts(2, seed=5)
# Count columns per n-gram: raw count, distinct predecessors, and the summed adjusted counts and discounts of the
# (n+1)-grams it prefixes. The highest order stores only the raw count, which is also its adjusted count.
_RAW, _PREDECESSORS, _FOLLOWING, _RESERVED = range(4)
# Discounts are summed in fixed point (millionths) so that the totals don't depend on row order.
_FIXED_POINT_SCALE = 1_000_000
# Fallback discounts for adjusted counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted Kneser-Ney model. ``tables`` and ``discounts`` have one entry per order, unigrams first.

    ``tokens`` and ``vocabulary`` are the total and distinct training token counts. ``unigram_total`` is the sum of
    the unigrams' adjusted counts, and ``unigram_reserved`` is the sum of their discounts.
    """

    tables: tuple[HashArrays, ...]
    discounts: list[list[float]]
    tokens: int
    vocabulary: int
    unigram_total: int
    unigram_reserved: float


def load_model(spark: SparkSession, folder: str) -> KneserNeyModel:
    """Load the model that :func:`fit_kneser_ney` saved to ``folder``."""
    metadata = json.loads((Location(spark, folder) / "model.json").read_text())
    tables = tuple(
        HashArrays(**{**table, "filled": tuple(table["filled"])})
        for table in metadata["tables"]
    )
    return KneserNeyModel(**{**metadata, "tables": tables})


def fit_kneser_ney(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 6 << 20,
) -> KneserNeyModel:
    """Fit a model on all n-grams up to ``order`` in ``docs`` and save it to ``folder``, which must not exist yet.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null texts are treated as
    empty, and rows are not deduplicated. ``folder`` must be shared by all executors and defaults to a path in the
    checkpoint folder. A shard holds the n-grams of at most ``shard_bytes`` of text, which bounds task memory.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select("text")
    model_dir = Location(spark, folder or new_scratch_path(spark, "ngrams"))
    if model_dir.exists():
        raise FileExistsError(f"{model_dir.path} exists already")
    corpus_bytes = (
        texts.agg(F.sum(length(encode_utf8(col("text"))) + 8)).first()[0] or 1
    )
    shard_bits = max(math.ceil(math.log2(corpus_bytes / shard_bytes)), 0)

    tables, discounts = [], []
    with stored_steps(spark):
        for n in range(order, 0, -1):
            extractor = _make_count_extractor(
                n, *(fitted[0] for fitted in (tables, discounts) if fitted)
            )
            table_dir = f"{model_dir.absolute_path()}/order-{n}"
            table, summary = count_hashes(
                texts,
                extractor,
                _summarise_counts,
                table_dir,
                shard_bits,
                4 if tables else 1,
            )
            n_tokens, total, *count_of_counts = summary
            tables.insert(0, table)
            discounts.insert(0, _estimate_discounts(count_of_counts))
    backoff_mass = sum(
        _lookup_discounts(np.arange(1, 6), discounts[0]) * count_of_counts
    )
    model = KneserNeyModel(
        tuple(tables),
        discounts,
        n_tokens,
        sum(count_of_counts),
        total,
        float(backoff_mass),
    )
    (model_dir / "model.json").write_text(json.dumps(asdict(model)))
    return model


def score_texts(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add each text's log10 probability (``score``) and per-token ``perplexity`` to ``docs``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, a unigram baseline with add-0.5
    smoothing that shows how much word order contributes. Out-of-vocabulary words share one extra vocabulary entry.
    A null or empty text is scored as just the end token, and a model fitted on an empty corpus gives scores of 0.
    Duplicate rows are each scored, and existing columns with these five names are replaced. No shuffle is needed.
    """
    get_readers = lazy_per_task(
        lambda: [HashArrayReader(table) for table in model.tables]
    )

    def score_batch(texts: list[bytes]) -> Columns:
        tokens = _tokenise(texts)
        is_target = _prediction_mask(tokens)
        probs = np.full(len(is_target), 1 / (model.vocabulary + 1))
        total = model.unigram_total
        backoff_mass = model.unigram_reserved
        for reader, discounts, ngrams in zip(
            get_readers(), model.discounts, _ngram_hashes(tokens, len(model.tables))
        ):
            counts = reader.counts(ngrams)
            if reader is get_readers()[0]:
                unigram_counts = counts[:, _RAW].copy()
            discounted = _adjusted_counts(counts) - _lookup_discounts(
                _adjusted_counts(counts), discounts
            )
            probs = np.where(
                total > 0,
                (discounted + backoff_mass * probs) / np.maximum(total, 1),
                probs,
            )
            if reader is not get_readers()[-1]:
                total = np.roll(counts[:, _FOLLOWING], 1)
                backoff_mass = np.roll(counts[:, _RESERVED], 1) / _FIXED_POINT_SCALE
        base_probs = (unigram_counts + 0.5) / (
            model.tokens + 0.5 * (model.vocabulary + 1)
        )
        base_scores, scores = (
            tokens.sums(np.log10(np.where(is_target, p, 1)))
            for p in (base_probs, probs)
        )
        lengths = tokens.counts() - 1
        return (
            lengths,
            tokens.sums(unigram_counts > 0),
            base_scores,
            scores,
            10 ** (-scores / lengths),
        )

    schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return with_measures(docs, score_batch, schema, piece_bytes=1 << 20)


def _tokenise(texts: list[bytes]) -> Ragged:
    """Return each text's word hashes, wrapped in begin and end tokens."""
    words = split_words(texts).hashes
    positions = np.repeat(words.offsets, 2)[1:-1]
    boundary_tokens = np.tile([_BEGIN, _END], len(words))
    return Ragged(
        np.insert(words.values, positions, boundary_tokens),
        words.offsets + 2 * np.arange(len(words) + 1),
    )


def _prediction_mask(tokens: Ragged) -> np.ndarray:
    is_target = np.ones(len(tokens.values), bool)
    is_target[tokens.offsets[:-1]] = False
    return is_target


def _ngram_hashes(tokens: Ragged, order: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each token, for every n up to ``order``. Texts are left-padded with begin tokens."""
    ngrams = [tokens.values]
    while len(ngrams) < order:
        ngrams.append(mix64(np.roll(ngrams[-1], 1)) + tokens.values)
        ngrams[-1][tokens.offsets[:-1]] = _BEGIN
    return ngrams


def _make_count_extractor(
    order: int,
    higher_table: HashArrays | None = None,
    discounts: list[float] | None = None,
) -> ExtractCountsFn:
    """Build a function that extracts n-grams of ``order`` and their count increments, given the (n+1)-gram table."""
    get_reader = lazy_per_task(lambda: HashArrayReader(higher_table))

    def extract_counts(texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        tokens = _tokenise(texts)
        is_target = _prediction_mask(tokens)
        if higher_table is None:
            return _ngram_hashes(tokens, order)[-1], [is_target]
        *_, ngrams, higher_ngrams = _ngram_hashes(tokens, order + 1)
        counts = get_reader().counts(higher_ngrams)
        weights = is_target / np.maximum(counts[:, _RAW], 1)
        adjusted = _adjusted_counts(counts)
        context_increments = (
            weights * adjusted,
            weights * _lookup_discounts(adjusted, discounts) * _FIXED_POINT_SCALE,
        )
        return ngrams, [
            is_target,
            weights,
            *(np.roll(increments, -1) for increments in context_increments),
        ]

    return extract_counts


def _adjusted_counts(counts: np.ndarray) -> np.ndarray:
    return counts[:, _RAW if counts.shape[1] == 1 else _PREDECESSORS]


def _lookup_discounts(adjusted: np.ndarray, discounts: list[float]) -> np.ndarray:
    return np.take(discounts, adjusted.astype(np.int64), mode="clip")


def _summarise_counts(counts: np.ndarray) -> list[int]:
    """Return the raw and adjusted count totals, then the number of n-grams with adjusted count 1, 2, 3, 4 and 5+."""
    count_of_counts = np.bincount(
        np.minimum(_adjusted_counts(counts), 5).astype(np.int64), minlength=6
    )
    return [counts[:, _RAW].sum(), _adjusted_counts(counts).sum(), *count_of_counts[1:]]


def _estimate_discounts(count_of_counts: list[int]) -> list[float]:
    if all(count_of_counts[:4]):
        scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = [
            round(n - (n + 1) * scale * count_of_counts[n] / count_of_counts[n - 1], 6)
            for n in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return [0.0, *estimates]
    return list(_DEFAULT_DISCOUNTS)
