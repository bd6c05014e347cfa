"""Language identification with error-correcting output codes (Dietterich and Bakiri 1995).

Each language has a codeword, and each bit has a binary classifier over hashed byte n-grams. A text is assigned the
language whose codeword best fits its margins, which tolerates a few misclassified bits. Decoding is loss-weighted
(Escalera, Pujol and Radeva 2010): each bit is weighted by its classifier's accuracy on the candidate language.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import Ragged, sigmoid
from tillhouse.llm.documents import (
    Columns,
    select_texts_with_id,
    flat_map_texts,
    with_measures,
    deduplicate_by_id,
)
from tillhouse.llm.words import normalise_text, text_bytes
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

UNDETERMINED = "und"

_BUCKET_BITS = 16
_NGRAM_BYTES = (2, 3, 4)
_MAX_EXHAUSTIVE_LANGUAGES = 6
_BATCH_ROWS = 16
_DIGITS_AND_WHITESPACE = bytes.maketrans(b"0123456789\t\n\v\f\r", b" " * 15)


@dataclass(frozen=True)
class LanguageModel:
    """``codewords`` (-1/+1) and ``reliability`` have one row per language; ``weights`` has one per n-gram bucket."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each text's margins to language probabilities using the weighted logistic loss of each codeword."""
        pos_weights = self.reliability * (self.codewords > 0)
        neg_weights = self.reliability * (self.codewords < 0)
        losses = (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )
        likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def codewords(n_languages: int) -> np.ndarray:
    """Build one -1/+1 codeword per language: an exhaustive code for few languages, else the best random code."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2 ** (n_languages - 1), 2))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 * 2 - 1, n_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def fit_languages(
    docs: DataFrame,
    max_rows: int = 4000,
    rows_per_language: int = 1000,
    epochs: int = 2,
) -> LanguageModel:
    """Fit a model on up to ``max_rows`` documents with a ``doc_id``, a ``lang`` and at least one letter in the text.

    The sample is stratified by language, with up to about ``rows_per_language`` rows each, so rare languages are not
    underrepresented. If there are no eligible documents, the model always predicts ``und``.
    """
    labelled_docs = deduplicate_by_id(
        docs.select("doc_id", "text", "lang").dropna()
    ).filter(_has_letter())
    ids = materialize(labelled_docs.select("doc_id", col("lang").cast("string")))
    # Approximate the rank within a language as uniform hash * row count, to avoid sorting a language in one task.
    approx_rank = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53 * col("count")
    candidates = lookup(ids, ids.groupBy("lang").count(), ["lang"]).filter(
        approx_rank < rows_per_language
    )
    sampled_ids = (
        candidates.orderBy(approx_rank, "doc_id")
        .limit(max_rows)
        .select("doc_id", "lang")
    )

    def featurise(texts: list[bytes], batch: pa.RecordBatch) -> Columns:
        buckets, values = _extract_features(texts)
        return (
            batch["doc_id"],
            batch["lang"],
            buckets.to_arrow(),
            Ragged(values, buckets.offsets).to_arrow(),
        )

    sample = select_texts_with_id(labelled_docs).join(broadcast(sampled_ids), "doc_id")
    examples = flat_map_texts(
        sample,
        featurise,
        "doc_id long, lang string, buckets array<int>, values array<float>",
    ).toArrow()
    if not len(examples):
        return LanguageModel(
            (UNDETERMINED,),
            codewords(1),
            np.ones((1, 1)),
            np.zeros((1 << _BUCKET_BITS, 1), "f4"),
        )
    return _train(examples, epochs)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_prob_gap: float = 0.5
) -> DataFrame:
    """Add the predicted language (``lang_pred``), its probability (``score``) and an ``ambiguous`` flag to ``docs``.

    A text is ambiguous if the top two probabilities differ by less than ``min_prob_gap``. Null texts and texts with
    no letters are ``und`` and ambiguous, with score 0. Each text is classified as a whole. Duplicate rows are each
    scored, and existing columns with these three names are replaced. No shuffle is needed.
    """

    def predict(texts: list[bytes]) -> Columns:
        probs = model.decode(
            _margins(model.weights, *_extract_features(texts)).astype(float)
        )
        sorted_probs = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)
        top_languages = [model.languages[idx] for idx in probs.argmax(axis=1)]
        return (
            top_languages,
            sorted_probs[:, -1],
            sorted_probs[:, -1] - sorted_probs[:, -2] < min_prob_gap,
        )

    can_predict = _has_letter() & lit(model.languages != (UNDETERMINED,))
    defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "ambiguous": True}
    scored = with_measures(
        docs,
        predict,
        "lang_pred string, score double, ambiguous boolean",
        piece_bytes=1 << 17,
    )
    return scored.withColumns(
        {
            name: when(can_predict, col(name)).otherwise(v)
            for name, v in defaults.items()
        }
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _extract_features(texts: list[bytes]) -> tuple[Ragged, np.ndarray]:
    """Return each text's hashed n-gram buckets and the square roots of their relative frequencies."""
    data = text_bytes(
        [
            b" %b   " % normalise_text(text).translate(_DIGITS_AND_WHITESPACE)
            for text in texts
        ]
    )
    byte_windows = np.ndarray(
        len(data.values), "<u4", data.values.tobytes() + b"\n   ", strides=(1,)
    ).copy()
    # Zero out windows that start in a text's trailing padding, as they would overlap the next text.
    byte_windows[(data.offsets[1:, None] - np.arange(1, 4)).ravel()] = 0
    buckets = np.empty((len(byte_windows), len(_NGRAM_BYTES)), np.int32)
    for column, length in enumerate(_NGRAM_BYTES):
        buckets[:, column] = (
            byte_windows & (1 << 8 * length) - 1
        ) * 0x9E3779B1 >> 32 - _BUCKET_BITS
    unique_buckets, counts = Ragged(
        buckets.ravel(), data.offsets * len(_NGRAM_BYTES)
    ).tally()
    totals = np.repeat(
        np.float32(data.counts() * len(_NGRAM_BYTES)), unique_buckets.counts()
    )
    return unique_buckets, np.sqrt(np.float32(counts) / totals)


def _margins(weights: np.ndarray, buckets: Ragged, values: np.ndarray) -> np.ndarray:
    features = Ragged(values, buckets.offsets)
    return np.array(
        [
            features[row] @ weights.take(buckets[row], axis=0)
            for row in range(len(buckets))
        ]
    )


def _train(examples: pa.Table, epochs: int) -> LanguageModel:
    """Train one logistic classifier per codeword bit with AdaGrad, tracking its accuracy on each language."""
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    all_buckets, all_values = (
        Ragged.from_arrow(examples[name]) for name in ("buckets", "values")
    )
    codebook = codewords(len(languages))
    rng = np.random.default_rng(0)
    id_order = np.argsort(examples["doc_id"])
    weights = np.zeros((1 << _BUCKET_BITS, codebook.shape[1]), np.float32)
    grad_sq_sum = np.full_like(weights, 1e-4)
    n_correct = np.ones(codebook.shape)
    # Balance the classes so that every language has the same total weight, regardless of its example count.
    class_weights = len(labels) / len(languages) / np.bincount(labels)
    for _ in range(epochs):
        for batch in np.array_split(
            rng.permutation(id_order), math.ceil(len(labels) / _BATCH_ROWS)
        ):
            buckets = all_buckets.take(batch)
            targets = codebook[labels[batch]]
            active_buckets = np.flatnonzero(np.bincount(buckets.values))
            bucket_to_col = np.zeros(len(weights), np.int64)
            bucket_to_col[active_buckets] = np.arange(len(active_buckets))
            features = np.zeros((len(batch), len(active_buckets)), np.float32)
            features[buckets.owners(), bucket_to_col[buckets.values]] = all_values.take(
                batch
            ).values
            margins = targets * (features @ weights[active_buckets])
            np.add.at(n_correct, labels[batch], margins > 0)
            gradient = features.T @ np.float32(
                targets * sigmoid(-margins) * class_weights[labels[batch], None]
            )
            grad_sq_sum[active_buckets] += gradient**2
            weights[active_buckets] += gradient / np.sqrt(grad_sq_sum[active_buckets])
    return LanguageModel(
        tuple(languages),
        codebook,
        n_correct / n_correct.mean(axis=1, keepdims=True),
        weights,
    )
