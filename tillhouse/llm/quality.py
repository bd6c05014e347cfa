"""An interpretable quality classifier: a small ensemble of weighted rules over simple text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillhouse.llm.arrays import Ragged
from tillhouse.llm.documents import sample_labelled_documents, with_measures
from tillhouse.llm.rules import RuleEnsemble, fit_rules
from tillhouse.llm.words import shingles, split_words, text_bytes

# Each byte class defines one statistic: the share of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "lower_share": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "stop_share": b".",
    "pause_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+<=>@\\^_`{|}~",
    "line_break_share": b"\n",
}
STATISTICS = (
    *_BYTE_CLASSES,
    "words",
    "mean_word_bytes",
    "words_per_line",
    "bare_word_share",
    "distinct_word_share",
    "word_concentration",
    "repeated_trigram_share",
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` struct computed over each full text. All fields are 0 for null or empty texts."""

    def measure_batch(texts: list[bytes]) -> list[pa.Array]:
        return [
            pa.StructArray.from_arrays(list(_compute_statistics(texts).T), STATISTICS)
        ]

    return with_measures(
        docs,
        measure_batch,
        f"statistics struct<{', '.join(f'{name}: double' for name in STATISTICS)}>",
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Train a classifier on at most ``max_rows`` documents labelled 0 or 1 in the ``label`` column of ``labels``.

    Spark computes the sample's statistics, and the rules are fitted on that small table. A higher ``penalty``
    gives fewer rules; print the model to inspect them. With no labelled documents, every score is 0.5.
    """
    sample = with_statistics(sample_labelled_documents(docs, labels, label, max_rows))
    table = sample.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    features = {name: table[name].to_numpy() for name in STATISTICS}
    return fit_rules(features, table["label"].to_numpy(), trees, depth, penalty)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Add ``statistics``, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= threshold``) to ``docs``.

    The rules are evaluated as a column expression, without a shuffle. Null and empty texts are scored with all-zero
    statistics. Duplicate rows are scored independently, and existing columns with these three names are overwritten.
    """
    scored = with_statistics(docs).withColumn(
        "score", model.probability(col("statistics"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    scored = score_quality(
        docs.select("text", struct("*").alias("row")), model, threshold
    )
    return scored.filter(col("predicted") == 1).select("row.*")


def _compute_statistics(texts: list[bytes]) -> np.ndarray:
    data = text_bytes(texts)
    words = split_words(texts)
    histogram = np.array(
        [np.bincount(data[row][1:], minlength=256) for row in range(len(texts))]
    )
    byte_counts = np.maximum(data.counts() - 1, 1)
    word_counts = words.hashes.counts()
    distinct_words, frequencies = words.hashes.tally()
    trigrams = shingles(words.hashes, 3)

    def average_per_word(rows: Ragged, values: np.ndarray) -> np.ndarray:
        return rows.sums(values) / np.maximum(word_counts, 1)

    is_letter = np.isin(np.arange(256), list(_BYTE_CLASSES["lower_share"]))
    return np.column_stack(
        [
            *(
                histogram[:, list(byte_class)].sum(axis=1) / byte_counts
                for byte_class in _BYTE_CLASSES.values()
            ),
            word_counts,
            average_per_word(words.hashes, words.ends - words.starts),
            word_counts / (histogram[:, ord("\n")] + 1),
            average_per_word(
                words.hashes, is_letter[words.data.values[words.ends - 1]]
            ),
            distinct_words.counts() / np.maximum(word_counts, 1),
            average_per_word(distinct_words, frequencies * (frequencies - 1))
            / np.maximum(word_counts - 1, 1),
            (trigrams.counts() - trigrams.distinct().counts())
            / np.maximum(trigrams.counts(), 1),
        ]
    )
