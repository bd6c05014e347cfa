"""Small test corpora. All text, insults and languages in them are synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.sources.literal import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "ÉTÉ 家電 🎁\x00",
    "x" * 300_000,
    "again " * 40_000,
]


def random_words(
    rng: Random, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)]


def edited(rng: Random, words: list[str], n_edits: int) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        random_words(rng, 1)[0] + "q" if pos in edit_positions else word
        for pos, word in enumerate(words)
    ]


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a multi-partition DataFrame of documents with ids from 0. A text may be given as a list of words."""
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in enumerate(texts)
    ]
    return create_dataframe(spark, rows, "doc_id long, text string").repartition(2)


def make_edge_case_documents(spark: SparkSession, *conflicting_cols: str) -> DataFrame:
    """Build documents from ``EDGE_CASE_TEXTS``, plus a duplicate of row 3 and a row with a null id.

    Extra columns, including ``conflicting_cols``, exercise column name quoting and collisions.
    """
    df = create_dataframe(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")],
        "doc_id long, text string",
    )
    return df.withColumns(
        {name: lit("extra") for name in ("odd.name", "row", "count", *conflicting_cols)}
    )


def make_labels_df(spark: SparkSession, label_col: str, labels) -> DataFrame:
    return create_dataframe(spark, enumerate(labels), f"doc_id long, {label_col} int")


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def reference_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_shingles(words: list, width: int) -> set[tuple]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_component_labels(sets: list[set], threshold: float = 0.8) -> list[int]:
    """Label each set with the lowest index in its connected component, using all-pairs Jaccard similarity."""
    labels = list(range(len(sets)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            if (
                left
                and labels[j] != labels[i]
                and len(left & right) / len(left | right) >= threshold
            ):
                low, high = sorted([labels[j], labels[i]])
                labels = [low if label == high else label for label in labels]
    return labels
