"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and sample.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` contains
the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last returns its input columns,
including any extra ones, and every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tillhouse.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality,
    queries,
    repeats,
)
from tillhouse.sources.scratch import materialize, stored_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Null texts, empty texts and duplicate rows are scored as usual."""
    return quality.filter_by_quality(docs, queries.fit_quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. Documents with no words or a null id are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long paragraphs and passages that appear in an earlier document, and drop documents this leaves empty.

    ``n_chars`` is updated to match the new text. Rows that arrive with null or empty text or a null id are kept.
    Rows with the same id are deduplicated.
    """
    deduped_df = repeats.remove_duplicate_spans(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_modified = col("n_removed_words") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_modified, length("text")).otherwise(col("row.n_chars"))
        )
    return (
        deduped_df.filter(~is_modified | (col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of any document id that contains a benchmark item. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, queries.load_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, adding or overwriting the ``n_tokens``, ``topic`` and ``probability`` columns.

    Null sources and languages are grouped with the rare ones. Duplicate rows get the same sampling decision.
    """
    rebalanced_df = mixing.rebalance_corpus(
        docs, queries.MIXTURE_EXPONENTS, queries.MIXTURE_KEEP_SHARE
    )
    return rebalanced_df.filter("selected").drop("selected")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = queries.load_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with stored_steps(spark) as materialize_step:
        for _, stage in cleaning_stages:
            docs = materialize_step(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as NAME.parquet"
    )
    parser.add_argument("output", help="new folder for the mixture, as Parquet")
    args = parser.parse_args()
    queries.write_result(run, args.data_dir, args.output)


if __name__ == "__main__":
    main()
