"""Predefined corpus queries over a directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

Models are trained on a deterministic split and then score every document. The ``held_out`` column flags documents
excluded from training, which can be used for evaluation.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    sort_array,
)

from tillhouse.llm import (
    decontamination,
    kneser_ney,
    language,
    licences,
    mixing,
    quality,
    repeats,
    search,
    toxicity,
)
from tillhouse.llm.near_duplicates import near_duplicates
from tillhouse.llm.rules import RuleEnsemble
from tillhouse.session import build_session
from tillhouse.sources.datasets import get_dataset_path
from tillhouse.sources.scratch import clean_up_scratch

# Rebalance sources most strongly and languages least, sampling half of the tokens.
MIXTURE_EXPONENTS = {"source": 0.3, "lang": 0.7, "topic": 0.5}
MIXTURE_KEEP_SHARE = 0.5

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, min(member) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_dataset_path(data_dir, name))


def write_result(
    query: Callable[[SparkSession, str], DataFrame], data_dir: str, output_dir: str
) -> None:
    """Run ``query`` as a standalone job, write the result to a new ``output_dir`` and clean up scratch data."""
    spark = build_session("tillhouse corpus")
    try:
        query(spark, data_dir).write.parquet(output_dir)
    finally:
        clean_up_scratch(spark)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for membership in ``fold``, splitting documents into ``num_folds`` by CRC32 of their id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def fit_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit the quality rule ensemble on 80% of the labels."""
    train_labels = load_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return quality.fit_quality(_load_texts(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on 80% of the labels."""
    docs = _load_texts(spark, data_dir)
    held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity(
        docs, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long paragraphs and passages duplicated from earlier documents, and summarise what was removed."""
    cleaned = repeats.remove_duplicate_spans(_load_texts(spark, data_dir))
    return cleaned.withColumn("changed", col("n_removed_words") > 0)


def similar_documents(
    spark: SparkSession, data_dir: str, query_every: int = 50, places: int = 10
) -> DataFrame:
    """Return the top ``places`` BM25 matches, querying with the full text of one in ``query_every`` documents."""
    docs = _load_texts(spark, data_dir)
    queries = docs.filter(col("doc_id") % query_every == 0).withColumnRenamed(
        "doc_id", "query_id"
    )
    return search.search(search.build_index(docs), queries, places)


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on 80% of the documents."""
    docs = _load_texts(spark, data_dir)
    held_out = in_fold(1, 5)
    model = kneser_ney.fit_kneser_ney(docs.filter(~held_out))
    count_cols = (
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
    )
    scored = kneser_ney.score_texts(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        *count_cols,
        "base_score",
        "score",
        "perplexity"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the ``lang`` labels of 75% of the documents."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items and the maximum similarity."""
    docs = _load_texts(spark, data_dir)
    matches = decontamination.benchmark_matches(
        docs, load_table(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(collect_list("item_id")).alias("items")
    matches_by_doc = matches.groupBy("doc_id").agg(
        item_ids, F.max("similarity").alias("best")
    )
    return (
        docs.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("best").isNotNull().alias("contaminated"),
            coalesce("best", lit(0.0)).alias("similarity"),
            coalesce("items", array()).alias("benchmark_items"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 80% of the labels."""
    scored = quality.score_quality(
        _load_texts(spark, data_dir), fit_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome after rebalancing by source, language and topic."""
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source", "lang"
    )
    return mixing.rebalance_corpus(docs, MIXTURE_EXPONENTS, MIXTURE_KEEP_SHARE).drop(
        "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    return near_duplicates(_load_texts(spark, data_dir), shingle_words=4, threshold=0.8)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences each document declares or quotes, and classify how restrictive they are."""
    scanned = licences.scan_licences(_load_texts(spark, data_dir))
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")
