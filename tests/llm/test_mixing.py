"""Test raking to multiple target marginals and sampling with the calibrated probabilities."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.compare import records, sorted_rows
from tests.llm.corpora import make_edge_case_documents
from tillhouse.llm import mixing


@pytest.fixture
def docs(spark):
    """Build a corpus skewed toward one source, with language distributions that vary by source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 8 THEN 'books' WHEN id % 10 = 8 THEN 'code' END AS source",
        "if(pmod(hash(id), 10) < if(id % 10 < 6, 8, 4), 'en', 'de') AS lang",
        "pmod(hash(id, 1), 3) AS topic",
        "10 + pmod(hash(id, 2), 90) * (1 + id % 2) AS n_tokens",
    )


def shares(df, dimension: str, weight_col: str) -> dict:
    token_counts = dict(
        sorted_rows(
            df.groupBy(dimension).agg(
                F.sum(col("n_tokens") * col(weight_col).cast("double"))
            )
        )
    )
    return {
        value: count / sum(token_counts.values())
        for value, count in token_counts.items()
    }


def test_sample_matches_target_marginals_and_token_budget(docs):
    expected = {
        "source": {"web": 0.3, "books": 0.3, "code": 0.3, None: 0.1},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {0: 0.5, 1: 0.3, 2: 0.2},
    }
    targets = expected | {"source": {"web": 0.3, "books": 0.3, "code": 0.3}}
    mixture = mixing.calibrate(docs, targets, keep_share=0.2)
    sample_df = mixing.sample_mixture(docs, mixture)
    assert mixture.error < 1e-6
    assert mixture.expected_tokens == pytest.approx(
        0.2 * docs.groupBy().sum("n_tokens").first()[0]
    )
    assert sample_df.agg(F.max("probability")).first()[0] == 1
    for dimension, expected_shares in expected.items():
        assert shares(sample_df, dimension, "probability") == pytest.approx(
            expected_shares, abs=1e-6
        )
        assert shares(sample_df, dimension, "selected") == pytest.approx(
            expected_shares, abs=0.02
        )
    assert sample_df.exceptAll(
        mixing.sample_mixture(docs.repartition(5), mixture)
    ).isEmpty()


def test_infeasible_target_caps_probability_at_one_and_reports_error(docs):
    mixture = mixing.calibrate(
        docs, {"source": {"code": 0.8, "web": 0.2}}, keep_share=0.5
    )
    probabilities = dict(
        sorted_rows(
            mixing.sample_mixture(docs, mixture)
            .select("source", "probability")
            .distinct()
        )
    )
    assert (probabilities["code"], probabilities["books"], probabilities[None]) == (
        1,
        0,
        0,
    ) and mixture.error > 0.5
    with pytest.raises(ValueError, match="at most 1"):
        mixing.calibrate(docs, {"source": {"code": 0.8, "web": 0.8}}, keep_share=0.5)


def test_rare_values_share_one_tempered_target(docs):
    assert mixing.compute_tempered_targets(docs, {"source": 0}, min_share=0.15) == {
        "source": {"books": 1 / 3, "web": 1 / 3}
    }


def test_rebalance_assigns_sampling_probability_to_edge_case_rows(spark):
    docs = make_edge_case_documents(
        spark, "probability", "topic", "n_tokens"
    ).withColumn("source", lit(None).cast("string"))
    rows = records(
        mixing.rebalance_corpus(docs, {"source": 0.5, "topic": 1.0}, keep_share=0.5)
    )
    assert sorted(row["n_tokens"] for row in rows) == [0, 0, 0, 1, 1, 1, 1, 3, 40_000]
    assert [row["probability"] for row in rows] == pytest.approx([0.5] * 9)
