"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from random import Random

import pytest
from pyspark.sql.functions import expr, length, lit

import corpus_pipeline
from tests.compare import records
from tests.llm.corpora import documents, edited, make_labels_df, random_words
from tillhouse.llm.queries import load_table
from tillhouse.sources.literal import create_dataframe

JUNK, CLEAN = range(30), range(30, 130)
COPY, NEAR_COPY, BORROWER, NOTHING_NEW, LEAK = range(130, 135)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = Random(0)
    path = tmp_path_factory.mktemp("corpus")
    benchmark_item = random_words(rng, 25)
    texts = [["$$$", "BUY!!"] * rng.randint(20, 150) for _ in JUNK]
    texts += [random_words(rng, 250 - 2 * i) for i in range(len(CLEAN))]
    texts += [
        texts[30],
        edited(rng, texts[31], 1),
        random_words(rng, 70) + texts[32][20:80],
        texts[33][:90],
    ]
    texts += [random_words(rng, 50) + benchmark_item + random_words(rng, 50), None, ""]
    columns = {
        "lang": expr("element_at(array('en', 'en', 'de', null), int(doc_id % 4) + 1)"),
        "source": expr("if(doc_id % 5 = 0, 'books', 'web')"),
        "n_chars": length("text").cast("long"),
        "score": lit("extra"),
    }
    docs = documents(spark, texts).withColumns(columns)
    docs.union(docs.filter("doc_id = 40")).write.parquet(f"{path}/documents.parquet")
    make_labels_df(
        spark, "quality", [int(doc_id in CLEAN) for doc_id in range(130)]
    ).write.parquet(f"{path}/labels.parquet")
    create_dataframe(
        spark, [(0, " ".join(benchmark_item))], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder, monkeypatch):
    inputs = []

    def capture_input(stage):
        return lambda session, docs, path: inputs.append(records(docs)) or stage(
            session, docs, path
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    output = records(corpus_pipeline.run(spark, folder))
    input_ids = [{row["doc_id"] for row in rows} for rows in inputs]
    dropped_ids = [before - after for before, after in zip(input_ids, input_ids[1:])]
    assert dropped_ids[0] - {135, 136} == set(JUNK) and dropped_ids[1:] == [
        {COPY, NEAR_COPY},
        {NOTHING_NEW},
        {LEAK},
    ]

    (changed,) = (row for row in inputs[-1] if row not in inputs[0])
    assert (changed["doc_id"], len(changed["text"].split()), changed["n_chars"]) == (
        BORROWER,
        70,
        len(changed["text"]),
    )
    assert (
        len(inputs[-1]) == len(input_ids[-1])
        and 30 < len(output) < 75
        and {row["doc_id"] for row in output} < input_ids[-1]
    )


@pytest.mark.parametrize(
    "stage", [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES]
)
def test_stage_handles_empty_input(spark, folder, stage):
    docs = load_table(spark, folder, "documents").limit(0)
    result = stage(spark, docs, folder)
    assert result.isEmpty() and result.dtypes[: len(docs.columns)] == docs.dtypes
