"""Maintenance plans, catalog procedures and compaction."""

import math
from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import at
from tests.compare import sorted_rows
from tillhouse.functions.times import HOUR
from tillhouse.operators import upkeep
from tillhouse.operators.upkeep import MaintenancePolicy
from tillhouse.plans import compaction
from tillhouse.plans.maintenance import (
    Inventory,
    run_iceberg_maintenance,
    build_procedure_calls,
    sweep,
)
from tillhouse.schemas import SNAPSHOT_SCHEMA, SNAPSHOT_FILE_SCHEMA, STORED_FILE_SCHEMA
from tillhouse.sources.literal import create_dataframe


def test_snapshot_retention_uses_given_time_and_policy(spark):
    snapshots_df = create_dataframe(
        spark,
        [(hour, "t", None, at(f"0{hour}:00"), "append") for hour in range(1, 5)],
        SNAPSHOT_SCHEMA,
    )
    plan_df = upkeep.plan_snapshot_retention(
        snapshots_df,
        at("05:00"),
        MaintenancePolicy(retention=2 * HOUR, keep_snapshots=3),
    )
    assert sorted_rows(plan_df.select("snapshot_id", "verdict")) == [
        (1, "expire"),
        (2, "kept"),
        (3, "recent"),
        (4, "current"),
    ]


def test_rewrite_tasks_bin_pack_files_up_to_target_size(spark):
    rng = Random(3)
    max_file_sizes = {"tiny": 10, "mixed": 749, "halves": 510, "empty": 0}
    file_rows = [
        (table, str(n), rng.randint(0, max_size))
        for table, max_size in max_file_sizes.items()
        for n in range(2000)
    ]
    small_files_df = create_dataframe(
        spark, file_rows, "table_name string, file_path string, size_bytes long"
    )
    task_bytes = {table: Counter() for table in max_file_sizes}
    for table, _, size, task_no in sorted_rows(
        upkeep.assign_rewrite_tasks(
            small_files_df, MaintenancePolicy(target_file_bytes=1000)
        )
    ):
        task_bytes[table][task_no] += size
    for sizes in task_bytes.values():
        assert sorted(sizes) == list(range(1, len(sizes) + 1))
        assert max(sizes.values()) <= 1000 and len(sizes) <= 1 + sizes.total() / 500
    assert task_bytes["tiny"][1] >= 900


def test_sweep_records_failures_continues_and_retains_shared_files(spark, warehouse):
    commits = [(1, "s.good"), (2, "s.good"), (3, "s.damaged"), (4, "s.not_chosen")]
    small_files = [f"small {n}" for n in range(5)]
    references = [
        (1, "old"),
        (1, "shared"),
        *((2, path) for path in small_files),
        (3, "lost"),
        (4, "shared"),
    ]
    stored_files = [
        *small_files,
        "old",
        "shared",
        "lake/s/good/stray",
        "lake/s/goodness/stray",
    ]
    inventory = Inventory(
        create_dataframe(
            spark,
            [
                (snapshot_id, table, None, at("00:00"), "append")
                for snapshot_id, table in commits
            ],
            SNAPSHOT_SCHEMA,
        ),
        create_dataframe(
            spark,
            [(snapshot_id, path, 1, 1) for snapshot_id, path in references],
            SNAPSHOT_FILE_SCHEMA,
        ),
        create_dataframe(
            spark, [(path, 1, at("00:00")) for path in stored_files], STORED_FILE_SCHEMA
        ),
        root="lake",
    )
    report_df = sweep(
        inventory, warehouse, at("00:00", day=9), ["s.good", "s.damaged", "s.unknown"]
    )
    assert sorted_rows(report_df) == [
        ("s.damaged", "compact", "failed", None),
        ("s.damaged", "expire", "ok", 0),
        ("s.damaged", "orphans", "ok", 0),
        ("s.good", "compact", "ok", 5),
        ("s.good", "expire", "ok", 1),
        ("s.good", "orphans", "ok", 1),
        *(
            ("s.unknown", step, "failed", None)
            for step in ("compact", "expire", "orphans")
        ),
    ]
    assert sorted_rows(warehouse.table("maintenance_expire").read()) == [
        ("s.good", "old")
    ]
    assert "lost" in sorted_rows(warehouse.table("maintenance_errors").read())[0][-1]


def test_procedure_calls_apply_policy_and_are_valid_sql(spark):
    calls = build_procedure_calls("lake.shop.events", at("12:00", day=5))
    assert calls["expire"] == (
        "CALL lake.system.expire_snapshots(table => 'shop.events', "
        "older_than => TIMESTAMP '2025-03-04 12:00:00+00:00', retain_last => 1)"
    )
    assert "TIMESTAMP '2025-03-02 12:00:00+00:00'" in calls["orphans"]
    for statement in calls.values():
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)


def test_procedure_failure_does_not_affect_other_tables(spark, monkeypatch):
    def fake_sql(statement):
        if "remove_orphan_files(table => 'shop.a'" in statement:
            raise OSError("made-up outage")

    monkeypatch.setattr(spark, "sql", fake_sql)
    assert sorted_rows(
        run_iceberg_maintenance(spark, ["lake.shop.a", "lake.shop.b"], at("12:00"))
    ) == [
        ("lake.shop.a", "compact", "skipped", None),
        ("lake.shop.a", "expire", "ok", None),
        ("lake.shop.a", "orphans", "failed", "made-up outage"),
        *(
            ("lake.shop.b", step, "ok", None)
            for step in ("compact", "expire", "orphans")
        ),
    ]


@pytest.fixture
def fragmented(spark, tmp_path):
    df = spark.range(3000).selectExpr(
        "if(id < 10, NULL, 'big') AS part", "sha1(string(id div 2)) AS value"
    )
    df.repartition(8).write.partitionBy("part").parquet(str(tmp_path / "small"))
    return spark.read.parquet(str(tmp_path / "small"))


def test_compaction_preserves_rows_and_sizes_files_per_partition(
    spark, fragmented, tmp_path
):
    report_df = compaction.compact(
        fragmented, str(tmp_path / "large"), ["part"], target_file_bytes=50_000
    )
    sizes = [
        path.stat().st_size
        for path in (tmp_path / "small" / "part=big").glob("*.parquet")
    ]
    expected_file_count = math.ceil(sum(sizes) / 50_000)
    assert 1 < expected_file_count < len(sizes)
    assert sorted_rows(report_df.filter("part = 'big'")) == [
        ("big", 2990, len(sizes), sum(sizes), expected_file_count)
    ]
    assert sorted_rows(
        report_df.filter("part IS NULL").select("row_count", "files_after")
    ) == [(10, 1)]
    assert sorted_rows(spark.read.parquet(str(tmp_path / "large"))) == sorted_rows(
        fragmented
    )


@pytest.mark.parametrize("files", [20, 120])
def test_compaction_task_size_is_independent_of_table_size(spark, tmp_path, files):
    source_dir = tmp_path / "small"
    target_dir = tmp_path / "large"
    spark.range(0, 500 * files, 1, files).selectExpr(
        "md5(string(id)) AS value"
    ).write.parquet(str(source_dir))
    target_bytes = 10 * max(
        path.stat().st_size for path in source_dir.glob("*.parquet")
    )
    compaction.compact(
        spark.read.parquet(str(source_dir)),
        str(target_dir),
        target_file_bytes=target_bytes,
    )
    rows_per_task = [
        pq.read_metadata(path).num_rows for path in target_dir.glob("*.parquet")
    ]
    assert rows_per_task == [5000] * (files // 10)


def test_compaction_rejects_existing_output_path(fragmented, tmp_path):
    with pytest.raises(FileExistsError):
        compaction.compact(fragmented, str(tmp_path / "small"), ["part"])
    assert fragmented.count() == 3000


def test_compaction_merges_files_from_streaming_commits(spark, warehouse, tmp_path):
    table = warehouse.table("streamed")
    table.create(spark.range(0).schema)
    for commit_id in "abc":
        table.append_once(spark.range(5, numPartitions=1), commit_id)
    report_df = compaction.compact(table.read(), str(tmp_path / "large"))
    assert sorted_rows(report_df.drop("bytes_before")) == [(15, 3, 1)]


def test_compaction_detects_corrupted_output(fragmented, tmp_path, monkeypatch):
    original_write = DataFrameWriter.parquet

    def write_and_corrupt(writer, *args):
        """Simulate storage corruption by setting one value in one output file to null."""
        original_write(writer, *args)
        (path,) = (tmp_path / "large" / "part=big").glob("*.parquet")
        values = pq.ParquetFile(path).read()["value"].to_pylist()
        pq.write_table(
            pa.table({"value": [None, *values[1:]]}), path.with_name("damaged.parquet")
        )
        path.unlink()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_corrupt)
    with pytest.raises(compaction.CompactionError):
        compaction.compact(fragmented, str(tmp_path / "large"), ["part"])
