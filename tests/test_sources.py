"""Tests for tables, CSV files, topics and shared scratch storage."""

import os
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import assert_true, col

from tests.builders import at
from tests.compare import sorted_rows
from tillhouse.operators.dashboard import parse_feed
from tillhouse.queries.dashboard import live_kpis
from tillhouse.schemas import CATEGORY_SALES_SCHEMA, FEED_SCHEMA, MESSAGE_SCHEMA
from tillhouse.session import (
    build_iceberg_settings,
    build_s3_settings,
    temporary_settings,
)
from tillhouse.sources.files import Location
from tillhouse.sources.iceberg_table import IcebergTable
from tillhouse.sources.listing import list_storage
from tillhouse.sources.literal import create_dataframe
from tillhouse.sources.parquet_table import ParquetTable
from tillhouse.sources.scratch import (
    limit_output_files,
    materialize,
    materialized,
    get_shared_folder,
    stored_steps,
    set_default_folder,
)
from tillhouse.sources.tables import UnreadableTableError, read_first_existing
from tillhouse.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from tillhouse.sources.warehouse import Warehouse


def pairs(spark, *rows):
    return create_dataframe(spark, rows, "value int, part string")


def inject_failure(df):
    return df.repartition(2).filter(
        assert_true(col("value") != 13, "made-up failure").isNull()
    )


def test_replace_accepts_dataframe_derived_from_same_table(spark, warehouse):
    table = warehouse.table("t")
    table.replace(pairs(spark, (1, "a")))
    for _ in range(3):
        table.replace(table.read().withColumn("value", col("value") * 2))
    assert (
        sorted_rows(table.read())
        == sorted_rows(spark.sql(f"SELECT * FROM {table.name}"))
        == [(8, "a")]
    )


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_new_session_reads_last_committed_version(spark, warehouse, partition_by):
    table = warehouse.table("t")
    table.replace(pairs(spark, (1, "a")), partition_by)
    table.replace(pairs(spark, (2, "b"), (13, None)), partition_by)
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(inject_failure(table.read()), partition_by)
    assert sorted_rows(table.read()) == [(2, "b"), (13, None)]

    spark.sql(f"DROP TABLE {table.name}")
    assert sorted_rows(warehouse.table("t").read()) == [(2, "b"), (13, None)]


def test_writer_detects_table_replaced_through_another_catalog(spark, warehouse):
    table = warehouse.table("t")
    table.replace(pairs(spark, (1, "old")))
    old_version = table.last_replacement()
    other_table = ParquetTable(spark, f"{table.name}_elsewhere", table.folder.path)
    other_table.replace(pairs(spark, (2, "new")))
    table.append_once(pairs(spark, (3, "added")), "commit")
    assert table.last_replacement() != old_version and sorted_rows(
        other_table.read()
    ) == [(2, "new"), (3, "added")]


def test_append_once_is_atomic_and_idempotent(spark, warehouse):
    table = warehouse.table("t")
    df = materialize(pairs(spark, (1, "a"), (13, "b")))
    table.create(df.schema)
    with pytest.raises(Exception, match="made-up failure"):
        table.append_once(inject_failure(df), "first")
    assert table.read().isEmpty()
    assert [
        table.append_once(df, commit_id) for commit_id in ("first", "first", "second")
    ] == [True, False, True]
    assert table.read().count() == 4


def test_partial_commit_is_completed_on_retry_in_single_directory(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("t")
    df = spark.range(30, numPartitions=3)
    move_to = Location.move_to
    table.create(df.schema)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Location,
            "move_to",
            lambda self, dest: (
                1 / 0 if dest.path.endswith(".1.parquet") else move_to(self, dest)
            ),
        )
        table.append_once(df, "first")
    assert not table.append_once(df.limit(1), "first")
    assert (
        sorted_rows(table.read())
        == sorted_rows(table.read_commit("first"))
        == sorted_rows(df)
    )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 1


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("t")
    schema = "key string, value int, part string"
    table.replace(
        create_dataframe(
            spark, [("a", 1, "x"), ("b", 1, None), (None, 1, None)], schema
        ),
        "part",
    )
    unaffected_files = {path for path in table.read().inputFiles() if "part=x" in path}
    table.upsert(
        create_dataframe(spark, [(None, 2, None), ("c", 2, "y")], schema), ["key"]
    )
    assert sorted_rows(table.read()) == [
        (None, 2, None),
        ("a", 1, "x"),
        ("b", 1, None),
        ("c", 2, "y"),
    ]
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())


def test_replace_and_append_reject_managed_table(spark, warehouse):
    warehouse.table("other").replace(pairs(spark))
    table = warehouse.table("managed")
    pairs(spark, (1, "a")).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="not an external table"):
        table.replace(pairs(spark))
    with pytest.raises(ValueError, match="recursiveFileLookup"):
        table.append_once(pairs(spark, (2, "b")), "commit")
    assert sorted_rows(table.read()) == [(1, "a")]


def test_read_first_existing_falls_back_to_second_table(spark, warehouse):
    new_table = warehouse.table("new")
    old_table = warehouse.table("old")
    with pytest.raises(UnreadableTableError, match="none of these tables exists"):
        read_first_existing(new_table, old_table)
    old_table.replace(pairs(spark, (1, "old")))
    assert sorted_rows(read_first_existing(new_table, old_table)) == [(1, "old")]


def test_warehouse_supports_custom_table_names_and_special_characters_in_root(
    spark, tmp_path
):
    warehouse = Warehouse(
        spark,
        tmp_path / "it's 100% here",
        "renamed",
        table_names={"silver_events": "clean"},
    )
    warehouse.silver.create(pairs(spark).schema)
    warehouse.silver.replace(pairs(spark, (1, "a")))
    warehouse.silver.append_once(pairs(spark, (2, "b")), "commit")
    assert warehouse.silver.name == "renamed.clean"
    assert sorted_rows(warehouse.silver.read()) == [(1, "a"), (2, "b")]


def test_feed_round_trips_special_characters_and_appends_idempotently(spark, warehouse):
    texts = [
        " padded ",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        "#",
        "null",
        "\r",
        "␛n",
        "家電 🎁",
    ]
    df = create_dataframe(
        spark, [("2025-03-01 10:00:00", text, 1e7, text) for text in texts], FEED_SCHEMA
    )
    feed = warehouse.feed
    assert feed.read().isEmpty() and feed.lines().isEmpty()
    assert not feed.append_once(df.limit(0), "empty")
    assert [feed.append_once(df, "batch"), feed.append_once(df, "batch")] == [
        True,
        False,
    ]
    assert (
        sorted_rows(feed.read())
        == sorted_rows(parse_feed(feed.lines()))
        == sorted_rows(df)
    )
    assert spark.read.text(feed.path).count() == len(texts)


def test_live_kpis_are_zero_when_feed_is_missing(spark, tmp_path):
    assert sorted_rows(live_kpis(spark, str(tmp_path))) == [
        (0.0, 0, 0, "$0.00", "0", "0")
    ]


def test_export_writes_header_and_utc_timestamps_without_offset(spark, tmp_path):
    export = Warehouse(spark, tmp_path).export("sales", CATEGORY_SALES_SCHEMA)
    assert export.read().isEmpty()
    export.replace(
        create_dataframe(
            spark, [(at("10:00"), at("11:00"), "", 12.5, 2, 1)], CATEGORY_SALES_SCHEMA
        )
    )
    (csv_path,) = (tmp_path / "exports" / "sales").glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        "hour_start,hour_end,category,total_revenue,total_transactions,unique_buyers",
        "2025-03-01 10:00:00,2025-03-01 11:00:00,,12.5,2,1",
    ]


def test_folder_topic_publish_appends_messages(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for payloads in (["1", "2"], [], ["2"]):
        topic.publish(
            create_dataframe(
                spark, [(payload,) for payload in payloads], "message string"
            )
        )
    assert topic.read().dtypes == create_dataframe(spark, [], MESSAGE_SCHEMA).dtypes
    assert sorted_rows(topic.read().select("payload")) == [(b"1",), (b"2",), (b"2",)]


def test_list_storage_is_recursive_and_includes_empty_and_hidden_files(spark, tmp_path):
    sizes = {"shop/a=1/part 1%.parquet": 5, "shop/empty": 0, "_temporary/.é": 2}
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(bytes(size))
        os.utime(tmp_path / name, (0, at("10:00").timestamp()))
    expected = sorted(
        (f"file:{tmp_path}/{name}", size, at("10:00")) for name, size in sizes.items()
    )
    assert sorted_rows(list_storage(spark, str(tmp_path))) == expected


def test_kafka_reads_from_earliest_offset_and_writes_with_acks_all(spark):
    mock_spark = MagicMock()
    mock_df = MagicMock()
    server_options = {"kafka.bootstrap.servers": "broker.example:9092"}
    topic = KafkaTopic(
        mock_spark, "broker.example:9092", "shop", {"maxOffsetsPerTrigger": "9"}
    )
    topic.stream(), topic.read(), topic.publish(mock_df)
    for reader in (mock_spark.readStream, mock_spark.read):
        reader.format.assert_called_once_with("kafka")
        read_options = {
            "subscribe": "shop",
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": "9",
        }
        assert reader.format().options.call_args.kwargs == server_options | read_options
    write_options = mock_df.select().write.format().options.call_args.kwargs
    assert (
        server_options | {"topic": "shop", "kafka.acks": "all"}
    ).items() <= write_options.items()


def test_s3_settings_include_endpoint_but_no_credentials():
    assert build_s3_settings("https://storage.example") == {
        "spark.hadoop.fs.s3a.endpoint": "https://storage.example",
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = from_kafka_records(
        create_dataframe(spark, [(None, b"{}", "shop", 3, 2**40, at("10:00"))], schema)
    )
    assert messages_df.schema == MESSAGE_SCHEMA
    assert sorted_rows(messages_df) == [(3, 2**40, at("10:00"), b"{}")]


def test_iceberg_table_distinguishes_loads_and_replacements_from_batches_and_compactions(
    spark, monkeypatch
):
    snapshots = [
        (1, None, at("10:00"), "append", {}),
        (2, 1, at("10:01"), "overwrite", {}),
        (3, 2, at("10:02"), "append", {}),
        (4, 3, at("10:03"), "append", {"tillhouse-commit": "batch"}),
        (5, 4, at("10:04"), "replace", {}),
    ]
    schema = "snapshot_id long, parent_id long, committed_at timestamp, operation string, summary map<string, string>"
    table = IcebergTable(spark, "lake.shop.events")
    monkeypatch.setattr(
        table, "_snapshots", lambda: create_dataframe(spark, snapshots, schema)
    )
    monkeypatch.setattr(table, "read", lambda: pairs(spark))
    assert (table.last_replacement(), table.last_load()) == ("2", "3")
    assert not table.append_once(pairs(spark, (1, "a")), "batch")


def test_iceberg_settings_use_catalog_name():
    assert (
        build_iceberg_settings("lake", "s3a://bucket/tables")[
            "spark.sql.catalog.lake.warehouse"
        ]
        == "s3a://bucket/tables"
    )


def test_materialized_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with materialized(pairs(spark, (1, "a")), spark) as df:
        (path,) = (Path(uri.removeprefix("file://")) for uri in df.inputFiles())
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_stored_steps_cleans_up_on_exit(spark):
    with stored_steps(spark) as store:
        (path,) = (
            Path(uri.removeprefix("file://"))
            for uri in store(pairs(spark, (1, "a"))).inputFiles()
        )
        assert path.exists()
    assert not path.exists()


def test_limit_output_files_reduces_file_count_only_for_small_results(spark):
    df = spark.range(8, numPartitions=8)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        assert [
            len(limit_output_files(materialize, max_rows)(df).inputFiles())
            for max_rows in (8, 10**9)
        ] == [2, 8]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_local_scratch_folder_is_rejected_on_cluster(spark, tmp_path, master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        set_default_folder(cluster_session, str(tmp_path))


def test_temporary_settings_are_reverted_on_exit(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "77", "spark.tillhouse.example": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    assert spark.conf.get("spark.tillhouse.example", None) is None
