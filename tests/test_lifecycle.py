"""Streaming behavior across warehouse rebuilds, compaction, orphan file cleanup and user erasure."""

import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamWriter

from tests.builders import (
    FileStreamSource,
    at,
    make_bronze_df,
    event,
    make_df,
    message,
    bronze_row,
    make_silver_df,
)
from tests.compare import records, sorted_rows
from tillhouse.plans import bronze, erasure, gold, maintenance, silver
from tillhouse.plans.compaction import compact_tables
from tillhouse.schemas import (
    BRONZE_SCHEMA,
    MESSAGE_SCHEMA,
    SNAPSHOT_SCHEMA,
    SNAPSHOT_FILE_SCHEMA,
)
from tillhouse.sources.checkpoints import SourceReplacedError
from tillhouse.sources.literal import create_dataframe
from tillhouse.streaming.bronze import start_ingest
from tillhouse.streaming.chain import start_chain
from tillhouse.streaming.gold import (
    get_latest_user_spend,
    start_versioned_user_spend,
    start_versioned_window_sales,
    start_window_sales,
)
from tillhouse.streaming.runner import (
    await_termination_or_source_replacement,
    start_append_stream,
)
from tillhouse.streaming.silver import start_cleaning


@pytest.fixture
def ingest(spark, warehouse):
    warehouse.bronze.create(BRONZE_SCHEMA)
    return lambda *rows: warehouse.bronze.append(make_bronze_df(spark, *rows))


@pytest.fixture
def cleaning(warehouse, options):
    """Return a function that starts the cleaning stream from Bronze to Silver and the feed."""

    def start(name: str = "cleaning"):
        stream_options = options.within(name)
        return start_cleaning(
            warehouse.bronze.stream(stream_options.checkpoint),
            warehouse.silver,
            stream_options,
            warehouse.feed,
        )

    return start


def prices(table) -> list[float]:
    return [price for (price,) in sorted_rows(table.read().select("price"))]


def compact(*tables) -> list[dict]:
    return records(compact_tables(tables[0].spark, tables))


def test_interleaved_streams_and_rebuilds_do_not_lose_or_duplicate_rows(
    warehouse, ingest, cleaning, options, crash_after
):
    spend_table = warehouse.table("spend")

    def run_streams_and_assert_consistent(
        expected: list[float], checkpoint: str = "cleaning"
    ) -> None:
        cleaning(checkpoint).awaitTermination()
        start_versioned_user_spend(
            warehouse.silver, spend_table, options.within("spend")
        ).awaitTermination()
        assert prices(warehouse.silver) == prices(warehouse.feed) == expected
        assert sorted_rows(
            get_latest_user_spend(spend_table).select("total_spend", "purchase_count")
        ) == [(sum(expected), len(expected))]

    ingest(bronze_row("a", price=1.0))
    silver.rebuild(warehouse.bronze.read(), warehouse.silver)
    run_streams_and_assert_consistent([1.0])

    ingest(bronze_row("b", day=2, price=2.0))
    crash_after(cleaning, warehouse.silver, "append_once")
    ingest(bronze_row("c", day=3, price=4.0))
    silver.rebuild(warehouse.bronze.read(), warehouse.silver)
    ingest(bronze_row("c", day=4, price=99.0), bronze_row("d", day=4, price=8.0))
    crash_after(cleaning, warehouse.feed, "replace")
    run_streams_and_assert_consistent([1.0, 2.0, 4.0, 8.0])
    run_streams_and_assert_consistent(
        [1.0, 2.0, 4.0, 8.0], "after the checkpoint was lost"
    )


def test_stream_stops_instead_of_reprocessing_replaced_source(
    spark, warehouse, options, monkeypatch
):
    source = warehouse.silver
    sales_table = warehouse.table("sales")
    source.replace(make_silver_df(spark, event()))
    start_window_sales(
        source.stream(options.checkpoint), sales_table, options
    ).awaitTermination()
    query = start_window_sales(
        source.stream(options.checkpoint), sales_table, replace(options, drain=False)
    )
    monkeypatch.setattr(
        query, "awaitTermination", lambda timeout: source.replace(source.read())
    )
    with pytest.raises(SourceReplacedError):
        await_termination_or_source_replacement(query, source)
    assert not query.isActive
    with pytest.raises(SourceReplacedError, match="new checkpoint"):
        source.stream(options.checkpoint)


def test_streams_resume_after_compaction(
    warehouse, ingest, cleaning, options, crash_after
):
    def replicate_silver_and_get_prices(name: str) -> list[float]:
        stream_options = options.within(name)
        replica = warehouse.table(name)
        start_append_stream(
            warehouse.silver.stream(stream_options.checkpoint), replica, stream_options
        ).awaitTermination()
        return prices(replica)

    ingest(bronze_row("a", price=1.0))
    cleaning().awaitTermination()
    assert replicate_silver_and_get_prices("early") == [1.0]
    ingest(bronze_row("b", price=2.0))
    crash_after(cleaning, warehouse.silver, "append_once")
    assert all(
        "has not caught up" in result["error"]
        for result in compact(warehouse.silver, warehouse.bronze)
    )

    assert replicate_silver_and_get_prices("early") == [1.0, 2.0]
    missing, *compacted = compact(
        warehouse.table("missing"), warehouse.silver, warehouse.table("early")
    )
    assert (
        missing["error"]
        and [(result["files_before"], result["files_after"]) for result in compacted]
        == [(2, 1)] * 2
    )
    ingest(bronze_row("c", price=4.0))
    cleaning().awaitTermination()
    assert (
        replicate_silver_and_get_prices("early")
        == replicate_silver_and_get_prices("late")
        == prices(warehouse.feed)
        == [1.0, 2.0, 4.0]
    )

    assert [
        result["error"] for result in compact(warehouse.bronze, warehouse.silver)
    ] == [None, None]
    warehouse.spark.sql(f"DROP TABLE {warehouse.silver.name}")
    assert len(warehouse.silver.read().inputFiles()) == 1
    ingest(bronze_row("a", price=99.0), bronze_row("d", price=8.0))
    cleaning().awaitTermination()
    assert (
        replicate_silver_and_get_prices("early")
        == replicate_silver_and_get_prices("late")
        == prices(warehouse.silver)
        == [1.0, 2.0, 4.0, 8.0]
    )


def test_failed_compaction_leaves_table_intact_and_retry_preserves_partitions(
    spark, warehouse
):
    table = warehouse.silver
    silver.store(
        make_silver_df(spark, event("a"), event("b", None)), table, by_day=True
    )
    table.append(table.read())
    rows = sorted_rows(table.read())
    files = set(table.read().inputFiles())
    with pytest.raises(ZeroDivisionError):
        table.rewrite_files(
            lambda df, path, _: df.limit(1).write.parquet(path) or 1 / 0
        )
    spark.sql(f"DROP TABLE {table.name}")
    assert set(table.read().inputFiles()) == files
    assert (
        compact(table)[0]["files_after"] == len(table.read().inputFiles()) == 2
        and sorted_rows(table.read()) == rows
    )


def test_chain_uses_expected_trigger_intervals(
    spark, warehouse, options, tmp_path, monkeypatch
):
    triggers = []
    original_trigger = DataStreamWriter.trigger
    monkeypatch.setattr(
        DataStreamWriter,
        "trigger",
        lambda self, **kwargs: triggers.append(kwargs)
        or original_trigger(self, **kwargs),
    )
    topic = FileStreamSource(spark, tmp_path / "topic", MESSAGE_SCHEMA)
    for query in start_chain(topic.stream, warehouse, replace(options, drain=False)):
        query.stop()
    assert triggers == [
        {"processingTime": f"{seconds}000 milliseconds"} for seconds in (10, 5, 30)
    ]


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_sweep_detects_orphan_files_on_local_filesystem(
    spark, warehouse, tmp_path, scheme
):
    table_dir = tmp_path / "shop" / "events"
    live_files = ["data/a.parquet", "data/b c.parquet", "data/d.parquet"]
    orphan_files = ["data/empty", "_temporary/0/x", "data/.tmp"]
    for name in [
        *live_files,
        *orphan_files,
        "_SUCCESS",
        "_spark_metadata/0",
        "metadata/v1.json",
        "data/.a.parquet.crc",
    ]:
        (table_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (table_dir / name).write_bytes(b"" if "empty" in name else b"content")
        os.utime(table_dir / name, (0, at("10:00").timestamp()))
    snapshots_df = create_dataframe(
        spark, [(1, "shop.events", None, at("10:00"), "append")], SNAPSHOT_SCHEMA
    )
    file_rows = [
        (1, f"{prefix}{table_dir}/{name}", 7, 1)
        for prefix, name in zip(["", "file:", "file://"], live_files)
    ]
    files_df = create_dataframe(spark, file_rows, SNAPSHOT_FILE_SCHEMA)
    inventory = maintenance.Inventory(
        snapshots_df, files_df, None, f"{scheme}{tmp_path}"
    )
    report_df = maintenance.sweep(
        inventory.listed_now(), warehouse, at("10:00", day=20)
    )
    assert set(sorted_rows(report_df.select("status"))) == {("ok",)}
    orphans_df = warehouse.table("maintenance_orphans").read().select("file_path")
    assert sorted_rows(orphans_df) == sorted(
        (f"file:{table_dir}/{name}",) for name in orphan_files
    )


def test_retrying_incomplete_erasure_removes_user_from_all_files(
    spark, warehouse, ingest, monkeypatch
):
    ingest(
        bronze_row("a", user_id="forget-me", price=1.0),
        bronze_row("b", day=5, price=2.0),
        bronze_row("c", user_id=None, price=4.0),
    )
    silver.rebuild(warehouse.bronze.read(), warehouse.silver, now=at("23:30"))
    gold.publish(warehouse.silver.read(), warehouse)

    def erase_inactive_users() -> None:
        users_df = erasure.find_inactive_users(
            warehouse.bronze.read(), warehouse.silver.read(), at("00:00", day=3)
        )
        erasure.erase_users(users_df, warehouse)

    def find_files_containing_user() -> list[Path]:
        files = filter(
            Path.is_file, Path(warehouse.root.removeprefix("file:")).rglob("*")
        )
        return [path for path in files if b"forget-me" in path.read_bytes()]

    with monkeypatch.context() as patch, pytest.raises(
        erasure.IncompleteErasureError, match="gold_user_stats"
    ):
        patch.setattr(gold, "publish", lambda *_: None)
        erase_inactive_users()
    assert find_files_containing_user()
    erase_inactive_users()
    assert (
        prices(warehouse.bronze)
        == prices(warehouse.silver)
        == prices(warehouse.feed)
        == [2.0, 4.0]
    )
    assert set(
        sorted_rows(gold.compute_output_totals(warehouse).select("total_revenue"))
    ) == {(6.0,)}
    assert not find_files_containing_user()


def test_replay_and_redrive_do_not_restore_erased_user_data(
    spark, warehouse, options, tmp_path
):
    original_messages = [
        message(0, bronze_row("old", user_id="gone")),
        message(1, bronze_row("other")),
        message(2, bronze_row("nobody", user_id=None)),
    ]
    array_wrapped_message = message(
        3, b"[%s]" % message(3, bronze_row("wrapped", user_id="gone"))["payload"]
    )
    dead_letter_table = warehouse.table("dead_letters")
    topic = FileStreamSource(spark, tmp_path / "topic", MESSAGE_SCHEMA)
    bronze.backfill(
        make_df(spark, MESSAGE_SCHEMA, *original_messages, array_wrapped_message),
        warehouse.bronze,
        rejects=dead_letter_table,
    )
    silver.rebuild(warehouse.bronze.read(), warehouse.silver)
    erasure.erase_users(
        create_dataframe(spark, [("gone",), (None,)], "user_id string"),
        warehouse,
        now=at("00:00", day=2),
    )

    topic.send(
        *original_messages,
        message(4, bronze_row("back", user_id="gone"))
        | {"broker_time": at("00:00", day=2)},
        message(5, bronze_row("back by its own clock", day=3, user_id="gone"))
        | {"broker_time": None},
        message(6, bronze_row("timeless", user_id="gone", event_timestamp=None))
        | {"broker_time": None},
    )
    start_ingest(
        topic.stream, warehouse.bronze, options, erasures=warehouse.erasures.read()
    ).awaitTermination()
    bronze.redrive_dead_letters(
        dead_letter_table, warehouse.bronze, erasures=warehouse.erasures.read()
    )
    stored_ids = {
        event_id
        for (event_id,) in sorted_rows(warehouse.bronze.read().select("event_id"))
    }
    assert (
        stored_ids == {"other", "nobody", "back", "back by its own clock"}
        and dead_letter_table.read().isEmpty()
    )


def test_sales_stream_recomputes_output_after_silver_is_replaced(
    spark, warehouse, options, crash_after
):
    sales_table = warehouse.table("sales")

    def start():
        return start_versioned_window_sales(warehouse.silver, sales_table, options)

    def run_stream_and_get_revenues() -> list[float]:
        start().awaitTermination()
        return [
            revenue
            for _, revenue in sorted_rows(
                sales_table.read().select("window_start", "total_revenue")
            )
        ]

    warehouse.silver.replace(
        make_silver_df(spark, event("a", price=1.0), event("b", "11:00", price=2.0))
    )
    assert run_stream_and_get_revenues() == [1.0]
    warehouse.silver.replace(
        warehouse.silver.read().union(make_silver_df(spark, event("late", price=4.0)))
    )
    crash_after(start, sales_table, "replace")
    warehouse.silver.append(make_silver_df(spark, event("c", "12:00")))
    assert run_stream_and_get_revenues() == [5.0, 2.0]
    warehouse.silver.replace(make_silver_df(spark, event("d", event_type="view_item")))
    assert run_stream_and_get_revenues() == []
    with pytest.raises(ValueError, match="taken over"):
        start_window_sales(
            warehouse.silver.stream(options.checkpoint), sales_table, options
        )
