"""Tests for streaming queries across stops, restarts and micro-batch retries."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tests.builders import FileStreamSource, at, event, message, bronze_row
from tests.compare import sorted_rows
from tillhouse.queries import inputs, streams
from tillhouse.schemas import BRONZE_SCHEMA, FEED_SCHEMA, MESSAGE_SCHEMA, SILVER_SCHEMA
from tillhouse.sources.literal import create_dataframe
from tillhouse.streaming import behaviour, gold
from tillhouse.streaming.bronze import start_ingest
from tillhouse.streaming.chain import WINDOW_SALES_TABLE, start_chain
from tillhouse.streaming.quality import start_quality_monitor
from tillhouse.streaming.runner import start_batches
from tillhouse.streaming.silver import start_bounded_dedup, start_cleaning


@pytest.fixture
def table(warehouse):
    return warehouse.table("output")


@pytest.fixture
def topic(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "topic", MESSAGE_SCHEMA)


@pytest.fixture
def bronze(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "bronze", BRONZE_SCHEMA)


@pytest.fixture
def silver(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "silver", SILVER_SCHEMA)


def run_per_batch(start_query, source: FileStreamSource, *batches: list[dict]):
    """Send each batch to the source and restart the stream to process it. Return the last query."""
    for batch in batches:
        source.send(*batch)
        query = start_query()
        query.awaitTermination()
    return query


def count_state_rows(query) -> int:
    return sum(
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    )


def test_ingest_writes_each_message_exactly_once(topic, table, options, crash_after):
    def start_query():
        return start_ingest(topic.stream, table, options)

    run_per_batch(start_query, topic, [message(0, bronze_row("a"))])
    topic.send(message(1, bronze_row("a")), message(2, None))
    crash_after(start_query, table, "append_once")
    run_per_batch(start_query, topic, [message(3, bronze_row("b"))])
    assert sorted_rows(table.read().select("msg_offset", "event_id")) == [
        (0, "a"),
        (1, "a"),
        (2, None),
        (3, "b"),
    ]


@pytest.mark.parametrize("crashing", ["silver", "feed", "log"])
def test_cleaning_deduplicates_across_restarts_and_writes_retried_batch_once(
    bronze, warehouse, options, crash_after, crashing
):
    sinks = {
        "silver": warehouse.silver,
        "feed": warehouse.feed,
        "log": warehouse.table("log"),
    }

    def start_query():
        return start_cleaning(
            bronze.stream, sinks["silver"], options, sinks["feed"], sinks["log"]
        )

    run_per_batch(
        start_query,
        bronze,
        [
            bronze_row("a", price=1.0, day=2),
            bronze_row("a", price=2.0),
            bronze_row(None),
        ],
    )
    bronze.send(bronze_row("a", price=0.5, day=3), bronze_row("b", price=3.0, day=3))
    crash_after(start_query, sinks[crashing], "append_once")
    run_per_batch(
        start_query,
        bronze,
        [
            bronze_row("b", day=4),
            bronze_row("c", day=4, event_type="view_item", price=None),
        ],
    )

    assert sorted_rows(warehouse.silver.read().select("event_id", "price")) == [
        ("a", 2.0),
        ("b", 3.0),
        ("c", 0.0),
    ]
    lines = [line for (line,) in sorted_rows(warehouse.feed.lines())]
    assert lines == [
        "2025-03-01 10:00:00,Books,2.0,u",
        "2025-03-03 10:00:00,Books,3.0,u",
    ]
    assert sorted_rows(sinks["log"].read().drop("ingest_date")) == [
        (0, 3, 1, 1, 1),
        (1, 2, 0, 1, 1),
        (2, 2, 0, 1, 1),
    ]


def test_window_sales_emits_window_once_and_drops_late_purchases(
    silver, table, options
):
    query = run_per_batch(
        lambda: gold.start_window_sales(silver.stream, table, options),
        silver,
        [
            event("a", "10:01"),
            event("views don't close windows", "12:00", event_type="view_item"),
        ],
        [event("b", "10:05", price=20.0, user_id="v"), event("c", "10:20")],
        [event("late", "10:02", price=99.0), event("d", "10:39:59")],
    )
    assert sorted_rows(table.read()) == [
        (at("10:00"), at("10:10"), "Books", 30.0, 2, 2)
    ]
    assert count_state_rows(query) == 2


def test_new_checkpoint_is_rejected_for_non_empty_table(silver, table, options):
    run_per_batch(
        lambda: gold.start_window_sales(silver.stream, table, options),
        silver,
        [event(), event(day=2)],
    )
    for start_query in (gold.start_window_sales, behaviour.start_trending_products):
        with pytest.raises(ValueError, match="new table"):
            start_query(silver.stream, table, options.within("new"))
    with pytest.raises(ValueError, match="new table"):
        start_quality_monitor(silver.stream, table, table, table, options.within("new"))


def test_chain_runs_continuously_and_resumes_in_drain_mode(topic, warehouse, options):
    queries = start_chain(
        topic.stream,
        warehouse,
        replace(options, drain=False, interval=timedelta(seconds=0.2)),
    )
    try:
        topic.send(
            message(0, bronze_row("a", "10:01")),
            message(1, bronze_row("a", "10:01", price=1.0)),
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    topic.send(
        message(2, bronze_row("a", "10:02")), message(3, bronze_row("b", "10:30"))
    )
    start_chain(topic.stream, warehouse, options)
    assert sorted_rows(warehouse.table(WINDOW_SALES_TABLE).read()) == [
        (at("10:00"), at("10:10"), "Books", 10.0, 1, 1)
    ]
    assert [
        sink.read().count()
        for sink in (warehouse.bronze, warehouse.silver, warehouse.feed)
    ] == [4, 2, 2]


def test_bounded_dedup_drops_duplicates_until_state_expires(bronze, table, options):
    def make_ingested_row(event_id, ingest_time):
        return bronze_row(
            event_id, event_timestamp="unreadable", ingested_at=at(ingest_time)
        )

    query = run_per_batch(
        lambda: start_bounded_dedup(bronze.stream, table, options),
        bronze,
        [make_ingested_row("a", "10:00"), make_ingested_row("b", "10:00")],
        [make_ingested_row("a", "10:59"), make_ingested_row("c", "15:00")],
        [make_ingested_row("a", "15:01")],
    )
    actual = sorted_rows(table.read().select("event_id", "ingested_at"))
    assert actual == [
        ("a", at("10:00")),
        ("a", at("15:01")),
        ("b", at("10:00")),
        ("c", at("15:00")),
    ]
    assert count_state_rows(query) == 2


def test_quality_monitor_counts_retried_batch_once(
    silver, warehouse, options, crash_after
):
    passed, quarantine, metrics = map(
        warehouse.table, ("passed", "quarantine", "metrics")
    )

    def start_query():
        return start_quality_monitor(
            silver.stream, passed, quarantine, metrics, options
        )

    run_per_batch(start_query, silver, [event("a"), event("b", price=-1.0)])
    silver.send(event("c", price=-1.0))
    crash_after(start_query, metrics, "replace")
    run_per_batch(start_query, silver, [event("d", day=2)])
    price_metrics_df = metrics.read().filter("rule_name = 'price_min_zero'")
    assert sorted_rows(
        price_metrics_df.select("element_count", "unexpected_count", "success")
    ) == [(1, 0, True), (3, 2, False)]
    assert sorted_rows(passed.read().select("event_id")) == [("a",), ("d",)]
    assert (
        sorted_rows(quarantine.read().select("failed_rules"))
        == [(["price_min_zero"],)] * 2
    )


@pytest.mark.parametrize(
    ("fold_every", "crashing"),
    [(100, "append_once"), (1, "append_once"), (1, "replace")],
)
def test_user_spend_applies_retried_batch_once(
    silver, table, options, crash_after, fold_every, crashing
):
    def start_query():
        return gold.start_user_spend(silver.stream, table, options, fold_every)

    run_per_batch(
        start_query, silver, [event(user_id=user) for user in ("u", "v", "w", None)]
    )
    silver.send(event(clock="09:00"), event(user_id=None, clock=None))
    crash_after(start_query, table, crashing)
    run_per_batch(start_query, silver, [event(clock="11:00")])
    assert sorted_rows(gold.get_latest_user_spend(table)) == [
        (None, 20.0, 2, at("10:00"), at("10:00")),
        ("u", 30.0, 3, at("09:00"), at("11:00")),
        ("v", 10.0, 1, at("10:00"), at("10:00")),
        ("w", 10.0, 1, at("10:00"), at("10:00")),
    ]


def test_user_spend_writes_only_users_in_current_batch(silver, table, options):
    events = [event(user_id=str(n)) for n in range(500)]
    run_per_batch(
        lambda: gold.start_user_spend(silver.stream, table, options), silver, events
    )
    initial_files = set(table.read().inputFiles())
    run_per_batch(
        lambda: gold.start_user_spend(silver.stream, table, options), silver, events[:7]
    )
    assert table.read().count() == 507 and initial_files < set(
        table.read().inputFiles()
    )
    assert sorted_rows(
        gold.get_latest_user_spend(table).groupBy("purchase_count").count()
    ) == [(1, 493), (2, 7)]


def test_live_totals_update_with_new_feed_files(spark, warehouse, table, options):
    for batch_id, category in enumerate(["Books", None]):
        warehouse.feed.append_once(
            create_dataframe(spark, [(None, category, 2.5, "u")], FEED_SCHEMA),
            str(batch_id),
        )
        gold.start_live_totals(
            warehouse.feed.stream_lines(options.checkpoint), table, options
        ).awaitTermination()
    assert sorted_rows(table.read()) == [
        ("all", None, 5.0, 2, 1),
        ("category", "Books", 2.5, 1, 1),
    ]


def test_trending_windows_stay_open_across_restart(silver, table, options, crash_after):
    def start_query():
        return behaviour.start_trending_products(
            silver.stream, table, options, places=1
        )

    def make_view(product_id, event_time):
        return event(clock=event_time, product_id=product_id, event_type="view_item")

    run_per_batch(
        start_query, silver, [make_view("p", "10:01"), make_view("q", "10:02")]
    )
    silver.send(make_view("q", "10:03"), make_view("p", "10:30"))
    crash_after(start_query, table, "append_once")
    start_query().awaitTermination()
    assert sorted_rows(table.read()) == [
        (at("09:10"), at("10:10"), 1, "q", 2),
        (at("09:20"), at("10:20"), 1, "q", 2),
    ]


def test_trending_partition_count_scales_with_windows_per_view(
    spark, tmp_path, monkeypatch, capsys
):
    folder = tmp_path / "silver_events.parquet"
    queries = []

    def explain_and_start(counts_df, *args):
        counts_df.explain()
        queries.append(start_batches(counts_df, *args))
        return queries[0]

    FileStreamSource(spark, folder, SILVER_SCHEMA).send(
        *(
            event(clock=event_time, event_type="view_item")
            for event_time in ("10:01", "10:20")
        )
    )
    monkeypatch.setattr(
        inputs, "_BYTES_PER_STATE_PARTITION", (folder / "0.parquet").stat().st_size
    )
    monkeypatch.setattr(behaviour, "start_batches", explain_and_start)
    assert sorted_rows(streams.stream_trending_products(spark, str(tmp_path))) == [
        (at("09:10"), at("10:10"), 1, "p", 1)
    ]
    assert queries[0].lastProgress["stateOperators"][0]["numShufflePartitions"] == 6
    assert "RoundRobinPartitioning(6)" in capsys.readouterr().out


def test_session_window_extends_across_restart_and_is_evicted_once_closed(
    silver, table, options
):
    query = run_per_batch(
        lambda: behaviour.start_closed_sessions(silver.stream, table, options),
        silver,
        [event(clock="10:00", event_type="view_item")],
        [event(clock="10:30"), event(clock="11:10")],
    )
    assert sorted_rows(table.read()) == [("s", at("10:00"), at("10:30"), 2, 1, 10.0)]
    assert count_state_rows(query) == 1


def test_cart_purchase_join_matches_in_either_arrival_order_and_evicts_state(
    silver, table, options
):
    def make_cart(event_id, event_time):
        return event(event_id, event_time, event_type="add_to_cart")

    query = run_per_batch(
        lambda: behaviour.start_cart_conversions(silver.stream, table, options),
        silver,
        [make_cart("early cart", "10:20"), event("first purchase", "10:25")],
        [
            make_cart("delayed cart", "10:19"),
            event("second purchase", "10:50"),
            make_cart("x", "15:00"),
            event("y", "14:55"),
        ],
    )
    assert sorted_rows(table.read().select("cart_event_id", "purchase_event_id")) == [
        ("delayed cart", "first purchase"),
        ("early cart", "first purchase"),
        ("early cart", "second purchase"),
    ]
    # State holds the last cart event, plus the last purchase replicated across two time buckets and four salts.
    assert count_state_rows(query) == 1 + 2 * 4


def test_cart_purchase_join_distributes_hot_key_across_tasks(silver, table, options):
    carts = [
        event(f"cart {n}", f"10:{n // 60:02d}:{n % 60:02d}", event_type="add_to_cart")
        for n in range(600)
    ]
    partitioned_options = replace(options, state_partitions=4)
    run_per_batch(
        lambda: behaviour.start_cart_conversions(
            silver.stream, table, partitioned_options, salts=16
        ),
        silver,
        [*carts, event("purchase", "10:20")],
    )
    assert sorted_rows(table.read().select("cart_event_id")) == sorted(
        (cart["event_id"],) for cart in carts
    )
    assert (
        max(
            count
            for _, count in sorted_rows(
                table.read().groupBy("_metadata.file_name").count()
            )
        )
        < 400
    )
