"""Test batch job outputs, idempotency and failure recovery."""

import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import rand

from tests.builders import (
    at,
    make_bronze_df,
    event,
    make_df,
    message,
    bronze_row,
    make_silver_df,
)
from tests.compare import assert_same_rows, records, sorted_rows
from tillhouse.functions.times import day_range_predicate, utc_text
from tillhouse.operators import quality
from tillhouse.operators.gold import category_sales
from tillhouse.operators.silver import clean, filter_by_min_price
from tillhouse.operators.suites import build_suite_report
from tillhouse.plans import bronze, gold, silver
from tillhouse.plans.refresh import refresh
from tillhouse.schemas import (
    CHECKOUT_SCHEMA,
    DECLARED_RULE_SCHEMA,
    MESSAGE_SCHEMA,
    SILVER_SCHEMA,
)
from tillhouse.sources.datasets import load
from tillhouse.sources.literal import create_dataframe
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import UnreadableTableError


def prices(table) -> list[tuple]:
    return sorted_rows(table.read().select("event_id", "price"))


def test_clean_deduplicates_fills_null_prices_and_keeps_negative_prices(spark):
    cleaned_df = clean(
        make_bronze_df(
            spark,
            bronze_row("a"),
            bronze_row("a"),
            bronze_row("b", price=None),
            bronze_row("c", price=-5.0),
            bronze_row(None),
        )
    )
    assert sorted_rows(cleaned_df.select("event_id", "price")) == [
        ("a", 10.0),
        ("b", 0.0),
        ("c", -5.0),
    ]
    assert sorted_rows(filter_by_min_price(cleaned_df).select("event_id")) == [
        ("a",),
        ("b",),
    ]


def test_clean_does_not_require_ingestion_timestamp(spark):
    bronze_df = make_bronze_df(
        spark, bronze_row(price=math.nan), bronze_row(price=7.0)
    ).drop("ingested_at")
    assert sorted_rows(clean(bronze_df).select("price")) == [(7.0,)]


def test_clean_is_idempotent_and_ignores_row_order_and_exact_duplicates(
    spark, awkward_dir
):
    bronze_df = load(spark, awkward_dir, "bronze_events")
    cleaned_df = clean(bronze_df)
    assert_same_rows(
        clean(bronze_df.union(bronze_df).orderBy(rand(1)).repartition(5)), cleaned_df
    )
    assert_same_rows(
        clean(cleaned_df.withColumn("event_timestamp", utc_text("event_timestamp"))),
        cleaned_df,
    )


def test_gold_table_totals_match_exactly(spark, warehouse, awkward_dir):
    gold.publish(load(spark, awkward_dir, "silver_events"), warehouse, exports=False)
    assert (
        len(
            set(
                sorted_rows(
                    gold.compute_table_totals(warehouse).select(
                        "total_revenue", "purchases"
                    )
                )
            )
        )
        == 1
    )


def test_empty_table_passes_quality_gate(spark):
    report = quality.build_quality_gate_report(make_silver_df(spark))
    assert (
        sorted_rows(report.drop("rule_name", "field_name")) == [(0, 0, True, True)] * 4
    )


def test_suite_report_is_empty_without_declared_rules(spark):
    assert build_suite_report(
        make_silver_df(spark, event()), make_df(spark, DECLARED_RULE_SCHEMA)
    ).isEmpty()


def test_suite_report_handles_thousands_of_declared_rules(spark):
    rows = [(float(n % 17), str(n % 5)) for n in range(60)] + [
        (math.nan, None),
        (None, "0"),
        (math.inf, ""),
    ]
    events = make_silver_df(
        spark, *(event(price=price, platform=platform) for price, platform in rows)
    )
    rules, expected = [], {}
    for n in range(6000):
        low, high, allowed = (
            n % 19 or None,
            n % 23 or None,
            [str(n % 7), str(n % 3), None],
        )
        rules.append((2 * n, "a", "price", "between", None, low, high))
        rules.append((2 * n + 1, "b", "platform", "in_set", allowed, 0, 0))
        expected[2 * n] = sum(
            p is not None and not (low or -math.inf) <= p <= (high or math.inf)
            for p, _ in rows
        )
        expected[2 * n + 1] = sum(platform not in allowed for _, platform in rows)
    report = build_suite_report(
        events, create_dataframe(spark, rules, DECLARED_RULE_SCHEMA)
    )
    assert dict(sorted_rows(report.select("rule_id", "unexpected_count"))) == expected


def test_split_by_rules_rejects_rule_on_missing_column(spark):
    with pytest.raises(ValueError, match="has_order"):
        quality.split_by_rules(
            make_silver_df(spark), [quality.Rule("has_order", "order_id", "not_null")]
        )


def test_backfill_writes_each_message_exactly_once(spark, warehouse):
    rejects = warehouse.table("rejects")
    messages = [
        message(0, bronze_row("a")),
        message(2, b"made-up noise"),
        message(1, bronze_row("a")),
        message(0, None, partition=1),
    ]
    for batch in (messages[:2], messages, messages):
        bronze.backfill(
            make_df(spark, MESSAGE_SCHEMA, *batch), warehouse.bronze, rejects=rejects
        )
    assert sorted_rows(
        warehouse.bronze.read().select("partition_id", "msg_offset")
    ) == [(0, 0), (0, 1)]
    assert sorted_rows(rejects.read().select("partition_id", "msg_offset")) == [
        (0, 2),
        (1, 0),
    ]


def test_redrive_recovers_dead_letters_once_and_retains_unrepairable_messages(
    spark, warehouse, monkeypatch
):
    # Synthetic payloads: all but the first are malformed.
    payloads = [
        b'{"event_id": "fine"}',
        b' [{"event_id": "wrapped", "price": 2}] ',
        b'{"event_id": null, "event_ID": "later", "EVENT_ID": null, "Event_Id": 1.50}',
        b'[{"EVENT_ID": ""}]',
        b'[{"event_id": "a"}, {"event_id": "b"}]',
        b'[[{"event_id": "a"}]]',
        b'{"Event_Id": "a"} junk',
        b"\xff",
    ]
    table = warehouse.bronze
    rejects = warehouse.table("rejects")
    messages_df = make_df(
        spark, MESSAGE_SCHEMA, *(message(*entry) for entry in enumerate(payloads))
    )
    bronze.backfill(messages_df, table, rejects=rejects)
    original_files = set(table.read().inputFiles())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(rejects, "replace", lambda df: 1 / 0)
        bronze.redrive_dead_letters(rejects, table, ["unwrap"])
    assert table.read().count() == 2
    for _ in range(2):
        bronze.redrive_dead_letters(rejects, table)
    bronze.backfill(messages_df, table, rejects=rejects)
    assert sorted_rows(
        table.read().select("msg_offset", "event_id", "price", "repairs")
    ) == [
        (0, "fine", None, None),
        (2, "1.50", None, ["rename_id"]),
        (3, "", None, ["unwrap", "rename_id"]),
        (1, "wrapped", 2.0, ["unwrap"]),
    ]
    assert (
        sorted_rows(rejects.read().select("msg_offset", "payload"))
        == list(enumerate(payloads))[4:]
    )
    assert original_files < set(table.read().inputFiles())


def test_bronze_schema_evolution_preserves_existing_files(spark, warehouse):
    table = warehouse.bronze
    payload = b'{"quantity": 2}'
    bronze.backfill(make_df(spark, MESSAGE_SCHEMA, message(0, payload)), table)
    original_files = set(table.read().inputFiles())
    bronze.backfill(
        make_df(spark, MESSAGE_SCHEMA, message(1, payload)), table, CHECKOUT_SCHEMA
    )
    spark.sql(f"DROP TABLE {table.name}")
    assert sorted_rows(table.read().select("msg_offset", "quantity")) == [
        (0, None),
        (1, 2),
    ]
    assert original_files < set(table.read().inputFiles())


def test_freshness_report_records_error_and_is_overwritten_on_rerun(
    spark, warehouse, tmp_path: Path
):
    report_path = tmp_path / "report.txt"
    with pytest.raises(UnreadableTableError):
        bronze.report_freshness(warehouse.bronze, str(report_path))
    assert report_path.read_text().startswith("Could not read")

    warehouse.bronze.replace(
        make_bronze_df(
            spark,
            bronze_row(day=2),
            bronze_row(),
            bronze_row(),
            bronze_row(event_timestamp="soon"),
        )
    )
    bronze.report_freshness(warehouse.bronze, str(report_path))
    header, _, *daily_counts = report_path.read_text().splitlines()
    assert header.endswith("2025-03-02 10:00:00 UTC")
    assert daily_counts == ["2025-03-01: 2", "2025-03-02: 1", "unknown: 1"]


def test_merge_resumes_from_watermark_and_recovers_from_failed_watermark_write(
    spark, warehouse, monkeypatch
):
    table = warehouse.silver
    watermark_table = warehouse.table("progress")
    first_batch = [bronze_row("a", day=2)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(watermark_table, "replace", lambda df: 1 / 0)
        silver.merge_backlog(
            make_bronze_df(spark, *first_batch), table, watermark_table
        )
    silver.merge_backlog(make_bronze_df(spark, *first_batch), table, watermark_table)
    assert sorted_rows(watermark_table.read()) == [(at("23:00", day=2),)]

    second_batch = [
        bronze_row("before the mark", day=1),
        bronze_row("at the mark", day=2),
        bronze_row("a", day=3, price=99.0),
    ]
    silver.merge_backlog(
        make_bronze_df(spark, *first_batch, *second_batch), table, watermark_table
    )
    assert prices(table) == [("a", 10.0), ("at the mark", 10.0)]


def test_apply_corrections_is_idempotent(spark, warehouse):
    table = warehouse.silver
    silver.store(
        make_silver_df(
            spark, event("kept"), event("kept"), event("resent"), event("fixed")
        ),
        table,
    )
    backlog = make_bronze_df(
        spark,
        bronze_row("resent", ingested_at=at("00:00", 2)),
        bronze_row("fixed", day=2, price=5.0),
        bronze_row("new"),
    )
    outcomes = dict(sorted_rows(silver.apply_corrections(backlog, table)))
    assert outcomes == {
        "kept": "unchanged",
        "resent": "unchanged",
        "fixed": "updated",
        "new": "inserted",
    }
    assert table.read().columns == SILVER_SCHEMA.names

    expected_rows = sorted_rows(table.read())
    silver.apply_corrections(backlog, table)
    assert sorted_rows(table.read()) == expected_rows


def test_corrections_rewrite_only_affected_partitions(spark, warehouse):
    table = warehouse.silver
    silver.store(
        make_silver_df(
            spark, event("quiet"), event("moved", day=2), event("stays", day=2)
        ),
        table,
        by_day=True,
    )
    unaffected_files = {
        path for path in table.read().inputFiles() if "2025-03-01" in path
    }
    assert sorted_rows(
        silver.apply_corrections(
            make_bronze_df(spark, bronze_row("moved", day=3)), table
        )
    ) == [("moved", "updated")]
    assert sorted_rows(table.read().select("event_id", F.day("event_date"))) == [
        ("moved", 3),
        ("quiet", 1),
        ("stays", 2),
    ]
    assert unaffected_files < set(table.read().inputFiles())


def test_backfill_days_is_idempotent_and_preserves_other_partitions(spark, warehouse):
    table, day = warehouse.silver, date(2025, 3, 2)
    existing_df = make_silver_df(
        spark,
        event("a"),
        event("a"),
        event("undated", None),
        event("b", day=2),
        event("b", day=2),
    )
    silver.store(existing_df, table, by_day=True)
    unaffected_files = {
        path for path in table.read().inputFiles() if str(day) not in path
    }
    late_df = make_bronze_df(
        spark,
        bronze_row("a", day=2),
        bronze_row("c", day=2),
        bronze_row("d", day=2),
        bronze_row("e", day=3),
    )

    partition_counts = sorted_rows(silver.backfill_days(late_df, table, day, day))
    assert partition_counts == [
        (None, 1, 1, False),
        (date(2025, 3, 1), 2, 2, False),
        (day, 2, 3, True),
    ]
    expected_rows = sorted_rows(table.read())
    silver.backfill_days(late_df, table, day, day)
    assert sorted_rows(table.read()) == expected_rows
    assert unaffected_files < set(table.read().inputFiles())


def test_silver_updates_preserve_date_partitioning(spark, warehouse):
    table = warehouse.silver
    silver.rebuild(make_bronze_df(spark, bronze_row("a")), table, by_day=True)
    silver.rebuild(make_bronze_df(spark, bronze_row("b")), table, now=at("23:30"))
    silver.apply_corrections(make_bronze_df(spark, bronze_row("b", day=2)), table)
    silver.merge_backlog(
        make_bronze_df(spark, bronze_row("c", day=3)),
        table,
        warehouse.table("progress"),
    )
    assert sorted_rows(table.read().select("event_id", "event_date")) == [
        ("b", date(2025, 3, 2)),
        ("c", date(2025, 3, 3)),
    ]


def test_incremental_gold_upsert_is_idempotent_and_matches_full_rebuild(
    spark, warehouse
):
    sales = warehouse.table("sales")
    old_events = [event(), event(clock="11:00"), event(clock=None), event(day=2)]
    new_events = [
        event(processed_at=at("01:00", 5)),
        event(clock=None, day=5, user_id="v"),
        event(day=5),
    ]
    gold.upsert_category_sales(make_silver_df(spark, *old_events), sales)
    unaffected_files = {
        path for path in sales.read().inputFiles() if "2025-03-02" in path
    }
    all_events_df = make_silver_df(spark, *old_events, *new_events)
    for _ in range(2):
        gold.upsert_category_sales(all_events_df, sales, since=at("00:00", 5))
    assert sorted_rows(sales.read().drop("event_date", "outcome")) == sorted_rows(
        category_sales(all_events_df, exact=True)
    )
    assert unaffected_files and unaffected_files < set(sales.read().inputFiles())


def test_day_range_predicate_is_pushed_down_as_timestamp_ranges(spark, capsys):
    events_df = materialize(
        make_silver_df(
            spark,
            event(clock=None),
            *(event(clock="00:00", day=day) for day in range(1, 12)),
        )
    )

    def read_days(days, **kwargs) -> list:
        filtered_df = events_df.filter(
            day_range_predicate(
                "event_timestamp",
                [day and date(2025, 3, day) for day in days],
                **kwargs,
            )
        )
        filtered_df.explain("formatted")
        return [
            timestamp and timestamp.day
            for (timestamp,) in sorted_rows(filtered_df.select("event_timestamp"))
        ]

    assert read_days([2, 3, 5, 10, None]) == [None, 2, 3, 5, 10]
    assert (
        "GreaterThanOrEqual(event_timestamp,"
        in capsys.readouterr().out.partition("PushedFilters")[2]
    )
    assert read_days([2, 3, 5, 10], max_ranges=2) == [2, 3, 4, 5, 10]
    assert read_days([]) == []


def test_refresh_with_failed_quality_gate_overwrites_silver_but_not_gold_or_exports(
    spark, warehouse
):
    assert refresh(make_bronze_df(spark, bronze_row("a")), warehouse)
    published_totals = sorted_rows(gold.compute_output_totals(warehouse))
    assert all(
        row["passed"]
        for row in records(gold.validate(warehouse.silver.read(), warehouse))
    )

    assert not refresh(
        make_bronze_df(spark, bronze_row("b"), bronze_row("c", price=-1.0)), warehouse
    )
    assert prices(warehouse.silver) == [("b", 10.0), ("c", -1.0)]
    assert sorted_rows(gold.compute_output_totals(warehouse)) == published_totals
    assert not any(
        row["passed"]
        for row in records(gold.validate(warehouse.silver.read(), warehouse))
    )


def test_refresh_with_quarantine_publishes_gold_and_is_idempotent(spark, warehouse):
    quarantine = warehouse.table("quarantine")
    dirty_df = make_bronze_df(
        spark, bronze_row("a"), bronze_row("b", price=-1.0, event_type="")
    )
    for _ in range(2):
        assert refresh(dirty_df, warehouse, quarantine)
    assert prices(warehouse.silver) == [("a", 10.0)]
    quarantined_df = quarantine.read().select("event_id", "failed_rules")
    assert sorted_rows(quarantined_df) == [
        ("b", ["event_type_in_set", "price_min_zero"])
    ]
    assert set(
        sorted_rows(
            gold.compute_output_totals(warehouse).select("row_count", "total_revenue")
        )
    ) == {(1, 10.0)}
