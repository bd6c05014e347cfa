"""Validation of built-in queries against their reference SQL on sample and edge-case datasets."""

import json
import sys
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.brute_force import page_rank
from tests.compare import assert_same_rows, records, run_sql
from tillhouse.operators.upkeep import MIB
from tillhouse.queries import (
    buyers,
    gold,
    lifecycle,
    maintenance,
    products,
    profiles,
    silver,
    streams,
    topic,
)
from tillhouse.queries.index import all_queries
from tillhouse.schemas import EVENT_FIELDS

EXACT_QUERY_CASES = [
    pytest.param(query, sql, id=name)
    for name, query in all_queries().items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "sql"), EXACT_QUERY_CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    expected = run_sql(data_dir, sql)
    assert len(expected) > 0
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "sql", "column", "error", "share_within"),
    [
        (
            gold.gold_category_sales_approx,
            gold.GOLD_CATEGORY_SALES_SQL,
            "unique_buyers",
            0.15,
            0.99,
        ),
        (
            streams.gold_stream_sales,
            streams.EXACT_WINDOW_SALES_SQL,
            "unique_buyers",
            0.15,
            0.99,
        ),
        (
            streams.stream_topic_to_gold,
            streams.EXACT_TOPIC_SALES_SQL,
            "unique_buyers",
            0.15,
            0.99,
        ),
        (
            lifecycle.gold_stream_rebase,
            lifecycle.EXACT_REBASED_SALES_SQL,
            "unique_buyers",
            0.15,
            0.99,
        ),
        (
            streams.stream_live_totals,
            streams.EXACT_LIVE_TOTALS_SQL,
            "unique_buyers",
            0.20,
            1,
        ),
        (
            buyers.buyer_reach_rollup,
            buyers.EXACT_BUYER_REACH_SQL,
            "unique_buyers",
            0.05,
            1,
        ),
        (
            profiles.bronze_column_profile,
            profiles.EXACT_COLUMN_PROFILE_SQL,
            "distinct_values",
            0.05,
            1,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_approx_count_is_within_tolerance_and_other_columns_are_exact(
    spark, data_dir, query, sql, column, error, share_within
):
    tolerances = {column: lambda expected_row: error * expected_row[column] + 1}
    assert_same_rows(
        query(spark, data_dir), run_sql(data_dir, sql), tolerances, share_within
    )


def test_buyer_overlap_is_within_tolerance(spark, data_dir):
    tolerances = dict.fromkeys(
        ["buyers_either", "buyers_both"],
        lambda expected_row: 0.05 * expected_row["buyers_either"] + 1,
    )
    expected = run_sql(data_dir, buyers.EXACT_BUYER_OVERLAP_SQL)
    assert_same_rows(
        buyers.category_buyer_overlap(spark, data_dir), expected, tolerances
    )


@pytest.mark.parametrize(
    "query", [silver.silver_batch_rebuild, silver.silver_stream_clean]
)
def test_batch_and_stream_write_same_silver_rows(spark, data_dir, query):
    actual = query(spark, data_dir).toArrow()
    assert (
        actual["processed_at"].null_count == 0
        and len(actual["processed_at"].unique()) == 1
    )
    assert_same_rows(
        actual.drop_columns("processed_at"),
        run_sql(data_dir, silver.CLEANED_EVENTS_SQL),
    )


def test_published_messages_serialize_events_as_valid_json(spark, data_dir):
    published = topic.event_publish_json(spark, data_dir).toArrow()
    assert_same_rows(
        published.drop_columns("message"), run_sql(data_dir, topic.PUBLISHED_FIELDS_SQL)
    )
    for row in records(published):
        assert list(json.loads(row["message"]).items()) == [
            (name, row[name]) for name in EVENT_FIELDS
        ]


def test_bounded_dedup_preserves_all_event_ids(spark, data_dir):
    actual_by_id = {
        row["event_id"]: row
        for row in records(silver.stream_dedup_horizon(spark, data_dir))
    }
    expected = records(run_sql(data_dir, silver.COPIES_AND_SPREAD_SQL))
    assert len(actual_by_id) == len(expected)
    for row in expected:
        assert actual_by_id[row["event_id"]]["copies"] == row["copies"]
        assert (
            1
            <= actual_by_id[row["event_id"]]["written"]
            <= (1 if row["within_horizon"] else row["copies"])
        )


def test_weekly_compaction_preserves_totals(spark, data_root):
    weekly_totals = lifecycle.streamed_table_upkeep(
        spark, str(data_root / "sf0.001")
    ).toArrow()
    expected = run_sql(data_root / "sf0.001", lifecycle.WEEKLY_SILVER_TOTALS_SQL)
    assert_same_rows(weekly_totals.select(expected.column_names), expected)
    assert all(
        row["files_before"] >= 7 and row["files_after"] == 1
        for row in records(weekly_totals)
    )


def test_lag_quantiles_are_within_rank_tolerance(spark, data_dir):
    lags_by_day = {
        row["ingest_date"]: row["lags"]
        for row in records(run_sql(data_dir, profiles.SORTED_LAGS_SQL))
    }
    daily_stats = records(profiles.ingest_lag_quantiles(spark, data_dir))
    assert len(daily_stats) == len(lags_by_day)
    for stats in daily_stats:
        lags = lags_by_day[stats["ingest_date"]]
        assert (stats["row_count"], stats["max_lag"]) == (len(lags), lags[-1])
        rank_tolerance = 0.001 * len(lags) + 1
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            min_rank = bisect_left(lags, stats[name]) + 1
            max_rank = bisect_right(lags, stats[name])
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * len(lags)
                <= max_rank + rank_tolerance
            )


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    count_rows = records(run_sql(data_dir, profiles.KEY_COUNTS_SQL))
    total_rows = count_rows[0]["total_rows"]
    exact_counts = {
        (row["field_name"], row["field_value"]): row["row_count"] for row in count_rows
    }
    heavy_hitters = records(profiles.heavy_hitter_keys(spark, data_dir))
    actual_by_key = {
        (row["field_name"], row["field_value"]): row for row in heavy_hitters
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total_rows
    } <= actual_by_key.keys()
    for key, row in actual_by_key.items():
        assert (
            exact_counts[key] >= 0.005 * total_rows
            and abs(row["estimated_rows"] - exact_counts[key]) <= 0.005 * total_rows
        )
        assert row["total_rows"] == total_rows


def test_compaction_task_size_and_count_are_bounded(spark, data_dir):
    plan = maintenance.compaction_plan(spark, data_dir).toArrow()
    assert_same_rows(
        plan.drop_columns("task_no"),
        run_sql(data_dir, maintenance.SMALL_LIVE_FILES_SQL),
    )
    task_bytes = defaultdict(Counter)
    for row in records(plan):
        task_bytes[row["table_name"]][row["task_no"]] += row["size_bytes"]
    assert task_bytes
    for sizes in task_bytes.values():
        assert sorted(sizes) == list(range(1, len(sizes) + 1))
        assert max(sizes.values()) <= 512 * MIB and len(sizes) <= 1 + sizes.total() / (
            256 * MIB
        )


def test_navigation_rank_matches_reference_pagerank(spark, data_dir):
    view_pairs = [
        (row["previous"], row["product_id"])
        for row in records(run_sql(data_dir, products.VIEW_SUCCESSIONS_SQL))
    ]
    edge_weights = Counter(
        (src, dst) for src, dst in view_pairs if src is not None and src != dst
    )
    ranked = records(products.product_navigation_rank(spark, data_dir))
    expected = page_rank(
        {product for _, product in view_pairs}, edge_weights, iterations=20
    )
    assert {row["product_id"]: row["score"] for row in ranked} == pytest.approx(
        expected, rel=1e-9
    )
    weighted_in_degrees = Counter(dst for _, dst in edge_weights.elements())
    assert all(
        row["moves_in"] == weighted_in_degrees[row["product_id"]] for row in ranked
    )
