"""Tests for query plans and for large-input code paths, forced to run on small datasets."""

from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    length,
    lit,
    sha2,
)

from tests import brute_force
from tests.builders import make_bronze_df, event, bronze_row, make_silver_df
from tests.compare import assert_same_rows, run_sql, sorted_rows
from tillhouse.functions.times import MINUTE, WEEK
from tillhouse.operators import baskets, graphs, journeys, messages, products
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.ranking import with_running_totals
from tillhouse.plans.silver import apply_corrections
from tillhouse.queries import gold, sessions, silver
from tillhouse.queries.products import (
    PRODUCT_PRICE_HISTORY_SQL,
    PRODUCTS_BOUGHT_TOGETHER_SQL,
)
from tillhouse.session import temporary_settings
from tillhouse.sources.datasets import load
from tillhouse.sources.literal import create_dataframe


@pytest.fixture
def as_if_large(spark):
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_lookup_uses_skew_join_for_hot_key(spark, as_if_large, plan_of):
    df = spark.range(0, 90_000, 1, 9).select(
        "id", expr("if(id % 3 = 0, -1, id % 1000)").alias("key")
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_accumulate_across_range_partitions(spark, as_if_large, keys):
    rng = Random(1)
    rows = [
        (n, rng.choice([None, "hot", "hot", str(n % 20)]), rng.randint(-5, 9))
        for n in range(500)
    ]
    df = create_dataframe(spark, rows, "n int, key string, amount int")
    actual = dict(
        sorted_rows(
            with_running_totals(df, keys, [desc("n")], {"sum": col("amount")}).select(
                "n", "sum"
            )
        )
    )
    for key in {key for _, key, _ in rows}:
        group = [row for row in reversed(rows) if not keys or row[1] == key]
        assert [actual[n] for n, _, _ in group] == list(
            accumulate(amount for _, _, amount in group)
        )


def shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_backlog_too_large_to_broadcast_does_not_shuffle_silver(
    spark, as_if_large, tmp_path, monkeypatch
):
    def generate_events(template_df, start: int, count: int):
        ids_df = spark.range(start, start + count).select(
            col("id").cast("string").alias("event_id")
        )
        padding = concat(*(sha2(concat("event_id", lit(salt)), 512) for salt in "abcd"))
        return (
            ids_df.crossJoin(broadcast(template_df.drop("event_id")))
            .withColumn("session_id", padding)
            .select(template_df.columns)
        )

    pq.write_table(
        generate_events(make_silver_df(spark, event()), 0, 5000).toArrow(),
        tmp_path / "silver_events.parquet",
    )
    pq.write_table(
        generate_events(make_bronze_df(spark, bronze_row(day=2)), 4990, 200).toArrow(),
        tmp_path / "bronze_events.parquet",
    )
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (100,))
    bytes_before = shuffle_write_bytes(spark)
    outcomes = Counter(
        row.outcome
        for row in silver.silver_upsert_corrections(spark, str(tmp_path)).collect()
    )
    assert outcomes == {"unchanged": 4990, "updated": 10, "inserted": 190}
    assert (
        shuffle_write_bytes(spark) - bytes_before
        < (tmp_path / "silver_events.parquet").stat().st_size / 4
    )


def test_corrections_preserve_unrelated_events_on_id_hash_collision(
    spark, warehouse, monkeypatch
):
    table, xxhash64 = warehouse.silver, F.xxhash64
    table.replace(
        make_silver_df(
            spark, event("a"), event("b"), event(None), event(None)
        ).withColumn("extra", lit(1))
    )
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *cols: length(*cols) if len(cols) == 1 else xxhash64(*cols),
    )
    outcomes_df = apply_corrections(
        make_bronze_df(spark, bronze_row("b", day=2), bronze_row("c")), table
    )
    assert sorted_rows(outcomes_df) == [("b", "updated"), ("c", "inserted")]
    assert sorted_rows(table.read().filter("extra = 1").select("event_id")) == [
        (None,),
        (None,),
        ("a",),
    ]


def test_connected_components_merge_across_chunks(spark, as_if_large):
    node_ids = [str(n) for n in Random(2).sample(range(10_000), 200)]
    chain = list(pairwise(node_ids[:100]))
    star = [(node_ids[100], leaf) for leaf in node_ids[101:190]]
    edges = [*chain, *star, *star[:5], *zip(node_ids[190::2], node_ids[191::2])]
    edges_df = create_dataframe(
        spark, [*edges, ("alone", "alone")], "source string, target string"
    )
    components_df = (
        graphs.connected_components(edges_df, chunk_edges=16)
        .groupBy("component")
        .agg(collect_list("node"))
    )
    assert {
        frozenset(nodes) for _, nodes in components_df.collect()
    } == brute_force.connected_components(edges)


def test_depths_from_heads_handles_chains_and_cycles(spark, as_if_large):
    chain = Random(3).sample(range(100, 900), 66)
    cyclic_chain = [1, 2, 3, 4, 5]
    edges = [*pairwise(chain), *pairwise(cyclic_chain), (5, 3), (6, 2), (7, 7)]
    edges_df = create_dataframe(spark, edges, "source long, target long")
    heads_df = create_dataframe(
        spark, [(chain[0], 66), (1, 6), (7, 1), (8, 1)], "node long, reach long"
    )
    expected = {
        node: depth
        for path in (chain, cyclic_chain, [7], [8])
        for depth, node in enumerate(path)
    }
    assert dict(sorted_rows(graphs.depths_from_heads(edges_df, heads_df))) == expected


def test_page_rank_redistributes_rank_from_dangling_nodes(spark, as_if_large):
    weights = {("a", "b"): 3, ("a", "c"): 1, ("b", "a"): 1, ("b", "dead end"): 2}
    node_ids = ["a", "b", "c", "dead end", "alone"]
    nodes_df = create_dataframe(
        spark, [(node_id,) for node_id in node_ids], "node string"
    )
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_dataframe(
        spark, rows, "source string, target string, weight long"
    )
    scores = dict(sorted_rows(graphs.page_rank(nodes_df, edges_df, iterations=7)))
    assert scores == pytest.approx(
        brute_force.page_rank(node_ids, weights, iterations=7), rel=1e-12
    )


def test_frequent_pairs_match_sql_with_small_block_size(
    spark, as_if_large, awkward_dir
):
    pairs_df = baskets.find_frequent_pairs(
        load(spark, awkward_dir, "silver_events"), block_size=2
    )
    assert_same_rows(pairs_df, run_sql(awkward_dir, PRODUCTS_BOUGHT_TOGETHER_SQL))


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    large_basket_df = spark.range(200_000).selectExpr(
        "'crawler' AS session_id", "string(id) AS product_id"
    )
    small_baskets_df = create_dataframe(
        spark,
        [("s", "1"), ("s", "2"), ("t", "2"), ("t", "elsewhere")],
        large_basket_df.schema,
    )
    events_df = large_basket_df.union(small_baskets_df).withColumn(
        "event_type", lit("purchase")
    )
    assert sorted_rows(baskets.find_frequent_pairs(events_df)) == [
        ("1", "2", 2, 2, 3, 1.0)
    ]


@pytest.mark.parametrize("segment", [MINUTE, WEEK], ids=["minute", "week"])
@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        (products.price_history, PRODUCT_PRICE_HISTORY_SQL),
        (journeys.last_view_attribution, sessions.PURCHASE_ATTRIBUTION_SQL),
    ],
    ids=["prices", "attribution"],
)
def test_results_do_not_depend_on_segment_length(
    spark, as_if_large, awkward_dir, operator, sql, segment
):
    assert_same_rows(
        operator(load(spark, awkward_dir, "silver_events"), segment=segment),
        run_sql(awkward_dir, sql),
    )


def test_gold_pushes_down_filters_prunes_columns_and_avoids_global_sort(
    spark, awkward_dir, plan_of
):
    plan = plan_of(gold.gold_top_products(spark, awkward_dir))
    assert "EqualTo(event_type,purchase)" in plan
    assert (
        "ReadSchema: struct<event_type:string,product_id:string,category:string,price:double>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_filter_on_payload_field_does_not_reparse_payload(spark, awkward_dir, plan_of):
    events_df = messages.to_bronze(load(spark, awkward_dir, "topic_messages")).filter(
        "event_id IS NOT NULL"
    )
    assert plan_of(events_df).count('{"elements":[') == 1


def test_events_are_deduplicated_map_side_before_single_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(silver.silver_valid_prices(spark, awkward_dir))
    assert "row_number(), 1, Partial" in plan
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize(
    "query",
    [
        sessions.session_summary,
        sessions.session_funnel,
        sessions.user_visits,
        sessions.purchase_attribution,
    ],
)
def test_session_plans_stay_distributed_and_in_jvm(spark, awkward_dir, plan_of, query):
    plan = plan_of(query(spark, awkward_dir))
    assert not [
        node
        for node in ("Python", "Cartesian", "NestedLoop", "SinglePartition", "collect_")
        if node in plan
    ]
