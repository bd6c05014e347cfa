"""Graph algorithms built on iterative joins. Iterations are materialized to shared storage to truncate lineage."""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    when,
    xxhash64,
)

from tillhouse.functions.events import has
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Materializer, materialize

_HOPS_PER_ITERATION = 3
_CHECKPOINT_INTERVAL = 5


def connected_components(
    edges: DataFrame, chunk_edges: int = 500_000, store: Materializer = materialize
) -> DataFrame:
    """Label each ``node`` in the ``source``/``target`` edge list with its ``component``. Self-loops are ignored.

    Each iteration contracts the graph: tasks find local components within chunks of edges, each node takes the
    candidate representative with the lowest priority value across chunks, and only edges between different
    representatives are retained. Priorities are rehashed with a new seed each time, so even a long chain shrinks
    by a constant factor per iteration, until the remaining edges fit in one chunk.
    """
    labels = None
    edges = store(_to_undirected(edges))
    for seed in count():
        num_chunks = max(math.ceil(edges.count() / chunk_edges), 1)
        candidates = _representatives_by_chunk(
            edges.coalesce(num_chunks), seed, chunk_edges
        )
        mapping = store(
            candidates.groupBy("node").agg(
                min_by("component", "priority").alias("component")
            )
        )
        labels = (
            mapping if labels is None else store(_relabel(labels, "component", mapping))
        )
        if num_chunks == 1:
            return labels
        edges = store(
            _to_undirected(
                _relabel(_relabel(edges, "source", mapping), "target", mapping)
            )
        )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    ]
    return edges.filter(col("source") != col("target")).select(*endpoints).distinct()


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup(df, mapping.toDF(column, "_label"), [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _representatives_by_chunk(
    edges: DataFrame, seed: int, chunk_edges: int
) -> DataFrame:
    """Within each chunk of edges, map every node to the node with the lowest priority value in its component."""

    # These functions are nested so Spark serializes them by value and executors don't need this package installed.
    def contract_chunk(chunk: pa.Table) -> list[pa.RecordBatch]:
        encoded = (
            pa.chunked_array(chunk["source"].chunks + chunk["target"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        node_indices = encoded.indices.to_numpy()
        priority = np.empty(len(encoded.dictionary), np.int64)
        priority[node_indices] = np.concatenate(
            [chunk["source_priority"], chunk["target_priority"]]
        )
        priority_order = np.argsort(priority)
        left, right = np.argsort(priority_order)[node_indices].reshape(2, -1)
        parent = np.arange(len(priority))
        while (parent[left] != parent[right]).any():
            roots = parent[left], parent[right]
            np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        nodes = encoded.dictionary.take(priority_order)
        candidates = {
            "node": nodes,
            "component": nodes.take(parent),
            "priority": priority[priority_order][parent],
        }
        return pa.table(candidates).to_batches()

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else ()), batch]
            )
            while len(buffer) >= chunk_edges:
                yield from contract_chunk(buffer[:chunk_edges])
                buffer = buffer[chunk_edges:]
        if buffer:
            yield from contract_chunk(buffer)

    node_type = dict(edges.dtypes)["source"]
    prioritised = edges.withColumns(
        {f"{name}_priority": xxhash64(lit(seed), name) for name in edges.columns}
    )
    return prioritised.mapInArrow(
        contract_chunks, f"node {node_type}, component {node_type}, priority bigint"
    )


def depths_from_heads(edges: DataFrame, heads: DataFrame) -> DataFrame:
    """Compute the ``depth`` of each ``node`` reachable from a head node, using pointer jumping.

    ``edges`` must have at most one ``target`` per ``source`` and may contain cycles. Each row of ``heads`` has a
    ``node`` and a ``reach``, an upper bound on the number of nodes in its chain. Each iteration multiplies the
    distance an edge spans, so the number of iterations is logarithmic in the length of the longest chain.
    """
    # Rows with a null source are visited nodes; all other rows are edges spanning the current stride.
    state = heads.select(
        col("node").alias("target"), lit(0).cast("long").alias("depth"), "reach"
    ).unionByName(edges.select("source", "target"), allowMissingColumns=True)
    max_chain_length = heads.agg(F.max("reach")).first()[0] or 0
    stride = 1
    while stride < max_chain_length:
        state = _extend_chains(materialize(state), stride)
        stride *= _HOPS_PER_ITERATION + 1
    return (
        state.filter(has("depth"))
        .groupBy(col("target").alias("node"))
        .agg(F.min("depth").alias("depth"))
    )


def _extend_chains(state: DataFrame, stride: int) -> DataFrame:
    edges = state.filter(has("source")).select("source", "target")
    hop_cols = [f"stop_{hop}" for hop in range(_HOPS_PER_ITERATION + 1)]
    paths = state.withColumnRenamed("target", hop_cols[0])
    for hop in range(1, len(hop_cols)):
        # Finished paths reuse their last node as the join key to avoid skew on null keys.
        last_node = coalesce(*reversed(hop_cols[:hop]))
        paths = paths.join(
            edges.toDF("_from", hop_cols[hop]), last_node == col("_from"), "left"
        ).drop("_from")
    depth = col("depth") + col("hops").cast("long") * stride
    # For visited nodes, keep every hop with a depth below ``reach``; for edges, keep only the final hop.
    should_keep = when(has("source"), col("hops") == _HOPS_PER_ITERATION).otherwise(
        depth < col("reach")
    )
    return (
        paths.select(
            "source",
            "depth",
            "reach",
            posexplode(array(*hop_cols)).alias("hops", "target"),
        )
        .filter(has("target") & should_keep)
        .select("target", depth.alias("depth"), "reach", "source")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and ``weight``.

    Dangling nodes redistribute their score uniformly. All uniformly distributed mass is a multiple of one vector,
    so the scores are a weighted sum of random walks starting from that vector. Each step needs only a join and a
    sum, with no global aggregation between steps. The weights are derived afterwards from each walk's remaining mass.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transition_prob = (damping * col("weight") / col("total")).alias("share")
    transitions = materialize(
        lookup(edges, out_weights, ["source"]).select(
            "source", "target", transition_prob
        )
    )

    walk = nodes.select("node", lit(1.0).alias("mass"))
    checkpoints = []
    pending = [walk.withColumn("steps", lit(0))]
    for step in range(1, iterations + 1):
        walk = (
            lookup(transitions, walk.toDF("source", "mass"), ["source"])
            .groupBy(col("target").alias("node"))
            .agg(F.sum(col("mass") * col("share")).alias("mass"))
        )
        pending.append(walk.withColumn("steps", lit(step)))
        if step % _CHECKPOINT_INTERVAL == 0 or step == iterations:
            checkpoints.append(materialize(reduce(DataFrame.union, pending)))
            walk = checkpoints[-1].filter(col("steps") == step).drop("steps")
            pending = []

    walks = reduce(DataFrame.union, checkpoints + pending)
    mass_by_step = dict(walks.groupBy("steps").sum("mass").collect())
    weight = lit(_walk_weights(mass_by_step, iterations))[col("steps")]
    return walks.groupBy("node").agg(F.sum(weight * col("mass")).alias("score"))


def _walk_weights(mass_by_step: dict[int, float], iterations: int) -> list[float]:
    """Return a weight per walk length. Each iteration redistributes enough mass to restore the total to 1."""
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * mass_by_step.get(step, 0.0)
            for step, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated_mass) / mass_by_step.get(0, 1.0))
    return weights
