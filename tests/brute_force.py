"""Brute-force reference implementations of the graph algorithms and ROC AUC, for small test inputs."""

from collections import Counter
from collections.abc import Collection, Mapping

import pandas as pd


def page_rank(
    nodes: Collection,
    weights: Mapping[tuple, int],
    iterations: int,
    damping: float = 0.85,
) -> dict:
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if node not in out_weights) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores


def connected_components(edges: Collection[tuple]) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def roc_auc(probabilities: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (probabilities.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )
