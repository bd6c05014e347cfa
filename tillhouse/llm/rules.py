"""Sparse rule ensembles (Friedman and Popescu 2008): tree paths as rules, weighted by lasso logistic regression."""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from tillhouse.llm.arrays import sigmoid

Features = dict[str, np.ndarray]

_LEARNING_RATE = 0.1
_ROWS_PER_TREE = 4000
_LASSO_STEPS = 1500


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Column | Features) -> Column | np.ndarray:
        """Evaluate the condition on either a struct column or a mapping of arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log-odds for label 1 are ``intercept`` plus the weights of all matching ``rules``."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a single column expression over the ``features`` struct."""
        contributions = (
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.rules
        )
        return 1 / (1 + exp(-sum(contributions, lit(self.intercept))))

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rules(
    features: Features, labels: np.ndarray, trees: int, depth: int, penalty: float
) -> RuleEnsemble:
    """Fit boosted ``trees``, turn the path to each node into a candidate rule, and select rules with the lasso."""
    num_positives = labels.sum()
    if num_positives in (0, len(labels)):
        return RuleEnsemble(
            float(np.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5)))
        )
    # Deduplicate rules that split the rows identically, keeping the shortest.
    rules_by_split: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_candidate_rules(features, labels, trees, depth), key=len
    ):
        mask = _evaluate_rule(rule, features)
        rules_by_split.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    rules = list(rules_by_split.values())
    intercept, *weights = _fit_lasso(
        [np.ones(len(labels), bool), *(_evaluate_rule(r, features) for r in rules)],
        labels,
        penalty,
    )
    weighted_rules = sorted(zip(rules, weights), key=lambda pair: -abs(pair[1]))
    return RuleEnsemble(
        intercept, tuple((rule, weight) for rule, weight in weighted_rules if weight)
    )


def _evaluate_rule(rule: Rule, features: Column | Features) -> Column | np.ndarray:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _generate_candidate_rules(
    features: Features, labels: np.ndarray, trees: int, depth: int
) -> Iterator[Rule]:
    """Fit each tree to the residuals and yield its paths, subsampling rows and features to diversify the rules."""
    rng = np.random.default_rng(0)
    residuals = labels - labels.mean()
    for _ in range(trees):
        sample_idx = rng.integers(len(labels), size=min(len(labels), _ROWS_PER_TREE))
        feature_names = rng.choice(
            list(features), (len(features) + 1) // 2, replace=False
        ).tolist()
        paths = list(
            _grow_tree(
                {name: features[name][sample_idx] for name in feature_names},
                residuals[sample_idx],
                (),
                depth,
            )
        )
        for leaf in set(paths) - {path[:-1] for path in paths}:
            mask = _evaluate_rule(leaf, features)
            residuals[mask] -= _LEARNING_RATE * residuals[mask].mean()
        yield from paths


def _grow_tree(
    features: Features, targets: np.ndarray, path: Rule, depth: int
) -> Iterator[Rule]:
    if len(path) == depth or len(targets) < 2:
        return
    gain, threshold, name = max(
        (*_best_split(values, targets), name) for name, values in features.items()
    )
    for above in (False, True) if gain > 1e-9 else ():
        condition = Condition(name, above, threshold)
        mask = condition.holds(features)
        yield (*path, condition)
        yield from _grow_tree(
            {key: v[mask] for key, v in features.items()},
            targets[mask],
            (*path, condition),
            depth,
        )


def _best_split(values: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Return the best split's reduction in squared error and its threshold, the midpoint of two adjacent values."""
    order = np.argsort(values)
    values, left_counts = values[order], np.arange(1, len(values))
    gains = (
        np.cumsum(targets[order] - targets.mean())[:-1] ** 2
        * len(values)
        / (left_counts * left_counts[::-1])
    )
    gains[values[1:] == values[:-1]] = 0
    best_idx = gains.argmax()
    return float(gains[best_idx]), float(values[best_idx : best_idx + 2].mean())


def _fit_lasso(
    columns: Sequence[np.ndarray], labels: np.ndarray, penalty: float
) -> list[float]:
    """Fit L1 logistic regression by accelerated proximal gradient. The first column is the unpenalised intercept."""
    table = np.column_stack([*columns, labels == 1])
    _, unique_idx, counts = np.unique(
        np.packbits(table, axis=1), axis=0, return_index=True, return_counts=True
    )
    design = np.float32(table[unique_idx, :-1])
    targets = table[unique_idx, -1]
    sample_weights = np.float32(counts / len(labels))
    means = np.append(0, sample_weights @ design[:, 1:]).astype(np.float32)
    design -= means
    step_size = (
        4 / np.linalg.eigvalsh(design.T @ (design * sample_weights[:, None]))[-1]
    )
    shrinkage = np.float32(step_size * penalty * (np.arange(len(columns)) > 0))
    weights = lookahead = np.zeros(len(columns), np.float32)
    for iteration in range(_LASSO_STEPS):
        updated = lookahead - step_size * (
            sample_weights * (sigmoid(design @ lookahead) - targets) @ design
        )
        thresholded = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    return [float(weights[0] - weights @ means), *weights[1:].tolist()]
