"""A small random forest (Breiman, 2001) that is evaluated as a single SQL expression."""

import math
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal tree node. A leaf is a float: the fraction of its examples that are positive."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


Forest = list[Split | float]


def fit_forest(
    features: np.ndarray, labels: np.ndarray, *, trees: int, max_depth: int, seed: int
) -> Forest:
    """Fit each tree on a bootstrap sample, choosing each split from a random feature subset."""
    rng = np.random.default_rng(seed)
    max_features = math.ceil(math.sqrt(features.shape[1]))

    def grow_tree(rows: np.ndarray, depth: int) -> Split | float:
        x, y = features[rows], labels[rows]
        non_constant = np.flatnonzero(x.min(axis=0) < x.max(axis=0))
        if depth == max_depth or y.min() == y.max() or not len(non_constant):
            return float(y.mean())
        candidates = rng.permutation(non_constant)[:max_features].tolist()
        _, threshold, feature = min(
            (*_find_best_split(x[:, i], y), i) for i in candidates
        )
        is_low = x[:, feature] <= threshold
        return Split(
            feature,
            threshold,
            grow_tree(rows[is_low], depth + 1),
            grow_tree(rows[~is_low], depth + 1),
        )

    return [
        grow_tree(rng.integers(len(labels), size=len(labels)), 0) for _ in range(trees)
    ]


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the minimum Gini impurity and the threshold that achieves it."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    splits = np.flatnonzero(values[1:] > values[:-1])
    sides = (cum_positives[splits], splits + 1), (
        cum_positives[-1] - cum_positives[splits],
        len(values) - splits - 1,
    )
    impurity = sum(n_pos * (size - n_pos) / size for n_pos, size in sides)
    best = splits[impurity.argmin()]
    return impurity.min(), float(values[best] + values[best + 1]) / 2


def forest_sql(forest: Forest, features_col: str) -> str:
    """Build a SQL expression for the mean tree prediction on the array column ``features_col``."""

    def tree_to_sql(node: Split | float) -> str:
        if not isinstance(node, Split):
            return f"{node!r}D"
        condition = f"{features_col}[{node.feature}] <= {node.threshold!r}D"
        return f"IF({condition}, {tree_to_sql(node.low)}, {tree_to_sql(node.high)})"

    return f"({' + '.join(map(tree_to_sql, forest))}) / {len(forest)}"
