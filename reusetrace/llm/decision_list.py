"""Threshold rules learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

Features = Mapping[str, np.ndarray]

_COMPARISONS = {">": operator.gt, "<=": operator.le}
_PRUNE_EVERY = 3


class Condition(NamedTuple):
    feature: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Sequence[Condition], features):
    """Return a mask of rows matching all conditions. Features are NumPy arrays or Spark columns."""
    masks = (
        _COMPARISONS[op](features[name], threshold) for name, op, threshold in rule
    )
    return reduce(operator.and_, masks)


def learn_rules(
    features: Features, is_target: np.ndarray, *, min_support: int, min_precision: float
) -> list[Rule]:
    """Learn rules for the target class, each from the examples not covered by earlier rules.

    Each rule is grown on two thirds of the remaining examples and pruned on the rest. It is
    accepted if it covers at least ``min_support`` positives with at least ``min_precision``.
    Otherwise, the positives it covers are discarded as noise. Single-class input yields no rules.
    """
    rules = []
    remaining = np.ones(len(is_target), bool)
    while (remaining & is_target).sum() >= max(min_support, 1):
        holdout = np.zeros_like(remaining)
        for class_mask in (remaining & is_target, remaining & ~is_target):
            holdout[np.flatnonzero(class_mask)[_PRUNE_EVERY - 1 :: _PRUNE_EVERY]] = True
        unpruned_rule = _grow_rule(features, is_target, remaining & ~holdout)
        if not unpruned_rule:
            break
        rule, holdout_precision = _prune_rule(
            unpruned_rule, features, is_target, holdout
        )
        if holdout_precision < 0.5:
            break
        covered = covers(rule, features) & remaining
        if (
            is_target[covered].sum() >= min_support
            and is_target[covered].mean() >= min_precision
        ):
            rules.append(rule)
            remaining &= ~covered
        else:
            remaining &= ~(covered & is_target)
    return rules


def _grow_rule(features: Features, is_target: np.ndarray, covered: np.ndarray) -> Rule:
    """Add the highest-gain condition until only positives are covered or no gain remains."""
    rule = ()
    while not is_target[covered].all():
        candidates = [
            candidate
            for name, values in features.items()
            for candidate in _best_conditions(name, values[covered], is_target[covered])
        ]
        gain, _, condition = max(candidates, default=(0, 0, None))
        if gain <= 0:
            break
        rule += (condition,)
        covered = covered & covers([condition], features)
    return rule


def _best_conditions(name: str, values: np.ndarray, is_target: np.ndarray):
    """Yield ``(FOIL gain, margin, condition)`` for a feature's best threshold in each direction.

    Thresholds are midpoints between adjacent values. The margin is the distance between those
    values, in standard deviations of the negative class. The gain is halved at zero margin, because
    unseen examples are likely to fall on the wrong side of the threshold.
    """
    order = np.argsort(values, kind="stable")
    negative_std = max(values[~is_target].std(), 1e-9)
    values = values[order]
    cum_positives = np.cumsum(is_target[order])
    splits = np.flatnonzero(values[1:] > values[:-1])
    if not len(splits):
        return
    margins = (values[splits + 1] - values[splits]) / negative_std
    sides = {
        "<=": (cum_positives[splits], splits + 1),
        ">": (cum_positives[-1] - cum_positives[splits], len(values) - splits - 1),
    }
    for comparison, (n_pos, size) in sides.items():
        gains = n_pos * np.log2(
            np.maximum(n_pos, 1) / size * len(values) / cum_positives[-1]
        )
        gains *= (margins + 1) / (margins + 2)
        best = gains.argmax()
        threshold = float(values[splits[best]] + values[splits[best] + 1]) / 2
        yield round(gains[best], 9), margins[best], Condition(
            name, comparison, threshold
        )


def _prune_rule(
    rule: Rule, features: Features, is_target: np.ndarray, holdout: np.ndarray
) -> tuple[Rule, float]:
    """Return the shortest rule prefix with the best smoothed holdout precision, and that score."""

    def smoothed_precision(prefix: Rule) -> float:
        labels = is_target[covers(prefix, features) & holdout]
        return (labels.sum() + 1) / (len(labels) + 2)

    best = max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=smoothed_precision
    )
    return best, smoothed_precision(best)
