"""Decision lists learned by sequential covering (Cohen, "Fast Effective Rule Induction", 1995)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Threshold:
    """A threshold condition on one feature. Works on both NumPy arrays and Spark columns."""

    statistic: str
    above: bool
    value: float

    def __call__(self, features):
        values = features[self.statistic]
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of threshold conditions."""

    tests: tuple[Threshold, ...]

    def __call__(self, features):
        return reduce(and_, (condition(features) for condition in self.tests))

    def __str__(self) -> str:
        return " AND ".join(map(str, self.tests))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules for flagging rows. Rows that match no rule are not flagged."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a single CASE expression that returns the text of the first matching rule, or null."""
        case = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case = case.when(rule(features), str(rule))
        return case


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules one at a time to cover the rows with positive ``labels``. Rows must be in random order.

    Each rule is grown by information gain on two thirds of the uncovered rows and pruned on the remaining third.
    Training stops at the first rule that has precision below ``min_precision``, covers fewer than ``min_support``
    positive rows, or takes more bits to encode than it saves on the labels, which indicates label noise.
    Ties in gain between conditions are broken by the widest margin between values, then by feature order.
    """
    rules: list[Rule] = []
    uncovered = np.argsort(~labels, kind="stable")
    bits_per_condition = np.log2(2 * len(features) * max(len(labels), 1))
    while labels[uncovered].any():
        is_holdout = np.arange(len(uncovered)) % 3 == 2
        grow_indices = uncovered[~is_holdout]
        prune_indices = uncovered[is_holdout]
        conditions = _grow_rule(
            _take_rows(features, grow_indices), labels[grow_indices]
        )
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _take_rows(features, prune_indices), labels[prune_indices]
        )
        covered = rule(_take_rows(features, uncovered))
        covered_labels, holdout_labels = (
            labels[uncovered[covered]],
            labels[uncovered[covered & is_holdout]],
        )
        meets_precision = all(
            subset.sum() >= min_precision * len(subset)
            for subset in (covered_labels, holdout_labels)
        )
        # Halve the description length of the conditions, as in the paper, because the features are partly redundant.
        meets_mdl = (
            -covered_labels.sum() * np.log2(labels.mean())
            > len(rule.tests) * bits_per_condition / 2
        )
        if covered_labels.sum() < min_support or not meets_precision or not meets_mdl:
            break
        rules.append(rule)
        uncovered = uncovered[~covered]
    return DecisionList(tuple(rules))


def _take_rows(
    features: Mapping[str, np.ndarray], indices: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[indices] for name, values in features.items()}


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray
) -> list[Threshold]:
    """Greedily add the best condition until only positive rows remain or no split has positive gain."""
    conditions: list[Threshold] = []
    while not labels.all():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values, labels)
        ]
        if not splits:
            break
        conditions.append(max(splits, key=lambda split: split[:2])[2])
        mask = conditions[-1](features)
        features, labels = _take_rows(features, mask), labels[mask]
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Threshold]]:
    """Return (gain, relative margin, condition) for the best midpoint split in each direction."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    cum_rows = np.cumsum(np.bincount(inverse))[:-1]
    cum_positives = np.cumsum(np.bincount(inverse, labels))[:-1]
    splits = []
    for above, n_rows, n_positives in (
        (True, len(values) - cum_rows, labels.sum() - cum_positives),
        (False, cum_rows, cum_positives),
    ):
        gains = n_positives * np.log2(
            np.maximum(n_positives, 1) / n_rows / labels.mean()
        )
        if gains.max(initial=0) > 1e-9:
            low, high = unique_values[gains.argmax() : gains.argmax() + 2]
            splits.append(
                (
                    gains.max(),
                    (high - low) / values.std(),
                    Threshold(name, above, float((low + high) / 2)),
                )
            )
    return splits


def _prune_rule(
    conditions: list[Threshold], features: Mapping[str, np.ndarray], labels: np.ndarray
) -> Rule:
    """Keep the prefix of ``conditions`` with the best Laplace-smoothed holdout precision; ties go to the shorter rule."""

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = labels[rule(features)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=smoothed_precision,
    )
