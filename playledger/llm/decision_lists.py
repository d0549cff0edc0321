"""Learn a decision list of threshold rules by sequential covering.

Each rule is grown by information gain on two thirds of the rows and pruned on the remaining third.
The rows it covers are removed before the next rule is learned. See Cohen, "Fast Effective Rule
Induction" (1995).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Table = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one statistic: ``>`` if ``above`` is set, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of names to arrays or Spark columns."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction (AND) of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features):
        """Evaluate the rule on a mapping of names to arrays or Spark columns."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE`` expression returning the first matching rule as a string, or else null."""
    if not rules:
        return F.lit(None).cast("string")
    case_expr = F.when(rules[0].holds(features), str(rules[0]))
    for rule in rules[1:]:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Table, labels: np.ndarray, confidence: float = 2.0
) -> list[Rule]:
    """Learn an ordered list of rules that match the positively labelled rows.

    Learning stops at the first rule with no positive majority on the holdout set, or whose margin
    over all covered rows is less than ``confidence`` standard deviations above chance.
    """
    rules = []
    while labels.any():
        rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
        holdout_mask = rank_in_class % 3 == 0
        conditions = _grow_rule(
            _filter_rows(features, ~holdout_mask), labels[~holdout_mask]
        )
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _filter_rows(features, holdout_mask), labels[holdout_mask]
        )
        covered = rule.holds(features)
        is_significant = _positive_margin(labels[covered]) >= confidence * np.sqrt(
            covered.sum()
        )
        if not is_significant or _positive_margin(labels[covered & holdout_mask]) <= 0:
            break
        rules.append(rule)
        features = _filter_rows(features, ~covered)
        labels = labels[~covered]
    return rules


def _filter_rows(features: Table, mask: np.ndarray) -> Table:
    return {name: values[mask] for name, values in features.items()}


def _positive_margin(labels: np.ndarray) -> int:
    """Return the number of positive labels minus the number of negative labels."""
    return 2 * np.count_nonzero(labels) - len(labels)


def _grow_rule(features: Table, labels: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until only positives remain or no split helps."""
    conditions = []
    while not labels.all():
        splits = [
            _best_split(name, above, values, labels)
            for name, values in features.items()
            for above in (True, False)
            if values.min() < values.max()
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, labels = _filter_rows(features, covered), labels[covered]
    return conditions


def _best_split(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition]:
    """Find the highest-gain split on one statistic.

    Returns the gain, the standardized width of the gap around the threshold, and the condition.
    """
    unique_values, inverse = np.unique(values, return_inverse=True)
    counts, positives = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, labels)
    )
    if above:
        counts = len(labels) - counts
        positives = labels.sum() - positives
    gains = positives * np.log2(np.maximum(positives, 1) / counts / labels.mean())
    low, high = unique_values[gains.argmax() :][:2]
    return (
        gains.max(),
        (high - low) / values.std(),
        Condition(name, above, _round_midpoint(low, high)),
    )


def _round_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    margin = (high - low) / 4
    return next(
        (value for value in candidates if low + margin < value < high - margin),
        float(low),
    )


def _prune_rule(
    conditions: list[Condition], features: Table, labels: np.ndarray
) -> Rule:
    """Prune a rule to the shortest prefix that maximizes the positive margin on the holdout set."""
    candidates = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    return max(
        candidates, key=lambda rule: _positive_margin(labels[rule.holds(features)])
    )
