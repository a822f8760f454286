"""Decision lists learned by sequential covering, with rules grown and pruned as in RIPPER (Cohen, 1995)."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Statistics = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Statistics) -> np.ndarray | Column:
        return (
            features[self.statistic] > self.threshold
            if self.above
            else features[self.statistic] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions.

    ``hits`` and ``errors`` count its true and false positives among examples not covered by earlier rules.
    """

    conditions: tuple[Condition, ...]
    hits: int
    errors: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that predict the positive class. Rows matching no rule are classified as negative."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def learn(
        cls,
        features: Mapping[str, np.ndarray],
        labels: np.ndarray,
        min_precision: float = 0.7,
        min_support: float = 0.002,
    ) -> Self:
        """Learn rules one at a time, growing each on two thirds of the uncovered examples and pruning on the rest.

        Training stops at the first rule that has a smoothed precision below ``min_precision``, more false than
        true positives on the pruning set, or true positives making up less than ``min_support`` of all examples.
        """
        rules, uncovered = [], np.ones(len(labels), bool)
        prune_mask = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        while unpruned := _grow_rule(features, labels, uncovered & ~prune_mask):
            conditions = _prune_rule(unpruned, features, labels, uncovered & prune_mask)
            covered = uncovered & _evaluate_conjunction(conditions, features)
            tp, fp = _count_coverage(labels, covered)
            is_precise = (tp + 1) / (tp + fp + 2) >= min_precision
            if (
                not is_precise
                or tp < min_support * len(labels)
                or operator.lt(*_count_coverage(labels, covered & prune_mask))
            ):
                break
            rules.append(Rule(conditions, tp, fp))
            uncovered &= ~covered
        return cls(tuple(rules))

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE WHEN`` expression returning the text of the first matching rule, or null if none match."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _evaluate_conjunction(rule.conditions, features), str(rule)
            )
        return case_expr


def _evaluate_conjunction(
    conditions: Sequence[Condition], features: Statistics
) -> np.ndarray | Column:
    return reduce(
        operator.and_, (condition.holds(features) for condition in conditions)
    )


def _count_coverage(labels: np.ndarray, mask: np.ndarray) -> tuple[int, int]:
    return int((labels & mask).sum()), int((~labels & mask).sum())


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray, mask: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add conditions until the rule covers a single class or no condition has positive gain.

    Rule length is limited only by subsequent pruning.
    """
    conditions: list[Condition] = []
    while all(_count_coverage(labels, mask)):
        best = _find_best_condition(
            {name: values[mask] for name, values in features.items()}, labels[mask]
        )
        if best is None:
            break
        conditions.append(best)
        mask = mask & best.holds(features)
    return tuple(conditions)


def _find_best_condition(
    features: Mapping[str, np.ndarray], labels: np.ndarray
) -> Condition | None:
    """Find the split with the highest FOIL gain, breaking ties by the widest gap in standard deviations."""
    best, best_score = None, (1e-9, 0.0)
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        splits = np.flatnonzero(sorted_values[1:] > sorted_values[:-1]) + 1
        tp_below = np.cumsum(labels[order])[splits - 1]
        sides = (
            {
                False: (tp_below, splits),
                True: (labels.sum() - tp_below, len(labels) - splits),
            }
            if len(splits)
            else {}
        )
        for above, (tp, n_covered) in sides.items():
            gains = tp * np.log(np.maximum(tp, 1) / n_covered / labels.mean())
            low = sorted_values[splits[gains.argmax()] - 1]
            high = sorted_values[splits[gains.argmax()]]
            if (score := (gains.max(), (high - low) / values.std())) > best_score:
                best = Condition(name, above, _rounded_midpoint(low, high))
                best_score = score
    return best


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    midpoint = float(low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    mask: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest rule prefix that maximizes true positives minus false positives on the pruning set."""
    prefixes = [conditions[:length] for length in range(1, len(conditions) + 1)]
    return max(
        prefixes,
        key=lambda prefix: operator.sub(
            *_count_coverage(labels, mask & _evaluate_conjunction(prefix, features))
        ),
    )
