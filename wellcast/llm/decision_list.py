"""Ordered threshold rules, learned by sequential covering and applied as one ``CASE WHEN``.

Each rule is grown on two thirds of the uncovered examples by FOIL's information gain and pruned on
the other third (Fürnkranz and Widmer, "Incremental reduced error pruning", 1994).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RULES = 20
MAX_CONDITIONS = 4
MIN_COVERED = 2

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    is_above: bool
    threshold: float

    def holds(self, features: Mapping[str, Column] | Examples) -> Column | np.ndarray:
        """Evaluate the condition on Spark columns or NumPy arrays."""
        value = features[self.feature]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects matching rows.

    ``covered`` counts the training examples that match this rule and no earlier one, and
    ``correct`` counts how many of those are labelled bad.
    """

    conditions: tuple[Condition, ...]
    covered: int = 0
    correct: int = 0

    def holds(self, features: Mapping[str, Column] | Examples) -> Column | np.ndarray:
        """Return whether all conditions hold."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. Rows that match no rule are accepted."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def learn(cls, examples: Examples, is_bad: np.ndarray) -> "DecisionList":
        """Learn rules that cover the bad examples, stopping once precision is 50% or lower."""
        rules = []
        while is_bad.any() and len(rules) < MAX_RULES:
            rank_in_class = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad))
            grow_mask = rank_in_class % 3 != 0
            if not (
                conditions := _grow_rule(
                    _subset(examples, grow_mask), is_bad[grow_mask]
                )
            ):
                break
            rule = _prune_rule(
                conditions, _subset(examples, ~grow_mask), is_bad[~grow_mask]
            )
            is_covered = rule.holds(examples)
            num_covered = int(is_covered.sum())
            num_correct = int(is_bad[is_covered].sum())
            holdout_labels = is_bad[is_covered & ~grow_mask]
            if (
                num_correct < MIN_COVERED
                or 2 * num_correct <= num_covered
                or 2 * holdout_labels.sum() < len(holdout_labels)
            ):
                break
            rules.append(Rule(rule.conditions, num_covered, num_correct))
            examples = _subset(examples, ~is_covered)
            is_bad = is_bad[~is_covered]
        return cls(tuple(rules))

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return the text of the first rule that rejects each row, or null if none does."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def _subset(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}


def _grow_rule(examples: Examples, is_bad: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until the rule covers only bad examples."""
    conditions = []
    while not is_bad.all() and len(conditions) < MAX_CONDITIONS:
        splits = [
            _find_best_split(name, values, is_bad, is_above)
            for name, values in examples.items()
            for is_above in (True, False)
        ]
        (gain, _), best_condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(best_condition)
        is_covered = best_condition.holds(examples)
        examples, is_bad = _subset(examples, is_covered), is_bad[is_covered]
    return conditions


def _find_best_split(
    feature: str, values: np.ndarray, is_bad: np.ndarray, is_above: bool
) -> tuple[tuple[float, float], Condition]:
    """Return the best split in the given direction, with its gain and a tie-breaking margin."""
    order = np.argsort(-values if is_above else values, kind="stable")
    values = values[order]
    bad_counts = np.cumsum(is_bad[order])[:-1]
    precision = np.maximum(bad_counts, 1) / np.arange(1, len(values))
    gains = np.where(
        values[:-1] != values[1:], bad_counts * np.log2(precision / is_bad.mean()), 0
    )
    best_index = gains.argmax()
    included = values[best_index]
    excluded = values[best_index + 1]
    margin = abs(included - excluded) / (abs(included) + abs(excluded) or 1)
    return (gains[best_index], margin), Condition(
        feature, is_above, float(included + excluded) / 2
    )


def _prune_rule(
    conditions: list[Condition], examples: Examples, is_bad: np.ndarray
) -> Rule:
    """Return the shortest rule prefix with the highest accuracy on the held-out examples."""
    prefixes = [Rule(tuple(conditions[:end])) for end in range(1, len(conditions) + 1)]
    return max(
        prefixes, key=lambda rule: np.where(is_bad, 1, -1)[rule.holds(examples)].sum()
    )
