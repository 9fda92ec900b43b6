"""Decision lists learned by sequential covering, after Cohen's "Fast Effective Rule Induction".

Each rule is grown on two thirds of the examples that no earlier rule covers, pruned on the other
third, and kept if it is right more often than wrong. The list becomes one CASE expression.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Examples = Mapping[str, np.ndarray]

_COMPARISONS = {"<=": operator.le, ">": operator.gt}


class Condition(NamedTuple):
    statistic: str
    comparison: str
    threshold: float

    def holds(self, value):
        """The test on an array of values or on a column."""
        return _COMPARISONS[self.comparison](value, self.threshold)

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _coverage_mask(rule: Rule, examples: Examples) -> np.ndarray:
    return np.logical_and.reduce(
        [test.holds(examples[test.statistic]) for test in rule]
    )


def _best_condition(
    examples: Examples, positive: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """The threshold with the greatest FOIL gain on the rows; the widest gap wins a tie."""
    best, best_merit = None, (1e-9, 0.0)
    hits = positive[rows]
    for name, column in examples.items():
        values, place = np.unique(column[rows], return_inverse=True)
        if len(values) < 2:
            continue
        below = np.cumsum([np.bincount(place, hits), np.bincount(place)], axis=1)
        sides = {"<=": below[:, :-1], ">": below[:, -1:] - below[:, :-1]}
        for comparison, (right, covered) in sides.items():
            gains = right * np.log(np.maximum(right, 1) / covered / hits.mean())
            cut = gains.argmax()
            merit = gains[cut], (values[cut + 1] - values[cut]) / column.std()
            if merit > best_merit:
                middle = float(values[cut] + values[cut + 1]) / 2
                best = Condition(name, comparison, middle)
                best_merit = merit
    return best


def _grow_rule(
    examples: Examples, positive: np.ndarray, rows: np.ndarray, longest: int
) -> Rule:
    rule: Rule = ()
    while len(rule) < longest and positive[rows].any():
        condition = _best_condition(examples, positive, rows)
        if condition is None:
            break
        rule += (condition,)
        rows = rows & _coverage_mask(rule, examples)
    return rule


def _score_rule(
    rule: Rule, examples: Examples, positive: np.ndarray, rows: np.ndarray
) -> int:
    """By how many the rule's right verdicts on the rows outnumber its wrong ones."""
    covered = positive[rows & _coverage_mask(rule, examples)]
    return 2 * covered.sum() - len(covered)


def learn_rules(
    examples: Examples,
    positive: np.ndarray,
    max_rules: int = 20,
    max_conditions: int = 4,
) -> list[Rule]:
    """Ordered rules for the positive class. The examples must come in random order."""
    rules: list[Rule] = []
    left = np.ones(len(positive), bool)
    while len(rules) < max_rules:
        rank_in_class = np.where(
            positive, np.cumsum(left & positive), np.cumsum(left & ~positive)
        )
        pruning = left & (rank_in_class % 3 == 0)
        grown = _grow_rule(examples, positive, left & ~pruning, max_conditions)
        starts = [grown[:size] for size in range(1, len(grown) + 1)]
        worths = [_score_rule(start, examples, positive, pruning) for start in starts]
        if max(worths, default=0) <= 0:
            break
        rules.append(starts[np.argmax(worths)])
        left &= ~_coverage_mask(rules[-1], examples)
    return rules


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """The wording of the first rule that holds for a row, or null."""
    verdict = when(lit(False), "")
    for rule in rules:
        holds = reduce(
            operator.and_, (test.holds(col(test.statistic)) for test in rule)
        )
        verdict = verdict.when(holds, " and ".join(map(str, rule)))
    return verdict
