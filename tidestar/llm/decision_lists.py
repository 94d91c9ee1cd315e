"""Decision lists: ordered, human-readable rules learned by sequential covering.

The learner follows IREP (Fürnkranz and Widmer, 1994) with the pruning metric of RIPPER (Cohen,
1995). Each rule is grown on two thirds of the examples and pruned on the remaining third. The
examples it covers are removed before the next rule is learned.
"""

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPARISONS = {">": operator.gt, "<=": operator.le}
_CONDITION_PATTERN = r"(\w+) (>|<=) (-?\d*\.?\d+(?:e[-+]?\d+)?)"
_REJECT, _KEEP = "reject if ", "otherwise keep"


class Condition(NamedTuple):
    statistic: str
    comparison: str
    threshold: float

    @classmethod
    def parse(cls, text: str) -> "Condition":
        if not (match := re.fullmatch(_CONDITION_PATTERN, text)):
            raise ValueError(f"not a valid condition: {text}")
        return cls(match[1], match[2], float(match[3]))

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold!r}"


Rule = Sequence[Condition]
Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. The first whose conditions all hold rejects a row; unmatched rows are kept."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse the output of ``str``, so that a list can be saved, edited by hand and reloaded."""
        lines = [" ".join(line.split()) for line in text.splitlines() if line.strip()]
        if lines[-1:] != [_KEEP] or not all(
            line.startswith(_REJECT) for line in lines[:-1]
        ):
            raise ValueError(
                f"a list has lines of '{_REJECT}...' and ends with '{_KEEP}'"
            )
        rules = (line.removeprefix(_REJECT).split(" AND ") for line in lines[:-1])
        return cls(tuple(tuple(map(Condition.parse, rule)) for rule in rules))

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression that returns the first matching rule's text, or null."""
        if not self.rules:
            return F.lit(None).cast("string")
        first, *rest = (
            (_rule_matches(rule, statistics), _format_rule(rule)) for rule in self.rules
        )
        return reduce(lambda acc, branch: acc.when(*branch), rest, F.when(*first))

    def __str__(self) -> str:
        return "\n".join(
            [*(_REJECT + _format_rule(rule) for rule in self.rules), _KEEP]
        )


def learn_decision_list(
    examples: Examples,
    is_bad: np.ndarray,
    *,
    min_support: int = 3,
    min_precision: float = 0.9,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that reject the examples flagged in ``is_bad``, given one array per statistic.

    Learning stops at the first rule that rejects fewer than ``min_support`` bad examples, or whose
    precision is below ``min_precision`` on either all remaining examples or the holdout set.
    Ties between conditions go to the statistic listed first.
    """
    rules = []
    remaining = np.random.default_rng(seed).permutation(len(is_bad))
    while is_bad[remaining].sum() >= min_support:
        by_class = remaining[np.argsort(~is_bad[remaining], kind="stable")]
        holdout = by_class[2::3]
        unpruned_rule = _grow_rule(examples, is_bad, np.setdiff1d(remaining, holdout))
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, examples, is_bad, holdout)
        covered = _rule_matches(rule, examples)
        labels = is_bad[remaining[covered[remaining]]]
        holdout_labels = is_bad[holdout[covered[holdout]]]
        if labels.sum() < min_support or not holdout_labels.any():
            break
        if min(labels.mean(), holdout_labels.mean()) < min_precision:
            break
        rules.append(tuple(rule))
        remaining = remaining[~covered[remaining]]
    return DecisionList(tuple(rules))


def _format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))


def _rule_matches(rule: Rule, values: Mapping):
    """Evaluate the conjunction of the rule's conditions on NumPy arrays or Spark columns."""
    predicates = (
        _COMPARISONS[op](values[name], threshold) for name, op, threshold in rule
    )
    return reduce(operator.and_, predicates)


def _grow_rule(examples: Examples, is_bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Greedily add conditions until no good example is covered or no split has positive gain."""
    rule = []
    while is_bad[rows].any() and not is_bad[rows].all():
        splits = [
            _best_split(name, values[rows], is_bad[rows])
            for name, values in examples.items()
        ]
        gain, condition = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        rule.append(condition)
        rows = rows[_rule_matches([condition], examples)[rows]]
    return rule


def _best_split(
    name: str, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the highest FOIL gain and the condition that achieves it.

    FOIL gain is the number of bad examples covered times the increase in log2 precision.
    """
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, None
    n_below = np.bincount(inverse).cumsum()[:-1]
    n_bad_below = np.bincount(inverse, weights=is_bad).cumsum()[:-1]
    n_covered = np.stack([len(is_bad) - n_below, n_below])
    true_positives = np.stack([is_bad.sum() - n_bad_below, n_bad_below])
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / n_covered / is_bad.mean()
    )
    op_idx, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    threshold = _round_between(
        float(unique_values[split_idx]), float(unique_values[split_idx + 1])
    )
    return gains[op_idx, split_idx], Condition(
        name, list(_COMPARISONS)[op_idx], threshold
    )


def _round_between(low: float, high: float) -> float:
    """Return a value in ``[low, high)`` near the midpoint, with few significant digits."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    candidates = (
        x for x in rounded if abs(x - midpoint) < (high - low) / 4 and x < high
    )
    return next(candidates, low)


def _prune_rule(
    rule: Rule, examples: Examples, is_bad: np.ndarray, holdout: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule with the best score on the ``holdout`` rows."""

    def score_prefix(prefix: Rule) -> float:
        labels = is_bad[holdout[_rule_matches(prefix, examples)[holdout]]]
        return 2 * labels.mean() - 1 if len(labels) else -1.0

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
