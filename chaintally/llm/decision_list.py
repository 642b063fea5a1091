"""Learn an ordered list of threshold rules by sequential covering (after Cohen, "Fast Effective Rule Induction")."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Sample = Mapping[str, np.ndarray]

_GAIN_TOLERANCE = 0.02


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: `statistic > threshold` if `above`, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
    case_expr = None
    for rule in rules:
        predicate = reduce(
            and_, (condition.holds(F.col(condition.statistic)) for condition in rule)
        )
        case_expr = (F if case_expr is None else case_expr).when(
            predicate, " and ".join(map(str, rule))
        )
    return F.lit(None).cast("string") if case_expr is None else case_expr


def learn_rules(
    sample: Sample, is_positive: np.ndarray, min_precision: float = 0.9
) -> list[Rule]:
    """Learn rules that cover the positive rows of `sample` and return them in evaluation order.

    Each rule is grown on two thirds of the rows that no earlier rule covers, and pruned on the other third.
    It is accepted if it reaches `min_precision` and reduces the total description length, however low its
    recall. Otherwise the positives it was grown to cover are excluded, and learning continues on the
    remaining rows. No rules are returned unless the sample has both positive and negative rows.
    """
    rules = []
    uncovered = np.argsort(is_positive, kind="stable")
    remaining = uncovered
    while is_positive[remaining].any():
        in_prune_set = np.arange(len(remaining)) % 3 == 2
        grown_rule = _grow_rule(sample, is_positive, remaining[~in_prune_set])
        if (
            not grown_rule
            or not (
                is_true_positive := _coverage_mask(grown_rule, sample, remaining)
                & is_positive[remaining]
            ).any()
        ):
            break
        pruned_rule = _prune_rule(
            grown_rule, sample, is_positive, remaining[in_prune_set]
        )
        rule = tuple(
            {
                (condition.statistic, condition.above): condition
                for condition in pruned_rule
            }.values()
        )
        is_covered = _coverage_mask(rule, sample, uncovered)
        covered_labels = is_positive[uncovered[is_covered]]
        other_labels = is_positive[uncovered[~is_covered]]
        saved_bits = (
            _label_description_length(is_positive[uncovered])
            - _label_description_length(covered_labels)
            - _label_description_length(other_labels)
        )
        # Each condition encodes a statistic, a direction and a split point.
        rule_bits = len(rule) * math.log2(len(sample) * 2 * len(uncovered))
        if covered_labels.mean() >= min_precision and saved_bits > rule_bits:
            rules.append(rule)
            uncovered = uncovered[~is_covered]
            remaining = remaining[~_coverage_mask(rule, sample, remaining)]
        else:
            remaining = remaining[~is_true_positive]
    return rules


def _label_description_length(is_positive: np.ndarray) -> float:
    """Return the number of bits needed to encode the labels, given the number of positives."""
    return math.log2(math.comb(len(is_positive), int(is_positive.sum())))


def _coverage_mask(rule: Rule, sample: Sample, row_indices: np.ndarray) -> np.ndarray:
    return reduce(
        and_,
        (
            condition.holds(sample[condition.statistic][row_indices])
            for condition in rule
        ),
    )


def _grow_rule(
    sample: Sample, is_positive: np.ndarray, row_indices: np.ndarray
) -> Rule:
    """Greedily add the highest-gain condition until no negative row is covered or no condition has positive gain."""
    rule: Rule = ()
    while 0 < is_positive[row_indices].sum() < len(row_indices):
        candidates = [
            _find_best_threshold(
                statistic, above, values[row_indices], is_positive[row_indices]
            )
            for statistic, values in sample.items()
            for above in (True, False)
        ]
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        rule += (condition,)
        row_indices = row_indices[_coverage_mask(rule, sample, row_indices)]
    return rule


def _find_best_threshold(
    statistic: str, above: bool, values: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the best FOIL gain, the relative width of the near-optimal split range, and a condition at its midpoint.

    The midpoint leaves a margin on both sides, whereas the best split itself would overfit to the last outlier.
    """
    order = np.argsort(-values if above else values, kind="stable")
    sorted_values = values[order]
    splits = np.flatnonzero(sorted_values[1:] != sorted_values[:-1])
    if not len(splits):
        return 0.0, 0.0, None
    n_positives = np.cumsum(is_positive[order])[splits]
    gains = n_positives * (
        np.log2(np.maximum(n_positives, 1) / (splits + 1)) - np.log2(is_positive.mean())
    )
    near_optimal_splits = splits[
        gains >= gains.max() - _GAIN_TOLERANCE * abs(gains.max())
    ]
    start = sorted_values[near_optimal_splits[0]]
    end = sorted_values[near_optimal_splits[-1] + 1]
    return (
        float(gains.max()),
        abs(start - end) / values.std(),
        Condition(statistic, above, float(start + end) / 2),
    )


def _prune_rule(
    rule: Rule, sample: Sample, is_positive: np.ndarray, row_indices: np.ndarray
) -> Rule:
    """Return the shortest prefix of `rule` with the best smoothed precision on the given rows.

    The rule is returned unchanged if none of the rows is positive.
    """

    def smoothed_precision(prefix: Rule) -> float:
        covered_labels = is_positive[
            row_indices[_coverage_mask(prefix, sample, row_indices)]
        ]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    prefixes = (rule[:length] for length in range(1, len(rule) + 1))
    return (
        max(prefixes, key=smoothed_precision)
        if is_positive[row_indices].any()
        else rule
    )
