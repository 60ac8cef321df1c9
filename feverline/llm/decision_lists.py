"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold predicate: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features: Mapping):
        """Evaluate the predicate on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = Sequence[Condition]


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctive rules. The first match rejects an example; unmatched examples are kept."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def learn(
        cls,
        examples: Examples,
        is_bad: np.ndarray,
        min_precision: float = 0.7,
        min_covered: int = 2,
        max_attempts: int = 5,
        seed: int = 0,
    ) -> Self:
        """Learn rules one at a time to cover the examples flagged by ``is_bad``.

        Each rule is grown on two thirds of the uncovered examples and pruned on the rest. It is
        accepted if it covers at least ``min_covered`` bad examples per condition and reaches
        ``min_precision`` both on the pruning set and overall. Learning stops after
        ``max_attempts`` consecutive failures.
        """
        rng = np.random.default_rng(seed)
        rules = []
        uncovered = np.ones(len(is_bad), bool)
        failures = 0
        while failures < max_attempts and (is_bad & uncovered).sum() >= min_covered:
            prune_mask = uncovered & (rng.random(len(is_bad)) < 1 / 3)
            failures += 1
            if not (
                unpruned_rule := _grow_rule(examples, is_bad, uncovered & ~prune_mask)
            ):
                continue
            rule = _prune_rule(unpruned_rule, examples, is_bad, prune_mask)
            covered = uncovered & _covers(rule, examples)
            label_subsets = (is_bad[covered], is_bad[covered & prune_mask])
            is_precise = all(
                labels.sum() >= min_precision * len(labels) for labels in label_subsets
            )
            if is_precise and is_bad[covered].sum() >= min_covered * len(rule):
                rules.append(rule)
                uncovered, failures = uncovered & ~covered, 0
        return cls(tuple(rules))

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression that returns the first matching rule as a string, or null."""
        case_expr = when(lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(
                _covers(rule, features), " and ".join(map(str, rule))
            )
        return case_expr


def _covers(rule: Rule, features: Mapping):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _grow_rule(examples: Examples, is_bad: np.ndarray, covered: np.ndarray) -> Rule:
    """Add the highest-gain condition until no false positives remain or no gain is positive."""
    rule = []
    while is_bad[covered].any() and not is_bad[covered].all():
        splits = [
            split
            for feature, values in examples.items()
            for split in _find_best_splits(feature, values[covered], is_bad[covered])
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= 0:
            break
        rule.append(condition)
        covered = covered & condition.holds(examples)
    return tuple(rule)


def _find_best_splits(feature: str, values: np.ndarray, is_bad: np.ndarray):
    """Yield the FOIL gain, relative gap and condition of the best split in each direction."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return
    n_below = np.cumsum(np.bincount(value_indices))[:-1]
    n_bad_below = np.cumsum(np.bincount(value_indices, is_bad))[:-1]
    split_counts = {
        False: (n_bad_below, n_below),
        True: (is_bad.sum() - n_bad_below, len(is_bad) - n_below),
    }
    for above, (true_positives, n_covered) in split_counts.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / n_covered / is_bad.mean()
        )
        low, high = unique_values[gains.argmax() :][:2]
        relative_gap = (high - low) / (abs(high) + abs(low))
        threshold = min((low + high) / 2, np.nextafter(high, low))
        yield gains.max(), relative_gap, Condition(feature, above, float(threshold))


def _prune_rule(
    rule: Rule, examples: Examples, is_bad: np.ndarray, prune_mask: np.ndarray
) -> Rule:
    """Return the shortest rule prefix with the best Laplace-smoothed precision on the pruning set."""

    def smoothed_precision(prefix: Rule) -> float:
        covered_labels = is_bad[prune_mask & _covers(prefix, examples)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=smoothed_precision
    )
