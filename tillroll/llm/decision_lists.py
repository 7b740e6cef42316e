"""Ordered threshold rules learned by sequential covering.

A rule is a conjunction of ``feature <= value`` or ``feature > value``
conditions that picks out positive rows.  The learner grows one rule at a time
by information gain, prunes it on rows it was not grown on, removes the rows it
covers, and goes on with the rest.  The rules read as plain text and run as one
Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    value: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.feature] > self.value if self.above else table[self.feature] <= self.value

    def column(self) -> Column:
        return F.col(self.feature) > F.lit(self.value) if self.above else F.col(self.feature) <= F.lit(self.value)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.6g}"


Rule = tuple[Condition, ...]


def covered(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    mask = np.ones(n, bool)
    for condition in rule:
        mask &= condition.holds(table)
    return mask


def _precision(rule: Rule, table: dict, positive: np.ndarray) -> float:
    """Share of positives among covered rows, drawn towards one half when the rule covers few rows."""
    mask = covered(rule, table, len(positive))
    return (positive[mask].sum() + 1) / (mask.sum() + 2)


def _grow(table: dict, positive: np.ndarray, max_conditions: int, n_cuts: int) -> Rule:
    rule: Rule = ()
    mask = np.ones(len(positive), bool)
    while len(rule) < max_conditions and positive[mask].sum() < mask.sum():
        p0, n0 = positive[mask].sum(), mask.sum()
        best, gain = None, 1e-9
        for feature, values in table.items():
            for value in np.unique(np.quantile(values[mask], np.linspace(0, 1, n_cuts))):
                for above in (True, False):
                    condition = Condition(feature, above, float(value))
                    picked = mask & condition.holds(table)
                    p, n = positive[picked].sum(), picked.sum()
                    if p and n < n0:
                        g = p * (np.log2(p / n) - np.log2(p0 / n0))
                        if g > gain:
                            best, gain = condition, g
        if best is None:
            break
        rule += (best,)
        mask &= best.holds(table)
    return rule


def _prune(rule: Rule, table: dict, positive: np.ndarray) -> Rule:
    """The shortest beginning of ``rule`` that is as precise on these rows as any other beginning."""
    return max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (_precision(r, table, positive), -len(r)))


def _centre(rule: Rule, table: dict, positive: np.ndarray) -> Rule:
    """Move each threshold halfway towards the positives it covers, so that near-clean rows are left alone."""
    mask = covered(rule, table, len(positive)) & positive
    return tuple(
        Condition(c.feature, c.above, float(c.value + np.quantile(table[c.feature][mask], 0.05 if c.above else 0.95)) / 2)
        for c in rule
    )


def learn(
    table: dict[str, np.ndarray],
    positive: np.ndarray,
    min_precision: float = 0.9,
    max_rules: int = 12,
    max_conditions: int = 4,
    n_cuts: int = 33,
    seed: int = 7,
) -> list[Rule]:
    """Rules for the positive rows, in order; none where no rule reaches ``min_precision`` on the pruning rows."""
    rules: list[Rule] = []
    order = np.random.default_rng(seed).permutation(len(positive))
    table = {k: np.asarray(v, float)[order] for k, v in table.items()}
    positive = np.asarray(positive, bool)[order]
    while len(rules) < max_rules and positive.sum() >= 3:
        to_prune = np.arange(len(positive)) % 3 == 0
        part = lambda rows: ({k: v[rows] for k, v in table.items()}, positive[rows])
        rule = _grow(*part(~to_prune), max_conditions, n_cuts)
        if not rule:
            break
        rule = _prune(rule, *part(to_prune))
        if min(_precision(rule, *part(to_prune)), _precision(rule, table, positive)) < min_precision:
            break
        rule = _centre(rule, table, positive)
        rules.append(rule)
        rest = ~covered(rule, table, len(positive))
        table, positive = part(rest)
    return rules


def first_match(rules: list[Rule]) -> Column:
    """Number of the first rule that holds, from 1; 0 where none does."""
    chain = None
    for k, rule in enumerate(rules, 1):
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        chain = F.when(holds, F.lit(k)) if chain is None else chain.when(holds, F.lit(k))
    return F.lit(0) if chain is None else chain.otherwise(F.lit(0))
