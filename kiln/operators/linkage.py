"""Probabilistic record linkage: which records mean the same thing, despite typing errors.

Pairs of records are compared field by field, each comparison giving a level of
agreement. How often each level occurs among unrelated records is counted on random
pairs. How often it occurs among records of one thing is learned by expectation
maximisation on the candidate pairs, without any labelled examples. Both together
give the probability that a pair belongs together.

All of it works on counts per pattern of levels, a handful of rows however many
pairs there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = 4


def closeness(a: str, b: str) -> Column:
    """0 for equal texts, 1 for one typing error on each side, 2 for a fifth of the letters, else 3."""
    fifth = F.greatest(F.length(a), F.length(b)) / 5
    near = F.levenshtein(F.col(a), F.col(b), 4)  # -1 if more than 4 edits lie between them
    far = F.levenshtein(F.col(a), F.col(b))
    small = F.greatest(F.length(a), F.length(b)) <= 100  # beyond that, only few edits are worth the time
    return (
        F.when(F.col(a) == F.col(b), 0)
        .when((near >= 0) & (near <= F.greatest(F.lit(2), F.least(F.lit(4), fifth))), 1)
        .when(small & (far <= fifth), 2)
        .otherwise(3)
    )


def pattern_counts(pairs: DataFrame, fields: list[str]) -> dict[tuple[int, ...], int]:
    """How many pairs have each pattern of levels."""
    return {tuple(r)[:-1]: r["count"] for r in pairs.groupBy(*fields).count().collect()}


def match_probabilities(
    candidates: dict[tuple[int, ...], int], unrelated: dict[tuple[int, ...], int], rounds: int = 100
) -> dict[tuple[int, ...], float]:
    """Per pattern of the candidate pairs, the probability that such a pair belongs together."""
    if not candidates:
        return {}
    patterns = np.array(list(candidates))
    count = np.array(list(candidates.values()), float)
    fields = range(patterns.shape[1])
    apart = np.ones((len(fields), LEVELS)) * 1e-3  # no level is impossible
    for pattern, n in unrelated.items():
        for field, level in enumerate(pattern):
            apart[field, level] += n
    apart /= apart.sum(axis=1, keepdims=True)
    # To begin with, things that belong together mostly agree.
    together = np.tile(np.array([0.4, 0.4, 0.15, 0.05]), (len(fields), 1))
    share = 0.5
    for _ in range(rounds):
        same = share * np.prod([together[f, patterns[:, f]] for f in fields], axis=0)
        other = (1 - share) * np.prod([apart[f, patterns[:, f]] for f in fields], axis=0)
        likely = same / (same + other)
        share = float(np.clip((likely * count).sum() / count.sum(), 1e-6, 1 - 1e-6))
        for f in fields:
            together[f] = np.bincount(patterns[:, f], likely * count, LEVELS) + 0.01
        together /= together.sum(axis=1, keepdims=True)
    return dict(zip(candidates, likely.tolist()))
