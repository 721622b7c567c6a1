"""Gradient-boosted trees for yes/no targets on small tables of numeric features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Tree:
    """A complete binary tree: a feature and a cut per inner node, a value per leaf."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        rows = np.arange(len(x))
        for _ in range(int(np.log2(len(self.leaf)))):
            node = 2 * node + 1 + (x[rows, self.feature[node]] > self.cut[node])
        return self.leaf[node - len(self.feature)]


def _best_split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[int, float]:
    """The feature and cut whose two sides fit the gradients best; an infinite cut if none helps."""
    best, found = 1e-6, (0, np.inf)
    total, whole = slope.sum(), curve.sum()
    for f in range(x.shape[1]):
        order = np.argsort(x[:, f], kind="stable")
        value = x[order, f]
        g, h = np.cumsum(slope[order])[:-1], np.cumsum(curve[order])[:-1]
        gain = g**2 / (h + 1) + (total - g) ** 2 / (whole - h + 1) - total**2 / (whole + 1)
        gain[value[1:] == value[:-1]] = 0
        if len(gain) and gain.max() > best:
            at = int(gain.argmax())
            best, found = gain[at], (f, (value[at] + value[at + 1]) / 2)
    return found


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int) -> Tree:
    inner = 2**depth - 1
    tree = Tree(np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1))
    node = np.zeros(len(x), np.int64)
    for n in range(inner):
        rows = np.flatnonzero(node == n)
        if len(rows) > 1:
            tree.feature[n], tree.cut[n] = _best_split(x[rows], slope[rows], curve[rows])
        node[rows] = 2 * n + 1 + (x[rows, tree.feature[n]] > tree.cut[n])
    for leaf in range(inner + 1):
        rows = node == leaf + inner
        tree.leaf[leaf] = slope[rows].sum() / (curve[rows].sum() + 1)
    return tree


@dataclass
class BoostedTrees:
    """Sum of small trees on the log-odds scale."""

    start: float = 0.0
    rate: float = 0.2
    trees: list[Tree] = field(default_factory=list)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.start + self.rate * sum((t.predict(x) for t in self.trees), np.zeros(len(x))))

    @classmethod
    def fit(cls, x: np.ndarray, target: np.ndarray, trees: int = 40, depth: int = 3) -> BoostedTrees:
        share = float(np.clip(target.mean(), 1e-3, 1 - 1e-3))
        model = cls(start=float(np.log(share / (1 - share))))
        total = np.full(len(x), model.start)
        for _ in range(trees):
            p = _sigmoid(total)
            model.trees.append(_grow(x, target - p, p * (1 - p), depth))
            total += model.rate * model.trees[-1].predict(x)
        return model
