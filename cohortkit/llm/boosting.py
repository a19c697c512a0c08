"""Gradient-boosted regression trees for a yes-or-no question, on small tables of whole numbers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A tree of full depth: node i has the children 2i + 1 and 2i + 2; ``value`` belongs to the leaves."""

    feature: np.ndarray
    above: np.ndarray  # greater values go right
    value: np.ndarray


def leaves(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """The value that each row gets."""
    node = np.zeros(len(rows), np.int64)
    while len(rows) and node[0] < len(tree.feature):
        node = 2 * node + 1 + (rows[np.arange(len(rows)), tree.feature[node]] > tree.above[node])
    return tree.value[node - len(tree.feature)]


def grow(rows: np.ndarray, slope: np.ndarray, weight: np.ndarray, depth: int, penalty: float) -> Tree:
    """Split where the second-order gain is greatest; ``slope`` and ``weight`` are the loss's derivatives."""
    inner = 2 ** depth - 1
    feature, above = np.zeros(inner, np.int64), np.full(inner, np.iinfo(np.int64).max)
    node = np.zeros(len(rows), np.int64)
    for i in range(inner):
        own = np.flatnonzero(node == i)
        best = 1e-9
        total, heavy = slope[own].sum(), weight[own].sum()
        for f in range(rows.shape[1]) if len(own) > 1 else ():
            values, at = np.unique(rows[own, f], return_inverse=True)
            left = np.cumsum(np.bincount(at, slope[own]))[:-1]
            light = np.cumsum(np.bincount(at, weight[own]))[:-1]
            if not len(left):
                continue
            gain = (left ** 2 / (light + penalty) + (total - left) ** 2 / (heavy - light + penalty)
                    - total ** 2 / (heavy + penalty))
            if gain.max() > best:
                best, feature[i], above[i] = gain.max(), f, values[gain.argmax()]
        node[own] = 2 * i + 1 + (rows[own, feature[i]] > above[i])
    leaf = node - inner
    value = -np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + penalty)
    return Tree(feature, above, value)


class BoostedTrees:
    """Trees that add up to the log-odds of a yes."""

    def __init__(self, rows: np.ndarray, yes: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, penalty: float = 1.0):
        self.rate = rate
        self.trees: list[Tree] = []
        odds = np.zeros(len(rows))
        for _ in range(trees):
            p = 1 / (1 + np.exp(-odds))
            self.trees.append(grow(rows, p - yes, p * (1 - p), depth, penalty))
            odds += rate * leaves(self.trees[-1], rows)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return self.rate * sum((leaves(t, rows) for t in self.trees), np.zeros(len(rows)))
