"""Gradient-boosted trees and isotonic calibration for small training tables.

Trees split integer features (counts, flags, or values cut into bins) and are
grown on weighted rows, so a row can stand for many equal examples. The
training table lives on one machine: callers pass a bounded sample or
aggregated rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A full binary tree in heap order: ``value <= cut`` goes left."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        node = np.zeros(len(features), dtype=np.int64)
        rows = np.arange(len(features))
        for _ in range((len(self.leaf)).bit_length() - 1):
            node = 2 * node + 1 + (features[rows, self.feature[node]] > self.cut[node])
        return self.leaf[node - len(self.feature)]


def _grow(features: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int, least: float, rate: float) -> Tree:
    inner = (1 << depth) - 1
    feature, cut = np.zeros(inner, dtype=np.int64), np.full(inner, np.iinfo(np.int64).max)
    node = np.zeros(len(features), dtype=np.int64)
    for at in range(inner):
        inside = np.flatnonzero(node == at)
        best = 1e-9
        total_slope, total_curve = slope[inside].sum(), curve[inside].sum()
        for f in range(features.shape[1]) if len(inside) else ():
            order = inside[np.argsort(features[inside, f], kind="stable")]
            value = features[order, f]
            left_slope, left_curve = np.cumsum(slope[order])[:-1], np.cumsum(curve[order])[:-1]
            right_curve = total_curve - left_curve
            gain = (
                left_slope**2 / (left_curve + 1) + (total_slope - left_slope) ** 2 / (right_curve + 1)
                - total_slope**2 / (total_curve + 1)
            )
            gain[(value[1:] == value[:-1]) | (left_curve < least) | (right_curve < least)] = 0
            if len(gain) and gain.max() > best:
                place = int(gain.argmax())
                best, feature[at], cut[at] = gain[place], f, value[place]
        node[inside] = 2 * at + 1 + (features[inside, feature[at]] > cut[at])
    leaf = node - inner
    sums = [np.bincount(leaf, weights=x, minlength=inner + 1) for x in (slope, curve)]
    return Tree(feature, cut, rate * sums[0] / (sums[1] + 1))


@dataclass(frozen=True)
class BoostedTrees:
    """Log odds of label 1 as a sum of trees."""

    start: float
    trees: tuple[Tree, ...]

    def score(self, features: np.ndarray) -> np.ndarray:
        return self.start + sum((tree.predict(features) for tree in self.trees), np.zeros(len(features)))


def boost(features: np.ndarray, positive: np.ndarray, weight: np.ndarray, trees: int = 40, depth: int = 3,
          rate: float = 0.3, least: float = 0.5) -> BoostedTrees:
    """Fit log odds to ``positive`` (the share of a row's examples with label 1) under logistic loss."""
    share = (weight @ positive + 0.5) / (weight.sum() + 1) if len(weight) else 0.5
    start = float(np.log(share / (1 - share)))
    odds, grown = np.full(len(weight), start), []
    for _ in range(trees if len(weight) else 0):
        chance = 1 / (1 + np.exp(-odds))
        tree = _grow(features, weight * (positive - chance), weight * chance * (1 - chance), depth, least, rate)
        odds = odds + tree.predict(features)
        grown.append(tree)
    return BoostedTrees(start, tuple(grown))


@dataclass(frozen=True)
class Calibration:
    """A never-falling step function from scores to probabilities."""

    score: np.ndarray
    probability: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.score, self.probability)


def calibrate(scores: np.ndarray, positive: np.ndarray, weight: np.ndarray) -> Calibration:
    """Isotonic regression by pooling neighbours that would fall."""
    if not len(scores):
        return Calibration(np.zeros(1), np.full(1, 0.5))
    distinct, group = np.unique(scores, return_inverse=True)
    weights = np.bincount(group, weights=weight)
    means = np.bincount(group, weights=weight * positive) / weights
    pools: list[list[float]] = []  # mean, weight, number of scores
    for mean, mass in zip(means, weights, strict=True):
        pools.append([mean, mass, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            mean, mass, count = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + mean * mass) / (last[1] + mass)
            last[1] += mass
            last[2] += count
    return Calibration(distinct, np.repeat([p[0] for p in pools], [int(p[2]) for p in pools]))
