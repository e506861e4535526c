"""Gradient-boosted trees and isotonic calibration for a bounded sample with a few dense features.

The trees minimize log loss using Newton steps (Friedman, "Greedy Function Approximation", 2001). The sample
is only a few megabytes, so training runs locally: a distributed learner would launch a job for every level of
every tree.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

BINS = 128


class Tree(NamedTuple):
    """A complete binary tree. Node ``n`` routes samples above its threshold to ``2n + 2``, the rest to ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        rows = np.arange(len(samples))
        node = np.zeros(len(samples), np.intp)
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node
                + 1
                + (samples[rows, self.features[node]] > self.thresholds[node])
            )
        return self.leaves[node - len(self.features)]


class Ensemble(NamedTuple):
    prior_log_odds: float
    trees: list[Tree]

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        return self.prior_log_odds + sum(tree.predict(samples) for tree in self.trees)


@dataclass(frozen=True)
class BoostingTrainer:
    """Trains boosted trees. ``shrinkage`` is an L2 term added to leaf Hessians to damp leaves with little data."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.15
    shrinkage: float = 2.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Ensemble:
        """Fit an ensemble on a feature matrix with one binary (0 or 1) label per row."""
        quantiles = np.linspace(0, 1, BINS)
        edges = np.array(
            [
                np.quantile(np.unique(values), quantiles, method="lower")
                for values in samples.T
            ]
        )
        bins = np.array(
            [
                feature_edges.searchsorted(values)
                for feature_edges, values in zip(edges, samples.T)
            ]
        )
        edges[edges == edges[:, -1:]] = np.inf

        prior_log_odds = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        trees = []
        log_odds = np.full(len(labels), prior_log_odds)
        for _ in range(self.trees):
            probabilities = 1 / (1 + np.exp(-log_odds))
            trees.append(
                self._grow(
                    bins,
                    edges,
                    labels - probabilities,
                    probabilities * (1 - probabilities),
                )
            )
            log_odds += trees[-1].predict(samples)
        return Ensemble(prior_log_odds, trees)

    def _grow(
        self,
        bins: np.ndarray,
        edges: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> Tree:
        """Grow a tree level by level, using histograms to find the highest-gain split for each node."""
        rows, node = np.arange(len(residuals)), np.zeros(len(residuals), np.intp)
        features, thresholds = [], []

        def sum_stats(indices: np.ndarray, size: int) -> np.ndarray:
            return np.array(
                [np.bincount(indices, values, size) for values in (residuals, hessians)]
            )

        for level in range(self.depth):
            histograms = [
                sum_stats(node * BINS + bin_ids, BINS << level).reshape(2, -1, BINS)
                for bin_ids in bins
            ]
            left = np.stack(histograms, axis=2).cumsum(axis=3)
            gain = sum(
                neg_grad**2 / (hess + self.shrinkage)
                for neg_grad, hess in (left, left[..., -1:] - left)
            )
            feature, split_bin = np.divmod(
                gain.reshape(1 << level, -1).argmax(axis=1), BINS
            )
            features.extend(feature)
            thresholds.extend(edges[feature, split_bin])
            node = 2 * node + (bins[feature[node], rows] > split_bin[node])

        neg_grad, hess = sum_stats(node, 1 << self.depth)
        return Tree(
            np.array(features),
            np.array(thresholds),
            self.learning_rate * neg_grad / (hess + self.shrinkage),
        )


class Calibration(NamedTuple):
    """A non-decreasing mapping from scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit a weighted isotonic regression using the pool adjacent violators algorithm (PAVA)."""
        unique_scores, inverse = np.unique(scores, return_inverse=True)
        rates, totals, sizes = [], [], []
        for positive, total in zip(
            np.bincount(inverse, labels * weights), np.bincount(inverse, weights)
        ):
            size = 1
            while rates and rates[-1] >= positive / total:
                positive = positive + rates.pop() * totals[-1]
                total = total + totals.pop()
                size = size + sizes.pop()
            rates.append(positive / total)
            totals.append(total)
            sizes.append(size)
        return cls(unique_scores, np.repeat(rates, sizes))

    def apply(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)
