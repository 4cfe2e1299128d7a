"""Gradient-boosted trees with isotonic calibration, for a sample of dense features that fits in memory."""

from dataclasses import dataclass

import numpy as np

TREES, DEPTH, BINS = 60, 3, 32
LEARNING_RATE, RIDGE = 0.15, 2.0
# Minimum Hessian sum on each side of a split (eight rows at p = 0.5), so a single outlier cannot get its own leaf.
MIN_CHILD_WEIGHT = 2.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. A row goes right if its feature value exceeds the node's threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(rows), np.intp)
        for _ in range(DEPTH):
            nodes = (
                2 * nodes
                + 1
                + (
                    rows[np.arange(len(rows)), self.features[nodes]]
                    > self.thresholds[nodes]
                )
            )
        return self.leaves[nodes - len(self.features)]


def predict_margin(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    return sum((tree.predict(rows) for tree in trees), np.zeros(len(rows)))


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray) -> list[Tree]:
    """Fit trees by Newton boosting on the logistic loss, using each feature's quantiles as candidate splits."""
    if not len(rows):
        return []
    bin_edges = np.stack([_cuts(column) for column in rows.T])
    bins = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, rows.T, strict=True)
        ]
    )
    trees, margins = [], np.zeros(len(rows))
    for _ in range(TREES):
        probs = 1 / (1 + np.exp(-margins))
        trees.append(_grow_tree(bins, bin_edges, labels - probs, probs * (1 - probs)))
        margins += trees[-1].predict(rows)
    return trees


def _cuts(column: np.ndarray) -> np.ndarray:
    """Return split thresholds halfway between observed values. The last is infinite and means no split."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2 if len(values) > 1 else values
    return np.append(
        np.quantile(midpoints, np.linspace(0, 1, BINS - 1), method="lower"), np.inf
    )


def _grow_tree(
    bins: np.ndarray, bin_edges: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> Tree:
    """Grow a tree level by level, choosing splits from histograms indexed by node, feature and bin."""
    features = []
    thresholds = []
    nodes = np.zeros(bins.shape[1], np.intp)
    for level in range(DEPTH):
        width = 2**level
        cells = nodes * BINS + bins
        grad, hess = (
            np.stack(
                [
                    np.bincount(idx, values, width * BINS).reshape(width, BINS)
                    for idx in cells
                ],
                1,
            ).cumsum(axis=2)
            for values in (residuals, hessians)
        )
        gains = grad**2 / (hess + RIDGE) + (grad[..., -1:] - grad) ** 2 / (
            hess[..., -1:] - hess + RIDGE
        )
        gains[..., :-1][
            np.minimum(hess, hess[..., -1:] - hess)[..., :-1] < MIN_CHILD_WEIGHT
        ] = -np.inf
        feature, split_bin = np.divmod(gains.reshape(width, -1).argmax(axis=1), BINS)
        features.append(feature)
        thresholds.append(bin_edges[feature, split_bin])
        nodes = 2 * nodes + (
            bins[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
        )
    leaves = np.bincount(nodes, residuals, 2**DEPTH) / (
        np.bincount(nodes, hessians, 2**DEPTH) + RIDGE
    )
    return Tree(
        np.concatenate(features), np.concatenate(thresholds), LEARNING_RATE * leaves
    )


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of labels on scores with the pool adjacent violators algorithm.

    Returns each pool's mean score and mean label. Interpolating between them preserves the ranking of the scores.
    """
    values, inverse = np.unique(scores, return_inverse=True)
    totals = np.bincount(inverse, weights)
    pools: list[tuple[float, float, float]] = []
    for weight, score, label in zip(
        totals, totals * values, np.bincount(inverse, weights * labels), strict=True
    ):
        while pools and pools[-1][2] * weight >= label * pools[-1][0]:
            weight, score, label = (
                prev + curr
                for prev, curr in zip(pools.pop(), (weight, score, label), strict=True)
            )
        pools.append((weight, score, label))
    weight, score, label = np.transpose(pools)
    return score / weight, np.clip(label / weight, 0, 1)


@dataclass(frozen=True)
class CalibratedTrees:
    """One tree ensemble per cross-validation fold, and a calibration curve from their mean margin to a probability."""

    forests: list[list[Tree]]
    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        folds: np.ndarray,
    ) -> "CalibratedTrees":
        """Fit the ensembles and calibrate on out-of-fold margins. ``weights`` correct for sampling bias."""
        if not len(rows):
            return cls([[]], np.zeros(1), np.zeros(1))
        forests, oof_margins = [], np.zeros(len(rows))
        for fold in np.unique(folds):
            forests.append(
                fit_boosted_trees(rows[folds != fold], labels[folds != fold])
            )
            oof_margins[folds == fold] = predict_margin(
                forests[-1], rows[folds == fold]
            )
        return cls(forests, *fit_isotonic(oof_margins, labels, weights))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        margins = np.mean(
            [predict_margin(trees, rows) for trees in self.forests], axis=0
        )
        return np.interp(margins, self.margins, self.probabilities)
