"""Gradient-boosted trees that are small enough to travel with a task and score the nodes of the pages it parses."""

from dataclasses import dataclass

import numpy as np

_BINS = 32


def logistic(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, numbered as in a heap. A value above the threshold goes right."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        rate: float = 0.3,
        ridge: float = 5.0,
    ) -> "BoostedTrees":
        """Newton boosting of the log loss over binned features. Each tree may split on a random half of them."""
        count, width = rows.shape
        edges = np.quantile(
            rows, np.linspace(0, 1, _BINS - 1, endpoint=False), axis=0, method="lower"
        ).T
        edges = np.pad(edges, ((0, 0), (0, 1)), constant_values=np.inf)
        bins = [np.searchsorted(own, column) for own, column in zip(edges, rows.T)]
        inner = 2**depth - 1
        pick = np.random.default_rng(0)
        model = cls(
            np.zeros((trees, inner), int),
            np.zeros((trees, inner), rows.dtype),
            np.zeros((trees, inner + 1)),
        )
        logit = np.zeros(count)
        for tree in range(trees):
            chance = logistic(logit)
            slopes, node = (labels - chance, chance * (1 - chance)), np.zeros(
                count, int
            )
            offered = pick.permutation(width)[: (width + 1) // 2]
            for level in range(depth):
                nodes, cell = 2**level, node * _BINS
                sums = [
                    [
                        np.bincount(cell + bins[f], slope, nodes * _BINS)
                        for slope in slopes
                    ]
                    for f in offered
                ]
                left = (
                    np.reshape(sums, (len(offered), 2, nodes, _BINS))
                    .cumsum(axis=3)
                    .transpose(1, 2, 0, 3)
                )
                right = left[..., -1:] - left
                gain = left[0] ** 2 / (left[1] + ridge) + right[0] ** 2 / (
                    right[1] + ridge
                )
                best, at = np.divmod(gain.reshape(nodes, -1).argmax(axis=1), _BINS)
                model.feature[tree, nodes - 1 : 2 * nodes - 1] = feature = offered[best]
                model.threshold[tree, nodes - 1 : 2 * nodes - 1] = threshold = edges[
                    feature, at
                ]
                node = 2 * node + (
                    rows[np.arange(count), feature[node]] > threshold[node]
                )
            gradient, curvature = (
                np.bincount(node, slope, inner + 1) for slope in slopes
            )
            model.leaf[tree] = rate * gradient / (curvature + ridge)
            logit += model.leaf[tree, node]
        return model

    def logits(self, rows: np.ndarray) -> np.ndarray:
        values = rows.ravel()
        origin = np.arange(len(rows)) * rows.shape[1]
        total = np.zeros(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), int)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (values[origin + feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total
