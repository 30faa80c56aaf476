"""A binary decision tree classifier for small datasets, trained using Gini impurity."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A decision tree node.

    A leaf predicts `answer`. An internal node routes a sample to `low` if its `feature` value is at
    most `threshold`, and to `high` otherwise.
    """

    answer: bool
    feature: int | None = None
    threshold: float = 0.0
    low: "DecisionTree | None" = None
    high: "DecisionTree | None" = None

    @classmethod
    def grow(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        max_depth: int,
        min_samples_leaf: int,
    ) -> "DecisionTree":
        """Fit a tree. Tied splits use the first feature, and tied or empty leaves predict True."""
        leaf = cls(bool(2 * labels.sum() >= len(labels)))
        if max_depth == 0 or labels.all() or not labels.any():
            return leaf
        splits = [
            _find_best_split(values, labels, min_samples_leaf) for values in samples.T
        ]
        feature = int(np.argmin([impurity for impurity, _ in splits]))
        impurity, threshold = splits[feature]
        if np.isinf(impurity):
            return leaf
        is_low = samples[:, feature] <= threshold
        low, high = (
            cls.grow(samples[mask], labels[mask], max_depth - 1, min_samples_leaf)
            for mask in (is_low, ~is_low)
        )
        return low if low == high else cls(leaf.answer, feature, threshold, low, high)

    def predict(self, samples: np.ndarray) -> np.ndarray:
        predictions = np.full(len(samples), self.answer)
        if self.feature is not None and len(samples):
            is_low = samples[:, self.feature] <= self.threshold
            predictions[is_low] = self.low.predict(samples[is_low])
            predictions[~is_low] = self.high.predict(samples[~is_low])
        return predictions


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    """Return the best split's impurity and threshold. Impurity is infinite if no split is valid."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    n_low = np.arange(1, len(values))
    pos_low = cum_positives[:-1]
    n_high = len(values) - n_low
    pos_high = cum_positives[-1] - pos_low
    impurity = (
        pos_low * (n_low - pos_low) / n_low + pos_high * (n_high - pos_high) / n_high
    )
    impurity[
        (values[:-1] == values[1:]) | (np.minimum(n_low, n_high) < min_samples_leaf)
    ] = np.inf
    best = impurity.argmin()
    return float(impurity[best]), float(values[best : best + 2].mean())
