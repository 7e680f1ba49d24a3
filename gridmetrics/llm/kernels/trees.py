"""A binary decision tree classifier for small training sets, with vectorized prediction."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A leaf that predicts ``verdict``, or a node that splits on ``feature`` at ``threshold`` into two subtrees."""

    verdict: bool
    feature: int | None = None
    threshold: float = 0.0
    at_most: "DecisionTree | None" = None
    above: "DecisionTree | None" = None

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, max_depth: int, leaf_cost: float
    ) -> "DecisionTree":
        """Fit a tree by minimizing Gini impurity, with cost-complexity pruning at ``leaf_cost`` errors per leaf."""
        return cls._grow(samples, labels, max_depth, leaf_cost)[0]

    @classmethod
    def _grow(
        cls, samples: np.ndarray, labels: np.ndarray, depth: int, leaf_cost: float
    ) -> tuple["DecisionTree", float]:
        """Recursively build a subtree and return it with its cost: misclassifications plus ``leaf_cost`` per leaf."""
        majority_label = bool(2 * labels.sum() > len(labels))
        errors = np.count_nonzero(labels != majority_label)
        if depth and errors > leaf_cost:
            impurity, threshold, feature = min(
                (*_find_best_split(values, labels), index)
                for index, values in enumerate(samples.T)
            )
            if np.isfinite(impurity):
                is_left = samples[:, feature] <= threshold
                subtrees, costs = zip(
                    *(
                        cls._grow(samples[mask], labels[mask], depth - 1, leaf_cost)
                        for mask in (is_left, ~is_left)
                    )
                )
                if sum(costs) < errors + leaf_cost:
                    return cls(majority_label, feature, threshold, *subtrees), sum(
                        costs
                    )
        return cls(majority_label), errors + leaf_cost

    def predict(self, samples: np.ndarray) -> np.ndarray:
        predictions = np.full(len(samples), self.verdict)
        if self.feature is not None and len(samples):
            is_left = samples[:, self.feature] <= self.threshold
            predictions[is_left], predictions[~is_left] = self.at_most.predict(
                samples[is_left]
            ), self.above.predict(samples[~is_left])
        return predictions

    def features_used(self) -> set[int]:
        if self.feature is None:
            return set()
        return (
            {self.feature} | self.at_most.features_used() | self.above.features_used()
        )


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the impurity and threshold of the best split. The impurity is infinite if all values are equal."""
    order = np.argsort(values)
    values = values[order]
    positives = np.cumsum(labels[order])
    left_counts = np.arange(1, len(values))
    left_positives = positives[:-1]
    right_counts = len(values) - left_counts
    right_positives = positives[-1] - left_positives
    impurity = left_positives * (1 - left_positives / left_counts) + right_positives * (
        1 - right_positives / right_counts
    )
    impurity[values[:-1] == values[1:]] = np.inf
    split_index = impurity.argmin()
    return float(impurity[split_index]), float(
        values[split_index : split_index + 2].mean()
    )
