"""Gradient-boosted trees for binary classification, trained on counts per feature vector and scored in SQL."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_L2 = 1.0
_MIN_GAIN = 0.5


class ExampleCounts(NamedTuple):
    """Distinct integer feature vectors with their total and positive example counts."""

    features: np.ndarray
    examples: np.ndarray
    positives: np.ndarray

    def where(self, rows: np.ndarray) -> ExampleCounts:
        return ExampleCounts(*(column[rows] for column in self))


class Split(NamedTuple):
    feature: int
    at_most: int
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts ``sigmoid(slope * margin + intercept)``, where the margin sums the tree outputs."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.slope * self.margins(features) + self.intercept)

    def sql(self, features_sql: str) -> str:
        """Return a SQL expression for the predicted probability, given the SQL expression for the feature array."""
        margin = " + ".join(_tree_to_sql(tree, features_sql) for tree in self.trees)
        return f"0.5D * (1 + tanh(0.5D * ({self.slope}D * ({margin}) + {self.intercept}D)))"

    def calibrated(self, held_out: ExampleCounts) -> BoostedTrees:
        """Return a model with slope and intercept fitted on held-out data by Platt scaling (Platt, 1999)."""
        inputs = np.column_stack(
            [self.margins(held_out.features), np.ones(len(held_out.examples))]
        )
        coefs = np.zeros(2)
        for _ in range(30):
            gradient, hessian = _derivatives(inputs @ coefs, held_out)
            coefs -= np.linalg.solve(
                (inputs.T * hessian) @ inputs + _L2 * np.eye(2),
                inputs.T @ gradient + _L2 * coefs,
            )
        return BoostedTrees(self.trees, *coefs.tolist())

    def best_threshold(self, held_out: ExampleCounts) -> float:
        """Return the decision threshold that maximizes the F1 score, breaking ties by proximity to 0.5."""
        thresholds = (
            np.array(sorted(range(5, 100, 5), key=lambda percent: abs(percent - 50)))
            / 100
        )
        predictions = self.probabilities(held_out.features) >= thresholds[:, None]
        true_positives = predictions @ held_out.positives
        predicted_positives = predictions @ held_out.examples
        f1 = (
            2
            * true_positives
            / np.maximum(predicted_positives + held_out.positives.sum(), 1)
        )
        return float(thresholds[f1.argmax()])


def fit_trees(
    counts: ExampleCounts,
    trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees sequentially, each taking a damped Newton step on the current ensemble's logistic loss."""
    ensemble = []
    margins = np.zeros(len(counts.examples))
    for _ in range(trees):
        ensemble.append(
            _grow_tree(
                counts.features,
                *_derivatives(margins, counts),
                max_depth,
                learning_rate,
            )
        )
        margins += _predict_tree(ensemble[-1], counts.features)
    return BoostedTrees(tuple(ensemble))


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * margins))


def _derivatives(
    margins: np.ndarray, counts: ExampleCounts
) -> tuple[np.ndarray, np.ndarray]:
    probs = _logistic(margins)
    return counts.examples * probs - counts.positives, counts.examples * probs * (
        1 - probs
    )


def _grow_tree(
    features: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    g, h = gradient.sum(), hessian.sum()
    best_gain, best_split = _MIN_GAIN, None
    for feature_idx, column in enumerate(
        features.T if max_depth and len(features) else ()
    ):
        values, bins = np.unique(column, return_inverse=True)
        left_g = np.bincount(bins, gradient).cumsum()
        left_h = np.bincount(bins, hessian).cumsum()
        gains = (
            left_g**2 / (left_h + _L2)
            + (g - left_g) ** 2 / (h - left_h + _L2)
            - g**2 / (h + _L2)
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature_idx, int(values[gains.argmax()]))
    if best_split is None:
        return round(float(-learning_rate * g / (h + _L2)), 4)
    is_left = features[:, best_split[0]] <= best_split[1]
    children = [
        _grow_tree(
            features[mask], gradient[mask], hessian[mask], max_depth - 1, learning_rate
        )
        for mask in (is_left, ~is_left)
    ]
    return Split(*best_split, *children)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_left = features[:, tree.feature] <= tree.at_most
    return np.where(
        is_left, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: Split | float, features_sql: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree}D"
    return f"if({features_sql}[{tree.feature}] <= {tree.at_most}, {_tree_to_sql(tree.low, features_sql)}, {_tree_to_sql(tree.high, features_sql)})"
