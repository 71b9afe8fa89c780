"""Fits gradient-boosted trees to a bounded sample and compiles them to SQL, so that scoring needs no Python UDFs."""

from dataclasses import dataclass

import numpy as np

_LEARNING_RATE = 0.4
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.5
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class Split:
    """A tree node that routes a row `left` if its integer feature is at most `limit`. Leaves are floats."""

    feature: int
    limit: int
    left: "Tree"
    right: "Tree"


Tree = Split | float


def fit_trees(
    features: np.ndarray, labels: np.ndarray, *, rounds: int, depth: int
) -> list[Tree]:
    """Fit trees that minimise the logistic loss by Newton boosting. Their outputs sum to log odds."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(rounds):
        probabilities = sigmoid(margins)
        trees.append(
            _grow_tree(
                features,
                labels - probabilities,
                probabilities * (1 - probabilities),
                depth,
            )
        )
        margins += _predict(trees[-1], features)
    return trees


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the sum of the tree outputs for each row."""
    return sum(_predict(tree, features) for tree in trees)


def margin_sql(trees: list[Tree], features: str) -> str:
    """Return SQL for the sum of the tree outputs, given the name of a feature array."""

    def tree_to_sql(tree: Tree) -> str:
        if isinstance(tree, Split):
            return f"if({features}[{tree.feature}] <= {tree.limit}, {tree_to_sql(tree.left)}, {tree_to_sql(tree.right)})"
        return f"{tree!r}D"

    return f"aggregate(array({', '.join(map(tree_to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that map holdout margins to calibrated log odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(design @ coefficients)
        hessian = (
            design.T * probabilities * (1 - probabilities)
        ) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probabilities))
    return float(coefficients[0]), float(coefficients[1])


def find_threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves `precision` on holdout rows, or 1 if none does."""
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, weights: np.ndarray, depth: int
) -> Tree:
    total_residual = residuals.sum()
    total_weight = weights.sum()
    best_score = total_residual**2 / (total_weight + _L2_REGULARIZATION) + _MIN_GAIN
    best_split = None
    for feature, column in enumerate(features.T if depth else ()):
        values, bins = np.unique(column, return_inverse=True)
        left_residual = np.bincount(bins, residuals).cumsum()
        left_weight = np.bincount(bins, weights).cumsum()
        scores = left_residual**2 / (left_weight + _L2_REGULARIZATION) + (
            total_residual - left_residual
        ) ** 2 / (total_weight - left_weight + _L2_REGULARIZATION)
        if scores.max() > best_score:
            best_score = scores.max()
            best_split = (feature, int(values[scores.argmax()]))
    if best_split is None:
        return round(
            float(
                _LEARNING_RATE * total_residual / (total_weight + _L2_REGULARIZATION)
            ),
            6,
        )
    left_mask = features[:, best_split[0]] <= best_split[1]
    return Split(
        *best_split,
        *(
            _grow_tree(features[mask], residuals[mask], weights[mask], depth - 1)
            for mask in (left_mask, ~left_mask)
        ),
    )


def _predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    return np.where(
        features[:, tree.feature] <= tree.limit,
        _predict(tree.left, features),
        _predict(tree.right, features),
    )
