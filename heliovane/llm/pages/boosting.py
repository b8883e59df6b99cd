"""Gradient-boosted trees for binary classification, stored as arrays so that a task can score the nodes it parses."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from heliovane.llm.pages.tree_growth import Tree, TreeGrower

# In log-odds. Without clipping, the Newton step would overshoot on leaves of confidently misclassified rows.
_MAX_NEWTON_STEP = 4.0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose predictions sum to the log-odds of the positive class."""

    trees: tuple[Tree, ...]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of ``features``."""
        features = np.ascontiguousarray(features)
        return sum((tree(features) for tree in self.trees), np.zeros(len(features)))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 130,
    max_depth: int = 6,
    learning_rate: float = 0.15,
    sample_size: int = 8000,
) -> BoostedTrees:
    """Fit a tree ensemble by Newton boosting on the logistic loss.

    Each tree is trained on half the features and about ``sample_size`` rows. Rows are sampled in proportion to their
    absolute gradients and reweighted by inverse probability, which focuses training on poorly predicted rows.
    """
    features = np.ascontiguousarray(features)
    grower = TreeGrower(features, max_depth, min_leaf_curvature=2.0)
    rng = np.random.default_rng(0)
    margins, trees = np.zeros(len(features)), []
    for _ in range(n_trees):
        probabilities = 1 / (1 + np.exp(-margins))
        gradients = probabilities - labels
        hessians = probabilities * (1 - probabilities)
        sample_probs = np.minimum(
            np.abs(gradients) * sample_size / np.abs(gradients).sum(), 1
        )
        sampled = np.flatnonzero(rng.random(len(features)) < sample_probs)
        columns = rng.permutation(features.shape[1])[: (features.shape[1] + 1) // 2]
        tree = grower.grow(
            sampled,
            columns,
            gradients[sampled] / sample_probs[sampled],
            hessians[sampled] / sample_probs[sampled],
        )
        trees.append(
            replace(
                tree,
                values=learning_rate
                * np.clip(tree.values, -_MAX_NEWTON_STEP, _MAX_NEWTON_STEP),
            )
        )
        margins += trees[-1](features)
    return BoostedTrees(tuple(trees))
