"""Fit a single regression tree from gradient histograms. Boosting repeats this step within a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# 32 quantile bins, plus a separate bin for the minimum, which may represent a missing value.
_N_BINS = 33
# Added to a node's Hessian sum to shrink the values of small leaves.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as parallel node arrays, root first.

    A row goes to the left child given by ``children``, or to the right child at the next index if its feature exceeds
    the threshold. A leaf is its own child and has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        flat_rows = rows.reshape(-1)
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        nodes = np.zeros(len(rows), dtype=np.intp)
        while ((left_child := self.children.take(nodes)) != nodes).any():
            nodes = left_child + (
                flat_rows.take(row_offsets + self.features.take(nodes))
                > self.thresholds.take(nodes)
            )
        return self.values.take(nodes)


class TreeGrower:
    """Bins features by quantile once, then grows trees on subsets of the training rows."""

    def __init__(
        self, rows: np.ndarray, max_depth: int, min_leaf_curvature: float
    ) -> None:
        self._max_depth = max_depth
        self._min_leaf_curvature = min_leaf_curvature
        self._cuts = np.quantile(
            rows, np.linspace(0, 1, _N_BINS), axis=0, method="lower"
        ).T
        self._bins = np.column_stack(
            [
                edges.searchsorted(x).astype(np.uint8)
                for edges, x in zip(self._cuts, rows.T)
            ]
        )

    def grow(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> Tree:
        """Grow a tree level by level on the given row and column indices, with Newton steps as leaf values."""
        bins = self._bins.take(rows, axis=0).take(columns, axis=1)
        weights = np.stack([gradients, hessians])
        histograms = _Histograms(bins, weights)
        flat_bins = bins.reshape(-1)
        row_offsets = np.arange(len(rows)) * len(columns)
        # Rows that have reached a leaf get the sentinel node index ``width``, one past the level's last node.
        nodes, level_offset, width, levels = (
            np.zeros(len(rows), dtype=np.intp),
            0,
            1,
            [],
        )
        while width:
            totals = np.array(
                [np.bincount(nodes, values, width)[:width] for values in weights]
            )
            split_column, split_bin, should_split = np.zeros((3, width), dtype=np.intp)
            if (
                len(levels) < self._max_depth
                and (splittable := totals[1] >= 2 * self._min_leaf_curvature).any()
            ):
                bin_sums = histograms.of(nodes, splittable)
                (
                    split_column[splittable],
                    split_bin[splittable],
                    should_split[splittable],
                ) = self._best_splits(bin_sums, totals[:, splittable])
            left_child = 2 * (np.cumsum(should_split) - 1)
            thresholds = np.where(
                should_split, self._cuts[columns[split_column], split_bin], np.inf
            )
            children = level_offset + np.where(
                should_split, width + left_child, np.arange(width)
            )
            levels.append(
                (
                    columns[split_column],
                    thresholds,
                    children,
                    -totals[0] / (totals[1] + _L2_REGULARIZATION),
                )
            )
            level_offset, width = level_offset + width, 2 * should_split.sum()
            leaf_route = np.array([[width], [0], [_N_BINS]])
            routes = np.concatenate(
                [
                    np.where(
                        should_split, [left_child, split_column, split_bin], leaf_route
                    ),
                    leaf_route,
                ],
                axis=1,
            )
            left_child, split_column, split_bin = routes.take(nodes, axis=1)
            nodes = left_child + (
                flat_bins.take(row_offsets + split_column) > split_bin
            )
        return Tree(*map(np.concatenate, zip(*levels)))

    def _best_splits(
        self, bin_sums: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best split: its column, the last bin on the left, and whether the gain is positive."""
        left = bin_sums.cumsum(axis=3).reshape(*totals.shape, -1)
        right = totals[:, :, None] - left
        gains = (_leaf_gain(left) + _leaf_gain(right)) * (
            np.minimum(left[1], right[1]) >= self._min_leaf_curvature
        )
        return *divmod(gains.argmax(axis=1), _N_BINS), gains.max(axis=1) > _leaf_gain(
            totals
        )


class _Histograms:
    """Histogram builder for one tree. Bin indices are computed once and reused at every level."""

    def __init__(self, bins: np.ndarray, weights: np.ndarray) -> None:
        self._shape = (bins.shape[1], _N_BINS)
        self._cells = np.ascontiguousarray(
            (bins + _N_BINS * np.arange(bins.shape[1])).T
        )
        self._weights = np.tile(weights, bins.shape[1])

    def of(self, nodes: np.ndarray, node_mask: np.ndarray) -> np.ndarray:
        """Return gradient and Hessian sums by node, column and bin, for the nodes selected by ``node_mask``."""
        bins_per_node = self._shape[0] * _N_BINS
        bin_indices = (self._cells + bins_per_node * nodes).reshape(-1)
        total_bins = bins_per_node * len(node_mask)
        bin_sums = (
            np.bincount(bin_indices, values, total_bins)[:total_bins].reshape(
                -1, *self._shape
            )
            for values in self._weights
        )
        return np.array([per_node[node_mask] for per_node in bin_sums])


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_REGULARIZATION)
