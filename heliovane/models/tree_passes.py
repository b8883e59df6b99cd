"""Distributed histogram-based gradient boosting, with one amortized pass over the samples per tree.

Each task aggregates its partition of binned samples into gradient histograms per node, feature and bin. Splits are
chosen from the merged histograms, whose size depends only on the settings. Each tree grows by one level per pass, but
trees are pipelined one level apart, so one pass covers all levels. As a result, upper splits use gradients from
partially grown preceding trees. The final splits and all leaf values use the fully grown preceding trees.

As in MLlib, the first tree fits the labels without shrinkage, and later trees fit the squared or log loss gradient.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import count, zip_longest
from math import ceil, sqrt
from typing import TYPE_CHECKING, Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.session import get_shared_dir, register_pickle_by_value

if TYPE_CHECKING:
    from heliovane.models.trees import TreeSettings

register_pickle_by_value(__name__)

# A batch of samples as named arrays, with the samples along the last axis.
Block = dict[str, Any]
# Leaf 'values' and per-level 'splits': each node's feature index and the last bin routed to its left child.
Tree = dict[str, Any]

BINS = 32
ROWS_PER_BLOCK = 40_000
_ROWS_IN_ONE_TASK = 2 * ROWS_PER_BLOCK
_PASSES_PER_CHECKPOINT = 32
_CACHED = StorageLevel.MEMORY_AND_DISK_DESER


@contextmanager
def binned(samples: DataFrame, n_rows: int) -> Iterator[tuple[RDD, np.ndarray]]:
    """Bin the samples and yield the cached blocks and the bin edges.

    ``samples`` must have ``features``, ``label``, ``held_out`` and a hash ``key``. Each task emits a set of histograms
    per pass, so both the partition count and the partition size scale with the square root of ``n_rows``. Partitioning
    depends on nothing else, which makes a fit reproducible on any cluster.
    """
    get_shared_dir(samples.sparkSession)
    projected = samples.select(
        vector_to_array("features", "float32").alias("x"), "label", "held_out", "key"
    )
    partitioned = projected.repartition(
        ceil(sqrt(n_rows / _ROWS_IN_ONE_TASK)), "key"
    ).sortWithinPartitions("key")
    raw_blocks = (
        partitioned.mapInArrow(_pack_blocks, "block BINARY")
        .rdd.map(lambda row: pickle.loads(row.block))
        .persist(_CACHED)
    )
    blocks = raw_blocks
    try:
        block_edges, sizes = zip(
            *raw_blocks.map(
                lambda block: (
                    [*map(_compute_bin_edges, block["x"])],
                    len(block["key"]),
                )
            ).collect()
        )
        edges = np.quantile(
            block_edges, 0.5, axis=0, weights=sizes, method="inverted_cdf"
        )
        blocks = raw_blocks.map(
            lambda block: block | {"x": _to_bins(block["x"], edges)}
        ).persist(_CACHED)
        blocks.count()
        raw_blocks.unpersist()
        yield blocks, edges
    finally:
        blocks.unpersist()


def boost(
    blocks: RDD, n_features: int, settings: TreeSettings, *, hold_out: bool
) -> Iterator[tuple[Tree, float]]:
    """Yield each completed tree with the total loss of the ensemble so far on the ``held_out`` samples.

    If ``hold_out`` is set, those samples are excluded from training. Close the iterator to release its cache early.
    """
    pass_options = {
        "classify": settings.classify,
        "row_share": settings.row_share,
        "hold_out": hold_out,
    }
    subset_size = ceil(settings.feature_share * n_features)
    rng = np.random.default_rng(settings.seed % 2**64)
    depth = max(settings.max_depth, 1)
    state = blocks
    cached = []
    active_trees = []
    try:
        for step in count():
            # The first tree changes every gradient substantially, so grow it to full depth before starting the second.
            if step == 0 or depth <= step < depth + settings.max_trees - 1:
                hash_multiplier = rng.integers(2**32, dtype=np.uint32) | 1
                active_trees.append(
                    {
                        "first": step == 0,
                        "draw": hash_multiplier,
                        "splits": [],
                        "values": np.zeros(1, np.float32),
                    }
                )
            if not active_trees:
                return
            feature_subsets = [
                rng.permutation(n_features)[
                    : subset_size * (len(tree["splits"]) < depth)
                ]
                for tree in active_trees
            ]
            frontiers = [
                tree | {"splits": tree["splits"][-1:], "offered": subset}
                for tree, subset in zip(active_trees, feature_subsets)
            ]
            state = state.mapPartitions(
                partial(_run_boosting_pass, fronts=frontiers, **pass_options)
            ).persist(_CACHED)
            cached.append(state)
            if (step + 1) % _PASSES_PER_CHECKPOINT == 0:
                state.checkpoint()
            partition_stats = state.filter(lambda item: "sums" in item).collect()
            if len(cached) > 1:
                cached.pop(0).unpersist()
            for tree_index, (tree, subset) in enumerate(
                zip(active_trees, feature_subsets)
            ):
                if len(subset):
                    _split_nodes(
                        tree,
                        subset,
                        sum(
                            (stats["sums"][tree_index] for stats in partition_stats),
                            np.complex128(0),
                        ),
                        settings,
                    )
            if not len(feature_subsets[0]):
                yield active_trees.pop(0), sum(
                    stats["loss"] for stats in partition_stats
                )
    finally:
        for state in cached:
            state.unpersist()


def margin(
    features: Column, edges: Sequence[Sequence[float]], trees: Sequence[Tree]
) -> Column:
    """Return the raw ensemble score for a feature vector: the sum of its leaf values across all trees."""
    edges = np.array(edges, np.float32)
    tree_arrays = [
        (
            [np.array(split, np.int32) for split in tree["splits"]],
            np.array(tree["values"]),
        )
        for tree in trees
    ]

    def sum_leaf_values(vectors: pa.Array) -> pa.Array:
        bins = _to_bins(_to_feature_matrix(vectors), edges)
        total = np.zeros(len(vectors))
        rows = np.arange(len(vectors))
        for splits, values in tree_arrays:
            nodes = np.zeros_like(rows)
            for split in splits:
                nodes = _route_to_child_nodes(bins, rows, nodes, split)
            total += values.take(nodes)
        return pa.array(total)

    return F.arrow_udf(sum_leaf_values, "double")(vector_to_array(features, "float32"))


def _to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).T


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's samples into fixed-size blocks, independent of Spark's Arrow batch size."""

    def serialize_block(rows: pa.RecordBatch) -> pa.RecordBatch:
        dtypes = {"label": np.float32, "held_out": bool, "key": np.uint32}
        block = {
            name: rows[name].to_numpy(zero_copy_only=False).astype(dtype)
            for name, dtype in dtypes.items()
        }
        block |= {
            "x": _to_feature_matrix(rows["x"]),
            "margin": np.zeros(len(rows), np.float32),
            "nodes": [],
        }
        return pa.record_batch({"block": [pickle.dumps(block)]})

    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) >= ROWS_PER_BLOCK:
            yield serialize_block(buffer[:ROWS_PER_BLOCK])
            buffer = buffer[ROWS_PER_BLOCK:]
    if buffer:
        yield serialize_block(buffer)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of equal-frequency bins. With at most ``BINS`` distinct values, each gets its own bin."""
    distinct_values, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        counts.cumsum(), np.arange(1, BINS) * len(values) / BINS
    )
    return distinct_values.take(
        quantile_indices if len(distinct_values) > BINS else np.arange(BINS - 1),
        mode="clip",
    )


def _to_bins(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, x)
        ],
        np.uint8,
    )


def _route_to_child_nodes(
    bins: np.ndarray, rows: np.ndarray, nodes: np.ndarray, split: np.ndarray
) -> np.ndarray:
    """Return each sample's node index at the next level. A node that routes all bins left has a single child."""
    features, thresholds = split.astype(np.intp)
    n_children = 1 + (thresholds < BINS - 1)
    goes_right = bins.take(
        (features * len(rows)).take(nodes) + rows
    ) > thresholds.astype(np.uint8).take(nodes)
    return (n_children.cumsum() - n_children).take(nodes) + goes_right


def _run_boosting_pass(
    items: Iterable[Block],
    fronts: Sequence[Tree],
    classify: bool,
    row_share: float,
    hold_out: bool,
) -> Iterator[Block]:
    """Apply each tree's latest splits to a partition and yield its updated blocks, followed by its statistics.

    The statistics are the histograms for the next splits (``sums``) and the validation ``loss``. Each histogram entry
    is a complex number, the gradient sum plus i times the count, so a single addition updates both.
    """
    histograms = [
        np.zeros((len(tree["offered"]), len(tree["values"]) * BINS), complex)
        for tree in fronts
    ]
    loss = 0.0
    for block in (item for item in items if "sums" not in item):
        bins = block["x"]
        held_out = block["held_out"]
        completed_margin = block["margin"]
        label = 2 * block["label"] - 1 if classify else block["label"]
        rows = np.arange(len(label))
        train_mask = ~(held_out & hold_out)
        running_margin = completed_margin
        node_assignments = []
        for tree, tree_histograms, nodes in zip_longest(
            fronts, histograms, block["nodes"]
        ):
            nodes = (
                0 * rows
                if nodes is None
                else _route_to_child_nodes(
                    bins, rows, nodes.astype(np.intp), *tree["splits"]
                )
            )
            prev_margin = running_margin
            running_margin = running_margin + tree["values"].take(nodes)
            if not len(tree_histograms):
                completed_margin = running_margin
                y = label[held_out]
                y_pred = running_margin[held_out].astype(float)
                loss += (
                    2 * np.logaddexp(0, -2 * y * y_pred)
                    if classify
                    else (y - y_pred) ** 2
                ).sum()
                continue
            sampled_rows = np.flatnonzero(
                (block["key"] * tree["draw"] <= ceil(row_share * 2**32) - 1)
                & train_mask
            )
            pseudo_residuals = (
                label
                if tree["first"]
                else 2 * (label - (np.tanh(prev_margin) if classify else prev_margin))
            )
            increments = pseudo_residuals.take(sampled_rows) + np.complex128(1j)
            node_offsets = nodes.take(sampled_rows) * BINS
            for feature, histogram in zip(tree["offered"], tree_histograms):
                np.add.at(
                    histogram,
                    node_offsets + bins[feature].take(sampled_rows),
                    increments,
                )
            node_assignments.append(
                nodes.astype(np.min_scalar_type(len(tree["values"]) - 1))
            )
        yield block | {"margin": completed_margin, "nodes": node_assignments}
    yield {
        "sums": [
            tree_histograms.astype(np.complex64) for tree_histograms in histograms
        ],
        "loss": loss,
    }


def _split_nodes(
    tree: Tree, offered: np.ndarray, sums: np.ndarray, settings: TreeSettings
) -> None:
    """Grow a tree by one level, giving each node the split that most reduces gradient variance, if there is one."""

    def mean(total: np.ndarray) -> np.ndarray:
        return total.real / np.maximum(total.imag, 1)

    left = sums.reshape(len(offered), -1, BINS).swapaxes(0, 1).cumsum(axis=2)
    left, right = (
        side.reshape(len(left), -1) for side in (left, left[:, :, -1:] - left)
    )
    is_valid_split = (np.minimum(left.imag, right.imag) >= settings.min_leaf_rows) & (
        settings.max_depth > 0
    )
    gains = is_valid_split * left.imag * right.imag * (mean(left) - mean(right)) ** 2
    should_split = gains.max(axis=1) > 0
    nodes = np.arange(len(left))
    best_split = np.where(should_split, gains.argmax(axis=1), BINS - 1)
    child_sums = np.column_stack([left[nodes, best_split], right[nodes, best_split]])
    means = mean(
        child_sums[np.column_stack([np.ones_like(should_split), should_split])]
    )
    tree["splits"].append(
        np.array([offered[best_split // BINS], best_split % BINS], np.int32)
    )
    tree["values"] = (means * (1 if tree["first"] else settings.learning_rate)).astype(
        np.float32
    )
