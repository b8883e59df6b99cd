"""Main-text extraction: score DOM nodes with boosted trees and select the highest-scoring consistent subset."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.llm.pages.boosting import BoostedTrees, fit_boosted_trees
from heliovane.llm.pages.dom import parse_pages
from heliovane.llm.pages.features import Forest
from heliovane.llm.texts import map_texts


def fit_extractor(labelled_df: DataFrame, max_nodes: int = 200_000) -> BoostedTrees:
    """Train a main-text node classifier on an ``html`` column labelled with ``data-main`` attributes.

    Descendants inherit the label, and ``data-main="no"`` overrides it. Pages are parsed on the executors; the
    ``max_nodes`` nodes with the smallest hashes are collected to the driver as the training sample.
    """

    def build_examples(html_batch: pa.Array) -> pa.Array:
        forest = Forest(parse_pages(html_batch.to_pylist()))
        rows = np.column_stack([forest.features(), forest.labels()]).astype(np.float32)
        return pa.ListArray.from_arrays(
            forest.starts, pa.array([row.tobytes() for row in rows])
        )

    pages_df = labelled_df.select(
        "html", map_texts(F.col("html"), build_examples, "array<binary>").alias("nodes")
    )
    nodes_df = pages_df.withColumn("page", F.xxhash64("html")).select(
        "page", F.posexplode_outer("nodes")
    )
    nodes_df = nodes_df.toDF("page", "place", "example")
    sample = (
        nodes_df.orderBy(F.xxhash64("page", "place"))
        .limit(max_nodes)
        .select("example")
        .toArrow()["example"]
    )
    if not len(sample):
        raise ValueError("There are no labelled pages to learn from.")
    rows = np.frombuffer(b"".join(sample.to_pylist()), dtype=np.float32).reshape(
        len(sample), -1
    )
    return fit_boosted_trees(rows[:, :-1], rows[:, -1])


def extract_main_text(pages_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text`` and its length in code points, ``n_chars``.

    Character references are decoded, blocks stay in document order, and whitespace is collapsed. A null or empty page,
    or one without main text, yields an empty string. Duplicate rows are preserved, and other columns pass through
    unless they are named text or n_chars. Pages are parsed in full regardless of size or depth, and an empty DataFrame
    yields no rows. No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        parsed_pages = parse_pages(html_batch.to_pylist())
        forest = Forest(parsed_pages)
        log_odds = model.log_odds(forest.features()).tolist()
        return pa.array(
            page.text(
                decode_tree([node.parent for node in page.nodes], log_odds[start:stop])
            )
            for page, (start, stop) in zip(parsed_pages, pairwise(forest.starts))
        )

    extracted_df = pages_df.withColumn(
        "text", map_texts(F.col("html"), extract_batch, "string")
    ).drop("html")
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def decode_tree(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return a mask of the most likely set of main-text nodes, subject to tree consistency constraints.

    A selected node's parent must be selected, and a selected non-leaf node must have a selected child. Parents precede
    their children, and node 0 is the root. A bottom-up pass computes the best score of each subtree, and a top-down
    pass selects the nodes. A subtree scoring exactly zero is excluded unless the constraints require it, and ties for
    the best child go to the first.
    """
    scores = list(log_odds)
    best_child: list[int | None] = [None] * len(parents)
    for node in reversed(range(len(parents))):
        if best_child[node] is not None:
            scores[node] += min(scores[best_child[node]], 0.0)
        if node:
            parent = parents[node]
            scores[parent] += max(scores[node], 0.0)
            if best_child[parent] is None or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node
    selected = [scores[0] > 0]
    for node, parent in enumerate(parents[1:], start=1):
        selected.append(
            selected[parent] and (scores[node] > 0 or best_child[parent] == node)
        )
    return selected
