"""Merkle manifest of a dataset: a single root hash and an inclusion proof for each document.

Each source has a tree over its documents, and a top tree combines the sources' subroots. A parent is the SHA-256 of
its children's hex-encoded digests. Proofs are built by pointer jumping: every node starts with its siblings and a
pointer to its parent, and each self-join appends the ancestor's proof segment and advances to that ancestor's pointer.
The distance doubles with each join, so five joins cover 32 levels. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.llm.frames import with_row_number, salted_join
from heliovane.session import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
MANIFEST_COLUMNS = (
    "doc_id",
    "source",
    "leaf_index",
    "leaf",
    "subroot",
    "root",
    "proof",
)

_TOP_TREE_ID = -1


class _MerkleForest(NamedTuple):
    """A forest's nodes below the roots, its roots as (tree, digest), and the maximum number of hops to a root."""

    nodes: DataFrame
    tops: DataFrame
    hops: int


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Return a row's SHA-256 digest. Each field is encoded as "<UTF-8 byte length>:<text>", or "-" if null."""
    texts = (
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    encoded = (
        F.ifnull(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*encoded), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    arity: int = ARITY,
    *,
    carry: Sequence[str] = (),
    block_nodes: int = 1024,
) -> DataFrame:
    """Return one row per row of ``docs``, with the ``MANIFEST_COLUMNS`` and the pass-through columns in ``carry``.

    ``proof`` has one step per level, from leaf to root, holding the raw digests of the siblings ``before`` and
    ``after`` the node. Sources are ordered bytewise and their leaves by doc_id, nulls first, with ties broken by
    digest. Each duplicate row gets its own leaf. Null and empty fields hash differently, texts are never truncated,
    other columns are ignored, and empty input returns no rows. Each group holds at most ``block_nodes`` adjacent
    nodes regardless of source size; this setting does not affect the result.
    """
    if not 2 <= arity <= block_nodes:
        raise ValueError(
            f"A parent must have from 2 to {block_nodes} children, not {arity}."
        )
    if conflicting_columns := [
        name for name in carry if name.lower() in MANIFEST_COLUMNS
    ]:
        raise ValueError(f"The manifest has its own {conflicting_columns}.")
    entry = F.struct("doc_id", "source", leaf_digest(fields).alias("leaf"), *carry)
    hashed = materialize(
        docs.select(
            F.struct("source").alias("key"), entry.alias("entry"), _input_partition_id()
        )
    )
    heights = (
        hashed.groupBy("key")
        .agg(_tree_height(F.count("*"), arity).alias("height"))
        .withColumn("top", F.lit(_TOP_TREE_ID))
    )
    sources = materialize(with_row_number(heights, "top", ["key"], "tree").drop("top"))
    n_sources, max_height = sources.agg(
        F.count("*"), F.ifnull(F.max("height"), F.lit(0))
    ).first()
    tree_entries = salted_join(hashed, sources, "key", ["origin"])
    leaves = materialize(
        with_row_number(
            tree_entries, "tree", ["entry.doc_id", "entry.leaf", "origin"], "position"
        )
    )

    source_trees = _build_merkle_trees(
        leaves.withColumn("digest", F.unhex("entry.leaf")),
        max_height,
        arity,
        block_nodes,
    )
    top_height = len(_powers_below(n_sources, arity))
    subroots = source_trees.tops.selectExpr(
        f"{_TOP_TREE_ID}L AS tree",
        f"{top_height} AS height",
        "tree AS position",
        "digest",
    )
    top_tree = _build_merkle_trees(subroots, top_height, arity, block_nodes)
    root = next((row.digest.hex() for row in top_tree.tops.take(1)), None)

    entries = leaves.select(
        _node_address(F.lit(0), F.col("position")).alias("node"), "entry"
    )
    nodes = source_trees.nodes.unionByName(top_tree.nodes).join(entries, "node", "left")
    return _extend_proofs_to_root(
        nodes, source_trees.hops + top_tree.hops, block_nodes
    ).select(
        "entry.doc_id",
        "entry.source",
        F.col("node.position").alias("leaf_index"),
        "entry.leaf",
        _to_hex(F.col("subroot")).alias("subroot"),
        F.lit(root).cast("string").alias("root"),
        "proof",
        *(F.col("entry")[name].alias(name) for name in carry),
    )


def proof_to_hex(proof: Column) -> Column:
    """Concatenate a proof's sibling digests into a hex string, level by level and from left to right."""
    return F.array_join(
        F.transform(
            proof, lambda step: _to_hex(F.concat(step["before"], step["after"]))
        ),
        "",
    )


def verify_proofs(manifest: DataFrame, leaf: Column) -> DataFrame:
    """Add ``folded_root``, recomputed from the ``leaf`` digest and each row's proof, and a ``verified`` flag."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return F.sha2(
            F.concat(_to_hex(step["before"]), digest, _to_hex(step["after"])), 256
        )

    recomputed = manifest.withColumn(
        "folded_root", F.aggregate("proof", leaf, hash_parent)
    )
    return recomputed.withColumn(
        "verified", F.ifnull(F.col("folded_root") == F.col("root"), F.lit(False))
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Verify documents against a stored manifest, returning doc_id and ``verified`` for each row of ``docs``.

    A document is verified if the manifest contains its digest with a valid inclusion proof, so modified or added
    documents fail verification. Duplicate rows are preserved.
    """
    leaf_status = (
        verify_proofs(manifest, F.col("leaf"))
        .groupBy("leaf")
        .agg(F.bool_or("verified").alias("verified"))
    )
    hashed = materialize(
        docs.select("doc_id", leaf_digest(fields).alias("leaf"), _input_partition_id())
    )
    return (
        salted_join(hashed, leaf_status, "leaf", ["origin"], "left")
        .select("doc_id", "verified")
        .fillna(False)
    )


def _build_merkle_trees(
    leaves: DataFrame, max_height: int, arity: int, block_nodes: int
) -> _MerkleForest:
    """Build trees from (tree, height, position, digest) rows. One shuffle computes all levels of a block's subtree."""
    stride = len(_powers_below(block_nodes + 1, arity)) - 1

    def add_level(levels: Column, _: Column) -> Column:
        children = F.element_at(levels, -1)
        starts = F.sequence(F.lit(0), F.size(children) - 1, F.lit(arity))
        parents = F.transform(
            starts,
            lambda i: F.unhex(
                F.sha2(_to_hex(_concat_digests(children, i, i + arity)), 256)
            ),
        )
        return F.array_append(levels, parents)

    node_dfs, root_dfs, frontier = [], [], leaves
    for base_level in range(0, max(max_height, 1), stride):
        blocks = frontier.groupBy(
            "tree", "height", F.expr(f"position div {arity**stride}").alias("block")
        )
        digests = F.sort_array(F.collect_list(F.struct("position", "digest")))["digest"]
        steps = F.array_repeat(
            F.lit(0), F.least(F.col("height") - base_level, F.lit(stride))
        )
        levels = F.aggregate(
            steps, F.array(digests).cast("array<array<binary>>"), add_level
        )
        subtrees = materialize(blocks.agg(levels.alias("levels")))
        block_roots = subtrees.selectExpr(
            "tree", "height", "block AS position", "element_at(levels, -1)[0] AS digest"
        )
        node_dfs.append(_init_proof_segments(subtrees, base_level, stride, arity))
        root_dfs.append(block_roots.filter(F.col("height") <= base_level + stride))
        frontier = block_roots.filter(F.col("height") > base_level + stride)
    return _MerkleForest(
        *(reduce(DataFrame.unionByName, dfs) for dfs in (node_dfs, root_dfs)),
        max(max_height, 1),
    )


def _init_proof_segments(
    blocks: DataFrame, base_level: int, stride: int, arity: int
) -> DataFrame:
    """Explode blocks into nodes, each with a single-step ``proof`` and its parent as ``ancestor``.

    The root of a source's tree is a leaf of the top tree, and a null ancestor denotes the overall root. The leaf of a
    single-leaf tree gets an empty proof segment.
    """
    digests = F.col("digests")
    in_top_tree = F.col("tree") == _TOP_TREE_ID

    def with_siblings(digest: Column, index: Column) -> Column:
        start = index - index % arity
        before = _concat_digests(digests, start, index)
        after = _concat_digests(digests, index + 1, start + arity)
        return F.struct(
            digest.alias("digest"),
            F.struct(before.alias("before"), after.alias("after")).alias("step"),
        )

    lower_levels = F.slice("levels", 1, F.greatest(F.size("levels") - 1, F.lit(1)))
    levels = blocks.select(
        "tree", "height", "block", F.posexplode(lower_levels).alias("rise", "digests")
    )
    nodes = levels.select(
        "*", F.posexplode(F.transform(digests, with_siblings)).alias("at", "own")
    )
    level = F.col("rise") + base_level
    widths = F.lit([arity ** (stride - offset) for offset in range(stride)])
    position = F.col("block") * widths[F.col("rise")] + F.col("at")
    parent = _node_address(level + 1, F.call_function("div", position, F.lit(arity)))
    subroot = _node_address(F.lit(0), F.col("tree"), F.lit(_TOP_TREE_ID))
    return nodes.select(
        _node_address(level, position).alias("node"),
        F.when(level + 1 < F.col("height"), parent)
        .when(~in_top_tree, subroot)
        .alias("ancestor"),
        F.array_repeat("own.step", F.least("height", F.lit(1))).alias("proof"),
        F.when(in_top_tree & (level == 0), F.col("own.digest")).alias("subroot"),
    )


def _extend_proofs_to_root(
    nodes: DataFrame, max_hops: int, block_nodes: int
) -> DataFrame:
    """Return the leaves with complete proofs, given nodes at most ``max_hops`` hops from the root.

    Skew on the ancestor join key grows with each iteration, so joins are salted by blocks of adjacent nodes. Nodes
    are retained only while a later jump can still reach them.
    """
    distance, is_leaf = 1, F.isnotnull("entry")
    while distance < max_hops:
        nodes, distance = materialize(nodes), 2 * distance
        next_segment = F.struct("ancestor", "proof", "subroot").alias("onward")
        ancestors = nodes.filter(~is_leaf).select(
            F.col("node").alias("ancestor"), next_segment
        )
        active_nodes = nodes.filter(
            f"node.tree = {_TOP_TREE_ID} OR node.level % {distance} = 0"
        )
        active_nodes = active_nodes.withColumn(
            "block", F.expr(f"struct(node.tree, node.position div {block_nodes})")
        )
        nodes = salted_join(
            active_nodes, ancestors, "ancestor", ["block"], "left"
        ).select(
            "node",
            "entry",
            "onward.ancestor",
            F.concat("proof", F.ifnull("onward.proof", F.array())).alias("proof"),
            F.ifnull("subroot", "onward.subroot").alias("subroot"),
        )
    return nodes.filter(is_leaf)


def _input_partition_id() -> Column:
    """Return the input partition id, used as a salt to distribute even identical rows across tasks."""
    return F.spark_partition_id().alias("origin")


def _node_address(
    level: Column, position: Column, tree: Column | None = None
) -> Column:
    tree = F.col("tree") if tree is None else tree
    return F.struct(
        tree.cast("long").alias("tree"),
        level.alias("level"),
        position.alias("position"),
    )


def _powers_below(limit: int, arity: int) -> list[int]:
    return list(
        takewhile(
            lambda power: power < limit, (arity**exponent for exponent in count())
        )
    )


def _tree_height(n_leaves: Column, arity: int) -> Column:
    return F.size(
        F.filter(F.lit(_powers_below(1 << 63, arity)), lambda power: power < n_leaves)
    )


def _concat_digests(digests: Column, start: Column, stop: Column) -> Column:
    return F.aggregate(
        F.slice(digests, start + 1, stop - start),
        F.lit(b""),
        lambda acc, digest: F.concat(acc, digest),
    )


def _to_hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))
