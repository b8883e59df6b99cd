"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

When split into ``d // 2 + 1`` segments, two fingerprints within Hamming distance ``d`` have a segment that differs in
at most one bit. They therefore share that segment or a single-wildcard variant of it, so an equi-join finds every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliovane.llm.components import find_connected_components, reduce_to_star_edges
from heliovane.llm.frames import document_key, salted_join, unique_column_name
from heliovane.llm.texts import map_texts, offsets, chunk_slices
from heliovane.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 20


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    Shingles are word n-grams, split on ASCII whitespace with A-Z lowercased, and are not deduplicated. A bit is set if
    more than half of their XXH64 hashes have it set. A text with fewer than ``shingle_words`` words is a single
    shingle. Null texts and texts with no words hash to 0.
    """

    def simhash(data: bytes) -> int:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, start, None)
                    for start in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
        bit_counts = np.zeros(64, dtype=np.int64)
        n_shingles = 0
        while len(
            batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), dtype=np.uint64)
        ):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            n_shingles += len(batch)
        return np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0]

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(data) for data in texts.cast(pa.large_binary()).to_pylist()],
            pa.int64(),
        )

    return map_texts(text, simhash_batch, "long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id (the smallest id in the connected component) for each row.

    Texts with no words share fingerprint 0 and are clustered like any other. Rows with a null id are clustered too, but
    never supply the component_id. Duplicate rows are preserved and other columns are ignored. Long texts are not
    truncated, tied fingerprint bits are 0, and empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    clusters = _cluster_fingerprints(fingerprints, F.col("doc_id"), max_distance)
    component_ids = clusters.groupBy("root").agg(F.min("first").alias("component_id"))
    assignments = salted_join(clusters, component_ids, "root", ["fingerprint"]).select(
        "fingerprint", "component_id"
    )
    return salted_join(fingerprints, assignments, "fingerprint", ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id (nulls last), with all its columns.

    Edge cases are handled as in ``find_near_duplicates``. The texts are shuffled once, and each task emits at most two
    copies of a duplicate row.
    """
    fingerprints = docs.select(
        document_key().alias("key"),
        fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
    )
    clusters = _cluster_fingerprints(
        materialize(fingerprints),
        F.struct(F.isnull("key.doc_id").alias("unnamed"), "key"),
        max_distance,
    )
    key_col, row_num_col, keep_col = (
        unique_column_name(docs, name) for name in ("key", "copy", "stays")
    )
    markers = (
        clusters.groupBy("root")
        .agg(F.min("first")["key"].alias(key_col))
        .select(key_col, F.lit(True).alias(keep_col))
    )
    # A key's marker sorts before its rows, so a single window both identifies the keys to keep and picks one row each.
    window = (
        Window.partitionBy(key_col)
        .orderBy(F.desc(keep_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_markers = docs.withColumn(key_col, document_key()).unionByName(
        markers, allowMissingColumns=True
    )
    ranked = with_markers.withColumns(
        {
            row_num_col: F.row_number().over(window),
            keep_col: F.first(keep_col).over(window),
        }
    )
    return ranked.filter((F.col(row_num_col) == 2) & F.col(keep_col)).drop(
        key_col, row_num_col, keep_col
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, list_size: int = 256
) -> DataFrame:
    """Return edges (high, low) that connect the distinct ``fingerprints`` into near-duplicate components.

    Two fingerprints are connected if and only if a chain of pairs within Hamming distance ``max_distance`` joins them.
    Those sharing a segment are grouped into buckets of about ``list_size``. The join pairs up buckets, and tasks verify
    the candidates and emit only a spanning forest, so a dense cluster is never written out pair by pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    buckets = _bucket_by_segment(fingerprints, max_distance // 2 + 1, list_size)
    variants = buckets.withColumn(
        "wildcard", F.explode(F.sequence("first_bit", "last_bit"))
    )
    mask = F.expr("shiftleft(1L, wildcard)")
    # Segments that differ by one bit join on the variant for that bit, which is unset in one and set in the other.
    bit_unset = variants.filter(F.col("value").bitwiseAND(mask) == 0)
    bit_flipped = variants.filter(F.col("value").bitwiseAND(mask) != 0).withColumn(
        "value", F.col("value").bitwiseXOR(mask)
    )
    exact_matches = buckets.filter(F.col("n_sharing") > 1).withColumn(
        "wildcard", F.lit(-1)
    )

    def build_join_side(df: DataFrame, side: str) -> DataFrame:
        side_cols = (F.col("part").alias(f"{side}_part"), F.col("prints").alias(side))
        return df.unionByName(exact_matches).select(
            "value", "first_bit", "wildcard", *side_cols
        )

    pairs = build_join_side(bit_unset, "left").join(
        build_join_side(bit_flipped, "right").hint("merge"),
        ["value", "first_bit", "wildcard"],
    )
    pairs = pairs.filter("wildcard >= 0 OR left_part <= right_part").select(
        "left", "right"
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_counts = (
                batch["left"].value_lengths().to_numpy()
                * batch["right"].value_lengths().to_numpy()
            )
            for row_slice in chunk_slices(pair_counts, _PAIRS_PER_BATCH):
                edges = _find_close_pairs(
                    batch["left"][row_slice], batch["right"][row_slice], max_distance
                )
                yield pa.record_batch(
                    list(reduce_to_star_edges(*edges)), ["high", "low"]
                )

    return pairs.repartition("left", "right").mapInArrow(
        verify_candidates, "high long, low long"
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with its minimum ``sort_key`` as ``first`` and its component's ``root``."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_connected_components(
        link_fingerprints(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = nodes.join(roots, "fingerprint", "left")
    return materialize(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))


def _bucket_by_segment(
    fingerprints: DataFrame, n_segments: int, list_size: int
) -> DataFrame:
    """Group fingerprints by segment value and hash-partition each group into buckets of about ``list_size``."""

    def extract_segment(start: int, stop: int) -> Column:
        mask = F.shiftleft(
            F.shiftrightunsigned(F.lit(-1).cast("long"), 64 - (stop - start)), start
        )
        value = F.col("fingerprint").bitwiseAND(mask)
        return F.struct(
            value.alias("value"),
            F.lit(start).alias("first_bit"),
            F.lit(stop - 1).alias("last_bit"),
        )

    bit_ranges = pairwise(64 * i // n_segments for i in range(n_segments + 1))
    segments = fingerprints.select(
        "fingerprint",
        F.explode(F.array(*(extract_segment(*bounds) for bounds in bit_ranges))).alias(
            "segment"
        ),
    )
    segment_counts = segments.groupBy("segment").agg(F.count("*").alias("n_sharing"))
    bucket_id = F.pmod(F.hash("fingerprint"), F.ceil(F.col("n_sharing") / list_size))
    with_counts = salted_join(
        segments, segment_counts, "segment", ["fingerprint"]
    ).select("segment.*", "n_sharing", "fingerprint")
    buckets = with_counts.groupBy(
        "value", "first_bit", "last_bit", "n_sharing", bucket_id.alias("part")
    )
    return materialize(
        buckets.agg(F.sort_array(F.collect_list("fingerprint")).alias("prints"))
    )


def _find_close_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs within Hamming distance ``max_distance`` in the cross product of each row's two lists."""
    n_left = left.value_lengths().to_numpy()
    n_right = right.value_lengths().to_numpy()
    n_candidates = np.repeat(n_right, n_left)
    right_starts = np.repeat(offsets(n_right)[:-1], n_left)
    right_indices = np.arange(n_candidates.sum()) + np.repeat(
        right_starts - offsets(n_candidates)[:-1], n_candidates
    )
    left_values = np.repeat(left.flatten().to_numpy(), n_candidates)
    right_values = right.flatten().to_numpy()[right_indices]
    is_close = (
        np.bitwise_count((left_values ^ right_values).view(np.uint64)) <= max_distance
    )
    return left_values[is_close], right_values[is_close]
