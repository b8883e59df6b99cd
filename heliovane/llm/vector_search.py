"""Exact top-k inner-product search with vector-approximation files (Weber, Schek and Blott, 1998).

Every dimension of a block of vectors is cut into cells, and a vector is approximated by the cells that it lies in.
The cells bound its distance from a query, which here is the negated inner product. A search scans the approximations
and then reads exact vectors by rising lower bound, until no unread vector can displace the k-th result.

Blocks are searched in waves of growing size. Each query carries its k-th result so far into the next wave as the bar
to clear, so its exact reads and its shuffled rows grow with the logarithm of the number of blocks. Only the cells
meet every query. A block's exact vectors move only to the queries for which some cell clears the bar.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from heliovane.llm.frames import salted_join
from heliovane.llm.texts import chunk_slices
from heliovane.session import materialize

_INDEX_SCHEMA = "block long, ids binary, edges binary, cells binary, vectors binary"
_BATCH_SCHEMA = "batch long, ids binary, vectors binary, bars binary"
_LONG_ARRAY_TYPE = pa.list_(pa.int64())
_CANDIDATE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "vec_id": pa.int64(),
        "vector": _LONG_ARRAY_TYPE,
        "bar": _LONG_ARRAY_TYPE,
    }
)
_BOUNDS_PER_BATCH = 1 << 20
_ROUND_GROWTH_FACTOR = 16
_LONG_LIMITS = np.iinfo(np.int64)
# The score and id that no result ranks behind.
NO_THRESHOLD = (_LONG_LIMITS.min, _LONG_LIMITS.max)


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Turn (vec_id, embedding) into (vec_id, vector), each component x becoming floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are left out. An id counts once; if its rows
    disagree, the greatest vector holds.
    """
    finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = embeddings.where(F.col("vec_id").isNotNull() & finite)
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def build_index(
    vectors: DataFrame, cell_bits: int = 6, block_rows: int = 8192
) -> DataFrame:
    """The stored approximation file of all (vec_id, vector) rows: one row per block of about ``block_rows``.

    Ids are hashed to blocks, so copies of one vector spread evenly. Each block has its own cell edges, the quantiles
    of its own components; nothing is fitted on a sample. Each array is stored in the narrowest type that holds it.
    """
    if not 1 <= cell_bits <= 8:
        raise ValueError("cell_bits must lie between 1 and 8")

    def approximate(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        exact = _to_padded_matrix(block["vector"])
        ranks = np.linspace(0, len(exact) - 1, 2**cell_bits + 1).round().astype(int)
        edges = np.sort(exact, axis=0)[ranks]
        cells = np.stack(
            [
                np.searchsorted(cuts[1:-1], values, "right")
                for cuts, values in zip(edges.T, exact.T)
            ],
            1,
        )
        arrays = {
            "ids": block["vec_id"].to_numpy(),
            "edges": edges,
            "cells": cells,
            "vectors": exact,
        }
        return pa.table(
            {
                "block": block["block"][:1],
                **{name: [_serialize_array(array)] for name, array in arrays.items()},
            }
        )

    blocks = vectors.select(
        "vec_id",
        "vector",
        _block(math.ceil(vectors.count() / block_rows)).alias("block"),
    )
    return materialize(blocks.groupBy("block").applyInArrow(approximate, _INDEX_SCHEMA))


def find_nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int = 5, query_rows: int = 4096
) -> DataFrame:
    """For each of the (vec_id, vector) ``queries``, its ``k`` highest inner products: query_id, rank, vec_id, score.

    The row with the query's own id is no candidate, ties go to the smaller id, and fewer candidates give fewer rows.
    Shorter vectors count as padded with zeros, and scores beyond a long stay at its limit. Other columns are ignored,
    and an empty index or no queries give no rows. Each task searches one index block for about ``query_rows`` queries
    and passes on at most k rows per query. Waves meet in the shared folder, so a lost executor repeats no earlier wave.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = materialize(queries.select("vec_id", "vector"))
    n_batches = max(math.ceil(queries.count() / query_rows), 1)
    first, *later = _plan_search_rounds(1 + (index.agg(F.max("block")).first()[0] or 0))

    def leading(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            F.col("rank") <= k
        )

    best = leading(
        _run_search_round(
            index,
            first,
            queries.withColumn("bar", F.lit(None)),
            n_batches,
            k,
            query_rows,
        )
    )
    for wave in later:
        best = materialize(best)
        bars = best.where(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "array(score, vec_id) AS bar"
        )
        better = _run_search_round(
            index, wave, queries.join(bars, "vec_id", "left"), n_batches, k, query_rows
        )
        best = leading(best.drop("rank").unionByName(better))
    return best


def _plan_search_rounds(n_blocks: int) -> Iterator[range]:
    start, stop = 0, 1
    while start < n_blocks:
        yield range(start, min(stop, n_blocks))
        start, stop = stop, stop * _ROUND_GROWTH_FACTOR


def _run_search_round(
    index: DataFrame,
    wave: range,
    queries: DataFrame,
    n_batches: int,
    k: int,
    query_rows: int,
) -> DataFrame:
    """Per block of the wave and query, those of the block's k best that clear the query's ``bar``, if it has one."""

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), dtype=np.int64)]
        if len(asked):
            ids = asked["vec_id"].to_numpy()
            vectors = _to_padded_matrix(asked["vector"])
            bars = _to_padded_matrix(asked["bar"])
            found += ApproximationFile(block.to_pylist()[0]).search(
                ids, vectors, k, bars
            )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(found))))

    blocks = index.where(F.col("block").between(wave[0], wave[-1]))
    queries = queries.select(
        "vec_id",
        "vector",
        F.coalesce("bar", F.array(*map(F.lit, NO_THRESHOLD))).alias("bar"),
    )
    survivors = materialize(
        _find_candidate_blocks(blocks.drop("vectors"), wave, queries, n_batches)
    )
    lanes = survivors.groupBy("block").agg(
        F.ceil(F.count("*") / query_rows).alias("n_lanes")
    )
    asked = salted_join(survivors, lanes, "block", ["vec_id"]).withColumn(
        "lane", F.pmod(F.hash("vec_id"), "n_lanes")
    )
    fetched = blocks.join(lanes, "block").selectExpr(
        *blocks.columns, "explode(sequence(0L, n_lanes - 1)) AS lane"
    )
    asked = asked.selectExpr("block AS wanted", "lane", *queries.columns)
    tiles = fetched.groupBy("block", "lane").cogroup(asked.groupBy("wanted", "lane"))
    return tiles.applyInArrow(search, "query_id long, vec_id long, score long")


def _find_candidate_blocks(
    cells: DataFrame, wave: range, queries: DataFrame, n_batches: int
) -> DataFrame:
    """Each query, once for every ``block`` that has a cell whose bound clears its bar."""

    def bundle(batch: pa.Table) -> pa.Table:
        arrays = {
            "ids": batch["vec_id"].to_numpy(),
            "vectors": _to_padded_matrix(batch["vector"]),
            "bars": _to_padded_matrix(batch["bar"]),
        }
        return pa.table(
            {
                "batch": batch["batch"][:1],
                **{name: [_serialize_array(array)] for name, array in arrays.items()},
            }
        )

    def scan(block: pa.Table, batch: pa.Table) -> pa.Table:
        if not (len(block) and len(batch)):
            return _CANDIDATE_SCHEMA.empty_table()
        ids, vectors, bars = (
            _deserialize_array(batch[name][0].as_py())
            for name in ("ids", "vectors", "bars")
        )
        left = Cells(block.to_pylist()[0]).best_bounds(vectors) >= bars[:, 0]
        columns = [
            np.full(left.sum(), block["block"][0].as_py()),
            ids[left],
            list(vectors[left]),
            list(bars[left]),
        ]
        return pa.table(columns, schema=_CANDIDATE_SCHEMA)

    dealt = queries.withColumn("batch", _block(n_batches)).groupBy("batch")
    batches = dealt.applyInArrow(bundle, _BATCH_SCHEMA).withColumn(
        "block", _explode_range(wave)
    )
    blocks = cells.drop("ids").withColumn("batch", _explode_range(range(n_batches)))
    tiles = blocks.groupBy("block", "batch").cogroup(batches.groupBy("block", "batch"))
    return tiles.applyInArrow(scan, from_arrow_schema(_CANDIDATE_SCHEMA))


class Cells:
    """The approximations in one row of the index."""

    def __init__(self, row: dict) -> None:
        edges = _deserialize_array(row["edges"]).astype(np.float64)
        cells = _deserialize_array(row["cells"])
        low = np.take_along_axis(edges[:-1], cells, 0)
        high = np.take_along_axis(edges[1:], cells, 0)
        # The cells are widened by far more than rounding can cost, so that the bounds hold for any magnitude.
        slack = 1e-12 * (np.abs(low) + np.abs(high))
        self._walls, (self._n_rows, self._dimensions) = (
            np.hstack([high + slack, low - slack]).T,
            cells.shape,
        )

    def best_bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query, a score that no vector of the block exceeds."""
        floats = self._fitted(queries).astype(np.float64)
        return _to_score_bounds(
            np.concatenate(
                [self._highest(floats[some]).max(axis=1) for some in self._few(queries)]
            )
        )

    def _fitted(self, queries: np.ndarray) -> np.ndarray:
        """The queries in the block's dimensions. Components beyond those would only meet padding."""
        return np.pad(
            queries, ((0, 0), (0, max(self._dimensions - queries.shape[1], 0)))
        )[:, : self._dimensions]

    def _few(self, queries: np.ndarray) -> Iterator[slice]:
        return chunk_slices(np.full(len(queries), self._n_rows), _BOUNDS_PER_BATCH)

    def _highest(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product of each query with any point of each vector's cell."""
        return np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]) @ self._walls


class ApproximationFile(Cells):
    """One whole row of the index, opened for searching. ``reads`` counts the exact vectors that searches have read."""

    def __init__(self, row: dict) -> None:
        super().__init__(row)
        self.reads = 0
        self._ids = _deserialize_array(row["ids"])
        self._vectors = np.load(io.BytesIO(row["vectors"]))

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        bars: np.ndarray | None = None,
    ) -> list[np.ndarray]:
        """Three rows, its id and the ids and scores of its k best in this block, for each query that may have any.

        ``bars`` has a (score, id) per query. What ranks behind that is not returned, and mostly not read either.
        """
        found, queries = [], self._fitted(queries)
        bars = np.tile(NO_THRESHOLD, (len(ids), 1)) if bars is None else bars
        for some in self._few(queries):
            floats = queries[some].astype(np.float64)
            at_most = self._highest(floats)
            hopeful = np.flatnonzero(
                _to_score_bounds(at_most.max(axis=1)) >= bars[some, 0]
            )
            bounds = _to_score_bounds(
                -self._highest(-floats[hopeful])
            ), _to_score_bounds(at_most[hopeful])
            for at, least, most in zip(hopeful + some.start, *bounds):
                score, last = bars[at]
                allowed = (most >= score) & (self._ids != ids[at])
                rows, scores = self._refine(queries[at], least, most, allowed, k)
                clears = (scores > score) | (scores == score) & (
                    self._ids[rows] <= last
                )
                found.append(
                    np.stack([np.full(len(rows), ids[at]), self._ids[rows], scores])[
                        :, clears
                    ]
                )
        return found

    def _refine(
        self,
        query: np.ndarray,
        at_least: np.ndarray,
        at_most: np.ndarray,
        allowed: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Read the most promising vectors, twice as many each time, until the next one cannot beat the k-th."""
        sure = at_least[allowed]
        waiting = np.flatnonzero(
            allowed
            & (at_most >= (np.partition(sure, -k)[-k] if len(sure) > k else -np.inf))
        )
        waiting = waiting[np.argsort(-at_most[waiting], kind="stable")]
        rows = waiting[:0]
        scores = np.empty(0, dtype=np.int64)
        step = k
        while len(waiting):
            if len(rows) == k and (float(at_most[waiting[0]]), -waiting[0]) < (
                int(scores[-1]),
                -rows[-1],
            ):
                break
            rows = np.append(rows, waiting[:step])
            scores = np.append(scores, self._exact(waiting[:step], query))
            best = np.lexsort((rows, ~scores))[:k]
            rows = rows[best]
            scores = scores[best]
            waiting = waiting[step:]
            step = 2 * step
        return rows, scores

    def _exact(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        self.reads += len(rows)
        vectors = self._vectors[rows].astype(np.int64)
        if (
            np.abs(vectors.astype(np.float64)) @ np.abs(query.astype(np.float64))
        ).max() < 2.0**62:
            return vectors @ query
        return np.clip(
            vectors.astype(object) @ query.astype(object),
            _LONG_LIMITS.min,
            _LONG_LIMITS.max,
        ).astype(np.int64)


def _block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(n_blocks, 1)))


def _explode_range(numbers: range) -> Column:
    return F.explode(
        F.sequence(F.lit(numbers[0]).cast("long"), F.lit(numbers[-1]).cast("long"))
    )


def _to_score_bounds(bounds: np.ndarray) -> np.ndarray:
    """Bounds on inner products as bounds on scores, which are whole and stay within a long."""
    return np.clip(np.floor(bounds), float(_LONG_LIMITS.min), float(_LONG_LIMITS.max))


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, padded with zeros."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(lengths.max(), 1)), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _serialize_array(integers: np.ndarray) -> bytes:
    """An array with its shape, in the narrowest signed type that holds every value."""
    buffer = io.BytesIO()
    np.save(
        buffer,
        integers.astype(np.min_scalar_type(min(integers.min(), ~integers.max()))),
    )
    return buffer.getvalue()


def _deserialize_array(packed: bytes) -> np.ndarray:
    return np.load(io.BytesIO(packed)).astype(np.int64)
