"""Test top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from heliovane.llm import queries
from heliovane.llm.vector_search import (
    ApproximationFile,
    Cells,
    build_index,
    quantize_embeddings,
    find_nearest_neighbours,
)
from tests.llm.samples import stored, sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, every=1, k=5):
    valid_rows = (
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    )
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding]
        for vec_id, embedding in valid_rows
    }
    for query_id in (vec_id for vec_id in vectors if vec_id % every == 0):
        candidate_ids = vectors.keys() - {query_id}
        scores = (
            (
                sum(a * b for a, b in zip(vectors[query_id], vectors[candidate_id])),
                candidate_id,
            )
            for candidate_id in candidate_ids
        )
        clamped_scores = (
            (min(max(score, -(2**63)), 2**63 - 1), candidate_id)
            for score, candidate_id in scores
        )
        for rank, (score, candidate_id) in enumerate(
            sorted(clamped_scores, key=lambda pair: (-pair[0], pair[1]))[:k], 1
        ):
            yield query_id, rank, candidate_id, score


def test_sample_embeddings_match_brute_force(spark, corpus):
    rows = [(row["vec_id"], row["embedding"]) for row in stored(corpus, "embeddings")]
    assert sorted_tuples(
        queries.nearest_embeddings(spark, corpus).collect()
    ) == sorted_tuples(brute_force_top_k(rows, every=50))


@pytest.mark.parametrize("cell_bits", [1, 8])
def test_handles_ties_duplicates_and_edge_case_vectors_across_blocks(spark, cell_bits):
    rng = np.random.default_rng(0)
    rows = [
        (n, [0.5] * 4 if n % 3 == 0 else (rng.integers(-2, 3, 4) / 256).tolist())
        for n in range(-20, 200)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [-1e-9],
        [0.1] * 9,
    ]
    edge_cases += [[1e6, -1e6], [1e15] * 4, [1e14]]
    rows += [*enumerate(edge_cases, 200), rows[0], (None, [1.0])]
    vectors = quantize_embeddings(
        spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 AS vector", "0 AS block")
    )
    neighbours = find_nearest_neighbours(
        build_index(vectors, cell_bits, block_rows=60), vectors, query_rows=100
    )
    assert sorted_tuples(neighbours.collect()) == sorted_tuples(brute_force_top_k(rows))


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_fewer_candidates_than_k(spark, n_rows):
    rows = [(n, [n + 0.5]) for n in range(n_rows)]
    vectors = quantize_embeddings(spark.createDataFrame(rows, SCHEMA))
    assert sorted_tuples(
        find_nearest_neighbours(build_index(vectors), vectors).collect()
    ) == sorted_tuples(brute_force_top_k(rows))


@pytest.mark.parametrize("bits", [7, 15, 31])
def test_search_is_exact_at_integer_type_boundaries(spark, bits):
    values = [2**bits - 1, 2**bits, -(2**bits), -(2**bits) - 1, 0, -1]
    rows = [(value, [value / 256]) for value in values]
    vectors = quantize_embeddings(spark.createDataFrame(rows, SCHEMA))
    neighbours = find_nearest_neighbours(
        build_index(vectors, block_rows=1), vectors, query_rows=1
    )
    assert sorted_tuples(neighbours.collect()) == sorted_tuples(brute_force_top_k(rows))


def test_index_stores_small_components_in_one_byte(spark):
    vectors = spark.range(1000).selectExpr(
        "id AS vec_id", "array_repeat(id % 256 - 128, 16) AS vector"
    )
    assert len(build_index(vectors).first()["vectors"]) < 1.1 * 1000 * 16


def test_score_bounds_prune_most_exact_reads(spark, corpus):
    vectors = quantize_embeddings(queries.read_table(spark, corpus, "embeddings"))
    approx_file = ApproximationFile(build_index(vectors).first().asDict())
    query_rows = vectors.take(20)
    approx_file.search(
        np.array([row.vec_id for row in query_rows]),
        np.array([row.vector for row in query_rows]),
        5,
    )
    assert approx_file.reads < 0.1 * len(query_rows) * vectors.count()


def test_three_search_rounds_with_many_duplicate_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [
        (n, [0.9] * 6 if n % 3 == 1 else rng.uniform(-1, 1, 6).tolist())
        for n in range(400)
    ]
    rows += [
        (n, [10.0 ** (n - 390) * sign] * 6)
        for n in range(400, 406)
        for sign in [(-1) ** n]
    ]
    vectors = quantize_embeddings(spark.createDataFrame(rows, SCHEMA))
    neighbours = find_nearest_neighbours(
        build_index(vectors, block_rows=10), vectors, k=2, query_rows=300
    )
    assert sorted_tuples(neighbours.collect()) == sorted_tuples(
        brute_force_top_k(rows, k=2)
    )


def test_threshold_from_earlier_blocks_reduces_reads_and_output_rows(spark, corpus):
    vectors = quantize_embeddings(queries.read_table(spark, corpus, "embeddings"))
    block = build_index(vectors).first().asDict()
    query_row = vectors.first()

    def search(*threshold):
        approx_file = ApproximationFile(block)
        batches = approx_file.search(
            np.array([query_row.vec_id]),
            np.array([query_row.vector]),
            5,
            np.array([threshold]) if threshold else None,
        )
        return [
            (score, vec_id) for batch in batches for _, vec_id, score in batch.T
        ], approx_file.reads

    top_k, baseline_reads = search()
    score, vec_id = top_k[1]
    assert search(score, vec_id + 1)[0] == top_k[:2]
    assert search(score, vec_id - 1)[0] == top_k[:1]
    assert search(*top_k[0])[1] < baseline_reads
    assert search(10 * top_k[0][0], 0) == ([], 0)


def test_cell_bounds_prune_most_blocks_given_score_threshold(spark):
    rows = list(enumerate(np.random.default_rng(2).uniform(-1, 1, (2000, 8)).tolist()))
    vectors = quantize_embeddings(spark.createDataFrame(rows, SCHEMA))
    query = np.floor(256 * np.array([rows[0][1]]))
    kth_score = list(brute_force_top_k(rows, every=len(rows)))[-1][3]
    blocks = build_index(vectors, block_rows=50).select("edges", "cells").collect()
    assert (
        1
        <= sum(
            Cells(block.asDict()).best_bounds(query)[0] >= kth_score for block in blocks
        )
        <= len(blocks) / 4
    )
