"""Test that sequence packing is lossless, and check packing plans against bounds and brute force."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heliovane.llm import queries
from heliovane.llm.configurations import (
    pack_best_fit,
    solve_knapsack,
    plan_sequences,
    solve_relaxation,
)
from heliovane.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from tests.llm.samples import edge_case_rows, stored, sorted_tuples


@pytest.fixture(scope="module")
def vocabulary():
    return queries.tokenizer_file(queries.WORD_TOKENIZER_FILE)


def expected_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def count_gapless_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *starts, end = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == starts and end <= capacity
    return len(sequences)


def test_sample_corpus_packing_is_lossless_and_near_optimal(spark, corpus, vocabulary):
    packed_rows = queries.packed_pieces(spark, corpus).collect()
    expected = expected_pieces(
        ((doc["doc_id"], doc["text"]) for doc in stored(corpus, "documents")),
        vocabulary,
        4096,
    )
    assert sorted_tuples(row[:5] for row in packed_rows) == sorted_tuples(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        count_gapless_sequences(packed_rows, 4096)
        <= math.ceil(sum(row.length for row in packed_rows) / 4096) + 1
    )


def test_edge_case_rows_round_trip_through_packed_sequences(documents, vocabulary):
    rows = [*edge_case_rows(), (70, "a " * 63), (71, "a " * 64)]
    pieces_df = tokenize_and_chunk(documents(rows), vocabulary, 64).withColumns(
        {"row": F.lit(7), "offset": F.lit(-1)}
    )
    packed_df = pack_pieces(pieces_df, 64)
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted_tuples(row[:5] for row in packed_rows) == sorted_tuples(
        expected_pieces(rows, vocabulary, 64)
    )
    assert count_gapless_sequences(packed_rows, 64) == len(sequences)
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert (
            sequence.token_ids[4 * row.offset : 4 * (row.offset + row.length)]
            == row.token_ids
        )
        assert (
            sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
            and row.row == 7
        )


def test_empty_table_produces_no_sequences(documents, vocabulary):
    assert pack_pieces(tokenize_and_chunk(documents([]), vocabulary)).count() == 0


def test_rejects_whitespace_preserving_tokenizer(documents):
    with pytest.raises(ValueError, match="white space"):
        tokenize_and_chunk(documents([]), queries.tokenizer_file("byte_bpe_50k.json"))


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 20), st.integers(1, 50), st.integers(1, 6)),
        min_size=1,
        max_size=4,
    )
)
def test_knapsack_solution_is_optimal(items):
    lengths, prices, limits = np.array(items).T
    counts = solve_knapsack(lengths, prices, limits, 20)
    feasible = (
        choice
        for choice in product(*(range(limit + 1) for limit in limits))
        if lengths @ choice <= 20
    )
    assert (
        counts @ lengths <= 20
        and (counts <= limits).all()
        and counts @ prices == max(map(prices.dot, feasible))
    )


@settings(max_examples=20, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 50), st.integers(1, 5) | st.integers(1, 10**10), max_size=20
    )
)
def test_plan_satisfies_demand_exactly(demand):
    planned_counts = Counter()
    for configuration, count in plan_sequences(demand, 50).items():
        assert sum(configuration) <= 50 and count > 0
        planned_counts.update(
            {
                length: copies * count
                for length, copies in Counter(configuration).items()
            }
        )
    assert planned_counts == demand


def test_linear_program_reaches_optimum_when_best_fit_is_suboptimal():
    demand = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert sum(solve_relaxation(demand, 1000).values()) == pytest.approx(900, rel=0.01)
    assert (
        plan_sequences(demand, 1000).total() == 900
        and pack_best_fit({}, demand, 1000).total() == 1100
    )


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    (first, *rest), bins = lengths, enumerate([*loads, 0])
    candidates = (
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in bins
        if load + first <= capacity
    )
    return min(
        brute_force_min_bins(rest, capacity, candidate) for candidate in candidates
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.integers(3, 20), max_size=9))
def test_small_plans_use_minimum_number_of_sequences(lengths):
    assert plan_sequences(Counter(lengths), 30).total() == brute_force_min_bins(
        lengths, 30
    )


@pytest.mark.parametrize("seed", range(3))
def test_plan_uses_no_more_sequences_than_best_fit(seed):
    demand = Counter(np.random.default_rng(seed).integers(1, 301, 3000).tolist())
    assert plan_sequences(demand, 300).total() <= pack_best_fit({}, demand, 300).total()
