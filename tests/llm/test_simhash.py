"""Test SimHash fingerprints, near-duplicate edges and connected components against brute-force references."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from heliovane.llm import queries
from heliovane.llm.components import find_connected_components
from heliovane.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from tests.llm.samples import edge_case_rows, prose, stored, sorted_tuples, words

MASK = 2**64 - 1


def simhash(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_component_roots(fingerprints, max_distance):
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) & MASK).bit_count() <= max_distance and components[
            left
        ] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {fingerprint: min(members) for fingerprint, members in components.items()}


def expected_groups(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    roots = find_component_roots({value for _, value in fingerprints}, 3)
    group_ids = {
        roots[value]: doc_id
        for doc_id, value in sorted(
            (p for p in fingerprints if p[0] is not None), reverse=True
        )
    }
    return [
        (doc_id, value, group_ids.get(roots[value])) for doc_id, value in fingerprints
    ]


def test_sample_corpus_matches_brute_force(spark, corpus):
    expected = expected_groups(
        [(doc["doc_id"], doc["text"]) for doc in stored(corpus, "documents")]
    )
    assert sorted_tuples(
        queries.duplicate_groups(spark, corpus).collect()
    ) == sorted_tuples(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )


def test_edge_case_rows_match_brute_force(documents):
    actual = find_near_duplicates(documents(edge_case_rows())).collect()
    assert sorted_tuples(
        (row[0], row[1] & MASK, row[2]) for row in actual
    ) == sorted_tuples(expected_groups(edge_case_rows()))


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_linking_preserves_connectivity_of_chains_and_cluster_exceeding_list_size(
    spark, distance
):
    rng = Random(distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = {flip_random_bits(MASK, rng.randint(1, 5)) for _ in range(400)}
    for _ in range(15):
        value = rng.getrandbits(64)
        fingerprints.update(
            value := flip_random_bits(value, rng.randint(1, distance + 1))
            for _ in range(15)
        )
    signed_fingerprints = {value - (value >> 63 << 64) for value in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    roots = dict(
        find_connected_components(
            link_fingerprints(fingerprints_df, distance, list_size=8)
        ).collect()
    )
    assert roots == {
        node: root
        for node, root in find_component_roots(signed_fingerprints, distance).items()
        if node != root
    }


def test_long_chain_forms_single_component(spark):
    roots = find_connected_components(
        spark.range(60).selectExpr("id + 1 AS high", "id AS low")
    ).collect()
    assert dict(roots) == dict.fromkeys(range(1, 61), 0)


def test_deduplication_keeps_one_row_per_group(documents):
    long_text = prose(1, 3000)
    short_text = prose(2, 50)
    null_id_text = prose(3, 50)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (9, long_text.upper()),
        (7, short_text),
        (7, short_text),
        (None, short_text),
    ]
    docs = documents(
        [
            *rows,
            (1, None),
            (2, ""),
            (None, null_id_text),
            (None, null_id_text),
            (5, prose(4, 50)),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (3, long_text + " more"),
        (7, short_text),
        (1, None),
        (None, null_id_text),
        (5, prose(4, 50)),
    ]
    assert sorted_tuples(row[:2] for row in deduplicated_df.collect()) == sorted_tuples(
        expected
    )


def test_empty_table_has_no_groups(documents):
    assert find_near_duplicates(documents([])).count() == 0
