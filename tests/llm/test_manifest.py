"""Test the Merkle manifest against reference trees built level by level in memory. All documents are synthetic."""

import pytest
from pyspark.sql import functions as F

from heliovane.llm.manifest import (
    build_manifest,
    verify_proofs,
    proof_to_hex,
    verify_documents,
)
from heliovane.session import materialize
from tests.llm.samples import digest
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def hash_leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(leaves, arity):
    """Return the Merkle root and each leaf's proof: the left and right sibling digests at every level."""
    level, positions, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(level) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                (
                    "".join(level[start:position]),
                    "".join(level[position + 1 : start + arity]),
                )
            )
        level = [
            digest(*level[start : start + arity])
            for start in range(0, len(level), arity)
        ]
        positions = [position // arity for position in positions]
    return level[0], proofs


def expected_manifest(rows, arity=3):
    """Return (row, leaf, subroot, root, proof) for each row. Row values must be in leaf field order."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, hash_leaf(row))
    )
    groups = [[row for row in sorted_rows if row[1] == source] for source in sources]
    trees = [
        build_merkle_tree([hash_leaf(row) for row in group], arity) for group in groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (row, hash_leaf(row), subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


def assert_manifest_matches(docs_df, rows, arity=3, **options):
    manifest_df = verify_proofs(
        build_manifest(docs_df, arity=arity, **options), F.col("leaf")
    )
    actual = manifest_df.select(
        "leaf", "subroot", "root", proof_to_hex(F.col("proof")), "verified", "doc_id"
    ).collect()
    expected = [
        (leaf, subroot, root, "".join(map("".join, proof)), True, row[0])
        for row, leaf, subroot, root, proof in expected_manifest(rows, arity)
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize(("arity", "block_nodes"), [(3, 9), (2, 1024)])
def test_manifest_matches_reference_for_edge_cases_and_tree_shapes(
    spark, arity, block_nodes
):
    source_sizes = {
        "hot": 250,
        "full": 9,
        "over": 10,
        "a": 1,
        "B": 2,
        "": 3,
        None: 4,
        "￿": 27,
        "😀": 28,
        "é": 1,
    }
    rows = [
        (n * 7 % 251 - 9, source, "en", n, f"text {n}")
        for source, size in source_sizes.items()
        for n in range(size)
    ]
    rows += [
        (None, "hot", None, None, None),
        (None, "hot", "", 0, ""),
        (5, "hot", "zh", 1, "风" * 300_000),
        *rows[:2],
    ]
    docs_df = make_df(spark, rows, DOCUMENT_SCHEMA).repartition(5)
    name_collision_df = docs_df.selectExpr(
        "*",
        *(f"1 AS {name}" for name in "leaf key entry tree position proof root".split()),
    )
    assert_manifest_matches(name_collision_df, rows, arity, block_nodes=block_nodes)


@pytest.mark.parametrize("size", [1, 4])
def test_single_source_or_leaf_becomes_root(spark, size):
    rows = [(n, "only", "en", 1, "x") for n in range(size)]
    assert_manifest_matches(make_df(spark, rows, DOCUMENT_SCHEMA), rows)


def test_verification_fails_for_changed_or_added_documents_and_forged_entries(spark):
    rows = [(n, f"s{n % 2}", "en", 3, "a\nb") for n in range(8)]
    manifest_df = materialize(build_manifest(make_df(spark, rows, DOCUMENT_SCHEMA)))
    changed = (2, "s0", "en", 3, "ab")
    forged = (3, "s1", "en", 3, "ab")
    manifest_df = manifest_df.withColumn(
        "leaf", F.when(F.col("doc_id") == 3, hash_leaf(forged)).otherwise(F.col("leaf"))
    )
    tampered_df = make_df(
        spark,
        [rows[0], rows[1], rows[1], changed, forged, (9, *rows[0][1:])],
        DOCUMENT_SCHEMA,
    )
    actual = sorted(verify_documents(tampered_df, manifest_df).collect())
    assert actual == [
        (0, True),
        (1, True),
        (1, True),
        (2, False),
        (3, False),
        (9, False),
    ]


def test_handles_empty_table_and_rejects_invalid_arguments(spark):
    empty_df = make_df(spark, [], DOCUMENT_SCHEMA)
    assert build_manifest(empty_df).collect() == []
    for options in ({"arity": 1}, {"carry": ["source"]}):
        with pytest.raises(ValueError):
            build_manifest(empty_df, **options)
