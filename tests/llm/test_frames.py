"""Test that the helpers for skewed keys match their standard equivalents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from heliovane.llm.frames import with_row_number, salted_join
from heliovane.llm.texts import chunk_slices, split_words
from tests.llm.samples import EDGE_CASE_TEXTS, sorted_tuples, words


def test_salted_join_matches_plain_join(spark):
    skewed_df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 200 THEN 0 WHEN id < 290 THEN id END AS key", "1 AS salt"
    )
    lookup_df = spark.range(250).selectExpr("id AS key", "-id AS value")
    for how in ("inner", "left"):
        assert sorted_tuples(
            salted_join(skewed_df, lookup_df, "key", ["id"], how).collect()
        ) == sorted_tuples(skewed_df.join(lookup_df, "key", how).collect())


def test_row_numbers_are_sequential_across_partitions(spark):
    skewed_df = (
        spark.range(1000)
        .selectExpr("id", "IF(id < 900, 0, id % 7) AS team", "1 AS place")
        .repartition(5)
    )
    numbered = with_row_number(skewed_df, "team", [F.desc("id")], "n").collect()
    for team in range(7):
        members = sorted(
            (row for row in numbered if row.team == team), key=lambda row: -row.id
        )
        assert [row.n for row in members] == list(range(len(members)))
    assert {row.place for row in numbered} == {1}


def test_chunks_respect_size_limit_unless_single_item_exceeds_it():
    assert list(chunk_slices(np.array([2, 2, 9, 0, 4, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_splits_sliced_array_on_ascii_whitespace():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    actual = split_words(pa.array(["skipped words", *texts])[1:])
    assert actual.counts.tolist() == [len(words(text)) for text in texts]
    assert actual.distinct.take(actual.codes).to_pylist() == [
        word for text in texts for word in words(text)
    ]
