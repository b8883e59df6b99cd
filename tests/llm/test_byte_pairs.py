"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import hashlib
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heliovane.llm import queries
from heliovane.llm.byte_pairs import (
    SPLIT_PATTERN,
    PairMerger,
    decode_ids,
    encode_documents,
    read_ranks,
)
from heliovane.llm.piece_splitter import PieceSplitter
from tests.llm.samples import edge_case_rows, prose, stored, sorted_tuples


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(queries.tokenizer_file(queries.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def encoders(ranks):
    return PairMerger(ranks), make_tiktoken_encoding(ranks)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text("aeilnst", min_size=1, max_size=70)
        | st.text("=-!", min_size=1, max_size=70),
        max_size=5,
    )
)
def test_small_and_large_batches_merge_leftmost_pair_on_ties(encoders, pieces):
    merger, reference = encoders
    for copies in (1, 40):
        encoded = merger.encode(
            pa.array([piece.encode() for piece in pieces] * copies, pa.binary())
        )
        assert (
            encoded.to_pylist()
            == [reference.encode_ordinary(piece) for piece in pieces] * copies
        )


@pytest.mark.parametrize(
    "name", [queries.BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_cases_and_unicode_match_tiktoken_and_round_trip(documents, name):
    ranks = read_ranks(queries.tokenizer_file(name))
    # Include unassigned code points, since a newer Unicode version may classify them as letters or digits.
    characters = (
        char for char in map(chr, range(0x40000)) if unicodedata.category(char) != "Cs"
    )
    unicode_text = "".join(f"a{char}'s " for char in characters)
    rows = [
        *edge_case_rows(),
        (90, unicode_text),
        (91, prose(0, 3000).replace(" ", "")),
    ]
    encoded_df = encode_documents(documents(rows), ranks).withColumn(
        "bytes", decode_ids(F.col("token_ids"), ranks)
    )
    actual = encoded_df.toArrow().to_pylist()
    reference = make_tiktoken_encoding(ranks)
    assert len(actual) == len(rows)
    for row in actual:
        text = dict(rows)[row["doc_id"]] or ""
        assert np.array_equal(
            np.frombuffer(row["token_ids"], "<u4"), reference.encode_ordinary(text)
        )
        assert row["bytes"] == text.encode()


def test_character_classes_match_tiktoken_for_all_code_points():
    pattern = r"[\p{L}\p{N}\s]"
    text = "".join(
        char for char in map(chr, range(0x110000)) if unicodedata.category(char) != "Cs"
    )
    matcher = make_tiktoken_encoding(
        {bytes([byte]): byte for byte in range(256)}, pattern
    )
    assert set("".join(PieceSplitter(pattern).split(text))) == set(
        matcher.decode(matcher.encode_ordinary(text))
    )


def test_sample_corpus_digests_match_tiktoken(spark, corpus, encoders):
    def expected_digests(doc):
        ids = np.array(encoders[1].encode_ordinary(doc["text"]), "<u4")
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())),
        )

    actual = queries.token_round_trips(spark, corpus).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        map(expected_digests, stored(corpus, "documents"))
    )


def test_encodes_empty_table_and_null_or_empty_text(documents, ranks):
    assert encode_documents(documents([]), ranks).count() == 0
    assert sorted_tuples(
        encode_documents(documents([(1, None), (2, "")]), ranks).collect()
    ) == [(1, b""), (2, b"")]


def test_unknown_ids_decode_to_null(spark, ranks):
    packed = [
        None,
        *(np.array(ids, "<i4").tobytes() for ids in ([64, 65], [64, -1], [10**6])),
        b"@\0",
    ]
    df = spark.createDataFrame(zip(packed), "ids binary")
    assert [row[0] for row in df.select(decode_ids(df.ids, ranks)).collect()] == [
        b"",
        b"ab",
        None,
        None,
        None,
    ]
