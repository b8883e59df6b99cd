"""Test batched BPE against the tokenizers library as the reference. The edge-case texts are synthetic."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heliovane.llm.batched_bpe import Codec, decode_tokens, encode_texts
from heliovane.llm.queries import (
    BYTE_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    encoded_documents,
    read_table,
    tokenizer_file,
)
from tests.llm.samples import digest
from tests.support import get_physical_plan, make_df

FRAGMENTS = [
    *"aab s'tmd1!\n\t\xa0\x1c\x85é风😀²",
    "re",
    "ll",
    "ve",
    "  ",
    "<|endoftext|>",
    "<|end",
    "՘",
]


@pytest.fixture(scope="module")
def codec():
    return Codec.from_file(tokenizer_file(BYTE_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER_FILE))


def encode_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        max_size=6,
    )
)
def test_encode_matches_reference_for_arbitrary_texts(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == encode_ids(library, texts)
    assert codec.decode(ids).to_pylist() == texts


def test_encode_matches_reference_for_unicode_planes_and_long_words(codec, library):
    code_points = [
        code_point
        for code_point in range(0, 0x33500, 13)
        if not 0xD800 <= code_point < 0xE000
    ]
    rng = random.Random(1)
    texts = [f"a{chr(code_point)}'s 1{chr(code_point)}'s" for code_point in code_points]
    texts += [
        "a" * 100_001,
        " " * 50_000 + "x",
        "=" * 9999,
        "".join(rng.choices("etaoinshrq", k=100_000)),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == encode_ids(library, texts)


@pytest.mark.parametrize("seed", range(5))
def test_encode_matches_reference_for_random_merge_order(seed):
    config = json.loads(Path(tokenizer_file(BYTE_TOKENIZER_FILE)).read_bytes())
    rng = random.Random(seed)
    tokens, merges = ["a", "b"], []
    for _ in range(25):
        merges.append(rng.choices([token for token in tokens if len(token) < 4], k=2))
        tokens.append("".join(merges[-1]))
    rng.shuffle(merges)
    vocab_tokens = dict.fromkeys([*list(config["model"]["vocab"])[:256], *tokens])
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(vocab_tokens)},
        "merges": merges,
    }
    config["added_tokens"] = []
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(300)]
    expected = encode_ids(Tokenizer.from_str(json.dumps(config)), texts)
    assert Codec(config).encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_round_trip_without_shuffle(spark, documents, codec, library):
    rows = [
        (1, None),
        (2, ""),
        (3, "it's<|endoftext|> é"),
        (3, "it's<|endoftext|> é"),
        (None, "long text " * 250_000),
    ]
    actual = (
        encode_texts(documents(rows), codec, round_trip=True)
        .orderBy(F.asc_nulls_last("doc_id"))
        .collect()
    )
    assert actual == [
        (doc_id, encode_ids(library, [text or ""])[0], text or "")
        for doc_id, text in rows
    ]
    assert encode_texts(documents([]), codec).collect() == []
    assert "Exchange" not in get_physical_plan(
        encode_texts(spark.sql("SELECT 1 AS doc_id, 'a' AS text, 2 AS encoded"), codec)
    )


def test_decode_matches_reference_for_arbitrary_ids(spark, codec, library):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(94, 256), 447, 50256, 60_000], k=rng.randint(0, 9))
        for _ in range(300)
    ]
    ids_df = make_df(
        spark, enumerate([*id_lists, None, [None, -1, 64]]), "n int, ids array<int>"
    )
    decoded = [
        row[1]
        for row in sorted(
            ids_df.select("n", decode_tokens(F.col("ids"), codec)).collect()
        )
    ]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_encode_matches_reference_for_sample_corpus(spark, corpus, library):
    docs = read_table(spark, corpus, "documents").select("doc_id", "text").collect()
    expected = [
        (doc.doc_id, len(ids), digest(",".join(map(str, ids))), digest(doc.text))
        for doc, ids in zip(docs, encode_ids(library, [doc.text for doc in docs]))
    ]
    assert sorted(encoded_documents(spark, corpus).collect()) == sorted(expected)


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="end_of_word_suffix"):
        Codec.from_file(tokenizer_file(WORD_TOKENIZER_FILE))
