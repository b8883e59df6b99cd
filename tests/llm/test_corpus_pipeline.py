"""Test the pipeline from documents to packed sequences. The low-quality text and PII here are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from heliovane.llm import queries
from heliovane.session import materialize
from tests.llm.samples import prose, sorted_tuples

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, key string"
)


def write_corpus(spark, corpus_dir, texts, labels):
    rows = [
        (n, text, "en" if n < 60 else None, None, len(text or ""), "extra")
        for n, text in texts
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = {n: prose(n, 40 + 10 * n) for n in range(40)} | {40: prose(40, 9000)}
    low_quality = {n: prose(n, 80).replace(" ", "### ") for n in range(50, 60)} | {
        60: None,
        61: "",
        62: "too short",
    }
    unknown_lang = {70: prose(70, 90, ("ка", "ло", "ми", "не", "ту"))}
    duplicates = {80: clean[3], 81: clean[40] + " more"}
    with_pii = {90: f"{prose(90, 80)} jane@example.com"}
    labels = [(n, 1) for n in range(30)] + [(n, 0) for n in range(50, 57)]
    texts = [
        *(clean | low_quality | unknown_lang | duplicates | with_pii).items(),
        (5, clean[5]),
    ]
    corpus_dir = write_corpus(spark, tmp_path, texts, labels)

    docs_df = queries.read_table(spark, corpus_dir, "documents")
    expected_ids = {row.doc_id for row in docs_df.collect()}
    expected_dtypes = docs_df.dtypes
    for (_, stage), removed in zip(
        corpus_pipeline.STAGES, (low_quality, unknown_lang, duplicates, {})
    ):
        docs_df, expected_ids = (
            materialize(stage(spark, docs_df, corpus_dir)),
            expected_ids - removed.keys(),
        )
        assert (
            docs_df.dtypes == expected_dtypes
            and {row.doc_id for row in docs_df.collect()} == expected_ids
        )

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
        .orderBy("piece")
        .collect()
    )
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER_FILE))
    for doc_id, text in (clean | {90: f"{prose(90, 80)} [EMAIL]"}).items():
        ids = np.frombuffer(
            b"".join(row.token_ids for row in pieces if row.doc_id == doc_id), "<u4"
        )
        assert ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


@pytest.mark.parametrize(
    "texts", [[], [(1, None), (2, "")]], ids=["no rows", "no text"]
)
def test_corpus_without_usable_documents_produces_no_sequences(spark, tmp_path, texts):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, [])).count()
        == 0
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name):
    clean = [(n, prose(n, 200), "en", "web", 0, "extra") for n in range(20)]
    null_text = (30, None, None, None, None, None)
    empty_text = (31, "", "en", None, 0, "extra")
    long_text = (32, prose(32, 60_000), None, "web", 0, None)
    null_id = (None, prose(33, 200), "en", None, 0, "extra")
    rows = [*clean, null_text, empty_text, long_text, null_id, clean[0]]
    corpus_dir = write_corpus(spark, tmp_path, [], [(None, None)])
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    actual = stage(spark, docs_df, corpus_dir).collect()
    if name == "best_fit_packing":
        assert sorted_tuples(
            row[:1] for row in actual if row.piece == 0
        ) == sorted_tuples(row[:1] for row in rows)
    else:
        expected_by_stage = {
            "simhash_near_dedup": [*clean, null_text, long_text, null_id],
            "pii": rows,
        }
        assert sorted_tuples(actual) == sorted_tuples(
            expected_by_stage.get(name, [*clean, long_text, null_id, clean[0]])
        )
    assert stage(spark, docs_df.limit(0), corpus_dir).collect() == []
