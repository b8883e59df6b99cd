"""Test language identification for held-out accuracy and rejection of unseen languages."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliovane.llm import queries
from heliovane.llm.language import (
    fit_language_model,
    identify_language,
    filter_known_languages,
)
from tests.llm.samples import edge_case_rows, prose, stored, sorted_tuples, words


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return queries.read_table(spark, corpus, "documents")


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs.filter("lang != 'es'"))


def test_held_out_documents_are_identified_and_not_rejected(spark, corpus):
    docs_by_id = {doc["doc_id"]: doc for doc in stored(corpus, "documents")}
    rows = queries.predicted_languages(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == docs_by_id[row.doc_id]["lang"] for row in held_out
    ) > 0.98 * len(held_out)
    assert not any(
        row.rejected
        for row in rows
        if len(set(words(docs_by_id[row.doc_id]["text"]))) >= 30
    )


def test_rejects_unseen_language(docs, model):
    assert (
        sorted(set(model.languages)) == ["de", "en", "fr"] and len(model.languages) > 3
    )
    unseen_df = docs.filter("lang = 'es' AND n_chars > 1000")
    assert filter_known_languages(unseen_df, model).count() < 0.2 * unseen_df.count()


def test_cosine_similarity_and_nearest_centroid_match_brute_force(spark, documents):
    train_rows = [
        ("xx", "Abba, a baa!"),
        ("xx", "ab ab ab"),
        ("yy", "cab 9 cc"),
        ("yy", "Cäc"),
        ("zz", "b"),
    ]
    test_texts = ["ab ba", "CAB", "ä", "b b", "q", "c-c a"]

    def count_ngrams(text):
        padded = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
        return Counter(
            ngram
            for n in (1, 2, 3)
            for ngram in re.findall(f"(?=(.{{{n}}}))", padded)
            if ngram != " "
        )

    def normalize(vector):
        return Counter(
            {
                ngram: weight / math.hypot(*vector.values())
                for ngram, weight in vector.items()
            }
        )

    def vectorize(text):
        doc_freq = Counter(
            ngram for _, doc in train_rows for ngram in count_ngrams(doc)
        )
        idf = {
            ngram: 1 + math.log((1 + len(train_rows)) / (1 + doc_freq[ngram]))
            for ngram in count_ngrams(text)
        }
        return normalize(
            {
                ngram: math.sqrt(count) * idf[ngram]
                for ngram, count in count_ngrams(text).items()
            }
        )

    centroids = {
        lang: normalize(
            sum(
                (vectorize(doc) for label, doc in train_rows if label == lang),
                Counter(),
            )
        )
        for lang, _ in train_rows
    }
    train_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(train_rows)],
        "doc_id long, lang string, text string",
    )
    for row in identify_language(
        documents(enumerate(test_texts)), fit_language_model(train_df)
    ).collect():
        tfidf = vectorize(test_texts[row.doc_id])
        cosines = {
            lang: sum(centroid[ngram] * tfidf[ngram] for ngram in tfidf)
            for lang, centroid in centroids.items()
        }
        assert (row.lang_pred, row.score) == (
            max(cosines, key=cosines.get),
            pytest.approx(max(cosines.values())),
        )


def test_ties_resolve_to_first_language_and_max_languages_is_enforced(documents):
    train_df = documents((n, "same words") for n in range(3)).withColumn(
        "lang", F.expr("'l' || (9 - doc_id)")
    )
    assert {
        row.lang_pred
        for row in identify_language(train_df, fit_language_model(train_df)).collect()
    } == {"l7"}
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(train_df, max_languages=2)


def test_language_with_two_scripts_gets_centroid_per_script(documents):
    scripts = (("ka", "lo", "mi", "ne", "tu"), ("ка", "ло", "ми", "не", "ту"))
    train_df = documents(
        (n, prose(n, 80, scripts[n % 5 == 0])) for n in range(100)
    ).withColumn("lang", F.lit("xx"))
    test_df = documents(
        (n, prose(500 + n, 80, script)) for n, script in enumerate(scripts)
    )
    assert (
        min(
            row.score
            for row in identify_language(
                test_df, fit_language_model(train_df)
            ).collect()
        )
        > 0.9
    )


def test_idf_uses_all_labelled_texts_regardless_of_sample_size(documents):
    texts = ["a a a"] * 30 + ["b"] * 9 + [None, "", "123"]
    train_df = documents(enumerate(texts)).withColumn("lang", F.lit("xx"))
    sampled_idf, full_idf = (
        fit_language_model(train_df, per_language).idf for per_language in (2, 100)
    )
    assert np.array_equal(sampled_idf, full_idf)
    assert np.unique(sampled_idf) == pytest.approx(
        [1 + math.log(40 / (1 + doc_freq)) for doc_freq in (30, 9, 0)]
    )


def test_model_is_independent_of_partitioning_with_skewed_languages(documents):
    train_df = documents((n, prose(n, 30)) for n in range(300)).withColumn(
        "lang", F.expr("IF(doc_id < 3, 'xx', 'yy')")
    )
    baseline, partitioned = (
        fit_language_model(train_df.repartition(n_partitions), per_language=40)
        for n_partitions in (1, 7)
    )
    assert set(baseline.languages) == {"xx", "yy"}
    assert np.array_equal(baseline.centroids, partitioned.centroids)


def test_fit_and_predict_on_empty_table_returns_no_rows(documents):
    empty_df = documents([]).withColumn("lang", F.lit("xx"))
    assert identify_language(empty_df, fit_language_model(empty_df)).count() == 0


def test_edge_case_rows_have_defined_results(documents, model):
    rows = [*edge_case_rows(), (50, "12 + 34 = 46 …"), (51, "совсем другой язык " * 20)]
    docs_df = documents(rows)
    predictions = identify_language(docs_df, model).collect()
    assert sorted_tuples([row.doc_id] for row in predictions) == sorted_tuples(
        [doc_id] for doc_id, _ in rows
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, dict(rows)[row.doc_id] or ""))
        assert (
            row.lang_pred in model.languages
            if has_letter
            else row[1:] == ("und", 0.0, True)
        )
    assert next(row.rejected for row in predictions if row.doc_id == 51)
    assert filter_known_languages(docs_df, model).columns == docs_df.columns


def test_model_fit_without_labels_rejects_only_texts_without_letters(documents):
    unlabelled_df = documents([(1, "some words"), (2, None)]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    predictions = identify_language(
        unlabelled_df, fit_language_model(unlabelled_df)
    ).collect()
    assert sorted_tuples(predictions) == [(1, "und", 0.0, False), (2, "und", 0.0, True)]
