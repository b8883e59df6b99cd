"""Test cross-entropy difference scores against a brute-force reference and held-out labels."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from heliovane.llm import queries
from heliovane.llm.count_exchange import Exchange
from heliovane.llm.lm_scoring import NgramSettings, cross_entropy_difference
from tests.llm.samples import edge_case_rows, prose, stored, sorted_tuples, words


def brute_force_scores(rows, target_ids, settings):
    texts = [words((text or "").lower()) for _, text in rows]
    vocabulary = {word for text in texts for word in text}

    def ngrams_by_token(text):
        tokens = [" "] * (settings.order - 1) + text + [" "]
        ends = range(settings.order - 1, len(tokens))
        return [
            [tuple(tokens[end - n : end + 1]) for n in range(settings.order)]
            for end in ends
        ]

    def fit_model(indices):
        ngrams = [
            ngram
            for i in indices
            for token_ngrams in ngrams_by_token(texts[i])
            for ngram in token_ngrams
        ]
        return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)

    def cross_entropy(text, ngram_counts, context_counts, n_target_tokens):
        scale = n_target_tokens / max(context_counts[()], 1)
        losses = []
        for token_ngrams in ngrams_by_token(text):
            probability = 1 / (len(vocabulary) + 1)
            for ngram in token_ngrams:
                probability = (
                    scale * ngram_counts[ngram] + settings.smoothing * probability
                )
                probability /= scale * context_counts[ngram[:-1]] + settings.smoothing
            losses.append(-math.log2(probability))
        return np.mean(losses)

    for held_out_index, (doc_id, _) in enumerate(rows):
        train_indices = [i for i in range(len(rows)) if i != held_out_index]
        models = fit_model(
            i for i in train_indices if rows[i][0] in target_ids
        ), fit_model(train_indices)
        yield doc_id, [
            cross_entropy(texts[held_out_index], *model, models[0][1][()])
            for model in models
        ]


@pytest.mark.parametrize(
    ("order", "fan_out"), [(1, 4096), (2, 4096), (3, 4096), (2, 2)]
)
def test_scores_over_many_blocks_match_brute_force(spark, documents, order, fan_out):
    rows = [(n, prose(n, 3 * n, "abc" if n % 2 else "aXy")) for n in range(30)]
    rows += [rows[5], (40, None), (None, "a b")]
    target_ids = range(1, 20, 2)
    settings = NgramSettings(order, smoothing=3.0, block_tokens=200, fan_out=fan_out)
    target_df = spark.createDataFrame(
        [(n,) for n in [*target_ids, 1, None, 999]], "doc_id long"
    )
    actual = cross_entropy_difference(documents(rows), target_df, settings).collect()
    expected = dict(brute_force_scores(rows, target_ids, settings))
    assert len(actual) == len(rows)
    for row in actual:
        assert [row.target_entropy, row.background_entropy] == pytest.approx(
            expected[row.doc_id]
        )
        assert (
            row.score == row.target_entropy - row.background_entropy
            and row.in_target == (row.doc_id in target_ids)
        )


@pytest.mark.parametrize("n_shards", [50, 5000, 50_000_000])
def test_shuffle_rows_per_block_are_bounded_by_fan_out(n_shards):
    hashes = np.unique(
        np.random.default_rng(0).integers(0, 2**64, 20_000, dtype=np.uint64)
    )
    assert (
        len(Exchange.among(n_shards, fan_out=100).deal(pa.scalar(0), hashes, {})) <= 100
    )


def test_rare_words_are_counted_separately_in_large_vocabulary(spark, documents):
    # Synthetic data: "alder" and "birch" each have a frequency below 1 in 100,000, among 250,000 distinct words.
    rows = [
        (1, "alder"),
        (2, "alder"),
        (3, "birch"),
        (4, "birch"),
        (5, " ".join(f"w{n}" for n in range(250_000))),
    ]
    target_df = spark.createDataFrame([(1,)], "doc_id long")
    actual = {
        row.doc_id: row
        for row in cross_entropy_difference(documents(rows), target_df).collect()
    }
    assert actual[2].target_entropy < actual[3].target_entropy - 1
    for doc_id, entropies in brute_force_scores(rows, {1}, NgramSettings()):
        assert [
            actual[doc_id].target_entropy,
            actual[doc_id].background_entropy,
        ] == pytest.approx(entropies)


def test_held_out_high_quality_documents_score_lower_than_low_quality(spark, corpus):
    scores = {
        row.doc_id: row.score
        for row in queries.target_similarity_scores(spark, corpus).collect()
        if not row.in_target
    }
    labels = [label for label in stored(corpus, "labels") if label["doc_id"] in scores]
    low_quality, high_quality = (
        [scores[label["doc_id"]] for label in labels if label["quality"] == value]
        for value in (0, 1)
    )
    assert np.mean(np.less.outer(high_quality, low_quality)) > 0.8


def test_empty_target_scores_zero_and_empty_table_returns_no_rows(documents):
    empty_df = documents([])
    actual = (
        cross_entropy_difference(documents(edge_case_rows()), empty_df)
        .select("doc_id", "n_tokens", "score")
        .collect()
    )
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, len(words(text)) + 1, 0.0) for doc_id, text in edge_case_rows()
    )
    assert cross_entropy_difference(empty_df, empty_df).count() == 0
