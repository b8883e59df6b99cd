"""Test text statistics against a brute-force reference, and decision lists against known rules and held-out labels."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from heliovane.llm import queries
from heliovane.llm.decision_list import (
    DecisionList,
    Rule,
    Threshold,
    learn_decision_list,
)
from heliovane.llm.quality import fit_quality_rules, evaluate_quality, filter_by_quality
from tests.llm.samples import edge_case_rows, prose, stored, sorted_tuples, words


def expected_base_row(doc_id, text):
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_edge_case_counts_match_brute_force(documents):
    rows = edge_case_rows() + [
        (100 + seed, prose(seed, seed, "ab")) for seed in range(80)
    ]
    report = evaluate_quality(documents(rows), DecisionList()).collect()
    assert sorted_tuples(row[:7] for row in report) == sorted_tuples(
        expected_base_row(*row) for row in rows
    )
    assert all(row.kept != row.base_failed and row.rule is None for row in report)


def test_sample_corpus_matches_brute_force(spark, corpus):
    report = queries.quality_report(spark, corpus).collect()
    expected = (
        expected_base_row(doc["doc_id"], doc["text"])
        for doc in stored(corpus, "documents")
    )
    assert sorted_tuples(row[:7] for row in report) == sorted_tuples(expected)
    assert all(row.kept == (not row.base_failed and row.rule is None) for row in report)


def test_rules_generalize_to_held_out_documents(spark, corpus):
    docs, labels = (
        queries.read_table(spark, corpus, name) for name in ("documents", "labels")
    )
    rules = fit_quality_rules(docs, labels.filter("doc_id % 3 != 0"))
    held_out = (
        evaluate_quality(docs, rules)
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept == bool(row.quality) for row in held_out]) > 0.96
    assert any(row.rule and not row.base_failed for row in held_out)
    assert (
        fit_quality_rules(docs.repartition(7), labels.filter("doc_id % 3 != 0"))
        == rules
    )


def test_recovers_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(0)
    statistics = {name: rng.random(4000) for name in "abcd"}
    true_labels = (statistics["a"] > 0.7) & (statistics["b"] <= 0.4) | (
        statistics["c"] > 0.9
    )
    decision_list = learn_decision_list(
        statistics, true_labels ^ (rng.random(4000) < 0.03)
    )
    assert 2 <= len(decision_list.rules) <= 4
    assert (
        np.mean(
            np.any([rule(statistics) for rule in decision_list.rules], axis=0)
            == true_labels
        )
        > 0.98
    )


def test_learns_no_rules_from_random_or_single_class_labels():
    rng = np.random.default_rng(1)
    statistics = {name: rng.random(2000) for name in "abcd"}
    for labels in (rng.random(2000) < 0.15, np.zeros(2000, bool), np.ones(2000, bool)):
        assert learn_decision_list(statistics, labels) == DecisionList()


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            Rule((Threshold("x", True, 5),)),
            Rule((Threshold("x", True, 1), Threshold("x", False, 8))),
        )
    )
    matches = (
        spark.range(0, 9, 4).select(rules.first_match({"x": F.col("id")})).collect()
    )
    assert [row[0] for row in matches] == [None, "x > 1 AND x <= 8", "x > 5"]


def test_filter_preserves_columns_and_handles_empty_tables_and_null_labels(
    spark, documents
):
    docs = documents(edge_case_rows())
    labels = spark.createDataFrame(
        [(0, None), (None, 0), (12, 1), (12, 1)], "doc_id long, quality int"
    )
    filtered_df = filter_by_quality(docs, fit_quality_rules(docs, labels))
    assert filtered_df.columns == docs.columns
    assert sorted_tuples(row[:2] for row in filtered_df.collect()) == sorted_tuples(
        r for r in edge_case_rows() if not expected_base_row(*r)[-1]
    )
    assert (
        evaluate_quality(
            documents([]), fit_quality_rules(documents([]), labels.limit(0))
        ).count()
        == 0
    )


def test_breaks_gain_ties_by_widest_margin_then_statistic_order():
    labels = np.arange(90) % 2 == 0
    narrow = labels + np.linspace(0, 0.9, 90)
    wide = labels * 1.0
    (rule,) = learn_decision_list(
        {"narrow": narrow, "wide": wide, "twin": wide}, labels
    ).rules
    assert str(rule) == "wide > 0.5"
