"""Quality filtering by fixed base rules and a decision list learned from labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.llm.decision_list import DecisionList, learn_decision_list
from heliovane.llm.text_statistics import text_counts, text_ratios

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> DecisionList:
    """Learn rules that detect the ``docs`` (doc_id, text) with quality 0 in ``labels`` (doc_id, quality).

    Samples the ``max_labelled`` labelled documents with the smallest id hashes, which bounds both the broadcast and
    the feature rows collected to the driver. Null ids, null labels and texts that fail the base rules are excluded.
    Ids are deduplicated, keeping the lowest label. The decision list is empty unless both classes are present.
    """
    doc_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("poor"))
    )
    hash_order = (F.xxhash64("doc_id"), "doc_id")
    sample = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*hash_order)
        .limit(max_labelled)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    doc_stats = texts.select(
        "doc_id", "poor", text_counts(F.col("text")).alias("counts")
    )
    doc_stats = doc_stats.groupBy("doc_id", "poor").agg(F.min("counts").alias("counts"))
    doc_stats = doc_stats.filter(~_fails_base_rules(F.col("counts")))
    ratios = text_ratios(F.col("counts"))
    feature_cols = (ratio.alias(name) for name, ratio in ratios.items())
    table = (
        doc_stats.select(F.xxhash64("doc_id").alias("draw"), "poor", *feature_cols)
        .toArrow()
        .sort_by("draw")
    )
    return learn_decision_list(
        {name: table[name].to_numpy() for name in ratios}, table["poor"].to_numpy()
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return doc_id, the base counts, base_failed, kept and the first matching learned ``rule`` for each row.

    A text fails the base rules if it has fewer than ten words or over 20% of them are in repeated windows, so null and
    empty texts fail. Duplicate rows are preserved and other columns are ignored. Long texts are not truncated, and
    empty input returns no rows. No shuffle is required.
    """
    counts = F.col("counts")
    return docs.select("doc_id", text_counts(F.col("text")).alias("counts")).select(
        "doc_id",
        *(counts[name].alias(name) for name in REPORTED_COUNTS),
        _fails_base_rules(counts).alias("base_failed"),
        _kept(counts, rules).alias("kept"),
        rules.first_match(text_ratios(counts)).alias("rule"),
    )


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with all columns unchanged."""
    return docs.filter(_kept(text_counts(F.col("text")), rules))


def _fails_base_rules(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _kept(counts: Column, rules: DecisionList) -> Column:
    return ~_fails_base_rules(counts) & rules.first_match(text_ratios(counts)).isNull()
