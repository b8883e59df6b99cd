"""PII detection by bootstrapping from seed entities (Agichtein and Gravano, "Snowball", 2000).

Emails, IP addresses, card numbers, phone numbers and credentials are detected by format and serve as seeds. The words
around them, and around other identifier-like tokens, are context patterns. A pattern is trusted when most of the values
it occurs with are, and its confidence then propagates to the rest. For example, emails may yield the pattern "contact",
which finds user names, which in turn yield "signed". Only built-in DataFrame functions are used; no Python runs on the
executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.llm.frames import document_key, salted_join, unique_column_name
from heliovane.llm.pii_seeds import (
    find_assigned_secrets,
    find_base_spans,
    candidates,
    is_secret,
    looks_random,
    span,
)
from heliovane.llm.spans import OFFSET_FIELDS, let, reach, replace_spans
from heliovane.session import materialize

_WORD_PATTERN = r"\p{L}++"
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\n]{1,6}+"
# Maps each pattern slot to its context column and the regex that extracts the slot's word from it.
_CONTEXT_SLOTS = {
    "word before": ("before", rf"(?<!\p{{L}})({_WORD_PATTERN}){_SEPARATOR_PATTERN}\z"),
    "second word before": (
        "before",
        rf"(?<!\p{{L}})({_WORD_PATTERN}){_SEPARATOR_PATTERN}{_WORD_PATTERN}{_SEPARATOR_PATTERN}\z",
    ),
    "word after": ("after", rf"^{_SEPARATOR_PATTERN}({_WORD_PATTERN})"),
}


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting a context pattern.

    At least ``min_specificity`` of all occurrences of the pattern's word must be next to an identifier, which excludes
    common words. At least ``min_support`` of its distinct values must be known, and the mean confidence over all its
    values must reach ``min_confidence``. A pattern scores lower than its evidence, which prevents semantic drift.
    Propagation runs until convergence, or for at most ``hops`` iterations if set. Patterns only apply to tokens of at
    least ``min_identifier_chars``; seeds and assigned credentials have no minimum length.
    """

    min_specificity: float = 0.2
    min_support: int = 3
    min_confidence: float = 0.6
    hops: int | None = None
    min_identifier_chars: int = 6


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return doc_id and sorted PII ``spans`` for each row of ``docs``. A span has a kind, start and exclusive end.

    Base spans are always included; secrets and discovered identifiers are added unless a base span contains them.
    A value is also flagged outside PII-indicating contexts if most of its mentions are in one, or if it looks random.
    Null or empty texts have no spans, and long texts are not truncated. Spans with the same start are ordered by
    kind. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    scanned = _scan_documents(docs, settings)
    doc_spans = scanned.select("key").join(
        _build_document_spans(docs, scanned, settings), "key", "left"
    )
    return doc_spans.select("key.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace each PII span in the text with its kind, e.g. "[EMAIL]", keeping all rows and columns of ``docs``.

    Null texts stay null. If there is an ``n_chars`` column, it is recomputed for the rows whose text changes.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    doc_spans = _build_document_spans(
        docs, _scan_documents(docs, settings), settings
    ).toDF(key_col, spans_col)
    text = replace_spans(
        F.col("text"),
        F.col(spans_col),
        lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")),
    )
    redacted = (
        docs.withColumn(key_col, document_key())
        .join(doc_spans, key_col, "left")
        .withColumn("text", text)
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        redacted = redacted.withColumn(
            "n_chars", F.when(F.isnull(spans_col), F.col("n_chars")).otherwise(length)
        )
    return redacted.drop(key_col, spans_col)


def bootstrap_identifiers(
    mentions: DataFrame, word_counts: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns (pattern, trust) and the non-seed values they occur with (value, confidence).

    ``mentions`` has value, is_seed, before and after columns; ``word_counts`` has word and n_occurrences. The graph has
    one edge per pattern and distinct value, so duplicate documents add no weight. Each iteration is materialized.
    """
    edges = _build_pattern_value_edges(mentions, word_counts, settings)
    seeds = mentions.filter("is_seed").select("value", F.lit(1.0).alias("confidence"))
    trusted = edges.selectExpr("pattern", "0D AS trust").limit(0)
    discovered = seeds.limit(0)
    n_discovered = 0
    for _ in islice(count(), settings.hops):
        known_values = (
            seeds.unionByName(discovered)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
        scored_edges = materialize(
            salted_join(edges, known_values, "value", ["pattern"], "left")
        )
        # A pseudocount of one unknown value keeps a pattern's trust below the confidence of its evidence.
        trust = F.sum("confidence") / (F.count("*") + 1)
        patterns = scored_edges.groupBy("pattern").agg(
            trust.alias("trust"), F.count("confidence").alias("support")
        )
        trusted = patterns.filter(
            f"trust >= {settings.min_confidence}D AND support >= {settings.min_support}"
        )
        frontier = salted_join(
            scored_edges.filter(F.isnull("confidence")), trusted, "pattern", ["value"]
        )
        discovered = materialize(
            discovered.unionByName(
                frontier.groupBy("value").agg(F.max("trust").alias("confidence"))
            )
        )
        n_previous = n_discovered
        n_discovered = discovered.count()
        if n_discovered == n_previous:
            break
    return trusted.select("pattern", "trust"), discovered


def _scan_documents(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Extract and materialize each row's key, base spans, assigned secrets and candidate identifiers."""
    text = F.coalesce(F.col("text"), F.lit(""))
    match_cols = (
        find_base_spans(text),
        find_assigned_secrets(text),
        candidates(text, settings.min_identifier_chars),
    )
    return materialize(
        docs.select(document_key(), *match_cols).toDF(
            "key", "base", "assigned", "candidates"
        )
    )


def _extract_uncovered_mentions(scanned: DataFrame) -> DataFrame:
    """Return one row per assigned secret or candidate not contained in another span, with an ``is_secret`` flag.

    Partial overlaps are kept: some digits of a key may match as a card number, and the rest would otherwise leak.
    """
    base, assigned = F.col("base"), F.col("assigned")
    secrets = scanned.filter(F.size(assigned) > 0).select(
        "key", F.inline(_drop_covered_matches(assigned, base))
    )
    uncovered_candidates = _drop_covered_matches(
        _drop_covered_matches(F.col("candidates"), base), assigned
    )
    tokens = scanned.filter(F.size("candidates") > 0).select(
        "key", F.inline(uncovered_candidates)
    )
    flagged_tokens = tokens.withColumn("is_secret", is_secret(F.col("value")))
    return secrets.withColumn("is_secret", F.lit(True)).unionByName(flagged_tokens)


def _drop_covered_matches(matches: Column, spans: Column) -> Column:
    """Drop matches that are fully contained in any of the sorted spans."""

    def is_uncovered(match: Column, max_ends: Column) -> Column:
        return (
            max_ends[_count_starting_before(spans, match["start"] + 1)] < match["end"]
        )

    return let(
        reach(spans, "end"),
        lambda max_ends: F.filter(matches, lambda match: is_uncovered(match, max_ends)),
    )


def _count_starting_before(spans: Column, position: Column) -> Column:
    """Count the sorted spans that start before ``position``, using binary search."""

    def search_step(acc: Column, exponent: Column) -> Column:
        probe = acc + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(spans, probe - 1)["start"] < position, probe).otherwise(acc)

    return F.aggregate(
        F.sequence(F.length(F.bin(F.size(spans))) - 1, F.lit(0)), F.lit(0), search_step
    )


def _explode_context_patterns() -> Column:
    """Explode a mention into one ``pattern`` per context slot. The word is empty if the slot has no match."""
    patterns = (
        F.struct(
            F.lit(slot).alias("slot"),
            F.regexp_extract(F.lower(context_col), word_regex, 1).alias("word"),
        )
        for slot, (context_col, word_regex) in _CONTEXT_SLOTS.items()
    )
    return F.explode(F.array(*patterns)).alias("pattern")


def _build_pattern_value_edges(
    mentions: DataFrame, word_counts: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return distinct (pattern, value) edges for patterns that are specific and frequent enough to become trusted."""
    contexts = mentions.select("value", _explode_context_patterns()).filter(
        "pattern.word != ''"
    )
    edges = materialize(
        contexts.groupBy("pattern", "value").agg(F.count("*").alias("n_mentions"))
    )
    pattern_stats = edges.groupBy("pattern").agg(
        F.sum("n_mentions").alias("n_mentions"), F.count("*").alias("n_values")
    )
    frequent = pattern_stats.filter(
        F.col("n_values") > settings.min_support
    ).withColumn("word", F.col("pattern.word"))
    eligible = frequent.join(word_counts, "word").filter(
        F.col("n_mentions") >= settings.min_specificity * F.col("n_occurrences")
    )
    return materialize(
        salted_join(
            edges.drop("n_mentions"), eligible.select("pattern"), "pattern", ["value"]
        )
    )


def _select_values_to_propagate(mentions: DataFrame, flag_col: str) -> DataFrame:
    """Select the values to treat as PII in every mention, not just those flagged by ``flag_col``.

    A majority of a value's mentions must be flagged, so that a single date after "token:" is not redacted across the
    corpus. Half is enough for a value containing a letter, and one mention for a value that looks random.
    """
    value = F.col("value")
    n_flagged = F.count_if(flag_col)
    margin = 2 * n_flagged - F.count("*")
    should_propagate = (
        (margin > 0)
        | (margin == 0) & value.rlike(r"\p{L}")
        | (n_flagged > 0) & looks_random(value)
    )
    return materialize(
        mentions.groupBy("value")
        .agg(should_propagate.alias("spreads"))
        .filter("spreads")
    )


def _select_identifier_mentions(
    tokens: DataFrame, trusted: DataFrame, discovered: DataFrame
) -> DataFrame:
    """Select mentions of discovered values that match a trusted pattern, plus all mentions of propagated values."""
    contexts = materialize(
        salted_join(tokens, discovered, "value", ["key", "start"]).select(
            "*", _explode_context_patterns()
        )
    )
    by_mention = salted_join(
        contexts, trusted, "pattern", ["key", "start"], "left"
    ).groupBy("key", "value", *OFFSET_FIELDS)
    mentions = materialize(by_mention.agg((F.count("trust") > 0).alias("is_trusted")))
    flagged = salted_join(
        mentions,
        _select_values_to_propagate(mentions, "is_trusted"),
        "value",
        ["key", "start"],
        "left",
    )
    return flagged.filter("is_trusted OR spreads")


def _build_document_spans(
    docs: DataFrame, scanned: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the key and sorted spans of each distinct document with at least one span."""
    words = docs.select(
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)).alias(
            "word"
        )
    )
    word_counts = words.groupBy("word").agg(F.count("*").alias("n_occurrences"))
    base = scanned.select("key", F.inline("base"))
    uncovered = materialize(_extract_uncovered_mentions(scanned))
    secrets = _select_values_to_propagate(uncovered, "is_secret")
    tokens = uncovered.filter("NOT is_secret")
    seeds = base.unionByName(secrets, True).selectExpr(
        "value", "before", "after", "true AS is_seed"
    )
    mentions = seeds.unionByName(
        uncovered.selectExpr("value", "before", "after", "false AS is_seed")
    )
    mentions_by_kind = {
        "secret": uncovered.filter("is_secret").unionByName(
            salted_join(tokens, secrets, "value", ["key", "start"]), True
        ),
        "identifier": _select_identifier_mentions(
            tokens, *bootstrap_identifiers(mentions, word_counts, settings)
        ),
    }
    spans = base.select("key", *OFFSET_FIELDS, "kind")
    for kind, kind_mentions in mentions_by_kind.items():
        spans = spans.unionByName(
            kind_mentions.select("key", *OFFSET_FIELDS, F.lit(kind).alias("kind"))
        )
    return spans.groupBy("key").agg(
        F.sort_array(
            F.collect_set(span(F.struct(*OFFSET_FIELDS), F.col("kind")))
        ).alias("spans")
    )
