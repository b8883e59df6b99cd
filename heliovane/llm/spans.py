"""Find regex match offsets and replace text spans using built-in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Context kept on each side of a match, counted in spaces: more than two words and their separators can contain.
CONTEXT_SPACES = 13
OFFSET_FIELDS = ("start", "end", "byte_start", "byte_end")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating the value once per row however often nested array functions use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of an array of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def prefix_scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1), array, scan_step
        )

    return let(values.cast("array<int>"), prefix_scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match is a struct with its ``value``, its ``OFFSET_FIELDS`` in code points and UTF-8 bytes (ends exclusive),
    and its ``before`` and ``after`` context. The context holds whole words of any length and excludes other matches.
    """

    def add_offsets(matches: Column, gaps: Column) -> Column:
        def compute_ends(length_fn: Callable[[Column], Column]) -> Column:
            return running(
                F.transform(
                    matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)
                ),
                lambda a, b: a + b,
            )

        def build_match(value: Column, i: Column, ends: Column) -> Column:
            return F.struct(
                (ends[0][i] - F.length(value)).alias("start"),
                ends[0][i].alias("end"),
                (ends[1][i] - F.octet_length(value)).alias("byte_start"),
                ends[1][i].alias("byte_end"),
                value.alias("value"),
                F.substring_index(gaps[i], " ", -CONTEXT_SPACES).alias("before"),
                F.substring_index(gaps[i + 1], " ", CONTEXT_SPACES).alias("after"),
            )

        char_and_byte_ends = F.array(
            compute_ends(F.length), compute_ends(F.octet_length)
        )
        return let(
            char_and_byte_ends,
            lambda ends: F.transform(
                matches, lambda value, i: build_match(value, i, ends)
            ),
        )

    def locate_matches(matches: Column) -> Column:
        with_offsets = let(
            F.split(text, pattern), lambda gaps: add_offsets(matches, gaps)
        )
        return F.when(F.size(matches) > 0, with_offsets).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def reach(spans: Column, field: str) -> Column:
    """Return the exclusive prefix maxima of ``field`` over spans sorted by start, followed by the overall maximum."""
    return running(F.concat(F.array(F.lit(0)), spans[field]), F.greatest)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, sorted by start, in the text. Overlapping spans are merged and use the first one's replacement."""

    def splice(text_bytes: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(text_bytes, start + 1, end - start).cast("string")

        def build_fragment(span: Column, i: Column) -> Column:
            start = span["byte_start"]
            return F.when(
                start >= max_ends[i],
                F.concat(slice_text(max_ends[i], start), replacement(span)),
            )

        return F.concat(
            F.array_join(F.transform(sorted_spans, build_fragment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text_bytes)),
        )

    def replace_all(sorted_spans: Column) -> Column:
        ends = reach(sorted_spans, "byte_end")
        replaced = let(
            text.cast("binary"),
            lambda text_bytes: let(
                ends, lambda max_ends: splice(text_bytes, sorted_spans, max_ends)
            ),
        )
        return F.when(F.size(sorted_spans) > 0, replaced).otherwise(text)

    return let(spans, replace_all)
