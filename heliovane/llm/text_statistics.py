"""Text quality counts and ratios that measure how closely a text resembles prose."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from heliovane.llm.texts import (
    CharacterLookupTable,
    DictionaryEncodedWords,
    code_points,
    map_texts,
    split_words,
)

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_CHARACTER_COUNT_FIELDS = (
    "n_spaces",
    "n_symbols",
    "n_capitals",
    "n_small_letters",
    "n_digits",
    "n_marks",
)
_COUNT_FIELDS = (
    *_CHARACTER_COUNT_FIELDS,
    *(
        "n_words",
        "word_chars",
        "n_distinct_words",
        "n_top_word",
        "n_repeat_words",
        "n_lines",
        "n_dup_lines",
    ),
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_counts(text: Column) -> Column:
    """Return a struct of character, word and line counts for the whole text; all are zero if it is null or empty.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by repeated 5-grams, including their first occurrence.
    """
    class_lookup = CharacterLookupTable(_character_class)

    def compute_counts(texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        words = split_words(texts)
        char_counts = np.array(
            [
                np.bincount(
                    class_lookup(code_points(s)), minlength=len(_CHARACTER_COUNT_FIELDS)
                )
                for s in strings
            ]
        )
        columns = (
            *char_counts.T,
            words.counts,
            char_counts[:, 1:].sum(axis=1),
            *_word_frequency_stats(words),
            _count_repeated_words(words),
            *np.array([_count_lines_and_duplicates(string) for string in strings]).T,
        )
        return pa.StructArray.from_arrays(
            [pa.array(column, pa.int64()) for column in columns], _COUNT_FIELDS
        )

    return map_texts(
        text, compute_counts, ", ".join(f"{name} long" for name in _COUNT_FIELDS)
    )


def text_ratios(counts: Column) -> dict[str, Column]:
    """Derive the statistics used by quality rules from a ``text_counts`` struct. A zero denominator yields zero."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "symbol_share": safe_ratio("n_symbols", "word_chars"),
        "capital_share": safe_ratio("n_capitals", "word_chars"),
        "punctuation_share": safe_ratio("n_marks", "word_chars"),
        "digit_share": safe_ratio("n_digits", "word_chars"),
        "repeat_share": safe_ratio("n_repeat_words", "n_words"),
        "top_word_share": safe_ratio("n_top_word", "n_words"),
        # Unlike the plain type-token ratio, the log ratio barely decreases with text length.
        "word_variety": F.log1p(counts["n_distinct_words"])
        / F.log1p(F.greatest(counts["n_words"], F.lit(1))),
        "dup_line_share": safe_ratio("n_dup_lines", "n_lines"),
        "mean_word_length": safe_ratio("word_chars", "n_words"),
        "words_per_line": safe_ratio("n_words", "n_lines"),
        "n_words": counts["n_words"].cast("double"),
    }


def _character_class(character: str) -> int:
    """Return the index of the first class in ``_CHARACTER_COUNT_FIELDS`` that matches the character."""
    matches = (
        character in WHITE_SPACE,
        character in SYMBOLS,
        character.isupper(),
        character.isalpha(),
    )
    return (*matches, character.isdigit(), True).index(True)


def _count_lines_and_duplicates(text: str) -> tuple[int, int]:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines), len(lines) - len(set(lines))


def _word_frequency_stats(
    words: DictionaryEncodedWords,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word count and the highest word frequency for each text."""
    text_word_keys, frequencies = np.unique(
        words.owners() << 32 | words.codes, return_counts=True
    )
    max_frequencies = np.zeros(len(words.counts), dtype=np.int64)
    np.maximum.at(max_frequencies, text_word_keys >> 32, frequencies)
    return (
        np.bincount(text_word_keys >> 32, minlength=len(max_frequencies)),
        max_frequencies,
    )


def _count_repeated_words(words: DictionaryEncodedWords) -> np.ndarray:
    """Count each text's words in repeated n-grams. Hashes only find candidates; matches are verified word by word."""
    text_indices = words.owners()
    codes = words.codes.astype(np.uint64)
    n_windows = max(len(codes) - REPEAT_WINDOW + 1, 0)
    hashes = text_indices[:n_windows].astype(np.uint64)
    for offset in range(REPEAT_WINDOW):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER + codes[
            offset : offset + n_windows
        ]
    starts = np.flatnonzero(
        text_indices[:n_windows] == text_indices[REPEAT_WINDOW - 1 :]
    )
    starts = starts[np.argsort(hashes[starts])]
    hash_matches = np.flatnonzero(np.diff(hashes[starts]) == 0)
    left_starts = starts[hash_matches]
    right_starts = starts[hash_matches + 1]
    is_duplicate = text_indices[left_starts] == text_indices[right_starts]
    for offset in range(REPEAT_WINDOW):
        is_duplicate &= codes[left_starts + offset] == codes[right_starts + offset]
    repeated_starts = np.concatenate(
        [left_starts[is_duplicate], right_starts[is_duplicate]]
    )
    is_covered = np.zeros(len(codes), dtype=bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return np.bincount(text_indices[is_covered], minlength=len(words.counts))
