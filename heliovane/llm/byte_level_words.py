"""Vectorized byte-level pre-tokenization: finding word boundaries in character arrays.

A word is an English contraction, a run of whitespace, or a run of letters, digits or other characters with at most
one leading space. When whitespace is followed by more text, its last character starts a new word.
"""

from __future__ import annotations

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from heliovane.llm.texts import CharacterLookupTable, code_points

# Contraction suffixes that follow an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One sample per character class: letter, digit and other printable. Whitespace takes the next class id.
_CLASS_PROBE_CHARS = "a1!"
_WHITESPACE_CLASS = len(_CLASS_PROBE_CHARS)


def _character_class(character: str) -> int:
    """Classify a character by probing the tokenizers library, whose Unicode version determines what is a letter."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        class_id
        for class_id, probe in enumerate(_CLASS_PROBE_CHARS)
        if len(split(probe + character)) == 1
    )
    return next(matches, _WHITESPACE_CLASS)


class ByteLevelPreTokenizer:
    """Finds word boundaries in UTF-8 texts concatenated into a single byte array."""

    def __init__(self) -> None:
        self._classes = CharacterLookupTable(_character_class)

    def word_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a per-byte mask of word starts, plus a trailing end marker, given each text's start offset."""
        is_start = np.zeros(len(data) + 1, dtype=bool)
        is_start[text_offsets] = is_start[-1] = True
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        chars = code_points(str(data, "utf-8"))
        char_classes = self._classes(chars).astype(np.int8)
        is_text_start = is_start.take(char_offsets)
        is_whitespace = char_classes == _WHITESPACE_CLASS
        char_starts_word = (char_classes != np.roll(char_classes, 1)) & ~np.roll(
            chars == ord(" "), 1
        )
        char_starts_word |= is_text_start | is_whitespace & np.roll(
            ~is_whitespace & ~is_text_start, -1
        )

        apostrophes = np.flatnonzero(char_starts_word & (chars == ord("'")))
        for suffix in _CONTRACTIONS:
            positions = apostrophes[apostrophes + len(suffix) < len(chars)]
            for offset, letter in enumerate(suffix, start=1):
                positions = positions[
                    (chars[positions + offset] == ord(letter))
                    & ~is_text_start[positions + offset]
                ]
            char_starts_word[positions + 1] = False
            char_starts_word[(positions + len(suffix) + 1) % max(len(chars), 1)] = True
        is_start[char_offsets[char_starts_word]] = True
        return is_start
