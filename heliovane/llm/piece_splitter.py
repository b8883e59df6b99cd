"""Split text into regex matches, consistent with tiktoken's pre-tokenization.

Which characters count as letters or digits depends on the Unicode version, and tiktoken and ``regex`` may use different
ones. Characters they classify differently are replaced with a placeholder from tiktoken's class before matching.
"""

from __future__ import annotations

import numpy as np
import regex
import tiktoken

from heliovane.llm.texts import CharacterLookupTable, code_points

# Character classes used by split patterns, each mapped to a member that no pattern matches as a literal.
_CLASS_PLACEHOLDERS = {
    r"\p{L}": "中",
    r"\p{N}": "½",
    r"\s": "\N{EM SPACE}",
    r"[^\s\p{L}\p{N}]": "¤",
}


class PieceSplitter:
    """Splits text into pieces that are encoded separately. tiktoken is only used to classify each distinct character."""

    def __init__(self, pattern: str) -> None:
        byte_vocab = {
            "mergeable_ranks": {bytes([byte]): byte for byte in range(256)},
            "special_tokens": {},
        }
        probes = {
            char_class: tiktoken.Encoding(char_class, pat_str=char_class, **byte_vocab)
            for char_class in _CLASS_PLACEHOLDERS
        }

        def normalize_char(char: str) -> int:
            char_class = next(
                char_class
                for char_class, probe in probes.items()
                if probe.encode_ordinary(char)
            )
            return ord(
                char
                if regex.match(char_class, char)
                else _CLASS_PLACEHOLDERS[char_class]
            )

        self._pattern = regex.compile(pattern)
        self._shown_as = CharacterLookupTable(normalize_char)

    def split(self, text: str) -> list[str]:
        """Return the pattern's matches in ``text``, in order."""
        if text.isascii() or np.array_equal(
            original := code_points(text), normalized := self._shown_as(original)
        ):
            return self._pattern.findall(text)
        normalized_text = (
            normalized.astype(original.dtype).tobytes().decode("utf-32-le")
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(normalized_text)
        ]
