"""Executor-side text utilities: size-bounded chunking, and flat arrays of words and code points."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
# The dtype of token ids packed into binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most ``max_size``; an oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + max_size, side="right"
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def map_texts(
    text: Column,
    transform: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``transform`` to chunks of whole texts in an Arrow UDF, passing nulls as empty strings.

    Task memory scales with ``chunk_bytes`` or the longest text, regardless of Spark's batch size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(pc.binary_length(texts).to_numpy(), chunk_bytes):
                yield transform(texts[chunk])

    return F.arrow_udf(process_batches, return_type)(
        F.coalesce(text.cast("string"), F.lit(""))
    )


class DictionaryEncodedWords(NamedTuple):
    """The words of a batch of texts in their original order, encoded as indices into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts on ASCII whitespace (space, and tab through carriage return) and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    counts = np.diff(offsets(is_nonempty)[word_lists.offsets.to_numpy()])
    encoded = (
        words if is_nonempty.all() else words.filter(is_nonempty)
    ).dictionary_encode()
    return DictionaryEncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), counts
    )


def code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


class CharacterLookupTable:
    """Maps arrays of code points to non-negative integers, calling ``function`` once per distinct character."""

    def __init__(self, function: Callable[[str], int]) -> None:
        self._function = function
        self._values = np.empty(0, dtype=np.int32)

    def __call__(self, char_codes: np.ndarray) -> np.ndarray:
        if (pad_width := int(char_codes.max(initial=0)) + 1 - len(self._values)) > 0:
            self._values = np.pad(self._values, (0, pad_width), constant_values=-1)
        values = self._values.take(char_codes)
        if values.min(initial=0) < 0:
            uncached_codes = np.unique(char_codes[values < 0])
            self._values[uncached_codes] = [
                self._function(chr(code)) for code in uncached_codes
            ]
            values = self._values.take(char_codes)
        return values
