"""Byte-level BPE encoding and decoding from a ``tokenizer.json``, matching the tokenizers library's output.

Each task pre-tokenizes a few megabytes of text at a time and applies merges to all distinct words in vectorized
rounds (``merge_rounds``). No shuffle is needed, and the vocabulary is shipped in the task closure.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.llm.byte_level_words import ByteLevelPreTokenizer
from heliovane.llm.merge_rounds import BatchedBpeMerger
from heliovane.llm.texts import map_texts, offsets, chunk_slices

_CHUNK_BYTES = 2 << 20
_CHUNK_IDS = 1 << 20
# The vocabulary maps printable Latin-1 bytes to themselves, and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def encode_texts(
    docs: DataFrame, codec: Codec, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row of ``docs``, returning its ``doc_id`` and ``token_ids``.

    If ``round_trip`` is set, the same task also decodes the ids into a ``decoded`` text column. No special tokens are
    added, but any that appear in the text are mapped to their ids. Ties between pairs are merged leftmost first. Null
    and empty texts yield no ids, and texts are never truncated or padded. Duplicate rows are preserved, other columns
    are ignored, and empty input yields empty output.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        decoded = codec.decode(ids) if round_trip else pa.nulls(len(ids), pa.string())
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    text = F.make_valid_utf8(F.col("text").cast("string"))
    encoded = map_texts(
        text, encode, "token_ids array<int>, decoded string", _CHUNK_BYTES
    )
    encoded_df = docs.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )
    return encoded_df if round_trip else encoded_df.drop("decoded")


def decode_tokens(token_ids: Column, codec: Codec) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array yields an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in chunk_slices(
                pc.list_value_length(ids).to_numpy(), _CHUNK_IDS
            ):
                yield codec.decode(ids[row_slice])

    return F.arrow_udf(decode, "string")(F.ifnull(token_ids, F.array()))


class Codec:
    """Byte-level BPE tokenizer (vocabulary, merges and added tokens) that operates on Arrow arrays within a task."""

    def __init__(self, config: Mapping[str, Any]) -> None:
        _check_supported(config)
        vocab = config["model"]["vocab"]
        added_tokens = config["added_tokens"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._rounds = BatchedBpeMerger(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)],
            np.int32,
        )
        self._can_join = np.zeros((256, 256), dtype=bool)
        for left, right in merges:
            self._can_join[_token_bytes(left)[-1], _token_bytes(right)[0]] = True
        self._cutter = ByteLevelPreTokenizer()
        self._added = {token["content"].encode(): token["id"] for token in added_tokens}
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
        )
        id_to_token = {i: token for token, i in vocab.items()} | {
            token["id"]: token["content"] for token in added_tokens
        }
        # All unknown ids map to an extra empty token at the end.
        self._tokens = pa.array(
            [_token_bytes(id_to_token.get(i, "")) for i in range(max(id_to_token) + 2)],
            pa.binary(),
        )

    @classmethod
    def from_file(cls, path: str) -> Codec:
        """Load a codec from a ``tokenizer.json`` file."""
        return cls(json.loads(Path(path).read_bytes()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to a list of token ids. Texts must be non-null."""
        raw = b"".join(texts.cast(pa.large_binary()).to_pylist())
        data = np.frombuffer(raw, dtype=np.uint8)
        text_offsets = offsets(pc.binary_length(texts).to_numpy())
        text_spans = pairwise(text_offsets.tolist()) if self._added else ()
        added_token_spans = [
            match.span()
            for span in text_spans
            for match in self._added_pattern.finditer(raw, *span)
        ]
        is_start = self._cutter.word_starts(
            data, np.append(text_offsets, np.array(added_token_spans, dtype=np.int64))
        )
        for start, end in added_token_spans:
            is_start[start + 1 : end] = False

        starts = np.flatnonzero(is_start)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(starts) - 1,
            [None, *map(pa.py_buffer, (starts, raw))],
        )
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(starts.searchsorted(text_offsets)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Lists must be non-null."""
        unknown_id = len(self._tokens) - 1
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets(pc.list_value_length(ids).to_numpy()), tokens
            ),
            b"",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        starts = offsets(pc.binary_length(words).to_numpy())
        data = np.frombuffer(words.buffers()[2], dtype=np.uint8, count=starts[-1])
        # A token cannot span a byte pair that no merge joins. Splitting there reduces merge rounds for very long words.
        is_start = ~self._can_join[np.roll(data, 1), data]
        is_start[starts[:-1]] = True
        tokens = self._rounds.merge(self._byte_ids.take(data), is_start)
        for word_idx in pc.indices_nonzero(
            pc.is_in(words, pa.array(list(self._added), words.type))
        ).to_pylist():
            tokens[starts[word_idx] : starts[word_idx + 1]] = -1
            tokens[starts[word_idx]] = self._added[words[word_idx].as_py()]
        return pa.ListArray.from_arrays(
            offsets(tokens >= 0)[starts], tokens[tokens >= 0]
        )


def _token_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _check_supported(config: Mapping[str, Any]) -> None:
    """Raise ``ValueError`` if any setting would make this module's output differ from the tokenizers library's."""
    model, pre_tokenizer, decoder = (
        config.get(section) or {} for section in ("model", "pre_tokenizer", "decoder")
    )
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = config["added_tokens"]
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported = {
        "a model other than BPE": model.get("type") != "BPE",
        "a vocabulary without all bytes": not _CHAR_TO_BYTE.keys()
        <= dict(model.get("vocab", ())).keys(),
        "a normalizer": config.get("normalizer"),
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        "another decoder": decoder.get("type") != "ByteLevel",
        "added tokens of mixed normalization": len(
            {token.get("normalized") for token in added_tokens}
        )
        > 1,
        **{option: model.get(option) for option in model_options},
        **{
            option: any(token.get(option) for token in added_tokens)
            for option in token_options
        },
    }
    if violations := [name for name, present in unsupported.items() if present]:
        raise ValueError(
            f"Only plain byte-level BPE is supported, and this tokenizer has {', '.join(violations)}."
        )
