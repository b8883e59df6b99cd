"""Byte-level BPE encoding and decoding, using a segment tree to select each merge.

Each leaf represents a byte position in a piece. It stores the rank of the token pair starting there, with the position
in the low bits, so the root holds the leftmost lowest-ranked pair. A merge updates three leaves: those of the merged
token, the removed right token and the previous remaining token. A piece of n bytes takes O(n log n) steps.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.llm.piece_splitter import PieceSplitter
from heliovane.llm.texts import TOKEN_ID_DTYPE, map_texts, offsets, chunk_slices

# Pre-tokenization regex of the public 50k vocabularies. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = (1 << 31) - 1
_NO_PAIR = _NO_RANK << 32
_POSITION_MASK = (1 << 32) - 1
# Below this many pieces of the same padded width, the overhead of vectorization outweighs the speedup.
_MIN_VECTORIZED_BATCH = 32
_LEAVES_PER_BATCH = 1 << 17
_CHUNK_BYTES = 4 << 20
_PIECES_TYPE = pa.list_(pa.string())


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_documents(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    *,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id`` and ``token_ids`` packed as little-endian 32-bit integers.

    If ``decode_again`` is set, the same task also returns the ``decoded`` bytes for round-trip checks. Null and empty
    texts yield no ids, and special tokens are treated as ordinary text. Duplicate rows are preserved, and other
    columns are ignored. No shuffle is needed, and each distinct piece is encoded once per chunk of texts.
    """
    merger = PairMerger(ranks)
    splitter = PieceSplitter(pattern)
    tokens = _tokens_by_rank(ranks)

    def encode(texts: pa.Array) -> pa.Array:
        pieces = pa.concat_arrays(
            [
                pa.array([splitter.split(text)], _PIECES_TYPE)
                for text in texts.to_pylist()
            ]
        )
        dict_encoded = pieces.flatten().cast(pa.binary()).dictionary_encode()
        ids = merger.encode(dict_encoded.dictionary).take(dict_encoded.indices)
        ids_per_doc = np.split(
            ids.values.to_numpy().astype(TOKEN_ID_DTYPE),
            ids.offsets.take(pieces.offsets[1:-1]).to_numpy(),
        )
        packed_ids = pa.array(
            [token_ids.tobytes() for token_ids in ids_per_doc], pa.binary()
        )
        decoded = (
            _decode(packed_ids, tokens)
            if decode_again
            else pa.nulls(len(packed_ids), pa.binary())
        )
        return pa.StructArray.from_arrays(
            [packed_ids, decoded], ["token_ids", "decoded"]
        )

    encoded = map_texts(
        F.col("text"), encode, "token_ids binary, decoded binary", _CHUNK_BYTES
    ).alias("encoded")
    encoded_df = docs.select("doc_id", encoded).select("doc_id", "encoded.*")
    return encoded_df if decode_again else encoded_df.drop("decoded")


def decode_ids(token_ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode packed token ids to bytes. Null input yields empty bytes; an unknown or truncated id yields null."""
    tokens = _tokens_by_rank(ranks)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed_ids in batches:
            for row_slice in chunk_slices(
                pc.binary_length(packed_ids).to_numpy(), _CHUNK_BYTES
            ):
                yield _decode(packed_ids[row_slice], tokens)

    return F.arrow_udf(decode, "binary")(F.coalesce(token_ids, F.lit(b"")))


def _tokens_by_rank(ranks: Mapping[bytes, int]) -> pa.Array:
    """Return token bytes indexed by rank, with a trailing null entry for unknown ids."""
    rank_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [rank_to_token.get(rank) for rank in range(max(rank_to_token) + 2)], pa.binary()
    )


def _decode(packed_ids: pa.Array, tokens: pa.Array) -> pa.Array:
    unknown_id = np.array([len(tokens) - 1], TOKEN_ID_DTYPE)
    buffers = (
        unknown_id.tobytes() if len(ids) % TOKEN_ID_DTYPE.itemsize else ids
        for ids in packed_ids.to_pylist()
    )
    ids_per_doc = [np.frombuffer(ids, TOKEN_ID_DTYPE) for ids in buffers]
    token_bytes = tokens.take(np.minimum(np.concatenate(ids_per_doc), unknown_id))
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets([len(ids) for ids in ids_per_doc]), token_bytes
        ),
        b"",
    )


class PairMerger:
    """Encodes pieces using a token rank table, which must contain all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._tokens = pa.array(list(ranks), pa.binary())
        self._token_ranks = np.array(list(ranks.values()))
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self._pair_index = pd.Index(list(self._pairs), dtype=np.int64)
        self._pair_ranks = np.array([*self._pairs.values(), _NO_RANK])

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece to token ids. A piece that is already in the vocabulary maps directly to its id."""
        lengths = pc.binary_length(pieces).to_numpy()
        starts = offsets(lengths)
        byte_ranks = self._byte_ranks[
            np.frombuffer(
                b"".join(pieces.to_numpy(zero_copy_only=False)), dtype=np.uint8
            )
        ]
        vocab_idx = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        piece_idx = [np.flatnonzero(vocab_idx >= 0)]
        ids = [self._token_ranks[vocab_idx[vocab_idx >= 0]]]
        widths = 1 << np.ceil(np.log2(lengths)).astype(np.int64)
        for width in np.unique(widths[vocab_idx < 0]).tolist():
            bucket_rows = np.flatnonzero((widths == width) & (vocab_idx < 0))
            for rows in (
                bucket_rows[row_slice]
                for row_slice in chunk_slices(widths[bucket_rows], _LEAVES_PER_BATCH)
            ):
                if len(rows) >= _MIN_VECTORIZED_BATCH:
                    rank_matrix = byte_ranks.take(
                        starts[rows, None] + np.arange(width), mode="clip"
                    )
                    counts, merged = self._merge_many(rank_matrix, lengths[rows])
                else:
                    id_lists = [
                        self._merge_one(
                            byte_ranks[starts[row] : starts[row + 1]].tolist()
                        )
                        for row in rows
                    ]
                    counts = list(map(len, id_lists))
                    merged = np.fromiter(chain.from_iterable(id_lists), np.int64)
                piece_idx.append(np.repeat(rows, counts))
                ids.append(merged)
        piece_idx = np.concatenate(piece_idx)
        ids = np.concatenate(ids).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets(np.bincount(piece_idx)), ids[np.argsort(piece_idx, kind="stable")]
        )

    def _merge_one(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to a single piece of any length, given the ranks of its bytes."""
        size, pair_ranks = len(ids), self._pairs
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))

        def compute_leaf(pos: int) -> int:
            if ids[pos] < 0 or next_pos[pos] == size:
                return _NO_PAIR
            return (
                pair_ranks.get(ids[pos] << 32 | ids[next_pos[pos]], _NO_RANK) << 32
                | pos
            )

        tree = [_NO_PAIR] * size + [compute_leaf(pos) for pos in range(size)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < _NO_PAIR:
            pos = tree[1] & _POSITION_MASK
            right = next_pos[pos]
            ids[pos], ids[right] = tree[1] >> 32, -1
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for leaf in (right, max(prev_pos[pos], 0), pos):
                node, min_key = size + leaf, compute_leaf(leaf)
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    node, min_key = node >> 1, min(min_key, tree[node ^ 1])
        return [rank for rank in ids if rank >= 0]

    def _merge_many(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply vectorized BPE merges to ``ids``, one piece and tree per row. Return token counts and flattened ids."""
        n_pieces, width = ids.shape
        positions = np.arange(width + 1)
        ids = np.where(positions < lengths[:, None], np.pad(ids, ((0, 0), (0, 1))), -1)
        next_pos = np.tile(positions + 1, (n_pieces, 1))
        prev_pos = np.tile(np.maximum(positions - 1, 0), (n_pieces, 1))

        def compute_leaves(rows: np.ndarray, pos: np.ndarray) -> np.ndarray:
            pairs = ids[rows, pos] << 32 | ids[rows, next_pos[rows, pos]]
            return (
                self._pair_ranks[self._pair_index.get_indexer(pairs.ravel())].reshape(
                    pairs.shape
                )
                << 32
                | pos
            )

        rows = np.arange(n_pieces)
        trees = np.empty((n_pieces, 2 * width), dtype=np.int64)
        trees[:, width:] = compute_leaves(rows[:, None], positions[:-1])
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        flat_trees = trees.reshape(-1)
        while len(rows := rows[trees[rows, 1] < _NO_PAIR]):
            pos = trees[rows, 1] & _POSITION_MASK
            right = next_pos[rows, pos]
            ids[rows, pos], ids[rows, right] = trees[rows, 1] >> 32, -1
            next_pos[rows, pos] = successor = next_pos[rows, right]
            prev_pos[rows, successor] = pos
            prev = prev_pos[rows, pos]
            tree_offsets = rows * 2 * width
            for leaf, min_key in (
                (right, _NO_PAIR),
                (prev, compute_leaves(rows, prev)),
                (pos, compute_leaves(rows, pos)),
            ):
                node = width + leaf
                for _ in range(width.bit_length()):
                    flat_trees[tree_offsets + node] = min_key
                    node, min_key = node >> 1, np.minimum(
                        min_key, flat_trees[tree_offsets + (node ^ 1)]
                    )
        return (ids >= 0).sum(axis=1), ids[ids >= 0]
