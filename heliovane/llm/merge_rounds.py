"""Vectorized BPE merges over a batch of words.

The symbols of all words are stored in one flat array. Each round merges the lowest-ranked pairs in every word, then
looks up the ranks of the newly formed pairs by binary search over the sorted merge keys. Finished words are removed
from the array, so the cost of a round depends only on the remaining words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from heliovane.llm.texts import offsets

_NO_RANK = np.iinfo(np.int32).max


class BatchedBpeMerger:
    """Applies BPE merges, given in rank order as (left, right, merged) token ids."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, merged_ids = np.array(merges, dtype=np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged_ids), dtype=np.int32)
        keys = left << 32 | right
        order = np.lexsort((-ranks, keys))
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], np.int32(_NO_RANK))
        self._products = merged_ids.astype(np.int32)
        first_use_rank = np.full(
            np.max([left, right, merged_ids], initial=0) + 1, _NO_RANK
        )
        np.minimum.at(first_use_rank, np.concatenate([left, right]), np.tile(ranks, 2))
        # If a merged token is an input to a lower-ranked merge, that merge must run before the pair's next occurrence.
        self._one_per_round = first_use_rank[merged_ids] < ranks

    def merge(self, symbols: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Return the id of the final token starting at each position of ``symbols``, or -1 where none starts."""
        tokens = np.full(len(symbols), -1, dtype=np.int32)
        symbols, positions = symbols.astype(np.int32), np.arange(
            len(symbols), dtype=np.int32
        )
        ranks = self._pair_ranks(symbols, is_word_start, positions)
        while len(symbols):
            word_starts = np.flatnonzero(is_word_start)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(symbols)),
            )
            is_active = min_ranks != _NO_RANK
            tokens[positions[~is_active]] = symbols[~is_active]
            merge_indices = self._mergeable(
                np.flatnonzero((ranks == min_ranks) & is_active), ranks, word_starts
            )
            symbols[merge_indices], is_active[merge_indices + 1] = (
                self._products[ranks[merge_indices]],
                False,
            )
            merge_indices, active_indices = offsets(is_active)[
                merge_indices
            ], np.flatnonzero(is_active)
            symbols, positions, ranks, is_word_start = (
                array.take(active_indices)
                for array in (symbols, positions, ranks, is_word_start)
            )
            stale_indices = np.concatenate(
                [merge_indices, merge_indices[~is_word_start[merge_indices]] - 1]
            )
            ranks[stale_indices] = self._pair_ranks(
                symbols, is_word_start, stale_indices
            )
        return tokens

    def _pair_ranks(
        self, symbols: np.ndarray, is_word_start: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Look up the rank of the pair starting at each index. The end of the array wraps around to a word start."""
        keys = symbols.take(indices).astype(np.int64) << 32 | symbols.take(
            indices + 1, mode="wrap"
        )
        key_indices = self._keys.searchsorted(keys)
        is_mergeable = (self._keys.take(key_indices) == keys) & ~is_word_start.take(
            indices + 1, mode="wrap"
        )
        return np.where(is_mergeable, self._ranks.take(key_indices), _NO_RANK)

    def _mergeable(
        self, indices: np.ndarray, ranks: np.ndarray, word_starts: np.ndarray
    ) -> np.ndarray:
        """Select the lowest-ranked pairs to merge this round. In overlapping runs like "aaaaa", take every other one."""
        ordinals = np.arange(len(indices))
        run_start = np.maximum.accumulate(
            np.where(np.diff(indices, prepend=-2) > 1, ordinals, 0)
        )
        indices = indices[(ordinals - run_start) % 2 == 0]
        if (first_only := self._one_per_round[ranks[indices]]).any():
            return indices[
                ~first_only
                | (
                    np.diff(word_starts.searchsorted(indices, side="right"), prepend=0)
                    > 0
                )
            ]
        return indices
