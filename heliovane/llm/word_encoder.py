"""Cached tokenization that encodes each distinct word once instead of once per occurrence."""

from __future__ import annotations

import os
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from heliovane.llm.texts import offsets, split_words

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MEMORY_BYTES = 64 << 20
_WORDS_PER_BATCH = 1024


class WordEncoder:
    """Encodes texts on executors. The tokenizer must split on whitespace and discard it.

    The tokenizer is broadcast, so each Python worker loads it once for all its tasks. The worker's copy also caches
    encoded words. When the cache reaches its size limit, the newer half is evicted, since common words appear first.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        *per_word_ids, full_text_ids = _encode(
            tokenizer, ["One", "word,", "two", " One\nword,  two "]
        ).to_pylist()
        if sum(per_word_ids, []) != full_text_ids:
            raise ValueError(
                "The tokenizer encodes white space, so it cannot be applied word by word."
            )
        cache = SimpleNamespace(
            tokenizer=tokenizer,
            words=pa.array([], pa.string()),
            ids=pa.array([], _TOKEN_IDS_TYPE),
        )
        self._shared = spark.sparkContext.broadcast(cache)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        cache = self._shared.value
        words = split_words(texts)
        distinct_words = words.distinct.cast(pa.string())
        cache_indices = np.full(len(words.distinct), -1)
        n_retained = len(cache.words) // (
            1 if cache.words.nbytes + cache.ids.nbytes < _MEMORY_BYTES else 2
        )
        hit_indices = pc.index_in(cache.words[:n_retained], distinct_words)
        cache_indices[hit_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            hit_indices.is_valid()
        ).to_numpy()

        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = n_retained + np.arange(len(new_words))
        batches = (
            new_words[i : i + _WORDS_PER_BATCH].to_pylist()
            for i in range(0, len(new_words), _WORDS_PER_BATCH)
        )
        cache.ids = pa.concat_arrays(
            [
                cache.ids[:n_retained],
                *(_encode(cache.tokenizer, batch) for batch in batches),
            ]
        )
        cache.words = pa.concat_arrays([cache.words[:n_retained], new_words])

        token_ids = cache.ids.take(cache_indices).take(words.codes)
        return np.split(
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[offsets(words.counts)[1:-1]],
        )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    return pa.array(
        [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        _TOKEN_IDS_TYPE,
    )
