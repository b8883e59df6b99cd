"""Cross-entropy difference between a target and a background n-gram model (Moore and Lewis, 2010).

Both models use the full corpus vocabulary and the same order and smoothing. Background counts are scaled to the size
of the target, so that neither model benefits from having more training text.

Words and n-grams are identified by 64-bit hashes, so the vocabulary is never collected on one node. Documents are
processed in blocks. Each block emits partial counts for its distinct n-grams and receives their corpus-wide totals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.llm.count_exchange import (
    SHARDED_HASHES_SCHEMA,
    Exchange,
    gather_totals,
    pack,
    pack_sorted,
    unpack,
    unpack_sorted,
)
from heliovane.llm.texts import offsets, chunk_slices, split_words
from heliovane.session import materialize, get_shuffle_partitions

# Start- and end-of-document marker. It is hashed from a space, which can never be a word.
_BOUNDARY_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" "))
# Key of the empty n-gram, whose count is the total number of tokens.
_ALL_TOKENS = 0


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    Each order backs off to the next lower one with a Dirichlet prior of weight ``smoothing``. Unigrams back off to a
    uniform distribution over all words and the end marker. ``block_tokens`` only controls task size, and ``fan_out``
    only limits the number of rows each task emits.
    """

    order: int = 2
    smoothing: float = 100.0
    block_tokens: int = 1_500_000
    fan_out: int = 4096

    def __post_init__(self) -> None:
        if not (1 <= self.order <= 3 and self.smoothing > 0 and self.fan_out > 1):
            raise ValueError(
                "order must be 1 to 3, smoothing positive, and fan_out above 1"
            )


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text) by its similarity to the documents whose doc_id is in ``target``.

    Returns doc_id, in_target, n_tokens, target_entropy, background_entropy and ``score``, the entropy difference in
    bits per token; lower is more similar to the target. Texts are lowercased, split on ASCII whitespace and given an
    end marker, so a null or empty text has one token. Scoring is leave-one-out: a row's own counts are subtracted from
    both models, so target membership alone gives no advantage. An empty target gives two uniform models and a score
    of 0. Duplicate rows are each counted and scored, null ids never match the target, and other columns are ignored.
    Texts are never truncated, identical texts get identical scores, and empty input returns no rows.
    """
    encoded = materialize(_encode_blocks(docs, settings.block_tokens))
    n_tokens = encoded.agg(F.sum("n_tokens")).first()[0] or 1
    n_shards = max(
        math.ceil(n_tokens / settings.block_tokens),
        get_shuffle_partitions(docs.sparkSession),
    )
    exchange = Exchange.among(n_shards, settings.fan_out)
    vocab_size = _compute_vocabulary_size(encoded, exchange)
    doc_positions = encoded.select(
        "block", F.posexplode("doc_ids").alias("place", "doc_id")
    )
    target_positions = materialize(
        doc_positions.join(
            target.select("doc_id").distinct(), "doc_id", "left_semi"
        ).drop("doc_id")
    )

    def count_ngrams(block: pa.Table, target_rows: pa.Table) -> pa.Table:
        return _TokenBlock(block, target_rows["place"], settings).counts(exchange)

    def score_block(block: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        global_counts = gather_totals(
            lookup_rows.filter(lookup_rows["shard"].is_valid()).drop("place")
        )
        return _TokenBlock(block, lookup_rows["place"].drop_null(), settings).scores(
            global_counts, vocab_size
        )

    blocks = encoded.groupBy("block")
    counts_schema = f"{SHARDED_HASHES_SCHEMA}, in_target binary, in_corpus binary"
    totals = exchange.totals(
        blocks.cogroup(target_positions.groupBy("block")).applyInArrow(
            count_ngrams, counts_schema
        )
    )
    scores_schema = "doc_id long, in_target boolean, n_tokens long, target_entropy double, background_entropy double"
    # Pass target membership as extra rows with null counts to avoid a join that would shuffle the tokens.
    scored = blocks.cogroup(
        totals.unionByName(target_positions, True).groupBy("block")
    ).applyInArrow(score_block, scores_schema)
    return scored.withColumn(
        "score", F.col("target_entropy") - F.col("background_entropy")
    )


def _encode_blocks(docs: DataFrame, block_tokens: int) -> DataFrame:
    """Return one row per block: document ids and lengths, sorted word hashes, and each token's index into them."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (
                pc.list_value_length(
                    pc.ascii_split_whitespace(batch["text"])
                ).to_numpy()
                + 1
            )
            for doc_slice in chunk_slices(sizes, block_tokens):
                words = split_words(pc.utf8_lower(batch["text"][doc_slice]))
                word_bytes = words.distinct.cast(pa.binary()).to_numpy(
                    zero_copy_only=False
                )
                hashes = np.fromiter(
                    map(xxhash.xxh3_64_intdigest, word_bytes),
                    np.uint64,
                    len(word_bytes),
                )
                symbols, symbol_indices = np.unique(
                    np.append(hashes, _BOUNDARY_HASH), return_inverse=True
                )
                tokens = np.insert(
                    symbol_indices[words.codes],
                    np.cumsum(words.counts),
                    symbol_indices[-1],
                )
                doc_ids = pa.ListArray.from_arrays(
                    [0, len(words.counts)], batch["doc_id"][doc_slice]
                )
                columns = [
                    doc_ids,
                    [len(tokens)],
                    [pack(words.counts + 1)],
                    [pack_sorted(symbols)],
                    [pack(tokens)],
                ]
                yield pa.record_batch(
                    columns, ["doc_ids", "n_tokens", "lengths", "symbols", "tokens"]
                )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    schema = "doc_ids array<long>, n_tokens long, lengths binary, symbols binary, tokens binary"
    return texts.mapInArrow(encode_batches, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _compute_vocabulary_size(encoded: DataFrame, exchange: Exchange) -> int:
    """Count the distinct words across all blocks, plus one for the end marker."""

    def shard_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, symbols in zip(batch["block"], batch["symbols"]):
                yield from exchange.deal(block, unpack_sorted(symbols), {}).to_batches()

    return (
        exchange.count_distinct(
            encoded.select("block", "symbols").mapInArrow(
                shard_symbols, SHARDED_HASHES_SCHEMA
            )
        )
        or 1
    )


class _TokenBlock:
    """The documents of one block, stored as a flat array of word hashes."""

    def __init__(
        self, row: pa.Table, target_positions: pa.ChunkedArray, settings: NgramSettings
    ) -> None:
        self._number = row["block"][0]
        self._ids = row["doc_ids"][0].values
        self._settings = settings
        self._tokens = unpack_sorted(row["symbols"][0])[unpack(row["tokens"][0])]
        self._lengths = unpack(row["lengths"][0])
        self._in_target = np.isin(
            np.arange(len(self._lengths)), target_positions.to_numpy()
        )

    def counts(self, exchange: Exchange) -> pa.Table:
        """Return sharded n-gram counts of every order, for this block's target documents and for all its documents."""
        ngrams, corpus_counts = self._count(np.ones_like(self._in_target))
        target_ngrams, occurrences = self._count(self._in_target)
        target_counts = np.zeros_like(corpus_counts)
        target_counts[np.searchsorted(ngrams, target_ngrams)] = occurrences
        return exchange.deal(
            self._number,
            ngrams,
            {"in_target": target_counts, "in_corpus": corpus_counts},
        )

    def scores(
        self, global_counts: Mapping[str, np.ndarray], vocab_size: int
    ) -> pa.Table:
        """Compute each document's cross-entropy under both models from global counts of the block's sorted n-grams."""
        ngrams, _ = self._count(np.ones_like(self._in_target))
        counts = np.float64([global_counts["in_target"], global_counts["in_corpus"]])
        starts = offsets(self._lengths)
        entropies = np.hstack(
            [
                self._entropies(
                    self._tokens[starts[doc_slice.start] : starts[doc_slice.stop]],
                    doc_slice,
                    ngrams,
                    counts,
                    vocab_size,
                )
                for doc_slice in chunk_slices(self._lengths, 1 << 16)
            ]
        )
        columns = (self._ids, self._in_target, self._lengths, *entropies)
        return pa.table(
            columns,
            ["doc_id", "in_target", "n_tokens", "target_entropy", "background_entropy"],
        )

    def _count(self, doc_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected documents' sorted n-grams of all orders and their counts, with the empty n-gram first."""
        tokens = self._tokens[np.repeat(doc_mask, self._lengths)]
        ngrams = np.concatenate(
            list(_hash_ngrams(tokens, self._lengths[doc_mask], self._settings.order))
        )
        unique_ngrams, occurrences = np.unique(ngrams, return_counts=True)
        return np.insert(unique_ngrams, 0, _ALL_TOKENS), np.insert(
            occurrences, 0, len(tokens)
        )

    def _entropies(
        self,
        tokens: np.ndarray,
        doc_slice: slice,
        block_ngrams: np.ndarray,
        counts: np.ndarray,
        vocab_size: int,
    ) -> np.ndarray:
        """Return the leave-one-out cross-entropies of the documents in ``doc_slice`` as rows (target, background)."""
        lengths = self._lengths[doc_slice]
        prior = self._settings.smoothing
        doc_indices = np.repeat(np.arange(len(lengths)), lengths)
        starts = offsets(lengths)
        in_model = np.stack(
            [
                self._in_target[doc_slice][doc_indices],
                np.ones(len(doc_indices), dtype=bool),
            ]
        )
        context_counts = counts[:, :1] - in_model * lengths[doc_indices]
        scale = context_counts[0] / np.maximum(context_counts, 1)
        probability, n_documents = 1 / vocab_size, None
        for ngrams in _hash_ngrams(tokens, lengths, self._settings.order):
            unique_ngrams, ngram_indices = np.unique(ngrams, return_inverse=True)
            _, pair_indices, in_doc_counts = np.unique(
                ngram_indices << 32 | doc_indices,
                return_inverse=True,
                return_counts=True,
            )
            ngram_counts = (
                counts[:, np.searchsorted(block_ngrams, unique_ngrams)][
                    :, ngram_indices
                ]
                - in_model * in_doc_counts[pair_indices]
            )
            probability = (scale * ngram_counts + prior * probability) / (
                scale * context_counts + prior
            )
            # The next order's context is the n-gram ending at the previous token, or the start of the document.
            n_documents = (
                ngram_counts[:, starts[1:] - 1] if n_documents is None else n_documents
            )
            context_counts = np.roll(ngram_counts, 1, axis=1)
            context_counts[:, starts[:-1]] = n_documents
        return np.add.reduceat(-np.log2(probability), starts[:-1], axis=1) / lengths


def _hash_ngrams(
    tokens: np.ndarray, lengths: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for each n from 1 to ``order``."""
    ngrams = shifted_tokens = tokens
    yield ngrams
    for _ in range(1, order):
        shifted_tokens = np.roll(shifted_tokens, 1)
        shifted_tokens[offsets(lengths)[:-1]] = _BOUNDARY_HASH
        ngrams = _splitmix64(ngrams) ^ shifted_tokens
        yield ngrams


def _splitmix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, which makes n-gram hashes depend on word order."""
    hashes = (hashes ^ hashes >> 30) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ hashes >> 27) * 0x94D049BB133111EB
    return hashes ^ hashes >> 31
