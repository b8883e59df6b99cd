"""Best-fit packing of tokenized documents into sequences (Ding et al., "Fewer Truncations", 2024)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.llm.configurations import Configuration, PlannerSettings, plan_sequences
from heliovane.llm.frames import with_row_number, unique_column_name
from heliovane.llm.texts import TOKEN_ID_DTYPE, map_texts
from heliovane.llm.word_encoder import WordEncoder
from heliovane.session import materialize

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "copies",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each row of ``docs``, append ``eos_token_id``, and split it into pieces only if it exceeds ``capacity``.

    Returns doc_id, piece, start, length and ``token_ids``, encoded as little-endian unsigned 32-bit integers. A null
    or empty text yields only the EOS token. Duplicate rows are preserved and other columns are ignored. The tokenizer
    must split on whitespace and discard it, because each distinct word is encoded only once.
    """
    encoder = WordEncoder(docs.sparkSession, tokenizer_file)
    eos_bytes = np.array([eos_token_id], TOKEN_ID_DTYPE).tobytes()
    max_bytes = capacity * TOKEN_ID_DTYPE.itemsize

    def encode_and_split(texts: pa.Array) -> pa.Array:
        encoded_docs = (
            ids.astype(TOKEN_ID_DTYPE).tobytes() + eos_bytes
            for ids in encoder.encode(texts)
        )
        return pa.array(
            [
                [ids[i : i + max_bytes] for i in range(0, len(ids), max_bytes)]
                for ids in encoded_docs
            ]
        )

    pieces = docs.select(
        "doc_id",
        map_texts(F.col("text"), encode_and_split, "array<binary>", 4 << 20).alias(
            "pieces"
        ),
    )
    return pieces.select(
        "doc_id", F.posexplode_outer("pieces").alias("piece", "token_ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "token_ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    settings: PlannerSettings = PlannerSettings(),
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``pieces`` (doc_id, piece, length and any other columns).

    Only the length histogram is collected to the driver, at most ``capacity`` rows. The plan is broadcast as runs of
    slots, whose number also depends only on the capacity, and the n-th piece of each length takes the n-th slot of that
    length. Pieces of equal length are ranked by id across tasks; each duplicate row gets its own slot. Existing
    sequence_id and offset columns are replaced, and empty input returns no rows.
    """
    row_id_col = unique_column_name(pieces, "row")
    indexed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    plan = plan_sequences(
        dict(indexed.groupBy("length").count().collect()), capacity, settings
    )
    runs = np.array(list(_slot_runs(plan)), dtype=np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMNS, runs.T)))
    )

    ranked = with_row_number(
        indexed.select("length", "doc_id", "piece", row_id_col),
        "length",
        ["doc_id", "piece", row_id_col],
        "rank",
    )
    rank_in_run = F.col("rank") - F.col("first_rank")
    assignments = ranked.join(F.broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    assignments = assignments.select(
        row_id_col,
        (
            F.col("first_sequence")
            + F.call_function("div", rank_in_run, F.col("copies"))
        ).alias("sequence_id"),
        (F.col("first_offset") + rank_in_run % F.col("copies") * F.col("length")).alias(
            "offset"
        ),
    )
    return indexed.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_pieces`` output to one row per sequence, with ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            F.aggregate(
                "members.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )


def _slot_runs(plan: Mapping[Configuration, int]) -> Iterator[tuple[int, ...]]:
    """Yield a row of ``_SLOT_COLUMNS`` for each distinct length in each configuration."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for configuration, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(configuration):
            copies = len(list(run))
            yield length, next_rank[length], next_rank[
                length
            ] + copies * count, sequence_id, copies, offset
            next_rank[length] += copies * count
            offset += copies * length
        sequence_id += count
