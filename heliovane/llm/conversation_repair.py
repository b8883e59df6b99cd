"""Detect faults in conversations and repair their structure at minimum cost.

Messages are sorted into range partitions of about equal size, without their text, and each partition streams through a
Viterbi search that emits edits as its survivor paths merge. A conversation of any length may span partitions. In that
case, each part's cost is first computed from every entry state, and the same search over those costs resolves the state
at each boundary, so the result matches a single pass over the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, islice, tee
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliovane.llm.repair_rules import (
    END,
    FAULTS,
    VALID_ROLE_PAIRS,
    OPEN_STATES,
    START,
    Edit,
    EditCosts,
    TransitionTable,
)
from heliovane.llm.survivors import Transition, SurvivorPaths
from heliovane.session import materialize, get_shuffle_partitions

# monotonically_increasing_id stores the partition ID above this many low-order bits.
_ROW_BITS = 33
# Positions reserved for a message's own edit and the insertions around it.
_EDITS_PER_MESSAGE = 8
_EDITS_TYPE = pa.list_(
    pa.struct({"edit": pa.string(), "new_role": pa.string(), "cost": pa.int64()})
)
_DIGEST_BYTES = 16
# A part is the slice of a conversation within one range partition.
_PART_KEYS = ("conv_id", "range")
_PART_JOIN_CONDITION = "conv_id <=> split_id AND range = split_range"
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_REPORTS_PER_BATCH = 4096


def repair_conversations(
    messages: DataFrame, costs: EditCosts = EditCosts(), ranges: int | None = None
) -> DataFrame:
    """Return the minimum-cost edits that make each conversation well-formed, one row per edit.

    ``messages`` has conv_id, turn, role and text. Each edit has conv_id, a ``position`` to sort by, the edit type in
    ``edit``, its ``cost``, and the resulting ``role`` and ``text``, which are null for a Delete. Edits other than
    Insert also have the message's ``turn``, ``old_role`` and first ``fault``, and whether that role was ``illegal``
    after the previous one. Ties between equal-cost repairs are broken lexicographically by edit name.

    A null role or text is treated as a single space, so null or empty text is blank. Null turns sort first, messages
    with the same turn are ordered by role and text, and all null IDs form one conversation. Repeated rows are flagged
    as duplicates. Text is checked in full regardless of length, other columns are ignored, and empty input returns no
    edits. ``ranges`` is the number of range partitions; it defaults to the shuffle partition count and does not affect
    which edits are chosen.
    """
    filled_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
        for name in ("role", "text")
    )
    df = messages.select("conv_id", "turn", *filled_cols)
    df = df.withColumn("message", _message_digest())
    annotated = _with_faults(
        _range_partition_messages(
            df, ranges or get_shuffle_partitions(messages.sparkSession)
        )
    )
    edits = materialize(
        _decode_edits(annotated, _resolve_boundary_states(annotated, costs), costs)
    )

    # Each distinct message is retained at most once per conversation, so this join has no hot keys.
    is_retained = F.col("edit").isin("Keep", "Rerole")
    texts = df.select("message", "text").dropDuplicates(["message"])
    textless_edits = edits.where(~is_retained).withColumn(
        "text", F.when(F.col("edit") == "Insert", "")
    )
    return (
        edits.where(is_retained)
        .join(texts, "message")
        .unionByName(textless_edits)
        .drop("message")
    )


def apply_edits(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations as conv_id, position, role and text."""
    return edits.where("edit != 'Delete'").select("conv_id", "position", "role", "text")


def audit_conversations(
    edits: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation with its fault counts, cost, edit initials and a digest of the result.

    ``gaps`` counts the missing turn numbers between the first and the last. ``repaired_sha256`` hashes the
    ``role:text`` lines. A conv_id found only in ``expected`` gets zero counts, an empty audit and the digest of empty
    input. SHA-256 cannot be parallelized, so each conversation streams through one task, which buffers only one
    character per edit.
    """
    columns = ("conv_id", "initial", "line", "turn", "fault", "illegal", "cost")
    counts_ddl = ", ".join(f"{name} BIGINT" for name in _COUNT_COLUMNS)
    schema = StructType.fromDDL(
        f"{_nullable_schema_ddl(edits.select('conv_id'))}, {counts_ddl}, audit STRING, repaired_sha256 STRING"
    )
    report_type = pa.struct(to_arrow_schema(schema))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches, *columns), itemgetter(0))
        for reports in batched(
            ((key, *_summarize_conversation(rows)) for key, rows in conversations),
            _REPORTS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(reports, report_type))

    lines = edits.selectExpr(
        "*", "ascii(edit) AS initial", "binary(role || ':' || text) AS line"
    )
    lines = lines.select("position", *columns)
    if expected is not None:
        lines = lines.unionByName(
            expected.select("conv_id").distinct(), allowMissingColumns=True
        )
    return (
        lines.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(summarize_partition, schema)
    )


def _summarize_conversation(edits: Iterable[tuple]) -> tuple:
    """Build one conversation's report from its ordered edits, skipping placeholder rows with a null initial."""
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    separator = b""
    last_turn = None
    for _, initial, line, turn, fault, illegal, cost in filter(itemgetter(1), edits):
        audit.append(initial)
        counts[fault] += 1
        counts["illegal"] += bool(illegal)
        counts["cost"] += cost
        if turn is not None:
            counts["gaps"] += 0 if last_turn is None else max(turn - last_turn - 1, 0)
            last_turn = turn
        if line is not None:
            digest.update(separator + line)
            separator = b"\n"
    return (
        *(counts[name] for name in _COUNT_COLUMNS),
        audit.decode(),
        digest.hexdigest(),
    )


def _message_digest() -> Column:
    """Hash conv_id, role and text into a deduplication key."""
    payload = F.concat(F.to_json(F.struct("conv_id", "role")), "text")
    return F.substring(F.unhex(F.sha2(payload, 256)), 1, _DIGEST_BYTES)


def _range_partition_messages(df: DataFrame, ranges: int) -> DataFrame:
    """Range-partition and materialize messages with their global order (``place``) and last non-whitespace character.

    Text is included in the sort only as a tiebreaker, when a turn has several distinct texts for the same role.
    """
    keys = ("conv_id", "turn", "role")
    text_hash = F.xxhash64("text")
    tie_flags = df.groupBy(*keys).agg(
        (F.min(text_hash) != F.max(text_hash)).alias("tied")
    )
    tied_keys = materialize(
        tie_flags.where("tied").select(F.struct(*keys).alias("slot"), "tied")
    )
    keyed = df.withColumns({"slot": F.struct(*keys), "origin": F.spark_partition_id()})
    tiebreaker = F.when(F.col("tied"), F.col("text")).alias("tie")
    last_char = _last_non_whitespace_char().alias("last")
    projected = keyed.join(tied_keys, "slot", "left").select(
        *keys, "origin", "message", tiebreaker, last_char
    )
    partitioned = projected.repartitionByRange(
        ranges, *keys, "tie", "origin"
    ).sortWithinPartitions(*keys, "tie")
    return materialize(
        partitioned.drop("tie", "origin").withColumn(
            "place", F.monotonically_increasing_id()
        )
    )


def _last_non_whitespace_char() -> Column:
    return F.right(F.rtrim(F.col("text"), F.lit(" \t\n\v\f\r")), F.lit(1))


def _with_faults(messages: DataFrame) -> DataFrame:
    """Add each message's first ``fault``, role ``initial`` and ``range`` partition ID, and materialize the result."""
    first_seen = (
        messages.groupBy("message")
        .agg(F.min("place").alias("place"))
        .select("place", F.lit(True).alias("is_new"))
    )
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.isnull("is_new"), "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    new_cols = {
        "fault": fault,
        "initial": F.left("role", F.lit(1)),
        "range": F.shiftright("place", _ROW_BITS),
    }
    return materialize(
        messages.join(first_seen, "place", "left")
        .withColumns(new_cols)
        .drop("last", "is_new")
    )


def _resolve_boundary_states(messages: DataFrame, costs: EditCosts) -> DataFrame:
    """Return the entry state, ending state and previous role initial for each part of a multi-partition conversation."""

    def compute_part_costs(part: pa.Table) -> pa.Table:
        part = part.sort_by("place")
        transitions = TransitionTable(costs)
        searches = [SurvivorPaths(entry, costs.margin) for entry in OPEN_STATES]
        for initial, fault in _rows(part.to_batches(), "initial", "fault"):
            for search in searches:
                search.advance(transitions[initial, fault, None])
        path_costs = [
            [[transition.target, transition.cost] for transition in search.standings()]
            for search in searches
        ]
        return part[-1:].append_column("prices", pa.array([path_costs]))

    def resolve_conversation(parts: pa.Table) -> pa.Table:
        parts, search, path = (
            parts.sort_by("place"),
            SurvivorPaths(START, costs.margin),
            [],
        )
        for path_costs in parts["prices"].to_pylist():
            path += search.advance(
                {
                    entry: [Transition(*pair) for pair in pairs]
                    for entry, pairs in zip(OPEN_STATES, path_costs)
                }
            )
        path += search.advance(TransitionTable(costs).closing())
        boundary_states = [transition.target for transition in path[: len(parts) - 1]]
        prev_initials = pa.array([None, *parts["initial"].to_pylist()[:-1]])
        states = {"entry": [START, *boundary_states], "ending": [*boundary_states, END]}
        return pa.table(
            {
                "split_id": parts["conv_id"],
                "split_range": parts["range"],
                **states,
                "lead": prev_initials,
            }
        )

    n_parts = F.count("*").over(Window.partitionBy("conv_id"))
    split_parts = (
        messages.select(*_PART_KEYS)
        .distinct()
        .withColumn("n_parts", n_parts)
        .where("n_parts > 1")
    )
    split_parts = materialize(
        split_parts.selectExpr("conv_id AS split_id", "range AS split_range")
    )
    df = messages.join(split_parts, F.expr(_PART_JOIN_CONDITION), "left_semi").select(
        *_PART_KEYS, "place", "initial", "fault"
    )
    part_costs = df.groupBy(*_PART_KEYS).applyInArrow(
        compute_part_costs,
        f"{_nullable_schema_ddl(df)}, prices ARRAY<ARRAY<ARRAY<BIGINT>>>",
    )
    return part_costs.groupBy("conv_id").applyInArrow(
        resolve_conversation,
        f"{_nullable_schema_ddl(split_parts)}, entry BIGINT, ending BIGINT, lead STRING",
    )


def _decode_edits(
    messages: DataFrame, boundary_states: DataFrame, costs: EditCosts
) -> DataFrame:
    """Run Viterbi decoding on each part and return one row per edit, without the message text."""

    def iter_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Edit, ...]]:
        transitions, search = TransitionTable(costs), None
        for entry, initial, fault, ending in _rows(
            batches, "entry", "initial", "fault", "ending"
        ):
            search = search if entry is None else SurvivorPaths(entry, costs.margin)
            yield from (
                transition.label
                for transition in search.advance(transitions[initial, fault, ending])
            )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, lookahead = tee(batches)
        edit_stream = iter_edits(lookahead)
        for batch in buffered:
            yield batch.append_column(
                "edits", pa.array(list(islice(edit_stream, len(batch))), _EDITS_TYPE)
            )

    part_window = Window.partitionBy(*_PART_KEYS).orderBy("place")
    prev_initial = F.lag("initial").over(part_window)
    df = messages.join(
        materialize(boundary_states), F.expr(_PART_JOIN_CONDITION), "left"
    ).select(
        *(*_PART_KEYS, "place", "turn", "role", "message", "initial", "fault"),
        F.when(prev_initial.isNull(), F.ifnull("entry", F.lit(START))).alias("entry"),
        F.when(
            F.lead("initial").over(part_window).isNull(), F.ifnull("ending", F.lit(END))
        ).alias("ending"),
        F.ifnull(
            ~F.concat(F.ifnull(prev_initial, "lead"), "initial").isin(
                *VALID_ROLE_PAIRS
            ),
            F.lit(False),
        ).alias("illegal"),
    )
    schema = f"{_nullable_schema_ddl(df)}, edits ARRAY<STRUCT<edit: STRING, new_role: STRING, cost: BIGINT>>"
    edits = df.sortWithinPartitions(*_PART_KEYS, "place").mapInArrow(decode, schema)
    message_cols = {
        "turn": "turn",
        "old_role": "role",
        "fault": "fault",
        "illegal": "illegal",
    }
    return edits.select("*", F.posexplode("edits").alias("step", "one")).selectExpr(
        "message",
        "conv_id",
        f"place * {_EDITS_PER_MESSAGE} + step AS position",
        "one.edit",
        "one.cost",
        *(
            f"IF(one.edit = 'Insert', NULL, {value}) AS {name}"
            for name, value in message_cols.items()
        ),
        "IF(one.edit = 'Keep', role, one.new_role) AS role",
    )


def _rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in columns))
    )


def _nullable_schema_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
