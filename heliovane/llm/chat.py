"""Chat formatting: apply the minimum-cost role repair to each conversation, then render it as ChatML."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliovane.llm.frames import with_row_number, salted_join
from heliovane.llm.turn_automaton import (
    START,
    STATES,
    RepairCosts,
    TurnAutomaton,
    min_plus_product,
    role_code,
)
from heliovane.session import materialize

MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>\n"
PARAGRAPH = "\n\n"

_RESULT_SCHEMA = (
    "conv_id long, part long, n_parts long, continues boolean, text string, roles array<string>, "
    "assistant_spans array<struct<start: int, end: int>>, "
    "n_turns int, n_merged int, n_relabelled int, n_inserted int, repair_cost double"
)
_ROWS_PER_BATCH = 256


def format_conversations(
    turns: DataFrame, costs: RepairCosts = RepairCosts(), part_turns: int = 1024
) -> DataFrame:
    """Repair and render the ``turns`` (conv_id, turn, role, text) of every conversation.

    A valid conversation has an optional system message, then alternating user and assistant messages, with tool results
    between two assistant messages, and ends with the assistant. A turn may be merged into the previous message or
    relabelled with another role, and empty messages may be inserted; no text is dropped.

    Returns conv_id, part, n_parts, the rendered text, the message roles, ``assistant_spans`` (code point offsets of the
    assistant's content, for the loss mask), and the edit counts and cost. Each row covers up to ``part_turns``
    consecutive turns, and is a whole conversation when ``n_parts`` is 1. Every row consists of complete messages: if
    its first turn is merged into the last message of the previous part, the role header is repeated and ``continues``
    is set. The repair is always optimized over the whole conversation, but no task holds more than one part at a time.

    Turns are ordered by turn number, nulls last, then by role and text. Duplicate rows and rows with a null conv_id are
    dropped. Null text is treated as empty, a null or unknown role is inferred, and ChatML markers in the text are
    escaped with a space. Other columns are ignored. Ties between equal-cost repairs are broken on the last differing
    turn, preferring roles in the order system, user, assistant, tool. Text is never truncated, and empty input returns
    no rows.
    """
    if part_turns < 2:
        raise ValueError("part_turns must be at least 2")
    automaton = TurnAutomaton(costs)
    text = F.coalesce("text", F.lit("")).alias("text")
    sort_key = F.struct(
        F.isnull("turn").alias("last"),
        "turn",
        _role_order(),
        "role",
        F.xxhash64(text).alias("hash"),
    )
    df = turns.dropna(subset="conv_id").select(
        F.col("conv_id").cast("long"), sort_key.alias("order"), "role", text
    )

    row_counts = df.groupBy("conv_id").agg(F.count("*").alias("n_rows"))
    oversized = materialize(row_counts.where(F.col("n_rows") > part_turns))
    if (max_rows := oversized.agg(F.max("n_rows")).first()[0]) is None:
        parts = _group_conversations(df)
    else:
        joined = materialize(salted_join(df, oversized, "conv_id", ["order"], "left"))
        split_parts = _split_conversations(
            joined.dropna(subset="n_rows"),
            math.ceil(max_rows / part_turns),
            part_turns,
            automaton,
        )
        parts = _group_conversations(joined.where(F.isnull("n_rows"))).unionByName(
            split_parts
        )
    return _flat_map_rows(
        parts, lambda part: [_render(part, automaton)], _RESULT_SCHEMA
    )


def _role_order() -> Column:
    return F.array_position(F.lit(list(STATES)), F.col("role")).alias("role_order")


def _group_conversations(df: DataFrame) -> DataFrame:
    """Aggregate each conversation into one part, using a single shuffle."""
    sorted_turns = F.sort_array(F.collect_set(F.struct("order", "role", "text")))
    members = F.transform(sorted_turns, lambda turn: turn.dropFields("order")).alias(
        "members"
    )
    return _mark_as_whole_conversations(
        df.groupBy("conv_id")
        .agg(members)
        .selectExpr("*", "0L AS part", "1L AS n_parts")
    )


def _split_conversations(
    df: DataFrame, n_parts: int, part_turns: int, automaton: TurnAutomaton
) -> DataFrame:
    """Split conversations into parts, each with its boundary states from the globally optimal repair."""
    numbered = with_row_number(df.distinct(), "conv_id", ["order"], "position")
    role_parts = _group_into_parts(numbered, "position", part_turns, "role")
    part_costs = _compute_cost_matrices(
        role_parts, lambda turn: automaton.turn_costs[role_code(turn["role"])]
    )
    parts = _group_into_parts(numbered, "position", part_turns, "role", "text")
    parts = parts.withColumn(
        "members", F.transform("members", lambda turn: turn.dropFields("position"))
    )
    join_keys = ["conv_id", "part"]
    part_counts = part_costs.groupBy("conv_id").agg(F.count("*").alias("n_parts"))
    with_counts = salted_join(
        part_costs.select(*join_keys), part_counts, "conv_id", ["part"]
    )
    return parts.join(
        _resolve_boundary_states(part_costs, n_parts, part_turns, automaton), join_keys
    ).join(with_counts, join_keys)


def _group_into_parts(
    df: DataFrame, position_col: str, part_size: int, *fields: str
) -> DataFrame:
    """Group every ``part_size`` consecutive rows of a conversation into a numbered part with sorted ``members``."""
    members = F.sort_array(
        F.collect_list(F.struct(F.col(position_col).alias("position"), *fields))
    )
    grouped = df.groupBy(
        "conv_id",
        F.call_function("div", F.col(position_col), F.lit(part_size)).alias("run"),
    )
    return grouped.agg(members.alias("members")).withColumnRenamed("run", "part")


def _mark_as_whole_conversations(parts: DataFrame) -> DataFrame:
    """Set null boundary states, meaning each part begins in the start state and must have a valid ending."""
    return parts.withColumns(
        {"entry": F.lit(None).cast("int"), "exit": F.lit(None).cast("int")}
    )


def _compute_cost_matrices(
    parts: DataFrame, cost_fn: Callable[[dict], np.ndarray]
) -> DataFrame:
    """Compute each part's state-to-state cost matrix as the min-plus product of its members' matrices."""

    def add_costs(part: dict) -> Iterator[dict]:
        yield {
            **part,
            "costs": min_plus_product(
                [cost_fn(member) for member in part["members"]]
            ).tolist(),
        }

    return materialize(
        _flat_map_rows(
            parts, add_costs, "conv_id long, part long, costs array<array<double>>"
        )
    )


def _resolve_boundary_states(
    part_costs: DataFrame, n_parts: int, fan_in: int, automaton: TurnAutomaton
) -> DataFrame:
    """Return each part's entry and exit states in the minimum-cost repair; the last part's exit is null.

    If a conversation has more than ``fan_in`` parts, they are grouped into larger parts and resolved recursively.
    """
    groups = _group_into_parts(part_costs, "part", fan_in, "costs")
    if n_parts <= fan_in:
        groups = _mark_as_whole_conversations(groups)
    else:
        group_costs = _compute_cost_matrices(
            groups, lambda member: np.array(member["costs"])
        )
        groups = groups.join(
            _resolve_boundary_states(
                group_costs, math.ceil(n_parts / fan_in), fan_in, automaton
            ),
            ["conv_id", "part"],
        )

    def resolve_group(group: dict) -> Iterator[dict]:
        cost_matrices = [np.array(member["costs"]) for member in group["members"]]
        states = automaton.cheapest_states(
            cost_matrices, group["entry"] or START, group["exit"]
        )
        for member, (entry_state, exit_state) in zip(
            group["members"], pairwise([*states[:-1], group["exit"]])
        ):
            yield {
                "conv_id": group["conv_id"],
                "part": member["position"],
                "entry": entry_state,
                "exit": exit_state,
            }

    return _flat_map_rows(
        groups, resolve_group, "conv_id long, part long, entry int, exit int"
    )


def _render(part: dict, automaton: TurnAutomaton) -> dict:
    role_codes = [role_code(turn["role"]) for turn in part["members"]]
    states = automaton.cheapest_states(
        automaton.turn_costs[role_codes], part["entry"] or START, part["exit"]
    )
    transitions = [automaton.moves[pair] for pair in pairwise(states)]
    transcript = _TranscriptBuilder()
    for turn, transition, state in zip(part["members"], transitions, states[1:]):
        if transition.merged and transcript.roles:
            transcript.write(PARAGRAPH if turn["text"] else "")
        else:
            transcript.open(*transition.inserted, STATES[state])
        transcript.write(
            turn["text"].replace("<|im_", "< |im_"),
            learned=STATES[state] == "assistant",
        )
    cost = automaton.turn_costs[role_codes, states[:-1], states[1:]].sum()
    n_inserted = sum(len(t.inserted) for t in transitions)
    if part["exit"] is None:
        transcript.open(*automaton.endings[states[-1]])
        cost = cost + automaton.ending_costs[states[-1]]
        n_inserted = n_inserted + len(automaton.endings[states[-1]])
    transcript.write(MESSAGE_END)
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "n_parts": part["n_parts"],
        "continues": transitions[0].merged,
        "text": "".join(transcript.pieces),
        "roles": transcript.roles,
        "assistant_spans": transcript.spans,
        "n_turns": len(role_codes),
        "n_merged": sum(transition.merged for transition in transitions),
        "n_relabelled": sum(
            code != state for code, state in zip(role_codes, states[1:])
        ),
        "n_inserted": n_inserted,
        "repair_cost": cost,
    }


class _TranscriptBuilder:
    """Builds ChatML text. End markers are written lazily, so a later turn can still extend the current message."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.roles: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self._length = 0

    def open(self, *roles: str) -> None:
        for role in roles:
            self.write(f"{MESSAGE_END if self.roles else ''}{MESSAGE_START}{role}\n")
            self.roles.append(role)

    def write(self, text: str, learned: bool = False) -> None:
        if learned and text:
            self.spans.append((self._length, self._length + len(text)))
        self.pieces.append(text)
        self._length += len(text)


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, converting between Arrow and Python in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for results in batched(
            (
                result
                for chunk in chunks
                for row in chunk.to_pylist()
                for result in func(row)
            ),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(map_batches, schema)
