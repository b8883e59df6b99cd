"""Test conversation repair against a brute-force search over edit sequences. All chat turns here are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import pairwise, product

import pytest

from heliovane.llm.conversation_repair import (
    audit_conversations,
    repair_conversations,
    apply_edits,
)
from heliovane.llm.repair_rules import END, START, EditCosts, TransitionTable
from heliovane.llm.survivors import SurvivorPaths
from tests.support import make_df

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_repair(rows, costs=EditCosts()):
    """Return (cost, audit, messages) for (role, text, fault) rows using uniform-cost search over edit sequences."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, offset, messages = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in messages)
        if (offset, initials) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((offset, initials))
        if offset == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, messages
        edits = [
            (costs.insert, "I", 0, [(new_role, "")])
            for new_role in ("user", "assistant")
        ]
        for role, text, fault in rows[offset : offset + 1]:
            edits.append((costs.delete, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated * (fault is not None)
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (penalty + costs.rerole, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit_code, n_consumed, emitted in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    offset + n_consumed,
                    (*messages, *emitted),
                ),
            )


def expected_report(messages):
    """Return the expected audit report for one conversation of (turn, role, text) messages."""
    filled = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in messages
    ]
    rows = []
    for _, role, text in sorted(filled, key=lambda row: (row[0] is not None, row)):
        stripped = text.strip(" \t\n\v\f\r")
        is_duplicate = (role, text) in [row[:2] for row in rows]
        faults = {
            "blank": not stripped,
            "duplicate": is_duplicate,
            "truncated": not stripped.endswith((".", "!", "?")),
        }
        rows.append(
            (
                role,
                text,
                next((name for name, detected in faults.items() if detected), None),
            )
        )
    turns = {turn for turn, _, _ in messages if turn is not None}
    cost, audit, repaired = brute_force_repair(rows)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(
            [row[2] for row in rows].count(fault)
            for fault in ("blank", "duplicate", "truncated")
        ),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )


def run_streaming_search(rows, costs=EditCosts()):
    """Run the streaming search on (role initial, fault) rows and return (cost, audit, peak unresolved nodes)."""
    transitions, search, path, peak_nodes = (
        TransitionTable(costs),
        SurvivorPaths(START, costs.margin),
        [],
        0,
    )
    for row_number, (initial, fault) in enumerate(rows, start=1):
        path += search.advance(
            transitions[initial, fault, END if row_number == len(rows) else None]
        )
        peak_nodes = max(peak_nodes, search.n_unresolved())
    return (
        sum(step.cost for step in path),
        "".join(op.edit[0] for step in path for op in step.label),
        peak_nodes,
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(9, 7, 1, 2)], ids=str
)
def test_search_finds_lexicographically_first_minimum_cost_repair(costs):
    kinds = [*product("sua", (None, "truncated")), ("t", None), ("u", "blank")]
    rng = random.Random(1)
    cases = [
        *product(kinds, repeat=1),
        *product(kinds, repeat=2),
        *(rng.choices(kinds, k=6) for _ in range(150)),
    ]
    for rows in cases:
        assert (
            run_streaming_search(rows, costs)[:2]
            == brute_force_repair([(role, "", fault) for role, fault in rows], costs)[
                :2
            ]
        )


def test_memory_does_not_grow_with_conversation_length():
    rng = random.Random(2)
    rows = [
        (rng.choice("sua") if rng.random() < 0.2 else "ua"[n % 2], None)
        for n in range(20_000)
    ]
    assert run_streaming_search(rows)[2] < 60


def test_initial_tie_is_resolved_by_last_message():
    assert run_streaming_search([("u", None)] * 1000)[1] == "KR" * 500
    assert run_streaming_search([("u", None)] * 1001)[1] == "KI" + "KR" * 500


@pytest.mark.parametrize("ranges", [1, 40])
def test_edge_cases_match_brute_force_regardless_of_partitioning(spark, ranges):
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "", None]
    texts = [
        "Yes.",
        "No!\t\r\n",
        "Why?",
        "é😀.",
        "cut off",
        "end.\xa0",
        "",
        " \n",
        None,
        "word " * 20_000 + ".",
    ]
    conversations = {
        conv_id: [
            (
                rng.choice([None, *range(-1, 9)]),
                rng.choice(roles),
                rng.choice([*texts, *[f"Line {n}."] * 9]),
            )
            for n in range(rng.randint(1, 7))
        ]
        for conv_id in [None, *range(59)]
    }
    conversations[99] = [(0, "user", "Hi.")] * 3
    df = make_df(
        spark,
        [(key, *row) for key, messages in conversations.items() for row in messages],
        MESSAGE_SCHEMA,
    ).repartition(3)
    name_collision_df = df.selectExpr(
        "*",
        *(f"1 AS {name}" for name in "message part place edit fault cost slot".split()),
    )
    edits_df = repair_conversations(name_collision_df, ranges=ranges)
    report = audit_conversations(
        edits_df, expected=df.union(make_df(spark, [(100, 0, "", "")], MESSAGE_SCHEMA))
    ).collect()
    expected = {
        key: expected_report(messages)
        for key, messages in {**conversations, 100: []}.items()
    }
    assert (
        len(report) == len(expected) and {row[0]: row[1:] for row in report} == expected
    )


def test_long_conversation_is_split_across_partitions(spark):
    df = spark.range(3001).selectExpr(
        "7 AS conv_id", "id AS turn", "'user' AS role", "id || '.' AS text"
    )
    edits_df = repair_conversations(df, ranges=6)
    assert (
        max(
            row[1]
            for row in edits_df.selectExpr("position >> 36 AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        < 1000
    )
    assert audit_conversations(edits_df).first()[5:8] == (
        3000,
        3 * 1501,
        "KI" + "KR" * 1500,
    )
    first_messages = (
        apply_edits(edits_df).orderBy("position").select("role", "text").take(4)
    )
    assert first_messages == [
        ("user", "0."),
        ("assistant", ""),
        ("user", "1."),
        ("assistant", "2."),
    ]


def test_handles_empty_table_and_rejects_invalid_costs(spark):
    assert (
        audit_conversations(
            repair_conversations(make_df(spark, [], MESSAGE_SCHEMA))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="free"):
        EditCosts(insert=0)
