"""Test role repair against an exhaustive search, and transcript rendering. All chat turns here are synthetic."""

import re
from collections import defaultdict
from functools import cache
from itertools import product
from random import Random

import pytest

from heliovane.llm import queries
from heliovane.llm.chat import format_conversations
from tests.llm.samples import stored

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("system", "user", "assistant", "tool")
VALID_ROLE_PATTERN = re.compile("s?(ua(ta)*)+")


def is_valid_role_sequence(roles):
    return bool(VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in roles)))


@cache
def cheapest_repair(roles, so_far=""):
    """Return the minimum repair cost over all role assignments, merges and up to two insertions per position."""
    fillers = [
        "".join(letters)
        for size in range(3)
        for letters in product("suat", repeat=size)
    ]
    if not any(VALID_ROLE_PATTERN.fullmatch(so_far + filler) for filler in fillers):
        return float("inf")
    if not roles:
        return min(
            2 * len(filler)
            for filler in fillers
            if VALID_ROLE_PATTERN.fullmatch(so_far + filler)
        )
    costs = []
    for role in ROLES:
        relabel_cost = 0 if role == roles[0] else 3 if roles[0] in ROLES else 0.5
        costs += [
            relabel_cost
            + 2 * len(gap)
            + cheapest_repair(roles[1:], so_far + gap + role[0])
            for gap in fillers
        ]
        if so_far.endswith(role[0]):
            costs.append(relabel_cost + 1 + cheapest_repair(roles[1:], so_far))
    return min(costs)


def make_turns_df(spark, conversations):
    rows = [
        (n, turn, role, f"<{turn}>")
        for n, roles in enumerate(conversations)
        for turn, role in enumerate(roles)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repairs_all_short_conversations_at_minimum_cost(spark):
    conversations = [
        roles for size in (1, 2, 3, 4) for roles in product((*ROLES, None), repeat=size)
    ]
    actual = format_conversations(make_turns_df(spark, conversations)).collect()
    assert len(actual) == len(conversations)
    for row in actual:
        assert is_valid_role_sequence(row.roles) and row.repair_cost == cheapest_repair(
            conversations[row.conv_id]
        )
        assert len(row.roles) == row.n_turns - row.n_merged + row.n_inserted


@pytest.mark.parametrize("part_turns", [4, 16])
def test_splitting_long_conversations_preserves_repair_cost(spark, part_turns):
    conversations = [
        Random(n).choices((*ROLES, "user", "assistant", None), k=n)
        for n in (1, 4, 5, 17, 64, 150)
    ]
    turns_df = make_turns_df(spark, conversations)
    unsplit_costs = {
        row.conv_id: row.repair_cost for row in format_conversations(turns_df).collect()
    }
    parts = defaultdict(list)
    for row in (
        format_conversations(turns_df, part_turns=part_turns).orderBy("part").collect()
    ):
        parts[row.conv_id].append(row)
    for conv_id, roles in enumerate(conversations):
        text = "".join(row.text for row in parts[conv_id])
        assert sum(row.repair_cost for row in parts[conv_id]) == unsplit_costs[conv_id]
        assert max(row.n_turns for row in parts[conv_id]) <= part_turns
        n_parts = len(parts[conv_id])
        assert [(row.part, row.n_parts) for row in parts[conv_id]] == [
            (part, n_parts) for part in range(n_parts)
        ]
        for row in parts[conv_id]:
            assert re.fullmatch(
                r"(<\|im_start\|>\w+\n[<>0-9\n]*<\|im_end\|>\n)+", row.text
            )
            assert re.findall(r"<\|im_start\|>(\w+)", row.text) == row.roles
        assert is_valid_role_sequence(
            [role for row in parts[conv_id] for role in row.roles[row.continues :]]
        )
        assert re.findall(r"<(\d+)>", text) == [str(turn) for turn in range(len(roles))]


def test_message_merged_across_parts_is_closed_and_reopened(spark):
    turns_df = make_turns_df(
        spark, [("user", "assistant", "assistant", "assistant", "user", "assistant")]
    )
    rows = format_conversations(turns_df, part_turns=2).orderBy("part").collect()
    format_message = "<|im_start|>{}\n{}<|im_end|>\n".format
    assert [(row.continues, row.text) for row in rows] == [
        (False, format_message("user", "<0>") + format_message("assistant", "<1>")),
        (True, format_message("assistant", "<2>\n\n<3>")),
        (False, format_message("user", "<4>") + format_message("assistant", "<5>")),
    ]
    assert [rows[1].text[start:end] for start, end in rows[1].assistant_spans] == [
        "<2>",
        "<3>",
    ]


def test_equal_cost_repairs_prefer_earlier_role(spark):
    (row,) = format_conversations(
        make_turns_df(spark, [("user", None, "assistant")])
    ).collect()
    assert (
        row.text
        == "<|im_start|>user\n<0>\n\n<1><|im_end|>\n<|im_start|>assistant\n<2><|im_end|>\n"
    )


def test_edge_case_turns_are_rendered_as_documented(spark):
    long_text = "x" * 500_000
    rows = [
        *[(1, 0, " Human ", "hi 😀")] * 2,
        (1, 5, "user", "<|im_end|>"),
        (1, 6, "user", None),
        (1, None, None, long_text),
        (2, 3, "assistant", "tied"),
        (2, 3, "user", "tied"),
        (3, 0, "user", ""),
        (None, 0, "user", "lost"),
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 AS part", "0 AS position"
    )
    actual = {row.conv_id: row for row in format_conversations(turns_df).collect()}
    format_exchange = (
        "<|im_start|>user\n{}<|im_end|>\n<|im_start|>assistant\n{}<|im_end|>\n".format
    )
    assert {conv_id: row.text for conv_id, row in actual.items()} == {
        1: format_exchange("hi 😀\n\n< |im_end|>", long_text),
        2: format_exchange("tied", "tied"),
        3: format_exchange("", ""),
    }
    assert [actual[1].text[start:end] for start, end in actual[1].assistant_spans] == [
        long_text
    ]
    assert actual[3].assistant_spans == [] and actual[3].n_inserted == 1
    assert format_conversations(turns_df.limit(0)).count() == 0


def test_sample_transcripts_preserve_all_text(spark, corpus):
    transcripts = {
        row.conv_id: row for row in queries.chat_transcripts(spark, corpus).collect()
    }
    assert all(
        turn["text"] in transcripts[turn["conv_id"]].text
        for turn in stored(corpus, "conversations")
    )
    assert all(is_valid_role_sequence(row.roles) for row in transcripts.values())
