"""Tests for chat rendering and for role repair against brute-force search. All chat turns here are synthetic."""

import random
from itertools import groupby, pairwise, product

import pytest

from farelane.llm.chat.formatting import format_conversations
from farelane.llm.chat.rendering import ChatTemplate
from farelane.llm.chat.repair import RepairCosts, RoleRepair, TurnAutomaton
from farelane.llm.queries import repaired_chats
from tests.llm.corpus import load_test_rows, records
from tests.support import data_folder, make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(opening="[{role}:", closing="]", joiner="+")
AUTOMATON = TurnAutomaton()


def is_valid_role_sequence(roles):
    return (
        set(pairwise([None, *roles])) <= set(AUTOMATON.transitions)
        and roles[-1] in AUTOMATON.final_roles
    )


def brute_force_cost(observed, valid_sequences, costs):
    """Return the minimum repair cost over all order-preserving alignments of the turns to a valid role sequence."""
    min_cost = float("inf")
    for target_roles in valid_sequences:
        for alignment in product(range(len(target_roles)), repeat=len(observed)):
            if list(alignment) == sorted(alignment):
                num_matched = len(set(alignment))
                changed_roles = [
                    role
                    for role, index in zip(observed, alignment, strict=True)
                    if role != target_roles[index]
                ]
                relabel_cost = sum(
                    costs.relabel if role else costs.label for role in changed_roles
                )
                min_cost = min(
                    min_cost,
                    relabel_cost
                    + costs.merge * (len(alignment) - num_matched)
                    + costs.insert * (len(target_roles) - num_matched),
                )
    return min_cost


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=9, insert=1, relabel=7, label=2)]
)
def test_repairs_are_valid_and_have_minimum_cost(costs):
    valid_sequences = [
        roles
        for size in range(1, 8)
        for roles in product(AUTOMATON.roles, repeat=size)
        if is_valid_role_sequence(roles)
    ]
    role_names = (None, *AUTOMATON.roles)
    repair = RoleRepair(AUTOMATON, costs)
    for observed in [*product(range(5), repeat=2), *product(range(4), repeat=3)]:
        plan = repair.plan(observed)
        message_roles = [
            role
            for move in plan.moves
            if not move.merged
            for role in (*move.inserted, move.role)
        ]
        assert is_valid_role_sequence([*message_roles, *plan.closing])
        assert plan.cost == brute_force_cost(
            [role_names[role] for role in observed], valid_sequences, costs
        )


def test_applies_each_repair_type_and_handles_edge_cases(spark):
    conversations = {
        1: [
            (0, "user", "a"),
            (1, " User ", "b"),
            (2, "assistant", "c"),
            (2, "assistant", "c"),
        ],
        2: [(0, "assistant", "a"), (1, "user", None)],
        3: [(0, "user", "a"), (1, "system", "b"), (2, "user", "c"), (3, None, "d")],
        4: [
            (None, "assistant", "é" * 500_000),
            (0, "assistant", "b"),
            (0, "user", "a"),
            (7, "human", ""),
        ],
        None: [(0, "user", "a"), (1, "assistant", "b")],
    }
    turns = make_df(
        spark,
        [
            (conv_id, *turn)
            for conv_id, conv_turns in conversations.items()
            for turn in conv_turns
        ],
        TURN_SCHEMA,
    )
    result = format_conversations(
        turns.selectExpr("*", "1 AS part", "2 AS turns", "3 AS count"),
        template=COMPACT_TEMPLATE,
    )
    rows = {row["conv_id"]: row for row in records(result)}
    assert {conv_id: row["text"] for conv_id, row in rows.items()} == {
        1: "[user:a+b][assistant:c]",
        2: "[user:][assistant:a][user:][assistant:]",
        3: "[user:a][assistant:b][user:c][assistant:d]",
        4: f"[user:a][assistant:b][user:][assistant:{'é' * 500_000}]",
        None: "[user:a][assistant:b]",
    }
    metric_columns = (
        "n_turns",
        "n_merged",
        "n_relabelled",
        "n_inserted",
        "repair_cost",
    )
    metrics = [
        tuple(rows[conv_id][name] for name in metric_columns) for conv_id in (1, 2, 3)
    ]
    assert metrics == [(3, 1, 0, 0, 3), (2, 0, 0, 2, 8), (4, 0, 2, 0, 6)]
    assert [
        rows[3]["text"][span["start"] : span["end"]]
        for span in rows[3]["trained_spans"]
    ] == ["b", "d"]
    assert records(format_conversations(make_df(spark, [], TURN_SCHEMA))) == []


def test_split_conversation_reassembles_into_minimum_cost_repair(spark):
    rng = random.Random(0)
    turn_counts = {1: 300, None: 15, 3: 7}
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None]
    rows = [
        (conv_id, turn * 1000, rng.choice(roles), f"<{turn}>")
        for conv_id, num_turns in turn_counts.items()
        for turn in range(num_turns)
    ]
    turns = make_df(spark, rng.sample(rows, len(rows)), TURN_SCHEMA)
    unsplit_by_id = {
        row["conv_id"]: row
        for row in records(format_conversations(turns, template=COMPACT_TEMPLATE))
    }
    split_rows = records(
        format_conversations(turns, template=COMPACT_TEMPLATE, part_turns=7).orderBy(
            "conv_id", "part"
        )
    )
    assert max(row["n_turns"] for row in split_rows) == 7
    assert {row["conv_id"] for row in split_rows} == turn_counts.keys()
    for conv_id, group in groupby(split_rows, lambda row: row["conv_id"]):
        parts = list(group)
        text, message_roles = "".join(part["text"] for part in parts), [
            role for part in parts for role in part["roles"]
        ]
        assert (
            sum(part["repair_cost"] for part in parts)
            == unsplit_by_id[conv_id]["repair_cost"]
        )
        assert is_valid_role_sequence(message_roles)
        assert [
            message.partition(":")[0] for message in text[1:-1].split("][")
        ] == message_roles
        offsets = [text.index(f"<{turn}>") for turn in range(turn_counts[conv_id])]
        assert offsets == sorted(offsets)


def test_query_preserves_every_turn_and_returns_valid_conversations(spark):
    rows = {
        row["conv_id"]: row
        for row in records(repaired_chats(spark, data_folder("sf0.01")))
    }
    assert all(is_valid_role_sequence(row["roles"]) for row in rows.values())
    assert all(
        turn["text"] in rows[turn["conv_id"]]["text"]
        for turn in load_test_rows("conversations")
    )
