"""Test conversation repair against a Python reference and hand-computed cases, on synthetic chats."""

import random
import re
from collections import Counter
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from signalyard.llm.conversations import (
    audit_repairs,
    explode_edits,
    repair_conversations,
)
from signalyard.llm.corpus import SCHEMAS
from signalyard.llm.pair_grammar import compress
from signalyard.llm.role_edits import EditCosts
from tests.llm.plain_repair import reference_audits
from tests.llm.support import make_random_text, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

ROLES = ["system", "user", "assistant", "tool"]
EDGE_CASE_TURNS = [
    (None, 0, "user", "Who am I?"),
    (None, None, None, None),
    (-1, None, "user", "Second by text."),
    (-1, None, "user", "First by text."),
    (-2, 5, "admin", f"{make_random_text(1, 40_000)}!\r\n"),
    (-2, 5, "admin", f"{make_random_text(1, 40_000)}!\r\n"),
    (-2, -9, "", "Größe 漢字 🙂。"),
    (-3, 1, "User", " \t\x0b\x0c\r\n"),
    (-3, 1, "üser", " "),
]


def make_turns_df(spark, rows):
    turns_df = with_conflicting_columns(
        create_df(spark, rows, SCHEMAS["conversations"])
    )
    internal_columns = (
        "conversation",
        "block",
        "load",
        "turns",
        "steps",
        "symbols",
        "rows",
        "number",
    )
    return turns_df.withColumns(dict.fromkeys(internal_columns, lit("mine")))


def make_random_turns(seed: int, num_conversations: int, max_turns: int) -> list[tuple]:
    rng = random.Random(seed)

    def sample_text() -> str:
        return rng.choice(
            ["", "Again.", f"cut {rng.random()}", *[f"{rng.random()}?"] * 5]
        )

    return [
        (
            conv_id,
            turn + rng.randrange(3),
            rng.choices(ROLES, [1, 5, 5, 1])[0],
            sample_text(),
        )
        for conv_id in range(num_conversations)
        for turn in range(rng.randint(1, max_turns))
    ]


def test_grammar_compression_round_trips_and_reuses_rules():
    rng = random.Random(0)
    sequences = [rng.choices(range(3), k=rng.randint(1, 40)) for _ in range(300)]
    rules, roots = compress([*sequences, [1] * 7], 3)

    def expand(symbol: int) -> list[int]:
        return (
            [symbol]
            if symbol < 3
            else [s for child in rules[symbol - 3] for s in expand(child)]
        )

    assert [expand(root) for root in roots] == [*sequences, [1] * 7]
    assert len(rules) < sum(map(len, sequences)) / 3
    assert len(compress([[0, 1] * 4096, [2, *[0, 1] * 1024]], 3).rules) == 14
    assert compress([[2, 0, 1], [0, 1], [2, 0, 0, 1]], 3).rules[0] == (0, 1)


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello!"),
        (2, "user", "Why?"),
        (2, "user", "Why?"),
        (5, "user", "Because of"),
        (6, "user", "Thanks."),
    ]
    blocks_df = repair_conversations(
        make_turns_df(spark, [(1, *turn) for turn in turns])
    )
    steps = collect_sorted_rows(
        explode_edits(blocks_df),
        "step",
        "edit",
        "cost",
        "turn",
        "fault",
        "role",
        "text",
    )
    assert [step[1:] for step in steps] == [
        ("K", 0, 0, None, "system", "Be brief."),
        ("I", 3, None, None, "user", ""),
        ("K", 0, 1, None, "assistant", "Hello!"),
        ("K", 0, 2, None, "user", "Why?"),
        ("D", 4, 2, "duplicate", "user", "Why?"),
        ("D", 4, 5, "truncated", "user", "Because of"),
        ("R", 3, 6, None, "assistant", "Thanks."),
    ]
    assert collect_sorted_rows(audit_repairs(blocks_df))[0][:-1] == (
        1,
        2,
        0,
        1,
        1,
        4,
        14,
        "KIKKDDR",
    )


def test_all_short_role_sequences_and_edge_cases_match_reference(spark):
    turn_types = [(role, ending) for role in ROLES for ending in ".x"] + [
        ("user", None)
    ]
    sequences = (
        sequence
        for length in (1, 2, 3, 4)
        for sequence in product(turn_types, repeat=length)
    )
    rows = EDGE_CASE_TURNS + [
        (conv_id, turn, role, ending and f"{turn}{ending}")
        for conv_id, sequence in enumerate(sequences, 1000)
        for turn, (role, ending) in enumerate(sequence)
    ]
    rows += make_random_turns(0, 200, 30)
    audit_df = audit_repairs(repair_conversations(make_turns_df(spark, rows)))
    assert Counter(collect_sorted_rows(audit_df)) == reference_audits(rows)


def test_long_conversations_are_split_into_blocks_and_match_reference(spark):
    rows = (
        make_random_turns(1, 12, 150)
        + EDGE_CASE_TURNS
        + [(99, 0, "user", "Stuck.")] * 40
    )
    blocks_df = repair_conversations(make_turns_df(spark, rows), block_load=8)
    assert Counter(collect_sorted_rows(audit_repairs(blocks_df))) == reference_audits(
        rows
    )
    steps_df = explode_edits(blocks_df).filter("conv_id >= 0")
    block_sizes_df = steps_df.filter("edit != 'I'").groupBy("conv_id", "block").count()
    assert block_sizes_df.agg(F.max("count")).first()[0] == 8
    repaired_turns = collect_sorted_rows(
        steps_df.filter("edit != 'D'"), "conv_id", "block", "step", "role"
    )
    for _, turns in groupby(repaired_turns, lambda turn: turn[0]):
        assert re.fullmatch("s?(ua)+", "".join(role[0] for *_, role in turns))


def test_custom_costs_change_selected_edits(spark):
    turns_df = make_turns_df(spark, [(1, 0, "user", "Anyone?")])
    actual = [
        collect_sorted_rows(
            audit_repairs(repair_conversations(turns_df, costs)), "cost", "audit"
        )
        for costs in (EditCosts(), EditCosts(delete=3))
    ]
    assert actual == [[(3, "KI")], [(3, "D")]]
    with pytest.raises(ValueError, match="free"):
        EditCosts(insert=0)


def test_empty_input_returns_no_rows(spark):
    assert audit_repairs(repair_conversations(make_turns_df(spark, []))).collect() == []
