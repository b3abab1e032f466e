"""All conversation turns in these tests are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from reusetrace.llm.conversations import (
    repair_conversations,
    repair_reports,
    repaired_turns,
)
from reusetrace.llm.derivation import (
    DONE,
    START,
    EditCosts,
    find_min_cost_moves,
    build_row_moves,
)
from reusetrace.sources.tables import read_table
from tests.llm.corpora import in_order
from tests.support import make_df, rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE_CHARS = " \t\n\v\f\r"


def brute_force_min_cost_edits(turns, faults, costs=EditCosts()):
    """Return ``(cost, audit, repaired)`` using uniform-cost search over all edit sequences."""
    heap = [(0, "", 0, [])]
    while True:
        cost, audit, index, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        edits = [("I", costs.insert, [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            edits.append(("D", costs.delete, []))
            if faults[index] not in ("blank", "duplicate"):
                penalty, text = (
                    costs.truncated * (faults[index] == "truncated"),
                    turns[index][1],
                )
                edits.append(("K", penalty, [turns[index]]))
                edits += [
                    ("R", costs.rerole + penalty, [(r, text)])
                    for r in ("user", "assistant")
                ]
        for edit, edit_cost, emitted in edits:
            candidate = (
                cost + edit_cost,
                audit + edit,
                index + (edit != "I"),
                repaired + emitted,
            )
            heapq.heappush(heap, candidate)


def reference_report(conversation):
    """Compute the expected repair report for one conversation's ``(turn, role, text)`` rows."""
    filled = [(turn, role or "", text or "") for turn, role, text in conversation]
    turns = [
        row[1:] for row in sorted(filled, key=lambda row: (row[0] is not None, row))
    ]
    faults = []
    for index, (role, text) in enumerate(turns):
        checks = {
            "blank": not text.strip(WHITESPACE_CHARS),
            "duplicate": (role, text) in turns[:index],
            "truncated": not text.rstrip(WHITESPACE_CHARS).endswith((".", "!", "?")),
        }
        faults.append(
            next((fault for fault, detected in checks.items() if detected), None)
        )
    turn_numbers = {turn for turn, _, _ in filled if turn is not None}
    cost, audit, repaired = brute_force_min_cost_edits(turns, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )


def reference_reports(turn_rows):
    conversations = defaultdict(list)
    for conv_id, *row in turn_rows:
        conversations[conv_id].append(row)
    return in_order(
        (conv_id, *reference_report(turns)) for conv_id, turns in conversations.items()
    )


def make_edge_case_turns(seed, num_conversations, max_turns):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "system", "tool", "User", "", None]
    texts = ["Hi.", "Why? \n", "No!", "cut sho", "é…", "", " \t\v", " ", None]
    return [
        (
            conv_id,
            rng.choice([index, index, index, 2 * index, -3, None]),
            rng.choice(roles),
            rng.choice([rng.choice(texts), f"Point {index}."]),
        )
        for conv_id in [None, *range(num_conversations)]
        for index in range(rng.randint(1, max_turns))
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=3, insert=1, truncated=2)]
)
def test_min_cost_moves_match_brute_force_on_all_short_sequences(costs):
    moves = build_row_moves(costs)
    fault_by_kind = {"x": "blank", **dict.fromkeys("SUA", "truncated")}
    for kinds in (
        kinds for size in range(5) for kinds in product("suaoxSUA", repeat=size)
    ):
        turns = [(kind.lower(), "") for kind in kinds]
        [path] = find_min_cost_moves(
            [moves[kind] for kind in (*kinds, "$")], START, [DONE]
        )
        assert (
            path[2:]
            == brute_force_min_cost_edits(
                turns, list(map(fault_by_kind.get, kinds)), costs
            )[:2]
        ), kinds


def test_repairs_match_hand_computed_results(spark):
    turn_rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 4, "user", "Because."),
        (1, 5, "user", "And th"),
        (2, 7, "assistant", "Hello."),
    ]
    conflicting_cols = [
        F.lit("x").alias(name) for name in ("conv", "t", "rows", "part", "count", "a.b")
    ]
    turns = make_df(spark, turn_rows, TURNS_SCHEMA).select("*", *conflicting_cols)
    first, second = repair_conversations(turns).orderBy("conv_id").collect()
    assert first[3:-1] == (2, 0, 1, 1, 3, 5, "KKDRD")
    assert first.turns == [
        ("system", "Be brief.", 0),
        ("user", "Why?", 1),
        ("assistant", "Because.", 4),
    ]
    assert (second.audit, second.turns) == ("D", [])
    with_insert = repair_conversations(
        turns.filter("conv_id = 2"), costs=EditCosts(delete=9)
    ).first()
    assert with_insert.turns == [("user", "", None), ("assistant", "Hello.", 7)]


@pytest.mark.parametrize("part_turns", [1024, 5])
def test_edge_case_conversations_match_brute_force(spark, part_turns):
    turn_rows = make_edge_case_turns(0, 150, 8)
    turn_rows += [(-1, 0, "user", "x" * 300_000 + "."), (-1, 1, "a", "y.")] * 2
    repaired = repair_conversations(
        make_df(spark, turn_rows, TURNS_SCHEMA), part_turns=part_turns
    )
    assert rows(repair_reports(repaired)) == reference_reports(turn_rows)


def test_repaired_turns_are_numbered_across_parts_and_match_reference_digest(spark):
    turn_rows = make_edge_case_turns(3, 60, 8)
    lines = defaultdict(list)
    parts = repair_conversations(make_df(spark, turn_rows, TURNS_SCHEMA), part_turns=6)
    for conv_id, turn, role, text, _ in rows(repaired_turns(parts)):
        assert turn == len(lines[conv_id])
        lines[conv_id].append(f"{role}:{text}")
    for conv_id, *_, digest in reference_reports(turn_rows):
        assert hashlib.sha256("\n".join(lines[conv_id]).encode()).hexdigest() == digest
    assert repaired_turns(parts.limit(0)).isEmpty()


def test_splitting_skewed_conversation_preserves_edits(spark):
    turn_rows = make_edge_case_turns(1, 2, 1000) + [(0, 5, "user", "Again.")] * 700
    turns = make_df(spark, turn_rows, TURNS_SCHEMA).repartition(3)
    split = repair_conversations(turns, part_turns=16)
    assert split.agg(F.max(F.length(F.replace("audit", F.lit("I"))))).first()[0] == 16
    unsplit = repair_conversations(turns, part_turns=2000)
    assert rows(repair_reports(split)) == rows(repair_reports(unsplit))


def test_extreme_turn_numbers_empty_input_and_invalid_costs(spark):
    turn_rows = [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    extreme_turns = make_df(spark, turn_rows, TURNS_SCHEMA)
    assert rows(repair_conversations(extreme_turns), "gaps", "audit") == [(None, "KK")]
    assert repair_reports(
        repair_conversations(make_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()
    with pytest.raises(ValueError, match="inserting free"):
        repair_conversations(extreme_turns, costs=EditCosts(insert=0))


def test_sample_conversations_match_reference(spark, data_dir):
    turns = read_table(spark, str(data_dir / "sf0.01"), "conversations")
    assert rows(repair_reports(repair_conversations(turns))) == reference_reports(
        rows(turns)
    )
