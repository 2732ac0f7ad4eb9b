"""Test conversation repair against a brute-force search over edit sequences. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termloom.llm import conversation_repair as repair
from termloom.llm.conversation_repair import (
    audit_conversations,
    repair_conversations,
    repair_report,
    repaired_conversations,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import get_executed_plan, with_colliding_columns
from tests.test_recovery import simulate_map_output_loss

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_min_cost_repair(rows):
    """Return the minimum-cost valid repair of ``(role, text, fault)`` rows, breaking ties lexicographically."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, pos, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (pos, initials) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((pos, initials))
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        for new_role in ("user", "assistant"):
            heapq.heappush(
                heap, (cost + 2, audit + "I", pos, (*repaired, (new_role, "")))
            )
        for role, text, fault in rows[pos : pos + 1]:
            heapq.heappush(heap, (cost + 3, audit + "D", pos + 1, repaired))
            if fault in (None, "truncated"):
                for edit, edit_cost, new_role in (
                    ("K", 0, role),
                    ("R", 2, "user"),
                    ("R", 2, "assistant"),
                ):
                    entry = (
                        cost + edit_cost + (fault is not None),
                        audit + edit,
                        pos + 1,
                        (*repaired, (new_role, text)),
                    )
                    heapq.heappush(heap, entry)


def expected_report(turns):
    turns = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in turns
    ]
    rows, seen = [], set()
    for _, role, text in sorted(
        turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    ):
        non_space = re.findall(r"[^\x20\x09-\x0D]", text)
        flags = {
            "blank": not non_space,
            "duplicate": (role, text) in seen,
            "truncated": non_space and non_space[-1] not in ".!?",
        }
        rows.append((role, text, next(filter(flags.get, flags), None)))
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        sum(row[2] == fault for row in rows)
        for fault in ("blank", "duplicate", "truncated")
    ]
    n_illegal = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(rows)
    )
    cost, audit, repaired = brute_force_min_cost_repair(rows)
    return (
        gaps,
        *fault_counts,
        n_illegal,
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )


def make_edge_case_turns(n_conversations):
    rng = random.Random(1)
    roles = [
        *["user", "assistant"] * 4,
        "system",
        "system",
        "tool",
        "User",
        "agent",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \t\v\n",
        "\xa0",
        "Same.",
        "Same.",
        "cut {}",
        "Why {}? \r\n",
        "é{}!",
        "{}.",
        "{}.",
        "{}.\x85",
    ]
    return [
        (
            conv_id or None,
            rng.choice([None, -3, *range(14)]),
            rng.choice(roles),
            text and text.format(rng.random()),
        )
        for conv_id in range(n_conversations)
        for text in rng.choices(texts, k=rng.choice([1, 1, 2, 3, 5, 8, 30]))
    ]


def expected_reports(rows):
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    return [
        (conv_id, *expected_report(turns)) for conv_id, turns in conversations.items()
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("suaoSUAO-", max_size=25), st.integers(1, 6))
def test_full_and_blockwise_repairs_match_brute_force(turn_codes, block_size):
    faults = {"-": "blank", **dict.fromkeys("SUAO", "truncated")}
    _, audit, _ = brute_force_min_cost_repair(
        [(code.lower(), "", faults.get(code)) for code in turn_codes]
    )
    assert "".join(move.edit for move in repair.cheapest_edits(turn_codes)[0]) == audit

    blocks = [
        turn_codes[start : start + block_size]
        for start in range(0, len(turn_codes), block_size)
    ]
    suffix_costs = repair.checkpoints(list(map(repair.crossing_costs, blocks)))
    entry_states = repair.entry_states(
        list(map(repair.exit_states, blocks, suffix_costs))
    )
    plans = map(
        repair.cheapest_edits,
        blocks,
        entry_states,
        suffix_costs,
        [False] * (len(blocks) - 1) + [True],
    )
    assert "".join(move.edit for moves, _ in plans for move in moves) == audit


def test_cost_vectors_are_computed_in_sqrt_sized_blocks(monkeypatch):
    lengths, original = [], repair._cost_vectors
    monkeypatch.setattr(
        repair,
        "_cost_vectors",
        lambda rows, costs: lengths.append(len(rows)) or original(rows, costs),
    )
    assert len(repair.cheapest_edits("ua" * 5_000)[0]) == 10_000
    assert max(lengths) == 101 and sum(lengths) < 20_000


def test_edits_match_hand_computed_example(frame):
    turns = [
        ("system", "Be brief"),
        *(("user", text) for text in ["Hi.", "Hi.", "Hello!", " ", "Bye?"]),
    ]
    edits_df = repair_conversations(
        frame([(7, 2 * n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA)
    )
    # KKDRDKI and KKIDKDR have the same cost but lose the lexicographic tie-break.
    assert sorted(collect_rows(edits_df.drop("conv_id"))) == [
        (0, "K", "system", "Be brief", 0, "system", "truncated"),
        (1, "K", "user", "Hi.", 2, "user", None),
        (2, "D", "user", "Hi.", 4, "user", "duplicate"),
        (3, "I", "assistant", "", None, None, None),
        (4, "K", "user", "Hello!", 6, "user", None),
        (5, "D", "user", " ", 8, "user", "blank"),
        (6, "R", "assistant", "Bye?", 10, "user", None),
    ]
    repaired = b"system:Be brief\nuser:Hi.\nassistant:\nuser:Hello!\nassistant:Bye?"
    assert_rows_equal(
        repair_report(edits_df),
        [(7, 5, 1, 1, 1, 4, 11, "KKDIKDR", hashlib.sha256(repaired).hexdigest())],
    )


@pytest.mark.parametrize("gathered_bytes", [repair.GATHERED_BYTES, 300])
def test_single_task_and_distributed_repairs_handle_edge_cases(frame, gathered_bytes):
    rows = [
        *make_edge_case_turns(300),
        (-1, 0, "user", "long " * 300_000),
        (-1, 1, "assistant", " " * 300_000 + "."),
    ]
    colliding_df = with_colliding_columns(frame(rows, TURNS_SCHEMA)).withColumns(
        {"step": F.lit(1), "fault": F.lit(1)}
    )
    assert_rows_equal(
        repair_report(repair_conversations(colliding_df, gathered_bytes)),
        expected_reports(rows),
    )


@pytest.mark.parametrize("section_steps", [1, 3])
def test_report_is_independent_of_section_size(frame, section_steps):
    rows = make_edge_case_turns(300)
    assert_rows_equal(
        repair_report(repair_conversations(frame(rows, TURNS_SCHEMA)), section_steps),
        expected_reports(rows),
    )


def test_audit_of_small_and_large_conversations_recovers_from_executor_loss(
    spark, frame
):
    rows = make_edge_case_turns(100)
    report_df = audit_conversations(frame(rows, TURNS_SCHEMA), gathered_bytes=1_000)
    assert_rows_equal(map(tuple, report_df.collect()), expected_reports(rows))
    assert simulate_map_output_loss(spark) > 0
    assert_rows_equal(map(tuple, report_df.collect()), expected_reports(rows))


def test_audit_shuffles_small_conversations_once(frame):
    assert (
        get_executed_plan(
            audit_conversations(frame(make_edge_case_turns(9), TURNS_SCHEMA))
        ).count("Exchange")
        == 1
    )


def test_gap_count_saturates_at_int64_max(frame):
    rows = [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hello.")]
    assert_rows_equal(
        audit_conversations(frame(rows, TURNS_SCHEMA)).select("gaps", "audit"),
        [(2**63 - 1, "KK")],
    )


def test_distributed_repair_of_skewed_conversation_gives_same_edits(spark, as_if_huge):
    row_id = F.col("id")
    bucket = F.pmod(F.xxhash64("id"), F.lit(7))
    turns_df = spark.range(30_000).select(
        F.when(row_id % 3 == 0, 0).otherwise(F.floor(row_id / 6)).alias("conv_id"),
        F.when(bucket > 1, row_id).alias("turn"),
        F.when(bucket % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.when(bucket > 1, F.concat(row_id, F.when(bucket > 2, ".").otherwise("")))
        .otherwise("Again.")
        .alias("text"),
    )
    assert_rows_equal(
        repair_report(repair_conversations(turns_df, 10_000)),
        collect_rows(repair_report(repair_conversations(turns_df))),
    )


def test_repaired_sample_conversations_have_valid_role_order(spark, small_tables):
    initials = defaultdict(str)
    for conv_id, _, role, _ in sorted(
        collect_rows(repaired_conversations(spark, small_tables))
    ):
        initials[conv_id] += role[0]
    assert initials and all(
        re.fullmatch("s?(ua)+", role_sequence) for role_sequence in initials.values()
    )


def test_empty_input_returns_no_rows(frame):
    assert (
        collect_rows(repair_report(repair_conversations(frame([], TURNS_SCHEMA)))) == []
    )
    assert collect_rows(audit_conversations(frame([], TURNS_SCHEMA))) == []
