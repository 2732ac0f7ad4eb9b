"""
Minimum-cost repair of conversations into an optional system turn followed by complete user/assistant exchanges.

Role sequences are modeled as a state machine with four states. A backward dynamic programming pass computes the
remaining cost for every row and state. In the forward pass, an edit is optimal if its cost plus the remaining cost
after it equals the remaining cost before it. Breaking ties alphabetically yields the lexicographically smallest
minimum-cost repair. For n rows, a cost vector is checkpointed only every sqrt(n) rows, and the forward pass recomputes
each block's vectors from its checkpoint.

A small conversation is collected into a single row. A large one is split into blocks distributed across the cluster,
and only a 4 x 4 cost matrix per block is collected to derive the checkpoints.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.llm.batches import (
    SLICE_ROWS,
    map_slices,
    map_partition_slices,
    rows_to_columns,
    to_python,
)
from termloom.plans.joins import lookup_join
from termloom.plans.ranking import with_prefix_sums
from termloom.plans.sized import checkpoint

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
# Penalty for a truncated row that is not deleted.
TRUNCATED_COST = 1
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
# Valid role transitions, as pairs of role initials.
LEGAL_NEIGHBOURS = ("su", "ua", "au")

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Indexed by state: the expected role, the state it leads to, and the cost of ending the conversation from this state.
DUE_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
END_COSTS = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

# Maximum size of a conversation collected into one row, counting its strings plus _TURN_BYTES of overhead per turn.
GATHERED_BYTES = 4 << 20
_TURN_BYTES = 64
# The report pre-aggregates each conversation in distributed sections of this many steps, then merges the results.
SECTION_STEPS = 256

# The search encodes each row as one letter: its role initial (uppercase if truncated) or one of these codes.
OTHER_ROLE, MUST_GO = "o", "-"

_PLAN = "array<struct<edit: string, row: int, role: string>>"
_ARROW_PLAN = pa.list_(
    pa.struct({"edit": pa.string(), "row": pa.int32(), "role": pa.string()})
)
_SUMS = (*FAULTS, "illegal", "cost", "turns")
_JOINED = (
    "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, turns long, "
    "first_turn long, last_turn long, audit string, repaired_sha256 string"
)


def repaired_conversations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Repair each conversation and return its turns as ``[conv_id, step, role, text]``, with ``step`` as sort key."""
    edits_df = repair_conversations(
        spark.read.parquet(f"{table_dir}/conversations.parquet")
    )
    return edits_df.where(F.col("edit") != DELETE).select(
        "conv_id", "step", "role", "text"
    )


def repair_conversations(
    turns: DataFrame, gathered_bytes: int = GATHERED_BYTES
) -> DataFrame:
    """Return each conversation's minimum-cost edits as ``[conv_id, step, edit, role, text, turn, old_role, fault]``.

    The output has one row per ``[conv_id, turn, role, text]`` input row, plus one with empty text per insertion.
    ``step`` increases within a conversation but may have gaps. ``edit`` is a key of `COSTS`, and ``role`` is the role
    after the edit. Excluding deleted rows, the role initials match ``(s?(ua)+)?``. Ties are broken by choosing the
    lexicographically smallest edit sequence.

    ``fault`` is the first that applies: `BLANK` if the text is empty or all ASCII whitespace, `DUPLICATE` if an earlier
    row has the same role and text, `TRUNCATED` if the last non-whitespace character is not one of ``.!?``. Blank and
    duplicate rows are always deleted.

    Rows are ordered by turn (nulls first), role and text, so a repeated row is a duplicate. A null role or text becomes
    a single space. Rows with a null ``conv_id`` form one conversation. Text of any length is preserved in full. Other
    columns are ignored regardless of name, and empty input returns no rows.

    :param gathered_bytes: size above which a conversation is distributed across tasks. Does not affect the edits.
    """
    small_df, large_df = _split_by_size(turns, gathered_bytes)
    edits_df = _repair_small_conversations(small_df).select(
        "conv_id", F.inline_outer("steps")
    )
    return (
        edits_df
        if large_df is None
        else edits_df.union(_repair_large_conversations(large_df))
    )


def audit_conversations(
    turns: DataFrame, gathered_bytes: int = GATHERED_BYTES
) -> DataFrame:
    """Compute the `repair_report` of `repair_conversations`, shuffling small conversations only once.

    Built-in expressions aggregate each small conversation within its repaired row, so its text is never sent to Python.
    """
    small_df, large_df = _split_by_size(turns, gathered_bytes)
    digest = F.sha2(F.coalesce("text", F.lit(b"")), 256)
    report_df = _select_report_columns(
        _aggregate_steps(_repair_small_conversations(small_df)).withColumn(
            "repaired_sha256", digest
        )
    )
    return (
        report_df
        if large_df is None
        else report_df.union(repair_report(_repair_large_conversations(large_df)))
    )


def repair_report(edits_df: DataFrame, section_steps: int = SECTION_STEPS) -> DataFrame:
    """Aggregate the output of `repair_conversations` into one row per conversation.

    The columns are ``conv_id``; ``gaps``, the count of missing turn numbers between the first and last; ``blank``,
    ``duplicate`` and ``truncated``, the row count per fault; ``illegal``, the count of original role transitions not in
    `LEGAL_NEIGHBOURS`; ``cost``; ``audit``, the edit sequence; and ``repaired_sha256``, the digest of the repaired
    turns as ``role:text`` lines.

    Sections of `section_steps` steps are pre-aggregated in parallel. The digest must be computed in order, so each
    conversation's sections then stream through a single task, which buffers only the audit string.
    """

    def merge_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sections = (
            _SectionSummary(*fields)
            for rows in slices
            for fields in zip(*map(to_python, rows.columns))
        )
        merged_rows = (
            _merge_sections(conv_id, conv_sections)
            for conv_id, conv_sections in groupby(sections, attrgetter("conv_id"))
        )
        while batch := list(islice(merged_rows, SLICE_ROWS)):
            yield rows_to_columns(batch, len(batch[0]))

    section = F.floor(F.col("step") / section_steps).alias("section")
    step = F.struct("step", "edit", "role", "text", "turn", "old_role", "fault")
    summaries_df = _aggregate_steps(
        edits_df.groupBy("conv_id", section).agg(
            F.sort_array(F.collect_list(step)).alias("steps")
        )
    )
    sorted_df = summaries_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section"
    )
    return _select_report_columns(
        map_partition_slices(
            sorted_df.withColumn("sums", F.struct(*_SUMS)).select(
                *_SectionSummary._fields
            ),
            merge_partition,
            _JOINED,
        )
    )


def _split_by_size(
    turns: DataFrame, gathered_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of small conversations and the rows of large ones (None if there are no large ones)."""
    normalized_cols = (
        F.coalesce(F.make_valid_utf8(name), F.lit(" ")).alias(name)
        for name in ("role", "text")
    )
    normalized_df = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *normalized_cols
    )
    size_bytes = F.sum(
        F.octet_length("role").cast("long") + F.octet_length("text") + _TURN_BYTES
    )
    sizes_df = normalized_df.groupBy("conv_id").agg(
        F.count("*").alias("n_rows"), size_bytes.alias("size")
    )
    surrogate_key = F.monotonically_increasing_id().alias("number")
    large_conversations = checkpoint(
        sizes_df.where(F.col("size") > gathered_bytes).select(
            "conv_id", "n_rows", surrogate_key
        )
    )
    if not large_conversations.rows:
        return normalized_df, None
    return tuple(
        lookup_join(
            normalized_df, large_conversations, "conv_id", how, match_nulls=True
        )
        for how in ("left_anti", "inner")
    )


def _repair_small_conversations(rows: DataFrame) -> DataFrame:
    """Return ``[conv_id, steps]``, where ``steps`` holds the conversation's edits in order."""

    @F.arrow_udf(_PLAN)
    def plan_edits(letters: pa.Array) -> pa.Array:
        # Many conversations share the same roles and faults, and thus the same edits, so plan each pattern once.
        patterns = letters.dictionary_encode()
        plans = [
            cheapest_edits(pattern)[0] for pattern in to_python(patterns.dictionary)
        ]
        return pa.array(plans, _ARROW_PLAN).take(patterns.indices)

    occurrence = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    flagged_df = _with_faults(
        rows.repartition("conv_id").withColumn("copy", occurrence), F.col("copy") > 1
    )
    turns = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", "copy", "fault", "letter"))
    ).alias("turns")
    plans_df = (
        flagged_df.groupBy("conv_id")
        .agg(turns)
        .withColumn("plan", plan_edits(F.array_join("turns.letter", "")))
    )
    steps = F.transform(
        "plan",
        lambda planned_edit, step: _build_edit_struct(
            step, planned_edit, F.get("turns", planned_edit["row"])
        ),
    )
    return plans_df.select("conv_id", steps.alias("steps"))


def _repair_large_conversations(rows: DataFrame) -> DataFrame:
    """Repair conversations in blocks of sqrt(``n_rows``) rows, returning one row per edit.

    Each input row must include its conversation's ``number`` and ``n_rows``.
    """
    # Add a unique tiebreaker so that even identical rows can be split across range partitions.
    with_ids_df = checkpoint(
        rows.withColumn("copy", F.monotonically_increasing_id())
    ).frame
    indexed_df = with_prefix_sums(
        with_ids_df, ["number"], ["turn", "role", "text", "copy"], place=F.lit(1)
    )
    content_hash = F.sha2(
        F.concat_ws(":", "number", F.length("role"), "role", "text"), 256
    )
    indexed_df = checkpoint(
        indexed_df.withColumn("content", F.unhex(content_hash))
    ).frame
    occurrences_df = indexed_df.groupBy("content").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    joined_df = lookup_join(
        indexed_df,
        checkpoint(occurrences_df.where(F.col("copies") > 1)),
        "content",
        "left",
        load="copies",
    )
    block_size = F.ceil(F.sqrt("n_rows"))
    flagged_df = _with_faults(joined_df, F.col("place") > F.col("first")).withColumns(
        {
            "start": F.col("place") - F.col("place") % block_size,
            "row": (F.col("place") % block_size).cast("int"),
        }
    )

    letters = F.array_join(
        F.sort_array(F.collect_list(F.struct("row", "letter")))["letter"], ""
    ).alias("letters")
    is_last = F.bool_or(F.col("place") == F.col("n_rows") - 1).alias("is_last")
    plans_df = _plan_blocks(
        checkpoint(
            flagged_df.groupBy("number", "start", "conv_id").agg(letters, is_last)
        ).frame
    )
    edits_df = plans_df.select(
        "number", "start", "conv_id", F.posexplode("plan").alias("step", "move")
    )
    # Reserve three steps per row, since at most two insertions precede it.
    edits_df = edits_df.withColumns(
        {"step": 3 * F.col("start") + F.col("step"), "row": F.col("move.row")}
    )
    original_df = flagged_df.select(
        "number", "start", "row", F.struct("turn", "role", "text", "fault").alias("old")
    )
    steps_df = edits_df.join(
        original_df.hint("merge"), ["number", "start", "row"], "left"
    )
    return steps_df.withColumn(
        "done", _build_edit_struct(*map(F.col, ["step", "move", "old"]))
    ).select("conv_id", "done.*")


def _plan_blocks(blocks_df: DataFrame) -> DataFrame:
    """Compute the edit ``plan`` for each checkpointed ``[number, start, conv_id, letters, is_last]`` block."""
    block_key = ["number", "start"]

    def map_rows(
        df: DataFrame,
        func,
        input_cols: Sequence[str],
        output_schema: str,
        passthrough_cols: Sequence[str],
    ) -> DataFrame:
        def process_batch(rows: pa.RecordBatch) -> list[list]:
            return [list(map(func, *(to_python(rows[name]) for name in input_cols)))]

        return map_slices(
            df.select(*passthrough_cols, *input_cols),
            process_batch,
            output_schema,
            passthrough_cols,
        )

    def scan_blocks(
        summaries_df: DataFrame, scan_func, output_col: str, data_type: str
    ) -> DataFrame:
        """Apply `scan_func` to each conversation's ordered ``summary`` values, producing one value per block."""
        sorted_summaries = F.sort_array(
            F.collect_list(F.struct("start", "summary"))
        ).alias("all")
        grouped_df = (
            summaries_df.groupBy("number")
            .agg(sorted_summaries)
            .select("number", "all.start", "all.summary")
        )
        scanned_df = map_rows(
            grouped_df,
            scan_func,
            ["summary"],
            f"{output_col} array<{data_type}>",
            block_key,
        )
        return scanned_df.select(
            "number", F.inline(F.arrays_zip("start", output_col))
        ).hint("merge")

    cost_matrices_df = map_rows(
        blocks_df,
        crossing_costs,
        ["letters"],
        "summary array<array<double>>",
        block_key,
    )
    blocks_df = checkpoint(
        blocks_df.join(
            scan_blocks(cost_matrices_df, checkpoints, "after", "array<double>"),
            block_key,
        )
    ).frame
    exit_states_df = map_rows(
        blocks_df, exit_states, ["letters", "after"], "summary array<int>", block_key
    )
    blocks_df = blocks_df.join(
        scan_blocks(exit_states_df, entry_states, "entry", "int"), block_key
    )
    input_cols = ["letters", "entry", "after", "is_last"]
    return map_rows(
        blocks_df,
        lambda *block: cheapest_edits(*block)[0],
        input_cols,
        f"plan {_PLAN}",
        [*block_key, "conv_id"],
    )


def _with_faults(rows: DataFrame, is_duplicate: Column) -> DataFrame:
    """Add each row's ``fault`` and the ``letter`` that encodes the row for the search."""
    last_char = F.right(F.rtrim(F.col("text"), F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = (
        F.when(last_char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
    )
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)
    letter = F.when(F.col("fault").isNull(), initial).when(
        F.col("fault") == TRUNCATED, F.upper(initial)
    )
    return rows.withColumn("fault", fault).withColumn(
        "letter", letter.otherwise(MUST_GO)
    )


def _build_edit_struct(step: Column, planned_edit: Column, old: Column) -> Column:
    """Build a struct of the output columns from `planned_edit` and the original row `old`, if any."""
    return F.struct(
        step.cast("long").alias("step"),
        planned_edit["edit"].alias("edit"),
        F.coalesce(planned_edit["role"], old["role"]).alias("role"),
        F.coalesce(old["text"], F.lit("")).alias("text"),
        old["turn"].alias("turn"),
        old["role"].alias("old_role"),
        old["fault"].alias("fault"),
    )


class _SectionSummary(NamedTuple):
    """Partial aggregates of consecutive conversation steps, with the boundary values needed to merge adjacent sections."""

    conv_id: int | None
    #: values of `_SUMS`, where ``turns`` is the count of distinct turn numbers
    sums: tuple[int, ...]
    audit: str
    #: newline-separated repaired turns; None if all were deleted
    text: bytes | None
    first_turn: int | None
    last_turn: int | None
    #: initials of the original roles; None if all steps are insertions
    first_initial: str | None
    last_initial: str | None


def _aggregate_steps(sections_df: DataFrame) -> DataFrame:
    """Replace an array of consecutive ``steps`` with the `_SUMS` columns and the other `_SectionSummary` fields."""
    initials = F.col("initials")

    def count_occurrences(array_col: str, value: str) -> Column:
        return F.size(F.filter(array_col, lambda item: item == value)).cast("long")

    retained_steps = F.filter("steps", lambda step: step["edit"] != DELETE)
    old_initials = F.transform(
        F.array_compact("steps.old_role"), lambda role: F.left(role, F.lit(1))
    )
    illegal_transitions = F.filter(
        initials,
        lambda initial, index: ~F.concat(F.get(initials, index - 1), initial).isin(
            *LEGAL_NEIGHBOURS
        ),
    )
    edit_costs = (
        cost * count_occurrences("steps.edit", edit)
        for edit, cost in COSTS.items()
        if cost
    )
    lines = F.transform(
        "kept", lambda step: F.concat_ws(":", step["role"], step["text"])
    )
    summary_cols = {
        **{fault: count_occurrences("steps.fault", fault) for fault in FAULTS},
        "illegal": F.size(illegal_transitions).cast("long"),
        "cost": sum(
            edit_costs, TRUNCATED_COST * count_occurrences("kept.fault", TRUNCATED)
        ),
        "turns": F.size(F.array_distinct(F.array_compact("steps.turn"))),
        "audit": F.array_join("steps.edit", ""),
        "text": F.when(F.size("kept") > 0, F.array_join(lines, "\n").cast("binary")),
        "first_turn": F.array_min("steps.turn"),
        "last_turn": F.array_max("steps.turn"),
        "first_initial": F.get(initials, 0),
        "last_initial": F.get(initials, F.size(initials) - 1),
    }
    with_arrays_df = sections_df.withColumns(
        {"kept": retained_steps, "initials": old_initials}
    )
    return with_arrays_df.withColumns(summary_cols).drop("steps", "kept", "initials")


def _select_report_columns(conversations: DataFrame) -> DataFrame:
    """Select the report columns from per-conversation aggregates (see `_aggregate_steps`) and their digests."""
    missing_turns = (
        F.col("last_turn").cast("decimal(20, 0)")
        - F.col("first_turn")
        + 1
        - F.col("turns")
    )
    gaps = (
        F.least(F.zeroifnull(missing_turns), F.lit(2**63 - 1))
        .cast("long")
        .alias("gaps")
    )
    return conversations.select(
        "conv_id", gaps, *FAULTS, "illegal", "cost", "audit", "repaired_sha256"
    )


def _merge_sections(conv_id: int | None, sections: Iterable[_SectionSummary]) -> tuple:
    sums = Counter()
    audit = []
    digest = hashlib.sha256()
    first_turn = None
    last_turn = None
    last_initial = None
    separator = b""
    for section in sections:
        sums.update(dict(zip(_SUMS, section.sums)))
        audit.append(section.audit)
        if section.text is not None:
            digest.update(separator + section.text)
            separator = b"\n"
        if section.first_turn is not None:
            sums["turns"] -= section.first_turn == last_turn
            first_turn = section.first_turn if first_turn is None else first_turn
            last_turn = section.last_turn
        if section.first_initial is not None:
            sums["illegal"] += (
                last_initial is not None
                and last_initial + section.first_initial not in LEGAL_NEIGHBOURS
            )
            last_initial = section.last_initial
    return (
        conv_id,
        *(sums[name] for name in _SUMS),
        first_turn,
        last_turn,
        "".join(audit),
        digest.hexdigest(),
    )


class PlannedEdit(NamedTuple):
    """An edit, the index of its row (None for insertions), and the role it assigns, if any."""

    edit: str
    row: int | None
    role: str | None


def cheapest_edits(
    letters: str,
    state: int = START,
    after: Sequence[float] = END_COSTS,
    is_last: bool = True,
) -> tuple[list[PlannedEdit], int]:
    """Return the lexicographically smallest minimum-cost edit sequence for the encoded rows, and its final state.

    :param after: the remaining cost from each state after these rows.
    :param is_last: whether these rows end the conversation, in which case any open exchange must be completed.
    """
    block_size = math.isqrt(len(letters)) + 1
    checkpoint_stack = [after]
    block_starts = range(0, len(letters), block_size)
    for start in reversed(block_starts[1:]):
        checkpoint_stack.append(
            _cost_vectors(letters[start : start + block_size], checkpoint_stack[-1])[0]
        )

    plan = []
    for start in block_starts:
        block, row = letters[start : start + block_size], 0
        costs = _cost_vectors(block, checkpoint_stack.pop())
        while row < len(block):
            candidates = [
                (cost + costs[row + 1][next_state], edit, next_state)
                for edit, cost, next_state in _ROW_EDITS[block[row]][state]
            ]
            _, edit, next_state = min(
                *candidates,
                (
                    COSTS[INSERT] + costs[row][NEXT_STATE[state]],
                    INSERT,
                    NEXT_STATE[state],
                ),
            )
            role = DUE_ROLE[state] if edit in (INSERT, REROLE) else None
            plan.append(
                PlannedEdit(edit, None if edit == INSERT else start + row, role)
            )
            state, row = next_state, row + (edit != INSERT)
    while is_last and END_COSTS[state]:
        plan.append(PlannedEdit(INSERT, None, DUE_ROLE[state]))
        state = NEXT_STATE[state]
    return plan, state


def crossing_costs(letters: str) -> list[Sequence[float]]:
    """Return a block's matrix of minimum transition costs, indexed by ``[exit state][entry state]``."""
    return [
        _cost_vectors(
            letters, [0 if state == exit_state else math.inf for state in STATES]
        )[0]
        for exit_state in STATES
    ]


def checkpoints(
    crossings: Sequence[Sequence[Sequence[float]]],
) -> list[Sequence[float]]:
    """Compute the cost vector after each block of a conversation from the blocks' `crossing_costs`."""

    def propagate_costs(
        after: Sequence[float], cost_matrix: Sequence[Sequence[float]]
    ) -> list[float]:
        return [
            min(
                cost_matrix[exit_state][state] + after[exit_state]
                for exit_state in STATES
            )
            for state in STATES
        ]

    return list(
        accumulate(reversed(crossings[1:]), propagate_costs, initial=END_COSTS)
    )[::-1]


def exit_states(letters: str, after: Sequence[float]) -> list[int]:
    """Return a block's exit state on the optimal path for each possible entry state."""
    return [cheapest_edits(letters, state, after, is_last=False)[1] for state in STATES]


def entry_states(exits: Sequence[Sequence[int]]) -> list[int]:
    """Compute the entry state of each block of a conversation from the blocks' `exit_states`."""
    return list(
        accumulate(
            exits[:-1], lambda state, transitions: transitions[state], initial=START
        )
    )


def _cost_vectors(letters: str, after: Sequence[float]) -> list[Sequence[float]]:
    """Compute the remaining cost from each state before every row and after the last row."""
    vectors, insert_cost = [after], COSTS[INSERT]
    for letter in reversed(letters):
        direct_costs = [
            min([cost + vectors[-1][next_state] for _, cost, next_state in edits])
            for edits in _ROW_EDITS[letter]
        ]
        # Try at most two consecutive insertions: a third reaches the same state as the first.
        costs_with_insert = [
            insert_cost
            + min(
                direct_costs[next_state],
                insert_cost + direct_costs[NEXT_STATE[next_state]],
            )
            for next_state in NEXT_STATE
        ]
        vectors.append(list(map(min, direct_costs, costs_with_insert)))
    return vectors[::-1]


def _candidate_edits(letter: str, state: int) -> list[tuple[str, int, int]]:
    """Return the valid ``(edit, cost, next state)`` options for a row in the given state."""
    edits = [(DELETE, COSTS[DELETE], state)]
    if letter != MUST_GO:
        truncation_penalty = TRUNCATED_COST * letter.isupper()
        edit = KEEP if letter.lower() == DUE_ROLE[state][0] else REROLE
        edits.append((edit, COSTS[edit] + truncation_penalty, NEXT_STATE[state]))
        if letter.lower() == "s" and state == START:
            edits.append((KEEP, COSTS[KEEP] + truncation_penalty, AFTER_SYSTEM))
    return edits


_ROW_EDITS = {
    letter: [_candidate_edits(letter, state) for state in STATES]
    for initial in (*"sua", OTHER_ROLE, MUST_GO)
    for letter in (initial, initial.upper())
}
