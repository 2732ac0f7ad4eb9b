"""Test the automaton against brute-force n-gram matching at every position."""

import random

import pytest

from termloom.llm import decontamination
from termloom.llm.decontamination import drop_contaminated, find_contamination
from termloom.plans.sized import checkpoint
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    lower_words,
    prose,
    with_colliding_columns,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@pytest.fixture
def items_of(frame):
    return lambda rows: frame(rows, "item_id bigint, text string")


def brute_force_contamination(records, items, width):
    for doc_id, text in records:
        words, hit_positions, matched_ids = (
            lower_words(text, WORD_PATTERN),
            set(),
            set(),
        )
        for item_id, item in items:
            item = lower_words(item, WORD_PATTERN)
            size = min(width, len(item))
            ngrams = {
                tuple(item[start : start + size])
                for start in range(len(item) - size + 1)
                if item
            }
            for start in (
                start
                for start in range(len(words))
                if tuple(words[start : start + size]) in ngrams
            ):
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
        sorted_ids = tuple(sorted(map(str, matched_ids - {None})))
        yield doc_id, len(words), len(hit_positions), sorted_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 1500, 400])
def test_hits_match_brute_force(docs_of, items_of, automaton_bytes):
    rng = random.Random(1)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "ab", "é", "É", "7"]) + rng.choice(" ,_\n")
            for _ in range(n_words)
        )

    items = [(n, random_text(rng.randint(3, 9))) for n in range(5, 15)]
    items += [
        (5, "two words"),
        (None, "solo"),
        (20, None),
        (21, "?!"),
        (22, items[0][1]),
    ]
    records = [
        (n % 50 or None, random_text(rng.randint(0, 200))) for n in range(80)
    ] + list(enumerate(EDGE_CASE_TEXTS * 2))
    records.append((99, random_text(40_000)))
    docs_df = with_colliding_columns(docs_of(records))
    result_df = find_contamination(
        docs_df, items_of(items), window=4, automaton_bytes=automaton_bytes
    )
    assert_rows_equal(
        result_df.drop("spans"), brute_force_contamination(records, items, 4)
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 200_000])
def test_long_item_matches_at_any_offset_without_checkpointing_text(
    docs_of, items_of, monkeypatch, either_join, automaton_bytes
):
    checkpointed_cols = []
    monkeypatch.setattr(
        decontamination,
        "checkpoint",
        lambda df: checkpointed_cols.extend(df.columns) or checkpoint(df),
    )
    words = [f"w{n}" for n in range(70_000)]
    starts = [0, 120, *range(1010, 1026), 2040, 0xD7F8, 0xFFF8, len(words) - 13]
    records = [
        (
            start,
            " ".join(
                ["x", *words[start : start + 13], "y", *words[start : start + 12]]
            ),
        )
        for start in starts
    ]
    docs_df = docs_of([*records, (-1, " ".join(words))] * 2)
    items_df = items_of([(7, " ".join(words))])
    result_df = find_contamination(
        docs_df, items_df, automaton_bytes=automaton_bytes
    ).select("doc_id", "n_hit", "items")
    assert_rows_equal(
        result_df,
        [*((start, 13, ("7",)) for start in starts), (-1, len(words), ("7",))] * 2,
    )
    assert "text" not in checkpointed_cols and "stowed" not in checkpointed_cols


def test_question_and_answer_spans_index_into_original_text(docs_of, frame):
    benchmark_df = frame(
        [("q1", "What is it?", "A \U00010400 sign")],
        "item_id string, question string, answer string",
    )
    text = "Éé… WHAT--is\n\nit!! Perhaps a, \U00010400 SIGN."
    ((*_, items, spans, _),) = collect_rows(
        find_contamination(docs_of([(1, text)]), benchmark_df, ["question", "answer"])
    )
    assert items == ("q1",)
    assert [text[start:end] for start, end in spans] == [
        "WHAT--is\n\nit",
        "a, \U00010400 SIGN",
    ]


def test_drops_at_five_percent_overlap_and_ignores_twelve_word_matches(
    docs_of, items_of
):
    rng = random.Random(2)
    item = prose(rng, 20).split()
    excerpt = " ".join(item[3:16])
    records = [
        (1, f"{excerpt} {prose(rng, 247)}"),
        (2, f"{excerpt} {prose(rng, 248)}"),
        (3, " ".join(item[:12])),
        (4, None),
    ]
    clean_df = drop_contaminated(
        with_colliding_columns(docs_of(records)), items_of([(1, " ".join(item))])
    )
    assert clean_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    assert_rows_equal(clean_df, [(*row, *COLLIDING_COLUMNS) for row in records[1:]])


def test_empty_tables(docs_of, items_of):
    assert_rows_equal(
        find_contamination(docs_of([(1, "a b")]), items_of([])),
        [(1, 2, 0, (), (), False)],
    )
    assert collect_rows(find_contamination(docs_of([]), items_of([(1, "a")]))) == []
