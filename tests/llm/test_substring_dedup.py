"""Test chaining against a quadratic reference, and deduplication against known duplicates and all-pairs alignment."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termloom.llm import bundles, substring_dedup
from termloom.llm.chaining import (
    MATCH_SCORE,
    align,
    compute_chain_scores,
    find_collinear_chains,
)
from termloom.llm.substring_dedup import (
    remove_duplicate_passages,
    find_duplicate_passages,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    lower_words,
    prose,
    random_words,
    with_colliding_columns,
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 150), st.integers(0, 150), st.integers(1, 9)),
        min_size=1,
        max_size=30,
    )
)
def test_chain_scores_match_quadratic_reference(matches):
    matches, expected = sorted(matches), []
    for pos, source_pos, length in matches:
        gains = [
            score
            - (pos - prev_pos - prev_length)
            - (source_pos - prev_source_pos - prev_length)
            for score, (prev_pos, prev_source_pos, prev_length) in zip(
                expected, matches
            )
            if prev_pos + prev_length <= pos
            and prev_source_pos + prev_length <= source_pos
        ]
        expected.append(length * MATCH_SCORE + max([0, *gains]))
    assert compute_chain_scores(matches)[0] == expected


def test_out_of_order_or_distant_seeds_start_new_chains():
    first = [(0, 100, 8), (20, 121, 8), (40, 140, 8)]
    crossed = [(60, 0, 8), (80, 20, 8)]
    distant = [(900, 990, 8)]
    assert find_collinear_chains([*distant, *crossed, *first]) == [
        first,
        crossed,
        distant,
    ]


def test_alignment_spans_edits_and_drops_spurious_seed():
    source = tuple(range(40))
    text = (*source[:5], 99, *source[6:20], 98, 97, *source[20:30], *source[33:])
    expected_runs = [(0, 0, 5), (6, 6, 14), (22, 20, 10), (32, 33, 7)]
    assert align(text, source, [(8, 8, 4), (24, 30, 4)]) == expected_runs


def test_removes_only_later_occurrences(docs_of, either_join):
    rng = random.Random(1)
    exact = prose(rng, 50)
    short = prose(rng, 49)
    long = random_words(rng, 200)
    edited = list(long)
    for pos in range(180, 10, -24):
        edited[pos : pos + pos % 3] = random_words(rng, 1 + pos % 2)
    a, b, c, d, e, f = (prose(rng, 30) for _ in range(6))
    records = [
        (1, f"{a} {exact} {b} {short}"),
        (2, f"É {c}\n{exact.replace('a', 'A')}  {d}"),
        (3, f"{short} {e}"),
        (4, " ".join(long)),
        (5, f"{' '.join(edited)} {f}"),
        (6, exact),
        (7, " ".join([prose(rng, 70)] * 3)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    actual = {
        row[0]: row[1:]
        for row in collect_rows(
            find_duplicate_passages(with_colliding_columns(docs_of(records)))
        )
    }

    start = len(c) + 3
    assert actual.pop(2) == (
        f"É {c}\n{d}",
        111,
        50,
        ((start, start + len(exact), 1, 1.0),),
    )
    assert actual.pop(6) == ("", 50, 50, ((0, len(exact), 1, 1.0),))
    text, _, n_removed, ((_, _, source_id, identity),) = actual.pop(5)
    assert (text, n_removed, source_id) == (f, len(edited), 4) and 0.9 < identity < 1
    assert actual == {
        n: (text, len(lower_words(text)), 0, ())
        for n, text in records
        if n not in (2, 5, 6)
    }


def apply_random_edits(rng, words, positions, edit_types):
    """Return a copy of `words` with a synthetic edit at each position: a replacement, deletion or preceding insert."""
    edited = list(words)
    for pos in sorted(positions, reverse=True):
        new = random_words(rng, 1)
        edited[pos : pos + 1] = {
            "replace": new,
            "drop": [],
            "insert": [*new, words[pos]],
        }[rng.choice(edit_types)]
    return edited


@pytest.mark.parametrize("percent", [5, 10, 15, 20])
def test_detects_short_near_duplicates_down_to_min_identity(docs_of, percent):
    rng, records = random.Random(percent), []
    for source_id in range(0, 400, 2):
        words = random_words(rng, rng.randint(50, 100))
        positions = rng.sample(range(1, len(words) - 1), len(words) * percent // 100)
        source = apply_random_edits(
            rng, words, positions, ["replace", "drop", "insert"]
        )
        for doc_id, passage in enumerate([source, words], source_id):
            records.append(
                (doc_id, f"{prose(rng, 20)} {' '.join(passage)} {prose(rng, 20)}")
            )
    result_df = find_duplicate_passages(docs_of(records)).select(
        "doc_id", F.explode("passages.source_id")
    )
    assert_rows_equal(
        result_df, [(source_id + 1, source_id) for source_id in range(0, 400, 2)]
    )


@pytest.mark.parametrize(
    ("places", "min_identity", "removed"),
    [
        (range(3, 49, 5), 0.8, 50),
        (range(3, 40, 4), 0.8, 50),
        (range(20, 30), 0.8, 50),
        (range(3, 44, 4), 0.8, 0),
        (range(3, 46, 3), 0.7, 50),
        ([16, 33], 0.95, 50),
        ([], 1.0, 50),
    ],
)
def test_min_identity_applies_regardless_of_edit_positions(
    docs_of, places, min_identity, removed
):
    rng = random.Random(7)
    words = random_words(rng, 50)
    docs = docs_of(
        [
            (1, " ".join(words)),
            (2, " ".join(apply_random_edits(rng, words, places, ["replace"]))),
        ]
    )
    result_df = find_duplicate_passages(docs, min_identity=min_identity)
    assert_rows_equal(
        result_df.select("doc_id", "n_removed_words"), [(1, 0), (2, removed)]
    )


def test_preserves_unique_text_between_duplicate_passages(docs_of):
    rng = random.Random(8)
    before, old, new, after = (prose(rng, count) for count in (100, 20, 20, 100))
    records = [(1, f"{before} {old} {after}"), (2, f"{before} {new} {after}")]
    assert_rows_equal(
        remove_duplicate_passages(docs_of(records)), [records[0], (2, new)]
    )


def test_detects_duplicate_when_all_seeds_first_occur_in_fragments(docs_of):
    rng = random.Random(2)
    words = random_words(rng, 60)
    fragments = [
        (pos, f"{prose(rng, 30)} {' '.join(words[pos : pos + 30])} {prose(rng, 30)}")
        for pos in range(31)
    ]
    unique_text = prose(rng, 20)
    records = [
        *fragments,
        (100, " ".join(words)),
        (101, f"{unique_text} {' '.join(words)}"),
    ]
    assert_rows_equal(
        remove_duplicate_passages(docs_of(records)), [*records[:-1], (101, unique_text)]
    )


@pytest.mark.parametrize("places", [[30], range(4, 56, 5)])
def test_detects_near_duplicate_when_all_seeds_first_occur_in_fragments(
    docs_of, places
):
    rng = random.Random(2)
    words = random_words(rng, 60)
    fragments = [
        (pos, f"{prose(rng, 30)} {' '.join(words[pos : pos + 30])} {prose(rng, 30)}")
        for pos in range(31)
    ]
    unique_text = prose(rng, 20)
    edited = apply_random_edits(rng, words, places, ["replace"])
    records = [
        *fragments,
        (100, " ".join(words)),
        (101, f"{unique_text} {' '.join(edited)}"),
    ]
    assert_rows_equal(
        remove_duplicate_passages(docs_of(records)), [*records[:-1], (101, unique_text)]
    )


@pytest.mark.parametrize("quoters", [1, 200])
def test_detects_near_duplicate_when_other_documents_quote_its_unedited_part(
    docs_of, quoters
):
    rng = random.Random(quoters)
    texts = []
    expected = []
    for quoted, positions in [
        (slice(39), [39, 42, 45, 48]),
        (slice(40, 50), range(3, 40, 4)),
    ] * 10:
        words = random_words(rng, 50)
        before, between = (
            [
                f"{prose(rng, 25)} {' '.join(words[quoted])} {prose(rng, 25)}"
                for _ in range(count)
            ]
            for count in (quoters, quoters - 1)
        )
        texts += [
            *before,
            " ".join(words),
            *between,
            " ".join(apply_random_edits(rng, words, positions, ["replace"])),
        ]
        expected.append((len(texts) - 1, 50))
    result_df = find_duplicate_passages(docs_of(list(enumerate(texts)))).select(
        "doc_id", "n_removed_words"
    )
    assert_rows_equal(result_df.where(F.col("n_removed_words") > 0), expected)


def test_shared_footer_needs_few_alignments_per_document(spark, docs_of, monkeypatch):
    alignment_count = spark.sparkContext.accumulator(0)
    original_matched = substring_dedup._Search._matched

    class CountingSearch(substring_dedup._Search):
        def _matched(self, *args):
            alignment_count.add(1)
            return original_matched(self, *args)

    monkeypatch.setattr(substring_dedup, "_Search", CountingSearch)
    rng = random.Random(10)
    line_a, line_b = prose(rng, 20), prose(rng, 20)
    texts = [
        f"{prose(rng, 30)} {footer}"
        for footer in [line_a, line_b, *[f"{line_a}\n{line_b}"] * 10_000]
    ]
    assert collect_rows(
        find_duplicate_passages(docs_of(list(enumerate(texts)))).agg(
            F.sum("n_removed_words")
        )
    ) == [(0,)]
    assert len(texts) < alignment_count.value <= 3 * len(texts)


def lcs_bit_rows(words, source):
    """Yield longest common subsequence table rows as bitmasks. Bit j is set where the length grows at ``source[j]``."""
    match_masks, row = defaultdict(int), -1
    for pos, word in enumerate(source):
        match_masks[word] |= 1 << pos
    for word in [*words, None]:
        yield ~row
        row = (row + (row & match_masks[word])) | (row & ~match_masks[word])


def brute_force_duplicate_positions(texts):
    """Return the set of duplicated word positions for each text.

    A span is a duplicate if it has at least 50 words, and both endpoints and at least 80% of its words align with a
    single earlier text.
    """
    duplicate_positions = [set() for _ in texts]
    for doc_id, words in enumerate(texts):
        for source in (
            source
            for source in texts[:doc_id]
            if [*lcs_bit_rows(words, source)][-1].bit_count() >= 40
        ):
            for start in (
                start for start, word in enumerate(words[:-49]) if word in source
            ):
                suffix = source[source.index(words[start]) + 1 :]
                last_pos = {word: pos for pos, word in enumerate(suffix)}
                for end, row in zip(
                    range(start + 1, len(words)),
                    lcs_bit_rows(words[start + 1 :], suffix),
                ):
                    n_matches = (
                        2 + (row % (1 << last_pos[words[end]])).bit_count()
                        if words[end] in last_pos
                        else 0
                    )
                    if 5 * n_matches >= 4 * (end + 1 - start) >= 200:
                        duplicate_positions[doc_id].update(range(start, end + 1))
    return duplicate_positions


def test_removed_spans_match_all_pairs_alignment_regardless_of_seed_partitioning(
    docs_of, monkeypatch
):
    rng = random.Random(11)
    vocabulary = random_words(rng, 20_000)
    weights = [1 / rank for rank in range(20, 20_020)]
    passages = [
        rng.choices(vocabulary, weights, k=rng.randint(60, 120)) for _ in range(12)
    ]
    texts = []
    for i in range(150):
        words = rng.choice(passages)
        if i < 60:
            words = words[
                (pos := rng.randrange(len(words))) : pos + rng.randint(10, 35)
            ]
        edit_positions = rng.sample(
            range(len(words)), int(len(words) * rng.choice([0, 0.05, 0.1, 0.15]))
        )
        words = apply_random_edits(
            rng, words, edit_positions, ["replace", "drop", "insert"]
        )
        texts.append(
            [
                *rng.choices(vocabulary, weights, k=30),
                *words,
                *rng.choices(vocabulary, weights, k=30),
            ]
        )
    originals = [" ".join(words) for words in texts]
    docs = docs_of(list(enumerate(originals)))

    result_rows = sorted(collect_rows(find_duplicate_passages(docs)))
    removed = {
        (doc_id, position)
        for doc_id, *_, spans in result_rows
        for start, end, *_ in spans
        for position in range(
            originals[doc_id][:start].count(" "), originals[doc_id][:end].count(" ") + 1
        )
    }
    aligned = {
        (n, pos)
        for n, positions in enumerate(brute_force_duplicate_positions(texts))
        for pos in positions
    }
    assert {doc_id for doc_id, _ in removed} == {doc_id for doc_id, _ in aligned}
    # A single chance word match can extend an alignment far into a document's unique text, which must be preserved.
    copied = {(n, pos) for n, pos in aligned if 30 <= pos < len(texts[n]) - 30}
    assert (
        removed <= aligned
        and len(removed & copied) > 0.99 * len(copied)
        and len(removed - copied) < 0.001 * len(removed)
    )

    monkeypatch.setattr(substring_dedup, "GROUP_SEEDS", 500)
    monkeypatch.setattr(bundles, "FAN_OUT", 4)
    assert_rows_equal(find_duplicate_passages(docs.repartition(3)), result_rows)


def test_removes_very_long_near_duplicate_as_single_passage(docs_of):
    rng = random.Random(12)
    words = random_words(rng, 150_000)
    edited = apply_random_edits(
        rng, words, range(500, len(words), 997), ["replace", "drop", "insert"]
    )
    result_df = find_duplicate_passages(
        docs_of([(1, " ".join(words)), (2, f"own {' '.join(edited)}")])
    ).where(F.col("doc_id") == 2)
    assert_rows_equal(
        result_df.select("text", "n_removed_words", F.size("passages")),
        [("own", len(edited), 1)],
    )


def test_near_duplicates_made_of_frequent_lines_keep_first_occurrence(
    docs_of, either_join
):
    rng = random.Random(9)
    a, b, c, d = (prose(rng, 15) for _ in range(4))
    fragments = list(
        enumerate(
            f"{prose(rng, 30)} {' '.join(rng.sample([a, b, c, d], 2))}"
            for _ in range(150)
        )
    )
    copies = [(n, f"{a} x{n} {b} y{n} {c} z{n} {d}") for n in range(200, 240)]
    assert_rows_equal(
        remove_duplicate_passages(docs_of([*fragments, *copies])),
        [*fragments, copies[0]],
    )


def test_spliced_documents_share_no_window_after_deduplication(docs_of):
    rng = random.Random(3)
    texts = [random_words(rng, 30_000), random_words(rng, 7) * 40]
    for _ in range(80):
        spliced = []
        for source in rng.choices(texts, k=4):
            pos = rng.randrange(len(source))
            spliced += source[
                pos : pos + rng.choice([12, 30, 49, 50, 51, 90])
            ] + random_words(rng, rng.choice([0, 1, 15]))
        texts.append(spliced)
    originals = [" ".join(words) for words in texts]

    doc_ids_by_window = defaultdict(set)
    seen_words = set()
    for doc_id, _, _, n_removed, passages in sorted(
        collect_rows(find_duplicate_passages(docs_of(list(enumerate(originals)))))
    ):
        boundaries = [
            0,
            *(offset for passage in passages for offset in passage[:2]),
            None,
        ]
        for start, end in zip(boundaries[0::2], boundaries[1::2]):
            words = originals[doc_id][start:end].split()
            for pos in range(len(words) - 49):
                doc_ids_by_window[hash(tuple(words[pos : pos + 50]))].add(doc_id)
        removed_words = [
            word
            for start, end, *_ in passages
            for word in originals[doc_id][start:end].split()
        ]
        assert (
            len(removed_words) == n_removed
            and sum(word in seen_words for word in removed_words) >= 0.8 * n_removed
        )
        seen_words.update(texts[doc_id])
    assert all(len(doc_ids) == 1 for doc_ids in doc_ids_by_window.values())


def test_keeps_one_copy_of_high_frequency_passage(spark):
    passage = prose(random.Random(4), 60)
    unique_word = F.concat(F.lit("w"), "doc_id")
    text = F.concat_ws(" ", unique_word, F.when(F.col("doc_id") % 3 == 0, passage))
    docs = spark.range(9_000).toDF("doc_id").withColumn("text", text)
    assert_rows_equal(
        remove_duplicate_passages(docs).where(F.col("text") != unique_word),
        [(0, f"w0 {passage}")],
    )


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(docs_of):
    passage = prose(random.Random(5), 60)
    records = [
        (2, f"a {passage}"),
        (2, f"a {passage}"),
        (2, "other"),
        (None, f"b {passage}"),
        (3, passage),
        (4, None),
    ]
    deduped_df = remove_duplicate_passages(with_colliding_columns(docs_of(records)))
    assert deduped_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    assert_rows_equal(
        deduped_df,
        [(*row, *COLLIDING_COLUMNS) for row in [*records[:3], (None, "b"), (4, None)]],
    )


def test_identical_rows_have_same_passage_removed(docs_of):
    passage = prose(random.Random(6), 60)
    docs = docs_of([(1, passage), *[(2, f"own {passage}")] * 500]).repartition(3)
    assert_rows_equal(
        remove_duplicate_passages(docs), [(1, passage), *[(2, "own")] * 500]
    )


def test_empty_input_returns_no_rows(docs_of):
    assert collect_rows(find_duplicate_passages(docs_of([]))) == []


def test_rejects_seeds_too_long_for_min_words(docs_of):
    with pytest.raises(ValueError, match="seed"):
        find_duplicate_passages(docs_of([]), min_words=10)
