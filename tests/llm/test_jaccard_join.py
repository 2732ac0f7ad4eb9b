"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from termloom.llm import jaccard_join as module
from termloom.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    lower_words,
    prose,
    random_words,
    with_colliding_columns,
)


def brute_force_jaccard(records, width, threshold):
    tokenized = [lower_words(text) for _, text in records]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in tokenized
    ]
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    for row_idx, (doc_id, _) in enumerate(records):
        visited, frontier = set(), {row_idx}
        while frontier:
            visited |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in neighbors[node]
            } - visited
        member_ids = [
            records[member][0] for member in visited if records[member][0] is not None
        ]
        yield doc_id, len(shingle_sets[row_idx]), min(member_ids, default=None), len(
            neighbors[row_idx]
        )


def make_near_duplicate_texts(rng):
    """Generate incrementally edited variants, templated texts with shared boilerplate, and short low-vocabulary texts."""
    texts, footer = [], prose(rng, 30)
    for _ in range(6):
        variants = [random_words(rng, rng.randint(40, 160))]
        for _ in range(25):
            words = list(rng.choice(variants))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = random_words(rng, rng.randint(0, 2))
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    texts += [f"{prose(rng, rng.randint(0, 6))} {footer}" for _ in range(40)]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(1, 30))) for _ in range(80)]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (2, 0.5)])
def test_links_and_components_match_brute_force(docs_of, width, threshold):
    records = make_near_duplicate_texts(random.Random(width))
    assert_rows_equal(
        jaccard_join(docs_of(records), width, threshold),
        brute_force_jaccard(records, width, threshold),
    )


def test_null_and_duplicate_ids_in_tiled_cells_with_shuffle_joins(
    docs_of, as_if_huge, monkeypatch
):
    monkeypatch.setattr(module, "MAX_BLOCK_LOAD", 4 * module.SMALLEST_LOAD)
    rng = random.Random(3)
    records = [
        (rng.choice([doc_id, doc_id, None, 7]), text)
        for doc_id, text in make_near_duplicate_texts(rng)
    ]
    records += records[:30]
    assert_rows_equal(
        jaccard_join(with_colliding_columns(docs_of(records))),
        brute_force_jaccard(records, 5, 0.8),
    )


@pytest.fixture
def crowded_cells(monkeypatch):
    monkeypatch.setattr(module, "MIN_BLOCK_LOAD", 2 * module.SMALLEST_LOAD)


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (1, 0.5)])
def test_links_within_and_between_clusters_are_counted_once(
    docs_of, crowded_cells, width, threshold
):
    records = make_near_duplicate_texts(random.Random(7))
    records += records[:30]
    assert_rows_equal(
        jaccard_join(docs_of(records), width, threshold),
        brute_force_jaccard(records, width, threshold),
    )


def test_deduplication_of_clustered_cells_matches_brute_force(
    docs_of, crowded_cells, either_join
):
    records = make_near_duplicate_texts(random.Random(8))
    expected_ids = {
        (component,) for _, _, component, _ in brute_force_jaccard(records, 5, 0.8)
    }
    assert_rows_equal(
        drop_near_duplicates(docs_of(records)).select("doc_id"), expected_ids
    )


def test_large_near_duplicate_group_skips_tile_comparison(docs_of, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("two variants were compared")

    monkeypatch.setattr(module, "link_tile", fail_if_called)
    words = [f"w{n}" for n in range(150)]
    variants = [
        " ".join(word for word in words if word not in omitted)
        for omitted in combinations(words, 2)
    ]
    joined_df = jaccard_join(docs_of(list(enumerate(variants))), shingle_words=1)
    assert_rows_equal(
        joined_df.groupBy("component_id", "n_links").count(),
        [(0, len(variants) - 1, len(variants))],
    )


def test_counts_all_links_in_large_partially_connected_group(docs_of, many_partitions):
    rng = np.random.default_rng(9)
    term_matrix = np.hstack(
        [rng.random((1500, 120)) < 0.93, rng.random((1500, 400)) < 0.008]
    ).astype(np.float32)
    overlaps = (term_matrix @ term_matrix.T).astype(int)
    sizes = term_matrix.sum(axis=1).astype(int)
    n_links = (5 * overlaps >= 4 * (sizes + sizes[:, None] - overlaps)).sum(axis=1) - 1
    assert n_links.min() < 100 and n_links.max() > 1400
    docs_df = docs_of(
        [
            (n, " ".join(map(str, np.flatnonzero(row))))
            for n, row in enumerate(term_matrix)
        ]
    )
    assert_rows_equal(
        jaccard_join(docs_df, shingle_words=1).select("doc_id", "n_links"),
        enumerate(n_links.tolist()),
    )


def test_long_texts_are_compared_without_truncation(docs_of):
    prefix, suffix, other_suffix = (
        prose(random.Random(seed), 100_000) for seed in range(3)
    )
    records = [
        (1, f"{prefix} {suffix}"),
        (2, f"{prefix} {other_suffix}"),
        (3, f"{prefix} and {suffix}"),
    ]
    assert_rows_equal(
        jaccard_join(docs_of(records)),
        [(1, 199_996, 1, 1), (2, 199_996, 2, 0), (3, 199_997, 1, 1)],
    )


def test_similarity_threshold_is_inclusive(docs_of):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    records = [
        (1, make_text("a", 20)),
        (2, make_text("A", 17)),
        (3, make_text("b", 19)),
        (4, make_text("b", 16)),
    ]
    expected = [(1, 20, 1, 1), (2, 17, 1, 1), (3, 19, 3, 0), (4, 16, 4, 0)]
    assert_rows_equal(jaccard_join(docs_of(records), 1, 0.85), expected)


def test_large_duplicate_and_templated_groups_avoid_pairwise_comparison(spark):
    duplicate, template = (prose(random.Random(seed), 30) for seed in (1, 2))
    kind = F.col("id") % 3
    suffix = F.col("id").cast("string")
    text = F.when(kind == 0, duplicate).otherwise(
        F.concat(F.when(kind == 1, f"{template} no").otherwise("w"), suffix)
    )
    joined_df = jaccard_join(
        spark.range(30_000).select("id", text).toDF("doc_id", "text")
    )
    groups_df = (
        joined_df.where(F.col("n_links") > 0).groupBy("component_id", "n_links").count()
    )
    assert_rows_equal(groups_df, [(0, 9_999, 10_000), (1, 9_999, 10_000)])


def test_keeps_one_row_per_component_and_preserves_columns(docs_of):
    a, b, c = (prose(random.Random(seed), 60) for seed in range(3))
    records = [
        (5, a),
        (3, f"{a} more"),
        (3, f"{a} more"),
        (None, a),
        (None, b),
        (None, b),
        (5, c),
        (8, None),
        (9, ""),
    ]
    deduped_df = drop_near_duplicates(with_colliding_columns(docs_of(records)))
    assert deduped_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    assert_rows_equal(
        deduped_df,
        [
            (*row, *COLLIDING_COLUMNS)
            for row in [(3, f"{a} more"), (None, b), (5, c), (8, None), (9, "")]
        ],
    )


def test_empty_input_returns_no_rows(docs_of):
    assert collect_rows(jaccard_join(docs_of([]))) == []


def test_rejects_zero_threshold(docs_of):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(docs_of([]), threshold=0)
