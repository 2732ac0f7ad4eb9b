"""Tests for the graph algorithms against exact solutions and synthetic graphs with known structure."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from termloom.operators.components import connected_components
from termloom.queries.graph import (
    line_document_frequencies,
    shortest_paths,
    build_association_edges,
    term_association_groups,
    term_centrality,
    term_communities,
)
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import EDGE_CASE_LINES, edge_case_lines, make_topic_text


@pytest.fixture
def links_of(frame):
    return lambda edges: frame(
        [*edges, *(edge[::-1] for edge in edges)], "term string, neighbour string"
    )


def exact_pagerank(lines):
    term_ids = {
        term: n
        for n, term in enumerate(
            {term for line in lines for term in brute_force.terms(line)}
        )
    }
    transitions = np.zeros((len(term_ids), len(term_ids)))
    for w1, w2, _, probability in brute_force.relative_frequencies(lines):
        transitions[term_ids[w1], term_ids[w2]] = probability
    transitions[transitions.sum(axis=1) == 0] = 1 / len(term_ids)
    scores = np.linalg.solve(
        np.eye(len(term_ids)) - 0.85 * transitions.T,
        np.full(len(term_ids), 0.15 / len(term_ids)),
    )
    return list(zip(term_ids, scores.tolist()))


def test_centrality_matches_exact_pagerank_with_rank_sinks_and_dangling_nodes(
    spark, corpus_of
):
    lines = [row[2] for row in edge_case_lines()] + [
        "trap trap",
        "ka trap",
        "ping pong",
        "pong ping",
        "lo ping",
    ]
    scores = collect_rows(term_centrality(spark, corpus_of(lines)))
    assert_rows_equal(scores, exact_pagerank(lines), tolerance=1e-3)
    assert sum(score for _, score in scores) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("lines", [["a", "b"], ["a b", "b a", "c a"]])
def test_centrality_of_tiny_graphs_without_broadcasts(
    spark, corpus_of, as_if_huge, lines
):
    assert_rows_equal(
        term_centrality(spark, corpus_of(lines)), exact_pagerank(lines), tolerance=1e-3
    )


@pytest.mark.parametrize("modest_pairs", [-1, 10**9])
def test_pruning_rare_terms_preserves_all_edges(lines_of, monkeypatch, modest_pairs):
    monkeypatch.setattr(
        "termloom.operators.cooccurrence.MODEST_PAIRS_PER_CORE", modest_pairs
    )
    texts = (
        [row[2] for row in edge_case_lines()] + ["rare common"] * 3 + ["common"] * 24
    )
    term_sets = [set(brute_force.terms(text)) for text in texts]
    doc_freq = Counter(term for terms in term_sets for term in terms)
    pair_counts = Counter(
        pair for terms in term_sets for pair in permutations(terms, 2)
    )
    expected = [
        (a, b)
        for (a, b), n in pair_counts.items()
        if n >= 3 and 10 * n >= doc_freq[a] + doc_freq[b]
    ]
    assert ("rare", "common") in expected
    assert_rows_equal(
        build_association_edges(
            lines_of(texts), line_document_frequencies(lines_of(texts))
        ),
        expected,
    )


def test_connected_components_of_long_chain_and_star(frame):
    chain = [f"c{n:03d}" for n in range(300)]
    random.Random(1).shuffle(chain)
    star = [("hub", f"s{n:02d}") for n in range(50)]
    components = connected_components(
        frame([*zip(chain, chain[1:]), *star], "node string, neighbour string")
    ).frame
    assert_rows_equal(
        components,
        [
            *((term, "c000") for term in chain),
            ("hub", "hub"),
            *((leaf, "hub") for _, leaf in star),
        ],
    )


def test_association_groups_report_group_size_and_term_degree(spark, corpus_of):
    groups = term_association_groups(
        spark, corpus_of(["b a", "b c", "d c", "x y"] * 3 + ["a x"] * 2)
    )
    chain = [("a", "a", 4, 1), ("b", "a", 4, 2), ("c", "a", 4, 2), ("d", "a", 4, 1)]
    assert_rows_equal(groups, [*chain, ("x", "x", 2, 1), ("y", "x", 2, 1)])


def test_shortest_paths_break_ties_by_byte_order(links_of, frame, monkeypatch):
    monkeypatch.setattr("termloom.queries.graph.MAX_STORED_LEVELS", 3)
    edges = links_of(
        [
            ("a", "c"),
            ("a", "b"),
            ("b", "c"),
            ("b", "d"),
            ("c", "d"),
            ("d", "e"),
            ("x", "y"),
        ]
    )
    paths = shortest_paths(edges, frame([("a",), ("alone",)], "term string"))
    paths_from_a = [
        ("a", 0, None),
        ("b", 1, "a"),
        ("c", 1, "a"),
        ("d", 2, "b"),
        ("e", 3, "d"),
    ]
    assert_rows_equal(
        paths, [*(("a", *path) for path in paths_from_a), ("alone", "alone", 0, None)]
    )


def test_communities_recover_synthetic_topics(spark, corpus_of):
    rng = random.Random(2)
    lines = [make_topic_text(rng, n % 5, 8) for n in range(400)] + EDGE_CASE_LINES
    rows = collect_rows(term_communities(spark, corpus_of(lines)))
    community_by_term = {term: label for term, label, _ in rows}

    assert sorted(term for term, _, _ in rows) == sorted(
        {term for line in lines for term in brute_force.terms(line)}
    )
    sizes = Counter(community_by_term.values())
    assert all(
        size == sizes[label] and community_by_term[label] == label
        for _, label, size in rows
    )
    labels_by_topic = [
        {community_by_term[f"t{topic}w{n}"] for n in range(12)} for topic in range(5)
    ]
    assert (
        all(len(labels) == 1 for labels in labels_by_topic)
        and len(set.union(*labels_by_topic)) == 5
    )
    assert sizes[community_by_term["solo"]] == 1


def test_communities_split_two_cliques_at_their_bridge(spark, corpus_of, as_if_huge):
    communities = term_communities(
        spark, corpus_of(["a b c"] * 3 + ["x y z"] * 3 + ["c x", "p q", "alone alone"])
    )
    expected = {"c": "abc", "x": "xyz", "p": "pq"}
    members = [
        (term, label, len(terms)) for label, terms in expected.items() for term in terms
    ]
    assert_rows_equal(communities, [*members, ("alone", "alone", 1)])
