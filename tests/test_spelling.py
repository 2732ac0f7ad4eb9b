"""Tests for edit contexts against brute-force edit enumeration, and spelling suggestions for very long tokens."""

import random
from itertools import product

from termloom.operators.edits import CONTEXT_COLUMNS, edit_contexts
from termloom.queries.vocabulary import spelling_suggestions
from tests.compare import assert_rows_equal

LETTERS = "a\x00\U00010428"


def single_edit_variants(term):
    for pos in range(len(term) + 1):
        prefix, suffix = term[:pos], term[pos:]
        yield from (prefix + suffix[1:], prefix + suffix[1::-1] + suffix[2:])
        yield from (
            prefix + letter + rest
            for letter in LETTERS
            for rest in (suffix, suffix[1:])
        )


def test_terms_share_context_iff_within_one_edit(frame):
    terms = {
        "".join(letters)
        for length in range(1, 6)
        for letters in product(LETTERS, repeat=length)
    }
    contexts_df = edit_contexts(
        frame([(term, term) for term in terms], "term string, one string")
    )
    pairs_df = (
        contexts_df.join(
            contexts_df.withColumnRenamed("one", "other"), list(CONTEXT_COLUMNS)
        )
        .select("one", "other")
        .distinct()
    )
    assert_rows_equal(
        pairs_df,
        {
            (term, variant)
            for term in terms
            for variant in single_edit_variants(term)
            if variant in terms
        },
    )


def test_spelling_suggestions_handle_very_long_tokens(spark, corpus_of):
    token = "".join(random.Random(1).choices("abcé", k=100_000)) + "xy"
    uniform_token = "z" * 100_000
    corrections = {
        token[:-2] + "yx": token,
        token[:50_000] + token[50_001:]: token,
        uniform_token + "z": uniform_token,
    }
    tables_dir = corpus_of([token, uniform_token] * 10 + [*corrections, f"q{token}q"])
    assert_rows_equal(
        spelling_suggestions(spark, tables_dir),
        [(typo, 1, 1, correct, 10) for typo, correct in corrections.items()],
    )
