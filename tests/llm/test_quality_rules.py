"""Test quality metrics against a pure-Python reference, each rule on an example, and rule ordering."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from termloom.llm.quality_rules import (
    BASE_RULES,
    STYLE_RULES,
    Rule,
    RuleProfile,
    first_failed_rule,
    filter_by_quality,
    order_rules,
    quality_report,
    rule_verdicts,
    profile_rules,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    get_executed_plan,
    prose,
    random_words,
    with_colliding_columns,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def expected_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_low_quality_texts(rng):
    """Map each rule name to a synthetic text that fails only that rule."""
    return {
        "few_words": prose(rng, 49),
        "repeated_words": " ".join([prose(rng, 30)] * 2),
        "word_length": " ".join(word * 4 for word in random_words(rng, 60)),
        "symbols": " ".join(f"{word}#" for word in random_words(rng, 60)),
        "letterless_words": " ".join(
            f"{word} {n:04d}" for n, word in enumerate(random_words(rng, 30))
        ),
        "capitals": prose(rng, 60).upper(),
        "repeated_lines": "".join(f"{prose(rng, 9)}\nreply\nshare\n" for _ in range(9)),
        "bullet_lines": "\n".join(f"• {prose(rng, 9)}" for _ in range(9)),
        "trailing_ellipses": "\n".join(f"{prose(rng, 9)}..." for _ in range(9)),
        "placeholder_text": f"Lorem ipsum {prose(rng, 60)}",
    }


def test_metrics_match_reference(docs_of):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "b",
        "#<",
        "\U00010400é",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
    ]
    repeated = prose(rng, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b\na b\r\n\n \na b",
        "ab c d a bc d",
    ]
    texts += [
        f"{repeated} {prose(rng, n_filler)} {repeated}" for n_filler in (29, 30)
    ] + [prose(rng, n) for n in (49, 50)]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 400))) for _ in range(150)
    ]
    # This many n-grams causes collisions in the short hash, which must not be counted as repeats.
    texts.append(prose(rng, 300_000))
    records = [(n % 100 or None, text) for n, text in enumerate(texts)]
    report_df = quality_report(
        with_colliding_columns(docs_of(records)), sample_rows=20
    ).drop("kept", "rejected_by")
    assert_rows_equal(
        report_df, [(doc_id, *expected_metrics(text or "")) for doc_id, text in records]
    )


def test_job_reports_metrics_and_keeps_only_valid_text(spark, corpus_tables):
    rng = random.Random(5)
    texts = [
        prose(rng, 50),
        prose(rng, 900),
        *make_low_quality_texts(rng).values(),
        *EDGE_CASE_TEXTS,
    ]
    tables = corpus_tables(
        documents=[(n, text, None, None, 0) for n, text in enumerate(texts)]
    )
    expected = [
        (n, *expected_metrics(text or ""), n < 2) for n, text in enumerate(texts)
    ]
    assert_rows_equal(rule_verdicts(spark, tables).drop("rejected_by"), expected)


def test_each_rule_rejects_only_its_target_sample(docs_of):
    rng = random.Random(2)
    samples = make_low_quality_texts(rng)
    profile = profile_rules(
        docs_of(list(enumerate([*samples.values(), prose(rng, 50)]))),
        [*BASE_RULES, *STYLE_RULES],
    )
    assert profile.rejections == {
        frozenset(): 1,
        **{frozenset([name]): 1 for name in samples},
    }
    assert all(elapsed_ns > 0 for elapsed_ns in profile.nanoseconds.values())


def test_filter_and_report_agree_without_python_udfs_or_shuffles(docs_of):
    rng = random.Random(3)
    valid_rows = [(None, prose(rng, 80))] * 2
    docs_df = with_colliding_columns(
        docs_of(
            [
                *valid_rows,
                *enumerate([*make_low_quality_texts(rng).values(), *EDGE_CASE_TEXTS]),
            ]
        )
    )
    filtered_df = filter_by_quality(docs_df)
    report_df = quality_report(docs_df)
    assert_rows_equal(filtered_df, [(*row, *COLLIDING_COLUMNS) for row in valid_rows])
    assert_rows_equal(
        report_df.where(F.col("kept")).select("doc_id", "n_words"), [(None, 80)] * 2
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        get_executed_plan(filtered_df) + get_executed_plan(report_df),
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        Rule(name, None)
        for name in ("idle", "slow", "shadowed", "cheap", "idle_but_cheap")
    ]
    costs = {"idle": 50, "slow": 100, "shadowed": 10, "cheap": 1, "idle_but_cheap": 5}
    rejections = {
        frozenset(["cheap", "shadowed"]): 20,
        frozenset(["slow"]): 60,
        frozenset(): 20,
    }
    ordered = order_rules(rules, RuleProfile(costs, rejections))
    assert [rule.name for rule in ordered] == [
        "cheap",
        "slow",
        "idle_but_cheap",
        "shadowed",
        "idle",
    ]


def test_profiling_distinguishes_expensive_and_cheap_rules(docs_of):
    rng = random.Random(4)
    elapsed_ns = profile_rules(
        docs_of([(n, prose(rng, 20_000)) for n in range(6)]), BASE_RULES
    ).nanoseconds
    assert elapsed_ns["repeated_words"] > elapsed_ns["few_words"]


def test_rules_short_circuit_on_first_failure(docs_of):
    rules = [BASE_RULES[0], Rule("trap", lambda text, _: F.raise_error(text).isNull())]
    assert_rows_equal(
        docs_of([(1, "short"), (2, None)]).select(
            first_failed_rule(F.col("text"), rules)
        ),
        [("few_words",)] * 2,
    )


def test_empty_input_returns_no_rows(docs_of):
    assert (
        collect_rows(quality_report(docs_of([])))
        == collect_rows(filter_by_quality(docs_of([])))
        == []
    )
