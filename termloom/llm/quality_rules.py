"""Text quality filters, run as a cascade of built-in expressions with no Python UDFs and no shuffle.

Each rule is profiled on a sample, and the cascade is ordered so that cheap, highly selective rules run first. Every
rule is at most O(n log n) in the text length. The rules follow those published for the Gopher and C4 corpora
(Rae et al. 2021, Raffel et al. 2020), excluding the English-specific ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.columns import bind
from termloom.plans.sized import repartition_small_input

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_ROWS = 2_000

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# An array has fewer than 2**31 elements, so an index fits in this many low bits of a long.
_POSITION_BITS = 31


def rule_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute word, symbol and repetition metrics for each document, and flag whether it passes the quality rules."""
    docs = repartition_small_input(spark.read.parquet(f"{table_dir}/documents.parquet"))
    return quality_report(docs).drop("rejected_by")


@dataclass(frozen=True)
class Rule:
    """A named quality rule. `rejects` is a predicate on the text and its word array; a null result counts as a pass."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _exceeds_percent(part: Column, percent: int, total: Column) -> Column:
    return part * 100 > total * percent


def _exceeds_match_percent(items: Column, pattern: str, percent: int) -> Column:
    def exceeds_limit(arr: Column) -> Column:
        return _exceeds_percent(
            count_items(F.filter(arr, lambda item: item.rlike(pattern))),
            percent,
            count_items(arr),
        )

    return bind(items, exceeds_limit)


def _exceeds_duplicate_percent(items: Column, percent: int) -> Column:
    return bind(
        items,
        lambda arr: _exceeds_percent(count_duplicates(arr), percent, count_items(arr)),
    )


# These rules always apply, regardless of which other rules are configured.
BASE_RULES = (
    Rule("few_words", lambda _, words: count_items(words) < MIN_WORDS),
    Rule(
        "repeated_words",
        lambda _, words: _exceeds_percent(
            repeated_words(words), MAX_REPEATED_PERCENT, count_items(words)
        ),
    ),
)

STYLE_RULES = (
    Rule(
        "word_length",
        lambda _, words: ~F.try_divide(
            count_word_characters(words), count_items(words)
        ).between(3, 10),
    ),
    Rule(
        "symbols",
        lambda text, words: _exceeds_percent(
            count_matching_characters(text, SYMBOL_PATTERN), 10, count_items(words)
        ),
    ),
    Rule(
        "letterless_words",
        lambda _, words: _exceeds_match_percent(words, r"^\P{L}*+\z", 20),
    ),
    Rule(
        "capitals",
        lambda text, _: _exceeds_percent(
            count_matching_characters(text, r"\p{Lu}"), 50, F.length(text).cast("long")
        ),
    ),
    Rule(
        "repeated_lines",
        lambda text, _: _exceeds_duplicate_percent(split_nonblank_lines(text), 50),
    ),
    Rule(
        "bullet_lines",
        lambda text, _: _exceeds_match_percent(
            split_nonblank_lines(text), r"^\s*[-*•‣◦]\s", 90
        ),
    ),
    Rule(
        "trailing_ellipses",
        lambda text, _: _exceeds_match_percent(
            split_nonblank_lines(text), r"(?:\.\.\.|…)\s*+\z", 30
        ),
    ),
    Rule("placeholder_text", lambda text, _: text.rlike("(?i)lorem ipsum")),
)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = STYLE_RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass `BASE_RULES` and `rules`.

    Each row is evaluated on its text alone, so null ids and duplicate rows need no special handling. Null or empty text
    has no words and is rejected, and long text is never truncated. Other columns pass through regardless of name, and
    empty input returns no rows. About `sample_rows` rows are sampled to order the rules, which affects only run time.
    """
    return docs.where(
        _rejection_reason(docs, [*BASE_RULES, *rules], sample_rows).isNull()
    )


def quality_report(
    docs: DataFrame, rules: Sequence[Rule] = STYLE_RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the quality metrics and the `filter_by_quality` outcome for each row of `docs`.

    The columns are ``[doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    rejected_by]``. `rules` are evaluated only for rows that pass the base rules. ``rejected_by`` names the first
    failing rule; if several would reject a text, the one reported depends on the profiled order.
    """
    text, words = F.col("text"), F.col("words")
    texts = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    metrics = {
        "n_words": count_items(words),
        "word_chars": count_word_characters(words),
        "n_symbols": count_matching_characters(text, SYMBOL_PATTERN),
        "n_dup_lines": count_duplicates(split_nonblank_lines(text)),
        "n_repeat_words": repeated_words(words),
    }
    is_repetitive = _exceeds_percent(
        F.col("n_repeat_words"), MAX_REPEATED_PERCENT, F.col("n_words")
    )
    return (
        texts.withColumn("words", split_words(text))
        .withColumns(metrics)
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn(
            "rejected_by",
            F.when(~F.col("base_failed"), _rejection_reason(docs, rules, sample_rows)),
        )
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
        .select("doc_id", *metrics, "base_failed", "kept", "rejected_by")
    )


def _rejection_reason(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int
) -> Column:
    ordered_rules = (
        order_rules(rules, profile_rules(docs, rules, sample_rows))
        if len(rules) > 1
        else rules
    )
    return first_failed_rule(F.col("text"), ordered_rules)


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: elapsed nanoseconds per rule, and row counts per combination of failed rules."""

    nanoseconds: Mapping[str, int]
    rejections: Mapping[frozenset[str], int]


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS
) -> RuleProfile:
    """Run every rule on about `sample_rows` rows sampled from the whole table, timing it on the executors."""

    def time_rules(text: Column, words: Column) -> Column:
        # Timing relies on struct fields being evaluated from left to right.
        def nano_time(name: str) -> Column:
            return (
                F.java_method(F.lit("java.lang.System"), F.lit("nanoTime"))
                .cast("long")
                .alias(name)
            )

        reasons = [
            F.when(rule.rejects(text, words), rule.name).alias("name") for rule in rules
        ]
        return F.array(
            *(
                F.struct(nano_time("start"), reason, nano_time("end"))
                for reason in reasons
            )
        )

    sample = docs.select("text").sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    runs = F.col("runs")
    elapsed_ns = F.array(
        *(F.sum(runs[i]["end"] - runs[i]["start"]) for i in range(len(rules)))
    )
    outcomes = (
        sample.select(_bind_text_and_words(F.col("text"), time_rules).alias("runs"))
        .groupBy(F.array_compact(runs["name"]).alias("rejected_by"))
        .agg(F.count("*").alias("rows"), elapsed_ns.alias("spent"))
        .collect()
    )
    nanoseconds = {
        rule.name: sum(row.spent[i] for row in outcomes) for i, rule in enumerate(rules)
    }
    return RuleProfile(
        nanoseconds, {frozenset(row.rejected_by): row.rows for row in outcomes}
    )


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Greedily order rules by rejections per unit cost, counting only rows that pass all earlier rules.

    Ties are broken by lower cost, then by input order.
    """
    remaining_counts, remaining_rules, ordered_rules = (
        dict(profile.rejections),
        list(rules),
        [],
    )

    def score_rule(rule: Rule) -> tuple[float, int]:
        cost = max(profile.nanoseconds[rule.name], 1)
        return (
            sum(
                count for names, count in remaining_counts.items() if rule.name in names
            )
            / cost,
            -cost,
        )

    while remaining_rules:
        ordered_rules.append(max(remaining_rules, key=score_rule))
        remaining_rules.remove(ordered_rules[-1])
        remaining_counts = {
            names: count
            for names, count in remaining_counts.items()
            if ordered_rules[-1].name not in names
        }
    return ordered_rules


def first_failed_rule(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects the text, or null. Evaluation short-circuits at that rule."""

    def apply_rules(bound_text: Column, words: Column) -> Column:
        reasons = (F.when(rule.rejects(bound_text, words), rule.name) for rule in rules)
        return F.coalesce(*reasons, F.lit(None).cast("string"))

    return _bind_text_and_words(text, apply_rules)


def _bind_text_and_words(
    text: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func` to the text and its words, tokenizing only once. Null text is treated as empty."""
    return bind(
        F.coalesce(text, F.lit("")),
        lambda bound_text: bind(
            split_words(bound_text), lambda words: func(bound_text, words)
        ),
    )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def split_nonblank_lines(text: Column) -> Column:
    """Split text into lines and drop the blank ones. Line feed is the only delimiter."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_items(items: Column) -> Column:
    """Return the array size as a long, to avoid overflow when it is multiplied."""
    return F.size(items).cast("long")


def count_word_characters(words: Column) -> Column:
    """Count the code points across all words."""
    return F.length(F.concat_ws("", words)).cast("long")


def count_matching_characters(text: Column, character_class: str) -> Column:
    """Count the code points in the text that match a regex character class."""
    return count_word_characters(
        F.regexp_extract_all(text, F.lit(f"{character_class}+"), 0)
    )


def count_duplicates(items: Column) -> Column:
    """Count the duplicate elements in an array, excluding first occurrences."""
    return bind(
        items, lambda arr: count_items(arr) - count_items(F.array_distinct(arr))
    )


def repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams of length `REPEAT_WINDOW`, including first occurrences.

    Sorting strings is slow, so n-grams are first sorted as longs, each a hash with the position packed into its low
    bits. Only candidates with a duplicate hash are then compared as strings, so the count is exact despite collisions.
    """
    position_mask = (1 << _POSITION_BITS) - 1

    def count_repeated(tokens: Column) -> Column:
        def get_ngram(start: Column) -> list[Column]:
            return [F.get(tokens, start + offset) for offset in range(REPEAT_WINDOW)]

        def decode_key(key: Column) -> Column:
            start = key.bitwiseAND(position_mask).cast("int")
            return F.struct(
                F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
            )

        start_tokens = F.slice(
            tokens, 1, F.greatest(F.size(tokens) - (REPEAT_WINDOW - 1), F.lit(0))
        )
        keys = F.transform(
            start_tokens,
            lambda _, i: F.shiftleft(
                F.xxhash64(*get_ngram(i)), _POSITION_BITS
            ).bitwiseOR(i),
        )
        candidates = _duplicated_items(
            keys, lambda key: F.shiftright(key, _POSITION_BITS)
        )
        repeated_ngrams = _duplicated_items(
            F.transform(candidates, decode_key), lambda candidate: candidate["words"]
        )
        return bind(F.sort_array(repeated_ngrams["start"]), _count_covered_words)

    return bind(words, count_repeated)


def _duplicated_items(items: Column, key_func: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def select_duplicates(sorted_items: Column) -> Column:
        def matches_neighbor(item: Column, i: Column) -> Column:
            prev_key, next_key = (
                key_func(F.get(sorted_items, i + offset)) for offset in (-1, 1)
            )
            return (key_func(item) == prev_key) | (key_func(item) == next_key)

        return F.filter(sorted_items, matches_neighbor)

    return bind(F.sort_array(items), select_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at `starts`, which must be sorted in ascending order."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(increments, F.lit(0).cast("long"), lambda acc, x: acc + x)
