"""Compare named queries with independent pure-Python implementations on edge cases and threshold boundaries.

Each reference function is named after a query and produces that query's expected rows.
"""

import math
import statistics
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import combinations, pairwise

import pytest

from termloom.queries import named_queries
from tests import brute_force
from tests.brute_force import index_terms, terms, words
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import timestamp_at, edge_case_tables, write_tables

# Synthetic lines that meet each threshold exactly or miss it by one.
BOUNDARY_LINES = [
    *[("exactly five", timestamp_at(1))] * 5,
    *[("only four", timestamp_at(1))] * 4,
    *[("hundred old", timestamp_at(-28))] * 100,
    *[("hundred old", timestamp_at(-21)), ("hundred new", timestamp_at(-21))] * 50,
    *[("short old", timestamp_at(-28))] * 100,
    *[("short new", timestamp_at(-21))] * 99,
    # The lift of "spike" is 5 * 6 / (10 * 1), exactly the threshold of 3.
    ("calm " * 6, timestamp_at(-60)),
    ("spike " * 5 + "low " * 4 + "calm", timestamp_at(-53)),
    *[("receive aab 𐐨x", timestamp_at(2))] * 10,
    ("recieve receve receeive reseive rceeiev aba ab 𐐨 x𐐨", timestamp_at(2)),
    *[("receiv", timestamp_at(2))] * 2,
]

TABLES = edge_case_tables()
TABLES["corpus_lines"] += [
    (3, 5000 + n, line, timestamp, timestamp)
    for n, (line, timestamp) in enumerate(BOUNDARY_LINES)
]
ROWS = TABLES["corpus_lines"]
RECORDS = TABLES["doc_records"]
SEARCHES = TABLES["saved_searches"]
LINES = [row[2] for row in ROWS]
PAIR_COUNTS = brute_force.pair_counts(LINES)
POSTINGS = brute_force.postings(RECORDS)
FEEDS = {file_id: feed for file_id, _, feed in TABLES["corpus_files"]}
WATCHED_TERMS = {term.lower() for _, term in TABLES["watch_terms"] if term is not None}

EXPECTED = {}


def expects(function):
    EXPECTED[function.__name__] = function
    return function


def count_by_group(grouped_items):
    """Count items per group from (group, items) pairs, omitting empty groups."""
    groups = defaultdict(Counter)
    for group, items in grouped_items:
        groups[group].update(items)
    return {group: counts for group, counts in groups.items() if counts}


def rank_top_k(scores, k, decimals=9):
    ranked = sorted(scores, key=lambda key: (-round(scores[key], decimals), key))[:k]
    return [(key, scores[key], rank) for rank, key in enumerate(ranked, 1)]


def build_stripes(cells):
    return count_by_group((w1, {w2: n}) for (w1, w2), n in cells.items())


def margins(cells):
    row_totals, column_totals = Counter(), Counter()
    for (w1, w2), n in cells.items():
        row_totals[w1] += n
        column_totals[w2] += n
    return row_totals, column_totals, cells.total()


def compute_pair_pmi():
    row_totals, column_totals, total = margins(PAIR_COUNTS)
    return {
        (w1, w2): math.log2(n * total / (row_totals[w1] * column_totals[w2]))
        for (w1, w2), n in PAIR_COUNTS.items()
    }


TERM_COUNTS_BY_DOC = count_by_group(
    (doc_id, index_terms(text)) for doc_id, text in RECORDS
)
WEIGHTS_BY_DOC = count_by_group(
    (doc_id, {term: weight}) for term, doc_id, _, _, weight in POSTINGS
)
TERM_COUNTS_BY_DAY = count_by_group(
    (written_at.date(), terms(line)) for _, _, line, written_at, _ in ROWS if written_at
)
TERM_COUNTS = Counter(term for line in LINES for term in terms(line))


@expects
def ranked_search():
    for search_id, text in SEARCHES:
        matches = {
            doc_id: weights.keys() & index_terms(text)
            for doc_id, weights in WEIGHTS_BY_DOC.items()
        }
        scores = {
            doc_id: sum(WEIGHTS_BY_DOC[doc_id][term] for term in matched)
            for doc_id, matched in matches.items()
            if matched
        }
        yield from (
            (search_id, doc_id, len(matches[doc_id]), *rest)
            for doc_id, *rest in rank_top_k(scores, 10)
        )


@expects
def bm25_search():
    n_docs = len({doc_id for doc_id, _ in RECORDS})
    avg_doc_length = sum(tf.total() for tf in TERM_COUNTS_BY_DOC.values()) / n_docs
    for search_id, text in SEARCHES:
        scores = Counter()
        for term in set(index_terms(text)):
            matching_docs = {
                doc_id: tf for doc_id, tf in TERM_COUNTS_BY_DOC.items() if term in tf
            }
            idf = math.log(
                1 + (n_docs - len(matching_docs) + 0.5) / (len(matching_docs) + 0.5)
            )
            for doc_id, tf in matching_docs.items():
                scores[doc_id] += (
                    idf
                    * tf[term]
                    * 2.2
                    / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length))
                )
        yield from ((search_id, *row) for row in rank_top_k(scores, 10))


@expects
def all_terms_search():
    for search_id, text in SEARCHES:
        for doc_id, counts in TERM_COUNTS_BY_DOC.items():
            if set() < set(index_terms(text)) <= counts.keys():
                yield search_id, doc_id, sum(
                    counts[term] for term in set(index_terms(text))
                )


@expects
def phrase_search():
    for search_id, text in SEARCHES:
        phrase = index_terms(text)
        tokenized = (
            (doc_id, index_terms(record)) for doc_id, record in RECORDS if phrase
        )
        hits = count_by_group(
            (
                doc_id,
                [
                    pos
                    for pos in range(len(tokens))
                    if tokens[pos : pos + len(phrase)] == phrase
                ],
            )
            for doc_id, tokens in tokenized
        )
        yield from (
            (search_id, doc_id, positions.total(), min(positions))
            for doc_id, positions in hits.items()
        )


@expects
def search_expansion():
    stripes = build_stripes(PAIR_COUNTS)
    doc_freq = Counter(term for line in LINES for term in set(terms(line)))
    for search_id, text in SEARCHES:
        scores = Counter()
        for query_term in stripes.keys() & terms(text):
            for term in stripes[query_term].keys() - terms(text):
                scores[term] += (
                    math.log10(len(LINES) / doc_freq[term])
                    * stripes[query_term][term]
                    / stripes[query_term].total()
                )
        yield from ((search_id, *row) for row in rank_top_k(scores, 5))


@expects
def document_keywords():
    return [
        (doc_id, *row)
        for doc_id, weights in WEIGHTS_BY_DOC.items()
        for row in rank_top_k(weights, 10)
    ]


@expects
def weigh_new_texts():
    doc_freq = Counter(
        term for _, text, _ in TABLES["documents"] for term in set(index_terms(text))
    )
    for conv_id, counts in count_by_group(
        (conv_id, index_terms(text)) for conv_id, text in TABLES["conversations"]
    ).items():
        for term, tf in counts.items():
            yield conv_id, term, tf, (
                tf * math.log10(len(TABLES["documents"]) / doc_freq[term])
                if doc_freq[term]
                else None
            )


@expects
def top_followers():
    return [
        (w1, w2, n, n / stripe.total(), rank)
        for w1, stripe in build_stripes(PAIR_COUNTS).items()
        for w2, n, rank in rank_top_k(stripe, 5)
    ]


@expects
def symmetric_cooccurrence():
    for w1, w2 in {tuple(sorted(pair)) for pair in PAIR_COUNTS}:
        backward = PAIR_COUNTS[w2, w1] * (w1 != w2)
        yield w1, w2, PAIR_COUNTS[w1, w2], backward, PAIR_COUNTS[w1, w2] + backward


@expects
def pair_pmi():
    return [
        (*pair, PAIR_COUNTS[pair], pmi)
        for pair, pmi in compute_pair_pmi().items()
        if PAIR_COUNTS[pair] >= 5
    ]


@expects
def collocations():
    bigram_counts = Counter(pair for line in LINES for pair in pairwise(terms(line)))
    row_totals, column_totals, total = margins(bigram_counts)
    for (w1, w2), n in bigram_counts.items():
        row_total, column_total = row_totals[w1], column_totals[w2]
        observed = [
            n,
            row_total - n,
            column_total - n,
            total - row_total - column_total + n,
        ]
        expected = [
            a * b / total
            for a in (row_total, total - row_total)
            for b in (column_total, total - column_total)
        ]
        score = 2 * sum(
            count * math.log(count / expected_count)
            for count, expected_count in zip(observed, expected)
            if count
        )
        if n >= 5 and n > expected[0] and score >= 10.83:
            yield w1, w2, n, expected[0], score


@expects
def frequent_phrases():
    ngrams = (
        tokens[pos : pos + n]
        for tokens in map(terms, LINES)
        for n in (2, 3, 4)
        for pos in range(len(tokens) - n + 1)
    )
    for prefix, next_term_counts in count_by_group(
        (tuple(ngram[:-1]), ngram[-1:]) for ngram in ngrams
    ).items():
        for next_term, n in next_term_counts.items():
            if n >= 5:
                yield " ".join([*prefix, next_term]), len(
                    prefix
                ) + 1, n, n / next_term_counts.total()


@expects
def similar_terms():
    vectors = build_stripes(
        {pair: pmi for pair, pmi in compute_pair_pmi().items() if pmi > 0}
    )
    norms = {term: math.hypot(*vector.values()) for term, vector in vectors.items()}
    for watch_term in WATCHED_TERMS & vectors.keys():
        dot_products = {
            term: sum(value * vectors[watch_term][key] for key, value in vector.items())
            for term, vector in vectors.items()
        }
        similarities = {
            term: dot / norms[term] / norms[watch_term]
            for term, dot in dot_products.items()
            if dot and term != watch_term
        }
        yield from ((watch_term, *row) for row in rank_top_k(similarities, 10))


@expects
def follower_drift():
    weekly_lines = (
        (written_at.date() - timedelta(written_at.weekday()), line)
        for _, _, line, written_at, _ in ROWS
        if written_at
    )
    stripes_by_week = {
        week: build_stripes(cells)
        for week, cells in count_by_group(
            (week, combinations(terms(line), 2)) for week, line in weekly_lines
        ).items()
    }
    for week, stripes in stripes_by_week.items():
        for w1, current in stripes.items():
            previous = stripes_by_week.get(week - timedelta(7), {}).get(w1, Counter())
            if min(current.total(), previous.total()) >= 100:
                l1_distance = sum(
                    abs(current[w2] / current.total() - previous[w2] / previous.total())
                    for w2 in current + previous
                )
                yield w1, week, current.total(), previous.total(), l1_distance / 2


@expects
def follower_model_holdout():
    first_test_day = max(row[3] for row in ROWS if row[3]).date() - timedelta(6)
    test_rows = [row for row in ROWS if row[3] and row[3].date() >= first_test_day]
    train_lines = [row[2] for row in ROWS if row not in test_rows]
    stripes = build_stripes(brute_force.pair_counts(train_lines))
    counts = Counter(term for line in train_lines for term in terms(line))

    def estimate_probability(w1, w2):
        unigram_prob = (counts[w2] + 1) / (counts.total() + len(counts) + 1)
        return (
            0.7 * stripes[w1][w2] / stripes[w1].total() + 0.3 * unigram_prob
            if w1 in stripes
            else unigram_prob
        )

    for feed, pairs in count_by_group(
        (FEEDS.get(row[0]), combinations(terms(row[2]), 2)) for row in test_rows
    ).items():
        n_unseen = sum(
            n for (w1, w2), n in pairs.items() if w2 not in stripes.get(w1, ())
        )
        neg_log_likelihood = -sum(
            n * math.log(estimate_probability(*pair)) for pair, n in pairs.items()
        )
        yield feed, pairs.total(), n_unseen, math.exp(
            neg_log_likelihood / pairs.total()
        )


@expects
def flatten_stripes():
    return [
        (run, w1, *(entry or (None, None)))
        for run, w1, stripe in TABLES["keyed_stripes"]
        for entry in stripe or ()
    ]


@expects
def top_words_by_feed():
    for feed, counts in count_by_group(
        (FEEDS.get(row[0]), words(row[2])) for row in ROWS
    ).items():
        yield from (
            (feed, word, n, n / counts.total(), rank)
            for word, n, rank in rank_top_k(counts, 100)
        )


@expects
def word_frequency_spectrum():
    counts = brute_force.word_counts(LINES)
    for n, n_words in Counter(counts.values()).items():
        counts_at_least_n = [count for count in counts.values() if count >= n]
        yield n, n_words, len(counts_at_least_n), sum(
            counts_at_least_n
        ) / counts.total()


@expects
def word_case_variants():
    for lowercased, variants in count_by_group(
        (word.lower(), [word]) for line in LINES for word in words(line)
    ).items():
        if len(variants) > 1:
            yield lowercased, len(variants), variants.total(), *rank_top_k(variants, 1)[
                0
            ][:2]


@expects
def letter_profile_by_language():
    initials = (
        (lang, filter(None, map(brute_force.initial_letter, words(text))))
        for _, text, lang in TABLES["documents"]
    )
    counts_by_language = count_by_group(initials)
    overall = sum(counts_by_language.values(), Counter())
    for lang, counts in counts_by_language.items():
        for letter, n in counts.items():
            yield lang, letter, n, n / counts.total(), n / counts.total() / (
                overall[letter] / overall.total()
            )


@expects
def feed_distinctive_terms():
    for feed, feed_counts in count_by_group(
        (FEEDS.get(row[0]), terms(row[2])) for row in ROWS
    ).items():
        other_counts, scores = TERM_COUNTS - feed_counts, {}
        for term in (
            term
            for term in feed_counts
            if feed_counts[term] * other_counts.total()
            > other_counts[term] * feed_counts.total()
        ):
            share = TERM_COUNTS[term] / TERM_COUNTS.total()
            scores[term] = 2 * sum(
                counts[term] * math.log(counts[term] / counts.total() / share)
                for counts in (feed_counts, other_counts)
                if counts[term]
            )
        yield from (
            (feed, term, feed_counts[term], other_counts[term], *rest)
            for term, *rest in rank_top_k(scores, 25, decimals=6)
        )


@expects
def term_dispersion():
    per_file_counts = count_by_group((row[0], terms(row[2])) for row in ROWS).values()
    for term, n in TERM_COUNTS.items():
        deviation = (
            sum(
                abs(counts[term] / n - counts.total() / TERM_COUNTS.total())
                for counts in per_file_counts
            )
            / 2
        )
        yield term, n, sum(term in counts for counts in per_file_counts), deviation


@expects
def zipf_fit():
    for lang, counts in count_by_group(
        (lang, words(text)) for _, text, lang in TABLES["documents"]
    ).items():
        log_ranks = [math.log10(rank + 1) for rank in range(len(counts))]
        log_counts = [math.log10(n) for _, n in counts.most_common()]
        fit = (
            statistics.linear_regression(log_ranks, log_counts)
            if len(counts) > 1
            else (None, None)
        )
        yield lang, len(counts), *fit, (
            statistics.correlation(log_ranks, log_counts) ** 2
            if len(set(log_counts)) > 1
            else None
        )


@expects
def vocabulary_growth():
    vocabulary = set()
    for day, counts in sorted(TERM_COUNTS_BY_DAY.items()):
        yield day, counts.total(), len(counts), len(counts.keys() - vocabulary), len(
            counts.keys() | vocabulary
        )
        vocabulary |= counts.keys()


@expects
def trending_terms():
    for day, counts in TERM_COUNTS_BY_DAY.items():
        baseline = sum(
            (
                TERM_COUNTS_BY_DAY.get(day - timedelta(lag), Counter())
                for lag in range(1, 8)
            ),
            Counter(),
        )
        for term, n in counts.items():
            if n >= 5 and n * baseline.total() >= 3 * counts.total() * (
                baseline[term] + 1
            ):
                yield day, term, n, baseline[term], n * baseline.total() / (
                    counts.total() * (baseline[term] + 1)
                )


@expects
def spelling_suggestions():
    def is_one_edit_apart(a, b):
        while a[:1] == b[:1]:
            a, b = a[1:], b[1:]
        return a[1:] in (b, b[1:]) or a == b[1:] or a[1::-1] + a[2:] == b

    for term, n in TERM_COUNTS.items():
        candidates = {
            other: m
            for other, m in TERM_COUNTS.items()
            if m >= 10 * n and is_one_edit_apart(term, other)
        }
        if candidates:
            yield term, n, len(candidates), *rank_top_k(candidates, 1)[0][:2]


@expects
def term_tokens():
    return [
        (*row[:2], pos, term) for row in ROWS for pos, term in enumerate(terms(row[2]))
    ]


@expects
def document_term_tokens():
    return [
        (doc_id, pos, term)
        for doc_id, text in RECORDS
        for pos, term in enumerate(index_terms(text))
    ]


@expects
def record_distinct_terms():
    return [
        (doc_id, term) for doc_id, text in RECORDS for term in set(index_terms(text))
    ]


@expects
def tokenizer_comparison():
    tokenizers = {"word": words, "term": terms, "document": index_terms}
    counts_by_tokenizer = count_by_group(
        (name, tokenize(line))
        for name, tokenize in tokenizers.items()
        for line in LINES
    )
    for name, counts in counts_by_tokenizer.items():
        other_tokens = set().union(
            *(
                counts_by_tokenizer[other]
                for other in counts_by_tokenizer
                if other != name
            )
        )
        yield name, counts.total(), len(counts), sum(
            n == 1 for n in counts.values()
        ), len(counts.keys() - other_tokens)


@expects
def file_text_profile():
    file_names = {file_id: name for file_id, name, _ in TABLES["corpus_files"]}
    for file_id in file_names.keys() | {row[0] for row in ROWS}:
        rows = [row for row in ROWS if row[0] == file_id]
        lengths = [len(terms(row[2])) for row in rows]
        n_duplicates = len(rows) - len({row[1] for row in rows})
        n_distinct_terms = len({term for row in rows for term in terms(row[2])})
        size_stats = max(lengths, default=0), sum(math.comb(n, 2) for n in lengths)
        yield file_id, file_names.get(file_id), len(rows), n_duplicates, lengths.count(
            0
        ), sum(lengths), n_distinct_terms, *size_stats


@expects
def watch_term_concordance():
    for file_id, offset, line, *_ in ROWS:
        tokens = terms(line)
        for pos in (pos for pos, term in enumerate(tokens) if term in WATCHED_TERMS):
            yield tokens[pos], file_id, offset, pos, " ".join(
                tokens[:pos][-5:]
            ), " ".join(tokens[pos + 1 :][:5])


@expects
def document_line_audit():
    parsed = [
        (name, line, brute_force.record(line))
        for _, name, line, _ in TABLES["doc_lines"]
    ]
    id_counts = Counter(record[0] for *_, record in parsed if record)
    for name in {name for name, *_ in parsed}:
        file_rows = [row for row in parsed if row[0] == name]
        records = [record for *_, record in file_rows if record]
        n_blank = sum(not (line or "").strip(" ") for _, line, _ in file_rows)
        issue_counts = sum(not text for _, text in records), sum(
            id_counts[doc_id] > 1 for doc_id, _ in records
        )
        yield name, len(file_rows), n_blank, len(file_rows) - n_blank - len(
            records
        ), len(records), *issue_counts


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Submit the selected queries concurrently, since small queries spend most of their time waiting."""
    tables = write_tables(tmp_path_factory.mktemp("boundaries"), TABLES)
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda name: collect_rows(named_queries()[name](spark, tables)), name
            )
            for name in selected
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_python_reference(results, name):
    expected = list(EXPECTED[name]())
    assert expected
    assert_rows_equal(results[name].result(), expected)
