"""Brute-force Python reference implementations for validating the Spark results."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np

Records = list[tuple[int, str | None]]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\r\f]+", text or "")


def terms(text: str | None) -> list[str]:
    return [
        token.lower()
        for token in re.findall(
            r"""[^ *$&#/\t\n\f"'\\,.:;?!\[\](){}<>~_-]+""", text or ""
        )
    ]


def index_terms(text: str | None) -> list[str]:
    return [token.lower() for token in re.findall(r"[^ \r\n]+", text or "")]


def initial_letter(word: str) -> str | None:
    initial = word.lower()[0]
    return initial if initial.isalpha() and ord(initial) < 0x10000 else None


def file_lines(content: bytes) -> list[str]:
    return [
        line.decode(errors="replace")
        for line in content.removeprefix(b"\xef\xbb\xbf").splitlines()
    ]


def record(line: str | None) -> tuple[int, str] | None:
    match = re.fullmatch(r" *([+-]?[0-9]+)(?: +(.*))?", line or "", re.DOTALL)
    return (
        (int(match[1]), match[2] or "")
        if match and -(2**63) <= int(match[1]) < 2**63
        else None
    )


def word_counts(lines: Iterable[str | None]) -> Counter:
    return Counter(word for line in lines for word in words(line))


def pair_counts(lines: Iterable[str | None]) -> Counter:
    return Counter(pair for line in lines for pair in combinations(terms(line), 2))


def relative_frequencies(
    lines: Iterable[str | None],
) -> list[tuple[str, str, int, float]]:
    counts, totals = pair_counts(lines), Counter()
    for (w1, _), count in counts.items():
        totals[w1] += count
    return [(w1, w2, count, count / totals[w1]) for (w1, w2), count in counts.items()]


def postings(records: Records) -> list[tuple[str, int, int, int, float]]:
    """Return TF-IDF postings as ``(term, doc_id, tf, df, weight)`` tuples."""
    tf = Counter(
        (term, doc_id) for doc_id, text in records for term in index_terms(text)
    )
    df = Counter(term for _, text in records for term in set(index_terms(text)))
    return [
        (term, doc_id, n, df[term], n * math.log10(len(records) / df[term]))
        for (term, doc_id), n in tf.items()
    ]


def unit_matrix(records: Records) -> tuple[list[int], np.ndarray]:
    """Return the sorted ids of documents with a positive weight, and their L2-normalized TF-IDF vectors."""
    entries = [
        (doc_id, term, weight)
        for term, doc_id, _, _, weight in postings(records)
        if weight > 0
    ]
    doc_index = {
        doc_id: n
        for n, doc_id in enumerate(sorted({doc_id for doc_id, _, _ in entries}))
    }
    term_index = {term: n for n, term in enumerate({term for _, term, _ in entries})}
    matrix = np.zeros((len(doc_index), len(term_index)))
    for doc_id, term, weight in entries:
        matrix[doc_index[doc_id], term_index[term]] = weight
    return list(doc_index), matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def similar_pairs(records: Records, threshold: float) -> list[tuple[int, int, float]]:
    """Return all ordered pairs of distinct documents with cosine similarity of at least `threshold`."""
    ids, matrix = unit_matrix(records)
    cosines = matrix @ matrix.T
    return [
        (ids[a], ids[b], float(cosines[a, b]))
        for a, b in np.argwhere(cosines.round(9) >= threshold)
        if a != b
    ]
