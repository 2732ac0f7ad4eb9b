"""Small sample datasets for tests. All text, including the corrupt data, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.sources.tables import SCHEMAS

MONDAY = datetime(2024, 3, 4, tzinfo=UTC)

EDGE_CASE_LINES = [
    None,
    "",
    "   ",
    "...",
    "solo",
    "null null NULL",
    "Don't re-use a_b 50% x@y.z a+b `q` ^|=",
    "a\x0bb\xa0c\x0cd\te",
    "one\x85line\u2028still",
    "ΟΔΟΣ.Α ΟΔΟΣ Σ οδοσ",
    "İx ix Straße STRASSE e\u0301 é",
    "\U00010400x \U00010428x \uff41 中文 9lives (bee)",
    "* @ %%% \x01 a\x00b a",
    "\ufeffmark ka",
    "ka ka ka Ka KA",
    "x" * 3000,
    "." * 3000,
]

# Synthetic file contents with deliberately corrupted bytes.
UPLOADS = {
    "mixed.txt": b"\xef\xbb\xbfa b\r\nc\rd\n\ne\xff\n",
    "two marks": b"\xef\xbb\xbf\xef\xbb\xbfx\n\xef\xbb\xbfy",
    "only-a-mark": b"\xef\xbb\xbf",
    "mark-and-break": b"\xef\xbb\xbf\n",
    "empty": b"",
    "at 12:30": b"noon",
    "breaks": b"\n\r\r\n",
    "a+b 100%25 [1] #x=y": b"surrogate \xed\xa0\x80 cut \xf0\x9f\x98\nnul \x00 \xc2\x85 \xe2\x80\xa8",
    "_hidden": b"no",
    "_x=1": b"no",
    "_metadata": b"no",
    ".hidden": b"no",
}

_SYLLABLES = ["ka", "lo", "mi", "nu", "pe", "ra", "so", "tu", "vi", "ze"]
VOCABULARY = _SYLLABLES + [
    first + second for first in _SYLLABLES for second in _SYLLABLES
]


def timestamp_at(days: float = 0, **kwargs: float) -> datetime:
    return MONDAY + timedelta(days=days, **kwargs)


def prose(rng: random.Random, n_words: int) -> str:
    """Generate text of Zipf-distributed words, some capitalised or followed by punctuation."""
    words = rng.choices(
        VOCABULARY, [1 / rank for rank in range(1, len(VOCABULARY) + 1)], k=n_words
    )
    return " ".join(
        rng.choice([word] * 8 + [word.title(), f"{word},"]) for word in words
    )


def make_topic_text(rng: random.Random, topic: int, n_words: int) -> str:
    """Generate text mixing topic-specific words, named ``t<topic>w<n>``, with words shared by all topics."""
    return " ".join(
        (
            f"t{topic}w{rng.randrange(12)}"
            if rng.random() < 0.7
            else rng.choice(_SYLLABLES)
        )
        for _ in range(n_words)
    )


def edge_case_lines() -> list[tuple]:
    """Return ``corpus_lines`` rows with file skew, a footer, long lines, a term spike, late arrivals and duplicates."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_LINES,
        prose(rng, 700),
        "ka lo " * 400,
        *["sent from the quay"] * 12,
    ]
    texts += [prose(rng, rng.randrange(2, 14)) for _ in range(240)]
    texts += [f"link{n} link{n + 1}" for n in range(4)] * 3
    rng.shuffle(texts)
    rows = []
    for offset, text in enumerate(texts):
        event_time = timestamp_at(rng.uniform(0, 21))
        ingest_time = event_time + timedelta(hours=rng.choice([-1, 0.1, 0.1, 0.1, 80]))
        rows.append(
            (
                rng.choice([1, 1, 1, 2, 3, 4, 99]),
                offset,
                text,
                event_time if offset % 17 else None,
                ingest_time,
            )
        )
    rows += [
        (2, 1000 + n, "surge surge", timestamp_at(10, hours=n), timestamp_at(11))
        for n in range(4)
    ]
    return rows + rng.sample(rows, 15)


def edge_case_records() -> list[tuple]:
    """Return ``doc_records`` rows with a hot key, extreme ids, exact and near-duplicate texts, and duplicate rows."""
    rng = random.Random(2)
    rows = [(n, text) for n, text in enumerate(EDGE_CASE_LINES, start=100)]
    rows += [
        (n, prose(rng, 8) + rng.choice(["\n", "\r\n", "\r", "  "]) + prose(rng, 9))
        for n in range(1, 41)
    ]
    rows += [(0, prose(rng, 6)) for _ in range(20)]
    rows += [(doc_id + 200, f"{text} {prose(rng, 4)}") for doc_id, text in rows[20:28]]
    rows += [
        (doc_id, "the same old story")
        for doc_id in (-(2**63), -5, 300, 301, 302, 303, 2**40, 2**63 - 1)
    ]
    rows += [(doc_id, "the same old story told") for doc_id in (310, 311)]
    return rows + rng.sample(rows, 6)


def edge_case_document_lines() -> list[tuple]:
    """Return ``doc_lines`` rows covering valid and invalid id formats."""
    rng = random.Random(3)
    valid = [
        "007 ka lo",
        "7 KA",
        "+7 mi\tnu ",
        "  -2   lo  ",
        "3000000000 ka",
        "5",
        "5  ",
        f"{2**63 - 1} ze",
        "-0 pe",
    ]
    invalid = [
        "* ka",
        "@ ka",
        "d7 ka",
        "7.0 ka",
        "5\tka lo",
        "٧ ka",
        f"{2**63} ka",
        "id text",
        "\t",
        "+",
        "7\x85 ka",
    ]
    texts = [
        None,
        "",
        "  ",
        *valid,
        *invalid,
        *(f"{rng.randrange(20)} {prose(rng, 7)}" for _ in range(30)),
        "7 KA",
    ]
    return [
        (n, f"export-{n % 3}.txt", text, timestamp_at(n % 3))
        for n, text in enumerate(texts)
    ]


def edge_case_changes() -> list[tuple]:
    """Return ``doc_changes`` rows with late arrivals, tied timestamps, duplicates and invalid operations."""
    return [
        (1, 1, "put", "ka first", timestamp_at(1), timestamp_at(1)),
        (2, 1, "put", "ka second", timestamp_at(2), timestamp_at(2)),
        (2, 1, "put", "ka second", timestamp_at(2), timestamp_at(2)),
        (3, 2, "delete", "ignored", timestamp_at(3), timestamp_at(3)),
        (4, 0, "put", None, timestamp_at(4), timestamp_at(4)),
        (5, 3, "touch", "ignored", timestamp_at(5), timestamp_at(5)),
        (6, 4, "put", "tied early", timestamp_at(6), timestamp_at(6)),
        (7, 2, "put", "too late", timestamp_at(2), timestamp_at(8)),
        (8, 4, "put", "tied late", timestamp_at(6), timestamp_at(9)),
        (9, 900, "put", "brand new\nlo lo", timestamp_at(9), timestamp_at(9)),
        (10, 901, "delete", None, timestamp_at(9), timestamp_at(9)),
        (11, 5, "PUT", "ignored", timestamp_at(9), timestamp_at(9)),
        (12, 6, None, "ignored", timestamp_at(9), timestamp_at(9)),
        (13, 7, "delete", None, timestamp_at(10), timestamp_at(10)),
        (14, 7, "put", "back again", timestamp_at(15), timestamp_at(15)),
        (15, 1, "delete", None, timestamp_at(0), timestamp_at(16)),
    ]


def edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(4)
    searches = [
        None,
        "",
        " ",
        "ka",
        "KA  ka",
        "ka lo",
        "lo ka",
        "ka,",
        "ka nowhere",
        "old story",
        "ΟΔΟΣ",
        "mi ka lo",
    ]
    watch_terms = [
        None,
        "",
        " ka",
        "ka",
        "KA",
        "ka lo",
        "nowhere",
        "ΟΔΟΣ",
        "solo",
        "link0",
        "quay",
        "surge",
    ]
    texts = [
        *EDGE_CASE_LINES,
        "\n",
        "a\n\n",
        "\r\n\r",
        "a\r\nb\rc\nd",
        *(prose(rng, 30) for _ in range(9)),
    ]
    lang_texts = [(rng.choice(["aa", "AA", None]), text) for text in texts] + [
        ("one", "w w"),
        ("flat", "u v w u v w"),
    ]
    return {
        "corpus_lines": edge_case_lines(),
        "corpus_files": [
            (1, "a", "news"),
            (2, "a", "News"),
            (3, "b", None),
            (4, "c", "news"),
            (5, "d", "idle"),
        ],
        "raw_files": [*UPLOADS.items(), ("no content", None)],
        "doc_lines": edge_case_document_lines(),
        "doc_records": edge_case_records(),
        "doc_changes": edge_case_changes(),
        "doc_topics": [
            *enumerate("ba" * 14, start=1),
            (1, "b"),
            (2, "b"),
            (3, None),
            (35, None),
            (999, "c"),
        ],
        "documents": [(n, text, lang) for n, (lang, text) in enumerate(lang_texts)],
        "conversations": [
            (1, "ka KA unheard"),
            (1, "ka KA unheard"),
            (2, None),
            (3, "lo\r\nΟΔΟΣ"),
        ],
        "keyed_counts": [
            *[(1, "hot", 2**31 - 1)] * 3,
            *(
                (2, key, cnt)
                for key, cnt in [
                    ("Hot", 1),
                    ("", 2),
                    (None, 3),
                    ("void", None),
                    ("nil", 4),
                    ("nil", -4),
                ]
            ),
        ],
        "keyed_stripes": [
            *[(1, "hot", [("b", 2**31 - 1), ("a", 0), ("b", 1)])] * 2,
            (
                2,
                "hot",
                [None, (None, 1), ("c", None), ("\U00010428", 1), ("\uff41", -1)],
            ),
            (2, None, [("a", 1)]),
            (2, "bare", []),
            (2, "void", None),
            (2, "hollow", [("a", None)]),
        ],
        "saved_searches": list(enumerate(searches)),
        "watch_terms": list(enumerate(watch_terms)),
    }


def to_arrow(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(table_dir: Path, rows_by_table: Mapping[str, list[tuple]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow(rows_by_table.get(name, []), schema), table_dir / f"{name}.parquet"
        )
    return str(table_dir)


def read_rows(table_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{table_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
