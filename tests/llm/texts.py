"""Test data and helpers for the corpus tests. All text, including the malformed text, is synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "...",
    "solo",
    "Two words",
    "ÉCOLE école İx ΟΔΟΣ 中文 \U00010400 e\u0301",
    "no\xa0break\x85next\u2028line\x1cfile\x00nul",
    "x" * 5000,
]

# Column names that the operators use internally, for testing name collisions.
COLLIDING_COLUMNS = "rank text_hash stowed passages n_words items leads rows words _salt key a.b".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
