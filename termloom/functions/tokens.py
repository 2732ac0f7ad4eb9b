"""Three tokenizers, each a column expression that splits text into an array of tokens.

They are not interchangeable. For ``Don't re-use, 50%`` they return:

=============  ================================  =========================
`words`        ``Don't`` ``re-use,`` ``50%``     word and letter counts
`terms`        ``don`` ``t`` ``re`` ``use``      co-occurrence statistics
               ``50%``
`index_terms`  ``don't`` ``re-use,`` ``50%``     TF-IDF and search
=============  ================================  =========================

Tokens are never empty, and null text produces an empty array.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Tokenizer = Callable[[Column | str], Column]

# Delimiter characters for each tokenizer.
WORD_DELIMITERS = " \t\n\r\f"
TERM_DELIMITERS = " *$&#/\t\n\f\"'\\,.:;?![](){}<>~-_"
INDEX_TERM_DELIMITERS = " \r\n"

# Matches a letter of any script in the Basic Multilingual Plane.
LETTER = r"[\p{L}&&[^\x{10000}-\x{10FFFF}]]"


def words(text: Column | str) -> Column:
    """Split text on whitespace, preserving case and punctuation."""
    return _split_at_spaces(_replace_delimiters(text, WORD_DELIMITERS))


def terms(text: Column | str) -> Column:
    """Lowercase text and split it on whitespace and punctuation."""
    return _split_at_spaces(F.lower(_replace_delimiters(text, TERM_DELIMITERS)))


def index_terms(text: Column | str) -> Column:
    """Lowercase text and split it on spaces and line breaks; tabs and punctuation remain part of the token."""
    return _split_at_spaces(F.lower(_replace_delimiters(text, INDEX_TERM_DELIMITERS)))


def initial_letter(word: Column | str) -> Column:
    """Return the lowercased first character of a word, or null if it is not a letter."""
    # Lowercasing can expand one character into two, so take the first character again afterwards.
    initial = F.substring(F.lower(F.substring(word, 1, 1)), 1, 1)
    return F.when(initial.rlike(LETTER), initial)


def _replace_delimiters(text: Column | str, delimiters: str) -> Column:
    """Replace every delimiter with a space.

    Case mapping context never crosses a space, so lowercasing the whole result is equivalent to
    lowercasing each token, even for the Greek final sigma. This lets the tokenizers avoid
    per-element lambdas, which Spark's code generation does not support.
    """
    escaped_delimiters = "".join(
        f"\\x{ord(char):02x}" for char in delimiters if char != " "
    )
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{escaped_delimiters}]", " ")


def _split_at_spaces(text: Column) -> Column:
    return F.array_remove(F.split(text, " "), "")
