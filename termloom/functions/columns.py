"""Column expressions for token arrays, exact and deterministic arithmetic on large counts, and UTC dates."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 9
SECONDS_PER_DAY = 86_400


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`.

    An expression referenced inside the lambda of an array function is re-evaluated for every
    element. Binding it to a lambda variable avoids this.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def tokens_after(tokens: Column | str, pos: Column, limit: int | None = None) -> Column:
    """Return the tokens after the 0-based position `pos`, or only the next `limit` tokens if set."""
    return F.slice(tokens, pos + 2, F.size(tokens) if limit is None else limit)


def histogram(tokens: Column | str, key_field: str, count_field: str) -> Column:
    """Count each distinct token in an array, returning (`key_field`, `count_field`) structs in ascending token order.

    The array is sorted and run-length encoded: each count is the difference between consecutive run end indices.
    """

    def run_length_encode(sorted_tokens: Column) -> Column:
        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, run_index: Column) -> Column:
                length = end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
                return F.struct(
                    sorted_tokens[end].alias(key_field),
                    length.cast("long").alias(count_field),
                )

            return F.transform(run_ends, encode_run)

        ends = F.transform(
            sorted_tokens,
            lambda token, i: F.when(
                token == F.get(sorted_tokens, i + 1), None
            ).otherwise(i),
        )
        return bind(F.array_compact(ends), encode_runs)

    return bind(F.sort_array(tokens), run_length_encode)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of doubles."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def exact_product(*counts: Column) -> Column:
    """Return the product of `counts` as a 38-digit integer, since products of corpus totals overflow 64 bits."""
    return reduce(mul, (count.cast("decimal(19,0)") for count in counts))


def log_likelihood_ratio(cells: Iterable[tuple[Column, Column]]) -> Column:
    """Compute the G statistic of a contingency table from the (observed, expected) counts of its cells."""
    return 2 * sum(
        F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)
        for observed, expected in cells
    )


def score_sort_key(score: Column | str, decimals: int = SCORE_DECIMALS) -> Column:
    """Return a sort key for `score` rounded to `decimals`, so floating-point summation order cannot break ties."""
    return F.rint(_to_column(score) * 10.0**decimals)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows that match `condition`, returning 0 if there are none."""
    return F.zeroifnull(F.sum(F.when(condition, _to_column(value))))


def hash_bucket(n_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash `cols` to a deterministic bucket id from 0 to `n_buckets` - 1."""
    return F.pmod(F.xxhash64(*cols), F.lit(n_buckets)).cast("int")


def explode_range(count: Column) -> Column:
    """Generate one row for each integer from 0 to `count` - 1."""
    return F.explode(F.sequence(F.lit(0), count - 1))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of the UTC week containing a timestamp."""
    return F.trunc(utc_day(timestamp), "week")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
