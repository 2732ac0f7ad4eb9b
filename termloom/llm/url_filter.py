"""
Allow or block URLs by host and path rules, using a sort-merge range join.

With its labels reversed, a domain is a prefix of all its subdomains, and strings that share a prefix form an
interval in sort order. These intervals are either nested or disjoint. Once URLs and rules are sorted together, a
single sweep with a stack of open intervals finds the rules matching each URL. The first sweep matches hosts and the
second matches paths. Neither the rules nor the URLs of a single host need to fit in one task.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.batches import map_slices_stateful, map_partition_slices, to_python
from termloom.plans.sized import Sized, checkpoint

ALLOW, BLOCK = "allow", "block"

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def url_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply `URL_RULES` to every page's URL, allowing URLs that match no rule."""
    pages = spark.read.parquet(f"{table_dir}/pages.parquet")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(pages, rules).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}), urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, urls.host, urls.path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if missing."""
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if missing."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``[page_id, url, host, path, rule, verdict]`` for each row of `pages`.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule (host plus
    path) takes precedence, with ties broken by the longer host. Conflicting verdicts for one rule resolve to block.
    If no rule matches, e.g. the URL is null or lacks ``://``, the rule is null and the verdict is `default`. Null and
    duplicate ids are passed through. URLs are never truncated. Other columns are ignored regardless of name.
    Empty input returns no rows, and with no rules every page gets the `default`.

    :param rules: ``[host, path, verdict]``. A null path is treated as empty. Rules without a host are ignored, and a
        verdict other than `ALLOW` or `BLOCK` raises an error.
    """
    url = F.make_valid_utf8("url")
    parsed = pages.select(
        "page_id", "url", url_host(url).alias("host"), url_path(url).alias("path")
    )
    urls = checkpoint(parsed.withColumn("row", F.monotonically_increasing_id())).frame
    path_rules = _normalize_rules(rules)
    rule_domains = path_rules.derive(
        path_rules.frame.select("domain", "domain").toDF("key", "tag").distinct()
    )

    host_keys = urls.select(_domain_key(F.col("host")).alias("key"), "row", "path")
    domain_matches = _range_join(host_keys, rule_domains).withColumnRenamed(
        "tag", "domain"
    )
    path_keys = domain_matches.select(
        _path_key(F.col("domain"), F.col("path")).alias("key"), "row", "domain"
    )
    rule_matches = _range_join(
        checkpoint(path_keys).frame, path_rules.select("key", "tag")
    )

    precedence = F.struct(
        F.length("prefix"), F.length("domain"), "domain", "prefix", "tag"
    )
    best_matches = (
        rule_matches.groupBy("row")
        .agg(F.max(precedence).alias("best"))
        .select("row", "best.domain", "best.prefix", "best.tag")
    )
    rule_host = F.right("host", F.length("domain") - 1)
    rule_path = F.substr("prefix", F.length("domain") + 2)
    verdict_columns = [
        F.concat(rule_host, rule_path).alias("rule"),
        F.coalesce("tag", F.lit(default)).alias("verdict"),
    ]
    return urls.join(best_matches.hint("merge"), "row", "left").select(
        *parsed.columns, *verdict_columns
    )


def _normalize_rules(rules: DataFrame) -> Sized:
    """Validate and deduplicate the rules into ``[domain, key, tag]``, where ``tag`` is the verdict."""
    domain = _domain_key(_lower_ascii(F.make_valid_utf8("host")))
    key = _path_key(domain, F.coalesce(F.make_valid_utf8("path"), F.lit("")))
    verdict_error = F.raise_error(F.lit(f"a rule's verdict must be {ALLOW} or {BLOCK}"))
    is_block = F.when(
        F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict") == BLOCK
    ).otherwise(verdict_error)
    grouped = rules.where(F.col("host") != "").groupBy(
        domain.alias("domain"), key.alias("key")
    )
    return checkpoint(
        grouped.agg(F.when(F.bool_or(is_block), BLOCK).otherwise(ALLOW).alias("tag"))
    )


def _range_join(points: DataFrame, prefixes: Sized) -> DataFrame:
    """Join each row of `points` to every distinct ``[key, tag]`` in `prefixes` whose key is a prefix of its ``key``.

    Returns the other columns of `points`, followed by ``[prefix, tag]``. The ``row`` column must be unique per key;
    including it in the sort order lets a hot key spread across partitions.
    """
    passthrough_columns = [name for name in points.columns if name != "key"]
    # Prefixes have a null `row`, so they sort before points with the same key.
    combined = points.unionByName(prefixes.frame, allowMissingColumns=True)
    sorted_df = checkpoint(combined.orderBy("key", "row")).frame
    open_at_starts = points.sparkSession.sparkContext.broadcast(
        _open_intervals_at_partition_starts(sorted_df, prefixes)
    )
    schema = "around array<struct<prefix: string, tag: string>>"
    matched = map_slices_stateful(
        sorted_df,
        lambda: _IntervalSweep(open_at_starts.value),
        schema,
        keep=passthrough_columns,
    )
    return matched.select(*passthrough_columns, F.inline("around"))


def _open_intervals_at_partition_starts(
    sorted_df: DataFrame, prefixes: Sized
) -> dict[str, str]:
    """Collect the intervals open at the start of each partition. The length of its first key bounds their number."""

    def emit_first_key_prefixes(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for index, batch in enumerate(slices):
            if index == 0:
                first_key = batch["key"][0].as_py()
                yield [
                    [
                        first_key[:length]
                        for length in range(min(len(first_key), max_prefix_length) + 1)
                    ]
                ]

    max_prefix_length = prefixes.frame.agg(F.max(F.length("key"))).first()[0] or 0
    candidates = checkpoint(
        map_partition_slices(
            sorted_df.select("key"), emit_first_key_prefixes, "key string"
        )
    )
    return dict(prefixes.frame.join(candidates.hinted, "key", "left_semi").collect())


class _IntervalSweep:
    """Scans one sorted partition, keeping the open intervals on a stack with the innermost on top."""

    def __init__(self, open_at_starts: Mapping[str, str]):
        self.open_at_starts = open_at_starts
        self.stack: list[tuple[str, str]] | None = None

    def __call__(self, rows: pa.RecordBatch) -> list[list]:
        entries = list(zip(to_python(rows["key"]), to_python(rows["tag"])))
        if self.stack is None:
            candidates = self.open_at_starts.items() - {entries[0]}
            self.stack = sorted(
                entry for entry in candidates if entries[0][0].startswith(entry[0])
            )
        matches = []
        for key, tag in entries:
            while self.stack and not key.startswith(self.stack[-1][0]):
                self.stack.pop()
            if tag is not None:
                self.stack.append((key, tag))
            matches.append(self.stack.copy() if tag is None else [])
        return [matches]


def _domain_key(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``. The last dot keeps ``com.`` from being a prefix of ``company.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(domain: Column, path: Column) -> Column:
    """Join domain and path with a slash. Hosts contain no slashes, so a domain's keys never overlap a subdomain's."""
    return F.concat(domain, F.lit("/"), path)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
