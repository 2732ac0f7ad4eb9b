"""Test the URL filter's range join against brute-force matching of every rule to every URL."""

import random
import re

import pytest
from pyspark.errors import PySparkException

from termloom.llm.url_filter import URL_RULES, apply_url_rules
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import with_colliding_columns


@pytest.fixture
def judge(frame):
    def apply_rules(urls, rules, **options):
        pages = with_colliding_columns(frame(urls, "page_id bigint, url string"))
        return apply_url_rules(
            pages, frame(rules, "host string, path string, verdict string"), **options
        ).drop("url")

    return apply_rules


def test_parses_urls_and_applies_matching_rule(judge):
    cases = [
        (
            "https://WWW.Example.COM/en/a?x=/y#z",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "block"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "block"),
        ("x\n://É.net/fr/\n://com/", "É.net", "/fr/\n://com/", "net/fr/", "block"),
        ("http://company/", "company", "/", None, "block"),
        ("example.com/en/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
        (
            "a://" + "w." * 20_000 + "net/es/",
            "w." * 20_000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
    ] * 2
    ids = [n % 5 or None for n in range(len(cases))]
    result_df = judge(
        [(n, case[0]) for n, case in zip(ids, cases)], URL_RULES, default="block"
    )
    assert_rows_equal(result_df, [(n, *case[1:]) for n, case in zip(ids, cases)])


def test_nested_rules_apply_across_partitions_and_batches(
    judge, many_partitions, tiny_transfers, either_join
):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/", k=rng.randint(0, 4)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ] + [("B", None, "block"), (None, "/", "block")]
    urls = (
        [random_host_and_path() for _ in range(400)]
        + [("b.a", "/x/")] * 200
        + [("a.b", "")]
    )

    def find_best_rule(host, path):
        valid_rules = [
            (domain.lower(), prefix or "", verdict)
            for domain, prefix, verdict in rules
            if domain
        ]
        matches = [
            rule
            for rule in valid_rules
            if re.search(rf"(^|\.){re.escape(rule[0])}$", host)
            and path.startswith(rule[1])
        ]
        ranked = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in matches
        ]
        return max(ranked, default=(None, "allow"))[-2:]

    result_df = judge(
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)], rules
    )
    assert_rows_equal(
        result_df,
        [
            (n, host, path, *find_best_rule(host, path))
            for n, (host, path) in enumerate(urls)
        ],
    )


def test_empty_tables(judge):
    assert_rows_equal(judge([(1, "a://b/c")], []), [(1, "b", "/c", None, "allow")])
    assert collect_rows(judge([], URL_RULES)) == []


def test_rejects_unknown_verdict(judge):
    with pytest.raises(PySparkException, match="allow or block"):
        judge([], [("com", "/", "deny")])
