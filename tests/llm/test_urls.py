"""Tests for URL rule matching against a brute-force reference."""

import itertools
import random

import duckdb

from tenderlens.llm import queries
from tenderlens.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, create_rule_table
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, create_df, to_sorted_tuples


def pages(spark, rows):
    return with_clashing_columns(create_df(spark, "page_id long, url string", rows))


def test_url_parsing_and_rule_precedence(spark):
    long_host = "a." * 5000 + "example.org"
    expected = {
        "HTTP://WWW.Example.ORG/es/x?q#f": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "x://É.com/de/\n://b.net": ("É.com", "/de/\n://b.net", "com/de/", BLOCK),
        f"http://{long_host}/es/{long_host}": (
            long_host,
            f"/es/{long_host}",
            "example.org/es/",
            BLOCK,
        ),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [*enumerate(expected), (None, ""), (None, "")]
    classified_df = classify_urls(
        pages(spark, rows), create_rule_table(spark, queries.URL_RULES)
    )
    assert_same_rows(
        to_sorted_tuples(classified_df),
        [(page_id, *expected[url]) for page_id, url in rows],
    )


def test_hash_prefix_collisions_do_not_affect_results(skew_spark):
    rng = random.Random(3)
    hosts = [
        ".".join(labels)
        for count in (1, 2, 3)
        for labels in itertools.product("abc", repeat=count)
    ]
    paths = [
        "/" + "".join(chars)
        for size in range(4)
        for chars in itertools.product("x/", repeat=size)
    ]
    sites = list(itertools.product(hosts, ["", *paths]))
    rules = [
        UrlRule(*site, rng.choice([ALLOW, BLOCK])) for site in rng.choices(sites, k=150)
    ]

    def classify_brute_force(host, path):
        matches = [
            (
                len(rule.host + rule.path),
                rule.verdict,
                len(rule.host),
                rule.host + rule.path,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return (max(matches)[3], max(matches)[1]) if matches else (None, BLOCK)

    rules_df = create_rule_table(
        skew_spark, [*rules, UrlRule(None, "/", ALLOW), UrlRule("a", "/xxx", None)]
    )
    pages_df = pages(
        skew_spark, enumerate(f"http://{host}{path}" for host, path in sites)
    )
    classified_df = classify_urls(pages_df, rules_df, default=BLOCK, prefix_bytes=1)
    assert_same_rows(
        to_sorted_tuples(classified_df),
        [(i, *site, *classify_brute_force(*site)) for i, site in enumerate(sites)],
    )


def test_handles_empty_pages_and_empty_rules(spark):
    assert classify_urls(
        pages(spark, []), create_rule_table(spark, queries.URL_RULES)
    ).isEmpty()
    classified_df = classify_urls(
        pages(spark, [(1, "http://a.org/")]), create_rule_table(spark, [])
    )
    assert to_sorted_tuples(classified_df) == [(1, "a.org", "/", None, ALLOW)]


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.URL_VERDICTS_SQL).fetchall()
    assert_same_rows(
        to_sorted_tuples(queries.url_verdicts(spark, sample_dir)), expected
    )
