"""Tests for URL rule matching with Bloom filter cascades, using synthetic hosts."""

import random

from pyspark.sql import functions as F
from ordersentry.llm import queries
from ordersentry.llm.bloom import Cascade
from ordersentry.llm.url_filter import apply_url_rules
from tests.llm.corpora import sort_rows, table

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def test_cascade_of_undersized_filters_is_exact_on_key_universe(spark):
    universe = spark.range(20_000).select(F.col("id").alias("key"))
    cascade = Cascade.of(universe.filter("key % 50 = 0"), universe, bits_per_key=5)
    assert len(cascade.levels) > 3
    assert (
        universe.filter(
            cascade.contains(F.col("key")) != F.expr("key % 50 = 0")
        ).count()
        == 0
    )


def test_handles_edge_case_urls(spark):
    cases = {
        "HTTP://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "https://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.com/de/?u=http://org/": ("É.com", "/de/", "com/de/", "block"),
        "://"
        + "a." * 50_000
        + "com/fr/": ("a." * 50_000 + "com", "/fr/", "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = table(spark, [(None, url) for url in cases] * 2, PAGES_SCHEMA)
    ignored_rules = [("block", None, "/"), (None, "org", "/ES/"), ("block", "", "")]
    ignored_rules += [("block", "o", "rg/")]
    actual_df = apply_url_rules(
        pages, table(spark, [*queries.URL_RULES, *ignored_rules], RULES_SCHEMA)
    )
    assert sort_rows(actual_df.drop("page_id").collect()) == sort_rows(
        [*cases.values()] * 2
    )


def test_many_rules_in_multiple_passes_match_brute_force(spark, spread_out):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices("abcdefgh", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xyz", k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    pages = [generate_host_and_path() for _ in range(1000)]

    def match_longest_rule(host, path):
        matches = [
            (len(h + p), len(h), v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return (max(matches)[3], max(matches)[2]) if matches else (None, "block")

    urls = table(
        spark, [(i, f"https://{h}{p}") for i, (h, p) in enumerate(pages)], PAGES_SCHEMA
    )
    actual_df = apply_url_rules(
        urls, table(spark, rules, RULES_SCHEMA), default="block", bits_per_key=8
    )
    expected = [(i, *page, *match_longest_rule(*page)) for i, page in enumerate(pages)]
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_handles_empty_inputs(spark):
    assert (
        apply_url_rules(
            table(spark, [], PAGES_SCHEMA),
            table(spark, queries.URL_RULES, RULES_SCHEMA),
        ).count()
        == 0
    )
    actual_df = apply_url_rules(
        table(spark, [(1, "a://b/c")], PAGES_SCHEMA), table(spark, [], RULES_SCHEMA)
    )
    assert sort_rows(actual_df.collect()) == [(1, "b", "/c", None, "allow")]
