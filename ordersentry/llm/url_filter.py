"""Allow or block pages by host and path rules, using a Bloom filter cascade.

Each rule is keyed by ``host + path``. A URL's candidate keys combine a suffix of its host with a
prefix of its path, and the candidate keys of all pages form the cascade's universe. The cascade is
exact on that universe, so rules are evaluated in one projection, without a join or a shuffle.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersentry.llm.bloom import Cascade
from ordersentry.llm.frames import ascii_lower, or_empty, stored
from ordersentry.llm.urls import url_host, url_path

ALLOW, BLOCK = "allow", "block"

# Larger rule sets are applied in batches, one per pass, so each cascade fits in a task's plan.
RULES_PER_PASS = 1_000_000

_RULE_MATCHES_TYPE = (
    "array<struct<length: int, depth: int, rule: string, blocks: boolean>>"
)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bits_per_key: int = 16
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` or null, and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's; a null or empty path matches every path. The longest rule
    takes precedence, with ties broken by the more specific host. A rule listed with both verdicts
    blocks. Rules with no host, an unknown verdict, or a path not starting with ``/`` are ignored.
    Unmatched pages get the ``default``, including those whose URL is null or has no ``://``.

    Returns one row per input row. Other columns are ignored, and either input may be empty.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    valid_rules = (
        rules.select(
            ascii_lower("host").alias("host"), or_empty("path").alias("path"), "verdict"
        )
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
        .filter("host <> '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')")
        .withColumn("key", F.concat("host", "path"))
    )
    matches = pages.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        F.array().cast(_RULE_MATCHES_TYPE).alias("fits"),
    )
    n_passes = math.ceil(valid_rules.count() / RULES_PER_PASS)
    for index in range(n_passes):
        rule_batch = valid_rules.filter(F.pmod(F.xxhash64("key"), n_passes) == index)
        matches = _add_rule_matches(
            stored(matches) if index else matches, rule_batch, bits_per_key
        )

    best = F.array_max("fits")
    resolved = matches.select(
        "page_id", "host", "path", F.explode(F.array(best)).alias("best")
    )
    verdict = F.when(F.col("best.blocks"), BLOCK).when(~F.col("best.blocks"), ALLOW)
    return resolved.select(
        "page_id",
        "host",
        "path",
        "best.rule",
        verdict.otherwise(default).alias("verdict"),
    )


def _add_rule_matches(
    pages: DataFrame, rules: DataFrame, bits_per_key: int
) -> DataFrame:
    keys = _candidate_keys(rules)
    universe = pages.select(F.explode(keys).alias("key"))
    rule_filter = Cascade.of(rules.select("key"), universe, bits_per_key)
    block_keys = rules.filter(F.col("verdict") == BLOCK).select("key")
    block_filter = Cascade.of(block_keys, rules.select("key"), bits_per_key)

    def build_match(key: Column) -> Column:
        return F.struct(
            F.length(key).alias("length"),
            F.length(F.substring_index(key, "/", 1)).alias("depth"),
            key.alias("rule"),
            block_filter.contains(key).alias("blocks"),
        )

    matches = F.transform(
        F.filter(keys, lambda key: rule_filter.contains(key)), build_match
    )
    return pages.withColumn("fits", F.concat("fits", matches))


def _candidate_keys(rules: DataFrame) -> Column:
    """Build a URL's lookup keys for each host label count and path length found in the rules."""
    depths, lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    hosts = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in sorted(depths)))
    )
    prefix_lengths = F.filter(
        F.lit(sorted(lengths)), lambda length: length <= F.length("path")
    )

    def build_host_keys(host: Column) -> Column:
        return F.transform(
            prefix_lengths, lambda length: F.concat(host, F.left("path", length))
        )

    return F.flatten(F.transform(hosts, build_host_keys))
