"""Queries that run the corpus operators with their production settings.

Each takes a Spark session and a directory containing the ``documents``, ``pages``, ``benchmark``
and ``labels`` Parquet tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersentry.llm.decontamination import find_contamination
from ordersentry.llm.exact_dedup import find_exact_duplicates
from ordersentry.llm.html_extraction import extract_main_text
from ordersentry.llm.jaccard_join import cluster_near_duplicates
from ordersentry.llm.language_id import fit_language_model, identify_languages
from ordersentry.llm.mixing import plan_mix
from ordersentry.llm.quality import fit_quality_model, score_quality
from ordersentry.llm.substring_dedup import remove_duplicate_substrings
from ordersentry.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from ordersentry.llm.warc import read_warc, resolve_revisits, write_warc
from ordersentry.sources.storage import (
    create_local_dataframe,
    read_table,
    create_scratch_dir,
)

# Each rule is (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
# Cycle weights 3, 1, 2 over the sources, target 150% of the corpus, and cap each at two epochs.
MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and toxicity, and flag whether to keep it.

    Documents have no URL, so the source is used as the host and the language as the path, since
    sites keep each language in a separate directory.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model, host=F.col("source"), path=F.col("lang"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL. Unmatched pages are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 10-grams shared with benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def identical_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of exact duplicate documents, keeping the largest id in each."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates 50-byte substrings from a smaller ``doc_id``."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to a shared scratch directory and return the records read back."""
    warc_dir = create_scratch_dir(spark)
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = resolve_revisits(read_warc(spark, warc_dir))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "damage",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))
