"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the Spark session, the previous stage's output and the table directory, and
returns documents with the same columns. See each operator's docstring for how it handles null
text, duplicate rows and other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from ordersentry.llm.decontamination import drop_contaminated
from ordersentry.llm.exact_dedup import drop_exact_duplicates
from ordersentry.llm.frames import materialise_result
from ordersentry.llm.jaccard_join import drop_near_duplicates
from ordersentry.llm.language_id import fit_language_model, filter_languages
from ordersentry.llm.mixing import mix_sources
from ordersentry.llm.queries import MIX_CONFIG
from ordersentry.sources.storage import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their text in one of the languages found in ``lang``."""
    return filter_languages(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    return mix_sources(docs, **MIX_CONFIG)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table, with one row per sampled copy.

    Each stage's output is written to the shared directory as Parquet, read back by the next
    stage, and deleted once that stage has written its own output.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (_, stage) = stages
        return materialise_result(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)
