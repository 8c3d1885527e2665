"""Small synthetic corpora for the tests."""

import random
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersentry.sources.storage import create_local_dataframe
from tests.support import get_sample_dir

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row shard size count host path words content hash found part archive site".split()


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = create_local_dataframe(spark, rows, schema).repartition(3)
    extra_cols = [
        name for name in [*CONFLICTING_COLUMNS, "a.b"] if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_cols))


def generate_text(
    seed, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


@cache
def sample_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_sample_dir(scale)}/{name}.parquet").to_pylist()


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
