"""Spark session setup and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordersentry.functions.sql import alias_expressions

# The JVM does not JIT-compile methods above this size, which 70-column projections easily exceed.
WIDE_TABLE_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Beyond 128 groups, object hash aggregation falls back to sort-based aggregation and sorts twice.
# With it disabled, Spark sorts only once.
MANY_GROUPS_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled hash joins avoid sorting on string keys; Spark uses them only for small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **WIDE_TABLE_CONF,
    # Stages share most of their generated code, far more than the default cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; ``conf`` adds to or overrides them.

    The library also works on any other session: no result depends on these settings.
    """
    builder = SparkSession.builder.appName("ordersentry")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``conf`` entries that are not already set on the session."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, conf[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable], width: int = 8
) -> list:
    """Run independent Spark actions on up to ``width`` threads and return results in input order.

    This lets one job use executors that another leaves idle. Job groups and tags are inherited,
    so cancelling the caller cancels these jobs too. Pending jobs are cancelled after a failure.
    """
    jobs = list(jobs)
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(width) as pool:
        wrapped_jobs = map(inheritable_thread_target(spark), jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, width: int = 8
) -> list:
    """Apply ``func`` to each item using ``run_concurrently``."""
    return run_concurrently(
        spark, [lambda item=item: func(item) for item in items], width
    )


def observe_metrics(
    df: DataFrame, agg_exprs: dict[str, str]
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes ``agg_exprs`` in the next action, with no extra pass."""
    observation = Observation()
    return (
        df.observe(observation, *map(F.expr, alias_expressions(agg_exprs))),
        observation,
    )
