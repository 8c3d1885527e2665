"""Score document quality with hierarchical empirical Bayes.

A text classifier scores each document, and that score is combined with a site prior estimated from
the corpus. Host rates are shrunk toward the global rate and path rates toward their host's rate,
with the amount of shrinkage set by the between-group variance. Sites with few documents therefore
stay near the prior, while a large site's rate can decide a borderline document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersentry.llm.frames import skew_join_groups, stored
from ordersentry.llm.text_classifier import TextClassifier, fit_classifier
from ordersentry.llm.urls import url_host, url_section
from ordersentry.sources.storage import scratch_scope

LABELS = ("quality", "toxic")

# Prior strength is a pseudo-count of documents, bounded between 1 and this value.
_MAX_PRIOR_STRENGTH = 1e6
_RATE_EPSILON = 1e-6


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, seed: int = 0
) -> TextClassifier:
    """Fit ``quality`` and ``toxic`` on a seeded sample of at most ``max_examples`` documents.

    ``labels`` has ``doc_id`` and the two labels, each 0, 1 or null for unknown. Labels of
    duplicate ids are averaged. With no training examples, the model predicts 0.5 for every text.
    """
    ids = docs.select("doc_id").distinct()
    avg_labels = labels.groupBy("doc_id").agg(
        *(F.avg(label).alias(label) for label in LABELS)
    )
    sample_hash = F.xxhash64("doc_id", F.lit(seed))
    with scratch_scope():
        sample = stored(
            avg_labels.join(ids, "doc_id")
            .orderBy(sample_hash, "doc_id")
            .limit(max_examples)
        )
        texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        examples = texts.groupBy("doc_id", *LABELS).agg(F.min("text").alias("text"))
        return fit_classifier(examples, LABELS)


def score_quality(
    docs: DataFrame,
    model: TextClassifier,
    host: Column | None = None,
    path: Column | None = None,
) -> DataFrame:
    """Score each document for quality and toxicity.

    Returns one row per input row: ``doc_id``, ``host``, ``path``, probabilities, ``is_toxic`` and
    ``keep``. ``host`` and ``path`` default to the host and first directory of the ``url`` column.
    Each label has three columns, suffixed ``_text`` (the classifier's probability), ``_prior`` (the
    expected rate given the site's other documents) and ``_score`` (the posterior). A document is
    kept if its quality score is at least 0.5 and its toxicity score is at most 0.5.

    Null text is treated as empty, and blank text is never kept. Null hosts and paths are treated
    as regular sites. Duplicate rows count separately, and texts are never truncated. Other columns
    are ignored, and empty input returns no rows.
    """
    host = url_host("url") if host is None else host
    path = url_section("url") if path is None else path
    predictions = stored(
        docs.select(
            "doc_id",
            F.struct(host.alias("host"), path.alias("path")).alias("site"),
            F.expr(r"(text RLIKE r'\S') IS TRUE").alias("has_text"),
            model.log_odds(F.col("text")).alias("odds"),
        )
    ).withColumns(
        {f"{label}_text": _sigmoid(F.col(f"odds.{label}")) for label in LABELS}
    )

    metrics = {"n": F.lit(1)} | {label: F.col(f"{label}_text") for label in LABELS}
    path_sums = (F.sum(value).alias(f"path_{name}") for name, value in metrics.items())
    path_stats = stored(predictions.groupBy("site").agg(*path_sums))
    path_stats = path_stats.withColumn("home", F.struct("site.host"))
    host_sums = (F.sum(f"path_{name}").alias(f"host_{name}") for name in metrics)
    host_stats = stored(path_stats.groupBy("home").agg(*host_sums))
    site_stats = stored(
        skew_join_groups(path_stats, host_stats, "home", "host_n", "site")
    )
    scored = skew_join_groups(predictions, site_stats, "site", "path_n", "doc_id")

    score_cols = {}
    for label in LABELS:
        global_rate = host_stats.agg(F.sum(f"host_{label}") / F.sum("host_n")).first()[
            0
        ]
        base_rate = _clip_rate(F.lit(global_rate).cast("double"))
        host_strength = _prior_strength(host_stats, "host", label, base_rate)
        # Leave each path out of its host's rate so that it does not leak into its own prior.
        sibling_rate = _smoothed_rate(
            "host",
            label,
            base_rate,
            host_strength,
            F.col(f"path_{label}"),
            F.col("path_n"),
        )
        path_strength = _prior_strength(
            site_stats.filter("host_n > path_n"), "path", label, sibling_rate
        )

        prob = F.col(f"{label}_text")
        host_rate = _smoothed_rate(
            "host", label, base_rate, host_strength, prob, F.lit(1)
        )
        prior = _smoothed_rate("path", label, host_rate, path_strength, prob, F.lit(1))
        posterior = _sigmoid(F.col(f"odds.{label}") - _logit(base_rate) + _logit(prior))
        score_cols |= {
            f"{label}_text": prob,
            f"{label}_prior": prior,
            f"{label}_score": posterior,
        }

    return scored.withColumns(score_cols).selectExpr(
        "doc_id",
        "site.*",
        *score_cols,
        "toxic_score > 0.5 AS is_toxic",
        "has_text AND quality_score >= 0.5 AND toxic_score <= 0.5 AS keep",
    )


def _smoothed_rate(
    level: str,
    label: str,
    mean: Column,
    strength: float,
    excluded_sum: Column,
    excluded_n: Column,
) -> Column:
    """Return a group's rate shrunk toward ``mean``, leaving out the excluded documents."""
    total = F.col(f"{level}_{label}") - excluded_sum
    count = F.col(f"{level}_n") - excluded_n
    return _clip_rate((total + strength * mean) / (count + strength))


def _prior_strength(
    group_stats: DataFrame, level: str, label: str, mean: Column
) -> float:
    """Estimate the prior's pseudo-count using the beta-binomial method of moments.

    With intraclass correlation ``rho``, a group's expected squared z-score is ``1 + (n - 1) rho``,
    and the strength is ``1 / rho - 1``.
    """
    n = F.col(f"{level}_n")
    z_squared = (F.col(f"{level}_{label}") - n * mean) ** 2 / (n * mean * (1 - mean))
    rho = (
        group_stats.filter(n > 1).agg(F.sum(z_squared - 1) / F.sum(n - 1)).first()[0]
        or 0.0
    )
    return max(1 / max(rho, 1 / _MAX_PRIOR_STRENGTH) - 1, 1.0)


def _clip_rate(rate: Column) -> Column:
    return F.least(F.greatest(rate, F.lit(_RATE_EPSILON)), F.lit(1 - _RATE_EPSILON))


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
