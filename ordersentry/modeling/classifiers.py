"""Parallel training and scoring for the benchmark classifiers.

Learners make thousands of passes over the data, so they train on a stratified sample of at most
``Settings.max_fit_rows``. Each fit, or batch of a forest's trees, is one Spark task on that sample,
so a whole hyperparameter search or cross-validation runs as a single job. Scoring covers all rows.

Tasks read samples from shared storage, and the driver holds models only in compressed form.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersentry.columns import ORDER_ID, TARGET
from ordersentry.functions.sql import literal_at, lookup, union_all
from ordersentry.kernels import learners
from ordersentry.kernels.arrays import (
    bundle_archives,
    rows_per_batch,
    to_bytes,
    to_list_array,
    vector_matrix,
)
from ordersentry.kernels.learners import Sample, TreeParams
from ordersentry.kernels.models import (
    DecisionPaths,
    LinearTerms,
    build_scorer,
    sigmoid,
    load_model_parts,
    load_model_terms,
)
from ordersentry.modeling.preprocessing import features_as_struct
from ordersentry.operators.sampling import (
    ClassCounts,
    count_classes,
    compute_sample_quotas,
)
from ordersentry.settings import Settings
from ordersentry.sources.storage import materialize, scratch_scope

_TREES_PER_TASK = 25
_SCORING_BATCH_ROWS = 4096
_SCORING_BATCH_CELLS = 1 << 19


@dataclass(frozen=True, eq=False)
class Model:
    """A fitted classifier that outputs the log-odds or probability of the positive class."""

    stored: bytes
    in_log_odds: bool = True

    @property
    def terms(self) -> LinearTerms | DecisionPaths:
        """The full model as arrays. These are large for forests; ``parts`` uses far less memory."""
        return load_model_terms(self.stored)

    def parts(self) -> Iterator[LinearTerms | DecisionPaths]:
        """Deserialise the model one part at a time. The parts' outputs sum to the model output."""
        return load_model_parts(self.stored)

    @cached_property
    def shipped(self) -> Broadcast:
        """A broadcast of ``stored``. The sample size limit also bounds a forest's node count."""
        return SparkSession.active().sparkContext.broadcast(self.stored)


@dataclass(frozen=True)
class StoredSample:
    """A single-row scratch table holding a compressed ``sample``."""

    table: DataFrame

    @property
    def value(self) -> Sample:
        """The sample, collected to the driver for inspection. Training reads the table instead."""
        return Sample.from_bytes(self.table.first()["sample"])


@dataclass(frozen=True)
class TrainingSet:
    """A materialised training sample with the lifetime of a scratch table."""

    spark: SparkSession
    sample: StoredSample

    @classmethod
    def of(
        cls,
        df: DataFrame,
        counts: ClassCounts | None = None,
        settings: Settings = Settings(),
    ) -> "TrainingSet":
        """Build a stratified sample of up to ``max_fit_rows``, sorted by a seeded order id hash.

        The sample, and therefore the model, does not depend on row order or partitioning.
        """
        counts = counts or count_classes(df, TARGET)
        if not sum(counts.values()):
            raise ValueError("There are no training rows")
        sample_hash = F.xxhash64(F.lit(f"fit/{settings.seed}"), ORDER_ID).alias("draw")
        sample_df = df.select(
            sample_hash, ORDER_ID, TARGET, features_as_struct(df).alias("vector")
        )
        quotas = compute_sample_quotas(counts, settings.max_fit_rows)
        if quotas != dict(counts):
            sample_df = _filter_lowest_draws(sample_df, counts, quotas)
            sample_df = union_all(
                sample_df.filter(f"{TARGET} = {label}")
                .orderBy("draw", ORDER_ID)
                .limit(quota)
                for label, quota in quotas.items()
            )

        def serialise_sample(batches):
            sort_keys = [("draw", "ascending"), (ORDER_ID, "ascending")]
            table = pa.Table.from_batches(list(batches)).sort_by(sort_keys)
            yield pa.record_batch(
                {"sample": [to_bytes(Sample.of(table[TARGET], table["vector"]))]}
            )

        serialised_df = sample_df.repartition(1).mapInArrow(
            serialise_sample, "sample binary"
        )
        return cls(df.sparkSession, StoredSample(materialize(serialised_df)))


def _filter_lowest_draws(
    df: DataFrame, counts: ClassCounts, quotas: ClassCounts
) -> DataFrame:
    """Prefilter to a usually small superset of each class's ``quotas`` lowest ``draw`` hashes.

    The hashes are uniformly distributed, so a cutoff can be estimated from each quota. Only rows up
    to the cutoff are encoded and ranked, regardless of input size. Falls back to all rows if any
    class is short of its quota.
    """

    def hash_cutoff(label: int) -> str:
        fraction = (quotas[label] + 8 * math.sqrt(quotas[label]) + 32) / max(
            counts[label], 1
        )
        return f"{min(int(fraction * 2**64), 2**64 - 1) - 2**63}L"

    subset = df.filter(
        f"draw <= {lookup(TARGET, {label: hash_cutoff(label) for label in quotas})}"
    )
    # Materialise to avoid a separate full scan for the count and for ranking each class.
    subset = materialize(subset)
    subset_counts = count_classes(subset, TARGET)
    return (
        subset if all(subset_counts[label] >= quotas[label] for label in quotas) else df
    )


@dataclass(frozen=True)
class LogisticRegressionConfig:
    """Minimises the class-balanced log loss plus half the sum of squared coefficients.

    Training converges once no component of the objective's gradient exceeds ``tolerance``.
    """

    max_iterations: int = 1000
    tolerance: float = 1e-6

    def tasks(self, seed: int) -> list[Callable]:
        return [partial(learners.fit_logistic, **asdict(self))]


@dataclass(frozen=True)
class RandomForestConfig:
    """A class-balanced random forest with unlimited tree depth."""

    tree_count: int = 300
    min_leaf_rows: int = 5

    def tasks(self, seed: int) -> list[Callable]:
        tree_params = TreeParams(max_depth=None, min_leaf_rows=self.min_leaf_rows)
        fit_fn = partial(
            learners.fit_forest, tree_count=self.tree_count, limits=tree_params
        )
        seeds = [(seed, tree) for tree in range(self.tree_count)]
        starts = range(0, self.tree_count, _TREES_PER_TASK)
        return [
            partial(fit_fn, seeds=seeds[start : start + _TREES_PER_TASK])
            for start in starts
        ]


@dataclass(frozen=True)
class GradientBoostingConfig:
    """Gradient-boosted trees. A ``problem_weight`` of None balances the classes.

    A leaf's weight is the sum of its rows' Hessians; the L1 and L2 penalties shrink its value.
    """

    tree_count: int
    max_depth: int
    learning_rate: float
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    min_leaf_weight: int = 0
    l1_penalty: float = 0.0
    l2_penalty: float = 1.0
    problem_weight: float | None = None

    def tasks(self, seed: int) -> list[Callable]:
        params = asdict(self)
        tree_params = TreeParams(*(params.pop(name) for name in TreeParams._fields))
        return [partial(learners.fit_boosted, seed=seed, limits=tree_params, **params)]


ClassifierConfig = (
    LogisticRegressionConfig | RandomForestConfig | GradientBoostingConfig
)

BOOSTED_PRESETS = {
    "gradient_boosting": GradientBoostingConfig(100, 3, 0.1, problem_weight=1.0),
    "boosted_weighted": GradientBoostingConfig(
        400,
        4,
        0.05,
        row_share=0.8,
        feature_share=0.8,
        min_leaf_weight=10,
        problem_weight=7.0,
    ),
    "boosted_big_leaves": GradientBoostingConfig(200, 5, 0.03, min_leaf_rows=50),
    "boosted_regularized": GradientBoostingConfig(
        300, 5, 0.03, feature_share=0.3, l2_penalty=10.0
    ),
}
CLASSIFIERS: dict[str, ClassifierConfig] = {
    "logistic_regression": LogisticRegressionConfig(),
    "random_forest": RandomForestConfig(),
    **BOOSTED_PRESETS,
}


def fit_classifier_batch(
    fit_specs: Sequence[tuple[ClassifierConfig, TrainingSet]], seed: int
) -> list[Model]:
    """Fit each classifier on its training set in a single Spark job."""
    tasks = [
        (model_idx, task, train.sample)
        for model_idx, (classifier, train) in enumerate(fit_specs)
        for task in classifier.tasks(seed % 2**64)
    ]
    fit_fns = [task for _, task, _ in tasks]

    def run_fit_tasks(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            terms = fit_fns[row["task"]](Sample.from_bytes(row["sample"]))
            yield pa.record_batch({"task": [row["task"]], "terms": [to_bytes(terms)]})

    # The slow boosting fits are listed last, so schedule in reverse to avoid stragglers.
    inputs = union_all(
        sample.table.selectExpr(f"{task_idx}L AS task", "sample")
        for task_idx, (_, _, sample) in reversed(list(enumerate(tasks)))
    )
    parts = {model_idx: [] for model_idx in range(len(fit_specs))}
    with scratch_scope():
        results = materialize(
            inputs.mapInArrow(run_fit_tasks, "task long, terms binary")
        )
        for task_idx, part_bytes in results.toLocalIterator():
            parts[tasks[task_idx][0]].append((task_idx, part_bytes))
    return [
        Model(
            bundle_archives([part for _, part in sorted(parts.pop(model_idx))]),
            not isinstance(config, RandomForestConfig),
        )
        for model_idx, (config, _) in enumerate(fit_specs)
    ]


def fit(classifier: ClassifierConfig, train: TrainingSet, seed: int) -> Model:
    """Fit one classifier."""
    return fit_classifier_batch([(classifier, train)], seed)[0]


def fit_classifiers(
    classifiers: Mapping[str, ClassifierConfig], train: TrainingSet, seed: int
) -> dict[str, Model]:
    """Fit the classifiers in parallel on the same training set."""
    return dict(
        zip(
            classifiers,
            fit_classifier_batch(
                [(config, train) for config in classifiers.values()], seed
            ),
        )
    )


def predict_probabilities(df: DataFrame, models: Sequence[Model]) -> Column:
    """Return an array column of each model's positive-class probability for ``features``."""
    broadcasts = [(model.shipped, model.in_log_odds) for model in models]

    @F.arrow_udf("array<double>")
    def score_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorers = [
            (build_scorer(load_model_terms(bc.value)), is_logit)
            for bc, is_logit in broadcasts
        ]

        def score(features: np.ndarray) -> np.ndarray:
            outputs = (
                (scorer.output(features), is_logit) for scorer, is_logit in scorers
            )
            return np.column_stack(
                [sigmoid(o) if is_logit else o.clip(0, 1) for o, is_logit in outputs]
            )

        for vectors in filter(len, batches):
            step = min(
                rows_per_batch(vectors, _SCORING_BATCH_CELLS), _SCORING_BATCH_ROWS
            )
            starts = range(0, len(vectors), step)
            scores = [score(vector_matrix(vectors[i : i + step])) for i in starts]
            yield to_list_array(
                np.vstack(scores), np.full(len(vectors), len(broadcasts))
            )

    return score_batch(features_as_struct(df))


def _score_per_model(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return one row per input row and model, with the model's index ``_slot`` and ``_score``."""
    # Scoring in a separate projection lets it share one Python call with the upstream encoding.
    # A non-outer explode would add a filter for empty arrays, triggering a second call.
    scored = df.withColumn("_scores", predict_probabilities(df, models))
    return scored.selectExpr("*", "posexplode_outer(_scores) AS (_slot, _score)").drop(
        "_scores"
    )


def with_probability(
    df: DataFrame, model: Model, name: str = "risk_probability"
) -> DataFrame:
    """Add the model's positive-class probability to a DataFrame with a ``features`` vector."""
    return (
        _score_per_model(df, [model])
        .withColumn(name, F.col("_score"))
        .drop("_slot", "_score")
    )


def build_score_table(
    df: DataFrame, models: Mapping[str, Model], *extra_cols: str
) -> DataFrame:
    """Return ``model_name``, ``y_true`` and ``y_proba`` per row and model, in a single scan."""
    name_expr = f"{literal_at(models, '_slot')} AS model_name"
    scored = _score_per_model(df, list(models.values()))
    return scored.selectExpr(
        name_expr, *extra_cols, f"{TARGET} AS y_true", "_score AS y_proba"
    )
