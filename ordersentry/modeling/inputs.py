"""Split, preprocess and resample the feature table to build model inputs."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersentry.columns import ORDER_ID, TARGET
from ordersentry.modeling import smote
from ordersentry.modeling.classifiers import TrainingSet
from ordersentry.modeling.preprocessing import (
    FEATURES,
    Preprocessing,
    split_features_by_type,
    has_ml_vectors,
)
from ordersentry.operators.sampling import (
    ClassCounts,
    StratifiedSplit,
    split_stratified,
    compute_fold_quotas,
    compute_holdout_quotas,
    undersampling_quotas,
)
from ordersentry.orders.features import is_modeling_row, select_modeling_rows
from ordersentry.session import run_concurrently
from ordersentry.settings import Settings
from ordersentry.sources.storage import materialize

# Subset indices within the split. Undersampling keeps only the SAMPLED training rows.
TEST, SAMPLED, UNSAMPLED = range(3)


def split_orders(
    orders_df: DataFrame, settings: Settings = Settings(), hold_out: bool = True
) -> StratifiedSplit:
    """Split the orders into stratified test, sampled training and unsampled training subsets."""

    def compute_quotas(counts: ClassCounts) -> dict[int, list[int]]:
        holdout_quotas = compute_holdout_quotas(
            counts, settings.test_share if hold_out else 0
        )
        sample_quotas = undersampling_quotas(
            {label: n_train for label, (_, n_train) in holdout_quotas.items()}
        )
        return {
            label: [holdout_quotas[label][0], *sample_quotas[label]] for label in counts
        }

    return split_stratified(
        orders_df, ORDER_ID, TARGET, compute_quotas, settings.seed, "split"
    )


def dataset_name_expr(split: StratifiedSplit) -> str:
    """Return SQL that labels a row covered by the split as 'test' or 'train'."""
    return f"IF({split.part} = {TEST}, 'test', 'train')"


def assign_folds(
    orders_df: DataFrame, settings: Settings = Settings()
) -> StratifiedSplit:
    """Assign the orders to stratified cross-validation folds."""
    folds = settings.folds
    return split_stratified(
        orders_df,
        ORDER_ID,
        TARGET,
        lambda n: compute_fold_quotas(n, folds),
        settings.seed,
        "folds",
    )


@dataclass
class ModelInputs:
    """The modelling rows, their split, and the preprocessing fitted on the training set.

    The train and test DataFrames contain ``order_id``, the target and a ``features`` vector. See
    ``Preprocessing.transform`` for how ``plain`` controls the vector's representation.
    """

    rows: DataFrame
    split: StratifiedSplit
    preprocessing: Preprocessing
    settings: Settings
    plain: bool = False

    @classmethod
    def prepare(
        cls,
        features_df: DataFrame,
        settings: Settings = Settings(),
        hold_out: bool = True,
    ) -> "ModelInputs":
        """Filter by date, optionally hold out a test set, and fit preprocessing on the rest."""
        modeling_df = select_modeling_rows(features_df, settings)
        predictors_df = modeling_df.drop(ORDER_ID, TARGET)
        jobs = [
            lambda: split_features_by_type(predictors_df),
            lambda: split_orders(modeling_df, settings, hold_out),
        ]
        (numeric_cols, categorical_cols), split = run_concurrently(
            modeling_df.sparkSession, jobs
        )
        train_df = modeling_df.filter(f"{split.part} <> {TEST}").drop(ORDER_ID, TARGET)
        train_row_count = sum(split.counts(SAMPLED, UNSAMPLED).values())
        preprocessing = Preprocessing.fit(
            train_df, numeric_cols, categorical_cols, train_row_count
        )
        return cls(modeling_df, split, preprocessing, settings)

    @cached_property
    def light(self) -> "ModelInputs":
        """The same inputs with features as plain structs, the cheapest form to fit and score."""
        return replace(self, plain=True)

    @property
    def dataset(self) -> str:
        """SQL that labels a feature table row 'train', 'test' or 'outside' the modelling window."""
        return f"IF({is_modeling_row(self.settings)}, {dataset_name_expr(self.split)}, 'outside')"

    def _vectors(self, condition: str) -> DataFrame:
        # Filter first, because Spark does not push predicates down through VectorAssembler.
        vectors_df = self.preprocessing.transform(
            self.rows.filter(condition), self.plain
        )
        return vectors_df.select(ORDER_ID, TARGET, FEATURES)

    @property
    def vectors(self) -> DataFrame:
        """All modelling rows after preprocessing."""
        return self._vectors("true")

    @property
    def test(self) -> DataFrame:
        """The held-out test set, which is never resampled."""
        return self._vectors(f"{self.split.part} = {TEST}")

    @property
    def train_full(self) -> DataFrame:
        """The training set with its original class distribution."""
        return self._vectors(f"{self.split.part} <> {TEST}")

    @cached_property
    def train(self) -> DataFrame:
        """The training set after resampling."""
        if self.settings.resampling == "undersample":
            return self._vectors(f"{self.split.part} = {SAMPLED}")
        return self.resampled(self.train_full)

    def resampled(self, train_full: DataFrame) -> DataFrame:
        """Resample ``train_full``, which may already be persisted, to produce ``train``."""
        if self.settings.resampling == "undersample":
            return train_full.filter(f"{self.split.part} = {SAMPLED}")
        if self.settings.resampling == "none":
            return train_full
        positives_df = self.preprocessing.with_ml_vectors(
            train_full.filter(f"{TARGET} = 1")
        )
        synthetic_df = smote.generate_synthetic_samples(
            positives_df.withColumn("vector", vector_to_array(FEATURES)),
            self.split.counts(SAMPLED, UNSAMPLED),
            self.settings.seed,
        )
        vector = array_to_vector("vector")
        return train_full.unionByName(
            materialize(synthetic_df).select(
                F.expr(f"'synthetic-' || synthetic_id AS {ORDER_ID}"),
                F.lit(1).alias(TARGET),
                (vector if has_ml_vectors(train_full) else F.unwrap_udt(vector)).alias(
                    FEATURES
                ),
            )
        )

    @property
    def train_counts(self) -> dict[int, int]:
        """The row count per class in ``train``."""
        if self.settings.resampling == "undersample":
            return self.split.counts(SAMPLED)
        counts = self.split.counts(SAMPLED, UNSAMPLED)
        synthetic_count = (
            smote.get_synthetic_count(counts)
            if self.settings.resampling == "smote"
            else 0
        )
        return {0: counts[0], 1: counts[1] + synthetic_count}

    @cached_property
    def training_set(self) -> TrainingSet:
        """The sample of ``train`` that classifiers are fitted on."""
        return TrainingSet.of(self.light.train, self.train_counts, self.settings)
