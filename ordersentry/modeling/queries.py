"""Model inputs, fitted models and explanations, computed from a directory of Parquet exports.

Jobs that persist results write to ``output_dir``, or to a scratch directory if it is not set.
"""

from pyspark.sql import DataFrame, SparkSession

from ordersentry.columns import (
    QUANTITATIVE_FEATURES,
    ORDER_ID,
    PURCHASE_TIME,
    TARGET,
    TEXT_FEATURES,
)
from ordersentry.evaluation.ranking import DEFAULT_THRESHOLD
from ordersentry.functions.sql import (
    with_columns,
    double_literal,
    flag,
    lookup,
    alias_expressions,
)
from ordersentry.modeling import encoding, smote
from ordersentry.modeling.classifiers import (
    BOOSTED_PRESETS,
    CLASSIFIERS,
    fit,
    fit_classifiers,
    build_score_table,
)
from ordersentry.modeling.inputs import (
    SAMPLED,
    UNSAMPLED,
    ModelInputs,
    dataset_name_expr,
    assign_folds,
    split_orders,
)
from ordersentry.modeling.linear import compute_feature_effects
from ordersentry.modeling.preprocessing import FEATURES
from ordersentry.modeling.scaling import (
    ScalerParams,
    apply_scaler,
    fit_scaler,
    save_scaler,
)
from ordersentry.operators.sampling import (
    balanced_weight_expr,
    count_classes,
    split_stratified,
    undersampling_quotas,
)
from ordersentry.orders.features import (
    is_modeling_row,
    build_order_columns,
    build_scoreable_orders,
)
from ordersentry.plans.training import EXPLAINED_MODEL, train_and_save
from ordersentry.serving.scoring import rank_features
from ordersentry.settings import Settings
from ordersentry.sources.shop import Shop
from ordersentry.sources.workspace import Workspace

OptionalPath = str | None


def _load_scoreable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_scoreable_orders(Shop.from_parquet(spark, data_dir))


def _load_materialized_orders(
    spark: SparkSession, data_dir: str, *features: str
) -> DataFrame:
    columns = [ORDER_ID, TARGET, PURCHASE_TIME, *features]
    return build_order_columns(Shop.from_parquet(spark, data_dir), columns, reused=True)


def _load_modeling_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _load_materialized_orders(spark, data_dir)
        .filter(is_modeling_row())
        .select(ORDER_ID, TARGET)
    )


def _load_scaled_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[ScalerParams]]:
    features_df = _load_materialized_orders(spark, data_dir, *QUANTITATIVE_FEATURES)
    scaler_params = fit_scaler(
        features_df.filter(is_modeling_row()), QUANTITATIVE_FEATURES
    )
    base_exprs = (ORDER_ID, TARGET, f"{is_modeling_row()} AS is_training")
    return (
        apply_scaler(features_df, scaler_params).selectExpr(
            *base_exprs, *QUANTITATIVE_FEATURES
        ),
        scaler_params,
    )


def _fit_and_score(spark: SparkSession, data_dir: str, *model_names: str) -> DataFrame:
    inputs = ModelInputs.prepare(_load_scoreable_orders(spark, data_dir))
    classifiers = {name: CLASSIFIERS[name] for name in model_names}
    models = fit_classifiers(classifiers, inputs.training_set, inputs.settings.seed)
    vectors_df = with_columns(
        inputs.light.vectors, {"dataset": dataset_name_expr(inputs.split)}
    )
    return build_score_table(vectors_df, models, ORDER_ID, "dataset").selectExpr(
        "model_name",
        ORDER_ID,
        f"y_true AS {TARGET}",
        "dataset",
        "y_proba AS risk_probability",
        f"{flag(f'y_proba >= {double_literal(DEFAULT_THRESHOLD)}')} AS prediction",
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the modelling orders 80/20 with exact class quotas and add balanced class weights."""
    orders_df = _load_modeling_orders(spark, data_dir)
    split = split_orders(orders_df)
    weight = balanced_weight_expr(TARGET, split.counts(SAMPLED, UNSAMPLED))
    return with_columns(
        orders_df, {"dataset": dataset_name_expr(split), "class_weight": weight}
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the modelling orders to five stratified folds of equal size."""
    orders_df = _load_modeling_orders(spark, data_dir)
    return with_columns(orders_df, {"fold": f"{assign_folds(orders_df).part} + 1"})


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the modelling orders kept by undersampling the majority class to a 2:1 ratio."""
    orders_df = _load_modeling_orders(spark, data_dir)
    split = split_stratified(
        orders_df,
        ORDER_ID,
        TARGET,
        undersampling_quotas,
        Settings().seed,
        "undersample",
    )
    sampled_count_expr = lookup(
        TARGET, {label: f"{count}L" for label, count in split.counts(0).items()}
    )
    return with_columns(
        orders_df, {"kept": f"{split.part} = 0", "class_kept": sampled_count_expr}
    )


def impute_and_scale(
    spark: SparkSession, data_dir: str, output_dir: OptionalPath = None
) -> DataFrame:
    """Impute and scale all labelled orders' quantitative features, fitting on modelling orders."""
    scaled_df, scaler_params = _load_scaled_features(spark, data_dir)
    save_scaler(Workspace(spark, output_dir), scaler_params)
    return scaled_df.drop(TARGET)


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: OptionalPath = None
) -> DataFrame:
    """Map all labelled orders' string features to one-hot indices fitted on modelling orders."""
    workspace = Workspace(spark, output_dir)
    features_df = _load_materialized_orders(spark, data_dir, *TEXT_FEATURES)
    vocabulary_df = encoding.fit_vocabulary(
        features_df.filter(is_modeling_row()), TEXT_FEATURES
    )
    vocabulary_df = workspace.write_table("vocabulary", vocabulary_df)
    workspace.write_report(
        "indicator_names", encoding.get_indicator_names(vocabulary_df)
    )
    return encoding.with_category_indices(
        features_df, vocabulary_df, TEXT_FEATURES
    ).selectExpr(
        ORDER_ID,
        *(f"{name}_index" for name in TEXT_FEATURES),
        f"{vocabulary_df.count()} AS vector_size",
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, output_dir: OptionalPath = None
) -> DataFrame:
    """Return SMOTE rows that raise positives to 15% of negatives, saving them with the real rows."""
    scaled_df, scaler_params = _load_scaled_features(spark, data_dir)
    train_df = scaled_df.filter("is_training").drop("is_training")
    vector_expr = (
        f"array({', '.join(f'coalesce({name}, 0D)' for name in QUANTITATIVE_FEATURES)})"
    )
    positives_df = with_columns(
        train_df.filter(f"{TARGET} = 1"), {"vector": vector_expr}
    )
    feature_exprs = {
        params.feature: (
            double_literal(None) if params.median is None else f"vector[{index}]"
        )
        for index, params in enumerate(scaler_params)
    }
    synthetic_df = smote.generate_synthetic_samples(
        positives_df, count_classes(train_df, TARGET), Settings().seed
    ).selectExpr(
        "synthetic_id",
        f"1 AS {TARGET}",
        "base_order_id",
        "neighbour_order_id",
        "gap",
        *alias_expressions(feature_exprs),
    )
    oversampled_df = train_df.unionByName(synthetic_df, allowMissingColumns=True)
    saved_df = Workspace(spark, output_dir).write_table(
        "oversampled_train", oversampled_df
    )
    return saved_df.filter("synthetic_id IS NOT NULL").select(*synthetic_df.columns)


def fit_linear_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quantitative feature's logistic coefficient, odds ratio and importance."""
    scaled_df, _ = _load_scaled_features(spark, data_dir)
    return compute_feature_effects(
        scaled_df.filter("is_training"), QUANTITATIVE_FEATURES
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-balanced logistic regression and score all modelling orders."""
    return _fit_and_score(spark, data_dir, "logistic_regression").drop("model_name")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-balanced random forest and score all modelling orders."""
    return _fit_and_score(spark, data_dir, "random_forest").drop("model_name")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the four boosted-tree presets and score all modelling orders with each."""
    return _fit_and_score(spark, data_dir, *BOOSTED_PRESETS)
