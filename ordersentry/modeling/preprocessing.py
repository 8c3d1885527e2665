"""Build feature vectors: scaled numeric features followed by one-hot encoded categories."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersentry.functions.sql import with_columns, double_literal, literal, quoted
from ordersentry.kernels.vectors import encode
from ordersentry.modeling.encoding import count_categories, category_string_expr
from ordersentry.modeling.scaling import ScalerParams, fit_scaler
from ordersentry.operators.cardinality import (
    CATEGORICAL_GROUPS,
    get_string_columns,
    classify_columns,
)
from ordersentry.session import run_concurrently

FEATURES = "features"

# String features that are worth one-hot encoding regardless of their cardinality.
ALWAYS_CATEGORICAL = ("customer_state", "seller_state_mode", "main_product_category")

# Indicators are part of the model, which every executor holds in memory.
MAX_INDICATORS = 1 << 18
# Up to this many categories per feature, rebuilding the index for every batch is still cheap.
_LISTED_VALUES = 512


def has_ml_vectors(rows: DataFrame) -> bool:
    """Return whether ``features`` is a Spark ML vector rather than a plain struct."""
    return isinstance(rows.schema[FEATURES].dataType, VectorUDT)


def features_as_struct(rows: DataFrame) -> Column:
    """Return ``features`` as a struct of ``type``, ``size``, ``indices`` and ``values``."""
    return F.unwrap_udt(FEATURES) if has_ml_vectors(rows) else F.col(FEATURES)


def split_features_by_type(rows: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical column names, omitting other high-cardinality strings."""
    numeric_cols, categorical_cols = [], []
    for name, group in classify_columns(rows).items():
        if group in CATEGORICAL_GROUPS or name in ALWAYS_CATEGORICAL:
            categorical_cols.append(name)
        elif group == "num":
            numeric_cols.append(name)
    return numeric_cols, categorical_cols


@dataclass(frozen=True)
class OneHotBlock:
    """The one-hot categories of a single feature and the value used to impute its nulls."""

    feature: str
    is_text: bool
    values: list[str]
    fill: str | None

    @property
    def column(self) -> str:
        """SQL for the category as a string or double, with signed zeros and NaNs normalised."""
        quoted_name = quoted(self.feature)
        return (
            f"string({quoted_name})"
            if self.is_text
            else f"nanvl({quoted_name} + 0D, {double_literal(math.nan)})"
        )

    @property
    def categories(self) -> list[str] | list[float]:
        """The ``values`` cast to the type of ``column``."""
        return self.values if self.is_text else list(map(float, self.values))


def _fit_one_hot_blocks(train: DataFrame, features: Sequence[str]) -> list[OneHotBlock]:
    counts = count_categories(train, features).take(MAX_INDICATORS + 1)
    if len(counts) > MAX_INDICATORS:
        raise ValueError(
            f"The categorical features have over {MAX_INDICATORS} values together"
        )
    frequencies = [{} for _ in features]
    for feature_index, value, frequency in sorted(counts):
        frequencies[feature_index][value] = frequency
    string_cols = get_string_columns(train)
    return [
        OneHotBlock(
            name,
            name in string_cols,
            list(value_counts),
            max(value_counts, key=value_counts.get, default=None),
        )
        for name, value_counts in zip(features, frequencies)
    ]


@dataclass(frozen=True)
class Preprocessing:
    """Imputation, scaling and one-hot encoding fitted on the training set.

    ``inputs`` lists all raw input features, including those that were dropped.
    """

    inputs: list[str]
    scales: list[ScalerParams]
    blocks: list[OneHotBlock]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        rows: int | None = None,
    ) -> "Preprocessing":
        """Fit on ``train``, which should be cheap to scan; ``rows`` is its row count, if known."""
        jobs = [
            lambda: fit_scaler(train, numeric_cols, rows),
            lambda: _fit_one_hot_blocks(train, categorical_cols),
        ]
        return cls(train.columns, *run_concurrently(train.sparkSession, jobs))

    @classmethod
    def from_document(cls, document: dict) -> "Preprocessing":
        """Deserialise an instance from the output of ``to_document``."""
        return cls(
            document["inputs"],
            [ScalerParams(**params) for params in document["scales"]],
            [OneHotBlock(**block) for block in document["blocks"]],
        )

    def to_document(self) -> dict:
        """Return the fitted parameters as a JSON-serialisable dict."""
        return asdict(self)

    @property
    def slot_features(self) -> list[str]:
        """The source feature of each vector slot."""
        indicators = [block.feature for block in self.blocks for _ in block.values]
        return [params.feature for params in self.scales] + indicators

    @property
    def slot_names(self) -> list[str]:
        """The name of each vector slot: the feature, or ``<feature>_<value>`` for an indicator."""
        indicators = [
            f"{block.feature}_{value if block.is_text else value.removesuffix('.0')}"
            for block in self.blocks
            for value in block.values
        ]
        return [params.feature for params in self.scales] + indicators

    def transform(self, df: DataFrame, plain: bool = False) -> DataFrame:
        """Add the ``features`` vector. It has no nulls; unseen categories encode as all zeros.

        With ``plain``, the vector is a struct (see ``features_as_struct``), which is much cheaper
        to build. This library's models accept either form; Spark ML models require ``VectorUDT``.
        """
        is_low_cardinality = all(
            len(block.values) <= _LISTED_VALUES for block in self.blocks
        )
        if plain and is_low_cardinality and self.slot_features:
            return self._with_fields(df)
        df = self._assembled(df)
        return df.withColumn(FEATURES, features_as_struct(df)) if plain else df

    def with_ml_vectors(self, rows: DataFrame) -> DataFrame:
        """Convert the ``features`` of transformed rows to Spark ML vectors if they are structs.

        Spark chains this UDF with the encoding UDF, which is much cheaper than ``VectorAssembler``.
        """
        if has_ml_vectors(rows):
            return rows

        @F.arrow_udf(VectorUDT())
        def wrap_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from batches

        metadata = {"ml_attr": {"num_attrs": len(self.slot_features)}}
        return rows.withColumn(FEATURES, wrap_batch(FEATURES)).withMetadata(
            FEATURES, metadata
        )

    def _with_fields(self, df: DataFrame) -> DataFrame:
        non_empty_blocks = [block for block in self.blocks if block.values]
        scaler_params = [(params.median, params.spread) for params in self.scales]
        encoder_params = [
            (block.categories, block.values.index(block.fill))
            for block in non_empty_blocks
        ]
        input_exprs = [f"double({quoted(s.feature)})" for s in self.scales] + [
            b.column for b in non_empty_blocks
        ]

        @F.arrow_udf("type tinyint, size int, indices array<int>, values array<double>")
        def encode_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                encode(batch.flatten(), scaler_params, encoder_params)
                for batch in batches
            )

        return df.withColumn(
            FEATURES, encode_batch(F.expr(f"struct({', '.join(input_exprs)})"))
        )

    def _assembled(self, df: DataFrame) -> DataFrame:
        vector_sizes = {}
        if self.scales:
            scaled_sql = ", ".join(
                f"coalesce({params.quotient}, 0D)" for params in self.scales
            )
            df = df.withColumn(
                "_numbers", array_to_vector(F.expr(f"array({scaled_sql})"))
            )
            vector_sizes["_numbers"] = len(self.scales)
        vocabulary = [
            f"{i}:{value}"
            for i, block in enumerate(self.blocks)
            for value in block.values
        ]
        if vocabulary:
            terms_sql = ", ".join(
                f"'{i}:' || coalesce({category_string_expr(b.feature, b.is_text)}, {literal(b.fill)})"
                for i, b in enumerate(self.blocks)
                if b.values
            )
            encoder = CountVectorizerModel.from_vocabulary(
                vocabulary, "_terms", "_indicators"
            )
            df = encoder.transform(with_columns(df, {"_terms": f"array({terms_sql})"}))
            vector_sizes["_indicators"] = len(vocabulary)
        for name, size in vector_sizes.items():
            df = df.withMetadata(name, {"ml_attr": {"num_attrs": size}})
        assembler = VectorAssembler(inputCols=list(vector_sizes), outputCol=FEATURES)
        return assembler.transform(df).drop("_terms", *vector_sizes)
