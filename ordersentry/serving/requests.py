"""Scoring requests: JSON bodies of the form ``{"input_data": {feature: value, ...}}``."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from ordersentry.columns import TEXT_FEATURES
from ordersentry.functions.numbers import finite_or_null
from ordersentry.functions.sql import (
    aggregate,
    with_columns,
    flag,
    literal,
    alias_expressions,
    quoted,
)
from ordersentry.functions.text import join_matching_names, join_sorted

IS_ACCEPTED = "status = 'accepted'"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def validate_requests(raw_requests_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Deduplicate requests by id, adding a ``deliveries`` count and a validation ``status``.

    A request is 'malformed' unless its body is a single complete JSON object with an ``input_data``
    object. It is 'accepted' if ``input_data`` has a key for every feature, regardless of value,
    and 'missing_features' otherwise. ``missing_columns`` and ``extra_columns`` list the mismatches.
    """
    deduplicated_df = aggregate(
        raw_requests_df.groupBy("request_id"),
        {
            "received_at": "min(received_at)",
            "request_body": "min(request_body)",
            "deliveries": "count(*)",
        },
    )

    # Spark's JSON parser stops after the first value. Wrapping the body in an array with a sentinel
    # turns trailing text into a parse error or a third element. The sentinel is the body's own
    # hash, so the body cannot forge it.
    sentinel = "sha2(request_body, 256)"
    envelope = f"""'[' || request_body || ', {{"seal": "' || {sentinel} || '"}}]'"""
    schema = "array<struct<input_data: map<string, string>, seal: string>>"
    parsed_df = with_columns(
        deduplicated_df,
        {"_parsed": f"from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})"},
    )
    is_well_formed = f"size(_parsed) = 2 AND get(_parsed, 1).seal = {sentinel}"
    keys_expr = f"IF({is_well_formed}, map_keys(_parsed[0].input_data), NULL)"
    with_keys_df = with_columns(parsed_df, {"_keys": keys_expr})

    required_keys = f"array({', '.join(map(literal, features))})"
    reason_exprs = {
        "missing_columns": join_sorted(f"array_except({required_keys}, _keys)"),
        "extra_columns": join_sorted(f"array_except(_keys, {required_keys})"),
    }
    status_expr = (
        "CASE WHEN missing_columns IS NULL THEN 'malformed' "
        "WHEN missing_columns = '' THEN 'accepted' ELSE 'missing_features' END AS status"
    )
    return with_columns(with_keys_df, reason_exprs).selectExpr(
        *deduplicated_df.columns, status_expr, *reason_exprs
    )


def with_request_features(
    requests_df: DataFrame,
    features: Sequence[str],
    text_features: Collection[str] = TEXT_FEATURES,
) -> DataFrame:
    """Parse ``request_body`` into one column per feature; values of the wrong type become null."""
    fields = ", ".join(
        f"{quoted(name)}: {'variant' if name in text_features else 'double'}"
        for name in features
    )
    schema = literal(f"input_data struct<{fields}>")
    parsed_df = with_columns(
        requests_df,
        {"_parsed": f"from_json(request_body, {schema}, {_STRICT_JSON_OPTIONS})"},
    )

    def build_feature_expr(name: str) -> str:
        field = f"_parsed.input_data.{quoted(name)}"
        if name in text_features:
            return f"IF(schema_of_variant({field}) = 'STRING', CAST({field} AS STRING), NULL)"
        return finite_or_null(field)

    return parsed_df.selectExpr(
        *requests_df.columns,
        *alias_expressions({name: build_feature_expr(name) for name in features}),
    )


def build_request_payloads(
    df: DataFrame, features: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Serialise each row's features to a JSON ``request_body``, keeping and counting nulls."""
    columns = [quoted(name) for name in features]
    body_expr = f"struct(struct({', '.join(columns)}) AS input_data)"
    return df.selectExpr(
        *passthrough_columns,
        f"to_json({body_expr}, map('ignoreNullFields', 'false')) AS request_body",
        " + ".join(flag(f"{column} IS NULL") for column in columns)
        + " AS null_features",
    )


def split_by_completeness(
    df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with no null features and incomplete rows with a ``null_features`` column."""
    null_checks = {name: f"{quoted(name)} IS NULL" for name in features}
    has_null = " OR ".join(null_checks.values())
    incomplete_df = with_columns(
        df.filter(has_null), {"null_features": join_matching_names(null_checks)}
    )
    return df.filter(f"NOT ({has_null})"), incomplete_df
