"""Load the shop's seven source tables as validated, typed DataFrames."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ordersentry.functions.numbers import finite_or_null
from ordersentry.functions.sql import with_columns
from ordersentry.functions.times import parse_time
from ordersentry.session import map_concurrently
from ordersentry.sources.csv_files import read_csv
from ordersentry.sources.schemas import SOURCE_TABLES, TIMESTAMP_TYPE, SourceTable
from ordersentry.sources.storage import join_path, read_table


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def _cast_expr(column: str, actual_type: str | None, target_type: str) -> str:
    if actual_type is None:
        return f"CAST(NULL AS {target_type})"
    if actual_type != "string":
        return f"CAST({column} AS {target_type})"
    if target_type == TIMESTAMP_TYPE:
        return parse_time(column)
    # Parse integers as doubles first, because some tools write them as "3.0".
    double_expr = finite_or_null(f"try_cast({column} AS DOUBLE)")
    return (
        double_expr
        if target_type == "double"
        else f"try_cast({double_expr} AS {target_type})"
    )


def cast_to_schema(df: DataFrame, source: SourceTable) -> DataFrame:
    """Cast a source table's columns to their declared types; unparseable values become null.

    Missing optional columns are added as nulls, and extra columns pass through unchanged.
    """
    actual_types = dict(df.dtypes)
    cast_exprs = {
        column: _cast_expr(column, actual_types.get(column), target_type)
        for column, target_type in source.types.items()
        if actual_types.get(column) != target_type
    }
    return with_columns(df, cast_exprs)


class Shop:
    """Lazy loader for the source tables. Each is checked for required columns on first use."""

    def __init__(self, spark: SparkSession, open_export: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_export = open_export
        self._opened: dict[str, DataFrame] = {}
        self._row_counts: dict[str, int] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Shop":
        """Read from ``<data_dir>/<table>.parquet``; time columns may be strings or timestamps."""
        return cls(spark, lambda name: read_table(spark, data_dir, name))

    @classmethod
    def from_csv(
        cls, spark: SparkSession, data_dir: str, line_breaks: bool = True
    ) -> "Shop":
        """Read from ``<data_dir>/<table>.csv``; see ``read_csv`` for ``line_breaks``."""
        return cls(
            spark,
            lambda name: read_csv(
                spark, join_path(data_dir, f"{name}.csv"), line_breaks
            ),
        )

    @classmethod
    def from_frames(
        cls, spark: SparkSession, frames: Mapping[str, DataFrame]
    ) -> "Shop":
        """Wrap existing DataFrames, keyed by table name."""
        return cls(spark, frames.__getitem__)

    def raw(self, source: SourceTable) -> DataFrame:
        """Return the raw source table, or raise an error listing any missing required columns."""
        if source.name not in self._opened:
            df = self._open_export(source.name)
            missing_columns = [
                column for column in source.required if column not in df.columns
            ]
            if missing_columns:
                raise MissingColumnsError(
                    f"{source.name} lacks the required columns {', '.join(missing_columns)}"
                )
            self._opened[source.name] = df
        return self._opened[source.name]

    def table(self, source: SourceTable) -> DataFrame:
        """Return the source table's declared columns, cast to their schema types."""
        return cast_to_schema(self.raw(source), source).select(*source.types)

    def row_count(self, source: SourceTable) -> int:
        """Return the source table's row count; for Parquet this reads only file footers."""
        if source.name not in self._row_counts:
            self._row_counts[source.name] = self.raw(source).count()
        return self._row_counts[source.name]

    def validate(self, *sources: SourceTable) -> "Shop":
        """Eagerly check the given source tables (all seven by default) for required columns."""
        pending = [
            source
            for source in sources or SOURCE_TABLES
            if source.name not in self._opened
        ]
        map_concurrently(self.spark, self.raw, pending)
        return self
