"""The pipeline's output directory and the artifacts passed between stages."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordersentry.functions.times import time_literal
from ordersentry.sources.csv_files import read_csv, write_csv
from ordersentry.sources.storage import (
    CODEC,
    BucketSpec,
    join_path,
    exists,
    has_parquet_files,
    is_write_complete,
    read_bytes,
    read_document,
    create_scratch_dir,
    write_bucketed,
    write_bytes,
    write_document,
    write_parquet,
)

# The stage that produces each artifact, in pipeline order, so errors can say what to run first.
PRODUCER_STAGES = {
    "item_level": "load",
    "order_level": "load",
    "items_raw": "load",
    "payments_raw": "load",
    "labelled": "label",
    "featured": "features",
    "train_full": "prepare",
    "train": "prepare",
    "test": "prepare",
    "preprocessing": "prepare",
    "best_trial": "tune",
    "benchmark": "benchmark",
    "benchmark_forest": "benchmark",
    "risk_model": "benchmark",
    "feature_importance": "explain",
}
# Stages invalidated by rerunning prepare. A saved model bundles its preprocessing and stays valid.
_AFTER_PREPARE = ("prepare", "tune", "benchmark", "explain")
_SELF_CONTAINED = ("risk_model",)
# Internal partition column for tables partitioned by month. It is dropped on read.
_MONTH_COLUMN = "month_start"


class MissingOutputError(FileNotFoundError):
    """Raised when a required output of an upstream stage is missing or stale."""


class Workspace:
    """A shared directory with ``tables/`` (Parquet), ``reports/`` (CSV, JSON) and ``models/``.

    Writing an output overwrites only the existing output with the same name.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Use ``root`` for outputs, defaulting to a scratch directory deleted on app exit."""
        self.spark = spark
        self.root = str(root) if root else create_scratch_dir(spark)
        self._schemas = {}
        self._bucketed = {}

    def table_path(self, name: str) -> str:
        """Return the path of a table."""
        return join_path(self.root, "tables", f"{name}.parquet")

    def report_path(self, name: str, extension: str = "csv") -> str:
        """Return the path of a report."""
        return join_path(self.root, "reports", f"{name}.{extension}")

    def model_path(self, name: str) -> str:
        """Return the path of a model or document."""
        return join_path(self.root, "models", name)

    def write_table(
        self,
        name: str,
        df: DataFrame,
        *partition_by: str,
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Write a table, optionally partitioned or bucketed, and return the persisted DataFrame.

        Only this instance keeps the bucketing metadata. Other readers see plain Parquet files.
        """
        self._bucketed.pop(name, None)
        if buckets:
            self._bucketed[name] = write_bucketed(df, self.table_path(name), buckets)
        else:
            write_parquet(df, self.table_path(name), *partition_by)
        self._schemas[name] = df.schema
        return self._read(name)

    def write_by_month(
        self, name: str, df: DataFrame, time_col: str, rebalance: bool = True
    ) -> DataFrame:
        """Write a table partitioned by the month of ``time_col``. Large months span several tasks.

        Without ``rebalance`` there is no shuffle, and each input partition writes a file per month.
        """
        with_month_df = df.selectExpr(
            "*", f"trunc({time_col}, 'month') AS {_MONTH_COLUMN}"
        )
        with_month_df = (
            with_month_df.hint("rebalance", _MONTH_COLUMN)
            if rebalance
            else with_month_df
        )
        written_df = self.write_table(name, with_month_df, _MONTH_COLUMN).drop(
            _MONTH_COLUMN
        )
        if has_parquet_files(self.spark, self.table_path(name)):
            return written_df
        # An empty partitioned write has no data files, so write unpartitioned to keep the schema.
        return self.write_table(name, df.limit(0))

    def table(
        self, name: str, start: str | None = None, end: str | None = None
    ) -> DataFrame:
        """Read a table, treating an incomplete write as missing.

        Tables partitioned by month are pruned to the partitions overlapping ``[start, end)``.
        Rows within those partitions are not filtered.
        """
        self.require(tables=[name])
        df = self._read(name)
        if start and _MONTH_COLUMN in df.columns:
            df = df.filter(f"{_MONTH_COLUMN} >= trunc({time_literal(start)}, 'month')")
        if end and _MONTH_COLUMN in df.columns:
            df = df.filter(f"{_MONTH_COLUMN} < {time_literal(end)}")
        return df.drop(_MONTH_COLUMN)

    def append_table(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Add rows to an append-only table, creating it if needed."""
        df.write.parquet(
            self.table_path(name), "append", list(partition_by) or None, CODEC
        )
        self._schemas[name] = df.schema

    def appended_table(self, name: str) -> DataFrame | None:
        """Read an append-only table, or return None if its schema is unknown."""
        has_schema = name in self._schemas or has_parquet_files(
            self.spark, self.table_path(name)
        )
        return self._read(name) if has_schema else None

    def _read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        df = reader.parquet(self.table_path(name))
        bucketed_df = self._bucketed.get(name)
        # Another writer may have overwritten the table, invalidating the bucketing metadata.
        is_unchanged = bucketed_df is not None and set(bucketed_df.inputFiles()) == set(
            df.inputFiles()
        )
        return bucketed_df if is_unchanged else df

    def write_report(self, name: str, df: DataFrame) -> None:
        """Write a report as CSV with a header, even if it has no rows."""
        write_csv(df, self.report_path(name))

    def report(self, name: str) -> DataFrame:
        """Read a CSV report with all columns as strings."""
        return read_csv(self.spark, self.report_path(name))

    def write_json_report(self, name: str, df: DataFrame) -> None:
        """Write a report as JSON Lines, including null fields."""
        df.write.mode("overwrite").json(
            self.report_path(name, "json"), ignoreNullFields=False
        )

    def write_document(self, name: str, document: dict) -> None:
        """Write fitted parameters or decisions as JSON in the models directory."""
        write_document(self.spark, self.model_path(f"{name}.json"), document)

    def has_document(self, name: str) -> bool:
        """Return whether the document exists and is not stale."""
        return exists(self.spark, self.model_path(f"{name}.json")) and self._is_current(
            name
        )

    def document(self, name: str) -> dict:
        """Read a JSON document."""
        self.require(documents=[name])
        return read_document(self.spark, self.model_path(f"{name}.json"))

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Tag a stage's outputs with the ID of the ``prepare`` run they depend on.

        The outputs are treated as missing until the block succeeds, and become stale when
        ``prepare`` is rerun.
        """
        run_id = uuid.uuid4().hex if name == "prepare" else self._stamp("prepare")
        write_bytes(self.spark, join_path(self.root, "stages", name), b"")
        yield
        write_bytes(self.spark, join_path(self.root, "stages", name), run_id.encode())

    def _stamp(self, stage: str) -> str:
        path = join_path(self.root, "stages", stage)
        return read_bytes(self.spark, path).decode() if exists(self.spark, path) else ""

    def _is_current(self, name: str) -> bool:
        if PRODUCER_STAGES.get(name) not in _AFTER_PREPARE or name in _SELF_CONTAINED:
            return True
        return self._stamp(PRODUCER_STAGES[name]) == self._stamp("prepare") != ""

    def require(self, tables=(), documents=()) -> None:
        """Raise if any artifacts are missing or stale, naming them and the stage to run first."""
        missing = [
            name
            for name in tables
            if not (
                is_write_complete(self.spark, self.table_path(name))
                and self._is_current(name)
            )
        ]
        missing += [name for name in documents if not self.has_document(name)]
        if missing:
            stages = [
                stage for name, stage in PRODUCER_STAGES.items() if name in missing
            ]
            hint = f"; run the '{stages[0]}' stage first" if stages else ""
            raise MissingOutputError(f"{self.root} lacks {', '.join(missing)}{hint}")
