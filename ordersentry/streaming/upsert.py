"""Exactly-once upserts of micro-batches into a plain Parquet table with one row per key."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from ordersentry.functions.sql import aggregate
from ordersentry.sources import storage
from ordersentry.sources.storage import join_path, exists

# Compact a part with all newer parts once their total row count reaches this multiple of its own.
COMPACTION_GROWTH_FACTOR = 3
# Retain a compacted part's directory for this many batches before reuse, to protect slow readers.
RETENTION_BATCHES = 10

_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


@dataclass
class _Manifest:
    """Metadata for the table snapshot committed by a batch.

    Attributes:
        parts: The directory ID and row count of each active part, oldest first.
        retired: The directory ID of each compacted part and the version that retired it.
    """

    version: int = 0
    batch_id: int | None = None
    parts: list = field(default_factory=list)
    retired: list = field(default_factory=list)

    def free_folder(self) -> int:
        if self.retired and self.retired[0][1] + RETENTION_BATCHES <= self.version:
            return self.retired.pop(0)[0]
        return len(self.parts) + len(self.retired)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table whose upsert cost scales with the batch size.

    ``merge`` holds the aggregate expressions that reduce each key's rows to one row with the same
    ``schema``. Each batch is written as a separate part. Parts are compacted as newer ones outgrow
    older ones, so both the part count and write amplification are logarithmic in the table size.
    """

    folder: str
    schema: str
    keys: Sequence[str]
    merge: Mapping[str, str]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per key as of the latest committed batch."""
        return self._merged(self._rows(spark, self._manifest(spark).parts))

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch. Retrying the latest batch after a failure at any point is idempotent.

        Readers see no changes until a single small manifest write commits the batch.
        """
        spark = updates_df.sparkSession
        manifest = self._manifest(spark)
        if manifest.batch_id == batch_id:
            return
        manifest.version, manifest.batch_id = manifest.version + 1, batch_id

        def write_part(df: DataFrame) -> tuple[int, int]:
            part_id = manifest.free_folder()
            storage.write_parquet(self._merged(df), self._part(part_id))
            return part_id, self._rows(spark, [(part_id, None)]).count()

        manifest.parts.append(write_part(updates_df))
        sizes = [row_count + 1 for _, row_count in manifest.parts]
        compaction_candidates = (
            i
            for i, size in enumerate(sizes)
            if sum(sizes[i + 1 :]) >= COMPACTION_GROWTH_FACTOR * size
        )
        if (start := next(compaction_candidates, None)) is not None:
            compacted_part = write_part(self._rows(spark, manifest.parts[start:]))
            manifest.retired += [
                (part_id, manifest.version) for part_id, _ in manifest.parts[start:]
            ]
            manifest.parts[start:] = [compacted_part]
        storage.write_document(
            spark, self._manifest_path(manifest.version), asdict(manifest)
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return aggregate(df.groupBy(*self.keys), self.merge)

    def _part(self, part_id: int) -> str:
        return join_path(self.folder, "parts", str(part_id))

    def _rows(self, spark: SparkSession, parts: list) -> DataFrame:
        if not parts:
            return storage.create_local_dataframe(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(
            *(self._part(part_id) for part_id, _ in parts)
        )

    def _manifest_path(self, version: int) -> str:
        return join_path(self.folder, f"manifest-{version % 2}.json")

    def _manifest(self, spark: SparkSession) -> _Manifest:
        """Load the latest valid manifest. Writes alternate between two files to keep one intact."""
        valid_manifests = [_Manifest()]
        for path in filter(
            lambda path: exists(spark, path), map(self._manifest_path, range(2))
        ):
            try:
                valid_manifests.append(_Manifest(**storage.read_document(spark, path)))
            except json.JSONDecodeError:
                continue
            except Py4JJavaError as error:
                if (
                    error.java_exception.getClass().getSimpleName()
                    not in _PARTIAL_WRITE_ERRORS
                ):
                    raise
        return max(valid_manifests, key=lambda manifest: manifest.version)
