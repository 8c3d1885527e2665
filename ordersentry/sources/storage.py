"""Shared storage helpers for Hadoop-compatible paths, scratch tables and small JSON documents."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# High-cardinality IDs and numeric columns only compress well with a codec that uses entropy coding.
CODEC = "zstd"

_TABLE_WRITE_OPTIONS = {
    "compression": CODEC,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Scratch tables only get a few full scans, so dictionary encoding and statistics would not pay off.
_SCRATCH_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.compression.codec.zstd.level": "1",
}

# Bytes are copied several times between Python and the JVM, so transfer them in chunks.
_TRANSFER_BYTES = 1 << 18

_SCOPE_DIRS: ContextVar[list] = ContextVar("scratch_scope")


@dataclass(frozen=True)
class BucketSpec:
    """A spec for hash-partitioning rows into ``count`` buckets by ``key``.

    Tables with the same spec, including persisted ones, can be joined and grouped on the key
    without a shuffle.
    """

    key: str
    count: int


def repartition_by_buckets(df: DataFrame, buckets: BucketSpec | None) -> DataFrame:
    """Repartition ``df`` by ``buckets``, if given. Matching partitioning needs no shuffle."""
    return df.repartition(buckets.count, buckets.key) if buckets else df


def join_path(base_dir: str, *parts: str) -> str:
    """Join path components onto ``base_dir``, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def create_empty_dir(spark: SparkSession, path: str) -> str:
    """Create a directory, or reuse an empty one, and return its fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    if fs.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(f"The folder {path} is not empty")
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a single file of bounded size, such as a model."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        for offset in range(0, len(content), _TRANSFER_BYTES):
            stream.write(content[offset : offset + _TRANSFER_BYTES])
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a file written by ``write_bytes``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return b"".join(iter(lambda: stream.readNBytes(_TRANSFER_BYTES), b""))
    finally:
        stream.close()


def write_document(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document, such as fitted parameters."""
    write_bytes(spark, path, json.dumps(document, indent=1).encode())


def read_document(spark: SparkSession, path: str) -> dict:
    """Read a JSON document written by ``write_document``."""
    return json.loads(read_bytes(spark, path))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared directory configured in ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory. The same
    directory is used for Spark's own checkpoints if the SparkContext has none.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ordersentry-")
        fs, hadoop_path = _get_fs_and_path(spark, checkpoint_dir)
        fs.deleteOnExit(hadoop_path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared directory that is deleted when its ``scratch_scope`` or the app exits."""
    path = join_path(get_checkpoint_dir(spark), f"ordersentry-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _SCOPE_DIRS.get([]).append((fs, hadoop_path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this block or decorated function on exit.

    Used by stages and micro-batches so long-running applications do not accumulate scratch tables.
    """
    scratch_dirs = []
    token = _SCOPE_DIRS.set(scratch_dirs)
    try:
        yield
    finally:
        _SCOPE_DIRS.reset(token)
        for fs, hadoop_path in scratch_dirs:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame backed by it.

    Later scans benefit from column pruning, and the data survives executor loss.
    """
    if buckets:
        path = join_path(create_scratch_dir(df.sparkSession), "table")
        return write_bucketed(df, path, buckets, **_SCRATCH_WRITE_OPTIONS)
    return materialize_result(df.sparkSession, lambda: df)


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame], codec: str = CODEC
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate scratch tables."""
    path = join_path(create_scratch_dir(spark), "table")
    with scratch_scope():
        df = build_fn()
        df.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite a Parquet table and write a ``_SUCCESS`` marker."""
    writer = df.write.options(**_TABLE_WRITE_OPTIONS, partitionOverwriteMode="static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)


def write_bucketed(
    df: DataFrame, path: str, buckets: BucketSpec, **options: str
) -> DataFrame:
    """Like ``write_parquet``, but bucket the table and return it with its bucketing metadata.

    Spark only writes buckets through the catalog, so the path is temporarily registered as an
    external table.
    """
    spark = df.sparkSession
    table_name = f"ordersentry_{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    writer = repartition_by_buckets(df, buckets).write.bucketBy(
        buckets.count, buckets.key
    )
    writer = writer.options(path=fs.makeQualified(hadoop_path).toString(), **options)
    try:
        writer.saveAsTable(table_name, "parquet", "overwrite", **_TABLE_WRITE_OPTIONS)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the latest ``write_parquet`` to this path completed."""
    return exists(spark, join_path(path, "_SUCCESS"))


def has_parquet_files(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory or any of its partitions contains a committed Parquet file."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return False
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        path = files.next().getPath().toString()
        if path.endswith(".parquet") and "/_temporary/" not in path:
            return True
    return False


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, which may be a single file or a directory."""
    path = join_path(directory, f"{name}.parquet")
    if not exists(spark, path):
        raise FileNotFoundError(f"The table {path} is absent")
    return spark.read.parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
