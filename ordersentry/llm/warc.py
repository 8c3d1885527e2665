"""Write pages to WARC archives and read them back, recovering records from corrupt files.

Tasks stream the archives through pyarrow's file systems, so a folder may be on a shared mount,
HDFS, S3 or Google Cloud Storage. Each archive is read by a single task, one record at a time.
"""

import io
import itertools
import re
import uuid
from collections.abc import Iterator
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordersentry.llm.frames import (
    group_evenly,
    group_count,
    skew_join_groups,
    or_empty,
    stored,
    materialise_result,
)
from ordersentry.llm.warc_format import (
    Gap,
    Record,
    encode_record,
    recover_records,
    sha1_base32,
)
from ordersentry.sources.storage import create_empty_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "archive string, offset long, length long, damage string, record_type string, "
    "record_id string, date string, url string, page_id long, refers_to_record string, "
    "payload_digest string, payload_bytes long, payload binary"
)

_IDENTITY_COLUMNS = ("page_id", "url", "content")
_BATCH_BYTES = 8 << 20
_RECORD_OVERHEAD_BYTES = 512
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 16 << 20,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per row and return a manifest of each ``archive`` and its ``records`` count.

    The folder must be new or empty. The payload is ``html`` in UTF-8, or empty if null. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest
    ``page_id`` (nulls last) becomes a response record and the rest, including duplicate rows,
    become revisit records. A null ``url`` becomes ``about:blank``. Other columns are ignored, and
    an empty input writes no files.

    Each archive holds about ``archive_bytes`` of HTML and becomes visible only when complete.
    Writes are idempotent: a retried task writes the same bytes under the same name.
    """
    spark = pages.sparkSession
    output_dir = create_empty_dir(spark, folder)
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))

    def build_manifest() -> DataFrame:
        index = stored(payloads.withColumn("payload", F.length("payload")))
        total_bytes = (
            index.agg(F.sum(F.col("payload") + _RECORD_OVERHEAD_BYTES)).first()[0] or 0
        )
        n_archives = group_count(spark, total_bytes, archive_bytes)
        archive = F.pmod(F.xxhash64("page_id", "url"), n_archives).alias("archive")

        first_page = F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias(
            "first"
        )
        groups = index.where(F.col("payload") >= min_revisit_bytes).groupBy("content")
        duplicates = stored(
            groups.agg(first_page, F.count("*").alias("copies")).where("copies > 1")
        )
        digests = index.select(archive, "content").distinct()
        originals = skew_join_groups(
            digests, duplicates, "content", "copies", "archive"
        ).select("archive", "content", "first.page_id", "first.url")
        by_archive = group_evenly(payloads.select(archive, "*"), "archive")
        return by_archive.cogroup(group_evenly(originals, "archive")).applyInArrow(
            lambda left, right: _write_archive(left, right, output_dir, captured_at),
            "archive string, records long",
        )

    return materialise_result(spark, build_manifest)


def read_warc(
    spark: SparkSession, folder: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files, one row per record or corrupt byte range.

    Every row has ``archive``, ``offset`` and ``length``. A corrupt range adds only the failed check
    as ``damage``; the records after it are recovered. A response has its HTTP body as ``payload``,
    with its length and SHA-1. A revisit has only the digest; see ``resolve_revisits``.
    A record over ``max_record_bytes`` is validated as a stream and has a null ``payload``.
    Empty files and folders produce no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    paths = (
        reader.option("recursiveFileLookup", "true")
        .load(folder)
        .select("_metadata.file_path")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            for rows in _read_archive(path, max_record_bytes):
                yield pa.RecordBatch.from_pylist(rows, schema)

    return paths.mapInArrow(read_partition, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the ``read_warc`` rows without payloads, joining each revisit to its response.

    A revisit gets the response's ``payload_bytes``, and the response's page id as ``refers_to``.
    Both are null if the response is missing from ``records``.
    """
    index = stored(records.drop("payload"))
    revisits = index.where("refers_to_record IS NOT NULL")
    originals = index.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("payload_bytes"),
    )
    revisit_counts = revisits.groupBy("refers_to_record").count()
    referenced = stored(revisit_counts.join(originals, "refers_to_record", "left"))
    resolved = skew_join_groups(
        revisits.drop("payload_bytes"),
        referenced,
        "refers_to_record",
        "count",
        "record_id",
    )
    other_records = index.where("refers_to_record IS NULL")
    return other_records.unionByName(resolved.drop("count"), allowMissingColumns=True)


def _record_id(page_id: int | None, url: str, digest: bytes, occurrence: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest.hex()} {occurrence}').urn}>"


def _encode_records(
    pages: pa.Table, originals: pa.Table, captured_at: str
) -> Iterator[bytes]:
    get_key = itemgetter(*_IDENTITY_COLUMNS)
    original_by_digest = {row["content"]: get_key(row) for row in originals.to_pylist()}
    sorted_rows = pages.sort_by(
        [(name, "ascending") for name in _IDENTITY_COLUMNS]
    ).to_pylist()
    for key, rows in itertools.groupby(sorted_rows, get_key):
        original_key = original_by_digest.get(key[-1])
        for occurrence, row in enumerate(rows):
            payload = row["payload"]
            fields = {
                "WARC-Type": "response",
                "WARC-Record-ID": _record_id(*key, occurrence),
                "WARC-Date": captured_at,
                "WARC-Target-URI": quote(row["url"], _URL_PUNCTUATION),
                "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
                "Content-Type": "application/http;msgtype=response",
            }
            if row["page_id"] is not None:
                fields["Page-ID"] = row["page_id"]
            http_header = (
                "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                f"Content-Length: {len(payload)}\r\n\r\n"
            )
            if original_key and (occurrence or key != original_key):
                payload = b""
                fields |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": REVISIT_PROFILE,
                    "WARC-Refers-To": _record_id(*original_key, 0),
                    "WARC-Refers-To-Target-URI": quote(
                        original_key[1], _URL_PUNCTUATION
                    ),
                    "WARC-Refers-To-Date": captured_at,
                }
            yield encode_record(fields, http_header.encode() + payload)


def _write_archive(
    pages: pa.Table, originals: pa.Table, folder: str, captured_at: str
) -> pa.Table:
    name = f"pages-{pages['archive'][0].as_py():08d}.warc.gz"
    file_system, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/_{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for record in _encode_records(pages, originals, captured_at):
            file.write(record)
    file_system.move(temp_path, f"{path}/{name}")
    return pa.table({"archive": [f"{folder}/{name}"], "records": [len(pages)]})


def _read_archive(uri: str, max_record_bytes: int) -> Iterator[list[dict]]:
    file_system, path = FileSystem.from_uri(uri)
    rows, buffered_bytes = [], 0
    with file_system.open_input_file(path) as file:
        for entry in recover_records(
            io.BufferedReader(file, 1 << 20), file.size(), max_record_bytes
        ):
            details = (
                {"damage": entry.reason}
                if isinstance(entry, Gap)
                else _record_details(entry)
            )
            rows.append(
                {
                    "archive": uri,
                    "offset": entry.offset,
                    "length": entry.length,
                    **details,
                }
            )
            buffered_bytes += sum(
                len(details.get(name) or "") for name in ("url", "payload")
            )
            buffered_bytes += _RECORD_OVERHEAD_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield rows
                rows, buffered_bytes = [], 0
    yield rows


def _record_details(record: Record) -> dict:
    fields = record.fields
    id_match = re.fullmatch(r"-?[0-9]{1,19}", fields.get("page-id", ""))
    details = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": (
            int(id_match[0])
            if id_match and -(2**63) <= int(id_match[0]) < 2**63
            else None
        ),
    }
    if fields["warc-type"] == "revisit":
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        original_id = fields.get("warc-refers-to")
        return details | {"refers_to_record": original_id, "payload_digest": digest}
    return details | {
        "payload_digest": record.payload_digest,
        "payload_bytes": record.payload_bytes,
        "payload": record.block
        and record.block[len(record.block) - record.payload_bytes :],
    }
