"""Tests for WARC writing and record recovery, using deliberately corrupted synthetic archives."""

import base64
import gzip
import hashlib
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordersentry.llm import queries
from ordersentry.llm.warc import read_warc, resolve_revisits, write_warc
from ordersentry.llm.warc_format import Gap, Record, encode_record, recover_records
from tests.llm.corpora import sort_rows, generate_text, sample_rows, table
from tests.support import get_sample_dir

PAGES_SCHEMA = "page_id long, url string, html string"


def make_record(record_id, compress=True):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "2020-01-01",
    }
    return encode_record(headers, generate_text(record_id, 30).encode(), compress)


def read(data, max_bytes=10_000):
    return list(recover_records(io.BytesIO(data), len(data), max_bytes))


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@settings(deadline=None, database=None, max_examples=300)
@given(st.booleans(), st.integers(0, 2200), st.integers(0, 400), st.binary(max_size=20))
def test_recovers_all_intact_records_after_corruption(
    compress, start, num_deleted, inserted_bytes
):
    records = [make_record(record_id, compress) for record_id in range(6)]
    archive = b"".join(records)
    corrupted = archive[:start] + inserted_bytes + archive[start + num_deleted :]
    entries = read(corrupted)
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    intact_ids = [
        record_id for record_id, data in enumerate(records) if data in corrupted
    ]
    assert {generate_text(record_id, 30).encode() for record_id in intact_ids} <= set(
        blocks
    )
    assert set(blocks) <= {
        generate_text(record_id, 30).encode() for record_id in range(6)
    }
    assert [entry.offset for entry in entries[1:]] == [
        entry.offset + entry.length for entry in entries[:-1]
    ]
    assert sum(entry.length for entry in entries) == len(corrupted)


def test_reads_regular_and_oversized_records_from_single_gzip_member():
    archive = gzip.compress(make_record(0, False) + b"junk" + make_record(1, False))
    assert [type(entry) for entry in read(archive)] == [Record, Gap, Record]
    first, gap, last = read(archive)
    expected = [first._replace(block=None), gap, last._replace(block=None)]
    assert read(archive, max_bytes=100) == expected


def test_oversized_record_is_gap_only_if_validation_fails():
    record = make_record(0, False)
    modified, shortened = record[:-10] + b"#" + record[-9:], record[:-10] + record[-9:]
    assert read(modified, max_bytes=10) == [Gap(0, len(modified), "wrong block digest")]
    assert read(shortened, max_bytes=10) == [
        Gap(0, len(shortened), "wrong content length")
    ]


@pytest.mark.parametrize("header_bytes", range(16_379, 16_386))
def test_handles_http_header_terminator_split_across_reads(header_bytes):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<0>",
        "WARC-Date": "2020-01-01",
    }
    body = "a\r\n\r\nb" * 9000
    block = b"h" * header_bytes + b"\r\n\r\n" + body.encode()
    (record,) = read(
        encode_record(headers | {"Content-Type": "application/http"}, block)
    )
    assert (record.payload_bytes, record.payload_digest) == (len(body), digest(body))


def test_round_trip_of_oversized_pages_and_long_headers(spark, tmp_path):
    large_page = generate_text(0, 20_000)
    long_url = "x://" + "u" * (2 << 20)
    rows = [
        (1, "x://a", large_page),
        (2, "x://b", large_page),
        (3, long_url, "short"),
        (4, "x://d", "short"),
    ]
    write_warc(table(spark, rows, PAGES_SCHEMA), str(tmp_path))
    actual_df = resolve_revisits(read_warc(spark, str(tmp_path), max_record_bytes=1000))
    columns = [
        "page_id",
        "length(url)",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "damage",
    ]
    assert sort_rows(actual_df.selectExpr(*columns).collect()) == [
        (page_id, len(url), len(html), digest(html), original_id, None)
        for (page_id, url, html), original_id in zip(rows, [None, 1, None, 3])
    ]


def test_gaps_are_reported_as_rows(spark, tmp_path):
    first = make_record(0)
    corrupted = make_record(1)[:-20] + bytes(40_000)
    last = make_record(2, False)
    (tmp_path / "a b%.warc.gz").write_bytes(first + corrupted + last)
    (tmp_path / "empty.warc").touch()
    actual_df = read_warc(spark, str(tmp_path)).select(
        "offset", "length", "damage", "record_id"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (0, len(first), None, "<0>"),
        (len(first), len(corrupted), "truncated gzip member", None),
        (len(first + corrupted), len(last), None, "<2>"),
    ]


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip_of_edge_case_rows(spark, tmp_path, spread_out, least):
    nested_record = make_record(0, False).decode()
    long_text = generate_text(0, 300_000)
    rows = [(page_id, "x://hot", "the hot page") for page_id in range(100, 160)]
    rows += [
        (2, None, None),
        (1, "x://a\r\nb: é", ""),
        (3, "", nested_record),
        (4, "x://l", long_text),
    ]
    rows += [
        (5, "x://t", "twice é"),
        (5, "x://t", "twice é"),
        (None, "x://n", "twice é"),
    ]
    output_dir = str(tmp_path / "my archives")
    write_stats_df = write_warc(
        table(spark, rows, PAGES_SCHEMA), output_dir, min_revisit_bytes=least
    )
    assert sum(row.records for row in write_stats_df.collect()) == len(rows)

    expected = []
    expected_payloads = []
    first_id_by_payload = {}
    for page_id, _, page in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (page or "").encode()
        original_id = (
            first_id_by_payload.get(payload) if len(payload) >= least else None
        )
        first_id_by_payload.setdefault(payload, page_id)
        record_type = "response" if original_id is None else "revisit"
        expected.append((page_id, len(payload), digest(page), record_type, original_id))
        expected_payloads.append((page_id, payload if original_id is None else None))
    records = read_warc(spark, output_dir)
    assert sort_rows(records.select("page_id", "payload").collect()) == sort_rows(
        expected_payloads
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    resolved = resolve_revisits(records).select(columns).collect()
    assert sort_rows(resolved) == sort_rows(expected)


def test_handles_empty_input_and_rejects_non_empty_output_dir(spark, tmp_path):
    assert write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path)).count() == 0
    assert resolve_revisits(read_warc(spark, str(tmp_path))).count() == 0
    (tmp_path / "earlier.warc").touch()
    with pytest.raises(FileExistsError):
        write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path))


def test_query_round_trips_every_page(spark):
    actual_df = queries.archived_pages(spark, get_sample_dir("sf0.01")).select(
        "page_id", "payload_digest"
    )
    expected = [
        (page["page_id"], digest(page["html"])) for page in sample_rows("pages")
    ]
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
