"""Encode and parse WARC records (ISO 28500), with recovery from corrupt archives."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from tempfile import SpooledTemporaryFile
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + rb"|WARC/1\.[01]\r\n")
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
# Matches the blank line that ends a header, or a byte sequence that is invalid inside one.
_HEADER_STOP = re.compile(rb"\r\n\r\n|\r[^\n]|[^\r]\n|\nWARC/1\.[01]\r")
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")
_RECORD_END = b"\r\n\r\n"
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_READ_BYTES = 1 << 14


class Record(NamedTuple):
    """A validated record and its byte range in the archive.

    The payload is the HTTP body at the end of the block, or the whole block for non-HTTP records.
    ``block`` is None if it was too large to keep in memory.
    """

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes | None
    payload_bytes: int
    payload_digest: str


class Gap(NamedTuple):
    """A corrupt byte range in which no valid record starts, with its first validation error."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    pass


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(fields: dict[str, str], block: bytes, compress: bool = True) -> bytes:
    """Encode a record with its length and block digest, by default as a separate gzip member."""
    computed = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in (fields | computed).items()
    )
    record = b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, _RECORD_END])
    return gzip.compress(record, compresslevel=4, mtime=0) if compress else record


def recover_records(
    file: BinaryIO, size: int, max_bytes: int, nested: bool = False
) -> Iterator[Record | Gap]:
    """Yield every recoverable record in an archive, and the gaps between them, in file order.

    After a validation error, reading resumes at the next gzip member or version line. A member that
    decompresses to over ``max_bytes`` spills to a temporary file, and a block over that limit is
    validated but not kept. Records and gaps within a member report the member's offset and length.
    """
    position, pending_gap = 0, None
    while position < size:
        with SpooledTemporaryFile(max(max_bytes, 1)) as member:
            try:
                file.seek(position)
                compressed = not nested and file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
                file.seek(position)
                if compressed:
                    end = _inflate(file, member)
                    entries = recover_records(
                        member, member.tell(), max_bytes, nested=True
                    )
                else:
                    entries, end = [
                        _read_uncompressed_record(file, size, max_bytes)
                    ], file.tell()
            except _CorruptRecordError as error:
                pending_gap = pending_gap or Gap(position, 0, str(error))
                position = _search(file, _RECORD_START, position + 1, size)
                continue
            if pending_gap:
                yield pending_gap._replace(length=position - pending_gap.offset)
                pending_gap = None
            for entry in entries:
                yield entry._replace(offset=position, length=end - position)
        position = end
    if pending_gap:
        yield pending_gap._replace(length=size - pending_gap.offset)


def _search(file: BinaryIO, pattern: re.Pattern, position: int, size: int) -> int:
    overlap = len(b"WARC/1.1\r\n")
    for start in range(position, size, _READ_BYTES):
        file.seek(start)
        if match := pattern.search(file.read(_READ_BYTES + overlap)):
            return start + match.start()
    return size


def _inflate(file: BinaryIO, output: BinaryIO) -> int:
    inflater = zlib.decompressobj(wbits=31)
    while not inflater.eof:
        data = file.read(_READ_BYTES)
        if not data:
            raise _CorruptRecordError("truncated gzip member")
        try:
            output.write(inflater.decompress(data))
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
    return file.tell() - len(inflater.unused_data)


def _has_record_end_at(file: BinaryIO, position: int, size: int) -> bool:
    file.seek(min(position, size))
    return file.read(len(_RECORD_END)) == _RECORD_END


def _read_uncompressed_record(file: BinaryIO, size: int, max_bytes: int) -> Record:
    start = file.tell()
    buffer = file.read(_READ_BYTES)
    if buffer.startswith(b"WARC/") and _RECORD_END not in buffer:
        # Load a long header into memory only after finding its terminator.
        stop = _search(file, _HEADER_STOP, start, size)
        if _has_record_end_at(file, stop, size):
            file.seek(start)
            buffer = file.read(stop + len(_RECORD_END) - start)
    header = _HEADER.match(buffer)
    if not header:
        raise _CorruptRecordError("no version line and header")
    lines = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    pairs = [line.partition(":") for line in lines]
    names = [name.lower() for name, _, _ in pairs]
    # A truncated header runs into the next one, which duplicates its mandatory fields.
    mandatory_fields_valid = all(names.count(name) == 1 for name in _MANDATORY_FIELDS)
    if not (mandatory_fields_valid and all(colon for _, colon, _ in pairs)):
        raise _CorruptRecordError("malformed header")
    fields = {name: value.strip() for name, (_, _, value) in zip(names, pairs)}
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("malformed header")

    length = int(fields["content-length"])
    if not _has_record_end_at(file, start + header.end() + length, size):
        raise _CorruptRecordError("wrong content length")
    file.seek(start + header.end())
    content = _read_and_verify_block(file, fields, length, hold=length <= max_bytes)
    file.read(len(_RECORD_END))
    return Record(start, file.tell() - start, fields, *content)


def _read_and_verify_block(
    file: BinaryIO, fields: dict[str, str], length: int, hold: bool
) -> tuple[bytes | None, int, str]:
    """Read a block in chunks and return it (None unless ``hold``) with its payload size and SHA-1.

    Block digest verification is skipped for unknown algorithms.
    """
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    can_verify = algorithm in ("md5", "sha1", "sha256", "sha512")
    block_hash = hashlib.new(algorithm) if can_verify else None
    payload_hash = hashlib.sha1()
    in_http_header = fields.get("content-type", "").startswith("application/http")
    chunks, tail, payload_bytes = [], b"", 0
    for offset in range(0, length, _READ_BYTES):
        chunk = file.read(min(_READ_BYTES, length - offset))
        if hold:
            chunks.append(chunk)
        if can_verify:
            block_hash.update(chunk)
        if in_http_header:
            header, *body = _HTTP_HEADER_END.split(tail + chunk, maxsplit=1)
            in_http_header = not body
            tail = header[-2:]
            chunk = b"".join(body)
        payload_hash.update(chunk)
        payload_bytes += len(chunk)
    if can_verify and not _digest_matches(expected_digest, block_hash.digest()):
        raise _CorruptRecordError("wrong block digest")
    block = b"".join(chunks) if hold else None
    return block, payload_bytes, base64.b32encode(payload_hash.digest()).decode()


def _digest_matches(expected: str, digest: bytes) -> bool:
    """Return whether ``expected``, in lowercase base32 or hex, matches ``digest``."""
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (base32_digest.rstrip("="), digest.hex())
