"""Write and read WARC 1.1 files (ISO 28500), uncompressed or with one gzip member per record.

The reader streams its input and resynchronizes at the next record after any corruption.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from http.client import HTTPException, HTTPResponse
from itertools import chain, count, islice
from types import SimpleNamespace
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cityledger import storage
from cityledger.llm.frames import column, text_bytes
from cityledger.sources.binary_files import created, open_for_reading
from cityledger.sources.manifest import Manifest, map_rows

FILE_BYTES = 1 << 30
IS_ARCHIVE = r"name RLIKE r'\.warc(\.gz)?\z'"

_VERSION = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_READ_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 20
_PAGE_TYPES = {
    "record_id": "string",
    "url": "string",
    "html": "string",
    "file": "string",
    "offset": "long",
}
_PAGES_PER_BATCH = 256


class Span(NamedTuple):
    """A byte range of a file: either one record or the unreadable bytes between records.

    ``digest`` is the SHA-256 of the bytes as stored. ``damage`` is None, ``unreadable``, or ``digest mismatch`` for
    a record whose block does not match its ``WARC-Block-Digest``.
    """

    offset: int
    length: int
    digest: bytes
    headers: dict[str, str]
    damage: str | None


def _format_block_digest(hasher) -> str:
    return base64.b32encode(hasher.digest()).decode()


def build_response_record(
    page_id: str | None, url: str | None, body: bytes, date: str
) -> bytes:
    """Build the HTTP response record for a page. The record id is derived from the content, so reruns are deterministic."""
    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )
    block = _HTTP_HEAD % len(body) + _BLANK_LINE + body
    digest = _format_block_digest(hashlib.sha256(block))
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target_uri} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_bytes = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items()
    ).encode()
    return _VERSION + b"1" + header_bytes + _BLANK_LINE + block + _BLANK_LINE


def write_warc(
    pages: DataFrame,
    output_dir: str,
    date: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write all rows as WARC files in a new ``output_dir`` and return its ``manifest``: ``file``, ``records``, ``bytes``.

    ``date`` is the capture timestamp, such as ``2024-03-01T00:00:00Z``. Null HTML becomes an empty body, a null URL
    becomes ``about:blank``, and rows are not deduplicated. A retried task overwrites its own files.
    """
    spark = pages.sparkSession
    if storage.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    output_dir = storage.qualified_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(values.to_pylist() for values in batch.columns))
        )
        members = (
            gzip.compress(build_response_record(*row, date), compresslevel=4, mtime=0)
            for row in rows
        )
        for file_index, first_member in zip(count(), members):
            file_name = (
                f"{TaskContext.get().partitionId():06d}-{file_index:03d}.warc.gz"
            )
            num_records = 0
            with created(f"{output_dir}/{file_name}") as file:
                for member in chain([first_member], members):
                    file.write(member)
                    num_records += 1
                    if (file_size := file.tell()) >= file_bytes:
                        break
            yield pa.record_batch(
                {"file": [file_name], "records": [num_records], "bytes": [file_size]}
            )

    input_df = pages.select(
        column(id_column).cast("string"), column(url_column), text_bytes(html_column)
    )
    files_df = input_df.toDF("id", "url", "html").mapInArrow(
        write_partition, "file string, records long, bytes long"
    )
    return storage.store(files_df, f"{output_dir}/manifest").frame


def _decompress_gzip_member(file: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks of the gzip member at the current position, leaving the file at the member's end."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    while not decompressor.eof:
        if not (chunk := file.read(_READ_BYTES)):
            raise ValueError("the member is cut off")
        yield decompressor.decompress(chunk)
    file.seek(-len(decompressor.unused_data), 1)


def _check_record(chunks: Iterator[bytes]) -> tuple[dict[str, str], int, str | None]:
    """Return the headers, length and corruption status of the leading record. Raise ``ValueError`` if it is malformed."""
    buffer = b""
    while _BLANK_LINE not in buffer:
        chunk = next(chunks, None)
        if (
            chunk is None
            or len(buffer) > _MAX_HEADER_BYTES
            or buffer[: len(_VERSION)] != _VERSION[: len(buffer)]
        ):
            raise ValueError("no header")
        buffer += chunk
    header_bytes, _, rest = buffer.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if (
        not header_bytes.startswith(_VERSION)
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("no header")

    algorithm, _, expected = headers.get("warc-block-digest", "").lower().partition(":")
    hasher = (
        hashlib.new(algorithm)
        if algorithm in ("md5", "sha1", "sha256", "sha512")
        else None
    )
    remaining = content_length = int(headers["content-length"])
    trailer = b""
    for chunk in chain([rest], chunks):
        if hasher:
            hasher.update(chunk[:remaining])
        trailer = trailer + chunk[remaining : remaining + len(_BLANK_LINE)]
        remaining = max(remaining - len(chunk), 0)
        if len(trailer) >= len(_BLANK_LINE):
            break
    if not trailer.startswith(_BLANK_LINE):
        raise ValueError("the block does not end where its header says")
    digest_ok = not hasher or expected.rstrip("=") in (
        _format_block_digest(hasher).lower().rstrip("="),
        hasher.hexdigest(),
    )
    return (
        headers,
        len(header_bytes) + content_length + 2 * len(_BLANK_LINE),
        None if digest_ok else "digest mismatch",
    )


def _try_read_record(
    file: BinaryIO, offset: int, compressed: bool
) -> tuple[dict[str, str], int, str | None] | None:
    file.seek(offset)
    try:
        if not compressed:
            return _check_record(iter(lambda: file.read(_READ_BYTES), b""))
        chunks = _decompress_gzip_member(file)
        headers, _, error = _check_record(chunks)
        for _ in chunks:
            pass
        return headers, file.tell() - offset, error
    except (ValueError, zlib.error):
        return None


def _find_next_record(
    file: BinaryIO, offset: int, file_size: int, compressed: bool
) -> int:
    """Return the offset of the first readable record after ``offset``, or ``file_size`` if there is none."""
    magic = _GZIP_MAGIC if compressed else _VERSION
    for start in range(offset + 1, file_size, _READ_BYTES):
        file.seek(start)
        for match in re.finditer(
            re.escape(magic), file.read(_READ_BYTES + len(magic) - 1)
        ):
            if _try_read_record(file, start + match.start(), compressed):
                return start + match.start()
    return file_size


def _hash_stored_bytes(file: BinaryIO, offset: int, length: int) -> bytes:
    file.seek(offset)
    hasher = hashlib.sha256()
    for start in range(0, length, _READ_BYTES):
        hasher.update(file.read(min(_READ_BYTES, length - start)))
    return hasher.digest()


def spans(file: BinaryIO, compressed: bool) -> Iterator[Span]:
    """Yield a file's records and the unreadable byte ranges between them, covering every byte exactly once."""
    offset, file_size = 0, file.seek(0, 2)
    while offset < file_size:
        record = _try_read_record(file, offset, compressed)
        headers, length, error = record or (
            {},
            _find_next_record(file, offset, file_size, compressed) - offset,
            "unreadable",
        )
        yield Span(
            offset, length, _hash_stored_bytes(file, offset, length), headers, error
        )
        offset += length


def _extract_html(record: bytes) -> str | None:
    """Return the HTML body of a response record, or None unless it is a readable HTML response with status 200."""
    block = record.partition(_BLANK_LINE)[2].removesuffix(_BLANK_LINE)
    response = HTTPResponse(SimpleNamespace(makefile=lambda _: io.BytesIO(block)))
    try:
        response.begin()
        if response.status != 200 or "html" not in response.headers.get_content_type():
            return None
        body = (
            gzip.decompress(response.read())
            if response.getheader("Content-Encoding") == "gzip"
            else response.read()
        )
        return body.decode(
            response.headers.get_content_charset("utf-8"), errors="replace"
        )
    except (HTTPException, LookupError, EOFError, OSError, ValueError, zlib.error):
        return None


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per valid response record under ``input_dir``: ``record_id``, ``url``, ``html``, ``file``, ``offset``.

    ``html`` is null unless the response is a readable page with status 200. Records are not deduplicated.
    Corrupt records are skipped; run an audit to list them. A directory without archives returns no rows.
    """

    def iter_responses(file: BinaryIO, name: str) -> Iterator[tuple]:
        for span in spans(file, name.endswith(".gz")):
            if not span.damage and span.headers.get("warc-type") == "response":
                file.seek(span.offset)
                record = (
                    gzip.decompress(file.read(span.length))
                    if name.endswith(".gz")
                    else file.read(span.length)
                )
                yield *map(
                    span.headers.get, ("warc-record-id", "warc-target-uri")
                ), _extract_html(record), name, span.offset

    def read_archive(entry: dict) -> Iterator[dict]:
        with open_for_reading(entry["path"]) as file:
            rows = iter_responses(file, entry["name"])
            while batch := list(islice(rows, _PAGES_PER_BATCH)):
                yield dict(zip(_PAGE_TYPES, zip(*batch)))

    manifest = Manifest.of_tree(spark, input_dir)
    schema = ", ".join(map(" ".join, _PAGE_TYPES.items()))
    return map_rows(
        manifest.frame.filter(IS_ARCHIVE), read_archive, schema, manifest.tasks_to_read
    )
