"""Read and write web pages as WARC 1.1 archives.

Each record is a separate gzip member, so it can be fetched by offset. Duplicate payloads are stored
once; the other pages become revisit records that refer to the original.

An archive directory is valid only once it has a completion marker, which is written last.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timezone,
    date_format,
    expr,
    lit,
    struct,
    to_timestamp,
    to_utc_timestamp,
)

from notespan.llm.side_input import open_file
from notespan.operators.joins import lookup
from notespan.session import default_settings
from notespan.sources.files import HadoopFolder
from notespan.sources.scratch import LOW_FOOTPRINT_SPARK_CONF, Workspace

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 << 10

# On an object store a rename is a server-side copy, so the calling threads only wait on I/O.
_MAX_CONCURRENT_RENAMES = 32

# Marker files: the first names the committed staging directory, the second signals completion.
_WRITTEN, _COMPLETE = "_WRITTEN", "_COMPLETE"

# Spark loads archives up to this size as one binary value. Tasks open larger archives directly.
_INLINE_BYTES = 64 << 20


class WarcRecord(NamedTuple):
    """A record's gzip member offset and length, headers keyed by lowercase name, and payload."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes

    @property
    def is_revisit(self) -> bool:
        """Whether the payload is stored in another record."""
        return self.headers["warc-type"] == "revisit"

    def number(self, header: str) -> int | None:
        """Return a header's value as an integer, or None if it is missing."""
        return int(self.headers[header]) if header in self.headers else None

    def payload_bytes(self) -> int | None:
        """Return the payload size in bytes; for a revisit, the size of the original payload."""
        return self.number("payload-length") if self.is_revisit else len(self.payload)

    def payload_digest(self) -> str | None:
        """Return the full payload's SHA-1 hex digest, verified if this record stores the payload.

        Raises:
            ValueError: If the payload does not match the digest in the header.
        """
        algorithm, _, expected_digest = self.headers.get(
            "warc-payload-digest", ""
        ).partition(":")
        expected_digest = (
            base64.b32decode(expected_digest).hex() if algorithm == "sha1" else None
        )
        if self.is_revisit:
            return expected_digest
        digest = hashlib.sha1(self.payload).hexdigest()
        if expected_digest not in (None, digest):
            raise ValueError(
                f"The payload of the record at offset {self.offset} is damaged."
            )
        return digest


def write_archives(
    pages: DataFrame,
    path: str,
    crawl_time: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write a directory of ``.warc.gz`` files with one record per page.

    Among pages with the same payload, the one with the largest id becomes the response record and
    the rest become revisits. Null ``html`` becomes an empty payload, a null ``url`` becomes
    ``about:blank``, and null ids sort lowest. Rows tied for the largest id are all responses. Other
    columns are ignored, and empty input produces a complete directory with no records.

    An interrupted write can be resumed by rerunning it with the same path.

    Args:
        pages: DataFrame with ``page_id``, ``url``, ``html`` and an optional ``captured_at`` timestamp.
        crawl_time: Default timestamp for pages without one, such as ``2024-05-01T00:00:00Z``.
        min_revisit_bytes: Minimum payload size to deduplicate; below it, a revisit saves no space.
        archive_bytes: Maximum file size. Only a file with a single record may exceed it.

    Raises:
        FileExistsError: If the directory is already complete or contains unrelated files.
    """
    folder = HadoopFolder(pages.sparkSession, path)
    if folder.exists(_COMPLETE) or folder.names() and not folder.exists(_WRITTEN):
        raise FileExistsError(f"{path} holds files already.")
    if not folder.exists(_WRITTEN):
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        with Workspace() as workspace:
            records_df = _with_originals(
                pages, crawl_time, min_revisit_bytes, workspace
            )
            _write_files(records_df, f"{folder.path}/{staging_dir}", archive_bytes)
        folder.publish_text(_WRITTEN, staging_dir)

    staging_dir = folder.read_text(_WRITTEN)
    pending_files = folder.names(staging_dir)
    archive_names = (f"{name.removesuffix('.txt')}.warc.gz" for name in pending_files)
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                folder.move,
                (f"{staging_dir}/{name}" for name in pending_files),
                archive_names,
            )
        )
    folder.publish_text(_COMPLETE, "")


def read_archive_files(
    spark: SparkSession, path: str, foreign: bool = False
) -> DataFrame:
    """Return the ``path`` and ``content`` (null for large files) of each archive in a directory.

    Args:
        foreign: Skip the completion marker check, for archives written by another tool.

    Raises:
        FileNotFoundError: If the completion marker from `write_archives` is missing.
    """
    if not foreign and not HadoopFolder(spark, path).exists(_COMPLETE):
        raise FileNotFoundError(f"{path} is not a complete folder of archives.")
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    small_files = files.where(col("length") <= _INLINE_BYTES).select("path", "content")
    large_files = files.where(col("length") > _INLINE_BYTES).selectExpr(
        "_metadata.file_path", "NULL"
    )
    return small_files.union(large_files)


def open_archive(path: str, content: pa.BinaryScalar) -> BinaryIO:
    """Open a row from `read_archive_files` as a binary stream inside a task."""
    return pa.BufferReader(content.as_buffer()) if content.is_valid else open_file(path)


def iter_records(archive: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the response and revisit records in a stream, decompressing one at a time.

    Raises:
        ValueError: If the archive is truncated mid-record.
    """
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        decompressed_chunks = []
        length = 0
        while not decompressor.eof:
            if not (chunk := buffer or archive.read(_READ_BYTES)):
                raise ValueError(f"The record at offset {offset} is cut off.")
            decompressed_chunks.append(decompressor.decompress(chunk))
            buffer = decompressor.unused_data
            length += len(chunk) - len(buffer)

        raw_headers, _, block = b"".join(decompressed_chunks).partition(_BLANK_LINE)
        fields = (
            line.partition(":")
            for line in raw_headers.decode(errors="replace").split("\r\n")
        )
        headers = {name.lower(): value.strip() for name, _, value in fields}
        if headers.get("warc-type") in ("response", "revisit"):
            payload = block[: int(headers["content-length"])].partition(_BLANK_LINE)[2]
            yield WarcRecord(offset, length, headers, payload)
        offset += length


def _with_originals(
    pages: DataFrame, crawl_time: str, min_revisit_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return each ``payload`` and ``page``, plus the ``original`` page for duplicate payloads."""
    captured_at = to_timestamp(lit(crawl_time))
    if "captured_at" in pages.columns:
        captured_at = coalesce(col("captured_at").try_cast("timestamp"), captured_at)
    captured_at_utc = to_utc_timestamp(captured_at, current_timezone())
    date = date_format(captured_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date")
    page = struct(expr("bigint(page_id) AS id"), expr("binary(url) AS url"), date)
    payloads = pages.select(
        page.alias("page"), expr("binary(coalesce(html, '')) AS payload")
    )
    # SHA-1 collisions can be crafted, so the deduplication key includes a second hash.
    hashed_df = payloads.withColumn(
        "content", expr("concat(sha1(payload), hex(xxhash64(payload)))")
    )

    payload_groups = hashed_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals_df = payload_groups.agg(
        F.max("page").alias("original"), count("*").alias("pages")
    )
    originals_df = workspace.store(originals_df.where("pages > 1"))
    skew_options = {
        "key_counts": originals_df.select("content", "pages"),
        "rows_per_task": 10_000,
    }
    joined_df = lookup(
        hashed_df, originals_df, "content", spread_by="page", **skew_options
    )
    return joined_df.select("payload", "page", "original")


def _write_files(records_df: DataFrame, path: str, archive_bytes: int) -> None:
    """Write each archive as a single-line text file whose line separator supplies the last byte.

    Spark's writer supports any file system and commits each file once, even if tasks are retried.
    """

    def build_archive_batch(members: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch(
            [[b"".join([*members[:-1], members[-1][:-1]])]], ["archive"]
        )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            member = zlib.compress(_serialize_record(**row), 3, _GZIP_WINDOW)
            # The last byte is the high byte of gzip's size field. From 16 MiB up it is nonzero,
            # so append an empty member to supply the trailing zero.
            member += gzip.compress(b"", mtime=0) if member[-1] else b""
            if members and size + len(member) > archive_bytes:
                yield build_archive_batch(members)
                members, size = [], 0
            members.append(member)
            size += len(member)
        if members:
            yield build_archive_batch(members)

    writer = (
        records_df.mapInArrow(build_archives, "archive binary")
        .selectExpr("string(archive)")
        .write
    )
    with default_settings(records_df.sparkSession, LOW_FOOTPRINT_SPARK_CONF):
        writer.option("maxRecordsPerFile", 1).text(path, "none", lineSep="\0")


def _serialize_record(payload: bytes, page: dict, original: dict | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def build_id_and_uri(page_info: dict) -> tuple[str, str]:
        uri = quote(page_info["url"] or b"about:blank", _URI_PUNCTUATION)
        name = f"{uri} {page_info['date']} {page_info['id']} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", uri

    record_id, target_uri = build_id_and_uri(page)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": page["date"],
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["id"],
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers)
    if original is None or original["id"] == page["id"]:
        block += payload
    else:
        original_id, original_uri = build_id_and_uri(original)
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["id"],
            "Payload-Length": len(payload),
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _serialize_headers(first_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE
