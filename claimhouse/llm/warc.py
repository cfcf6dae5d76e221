"""Read and write WARC 1.1 web archives, with one gzip member per record.

All I/O goes through Spark's built-in reader and writer, so it works on any file system Spark supports and task
retries leave no partial files.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import islice
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timezone,
    date_format,
    lit,
    sha1,
    struct,
    timestamp_seconds,
    to_utc_timestamp,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from claimhouse.llm.batches import encode_utf8, iter_text_chunks
from claimhouse.operators.joins import lookup_join
from claimhouse.session import materialize
from claimhouse.sources.folders import Folder

# The WARC 1.1 profile URI for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_CHUNK_BYTES = 1 << 13
_RECORDS_PER_BATCH = 1000


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_headers(first_line: str, headers: Mapping[str, Any]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _target_uri(capture: Mapping[str, Any]) -> str:
    return quote(capture["url"] or UNKNOWN_URL, safe=string.punctuation)


def _record_id(capture: Mapping[str, Any], digest: str) -> str:
    """Build a deterministic record ID, so a revisit can reference a record written by another task."""
    name = f"{capture['page_id']} {capture['url']} {capture['date']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(
    capture: Mapping[str, Any], original: Mapping[str, Any] | None, payload: bytes
) -> bytes:
    digest = payload_digest(payload)
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _gzip(data: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(data) + compressor.flush()


def _compress_records(
    batches: Iterable[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    """Gzip each record and strip the trailing zero byte, which the text writer restores as its line separator.

    That byte is the most significant byte of the uncompressed size. It is nonzero for records of 16 MB or more, so
    an empty member is appended to supply the zero.
    """

    def compress_record(record: bytes) -> bytes:
        member = _gzip(record, level)
        return (member + _gzip(b"", level) if member[-1] else member)[:-1]

    for batch in batches:
        for rows, payloads in iter_text_chunks(batch["payload"]):
            records = map(
                _serialize_record,
                batch["capture"][rows].to_pylist(),
                batch["original"][rows].to_pylist(),
                payloads,
            )
            yield pa.record_batch(
                {"member": pa.array(map(compress_record, records), pa.binary())}
            )


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new directory of `.warc.gz` files.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID is stored as a
    response, and the others as revisits that reference it. All rows with that ID are responses; null IDs sort lowest.

    A null `html` becomes an empty payload, a null or empty URL `about:blank`, and a null timestamp the Unix epoch.
    Spaces, control characters and non-ASCII characters in URLs are percent-encoded. Other columns are ignored. Each
    task writes one file, and payloads are never truncated.
    """
    spark = pages.sparkSession
    payload = encode_utf8("html")
    timestamp = coalesce(captured_at.cast("timestamp"), timestamp_seconds(lit(0)))
    date = date_format(
        to_utc_timestamp(timestamp, current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"
    )
    capture = struct(
        col("page_id").cast("long").alias("page_id"),
        encode_utf8("url").alias("url"),
        date.alias("date"),
    )
    captures = pages.select(
        capture.alias("capture"),
        sha1(payload).alias("digest"),
        payload.alias("payload"),
    )

    by_digest = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.max("capture").alias("original"), count("*").alias("pages")
    ).where("pages > 1")
    matched = lookup_join(
        captures, materialize(originals, "originals"), "digest", "capture"
    )
    is_revisit = ~col("capture.page_id").eqNullSafe(col("original.page_id"))
    records = matched.select(
        "capture", when(is_revisit, col("original")).alias("original"), "payload"
    )
    members = records.mapInArrow(
        partial(_compress_records, level=compression_level), "member binary"
    )
    members.select(col("member").cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )

    folder = Folder(spark, path)
    for file in spark.read.text(path).inputFiles():
        name = file.rpartition("/")[2]
        folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def _iter_gzip_members(content: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    position = 0
    while position < len(content):
        offset = position
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            if not (chunk := content[position : position + _READ_CHUNK_BYTES]):
                raise ValueError(f"the record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(chunk))
            position += len(chunk) - len(decompressor.unused_data)
        yield offset, position - offset, b"".join(chunks)


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = data.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _iter_captures(content: memoryview) -> Iterator[dict[str, Any]]:
    for offset, length, member in _iter_gzip_members(content):
        warc_headers, body = _parse_headers(member)
        if member and len(body) - len(_BLANK_LINE) != _parse_int(
            warc_headers.get("content-length")
        ):
            raise ValueError(
                f"the gzip member at byte {offset} is not one whole record"
            )
        if warc_headers.get("warc-type") in ("response", "revisit"):
            http_headers, payload = _parse_headers(body[: -len(_BLANK_LINE)])
            if warc_headers["warc-type"] == "response":
                size = len(payload)
                digest = payload_digest(payload)
            else:
                size = _parse_int(http_headers.get("content-length"))
                payload = None
                digest = (
                    warc_headers.get("warc-payload-digest", "").removeprefix("sha1:")
                    or None
                )
            yield {
                "offset": offset,
                "length": length,
                "record_type": warc_headers["warc-type"],
                "url": warc_headers.get("warc-target-uri"),
                "captured_at": warc_headers.get("warc-date"),
                "page_id": _parse_int(warc_headers.get("page-id")),
                "refers_to": _parse_int(warc_headers.get("refers-to-page-id")),
                "payload_bytes": size,
                "payload_digest": digest,
                "payload": payload,
            }


def _parse_warc_files(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(batch["path"].to_pylist(), batch["content"]):
            records = (
                capture | {"file": file}
                for capture in _iter_captures(memoryview(content.as_buffer()))
            )
            try:
                while rows := list(islice(records, _RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(rows, schema)
            except (ValueError, zlib.error) as exc:
                raise ValueError(f"Cannot read {file}: {exc}") from exc


def read_warc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Read the response and revisit records in a directory of `.warc.gz` files, with the columns of `RECORDS_SCHEMA`.

    Payload size and digest are computed from the data for responses. For revisits they come from the headers, which
    describe the full payload. Other record types are skipped, and a corrupt file raises an error with its path. Each
    task loads one whole file at a time, so files should be no larger than a few hundred megabytes.
    """
    schema = (
        RECORDS_SCHEMA
        if with_payloads
        else RECORDS_SCHEMA.remove(RECORDS_SCHEMA.get_field_index("payload"))
    )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .select("path", "content")
    )
    records = files.mapInArrow(
        partial(_parse_warc_files, schema=schema), from_arrow_schema(schema)
    )
    return records.withColumn("captured_at", col("captured_at").try_cast("timestamp"))
