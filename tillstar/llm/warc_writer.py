"""Write web pages as WARC 1.1 archives, with one gzip member per record."""

import base64
import gzip
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha1, struct, unhex

from tillstar.llm.words import SLICE_BYTES, iter_text_slices
from tillstar.operators.joins import HotKeys, join_dimension
from tillstar.paths import StoragePath
from tillstar.workspace import (
    run_in_parallel,
    materialize,
    drop_materialized,
    without_leftover_shuffles,
)

PAGE_ID_FIELD = "page-id"
DEFAULT_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_LEVEL = 3
MAX_CONCURRENT_RENAMES = 32

_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 128 << 20,
) -> None:
    """Write rows of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Each page produces a response record with its UTF-8 HTML, a request record, and a metadata record
    with its ID; the last two reference the response in ``WARC-Concurrent-To``. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the largest (ID, URL) is written as a
    response, and the others as revisit records that reference it and omit the payload. Each task rolls
    over to a new file after about ``file_bytes``, without splitting a capture.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank`` and a null ID is omitted.
    Invalid URL characters are percent-encoded. Record IDs are derived from the page and ``captured_at``
    (default: now), so a retried task writes identical bytes and a duplicate row writes the same
    capture twice. Pages are never truncated, other columns are ignored, and empty input produces a
    directory with no records.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page = struct("page_id", coalesce("url", lit(DEFAULT_URL)).alias("url")).alias(
        "page"
    )
    captures = pages.select(
        page, coalesce("html", lit("")).cast("binary").alias("payload")
    )
    captures = captures.withColumn("digest", unhex(sha1("payload")))

    digests = materialize(
        captures.select("digest", "page", length("payload").alias("size"))
    )
    digest_groups = digests.filter(col("size") >= min_revisit_bytes).groupBy("digest")
    digest_groups = digest_groups.agg(
        F.max("page").alias("original"), count("*").alias("copies")
    )
    originals = materialize(digest_groups.filter(col("copies") > 1).drop("copies"))
    captures = join_dimension(
        captures, originals, "digest", "left", HotKeys(digests, "digest", ["page"])
    )

    # Spark's text writer passes raw bytes to any file system and commits each task's files exactly once.
    # It requires a line separator, so use that to write each row's last byte, which is always zero.
    row_bytes = min(file_bytes, SLICE_BYTES)
    members = captures.mapInArrow(
        partial(_compress_captures, date=date, row_bytes=row_bytes), "members binary"
    )
    writer = members.select(col("members").cast("string")).write.option(
        "maxRecordsPerFile", file_bytes // row_bytes
    )
    with without_leftover_shuffles(spark):
        writer.text(path, compression="none", lineSep="\0")
    drop_materialized(digests, originals)

    def rename_to_warc(filename: str) -> None:
        archive_path = StoragePath(
            spark, f"{path}/{filename.removesuffix('.txt')}.warc.gz"
        )
        StoragePath(spark, f"{path}/{filename}").rename_to(archive_path)

    run_in_parallel(
        spark,
        rename_to_warc,
        StoragePath(spark, f"{path}/part-*.txt").matching_names(),
        MAX_CONCURRENT_RENAMES,
    )


def _compress_captures(
    batches: Iterator[pa.RecordBatch], date: str, row_bytes: int
) -> Iterator[pa.RecordBatch]:
    members = bytearray()
    for batch in batches:
        for row_slice, payloads in iter_text_slices(batch["payload"]):
            for capture, payload in zip(
                batch[row_slice].drop_columns("payload").to_pylist(),
                payloads,
                strict=True,
            ):
                for record in _build_capture_records(
                    **capture, payload=payload, date=date
                ):
                    members += gzip.compress(record, GZIP_LEVEL, mtime=0)
                if len(members) >= row_bytes:
                    yield _pack_gzip_members(members)
                    members.clear()
    if members:
        yield _pack_gzip_members(members)


def _pack_gzip_members(members: bytearray) -> pa.RecordBatch:
    """Pack gzip members into a single-row batch, dropping the last byte.

    That byte is the high byte of the gzip trailer's size field, which is zero for a small metadata record.
    """
    return pa.record_batch({"members": pa.array([bytes(members[:-1])], pa.binary())})


def _build_capture_records(
    page: dict, digest: bytes, original: dict | None, payload: bytes, date: str
) -> list[bytes]:
    def make_record_id(target_page: dict, record_type: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((target_page['page_id'], target_page['url'], digest, date, record_type))).urn}>"

    def build_record(
        record_type: str, content_type: str, block: bytes, fields: Mapping[str, str]
    ) -> bytes:
        header = {
            "WARC-Type": record_type,
            "WARC-Record-ID": make_record_id(page, record_type),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        header |= {**fields, "Content-Type": content_type, "Content-Length": len(block)}
        header_lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
        return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"

    uri = quote(page["url"], _URL_SAFE_CHARS)
    host, _, resource = uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    response_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    record_type, payload_fields = "response", {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}"
    }
    if original not in (None, page):
        record_type, payload = "revisit", b""
        payload_fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original, "response"),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URL_SAFE_CHARS),
            "WARC-Refers-To-Date": date,
        }
    concurrent_fields = {"WARC-Concurrent-To": make_record_id(page, record_type)}
    metadata = (
        "" if page["page_id"] is None else f"{PAGE_ID_FIELD}: {page['page_id']}\r\n"
    )
    return [
        build_record(
            record_type,
            "application/http; msgtype=response",
            response_header.encode() + payload,
            payload_fields,
        ),
        build_record(
            "request",
            "application/http; msgtype=request",
            request.encode(),
            concurrent_fields,
        ),
        build_record(
            "metadata", "application/warc-fields", metadata.encode(), concurrent_fields
        ),
    ]
