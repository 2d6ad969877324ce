"""Read WARC archives and assemble their records into one nested row per capture.

A capture's records need not be adjacent or even in the same file. They are joined on the ids in
``WARC-Concurrent-To``, which crawlers write in either direction.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    rtrim,
    sha1,
    struct,
    when,
)

from tillstar.llm.words import SLICE_BYTES
from tillstar.operators.joins import HotKeys, join_dimension
from tillstar.workspace import materialize

DAMAGED = "damaged"
CAPTURE_TYPES = ("response", "revisit", "resource")

_RAW_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "header": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
_WARC_MAGIC = b"WARC/"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,10})\s", re.IGNORECASE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)

Batches = Iterator[pa.RecordBatch]
OpenArchives = Iterator[tuple[str, BinaryIO]]


def read_records(spark: SparkSession, path: str, salvage: bool = False) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` into one row per record.

    ``payload`` is the record's content block, excluding the ``http_head`` of an HTTP message.
    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are computed from it. ``fields`` holds the
    name/value pairs of an ``application/warc-fields`` block. Missing headers are null.

    A file with a malformed or truncated record yields the preceding records, followed by a ``damaged``
    record whose payload is the error message. Decompression errors fail the job unless ``salvage`` is
    set, in which case they are reported the same way.

    Each compressed file is streamed through a single task, regardless of size. A file is loaded fully
    into memory only if it is uncompressed or ``salvage`` is set.
    """

    def load_archives(pattern: str, file_format: str, **options: str) -> DataFrame:
        return spark.read.load(
            path,
            file_format,
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
            **options,
        )

    def parse_records(
        df: DataFrame, opened: Callable[[Batches], OpenArchives]
    ) -> DataFrame:
        schema = "archive string, header string, http_head string, payload binary"
        return df.mapInArrow(partial(_parse_archives, opened=opened), schema)

    binary_files = load_archives(
        "*.{warc,warc.gz}" if salvage else "*.warc", "binaryFile"
    ).select("path", "content")
    raw_records = parse_records(binary_files, _open_in_memory_archives)
    if not salvage:
        chunks = load_archives("*.warc.gz", "text", lineSep=_WARC_MAGIC.decode())
        chunks = chunks.select(
            col("_metadata.file_path").alias("path"), col("value").cast("binary")
        )
        raw_records = raw_records.union(parse_records(chunks, _open_streamed_archives))

    def get_header_values(name: str) -> Column:
        return regexp_extract_all(
            "header", lit(rf"\n(?i:{name}):[ \t]*<?([^\r\n>]*)"), 1
        )

    def get_header(name: str) -> Column:
        return rtrim(get(get_header_values(name), 0))

    def extract_fields(group: int, name: str) -> Column:
        field_pattern = lit(r"(?md)^([^:\s]+):[ \t]*([^\r\n]*)")
        return regexp_extract_all(
            col("payload").cast("string"), field_pattern, group
        ).alias(name)

    has_fields = get_header("Content-Type").ilike("application/warc-fields%")
    return raw_records.select(
        get_header("WARC-Record-ID").alias("record_id"),
        lower(get_header("WARC-Type")).alias("record_type"),
        get_header_values("WARC-Concurrent-To").alias("concurrent_to"),
        get_header("WARC-Refers-To").alias("refers_to"),
        get_header("WARC-Target-URI").alias("target_uri"),
        get_header("WARC-Date").try_cast("timestamp").alias("date"),
        "archive",
        "http_head",
        when(
            has_fields,
            arrays_zip(extract_fields(1, "name"), extract_fields(2, "value")),
        ).alias("fields"),
        F.length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "payload",
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Assemble one row per response, revisit or resource record.

    The output columns are ``capture_id``, ``response``, ``request``, ``metadata`` and ``original``.
    Records are nested with all their input columns, so drop ``payload`` first if it is not needed.

    A request or metadata record belongs to a capture if either references the other as concurrent.
    Metadata can also be linked the same way through the capture's request. ``request`` is the matching
    request with the smallest id, or null if there is none. ``metadata`` is an array sorted by id.

    For a revisit, ``original`` holds the ``response`` and ``metadata`` of the referenced capture, or null
    if that capture is missing. Records are deduplicated by id. Records with a null id or no matching
    capture are dropped.
    """
    nested = records.filter(isnotnull("record_id")).select(
        "record_id", struct("*").alias("record")
    )
    nested = materialize(nested.dropDuplicates(["record_id"]))
    record_type = col("record.record_type")
    responses = nested.filter(record_type.isin(*CAPTURE_TYPES))
    responses = responses.withColumnsRenamed(
        {"record_id": "capture_id", "record": "response"}
    )

    related = _memberships(nested).join(
        nested.filter(record_type.isin("request", "metadata")), "record_id"
    )
    metadata = collect_list(when(record_type == "metadata", col("record")))
    sorted_metadata = array_sort(
        metadata, lambda a, b: when(a["record_id"] < b["record_id"], -1).otherwise(1)
    )
    related_by_capture = related.groupBy("capture_id").agg(
        min_by("record", when(record_type == "request", col("record_id"))).alias(
            "request"
        ),
        sorted_metadata.alias("metadata"),
    )
    captures = responses.join(related_by_capture, "capture_id", "left")
    return _resolve_revisits(
        materialize(captures.withColumn("metadata", coalesce("metadata", array())))
    )


def metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of field ``name`` in a capture's metadata records, or null if it is missing."""
    fields = flatten(array_compact(metadata["fields"]))
    return get(F.filter(fields, lambda field: lower(field["name"]) == name.lower()), 0)[
        "value"
    ]


def _memberships(nested: DataFrame) -> DataFrame:
    """Return (``capture_id``, ``record_id``) pairs for records concurrent to a capture or to its request."""
    edges = nested.select("record_id", explode("record.concurrent_to").alias("other"))
    undirected = edges.union(edges.select("other", "record_id"))
    record_types = nested.select(
        col("record_id").alias("other"), col("record.record_type").alias("kind")
    )
    links = materialize(
        undirected.join(
            record_types.filter(col("kind").isin("request", *CAPTURE_TYPES)), "other"
        )
    )
    direct = links.filter(col("kind") != "request").select(
        col("other").alias("capture_id"), "record_id"
    )
    via_request = links.filter(col("kind") == "request").join(
        direct.withColumnRenamed("record_id", "other"), "other"
    )
    return direct.unionByName(via_request.select("capture_id", "record_id")).distinct()


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    is_revisit = col("response.record_type") == "revisit"
    original = struct("response", "metadata").alias("original")
    originals = captures.filter(~is_revisit).select(
        col("capture_id").alias("refers_to"), original
    )
    revisits = captures.filter(is_revisit).withColumn(
        "refers_to", col("response.refers_to")
    )
    resolved = join_dimension(
        revisits,
        originals,
        "refers_to",
        "left",
        HotKeys(revisits, "refers_to", ["capture_id"]),
    )
    return captures.filter(~is_revisit).unionByName(
        resolved.drop("refers_to"), allowMissingColumns=True
    )


class _ReassembledStream(io.RawIOBase):
    """Reassemble a file that Spark's text reader decompressed and split on every ``WARC/``, even inside payloads."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = iter(chunks)
        self._current = io.BytesIO(next(self._pieces, b""))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (bytes_read := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(_WARC_MAGIC + chunk)
        return bytes_read


def _open_streamed_archives(batches: Batches) -> OpenArchives:
    """Yield each archive's path and stream. Gzip is not splittable, so one task gets all its chunks in order."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for archive, chunks in groupby(rows, itemgetter(0)):
        yield archive, io.BufferedReader(_ReassembledStream(map(itemgetter(1), chunks)))


def _open_in_memory_archives(batches: Batches) -> OpenArchives:
    for batch in batches:
        for archive, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            yield archive, (
                gzip.GzipFile(fileobj=stream)
                if content.as_buffer()[:2] == b"\x1f\x8b"
                else stream
            )


def _parse_archives(
    batches: Batches, opened: Callable[[Batches], OpenArchives]
) -> Batches:
    records, buffered_bytes = [], 0
    for archive, stream in opened(batches):
        for header, block in _iter_raw_records(stream):
            is_http = _HTTP_CONTENT_TYPE_PATTERN.search(header)
            http_head, _, payload = (
                block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
            )
            headers = {
                "header": header.decode(errors="replace"),
                "http_head": http_head.decode("latin-1") or None,
            }
            records.append({"archive": archive, **headers, "payload": payload})
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RAW_RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RAW_RECORD_SCHEMA)


def _iter_raw_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and content block of each record in a file, using ``Content-Length`` to delimit blocks."""
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            lines = [line]
            while lines[-1].strip():
                lines.append(stream.readline())
            header = b"".join(lines)
            if not header.startswith(_WARC_MAGIC) or not (
                length := _CONTENT_LENGTH_PATTERN.search(header)
            ):
                raise ValueError("A record has no version or no length.")
            if len(block := stream.read(int(length[1]))) < int(length[1]):
                raise EOFError("A record is cut off.")
            yield header, block
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield f"WARC/1.1\r\nWARC-Type: {DAMAGED}\r\n".encode(), str(error).encode()
