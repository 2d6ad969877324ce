import base64
import gzip
import random
import zlib
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
import pytest

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    collect_rows,
)
from tests.llm.corpora import write_parquet_tables
from tillstar.llm.queries import archived_pages
from tillstar.llm.sql import ARCHIVED_PAGES
from tillstar.llm.warc_reader import assemble_captures, read_records
from tillstar.llm.warc_writer import write_archives

PAGES = "page_id long, url string, html string"


def make_warc_record(
    record_type: str, record_id: str, *concurrent_ids: str, refers_to: str | None = None
) -> bytes:
    """Build a synthetic WARC record whose header formatting differs slightly from the library's writer."""
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"content-length:  {len(record_id)}",
    ]
    lines += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    lines += [f"WARC-Refers-To: <{refers_to}>"] if refers_to else []
    return "\r\n".join([*lines, "", record_id, "", ""]).encode()


def test_archived_pages_matches_sql(spark, odd):
    assert_matches_sql(archived_pages(spark, odd), ARCHIVED_PAGES, odd)


def test_duplicates_of_at_least_1000_bytes_become_revisits_of_last_page(
    spark, tmp_path, many_partitions
):
    html = (
        ["é" * 500] * 400
        + ["x" * 999] * 3
        + [None, "", None]
        + [f"{i}" * 1000 for i in range(300)] * 2
    )
    pages = pa.table(
        {
            "page_id": range(len(html)),
            "url": ["http://a.test/"] * len(html),
            "html": html,
        }
    )
    input_dir = write_parquet_tables(tmp_path, pages=pages)
    captures_df = archived_pages(spark, input_dir)
    assert_matches_sql(captures_df, ARCHIVED_PAGES, input_dir)
    assert captures_df.filter("refers_to = 399").count() == 399


def test_edge_case_payloads_round_trip_unchanged(spark, tmp_path):
    embedded_record = make_warc_record("response", "fake").decode()
    rows = [
        (1, None, None),
        (2, "http://a.test/ü x\r\nWARC-Type: request", embedded_record),
        (None, "", "😀\0" * 2_000_000),
    ]
    write_archives(
        create_dataframe(spark, [*rows, rows[1]], PAGES),
        str(tmp_path / "out"),
        file_bytes=1,
    )
    captures_df = assemble_captures(read_records(spark, str(tmp_path / "out")))
    escaped_url = "http://a.test/%C3%BC%20x%0D%0AWARC-Type:%20request"
    assert_same_rows(
        collect_rows(
            captures_df.select(
                "metadata.fields", "request.target_uri", "response.payload"
            )
        ),
        [
            ([[{"name": "page-id", "value": "1"}]], "about:blank", b""),
            (
                [[{"name": "page-id", "value": "2"}]],
                escaped_url,
                embedded_record.encode(),
            ),
            ([[]], "", rows[2][2].encode()),
        ],
    )


def test_archives_are_standard_gzip_with_one_member_per_record(spark, tmp_path):
    pages_df = create_dataframe(
        spark, [(1, "http://a.test/page?q#top", "<p>hi</p>")], PAGES
    ).coalesce(1)
    write_archives(pages_df, str(tmp_path / "out"), datetime(2024, 5, 6, tzinfo=UTC))
    remaining = b"".join(file.read_bytes() for file in tmp_path.glob("out/*.warc.gz"))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    response, request, _ = members
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert (
        b"WARC-Payload-Digest: sha1:" + base64.b32encode(sha1(b"<p>hi</p>").digest())
        in response
    )
    assert (
        b"WARC-Date: 2024-05-06T00:00:00Z" in response
        and b"GET /page?q HTTP/1.1\r\nHost: a.test\r\n" in request
    )


def test_records_are_joined_across_files_in_either_direction(spark, tmp_path):
    plain_records = [
        make_warc_record("response", "a"),
        make_warc_record("request", "b-ask"),
        make_warc_record("response", "c"),
        make_warc_record("warcinfo", "info"),
    ]
    gzip_records = [
        *[
            make_warc_record("request", "a-ask2", "a"),
            make_warc_record("request", "a-ask1", "a"),
            make_warc_record("response", "a"),
        ],
        *[
            make_warc_record("metadata", "a-note2", "a", "a-ask1"),
            make_warc_record("metadata", "a-note1", "a"),
        ],
        *[
            make_warc_record("revisit", "b", "b-ask", refers_to="a"),
            make_warc_record("metadata", "b-note", "b-ask"),
        ],
        *[
            make_warc_record("revisit", "d", refers_to="gone"),
            make_warc_record("request", "stray", "gone"),
        ],
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    columns = [
        "capture_id",
        "request.payload",
        "metadata.record_id",
        "original.response.payload_bytes",
    ]
    assert sorted(collect_rows(captures_df.select(columns))) == [
        ("a", b"a-ask1", ["a-note1", "a-note2"], None),
        ("b", b"b-ask", ["b-note"], 1),
        ("c", None, [], None),
        ("d", None, [], None),
    ]


# These test files are deliberately corrupted.
@pytest.mark.parametrize(
    "content",
    [
        make_warc_record("response", "a") + make_warc_record("response", "longer")[:-7],
        make_warc_record("response", "a") + b"not a record",
        gzip.compress(make_warc_record("response", "a"))
        + gzip.compress(make_warc_record("response", "b"))[:20],
    ],
    ids=["cut block", "junk", "cut member"],
)
def test_salvage_recovers_complete_records_and_flags_corruption(
    spark, tmp_path, content
):
    (tmp_path / "broken.warc.gz").write_bytes(content)
    records_df = read_records(spark, str(tmp_path), salvage=True).select(
        "record_id", "record_type"
    )
    assert collect_rows(records_df) == [("a", "response"), (None, "damaged")]


def test_corrupt_streamed_file_is_flagged_or_raises(spark, tmp_path):
    # junk.warc.gz and cut.warc.gz are deliberately corrupted.
    (tmp_path / "junk.warc.gz").write_bytes(
        gzip.compress(
            make_warc_record("response", "a")
            + b"junk"
            + make_warc_record("response", "b")
        )
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(make_warc_record("response", "c"))
    )
    records_df = read_records(spark, str(tmp_path)).select("record_id", "record_type")
    assert_same_rows(
        collect_rows(records_df),
        [("a", "response"), (None, "damaged"), ("c", "response")],
    )

    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(make_warc_record("response", "d"))[:40]
    )
    with pytest.raises(Exception, match="cut.warc.gz"):
        read_records(spark, str(tmp_path)).collect()


def test_files_roll_over_by_size_and_are_read_incrementally(spark, tmp_path, configure):
    rng = random.Random(0)
    fragments = ["WARC/", "WAR", "W", "\r\n", "\0", "é", *map(str, range(20))]
    html = ["".join(rng.choices(fragments, k=rng.randrange(60_000))) for _ in range(60)]
    pages_df = create_dataframe(
        spark, [(page_id, None, text) for page_id, text in enumerate(html)], PAGES
    ).coalesce(1)
    write_archives(pages_df, str(tmp_path / "out"), file_bytes=200_000)
    sizes = [file.stat().st_size for file in tmp_path.glob("out/*.warc.gz")]
    assert len(sizes) > 3 and 200_000 <= max(sizes) < 260_000

    configure(
        {
            "spark.sql.sources.binaryFile.maxLength": "1000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "77",
        }
    )
    responses_df = read_records(spark, str(tmp_path / "out")).filter(
        "record_type = 'response'"
    )
    assert sorted(collect_rows(responses_df.select("payload"))) == sorted(
        (text.encode(),) for text in html
    )


def test_empty_input_returns_no_captures(spark, tmp_path):
    assert archived_pages(
        spark,
        write_parquet_tables(
            tmp_path, pages=create_dataframe(spark, [], PAGES).toArrow()
        ),
    ).isEmpty()
