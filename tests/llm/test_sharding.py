import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, create_dataframe, collect_rows
from tests.llm.corpora import edge_case_documents, read_columns
from tillstar.llm.queries import shard_manifest
from tillstar.llm.sharding import assign_shards, write_shards

MIXTURE = {"web": 1201, "books": 500, "code": 77, None: 230, "rare": 3}


@pytest.fixture
def mixed(spark):
    sources = [source for source, count in MIXTURE.items() for _ in range(count)]
    return create_dataframe(
        spark, list(enumerate(sources)), "doc_id long, source string"
    )


def assert_balanced_and_contiguous(assignments: list[tuple], num_shards: int) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


def test_manifest_assigns_every_document_to_a_shard(spark, odd):
    manifest = collect_rows(shard_manifest(spark, odd))
    texts = [(doc_id, (text or "").encode()) for doc_id, text in read_columns(odd)]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows") for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in manifest], expected)
    assert_balanced_and_contiguous([row[4:6] for row in manifest], 24)


def test_each_shard_and_its_first_half_match_source_distribution(
    mixed, many_partitions
):
    assignments = collect_rows(assign_shards(mixed, 7))
    assert_balanced_and_contiguous([row[2:] for row in assignments], 7)
    for shard in range(7):
        for slot_limit in (144, 999):
            source_counts = Counter(
                source
                for _, source, row_shard, slot in assignments
                if row_shard == shard and slot < slot_limit
            )
            assert all(
                abs(
                    source_counts[source]
                    - source_counts.total() * count / len(assignments)
                )
                <= 2
                for source, count in MIXTURE.items()
            )


def test_order_depends_on_seed_not_partitioning(mixed, configure):
    baseline = sorted(collect_rows(assign_shards(mixed, 7)))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert sorted(collect_rows(assign_shards(mixed.repartition(5), 7))) == baseline
    assert len(set(collect_rows(assign_shards(mixed, 7, seed=1))) & set(baseline)) < 20
    assert len({shard for _, _, shard, _ in baseline[:60]}) == 7


def test_single_row_sources_are_spread_across_shards(spark):
    rows = [
        (doc_id, f"own{doc_id}" if doc_id < 400 else "web") for doc_id in range(2000)
    ]
    assignments = collect_rows(
        assign_shards(create_dataframe(spark, rows, "doc_id long, source string"), 4)
    )
    assert (
        min(
            Counter(shard for doc_id, _, shard, _ in assignments if doc_id < 400)[shard]
            for shard in range(4)
        )
        > 70
    )


@pytest.mark.parametrize("shards", [3, 40])
def test_edge_case_rows_are_written_exactly_once_in_slot_order(spark, tmp_path, shards):
    rows = [
        (doc_id, text, "web" if text else None)
        for doc_id, text in edge_case_documents()
    ]
    docs = create_dataframe(spark, rows, "doc_id long, text string, source string")
    written_rows = collect_rows(
        write_shards(docs, str(tmp_path / "shards"), shards).select(
            *docs.columns, "shard", "slot"
        )
    )
    assert_same_rows([row[:3] for row in written_rows], rows)
    assert_balanced_and_contiguous([row[3:] for row in written_rows], shards)
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(len(slots)))
