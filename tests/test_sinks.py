"""Test the sinks for incrementally updated tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tests.comparing import create_dataframe, collect_rows
from tillstar import Folder
from tillstar.operators.latest import get_latest_per_key
from tillstar.sinks import bucketed
from tillstar.sinks.partitioned import KeyedTable, PartitionedTable
from tillstar.sources.locations import replace_tables

SCHEMA = "value string, part int"


def test_interrupted_partition_overwrite_completes_on_reopen(
    spark, tmp_path, monkeypatch
):
    folder = Folder(spark, str(tmp_path))
    table = PartitionedTable(folder, "parts")
    table.create(
        create_dataframe(
            spark, [("untouched", 1), ("old", 2), ("moved away", 3)], SCHEMA
        )
    )

    def truncate_partition_and_fail(*_):
        spark.range(0).write.mode("overwrite").parquet(
            f"{folder.table_path('parts')}/part=2"
        )
        raise OSError("stopped")

    monkeypatch.setattr(table, "_copy_in", truncate_partition_and_fail)
    with pytest.raises(OSError, match="stopped"):
        table.replace_partitions(
            create_dataframe(spark, [("new", 2)], SCHEMA), "step-1", covering=[2, 3]
        )
    assert not table.has_applied("step-1")

    reopened = PartitionedTable(folder, "parts")
    assert reopened.has_applied("step-1")
    assert sorted(collect_rows(reopened.read())) == [("new", 2), ("untouched", 1)]


def test_merge_preserves_base_files_until_compaction_threshold(spark, tmp_path):
    def make_versioned_df(num_keys: int, version: int):
        return spark.range(num_keys).withColumn("row_index", lit(version))

    def list_base_files() -> set:
        return set(tmp_path.glob("keyed.parquet/layer=base/*.parquet"))

    table = KeyedTable(
        Folder(spark, str(tmp_path)), "keyed", lambda df: get_latest_per_key(df, ["id"])
    )
    table.create(make_versioned_df(10_000, 0))
    files_before = list_base_files()
    table.merge(make_versioned_df(20, 2))
    assert list_base_files() == files_before
    assert sorted(collect_rows(table.read())) == [
        (key, 2 * (key < 20)) for key in range(10_000)
    ]

    table.merge(make_versioned_df(5000, 1))
    assert (
        list_base_files().isdisjoint(files_before)
        and spark.read.parquet(f"{tmp_path}/keyed.parquet").count() == 10_000
    )
    assert sorted(collect_rows(table.read())) == [
        (key, (key < 20) + (key < 5000)) for key in range(10_000)
    ]


def test_failed_write_preserves_table_and_leaves_no_temp_files(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.replace(spark.range(3), "numbers")
    with pytest.raises(Exception, match="lost"):
        folder.replace(
            spark.range(5).filter(assert_true(col("id") < 4, "lost").isNull()),
            "numbers",
        )
    assert folder.read("numbers").count() == 3 and [
        path.name for path in tmp_path.iterdir()
    ] == ["numbers.parquet"]
    folder.replace(folder.read("numbers").select(lit("new").alias("text")), "numbers")
    assert collect_rows(folder.read("numbers")) == [("new",)] * 3


def test_lookup_reads_only_matching_buckets(spark, monkeypatch):
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 50)
    snapshot = bucketed.BucketedSnapshot(spark.range(1000), "id")
    [(target_bucket,)] = collect_rows(
        snapshot._stored.filter("id = 7").select("bucket")
    )
    other_bucket_files = [
        file
        for file in snapshot._stored.inputFiles()
        if f"/bucket={target_bucket}/" not in file
    ]
    for file in other_bucket_files:
        Path(urlparse(file).path).write_text("made unreadable for the test")
    assert len(other_bucket_files) == 19 and collect_rows(
        snapshot.rows_for(spark.range(7, 8))
    ) == [(7,)]


def test_replace_tables_preserves_all_tables_when_one_write_fails(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    table_names = ["sound", "failing"]
    replace_tables(folder, dict.fromkeys(table_names, spark.range(3)))
    replacements = {
        "sound": spark.range(5),
        "failing": spark.range(5).filter("assert_true(id < 4, 'source lost') IS NULL"),
    }
    with pytest.raises(Exception, match="source lost"):
        replace_tables(folder, replacements)
    assert [folder.read(name).count() for name in table_names] == [3, 3]
    assert sorted(path.stem for path in tmp_path.iterdir()) == sorted(table_names)
