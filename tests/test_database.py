"""Tests for reading and writing database tables over JDBC."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, isnotnull, raise_error, spark_partition_id, when

from tests.comparing import assert_same_rows, create_dataframe, collect_rows
from tillstar.cleaning.tables import clean_users
from tillstar.reports.business import top_months
from tillstar.schemas import SOURCE_COLUMN_NAMES
from tillstar.sources.extraction import Sources
from tillstar.sources.locations import read_input


def test_replace_overwrites_schema_and_rows(spark, database, medium):
    assert not database.has("dim_users")
    database.replace(read_input(spark, medium, "legacy_users"), "dim_users")
    users_df = clean_users(spark, medium)
    stored_df = database.replace(users_df, "dim_users")
    assert stored_df.dtypes == users_df.dtypes
    assert_same_rows(collect_rows(stored_df), collect_rows(users_df))
    assert list(database.tables()) == ["dim_users"]


def test_gregorian_cutover_dates_round_trip(spark, database):
    rows = [(date(1582, 10, day),) for day in range(4, 16)] + [
        (date.min,),
        (date.max,),
        (None,),
    ]
    assert_same_rows(
        collect_rows(
            database.replace(create_dataframe(spark, rows, "`born.on` date"), "births")
        ),
        rows,
    )


def test_failed_load_preserves_existing_table(spark, database):
    database.replace(spark.range(3), "numbers")
    failing_df = spark.range(5).select(
        when(col("id") < 4, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        database.replace(failing_df, "numbers")
    assert database.read("numbers").count() == 3
    assert database.replace(spark.range(7), "numbers").count() == 7
    assert list(database.tables()) == ["numbers"]


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    pending_duplicates = [spark.range(2)]

    def write_with_duplicates(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if pending_duplicates:
            original_jdbc(
                pending_duplicates.pop().write, url, table, "append", properties
            )

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_duplicates)
    assert database.replace(spark.range(5), "numbers").count() == 5


def test_partitioned_read_is_balanced_and_complete_with_skewed_row_index(
    spark, database
):
    outliers_df = create_dataframe(
        spark, [(-(2**63),), (2**63 - 1,), (None,), (7,), (7,)], "row_index bigint"
    )
    skewed_df = (
        spark.range(45_000)
        .select((col("id") * col("id")).alias("row_index"))
        .union(outliers_df)
    )
    stored_df = database.replace(skewed_df, "labels")
    assert_same_rows(collect_rows(stored_df), collect_rows(skewed_df))
    partition_sizes = [
        count
        for _, count in collect_rows(stored_df.groupBy(spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 15_000


@pytest.mark.parametrize("layout", ["{:04}", "{:04} O'Neil \\", "'{:04}", "same"])
def test_partitioned_read_on_string_column_returns_all_rows(
    spark, database, monkeypatch, layout
):
    monkeypatch.setattr("tillstar.sources.database._MIN_ROWS_PER_READ", 100)
    rows = [
        (code, date(2020, 1, 2))
        for code in [*map(layout.format, range(400)), None, "", " 𝔘 ", "0200 "]
    ]
    stored_df = database.replace(
        create_dataframe(spark, rows, "code string, added date"), "codes"
    )
    assert_same_rows(collect_rows(stored_df), rows)
    assert stored_df.filter(isnotnull("code")).count() == len(rows) - 1
    if layout.startswith("{"):
        partition_sizes = [
            count
            for _, count in collect_rows(
                stored_df.groupBy(spark_partition_id()).count()
            )
        ]
        assert len(partition_sizes) == 4 and max(partition_sizes) < 110


def test_extraction_normalizes_source_column_names(spark, database, small):
    orders_df = read_input(spark, small, "legacy_orders")
    database.replace(orders_df.withColumnsRenamed(SOURCE_COLUMN_NAMES), "orders_table")
    sources = Sources(
        database=database, database_tables={"legacy_orders": "orders_table"}
    )
    assert_same_rows(
        collect_rows(sources.extract(spark, "legacy_orders")), collect_rows(orders_df)
    )
