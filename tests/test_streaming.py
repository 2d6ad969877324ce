"""Test that drained streams match their batch SQL regardless of arrival order, batching and restarts."""

import random
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    make_dt_interval,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamWriter

from tests.comparing import assert_matches_sql, collect_rows
from tests.made_up import make_order, make_product, read_rows, make_sale, write_rows
from tillstar import Folder
from tillstar.plans.sql import MERGED_SALE_TIMES
from tillstar.reports.sql import SALES_BY_CHANNEL
from tillstar.schemas import INPUT_SCHEMAS
from tillstar.streaming import orders, sql
from tillstar.streaming.arrivals import MicroBatchConfig
from tillstar.streaming.monthly_revenue import stream_monthly_revenue
from tillstar.streaming.orders import (
    stream_load_orders,
    stream_orphan_orders,
    stream_sales_by_channel,
)
from tillstar.streaming.sale_times import (
    stream_hourly_sales,
    stream_merge_sale_times,
    stream_sale_gap_by_year,
)
from tillstar.streaming.visits import stream_customer_visits

ONE_FILE_PER_BATCH = MicroBatchConfig(max_files=1)

STREAMS = {
    stream_load_orders: (sql.LOADED_ORDERS, ["legacy_orders"]),
    stream_orphan_orders: (sql.ORPHAN_ORDERS, ["legacy_orders"]),
    stream_sales_by_channel: (SALES_BY_CHANNEL, ["legacy_orders"]),
    stream_customer_visits: (sql.VISITS_WITH_ORDER_ROWS, ["legacy_orders"]),
    stream_merge_sale_times: (MERGED_SALE_TIMES, ["date_files"]),
    stream_hourly_sales: (sql.HOURLY_SALES, ["legacy_dates"]),
    stream_sale_gap_by_year: (sql.YEARLY_SALE_GAPS, ["legacy_dates"]),
    stream_monthly_revenue: (sql.MONTHLY_REVENUE, ["legacy_orders", "legacy_dates"]),
}


def write_landing_file(landing_dir: Path, table: str, rows: list[dict]) -> None:
    table_dir = landing_dir / f"{table}.parquet"
    write_rows(
        table_dir / f"part-{len(list(table_dir.glob('*')))}.parquet", table, rows
    )


def corrupt_files(directory: Path, pattern: str) -> Callable[[], None]:
    """Corrupt matching files so that any job reading them fails. Return a callback that restores them."""
    originals = {file: file.read_bytes() for file in directory.glob(pattern)}
    assert originals
    for file in originals:
        file.write_text("made unreadable for the test")
    return lambda: [file.write_bytes(content) for file, content in originals.items()]


def inject_failure_before_commit(patch: pytest.MonkeyPatch) -> None:
    """Make streams fail after writing a micro-batch but before committing it to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("stopped")

        return original_foreach_batch(writer, process_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("job", STREAMS)
def test_matches_batch_sql_after_out_of_order_input_and_replay(
    spark, awkward, tmp_path, monkeypatch, job
):
    expected_sql, streamed_tables = STREAMS[job]
    landing_dir = tmp_path / "landed tables"
    target_dir = tmp_path / "target tables"
    tables = {name: read_rows(awkward, name) for name in INPUT_SCHEMAS}
    for name, rows in tables.items():
        random.Random(name).shuffle(rows)
        if name not in streamed_tables:
            write_rows(landing_dir / f"{name}.parquet", name, rows)

    for name in streamed_tables:
        write_landing_file(landing_dir, name, tables[name][0::3])
    job(spark, landing_dir, target_dir, ONE_FILE_PER_BATCH)
    for name in streamed_tables:
        write_landing_file(landing_dir, name, tables[name][1::3])
        write_landing_file(landing_dir, name, tables[name][2::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_before_commit(patch)
        job(spark, landing_dir, target_dir, ONE_FILE_PER_BATCH)

    assert_matches_sql(
        job(spark, landing_dir, target_dir, ONE_FILE_PER_BATCH), expected_sql, awkward
    )


@pytest.mark.parametrize("job", STREAMS)
def test_handles_single_empty_file(spark, empty, job):
    assert_matches_sql(job(spark, empty), STREAMS[job][0], empty)


@pytest.mark.parametrize("job", STREAMS)
def test_returns_no_rows_without_input_files(spark, tmp_path, job):
    landing_dir = tmp_path / "landed tables"
    for name in INPUT_SCHEMAS:
        (landing_dir / f"{name}.parquet").mkdir(parents=True)
    assert collect_rows(job(spark, landing_dir)) == []


def test_batch_reads_only_earlier_batches_with_affected_sales(spark, tmp_path):
    target_dir = tmp_path / "target"
    for index, sale_time in enumerate(["2020-1-1 12:00:00", "2021-1-1 12:00:00"]):
        write_landing_file(
            tmp_path, "legacy_dates", [make_sale(index, sale_time, row_index=index)]
        )
        write_landing_file(tmp_path, "legacy_orders", [make_order(index, "S", "P", 1)])
        write_landing_file(
            tmp_path, "legacy_products", [make_product("P", row_index=index)]
        )
        stream_monthly_revenue(spark, tmp_path, target_dir)
    corrupt_files(target_dir, "sale_totals.parquet/block=0/*/*.parquet")

    write_landing_file(
        tmp_path, "legacy_dates", [make_sale(1, "2022-1-1 12:00:00", row_index=2)]
    )
    months = collect_rows(stream_monthly_revenue(spark, tmp_path, target_dir))
    assert sorted((month.year, revenue) for month, _, revenue in months) == [
        (2020, 10),
        (2022, 10),
    ]


@pytest.mark.parametrize("job", [stream_sale_gap_by_year, stream_monthly_revenue])
def test_counts_sale_once_when_clock_moves_backwards(spark, tmp_path, monkeypatch, job):
    for name in INPUT_SCHEMAS:
        write_landing_file(tmp_path, name, [])
    write_landing_file(tmp_path, "legacy_orders", [make_order(1, "S", "P", 1)])
    now = current_timestamp()
    for run, year in enumerate([2020, 2021, 2022]):
        monkeypatch.setattr(
            F,
            "current_timestamp",
            lambda run=run: now - make_dt_interval(hours=lit(run)),
        )
        write_landing_file(
            tmp_path,
            "legacy_dates",
            [make_sale(1, f"{year}-1-1 12:00:00", row_index=run)],
        )
        result = job(spark, tmp_path, tmp_path / "target")
    assert_matches_sql(result, STREAMS[job][0], tmp_path)


def test_late_duplicate_lookup_reads_only_its_block_partition(spark, tmp_path):
    rows = [
        make_order(block, "S", "P", 1, row_index=block * orders.LABELS_PER_BLOCK)
        for block in range(4)
    ]
    write_landing_file(tmp_path, "legacy_orders", rows[:3])
    stream_load_orders(spark, tmp_path, tmp_path / "target")
    restore = corrupt_files(
        tmp_path, "target/loaded_orders.parquet/block=[12]/*/*.parquet"
    )
    write_landing_file(tmp_path, "legacy_orders", [rows[0], rows[3]])
    stream_load_orders(spark, tmp_path, tmp_path / "target")
    restore()
    assert_matches_sql(
        stream_load_orders(spark, tmp_path, tmp_path / "target"),
        sql.LOADED_ORDERS,
        tmp_path,
    )


def test_late_order_skips_visit_partitions_of_other_months(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "legacy_dates",
        [make_sale(month, f"2021-{month}-15 12:00:00") for month in (1, 2, 3)],
    )
    write_landing_file(tmp_path, "legacy_products", [make_product("P")])
    write_landing_file(
        tmp_path,
        "legacy_orders",
        [make_order(month, "S", "P", 1, user_uuid="u") for month in (1, 2, 3)],
    )
    stream_customer_visits(spark, tmp_path, tmp_path / "target")
    restore = corrupt_files(
        tmp_path, f"target/visits.parquet/month={2021 * 12 + 1}/*.parquet"
    )
    write_landing_file(
        tmp_path,
        "legacy_orders",
        [make_order(month, "S", "P", 1, user_uuid="u") for month in (1, 3)],
    )
    stream_customer_visits(spark, tmp_path, tmp_path / "target")
    restore()
    visits = stream_customer_visits(spark, tmp_path, tmp_path / "target").orderBy(
        "visit_start"
    )
    assert collect_rows(visits.select("order_rows")) == [(2,), (1,), (2,)]


def test_detects_hot_keys_per_batch_when_stream_starts_empty(
    spark, tmp_path, many_partitions
):
    write_landing_file(tmp_path, "legacy_products", [make_product("P")])
    build_star = orders.make_batch_star_builder(
        Folder(spark, str(tmp_path)), {"dim_products": ["product_price"]}
    )
    batch_df = spark.range(8000).select(
        col("id").alias("row_index"), lit("P").alias("product_code")
    )
    lines = build_star(
        Folder(spark, str(tmp_path)).replace(batch_df, "batch")
    ).order_lines("product_price")
    partition_sizes = [
        n
        for _, n in collect_rows(
            lines.groupBy(spark_partition_id()).agg(count("product_price"))
        )
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2000


def test_interval_triggered_stream_stops_when_first_step_fails(
    spark, tiny_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(orders.BucketedSnapshot, "rows_for", None)
    with pytest.raises(StreamingQueryException, match="not callable"):
        stream_monthly_revenue(
            spark, tiny_shop, tmp_path / "target", MicroBatchConfig(interval="1 second")
        )
    assert not spark.streams.active


def test_late_order_merges_visits_across_year_boundary(spark, tmp_path):
    times = ["2021-12-31 23:40:00", "2022-1-1 00:10:00", "2022-1-1 00:40:00"]
    write_landing_file(
        tmp_path,
        "legacy_dates",
        [make_sale(sale_id, time) for sale_id, time in enumerate(times)],
    )
    write_landing_file(tmp_path, "legacy_products", [make_product("P")])

    write_landing_file(
        tmp_path,
        "legacy_orders",
        [make_order(i, "S", "P", 1, user_uuid="u") for i in (0, 2)],
    )
    assert stream_customer_visits(spark, tmp_path, tmp_path / "target").count() == 2
    write_landing_file(
        tmp_path, "legacy_orders", [make_order(1, "S", "unknown", 1, user_uuid="u")]
    )
    expected_visit = (
        "u",
        datetime(2021, 12, 31, 23, 40),
        datetime(2022, 1, 1, 0, 40),
        3,
        20,
    )
    assert collect_rows(
        stream_customer_visits(spark, tmp_path, tmp_path / "target")
    ) == [expected_visit]


@pytest.mark.parametrize("job", [stream_sale_gap_by_year, stream_monthly_revenue])
def test_corrections_retract_boundary_sales_and_entire_years(spark, tmp_path, job):
    for name in INPUT_SCHEMAS:
        write_landing_file(tmp_path, name, [])
    write_landing_file(tmp_path, "legacy_products", [make_product("P")])
    write_landing_file(
        tmp_path, "legacy_orders", [make_order(i, "S", "P", i) for i in range(1, 5)]
    )
    batches = [
        {
            10: (1, "2020-6-1 12:00:00"),
            11: (2, "2021-1-1 12:00:00"),
            12: (3, "2021-3-1 12:00:00"),
        },
        {
            20: (1, "2021-2-1 12:00:00"),
            21: (3, "2021-2-30 12:00:00"),
            22: (4, "2021-1-1 12:00:00"),
        },
        {
            5: (1, "2019-1-1 12:00:00"),
            6: (3, "2019-1-1 12:00:00"),
            30: (2, "2022-1-1 12:00:00"),
        },
    ]
    for batch in batches:
        write_landing_file(
            tmp_path,
            "legacy_dates",
            [make_sale(*row, row_index=index) for index, row in batch.items()],
        )
        assert_matches_sql(
            job(spark, tmp_path, tmp_path / "target"), STREAMS[job][0], tmp_path
        )
