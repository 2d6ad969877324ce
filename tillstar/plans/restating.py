"""The job that restates monthly revenue when late and corrected sale times arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, year

from tillstar.functions.numbers import sum_money
from tillstar.functions.times import month_start
from tillstar.operators.rows import union_by_name
from tillstar.plans.merging import parse_delivered_sale_times, newest_sale_times
from tillstar.sinks.partitioned import KeyedTable, PartitionedTable
from tillstar.sources.folder import Folder
from tillstar.sources.locations import FolderPath, Location, open_folder, read_input
from tillstar.star import Star
from tillstar.workspace import materialize


def restate_monthly_revenue(
    spark: SparkSession, source: Location, target: FolderPath | None = None
) -> DataFrame:
    """Return monthly order counts and revenue before and after applying the delivered sale-time files.

    The first run stores per-sale totals and ``restated_months`` as a baseline. Each run merges its files
    into the stored corrections, moves only the corrected sales between months, and overwrites the year
    partitions that changed. Adjustments are computed against the baseline, so reruns are idempotent.
    """
    target = open_folder(spark, target, "restated")
    monthly_table = PartitionedTable(target, "restated_months")
    if not monthly_table.exists():
        sales_df = target.replace(
            _sale_totals(Star.open(spark, source)), "sales_before_restating"
        )
        monthly_table.create(
            _aggregate_by_month(
                _build_postings(sales_df, "sale_time", before=1, after=1)
            )
        )

    corrected_df = materialize(
        target.read("sales_before_restating").join(
            _load_corrections(source, target), "date_uuid"
        )
    )
    stored_df = monthly_table.read()
    baseline_df = stored_df.withColumns(
        {"rows_after": col("rows_before"), "revenue_after": col("revenue_before")}
    )
    postings_df = union_by_name(
        baseline_df.drop("year"),
        _build_postings(corrected_df, "sale_time", before=0, after=-1),
        _build_postings(corrected_df, "corrected_time", before=0, after=1),
    )
    restated_df = materialize(_aggregate_by_month(postings_df))
    monthly_table.replace_partitions(
        restated_df.join(restated_df.subtract(stored_df).select("year"), "year", "semi")
    )
    return (
        monthly_table.read()
        .filter(col("rows_before") + col("rows_after") > 0)
        .drop("year")
    )


def _load_corrections(source: Location, target: Folder) -> DataFrame:
    """Upsert this run's corrections and return the ``corrected_time`` of every sale corrected so far."""
    updates_df = parse_delivered_sale_times(
        read_input(target.spark, source, "date_files")
    )
    table = KeyedTable(target, "sale_time_corrections", newest_sale_times)
    if table.exists():
        table.merge(updates_df)
    else:
        table.create(newest_sale_times(updates_df))
    return table.read().select("date_uuid", col("sale_time").alias("corrected_time"))


def _sale_totals(star: Star) -> DataFrame:
    lines_df = star.order_lines("date_uuid", optional=["revenue"])
    totals_df = lines_df.groupBy("date_uuid").agg(
        count("*").alias("rows"), sum_money().alias("revenue")
    )
    return totals_df.join(
        star.current("dim_date_times", "sale_time"), "date_uuid", "left"
    )


def _build_postings(
    sales_df: DataFrame, time: str, before: int, after: int
) -> DataFrame:
    """Build each sale's posting to the month of ``time``, using ``before`` and ``after`` as sign multipliers."""
    return sales_df.filter(isnotnull(time)).select(
        month_start(time).alias("month_start"),
        (col("rows") * before).alias("rows_before"),
        (col("rows") * after).alias("rows_after"),
        (col("revenue") * before).alias("revenue_before"),
        (col("revenue") * after).alias("revenue_after"),
    )


def _aggregate_by_month(postings_df: DataFrame) -> DataFrame:
    aggregations = [
        F.sum(name).alias(name) for name in postings_df.columns if name != "month_start"
    ]
    return (
        postings_df.groupBy("month_start")
        .agg(*aggregations)
        .withColumn("year", year("month_start"))
    )
