"""Audits of the bad files, records and API calls that the readers skip to avoid failing a job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    sha2,
    size,
    struct,
    zeroifnull,
)

from tillstar.functions.cells import first_matching_label
from tillstar.operators.joins import with_group_totals
from tillstar.sources.locations import Location, read_input
from tillstar.sources.product_files import split_csv_records, parse_product_files
from tillstar.sources.sale_time_files import parse_sale_time_files
from tillstar.sources.store_responses import get_fetched_stores, parse_store_counts
from tillstar.workspace import materialize


def audit_delivered_files(spark: SparkSession, source: Location) -> DataFrame:
    """Return the record counts and ``status`` of every delivered product and sale-time file.

    The status is ``empty`` for a file without text, ``resent`` for a duplicate of an earlier file,
    ``no_records`` if nothing could be parsed, ``incomplete`` if CSV records were skipped, otherwise ``ok``.
    """
    product_files_df = read_input(spark, source, "product_files")
    date_files_df = read_input(spark, source, "date_files")
    csv_record_count = size(split_csv_records(col("file_text"))) - 1
    file_metrics_df = materialize(
        _compute_file_metrics(
            "product_files",
            product_files_df,
            parse_product_files(product_files_df),
            csv_record_count,
        ).unionByName(
            _compute_file_metrics(
                "date_files",
                date_files_df,
                parse_sale_time_files(date_files_df),
                lit(None),
            )
        )
    )
    delivery_order = struct("delivered_at", "file_id")
    status = first_matching_label(
        {
            "empty": col("is_empty"),
            "resent": delivery_order > col("first_delivery"),
            "no_records": col("records_read") == 0,
            "incomplete": col("records_skipped") > 0,
            "ok": lit(True),
        }
    )
    return with_group_totals(
        file_metrics_df, "digest", F.min(delivery_order).alias("first_delivery")
    ).select(
        "table_name",
        "file_id",
        "object_key",
        "records_read",
        "records_skipped",
        status.alias("status"),
    )


def _compute_file_metrics(
    table: str, files_df: DataFrame, records_df: DataFrame, records_sent: Column
) -> DataFrame:
    text = coalesce("file_text", lit(""))
    metadata_df = files_df.select(
        lit(table).alias("table_name"),
        "file_id",
        "object_key",
        "delivered_at",
        (text == "").alias("is_empty"),
        sha2(concat(lit(table), text), 256).alias("digest"),
        records_sent.alias("records_sent"),
    )
    records_read = zeroifnull("count")
    metrics = {
        "records_read": records_read,
        "records_skipped": greatest(col("records_sent") - records_read, lit(0)),
    }
    return metadata_df.join(
        records_df.groupBy("file_id").count(), "file_id", "left"
    ).withColumns(metrics)


def store_service_health(spark: SparkSession, source: Location) -> DataFrame:
    """Count the calls, failed calls and missing stores for each pull from the store service.

    ``store_count`` and ``stores_missing`` are null for a pull that never obtained a count.
    """
    responses_df = read_input(spark, source, "store_responses")
    call_metrics_df = responses_df.groupBy("pull_id").agg(
        F.min("received_at").alias("started_at"),
        count("*").alias("calls"),
        count_if(isnull("http_status")).alias("timeouts"),
        count_if(col("http_status") != 200).alias("refusals"),
    )
    fetched_counts_df = get_fetched_stores(responses_df).groupBy("pull_id").count()
    pulls_df = call_metrics_df.join(
        parse_store_counts(responses_df), "pull_id", "left"
    ).join(fetched_counts_df, "pull_id", "left")
    return pulls_df.withColumn(
        "stores_missing", col("store_count") - zeroifnull("count")
    ).drop("count")
