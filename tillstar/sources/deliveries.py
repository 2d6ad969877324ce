"""Read delivered files and index their records in delivery order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, ltrim, xxhash64

from tillstar.operators.ordering import with_row_index


def file_metadata_columns() -> list[Column]:
    """Return the ``file_id`` (path hash) and ``delivered_at`` (modification time) columns for a file source."""
    return [
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("delivered_at"),
    ]


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per file, with delivery metadata."""
    return spark.read.text(path, wholetext=True).select(
        *file_metadata_columns(),
        col("_metadata.file_path").alias("object_key"),
        ltrim("value", lit("\N{BYTE ORDER MARK}")).alias("file_text"),
    )


def reindex_by_delivery_order(records: DataFrame) -> DataFrame:
    """Assign a zero-based ``row_index`` across all files, with the highest values in the latest delivery.

    Each file's own index starts at 0. Duplicate indexes within a file are ordered by the remaining columns.
    """
    renamed_df = records.withColumnRenamed("row_index", "label")
    sort_columns = ["delivered_at", "file_id", "label"]
    return with_row_index(
        renamed_df, [*sort_columns, *renamed_df.drop(*sort_columns).columns]
    )
