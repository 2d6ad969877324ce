"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("row_index",)
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by`` with nulls first.

    Ties are broken by the greatest remaining values, so the result does not depend on partitioning.
    This uses an aggregate instead of a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_columns)).alias("_latest")
    )
    return latest.select(
        [name if name in keys else f"_latest.{name}" for name in df.columns]
    )
