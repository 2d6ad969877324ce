"""A static, hash-bucketed table for micro-batch key lookups without a full table scan."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillstar.paths import StoragePath
from tillstar.workspace import materialize, new_scratch_path, drop_materialized

ROWS_PER_BUCKET = 100_000
MAX_BUCKETS = 1 << 16


class BucketedSnapshot:
    """A DataFrame snapshot in the shared scratch folder, hash-partitioned by ``key`` into small buckets.

    A lookup reads at most one bucket per key and shuffles only the matching rows.
    """

    def __init__(self, df: DataFrame, key: str):
        spark = df.sparkSession
        materialized_df = materialize(df)
        num_buckets = min(
            math.ceil(materialized_df.count() / ROWS_PER_BUCKET), MAX_BUCKETS
        )
        self._key = key
        self._bucket = pmod(xxhash64(key), lit(max(num_buckets, 1))).alias("bucket")
        bucketed_df = materialized_df.select("*", self._bucket)
        path = new_scratch_path(spark, "snapshot")
        bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            path
        )
        StoragePath(spark, path).discard_at_exit()
        self._stored = spark.read.schema(bucketed_df.schema).parquet(path)
        drop_materialized(materialized_df)

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the snapshot rows whose key appears in ``batch_df``."""
        bucket_ids = [
            bucket_id
            for (bucket_id,) in batch_df.select(self._bucket).distinct().collect()
        ]
        candidates_df = self._stored.filter(col("bucket").isin(bucket_ids)).drop(
            "bucket"
        )
        return candidates_df.join(
            batch_df.select(self._key).distinct(), self._key, "semi"
        )
