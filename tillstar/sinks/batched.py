"""Parquet sinks that append each streaming micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from tillstar.operators.rows import create_empty_df
from tillstar.paths import StoragePath
from tillstar.sources.folder import Folder


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A table partitioned by micro-batch. Writes are idempotent: a replayed batch overwrites its own partition."""

    folder: Folder
    name: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return it read back from storage."""
        df.select(self.schema.names).write.mode("overwrite").parquet(
            self._batch_path(batch_id)
        )
        return self.batch(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a previously written batch. Batch -1, which precedes the first batch, is empty."""
        if batch_id < 0:
            return self._nothing()
        return self.folder.spark.read.schema(self.schema).parquet(
            self._batch_path(batch_id)
        )

    def read(self) -> DataFrame:
        if not self.folder.has(self.name):
            return self._nothing()
        return self.folder.read(self.name, _with_batch_id(self.schema)).drop("batch_id")

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.folder.table_path(self.name)}/batch_id={batch_id}"

    def _nothing(self) -> DataFrame:
        return create_empty_df(self.folder.spark, self.schema)


@dataclass(frozen=True)
class BlockPartitionedTable:
    """A table partitioned by ``block`` and micro-batch, so reads of earlier batches can be pruned by block.

    ``block`` is the last column of ``schema``. Writes are idempotent: a replayed batch overwrites its own partitions.
    """

    folder: Folder
    name: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.select(*self.schema.names, lit(batch_id).alias("batch_id")).hint(
            "rebalance", "block"
        )
        writer = batch_df.write.partitionBy("block", "batch_id").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder.table_path(self.name), "overwrite")

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch_id`` column."""
        path = self.folder.table_path(self.name)
        return self._read([path] if self.folder.has(self.name) else [])

    def earlier_in_blocks_of(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Read rows from earlier batches for the blocks in ``df``. No other block is listed or scanned."""
        blocks = [block for (block,) in df.select("block").distinct().collect()]
        paths = [
            f"{self.folder.table_path(self.name)}/block={block}" for block in blocks
        ]
        stored_df = self._read(
            [path for path in paths if StoragePath(self.folder.spark, path).exists()]
        )
        return stored_df.filter(col("batch_id") < batch_id)

    def _read(self, paths: list[str]) -> DataFrame:
        spark = self.folder.spark
        schema = _with_batch_id(self.schema)
        if not paths:
            return create_empty_df(spark, schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.table_path(self.name))
            .parquet(*paths)
        )


def _with_batch_id(schema: StructType) -> StructType:
    return StructType([*schema, StructField("batch_id", LongType())])


class RunningSummary:
    """A small summary table that each micro-batch updates incrementally from the previous version.

    Versions are stored in ``<name>_versions``, so a replayed batch starts from the same state.
    The latest version is passed through ``output_transform`` and published as the table ``name``.
    """

    def __init__(
        self,
        folder: Folder,
        name: str,
        schema: str,
        output_transform: Callable[[DataFrame], DataFrame],
    ):
        self.name = name
        self._folder = folder
        self._versions = BatchPartitionedTable(
            folder, f"{name}_versions", StructType.fromDDL(schema)
        )
        self._present = output_transform

    def before(self, batch_id: int) -> DataFrame:
        return self._versions.batch(batch_id - 1)

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._folder.replace(
            self._present(self._versions.write(df, batch_id)), self.name
        )

    def read(self) -> DataFrame:
        initial_df = self._present(self.before(0))
        return (
            self._folder.read(self.name, initial_df.schema)
            if self._folder.has(self.name)
            else initial_df
        )
