"""Parquet tables that are updated by overwriting only the affected partitions."""

import logging
import uuid
from collections.abc import Callable, Collection
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillstar.paths import StoragePath
from tillstar.sources.folder import Folder

# Compact once the changes exceed this fraction of the base size in bytes, which bounds write amplification.
COMPACTION_THRESHOLD = 0.25

_CREATION_STEP = "creation"

_log = logging.getLogger(__name__)


class PartitionedTable:
    """A single-writer partitioned Parquet table with crash recovery.

    Partition overwrites are not atomic, and an update step usually reads the partitions it replaces.
    Each step therefore stages its rows in a journal and writes a marker file before copying them
    into the table. Opening the table completes any interrupted copy.
    """

    def __init__(self, folder: Folder, name: str):
        self._spark = folder.spark
        self._path = folder.table_path(name)
        self._journal = Folder(folder.spark, f"{folder.path}/{name}.journal")
        for marker in self._marker("*", "staged").matching_names():
            _log.warning("Finishing an interrupted step of %s", self._path)
            self._copy_in(
                self._journal.read("last_step"), marker.removesuffix(".staged")
            )

    def exists(self) -> bool:
        return self.has_applied(_CREATION_STEP)

    def has_applied(self, step_id: str) -> bool:
        return self._marker(step_id, "applied").exists()

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, partitioned by its last column."""
        self._journal.replace(df.limit(0), "schema")
        _rebalanced_writer(df).mode("overwrite").parquet(self._path)
        self._marker(_CREATION_STEP, "applied").touch()
        self.schema = df.schema

    def read(self) -> DataFrame:
        return self._spark.read.schema(self.schema).parquet(self._path)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions whose values appear in ``df``, pruning all others."""
        return self.read().filter(
            col(self.partition_column).isin(self._partitions_of(df))
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. This is not atomic: a failure may leave some or all of them written."""
        _rebalanced_writer(df.select(self.schema.names)).mode("append").parquet(
            self._path
        )

    def partition_bytes(self, value: object) -> int:
        return StoragePath(
            self._spark, f"{self._path}/{self.partition_column}={value}"
        ).size()

    def replace_partitions(
        self, df: DataFrame, step_id: str | None = None, covering: Collection = ()
    ) -> None:
        """Overwrite each partition that appears in ``df`` with its rows from ``df``.

        Partitions in ``covering`` that receive no rows are truncated. If the update is not idempotent,
        pass a ``step_id`` and check ``has_applied`` first.
        """
        step_id = step_id or uuid.uuid4().hex
        staged_df = self._journal.replace(df.select(self.schema.names), "last_step")
        partitions_to_truncate = (
            set(covering) - set(self._partitions_of(staged_df)) if covering else set()
        )
        for value in partitions_to_truncate:
            self._marker(step_id, f"empties={value}").touch()
        self._marker(step_id, "staged").touch()
        self._copy_in(staged_df, step_id)

    @cached_property
    def schema(self) -> StructType:
        return self._journal.read("schema").schema

    @property
    def partition_column(self) -> str:
        return self.schema.names[-1]

    def _partitions_of(self, df: DataFrame) -> list:
        return [
            value for (value,) in df.select(self.partition_column).distinct().collect()
        ]

    def _copy_in(self, staged_df: DataFrame, step_id: str) -> None:
        _rebalanced_writer(staged_df).option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        ).parquet(self._path)
        for marker in self._marker(step_id, "empties=*").matching_names():
            partition_path = (
                f"{self._path}/{self.partition_column}={marker.partition('=')[2]}"
            )
            staged_df.drop(self.partition_column).limit(0).write.mode(
                "overwrite"
            ).parquet(partition_path)
        self._marker(step_id, "staged").rename_to(self._marker(step_id, "applied"))

    def _marker(self, step_id: str, state: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._journal.path}/{step_id}.{state}")


def _rebalanced_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that coalesces each small partition into one file and splits large ones across tasks."""
    partition_column = df.columns[-1]
    return df.hint("rebalance", partition_column).write.partitionBy(partition_column)


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Changes are stored in a separate partition until they are compacted into the base rows.
    ``deduplicate`` takes table rows that may contain duplicate keys and returns one row per key.
    It must return the same result when changes are replayed after a failure.
    """

    def __init__(
        self, folder: Folder, name: str, deduplicate: Callable[[DataFrame], DataFrame]
    ):
        self._resolve = deduplicate
        self._table = PartitionedTable(folder, name)

    def exists(self) -> bool:
        return self._table.exists()

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, which must have one row per key."""
        self._table.create(df.withColumn("layer", lit("base")))

    def read(self) -> DataFrame:
        stored_df = self._table.read()
        is_compacted = stored_df.filter(col("layer") == "changes").isEmpty()
        return (
            stored_df.drop("layer")
            if is_compacted
            else self._resolve(stored_df.drop("layer"))
        )

    def merge(self, changes_df: DataFrame, compact: bool = False) -> None:
        """Upsert ``changes_df``, which must have the table's columns. ``compact`` leaves one row per key on disk."""
        self._table.append(
            self._resolve(changes_df).withColumn("layer", lit("changes"))
        )
        if compact or self._table.partition_bytes(
            "changes"
        ) > COMPACTION_THRESHOLD * self._table.partition_bytes("base"):
            self._table.replace_partitions(
                self.read().withColumn("layer", lit("base")), covering=["changes"]
            )
