"""Read and write Parquet tables in a folder."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.paths import StoragePath
from tillstar.schemas import INPUT_SCHEMAS, conform_to_schema
from tillstar.workspace import run_in_parallel

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folder:
    """Tables stored as ``<path>/<name>.parquet``, each a single file or a directory of files."""

    spark: SparkSession
    path: str

    @property
    def address(self) -> str:
        return StoragePath(self.spark, self.path).qualified()

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def has(self, name: str) -> bool:
        return StoragePath(self.spark, self.table_path(name)).exists()

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with the given schema, or infer the schema from its files."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.table_path(name))

    def read_input(self, name: str) -> DataFrame:
        """Read a landed or delivered table and conform it to its declared schema. Fail if a column is missing."""
        return conform_to_schema(self.read_as_stored(name), name)

    def read_as_stored(self, name: str) -> DataFrame:
        """Read an input table with its stored columns, falling back to the declared schema if it has no files."""
        # Fast path: checking a single Parquet footer usually avoids a schema inference job.
        table_path = StoragePath(self.spark, self.table_path(name))
        if (
            table_path.exists()
            and table_path.parquet_columns() == INPUT_SCHEMAS[name].names
        ):
            return self.read(name, INPUT_SCHEMAS[name])
        try:
            return self.read(name)
        except AnalysisException as exc:
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.read(name, INPUT_SCHEMAS[name])

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Create or overwrite a table, including its schema, and return the stored table.

        Data is written to a staging folder and published only once the write completes, so a failed
        write leaves the old table unchanged. A new table is published with a single rename.
        """
        return self.replace_all({name: df})[name]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables in parallel, publishing them only after all writes complete.

        If publishing fails, the old data may already be deleted, so unpublished files are kept in
        staging and their location is added to the exception.
        """
        staging_folder = Folder(self.spark, f"{self.path}/_staging-{uuid.uuid4().hex}")
        staging_path = StoragePath(self.spark, staging_folder.path)
        try:
            run_in_parallel(
                self.spark,
                lambda name: tables[name].write.parquet(
                    staging_folder.table_path(name)
                ),
                tables,
            )
        except BaseException:
            staging_path.discard()
            raise
        try:
            published_tables = run_in_parallel(
                self.spark,
                lambda name: self._publish(staging_folder, name, tables[name].schema),
                tables,
            )
        except BaseException as exc:
            exc.add_note(
                f"The new files that are not yet in {self.path} are kept in {staging_folder.path}."
            )
            raise
        staging_path.discard()
        return published_tables

    def _publish(
        self, staging_folder: "Folder", name: str, schema: StructType
    ) -> DataFrame:
        staging_path = staging_folder.table_path(name)
        target_path = self.table_path(name)
        if self.has(name):
            self._move_in(staging_path, target_path, schema)
        else:
            StoragePath(self.spark, staging_path).rename_to(
                StoragePath(self.spark, target_path)
            )
        _log.info("Replaced %s", target_path)
        return self.read(name, schema)

    def _move_in(self, staging_path: str, target_path: str, schema: StructType) -> None:
        self.spark.read.schema(schema).parquet(staging_path).limit(0).write.mode(
            "overwrite"
        ).parquet(target_path)
        for file_name in StoragePath(
            self.spark, f"{staging_path}/part-*"
        ).matching_names():
            StoragePath(self.spark, f"{staging_path}/{file_name}").rename_to(
                StoragePath(self.spark, f"{target_path}/{file_name}")
            )
