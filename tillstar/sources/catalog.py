"""Read and write tables in a Spark catalog namespace."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import conform_to_schema

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Catalog:
    """Tables named ``<namespace>.<name>``, in the session's default table format."""

    spark: SparkSession
    namespace: str

    @property
    def address(self) -> str:
        return self.namespace.lower()

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._identifier(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._identifier(name))

    def read_input(self, name: str) -> DataFrame:
        """Read a landed or delivered table and conform it to its declared schema."""
        return conform_to_schema(self.read(name), name)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Create or overwrite a table, including its schema, and return the stored table."""
        df.write.saveAsTable(self._identifier(name), mode="overwrite")
        _log.info("Replaced %s", self._identifier(name))
        return self.read(name)

    def _identifier(self, name: str) -> str:
        return f"{self.namespace}.`{name}`"
