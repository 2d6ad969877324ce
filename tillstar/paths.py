"""Path utilities for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class StoragePath:
    """A local, HDFS or object-store path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, so that equivalent paths compare equal."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def matching_names(self) -> list[str]:
        """Return the names of the files that match this path as a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._file_system.globStatus(self._path) or []
        ]

    def parquet_columns(self) -> list[str]:
        """Return the column names of the first Parquet file at or directly under this path, or ``[]`` if none."""
        files = self._file_system.listFiles(self._path, False)
        while files.hasNext():
            status = files.next()
            name = status.getPath().getName()
            if (
                name.endswith(".parquet")
                and not name.startswith(("_", "."))
                and status.getLen()
            ):
                input_file_cls = getattr(
                    self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
                )
                reader_cls = getattr(
                    self._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
                )
                with closing(
                    reader_cls.open(
                        input_file_cls.fromStatus(status, self._file_system.getConf())
                    )
                ) as reader:
                    schema = reader.getFileMetaData().getSchema()
                    return [
                        schema.getFieldName(i) for i in range(schema.getFieldCount())
                    ]
        return []

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return (
            self._file_system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def touch(self) -> None:
        self._file_system.create(self._path).close()

    def discard_at_exit(self) -> None:
        """Mark the path for deletion on application exit. Use only for data written by this application."""
        self._file_system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Recursively delete the path now. Use only for data written by this application."""
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)

    def rename_to(self, target: "StoragePath") -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(
                f"Could not rename {self.qualified()} to {target.qualified()}."
            )
