"""A common interface to tables stored in folders, catalogs and databases."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.catalog import Catalog
from tillstar.sources.database import Database
from tillstar.sources.folder import Folder
from tillstar.workspace import run_in_parallel, new_scratch_path

FolderPath = str | os.PathLike
TableStore = Folder | Catalog | Database
Location = FolderPath | TableStore


def open_location(spark: SparkSession, location: Location) -> TableStore:
    return (
        Folder(spark, os.fspath(location))
        if isinstance(location, FolderPath)
        else location
    )


def open_target(
    spark: SparkSession, target: Location | None, purpose: str
) -> TableStore:
    """Open a job's output location, defaulting to a new scratch folder in the session's shared folder."""
    return open_location(
        spark, new_scratch_path(spark, purpose) if target is None else target
    )


def open_folder(
    spark: SparkSession, location: Location | None, purpose: str = "tables"
) -> Folder:
    """Like ``open_target``, but require a folder, since merges and streaming jobs operate on files."""
    folder = open_target(spark, location, purpose)
    if not isinstance(folder, Folder):
        raise TypeError(
            f"This job needs a folder, not a {type(folder).__name__.lower()}."
        )
    return folder


def read_input(spark: SparkSession, location: Location, name: str) -> DataFrame:
    """Read a landed or delivered table and conform it to its declared schema."""
    return open_location(spark, location).read_input(name)


def replace_tables(
    target: TableStore, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Replace several tables and return the stored tables. A folder target is unchanged if any staging write fails."""
    if isinstance(target, Folder):
        return target.replace_all(tables)
    return run_in_parallel(
        target.spark, lambda name: target.replace(tables[name], name), tables
    )


def check_target_is_not_source(
    spark: SparkSession, source: Location, target: Location
) -> None:
    """Raise ``ValueError`` if the target is the source, so that a job cannot overwrite its own input."""
    if open_location(spark, source).address == open_location(spark, target).address:
        raise ValueError("The target must not be the place that the job reads from.")
