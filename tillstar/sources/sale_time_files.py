"""Parse sale times from delivered JSON files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    coalesce,
    col,
    flatten,
    forall,
    get,
    inline,
    isnotnull,
    map_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from tillstar.functions.cells import evaluate_once
from tillstar.functions.numbers import parse_integer
from tillstar.schemas import SOURCE_COLUMN_NAMES, data_columns
from tillstar.sources.json_text import parse_strict_json
from tillstar.sources.locations import Location, read_input

# Both layouts use flat objects: a column maps row labels to values, a record maps column names to values.
_STRING_MAP_TYPE = MapType(StringType(), StringType())


def parse_sale_time_files(files: DataFrame) -> DataFrame:
    """Parse each ``file_text`` into one raw row per record, with the file's ID and delivery time.

    Accepts column-oriented (``{"year": {"0": "2021"}}``) or record-oriented (``[{"year": "2021"}]``)
    JSON. Any other text produces no rows. Parsing does not require a shuffle.
    """
    is_array = col("file_text").rlike(r"\A\s*\[")
    records = when(is_array, _parse_record_oriented_json(col("file_text"))).otherwise(
        _parse_column_oriented_json(col("file_text"))
    )
    records_df = files.select("file_id", "delivered_at", inline(records))

    def get_cell_value(name: str) -> Column:
        return array_max(
            F.filter(
                "cells", lambda cell: cell["key"] == SOURCE_COLUMN_NAMES.get(name, name)
            )["value"]
        )

    columns = [
        get_cell_value(name).alias(name) for name in data_columns("legacy_dates")
    ]
    return records_df.select(
        "file_id",
        "delivered_at",
        parse_integer(col("label")).alias("row_index"),
        *columns
    )


def _parse_record_oriented_json(text: Column) -> Column:
    """Parse a JSON array into (``label``, ``cells``) structs, using each element's index as its label."""

    def build_record(cells: Column, index: Column) -> Column:
        return struct(
            index.cast("string").alias("label"), map_entries(cells).alias("cells")
        )

    parsed = parse_strict_json(text, ArrayType(_STRING_MAP_TYPE))
    return evaluate_once(
        parsed,
        lambda objects: when(
            forall(objects, isnotnull), transform(objects, build_record)
        ),
    )


def _parse_column_oriented_json(text: Column) -> Column:
    """Parse columns into (``label``, ``cells``) structs. Groups by sorting, since Spark map lookups take linear time."""

    def get_labelled_cells(column: Column) -> Column:
        def with_label(entry: Column) -> Column:
            return struct(
                entry["key"].alias("label"),
                entry.withField("key", column["key"]).alias("cell"),
            )

        return transform(map_entries(column["value"]), with_label)

    def group_by_label(cells: Column) -> Column:
        def build_record(start: Column, stop: Column) -> Column:
            record_cells = F.slice(
                cells, start + 1, coalesce(stop, size(cells)) - start
            )
            return struct(
                cells[start]["label"].alias("label"),
                record_cells["cell"].alias("cells"),
            )

        def mark_group_start(cell: Column, index: Column) -> Column:
            return when(
                ~cell["label"].eqNullSafe(get(cells, index - 1)["label"]), index
            )

        group_starts = array_compact(transform(cells, mark_group_start))
        return evaluate_once(
            group_starts,
            lambda starts: zip_with(
                starts, F.slice(starts, 2, size(starts)), build_record
            ),
        )

    columns = map_entries(
        parse_strict_json(text, MapType(StringType(), _STRING_MAP_TYPE))
    )
    return evaluate_once(
        sort_array(flatten(transform(columns, get_labelled_cells))), group_by_label
    )


def read_json(spark: SparkSession, source: Location) -> DataFrame:
    """Read the records of all delivered sale-time files. Redelivered files are not deduplicated."""
    return parse_sale_time_files(read_input(spark, source, "date_files"))
