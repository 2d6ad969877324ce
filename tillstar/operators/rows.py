"""Generic DataFrame cleaning steps for sources without a dedicated cleaner."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, least, lit, sequence, when
from pyspark.sql.types import StringType, StructType

from tillstar.functions.cells import (
    all_null,
    any_null,
    null_if_in,
    recode,
    split_merged_field,
)
from tillstar.schemas import require_columns
from tillstar.workspace import get_shuffle_partitions

_NUMBERS_PER_BLOCK = 10_000


def _data_columns(df: DataFrame) -> list[Column]:
    return [df[name] for name in df.columns if name != "row_index"]


def nullify_sentinels(df: DataFrame, sentinels: Sequence[str]) -> DataFrame:
    """Replace values that exactly match a sentinel with null in all string columns."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: null_if_in(df[name], sentinels) for name in string_columns}
    )


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows where every column other than ``row_index`` is null."""
    return df.filter(~all_null(_data_columns(df)))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows where any column other than ``row_index`` is null."""
    return df.filter(~any_null(_data_columns(df)))


def filter_null_marker(df: DataFrame, marker_column: str) -> DataFrame:
    """Keep rows where ``marker_column``, which is populated only in invalid rows, is null."""
    return df.filter(isnull(marker_column))


def filter_by_length(df: DataFrame, column: str, length: int) -> DataFrame:
    """Keep rows where ``column`` has exactly ``length`` code points."""
    return df.filter(F.length(column) == length)


def drop_columns(
    df: DataFrame, columns: Sequence[str], must_exist: bool = False
) -> DataFrame:
    """Drop columns. With ``must_exist``, a misspelt name raises an error instead of silently retaining data."""
    if must_exist:
        require_columns(df, columns, "The table")
    return df.drop(*columns)


def move_column(df: DataFrame, name: str, position: int) -> DataFrame:
    """Move a column to the given zero-based position."""
    other_columns = [column for column in df.columns if column != name]
    return df.select(*other_columns[:position], name, *other_columns[position:])


def recode_values(
    df: DataFrame, column: str, replacements: Mapping[str, str]
) -> DataFrame:
    """Replace values in ``column`` that exactly match a key of ``replacements``."""
    return df.withColumn(column, recode(col(column), replacements))


def split_fused_column(
    df: DataFrame, merged: str, prefix: str, suffix: str, suffix_length: int
) -> DataFrame:
    """Split the ``merged`` column, where populated, into the ``prefix`` and ``suffix`` columns, then drop it."""
    prefix_value, suffix_value = split_merged_field(
        col(merged), col(prefix), col(suffix), suffix_length
    )
    return df.withColumns({prefix: prefix_value, suffix: suffix_value}).drop(merged)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def explode_range(df: DataFrame, count_column: str, output_column: str) -> DataFrame:
    """Repeat each row for every integer from 0 up to, but excluding, its ``count_column`` value.

    Ranges are split into blocks and repartitioned, so a huge count does not end up in one task or array.
    """
    last_index = col(count_column) - 1
    block_starts = sequence(lit(0), last_index, lit(_NUMBERS_PER_BLOCK))
    blocks = df.withColumn("_block", explode(when(last_index >= 0, block_starts)))
    repartitioned = blocks.repartition(
        get_shuffle_partitions(df.sparkSession), *blocks.columns
    )
    indices = sequence(
        "_block", least(col("_block") + (_NUMBERS_PER_BLOCK - 1), last_index)
    )
    return repartitioned.select(*df.columns, explode(indices).alias(output_column))
