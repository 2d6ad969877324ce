"""Distributed window functions for groups too large for a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillstar.operators.joins import join_dimension
from tillstar.workspace import materialize, get_shuffle_partitions

_SLICE_COLUMN = "_slice"
_LOCAL_INDEX_COLUMN = "_ticket"


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered globally or within groups, range-partitioned into slices of roughly equal size.

    A standard window sends a whole group to one task, whereas range partitioning can split a large
    group across slices. Windows run within each slice, and a group's carry-over from earlier slices
    is joined back from a summary. Only one group can span each slice boundary, so the summary has
    fewer rows than there are slices and is safe to broadcast.
    """

    _sliced: DataFrame
    _order_by: Sequence[Column | str]
    _group_by: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[Column | str],
        group_by: Sequence[str] = (),
    ) -> "OrderedRows":
        """Range-partition ``df``. Boundaries are sampled, so the result is materialized to keep them stable."""
        partitioned = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *group_by, *order_by
        )
        return cls(
            materialize(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())),
            order_by,
            group_by,
        )

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(_SLICE_COLUMN)

    def with_previous(
        self, columns: Sequence[str], output_column: str = "previous"
    ) -> "OrderedRows":
        """Add the previous row's ``columns`` as a struct, null for a group's first row. Requires ascending order."""
        value = struct(*columns)
        last_values = self._per_slice(
            max_by(value, struct(*self._order_by)).alias("_end")
        )
        with_carry = self._with_carry(
            last_values, lag("_end").over(self._across_slices)
        )
        previous = coalesce(lag(value).over(self._within_slice), col("_carry"))
        return replace(
            self, _sliced=with_carry.withColumn(output_column, previous).drop("_carry")
        )

    def with_running_totals(self, amounts: Mapping[str, Column]) -> "OrderedRows":
        """Add a running total, including the current row, for each named amount. Amounts must be non-null."""
        slice_totals = self._per_slice(
            *[F.sum(amount).alias(name) for name, amount in amounts.items()]
        )
        preceding_slices = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry = struct(
            *[F.sum(name).over(preceding_slices).alias(name) for name in amounts]
        )
        with_carry = self._with_carry(
            slice_totals, when(row_number().over(self._across_slices) > 1, carry)
        )
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_totals = {
            name: F.sum(amount).over(running_window) + zeroifnull(col("_carry")[name])
            for name, amount in amounts.items()
        }
        return replace(
            self, _sliced=with_carry.withColumns(running_totals).drop("_carry")
        )

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE_COLUMN, *self._group_by).orderBy(
            *self._order_by
        )

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._group_by).orderBy(_SLICE_COLUMN)

    def _per_slice(self, *aggregates: Column) -> DataFrame:
        return self._sliced.groupBy(_SLICE_COLUMN, *self._group_by).agg(*aggregates)

    def _with_carry(self, summary: DataFrame, carry: Column) -> DataFrame:
        # Structs compare null fields as equal, which makes the join null-safe for group keys.
        join_key = struct(_SLICE_COLUMN, *self._group_by)
        carry_values = summary.select(
            join_key.alias("_piece"), carry.alias("_carry")
        ).filter(isnotnull("_carry"))
        joined = self._sliced.withColumn("_piece", join_key).join(
            broadcast(carry_values), "_piece", "left"
        )
        # Keep one slice per task. Hash partitioning would put several slices in the same partition.
        return joined.drop("_piece").repartitionById(
            get_shuffle_partitions(joined.sparkSession), _SLICE_COLUMN
        )


def with_row_index(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a consecutive, zero-based ``row_index`` in the given order, unless the column already exists.

    The rows are shuffled once. Each slice is numbered locally and materialized, which keeps the
    indices stable across task retries. One offset per slice is then broadcast to make them global.
    """
    if "row_index" in df.columns:
        return df
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    ).sortWithinPartitions(*order_by)
    index_columns = {
        _SLICE_COLUMN: spark_partition_id(),
        _LOCAL_INDEX_COLUMN: monotonically_increasing_id(),
    }
    indexed = materialize(partitioned.withColumns(index_columns))
    slice_stats = indexed.groupBy(_SLICE_COLUMN).agg(
        count("*").alias("size"), F.min(_LOCAL_INDEX_COLUMN).alias("first")
    )
    rows_before = F.sum("size").over(Window.orderBy(_SLICE_COLUMN)) - col("size")
    offsets = slice_stats.coalesce(1).select(
        _SLICE_COLUMN, (rows_before - col("first")).alias("_offset")
    )
    with_offsets = indexed.join(broadcast(offsets), _SLICE_COLUMN)
    return with_offsets.select(
        (col(_LOCAL_INDEX_COLUMN) + col("_offset")).alias("row_index"), *df.columns
    )


def count_preceding_rows(
    df: DataFrame, value_column: str, group_by: Sequence[str], descending: bool = False
) -> DataFrame:
    """Count the rows equal to (``tied``) and preceding (``ahead``) each distinct value in each group."""
    counts = df.groupBy(*group_by, value_column).agg(count("*").alias("tied"))
    ordered = OrderedRows.of(
        counts, [desc(value_column) if descending else asc(value_column)], group_by
    )
    running_counts = ordered.with_running_totals({"ahead": col("tied")}).rows
    return running_counts.withColumn("ahead", col("ahead") - col("tied"))


def with_rank(
    df: DataFrame, value_column: str, group_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add each row's descending rank within its group, with gaps after ties. Null values get a null rank."""
    df = materialize(df)
    join_key = struct(*group_by, value_column).alias("_standing")
    counts = count_preceding_rows(
        df.filter(isnotnull(value_column)), value_column, group_by, descending=True
    )
    ranks = counts.select(join_key, (col("ahead") + 1).cast("int").alias(output_column))
    return join_dimension(df.select("*", join_key), ranks, "_standing", "left").drop(
        "_standing"
    )
