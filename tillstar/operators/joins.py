"""Skew-resistant joins for data with hot keys."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillstar.functions.numbers import integer_divide
from tillstar.functions.times import seconds_between
from tillstar.workspace import get_shuffle_partitions

BINS_PER_TASK = 64
MIN_HOT_KEY_ROWS = 200
SALTS_PER_HOT_KEY = 4
TILE_SIZE = 256
PERIODS_PER_SLOT = 8
MAX_FACT_SHUFFLES = 2
FACTS_PER_PARTITION = 500_000

_SALT_COLUMN = "_salt"
_ROUTE_COLUMN = "_route"
_PARTITION_COLUMN = "_home"
_NULL_BIN = -1

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HotKeys:
    """Detects hot keys: values of ``key`` whose count in ``rows`` exceeds half the average rows per task.

    Detection runs at most once, and only when a join needs a shuffle. It scans the whole key column,
    which should be cheap to read. Keys are counted in a fixed number of hash bins to keep the shuffle
    small, and at most two bins per task can be hot. The few other keys that hash to a hot bin are
    also treated as hot.

    A hot key's rows are salted by a hash of the ``spread_by`` columns, or of all columns by default.
    Unlike a random salt, this is deterministic across task retries. If no key can be hot, set
    ``rows`` to ``None`` to skip detection.
    """

    rows: DataFrame | None
    key: str
    spread_by: Sequence[str] = ()

    @cached_property
    def _tasks(self) -> int:
        return get_shuffle_partitions(self.rows.sparkSession)

    @property
    def _bin(self) -> Column:
        return pmod(xxhash64(self.key), lit(BINS_PER_TASK * self._tasks)).cast("int")

    @cached_property
    def _largest_bins(self) -> dict[int | None, int]:
        """Row counts of all potentially hot bins, largest first, with the grand total under ``None``."""
        if self.rows is None:
            return {}
        bins = self.rows.select(
            when(isnull(self.key), _NULL_BIN).otherwise(self._bin).alias("bin")
        )
        return dict(
            bins.rollup("bin")
            .count()
            .orderBy(desc("count"))
            .limit(2 * self._tasks + 1)
            .collect()
        )

    @property
    def total(self) -> int:
        return self._largest_bins.get(None, 0)

    @property
    def crowd(self) -> int:
        """The minimum row count for a key to be considered hot."""
        return max(MIN_HOT_KEY_ROWS, self.total and self.total // (2 * self._tasks) + 1)

    @cached_property
    def salts_by_bin(self) -> dict[int, int]:
        sizes = {
            bin_id: size
            for bin_id, size in self._largest_bins.items()
            if bin_id not in (None, _NULL_BIN)
        }
        salt_counts = {
            bin_id: SALTS_PER_HOT_KEY * size // self.crowd
            for bin_id, size in sizes.items()
            if size >= self.crowd
        }
        _log.info("Found %d hot values of %s", len(salt_counts), self.key)
        return salt_counts

    @property
    def has_many_nulls(self) -> bool:
        return self._largest_bins.get(_NULL_BIN, 0) >= self.crowd

    @property
    def salts(self) -> Column:
        """The number of salt values for each row's key: 1 unless the key is hot."""
        if not self.salts_by_bin:
            return lit(1)
        salt_counts = map_from_arrays(
            lit(list(self.salts_by_bin)), lit(list(self.salts_by_bin.values()))
        )
        return when(
            self._bin.isin(*self.salts_by_bin), salt_counts[self._bin]
        ).otherwise(1)


class Lookup(NamedTuple):
    """A dimension table, the hot-key detector for its join key, and the join type."""

    dimension: DataFrame
    hot: HotKeys
    how: str


def file_metadata(df: DataFrame) -> Column | None:
    """Return Spark's hidden ``_metadata`` column, or ``None`` if ``df`` is not read directly from files."""
    try:
        return df.metadataColumn("_metadata")
    except AnalysisException:
        return None


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's input files is within the broadcast threshold."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        inputs.apply(i).stats().sizeInBytes() for i in range(inputs.size())
    ) <= _get_broadcast_threshold(df)


def _is_size_underestimated(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df`` even though its inputs exceed the threshold.

    Spark's size estimate is ten times too low for a column of UUIDs.
    """
    if _is_broadcastable(df):
        return False
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _get_broadcast_threshold(df)
    )


def needs_salting(dimension: DataFrame, hot_keys: HotKeys, how: str) -> bool:
    """Return whether the join would be skewed if the facts were shuffled by the join key alone."""
    return not _is_broadcastable(dimension) and (
        bool(hot_keys.salts_by_bin) or _has_null_key_skew(hot_keys, how)
    )


def _has_null_key_skew(hot_keys: HotKeys, how: str) -> bool:
    return how.endswith(("left", "anti")) and hot_keys.has_many_nulls


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join facts to a dimension with one or a few rows per key, salting hot keys to avoid skew.

    A dimension whose files are within ``spark.sql.autoBroadcastJoinThreshold`` is left for Spark to
    broadcast. Larger ones use a shuffle join: facts with hot keys are salted across several tasks,
    and the matching dimension rows are replicated for each salt. Hot keys are detected in ``facts``
    unless ``hot_keys`` provides a cheaper source. If there are none, the join uses the key alone and
    can reuse an existing partitioning. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    return _salted_join(facts, dimension, key, how, hot_keys or HotKeys(facts, key))


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    hot_keys: HotKeys,
    extra_conditions: Sequence[Column] = (),
) -> DataFrame:
    if _is_size_underestimated(dimension):
        dimension = dimension.hint("merge")
    facts, dimension, key_conditions = _prepare_join_sides(
        facts, dimension, key, how, hot_keys
    )
    joined = facts.join(
        dimension.withColumnRenamed(key, "_match"),
        [*key_conditions, *extra_conditions],
        how,
    )
    return joined.select(
        key,
        *joined.drop(key, "_match", "_match_salt", _SALT_COLUMN, _ROUTE_COLUMN).columns,
    )


def _prepare_join_sides(
    facts: DataFrame, dimension: DataFrame, key: str, how: str, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame, list[Column]]:
    """Return both sides of the join, salted if necessary, and the join conditions."""
    key_conditions = [col(key) == col("_match")]
    if not needs_salting(dimension, hot_keys, how):
        return facts, dimension, key_conditions
    row_hash = F.hash(*(hot_keys.spread_by or facts.columns))
    if _has_null_key_skew(hot_keys, how):
        # Null keys never match, so these rows can be spread across partitions using arbitrary keys.
        facts = facts.withColumn(
            _ROUTE_COLUMN,
            coalesce(key, row_hash.cast("string").try_cast(facts.schema[key].dataType)),
        )
        key_conditions = [col(_ROUTE_COLUMN) == col("_match"), isnotnull(key)]
    if hot_keys.salts_by_bin:
        facts = facts.withColumn(_SALT_COLUMN, pmod(row_hash, hot_keys.salts))
        dimension = dimension.withColumn(
            "_match_salt", explode(sequence(lit(0), hot_keys.salts - 1))
        )
        key_conditions.append(col(_SALT_COLUMN) == col("_match_salt"))
    return facts, dimension, key_conditions


def get_shuffle_lookups(
    lookups: Sequence[Lookup], partition_keys: Sequence[str]
) -> list[Lookup]:
    """Return the lookups whose join keys ``join_dimensions`` uses to shuffle the facts."""
    large = [lookup for lookup in lookups if not _is_broadcastable(lookup.dimension)]
    if len(large) <= MAX_FACT_SHUFFLES:
        return large
    return [
        next(
            (
                lookup
                for key in partition_keys
                for lookup in large
                if lookup.hot.key == key
            ),
            large[0],
        )
    ]


def join_dimensions(
    facts: DataFrame, lookups: Sequence[Lookup], partition_keys: Sequence[str] = ()
) -> DataFrame:
    """Join facts to each dimension as ``join_dimension`` would, while limiting shuffles of the facts.

    With more than ``MAX_FACT_SHUFFLES`` large dimensions, the facts are shuffled once and dimension
    rows are replicated to the partitions that need them. The facts are partitioned by the first key
    in ``partition_keys`` that has a large dimension; the fewer partitions the other keys then span,
    the less is replicated. The keys of ``facts`` are re-read for each large dimension, so they should
    be cheap to read and must not change between reads. Each ``how`` is ``inner`` or ``left``.
    """
    large = [lookup for lookup in lookups if not _is_broadcastable(lookup.dimension)]
    joined, joined_keys = facts, set()
    if len(large) > MAX_FACT_SHUFFLES:
        [primary_lookup] = get_shuffle_lookups(large, partition_keys)
        joined = _copartitioned_join(
            facts,
            primary_lookup,
            [lookup for lookup in large if lookup is not primary_lookup],
        )
        joined_keys = {lookup.hot.key for lookup in large}
    columns = facts.columns
    for dimension, hot_keys, how in lookups:
        columns = list(dict.fromkeys([hot_keys.key, *columns, *dimension.columns]))
        if hot_keys.key not in joined_keys:
            joined = join_dimension(joined, dimension, hot_keys.key, how, hot_keys)
    return joined.select(columns)


def _copartitioned_join(
    facts: DataFrame, primary_lookup: Lookup, other_lookups: Sequence[Lookup]
) -> DataFrame:
    """Partition the facts by the primary lookup's key and join every dimension within those partitions."""
    hot_keys = primary_lookup.hot
    num_partitions = max(
        get_shuffle_partitions(facts.sparkSession),
        hot_keys.total // FACTS_PER_PARTITION + 1,
    )
    row_hash = (
        F.hash(*(hot_keys.spread_by or facts.columns))
        if needs_salting(*primary_lookup)
        else lit(0)
    )
    num_salts = least(hot_keys.salts, lit(num_partitions))

    def get_partition_id(salt: Column) -> Column:
        return pmod(
            F.hash(hot_keys.key).cast("bigint") + salt, lit(num_partitions)
        ).cast("int")

    facts = facts.withColumn(
        _PARTITION_COLUMN,
        get_partition_id(
            when(isnull(hot_keys.key), row_hash).otherwise(pmod(row_hash, num_salts))
        ),
    )

    def replicate_dimension(lookup: Lookup) -> DataFrame:
        """Return one copy of each dimension row for every partition that needs it."""
        dimension, key = lookup.dimension, lookup.hot.key
        if lookup is primary_lookup:
            salted = dimension.withColumn(
                _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
            )
            return salted.withColumn(
                _PARTITION_COLUMN, get_partition_id(col(_SALT_COLUMN))
            ).drop(_SALT_COLUMN)
        key_partitions = (
            facts.filter(isnotnull(key))
            .groupBy(key)
            .agg(collect_set(_PARTITION_COLUMN).alias(_PARTITION_COLUMN))
        )
        return dimension.join(key_partitions.hint("merge"), key).withColumn(
            _PARTITION_COLUMN, explode(_PARTITION_COLUMN)
        )

    # Unlike hash partitioning, Spark reuses this partitioning for joins that have an additional key.
    joined = facts.repartitionById(num_partitions, _PARTITION_COLUMN)
    # Join the primary lookup last so the output is sorted by its key and compresses better.
    for lookup in (*other_lookups, primary_lookup):
        replicated = replicate_dimension(lookup).repartitionById(
            num_partitions, _PARTITION_COLUMN
        )
        joined = joined.join(
            replicated.hint("merge"), [lookup.hot.key, _PARTITION_COLUMN], lookup.how
        )
    return joined.drop(_PARTITION_COLUMN)


def with_group_totals(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add aggregates over all rows with the same non-null key.

    Uses a join because a window would send each group to a single task. ``df`` should be cheap to read.
    """
    return join_dimension(df, df.groupBy(key).agg(*aggregates), key, "inner")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_count: str,
    right_count: str,
) -> DataFrame:
    """Perform a many-to-many inner join, splitting each key's matches into tiles to avoid skew.

    Both sides must have the columns ``left_count`` and ``right_count``, holding the key's row count
    on each side. Each side is hashed into buckets of about ``TILE_SIZE`` rows, and each pair of
    buckets (a tile) is joined independently. Most keys fit in one tile and are not replicated.
    """

    def get_num_buckets(count_column: str) -> Column:
        return ceil(col(count_column) / TILE_SIZE)

    def assign_tiles(
        df: DataFrame,
        own_bucket: str,
        own_count: str,
        other_bucket: str,
        other_count: str,
    ) -> DataFrame:
        return df.select(
            "*",
            pmod(xxhash64(*df.columns), get_num_buckets(own_count)).alias(own_bucket),
            explode(sequence(lit(0), get_num_buckets(other_count) - 1)).alias(
                other_bucket
            ),
        )

    tile_keys = ["_left_strip", "_right_strip"]
    left = assign_tiles(left, tile_keys[0], left_count, tile_keys[1], right_count)
    right = assign_tiles(
        right, tile_keys[1], right_count, tile_keys[0], left_count
    ).drop(left_count, right_count)
    # The input is far smaller than the output, so a broadcast or coalesced partitions would reintroduce skew.
    left, right = (
        side.repartition(get_shuffle_partitions(side.sparkSession), *keys, *tile_keys)
        for side in (left, right)
    )
    return left.join(right.hint("merge"), [*keys, *tile_keys]).drop(*tile_keys)


def as_of_join(
    events: DataFrame,
    periods: DataFrame,
    key: str,
    time_column: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join each event to its key's period that is valid at ``time_column``, with nulls if there is none.

    A key's periods must not overlap. Each covers ``[valid_from, valid_to)``, and a null ``valid_to``
    means open-ended. Each key's history is split into time slots of a few periods, so a hot key's
    events are not compared with all of its periods. ``periods`` should be cheap to read.
    """
    hot_keys = hot_keys or HotKeys(events, key)
    first_start = F.min("valid_from")
    last_start = F.max("valid_from")
    slot_width = (
        integer_divide(
            seconds_between(first_start, last_start) * PERIODS_PER_SLOT, count("*")
        )
        + 1
    )
    slot_columns = {"_first": first_start, "_last": last_start, "_width": slot_width}
    slot_specs = periods.groupBy(key).agg(
        *[expr.alias(name) for name, expr in slot_columns.items()]
    )

    def get_slot(column: str) -> Column:
        return integer_divide(
            seconds_between(col("_first"), least(column, "_last")), col("_width")
        )

    events = join_dimension(events, slot_specs, key, "left", hot_keys).withColumn(
        "_slot", get_slot(time_column)
    )
    periods = join_dimension(periods, slot_specs, key, "inner")
    periods = periods.withColumn(
        "_period_slot", explode(sequence(get_slot("valid_from"), get_slot("valid_to")))
    )
    validity_conditions = [
        col("_slot") == col("_period_slot"),
        col("valid_from") <= col(time_column),
        isnull("valid_to") | (col(time_column) < col("valid_to")),
    ]
    joined = _salted_join(
        events.drop(*slot_columns),
        periods.drop(*slot_columns),
        key,
        "left",
        hot_keys,
        validity_conditions,
    )
    return joined.drop("_slot", "_period_slot")
