"""Stratified sharding: split a corpus into shards that preserve its source distribution.

Rows are shuffled within each source by a seeded hash, and their ranks are normalised to evenly spaced
fractions between 0 and 1. A global sort on that fraction interleaves the sources proportionally, so any
contiguous range, whether a full shard or part of one, matches the overall distribution.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tillstar.functions.numbers import integer_divide
from tillstar.llm.documents import unwrap_rows, wrap_rows
from tillstar.operators.joins import HotKeys, join_dimension
from tillstar.operators.ordering import OrderedRows
from tillstar.workspace import materialize, drop_materialized, get_shuffle_partitions

_PHASES = 1 << 30


def assign_shards(
    docs: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Return ``docs`` with a zero-based ``shard`` and a contiguous, zero-based ``slot`` within the shard.

    Shard sizes differ by at most one row. The assignment depends on ``doc_id``, ``stratum_col`` and
    ``seed``, not on input partitioning. Null is treated as a separate stratum. Within a stratum, rows
    with the same ``doc_id``, including exact duplicates and null ids, get consecutive ranks ordered by
    a hash of their other columns. If the input is empty or has fewer rows than shards, some shards are
    empty. Document text is not otherwise used. Other columns pass through unless their names collide
    with the added columns.

    Every column is carried through the sorts, so pass narrow rows; ``write_shards`` handles this for
    full documents. No task holds more than its share of a source or a shard.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    row_hash = xxhash64(to_json(struct("*")))
    sort_key = struct(
        xxhash64(lit(seed), "doc_id").alias("lot"), "doc_id", row_hash.alias("rest")
    )
    rows = materialize(
        wrap_rows(
            docs,
            struct(col(stratum_col).alias("name")).alias("stratum"),
            sort_key.alias("draw"),
        )
    )
    total_rows = rows.count()
    stratum_sizes = materialize(rows.groupBy("stratum").agg(count("*").alias("size")))
    ranked = (
        OrderedRows.of(rows, ["draw"], ["stratum"])
        .with_running_totals({"rank": lit(1)})
        .rows
    )

    # Give each source its own phase offset. Otherwise all single-row sources would land in the same shard.
    phase = pmod(xxhash64(lit(seed), "stratum"), lit(_PHASES)) / _PHASES
    scaled = join_dimension(
        ranked, stratum_sizes, "stratum", "inner", HotKeys(rows, "stratum", ["rank"])
    )
    scaled = materialize(
        scaled.select(
            "row", "stratum", ((col("rank") - phase) / col("size")).alias("fraction")
        )
    )
    ordered = (
        OrderedRows.of(scaled, ["fraction", "stratum"])
        .with_running_totals({"place": lit(1)})
        .rows
    )
    drop_materialized(rows, stratum_sizes, scaled)

    shard = integer_divide((col("place") - 1) * num_shards, max(total_rows, 1))
    shard_offset = integer_divide(shard * total_rows + num_shards - 1, num_shards)
    return unwrap_rows(
        ordered, shard=shard.cast("int"), slot=col("place") - 1 - shard_offset
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    stratum_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Shard ``docs`` with ``assign_shards``, write them to a new directory and return the written data.

    Each shard is a ``shard=<n>`` partition of Parquet files. Reading its files in name order yields
    rows in ``slot`` order. Only the keys are ranked; full documents are joined back afterwards.
    """
    content_hash = unhex(sha2(to_json(struct("*")), 256)).alias("content")
    keys = docs.select("doc_id", col(stratum_col).alias("stratum"), content_hash)
    assignments = assign_shards(keys, num_shards, "stratum", seed).select(
        "content", "shard", "slot"
    )
    sharded = assignments.join(
        wrap_rows(docs, content_hash).dropDuplicates(["content"]).hint("merge"),
        "content",
    )
    sharded = unwrap_rows(sharded, shard=col("shard"), slot=col("slot"))
    partitioned = sharded.repartitionByRange(
        get_shuffle_partitions(docs.sparkSession), "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
