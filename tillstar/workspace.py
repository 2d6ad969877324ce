"""Shared storage for intermediate results that must survive executor loss."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillstar.paths import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")

_materialized_paths: WeakKeyDictionary[DataFrame, StoragePath] = WeakKeyDictionary()
_scoped_intermediate_paths: ContextVar[list[StoragePath]] = ContextVar(
    "made_on_the_way"
)


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then works beside the tables of its warehouse.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
                )
            checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table in the scratch directory and read it back.

    The table is kept until it is dropped or the application exits. This truncates the lineage, and
    downstream steps get column pruning and accurate size statistics. A checkpoint would keep the old
    size estimate, whose error compounds across iterative joins.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "intermediate")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = StoragePath(spark, path)
    _materialized_paths[materialized_df].discard_at_exit()
    _scoped_intermediate_paths.get([]).append(_materialized_paths[materialized_df])
    return materialized_df


def materialize_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete the intermediate tables it materialized."""
    intermediate_paths = []
    token = _scoped_intermediate_paths.set(intermediate_paths)
    try:
        df = build_fn()
    finally:
        _scoped_intermediate_paths.reset(token)
    materialized_df = materialize(df)
    for path in intermediate_paths:
        path.discard()
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _materialized_paths.pop(df).discard()


@contextmanager
def without_leftover_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each action in the block finishes, instead of at garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> dict[Item, Result]:
    """Run independent Spark actions concurrently, so that small tables do not wait for large ones."""
    items = list(items)
    if len(items) == 1:
        return {items[0]: action(items[0])}
    with ThreadPoolExecutor(at_once) as pool:
        # Propagate the caller's context so ``materialize_with_cleanup`` also tracks tables the actions create.
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
