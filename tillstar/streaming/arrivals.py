"""Helpers for reading incoming files as a stream and processing them in micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.streaming import StreamingQuery

from tillstar.schemas import INPUT_SCHEMAS, require_input_columns
from tillstar.sources.folder import Folder


@dataclass(frozen=True)
class MicroBatchConfig:
    """Micro-batch size limits and trigger settings.

    A batch holds up to ``max_bytes`` of files, or up to ``max_files`` files if that is set. By
    default a job processes the available data and returns, and the next run resumes from the checkpoint.
    With a trigger ``interval``, such as ``"5 minutes"``, it keeps running until it is stopped.
    """

    max_bytes: int = 32 * 2**30
    max_files: int | None = None
    interval: str | None = None


DEFAULT_BATCH_CONFIG = MicroBatchConfig()

BatchHandler = Callable[[DataFrame, int], None]


def read_table_stream(landed: Folder, name: str, pace: MicroBatchConfig) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    require_input_columns(landed.read_as_stored(name), name)
    rate_limit = (
        {"maxFilesPerTrigger": pace.max_files}
        if pace.max_files
        else {"maxBytesPerTrigger": pace.max_bytes}
    )
    # Use a glob so the path can match either a single file or a directory.
    return (
        landed.spark.readStream.schema(INPUT_SCHEMAS[name])
        .options(**rate_limit)
        .parquet(landed.table_path(f"{{{name}}}"))
    )


def first_batch_id() -> Column:
    """Return a streaming aggregate expression for the ID of the micro-batch in which a group first appeared."""

    @arrow_udf("long")
    def get_batch_id(rows: pa.Array) -> pa.Array:
        return pa.repeat(
            int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), len(rows)
        )

    return F.min(get_batch_id(lit(True)))


@contextmanager
def running(
    stream: DataFrame,
    handle: BatchHandler,
    target: Folder,
    name: str,
    pace: MicroBatchConfig,
    output_mode: str = "append",
) -> Iterator[StreamingQuery]:
    """Run a query that calls ``handle`` with each micro-batch and its ID, checkpointing next to the table ``name``.

    Without an interval, all available data is processed before the ``with`` block is entered. On restart,
    the last batch may be replayed with the same rows and ID, so ``handle`` must be idempotent.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{target.path}/{name}.progress")
        .trigger(**trigger)
        .foreachBatch(handle)
        .start()
    )
    try:
        if not pace.interval:
            query.awaitTermination()
        yield query
    finally:
        query.stop()


def await_any_termination(*queries: StreamingQuery) -> None:
    """Block until any of the queries terminates, raising its exception if it failed."""
    while not any(query.awaitTermination(1) for query in queries):
        pass


def run_batches(
    stream: DataFrame,
    handle: BatchHandler,
    target: Folder,
    name: str,
    pace: MicroBatchConfig,
    output_mode: str = "append",
) -> None:
    """Run a single streaming query until it completes or is stopped."""
    with running(stream, handle, target, name, pace, output_mode) as query:
        await_any_termination(query)
