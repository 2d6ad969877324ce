"""Per-key streaming aggregates that expose their previous values for retraction."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.latest import get_latest_per_key
from tillstar.sinks.batched import BlockPartitionedTable
from tillstar.sources.folder import Folder
from tillstar.streaming.arrivals import MicroBatchConfig, first_batch_id, running
from tillstar.workspace import materialize, drop_materialized


class RetractableAggregate:
    """A streaming aggregate whose consumer can retract a key's old value when it changes.

    Spark's state store holds each key's value, but emits only the new one. Every emitted value is therefore
    also written to the table ``name``, partitioned by the ID of the micro-batch in which its key first
    appeared; that ID is the only extra state. A batch reads only the partitions of the existing keys it
    updates, however long the stream has run. There is no timeout or watermark, so late data is never dropped.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        aggregates: list[Column],
        target: Folder,
        name: str,
    ):
        self._key = key
        self._stream = df.groupBy(key).agg(*aggregates, first_batch_id().alias("block"))
        self._values = BlockPartitionedTable(target, name, self._stream.schema)

    def running(
        self,
        on_update: Callable[[DataFrame, DataFrame, int], None],
        pace: MicroBatchConfig,
    ) -> AbstractContextManager[StreamingQuery]:
        """Call ``on_update`` for each micro-batch with the old and new values of its keys and the batch ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_df = materialize(batch_df)
            self._values.write(new_df, batch_id)
            updated_df = new_df.filter(col("block") < batch_id)
            history_df = self._values.earlier_in_blocks_of(updated_df, batch_id).join(
                updated_df, self._key, "semi"
            )
            on_update(
                get_latest_per_key(history_df, [self._key], ["batch_id"]),
                new_df,
                batch_id,
            )
            drop_materialized(new_df)

        return running(
            self._stream,
            process_batch,
            self._values.folder,
            self._values.name,
            pace,
            "update",
        )

    def all_values(self) -> DataFrame:
        """Return the latest value of every key. This requires a full table scan."""
        return get_latest_per_key(self._values.read(), [self._key], ["batch_id"])
