"""Fetch data from the store service, distributing requests across executors."""

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillstar.schemas import DELIVERED_SCHEMAS
from tillstar.sources import http_client
from tillstar.sources.http_client import HttpClient
from tillstar.sources.store_responses import (
    COUNT_ENDPOINT,
    DETAILS_ENDPOINT,
    parse_store_counts,
)
from tillstar.workspace import materialize

# Pickle the client module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(http_client)

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "attempt": pa.int32(),
        "received_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body_text": pa.string(),
    }
)
_RESPONSE_DDL = "id bigint, attempt int, received_at timestamp_ntz, http_status int, body_text string"


@dataclass(frozen=True)
class StoreService:
    """Client for the store service's count and details endpoints.

    ``details_url`` contains a ``{store_no}`` placeholder. At most ``connections`` requests run concurrently.
    """

    count_url: str
    details_url: str
    client: HttpClient = field(default_factory=HttpClient)
    connections: int = 8

    def pull(self, spark: SparkSession, pull_id: int = 0) -> DataFrame:
        """Fetch the store count, then every store, and return all responses in the ``store_responses`` schema.

        The responses are materialized, so downstream actions do not call the service again.
        """
        count_responses = self._call_for(
            spark.range(-1, 0, numPartitions=1), self.count_url, pull_id
        )
        count_row = parse_store_counts(count_responses).first()
        if count_row is None:
            raise ConnectionError("The store service gave no number of stores.")
        store_numbers = spark.range(
            count_row.store_count, numPartitions=self.connections
        )
        return count_responses.unionByName(
            self._call_for(store_numbers, self.details_url, pull_id)
        )

    def _call_for(self, store_numbers: DataFrame, url: str, pull_id: int) -> DataFrame:
        """Request ``url`` for each store number. The sentinel -1 marks the count request."""
        client = self.client

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                records = [
                    {"id": store_no, **record}
                    for store_no in batch["id"].to_pylist()
                    for record in client.calls(url.replace("{store_no}", str(store_no)))
                ]
                yield pa.RecordBatch.from_pylist(records, _RESPONSE_ARROW_SCHEMA)

        is_count_request = col("id") < 0
        responses = store_numbers.mapInArrow(
            fetch_partition, _RESPONSE_DDL
        ).withColumns(
            {
                "response_id": (col("id") + 1) * client.attempts + col("attempt"),
                "pull_id": lit(pull_id).cast("bigint"),
                "endpoint": when(is_count_request, COUNT_ENDPOINT).otherwise(
                    DETAILS_ENDPOINT
                ),
                "store_no": when(~is_count_request, col("id")).cast("int"),
            }
        )
        return materialize(responses.select(DELIVERED_SCHEMAS["store_responses"].names))
