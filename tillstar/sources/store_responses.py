"""Parse store records from recorded store service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit
from pyspark.sql.types import StringType, StructField, StructType

from tillstar.operators.joins import HotKeys, join_dimension
from tillstar.operators.latest import get_latest_per_key
from tillstar.operators.rows import explode_range
from tillstar.schemas import data_columns
from tillstar.sources.json_text import parse_strict_json, extract_unsigned_int_field
from tillstar.sources.locations import Location, read_input

COUNT_ENDPOINT = "number_stores"
COUNT_FIELD = "number_stores"
DETAILS_ENDPOINT = "store_details"

STORE_COLUMNS = data_columns("legacy_store_details")


def _get_latest_valid_responses(
    responses: DataFrame, endpoint: str, keys: list[str], number: str, fields: list[str]
) -> DataFrame:
    """Return an endpoint's latest response per key that has status 200 and a single JSON object as its body.

    The ``body`` column holds ``fields`` as strings. The ``number`` column holds the field named by
    ``number`` if its value is an unsigned integer.
    """
    body_text = col("body_text")
    body = parse_strict_json(
        body_text,
        StructType([StructField(name, StringType()) for name in fields or [number]]),
    )
    successful_df = responses.filter(
        (col("endpoint") == endpoint) & (col("http_status") == 200)
    )
    # Wrapping the body in explode stops filter pushdown from parsing it a second time.
    parsed_columns = [
        extract_unsigned_int_field(body_text, number).alias("number"),
        explode(array(body)).alias("body"),
    ]
    parsed_df = successful_df.select(
        *keys, "response_id", "received_at", *parsed_columns
    )
    return get_latest_per_key(
        parsed_df.filter(isnotnull("body")), keys, ["response_id"]
    )


def parse_store_counts(responses: DataFrame) -> DataFrame:
    """Return the ``store_count`` of each pull that received a valid count."""
    latest_df = _get_latest_valid_responses(
        responses, COUNT_ENDPOINT, ["pull_id"], COUNT_FIELD, []
    )
    return latest_df.select("pull_id", col("number").alias("store_count")).filter(
        col("store_count") >= 0
    )


def _parse_store_records(responses: DataFrame) -> DataFrame:
    latest_df = _get_latest_valid_responses(
        responses, DETAILS_ENDPOINT, ["pull_id", "store_no"], "index", STORE_COLUMNS
    )
    return latest_df.select(
        "pull_id", "store_no", "received_at", col("number").alias("row_index"), "body.*"
    )


def get_fetched_stores(responses: DataFrame) -> DataFrame:
    """Return the raw record of each successfully fetched store whose number is within its pull's count."""
    hot_keys = HotKeys(responses, "pull_id", ["store_no"])
    joined_df = join_dimension(
        _parse_store_records(responses),
        parse_store_counts(responses),
        "pull_id",
        "inner",
        hot_keys,
    )
    return joined_df.filter(
        (col("store_no") >= 0) & (col("store_no") < col("store_count"))
    ).drop("store_count")


def latest_pull(responses: DataFrame) -> DataFrame:
    """Return the stores fetched by the latest pull with a positive count. Earlier store records are not parsed."""
    latest_pull_id = (
        parse_store_counts(responses)
        .filter(col("store_count") > 0)
        .agg(F.max("pull_id"))
        .first()[0]
    )
    return get_fetched_stores(responses.filter(col("pull_id") == lit(latest_pull_id)))


def parse_store_responses(responses: DataFrame) -> DataFrame:
    """Return one row per pull and store number below its count. ``fetched`` is false if no request succeeded."""
    expected_df = explode_range(
        parse_store_counts(responses), "store_count", "store_no"
    )
    return expected_df.join(
        _parse_store_records(responses).hint("merge"), ["pull_id", "store_no"], "left"
    ).select(
        "pull_id",
        col("store_no").cast("int"),
        isnotnull("received_at").alias("fetched"),
        "received_at",
        "row_index",
        *STORE_COLUMNS,
    )


def read_rest(spark: SparkSession, source: Location) -> DataFrame:
    """Read the results of each recorded store service pull, accounting for failed and retried requests."""
    return parse_store_responses(read_input(spark, source, "store_responses"))
