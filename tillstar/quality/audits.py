"""Audits that find dirt in the landed tables and explain it in the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    length,
    lit,
    regexp_replace,
    to_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from tillstar.functions.numbers import sum_money
from tillstar.operators.rows import union_by_name
from tillstar.schemas import LANDED_SCHEMAS
from tillstar.sources.locations import Location, read_input
from tillstar.star import Star, StarSource

COMMON_PLACEHOLDERS = ("NULL", "NULL NULL", "N/A")

PARSED_COLUMNS = {
    "legacy_users": ["date_of_birth", "join_date"],
    "legacy_card_details": ["expiry_date", "date_payment_confirmed"],
    "legacy_store_details": ["latitude", "longitude", "staff_numbers", "opening_date"],
    "legacy_products": ["product_price", "weight", "date_added"],
    "legacy_dates": ["time_of_day"],
}

# Maps each chronology rule to the column holding the earliest valid sale date.
EARLIEST_DATES = {
    "before_opening": "opening_date",
    "before_added": "date_added",
    "before_joining": "join_date",
}


def profile_raw_columns(spark: SparkSession, landed: Location) -> DataFrame:
    """Compute null, placeholder and exact distinct counts and min/max lengths for every landed string column.

    Each table is scanned once and pre-aggregated to value counts before the metrics are computed.
    """
    unpivoted_dfs = []
    for table, schema in LANDED_SCHEMAS.items():
        string_cols = [
            field.name for field in schema if isinstance(field.dataType, StringType)
        ]
        raw_df = read_input(spark, landed, table).select(
            lit(1).alias("cells"), *string_cols
        )
        # Add a zero-weight row so that the columns of an empty table still appear in the profile.
        padded_df = union_by_name(
            raw_df, spark.range(1, numPartitions=1).select(lit(0).alias("cells"))
        )
        unpivoted_dfs.append(
            padded_df.unpivot("cells", string_cols, "column_name", "value").withColumn(
                "table_name", lit(table)
            )
        )

    value_counts_df = (
        union_by_name(*unpivoted_dfs)
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("cells").alias("cells"))
    )
    cell_count, value = col("cells"), col("value")
    return value_counts_df.groupBy("table_name", "column_name").agg(
        F.sum(cell_count).alias("row_count"),
        F.sum(when(value.isNull(), cell_count).otherwise(0)).alias("null_count"),
        F.sum(when(value.isin(*COMMON_PLACEHOLDERS), cell_count).otherwise(0)).alias(
            "placeholder_count"
        ),
        count(value).alias("distinct_count"),
        F.min(length(value)).alias("min_length"),
        F.max(length(value)).alias("max_length"),
    )


def reconcile_revenue(spark: SparkSession, source: StarSource) -> DataFrame:
    """Aggregate orders, units and revenue by which dimensions match, to explain differences in report totals."""
    match_flags = ["has_date", "has_store", "has_product"]
    lines_df = Star.open(spark, source).order_lines(optional=[*match_flags, "revenue"])
    return lines_df.groupBy([isnotnull(flag).alias(flag) for flag in match_flags]).agg(
        count("*").alias("order_rows"),
        zeroifnull(F.sum("product_quantity")).alias("units"),
        sum_money().alias("revenue"),
    )


def check_sale_chronology(spark: SparkSession, source: StarSource) -> DataFrame:
    """Find orders dated before their store opened, their product was added or their user joined."""
    lines_df = Star.open(spark, source).order_lines(
        "sale_time", optional=list(EARLIEST_DATES.values())
    )
    earliest_dates_df = lines_df.select(
        "row_index",
        to_date("sale_time").alias("sale_date"),
        *[col(date_col).alias(rule) for rule, date_col in EARLIEST_DATES.items()],
    ).unpivot(
        ["row_index", "sale_date"], list(EARLIEST_DATES), "rule_name", "earliest_date"
    )
    days_early = datediff("earliest_date", "sale_date")
    violations_df = earliest_dates_df.filter(days_early > 0).distinct()
    return violations_df.select(
        "row_index",
        "rule_name",
        "sale_date",
        "earliest_date",
        days_early.alias("days_early"),
    )


def profile_value_shapes(spark: SparkSession, landed: Location) -> DataFrame:
    """Profile the raw value patterns of the parsed columns to detect formats that no rule covers.

    In a pattern (``shape``), ``9`` stands for a run of digits and ``a`` for a run of letters, so ``12 x 100g``
    becomes ``9 a 9a``. Returns each pattern with its cell count and its minimum value as an example.
    """
    cells_df = union_by_name(
        *[
            read_input(spark, landed, table).unpivot([], columns, "column_name", "cell")
            for table, columns in PARSED_COLUMNS.items()
        ]
    )
    shape = regexp_replace(regexp_replace("cell", r"\p{L}+", "a"), r"\d+", "9").alias(
        "shape"
    )
    return (
        cells_df.dropna()
        .groupBy("column_name", shape)
        .agg(count("*").alias("cells"), F.min("cell").alias("example"))
    )
