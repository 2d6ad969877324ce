"""Dry run of a star schema refresh that reports the changes without applying them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, lit, struct, when, zeroifnull

from tillstar.cleaning.rules import DEFAULT_OPTIONS, CleaningOptions, cleaner_for
from tillstar.functions.cells import first_matching_label
from tillstar.operators.rows import union_by_name
from tillstar.schemas import DIMENSIONS, STAR_TABLES
from tillstar.sources.extraction import Sources
from tillstar.sources.locations import Location
from tillstar.star import Star
from tillstar.workspace import run_in_parallel

# Absolute tolerance for comparing doubles (weights and coordinates).
TOLERANCE = 1e-9


def preview_star_refresh(
    spark: SparkSession,
    star: Location,
    sources: Sources | Location | None = None,
    options: CleaningOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return the dimension keys that would be ``added``, ``removed`` or ``changed`` by a refresh from ``sources``.

    ``star`` holds a built star schema or landed tables, and ``sources`` defaults to deliveries recorded in
    the same location. Each key's current rows are compared on every column except ``row_index``. Each result
    row includes the ``changed_columns`` and ``order_rows``, the number of existing orders referencing the key.
    """
    sources = Sources.of(sources or star)

    def extract_and_clean(name: str) -> DataFrame:
        landed = STAR_TABLES[name].landed
        return cleaner_for(landed, options).clean(sources.extract(spark, landed))

    old = Star.open(spark, star)
    new = Star(extract_and_clean)
    return union_by_name(
        *run_in_parallel(
            spark, lambda name: _diff_dimension(old, new, name), DIMENSIONS
        ).values()
    )


def _diff_dimension(old: Star, new: Star, dimension: str) -> DataFrame:
    key = DIMENSIONS[dimension].key
    dtypes = dict(new.table(dimension).drop("row_index", key).dtypes)

    def select_as_struct(star: Star, alias: str) -> DataFrame:
        return star.current(dimension, *dtypes).select(
            key, struct(*dtypes).alias(alias)
        )

    def has_changed(column: str) -> Column:
        before = col("old")[column]
        after = col("new")[column]
        is_close = (
            F.abs(before - after) <= TOLERANCE
            if dtypes[column] == "double"
            else lit(False)
        )
        return ~(before.eqNullSafe(after) | is_close.eqNullSafe(True))

    changed_cols = concat_ws(
        ",", *[when(has_changed(column), column) for column in sorted(dtypes)]
    )
    change_type = first_matching_label(
        {
            "added": isnull("old"),
            "removed": isnull("new"),
            "changed": changed_cols != "",
        }
    )
    diff_df = (
        select_as_struct(old, "old")
        .join(select_as_struct(new, "new"), key, "full")
        .withColumn("change", change_type)
        .dropna(subset="change")
    )
    return diff_df.join(old.orders.groupBy(key).count(), key, "left").select(
        lit(dimension).alias("table_name"),
        col(key).alias("key_value"),
        "change",
        when(col("change") == "changed", changed_cols).alias("changed_columns"),
        zeroifnull("count").alias("order_rows"),
    )
