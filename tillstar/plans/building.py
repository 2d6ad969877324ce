"""Jobs that clean the six datasets and write the star schema, rejected rows and denormalised orders table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tillstar.cleaning.rules import DEFAULT_OPTIONS, CleaningOptions, cleaner_for
from tillstar.operators.rows import union_by_name
from tillstar.plans.summaries import null_cells, summarise
from tillstar.schemas import DIMENSIONS, STAR_TABLES
from tillstar.sources.extraction import Sources
from tillstar.sources.locations import (
    Location,
    open_location,
    open_target,
    replace_tables,
)
from tillstar.star import Star, StarSource
from tillstar.workspace import run_in_parallel

WIDE_TABLE = "enriched_orders"
WIDE_ATTRIBUTES = (
    "sale_time",
    "store_type",
    "store_country",
    "location",
    "category",
    "product_price",
    "weight",
    "user_country",
    "card_provider",
    "expiry_date",
    "revenue",
)


def refresh_star_from_sources(
    spark: SparkSession,
    sources: Sources | Location,
    target: Location | None = None,
    options: CleaningOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Extract and clean the six sources, then overwrite the star schema in ``target``.

    Returns the same summary as ``build_star``.
    """
    sources = Sources.of(sources)
    target = open_target(spark, target, "star")
    sources.refuse_as_target(spark, target)
    return _replace_star(
        spark, lambda name: sources.extract(spark, name), target, options
    )


def build_star(
    spark: SparkSession,
    landed: Location,
    target: Location | None = None,
    options: CleaningOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Clean the six landed tables and replace the star in ``target``.

    Nothing is written unless every table has its required columns. Returns each table's rows in
    and, read back from the target, its rows out, distinct keys and null cells.
    """
    return _replace_star(
        spark, open_location(spark, landed).read_input, target, options
    )


def _replace_star(
    spark: SparkSession,
    read_raw: Callable[[str], DataFrame],
    target: Location | None,
    options: CleaningOptions,
) -> DataFrame:
    target = open_target(spark, target, "star")
    observations = {name: Observation() for name in STAR_TABLES}

    def clean_table(name: str) -> DataFrame:
        landed = STAR_TABLES[name].landed
        # Count input rows with an Observation to avoid reading and parsing each source twice.
        return cleaner_for(landed, options).clean(
            read_raw(landed).observe(observations[name], count("*").alias("rows"))
        )

    return summarise(
        replace_tables(target, run_in_parallel(spark, clean_table, STAR_TABLES)),
        lambda name, df: [
            lit(observations[name].get["rows"]).cast("bigint").alias("rows_in"),
            count("*").alias("rows_out"),
            count_distinct(STAR_TABLES[name].key).alias("distinct_keys"),
            null_cells(df),
        ],
    )


def quarantine_rejected_rows(
    spark: SparkSession,
    landed: Location,
    target: Location | None = None,
    options: CleaningOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Overwrite each ``rejected_<table>`` in ``target`` with the raw rows dropped by cleaning and the reasons.

    Returns the table name, row index and rejection reason of every rejected row.
    """
    read_raw = open_location(spark, landed).read_input
    target = open_target(spark, target, "rejected")

    def write_rejected_rows(name: str) -> DataFrame:
        rejected_df = target.replace(
            cleaner_for(name, options).rejected(read_raw(name)), f"rejected_{name}"
        )
        return rejected_df.select(lit(name).alias("table_name"), "row_index", "reason")

    return union_by_name(
        *run_in_parallel(
            spark, write_rejected_rows, [name for name, _ in DIMENSIONS.values()]
        ).values()
    )


def enrich_orders(
    spark: SparkSession, source: StarSource, target: Location | None = None
) -> DataFrame:
    """Overwrite ``enriched_orders`` with every order and its time, store, product, user, card and revenue.

    Orders with no matching dimension row are kept with null attributes. Returns the stored table.
    """
    star = Star.open(spark, source)
    enriched_df = star.order_lines(optional=WIDE_ATTRIBUTES).select(
        *star.orders.columns, *WIDE_ATTRIBUTES
    )
    return open_target(spark, target, "enriched").replace(enriched_df, WIDE_TABLE)
