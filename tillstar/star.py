"""The sales star schema used by the reports: one fact table and one current row per dimension key."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from tillstar.cleaning.tables import clean_table, with_product_labels
from tillstar.functions.cells import all_of
from tillstar.functions.numbers import sum_money
from tillstar.functions.retail import sales_channel
from tillstar.functions.times import timestamp_from_parts
from tillstar.operators.joins import (
    HotKeys,
    Lookup,
    file_metadata,
    join_dimension,
    join_dimensions,
    get_shuffle_lookups,
    needs_salting,
)
from tillstar.operators.latest import get_latest_per_key
from tillstar.operators.rows import union_by_name
from tillstar.operators.screening import digest, split_by_bloom_filter
from tillstar.schemas import (
    DIMENSIONS,
    FACT_TABLE,
    MONEY_TYPE,
    NORMALIZED_COLUMN_NAMES,
    SOURCE_COLUMN_NAMES,
    STAR_TABLES,
)
from tillstar.sources.locations import Location, open_location
from tillstar.workspace import run_in_parallel, materialize

# Column metadata that marks a published dimension's key as unique and non-null.
PRIMARY_KEY = {"primary_key": True}

_POSITION_COLUMN = "_position"

# Keys to co-locate orders by, in order of preference. Sales and cards are rarely shared between users.
_COLOCATION_KEYS = ("user_uuid", "card_number", "date_uuid")

# Per-dimension flag that is true if an order has a matching row, and null otherwise.
MATCH_FLAGS = {
    "dim_store_details": "has_store",
    "dim_products": "has_product",
    "dim_users": "has_user",
    "dim_card_details": "has_card",
    "dim_date_times": "has_date",
}

# The other attributes each dimension provides, in join order: typically small dimensions first.
ATTRIBUTES = {
    "dim_store_details": (
        "store_type",
        "store_country",
        "location",
        "opening_date",
        "latitude",
        "longitude",
    ),
    "dim_products": ("category", "product_price", "weight", "date_added"),
    "dim_users": ("user_country", "join_date"),
    "dim_card_details": ("card_provider", "expiry_date"),
    "dim_date_times": ("sale_time", "sale_year", "sale_month", "time_period"),
}

# Per-order measures: revenue is quantity times product price; product_lines is 1 if product_code is non-null.
MEASURES = ("revenue", "product_lines")


@cache
def _derived_attributes() -> dict[str, Column]:
    """Return the derived attributes as expressions over their dimension's columns."""
    expressions = dict.fromkeys(MATCH_FLAGS.values(), lit(True)) | {
        "store_country": col("country_code"),
        "user_country": col("country_code"),
        "location": sales_channel(col("store_type")),
        "sale_time": timestamp_from_parts(),
    }
    return {name: expression.alias(name) for name, expression in expressions.items()}


def _has_primary_key(df: DataFrame, key: str) -> bool:
    return df.schema[key].metadata == PRIMARY_KEY


def _with_position(orders: DataFrame) -> DataFrame:
    """Add a position column for salting. Prefers the Parquet row index, which distinguishes exact duplicates."""
    metadata = file_metadata(orders)
    is_parquet = (
        metadata is not None
        and "row_index" in orders.select(metadata).schema[0].dataType.names
    )
    return orders.withColumn(
        _POSITION_COLUMN, metadata["row_index"] if is_parquet else col("row_index")
    )


class Star:
    """Lazily loads and joins the six cleaned tables of the star schema."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read_table = cache(read_table)

    @classmethod
    def open(cls, spark: SparkSession, source: "StarSource") -> "Star":
        """Open a built or published star. Given landed tables instead, clean them on the fly."""
        if isinstance(source, Star):
            return source
        location = open_location(spark, source)
        if location.has(FACT_TABLE):
            return cls(
                lambda name: location.read(name).withColumnsRenamed(
                    NORMALIZED_COLUMN_NAMES
                )
            )
        return cls(lambda name: clean_table(spark, location, STAR_TABLES[name].landed))

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "Star":
        """Create a star from DataFrames. Only the tables that a query uses are required."""
        return cls(lambda name: tables[name])

    def table(self, name: str) -> DataFrame:
        """Return all cleaned rows of a table, including duplicate keys."""
        return self._read_table(name)

    @property
    def orders(self) -> DataFrame:
        return self.table(FACT_TABLE)

    def with_table(self, name: str, df: DataFrame) -> "Star":
        """Return a star with one table replaced, for example by a micro-batch of orders."""
        return Star(
            lambda table_name: df if table_name == name else self.table(table_name)
        )

    def with_wide_orders(self, wide_orders: DataFrame) -> "Star":
        """Return a star over the denormalized output of ``enrich_orders``, whose attributes need no join."""
        return self.with_table(FACT_TABLE, wide_orders)

    @cached_property
    def labelled(self) -> "Star":
        """This star with ``still_available`` and ``weight_class`` added to the product dimension."""
        products = self.table("dim_products")
        if "still_available" in products.columns:
            return self
        return self.with_table("dim_products", with_product_labels(products))

    def current(self, dimension: str, *attributes: str) -> DataFrame:
        """Return the given attributes or columns from the latest row (highest ``row_index``) per non-null key."""
        df = self.table(dimension)
        key = DIMENSIONS[dimension].key
        columns = [
            name if name in df.columns else _derived_attributes()[name]
            for name in attributes
        ]
        if _has_primary_key(df, key):
            return df.select(key, *columns)
        keyed_df = df.filter(isnotnull(key)).select("row_index", key, *columns)
        return get_latest_per_key(keyed_df, [key]).drop("row_index")

    def snapshot(self, columns: Mapping[str, Sequence[str]]) -> "Star":
        """Return a star with the given dimensions replaced by snapshots of their current rows and selected columns.

        Snapshots are materialized in the shared folder, so all queries see the same rows without cleaning them again.
        """
        spark = self.table(next(iter(columns))).sparkSession

        def materialize_dimension(name: str) -> DataFrame:
            return materialize(
                self.current(name, *columns[name]).withMetadata(
                    DIMENSIONS[name].key, PRIMARY_KEY
                )
            )

        snapshots = run_in_parallel(spark, materialize_dimension, columns)
        return Star(
            lambda name: snapshots[name] if name in snapshots else self.table(name)
        )

    def create_views(self, source_names: bool = False) -> None:
        """Register the orders and each dimension's current rows as temporary views for Spark SQL.

        With ``source_names``, columns use their original source names, such as ``month`` and ``EAN``.
        """
        for name, (_, key) in STAR_TABLES.items():
            df = self.labelled.table(name)
            if name in DIMENSIONS and not _has_primary_key(df, key):
                df = get_latest_per_key(df.filter(isnotnull(key)), [key])
            df.withColumnsRenamed(
                SOURCE_COLUMN_NAMES if source_names else {}
            ).createOrReplaceTempView(name)

    def hot_keys(self, key: str, spread_by: Sequence[str] = ("row_index",)) -> HotKeys:
        """Return the skewed values of a join key in the orders."""
        return HotKeys(self.orders, key, spread_by)

    def order_lines(self, *required: str, optional: Sequence[str] = ()) -> DataFrame:
        """Return the orders enriched with the requested ``MATCH_FLAGS``, ``ATTRIBUTES`` or ``MEASURES``.

        Only the dimensions that are needed are joined. Orders in which a ``required`` attribute or
        order column is null are dropped; an ``optional`` attribute is null where it is unknown.
        """
        columns_to_add = {*required, *optional} - set(self.orders.columns)
        if unknown := columns_to_add.difference(
            MEASURES, MATCH_FLAGS.values(), *ATTRIBUTES.values()
        ):
            raise ValueError(f"Orders have no attribute {', '.join(sorted(unknown))}.")
        price_columns = {"product_price"} if "revenue" in columns_to_add else set()
        lines = self._joined(
            columns_to_add | price_columns,
            {*required, *(price_columns if "revenue" in required else ())},
        )
        if "revenue" in columns_to_add:
            revenue = col("product_quantity") * col("product_price")
            lines = lines.withColumn("revenue", revenue.cast(MONEY_TYPE))
        if "product_lines" in columns_to_add:
            lines = lines.withColumn(
                "product_lines", isnotnull("product_code").cast("int")
            )
        return lines.filter(all_of(map(isnotnull, required))) if required else lines

    def orders_with_failed_links(self) -> DataFrame:
        """Return the orders with ``failed_links``: their unmatched foreign key columns, or null if there are none."""
        flags = {key: f"_unknown_{key}" for key in self._unknown_keys}
        lookups = [
            Lookup(
                keys_df.withColumn(flags[key], lit(True)),
                self.hot_keys(key, spread_by=[_POSITION_COLUMN]),
                "left",
            )
            for key, keys_df in self._unknown_keys.items()
        ]
        failed_keys = [when(col(flags[key]), key) for key in sorted(flags)]
        failed_links = nullif(concat_ws(",", *failed_keys), lit("")).alias(
            "failed_links"
        )
        return self._looked_up(lookups).select(*self.orders.columns, failed_links)

    def screened(
        self, hold_condition: Column | None = None
    ) -> tuple[DataFrame, "Star"]:
        """Split the orders using a Bloom filter of unmatched foreign keys.

        Returns orders guaranteed to have no unmatched key and not to meet ``hold_condition``, and a star
        over the remaining candidates. Only those candidates, which are usually few, are materialized
        and then joined by ``orders_with_failed_links``.
        """
        unknown_keys = self._unknown_keys
        key_hashes = union_by_name(
            *[keys_df.select(digest(key)) for key, keys_df in unknown_keys.items()]
        )
        valid_df, candidates_df = split_by_bloom_filter(
            self.orders, unknown_keys, key_hashes, hold_condition
        )
        candidate_star = self.with_table(FACT_TABLE, materialize(candidates_df))
        # Every order with an unknown key is a candidate, so those keys need not be recomputed.
        candidate_star._unknown_keys = unknown_keys
        return valid_df, candidate_star

    def sales_by(self, *columns: str, revenue: bool = False) -> DataFrame:
        """Aggregate order lines per timestamped sale and non-null value of the given columns or attributes.

        Rows have the sale's ``date_uuid`` and ``sale_time``, their ``order_rows`` and, if requested,
        their ``revenue``, in which null amounts count as zero. The join with the time dimension has
        already co-located each sale's lines, so the aggregation needs no extra shuffle.
        """
        lines = self.order_lines(
            "sale_time", *columns, optional=["revenue"] if revenue else []
        )
        revenue_aggs = [sum_money().alias("revenue")] if revenue else []
        return lines.groupBy("date_uuid", "sale_time", *columns).agg(
            count("*").alias("order_rows"), *revenue_aggs
        )

    def product_totals(self, *required: str, by: Sequence[str] = ()) -> DataFrame:
        """Return rows that sum to the same quantities and ``MEASURES`` as the order lines, per product and ``by``.

        The lines are pre-aggregated per product before the join with the product dimension. This avoids
        shuffling individual lines by product, so bestsellers cannot skew the join.
        Orders in which a ``required`` attribute is null are dropped.
        """
        if "revenue" in self.orders.columns:
            return self.order_lines(*required, optional=[*by, *MEASURES])
        product_columns = {
            MATCH_FLAGS["dim_products"],
            *ATTRIBUTES["dim_products"],
            "revenue",
        }
        group_columns = [name for name in by if name not in product_columns]
        lines = self.order_lines(
            *set(required) - product_columns, optional=[*group_columns, "product_lines"]
        )
        totals = lines.groupBy("product_code", *group_columns).agg(
            F.sum(col("product_quantity").cast("decimal(19,0)")).alias("units"),
            F.sum("product_lines").alias("product_lines"),
        )
        products = self.current(
            "dim_products",
            *sorted(product_columns & {*required, *by, "product_price"} - {"revenue"}),
        )
        how = "left" if product_columns.isdisjoint(required) else "inner"
        revenue = (col("units") * col("product_price")).cast(MONEY_TYPE)
        priced_df = join_dimension(
            totals, products, "product_code", how, HotKeys(None, "product_code")
        )
        priced_df = priced_df.withColumns(
            {"product_quantity": col("units").cast("bigint"), "revenue": revenue}
        )
        return priced_df.dropna(subset=sorted(product_columns.intersection(required)))

    def summed_by(self, *attributes: str) -> "Star":
        """Return a star whose orders are pre-aggregated by ``attributes`` and materialized in a single pass.

        Queries that only filter and group by those attributes, and sum quantities and ``MEASURES``,
        return the same results on it without rescanning the orders.
        """
        sums = [F.sum(name).alias(name) for name in ("product_quantity", *MEASURES)]
        return self.with_table(
            FACT_TABLE,
            materialize(
                self.product_totals(by=attributes).groupBy(*attributes).agg(*sums)
            ),
        )

    def sale_times(self) -> DataFrame:
        """Return the ``date_uuid`` and ``sale_time`` of every sale whose current row has a valid timestamp."""
        return self.current("dim_date_times", "sale_time").filter(
            isnotnull("sale_time")
        )

    @cached_property
    def _unknown_keys(self) -> dict[str, DataFrame]:
        """For each foreign key, a materialized table of its non-null values that have no match in the dimension."""
        orders = self.orders
        dimension_by_key = {key: name for name, (_, key) in DIMENSIONS.items()}

        def materialize_unknown_keys(key: str) -> DataFrame:
            order_keys = orders.select(key).filter(isnotnull(key)).distinct()
            flag = MATCH_FLAGS[dimension_by_key[key]]
            # Avoid an anti join: Spark may push it below ``distinct``, sending all orders of a hot key to one task.
            joined_df = order_keys.join(
                self.current(dimension_by_key[key], flag).hint("merge"), key, "left"
            )
            return materialize(joined_df.filter(isnull(flag)).select(key))

        return run_in_parallel(
            orders.sparkSession, materialize_unknown_keys, dimension_by_key
        )

    def _joined(self, attributes: set[str], required: set[str]) -> DataFrame:
        lookups = []
        for dimension, dimension_attributes in ATTRIBUTES.items():
            if columns := [
                name
                for name in (MATCH_FLAGS[dimension], *dimension_attributes)
                if name in attributes
            ]:
                hot_keys = self.hot_keys(
                    DIMENSIONS[dimension].key, spread_by=[_POSITION_COLUMN]
                )
                how = "left" if required.isdisjoint(columns) else "inner"
                lookups.append(Lookup(self.current(dimension, *columns), hot_keys, how))
        return self._looked_up(lookups)

    def _looked_up(self, lookups: Sequence[Lookup]) -> DataFrame:
        should_salt = any(
            needs_salting(*lookup)
            for lookup in get_shuffle_lookups(lookups, _COLOCATION_KEYS)
        )
        lines = _with_position(self.orders) if should_salt else self.orders
        return join_dimensions(lines, lookups, _COLOCATION_KEYS).drop(_POSITION_COLUMN)


StarSource = Location | Star
