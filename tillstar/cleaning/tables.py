"""Build cleaned tables from landed tables. Duplicate rows and duplicate keys are preserved."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.cleaning.rules import DEFAULT_OPTIONS, CleaningOptions, cleaner_for
from tillstar.functions import retail
from tillstar.sources.locations import Location, read_input


def clean_table(
    spark: SparkSession,
    landed: Location,
    name: str,
    options: CleaningOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Read the landed table ``name`` and apply its cleaning rules."""
    return cleaner_for(name, options).clean(read_input(spark, landed, name))


def clean_users(
    spark: SparkSession, landed: Location, options: CleaningOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return complete user records with parsed dates and corrected country codes."""
    return clean_table(spark, landed, "legacy_users", options)


def clean_cards(
    spark: SparkSession, landed: Location, options: CleaningOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return complete card records with merged fields split and card numbers normalized to digits."""
    return clean_table(spark, landed, "legacy_card_details", options)


def clean_stores(
    spark: SparkSession, landed: Location, options: CleaningOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return stores with numeric staff counts and coordinates, dropping empty and corrupt rows."""
    return clean_table(spark, landed, "legacy_store_details", options)


def clean_products(
    spark: SparkSession, landed: Location, options: CleaningOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return complete product records with decimal prices and weights in kilograms."""
    return clean_table(spark, landed, "legacy_products", options)


def clean_orders(spark: SparkSession, landed: Location) -> DataFrame:
    """Return all order lines with spurious and PII columns dropped."""
    return clean_table(spark, landed, "legacy_orders")


def clean_sale_times(spark: SparkSession, landed: Location) -> DataFrame:
    """Return sale times whose ``date_uuid`` has the length of a UUID."""
    return clean_table(spark, landed, "legacy_dates")


def validate_phones(spark: SparkSession, landed: Location) -> DataFrame:
    """Return each cleaned user's phone number, or null for GB users without a valid UK number."""
    users_df = clean_users(spark, landed, CleaningOptions(validate_phones=True))
    return users_df.select("row_index", "user_uuid", "country_code", "phone_number")


def with_product_labels(
    products_df: DataFrame,
    available: str = retail.AVAILABLE,
    withdrawn: str = retail.WITHDRAWN,
    weight_bounds: Sequence[float] = retail.WEIGHT_BOUNDS,
    weight_labels: Sequence[str] = retail.WEIGHT_LABELS,
) -> DataFrame:
    """Replace ``availability`` with a ``still_available`` flag and add ``weight_class`` to cleaned products."""
    labelled_df = products_df.withColumns(
        {
            "availability": retail.availability_flag(
                col("availability"), available, withdrawn
            ),
            "weight_class": retail.weight_class(
                col("weight"), weight_bounds, weight_labels
            ),
        }
    )
    return labelled_df.withColumnRenamed("availability", "still_available")


def conform_products(spark: SparkSession, landed: Location, **labelling) -> DataFrame:
    """Conform cleaned products to the published schema. ``labelling`` is passed to ``with_product_labels``."""
    return with_product_labels(clean_products(spark, landed), **labelling)
