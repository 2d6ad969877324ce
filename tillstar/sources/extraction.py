"""Configure the sources of the six datasets and extract each into a raw table."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import conform_to_schema
from tillstar.sources.card_documents import Decoder, read_card_documents
from tillstar.sources.card_pages import parse_card_pages
from tillstar.sources.database import Database
from tillstar.sources.deliveries import reindex_by_delivery_order, read_whole_files
from tillstar.sources.locations import Location, read_input, check_target_is_not_source
from tillstar.sources.product_files import parse_product_files, read_product_exports
from tillstar.sources.sale_time_files import parse_sale_time_files
from tillstar.sources.store_responses import latest_pull
from tillstar.sources.store_service import StoreService


@dataclass(frozen=True)
class Sources:
    """Source configuration. Datasets without a live source fall back to recorded deliveries.

    ``recorded`` may contain ``legacy_users``, ``legacy_orders``, ``card_pages``, ``store_responses``,
    ``product_files`` and ``date_files``. ``database`` contains the users and orders, under those names
    unless ``database_tables`` overrides them. The paths are Hadoop URIs or globs.
    ``card_pdf_path`` requires a ``card_pdf_decoder``, a function that returns the text runs of one document.
    """

    recorded: Location | None = None
    database: Database | None = None
    database_tables: Mapping[str, str] = field(default_factory=dict)
    store_service: StoreService | None = None
    card_pdf_path: str | None = None
    card_pdf_decoder: Decoder | None = None
    product_csv_path: str | None = None
    sale_time_json_path: str | None = None

    def __post_init__(self):
        if self.card_pdf_path and not self.card_pdf_decoder:
            raise ValueError("card_pdf_path needs a card_pdf_decoder.")

    @classmethod
    def of(cls, sources: "Sources | Location") -> "Sources":
        return sources if isinstance(sources, Sources) else cls(recorded=sources)

    def extract(self, spark: SparkSession, landed_table: str) -> DataFrame:
        """Extract one dataset's raw rows and conform them to the schema of its landed table."""
        raw_df = self._live(spark, landed_table) or self._recorded(spark, landed_table)
        return conform_to_schema(
            (
                reindex_by_delivery_order(raw_df)
                if landed_table in _FILE_SOURCE_TABLES
                else raw_df
            ),
            landed_table,
        )

    def refuse_as_target(self, spark: SparkSession, target: Location) -> None:
        for source in filter(None, (self.recorded, self.database)):
            check_target_is_not_source(spark, source, target)

    def _live(self, spark: SparkSession, landed_table: str) -> DataFrame | None:
        match landed_table:
            case "legacy_users" | "legacy_orders" if self.database:
                return self.database.read(
                    self.database_tables.get(landed_table, landed_table)
                )
            case "legacy_card_details" if self.card_pdf_path:
                return read_card_documents(
                    spark, self.card_pdf_path, self.card_pdf_decoder
                )
            case "legacy_store_details" if self.store_service:
                return latest_pull(self.store_service.pull(spark))
            case "legacy_products" if self.product_csv_path:
                return read_product_exports(spark, self.product_csv_path)
            case "legacy_dates" if self.sale_time_json_path:
                return parse_sale_time_files(
                    read_whole_files(spark, self.sale_time_json_path)
                )
        return None

    def _recorded(self, spark: SparkSession, landed_table: str) -> DataFrame:
        if self.recorded is None:
            raise ValueError(f"No source is given for {landed_table}.")
        source_table, parse = _RAW_SOURCE_PARSERS.get(
            landed_table, (landed_table, lambda df: df)
        )
        return parse(read_input(spark, self.recorded, source_table))


_FILE_SOURCE_TABLES = ("legacy_products", "legacy_dates")
_RAW_SOURCE_PARSERS = {
    "legacy_card_details": ("card_pages", parse_card_pages),
    "legacy_store_details": ("store_responses", latest_pull),
    "legacy_products": ("product_files", parse_product_files),
    "legacy_dates": ("date_files", parse_sale_time_files),
}
