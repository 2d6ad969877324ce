"""The job that runs the nine business reports and stores their results."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from tillstar.operators.rows import union_by_name
from tillstar.reports import business
from tillstar.schemas import MONEY_TYPE
from tillstar.sources.locations import Location, open_target
from tillstar.star import Star, StarSource
from tillstar.workspace import run_in_parallel, materialize


class _Report(NamedTuple):
    """A report's query function, SQL expressions for its summary label and amount, and output formatter."""

    run: Callable[[SparkSession, Star], DataFrame]
    label: str
    amount: str
    present: Callable[[DataFrame], DataFrame] = lambda df: df


_REPORTS = {
    "stores_by_country": _Report(
        business.stores_by_country, "country_code", "total_no_stores"
    ),
    "top_localities": _Report(business.top_localities, "locality", "total_no_stores"),
    "top_months": _Report(business.top_months, "month", "total_sales"),
    "sales_by_channel": _Report(
        business.sales_by_channel, "location", "number_of_sales"
    ),
    "revenue_by_store_type": _Report(
        business.revenue_by_store_type, "store_type", "total_sales"
    ),
    "top_year_months": _Report(
        business.top_year_months, "year || '-' || month", "total_sales"
    ),
    "staff_by_country": _Report(
        business.staff_by_country, "country_code", "total_staff_numbers"
    ),
    "country_store_revenue": _Report(
        business.country_store_revenue, "store_type", "total_sales"
    ),
    "sale_gap_by_year": _Report(
        business.slowest_years,
        "year",
        "mean_gap_micros div 1000000",
        business.describe_gaps,
    ),
}

# The columns that the reports read from each table.
_REQUIRED_COLUMNS = {
    "dim_store_details": ["locality", "staff_numbers", "store_type", "country_code"],
    "dim_products": ["product_price"],
    "dim_date_times": ["sale_year", "sale_month", "sale_time"],
}
_REQUIRED_ORDER_ATTRIBUTES = (
    *("has_store", "has_product", "has_date"),
    *("location", "store_type", "store_country", "sale_year", "sale_month"),
)


def run_business_reports(
    spark: SparkSession, source: StarSource, target: Location | None = None
) -> DataFrame:
    """Run each business report and overwrite its table in ``target``.

    The reports share one snapshot of the dimensions and one scan of the orders, so they stay consistent
    even if the source changes mid-run. Returns a summary with every report row's position, label and amount.
    """
    target = open_target(spark, target, "reports")
    star = (
        Star.open(spark, source)
        .snapshot(_REQUIRED_COLUMNS)
        .summed_by(*_REQUIRED_ORDER_ATTRIBUTES)
    )

    def write_report(name: str) -> DataFrame:
        report = _REPORTS[name]
        # Reports are small and sorted. In a single partition, the generated IDs are consecutive and follow that order.
        report_df = report.run(spark, star).coalesce(1)
        numbered_df = materialize(
            report_df.withColumn(
                "position", (monotonically_increasing_id() + 1).cast("int")
            )
        )
        target.replace(report.present(numbered_df.drop("position")), name)
        return numbered_df.select(
            lit(name).alias("report"),
            "position",
            expr(report.label).alias("label"),
            expr(report.amount).cast(MONEY_TYPE).alias("amount"),
        )

    return union_by_name(
        *run_in_parallel(spark, write_report, _REPORTS, at_once=len(_REPORTS)).values()
    )
