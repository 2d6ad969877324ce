"""Forecast monthly unit demand by country and category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    make_date,
    month,
    sequence,
    try_divide,
    zeroifnull,
)

from tillstar.star import Star, StarSource
from tillstar.workspace import materialize

SERIES_KEYS = ["store_country", "category"]


def forecast_category_demand(
    spark: SparkSession, source: StarSource, year: int = 2024, history_years: int = 9
) -> DataFrame:
    """Return actual and forecast units per month of ``year`` for each series with orders in the history period.

    Individual series are too noisy to fit separately. A linear trend and multiplicative monthly
    seasonality are estimated from the pooled series, and only the level is estimated per series.
    The forecast uses no data from ``year`` or later.
    """
    order_lines = Star.open(spark, source).order_lines(
        "sale_time", "store_country", "category"
    )
    monthly_units = materialize(
        order_lines.filter(F.year("sale_time").between(year - history_years, year))
        .groupBy(
            *SERIES_KEYS,
            F.year("sale_time").alias("year"),
            month("sale_time").alias("month"),
        )
        .agg(zeroifnull(F.sum("product_quantity")).alias("units"))
    )
    history = monthly_units.filter(col("year") < year)
    forecast_months = (
        history.groupBy(*SERIES_KEYS)
        .agg(F.sum("units").alias("history_units"))
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .join(
            broadcast(_forecast_monthly_shares(history, year, history_years)),
            "month",
            "left",
        )
        .join(
            monthly_units.filter(col("year") == year), [*SERIES_KEYS, "month"], "left"
        )
    )
    return forecast_months.select(
        *SERIES_KEYS,
        make_date(lit(year), "month", lit(1)).alias("month_start"),
        zeroifnull("units").alias("actual_units"),
        greatest(col("history_units") * col("share"), lit(0.0)).alias("forecast_units"),
    )


def _forecast_monthly_shares(
    history: DataFrame, year: int, history_years: int
) -> DataFrame:
    """Forecast each month of ``year`` as a ``share`` of total historical units, returning at most 12 rows."""
    centred_years = [i - (history_years - 1) / 2 for i in range(history_years)]
    forecast_offset = (history_years + 1) / 2
    sum_of_squares = sum(offset**2 for offset in centred_years) or 1
    # A least-squares fit of the yearly totals, evaluated at ``year``, is a weighted sum of those totals.
    weight = (
        1 / history_years
        + (col("year") - year + forecast_offset) * forecast_offset / sum_of_squares
    )
    monthly_totals = history.groupBy("month").agg(
        F.sum("units").alias("units"), F.sum(col("units") * weight).alias("trend")
    )
    total_units, annual_forecast = (
        F.sum(name).over(Window.partitionBy()) for name in ("units", "trend")
    )
    share = try_divide(greatest(annual_forecast, lit(0)), total_units) * try_divide(
        "units", total_units
    )
    return monthly_totals.select("month", F.round(share, 9).alias("share"))
