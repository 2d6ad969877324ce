"""Sorting, top-k and percent-of-total helpers for reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first

from tillstar.functions.numbers import divide_money


def sort_rows(
    df: DataFrame, measure: str, tiebreakers: Sequence[str], descending: bool = True
) -> DataFrame:
    """Sort by ``measure``, treating null as the greatest value, then by ``tiebreakers`` ascending, nulls last."""
    measure_order = desc_nulls_first(measure) if descending else asc_nulls_last(measure)
    return df.orderBy(measure_order, *map(asc_nulls_last, tiebreakers))


def top_k(df: DataFrame, measure: str, tiebreakers: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``measure``. Each task keeps only its local top ``k``."""
    return sort_rows(df, measure, tiebreakers).limit(k)


def with_share_of_total(
    df: DataFrame, amount_column: str, output_column: str
) -> DataFrame:
    """Add each row's percentage of the total. Intended for aggregated data, as the sum runs in a single task."""
    total = F.sum(amount_column).over(Window.partitionBy())
    return df.withColumn(output_column, divide_money(col(amount_column) * 100, total))
