"""Sessionization based on an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    make_dt_interval,
    sequence,
    when,
)

from tillstar.functions.numbers import integer_divide
from tillstar.functions.times import calendar_seconds, month_number, seconds_between


def merge_into_sessions(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    sum_columns: Sequence[str],
    max_gap_seconds: int,
) -> DataFrame:
    """Merge each key's time intervals that overlap or are at most ``max_gap_seconds`` apart.

    An interval may be a single instant or an existing session, so sessions can be built incrementally.
    Intervals that start in the same gap-sized slot always merge, so they are pre-aggregated. Merging
    then runs per key and month, and a second pass combines only the sessions that cross a month
    boundary, so a hot key is never processed entirely in one task.
    """
    aggregates = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *[F.sum(name).alias(name) for name in sum_columns],
    ]

    def merge_intervals(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(key, "_month").orderBy(start, end)
        active_until = F.max(end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = df.withColumn(
            "_after_pause", seconds_between(active_until, col(start)) > max_gap_seconds
        )
        sessionized = flagged.withColumn(
            "_session", count_if("_after_pause").over(window)
        )
        return (
            sessionized.groupBy(key, "_month", "_session")
            .agg(*aggregates)
            .drop("_session")
        )

    # Replicate each interval, with its sums zeroed, to every later month that it or its trailing gap reaches.
    first_month = month_number(start)
    last_month = month_number(col(end) + make_dt_interval(secs=lit(max_gap_seconds)))
    replicated = intervals.withColumn(
        "_month", explode(sequence(first_month, last_month))
    ).withColumns(
        {
            name: when(col("_month") == first_month, col(name)).otherwise(0)
            for name in sum_columns
        }
    )
    slot = integer_divide(calendar_seconds(col(start)), max(max_gap_seconds, 1))
    monthly_sessions = merge_intervals(
        replicated.groupBy(key, "_month", slot.alias("_slot")).agg(*aggregates)
    )
    regrouped = monthly_sessions.withColumn(
        "_month", when(first_month == last_month, first_month)
    )
    return merge_intervals(regrouped).drop("_month")
