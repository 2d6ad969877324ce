"""Column expressions for sale timestamps and durations.

Sale timestamps have no time zone. ``timestamp_diff``, ``date_trunc`` and ``unix_seconds`` would apply
the session time zone and shift values that fall in a daylight-saving gap, so this module uses interval
arithmetic, in which every day has 24 hours.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    format_string,
    hour,
    lit,
    make_dt_interval,
    quarter,
    regexp_replace,
    to_date,
    trunc,
    when,
)

from tillstar.functions.cells import matches_fully
from tillstar.functions.dates import YEAR_PATTERN
from tillstar.functions.numbers import integer_divide

MICROS_PER_SECOND = 1_000_000

# Duration format for the sale-gap report. Downstream consumers expect the inconsistent spacing.
DURATION_FORMAT = '"hours": %d, "minutes": %d , "seconds": %d , "milliseconds": %d'

_TIMESTAMP = rf"{YEAR_PATTERN}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?"


def timestamp_from_parts(
    year: Column | str = "sale_year",
    month: Column | str = "sale_month",
    day: Column | str = "sale_day",
    time_of_day: Column | str = "time_of_day",
) -> Column:
    """Build a timestamp from four string columns. Return null if any part is missing, malformed or out of range."""
    text = concat(year, lit("-"), month, lit("-"), day, lit(" "), time_of_day)
    return when(matches_fully(text, _TIMESTAMP), text.try_cast("timestamp_ntz"))


def seconds_between(earlier: Column, later: Column) -> Column:
    return (later - earlier).cast("bigint")


def calendar_seconds(time: Column) -> Column:
    """Return the seconds since 0001-01-01, for bucketing timestamps into fixed intervals."""
    return seconds_between(expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"), time)


def month_start(time: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(time), "month")


def month_number(time: Column | str) -> Column:
    """Return the months since the start of year 0, so that consecutive months differ by one."""
    return F.year(time) * 12 + F.month(time) - 1


def quarter_number(time: Column | str) -> Column:
    """Return the quarters since the start of year 0, so that consecutive quarters differ by one."""
    return F.year(time) * 4 + quarter(time) - 1


def hour_start(time: Column | str) -> Column:
    return to_date(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def mean_micros(total_seconds: Column, count: Column) -> Column:
    """Return the mean in whole microseconds, rounded half up, or null if ``count`` is zero."""
    return when(
        count > 0,
        integer_divide(total_seconds * (2 * MICROS_PER_SECOND) + count, count * 2),
    )


def duration_text(micros: Column, raw_fraction: bool = False) -> Column:
    """Format microseconds as labelled hours, minutes, seconds and milliseconds. Hours may exceed 23.

    With ``raw_fraction``, the last field instead holds the fractional-second digits parsed as an
    integer, so that .5 gives 5 and .123456 gives 123456.
    """
    seconds = integer_divide(micros, MICROS_PER_SECOND)
    fraction = micros % MICROS_PER_SECOND
    if raw_fraction:
        subsecond = regexp_replace(fraction.cast("string"), r"(?<=[1-9])0+\z", "").cast(
            "bigint"
        )
    else:
        subsecond = integer_divide(fraction, 1000)
    components = (
        integer_divide(seconds, 3600),
        integer_divide(seconds, 60) % 60,
        seconds % 60,
        subsecond,
    )
    return when(micros.isNotNull(), format_string(DURATION_FORMAT, *components))
