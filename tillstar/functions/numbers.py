"""Numeric parsing for dirty strings, and exact monetary arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    lit,
    map_from_arrays,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    signum,
    split,
    trim,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DataType

from tillstar.functions.cells import matches_fully, remove_letters
from tillstar.schemas import MONEY_TYPE, PRICE_TYPE

# Spark's casts also accept "1d", "1e3" and "NaN", which are invalid in these sources.
PLAIN_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"

# Conversion factors to grams. One millilitre is treated as one gram.
GRAMS_PER_UNIT = {"kg": 1000.0, "oz": 28.35, "ml": 1.0, "g": 1.0}

_UNIT = rf"({'|'.join(GRAMS_PER_UNIT)})(?: \.)?\z"
_WEIGHT = rf"(?: *+{PLAIN_DECIMAL} ++x )*+ *+{PLAIN_DECIMAL} *+{_UNIT}"


def parse_number(
    text: Column,
    number_type: DataType | str,
    pattern: str = PLAIN_DECIMAL,
    strict: bool = False,
) -> Column:
    """Parse trimmed text as a number. On a ``pattern`` mismatch or overflow, return null, or raise if ``strict``."""
    trimmed = trim(text)
    number = when(matches_fully(trimmed, pattern), trimmed.try_cast(number_type))
    if not strict:
        return number
    return coalesce(
        number, when(text.isNotNull(), raise_error(concat(lit("Not a number: "), text)))
    )


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a ``bigint``, without trimming. Return null if invalid."""
    return when(matches_fully(text, r"-?\d+"), text.try_cast("bigint"))


def parse_price(text: Column, symbol: str = "£", strict: bool = False) -> Column:
    """Strip the currency symbol and parse the price, rounded to two decimal places."""
    return parse_number(replace(text, lit(symbol)), PRICE_TYPE, strict=strict)


def parse_staff_count(text: Column, strict: bool = False) -> Column:
    """Parse a staff count after removing any letters."""
    return parse_number(remove_letters(text), "int", r"\d{1,9}", strict)


def parse_card_number(text: Column) -> Column:
    """Strip ``?`` characters and accept up to 19 digits, returned as a string to preserve leading zeros."""
    digits = trim(replace(text, lit("?")))
    return when(matches_fully(digits, r"\d{1,19}"), digits)


def is_valid_weight(text: Column) -> Column:
    """Return whether ``parse_weight`` can parse the text. Never null, and cheaper than parsing."""
    return coalesce(matches_fully(text, _WEIGHT), lit(False))


def parse_weight(text: Column) -> Column:
    """Parse text like ``1.6kg``, ``500ml``, ``12 x 100g`` or ``80g .`` into kilograms. Return null if invalid."""
    factors = split(regexp_replace(text, _UNIT, ""), " x ").try_cast("array<double>")
    quantity = aggregate(factors, lit(1.0), lambda acc, factor: acc * factor)
    grams_per_unit = map_from_arrays(
        lit(list(GRAMS_PER_UNIT)), lit(list(GRAMS_PER_UNIT.values()))
    )
    return when(
        is_valid_weight(text),
        quantity * grams_per_unit[regexp_extract(text, _UNIT, 1)] / 1000,
    )


def money_or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def sum_money(amount: Column | str = "revenue") -> Column:
    """Sum monetary amounts exactly, treating nulls as zero."""
    return money_or_zero(F.sum(amount))


def divide_money(amount: Column, divisor: Column) -> Column:
    """Divide and round half away from zero to two decimal places. Return null on division by zero.

    Decimal division already rounds to six places, and double rounding can be off by a cent, so
    the result is rounded using the exact remainder.
    """
    cents = amount * 100
    remainder = try_mod(cents, divisor)
    sign = (signum(amount) * signum(divisor)).cast("int")
    rounding_adjustment = when(F.abs(remainder) * 2 >= F.abs(divisor), sign).otherwise(
        0
    )
    return ((try_divide(cents - remainder, divisor) + rounding_adjustment) / 100).cast(
        MONEY_TYPE
    )


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide in double precision. Return null on division by zero."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without casting to double."""
    return call_function("div", dividend, lit(divisor))
