"""Validation of phone numbers by country."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when

from tillstar.functions.cells import any_of, matches_fully

# Digit group lengths for each UK phone number format, area code first.
UK_DIGIT_GROUPS = ((5, 4), (5, 5), (4, 5), (4, 3, 3), (3, 3, 3), (3, 3, 4), (2, 4, 4))


def _build_uk_pattern() -> str:
    separator = r"[\s-]?"
    open_paren = r"\(?"
    close_paren = rf"\)?{separator}"

    def build_digits_pattern(area_code_length: int, *group_lengths: int) -> str:
        return rf"\d{{{area_code_length}}}{close_paren}" + separator.join(
            rf"\d{{{n}}}" for n in group_lengths
        )

    trunk = f"{open_paren}0"
    international = rf"{open_paren}(?:\+|(?:00|011){close_paren}{open_paren})44{close_paren}(?:{trunk}{close_paren})?"
    national_number = "|".join(
        build_digits_pattern(*lengths) for lengths in UK_DIGIT_GROUPS
    )
    extension = rf"{separator}(?:x|ext\.?|#)\d{{3,4}}"
    return f"(?:{trunk}|{international})(?:{national_number})(?:{extension})?"


PHONE_PATTERNS = {"GB": _build_uk_pattern()}


def valid_phone(
    phone: Column, country_code: Column, patterns: Mapping[str, str] = PHONE_PATTERNS
) -> Column:
    """Return the phone number, or null if its country has a pattern that it does not match."""
    is_invalid = any_of(
        (country_code == country) & ~matches_fully(phone, pattern)
        for country, pattern in patterns.items()
    )
    return when(is_invalid, None).otherwise(phone)
