"""Parse dates from strings in mixed formats."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    trim,
    when,
)

from tillstar.functions.cells import matches_fully

# Formats found in the source data, in priority order. Ambiguous dates resolve to month-first.
DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy MMMM d",
    "MMMM yyyy d",
    "d MMMM yyyy",
    "MMMM d, yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyyMMdd",
    "yyyy-M-d H:m:s",
)

MONTH_NAMES = "january february march april may june july august september october november december".split()

YEAR_PATTERN = r"(?!0000)\d{4}"

_CASTABLE_FORMAT = "yyyy-M-d"
_FIELD_PATTERNS = {
    "yyyy": f"({YEAR_PATTERN})",
    "MMMM": "((?i)" + "|".join(f"{name}|{name[:3]}" for name in MONTH_NAMES) + ")",
    "MM": r"(\d\d)",
    "M": r"(\d\d?)",
    "dd": r"(\d\d)",
    "d": r"(\d\d?)",
    "H": r"(?:[01]?\d|2[0-3])",
    "m": r"[0-5]?\d",
    "s": r"[0-5]?\d",
}


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the trimmed text with the first format that fully matches and yields a valid date.

    ``MMMM`` matches a full or three-letter English month name, case-insensitively. Formats without
    a day default to the first of the month. Unparseable values return null.

    The text is rewritten to ``year-month-day`` and cast. Unlike a chain of ``try_to_date`` calls,
    this avoids an exception per failed attempt and does not depend on the session time zone.
    """
    text = trim(text)
    candidates = [
        _to_year_month_day(text, group) for group in _group_unambiguous_formats(formats)
    ]
    if formats[0] == _CASTABLE_FORMAT:
        candidates.insert(
            0, when(matches_fully(text, _format_to_regex(_CASTABLE_FORMAT)), text)
        )
    return coalesce(*[candidate.try_cast("date") for candidate in candidates])


def _format_to_regex(date_format: str) -> str:
    """Convert a date format to a regex with one capturing group per year, month or day field."""
    tokens = re.findall(r"y+|M+|d+|H+|m+|s+|.", date_format)
    unknown_fields = [
        token for token in tokens if token.isalpha() and token not in _FIELD_PATTERNS
    ]
    if unknown_fields:
        raise ValueError(
            f"Unknown field {unknown_fields[0]!r} in date format {date_format!r}."
        )
    return "".join(_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens)


def _group_unambiguous_formats(formats: Sequence[str]) -> list[list[str]]:
    """Group formats that can be combined in one regex. A format that repeats an earlier regex goes in a later group."""
    groups = defaultdict(list)
    pattern_counts = Counter()
    for date_format in formats:
        pattern = _format_to_regex(date_format)
        groups[pattern_counts[pattern], "MMMM" in date_format].append(date_format)
        pattern_counts[pattern] += 1
    return list(groups.values())


def _to_year_month_day(text: Column, formats: Sequence[str]) -> Column:
    """Rewrite the text as ``year-month-day`` using the matching format, or return null if none matches."""
    fields = [
        field[0]
        for date_format in formats
        for field in re.findall("y+|M+|d+", date_format)
    ]

    def build_group_refs(letter: str) -> str:
        # Capturing groups of unmatched formats expand to empty strings.
        return "".join(
            f"${index}" for index, field in enumerate(fields, 1) if field == letter
        )

    month = (
        _parse_month_name(text) if "MMMM" in formats[0] else lit(build_group_refs("M"))
    )
    pattern = rf"\A(?:{'|'.join(map(_format_to_regex, formats))})\z"
    template = concat(
        lit(f"{build_group_refs('y')}-"), month, lit(f"-{build_group_refs('d')}")
    )
    return when(
        text.rlike(pattern), rtrim(regexp_replace(text, pattern, template), lit("-"))
    )


def _parse_month_name(text: Column) -> Column:
    abbreviations = lit([name[:3] for name in MONTH_NAMES])
    return array_position(
        abbreviations, lower(regexp_extract(text, "[A-Za-z]{3}", 0))
    ).cast("string")
