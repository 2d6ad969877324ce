"""Parse free-form dates that the fixed formats do not cover."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, regexp_replace

from tillstar.functions.cells import evaluate_once
from tillstar.functions.dates import parse_date

_TIME_ZONE = r"(?:z|utc|gmt|bst|ces?t|mes?z|[ecmp][sd]t)\b"
_TIME_OF_DAY = r"\d\d?(?::\d\d?){1,2}(?:[.,]\d+)?(?: ?[ap]\.?m\b\.?)?|\b\d\d? ?[ap]\.?m\b\.?|(?<=\dt)\d{4,6}"
_WEEKDAY = (
    "(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
    "|montag|dienstag|mittwoch|donnerstag|freitag|samstag|sonntag"
)

# Regex replacements, applied in order, that reduce lowercase text to its year, month and day.
_NORMALIZATION_RULES = (
    (
        rf"(?:(?<=\d)t)?(?:{_TIME_OF_DAY})(?: ?{_TIME_ZONE})?(?: ?[+-]\d\d(?::?\d\d)?\b)?",
        " ",
    ),
    (r"\b(\d{8})\d{6}\b", "$1"),
    # Dotted dates are day-first by convention; all others are tried month-first.
    (r"(?<![\d.])(\d\d?)\. ?(\d\d?)\.", "$2 $1 "),
    (r"(?<=\d)(?:st|nd|rd|th)\b|(?<=\d)[a-z]\s*\z", ""),
    (rf"\b(?:{_WEEKDAY}|the|day|of|on|at|am|den|um|uhr)\b", " "),
    (r"[^\p{L}\d]+|(?<=\d)(?=\p{L})|(?<=\p{L})(?=\d)", " "),
    (r"\b(?:(jan)uar|(feb)ruar|(ju[nl])i|(sep)t)\b", "$1$2$3$4"),
    (r"\b(?:märz?|maerz|mrz)\b", "mar"),
    (r"\bmai\b", "may"),
    (r"\bokt(?:ober)?\b", "oct"),
    (r"\bdez(?:ember)?\b", "dec"),
    # Treat two leading digits as the year if they cannot be a day.
    (r"\A ?(00|3[2-9]|[4-9]\d) (\d\d? \d\d?) ?\z", "$2 $1"),
)

_DAY_FORMATS = (
    "yyyy M d",
    "M d yyyy",
    "d M yyyy",
    "yyyyMMdd",
    "yyyy MMMM d",
    "yyyy d MMMM",
    "MMMM yyyy d",
    "MMMM d yyyy",
    "d MMMM yyyy",
    "d yyyy MMMM",
)
_MONTH_FORMATS = ("yyyy M", "M yyyy", "MMMM yyyy", "yyyy MMMM")


def parse_free_form_date(
    text: Column, require_day: bool = False, latest_year: int = 2030
) -> Column:
    """Parse a date with ``parse_date``, falling back to lenient parsing if the fixed formats fail.

    Weekdays, ordinal suffixes, times of day, time zones and punctuation are ignored, and month names
    may be English or German. A missing day defaults to the first of the month, unless ``require_day``
    is set. A two-digit year resolves to the latest matching year up to ``latest_year``.
    """
    formats = _DAY_FORMATS if require_day else _DAY_FORMATS + _MONTH_FORMATS
    fallback = evaluate_once(
        _normalize_date_text(text, latest_year),
        lambda value: parse_date(value, formats),
    )
    return coalesce(parse_date(text), fallback)


def _normalize_date_text(text: Column, latest_year: int) -> Column:
    century, pivot_year = divmod(latest_year, 100)
    current_century_years = "|".join(f"{year:02}" for year in range(pivot_year + 1))
    day_month_pattern = r"\A ?((?:(?:\d\d?|[a-z]+) ){2})"
    year_expansion_rules = (
        (rf"{day_month_pattern}({current_century_years}) ?\z", rf"$1\{century}$2"),
        (rf"{day_month_pattern}(\d\d) ?\z", rf"$1\{century - 1}$2"),
    )
    normalized = lower(text)
    for pattern, replacement in _NORMALIZATION_RULES + year_expansion_rules:
        normalized = regexp_replace(normalized, pattern, replacement)
    return normalized
