"""General-purpose predicates and cleaning helpers for string columns."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    left,
    length,
    lit,
    regexp_replace,
    right,
    transform,
    when,
)


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the Java regex ``pattern`` matches all of ``text``, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_in(text: Column, placeholders: Sequence[str]) -> Column:
    """Replace values that exactly match one of the ``placeholders`` with null (case-sensitive)."""
    return when(~text.isin(*placeholders), text)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_null(columns: Iterable[Column]) -> Column:
    return any_of(column.isNull() for column in columns)


def all_null(columns: Iterable[Column]) -> Column:
    return all_of(column.isNull() for column in columns)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if there is none."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()]
    )


def recode(text: Column, replacements: Mapping[str, str]) -> Column:
    """Map exact matches to their ``replacements``, leaving other values unchanged."""
    return coalesce(
        *[when(text == old, new) for old, new in replacements.items()], text
    )


def remove_letters(text: Column) -> Column:
    """Remove ASCII letters, so that ``J78`` becomes ``78``."""
    return regexp_replace(text, "[A-Za-z]", "")


def split_merged_field(
    merged: Column, head: Column, tail: Column, tail_width: int
) -> tuple[Column, Column]:
    """Split ``merged`` before its last ``tail_width`` characters, falling back to ``head`` and ``tail`` if null."""
    return (
        coalesce(left(merged, length(merged) - tail_width), head),
        coalesce(right(merged, lit(tail_width)), tail),
    )


def evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Apply ``function`` to an expensive ``value``, which is evaluated once however often it is referenced."""
    return transform(array(value), function)[0]


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks, since names from a database may contain dots."""
    return "`" + name.replace("`", "``") + "`"
