"""Strict JSON parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, lit, size, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillstar.functions.cells import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_strict_json(text: Column, schema: DataType) -> Column:
    """Parse ``text`` if it is exactly one valid JSON document matching ``schema``; otherwise return null.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input.
    The text is therefore wrapped in an envelope whose end marker must be reached without error.
    Crafted input could close and reopen one envelope, but not both an array and an object envelope.
    """
    trailer_schema = StructType().add("end", BooleanType()).add("error", StringType())
    envelope_schema = StructType(
        [StructField("values", ArrayType(schema)), *trailer_schema]
    )
    array_envelope = from_json(
        concat(lit('{"values":['), text, lit('],"end":true}')),
        envelope_schema,
        _STRICT_JSON_OPTIONS,
    )
    object_envelope = from_json(
        concat(lit('{"value":'), text, lit(',"end":true}')),
        trailer_schema,
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_value(parsed: Column) -> Column:
        is_valid = (
            parsed["end"]
            & parsed["error"].isNull()
            & (size(parsed["values"]) == 1)
            & object_envelope["end"]
        )
        return when(is_valid, parsed["values"][0])

    return evaluate_once(array_envelope, extract_single_value)


def extract_unsigned_int_field(text: Column, name: str) -> Column:
    """Extract a JSON object's field if it is an integer literal. ``"7"`` and ``7.0`` return null."""
    return from_json(text, StructType().add(name, LongType()))[name]
