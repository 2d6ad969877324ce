"""Helpers for joining results to documents while preserving their original columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build the ``document`` join key from ``doc_id`` and a text hash, which disambiguates duplicate or null ids."""
    # Match the type of a materialized copy, so joining to it needs no cast and preserves partitioning.
    return (
        struct("doc_id", xxhash64("text"))
        .cast("struct<doc_id: long, text_hash: long>")
        .alias("document")
    )


def wrap_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each row in a ``row`` struct and select ``columns`` alongside it, avoiding name collisions."""
    return df.select(struct("*").alias("row"), *columns)


def unwrap_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing any columns with the same names."""
    columns = {name: col("row")[name] for name in df.schema["row"].dataType.names}
    columns = {
        name.lower() if name.lower() in results else name: column
        for name, column in columns.items()
    }
    return df.select(
        [column.alias(name) for name, column in (columns | results).items()]
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap ``docs`` and left join ``results`` on the ``document`` key.

    Results are much smaller than the texts, so a shuffle hash join is used to avoid sorting the texts.
    """
    return wrap_rows(docs, document_key()).join(
        results.hint("shuffle_hash"), "document", "left"
    )
