"""Extract card tables from binary documents such as PDF files.

A caller-supplied decoder, typically a thin wrapper around a PDF library, converts each document
into positioned text. Spark then detects lines and headers and assigns cells to columns across
all documents at once, with a single shuffle by document.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    isnull,
    lag,
    last,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    trim,
    try_divide,
    when,
)

from tillstar.functions.cells import first_matching_label
from tillstar.operators.ordering import with_row_index
from tillstar.sources.card_pages import (
    ALIGNED_FIELD_PATTERN,
    CARD_COLUMNS,
    normalize_card_header,
)
from tillstar.workspace import materialize

# Lengths as multiples of the font size.
CHARACTER_WIDTH = 0.6
NEW_LINE_THRESHOLD = 0.5
SECTION_GAP_THRESHOLD = 6

_PAGE_KEYS = ("path", "page_no")


class TextRun(NamedTuple):
    """A run of text and its starting position. ``y`` increases upwards, and all lengths are in points."""

    page_no: int
    x: float
    y: float
    font_size: float
    text: str


Decoder = Callable[[bytes], Iterable[TextRun]]


def decode_documents(
    documents: DataFrame, decoder: Decoder, skip_unreadable: bool = False
) -> DataFrame:
    """Decode each document's ``content`` into text runs tagged with its ``path``.

    A ``ValueError`` from the decoder fails the job unless ``skip_unreadable`` is set.
    """
    columns = ["path", *TextRun._fields]

    def decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = []
            for path, content in batch.itertuples(index=False):
                try:
                    runs += [(path, *run) for run in decoder(content)]
                except ValueError as exc:
                    if not skip_unreadable:
                        raise ValueError(f"Cannot decode {path}: {exc}") from exc
                    logging.getLogger(__name__).warning(
                        "Skipped the unreadable document %s", path
                    )
            yield pd.DataFrame(runs, columns=columns)

    schema = (
        "path string, page_no int, x double, y double, font_size double, text string"
    )
    return documents.select("path", "content").mapInPandas(decode_batches, schema)


def detect_card_tables(runs: DataFrame) -> DataFrame:
    """Return one raw row per non-header line, with its ``path``, ``page_no``, ``line_no`` and ``line_text``.

    A header is a line with at least two known column names. It applies until the next header, across
    pages. Each cell is assigned to the last heading that starts left of its midpoint. Possible titles
    and footers are kept; ``placement`` indicates how likely a line is to be a table row:
    ``under_header``, ``after_gap`` if a wide gap separates it from the header, ``continued`` if the
    header is on an earlier page, or ``no_header``, in which case its card columns are null.
    """
    document_window = Window.partitionBy("path").orderBy("page_no", "line_no")
    is_header = (
        size(F.filter("cells", lambda cell: cell["name"].isin(CARD_COLUMNS))) >= 2
    )
    header = last(
        when(is_header, struct("page_no", "section", "cells")), ignorenulls=True
    ).over(document_window)
    lines_df = (
        _group_cells_into_lines(_split_runs_into_cells(runs).repartition("path"))
        .withColumn("header", header)
        .where(~is_header)
    )

    def resolve_column_name(cell: Column) -> Column:
        nearest_left_heading = array_max(
            F.filter("header.cells", lambda heading: heading["left"] <= cell["middle"])
        )
        return coalesce(nearest_left_heading, array_min("header.cells"))["name"]

    def extract_column_text(name: str) -> Column:
        parts = F.filter("cells", lambda cell: resolve_column_name(cell) == name)[
            "text"
        ]
        return nullif(array_join(parts, " "), lit("")).alias(name)

    placement_conditions = {
        "no_header": isnull("header"),
        "continued": col("header.page_no") < col("page_no"),
        "after_gap": col("header.section") < col("section"),
        "under_header": lit(True),
    }
    line_text = array_join("cells.text", " ").alias("line_text")
    cell_exprs = map(extract_column_text, CARD_COLUMNS)
    return lines_df.select(
        *_PAGE_KEYS,
        "line_no",
        line_text,
        first_matching_label(placement_conditions).alias("placement"),
        *cell_exprs,
    )


def _split_runs_into_cells(runs: DataFrame) -> DataFrame:
    """Split text runs on two or more spaces, estimating each cell's ``left`` edge and ``middle``."""
    split_df = runs.withColumn(
        "pieces", regexp_extract_all("text", lit(ALIGNED_FIELD_PATTERN), 0)
    )
    char_width = col("font_size") * CHARACTER_WIDTH
    left = col("x") + length(array_join(F.slice("pieces", 1, "place"), "")) * char_width
    text = trim("piece")
    return (
        split_df.select("*", posexplode("pieces").alias("place", "piece"))
        .where(text != "")
        .select(
            *_PAGE_KEYS,
            "y",
            "font_size",
            text.alias("text"),
            left.alias("left"),
            (left + length(text) * char_width / 2).alias("middle"),
        )
    )


def _group_cells_into_lines(cells: DataFrame) -> DataFrame:
    """Group cells into lines, numbered from 1 at the top of each page. A wide gap starts a new ``section``."""
    page_window = Window.partitionBy(*_PAGE_KEYS).orderBy(desc("y"))
    gaps_df = cells.withColumn(
        "gap", try_divide(lag("y").over(page_window) - col("y"), "font_size")
    )
    numbered_df = gaps_df.withColumns(
        {
            "line_no": (
                count_if(col("gap") > NEW_LINE_THRESHOLD).over(page_window) + 1
            ).cast("int"),
            "section": count_if(col("gap") > SECTION_GAP_THRESHOLD).over(page_window),
        }
    )
    cell = struct(
        "left", "middle", "text", normalize_card_header(col("text")).alias("name")
    )
    return numbered_df.groupBy(*_PAGE_KEYS, "line_no", "section").agg(
        sort_array(collect_list(cell)).alias("cells")
    )


def parse_card_documents(
    documents: DataFrame, decoder: Decoder, skip_unreadable: bool = False
) -> DataFrame:
    """Parse binary documents into card rows, indexed from 0 by path, page and line."""
    cards_df = materialize(
        detect_card_tables(decode_documents(documents, decoder, skip_unreadable))
    )
    return with_row_index(cards_df, [*_PAGE_KEYS, "line_no"])


def read_card_documents(
    spark: SparkSession, path: str, decoder: Decoder, skip_unreadable: bool = False
) -> DataFrame:
    """Read card rows from the documents at a path or glob."""
    return parse_card_documents(
        spark.read.format("binaryFile").load(path), decoder, skip_unreadable
    )
