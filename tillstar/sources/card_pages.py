"""Parse card tables from text pages with fixed-width columns aligned under a header line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    element_at,
    get,
    greatest,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    rtrim,
    size,
    struct,
    substring,
    transform,
    trim,
    when,
)

from tillstar.functions.cells import recode
from tillstar.operators.ordering import OrderedRows
from tillstar.schemas import SOURCE_COLUMN_NAMES, data_columns
from tillstar.sources.locations import Location, read_input

CARD_COLUMNS = data_columns("legacy_card_details")

_PAGE_ORDER = ["document_id", "page_no", "page_id"]
LINE_ORDER_COLUMNS = [*_PAGE_ORDER, "line_no"]

_NON_BLANK_LINE_PATTERN = r"(?<![^\n]) *+[^\n]+"
# Matches a line's indent, or a field with its trailing padding. Fields may contain single spaces.
ALIGNED_FIELD_PATTERN = r"\A +|[^ ]++(?: [^ ]++)*+ *"
_MAX_CELL_WIDTH = 2**31 - 1


def normalize_card_header(heading: Column) -> Column:
    """Map a card table heading to its canonical column name."""
    return recode(
        heading,
        {
            SOURCE_COLUMN_NAMES[name]: name
            for name in CARD_COLUMNS
            if name in SOURCE_COLUMN_NAMES
        },
    )


def parse_card_page_lines(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one raw row per table line, using each page's header to locate its columns.

    Each row includes the ``LINE_ORDER_COLUMNS`` and the page columns listed in ``keep``.
    """
    page_columns = [*_PAGE_ORDER, *keep]
    lines_df = (
        pages.select(*page_columns, _non_blank_lines().alias("lines"))
        .withColumn(
            "pieces", regexp_extract_all(get("lines", 0), lit(ALIGNED_FIELD_PATTERN), 0)
        )
        .withColumn(
            "names",
            transform("pieces", lambda heading: normalize_card_header(rtrim(heading))),
        )
        .select(
            *page_columns, array(*map(_cell_span, CARD_COLUMNS)).alias("spans"), "lines"
        )
        .select(
            *page_columns,
            "spans",
            posexplode(F.slice("lines", 2, size("lines"))).alias("line_no", "line")
        )
    )
    cell_exprs = [
        _extract_cell(col("spans")[index]).alias(name)
        for index, name in enumerate(CARD_COLUMNS)
    ]
    return lines_df.select(*page_columns, "line_no", *cell_exprs)


def parse_card_pages(pages: DataFrame) -> DataFrame:
    """Apply ``parse_card_page_lines`` and add a zero-based ``row_index`` ordered by document, page and line.

    The index is a running total of line counts ordered by page key, which avoids sorting the page text.
    """
    line_counts_df = pages.select(
        *_PAGE_ORDER, greatest(size(_non_blank_lines()) - 1, lit(0)).alias("rows")
    )
    end_offsets_df = (
        OrderedRows.of(line_counts_df, _PAGE_ORDER)
        .with_running_totals({"end": col("rows")})
        .rows
    )
    start_offsets_df = end_offsets_df.select(
        *_PAGE_ORDER, (col("end") - col("rows")).alias("start")
    )
    lines_df = parse_card_page_lines(
        pages.join(start_offsets_df, _PAGE_ORDER), keep=["start"]
    )
    return lines_df.select(
        (col("start") + col("line_no")).alias("row_index"),
        "document_id",
        "page_no",
        *CARD_COLUMNS
    )


def _non_blank_lines() -> Column:
    return regexp_extract_all("page_text", lit(_NON_BLANK_LINE_PATTERN), 0)


def _cell_span(name: str) -> Column:
    """Return a column's start position and width, or null if it is missing from the header."""
    position = array_position("names", name).cast("int")
    start = length(array_join(F.slice("pieces", 1, position - 1), "")) + 1
    width = when(
        position < size("pieces"), length(element_at("pieces", position))
    ).otherwise(_MAX_CELL_WIDTH)
    return when(position > 0, struct(start.alias("start"), width.alias("width")))


def _extract_cell(span: Column) -> Column:
    return nullif(trim(substring("line", span["start"], span["width"])), lit(""))


def read_paged_tables(spark: SparkSession, source: Location) -> DataFrame:
    """Read all delivered card pages into one DataFrame, normalizing their differing layouts."""
    return parse_card_pages(read_input(spark, source, "card_pages"))
