"""Removing lines that an earlier document already has, with built-in functions only.

Only hashes of lines are sorted. The decisions come back as bitmaps, so texts take part in one join
and in nothing else.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_and,
    bit_count,
    bit_get,
    bitwise_not,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    isnotnull,
    length,
    lit,
    lower,
    map_from_entries,
    map_values,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    zeroifnull,
)

from tillstar.llm.documents import (
    WHITESPACE,
    document_key,
    unwrap_rows,
    join_document_results,
)
from tillstar.operators.joins import HotKeys
from tillstar.workspace import materialize, get_shuffle_partitions

HASH_BYTES = 16
LINES_PER_MASK = 64
KEEP_ALL = -1


def drop_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """``docs`` without the lines that ``keep_bitmaps`` rejects, and with ``n_lines`` (before) and ``n_dropped``.

    A null or empty text counts as one empty line and stays as it is. A text that loses all its lines
    becomes empty. Every row is returned, a repeated one as often as it comes, and an empty table
    gives none. Texts of any length count whole. Other columns pass through, unless they have the
    names of the added ones.
    """
    text = col("row.text")
    bitmap = col("keep_bitmap")
    judged = join_document_results(docs, compute_keep_bitmaps(docs, min_length))
    judged = judged.withColumn("lines", split(coalesce(text, lit("")), "\n"))

    def kept_lines(mask: Column, number: Column) -> Column:
        lines = F.slice("lines", number * LINES_PER_MASK + 1, LINES_PER_MASK)
        return F.filter(lines, lambda _, place: bit_get(mask, place) == 1)

    numbers = sequence(lit(0), _mask_index(size("lines") - 1))
    masks = transform(numbers, lambda number: coalesce(bitmap[number], lit(KEEP_ALL)))
    dropped = aggregate(
        map_values(bitmap),
        lit(0),
        lambda total, mask: total + bit_count(bitwise_not(mask)),
    )
    return unwrap_rows(
        judged,
        text=when(bitmap.isNull(), text).otherwise(
            array_join(flatten(transform(masks, kept_lines)), "\n")
        ),
        n_lines=size("lines").cast("long"),
        n_dropped=zeroifnull(dropped).cast("long"),
    )


def compute_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """The ``keep_bitmap`` of every ``document`` that has a line of one with a smaller ``doc_id``.

    Lines are compared without outer blanks and with A to Z lower-cased, by 128 bits of their SHA-256,
    and only if they then have ``min_length`` code points. The first document to hold a line keeps it
    as often as it has it. Rows that tie on ``doc_id`` take nothing from each other, and rows without
    one neither lose nor take lines.

    Bit ``i`` under key ``k`` says whether line ``64 * k + i`` stays. The bitmap is compressed by
    leaving out every mask that keeps all its lines.
    """
    dropped = _find_duplicate_occurrences(
        materialize(_line_occurrences(docs, min_length))
    )
    cleared = bitwise_not(
        call_function(
            "shiftleft", lit(1).cast("long"), col("position") % LINES_PER_MASK
        )
    )
    masks = dropped.groupBy(
        "document", _mask_index(col("position")).alias("number")
    ).agg(bit_and(cleared).alias("mask"))
    entries = sort_array(collect_list(struct("number", "mask")))
    return masks.groupBy("document").agg(map_from_entries(entries).alias("keep_bitmap"))


def _mask_index(position: Column) -> Column:
    return floor(position / LINES_PER_MASK).cast("int")


def _lower_ascii(text: Column) -> Column:
    """``lower`` is many times faster than ``translate``, but would also change other letters."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    numbered = posexplode(split("text", "\n")).alias("position", "line")
    lines = docs.filter(isnotnull("doc_id")).select(document_key(), numbered)
    lines = lines.withColumn("line", btrim("line", lit(WHITESPACE))).filter(
        length("line") >= min_length
    )
    line_hash = unhex(
        substring(sha2(_lower_ascii(col("line")), 256), 1, 2 * HASH_BYTES)
    )
    return lines.select(line_hash.alias("line_hash"), "document", "position")


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Sort by hash, document and position, and keep what follows the first document of each hash.

    A line so common that it would overload its range is dealt into lanes, and its first document
    comes from an aggregate instead. At most two lines per task can be that common, which bounds the
    broadcast.
    """
    hot = HotKeys(occurrences, "line_hash")
    doc_id = col("document.doc_id")
    suspects = occurrences.filter(hot.salts > 1).groupBy("line_hash")
    common = suspects.agg(count("*").alias("n"), F.min(doc_id).alias("owner")).filter(
        col("n") >= hot.crowd
    )
    common = common.select("line_hash", "owner", hot.salts.alias("lanes"))
    lane = zeroifnull(pmod(F.hash("document", "position"), "lanes"))
    laned = occurrences.join(broadcast(common), "line_hash", "left").withColumn(
        "lane", lane
    )

    ranged = laned.repartitionByRange(
        get_shuffle_partitions(occurrences.sparkSession), "line_hash", "lane"
    )
    in_order = Window.partitionBy("line_hash", "lane").orderBy(doc_id, "position")
    first = F.first(doc_id).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        ranged.withColumn("first", first)
        .filter(doc_id > coalesce("owner", "first"))
        .select("document", "position")
    )
