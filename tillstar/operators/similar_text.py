"""Edit-distance similarity self-join that uses blocking to avoid comparing all pairs.

If two strings are at most k edits apart and the longer is split into k + 1 segments, one segment
occurs unchanged in the other, near its original position (Li et al., "Pass-Join", 2011). These
segments serve as blocking keys. A frequent segment, such as a popular first name, still produces an
oversized block, but the remainders of matching strings are also at most k edits apart, so the rule
is reapplied to them until the blocks are small. No matching pair is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    reverse,
    sequence,
    split,
    struct,
    substr,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tillstar.functions.numbers import integer_divide
from tillstar.operators.joins import join_dimension, tiled_join, with_group_totals
from tillstar.operators.rows import union_by_name
from tillstar.workspace import materialize

BLOCK_SPLIT_THRESHOLD = 32


def find_similar_pairs(
    df: DataFrame, max_edits: int, split_threshold: int = BLOCK_SPLIT_THRESHOLD
) -> DataFrame:
    """Return pairs of rows in the same ``group`` whose ``text`` is within edit distance ``max_edits``.

    Rows must have a unique ``id``. The result has ``id_a`` < ``id_b``, ``group`` and ``edits``.
    A block is split while both sides exceed ``split_threshold`` strings, which only affects performance.
    """
    df = materialize(df.select("id", struct("group", "text").alias("entry")))
    entries = materialize(df.groupBy("entry").agg(count("*").alias("copies")))
    exact_matches = entries.filter(col("copies") > 1).select(
        *_alias_for_side("a"), *_alias_for_side("b"), lit(0).alias("edits")
    )
    matches = materialize(
        _find_similar_entries(entries, max_edits, split_threshold).unionByName(
            exact_matches
        )
    )

    def join_row_ids(side: str) -> DataFrame:
        return matches.join(df.toDF(f"id_{side}", f"entry_{side}"), f"entry_{side}")

    pairs = tiled_join(
        join_row_ids("a"),
        join_row_ids("b"),
        ["entry_a", "entry_b", "edits"],
        "copies_a",
        "copies_b",
    )
    return pairs.filter((col("edits") > 0) | (col("id_a") < col("id_b"))).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "entry_a.group",
        "edits",
    )


def _alias_for_side(side: str) -> list[Column]:
    return [col("entry").alias(f"entry_{side}"), col("copies").alias(f"copies_{side}")]


def _find_similar_entries(
    entries: DataFrame, max_edits: int, split_threshold: int
) -> DataFrame:
    """Return each pair of distinct entries within ``max_edits`` of each other exactly once."""
    final_blocks = []
    blocks = _block_by_length(entries, max_edits)
    is_splittable = _longer_length() > max_edits
    needs_split = (
        least("longer_count", "shorter_count") > split_threshold
    ) & is_splittable
    while True:
        blocks = materialize(_with_block_sizes(blocks))
        final_blocks.append(blocks.filter(~needs_split))
        if blocks.filter(needs_split).isEmpty():
            break
        blocks = _strip_common_affixes(
            materialize(_split_blocks_by_segment(blocks.filter(needs_split), max_edits))
        )

    blocks = union_by_name(*final_blocks)
    block_columns = ["block", "longer_count", "shorter_count"]
    longer = blocks.filter("is_longer").select(
        *block_columns, "surplus", *_alias_for_side("a")
    )
    shorter = blocks.filter(~col("is_longer")).select(
        *block_columns, *_alias_for_side("b")
    )
    candidates = tiled_join(
        longer, shorter, ["block"], "longer_count", "shorter_count"
    ).filter(
        (col("entry_a.group") == col("entry_b.group"))
        & ((col("surplus") > 0) | (col("entry_a.text") < col("entry_b.text")))
    )
    edit_distance = levenshtein("entry_a.text", "entry_b.text", max_edits).alias(
        "edits"
    )
    scored_pairs = candidates.select(
        "entry_a", "copies_a", "entry_b", "copies_b", edit_distance
    )
    return scored_pairs.filter(col("edits") > 0).distinct()


def _longer_length() -> Column:
    """Return the length of ``rest`` on the block's longer side, which exceeds the shorter by ``surplus``."""
    return length("rest") + when(col("is_longer"), 0).otherwise(col("surplus"))


def _block_by_length(entries: DataFrame, max_edits: int) -> DataFrame:
    """Create one block per group and pair of lengths, emitting each entry as both the longer and shorter side."""
    exploded = (
        entries.withColumn("rest", col("entry.text"))
        .withColumn("surplus", explode(lit(list(range(max_edits + 1)))))
        .withColumn("is_longer", explode(lit([True, False])))
    )
    return exploded.withColumn(
        "block", xxhash64("entry.group", _longer_length(), "surplus")
    )


def _with_block_sizes(blocks: DataFrame) -> DataFrame:
    """Add the row count of each side, and drop blocks that cannot produce a pair of distinct entries."""
    entry_hash = xxhash64("entry")
    sizes = blocks.groupBy("block").agg(
        count_if("is_longer").alias("longer_count"),
        count_if(~col("is_longer")).alias("shorter_count"),
        (F.min(entry_hash) != F.max(entry_hash)).alias("varied"),
    )
    candidate_blocks = sizes.filter(
        col("varied") & (least("longer_count", "shorter_count") > 0)
    )
    return join_dimension(blocks, candidate_blocks.drop("varied"), "block", "inner")


def _split_blocks_by_segment(blocks: DataFrame, max_edits: int) -> DataFrame:
    """Split blocks by each segment of the longer side, and remove that segment from ``rest``."""
    segment = col("segment")
    shift = col("shift")
    length_diff = col("surplus")

    def get_segment_start(index: Column) -> Column:
        return integer_divide(index * _longer_length(), max_edits + 1).cast("int")

    # At most ``segment`` edits occur before the unchanged segment, and the remaining edits after it.
    edits_after = max_edits - segment
    shifts = sequence(
        greatest(-segment, -length_diff - edits_after),
        least(segment, edits_after - length_diff),
    )
    start = get_segment_start(segment) + shift
    end = get_segment_start(segment + 1) + shift
    segments = (
        blocks.withColumn("segment", explode(lit(list(range(max_edits + 1)))))
        .withColumn(
            "shift", explode(when(col("is_longer"), lit([0])).otherwise(shifts))
        )
        .filter((start >= 0) & (end <= length("rest")))
    )
    return segments.select(
        "entry",
        "copies",
        concat(left("rest", start), substr("rest", end + 1)).alias("rest"),
        "surplus",
        "is_longer",
        xxhash64("block", segment, substring("rest", start + 1, end - start)).alias(
            "block"
        ),
    ).distinct()


def _strip_common_affixes(blocks: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix from ``rest``, since segments there cannot split the block."""
    min_length = F.min(length("rest"))

    def get_common_prefix_length(text: Column) -> Column:
        # The common prefix of the lexicographic min and max is shared by every string in the block.
        char_matches = zip_with(
            split(F.min(text), ""), split(F.max(text), ""), lambda a, b: a.eqNullSafe(b)
        )
        return least(
            array_position(array_append(char_matches, False), False).cast("int") - 1,
            min_length,
        )

    prefix_length = get_common_prefix_length(col("rest"))
    suffix_length = least(
        get_common_prefix_length(reverse("rest")), min_length - prefix_length
    )
    with_affix_lengths = with_group_totals(
        blocks, "block", prefix_length.alias("head"), suffix_length.alias("tail")
    )
    stripped = substring(
        "rest", col("head") + 1, length("rest") - col("head") - col("tail")
    )
    return with_affix_lengths.withColumn("rest", stripped).drop("head", "tail")
