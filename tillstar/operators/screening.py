"""Bloom filter screening to find the few rows that need an exact check, without shuffling the input."""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillstar.functions.cells import any_of
from tillstar.workspace import materialize

FILTER_BLOCKS = 1 << 20

_BIT_SHIFTS = (32, 40, 48, 56)


class ScreeningResult(NamedTuple):
    """A split of the input in which each row is in exactly one of ``passed`` and ``held``."""

    passed: DataFrame
    held: DataFrame


def digest(key: str) -> Column:
    """Hash a key column's name and value for use with ``split_by_bloom_filter``."""
    return xxhash64(lit(key), key).alias("digest")


def split_by_bloom_filter(
    df: DataFrame,
    keys: Iterable[str],
    digests: DataFrame,
    hold_when: Column | None = None,
) -> ScreeningResult:
    """Split off as ``held`` the rows that match ``hold_when`` or have a non-null key whose hash is in ``digests``.

    The digests are broadcast as a Bloom filter of at most ``FILTER_BLOCKS`` words, regardless of their
    count. False positives are possible and become more frequent with millions of digests, but there
    are no false negatives. Each output re-reads ``df``, so it must not change between reads.
    """
    digest_column = col("digest")
    bloom = materialize(
        digests.groupBy(_bloom_block_index(digest_column).alias("block")).agg(
            bit_or(_bloom_bit_mask(digest_column)).alias("bits")
        )
    )
    probed = df
    conditions = [] if hold_when is None else [hold_when.eqNullSafe(True)]
    for key in keys:
        key_hash, block, bits = (
            f"_{part}_{key}" for part in ("digest", "block", "bits")
        )
        bloom_words = broadcast(bloom.toDF(block, bits))
        mask = _bloom_bit_mask(col(key_hash))
        probed = probed.withColumn(key_hash, digest(key)).join(
            bloom_words, _bloom_block_index(col(key_hash)) == col(block), "left"
        )
        conditions.append(isnotnull(key) & col(bits).bitwiseAND(mask).eqNullSafe(mask))
    needs_check = any_of(conditions)
    return ScreeningResult(
        probed.filter(~needs_check).select(df.columns),
        probed.filter(needs_check).select(df.columns),
    )


def _bloom_block_index(key_hash: Column) -> Column:
    return pmod(key_hash, lit(FILTER_BLOCKS))


def _bloom_bit_mask(key_hash: Column) -> Column:
    one = lit(1).cast("bigint")
    bits = [
        call_function("shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63))
        for shift in _BIT_SHIFTS
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
