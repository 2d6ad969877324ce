"""Near-duplicate detection with SimHash, using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte positions.
The index maps each (position, byte) to a posting list of fingerprints. The exact distance is computed
only for candidate pairs that share at least that many posting lists.

There are only 2,048 posting lists, so each grows with the corpus. The index is therefore partitioned
into LSH buckets (the ``cell`` column) keyed on a pair's first few matching bytes, and each bucket counts
matches at the remaining positions among its own members.

Near-duplicates skew a few buckets. Each skewed bucket is salted into sub-buckets (strips), and searching
within each strip already connects almost all of its members. Only members still outside the bucket's
largest component are then compared against the other strips.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillstar.llm.documents import document_key, unwrap_rows, wrap_rows
from tillstar.llm.words import (
    TokenizedTexts,
    enumerate_counts,
    apply_text_udf,
    find_run_starts,
    slice_by_size,
)
from tillstar.operators.components import connected_components
from tillstar.operators.joins import join_dimension, with_group_totals
from tillstar.workspace import materialize, drop_materialized, get_shuffle_partitions

POSITIONS = 8
SHINGLE_SEED = 42
STRIP_SIZE = 256
MAX_PAIRS_PER_SLICE = 1 << 20

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of ``text``: a bit is set if over half the shingles' XXH64 hashes set it.

    ASCII letters are lower-cased and every occurrence of a shingle counts. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint zero.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row of ``doc_id`` and ``text``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Null and blank texts are duplicates
    of each other. Duplicate input rows are preserved. Rows with a null id are clustered normally, and
    a component with only null ids has a null ``component_id``. Text is never truncated, other columns
    are ignored, and empty input returns no rows.
    """
    min_doc_id = F.min("document.doc_id").alias("component_id")
    groups = with_group_totals(
        _cluster_documents(docs, shingle_words, max_distance), "component", min_doc_id
    )
    return groups.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept. Ties are broken by the smallest text hash.
    """
    canonical_key = F.min(struct(isnull("document.doc_id"), "document"))[
        "document"
    ].alias("document")
    canonical = (
        _cluster_documents(docs, shingle_words, max_distance)
        .groupBy("component")
        .agg(canonical_key)
    )
    return unwrap_rows(
        wrap_rows(docs, document_key())
        .join(canonical, "document", "semi")
        .dropDuplicates(["document"])
    )


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, cell_bytes: int | None = None
) -> DataFrame:
    """Build (``node``, ``other``) edges between distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.

    ``cell_bytes`` is the number of bytes in a bucket key and only affects how the work is partitioned.
    The default is large enough for an average bucket to fit in half a strip, which keeps the cost per
    fingerprint roughly constant.
    """
    if not 0 <= max_distance < POSITIONS:
        raise ValueError(
            f"Shared bytes are guaranteed only for distances from 0 to {POSITIONS - 1}."
        )
    if cell_bytes is None:
        cell_bytes = max(
            2, math.ceil(math.log(1 + 2 * fingerprints.count() / STRIP_SIZE, 256))
        )
    cell_bytes = min(cell_bytes, POSITIONS - max_distance - 1)
    find_edges = partial(_search, max_distance=max_distance, cell_bytes=cell_bytes)

    buckets = _assign_lsh_buckets(fingerprints, max_distance, cell_bytes)
    strip_counts = buckets.groupBy("cell").agg(_strip_count(count("*")).alias("strips"))
    skewed_buckets = materialize(strip_counts.filter(col("strips") > 2))
    members = join_dimension(buckets, skewed_buckets, "cell", "left")
    intra_strip_edges = find_edges(
        members.withColumn("tile", xxhash64("cell", _strip_index("strips")))
    )
    if skewed_buckets.isEmpty():
        return intra_strip_edges
    components = connected_components(intra_strip_edges)
    cross_strip_edges = find_edges(
        _build_candidate_tiles(
            _with_component(members.filter(isnotnull("strips")), components)
        )
    )
    return cross_strip_edges.union(components)


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and ``component`` (its cluster's smallest fingerprint)."""
    fingerprinted = materialize(
        docs.select(document_key(), fingerprint(shingle_words).alias("fingerprint"))
    )
    distinct = materialize(fingerprinted.select("fingerprint").distinct())
    clustered = _with_component(
        fingerprinted,
        connected_components(build_similarity_edges(distinct, max_distance)),
    )
    drop_materialized(fingerprinted, distinct)
    return clustered


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_dimension(
        df, components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialize(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    tokens = TokenizedTexts([text.lower() for text in texts])
    shingle_counts = np.maximum(tokens.counts - shingle_words + 1, tokens.counts > 0)
    text_idx, offsets = enumerate_counts(shingle_counts)
    starts = tokens.first[text_idx] + offsets
    shingles = tokens.passages(
        starts, np.minimum(starts + shingle_words, tokens.first[text_idx + 1])
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8", len(starts)
    )
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, POSITIONS).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _assign_lsh_buckets(
    fingerprints: DataFrame, max_distance: int, cell_bytes: int
) -> DataFrame:
    """Emit one row per fingerprint and bucket, with ``tally_from``, the first byte position left to compare.

    A near-duplicate pair differs in at most ``max_distance`` bytes, so its first ``cell_bytes`` matching
    bytes fall within the first ``max_distance + cell_bytes`` positions. A bucket is generated for every
    combination of ``cell_bytes`` of those positions.
    """
    buckets = []
    for positions in combinations(range(max_distance + cell_bytes), cell_bytes):
        mask = lit(sum(0xFF << 8 * position for position in positions)).cast("long")
        bucket_key = xxhash64(mask, col("fingerprint").bitwiseAND(mask))
        buckets.append(
            struct(
                bucket_key.alias("cell"),
                lit(max(positions, default=-1) + 1).alias("tally_from"),
            )
        )
    return fingerprints.select("fingerprint", inline(array(*buckets)))


def _strip_count(members: Column) -> Column:
    return ceil(members / STRIP_SIZE)


def _strip_index(strip_count_col: str) -> Column:
    return pmod(xxhash64("cell", "fingerprint"), strip_count_col)


def _build_candidate_tiles(skewed_members: DataFrame) -> DataFrame:
    """Assign a ``tile`` to each pair of strips in a bucket, unless both belong to its largest ``component``.

    Those strips are already connected, so skipping them does not change the connected components.
    """
    component_sizes = (
        skewed_members.groupBy("cell", "component").count().groupBy("cell")
    )
    bucket_stats = component_sizes.agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        _strip_count(F.max("count")).alias("settled"),
        _strip_count(F.sum("count") - F.max("count")).alias("loose"),
    )
    members = join_dimension(
        skewed_members,
        materialize(bucket_stats.filter(col("loose") > 0)),
        "cell",
        "inner",
    )
    in_largest = col("component") == col("largest")
    remaining_strips = col("loose")
    strip_idx = when(in_largest, remaining_strips + _strip_index("settled")).otherwise(
        _strip_index("loose")
    )
    num_pairs = when(in_largest, remaining_strips).otherwise(
        remaining_strips + col("settled")
    )
    replicated = members.withColumn("other", explode(sequence(lit(0), num_pairs - 1)))
    return replicated.withColumn(
        "tile",
        xxhash64("cell", least(strip_idx, "other"), greatest(strip_idx, "other")),
    )


def _search(members: DataFrame, max_distance: int, cell_bytes: int) -> DataFrame:
    """Find similarity edges within each ``tile``. A tile has at most about ``2 * STRIP_SIZE`` members."""
    tiles = members.repartition(
        get_shuffle_partitions(members.sparkSession), "tile"
    ).groupBy("tile", "tally_from")
    tiles = (
        tiles.agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .drop("tile")
    )
    find_edges = partial(
        _find_tile_edges, max_distance=max_distance, cell_bytes=cell_bytes
    )
    return tiles.mapInArrow(find_edges, "node long, other long")


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int, cell_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_sizes = batch["members"].value_lengths().to_numpy()
        for chunk in slice_by_size(
            tile_sizes.astype(np.int64) ** 2, MAX_PAIRS_PER_SLICE
        ):
            members = batch["members"][chunk].flatten().to_numpy()
            tile_idx, _ = enumerate_counts(tile_sizes[chunk])
            left, right, shared = _count_shared_bytes(
                members, tile_idx, batch["tally_from"][chunk].to_numpy()[tile_idx]
            )
            is_candidate = cell_bytes + shared >= POSITIONS - max_distance
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = (
                np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
                <= max_distance
            )
            yield pa.record_batch(
                _to_star_edges(members[left[is_match]], members[right[is_match]]),
                ["node", "other"],
            )


def _count_shared_bytes(
    members: np.ndarray, tile_idx: np.ndarray, start_pos: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return index pairs of members that share a posting list within their tile, and how many lists they share."""
    member_idx, offsets = enumerate_counts(POSITIONS - start_pos)
    position = start_pos[member_idx] + offsets
    posting_keys = (tile_idx[member_idx] * POSITIONS + position) * 256 + (
        (members[member_idx] >> 8 * position) & 0xFF
    )
    order = np.argsort(posting_keys, kind="stable")
    postings = member_idx[order]

    lengths = np.diff(find_run_starts(posting_keys[order]), append=len(postings))
    entry_idx, lag = enumerate_counts(enumerate_counts(lengths)[1])
    pairs, shared = np.unique(
        postings[entry_idx] * len(members) + postings[entry_idx - lag - 1],
        return_counts=True,
    )
    return *np.divmod(pairs, len(members)), shared


def _to_star_edges(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Replace the given edges with one edge from each non-root node to the smallest node in its component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = nodes != nodes[root]
    return [nodes[is_leaf], nodes[root[is_leaf]]]
