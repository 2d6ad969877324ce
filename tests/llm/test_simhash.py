import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.comparing import assert_same_rows, create_dataframe, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    read_columns,
)
from tillstar.llm import simhash
from tillstar.llm.queries import near_duplicates
from tillstar.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    find_near_duplicate_groups,
)
from tillstar.operators.components import connected_components
from tillstar.workspace import materialize

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups_of(nodes, edges) -> dict:
    groups = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in groups[src]:
            groups |= dict.fromkeys(
                groups[src] | groups[dst], groups[src] | groups[dst]
            )
    return groups


def brute_force_groups(fingerprints, max_distance: int = 4) -> dict:
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]
    return groups_of(fingerprints, edges)


def brute_force(rows) -> list[tuple]:
    fingerprinted_rows = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    ]
    groups = brute_force_groups([value for _, value in fingerprinted_rows])
    rows_with_ids = [
        (doc_id, value) for doc_id, value in fingerprinted_rows if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in rows_with_ids
                    if other_value in groups[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprinted_rows
    ]


def min_linked_fingerprints(fingerprints: set[int]) -> dict[int, int]:
    """Map each fingerprint to the minimum of its connected component, omitting self-mappings.

    Uses the same grouping as ``brute_force_groups``, vectorized for large inputs.
    """
    sorted_values = np.array(sorted(fingerprints))
    roots = sorted_values.copy()
    for value in sorted_values:
        neighbor_roots = np.unique(
            roots[np.bitwise_count((sorted_values ^ value).view(np.uint64)) <= 4]
        )
        roots[np.isin(roots, neighbor_roots)] = neighbor_roots[0]
    return {
        value: root
        for value, root in zip(sorted_values.tolist(), roots.tolist(), strict=True)
        if value != root
    }


def flip_bits(value: int, bits) -> int:
    value ^= sum(1 << bit for bit in bits)
    return (value + 2**63) % 2**64 - 2**63


def test_near_duplicates_matches_brute_force(spark, medium):
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in brute_force(read_columns(medium))
    ]
    assert_same_rows(collect_rows(near_duplicates(spark, medium)), expected)
    assert len({group for _, _, group in expected}) < len(
        {value for _, value, _ in expected}
    )


def test_edge_case_documents_match_brute_force(spark, many_partitions):
    rows = [*edge_case_documents(), (1, "ONE"), (2, "Zwölf"), (3, "ZWÖLF")]
    actual = collect_rows(find_near_duplicate_groups(create_documents_df(spark, rows)))
    assert_same_rows(
        [(doc_id, value & UINT64_MASK, group) for doc_id, value, group in actual],
        brute_force(rows),
    )


@pytest.mark.parametrize("cell_bytes", [0, 1, 2, 3])
def test_links_pairs_at_hamming_distance_four_but_not_five_in_any_four_bytes(
    spark, cell_bytes
):
    rng, fingerprints = random.Random(1), []
    for byte_positions in combinations(range(8), 4):
        bits = [8 * position + rng.randrange(1, 8) for position in byte_positions]
        near_base = flip_bits(rng.getrandbits(64), [])
        far_base = flip_bits(rng.getrandbits(64), [])
        fingerprints += [
            near_base,
            flip_bits(near_base, bits),
            far_base,
            flip_bits(far_base, [*bits, bits[0] - 1]),
        ]
    edges = collect_rows(
        build_similarity_edges(
            create_dataframe(
                spark, [(value,) for value in fingerprints], "fingerprint long"
            ),
            4,
            cell_bytes,
        )
    )
    assert len(set(edges)) == 70 and groups_of(
        fingerprints, edges
    ) == brute_force_groups(fingerprints)


@pytest.mark.parametrize("distance", [0, 2, 4, 7])
def test_tiling_dense_cluster_preserves_connectivity(
    spark, monkeypatch, many_partitions, distance
):
    monkeypatch.setattr(simhash, "STRIP_SIZE", 16)
    rng = random.Random(distance)
    fingerprints = {
        flip_bits(12345, rng.sample(range(64), rng.randrange(1, 9))) for _ in range(600)
    }
    edges = collect_rows(
        build_similarity_edges(
            create_dataframe(
                spark, [(value,) for value in fingerprints], "fingerprint long"
            ),
            distance,
        )
    )
    assert groups_of(fingerprints, edges) == brute_force_groups(fingerprints, distance)


def test_search_is_subquadratic_on_large_near_duplicate_cluster(spark, monkeypatch):
    rng = random.Random(0)
    original_search = simhash._search
    row_counts = []
    fingerprints = {
        flip_bits(0, [bit for bit in range(0, 64, 3) if rng.random() < 0.15])
        for _ in range(30_000)
    }
    monkeypatch.setattr(
        simhash,
        "_search",
        lambda df, **kwargs: row_counts.append(df.count())
        or original_search(df, **kwargs),
    )
    edges_df = build_similarity_edges(
        materialize(
            create_dataframe(
                spark, [(value,) for value in fingerprints], "fingerprint long"
            )
        ),
        4,
    )
    assert dict(
        collect_rows(connected_components(edges_df))
    ) == min_linked_fingerprints(fingerprints)
    within_strip_count, cross_strip_count = row_counts
    assert (
        within_strip_count == 15 * len(fingerprints)
        and cross_strip_count < within_strip_count
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_text(1, 3000)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (5, None),
        (4, ""),
        (8, random_text(2, 50)),
    ]
    assert sorted(
        collect_rows(drop_near_duplicates(create_documents_df(spark, rows)))
    ) == [rows[1], rows[5], rows[6]]


def test_rejects_distance_too_large_to_guarantee_shared_byte(spark):
    with pytest.raises(ValueError, match="0 to 7"):
        build_similarity_edges(create_dataframe(spark, [], "fingerprint long"), 8)
