import random

import pytest
from pyspark.sql.functions import col, md5, spark_partition_id, when

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    collect_rows,
)
from tests.llm.corpora import create_documents_df, edge_case_documents, random_text
from tillstar.llm import line_dedup
from tillstar.llm.line_dedup import drop_repeated_lines, compute_keep_bitmaps
from tillstar.llm.queries import deduplicated_lines
from tillstar.llm.sql import DEDUPLICATED_LINES


def brute_force(rows) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    min_doc_id_by_line = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_line |= {
            normalize(line): doc_id
            for line in (text or "").split("\n")
            if len(normalize(line)) >= 10
        }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or min_doc_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_query_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(deduplicated_lines(spark, folder), DEDUPLICATED_LINES, folder)


def test_dedup_keys_are_trimmed_ascii_lowercased_and_measured_in_code_points(spark):
    rows = [
        (1, "ten points\nten points\nnine 😀 pt\nécole normale"),
        (2, " \tTEN Points\r\nnine 😀 pt\nÉcole normale\nten points\N{NO-BREAK SPACE}"),
        (3, "ten points\nécole NORMALE"),
    ]
    assert sorted(
        collect_rows(drop_repeated_lines(create_documents_df(spark, rows)))
    ) == [
        (1, rows[0][1], 4, 0),
        (2, "nine 😀 pt\nÉcole normale\nten points\N{NO-BREAK SPACE}", 4, 1),
        (3, "", 2, 2),
    ]


def test_matches_brute_force_on_edge_cases_and_skewed_lines(spark, many_partitions):
    rng = random.Random(2)
    lines = ["the same footer everywhere"] * 300 + [
        random_text(seed, 3) for seed in range(600)
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(150))))
        for doc_id in range(-40, 40)
    ]
    rows += edge_case_documents()
    assert_same_rows(
        collect_rows(drop_repeated_lines(create_documents_df(spark, rows))),
        brute_force(rows),
    )


def test_bitmaps_omit_unchanged_documents_and_blocks(spark):
    lines = [f"line number {number}" for number in range(200)]
    rows = [
        (1, f"{lines[63]}\n{lines[129]}"),
        (2, "\n".join(lines)),
        (3, "nothing repeated"),
    ]
    [bitmap] = compute_keep_bitmaps(create_documents_df(spark, rows)).collect()
    assert (bitmap.document.doc_id, bitmap.keep_bitmap) == (2, {0: 2**63 - 1, 2: ~2})


def test_skewed_line_is_spread_across_range_partitions(spark, many_partitions):
    text = when(col("id") % 3 == 0, "the same footer everywhere").otherwise(
        md5(col("id").cast("string"))
    )
    docs = spark.range(9000).select(col("id").alias("doc_id"), text.alias("text"))
    duplicates_df = line_dedup._find_duplicate_occurrences(
        line_dedup._line_occurrences(docs, 10)
    )
    partition_sizes = [
        count
        for _, count in collect_rows(
            duplicates_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 2999 and max(partition_sizes) < 1500


def test_plan_range_partitions_hashes_once_without_python_udfs(spark, small):
    plan = get_final_plan(deduplicated_lines(spark, small))
    assert plan.count("rangepartitioning(line_hash") == 1 and not any(
        keyword in plan for keyword in ("Python", "Arrow")
    )
