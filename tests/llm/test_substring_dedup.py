import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    split_words,
)
from tillstar.llm import substring_dedup
from tillstar.llm.queries import deduplicated_passages
from tillstar.llm.sql import DEDUPLICATED_PASSAGES
from tillstar.llm.substring_dedup import drop_repeated_passages


def brute_force(rows, window: int) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_ngram |= dict.fromkeys(extract_ngrams(text), doc_id)
    results = []
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]
        results.append((doc_id, remaining_words, len(removed_positions)))
    return results


def assert_matches_brute_force(spark, rows, window: int, minimiser: int) -> None:
    result_df = drop_repeated_passages(
        create_documents_df(spark, rows), window, minimiser
    ).select("doc_id", "text", "n_removed")
    actual = [
        (doc_id, split_words(text), n_removed)
        for doc_id, text, n_removed in collect_rows(result_df)
    ]
    assert_same_rows(actual, brute_force(rows, window))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_deduplicated_passages_matches_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(
        deduplicated_passages(spark, folder), DEDUPLICATED_PASSAGES, folder
    )


def test_removes_50_word_overlap_but_keeps_49_word_overlap(spark):
    passage = random_text(1, 50)
    rows = [
        (1, passage),
        (2, f"Before.\n\n{passage}\tafter\nit"),
        (3, f"{passage.partition(' ')[2]} end"),
    ]
    assert sorted(
        collect_rows(drop_repeated_passages(create_documents_df(spark, rows)))
    ) == [
        (1, passage, [], 0),
        (2, "Before.\tafter\nit", [{"start": 1, "stop": 51}], 50),
        (3, rows[2][1], [], 0),
    ]


def test_edge_cases_and_high_frequency_passage_match_brute_force(
    spark, many_partitions
):
    shared_passage = random_text(0, 80)
    rows = [
        (
            n,
            f"{random_text(n, n % 60)} {shared_passage if n % 3 == 0 else ''} {random_text(-n - 9, n % 70)}",
        )
        for n in range(1, 400)
    ]
    assert_matches_brute_force(
        spark, [*rows, *edge_case_documents(), (9999, "again " * 2100)], 50, 8
    )


@pytest.mark.parametrize(("window", "minimiser"), [(1, 8), (6, 1), (7, 3), (9, 9)])
def test_buckets_split_across_batches_match_brute_force(
    spark, configure, many_partitions, window, minimiser
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng = random.Random(window)
    rows = [
        (rng.randrange(-50, 150), random_text(seed, rng.randrange(60), vocabulary=3))
        for seed in range(120)
    ]
    assert_matches_brute_force(spark, rows, window, minimiser)


def test_shuffle_amplification_is_about_3x(spark):
    passages_df = create_documents_df(spark, [(1, random_text(1, 50_000))]).selectExpr(
        "*", "0L AS text_hash", "0 AS position"
    )
    super_kmer_count, window_count = (
        substring_dedup._build_super_kmers(passages_df, 50, 8)
        .agg(count("*"), F.sum("windows"))
        .first()
    )
    assert (
        window_count == 50_000 - 49
        and (window_count + 49 * super_kmer_count) / 50_000 < 3.5
    )
