import re

import pytest
from pyspark.sql.functions import xxhash64

from tests.comparing import (
    assert_same_rows,
    get_final_plan,
    create_dataframe,
    collect_rows,
)
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    read_columns,
)
from tillstar.llm import decontamination
from tillstar.llm.decontamination import flag_contamination, leaks, screened
from tillstar.llm.queries import benchmark_leaks
from tillstar.workspace import materialize

# Synthetic benchmark questions.
ITEM_TEMPLATE = (
    "{0} walks {2} {4} to school and {1} cycles {3} {4} to school. "
    "If {0} then walks another {2} {4} with {1}, how far has {0} walked in all?"
)
ITEM = ITEM_TEMPLATE.format("Maria", "Tom", 3, 5, "miles")
SHORT_ITEM = "which small bird sings loudest in the early morning"
DIGITS_ITEM = "3 1 4 1 5 9 2 6 5 3 5 8 9 7 9"
BENCHMARK = [
    (7, ITEM),
    (9, ITEM),
    (1, SHORT_ITEM),
    (2, DIGITS_ITEM),
    (3, "too short"),
    (4, None),
    (5, ""),
]

CLEAN = (False, None, None)
CASES = {
    "verbatim": (ITEM, (True, 7, True)),
    "upper case": (ITEM.upper(), (True, 7, True)),
    "every third word capitalised": (
        re.sub(r"(\w+ \w+ )(\w)", lambda m: m[1] + m[2].upper(), ITEM),
        (True, 7, True),
    ),
    "thirteen tokens that now open a sentence": (
        " ".join(ITEM.split()[1:14]).capitalize(),
        (True, 7, True),
    ),
    "lower case, other numbers": (
        ITEM_TEMPLATE.format("maria", "tom", 4, 9, "miles").lower(),
        (True, 7, False),
    ),
    "lower case, other punctuation": (
        re.sub(r"\W+", " |\n", ITEM.lower()),
        (True, 7, True),
    ),
    "other numbers": (
        ITEM_TEMPLATE.format("Maria", "Tom", "1,200.5", "seven", "miles"),
        (True, 7, False),
    ),
    "other names, numbers and units": (
        ITEM_TEMPLATE.format("Émile", "Ada", 8, 2, "km"),
        (True, 7, False),
    ),
    "names swapped": (
        ITEM_TEMPLATE.format("Tom", "Maria", 3, 5, "miles"),
        (True, 7, False),
    ),
    "two names become one": (ITEM_TEMPLATE.format("Ada", "Ada", 8, 2, "km"), CLEAN),
    "one name becomes two": (
        ITEM_TEMPLATE.format("Ben", "Ada", 8, 2, "km").replace("Ben", "Eve", 1),
        CLEAN,
    ),
    "one number becomes two": (
        ITEM_TEMPLATE.format("Ben", "Ada", 8, 2, "km").replace("8", "6", 1),
        CLEAN,
    ),
    "inconsistent, but verbatim for long": (
        ITEM.replace("Maria", "Eve", 1),
        (True, 7, True),
    ),
    "thirteen tokens": (" ".join(ITEM.split()[:13]), (True, 7, True)),
    "twelve tokens": (" ".join(ITEM.split()[:12]), CLEAN),
    "all of a short item": (SHORT_ITEM.title(), (True, 1, True)),
    "most of a short item": (SHORT_ITEM.partition(" ")[2], CLEAN),
    "an item of numbers": (DIGITS_ITEM, (True, 2, True)),
    "any other numbers": (" ".join(map(str, range(100, 140))), CLEAN),
    "an item shorter than a window": ("too short", CLEAN),
    "the longer of two items": (f"{SHORT_ITEM} {ITEM}", (True, 7, True)),
}


def run_flag_contamination(spark, rows, benchmark):
    return flag_contamination(
        create_documents_df(spark, rows),
        create_dataframe(spark, benchmark, "item_id long, text string"),
    )


@pytest.mark.parametrize(
    "setting",
    [{}, {"FILTER_BLOCKS": 1}, {"MAX_OWN_USES": 0}],
    ids=["usual", "full", "stock"],
)
def test_flags_reworded_questions_with_consistent_substitutions(
    spark, monkeypatch, setting
):
    for name, value in setting.items():
        monkeypatch.setattr(decontamination, name, value)
    rows = [
        (n, f"{random_text(n, 20)} {text} {random_text(-n, 20)}")
        for n, (text, _) in enumerate(CASES.values())
    ]
    actual = collect_rows(
        run_flag_contamination(spark, rows, BENCHMARK)
        .orderBy("doc_id")
        .select("contaminated", "item_id", "verbatim")
    )
    assert dict(zip(CASES, actual, strict=True)) == {
        name: expected for name, (_, expected) in CASES.items()
    }


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_query_flags_only_documents_with_13_gram_overlap(spark, request, folder):
    def extract_ngrams(text: str | None) -> set[tuple]:
        words = re.findall(r"\w+", (text or "").casefold())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    folder = request.getfixturevalue(folder)
    benchmark_ngrams = set().union(
        *[
            extract_ngrams(text)
            for (text,) in read_columns(folder, "benchmark", ("text",))
        ]
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in read_columns(folder)
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        collect_rows(benchmark_leaks(spark, folder).select("doc_id", "contaminated")),
        expected,
    )


def test_edge_case_rows_are_checked_independently_on_full_text(spark, many_partitions):
    items = [random_text(-1, 70), random_text(1999, 40)]
    actual = collect_rows(
        run_flag_contamination(
            spark, edge_case_documents(), [(None, items[0]), (1, items[1])]
        )
    )
    expected = [
        (*row, any(item in (row[1] or "") for item in items))
        for row in edge_case_documents()
    ]
    assert_same_rows([row[:3] for row in actual], expected)


def test_partial_matches_are_not_merged_across_items_with_same_id(spark):
    first_words = random_text(1, 20).split()
    second_words = random_text(2, 20).split()
    benchmark = [(1, " ".join(first_words)), (1, " ".join(second_words))]
    assert (
        not run_flag_contamination(
            spark, [(1, " ".join(first_words[:10] + second_words[10:]))], benchmark
        )
        .first()
        .contaminated
    )


def test_empty_benchmark_flags_nothing(spark):
    assert collect_rows(run_flag_contamination(spark, [(1, ITEM)], [])) == [
        (1, ITEM, False, None, 0, None)
    ]


def test_shared_instruction_does_not_cause_join_explosion(spark, many_partitions):
    instruction = "Answer with one letter from the options below, and give no reasons or other remarks at all:"
    items = [
        (item_id, f"{instruction} {random_text(item_id, 4, 10**6)}")
        for item_id in range(200)
    ]
    rows = [
        (
            doc_id,
            f"{random_text(-doc_id, 5)} {instruction} {random_text(1000 + doc_id, 5)}",
        )
        for doc_id in range(1, 101)
    ]
    docs = create_documents_df(spark, [*rows, (0, f"so {items[150][1]}")])
    matches_df = leaks(
        docs, create_dataframe(spark, items, "item_id long, text string")
    )
    expected = [(doc_id, 0, 17) for doc_id in range(101)] + [(0, 150, 21)]
    assert_same_rows(
        collect_rows(matches_df.select("document.doc_id", "item_id", "matched_tokens")),
        expected,
    )


def test_prefilter_is_broadcast_with_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(decontamination, "FILTER_BLOCKS", 1000)
    windows_df = spark.range(100_000).withColumn("window_hash", xxhash64("id"))
    candidates_df = screened(windows_df, windows_df.filter("id < 4750"))
    ids = {window_id for window_id, _ in collect_rows(candidates_df)}
    assert ids >= set(range(4750)) and len(ids) < 4750 + 1300
    assert "BroadcastHashJoin [block" in get_final_plan(candidates_df)


def test_no_step_uses_python_udfs(spark, small, monkeypatch):
    intermediate_dfs = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: intermediate_dfs.append(df) or materialize(df),
    )
    result_df = benchmark_leaks(spark, small)
    assert not any(
        keyword in get_final_plan(df)
        for df in [*intermediate_dfs, result_df]
        for keyword in ("Python", "Arrow")
    )
