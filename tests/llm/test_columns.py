"""Contract tests for column passthrough and empty input across all operators."""

import pytest
from pyspark.sql import DataFrame

from tests.comparing import create_dataframe
from tests.llm.corpora import random_text, with_clashing_columns
from tillstar.llm import bpe, quality_rules
from tillstar.llm.decontamination import flag_contamination
from tillstar.llm.language_id import LanguageModel, identify_languages
from tillstar.llm.line_dedup import drop_repeated_lines
from tillstar.llm.queries import TOKENIZER_FILE
from tillstar.llm.sharding import assign_shards
from tillstar.llm.simhash import drop_near_duplicates
from tillstar.llm.substring_dedup import drop_repeated_passages
from tillstar.llm.url_filter import UrlClassifier, classify_urls
from tillstar.llm.warc_reader import assemble_captures, read_records
from tillstar.llm.warc_writer import write_archives

SCHEMA = (
    "doc_id long, text string, lang string, source string, url string, blocked boolean"
)
ROWS = [
    (1, random_text(1, 60), "aa", "web", "http://a.test/", True),
    (2, random_text(2, 60), None, None, "http://b.test/", False),
]

# Test ID -> (operator, one of the columns it adds, if any).
OPERATORS = {
    "near duplicates": (drop_near_duplicates, None),
    "lines": (drop_repeated_lines, "n_lines"),
    "urls": (
        lambda df: classify_urls(df, UrlClassifier.train(df)).drop("host"),
        "verdict",
    ),
    "passages": (drop_repeated_passages, "n_removed"),
    "languages": (lambda df: identify_languages(df, LanguageModel.train(df)), "score"),
    "quality": (
        lambda df: quality_rules.apply_quality_rules(
            quality_rules.compute_quality_metrics(df)
        ),
        "kept",
    ),
    "leaks": (
        lambda df: flag_contamination(df, df.withColumnRenamed("doc_id", "item_id")),
        "contaminated",
    ),
    "tokens": (
        lambda df: bpe.encode(
            df, bpe.broadcast_tokenizer(df.sparkSession, TOKENIZER_FILE), 99
        ),
        "token_ids",
    ),
    "shards": (lambda df: assign_shards(df, 2), "slot"),
}


def get_passthrough_columns(df: DataFrame) -> list[set[str]]:
    return [
        {name for name, value in row.items() if value == name}
        for row in df.toArrow().to_pylist()
    ]


@pytest.mark.parametrize(("operator", "added"), OPERATORS.values(), ids=OPERATORS)
def test_preserves_extra_columns_and_replaces_conflicting_column(
    spark, operator, added
):
    input_df = with_clashing_columns(create_dataframe(spark, ROWS, SCHEMA))
    result_df = operator(
        with_clashing_columns(input_df, added.upper()) if added else input_df
    )
    assert [
        names | {"host"} for names in get_passthrough_columns(result_df)
    ] == get_passthrough_columns(input_df)
    assert added is None or [
        name for name in result_df.columns if name.lower() == added
    ] == [added]


@pytest.mark.parametrize(("operator", "added"), OPERATORS.values(), ids=OPERATORS)
def test_empty_input_returns_empty_result(spark, operator, added):
    result_df = operator(create_dataframe(spark, [], SCHEMA))
    assert result_df.collect() == [] and (added is None or added in result_df.columns)


def test_warc_round_trip_ignores_extra_columns(spark, tmp_path):
    pages_df = create_dataframe(
        spark, [(1, "http://a.test/", "<p>")], "page_id long, url string, html string"
    )
    write_archives(
        with_clashing_columns(pages_df, "page", "payload", "digest"),
        str(tmp_path / "out"),
    )
    records_df = with_clashing_columns(
        read_records(spark, str(tmp_path / "out")), "record", "capture_id", "other"
    )
    assert [
        capture.response.payload for capture in assemble_captures(records_df).collect()
    ] == [b"<p>"]
