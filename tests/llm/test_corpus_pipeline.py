import pyarrow as pa
import pytest

import corpus_pipeline
from tests.comparing import create_dataframe, collect_rows
from tests.llm.corpora import (
    edge_case_documents,
    random_text,
    with_clashing_columns,
    write_parquet_tables,
)
from tests.llm.test_bpe import encode_ids, load_reference_tokenizer
from tillstar.llm.queries import TOKENIZER_FILE
from tillstar.workspace import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = random_text(100, 6)
QUESTION = random_text(101, 20)


def create_corpus_df(spark, rows):
    return create_dataframe(
        spark,
        [
            (doc_id, text, None, source, len(text or ""))
            for doc_id, text, source in rows
        ],
        SCHEMA,
    )


@pytest.fixture
def folder(tmp_path):
    return write_parquet_tables(
        tmp_path, benchmark=pa.table({"item_id": [1], "text": [QUESTION]})
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = [
        (0, FOOTER, "web"),
        (1, f"{random_text(1, 3000)}\n{FOOTER}", "web"),
        (2, f"{FOOTER}\n{random_text(2, 40)}", "web"),
        (3, f"{random_text(1, 3000)} more", "web"),
        (4, f"{random_text(4, 30)} {QUESTION}", "web"),
        (5, "buy now " * 40, "web"),
        (6, random_text(6, 40), "spam"),
        *[(doc_id, None, "spam") for doc_id in range(7, 30)],
    ]
    write_parquet_tables(folder, documents=create_corpus_df(spark, rows).toArrow())
    result_df = corpus_pipeline.run(spark, str(folder)).select(
        "doc_id", "n_chars", "token_ids"
    )
    expected_texts = {1: rows[1][1], 2: random_text(2, 40)}
    tokenizer = load_reference_tokenizer(TOKENIZER_FILE)
    assert sorted(collect_rows(result_df)) == [
        (doc_id, len(text), encode_ids(tokenizer, text))
        for doc_id, text in expected_texts.items()
    ]


@pytest.mark.parametrize(
    ("stage", "rows_out"),
    zip(dict(corpus_pipeline.STAGES).values(), [8, 16, 11, 16, 16], strict=True),
    ids=dict(corpus_pipeline.STAGES),
)
def test_each_stage_handles_edge_cases_and_conflicting_columns(
    spark, folder, stage, rows_out
):
    corpus_df = create_corpus_df(spark, [(*row, None) for row in edge_case_documents()])
    docs = materialize(
        with_clashing_columns(
            corpus_df, "kept", "n_words", "n_lines", "contaminated", "item_id"
        )
    )
    result_df = stage(spark, docs, str(folder))
    assert [row["kept"] for row in result_df.toArrow().to_pylist()] == [
        "kept"
    ] * rows_out
    assert stage is corpus_pipeline.encode_tokens or result_df.dtypes == docs.dtypes


def test_empty_input_returns_empty_result(spark, folder):
    assert corpus_pipeline.run(
        spark,
        str(
            write_parquet_tables(
                folder, documents=create_corpus_df(spark, []).toArrow()
            )
        ),
    ).isEmpty()
