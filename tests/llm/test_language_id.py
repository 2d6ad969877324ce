import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, create_dataframe, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    read_columns,
    write_parquet_tables,
)
from tillstar.llm import language_id
from tillstar.llm.language_id import LanguageModel, identify_languages
from tillstar.llm.queries import predicted_languages
from tillstar.llm.words import TokenizedTexts

# Syllables for each synthetic test language.
SYLLABLES = {
    "hard": "kra tok pit gur",
    "soft": "lia moe nu shé",
    "east": "мир дом ля шу",
    "far": "日本 語 の です",
}


def generate_text(language: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [(language, generate_text(language, 500)) for language in SYLLABLES] + [
        (None, "ignored"),
        ("hard", None),
    ]
    return LanguageModel.train(
        create_dataframe(spark, rows, "lang string, text string")
    )


def predict_languages(spark, model: LanguageModel, *texts: str | None) -> list[tuple]:
    predictions_df = identify_languages(
        create_documents_df(spark, list(enumerate(texts))), model
    )
    return [row[2:] for row in collect_rows(predictions_df.orderBy("doc_id"))]


def test_predicts_language_of_held_out_documents(spark, medium):
    true_labels = dict(read_columns(medium, columns=("doc_id", "lang")))
    results = collect_rows(predicted_languages(spark, medium))
    assert len(results) == len(true_labels) and all(
        0 <= score <= 1 for _, _, _, score, _ in results
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in results
    )
    assert (
        np.mean(
            [
                prediction == true_labels[doc_id]
                for doc_id, held_out, prediction, *_ in results
                if held_out
            ]
        )
        >= 0.98
    )


def test_predictions_ignore_sources_and_held_out_labels(spark, small, tmp_path):
    rows = pq.read_table(small / "documents.parquet").to_pylist()
    for row in rows:
        row |= {
            "source": None,
            "lang": (
                "xx"
                if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
                else row["lang"]
            ),
        }
    relabelled_dir = write_parquet_tables(
        tmp_path, documents=pa.Table.from_pylist(rows)
    )
    assert_same_rows(
        collect_rows(predicted_languages(spark, relabelled_dir)),
        collect_rows(predicted_languages(spark, small)),
    )


def test_splits_multilingual_text_into_spans(spark, model):
    parts = [
        ("soft", generate_text("soft", 12, 1)),
        ("hard", generate_text("hard", 40, 2)),
        ("east", "дом"),
        ("far", "日本語です"),
    ]
    text = "  " + "\n".join(part for _, part in parts)
    [(language, score, spans)] = predict_languages(spark, model, text)
    assert [
        (span["lang"], text[span["start"] : span["stop"]]) for span in spans
    ] == parts
    assert language == "hard" and score == pytest.approx(
        360 / sum(map(str.isalpha, text))
    )


def test_single_foreign_word_in_same_script_does_not_split_span(spark, model):
    [(_, score, spans)] = predict_languages(
        spark,
        model,
        f"{generate_text('hard', 9)} {generate_text('soft', 1)} {generate_text('hard', 9).upper()}",
    )
    assert [span["lang"] for span in spans] == ["hard"] and score == pytest.approx(1)


def test_texts_without_letters_are_undetermined_and_unknown_scripts_tie(spark, model):
    assert (
        predict_languages(spark, model, None, "", " \n", "12 + 3 = 😀")
        == [("und", 0, [])] * 4
    )
    assert predict_languages(spark, model, "αβγ")[0][:2] == ("east", 0.25)


def test_labels_every_edge_case_row(spark, model):
    predictions = collect_rows(
        identify_languages(create_documents_df(spark, edge_case_documents()), model)
    )
    assert_same_rows([row[:2] for row in predictions], edge_case_documents())
    for _, text, language, score, spans in predictions:
        assert (language in SYLLABLES) == any(map(str.isalpha, text or "")) == bool(
            spans
        ) and 0 <= score <= 1
        assert not spans or not text[spans[-1]["stop"] :].strip()


def test_empty_model_predicts_undetermined(spark):
    empty_model = LanguageModel.train(
        create_dataframe(spark, [], "lang string, text string")
    )
    assert predict_languages(spark, empty_model, "some words") == [("und", 0, [])]


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_path_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    words = TokenizedTexts([b"w " * length for length in rng.integers(0, 8, 4)])
    scores = rng.integers(-4, 1, (words.first[-1], 3)).astype(np.float32)
    path = language_id._viterbi(words, np.arange(len(scores)), scores, penalty=2)
    for start, stop in pairwise(words.first):
        path_scores = {
            labels: scores[range(start, stop), labels].sum()
            - 2 * sum(a != b for a, b in pairwise(labels))
            for labels in product(range(3), repeat=stop - start)
        }
        assert path_scores[tuple(path[start:stop])] == max(path_scores.values())
