"""Span-level language identification.

Each word's script determines its candidate languages, which are scored using character n-grams.
The Viterbi algorithm then finds the best label sequence across all words, applying a penalty for
each language switch.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, lit, struct

from tillstar.llm.documents import unwrap_rows, wrap_rows
from tillstar.llm.words import (
    SPACE,
    TokenizedTexts,
    apply_text_udf,
    find_run_starts,
    cumulative_offsets,
    iter_text_slices,
)

UNDETERMINED = "und"

# Unicode ranges by script. Letters outside these ranges share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
SCRIPTS = len(SCRIPT_RANGES) + 1

NGRAM_BITS = 16
NGRAM_BUCKETS = 1 << NGRAM_BITS
MAX_NGRAM_LENGTH = 4
SMOOTHING = 0.1
# Minimum fraction of a language's training words needed to associate it with a script.
MIN_SCRIPT_SHARE = 0.01
# Caps how much a single word, such as a name or loanword, can penalize a candidate language.
MAX_WORD_EVIDENCE = 5.0
EXCLUDED_SCORE = -1000.0
# The model is collected to the driver and broadcast, at 256 KB per language.
MAX_LANGUAGES = 256
SCORES_PER_SLICE = 24 << 20

_PREDICTION_FIELDS = ["lang_pred", "score", "spans"]
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, spans: array<struct<start: int, stop: int, lang: string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram bucket log-probabilities and supported scripts."""

    languages: list[str]
    gram_scores: np.ndarray
    written_in: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame) -> "LanguageModel":
        """Train on n-gram and script counts from ``text`` with a non-null ``lang``. Rows are not deduplicated."""
        labelled = docs.select("lang", "text").filter(isnotnull("lang"))
        if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
        partial_counts = labelled.mapInArrow(
            _count_features, "lang string, feature long, n double"
        )
        totals = (
            partial_counts.groupBy("lang", "feature")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        languages, lang_ids = np.unique(totals["lang"].to_numpy(), return_inverse=True)
        counts = np.zeros((len(languages), NGRAM_BUCKETS + SCRIPTS))
        counts[lang_ids, totals["feature"].to_numpy()] = totals["n"].to_numpy()
        ngram_counts = counts[:, :NGRAM_BUCKETS] + SMOOTHING
        script_counts = counts[:, NGRAM_BUCKETS:]
        return cls(
            languages.tolist(),
            np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)).astype(
                np.float32
            ),
            script_counts
            >= MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to ``docs``, based only on ``text``.

    Each span has a ``lang`` and covers the code point range ``[start, stop)``. ``lang_pred`` is the
    language whose spans contain the most letters, with ties broken alphabetically. ``score`` is that
    language's fraction of the letters multiplied by its probability over those spans.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the
    model has no languages. Words in a script unknown to the model do not exclude any language.
    Rows are labelled independently and without truncation. Duplicate rows are preserved, and empty input
    returns no rows. Other columns pass through, unless an added column of the same name replaces them.
    """
    # Broadcast plain arrays so that executors do not have to import the model class.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.gram_scores, model.written_in)
    )
    predictions = apply_text_udf(
        lambda texts: _predict_languages(
            TokenizedTexts(texts), LanguageModel(*broadcast_model.value), switch_penalty
        ),
        _PREDICTION_SCHEMA,
        SCORES_PER_SLICE // max(4, len(model.languages)),
    )
    if not model.languages:
        predictions = struct(lit(UNDETERMINED), lit(0.0), array()).cast(
            _PREDICTION_SCHEMA
        )
    labelled = wrap_rows(docs, predictions.alias("labels"))
    labels = col("labels")
    return unwrap_rows(
        labelled,
        lang_pred=labels["lang_pred"],
        score=labels["score"],
        lang_spans=labels["spans"],
    )


class _WordCharacters:
    """Lowercased characters of a vocabulary, with each word's letter count (``letters``) and dominant ``script``."""

    def __init__(self, vocab: pa.Array):
        vocab_text = (
            b"".join([b" ", *vocab.to_pylist()]).decode(errors="replace").lower()
        )
        code_points = np.frombuffer(vocab_text.encode("utf-32-le"), "<u4")
        self._word = np.cumsum(code_points == SPACE) - 1

        charset = np.flatnonzero(np.bincount(code_points))
        categories = np.zeros(charset[-1] + 1, "S1")
        scripts = np.full(charset[-1] + 1, SCRIPTS - 1)
        categories[charset] = [
            unicodedata.category(chr(code_point))[0] for code_point in charset
        ]
        for script_id, ranges in enumerate(SCRIPT_RANGES.values()):
            for low, high in ranges:
                scripts[low : high + 1] = script_id
        self._symbols = np.where(
            np.isin(categories, [b"L", b"M"])[code_points], code_points, 0
        )

        letter_idx = np.flatnonzero((categories == b"L")[code_points])
        counts = np.bincount(
            self._word[letter_idx] * SCRIPTS + scripts[code_points[letter_idx]],
            minlength=len(vocab) * SCRIPTS,
        )
        self.letters = counts.reshape(-1, SCRIPTS).sum(axis=1)
        self.script = counts.reshape(-1, SCRIPTS).argmax(axis=1)

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word ids and hash buckets for each n-gram length. Non-letters are allowed only at either end."""
        hashes = np.zeros(len(self._symbols), np.uint32)
        is_contiguous = np.ones(len(hashes), bool)
        has_letters = np.zeros(len(hashes), bool)
        for offset in range(MAX_NGRAM_LENGTH):
            last_chars = self._symbols[offset:]
            hashes = (hashes[: len(last_chars)] + last_chars + 1) * np.uint32(
                0x9E3779B1
            )
            is_contiguous = is_contiguous[: len(last_chars)]
            has_letters = has_letters[: len(last_chars)] | (last_chars != 0)
            starts = np.flatnonzero(is_contiguous & has_letters)
            yield self._word[starts], (hashes[starts] >> (32 - NGRAM_BITS)).astype(
                np.intp
            )
            if offset:
                is_contiguous = is_contiguous & (last_chars != 0)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count one partition's features per language: n-grams by bucket, followed by words by script."""
    counts = defaultdict(lambda: np.zeros(NGRAM_BUCKETS + SCRIPTS))
    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        for lang_id, language in enumerate(labels.dictionary.to_pylist()):
            for _, texts in iter_text_slices(
                batch["text"].filter(labels.indices.to_numpy() == lang_id), 4 << 20
            ):
                word_ids, vocab = TokenizedTexts(texts).vocabulary()
                word_chars = _WordCharacters(vocab)
                word_counts = np.bincount(word_ids)
                for ngram_word_ids, buckets in word_chars.grams():
                    counts[language][:NGRAM_BUCKETS] += np.bincount(
                        buckets, word_counts[ngram_word_ids], NGRAM_BUCKETS
                    )
                script_weights = word_counts * (word_chars.letters > 0)
                counts[language][NGRAM_BUCKETS:] += np.bincount(
                    word_chars.script, script_weights, SCRIPTS
                )
    for language, totals in counts.items():
        features = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(features)),
                "feature": features,
                "n": totals[features],
            }
        )


def _score_words(word_chars: _WordCharacters, model: LanguageModel) -> np.ndarray:
    """Return a word-by-language matrix of scores relative to each word's best candidate language."""
    scores = np.zeros((len(model.languages), len(word_chars.letters)), np.float32)
    for word_ids, buckets in word_chars.grams():
        for lang_id, gram_scores in enumerate(model.gram_scores):
            scores[lang_id] += (
                np.bincount(word_ids, gram_scores[buckets], len(word_chars.letters))
                / MAX_NGRAM_LENGTH
            )
    is_candidate = model.written_in[:, word_chars.script]
    is_informative = is_candidate.any(axis=0) & (word_chars.letters > 0)
    relative_scores = np.maximum(
        scores - scores.max(axis=0, where=is_candidate, initial=-np.inf),
        -MAX_WORD_EVIDENCE,
    )
    return np.where(
        is_informative, np.where(is_candidate, relative_scores, EXCLUDED_SCORE), 0
    ).T.copy()


def _viterbi(
    words: TokenizedTexts, word_ids: np.ndarray, scores: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's language id on its text's best path. Vectorized across texts, sorted longest first.

    A language switch always branches from the current best path, so backtracking needs only two values
    per word: the best path's language and the position where that language's span started.
    """
    order = np.argsort(-words.counts)
    starts = words.first[order]
    active_counts = np.searchsorted(
        -words.counts[order], -np.arange(words.counts.max())
    )
    row_offsets = np.arange(len(starts)) * scores.shape[1]
    path_scores = np.zeros((len(starts), scores.shape[1]), np.float32)
    span_starts = np.repeat(starts[:, None], scores.shape[1], axis=1)
    best_langs, backpointers = np.empty((2, len(word_ids)), np.intp)
    for step, n_active in enumerate(active_counts.tolist()):
        positions = starts[:n_active] + step
        path_scores = path_scores[:n_active]
        span_starts = span_starts[:n_active]
        np.copyto(span_starts, positions[:, None], where=path_scores < -penalty)
        path_scores = np.maximum(path_scores, -penalty) + scores.take(
            word_ids[positions], axis=0
        )
        best_langs[positions] = best = path_scores.argmax(axis=1)
        flat_idx = row_offsets[:n_active] + best
        backpointers[positions] = span_starts.take(flat_idx)
        path_scores -= path_scores.take(flat_idx)[:, None]

    is_span_end = np.zeros(len(word_ids), bool)
    starts, stops = words.first[:-1], words.first[1:]
    while (unfinished := stops > starts).any():
        starts = starts[unfinished]
        span_ends = stops[unfinished] - 1
        is_span_end[span_ends] = True
        stops = backpointers[span_ends]
    return np.repeat(
        best_langs[is_span_end], np.diff(np.flatnonzero(is_span_end), prepend=-1)
    )


def _predict_languages(
    words: TokenizedTexts, model: LanguageModel, penalty: float
) -> pa.Array:
    word_ids, vocab = words.vocabulary()
    word_chars = _WordCharacters(vocab)
    scores = _score_words(word_chars, model)
    lang_ids = _viterbi(words, word_ids, scores, penalty)

    n_texts = len(words.counts)
    n_langs = len(model.languages)
    text_ids = np.repeat(np.arange(n_texts), words.counts)
    n_letters = np.bincount(
        text_ids * n_langs + lang_ids, word_chars.letters[word_ids], n_texts * n_langs
    ).reshape(n_texts, n_langs)
    top_lang = n_letters.argmax(axis=1)
    has_letters = n_letters.any(axis=1)
    is_top_lang = lang_ids == top_lang[text_ids]
    logits = np.stack(
        [
            np.bincount(text_ids, column[word_ids] * is_top_lang, n_texts)
            for column in scores.T
        ],
        axis=1,
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    score = (
        odds[np.arange(n_texts), top_lang]
        / odds.sum(axis=1)
        * n_letters.max(axis=1)
        / np.maximum(n_letters.sum(axis=1), 1)
    )

    labels = pa.array([*model.languages, UNDETERMINED])
    spans = _build_spans(words, text_ids, lang_ids, has_letters, labels)
    return pa.StructArray.from_arrays(
        [labels.take(np.where(has_letters, top_lang, n_langs)), score, spans],
        _PREDICTION_FIELDS,
    )


def _build_spans(
    words: TokenizedTexts,
    text_ids: np.ndarray,
    lang_ids: np.ndarray,
    has_letters: np.ndarray,
    labels: pa.Array,
) -> pa.Array:
    first = find_run_starts(text_ids, lang_ids)
    last = first + np.diff(first, append=len(text_ids)) - 1
    first, last = (
        first[has_letters[text_ids[first]]],
        last[has_letters[text_ids[first]]],
    )
    text_start, start, stop = words.characters_before(
        words.text_starts[text_ids[first]], words.starts[first], words.ends[last]
    )
    columns = [
        (start - text_start).astype(np.int32),
        (stop - text_start).astype(np.int32),
        labels.take(lang_ids[first]),
    ]
    offsets = cumulative_offsets(
        np.bincount(text_ids[first], minlength=len(has_letters))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["start", "stop", "lang"])
    )
