"""Encode and decode text with a byte-pair encoding (BPE) tokenizer.

Long texts are recursively split at the midpoint, and the chunks are encoded in separate tasks. The
results are then merged pairwise up the same tree. Splitting changes the tokens near a chunk boundary,
so a window around each boundary is re-encoded and expanded until its tokens match both sides.
"""

import os
import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    length,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from tillstar.llm.documents import document_key, text_or_empty, unwrap_rows, wrap_rows
from tillstar.llm.words import (
    TokenizedTexts,
    enumerate_counts,
    cumulative_offsets,
    slice_by_size,
    iter_text_slices,
)
from tillstar.workspace import get_shuffle_partitions

INITIAL_RADIUS = 128
# Exceeds the character length of any special token or contraction.
MIN_MATCHING_TOKENS = 24
WORD_CACHE_SIZE = 500_000
WORDS_PER_CALL = 256
BATCH_BYTES = 4 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def broadcast_tokenizer(spark: SparkSession, path: str | os.PathLike) -> Broadcast:
    """Load a tokenizer from a ``tokenizers`` JSON file and broadcast it. Its size is independent of the input data.

    Relative paths are resolved against ``TOKENIZER_DIR``, if set. All tasks on a worker share one
    instance, because the library never frees an instance's cache.
    """
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ.get("TOKENIZER_DIR", ""), path))
    )
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return spark.sparkContext.broadcast(tokenizer)


def encode(
    docs: DataFrame, tokenizer: Broadcast, piece_length: int = 32_768
) -> DataFrame:
    """Add ``token_ids`` for each ``text`` in ``docs``, without extra special tokens, padding or truncation.

    Texts longer than ``piece_length`` code points are encoded in chunks, which does not affect the
    result. Null or empty text produces no tokens. Each row is encoded from its own text regardless of
    ``doc_id``, and duplicate rows are preserved. Empty input produces empty output. An existing
    ``token_ids`` column is overwritten; other columns pass through.

    Token IDs and decoded texts are each larger than the input texts, and a task holds several copies of
    a batch of all three. A low Arrow batch size limit is therefore set on the session, unless it has one.
    """
    conf = docs.sparkSession.conf
    batch_limit_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    conf.set(batch_limit_key, conf.get(batch_limit_key, str(BATCH_BYTES)))

    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer.value)
        for batch in batches:
            yield from (
                encoder.encode_many(texts) for _, texts in iter_text_slices(batch)
            )
            pa.default_memory_pool().release_unused()

    @arrow_udf("array<int>")
    def merge_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer.value)
        for chunks in (row.values for batch in batches for row in batch):
            ids = [chunk.values.to_numpy() for chunk in chunks.field("token_ids")]
            yield pa.array(
                [encoder.concatenate(chunks.field("text").to_pylist(), ids)],
                _TOKEN_IDS_TYPE,
            )

    is_long = length(text_or_empty()) > piece_length
    long_texts = docs.filter(is_long).select(document_key(), "text")
    schema = f"document {long_texts.schema[0].dataType.simpleString()}, piece long, text string"
    chunks = long_texts.mapInArrow(
        partial(_split_batches, piece_length=piece_length), schema
    )
    chunks = chunks.repartition(
        get_shuffle_partitions(docs.sparkSession), "document", "piece"
    ).distinct()
    chunks = chunks.withColumn("token_ids", encode_texts("text"))
    grouped = chunks.groupBy("document").agg(
        collect_list(struct("piece", "text", "token_ids")).alias("pieces")
    )
    merged = grouped.select(
        "document", merge_chunks(sort_array("pieces")).alias("token_ids")
    )

    long_docs = (
        wrap_rows(docs.filter(is_long), document_key())
        .join(merged.hint("merge"), "document")
        .drop("document")
    )
    short_docs = wrap_rows(
        docs.filter(~is_long), encode_texts("text").alias("token_ids")
    )
    return unwrap_rows(short_docs.unionByName(long_docs), token_ids=col("token_ids"))


def decode(token_ids: Column | str, tokenizer: Broadcast) -> Column:
    """Decode an array of token IDs, keeping special tokens. Null input returns null, and unknown IDs are skipped."""

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_tokenizer = tokenizer.value
        vocab = pa.array(
            map(local_tokenizer.id_to_token, range(local_tokenizer.get_vocab_size())),
            pa.string(),
        )
        for batch in batches:
            for row_slice in slice_by_size(
                batch.value_lengths().fill_null(0).to_numpy()
            ):
                yield _decode(batch[row_slice], local_tokenizer, vocab)
            pa.default_memory_pool().release_unused()

    return decode_ids(token_ids)


class Encoder:
    """Encodes texts within a single Spark task.

    If the tokenizer uses an end-of-word suffix and drops whitespace, words can be encoded independently.
    Each distinct word is then encoded once, and the first ``WORD_CACHE_SIZE`` are cached for later texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._library = tokenizer
        has_end_of_word_suffix = bool(
            getattr(self._library.model, "end_of_word_suffix", None)
        )
        self._word_by_word = has_end_of_word_suffix and not len(self.encode_one(" \n"))
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode_many(self, texts: list[bytes]) -> pa.Array:
        if not self._word_by_word:
            return pa.array(
                [self.encode_one(text.decode(errors="replace")) for text in texts],
                _TOKEN_IDS_TYPE,
            )
        words = TokenizedTexts(texts)
        indices, distinct_words = words.vocabulary()
        ids = self._ids_of_words(distinct_words).take(indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.first), ids.values)

    def concatenate(
        self, texts: Sequence[str], ids: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Merge the token IDs of consecutive chunks into the token IDs of the full text."""
        if len(texts) == 1:
            return ids[0]
        left = slice(len(texts) // 2)
        right = slice(len(texts) // 2, None)
        left_ids = self.concatenate(texts[left], ids[left])
        right_ids = self.concatenate(texts[right], ids[right])
        return self._join(
            "".join(texts[left]), left_ids, "".join(texts[right]), right_ids
        )

    def _join(
        self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray
    ) -> np.ndarray:
        radius = INITIAL_RADIUS
        while True:
            tail, head = left[-radius:], right[:radius]
            window = self.encode_one(tail + head)
            left_splice = (
                (0, 0)
                if tail == left
                else self._handover(left_ids, self.encode_one(tail), window, tail)
            )
            reversed_args = (
                right_ids[::-1],
                self.encode_one(head)[::-1],
                window[::-1],
                head[::-1],
            )
            right_splice = (0, 0) if head == right else self._handover(*reversed_args)
            if (
                left_splice
                and right_splice
                and left_splice[1] + right_splice[1] <= len(window)
            ):
                middle = window[left_splice[1] : len(window) - right_splice[1]]
                return np.concatenate(
                    [
                        left_ids[: left_splice[0]],
                        middle,
                        right_ids[len(right_ids) - right_splice[0] :],
                    ]
                )
            radius *= 2

    @staticmethod
    def _handover(
        side: np.ndarray, overlap: np.ndarray, window: np.ndarray, overlap_text: str
    ) -> tuple[int, int] | None:
        """Return the token offsets in ``side`` and ``window`` of a splice point preceded by matching tokens, or None.

        ``overlap`` is their shared text encoded on its own. It starts where the window starts and ends
        where the side ends, so it aligns the two. Unicode normalization can reorder a whole run of
        combining marks, so a window whose outer half contains only marks is rejected.
        """
        min_length = min(len(overlap), len(window))
        prefix_length = int(
            np.append(overlap[:min_length] != window[:min_length], True).argmax()
        )
        if prefix_length < MIN_MATCHING_TOKENS:
            return None
        suffix = overlap[prefix_length - MIN_MATCHING_TOKENS :]
        only_marks = all(
            unicodedata.category(char)[0] == "M"
            for char in overlap_text[: len(overlap_text) // 2]
        )
        if only_marks or not np.array_equal(side[-len(suffix) :], suffix):
            return None
        return len(side) - len(overlap) + prefix_length, prefix_length

    def _ids_of_words(self, distinct_words: pa.Array) -> pa.Array:
        cache_matches = (
            pc.index_in(self._known_words, value_set=distinct_words)
            .fill_null(-1)
            .to_numpy()
        )
        indices = np.full(len(distinct_words), -1)
        indices[cache_matches[cache_matches >= 0]] = np.flatnonzero(cache_matches >= 0)
        cache_misses = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(cache_matches) + np.arange(len(cache_misses))

        new_words = [word.decode(errors="replace") for word in cache_misses.to_pylist()]
        batches = [
            new_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(new_words), WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays([self._known_ids, *map(self._encode_words, batches)])
        self._known_words = pa.concat_arrays([self._known_words, cache_misses])[
            :WORD_CACHE_SIZE
        ]
        self._known_ids = ids[:WORD_CACHE_SIZE]
        return ids.take(indices)

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode space-terminated words in one tokenizer call, at half the cost of one call per word."""
        encoding = self._library.encode("".join(words), add_special_tokens=False)
        offsets = np.searchsorted(
            [start for start, _ in encoding.offsets],
            cumulative_offsets(list(map(len, words))),
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.array(encoding.ids, pa.int32())
        )


def bisect_text(text: str, piece_length: int) -> list[str]:
    """Recursively split the text in half until no chunk is longer than ``piece_length``."""
    if len(text) <= piece_length:
        return [text]
    return bisect_text(text[: len(text) // 2], piece_length) + bisect_text(
        text[len(text) // 2 :], piece_length
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], piece_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            chunks = pa.array(
                [
                    bisect_text(text.decode(errors="replace"), piece_length)
                    for text in texts
                ]
            )
            row_indices, chunk_indices = enumerate_counts(
                chunks.value_lengths().to_numpy()
            )
            document_keys = batch["document"][row_slice].take(row_indices)
            yield pa.record_batch(
                {
                    "document": document_keys,
                    "piece": chunk_indices,
                    "text": chunks.values,
                }
            )


def _decode(ids: pa.Array, tokenizer: Tokenizer, vocab: pa.Array) -> pa.Array:
    """Decode a batch of token IDs. Without a decoder, tokens are joined with spaces, avoiding a call per row."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    in_vocab = (flat_ids >= 0) & (flat_ids < len(vocab))
    offsets = cumulative_offsets(in_vocab)[
        cumulative_offsets(ids.value_lengths().fill_null(0).to_numpy())
    ].astype(np.int32)
    if tokenizer.decoder is None:
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, vocab.take(flat_ids[in_vocab])), " "
        )
    else:
        rows = np.split(flat_ids[in_vocab], offsets[1:-1])
        texts = pa.array(
            [tokenizer.decode(row.tolist(), skip_special_tokens=False) for row in rows]
        )
    return pc.if_else(ids.is_valid(), texts, None)
