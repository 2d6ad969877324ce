"""Exact substring deduplication: remove long passages seen in an earlier document, using super-k-mer partitioning.

A window's minimiser is the smallest hash of the word n-grams it contains. Identical windows share a
minimiser, as do most adjacent windows. Adjacent windows with the same minimiser are packed into one
string, a super-k-mer, so each word is shuffled about three times instead of once per window. Within
each minimiser bucket, windows are sorted by their words to find exact matches.

Buckets are range-partitioned by minimiser and document to handle skew: a passage shared by a third of
the corpus is spread over many tasks. Each chunk of a bucket is deduplicated locally and forwards only
its first occurrences to a second pass, where every window is its own bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    get,
    isnotnull,
    isnull,
    lit,
    ltrim,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)
from xxhash import xxh64_intdigest

from tillstar.llm.documents import (
    WHITESPACE,
    WORD_PATTERN,
    document_key,
    unwrap_rows,
    join_document_results,
)
from tillstar.llm.words import (
    TokenizedTexts,
    find_run_starts,
    slice_by_size,
    iter_text_slices,
)
from tillstar.workspace import (
    materialize,
    get_shuffle_partitions,
    without_leftover_shuffles,
)

# Cap the windows per super-k-mer, since repetitive text can keep the same minimiser indefinitely.
MAX_WINDOWS_PER_STRING = 1024

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RUN_SCHEMA = "doc_id long, text_hash long, position int, windows int"


def drop_repeated_passages(
    docs: DataFrame, window: int = 50, minimiser: int = 8
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from ``text``, adding ``removed_spans`` and ``n_removed``.

    Each word is removed with its leading whitespace, which preserves the layout of the remaining text.
    Null text and text shorter than a window are unchanged. All rows are returned, including duplicates,
    and empty input returns no rows. Text is never truncated. Other columns pass through unless their
    names collide with the added columns.
    """
    text, spans = col("row.text"), col("spans")
    tokens = regexp_extract_all(text, lit(f"\\G[{WHITESPACE}]*+{WORD_PATTERN}+"), 0)
    with_spans = join_document_results(
        docs, find_duplicate_spans(docs, window, minimiser)
    )
    with_spans = with_spans.withColumn("pieces", when(spans.isNotNull(), tokens))
    retained_segments = zip_with(
        array_prepend(spans["stop"], 0),
        array_append(spans["start"], size("pieces")),
        lambda start, stop: array_join(F.slice("pieces", start + 1, stop - start), ""),
    )
    num_removed = aggregate(
        spans, lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return unwrap_rows(
        with_spans,
        text=when(spans.isNull(), text).otherwise(
            ltrim(array_join(retained_segments, ""), lit(WHITESPACE))
        ),
        removed_spans=coalesce(spans, array()),
        n_removed=zeroifnull(num_removed).cast("long"),
    )


def find_duplicate_spans(
    docs: DataFrame, window: int = 50, minimiser: int = 8
) -> DataFrame:
    """Return ``spans`` for each ``document`` that shares ``window`` consecutive words with a smaller ``doc_id``.

    Spans are sorted, disjoint, half-open ranges of zero-based word offsets from ``start`` to ``stop``.
    Repeats within a single text are ignored. Rows with the same ``doc_id`` are not deduplicated against
    each other, and rows with a null id are excluded from matching. ``minimiser`` is the minimiser
    length in words; it only affects performance.
    """
    texts = docs.filter(isnotnull("doc_id")).select(document_key(), "text")
    super_kmers = _build_super_kmers(
        texts.select("document.*", lit(0).alias("position"), "text"), window, minimiser
    )
    buckets = super_kmers.repartitionByRange(
        get_shuffle_partitions(docs.sparkSession), "minimiser", "doc_id"
    )
    buckets = buckets.sortWithinPartitions("minimiser", "doc_id")
    with without_leftover_shuffles(docs.sparkSession):
        runs = materialize(
            buckets.mapInArrow(
                partial(_find_duplicate_runs, window=window),
                f"{_RUN_SCHEMA}, text binary",
            )
        )

    # Each window reaches the second pass from at most one document per chunk of its bucket.
    unresolved = _build_super_kmers(runs.filter(isnotnull("text")), window, window)
    min_doc_id = F.min("doc_id").over(Window.partitionBy("minimiser", "packed"))
    cross_chunk_dups = unresolved.withColumn("first_holder", min_doc_id).filter(
        col("doc_id") > col("first_holder")
    )

    duplicates = runs.filter(isnull("text")).unionByName(
        cross_chunk_dups, allowMissingColumns=True
    )
    span = struct(
        col("position").alias("start"),
        (col("position") + col("windows") + window - 1).alias("stop"),
    )
    doc_spans = duplicates.groupBy(struct("doc_id", "text_hash").alias("document"))
    doc_spans = doc_spans.agg(sort_array(collect_list(span)).alias("spans"))
    return doc_spans.withColumn("spans", _merge_spans(col("spans")))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and stops must be in ascending order."""
    first = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["stop"])
    )
    last = F.filter(
        spans,
        lambda span, i: coalesce(get(spans, i + 1)["start"] > span["stop"], lit(True)),
    )
    return zip_with(
        first,
        last,
        lambda first_span, last_span: first_span.withField("stop", last_span["stop"]),
    )


def _build_super_kmers(passages: DataFrame, window: int, minimiser: int) -> DataFrame:
    """Split passages into ``packed`` super-k-mers. ``position`` is the word offset of ``text`` in its document."""
    pack = partial(_pack_super_kmers, window=window, minimiser=min(minimiser, window))
    passages = passages.select("doc_id", "text_hash", "position", "text")
    return passages.mapInArrow(pack, f"{_RUN_SCHEMA}, minimiser long, packed binary")


def _pack_super_kmers(
    batches: Iterator[pa.RecordBatch], window: int, minimiser: int
) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=1).compress
    max_windows = MAX_WINDOWS_PER_STRING if minimiser < window else 1
    for batch in batches:
        for chunk, texts in iter_text_slices(batch["text"]):
            tokens = TokenizedTexts(texts)
            text_idx, starts = tokens.windows(window)
            if len(starts):
                minimisers = _compute_minimisers(tokens, window, minimiser)[starts]
                run_starts = find_run_starts(
                    text_idx,
                    minimisers,
                    (starts - tokens.first[text_idx]) // max_windows,
                )
                run_lengths = np.diff(run_starts, append=len(starts))
                super_kmers = tokens.passages(
                    starts[run_starts], starts[run_starts] + run_lengths + window - 1
                )
                packed = pa.array(list(map(compress, super_kmers)), pa.binary())
                runs = _build_run_columns(
                    batch[chunk],
                    tokens,
                    text_idx[run_starts],
                    starts[run_starts],
                    run_lengths,
                )
                yield pa.record_batch(
                    runs | {"minimiser": minimisers[run_starts], "packed": packed}
                )


def _compute_minimisers(
    tokens: TokenizedTexts, window: int, minimiser: int
) -> np.ndarray:
    """Compute the minimiser of the window starting at each word."""
    token_ids, vocab = tokens.vocabulary()
    hashes = np.fromiter(
        map(xxh64_intdigest, vocab.to_pylist()), np.uint64, len(vocab)
    )[token_ids]
    min_hashes = np.zeros(len(hashes) - minimiser + 1, np.uint64)
    for offset in range(minimiser):
        min_hashes = (
            min_hashes ^ (min_hashes >> 29) ^ hashes[offset : offset + len(min_hashes)]
        ) * _HASH_MULTIPLIER
    covered = 1
    ngrams_per_window = window - minimiser + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes.view(np.int64)


def _build_run_columns(
    batch: pa.RecordBatch,
    tokens: TokenizedTexts,
    text_idx: np.ndarray,
    starts: np.ndarray,
    run_lengths: np.ndarray,
) -> dict:
    """Build the columns that locate each run of windows: document key, starting word offset and window count."""
    return {
        "doc_id": batch["doc_id"].take(text_idx),
        "text_hash": batch["text_hash"].take(text_idx),
        "position": (
            batch["position"].to_numpy()[text_idx] + starts - tokens.first[text_idx]
        ).astype(np.int32),
        "windows": run_lengths.astype(np.int32),
    }


def _find_duplicate_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows, plus unresolved runs (with ``text``) that may occur earlier in another chunk."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        minimisers = batch["minimiser"].to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        bucket_starts = find_run_starts(minimisers)
        bucket_sizes = np.diff(bucket_starts, append=len(batch))
        has_multiple_docs = np.repeat(
            doc_ids[bucket_starts] != doc_ids[bucket_starts + bucket_sizes - 1],
            bucket_sizes,
        )
        candidates = batch.filter(has_multiple_docs | _is_boundary_bucket(minimisers))
        super_kmers = list(map(decompress, candidates["packed"].to_pylist()))
        for chunk in slice_by_size([len(super_kmer) for super_kmer in super_kmers]):
            yield from _find_duplicates_in_chunk(
                candidates[chunk], TokenizedTexts(super_kmers[chunk]), window
            )


def _is_boundary_bucket(minimisers: np.ndarray) -> np.ndarray:
    """Flag rows in the first or last bucket. In sorted input, only these buckets can extend into another chunk."""
    return (minimisers == minimisers[0]) | (minimisers == minimisers[-1])


def _find_duplicates_in_chunk(
    batch: pa.RecordBatch, tokens: TokenizedTexts, window: int
) -> Iterator[pa.RecordBatch]:
    text_idx, starts = tokens.windows(window)
    ranks = tokens.window_ranks(window)[starts]
    doc_ids = batch["doc_id"].to_numpy()[text_idx]
    min_doc_ids = np.full(ranks.max() + 1, doc_ids.max())
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    is_dup = doc_ids > min_doc_ids[ranks]

    run_starts = find_run_starts(text_idx, is_dup)
    text_idx, starts, is_dup, run_lengths = (
        text_idx[run_starts],
        starts[run_starts],
        is_dup[run_starts],
        np.diff(run_starts, append=len(text_idx)),
    )
    runs = pa.record_batch(
        _build_run_columns(batch, tokens, text_idx, starts, run_lengths)
    )
    yield runs.filter(is_dup).append_column("text", pa.nulls(is_dup.sum(), pa.binary()))
    is_unresolved = (
        ~is_dup & _is_boundary_bucket(batch["minimiser"].to_numpy())[text_idx]
    )
    passages = tokens.passages(
        starts[is_unresolved], (starts + run_lengths + window - 1)[is_unresolved]
    )
    yield runs.filter(is_unresolved).append_column(
        "text", pa.array(list(passages), pa.binary())
    )
