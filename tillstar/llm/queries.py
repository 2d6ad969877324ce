"""Queries that run each operator on a full source table and summarize its output as counts and digests.

The digests make runs easy to compare and audit. Call the operators directly to get the underlying
texts, spans and files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract_all,
    sha2,
)

from tillstar.llm import bpe, quality_rules
from tillstar.llm.decontamination import flag_contamination
from tillstar.llm.documents import WORD_PATTERN, text_or_empty
from tillstar.llm.language_id import LanguageModel, identify_languages
from tillstar.llm.line_dedup import drop_repeated_lines
from tillstar.llm.sharding import assign_shards
from tillstar.llm.simhash import find_near_duplicate_groups
from tillstar.llm.substring_dedup import drop_repeated_passages
from tillstar.llm.url_filter import ALLOW, BLOCK, UrlClassifier, classify_urls
from tillstar.llm.warc_reader import (
    DAMAGED,
    assemble_captures,
    metadata_field,
    read_records,
)
from tillstar.llm.warc_writer import PAGE_ID_FIELD, write_archives
from tillstar.sources.locations import Location, open_location
from tillstar.workspace import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"

# Manual host and path rules that override the classifier.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_table(
    spark: SparkSession, source: Location, name: str = "documents"
) -> DataFrame:
    return open_location(spark, source).read(name)


def near_duplicates(spark: SparkSession, source: Location) -> DataFrame:
    """Every document's SimHash in hex, and the smallest id among its near duplicates and theirs."""
    groups = find_near_duplicate_groups(read_table(spark, source))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, source: Location) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a digest of its remaining text."""
    deduped = drop_repeated_lines(read_table(spark, source).select("doc_id", "text"))
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def url_verdicts(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a classifier trained on ``labelled``."""
    return classify_urls(
        pages.select("page_id", "url"), UrlClassifier.train(labelled), URL_RULES
    ).drop("url")


def deduplicated_passages(spark: SparkSession, source: Location) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a digest of its remaining words."""
    deduped = drop_repeated_passages(read_table(spark, source).select("doc_id", "text"))
    deduped = deduped.withColumn(
        "words", regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)
    )
    return deduped.select(
        "doc_id",
        (F.size("words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("words", " "), 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, source: Location) -> DataFrame:
    """Predict each document's language, with a third of the documents ``held_out`` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, source).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = LanguageModel.train(docs.filter(~col("held_out")))
    predictions = identify_languages(docs.drop("lang"), model)
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("lang_spans").alias("n_spans"),
    )


def archived_pages(
    spark: SparkSession, source: Location, output_path: str | None = None
) -> DataFrame:
    """Write pages to WARC archives in a new directory, then read them back and summarize each capture."""
    output_path = output_path or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, source, "pages"), output_path)
    records = read_records(spark, output_path)
    integrity_check = assert_true(
        col("record_type") != DAMAGED, concat("archive", lit(" is damaged."))
    )
    captures = assemble_captures(
        records.filter(integrity_check.isNull()).drop(
            "payload", "http_head", "archive", "target_uri"
        )
    )
    return captures.select(
        metadata_field(col("metadata"), PAGE_ID_FIELD).cast("long").alias("page_id"),
        coalesce("original.response.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        coalesce("original.response.payload_digest", "response.payload_digest").alias(
            "payload_digest"
        ),
        "response.record_type",
        metadata_field(col("original.metadata"), PAGE_ID_FIELD)
        .cast("long")
        .alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the quality rules."""
    metrics = quality_rules.compute_quality_metrics(
        read_table(spark, source).select("doc_id", "source", "text")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality_rules.apply_quality_rules(metrics.drop("text"))
    return results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host_failure_rate"
    )


def benchmark_leaks(spark: SparkSession, source: Location) -> DataFrame:
    """Whether every document holds a benchmark item, as it is or with other numbers, names or units."""
    docs = read_table(spark, source).select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, source, "benchmark")).drop("text")


def token_digests(
    spark: SparkSession, source: Location, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = bpe.broadcast_tokenizer(spark, tokenizer_file)
    return bpe.encode(
        read_table(spark, source).select("doc_id", "text"), tokenizer
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode("token_ids", tokenizer), 256).alias("decoded_sha256"),
    )


def shard_manifest(
    spark: SparkSession, source: Location, n_shards: int = 24
) -> DataFrame:
    """Return each document's shard, slot, size (including an 8-byte id) and text CRC-32.

    Shards are balanced by row count, so placement after adding a shard is not guaranteed and ``grown_shard`` is null.
    """
    size = octet_length(text_or_empty()).cast("long") + 8
    checksum = crc32(text_or_empty())
    docs = read_table(spark, source).select(
        "doc_id", "source", size.alias("size"), checksum.alias("text_crc32")
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assignments = assign_shards(docs, n_shards)
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )
