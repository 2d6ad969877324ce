"""From raw documents to token ids: drop junk, repeated lines, near duplicates and benchmark leaks, then encode.

Every stage is a function of a session, the documents that the stage before kept, and the folder of
tables. All but the last return the columns that they were given, whatever their names; the last
replaces any that have the names of its own. Nulls, ties and repeated rows are treated as each
operator describes, texts of any length count whole, and no documents give no rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size

from tillstar.llm import bpe, quality_rules
from tillstar.llm.decontamination import flag_contamination
from tillstar.llm.documents import unwrap_rows, wrap_rows
from tillstar.llm.line_dedup import drop_repeated_lines
from tillstar.llm.queries import TOKENIZER_FILE, read_table
from tillstar.llm.simhash import drop_near_duplicates
from tillstar.workspace import (
    materialize_with_cleanup,
    drop_materialized,
    without_leftover_shuffles,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short or repetitive documents, and all documents from low-quality sources."""
    evaluated_df = quality_rules.apply_quality_rules(
        quality_rules.compute_quality_metrics(_wrap_documents(docs, "source"))
    )
    return _unwrap_documents(evaluated_df.filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute ``n_chars``. No document is dropped."""
    deduplicated_df = _unwrap_documents(drop_repeated_lines(_wrap_documents(docs)))
    return (
        deduplicated_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated_df
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster. All empty texts form one cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    flagged_df = flag_contamination(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_documents(flagged_df.filter(~col("contaminated")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count and the SHA-256 digest of the decoded text."""
    tokenizer = bpe.broadcast_tokenizer(spark, TOKENIZER_FILE)
    decoded_digest = sha2(bpe.decode("token_ids", tokenizer), 256)
    encoded_df = bpe.encode(docs, tokenizer).drop("text")
    return encoded_df.withColumns(
        {"n_tokens": size("token_ids").cast("long"), "decoded_sha256": decoded_digest}
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each output is kept as Parquet until the next is materialized."""
    docs = read_table(spark, sf_dir)
    materialized_dfs = []
    for _, stage in STAGES:
        with without_leftover_shuffles(spark):
            docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        drop_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def _wrap_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns and nest the rest in a struct to avoid collisions with its output."""
    wrapped_df = wrap_rows(docs, "doc_id", "text", *columns)
    return wrapped_df.withColumn("row", col("row").withField("text", lit("")))


def _unwrap_documents(wrapped_df: DataFrame) -> DataFrame:
    return unwrap_rows(wrapped_df, text=col("text"))
