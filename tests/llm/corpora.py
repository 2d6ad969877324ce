"""Helpers for building small test corpora. All texts, including the low-quality and garbled ones, are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import create_dataframe

Document = tuple[int | None, str | None]


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate lowercase nonsense words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    digits_to_letters = str.maketrans("0123456789", "aeioubdgkp")
    return " ".join(
        f"z{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return documents covering null, blank and long texts, unusual characters, duplicate rows and duplicate or null IDs."""
    shared_text = random_text(-1, 70)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Zwölf ÄPFEL\N{NO-BREAK SPACE}und\x1f\x85İ \0 😀\N{LINE SEPARATOR}漢字 e\N{COMBINING ACUTE ACCENT}\r\n",
        "again " * 3000,
        "x" * 70_000,
        "\n".join(random_text(1000 + line, 40) for line in range(1000)),
        shared_text,
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 20, f"{shared_text}\n{random_text(-2, 20)}")
    same_id_rows = [
        (first_id + 21, random_text(-3, 60)),
        (first_id + 21, f"{random_text(-3, 60)}\n{shared_text}"),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, shared_text),
        (None, random_text(-4, 60)),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: list[Document]) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, internal columns and one that needs quoting, if absent. Each value is its column's name."""
    internal_names = [
        "row",
        "document",
        "lines",
        "spans",
        "values",
        "host",
        "counts",
        "rank",
        "features",
        "odd.`name`",
    ]
    return df.select(
        "*",
        *[
            lit(name).alias(name)
            for name in {*internal_names, *names} - set(df.columns)
        ],
    )


def write_parquet_tables(table_dir: Path, **tables: pa.Table) -> Path:
    table_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, table_dir / f"{name}.parquet")
    return table_dir


def read_columns(
    table_dir: Path,
    table: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            table_dir / f"{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
