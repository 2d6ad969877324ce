"""Parse product records from delivered CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from tillstar.cleaning.rules import SENTINELS
from tillstar.functions.numbers import parse_integer
from tillstar.operators.rows import nullify_sentinels
from tillstar.schemas import LANDED_SCHEMAS
from tillstar.sources.deliveries import file_metadata_columns
from tillstar.sources.locations import Location, read_input

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]+|"")*+")?+(?:[^,\r\n]+|\r(?!\n))*+'
_CSV_RECORD_PATTERN = (
    rf"(?!\r?\n|\z)({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, header first, skipping blank lines and preserving quoted line breaks."""
    return regexp_extract_all(text, lit(_CSV_RECORD_PATTERN))


def parse_product_files(files: DataFrame) -> DataFrame:
    """Parse each ``file_text`` into one raw row per record, with its ``position``, file ID and delivery time.

    The first record is the header. A record needs one field per declared column, starting with its
    row index; malformed records are skipped. Missing-value sentinels become null. Fields are split
    by regex because ``from_csv`` takes a single record and corrupts some values, such as ``#``.
    """
    index_column, *data_columns = LANDED_SCHEMAS["legacy_products"].names
    records_df = files.select(
        "file_id",
        "delivered_at",
        posexplode(split_csv_records(col("file_text"))).alias("position", "record"),
    ).filter(col("position") > 0)
    # The explode blocks predicate pushdown, which would otherwise split the record once per column.
    split_df = records_df.withColumn("values", explode(array(_fields(col("record")))))
    products_df = split_df.filter(size("values") == 1 + len(data_columns)).select(
        "file_id",
        "delivered_at",
        "position",
        parse_integer(get("values", 0)).alias(index_column),
        *[
            get("values", field_index).alias(name)
            for field_index, name in enumerate(data_columns, 1)
        ],
    )
    return nullify_sentinels(
        products_df.filter(isnotnull(index_column)), SENTINELS["legacy_products"]
    )


def _fields(record: Column) -> Column:
    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_CSV_FIELD_PATTERN})")
    )
    return when(record.contains('"'), transform(fields, _unquote_field)).otherwise(
        split(record, ",")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def read_csv(spark: SparkSession, source: Location) -> DataFrame:
    """Read the records of all delivered product files. Redelivered files are not deduplicated."""
    return parse_product_files(read_input(spark, source, "product_files")).drop(
        "position"
    )


def read_product_exports(
    spark: SparkSession, path: str, line_breaks_in_fields: bool = True
) -> DataFrame:
    """Read CSVs at a path or glob by the rules of ``parse_product_files``, without loading whole files into memory.

    If no field contains a line break, pass ``line_breaks_in_fields=False`` so Spark can split large files across tasks.
    """
    index_column, *data_columns = LANDED_SCHEMAS["legacy_products"].names
    # Disable column pruning so that the parser can detect records with the wrong number of fields.
    records_df = spark.read.option("columnPruning", False).csv(
        path,
        schema=", ".join(
            f"{name} string" for name in [index_column, *data_columns, "misshapen"]
        ),
        columnNameOfCorruptRecord="misshapen",
        header=True,
        escape='"',
        multiLine=line_breaks_in_fields,
    )
    valid_df = records_df.filter(isnull("misshapen")).select(
        *file_metadata_columns(), index_column, *data_columns
    )
    products_df = nullify_sentinels(valid_df, SENTINELS["legacy_products"])
    return products_df.withColumn(
        index_column, parse_integer(col(index_column))
    ).filter(isnotnull(index_column))
