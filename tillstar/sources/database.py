"""Read and write full tables in a relational database over JDBC."""

import logging
import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from itertools import pairwise
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, StructField

from tillstar.functions.cells import quote_identifier
from tillstar.schemas import conform_to_schema

_log = logging.getLogger(__name__)


class _Dialect(NamedTuple):
    """Database-specific SQL templates and settings."""

    user_tables: str = (
        "SELECT table_schema, table_name FROM information_schema.tables "
        "WHERE table_type = 'BASE TABLE' AND LOWER(table_schema) NOT IN ('information_schema', 'pg_catalog')"
    )
    rename: str = "ALTER TABLE {schema}{old} RENAME TO {new}"
    quote: str = '"'
    comparable_text: str = "{}"
    row_after: str = "OFFSET {} ROWS FETCH FIRST 1 ROW ONLY"
    uuid: str = "CHAR(36)"
    ignores_trailing_spaces: bool = False


_MYSQL = _Dialect(
    user_tables=(
        "SELECT table_schema, table_name FROM information_schema.tables "
        "WHERE table_type = 'BASE TABLE' AND table_schema = DATABASE()"
    ),
    rename="RENAME TABLE {schema}{old} TO {schema}{new}",
    quote="`",
    row_after="LIMIT 1 OFFSET {}",
    ignores_trailing_spaces=True,
)
_DERBY = _Dialect(
    user_tables=(
        "SELECT s.schemaname, t.tablename FROM sys.systables t "
        "JOIN sys.sysschemas s ON s.schemaid = t.schemaid WHERE t.tabletype = 'T'"
    ),
    rename="RENAME TABLE {schema}{old} TO {new}",
    comparable_text="CAST({} AS VARCHAR(32672))",
    ignores_trailing_spaces=True,
)
_POSTGRESQL = _Dialect(comparable_text="CAST({} AS TEXT)", uuid="UUID")
_DIALECTS = {
    "derby": _DERBY,
    "mariadb": _MYSQL,
    "mysql": _MYSQL,
    "postgresql": _POSTGRESQL,
}

_DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}
_QUALIFIED_NAME_PATTERN = re.compile(r'(.*?)((?:"[^"]*")+|(?:`[^`]*`)+|[^.]+)')
# Matches a string prefix that every database accepts in a SQL literal without escaping.
_QUOTABLE_PREFIX_PATTERN = re.compile(r"[^'\\\x00]{0,64}")
_MIN_ROWS_PER_READ = 10_000
_MAX_WRITE_ATTEMPTS = 3


class TableDefinition(NamedTuple):
    """SQL types and constraints beyond the Spark schema. ``foreign_keys`` maps a column to its referenced table."""

    max_lengths: Mapping[str, int] = {}
    uuids: Sequence[str] = ()
    primary_key: str | None = None
    foreign_keys: Mapping[str, str] = {}


class ColumnMetadata(NamedTuple):
    """Column metadata reported by the database. ``max_length`` is ``None`` except for VARCHAR columns."""

    column_name: str
    position: int
    max_length: int | None
    primary_key: bool
    referenced_table: str | None


class _ValueRange(NamedTuple):
    low: int
    high: int
    rows: int


class Database:
    """A JDBC database, which must be reachable from all executors.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. Each table is read or
    written over at most ``connections`` connections. Table names are SQL identifiers, so they may
    be schema-qualified or quoted.
    """

    def __init__(
        self, spark: SparkSession, url: str, connections: int = 8, **options: str
    ):
        self.spark = spark
        self.address = url
        self._connections = connections
        self._options = _DEFAULT_OPTIONS | options
        self._dialect = _DIALECTS.get(url.split(":")[1], _Dialect())

    @property
    def ignores_trailing_spaces(self) -> bool:
        """Whether keys that differ only in trailing spaces compare as equal."""
        return self._dialect.ignores_trailing_spaces

    def tables(self) -> dict[str, str]:
        """Map each user table's lowercase name to its quoted, schema-qualified identifier.

        Tables whose names would collide are keyed by ``schema.table`` instead.
        """
        user_tables = self._ask(self._dialect.user_tables)
        name_counts = Counter(table.lower() for _, table in user_tables)
        identifiers = {}
        for schema, table in sorted(user_tables):
            name = (
                table.lower()
                if name_counts[table.lower()] == 1
                else f"{schema}.{table}"
            )
            identifiers[name] = f"{self._quoted(schema)}.{self._quoted(table)}"
        return identifiers

    def has(self, name: str) -> bool:
        normalized_name = name.replace(self._dialect.quote, "").lower()
        user_tables = self._ask(self._dialect.user_tables)
        return any(
            normalized_name in (table.lower(), f"{schema}.{table}".lower())
            for schema, table in user_tables
        )

    def read(self, name: str, partition_column: str | None = None) -> DataFrame:
        """Read a full table in parallel, range-partitioned on an integer or string column.

        ``partition_column`` defaults to the row index, then the first integer column, then the first
        string column. Partitions are roughly equal in size regardless of skew, except that equal values
        stay in one partition. A table without a suitable column is read over a single connection.
        """
        table_df = self.spark.read.jdbc(self.address, name, properties=self._options)
        partition_column = partition_column or _default_partition_column(table_df)
        build_predicates = (
            self._text_predicates
            if partition_column in _columns_of_type(table_df, "string")
            else self._range_predicates
        )
        predicates = (
            build_predicates(name, self._quoted(partition_column))
            if partition_column
            else []
        )
        # Transfer dates as strings because JDBC's hybrid calendar skips ten days in October 1582.
        date_columns = _columns_of_type(table_df, "date")
        string_casts = {
            column: f"CAST({self._quoted(column)} AS CHAR(10)) AS {self._quoted(column)}"
            for column in date_columns
        }
        select_list = ", ".join(
            string_casts.get(column, self._quoted(column))
            for column in table_df.columns
        )
        source = (
            f"(SELECT {select_list} FROM {name}) with_text_dates"
            if date_columns
            else name
        )
        df = self.spark.read.jdbc(
            self.address,
            source,
            predicates=predicates or None,
            properties=self._options,
        )
        return df.withColumns(
            {
                column: col(quote_identifier(column)).cast("date")
                for column in date_columns
            }
        )

    def describe(self, name: str) -> list[ColumnMetadata]:
        """Return column and key metadata for a table listed by ``tables``."""
        name_parts = _QUALIFIED_NAME_PATTERN.fullmatch(self.tables()[name]).groups()
        table_args = [
            None,
            *[part.rstrip(".").strip(self._dialect.quote) for part in name_parts],
        ]
        with self._connection() as connection:
            metadata = connection.getMetaData()
            primary_keys = [
                key
                for (key,) in _fetch_rows(
                    metadata.getPrimaryKeys(*table_args), "COLUMN_NAME"
                )
            ]
            foreign_keys = dict(
                _fetch_rows(
                    metadata.getImportedKeys(*table_args),
                    "FKCOLUMN_NAME",
                    "PKTABLE_NAME",
                )
            )
            columns = _fetch_rows(
                metadata.getColumns(*table_args, None),
                "COLUMN_NAME",
                "TYPE_NAME",
                "COLUMN_SIZE",
            )
        return [
            ColumnMetadata(
                column,
                position,
                size if sql_type.lower() == "varchar" else None,
                column in primary_keys,
                foreign_keys[column].lower() if column in foreign_keys else None,
            )
            for position, (column, sql_type, size) in enumerate(columns, 1)
        ]

    def read_input(self, name: str) -> DataFrame:
        """Read a landed or delivered table and conform it to its declared schema."""
        return conform_to_schema(self.read(name), name)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Create or overwrite a table, including its schema, and return the stored table.

        Data is loaded into a staging table and then swapped in within one transaction, so a failed load
        leaves the old table in place.
        """
        self.replace_together({name: (df, TableDefinition())})
        return self.read(name)

    def replace_together(
        self, tables: Mapping[str, tuple[DataFrame, TableDefinition]]
    ) -> None:
        """Replace several tables and their key constraints in one transaction. List referenced tables first."""
        drops, renames, constraints = [], [], []
        for name, (df, definition) in tables.items():
            schema, table = _QUALIFIED_NAME_PATTERN.fullmatch(name).groups()
            staging_table = f"staging_{uuid.uuid5(uuid.NAMESPACE_OID, name).hex}"
            self._stage(df, schema + staging_table, definition)
            # Ensure the target exists so that the same statements handle both create and replace.
            df.limit(0).write.jdbc(
                self.address, name, mode="ignore", properties=self._options
            )
            drops.insert(0, f"DROP TABLE {name}")
            renames.append(
                self._dialect.rename.format(schema=schema, old=staging_table, new=table)
            )
            if definition.primary_key:
                constraints.append(
                    f"ALTER TABLE {name} ADD PRIMARY KEY ({self._quoted(definition.primary_key)})"
                )
            for key, referenced_table in definition.foreign_keys.items():
                column = self._quoted(key)
                constraints.append(
                    f"ALTER TABLE {name} ADD FOREIGN KEY ({column}) REFERENCES {referenced_table} ({column})"
                )
        self._execute(*drops, *renames, *constraints)
        _log.info("Replaced the database tables %s", ", ".join(tables))

    def _stage(self, df: DataFrame, table: str, definition: TableDefinition) -> None:
        """Load a staging table with the target types. Dates, UUIDs and VARCHARs are sent as text and converted in SQL."""
        date_columns = _columns_of_type(df, "date")
        type_overrides = dict.fromkeys(date_columns, "DATE") | dict.fromkeys(
            definition.uuids, self._dialect.uuid
        )
        type_overrides |= {
            column: f"VARCHAR({length})"
            for column, length in definition.max_lengths.items()
        }
        if not type_overrides and not definition.primary_key:
            self._load_exactly_once(df, table)
            return

        def build_column_ddl(field: StructField) -> str:
            sql_type = type_overrides.get(field.name) or self._type_name(field)
            return f"{self._quoted(field.name)} {sql_type}{' NOT NULL' * (field.name == definition.primary_key)}"

        def build_cast_expr(column: str) -> str:
            text_expr = self._dialect.comparable_text.format(self._quoted(column))
            if column in date_columns:
                return f"DATE({text_expr})"
            # Casting to VARCHAR(n) would silently truncate an oversized value, whereas inserting it fails.
            return (
                text_expr
                if column in definition.max_lengths
                else f"CAST({text_expr} AS {type_overrides[column]})"
            )

        load_table = f"{table}_sent"
        string_casts = {
            column: col(quote_identifier(column)).cast("string")
            for column in date_columns
        }
        self._load_exactly_once(df.withColumns(string_casts), load_table)
        df.limit(0).write.jdbc(
            self.address, table, mode="ignore", properties=self._options
        )
        select_list = ", ".join(
            (
                build_cast_expr(column)
                if column in type_overrides
                else self._quoted(column)
            )
            for column in df.columns
        )
        self._execute(
            f"DROP TABLE {table}",
            f"CREATE TABLE {table} ({', '.join(map(build_column_ddl, df.schema))})",
            f"INSERT INTO {table} SELECT {select_list} FROM {load_table}",
            f"DROP TABLE {load_table}",
        )

    def _type_name(self, field: StructField) -> str:
        """Return the SQL type that Spark's JDBC source maps a field to in this database."""
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        data_type = jvm_sql.types.DataType.fromJson(field.dataType.json())
        dialect = jvm_sql.jdbc.JdbcDialects.get(self.address)
        return jvm_sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            data_type, dialect
        ).databaseTypeDefinition()

    def _load_exactly_once(self, df: DataFrame, table: str) -> None:
        """Load a table and verify its row count, since a task retried after committing writes duplicates."""
        options = self._options | {"numPartitions": str(self._connections)}
        expected_count = df.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            df.write.jdbc(self.address, table, mode="overwrite", properties=options)
            [(actual_count,)] = self._ask(f"SELECT COUNT(*) AS row_count FROM {table}")
            if actual_count == expected_count:
                return
            _log.warning(
                "A load of %s stored %d rows instead of %d",
                table,
                actual_count,
                expected_count,
            )
        raise RuntimeError(
            f"{table} holds {actual_count} rows instead of {expected_count}."
        )

    def _range_predicates(self, table: str, column: str) -> list[str]:
        """Build partition predicates covering all rows, including nulls, or ``[]`` if one partition is enough."""
        [full_range] = self._value_ranges(
            f"(SELECT {column} AS split_value FROM {table}) all_rows"
        )
        num_partitions = min(self._connections, full_range.rows // _MIN_ROWS_PER_READ)
        if num_partitions < 2:
            return []
        rows_per_partition = full_range.rows / num_partitions
        boundaries, cumulative_rows = [], 0
        for bucket in self._narrowed(
            table, column, full_range, max_rows=rows_per_partition / 4
        ):
            if cumulative_rows >= rows_per_partition * (len(boundaries) + 1):
                boundaries.append(bucket.low)
            cumulative_rows += bucket.rows
        if not boundaries:
            return []
        inner_predicates = [
            f"{column} >= {low} AND {column} < {high}"
            for low, high in pairwise(boundaries)
        ]
        return [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} >= {boundaries[-1]}",
        ]

    def _text_predicates(self, table: str, column: str) -> list[str]:
        """Like ``_range_predicates``, but split a string column at quantiles in the database's collation order."""
        text_expr = self._dialect.comparable_text.format(column)
        from_non_null = f"FROM {table} WHERE {column} IS NOT NULL"
        [(row_count,)] = self._ask(f"SELECT COUNT(*) AS row_count {from_non_null}")
        num_partitions = min(self._connections, row_count // _MIN_ROWS_PER_READ)
        ordered_query = (
            f"SELECT {text_expr} AS split_value {from_non_null} ORDER BY split_value"
        )
        # A truncated boundary may sort out of order, so each range excludes all earlier ranges, not just the previous one.
        predicates = []
        lower_bound_filters = [f"{column} IS NOT NULL"]
        for partition_index in range(1, num_partitions):
            for (value,) in self._ask(
                f"{ordered_query} {self._dialect.row_after.format(row_count * partition_index // num_partitions)}"
            ):
                boundary = f"'{_QUOTABLE_PREFIX_PATTERN.match(value)[0]}'"
                predicates.append(
                    " AND ".join([*lower_bound_filters, f"{text_expr} < {boundary}"])
                )
                lower_bound_filters.append(f"{text_expr} >= {boundary}")
        return (
            [*predicates, f"{' AND '.join(lower_bound_filters)} OR {column} IS NULL"]
            if predicates
            else []
        )

    def _narrowed(
        self, table: str, column: str, value_range: _ValueRange, max_rows: float
    ) -> Iterator[_ValueRange]:
        """Split ``value_range`` using database-side histograms until each bucket fits ``max_rows`` or has one value."""
        if value_range.rows <= max_rows or value_range.low == value_range.high:
            yield value_range
            return
        bucket_width = max(
            1,
            (value_range.high - value_range.low)
            // math.ceil(16 * value_range.rows / max_rows),
        )
        buckets = self._value_ranges(
            f"(SELECT {column} AS split_value, {column} - MOD({column}, {bucket_width}) AS bin FROM {table} "
            f"WHERE {column} BETWEEN {value_range.low} AND {value_range.high}) binned GROUP BY bin"
        )
        for bucket in sorted(buckets):
            yield from self._narrowed(table, column, bucket, max_rows)

    def _value_ranges(self, source: str) -> list[_ValueRange]:
        aggregates = "MIN(split_value) AS low, MAX(split_value) AS high, COUNT(split_value) AS row_count"
        return [
            _ValueRange(*row) for row in self._ask(f"SELECT {aggregates} FROM {source}")
        ]

    def _ask(self, query: str) -> list[Row]:
        """Run a metadata or aggregate query and collect its result, which should be small, to the driver."""
        return self.spark.read.jdbc(
            self.address, f"({query}) answer", properties=self._options
        ).collect()

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for option, value in self._options.items():
            properties.setProperty(option, value)
        with closing(
            java.sql.DriverManager.getConnection(self.address, properties)
        ) as connection:
            yield connection

    def _execute(self, *statements: str) -> None:
        """Run statements in one transaction, which Spark's JDBC source has no API for."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _quoted(self, identifier: str) -> str:
        quote = self._dialect.quote
        return quote + identifier.replace(quote, quote * 2) + quote


def _fetch_rows(result_set: Any, *columns: str) -> list[tuple]:
    """Fetch the given columns from every row of a JDBC result set, then close it."""
    with closing(result_set):
        return [
            tuple(map(result_set.getObject, columns))
            for _ in iter(result_set.next, False)
        ]


def _columns_of_type(df: DataFrame, type_name: str) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == type_name]


def _default_partition_column(df: DataFrame) -> str | None:
    integer_columns = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    index_columns = [name for name in integer_columns if name in ("row_index", "index")]
    return next(
        iter(index_columns + integer_columns + _columns_of_type(df, "string")), None
    )
