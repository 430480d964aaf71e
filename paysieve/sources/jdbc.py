"""Keyed tables stored in a relational database that supports MERGE, such as PostgreSQL 15 or later."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2, struct, to_json

from paysieve.functions.clock import within
from paysieve.functions.literals import create_empty_df
from paysieve.schemas import TEXT, TableLayout
from paysieve.session import cached
from paysieve.sources.keyed_table import ParquetTable

log = logging.getLogger(__name__)

_MAX_ATTEMPTS = 3
_DIGEST = "key_digest"


class JdbcTable:
    """A keyed table in a database, created on first use.

    Spark's JDBC writer can only insert, so the executors write to a dedicated staging table in parallel and a single
    MERGE statement applies the batch atomically.

    Tables created by this class have unbounded text columns. Databases limit the size of indexed values, so rows are
    matched on an extra column holding a digest of the key. An existing table is used as is, with its column lengths.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        layout: TableLayout,
        properties: Mapping[str, str] | None = None,
        rejects_path: str | None = None,
        max_connections: int = 8,
    ):
        """Configure the table without opening a connection.

        Args:
            properties: Connection properties, such as `user` and `password`.
            rejects_path: Rows that exceed an existing table's column lengths or contain a NUL character are written
                untruncated to a `ParquetTable` of the same name under this path. If unset, such a row raises an error
                and none of its batch is written.
            max_connections: Maximum number of concurrent connections.
        """
        self._spark = spark
        self._url = url
        self._layout = layout
        self._rejects = (
            ParquetTable(spark, f"{rejects_path}/{layout.name}", layout)
            if rejects_path
            else None
        )
        self._properties = dict(properties or {})
        self._connections = max_connections

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the current rows, or those created from `start` to `end`, in parallel by `created_at` range."""
        table = _quote_identifier(self._layout.name)
        reader = self._spark.read
        with self._connect() as connection:
            if not _has_table(connection, self._layout.name):
                return create_empty_df(self._spark, self._layout.schema)
            statement = connection.createStatement()
            bounds = statement.executeQuery(
                f'SELECT MIN("created_at"), MAX("created_at") FROM {table}'
            )
            bounds.next()
            lower_bound = bounds.getTimestamp(1)
            upper_bound = bounds.getTimestamp(2)
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn="created_at",
                lowerBound=lower_bound.toString(),
                upperBound=upper_bound.toString(),
                numPartitions=self._connections,
            )
        df = reader.option("fetchsize", 10_000).jdbc(
            self._url, table, properties=self._properties
        )
        return df.filter(within(col("created_at"), start, end)).select(
            *self._layout.schema.names
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update `rows`, which must have unique keys. The operation is idempotent."""
        with cached(rows):
            digest = sha2(to_json(struct(*self._layout.keys)), 256).alias(_DIGEST)
            batch_df = rows.select(*self._layout.schema.names, digest)
            max_lengths = self._open_table(batch_df)
            is_valid = _fits_column_limits(self._layout, max_lengths)
            if not rows.filter(~is_valid).isEmpty():
                if self._rejects is None:
                    raise ValueError(
                        f"some text does not fit into {self._layout.name}, and there is no rejects folder"
                    )
                log.warning(
                    "some text does not fit into %s; those rows go to the rejects folder",
                    self._layout.name,
                )
                self._rejects.upsert(rows.filter(~is_valid))
            # A task lost right after its commit stages duplicates, which fail the MERGE. Retry with a new staging table.
            for attempt in range(1, _MAX_ATTEMPTS + 1):
                try:
                    self._stage_and_merge(batch_df.filter(is_valid), max_lengths)
                    return
                except Py4JJavaError:
                    if attempt == _MAX_ATTEMPTS:
                        raise
                    log.warning(
                        "attempt %d to write %s failed",
                        attempt,
                        self._layout.name,
                        exc_info=True,
                    )

    def _open_table(self, df: DataFrame) -> dict[str, int]:
        """Create the table if it does not exist, and return the maximum lengths of its bounded text columns."""
        name = self._layout.name
        with self._connect() as connection:
            if not _has_table(connection, name):
                self._create(name, df.limit(0), {_DIGEST: 64})
                index_ddl = f"CREATE UNIQUE INDEX {_quote_identifier(f'{name}_key')} ON {_quote_identifier(name)} ({_quote_identifier(_DIGEST)})"
                connection.createStatement().execute(index_ddl)
            columns = connection.getMetaData().getColumns(
                None, connection.getSchema(), name, None
            )
            max_lengths = {}
            while columns.next():
                if (
                    "char" in columns.getString("TYPE_NAME").lower()
                    and 0 < columns.getInt("COLUMN_SIZE") < 2**31 - 1
                ):
                    max_lengths[columns.getString("COLUMN_NAME")] = columns.getInt(
                        "COLUMN_SIZE"
                    )
        return max_lengths

    def _stage_and_merge(self, df: DataFrame, max_lengths: Mapping[str, int]) -> None:
        staging = f"staging_{uuid4().hex}"
        keys = [_DIGEST] if _DIGEST in max_lengths else list(self._layout.keys)
        with self._connect() as connection:
            statement = connection.createStatement()
            try:
                self._create(
                    staging,
                    df,
                    {_DIGEST: 64}
                    | {key: max_lengths[key] for key in keys if key in max_lengths},
                )
                statement.execute(
                    _build_merge_statement(self._layout, staging, keys, max_lengths)
                )
            finally:
                if _has_table(connection, staging):
                    statement.execute(f"DROP TABLE {_quote_identifier(staging)}")

    def _create(
        self, table: str, df: DataFrame, max_lengths: Mapping[str, int]
    ) -> None:
        column_types = ", ".join(
            f"{name} VARCHAR({length})" for name, length in max_lengths.items()
        )
        writer = df.write.options(
            createTableColumnTypes=column_types, numPartitions=self._connections
        )
        writer.jdbc(self._url, _quote_identifier(table), properties=self._properties)

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            yield connection
        finally:
            connection.close()


def _build_merge_statement(
    layout: TableLayout,
    staging: str,
    keys: Sequence[str],
    max_lengths: Mapping[str, int],
) -> str:
    """Build a standard SQL MERGE that upserts all rows of the `staging` table into the table defined by `layout`."""
    values = {
        name: f"s.{_quote_identifier(name)}" for name in [*layout.schema.names, *keys]
    }
    merge_condition = " AND ".join(
        f"t.{_quote_identifier(name)} = {values[name]}" for name in keys
    )
    # Spark stages strings in the database's unbounded text type, which not every database implicitly casts to VARCHAR.
    values |= {
        name: f"CAST({value} AS VARCHAR({max_lengths[name]}))"
        for name, value in values.items()
        if name in max_lengths
    }
    set_clause = ", ".join(
        f"{_quote_identifier(name)} = {values[name]}" for name in layout.updatable
    )
    return (
        f"MERGE INTO {_quote_identifier(layout.name)} t USING {_quote_identifier(staging)} s ON {merge_condition} "
        f"WHEN MATCHED THEN UPDATE SET {set_clause} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(map(_quote_identifier, values))}) VALUES ({', '.join(values.values())})"
    )


def _fits_column_limits(layout: TableLayout, max_lengths: Mapping[str, int]) -> Column:
    """Check that a row's strings fit their columns and contain no NUL character, which PostgreSQL can't store."""
    text_columns = ", ".join(
        field.name for field in layout.schema if field.dataType == TEXT
    )
    length_checks = [
        f"coalesce(length({name}), 0) <= {max_lengths[name]}"
        for name in layout.schema.names
        if name in max_lengths
    ]
    return expr(
        " AND ".join(
            [*length_checks, f"NOT contains(concat_ws('', {text_columns}), chr(0))"]
        )
    )


def _has_table(connection: JavaObject, name: str) -> bool:
    return (
        connection.getMetaData()
        .getTables(None, connection.getSchema(), name, None)
        .next()
    )


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
