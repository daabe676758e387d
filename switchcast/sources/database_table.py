"""A SQL database table with atomic writes.

Spark's JDBC writer commits per task and may retry a task. Rows are therefore loaded into a staging
table in parallel batches, then inserted into the target in a single database transaction. The
target's definition is never altered.

If the caller provides a reject handler, an insert that violates a constraint is rolled back and
bisected until the offending rows are isolated. The result is the same as inserting row by row, but
costs one statement if all rows are valid and a few more for each rejected row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext, suppress
from datetime import datetime, time, timedelta
from functools import cached_property
from typing import Any
from uuid import uuid4

from py4j import protocol
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from switchcast.functions.outcomes import classify_outcome
from switchcast.functions.timegrid import bucket_start, is_on_days
from switchcast.operators.cleaning import MAX_LENGTH, conform_to_schema
from switchcast.schemas import SUMMARY, TEXT
from switchcast.sources.database import Database, sql_literal
from switchcast.sources.dialects import bucket_totals_sql
from switchcast.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_small_df,
)
from switchcast.sources.table import Days, RejectHandler

_ROW_NUMBER = "staged_row"
_REFUSAL = "staged_refusal"
_MAX_ERROR_LENGTH = 1000
# SQLSTATE classes for row-level errors: data exceptions and integrity constraint violations.
_ROW_ERROR_SQLSTATE_CLASSES = ("22", "23")
# MySQL reports a CHECK violation under a generic SQLSTATE, with this error code.
_MYSQL_CHECK_VIOLATION = ("HY000", 3819)
_COLUMN_NO_NULLS = 0  # ResultSetMetaData.columnNoNulls


class DatabaseTable:
    """A JDBC table. ``name`` is used verbatim in SQL, so include any schema prefix or quoting.

    Columns are matched to the declared ``schema`` case-insensitively. Reads are range-partitioned
    on ``time_column``, which should be indexed.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: StructType,
        time_column: str | None = "trx_date",
    ) -> None:
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = schema
        self.time_column = time_column

    def columns(self) -> StructType:
        return StructType(list(self._stored_columns.values()))

    def read(self, days: Days | None = None) -> DataFrame:
        query, bounds = f"SELECT * FROM {self.name}", None
        partition_column = self.time_column and self._stored_name(self.time_column)
        if days and None not in days:
            date_bounds = min(days), max(days) + timedelta(days=1)
            bounds = tuple(datetime.combine(day, time.min) for day in date_bounds)
            column, (start, end) = self._quote(partition_column), map(
                sql_literal, bounds
            )
            query += f" WHERE {column} >= {start} AND {column} < {end}"
        df = self.database.read_query(self.spark, query, partition_column, bounds)
        df = conform_to_schema(df.toDF(*self.columns().names), self.schema)
        return df if days is None else df.filter(is_on_days(self.time_column, days))

    def day_stamps(self) -> None:
        return None

    def bucket_totals(
        self,
        start: datetime,
        end: datetime,
        include_end: bool,
        message_type: int,
        minutes: int,
    ) -> DataFrame:
        """Aggregate a log table into summary rows in the database. ``start`` must be midnight."""
        time_sql = self.column_sql("tanggal")
        type_sql = self.column_sql("isocode")
        condition = (
            f"{type_sql} = {message_type:d} AND {time_sql} >= {sql_literal(start)}"
            f" AND {time_sql} {'<=' if include_end else '<'} {sql_literal(end)}"
        )
        dialect = self.database.dialect
        query = bucket_totals_sql(
            dialect, self.name, self.column_sql, condition, minutes
        )
        totals_df = self.database.read_query(self.spark, query).toDF(
            "minute", *SUMMARY.names[1:-1]
        )
        trx_date = bucket_start(F.col("minute").cast("int"), 1, start)
        return conform_to_schema(
            totals_df.withColumns(
                {"trx_date": trx_date, "is_success": classify_outcome()}
            ),
            SUMMARY,
        )

    def column_sql(self, column: str) -> str:
        """Return the quoted SQL identifier for a declared column."""
        return self._quote(self._stored_name(column))

    def append(
        self,
        rows: DataFrame,
        on_refused: RejectHandler | None = None,
        order: str | None = None,
    ) -> int:
        """Append ``rows``. On conflict, the first by ``order`` (a unique integer column) wins."""
        return self._write(rows, on_refused, order=order)

    def replace(self, rows: DataFrame, on_refused: RejectHandler | None = None) -> int:
        return self._write(rows, on_refused, clear=True)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        on_refused: RejectHandler | None = None,
    ) -> int:
        """Upsert ``rows`` by exact key match. A rejected row leaves the existing row unchanged."""
        return self._write(rows, on_refused, keys=keys)

    def _write(
        self,
        rows: DataFrame,
        on_refused: RejectHandler | None,
        keys: Sequence[str] = (),
        clear: bool = False,
        order: str | None = None,
    ) -> int:
        """Stage ``rows``, then delete the rows they replace and insert them in one transaction.

        Columns missing from ``rows`` get their database defaults.
        """
        write_schema = StructType(
            [field for field in self.columns() if field.name in rows.columns]
        )
        row_number = (
            F.col(order).cast("long") if order else F.monotonically_increasing_id()
        )
        rows, metrics = materialize_with_metrics(
            rows.withColumn(_ROW_NUMBER, row_number),
            numbers=F.array(F.count("*"), F.min(_ROW_NUMBER), F.max(_ROW_NUMBER)),
            filled=F.array(*map(F.count, [*keys, _ROW_NUMBER])),
        )
        row_count, first_row, last_row = metrics["numbers"]
        if not row_count:
            return 0
        nullable_keys = {
            key
            for key, non_null in zip(keys, metrics["filled"])
            if non_null < row_count
        }
        staged_df = conform_to_schema(
            rows, StructType([*write_schema, rows.schema[_ROW_NUMBER]])
        )

        staging_table = f"staging_{uuid4().hex[:16]}"
        self._create(staging_table, staged_df.schema)
        try:
            self._insert(staging_table, staged_df)
            self.database.execute(
                self.spark, *self._prepare(staging_table, keys, bool(on_refused))
            )
            queries = (
                [self._delete_matches(staging_table, keys, nullable_keys)]
                if keys
                else []
            )
            queries.append(self._move(staging_table, write_schema.names, row_count))
            with self.database.transaction(self.spark) as statement:
                connection = statement.getConnection()
                if clear:
                    # Avoid TRUNCATE, which MySQL and Oracle cannot roll back.
                    statement.executeUpdate(f"DELETE FROM {self.name}")
                with (
                    self._refusal_notes(staging_table) if on_refused else nullcontext()
                ) as log_reject:
                    reject_count = _apply_staged_rows(
                        connection, queries, first_row, last_row, log_reject
                    )
                if reject_count == row_count:
                    connection.rollback()
            if reject_count:
                reasons_df = self.database.read_query(
                    self.spark, f"SELECT * FROM {staging_table}_out"
                )
                reasons_df = reasons_df.toDF(_ROW_NUMBER, "reason")
                on_refused(
                    materialize(rows.join(reasons_df, _ROW_NUMBER).drop(_ROW_NUMBER))
                )
        finally:
            self.database.execute(self.spark, f"DROP TABLE {staging_table}")
            if on_refused:
                with suppress(Py4JJavaError):
                    self.database.execute(self.spark, f"DROP TABLE {staging_table}_out")
        return row_count - reject_count

    def _prepare(
        self, staging_table: str, keys: Sequence[str], allow_rejects: bool
    ) -> list[str]:
        """Return the DDL to run between loading the staging table and writing to the target."""
        reject_ddl = [
            f"CREATE INDEX {staging_table}_row ON {staging_table} ({self._quote(_ROW_NUMBER)})",
            f"CREATE TABLE {staging_table}_out"
            f" ({_ROW_NUMBER} DECIMAL(19), {_REFUSAL} VARCHAR({4 * _MAX_ERROR_LENGTH}))",
        ]
        return reject_ddl if allow_rejects else []

    @contextmanager
    def _refusal_notes(
        self, staging_table: str
    ) -> Iterator[Callable[[int, str], None]]:
        """Yield a callback that logs rejects in the database, since their number is unbounded."""
        with self.database.transaction(self.spark) as statement:
            sql = f"INSERT INTO {staging_table}_out VALUES (?, ?)"
            insert = statement.getConnection().prepareStatement(sql)

            def log_reject(row_number: int, message: str) -> None:
                insert.setLong(1, row_number)
                insert.setString(2, message[:_MAX_ERROR_LENGTH])
                insert.executeUpdate()

            yield log_reject

    def _in_range(self) -> str:
        return f"s.{self._quote(_ROW_NUMBER)} BETWEEN ? AND ?"

    def _move(
        self, staging_table: str, columns: Sequence[str], expected_count: int
    ) -> str:
        """Build the INSERT from the staging table, deduplicating rows staged by retried tasks."""
        count_df = self.database.read_query(
            self.spark, f"SELECT COUNT(*) AS n FROM {staging_table}"
        )
        source = f"{staging_table} s WHERE {self._in_range()}"
        if count_df.first()[0] != expected_count:
            source = f"(SELECT DISTINCT * FROM {source}) s"
        target_columns = ", ".join(map(self.column_sql, columns))
        values = ", ".join(map(self._staged_value, columns))
        return (
            f"INSERT INTO {self.name} ({target_columns}) SELECT {values} FROM {source}"
        )

    def _delete_matches(
        self, staging_table: str, keys: Sequence[str], nullable_keys: set[str]
    ) -> str:
        """Build the DELETE for target rows whose keys match a staged row.

        Null-safe comparison slows the join, so it is only used for keys that contain nulls.
        """
        conditions = [self._in_range()]
        for key in keys:
            source_key = f"s.{self._quote(key)}"
            target_key = f"{self.name}.{self.column_sql(key)}"
            condition = f"{source_key} = {target_key}"
            if self._is_text(key):
                condition += (
                    f" AND {self._exact(source_key)} = {self._exact(target_key)}"
                )
            if key in nullable_keys:
                condition = f"({condition} OR {self._staged_value(key)} IS NULL AND {target_key} IS NULL)"
            conditions.append(condition)
        subquery = f"SELECT 1 FROM {staging_table} s WHERE {' AND '.join(conditions)}"
        return f"DELETE FROM {self.name} WHERE EXISTS ({subquery})"

    def _exact(self, expr: str) -> str:
        """Return a SQL expression that distinguishes strings which ``=`` treats as equal."""
        dialect = self.database.dialect
        return dialect.exact.format(text=expr) if dialect else f"CONCAT({expr}, '.')"

    def _staged_value(self, column: str) -> str:
        return f"s.{self._quote(column)}"

    def _create(self, name: str, schema: StructType, **options: str) -> None:
        nullable_schema = StructType(
            [StructField(field.name, field.dataType) for field in schema]
        )
        properties = {**options, **self.database.properties}
        create_small_df(self.spark, nullable_schema).write.jdbc(
            self.database.url, name, "error", properties
        )

    def _insert(self, name: str, rows: DataFrame) -> None:
        self.database.insert(name, rows)

    @cached_property
    def _stored_columns(self) -> dict[str, StructField]:
        """Fields by database column name, with the max lengths and nullability that Spark omits."""
        query = f"SELECT * FROM {self.name} WHERE 1 = 0"
        fields = self.database.read_query(self.spark, query).schema
        declared_names = {name.lower(): name for name in self.schema.names}
        columns = {}
        with self.database.transaction(self.spark) as statement:
            jdbc_metadata = statement.executeQuery(query).getMetaData()
            for position, field in enumerate(fields, start=1):
                max_length = (
                    jdbc_metadata.getPrecision(position)
                    if field.dataType == TEXT
                    else 0
                )
                columns[field.name] = StructField(
                    declared_names.get(field.name.lower(), field.name),
                    field.dataType,
                    nullable=jdbc_metadata.isNullable(position) != _COLUMN_NO_NULLS,
                    metadata={MAX_LENGTH: max_length} if max_length > 0 else {},
                )
        return columns

    def _stored_name(self, column: str) -> str:
        return {field.name: db_name for db_name, field in self._stored_columns.items()}[
            column
        ]

    def _is_text(self, column: str) -> bool:
        return self.columns()[column].dataType == TEXT

    def _quote(self, column: str) -> str:
        return self.database.quote(self.spark, column)


def _apply_staged_rows(
    connection: Any,
    queries: Sequence[str],
    first_row: int,
    last_row: int,
    log_reject: Callable[[int, str], None] | None,
) -> int:
    """Run ``queries`` on the staged rows in order, logging rejects and returning their count."""
    statements = [connection.prepareStatement(sql) for sql in queries]
    ranges = [(first_row, last_row)]
    reject_count = 0
    can_release = True
    while ranges:
        low, high = ranges.pop()
        savepoint = connection.setSavepoint()
        try:
            for statement in statements:
                statement.setLong(1, low)
                statement.setLong(2, high)
                _execute(statement)
        except Py4JJavaError as error:
            if not (log_reject and _is_row_level_error(error.java_exception)):
                raise
            connection.rollback(savepoint)
            if low == high:
                log_reject(low, error.java_exception.getMessage())
                reject_count += 1
            else:
                middle = (low + high) // 2
                ranges += [(middle + 1, high), (low, middle)]
        try:
            if can_release:
                connection.releaseSavepoint(savepoint)
        except Py4JJavaError:
            # SQL Server and Oracle do not support releasing savepoints.
            can_release = False
    return reject_count


def _execute(statement: Any) -> None:
    """Call ``executeUpdate()``, bypassing PySpark's exception conversion (about 100 JVM calls)."""
    client = statement._gateway_client
    target_id = statement._target_id
    command = f"{protocol.CALL_COMMAND_NAME}{target_id}\nexecuteUpdate\n{protocol.END_COMMAND_PART}"
    protocol.get_return_value(
        client.send_command(command), client, target_id, "executeUpdate"
    )


def _is_row_level_error(error: Any) -> bool:
    state = error.getSQLState() or ""
    return (
        state.startswith(_ROW_ERROR_SQLSTATE_CLASSES)
        or (state, error.getErrorCode()) == _MYSQL_CHECK_VIOLATION
    )
