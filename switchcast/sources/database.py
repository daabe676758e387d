"""JDBC access to SQL databases: connection settings, partitioned reads and transactions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchcast.functions.timegrid import from_instant, to_instant
from switchcast.operators.cleaning import column_named
from switchcast.sources.dialects import Dialect, get_dialect

# Platform -> (URL template, default port, driver class). The driver JAR must be provided to Spark.
PLATFORMS = {
    "sqlserver": (
        "jdbc:sqlserver://{host}:{port};databaseName={name}",
        1433,
        "com.microsoft.sqlserver.jdbc.SQLServerDriver",
    ),
    "mysql": (
        "jdbc:mysql://{host}:{port}/{name}?useCursorFetch=true&rewriteBatchedStatements=true",
        3306,
        "com.mysql.cj.jdbc.Driver",
    ),
    "oracle": (
        "jdbc:oracle:thin:@{host}:{port}:{name}",
        1521,
        "oracle.jdbc.OracleDriver",
    ),
    "postgresql": (
        "jdbc:postgresql://{host}:{port}/{name}",
        5432,
        "org.postgresql.Driver",
    ),
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, with limits on concurrent read and write connections.

    ``properties`` are passed to JDBC. They contain credentials, so they are omitted from ``repr``.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    readers: int = 8
    writers: int = 8
    batch_rows: int = 5_000

    @classmethod
    def on_server(
        cls,
        platform: str,
        host: str,
        name: str,
        user: str,
        password: str,
        port: int | None = None,
        **limits: int,
    ) -> Database:
        """Build settings for database ``name`` (the SID for Oracle) on one of :data:`PLATFORMS`."""
        if platform not in PLATFORMS:
            raise ValueError(
                f"unknown platform {platform!r}; choose from {sorted(PLATFORMS)}"
            )
        url_template, default_port, driver_class = PLATFORMS[platform]
        url = url_template.format(host=host, port=port or default_port, name=name)
        return cls(
            url, {"user": user, "password": password, "driver": driver_class}, **limits
        )

    @property
    def dialect(self) -> Dialect | None:
        return get_dialect(self.url)

    def quote(self, spark: SparkSession, column: str) -> str:
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        partition_column: str | None = None,
        bounds: tuple[Any, Any] | None = None,
    ) -> DataFrame:
        """Read the result of ``query``, keeping the database's column names and types.

        ``partition_column`` is a numeric or timestamp column of the result, ideally indexed, used
        to range-partition the read. ``bounds`` only set the partition boundaries and are queried
        if omitted; rows with out-of-range or null values are still read.
        """
        subquery = f"({query}) query_result"
        predicates = None
        if partition_column and self.readers > 1:
            column = self.quote(spark, partition_column)
            bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {subquery}) bounds"
            low, high = bounds or self._read(spark, bounds_query).first()
            predicates = build_range_predicates(column, low, high, self.readers)
        return self._read(spark, subquery, predicates)

    def insert(self, table: str, df: DataFrame) -> None:
        """Append ``df`` in parallel batches. Each task commits independently and may be retried."""
        jvm_tz = _jvm_timezone(df.sparkSession)
        instant_cols = {
            name: to_instant(
                F.convert_timezone(jvm_tz, F.lit("UTC"), column_named(name))
            )
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
        options = {
            "batchsize": str(self.batch_rows),
            "numPartitions": str(self.writers),
        }
        df.withColumns(instant_cols).write.jdbc(
            self.url, table, "append", options | self.properties
        )

    def _read(
        self, spark: SparkSession, source: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {"fetchsize": str(self.batch_rows), **self.properties}
        df = spark.read.jdbc(
            self.url, source, predicates=predicates, properties=properties
        )
        jvm_tz = _jvm_timezone(spark)
        ntz_cols = {
            name: F.convert_timezone(
                F.lit("UTC"), jvm_tz, from_instant(column_named(name))
            )
            for name, dtype in df.dtypes
            if dtype == "timestamp"
        }
        return df.withColumns(ntz_cols)

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a JDBC statement in a transaction; commit on success, roll back on error."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def execute(self, spark: SparkSession, *statements: str) -> int:
        """Execute statements in one transaction and return the last one's affected row count."""
        affected_rows = 0
        with self.transaction(spark) as statement:
            for sql in statements:
                affected_rows = statement.executeUpdate(sql)
        return affected_rows


def _jvm_timezone(spark: SparkSession) -> Column:
    """Return the driver JVM's default time zone as a literal column.

    JDBC converts stored timestamps to instants in this zone, so executors must use the same one.
    """
    return F.lit(spark._jvm.java.util.TimeZone.getDefault().getID())


def build_range_predicates(
    column: str, low: Any, high: Any, num_partitions: int
) -> list[str]:
    """Build up to ``num_partitions`` range predicates such that every row matches exactly one."""
    if low is None or low == high or num_partitions < 2:
        return ["1 = 1"]
    split_points = [
        low + (high - low) * i // num_partitions for i in range(1, num_partitions)
    ]
    boundaries = list(dict.fromkeys(map(sql_literal, split_points)))
    return [
        f"({column} < {boundaries[0]} OR {column} IS NULL)",
        *(
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(boundaries)
        ),
        f"{column} >= {boundaries[-1]}",
    ]


def sql_literal(value: Any) -> str:
    """Format a number or datetime as a SQL literal.

    Datetimes are truncated to seconds and use the JDBC escape syntax, which every platform accepts.
    """
    return (
        f"{{ts '{value.replace(microsecond=0)}'}}"
        if isinstance(value, datetime)
        else str(value)
    )
