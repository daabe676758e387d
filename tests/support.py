"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from switchcast.sources.scratch import create_small_df
from switchcast.sources.workspace import TABLES

_ids = count(1)


def parse_ts(value: str | datetime | None) -> datetime | None:
    """Parse an ISO timestamp. The date defaults to 2024-01-30 if only a time is given."""
    if not isinstance(value, str):
        return value
    return datetime.fromisoformat(value if "-" in value else f"2024-01-30 {value}")


def to_decimal(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def trx(
    time,
    code="00",
    amount=10,
    fitur="cash",
    isocode=210,
    terminal=1,
    received=None,
    trx_id=None,
) -> tuple:
    """Build a transaction log row. The received time defaults to the event time."""
    received = parse_ts(received or time or "00:00")
    return (
        trx_id or next(_ids),
        parse_ts(time),
        fitur,
        isocode,
        code,
        to_decimal(amount),
        terminal,
        received,
    )


def total(
    time, n=1, amount=10, fitur="cash", isocode=210, code="00", outcome="sukses"
) -> tuple:
    """Build a summary table row."""
    return parse_ts(time), fitur, isocode, code, n, to_decimal(amount), outcome


def forecast(
    time, n=1.0, amount=None, fitur="cash", isocode=210, outcome="sukses"
) -> tuple:
    """Build a forecast table row."""
    return parse_ts(time), fitur, isocode, outcome, n, amount


def config(
    config_id,
    metrics="['total_trx']",
    fitur="cash",
    isocode=210,
    outcome="sukses",
    template=None,
    time_column="trx_date",
    active="Y",
) -> tuple:
    return (
        config_id,
        "label",
        active,
        fitur,
        isocode,
        outcome,
        template,
        time_column,
        metrics,
    )


def make_df(spark, schema: StructType | str, rows=()) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_small_df(spark, struct_type, list(rows))


def write_parquet(path: Path, schema: StructType, rows=()) -> str:
    records = [dict(zip(schema.names, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def write_tables(data_dir: Path, **rows_by_table) -> str:
    """Write every table to ``data_dir`` and return its path. Unspecified tables are empty."""
    assert rows_by_table.keys() <= TABLES.keys()
    for name, (schema, _) in TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", schema, rows_by_table.get(name, ()))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot change the order."""
    non_float_key = [
        (0, "") if v is None or isinstance(v, float) else (1, v) for v in row
    ]
    return non_float_key, [v if isinstance(v, float) else -math.inf for v in row]


def _values_match(a, b, tolerance: float) -> bool:
    if not isinstance(a, float) or b is None:
        return a == b
    if math.isnan(a):
        return math.isnan(b)
    return math.isclose(a, b, rel_tol=tolerance, abs_tol=100 * tolerance)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats within a relative tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = connect_duckdb(data_dir).execute(sql)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())
