"""Dialect-specific SQL for the queries that jobs push down to a database."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from switchcast.functions.outcomes import RESPONSE_TYPE, SUCCESS_CODE


class Dialect(NamedTuple):
    """SQL expression templates for one database platform.

    Databases pad strings with spaces before comparing them, and many ignore case. Two strings that
    compare equal are identical only if their ``exact`` expressions are also equal.
    """

    exact: str
    time_part: str = "EXTRACT({part} FROM {time})"


# Keyed by JDBC subprotocol, the name that follows "jdbc:" in a URL.
DIALECTS = {
    "sqlserver": Dialect(
        "CAST(CAST({text} AS NVARCHAR(4000)) + N'.' AS VARBINARY(8000))",
        "DATEPART({part}, {time})",
    ),
    "mysql": Dialect("HEX(CONVERT({text} USING utf8mb4))"),
    "oracle": Dialect("UTL_RAW.CAST_TO_RAW({text})"),
    "postgresql": Dialect("CONVERT_TO({text}, 'UTF8')"),
    "derby": Dialect("LENGTH({text})", "{part}({time})"),
}


def get_dialect(url: str) -> Dialect | None:
    return DIALECTS.get(url.split(":")[1])


def failed_responses_sql(
    dialect: Dialect, table: str, column_sql: Callable[[str], str]
) -> str:
    """Build a query for responses whose code does not exactly match the success code.

    ``column_sql`` maps a column name to its SQL identifier.
    """
    code = column_sql("responcode")
    success = f"'{SUCCESS_CODE}'"
    return (
        f"SELECT * FROM {table} WHERE {column_sql('isocode')} = {RESPONSE_TYPE}"
        f" AND ({code} IS NULL OR {code} <> {success}"
        f" OR {dialect.exact.format(text=code)} <> {dialect.exact.format(text=success)})"
    )


def bucket_totals_sql(
    dialect: Dialect,
    table: str,
    column_sql: Callable[[str], str],
    condition: str,
    minutes: int,
) -> str:
    """Build a query for totals by ``minute_of_day``, feature, message type and response code.

    ``condition`` must select rows from a single day.
    """
    hour, minute = (
        dialect.time_part.format(part=part, time=column_sql("tanggal"))
        for part in ("HOUR", "MINUTE")
    )
    subquery = (
        f"SELECT {hour} * 60 + FLOOR({minute} / {minutes}) * {minutes} AS minute_of_day,"
        f" {column_sql('fitur')} AS fitur, {column_sql('isocode')} AS isocode,"
        f" {column_sql('responcode')} AS responcode,"
        f" {dialect.exact.format(text=column_sql('fitur'))} AS exact_fitur,"
        f" {dialect.exact.format(text=column_sql('responcode'))} AS exact_code,"
        f" CAST({column_sql('amount')} AS DECIMAL(28, 2)) AS amount FROM {table} WHERE {condition}"
    )
    group_keys = "minute_of_day, fitur, isocode, responcode"
    return (
        f"SELECT {group_keys}, COUNT(*) AS total_trx, SUM(amount) AS total_amount"
        f" FROM ({subquery}) labelled GROUP BY {group_keys}, exact_fitur, exact_code"
    )
