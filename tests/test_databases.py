"""Tests for the database layer, using an in-process database. All credentials are fake."""

from dataclasses import replace
from datetime import date

import pytest
from switchcast.plans.loading import import_in_order
from switchcast.sources.database import Database, build_range_predicates
from switchcast.sources.dialects import (
    DIALECTS,
    bucket_totals_sql,
    failed_responses_sql,
)
from switchcast.sources.locations import parse_locations
from tests.support import parse_ts, config, total


@pytest.mark.parametrize(
    ("platform", "start"),
    [
        ("sqlserver", "jdbc:sqlserver://db.example.com:1433;databaseName=bank"),
        ("mysql", "jdbc:mysql://db.example.com:3306/bank?"),
        ("oracle", "jdbc:oracle:thin:@db.example.com:1521:bank"),
        ("postgresql", "jdbc:postgresql://db.example.com:5432/bank"),
    ],
)
def test_builds_jdbc_url_without_exposing_password(platform, start):
    database = Database.on_server(platform, "db.example.com", "bank", "user", "made-up")
    assert database.url.startswith(start)
    assert database.properties["password"] == "made-up"
    assert "made-up" not in repr(database)


def test_parse_locations_reads_password_from_environment(monkeypatch):
    monkeypatch.setenv("BANK_PASSWORD", "made-up")
    locations = parse_locations("""
        [databases.bank]
        platform = "postgresql"
        host = "db.example.com"
        name = "bank"
        user = "user"
        password_env = "BANK_PASSWORD"
        readers = 32
        [tables]
        summary_h1 = { database = "bank", table = "monitoring.stopgap" }
    """)
    database = locations["summary_h1"].database
    assert (database.properties["password"], database.readers) == ("made-up", 32)


@pytest.mark.parametrize(
    "entry", ["{}", '{ table = "t" }', '{ database = "none", table = "t" }']
)
def test_parse_locations_rejects_incomplete_entries(entry):
    with pytest.raises(ValueError):
        parse_locations(f"tables.summary_h1 = {entry}")


def test_range_predicates_do_not_overlap_for_narrow_range():
    assert build_range_predicates("n", 1, 2, 8) == ["(n < 1 OR n IS NULL)", "n >= 1"]


@pytest.fixture
def jvm_in_jakarta(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("Asia/Jakarta"))
    yield
    timezone_class.setDefault(original_timezone)


@pytest.mark.parametrize(
    ("platform", "exact_code", "minute"),
    [
        (
            "mysql",
            "HEX(CONVERT(`responcode` USING utf8mb4))",
            "EXTRACT(MINUTE FROM `tanggal`)",
        ),
        (
            "sqlserver",
            'CAST("responcode" AS NVARCHAR(4000))',
            'DATEPART(MINUTE, "tanggal")',
        ),
        ("oracle", 'CAST_TO_RAW("responcode")', 'EXTRACT(MINUTE FROM "tanggal")'),
        ("postgresql", 'CONVERT_TO("responcode"', 'EXTRACT(MINUTE FROM "tanggal")'),
    ],
)
def test_generated_sql_uses_platform_dialect(spark, platform, exact_code, minute):
    database = Database.on_server(platform, "db.example.com", "bank", "user", "made-up")
    args = database.dialect, "log", lambda name: database.quote(spark, name)
    failed_sql = failed_responses_sql(*args)
    totals_sql = bucket_totals_sql(*args, "1 = 1", 30)
    assert (
        database.dialect == DIALECTS[platform]
        and "LENGTH" not in failed_sql + totals_sql
    )
    assert (
        exact_code in failed_sql and exact_code in totals_sql and minute in totals_sql
    )
