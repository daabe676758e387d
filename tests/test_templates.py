"""Tests for SQL templates. The malicious values and templates are synthetic test data."""

import ast
from datetime import date

import duckdb
import pytest

from switchcast import schemas
from switchcast.queries.configs import templated_history_scan
from tests.support import (
    assert_same_rows,
    parse_ts,
    config,
    connect_duckdb,
    make_df,
    total,
)

SIMPLE_SQL = "SELECT trx_date, total_trx FROM summary_daily"
OUT_OF_SCOPE_CTE_SQL = (
    "SELECT 1 FROM precious, (WITH precious AS (SELECT 1) SELECT * FROM precious) own"
)


@pytest.fixture
def summaries(spark):
    rows = [total("10:00", 3), total("10:00", 3), total(None, None)]
    return {"summary_daily": make_df(spark, schemas.SUMMARY, rows).repartition(2)}


@pytest.fixture
def counted_history(spark):
    """Return a history with one row per feature and an accumulator counting the rows read from it."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    history_df = make_df(
        spark, schemas.SUMMARY, [total("10:00", n, fitur=f"f{n}") for n in range(500)]
    )
    return {
        "summary_daily": history_df.coalesce(1).mapInArrow(count_rows, schemas.SUMMARY)
    }, rows_read


def test_sample_template_results_match_duckdb(spark, sample_dir):
    conn = connect_duckdb(sample_dir)
    yesterday_filter = "WHERE isocode = 210 AND trx_date::DATE = DATE '2024-01-29'"
    config_cursor = conn.execute(f"""
        SELECT *, is_success AS is_success_ori,
               (SELECT count(*) FROM summary_daily {yesterday_filter}) AS total_in_summary_daily,
               (SELECT count(*) FROM summary_h1 {yesterday_filter}) AS total_in_summary_h1
        FROM forecast_config WHERE is_active = 'Y' AND query_text IS NOT NULL
    """)
    column_names, expected = [column[0] for column in config_cursor.description], []
    for fields in [dict(zip(column_names, row)) for row in config_cursor.fetchall()]:
        for metric in set(ast.literal_eval(fields["column_to_predict"])):
            try:
                expected += conn.execute(
                    f"SELECT {fields['config_id']}, '{metric}', {fields['column_ds']},"
                    f" {metric}::DOUBLE FROM ({fields['query_text'].format_map(fields)})"
                ).fetchall()
            except (KeyError, duckdb.CatalogException):
                continue
    assert len({row[0] for row in expected}) >= 3
    assert_same_rows(templated_history_scan(spark, sample_dir), expected)
