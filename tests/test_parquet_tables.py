from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from switchcast import schemas
from switchcast.operators.rollup import SUMMARY_KEYS
from switchcast.sources.files import Folder
from switchcast.sources.parquet import ParquetSource, ParquetTable
from tests.support import assert_same_rows, make_df, total, write_parquet

MONDAY = date(2024, 1, 29)
TUESDAY = date(2024, 1, 30)
STORED_ROWS = [
    total("2024-01-29", 5),
    total("10:00", 6),
    total("10:00", 7, code=None),
    total(None),
]


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    origin = write_parquet(tmp_path / "origin.parquet", schemas.SUMMARY, STORED_ROWS)
    return ParquetTable(spark, str(tmp_path / "table"), schemas.SUMMARY, origin=origin)


@pytest.fixture
def summary(spark):
    return lambda *rows: make_df(spark, schemas.SUMMARY, rows)


def test_replace_overwrites_all_rows(table, summary):
    assert table.replace(summary(total("11:00"), total("11:00"))) == 2
    assert_same_rows(table.read(), [total("11:00")] * 2)


def test_replace_with_empty_input_keeps_existing_rows(table, summary):
    assert table.replace(summary()) == 0
    assert_same_rows(table.read(), STORED_ROWS)


def test_append_keeps_existing_rows_and_tracks_last_write(table, summary):
    table.append(summary(total("10:00", 8)))
    assert table.append(summary(total(None, 9))) == 1
    assert_same_rows(table.read(), [*STORED_ROWS, total("10:00", 8), total(None, 9)])
    assert_same_rows(table.read_last_write(), [total(None, 9)])


def test_upsert_matches_null_keys_and_is_idempotent(table, summary):
    new_rows = [
        total("10:00", 70, None, code=None),
        total(None, 80),
        total("2024-01-31", 90),
    ]
    table.copy_origin()
    monday_files = set(Path(table.path).glob(f"trx_day={MONDAY}/*"))
    for _ in range(2):
        assert table.upsert(summary(*new_rows), SUMMARY_KEYS) == 3
        assert_same_rows(table.read(), [*STORED_ROWS[:2], *new_rows])
    assert set(Path(table.path).glob(f"trx_day={MONDAY}/*")) == monday_files


def test_upsert_requires_time_column_in_key(table, summary):
    with pytest.raises(ValueError, match="trx_date"):
        table.upsert(summary(), ["fitur"])


def test_replace_days_clears_specified_partition_with_empty_input(table, summary):
    table.replace_days(summary(), [TUESDAY])
    assert_same_rows(table.read(), [STORED_ROWS[0], STORED_ROWS[3]])
    assert table.read([TUESDAY]).isEmpty()


def test_origin_is_unmodified_and_its_rows_persist_after_reopen(spark, table, summary):
    original_bytes = Path(table.origin).read_bytes()
    table.replace_days(summary(total("12:00")))
    reopened = ParquetTable(spark, table.path, schemas.SUMMARY)
    assert_same_rows(reopened.read(), [STORED_ROWS[0], STORED_ROWS[3], total("12:00")])
    assert Path(table.origin).read_bytes() == original_bytes


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_col = F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("lost"))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).select(failing_col.alias("total_trx")))
    assert_same_rows(table.read(), STORED_ROWS)


def read_as_plain_parquet(spark, path: str) -> list:
    readers = spark.read, spark.read.option("recursiveFileLookup", True)
    return [reader.parquet(path).select(schemas.SUMMARY.names) for reader in readers]


def test_plain_parquet_readers_see_only_current_rows_after_each_run(
    spark, table, summary
):
    for trx_count in (60, 61):
        writer = ParquetTable(spark, table.path, schemas.SUMMARY, origin=table.origin)
        writer.upsert(summary(total("10:00", trx_count)), SUMMARY_KEYS)
        for df in read_as_plain_parquet(spark, table.path):
            assert_same_rows(
                df, [STORED_ROWS[0], total("10:00", trx_count), *STORED_ROWS[2:]]
            )
    assert pq.read_table(table.path, partitioning=None).num_rows == 4


def test_partition_swap_recovers_from_failure_at_any_step(
    spark, table, summary, monkeypatch
):
    original_rename = Folder.rename
    expected = STORED_ROWS
    expected_ledger = []
    table.copy_origin()
    for step in count():
        call_counter = count()

        def flaky_rename(*args):
            if next(call_counter) == step:
                raise OSError("made-up outage")
            original_rename(*args)

        appended_row = total("2024-01-29", 100 + step)
        replacement_row = total("11:00", step)
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "rename", flaky_rename)
            try:
                df = summary(appended_row, replacement_row)
                table.replace_days(df, [TUESDAY], {"step": step}, summary(appended_row))
                break
            except OSError:
                table = ParquetTable(spark, table.path, schemas.SUMMARY)
        if step:
            expected_ledger.append(appended_row)
            expected = [
                STORED_ROWS[0],
                STORED_ROWS[3],
                replacement_row,
                *expected_ledger,
            ]
        assert table.marks().get("step", 0) == step
        assert_same_rows(read_as_plain_parquet(spark, table.path)[0], expected)
        assert_same_rows(table.read_ledger(schemas.SUMMARY), expected_ledger)
    assert step > 6


def test_writes_conform_to_stored_schema(spark, tmp_path, summary):
    stored_schema = schemas.columns(
        note=schemas.TEXT, trx_date=schemas.TIME, total_trx=schemas.LONG
    )
    existing_row = total("09:00", 1)
    new_row = total("10:00", 2)
    origin = write_parquet(
        tmp_path / "origin.parquet", stored_schema, [("checked", existing_row[0], 1)]
    )
    table = ParquetTable(spark, str(tmp_path / "table"), schemas.SUMMARY, origin=origin)
    table.upsert(summary(new_row), ["trx_date"])
    stored_df = ParquetTable(spark, table.path, stored_schema).read()
    assert_same_rows(
        stored_df, [("checked", existing_row[0], 1), (None, new_row[0], 2)]
    )


def test_empty_append_still_commits_marks(table, summary):
    table.copy_origin()
    for version in range(2, 5):
        table.append(summary(), marks={"number": version})
        assert (table.writes(), table.marks()) == (version, {"number": version})


def test_files_are_partitioned_by_day_and_sorted_by_time(table, summary):
    times = ["23:00", "2024-01-29 05:00", "01:00", "12:00"]
    table.replace(summary(*map(total, times)))
    (file,) = Path(table.path).glob(f"trx_day={TUESDAY}/*.parquet")
    assert [time.hour for time in pq.read_table(file)["trx_date"].to_pylist()] == [
        1,
        12,
        23,
    ]


def test_writer_deletes_only_its_own_superseded_directories(spark, table, summary):
    table.replace(summary(total("01:00")))
    (previous_run_file,) = Path(table.path).rglob("*.parquet")

    second_writer = ParquetTable(spark, table.path, schemas.SUMMARY)
    for time in ("02:00", "03:00"):
        second_writer.replace(summary(total(time)))

    (replaced_file,) = Path(table.path, "_replaced").rglob("*.parquet")
    assert replaced_file.name == previous_run_file.name
    assert_same_rows(second_writer.read(), [total("03:00")])


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "é")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "other")
    assert folder.read_text("1.json") == "é"


def test_source_read_prunes_unrequested_partitions(spark, tmp_path):
    write_parquet(
        tmp_path / f"trx_day={TUESDAY}" / "a.parquet", schemas.SUMMARY, [STORED_ROWS[1]]
    )
    # Write a deliberately corrupt file so that any read of this partition fails.
    (tmp_path / f"trx_day={MONDAY}").mkdir()
    (tmp_path / f"trx_day={MONDAY}" / "b.parquet").write_text("broken")
    source = ParquetSource(spark, str(tmp_path), schemas.SUMMARY)
    assert_same_rows(source.read([TUESDAY]), [STORED_ROWS[1]])
