import pytest

from switchcast.cli import main
from switchcast.queries.catalog import QUERIES
from tests.support import assert_same_rows, total, trx, write_tables


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and query.__doc__ for name, query in QUERIES.items())


def test_runs_sharing_an_output_dir_are_incremental(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", atm_transaction=[trx("10:05")])
    for run_index, as_of in enumerate(["2024-01-30 10:35", "2024-01-31 00:05"]):
        result_path = str(tmp_path / f"result{run_index}")
        options = [
            "--as-of",
            as_of,
            "--output-dir",
            str(tmp_path / "out"),
            "--save",
            result_path,
        ]
        main(["intraday_snapshot", data_dir, *options])
        assert_same_rows(spark.read.parquet(result_path), [total("10:00")])
