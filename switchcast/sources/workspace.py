"""A catalog of the known tables, and the output directory for jobs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from switchcast import schemas
from switchcast.operators.history import StoredSummaries
from switchcast.sources.database_table import DatabaseTable
from switchcast.sources.locations import Location, parse_locations
from switchcast.sources.parquet import ParquetSource, ParquetTable
from switchcast.sources.scratch import new_scratch_path
from switchcast.sources.table import Days, Source, Table

# Each table's declared schema, and the time column used to filter and partition it by day.
TABLES = {
    "atm_transaction": (schemas.TRANSACTION, "tanggal"),
    "summary_daily": (schemas.SUMMARY, "trx_date"),
    "summary_h1": (schemas.SUMMARY, "trx_date"),
    "summary_realtime": (schemas.SUMMARY, "trx_date"),
    "forecast_config": (schemas.FORECAST_CONFIG, None),
    "forecast_store": (schemas.FORECAST, "trx_date"),
    "job_settings": (schemas.JOB_SETTINGS, None),
    "summary_import": (schemas.SUMMARY_IMPORT, None),
    "terminal_status": (schemas.TERMINAL_STATUS, "reported_at"),
    "switch_message": (schemas.SWITCH_MESSAGE, None),
}

SUMMARY_TABLES = ("summary_daily", "summary_h1", "summary_realtime")


class Workspace:
    """Resolves table names to readable sources and writable targets.

    ``data_path`` is a directory of ``<name>.parquet`` datasets or a ``.toml`` file of locations.

    Input Parquet is never modified. Working copies and new tables are written to ``output_dir``.
    Reuse the same ``output_dir`` to resume from an earlier run; if it is omitted, a new directory
    is created in the shared scratch space.
    """

    def __init__(
        self, spark: SparkSession, data_path: str, output_dir: str | None = None
    ) -> None:
        self.spark = spark
        self._output_dir = output_dir
        data_path = str(data_path).rstrip("/")
        if data_path.endswith(".toml"):
            self._locations = parse_locations(
                Path(data_path).read_text(encoding="utf-8")
            )
        else:
            self._locations = {
                name: Location(f"{data_path}/{name}.parquet") for name in TABLES
            }

    @property
    def output_dir(self) -> str:
        self._output_dir = self._output_dir or new_scratch_path(self.spark, "run")
        return str(self._output_dir).rstrip("/")

    def source(self, name: str) -> Source:
        """Return the table for reading, including earlier jobs' writes to its working copy."""
        location = self._location(name)
        if location.database or location.folder or self._output_dir:
            return self.target(name)
        return ParquetSource(self.spark, location.parquet, *TABLES[name])

    def read(self, name: str, days: Days | None = None) -> DataFrame:
        return self.source(name).read(days)

    def summaries(self) -> StoredSummaries:
        """Return the three summary tables by name, in order of precedence."""
        return StoredSummaries({name: self.source(name) for name in SUMMARY_TABLES})

    def target(self, name: str) -> Table:
        """Return the writable database table if configured, otherwise :meth:`parquet_target`."""
        location = self._location(name)
        if location.database:
            return DatabaseTable(
                self.spark, location.database, location.table, *TABLES[name]
            )
        return self.parquet_target(name)

    def parquet_target(self, name: str) -> ParquetTable:
        """Return the writable Parquet table, in its configured folder or as a working copy."""
        location = self._location(name)
        if location.database:
            raise ValueError(
                f"this job needs {name} in Parquet, and it is in a database"
            )
        table_path = location.folder or f"{self.output_dir}/{name}"
        return ParquetTable(
            self.spark, table_path, *TABLES[name], origin=location.parquet
        )

    def table(
        self, name: str, schema: StructType, time_column: str | None = "trx_date"
    ) -> ParquetTable:
        """Return a table in the output directory. It is empty until first written."""
        return ParquetTable(
            self.spark, f"{self.output_dir}/{name}", schema, time_column
        )

    def _location(self, name: str) -> Location:
        if name not in self._locations:
            raise ValueError(f"no location is given for the table {name}")
        return self._locations[name]
