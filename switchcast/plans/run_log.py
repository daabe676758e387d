"""Audit tables that record each run's rejected rows and forecast failures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchcast.functions.timegrid import timestamp_ntz_literal
from switchcast.operators.cleaning import conform_to_schema
from switchcast.schemas import LONG, TEXT, TIME, columns
from switchcast.sources.parquet import ParquetTable

REJECTS = columns(run_at=TIME, step=TEXT, reason=TEXT, record=TEXT)
FORECAST_FAILURES = columns(
    run_at=TIME, step=TEXT, config_id=LONG, metric=TEXT, reason=TEXT, detail=TEXT
)


class RunLog:
    """Writes one run's records to the ``rejects`` and ``forecast_failures`` tables in ``base_dir``.

    Writes are idempotent: rerunning a step with the same ``run_at`` replaces its earlier records.
    """

    def __init__(self, spark: SparkSession, base_dir: str, run_at: datetime) -> None:
        self.run_at = run_at
        self.rejects = ParquetTable(spark, f"{base_dir}/rejects", REJECTS, "run_at")
        self.forecast_failures = ParquetTable(
            spark, f"{base_dir}/forecast_failures", FORECAST_FAILURES, "run_at"
        )

    def set_aside(self, step: str, rows: DataFrame) -> int:
        """Quarantine ``rows`` in the rejects table and return their count.

        ``rows`` must have a ``reason`` column. All other columns are serialized as JSON.
        """
        json_options = {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        }
        record = F.to_json(F.struct(F.expr("* EXCEPT (reason)")), json_options)
        return self._record(
            self.rejects, step, rows.select("reason", record.alias("record"))
        )

    def record_failures(self, step: str, failures: DataFrame) -> int:
        """Record the configs and series that could not be forecast, and return their count."""
        return self._record(self.forecast_failures, step, failures)

    def _record(self, table: ParquetTable, step: str, rows: DataFrame) -> int:
        run_at = timestamp_ntz_literal(self.run_at)
        partition_days = [self.run_at.date()]
        new_df = conform_to_schema(
            rows.withColumns({"run_at": run_at, "step": F.lit(step)}), table.schema
        )
        if partition_days[0] not in table.written_days():
            return table.append(new_df)
        retained_df = table.read(partition_days).filter(
            (F.col("run_at") != run_at) | (F.col("step") != step)
        )
        retained_count = retained_df.count()
        return (
            table.replace_days(retained_df.union(new_df), partition_days)
            - retained_count
        )
