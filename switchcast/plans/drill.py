"""Restart drill: inject failures into the half-hourly job to verify recovery without data loss."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchcast.operators.merge import union_with_label
from switchcast.operators.series import METRICS
from switchcast.plans.refresh import CycleReport, CycleTables, RefreshCycle
from switchcast.sources.parquet import ParquetTable
from switchcast.sources.table import Source

logger = logging.getLogger(__name__)


class _InjectedFailure(Exception):
    """Raised to simulate a crash partway through a run."""


class _FailAfterWriteTable(ParquetTable):
    def _publish(self, swap) -> None:
        super()._publish(swap)
        raise _InjectedFailure


class _FailBeforeCommitTable(ParquetTable):
    """A table that stages its files, then fails before committing them."""

    def _publish(self, swap) -> None:
        raise _InjectedFailure


_FAULT_INJECTORS = {
    "summary_realtime": _FailAfterWriteTable,
    "forecast_store": _FailBeforeCommitTable,
}


def _table_checksum(table: Source) -> tuple:
    return tuple(table.read().agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first())


def run_with_injected_failures(cycle: RefreshCycle) -> CycleReport:
    """Run ``cycle`` twice with injected failures, then once to completion.

    The first attempt fails after the snapshot is written, and the second during the forecast write.
    Attempts share only persisted state. The cycle's targets must be Parquet tables.
    """
    forecast_store = cycle.tables.forecast_store
    for name, injector_cls in _FAULT_INJECTORS.items():
        table = getattr(cycle.tables, name)
        checksum_before = _table_checksum(forecast_store)
        failing_table = injector_cls(
            table.spark, table.path, table.schema, origin=table.origin
        )
        try:
            replace(cycle, tables=replace(cycle.tables, **{name: failing_table})).run()
        except _InjectedFailure as exc:
            logger.info("stopped the run at %s", name)
            if _table_checksum(forecast_store) != checksum_before:
                raise RuntimeError(
                    f"the stop at {name} changed the stored forecasts"
                ) from exc
    return cycle.run()


def compute_control_totals(tables: CycleTables) -> DataFrame:
    """Compute row counts and metric sums per target table and day, for reconciling runs."""
    targets = {
        "summary_realtime": tables.summary_realtime,
        "summary_h1": tables.summary_h1,
        "forecast_store": tables.forecast_store,
    }
    metric_sums = [F.sum(name).cast("double").alias(name) for name in METRICS]
    totals_by_table = {
        name: table.read()
        .groupBy(F.to_date("trx_date").alias("trx_day"))
        .agg(F.count("*").alias("row_count"), *metric_sums)
        for name, table in targets.items()
    }
    return union_with_label(totals_by_table, "table_name")
