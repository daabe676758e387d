"""Validated writes that clean rows, conform them to the target schema and quarantine rejects."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from switchcast.operators.cleaning import TargetSchemaValidator
from switchcast.operators.merge import union_with_label
from switchcast.plans.run_log import RunLog
from switchcast.session import run_concurrently
from switchcast.sources.database_table import DatabaseTable
from switchcast.sources.parquet import ParquetTable
from switchcast.sources.scratch import materialize
from switchcast.sources.table import RejectHandler, Table

logger = logging.getLogger(__name__)

# Required in every summary row, even if the target table declares them nullable.
SUMMARY_REQUIRED_COLUMNS = ("trx_date", "isocode", "total_trx")


class LoadReport(NamedTuple):
    written: int
    rejected: int


def replace_with_rejects(
    df: DataFrame, target: Table, run_log: RunLog, step: str
) -> LoadReport:
    """Overwrite the target with the valid rows. If there are none, leave it unchanged."""
    validator = TargetSchemaValidator(df.schema, target.columns())
    return _validate_and_write(
        materialize(df) if validator.can_refuse else df,
        validator,
        target.replace,
        run_log,
        step,
    )


def upsert_with_rejects(
    df: DataFrame, keys: Sequence[str], target: Table, run_log: RunLog, step: str
) -> LoadReport:
    """Upsert the valid rows without cleaning their values, and quarantine the rest."""
    validator = TargetSchemaValidator(df.schema, target.columns(), clean=False)
    write = partial(target.upsert, keys=keys)
    return _validate_and_write(
        materialize(df) if validator.can_refuse else df, validator, write, run_log, step
    )


def append_with_rejects(
    df: DataFrame,
    target: Table,
    run_log: RunLog,
    step: str,
    required: Collection[str] = (),
) -> LoadReport:
    """Append the valid rows and quarantine the rest with a rejection reason."""
    validator = TargetSchemaValidator(df.schema, target.columns(), required)
    setup_tasks = [target.copy_origin] if isinstance(target, ParquetTable) else []
    return _validate_and_write(df, validator, target.append, run_log, step, setup_tasks)


def import_in_order(
    lines: DataFrame, target: DatabaseTable, run_log: RunLog
) -> DataFrame:
    """Insert import lines into a database in ``line_id`` order and return each line's ``status``.

    A line is ``invalid`` if it cannot be cast to the target's types. All other constraints are
    enforced by the database and need not be known here: a line is then ``refused`` or ``written``.
    """
    target_schema = StructType(
        [StructField(field.name, field.dataType) for field in target.columns()]
    )
    if "line_id" not in target_schema.names:
        target_schema.add(lines.schema["line_id"])
    validator = TargetSchemaValidator(
        lines.schema, target_schema, SUMMARY_REQUIRED_COLUMNS
    )
    failed_by_status = {"invalid": validator.rejected(lines).select("line_id")}

    def append_in_order(df: DataFrame, on_refused: RejectHandler) -> int:
        def record_refused(refused_df: DataFrame) -> None:
            failed_by_status["refused"] = refused_df.select("line_id")
            on_refused(refused_df)

        return target.append(df, record_refused, order="line_id")

    _validate_and_write(lines, validator, append_in_order, run_log, "import")
    statuses = lines.select("line_id").join(
        union_with_label(failed_by_status, "status"), "line_id", "left"
    )
    return statuses.fillna({"status": "written"})


def _validate_and_write(
    df: DataFrame,
    validator: TargetSchemaValidator,
    write: Callable[..., int],
    run_log: RunLog,
    step: str,
    setup_tasks: Sequence[Callable[[], object]] = (),
) -> LoadReport:
    """Write the valid rows, quarantining those that fail validation or that the target refuses.

    The write is atomic, so an interrupted load can safely be retried.
    ``setup_tasks`` prepare the target concurrently while the invalid rows are being quarantined.
    """
    invalid_count, *_ = run_concurrently(
        lambda: (
            run_log.set_aside(step, validator.rejected(df))
            if validator.can_refuse
            else 0
        ),
        *setup_tasks,
    )
    refused_count = 0

    def quarantine_refused(refused_df: DataFrame) -> None:
        nonlocal refused_count
        refused_count = run_log.set_aside(f"{step}, refused", refused_df)

    written_count = write(validator.accepted(df), on_refused=quarantine_refused)
    logger.info(
        "%s: %d rows written, %d refused, %d invalid",
        step,
        written_count,
        refused_count,
        invalid_count,
    )
    return LoadReport(written_count, invalid_count + refused_count)
