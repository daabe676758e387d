"""Parse the auxiliary feeds. Malformed records are quarantined intact, never silently dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchcast.clock import BUCKET_MINUTES
from switchcast.functions.outcomes import is_response, classify_outcome
from switchcast.functions.timegrid import floor_time
from switchcast.operators.messages import parse, to_transactions
from switchcast.operators.packed import find_undecodable_values, unpack_fields
from switchcast.operators.rollup import SUMMARY_KEYS, transaction_aggregates
from switchcast.plans.run_log import RunLog
from switchcast.sources.scratch import materialize


def parse_messages(
    messages: DataFrame, run_log: RunLog, separator: str = "."
) -> DataFrame:
    """Parse messages into their JSON leaves and quarantine those that fail to parse.

    The result is materialized so that each message is parsed only once.
    """
    parsed = materialize(parse(messages, separator))
    run_log.set_aside("flatten", parsed.dropna(subset="reason").drop("leaves"))
    return parsed


def aggregate_messages(messages: DataFrame, run_log: RunLog) -> DataFrame:
    """Aggregate response messages into summary rows and quarantine invalid messages.

    Each invalid message forms its own group, so a single pass yields both totals and rejects.
    """
    reject_key = F.when(F.isnotnull("reason"), F.struct("message_id", "body", "reason"))
    aggregated = materialize(
        to_transactions(messages)
        .withColumn(
            "trx_date", floor_time("tanggal", timedelta(minutes=BUCKET_MINUTES))
        )
        .groupBy(*SUMMARY_KEYS, reject_key.alias("unusable"))
        .agg(*transaction_aggregates(), classify_outcome())
    )
    run_log.set_aside(
        "message rollup", aggregated.dropna(subset="unusable").select("unusable.*")
    )
    return aggregated.filter(F.isnull("unusable") & is_response()).drop("unusable")


def unpack_reports(reports: DataFrame, run_log: RunLog) -> DataFrame:
    """Decode the ``packed`` column of terminal reports and quarantine undecodable values."""
    run_log.set_aside("unpack", find_undecodable_values(reports, "report_id", "packed"))
    return unpack_fields(reports, "report_id", "packed")
