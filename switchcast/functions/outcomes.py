"""Row filters and response code classification for the switch log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchcast.functions.timegrid import interval_literal

# The message type of a financial response, the response codes that determine its outcome, and the
# stored outcome labels.
RESPONSE_TYPE = 210
SUCCESS_CODE = "00"
SYSTEM_FAILURE_CODES = ("Q1", "Q2", "Q4", "Q6", "68", "91", "92")
SUCCESS = "sukses"
SYSTEM_FAILURE = "gagal_sistem"
BUSINESS_FAILURE = "gagal_bisnis"

# Allowed lateness for transactions in live monitoring.
MAX_DELAY = timedelta(hours=24)


def is_response(message_type: int = RESPONSE_TYPE) -> Column:
    """Whether a row has ``message_type``. Using one type avoids double-counting transactions."""
    return F.col("isocode") == message_type


def arrived_in_time() -> Column:
    """Whether a row has an event time and was received within :data:`MAX_DELAY` of it."""
    return F.col("tanggal") >= F.col("received_at") - interval_literal(MAX_DELAY)


def is_successful() -> Column:
    """Whether ``responcode`` exactly matches the success code. A null code is a failure."""
    return F.col("responcode").eqNullSafe(SUCCESS_CODE)


def is_system_failure(codes: Sequence[str] = SYSTEM_FAILURE_CODES) -> Column:
    """Whether ``responcode`` indicates a bank system failure; null if the code is null."""
    return F.col("responcode").isin(*codes)


def classify_outcome(
    system_failure_codes: Sequence[str] = SYSTEM_FAILURE_CODES,
) -> Column:
    """Map ``responcode`` to an ``is_success`` label. Other or null codes are business failures."""
    return (
        F.when(is_successful(), SUCCESS)
        .when(is_system_failure(system_failure_codes), SYSTEM_FAILURE)
        .otherwise(BUSINESS_FAILURE)
        .alias("is_success")
    )
