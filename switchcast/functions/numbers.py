"""Numeric guards. Spark orders NaN above every number, so a plain ``x > 0`` is true for NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < math.inf, value)


def positive_or_null(value: Column, tolerance: float = 0.0) -> Column:
    """Return ``value`` if it is finite and greater than ``tolerance``, otherwise null."""
    return F.when((value > tolerance) & (value < math.inf), value)


def exact(value: Column) -> Column:
    """Cast an integer to a decimal wide enough to square and sum it without losing precision."""
    return value.cast("decimal(38,0)")
