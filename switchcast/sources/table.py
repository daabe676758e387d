"""Read and write interfaces shared by file-based and database tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Calendar days of a table's time column; None selects rows with a null timestamp.
Days = Collection[date | None]

# Callback that receives the rows rejected by a table's constraints, with a ``reason`` column.
RejectHandler = Callable[[DataFrame], object]


class Source(Protocol):
    def columns(self) -> StructType:
        """Return the physical schema, which may differ from the declared schema."""

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the table in its declared schema, optionally filtered to ``days``."""

    def day_stamps(self) -> dict[date, str] | None:
        """Return a change-detection fingerprint per day, or None if not partitioned by day."""


class Table(Source, Protocol):
    """A writable table. Every write is atomic and returns the number of rows written.

    A rejected row fails the write unless an ``on_refused`` handler is provided.
    """

    def append(self, rows: DataFrame, on_refused: RejectHandler | None = None) -> int:
        """Append ``rows`` to the table."""

    def replace(self, rows: DataFrame, on_refused: RejectHandler | None = None) -> int:
        """Overwrite the table with ``rows``, leaving it unchanged if no rows can be written."""

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        on_refused: RejectHandler | None = None,
    ) -> int:
        """Insert ``rows``, replacing existing rows with the same keys. Matching is null-safe."""
