"""Archive the raw log partitioned by day, so downstream jobs read only the partitions they need."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchcast.sources.parquet import ParquetTable

logger = logging.getLogger(__name__)

_DELIVERIES_KEY = "deliveries"


def ingest_delivery(
    delivery_id: str, df: DataFrame, archive: ParquetTable
) -> dict[date | None, int]:
    """Append a delivery to the archive and return the number of rows added per day partition.

    ``delivery_id`` is recorded in the same commit, so ingesting a delivery again is a no-op.
    """
    ingested_ids = archive.marks().get(_DELIVERIES_KEY, [])
    if delivery_id in ingested_ids:
        logger.info("delivery %s has landed before", delivery_id)
        return {}
    archive.append(df, marks={_DELIVERIES_KEY: [*ingested_ids, delivery_id]})
    daily_counts = (
        archive.read_last_write().groupBy(F.to_date(archive.time_column)).count()
    )
    added_by_day = dict(daily_counts.collect())
    for day, count in added_by_day.items():
        logger.info("delivery %s added %d rows to %s", delivery_id, count, day)
    return added_by_day
