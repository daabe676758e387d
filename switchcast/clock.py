"""Reference dates and timestamps for a run, all derived from a single ``as_of``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

BUCKET_MINUTES = 30


def check_bucket_width(minutes: int) -> int:
    """Validate that the width divides an hour evenly, so that no hour ends in a partial bucket."""
    if minutes < 1 or 60 % minutes:
        raise ValueError(f"a bucket width must divide 60 minutes, got {minutes}")
    return minutes


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


@dataclass(frozen=True)
class RunClock:
    """A fixed clock shared by all steps of a run, so that they agree on the current bucket."""

    as_of: datetime
    bucket_minutes: int = BUCKET_MINUTES

    def __post_init__(self) -> None:
        check_bucket_width(self.bucket_minutes)
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of is a time on the switch's own clock and must have no zone"
            )

    @property
    def bucket(self) -> timedelta:
        return timedelta(minutes=self.bucket_minutes)

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def yesterday(self) -> date:
        return self.today - timedelta(days=1)

    @property
    def midnight(self) -> datetime:
        return datetime.combine(self.today, time.min)

    @property
    def closed_buckets(self) -> int:
        """The number of completed buckets today."""
        return (self.as_of - self.midnight) // self.bucket

    @property
    def cutoff(self) -> datetime:
        """The start of the bucket that contains ``as_of``."""
        return self.midnight + self.closed_buckets * self.bucket

    @property
    def horizon(self) -> datetime:
        """The last timestamp to forecast: one bucket past the cutoff."""
        return self.cutoff + self.bucket
