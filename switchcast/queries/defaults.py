"""Default dates and timestamps for queries. Scheduled runs pass their own values."""

from datetime import date, datetime

AS_OF = datetime(2024, 1, 30, 14, 47, 10)
FIRST_RUN_OF_DAY = datetime(2024, 1, 31, 0, 10)

NIGHTLY_RUNS = tuple(datetime(2024, 1, day) for day in (28, 29, 30, 31))
SECOND_DELIVERY = datetime(2024, 1, 30)

HISTORY_START = date(2023, 12, 27)
LOG_START = date(2024, 1, 27)

# The most recent days in the long-term summary.
TEST_DAYS = (date(2024, 1, 22), date(2024, 1, 24), date(2024, 1, 25))
