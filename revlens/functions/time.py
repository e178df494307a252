"""Review time helpers.

Review times are epoch milliseconds.  The calendar year is always the UTC
year, computed with integer arithmetic so it does not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000


def epoch_day(millis: Column | str) -> Column:
    """Whole days since 1970-01-01 UTC, rounded down (also for negative values)."""
    m = F.col(millis) if isinstance(millis, str) else millis
    return ((m - F.pmod(m, F.lit(MILLIS_PER_DAY))) / F.lit(MILLIS_PER_DAY)).try_cast("int")


def review_month(millis: Column | str) -> Column:
    """UTC calendar month (1 to 12) of an epoch-millisecond instant; NULL stays NULL."""
    return F.month(F.date_from_unix_date(epoch_day(millis))).cast("int")


def review_year(millis: Column | str) -> Column:
    """UTC calendar year of an epoch-millisecond instant; NULL stays NULL."""
    return F.year(F.date_from_unix_date(epoch_day(millis))).cast("int")
