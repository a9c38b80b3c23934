"""UTC calendar helpers that do not depend on the session time zone.

Spark's ``to_date`` and ``year`` on a timestamp use the session time zone. Reports here
are defined on the UTC calendar, so dates are derived from the instant's microseconds
since the epoch, and durations are fixed lengths of microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_as_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts) -> Column:
    return F.year(utc_date(ts))


def utc_quarter(ts) -> Column:
    return F.quarter(utc_date(ts))


def micros_between(later, earlier) -> Column:
    """Exact microseconds from ``earlier`` to ``later``."""
    return F.unix_micros(_as_col(later)) - F.unix_micros(_as_col(earlier))
