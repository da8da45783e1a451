"""Date and time expressions that do not depend on the session time zone.

Raw timestamps are UTC instants.  Calendar dates are derived from their epoch
value, so a job gives the same dates whatever ``spark.sql.session.timeZone``
the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall(ts: str | Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_(ts)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(col_(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_date(ts: str | Column, zone: str | Column) -> Column:
    """The calendar date of an instant on the wall clock of an IANA time zone (a zone-name column)."""
    zone = col_(zone)
    return F.to_date(F.convert_timezone(F.lit("UTC"), zone, utc_wall(ts)))


def date_range(start: str | Column, end: str | Column) -> Column:
    """Every date from start to end inclusive; empty (never counting down) when start > end."""
    start, end = col_(start), col_(end)
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>"))


def weekday_count(first: str | Column, last: str | Column) -> Column:
    """Number of Monday-to-Friday dates in [first, last]; 0 when either is null or first > last."""
    first, last = col_(first), col_(last)
    n_days = F.datediff(last, first) + 1
    offset = F.weekday(first)  # 0 = Monday

    def weekdays_before(x: Column) -> Column:
        # weekdays among positions [0, x) of a week grid that starts on Monday
        return F.floor(x / 7) * 5 + F.least(x % 7, F.lit(5))

    count = weekdays_before(offset + n_days) - weekdays_before(offset)
    return F.when(first.isNull() | last.isNull() | (n_days <= 0), F.lit(0)).otherwise(count).cast("bigint")
