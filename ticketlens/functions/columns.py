"""Column expressions shared by the analyses.

All of them are plain Spark functions, so they stay inside whole-stage code
generation. Timestamps are ``timestamp_ntz`` (wall-clock, no zone); calendar
fields are read with ``year``/``month``/``hour``/``weekday``, which never
convert through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

# Status words that close a ticket (matched on the lower-cased status).
CLOSED_STATUSES = ("closed", "resolved", "done")

# Lower-cased priority fragments that mark the high and low classes.
HIGH_PRIORITY_WORDS = ("high", "critical", "urgent")
LOW_PRIORITY_WORDS = ("low",)

# Full English weekday names, Monday first (``weekday`` numbers them 0-6).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Lower-cased column-name fragments that mark a date or time column.
DATE_NAME_WORDS = ("date", "time", "created", "resolved", "updated")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_micros(created="created", resolved="resolved") -> Column:
    """Signed microseconds from ``created`` to ``resolved``; null if either is.

    The difference of two ``timestamp_ntz`` values is a day-time interval,
    read as exact seconds with six decimals: no time zone is involved.
    """
    seconds = (col(resolved) - col(created)).cast("decimal(38,6)")
    return (seconds * 1_000_000).cast("long")


def micros_between(start, end) -> Column:
    """Signed microseconds from ``start`` to ``end`` (wall-clock timestamps)."""
    return duration_micros(start, end)


def resolution_hours(created="created", resolved="resolved") -> Column:
    """Fractional, signed hours from creation to resolution."""
    return duration_micros(created, resolved) / F.lit(float(MICROS_PER_HOUR))


def mean_hours(micros: Column) -> Column:
    """Aggregate: mean of the non-null microseconds, in hours.

    The sum is exact and divided once, so the mean is the same however rows are partitioned.
    """
    mean = F.try_divide(F.sum(micros.cast("decimal(38,0)")), F.count(micros))
    return mean.cast("double") / F.lit(float(MICROS_PER_HOUR))


def round2(c) -> Column:
    """Round to two decimals, halves to even, on the binary value of ``100 * c``."""
    return F.rint(col(c) * 100.0) / 100.0


def period(ts="created") -> Column:
    """``yyyy-MM`` of a timestamp; text order is time order."""
    t = col(ts)
    return F.when(t.isNotNull(), F.format_string("%04d-%02d", F.year(t), F.month(t)))


def day_name(ts="created") -> Column:
    """Full English weekday name of a timestamp."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    t = col(ts)
    return F.when(t.isNotNull(), F.element_at(names, F.weekday(t) + 1))


def iso_date(ts) -> Column:
    """``YYYY-MM-DD`` of a timestamp, without any time-zone conversion."""
    t = col(ts)
    return F.format_string("%04d-%02d-%02d", F.year(t), F.month(t), F.dayofmonth(t))


def priority_class(priority="priority") -> Column:
    """'high' for high/critical/urgent labels, else 'low' for low labels, else null."""
    p = F.lower(col(priority))
    high = F.lit(False)
    for word in HIGH_PRIORITY_WORDS:
        high = high | p.contains(word)
    low = F.lit(False)
    for word in LOW_PRIORITY_WORDS:
        low = low | p.contains(word)
    return F.when(high, F.lit("high")).when(low, F.lit("low"))


def is_closed(status="status", closed=CLOSED_STATUSES) -> Column:
    """Lower-cased status is exactly one of the closed words (null for null)."""
    return F.lower(col(status)).isin(*closed)


def is_open(status="status", closed=CLOSED_STATUSES) -> Column:
    """Open backlog test: a null status is open, otherwise not exactly closed."""
    return ~F.coalesce(is_closed(status, closed), F.lit(False))


def stale_cutoff(as_of, days: int = 30) -> Column:
    return F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))


def is_stale(as_of, days: int = 30, status="status", updated="updated",
             closed=CLOSED_STATUSES) -> Column:
    """Non-null, not-closed status and an update strictly before ``as_of - days``."""
    s = col(status)
    u = col(updated)
    return (s.isNotNull() & ~is_closed(s, closed) & u.isNotNull()
            & (u < stale_cutoff(as_of, days)))


def is_active_status(status="status", closed=CLOSED_STATUSES) -> Column:
    """Non-empty status whose lower-cased text contains no closed word."""
    s = col(status)
    pattern = "|".join(closed)
    return s.isNotNull() & (s != "") & ~F.lower(s).rlike(pattern)


def is_date_name(name_col) -> Column:
    """Column-name test of the profiler: the lower-cased name holds a date word."""
    n = F.lower(col(name_col))
    hit = F.lit(False)
    for word in DATE_NAME_WORDS:
        hit = hit | n.contains(word)
    return hit
