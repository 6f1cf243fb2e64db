"""Column expressions shared by batch and streaming jobs.

All time arithmetic is done on microseconds since the Unix epoch, so bucket
boundaries do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts, width_s: int) -> Column:
    """Start of the ``width_s``-second bucket holding ``ts``, buckets aligned to the epoch."""
    w = int(width_s) * MICROS
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(w)))


def bucket_index(ts, width_s: int) -> Column:
    """Integer number of the epoch-aligned bucket holding ``ts``."""
    w = int(width_s) * MICROS
    us = F.unix_micros(col(ts))
    return ((us - F.pmod(us, F.lit(w))) / F.lit(w)).cast("bigint")


def index_to_start(idx, width_s: int) -> Column:
    return F.timestamp_micros(col(idx) * F.lit(int(width_s) * MICROS))


def seconds_between(later, earlier) -> Column:
    """Difference of two timestamps in seconds, as a double with microsecond precision."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400 * MICROS)).cast("int"))


def batch_method(request) -> Column:
    """Batch rule: the run of ASCII capitals at the very start of the request, else NULL."""
    return F.nullif(F.regexp_extract(col(request), r"^[A-Z]+", 0), F.lit(""))


def _live_token(request, number: int, other: str) -> Column:
    """The first or second white-space token if there are two or more, else ``other``."""
    token = F.regexp_extract(col(request), r"^\s*(\S+)\s+(\S+)", number)
    return F.when(token != "", token).otherwise(F.lit(other))


def live_method(request) -> Column:
    """Live rule: first white-space token when there are two or more, else 'UNKNOWN'."""
    return _live_token(request, 1, "UNKNOWN")


def live_endpoint(request) -> Column:
    """Live rule: second white-space token when there are two or more, else 'unknown_path'."""
    return _live_token(request, 2, "unknown_path")


def round_half_up(x, places: int = 2) -> Column:
    """floor(x * 10^places + 0.5) / 10^places, the display rounding of the dashboard."""
    scale = float(10 ** places)
    return F.floor(col(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def sample_std(values: list[Column]) -> Column:
    """Sample standard deviation of a fixed list of columns; NULL if any is NULL."""
    n = len(values)
    mean = sum(values[1:], values[0]) / F.lit(float(n))
    ss = sum(((v - mean) * (v - mean) for v in values[1:]), (values[0] - mean) * (values[0] - mean))
    return F.sqrt(ss / F.lit(float(n - 1)))


def mean_of(values: list[Column]) -> Column:
    return sum(values[1:], values[0]) / F.lit(float(len(values)))


def max_of(values: list[Column]) -> Column:
    """Largest of the columns, NULL if any is NULL (``greatest`` alone skips NULLs)."""
    any_null = F.lit(False)
    for v in values:
        any_null = any_null | v.isNull()
    return F.when(~any_null, F.greatest(*values))


def min_of(values: list[Column]) -> Column:
    any_null = F.lit(False)
    for v in values:
        any_null = any_null | v.isNull()
    return F.when(~any_null, F.least(*values))
