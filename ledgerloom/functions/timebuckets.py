"""UTC time buckets that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAIN_SECONDS = {"minute": 60, "hour": 3600, "day": 86400}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_bucket(ts: Column | str, grain: str) -> Column:
    """Start of the UTC minute, hour or day holding ``ts``, as a timestamp."""
    seconds = GRAIN_SECONDS[grain]
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / seconds) * seconds)


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return utc_bucket(ts, "hour")
