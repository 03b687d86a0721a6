"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_midnight(date: Column) -> Column:
    """The instant that starts ``date`` in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))
