"""Parsing the servers' ISO 8601 creation times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T', time, optional fraction, then 'Z', an offset or nothing (read as UTC).
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"


def parse_iso_utc(col: Column) -> Column:
    """The instant an ISO 8601 string names; null for anything else (junk, epoch digits, empty).

    A string without a zone is read as UTC, whatever the session time zone.
    """
    zoned = F.when(col.rlike(ZONE_PATTERN), col).otherwise(F.concat(col, F.lit("Z")))
    return F.when(col.rlike(ISO_PATTERN), F.try_to_timestamp(zoned)).otherwise(F.lit(None).cast("timestamp"))


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp; jobs run with the session time zone set to UTC."""
    return F.to_date(ts)


def utc_month(ts: Column) -> Column:
    """First day of the calendar month of a timestamp."""
    return F.trunc(F.to_date(ts), "month")
