"""Expressions for timezone-naive UTC timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``date_format`` and ``unix_micros`` all depend on the session time zone, which shifts timestamps
around daylight-saving transitions. These helpers do not, so results are the same in any session.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
UNITS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

EPOCH = datetime(1970, 1, 1)

# Epoch milliseconds of the first instant of year 1 and the last of year 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def as_utc(moment: datetime) -> datetime:
    """Convert a timezone-aware ``moment`` to naive UTC. Naive input is assumed to be UTC already."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def wall_clock() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def floor_time(moment: datetime, interval: timedelta) -> datetime:
    """Round ``moment`` down to an epoch-aligned ``interval`` boundary."""
    return EPOCH + (as_utc(moment) - EPOCH) // interval * interval


def format_partition_date(moment: datetime) -> str:
    """Format the UTC date of ``moment`` as a daily partition value."""
    return as_utc(moment).date().isoformat()


def literal_sql(value: datetime | timedelta) -> str:
    """Build a SQL ``TIMESTAMP_NTZ`` or ``INTERVAL`` literal."""
    if isinstance(value, timedelta):
        return f"INTERVAL '{value.total_seconds():.6f}' SECOND"
    return f"TIMESTAMP_NTZ '{as_utc(value).isoformat(' ')}'"


def epoch_seconds_sql(timestamp: str) -> str:
    """Build SQL that converts ``timestamp`` to whole epoch seconds."""
    return f"CAST({timestamp} - {literal_sql(EPOCH)} AS BIGINT)"


def epoch_micros_sql(timestamp: str) -> str:
    """Build SQL that converts ``timestamp`` to epoch microseconds."""
    return f"CAST({_elapsed_sql(literal_sql(EPOCH), timestamp)} * 1000000 AS BIGINT)"


def from_epoch_sql(offset: str, unit: timedelta = SECOND) -> str:
    """Build SQL for the timestamp ``offset`` units after the epoch."""
    return f"({literal_sql(EPOCH)} + {literal_sql(unit)} * ({offset}))"


def format_iso_sql(timestamp: str) -> str:
    """Build SQL that formats ``timestamp`` like ``2024-01-29T05:00:00``, without fractional seconds or a time zone."""
    return f"replace(substring_index(CAST({timestamp} AS STRING), '.', 1), ' ', 'T')"


def _elapsed_sql(start: str, end: str) -> str:
    return f"CAST({end} - {start} AS DECIMAL(18,6))"


def instant(moment: datetime) -> Column:
    """Return ``moment`` as a ``TIMESTAMP_NTZ`` literal."""
    return expr(literal_sql(moment))


def in_range(
    timestamp: str, start: datetime | None = None, end: datetime | None = None
) -> Column:
    """Check whether ``start <= timestamp < end``. Either bound may be omitted."""
    conditions = [
        f"{timestamp} {op} {literal_sql(bound)}"
        for op, bound in ((">=", start), ("<", end))
        if bound
    ]
    return expr(" AND ".join(conditions) or "true")


def shift_time(timestamp: str, offset: timedelta) -> Column:
    """Add a fixed ``offset`` to ``timestamp``."""
    return expr(f"{timestamp} + {literal_sql(offset)}")


def bucket_start(timestamp: str, interval: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket containing ``timestamp``.

    This is a tumbling window, so only one is allowed per ``select`` or ``groupBy``, and null timestamps are dropped.
    """
    return expr(f"window({timestamp}, '{interval // MICROSECOND} microseconds').start")


def nearest_minute(timestamp: str) -> Column:
    """Round ``timestamp`` to the nearest minute, with ties rounded to even."""
    minutes = (
        f"CAST(bround({_elapsed_sql(literal_sql(EPOCH), timestamp)} / 60) AS BIGINT)"
    )
    return expr(from_epoch_sql(minutes, MINUTE))


def seconds_between(start: str, end: str) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return expr(f"CAST({_elapsed_sql(start, end)} AS DOUBLE)")


def units_between(start: str, end: str, unit: timedelta) -> Column:
    """Return the signed number of ``unit`` intervals from ``start`` to ``end``, rounded up."""
    return expr(
        f"CAST(ceil({_elapsed_sql(start, end)} / {int(unit.total_seconds())}) AS BIGINT)"
    )


def as_zoned(timestamp: str) -> Column:
    """Convert ``timestamp`` to the same instant as a ``TIMESTAMP_LTZ``, the only type a watermark accepts."""
    return expr(f"timestamp_seconds({_elapsed_sql(literal_sql(EPOCH), timestamp)})")
