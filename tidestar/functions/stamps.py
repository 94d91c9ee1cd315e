"""Helpers for last-updated timestamps and other timestamps without a time zone.

``date_trunc``, ``date_format`` and ``lit(datetime)`` all convert through the session time zone,
which shifts timestamps that fall in a DST gap. These expressions stay in ``timestamp_ntz``.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_COLUMN = "last_updated_date"
"""The last-updated timestamp column present in every source table."""

DEFAULT_TIMESTAMP = datetime(1900, 1, 1)
"""The initial watermark for a table that has never been loaded."""


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that supports predicate pushdown to Parquet and JDBC."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def timestamp_or_default(timestamp: Column) -> Column:
    """Replace a null timestamp with ``DEFAULT_TIMESTAMP``."""
    return F.coalesce(timestamp, timestamp_literal(DEFAULT_TIMESTAMP))


def truncate_to_millis(timestamp: Column) -> Column:
    """Truncate the timestamp to millisecond precision without rounding."""
    return _truncate(timestamp, 1_000)


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate the timestamp to second precision without rounding."""
    return _truncate(timestamp, 1_000_000)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def format_seconds(timestamp: Column) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(timestamp.cast("string"), 1, 19)


def format_millis(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSS``, truncating or padding to three fractional digits."""
    fraction = F.rpad(F.substring(timestamp.cast("string"), 21, 3), 3, "0")
    return F.concat(format_seconds(timestamp), F.lit("."), fraction)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return ((end - start).cast("decimal(24,6)") * 1_000_000).cast("bigint")


def _truncate(timestamp: Column, unit_micros: int) -> Column:
    micros_of_minute = (F.extract(F.lit("SECOND"), timestamp) * 1_000_000).cast("int")
    return timestamp - F.expr("INTERVAL '0.000001' SECOND") * (
        micros_of_minute % unit_micros
    )
