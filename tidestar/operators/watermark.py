"""High-water marks: finding a table's latest change timestamp and filtering for later rows.

The comparison is strict and excludes null timestamps. A late-arriving row with a timestamp at or
below the watermark is therefore missed; ``plans.watermark_loads.sync_with_lookback`` handles those.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidestar.functions.stamps import (
    DEFAULT_TIMESTAMP,
    TIMESTAMP_COLUMN,
    timestamp_or_default,
    timestamp_literal,
)
from tidestar.tables import Table


def newest_stamp(df: DataFrame) -> datetime:
    """Return the latest timestamp, or ``DEFAULT_TIMESTAMP`` if there is none."""
    return df.agg(F.max(TIMESTAMP_COLUMN)).first()[0] or DEFAULT_TIMESTAMP


def watermark_subquery(df: DataFrame) -> Column:
    """Return ``newest_stamp`` as a subquery. Spark can push it down to files, but not databases."""
    return df.agg(timestamp_or_default(F.max(TIMESTAMP_COLUMN))).scalar()


def get_table_watermark(table: Table) -> datetime:
    """Return the stored table's latest timestamp, or ``DEFAULT_TIMESTAMP`` if there is none.

    The value is recorded on every write. The table is only scanned if a later write overwrote the
    partition that contained it with older timestamps.
    """
    version = table.current()
    if version.is_empty:
        return DEFAULT_TIMESTAMP
    return version.newest_stamp or newest_stamp(table.read(version))


def filter_after_watermark(df: DataFrame, watermark: datetime | Column) -> DataFrame:
    """Return the rows with a timestamp strictly after the watermark."""
    lower_bound = (
        timestamp_literal(watermark) if isinstance(watermark, datetime) else watermark
    )
    return df.filter(F.col(TIMESTAMP_COLUMN) > lower_bound)
