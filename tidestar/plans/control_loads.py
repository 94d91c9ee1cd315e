"""Incremental loads whose watermarks are stored in a control table, where operators can set them."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidestar.functions.stamps import DEFAULT_TIMESTAMP, TIMESTAMP_COLUMN
from tidestar.operators.merge import ACTION, MergeResult, merge_rows, upsert
from tidestar.plans.results import LoadResult
from tidestar.session import (
    capture_exceptions,
    run_concurrently,
    create_small_dataframe,
)
from tidestar.sources.base import Source, SourceTable
from tidestar.tables import Layer, Table

CONTROL_SCHEMA = (
    f"table_name string, {TIMESTAMP_COLUMN} timestamp_ntz, load_date timestamp_ntz"
)


def get_stored_watermark(control: DataFrame, table_name: str) -> datetime:
    """Return the watermark for the exact table name, or ``DEFAULT_TIMESTAMP`` if missing or null."""
    row = (
        control.filter(F.col("table_name") == table_name)
        .select(TIMESTAMP_COLUMN)
        .first()
    )
    return (row and row[TIMESTAMP_COLUMN]) or DEFAULT_TIMESTAMP


def scan_incremental(
    source: Source, table: SourceTable, control: DataFrame
) -> DataFrame:
    """Read the source rows that changed since the table's stored watermark."""
    return source.read(table, after=get_stored_watermark(control, table.name))


def set_watermarks(
    control: Table, watermarks: Mapping[str, datetime], load_time: datetime
) -> None:
    """Upsert the given tables' watermarks, truncated to seconds, leaving other rows unchanged."""
    entries = [
        (name, watermark.replace(microsecond=0), load_time)
        for name, watermark in watermarks.items()
    ]
    delta = create_small_dataframe(control.spark, entries, CONTROL_SCHEMA)
    control.replace(
        merge_rows(control.read(), delta, "table_name").drop(ACTION).coalesce(1)
    )


def store_changes(
    source: Source, raw: Layer, control: Table, table: SourceTable
) -> tuple[datetime, MergeResult]:
    """Upsert changes since the stored watermark without advancing it; return it and the result."""
    watermark = get_stored_watermark(control.read(), table.name)
    return watermark, upsert(
        raw.table(table.name), source.read(table, after=watermark), table.key
    )


def next_watermark(
    watermark: datetime,
    max_timestamp: datetime,
    load_time: datetime,
    settle: timedelta | None = None,
) -> datetime:
    """Return the new watermark after loading rows from ``watermark`` up to ``max_timestamp``.

    ``settle`` is subtracted from that timestamp, which comes from the source's clock. ``load_time``
    can only lower the result, so it is safe for the local clock to run ahead.
    """
    if settle is not None:
        max_timestamp = max(watermark, min(max_timestamp, load_time) - settle)
    return max_timestamp.replace(microsecond=0)


def sync_by_control_table(
    source: Source,
    raw: Layer,
    control: Table,
    tables: Sequence[SourceTable],
    *,
    load_time: datetime | None = None,
    settle: timedelta | None = None,
) -> list[LoadResult]:
    """Load each existing raw table from its stored watermark; one failure doesn't stop the rest.

    The watermark advances only after the rows are written, and no further than their latest
    timestamp, so a load interrupted at any point is safe to retry.

    A source with ongoing writes may still commit rows with timestamps older than those just read.
    ``settle`` is the maximum commit delay: the watermark lags the latest timestamp by that much,
    and rows after it are fetched again on the next run.
    """
    settings = {"source": source, "raw": raw, "control": control, "tables": tables}
    if missing := [name for name, value in settings.items() if not value]:
        raise ValueError(f"missing settings: {', '.join(missing)}")
    load_time = load_time or datetime.now()
    control.ensure_columns(StructType.fromDDL(CONTROL_SCHEMA))

    load_table = capture_exceptions(partial(store_changes, source, raw, control))
    results, new_watermarks = [], {}
    for table, outcome in zip(tables, run_concurrently(raw.spark, load_table, tables)):
        if isinstance(outcome, Exception):
            results.append(LoadResult.of_error(table.name, outcome))
            continue
        watermark, merge_result = outcome
        results.append(LoadResult.of_merge(table.name, merge_result, watermark))
        if merge_result.delta_rows:
            new_watermarks[table.name] = next_watermark(
                watermark, merge_result.newest_stamp, load_time, settle
            )
    if new_watermarks:
        set_watermarks(control, new_watermarks, load_time)
    return results
