"""Incremental loads that derive their watermark from the target table.

Because the watermark is part of the data, both are committed atomically. An interrupted run can
safely be restarted.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidestar.functions.nulls import all_not_null
from tidestar.functions.stamps import (
    DEFAULT_TIMESTAMP,
    TIMESTAMP_COLUMN,
    timestamp_literal,
)
from tidestar.operators.conform import conform_to_schema, truncate_timestamps
from tidestar.operators.merge import staged_merge, upsert
from tidestar.operators.watermark import filter_after_watermark, get_table_watermark
from tidestar.plans.evolving_loads import Prepared, load_evolving
from tidestar.plans.results import LoadResult
from tidestar.sources.base import Source, SourceTable
from tidestar.tables import Layer, Table
from tidestar.tables.scratch import materialize, temporary_copy


def sync_by_target_watermark(
    source: Source, raw: Layer, tables: Sequence[SourceTable]
) -> list[LoadResult]:
    """Incrementally sync the raw tables with their sources, stopping at the first error.

    Missing tables and columns are created even if there are no rows to load. Timestamps are
    truncated to milliseconds, so the latest rows may be fetched again; the upsert is idempotent.
    """

    def prepare_load(
        table: SourceTable, target: Table, declared_schema: StructType | None
    ) -> Prepared:
        watermark = (
            get_table_watermark(target) if target.exists() else DEFAULT_TIMESTAMP
        )
        source_df = source.read(table, after=watermark)
        base = target.widened(declared_schema or source_df.schema)
        delta_df = truncate_timestamps(conform_to_schema(source_df, base.schema))
        with staged_merge(target, base, delta_df, table.key) as merge:
            return merge.draft, LoadResult.of_merge(table.name, merge, watermark)

    return load_evolving(source, raw, tables, prepare_load)


def sync_table(target: Table, source: DataFrame, key: str) -> LoadResult:
    """Upsert the source rows that are newer than the target's watermark, without modifying them."""
    watermark = get_table_watermark(target)
    merge = upsert(target, filter_after_watermark(source, watermark), key)
    return LoadResult.of_merge(target.name, merge, watermark)


def sync_with_lookback(
    target: Table, source: DataFrame, key: str, lookback: timedelta
) -> tuple[LoadResult, DataFrame]:
    """Load from ``lookback`` before the watermark to capture late-arriving rows.

    Also returns the recovered rows: inserts and updates that a regular load would have missed.
    """
    before_df = target.read()
    watermark = get_table_watermark(target)
    start = watermark - min(lookback, watermark - datetime.min)
    merge = upsert(target, filter_after_watermark(source, start), key)

    def filter_to_lookback(df: DataFrame) -> DataFrame:
        return filter_after_watermark(df, start).filter(
            F.col(TIMESTAMP_COLUMN) <= timestamp_literal(watermark)
        )

    recovered_df = materialize(
        filter_to_lookback(target.read()).subtract(filter_to_lookback(before_df))
    )
    return LoadResult.of_merge(target.name, merge, start), recovered_df


def sync_with_soft_deletes(
    target: Table, source: DataFrame, key: str, deleted_at: datetime
) -> LoadResult:
    """Load by watermark, then soft-delete the rows that are no longer in the source.

    A soft-deleted row keeps its values and the time its deletion was first detected. It is restored
    if its key reappears. Apart from the delta, only the source's key column is read.
    """
    target.ensure_columns(
        StructType.fromDDL("is_deleted boolean, deleted_at timestamp_ntz")
    )
    marker_defaults = {
        "is_deleted": F.lit(False),
        "deleted_at": F.lit(None).cast("timestamp_ntz"),
    }
    result = sync_table(target, source.withColumns(marker_defaults), key)
    _update_soft_delete_markers(target, source.select(key), key, deleted_at)
    return result


def _update_soft_delete_markers(
    target: Table, source_keys_df: DataFrame, key: str, deleted_at: datetime
) -> None:
    """Rewrite the partitions where ``is_deleted`` is stale, or null because the column is new."""
    base = target.current()
    target_df = target.read(base)
    partitioning = base.partitioning
    was_deleted = F.coalesce("is_deleted", F.lit(False))
    is_missing = F.col("_present").isNull()
    stale_markers_df = (
        target_df.filter(all_not_null(key))
        .join(source_keys_df.withColumn("_present", F.lit(True)), key, "left")
        .filter(was_deleted != is_missing)
        .groupBy(key, is_missing.alias("_gone"))
        .agg(F.collect_set(partitioning.number()).alias("_partitions"))
    )
    with temporary_copy(
        stale_markers_df, partitions=F.flatten(F.collect_set("_partitions"))
    ) as updates:
        partitions = {*updates.metrics["partitions"]}
        partitions |= partitioning.numbers_in(
            target_df.filter(F.col("is_deleted").isNull())
        )
        is_deleted = F.coalesce("_gone", was_deleted)
        deletion_time = F.when(
            is_deleted, F.coalesce("deleted_at", timestamp_literal(deleted_at))
        )
        updated_df = (
            target.read(base, partitions)
            .join(updates.rows.select(key, "_gone"), key, "left")
            .withColumns({"is_deleted": is_deleted, "deleted_at": deletion_time})
        )
        target.draft(base, updated_df, replacing=partitions).publish()
