"""Streaming upserts that keep the latest version of each key, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidestar.functions.nulls import all_not_null, any_null
from tidestar.functions.stamps import TIMESTAMP_COLUMN
from tidestar.operators.merge import upsert
from tidestar.operators.newest import get_latest_per_key
from tidestar.plans.marts import Mart
from tidestar.plans.summaries import BY_REGION_AND_MONTH, RevenueSummary
from tidestar.sources.feeds import CHANGE_ID, COMMITTED_AT
from tidestar.star import SALES
from tidestar.streaming.batches import MicroBatch, process_available
from tidestar.tables import Layer, Table


def stream_upsert(
    changes_df: DataFrame, target: Table, key: str, quarantine: Table, checkpoint: str
) -> None:
    """Upsert changes into a raw table, quarantining those with a null key or timestamp.

    Adds a ``change_id`` column to the table to break timestamp ties across batches.
    """
    target.ensure_columns(changes_df.drop(COMMITTED_AT).schema)

    def process_batch(batch: MicroBatch) -> None:
        valid_df = _quarantine_incomplete_rows(
            batch, [key, TIMESTAMP_COLUMN], quarantine
        )
        upsert(target, _get_latest_versions(valid_df, [key]), key, only_if=_is_newer())

    process_available(changes_df, checkpoint, process_batch)


def stream_mart(
    changes_df: DataFrame, model: Mart, marts: Layer, quarantine: Table, checkpoint: str
) -> None:
    """Upsert into a mart directly from raw changes, bypassing the raw table.

    Changes with a null timestamp are quarantined, as are those with a null key, which a later
    upsert could never match.
    """
    key_columns = [
        model.staging.columns[name] for name in model.staging.keys[model.unique_key]
    ]
    target = model.table(marts)
    target.ensure_columns(model.rows_for(changes_df, CHANGE_ID).schema)

    def process_batch(batch: MicroBatch) -> None:
        valid_df = _quarantine_incomplete_rows(
            batch, [*key_columns, TIMESTAMP_COLUMN], quarantine
        )
        updates_df = model.rows_for(
            _get_latest_versions(valid_df, key_columns), CHANGE_ID
        )
        upsert(target, updates_df, model.unique_key, only_if=_is_newer())

    process_available(changes_df, checkpoint, process_batch)


def stream_region_revenue(
    changes_df: DataFrame, sales_table: Table, totals_table: Table, checkpoint: str
) -> None:
    """Incrementally maintain revenue by region and month, retracting superseded versions.

    ``sales_table`` holds the version of each sale that is included in the totals. Changes with a
    null sale ID or timestamp are ignored.
    """
    projected_df = changes_df.select(
        SALES.key, "regionid", "saledate", "saleamount", TIMESTAMP_COLUMN, CHANGE_ID
    )
    sales_table.ensure_columns(projected_df.schema)
    summary = RevenueSummary(sales_table, totals_table, BY_REGION_AND_MONTH)
    summary.catch_up()

    def process_batch(batch: MicroBatch) -> None:
        summary.upsert(
            _get_latest_versions(batch.rows, [SALES.key]), only_if=_is_newer()
        )

    process_available(
        projected_df.filter(all_not_null(SALES.key, TIMESTAMP_COLUMN)),
        checkpoint,
        process_batch,
    )


def _quarantine_incomplete_rows(
    batch: MicroBatch, required_columns: Sequence[str], quarantine: Table
) -> DataFrame:
    """Quarantine rows with a null in any required column and return the valid rows."""
    reason = F.concat_ws(
        ",", *(F.when(any_null(name), f"missing_{name}") for name in required_columns)
    )
    rejected_df = batch.rows.filter(any_null(*required_columns))
    batch.append_once(quarantine, rejected_df.withColumn("reason", reason))
    return batch.rows.filter(all_not_null(*required_columns))


def _get_latest_versions(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return get_latest_per_key(
        changes_df.drop(COMMITTED_AT), keys, [TIMESTAMP_COLUMN, CHANGE_ID]
    )


def _is_newer() -> Column:
    """Return the update condition: a later timestamp, with the higher change ID breaking ties.

    On a tie, an existing row without a change ID is kept.
    """
    old_ts = F.col(f"old.{TIMESTAMP_COLUMN}")
    new_ts = F.col(f"new.{TIMESTAMP_COLUMN}")
    is_later_change = F.col(f"new.{CHANGE_ID}") > F.col(f"old.{CHANGE_ID}")
    return old_ts.isNull() | (new_ts > old_ts) | ((new_ts == old_ts) & is_later_change)
