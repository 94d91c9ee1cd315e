"""Exactly-once ingestion of change events into a landing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidestar.sources.feeds import CHANGE_ID, COMMITTED_AT
from tidestar.streaming.batches import MicroBatch, process_available
from tidestar.tables import Table, by_day

BY_COMMIT_DAY = by_day(COMMITTED_AT, fixed_by=(CHANGE_ID,))
"""Landing table partitioning. Duplicates keep the original commit time, however late they arrive."""


def land_changes(changes_df: DataFrame, landing_table: Table, checkpoint: str) -> None:
    """Deduplicate changes and append the new ones to the landing table, adding ``commit_date``.

    Only the partitions that a batch touches are scanned for duplicates.
    """
    dated_df = changes_df.withColumn("commit_date", F.col(COMMITTED_AT).cast("date"))
    landing_table.ensure_columns(dated_df.schema)

    def process_batch(batch: MicroBatch) -> None:
        existing_ids_df = landing_table.read_beside(batch.rows).select(CHANGE_ID)
        landing_table.append(
            batch.rows.dropDuplicates([CHANGE_ID]).join(
                existing_ids_df, CHANGE_ID, "left_anti"
            )
        )

    process_available(dated_df, checkpoint, process_batch)
