"""Micro-batch stream processing with idempotent writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidestar.tables import Table


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. After a restart, the last one may be replayed with the same number."""

    rows: DataFrame
    stream_id: str
    number: int

    def append_once(self, table: Table, df: DataFrame) -> None:
        """Append rows derived from this batch, unless a previous attempt already committed them."""
        if table.notes().get(self.stream_id, -1) < self.number:
            table.append(df, notes={self.stream_id: self.number})


def process_available(
    stream_df: DataFrame, checkpoint: str, process_batch: Callable[[MicroBatch], None]
) -> None:
    """Process all data that arrived since the offsets saved in ``checkpoint``, then stop."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(MicroBatch(batch_df, stream_id, batch_id))

    writer = stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint
    )
    writer.trigger(availableNow=True).start().awaitTermination()
