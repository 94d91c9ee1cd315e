"""An audit table that records what each run loaded."""

from collections.abc import Sequence

from pyspark.sql import functions as F

from tidestar.plans.results import LoadResult, results_to_dataframe, all_succeeded
from tidestar.session import run_concurrently, create_small_dataframe
from tidestar.sources.base import Source, SourceTable
from tidestar.tables import Layer, Table


def log_run(
    log_table: Table,
    run_no: int,
    results: Sequence[LoadResult],
    source: Source,
    raw: Layer,
    tables: Sequence[SourceTable],
) -> None:
    """Append a run's results to the log, with the current source and target row counts.

    The counts are null for a table that failed or has no target.
    """

    def count_rows(table: SourceTable) -> tuple[str, int, int]:
        return table.name, source.read(table).count(), raw.read(table.name).count()

    succeeded_names = {
        result.table_name for result in results if all_succeeded([result])
    }
    loaded_tables = [
        table
        for table in tables
        if table.name in succeeded_names and raw.table(table.name).exists()
    ]
    counts_df = create_small_dataframe(
        log_table.spark,
        run_concurrently(log_table.spark, count_rows, loaded_tables),
        "table_name string, source_rows bigint, target_rows bigint",
    )
    entries_df = results_to_dataframe(log_table.spark, results).join(
        counts_df, "table_name", "left"
    )
    log_table.append(entries_df.withColumn("run_no", F.lit(run_no)).coalesce(1))
