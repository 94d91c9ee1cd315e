"""Full loads that copy entire source tables."""

from collections.abc import Sequence

from pyspark.sql.types import StructType

from tidestar.operators.conform import conform_to_schema
from tidestar.plans.evolving_loads import Prepared, load_evolving
from tidestar.plans.results import LoadResult
from tidestar.session import run_concurrently
from tidestar.sources.base import Source, SourceTable
from tidestar.tables import Layer, Table


def load_full_replace(
    source: Source, raw: Layer, tables: Sequence[SourceTable]
) -> list[LoadResult]:
    """Overwrite each raw table's data and schema from the source, even if the source is empty."""

    def overwrite_table(table: SourceTable) -> LoadResult:
        n_rows = raw.table(table.name, table.partitioning).replace(source.read(table))
        return LoadResult.of_insert(table.name, n_rows)

    return run_concurrently(raw.spark, overwrite_table, tables)


def load_bulk_append(
    source: Source, raw: Layer, tables: Sequence[SourceTable]
) -> list[LoadResult]:
    """Create or evolve each raw table and append all source rows; stop at the first error.

    Not idempotent: a second run duplicates every row. ``repairs.deduplicate_table`` undoes that.
    """

    def stage_append(
        table: SourceTable, target: Table, declared_schema: StructType | None
    ) -> Prepared:
        source_df = source.read(table)
        base = target.widened(declared_schema or source_df.schema)
        draft = target.draft(base, conform_to_schema(source_df, base.schema))
        if not draft.rows_written:
            return draft, LoadResult.of_skip(table.name)
        return draft, LoadResult.of_insert(table.name, draft.rows_written)

    return load_evolving(source, raw, tables, stage_append)
