"""Repairs for duplicates, missing values and drift left by incremental and append loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidestar.functions.names import quoted
from tidestar.functions.nulls import all_not_null, any_null
from tidestar.functions.stamps import TIMESTAMP_COLUMN
from tidestar.operators.conform import conform_to_schema
from tidestar.operators.diff import diff_rows
from tidestar.operators.merge import merge_rows
from tidestar.operators.newest import get_latest_per_key
from tidestar.tables import Table
from tidestar.tables.scratch import materialize


def deduplicate_table(
    table: Table, key: str, order_by: Sequence[str] = (TIMESTAMP_COLUMN,)
) -> int:
    """Keep only the latest row per key, recording the key's original row count in ``copies``.

    Rows with a null key are not duplicates and are all kept. Returns the remaining row count.
    """
    df = table.read().drop("copies")
    latest_df = get_latest_per_key(
        df.filter(all_not_null(key)), [key], order_by, count_as="copies"
    )
    null_key_df = df.filter(any_null(key)).withColumn("copies", F.lit(1))
    return table.replace(latest_df.unionByName(null_key_df))


def backfill_column(
    table: Table,
    source_df: DataFrame,
    key: str,
    column: str,
    *,
    flag_col: str | None = None
) -> int:
    """Backfill a column's nulls from the source, for old rows that loads will not fetch again.

    ``key`` is the source's primary key. Other columns, and therefore the watermark, are unchanged.
    Returns the number of rows backfilled. If given, ``flag_col`` is added to mark those rows.
    """
    base = table.current()
    value = F.col(quoted(column))
    partitions = base.partitioning.numbers_in(table.read(base).filter(value.isNull()))
    lookup_df = conform_to_schema(
        source_df.select(key, value).filter(value.isNotNull()), base.schema
    )
    is_backfilled = value.isNull() & F.col("_offered").isNotNull()
    backfilled_df = (
        table.read(base, partitions)
        .join(lookup_df.toDF(key, "_offered"), key, "left")
        .withColumns({column: F.coalesce(value, "_offered"), "_filled": is_backfilled})
    )
    if flag_col:
        base = base.with_columns(StructType().add(flag_col, "boolean"))
        backfilled_df = backfilled_df.withColumn(flag_col, F.col("_filled"))
    draft = table.draft(
        base, backfilled_df, replacing=partitions, metrics={"n": F.count_if("_filled")}
    )
    draft.publish()
    return draft.metrics["n"]


def repair_drift(
    table: Table, source_df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Reconcile the table with its source, applying changes that watermark loads cannot detect.

    Inserts missing rows, updates rows that differ in any of ``compare_cols``, and deletes rows that
    are no longer in the source, all in one commit. Unlike a full reload, this rewrites only the
    partitions that have drifted and keeps columns that the source has dropped. Returns each
    repaired key with its ``change_type``.
    """
    base = table.current()
    target_df = table.read(base)
    conformed_df = conform_to_schema(source_df, base.schema)
    passthrough_cols = [
        name for name in conformed_df.columns if name not in compare_cols
    ]
    drift_df = materialize(
        diff_rows(target_df, conformed_df, key, compare_cols, passthrough_cols)
    )

    upserts_df = drift_df.filter(all_not_null("new")).select("new.*")
    deletes_df = drift_df.filter(any_null("new"))
    partitions = base.partitioning.numbers_in(
        drift_df.filter(all_not_null("old")).select("old.*")
    )
    remaining_df = table.read(base, partitions).join(deletes_df, key, "left_anti")
    table.draft(
        base, merge_rows(remaining_df, upserts_df, key), replacing=partitions
    ).publish()
    return drift_df.select(key, "change_type")


def rebuild_period(
    table: Table, df: DataFrame, date_col: str, start: date, end: date
) -> None:
    """Overwrite an inclusive range of ``date_col`` with the rows of ``df`` in that range.

    Only the partitions covering the range are read and rewritten.
    """
    in_period = F.col(date_col).between(start, end)
    base = table.current()
    partitions = table.partitions_of_period(date_col, start, end)
    outside_period_df = table.read(base, partitions).filter(
        ~in_period | F.col(date_col).isNull()
    )
    table.draft(
        base, df.filter(in_period).unionByName(outside_period_df), replacing=partitions
    ).publish()
