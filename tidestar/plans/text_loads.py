"""Incremental loads from text extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidestar.functions.stamps import TIMESTAMP_COLUMN
from tidestar.operators.conform import (
    INVALID_COLUMNS,
    fold_column_names,
    parse_text_columns,
)
from tidestar.operators.merge import upsert
from tidestar.operators.newest import get_latest_per_key
from tidestar.plans.results import LoadResult
from tidestar.sources.csv_files import MALFORMED
from tidestar.tables import Table
from tidestar.tables.scratch import temporary_copy

LINE_NO = "line_no"


def load_text_extract(
    lines_df: DataFrame, target: Table, quarantine: Table, key: str
) -> LoadResult:
    """Parse numbered text lines into the target's types, quarantine bad ones and upsert the rest.

    Only columns in the target schema are parsed. A line is quarantined in full, with a ``reason``,
    if it has an invalid value, lacks a key or timestamp, or was flagged as malformed by
    ``read_csv``. Reloading the same lines does not duplicate quarantined rows. Valid lines are
    deduplicated to the latest per key, with ties broken by the highest ``line_no``, which is also
    stored in the target.
    """
    lines_df = fold_column_names(lines_df)
    target.ensure_columns(StructType([lines_df.schema[LINE_NO]]))
    text_cols = set(lines_df.columns) - {LINE_NO}
    shared_schema = StructType(
        [field for field in target.current().schema if field.name in text_cols]
    )

    parsed_df = parse_text_columns(
        lines_df.withColumn("_line", F.struct("*")), shared_schema
    )
    invalid_reasons = F.transform(
        INVALID_COLUMNS, lambda name: F.concat(F.lit("invalid_"), name)
    )
    missing_reasons = [
        F.when(
            F.col(name).isNull() & ~F.array_contains(INVALID_COLUMNS, name),
            f"missing_{name}",
        )
        for name in (key, TIMESTAMP_COLUMN)
    ]
    reason = F.concat_ws(",", invalid_reasons, *missing_reasons)
    if MALFORMED in lines_df.columns:
        reason = F.when(F.col(MALFORMED).isNotNull(), MALFORMED).otherwise(reason)
    is_rejected = F.col("reason") != ""
    checked_df = parsed_df.withColumn("reason", reason).select(
        LINE_NO,
        *shared_schema.names,
        "reason",
        F.when(is_rejected, F.col("_line")).alias("_line"),
    )

    with temporary_copy(checked_df) as staged:
        rejected_df = staged.rows.filter(is_rejected).select("_line.*", "reason")
        quarantine.ensure_columns(rejected_df.schema)
        quarantine.append(
            rejected_df.subtract(quarantine.read().select(rejected_df.columns))
        )
        valid_df = staged.rows.filter(~is_rejected).select(
            LINE_NO, *shared_schema.names
        )
        merge = upsert(
            target,
            get_latest_per_key(valid_df, [key], [TIMESTAMP_COLUMN, LINE_NO]),
            key,
        )
    return LoadResult.of_merge(target.name, merge, None)
