"""Profiling of source tables and feeds to help choose types, checks and lookback windows."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidestar.functions.money import TOTAL_TYPE
from tidestar.functions.names import quoted
from tidestar.functions.nulls import all_not_null
from tidestar.functions.stamps import (
    DEFAULT_TIMESTAMP,
    TIMESTAMP_COLUMN,
    micros_between,
    timestamp_or_default,
    timestamp_literal,
    truncate_to_seconds,
)
from tidestar.operators.sketches import (
    group_by_adjacent_tasks,
    distinct_sketch,
    estimate_quantiles,
)
from tidestar.session import create_small_dataframe
from tidestar.sources.feeds import CHANGE_ID, COMMITTED_AT


def compute_table_totals(df: DataFrame) -> DataFrame:
    """Return one row with the table's row count, latest timestamp and total sale amount, if any."""
    amount_sums = [
        F.sum(name) for name in ("saleamount", "sale_amount") if name in df.columns
    ]
    return df.agg(
        F.count("*").alias("row_count"),
        F.max(TIMESTAMP_COLUMN).alias("newest_stamp"),
        F.coalesce(*amount_sums, F.lit(None)).cast(TOTAL_TYPE).alias("amount_total"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact null count, distinct count and top value frequency in one scan.

    String columns also get their ``max_length`` in code points and their ``empty_count``.
    """
    # Keep the columns separate, each with its original type, to avoid lossy casts.
    aliases = [f"slot_{position}" for position in range(len(df.columns))]
    string_flags = [isinstance(field.dataType, StringType) for field in df.schema]
    string_aliases = [
        alias for alias, is_string in zip(aliases, string_flags) if is_string
    ]
    position = F.coalesce(
        *(F.when(F.grouping(alias) == 0, i) for i, alias in enumerate(aliases))
    )
    value_counts_df = (
        df.toDF(*aliases)
        .groupingSets([[alias] for alias in aliases], *aliases)
        .agg(position.alias("position"), F.count("*").alias("n_rows"))
    )

    has_value = F.array_contains(F.array(*map(F.isnotnull, aliases)), True)
    length = F.length(F.coalesce(*string_aliases, F.lit(None).cast("string")))
    n_rows = F.col("n_rows")
    stats_df = value_counts_df.groupBy("position").agg(
        F.sum(n_rows).alias("row_count"),
        F.sum(F.when(~has_value, n_rows)).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.max(F.when(has_value, n_rows)).alias("top_count"),
        F.max(length).alias("max_length"),
        F.sum(F.when(length == 0, n_rows)).alias("empty_count"),
    )

    column_metadata = [
        (i, name.lower(), string_flags[i]) for i, name in enumerate(df.columns)
    ]
    columns_df = create_small_dataframe(
        df.sparkSession,
        column_metadata,
        "position int, column_name string, is_text boolean",
    )
    count_cols = ["row_count", "null_count", "distinct_count", "top_count"]
    return (
        columns_df.join(stats_df, "position", "left")
        .fillna(0, [*count_cols, "empty_count"])
        .withColumn("empty_count", F.when(F.col("is_text"), F.col("empty_count")))
        .select("column_name", *count_cols, "max_length", "empty_count")
    )


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's exact ``non_null_count`` and its HyperLogLog ``distinct_estimate``.

    No input rows are shuffled.
    """

    def build_sketch(name: str) -> Column:
        value = F.col(quoted(name))
        fields = (
            F.count(value).alias("filled"),
            distinct_sketch(value).alias("sketch"),
        )
        return F.struct(*fields).alias(name)

    def summarize_column(name: str) -> Column:
        partial_stats = F.col(quoted(name))
        non_null_count = F.coalesce(F.sum(partial_stats["filled"]), F.lit(0))
        estimate = F.hll_sketch_estimate(F.hll_union_agg(partial_stats["sketch"]))
        return F.struct(
            F.lit(name.lower()).alias("column_name"),
            non_null_count.alias("non_null_count"),
            F.least(estimate, non_null_count).alias("distinct_estimate"),
        )

    sketches_df = group_by_adjacent_tasks(df).agg(*map(build_sketch, df.columns))
    summaries = F.array(*map(summarize_column, df.columns))
    return sketches_df.agg(summaries.alias("summaries")).select(F.inline("summaries"))


def profile_schema_drift(
    df: DataFrame, old_schema: StructType, new_schema: StructType
) -> DataFrame:
    """Return each stored column's ``null_rows`` and its drift status between two source schemas."""

    def summarize_column(position: int, name: str) -> Column:
        if name not in new_schema.names:
            status = "retired"
        else:
            status = "kept" if name in old_schema.names else "added"
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(status).alias("status"),
            F.count_if(F.col(quoted(name)).isNull()).alias("null_rows"),
        )

    summaries = F.array(
        *(summarize_column(*column) for column in enumerate(df.columns, start=1))
    )
    return df.agg(summaries.alias("summaries")).select(F.inline("summaries"))


def profile_watermark_health(
    df: DataFrame, now: datetime, stale_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return one row with a table's watermark and freshness metrics.

    Rows with a null timestamp, or one at or before ``DEFAULT_TIMESTAMP``, would never be loaded.
    A future timestamp advances the watermark, so every change before that time is skipped.
    """
    timestamp = F.col(TIMESTAMP_COLUMN)
    watermark = timestamp_or_default(F.max(timestamp))
    max_past_timestamp = F.max(F.when(timestamp <= timestamp_literal(now), timestamp))
    return df.agg(
        F.count("*").alias("row_count"),
        watermark.alias("watermark"),
        truncate_to_seconds(watermark).alias("control_watermark"),
        F.count_if(timestamp.isNull()).alias("null_stamps"),
        F.count_if(timestamp <= timestamp_literal(DEFAULT_TIMESTAMP)).alias(
            "floor_stamps"
        ),
        F.count_if(timestamp > timestamp_literal(now)).alias("future_stamps"),
        max_past_timestamp.alias("newest_past_stamp"),
        F.coalesce(
            max_past_timestamp < timestamp_literal(now - stale_after), F.lit(True)
        ).alias("is_stale"),
    )


def commit_lag_quantiles(
    feed_df: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate quantiles of the lag from change timestamp to commit, for sizing lookback windows.

    Each change with a non-null timestamp is counted once. Every ``lag_micros`` is an observed
    value, not an interpolated one.
    """
    changes_df = (
        feed_df.select(CHANGE_ID, TIMESTAMP_COLUMN, COMMITTED_AT)
        .filter(all_not_null(TIMESTAMP_COLUMN))
        .distinct()
    )
    lag = micros_between(F.col(TIMESTAMP_COLUMN), F.col(COMMITTED_AT))
    return estimate_quantiles(changes_df, lag, permilles).select(
        "permille",
        F.col("n_values").alias("n_changes"),
        F.col("value").alias("lag_micros"),
    )
