"""Single-pass replay of a series of daily watermark loads over a change log.

Loading day by day would scan and rewrite the target once per day. That isn't needed, because each
run advances the watermark to the latest timestamp in the source. A version that is not fetched on
the day it becomes current is thus never fetched, and each day's watermark depends only on the log.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidestar.functions.nulls import all_not_null
from tidestar.functions.stamps import (
    DEFAULT_TIMESTAMP,
    TIMESTAMP_COLUMN,
    timestamp_literal,
)
from tidestar.operators.newest import get_latest_per_key
from tidestar.sources.feeds import CHANGE_ID, COMMITTED_AT
from tidestar.tables import Table
from tidestar.tables.scratch import temporary_copy


def run_daily_loads(
    changes_df: DataFrame, key: str, target: Table, log_table: Table
) -> None:
    """Write the target and load log as if a load had run at the end of each day with commits.

    Each run sees the highest change ID committed so far for each key. The log has one row per
    ``run_date``; ``rows_behind`` counts the keys that are missing or stale in the target afterwards.
    """
    with temporary_copy(_get_daily_versions(changes_df, key)) as versions:
        # Safe to broadcast: there is only one row per day.
        watermarks_df = F.broadcast(_compute_watermarks(versions.rows))
        is_fetched = F.col("is_current") & (
            F.col(TIMESTAMP_COLUMN) > F.col("watermark")
        )
        flagged_df = versions.rows.join(watermarks_df, "run_date").withColumn(
            "fetched", F.coalesce(is_fetched, F.lit(False))
        )
        fetched_df = (
            flagged_df.filter("fetched").select(changes_df.columns).drop(COMMITTED_AT)
        )
        target.replace(get_latest_per_key(fetched_df, [key], [CHANGE_ID]))
        log_table.replace(_build_load_log(flagged_df, key))


def _get_daily_versions(changes_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate the changes to one row per key and day, keeping the highest change ID.

    ``is_current`` is true unless the key had a higher change ID on an earlier day.
    """
    dated_df = changes_df.filter(all_not_null(key)).withColumn(
        "run_date", F.col(COMMITTED_AT).cast("date")
    )
    max_change_id = F.max(CHANGE_ID).over(Window.partitionBy(key).orderBy("run_date"))
    daily_df = get_latest_per_key(dated_df, [key, "run_date"], [CHANGE_ID])
    return daily_df.withColumn("is_current", F.col(CHANGE_ID) == max_change_id)


def _compute_watermarks(versions_df: DataFrame) -> DataFrame:
    max_timestamp = F.max(F.when(F.col("is_current"), F.col(TIMESTAMP_COLUMN))).alias(
        "newest"
    )
    preceding_window = Window.orderBy("run_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = F.greatest(
        F.max("newest").over(preceding_window), timestamp_literal(DEFAULT_TIMESTAMP)
    )
    return (
        versions_df.groupBy("run_date")
        .agg(max_timestamp)
        .select("run_date", watermark.alias("watermark"))
    )


def _build_load_log(flagged_df: DataFrame, key: str) -> DataFrame:
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_stale = F.when(F.col("is_current"), (~F.col("fetched")).cast("int"))
    was_stale = F.coalesce(
        F.last(is_stale, ignorenulls=True).over(preceding_window), F.lit(0)
    )
    was_loaded = F.coalesce(F.max("fetched").over(preceding_window), F.lit(False))
    runs_df = (
        flagged_df.withColumns(
            {"inserted": F.col("fetched") & ~was_loaded, "lag": is_stale - was_stale}
        )
        .groupBy("run_date", "watermark")
        .agg(
            F.count_if("fetched").alias("rows_fetched"),
            F.count_if("inserted").alias("rows_inserted"),
            F.sum("lag").alias("newly_behind"),
        )
    )
    cumulative_window = Window.orderBy("run_date")
    return runs_df.select(
        "run_date",
        "watermark",
        "rows_fetched",
        "rows_inserted",
        F.sum("rows_inserted").over(cumulative_window).alias("target_rows"),
        F.sum("newly_behind").over(cumulative_window).alias("rows_behind"),
    )
