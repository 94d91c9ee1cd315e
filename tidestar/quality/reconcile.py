"""Reconciliation of raw sales against their source to find changes that watermark loads missed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidestar.functions.money import total
from tidestar.functions.stamps import TIMESTAMP_COLUMN
from tidestar.operators.diff import diff_rows
from tidestar.operators.stack import union_with_labels
from tidestar.operators.watermark import watermark_subquery
from tidestar.star import SALE_VALUE_COLUMNS, SALES


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two full extracts, regardless of timestamp.

    ``seen_by_watermark`` indicates whether an incremental load would have detected the change.
    """
    new_timestamp = F.col("new")[TIMESTAMP_COLUMN]
    return diff_rows(
        old_df, new_df, SALES.key, SALE_VALUE_COLUMNS, carried=[TIMESTAMP_COLUMN]
    ).select(
        SALES.key,
        "change_type",
        "changed_columns",
        F.col("old")[TIMESTAMP_COLUMN].alias("old_stamp"),
        new_timestamp.alias("new_stamp"),
        F.coalesce(new_timestamp > watermark_subquery(old_df), F.lit(False)).alias(
            "seen_by_watermark"
        ),
    )


def find_drifted_sales(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return sales that are ``missing`` in the target, ``deleted`` at the source, or ``stale``."""
    target_row = F.col("old")
    source_row = F.col("new")
    issue = (
        F.when(target_row.isNull(), "missing")
        .when(source_row.isNull(), "deleted")
        .otherwise("stale")
    )
    return diff_rows(
        target_df, source_df, SALES.key, SALE_VALUE_COLUMNS, carried=[TIMESTAMP_COLUMN]
    ).select(
        SALES.key,
        issue.alias("issue"),
        source_row["saleamount"].alias("source_amount"),
        target_row["saleamount"].alias("target_amount"),
        source_row[TIMESTAMP_COLUMN].alias("source_stamp"),
        target_row[TIMESTAMP_COLUMN].alias("target_stamp"),
    )


def daily_control_totals(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Compare source and target row counts and amounts by day and region to find slices to reload.

    Errors can cancel out in totals, so ``in_sync`` is based on an exact row-level comparison.
    """
    sale_cols = [SALES.key, *SALE_VALUE_COLUMNS]
    combined_df = union_with_labels(
        {"source": source_df.select(sale_cols), "target": target_df.select(sale_cols)},
        "side",
    )
    source_count = F.col("in_source")
    target_count = F.col("in_target")
    return (
        combined_df.groupBy(sale_cols)
        .agg(
            F.count_if(F.col("side") == "source").alias("in_source"),
            F.count_if(F.col("side") == "target").alias("in_target"),
        )
        .groupBy(
            F.col("saledate").alias("sale_date"), F.col("regionid").alias("region_id")
        )
        .agg(
            F.sum(source_count).alias("source_rows"),
            F.sum(target_count).alias("target_rows"),
            total(source_count * F.col("saleamount")).alias("source_amount"),
            total(target_count * F.col("saleamount")).alias("target_amount"),
            F.every((source_count > 0) & (target_count > 0)).alias("in_sync"),
        )
    )
