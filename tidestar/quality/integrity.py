"""Integrity checks for errors missed when merging by key and hashing keys without a lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidestar.functions.keys import hashed_key
from tidestar.functions.money import total
from tidestar.functions.stamps import TIMESTAMP_COLUMN
from tidestar.sources.feeds import CHANGE_ID
from tidestar.star import Dimension


def find_merge_conflicts(
    delta_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Return the duplicate and null keys in a change feed that would conflict in a merge.

    A duplicate key's ``outcome`` is ``ambiguous_update`` if it exists in the target and otherwise
    ``duplicate_insert``. Rows with a null key are aggregated as ``null_key``. ``tied_changes``
    counts the changes that share the key's latest timestamp; above 1, a tiebreaker is needed.
    """
    timestamp_counts_df = delta_df.groupBy(key, TIMESTAMP_COLUMN).agg(
        F.count("*").alias("n_rows"), F.count_distinct(CHANGE_ID).alias("n_changes")
    )
    has_null_key = F.col(key).isNull()
    conflicts_df = (
        timestamp_counts_df.groupBy(key)
        .agg(
            F.sum("n_rows").alias("delta_rows"),
            F.sum("n_changes").alias("distinct_changes"),
            F.coalesce(F.max_by("n_changes", TIMESTAMP_COLUMN), F.lit(0)).alias(
                "tied_changes"
            ),
        )
        .filter(has_null_key | (F.col("delta_rows") > 1))
    )
    target_keys_df = target_df.select(key).distinct().withColumn("stored", F.lit(True))
    outcome = (
        F.when(has_null_key, "null_key")
        .when(F.col("stored"), "ambiguous_update")
        .otherwise("duplicate_insert")
    )
    return conflicts_df.join(target_keys_df, key, "left").select(
        key, outcome.alias("outcome"), "delta_rows", "distinct_changes", "tied_changes"
    )


def find_missing_members(
    dimension: Dimension, members_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Return the ids in staged sales that are missing from the dimension, with sales totals."""
    referenced_ids_df = (
        sales_df.filter(F.col(dimension.id).isNotNull())
        .groupBy(dimension.id)
        .agg(
            F.count("*").alias("n_sales"),
            total("sale_amount").alias("revenue"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
        )
    )
    return referenced_ids_df.join(members_df, dimension.id, "left_anti").select(
        F.col(dimension.id).alias("missing_id"),
        hashed_key(dimension.id).alias("missing_key"),
        *referenced_ids_df.columns[1:],
    )


def find_double_counted_sales(fact_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Return the sales with multiple fact rows and the excess revenue from the outdated rows.

    The ``cause`` is ``null_key`` if any row has a null composite key and otherwise ``key_changed``.
    Multiple outdated rows are reported as their total amount and oldest timestamp. The fact table
    has no sale ids, so they are looked up in the staged ``sales_df``.
    """
    duplicates_df = (
        fact_df.groupBy("sale_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("fact_sales_key").alias("n_keys"),
            F.count("sale_amount").alias("n_amounts"),
            F.count(TIMESTAMP_COLUMN).alias("n_stamps"),
            F.sum("sale_amount").alias("all_amounts"),
            F.min(TIMESTAMP_COLUMN).alias("oldest_stamp"),
            F.max(TIMESTAMP_COLUMN).alias("current_stamp"),
            F.max_by("sale_amount", TIMESTAMP_COLUMN).alias("current_amount"),
        )
        .filter(F.col("n_rows") > 1)
    )
    current_amount = F.col("current_amount")
    has_outdated_amount = F.col("n_amounts") > current_amount.isNotNull().cast("int")
    outdated_amount = F.when(
        has_outdated_amount, F.col("all_amounts") - F.coalesce(current_amount, F.lit(0))
    )
    cause = F.when(F.col("n_keys") < F.col("n_rows"), "null_key").otherwise(
        "key_changed"
    )
    sale_ids_df = sales_df.groupBy("sale_key").agg(F.min("sale_id").alias("sale_id"))
    return duplicates_df.join(sale_ids_df, "sale_key", "left").select(
        "sale_id",
        "sale_key",
        cause.alias("cause"),
        outdated_amount.cast(fact_df.schema["sale_amount"].dataType).alias(
            "outdated_amount"
        ),
        F.when(F.col("n_stamps") == F.col("n_rows"), F.col("oldest_stamp")).alias(
            "outdated_stamp"
        ),
        "current_amount",
        "current_stamp",
    )
