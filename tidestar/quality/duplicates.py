"""Detection of duplicate records with different ids, which key uniqueness checks miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidestar.functions.nulls import all_not_null
from tidestar.functions.stamps import TIMESTAMP_COLUMN
from tidestar.operators.components import connected_components
from tidestar.operators.lookup import join_lookup_tables
from tidestar.operators.stack import union_all
from tidestar.tables.scratch import materialize, temporary_copy

PLACEHOLDER_NAMES = ("", "unknown", "n/a", "null")
"""Normalized names that do not identify a customer."""

_SALE_DEDUP_COLUMNS = (
    "customer_id",
    "product_id",
    "region_id",
    "sale_amount",
    "sale_date",
    TIMESTAMP_COLUMN,
)


def duplicate_sales(sales_df: DataFrame) -> DataFrame:
    """Return staged sales that duplicate a lower id's values and timestamp, with the original id.

    Sales with a null product, amount or timestamp are excluded, as they can't be matched reliably.
    """
    eligible_df = sales_df.filter(
        all_not_null("product_id", "sale_amount", TIMESTAMP_COLUMN)
    )
    duplicate_groups_df = materialize(
        eligible_df.groupBy(*_SALE_DEDUP_COLUMNS)
        .agg(
            F.min("sale_id").alias("original_sale_id"), F.count("*").alias("group_size")
        )
        .filter(F.col("group_size") > 1)
        .select(
            F.struct(*_SALE_DEDUP_COLUMNS).alias("entry"),
            "original_sale_id",
            "group_size",
        )
    )
    candidates_df = eligible_df.select(
        "sale_id", F.struct(*_SALE_DEDUP_COLUMNS).alias("entry")
    )
    return (
        join_lookup_tables(
            candidates_df, {"entry": duplicate_groups_df}, spread_by="sale_id"
        )
        .filter(F.col("sale_id") != F.col("original_sale_id"))
        .select("sale_id", "original_sale_id", "group_size", "entry.sale_amount")
    )


def normalize_name(name: Column) -> Column:
    """Lowercase and trim the name and collapse its whitespace, returning null for placeholders."""
    trimmed = F.trim(F.regexp_replace(name, r"[ \t\r\n\xA0]+", " "))
    return F.when(~F.lower(trimmed).isin(*PLACEHOLDER_NAMES), F.lower(trimmed))


def duplicate_customer_groups(names_df: DataFrame) -> DataFrame:
    """Group the customer ids that share a current or former name, directly or transitively.

    ``names_df`` may have many ``customer_name`` rows per ``customer_id``. Returns one row per id
    with ``group_id``, the lowest id in its group, and ``group_size``. Each id is linked only to the
    lowest id with the same name, so edges grow linearly rather than quadratically for common names.
    """
    customers_df = names_df.filter(F.col("customer_id").isNotNull())
    normalized_df = customers_df.select(
        "customer_id", normalize_name(F.col("customer_name")).alias("name")
    )
    with temporary_copy(normalized_df.distinct()) as distinct_names:
        valid_names_df = distinct_names.rows.filter(F.col("name").isNotNull())
        min_ids_df = valid_names_df.groupBy("name").agg(
            F.min("customer_id").alias("first_id")
        )
        edges_df = join_lookup_tables(
            valid_names_df, {"name": min_ids_df}, spread_by="customer_id"
        )
        components_df = connected_components(edges_df.select("customer_id", "first_id"))

    singletons_df = customers_df.select(
        "customer_id", F.col("customer_id").alias("group_id")
    )
    grouped_df = (
        union_all([singletons_df, components_df.toDF("customer_id", "group_id")])
        .groupBy("customer_id")
        .agg(F.min("group_id").alias("group_id"))
    )
    counts_df = components_df.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("n_others")
    )
    return join_lookup_tables(
        grouped_df, {"group_id": counts_df}, spread_by="customer_id"
    ).select(
        "customer_id",
        "group_id",
        (F.coalesce("n_others", F.lit(0)) + 1).alias("group_size"),
    )
