"""Jobs that use sketches to approximate results that are expensive to compute exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidestar.functions.nulls import all_not_null
from tidestar.jobs.extracts import Extracts, create_temp_layer
from tidestar.operators.sketches import KeyBloomFilter, estimate_frequent_values
from tidestar.operators.stack import union_with_labels
from tidestar.quality.profiles import commit_lag_quantiles, estimate_cardinalities
from tidestar.reports.customers import daily_buyer_sketches, distinct_buyers
from tidestar.sources.feeds import CHANGE_ID
from tidestar.star import DIMENSIONS, SALES, STG_SALES

# Far enough below 1% that approximation error cannot exclude an id with 1% of the sales.
_HOT_KEY_MIN_SHARE = 0.009


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every source column."""
    tables = Extracts(spark, data_dir).snapshots()
    estimates = {name: estimate_cardinalities(df) for name, df in tables.items()}
    return union_with_labels(estimates, "table_name")


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily distinct-buyer sketches per region and roll them up into longer periods."""
    sketch_table = create_temp_layer(spark, "marts").table("daily_buyers")
    sketch_table.replace(
        daily_buyer_sketches(Extracts(spark, data_dir).staged(STG_SALES))
    )
    return distinct_buyers(sketch_table.read())


def approx_commit_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag between update timestamp and commit in both change feeds."""
    extracts = Extracts(spark, data_dir)
    feeds = {name: extracts.read(f"{name}_feed") for name in ("sales", "customer")}
    return union_with_labels(
        {name: commit_lag_quantiles(feed) for name, feed in feeds.items()}, "feed"
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer, product and region ids that appear in about 1% or more of the sales."""
    sales = Extracts(spark, data_dir).snapshot(SALES.name)
    return estimate_frequent_values(
        sales, [dimension.raw_id for dimension in DIMENSIONS], _HOT_KEY_MIN_SHARE
    )


def approx_key_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the feed's sale ids as definite inserts or possible updates using a Bloom filter."""
    extracts = Extracts(spark, data_dir)
    bloom_filter = KeyBloomFilter(
        create_temp_layer(spark, "raw").table("sale_id_filter"), SALES.key
    )
    bloom_filter.build(extracts.snapshot(SALES.name))
    changes = extracts.read("sales_feed").filter(all_not_null(SALES.key))
    change_counts = changes.groupBy(SALES.key).agg(
        F.count_distinct(CHANGE_ID).alias("n_changes")
    )
    return bloom_filter.classify(change_counts)
