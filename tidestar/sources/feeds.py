"""Change data capture (CDC) feeds: row versions delivered at least once, possibly out of order."""

from pyspark.sql import DataFrame, SparkSession

CHANGE_ID = "change_id"
"""Source-assigned change ID. Rows with the same ID are duplicate deliveries."""

COMMITTED_AT = "committed_at"
"""Commit time at which a change became visible, which may be long after its update timestamp."""

FEED_SCHEMAS = {
    "sales": (
        "change_id bigint, saleid bigint, customerid bigint, productid bigint, regionid bigint, "
        "saleamount decimal(18,2), saledate date, last_updated_date timestamp_ntz, "
        "committed_at timestamp_ntz"
    ),
    "customer": (
        "change_id bigint, customerid bigint, customername string, "
        "last_updated_date timestamp_ntz, committed_at timestamp_ntz"
    ),
}

_BATCH_BYTES = 256 * 2**30


def read_feed(
    spark: SparkSession, path: str, schema: str, *, max_batch_bytes: int = _BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a folder, processing any backlog in size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )
