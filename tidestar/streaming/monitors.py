"""Change feed monitoring: volume, data quality and event ordering."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidestar.functions.nulls import all_not_null, any_null
from tidestar.functions.stamps import (
    TIMESTAMP_COLUMN,
    timestamp_literal,
    truncate_to_hour,
)
from tidestar.operators.lookup import join_lookup_tables
from tidestar.operators.merge import upsert
from tidestar.operators.stack import union_with_labels
from tidestar.sources.feeds import CHANGE_ID, COMMITTED_AT
from tidestar.star import REQUIRED_RAW_SALE_COLUMNS
from tidestar.streaming.batches import MicroBatch, process_available
from tidestar.tables import Layer, Table, by_day, by_id_block

BY_CUSTOMER = by_id_block("customerid")
KNOWN_CUSTOMERS = "known_customers"

_SALE_COLUMNS = (CHANGE_ID, "saleid", "customerid", COMMITTED_AT)
_KNOWN_AT = "customer_known_at"


def stream_load_metrics(
    changes_df: DataFrame,
    metrics_table: Table,
    state: Layer,
    checkpoint: str,
    late_threshold: timedelta = timedelta(hours=1),
) -> None:
    """Maintain hourly volume and data quality metrics for the sales feed.

    Counts deliveries, distinct changes, and changes that fail validation, lack a timestamp or are
    late. A narrow delivery log in ``state`` is used to recompute the hours that a batch affects.
    """
    flagged_df = changes_df.select(
        truncate_to_hour(F.col(COMMITTED_AT)).alias("hour_start"),
        CHANGE_ID,
        any_null(*REQUIRED_RAW_SALE_COLUMNS).alias("failing"),
        F.col(TIMESTAMP_COLUMN).isNull().alias("unstamped"),
        (F.col(COMMITTED_AT) - F.col(TIMESTAMP_COLUMN) > F.lit(late_threshold)).alias(
            "late"
        ),
    )
    delivery_log = state.table("deliveries", by_day("hour_start"))
    delivery_log.ensure_columns(StructType([*flagged_df.schema]).add("count", "long"))
    metrics_table.ensure_columns(_aggregate_hourly_metrics(delivery_log.read()).schema)

    def process_batch(batch: MicroBatch) -> None:
        batch.append_once(delivery_log, batch.rows.groupBy(flagged_df.columns).count())
        first_hour = batch.rows.agg(F.min("hour_start")).scalar()
        affected_df = delivery_log.read_beside(batch.rows).filter(
            F.col("hour_start") >= first_hour
        )
        upsert(metrics_table, _aggregate_hourly_metrics(affected_df), "hour_start")

    process_available(flagged_df, checkpoint, process_batch)


def stream_early_facts(
    sales_df: DataFrame,
    customers_df: DataFrame,
    known_customers_df: DataFrame,
    target: Table,
    state: Layer,
    checkpoint: str,
    grace_period: timedelta = timedelta(hours=1),
) -> None:
    """Maintain a table of early-arriving facts: sales changes committed before their customer.

    Customers in ``known_customers_df`` are treated as having always existed. A change is
    ``unknown`` until its customer arrives, then ``resolved`` if the customer was committed within
    ``grace_period`` and ``overdue`` otherwise. Late data can only move a customer's first commit
    time earlier, so a change that is not in the table never needs to be re-evaluated.
    ``target`` must be partitioned ``BY_CUSTOMER``: a batch reads only its customers' partitions.
    """
    known_table = state.table(KNOWN_CUSTOMERS, BY_CUSTOMER)
    if not known_table.exists():
        initial_known_at = timestamp_literal(datetime.min).alias(_KNOWN_AT)
        known_table.replace(
            known_customers_df.select("customerid")
            .distinct()
            .select("*", initial_known_at)
        )
    status_schema = StructType.fromDDL(f"{_KNOWN_AT} timestamp_ntz, status string")
    target.ensure_columns(
        StructType([*sales_df.select(*_SALE_COLUMNS).schema, *status_schema])
    )
    if not target.current().partitioning.is_fixed_by("customerid"):
        raise ValueError(
            f"{target.name} is not partitioned by customer; replace it with its rows"
        )

    def process_batch(batch: MicroBatch) -> None:
        customer_changes_df = batch.rows.filter(F.col("feed") == "customers")
        first_commits_df = customer_changes_df.groupBy("customerid").agg(
            F.min(COMMITTED_AT).alias(_KNOWN_AT)
        )
        is_earlier = F.col(f"new.{_KNOWN_AT}") < F.col(f"old.{_KNOWN_AT}")
        upsert(known_table, first_commits_df, "customerid", only_if=is_earlier)

        base_version = target.current()
        new_sales_df = batch.rows.filter(F.col("feed") == "sales").select(
            *_SALE_COLUMNS
        )
        existing_df = target.read_beside(customer_changes_df).select(*_SALE_COLUMNS)
        joined_df = join_lookup_tables(
            existing_df, {"customerid": first_commits_df}, spread_by=CHANGE_ID
        )
        matched_df = joined_df.filter(F.col(_KNOWN_AT).isNotNull()).select(
            *_SALE_COLUMNS
        )
        partitions = base_version.partitioning.numbers_in(
            new_sales_df.unionByName(matched_df)
        )
        changes_df = (
            target.read(base_version, partitions)
            .select(*_SALE_COLUMNS)
            .unionByName(new_sales_df)
            .distinct()
        )
        early_facts_df = _find_early_facts(
            changes_df, known_table.read_beside(changes_df), grace_period
        )
        target.draft(base_version, early_facts_df, replacing=partitions).publish()

    feeds_df = union_with_labels(
        {"sales": sales_df, "customers": customers_df}, "feed"
    ).select("feed", *_SALE_COLUMNS)
    process_available(
        feeds_df.filter(all_not_null("customerid")), checkpoint, process_batch
    )


def _aggregate_hourly_metrics(deliveries_df: DataFrame) -> DataFrame:
    flags = ("failing", "unstamped", "late")
    return (
        deliveries_df.groupBy("hour_start", CHANGE_ID, *flags)
        .agg(F.sum("count").alias("count"))
        .groupBy("hour_start")
        .agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("changes"),
            *(F.count_if(flag).alias(f"{flag}_changes") for flag in flags),
        )
    )


def _find_early_facts(
    changes_df: DataFrame, known_customers_df: DataFrame, grace_period: timedelta
) -> DataFrame:
    known_at = F.col(_KNOWN_AT)
    committed_at = F.col(COMMITTED_AT)
    status = (
        F.when(known_at.isNull(), "unknown")
        .when(known_at - committed_at <= F.lit(grace_period), "resolved")
        .otherwise("overdue")
    )
    return (
        join_lookup_tables(
            changes_df, {"customerid": known_customers_df}, spread_by=CHANGE_ID
        )
        .filter(known_at.isNull() | (known_at > committed_at))
        .select(*_SALE_COLUMNS, known_at, status.alias("status"))
    )
