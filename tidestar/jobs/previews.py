"""Jobs that preview the output of a single load step by running it over full tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidestar.functions.keys import hashed_key
from tidestar.functions.parsing import parse_timestamp
from tidestar.functions.stamps import (
    TIMESTAMP_COLUMN,
    format_millis,
    format_seconds,
    timestamp_or_default,
    timestamp_literal,
)
from tidestar.jobs.extracts import (
    FIRST,
    SECOND,
    SECOND_SNAPSHOT_TIME,
    Extracts,
    as_in_control,
    create_temp_layer,
    create_temp_warehouse,
)
from tidestar.operators.conform import (
    conform_to_schema,
    fold_column_names,
    timestamp_columns,
)
from tidestar.operators.stack import row_counts, union_with_labels
from tidestar.operators.watermark import (
    filter_after_watermark,
    get_table_watermark,
    watermark_subquery,
)
from tidestar.plans.control_loads import (
    scan_incremental,
    get_stored_watermark,
    sync_by_control_table,
)
from tidestar.plans.full_loads import load_bulk_append
from tidestar.plans.marts import Mart
from tidestar.plans.results import LOADED, LoadResult, require_success
from tidestar.plans.watermark_loads import sync_table
from tidestar.session import run_concurrently, create_small_dataframe
from tidestar.sources.base import SourceTable
from tidestar.star import CUSTOMER, PRODUCT, SALES, SOURCE_TABLES, STG_SALES
from tidestar.tables import Layer, by_id_block
from tidestar.tables.scratch import materialize

_CONTROL_TABLE = "etl_batch_control"
_WIDE_SALES_SCHEMA = (
    "saleid decimal(38,0), customerid decimal(38,0), productid decimal(38,0), regionid string, "
    "saleamount decimal(28,4), saledate timestamp_ntz, last_updated_date timestamp_ntz, "
    "saleschannel string"
)


def scan_full_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every row and column of the sales table, as a full load does."""
    return Extracts(spark, data_dir).source(SECOND).read(SALES)


def scan_named_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the raw sales table and its staging view by name and return their row counts."""
    warehouse = create_temp_warehouse(spark)
    Extracts(spark, data_dir).attach(SALES.name, SECOND, warehouse.raw)
    STG_SALES.publish(warehouse.raw, warehouse.staging)
    layer_by_table = {SALES.name: warehouse.raw, STG_SALES.name: warehouse.staging}
    return row_counts(
        {name: layer.read(name) for name, layer in layer_by_table.items()}, "row_count"
    )


def create_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial customer load, which creates the table from the catalog's schema."""
    extracts = Extracts(spark, data_dir)
    raw = create_temp_layer(spark, "raw")
    load_bulk_append(extracts.source(FIRST, with_catalog=True), raw, [CUSTOMER.source])
    return raw.read(CUSTOMER.entity)


def normalize_column_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase the customer column names for a target that uses uppercase identifiers."""
    return fold_column_names(
        Extracts(spark, data_dir).snapshot(CUSTOMER.entity), upper=True
    )


def stage_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the pending sales, cast to a target schema with wider types than the source."""
    extracts = Extracts(spark, data_dir)
    delta = scan_incremental(
        extracts.source(SECOND), as_in_control(SALES), extracts.read(_CONTROL_TABLE)
    )
    return materialize(conform_to_schema(delta, StructType.fromDDL(_WIDE_SALES_SCHEMA)))


def filter_newer_than_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged customers that an incremental run would load after the first snapshot."""
    extracts = Extracts(spark, data_dir)
    target_df, source_df = (
        extracts.staged(CUSTOMER.staging, snapshot_id)
        for snapshot_id in (FIRST, SECOND)
    )
    return filter_after_watermark(source_df, watermark_subquery(target_df))


def target_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first snapshot and return the watermark for each table's next load."""
    extracts = Extracts(spark, data_dir)
    raw = create_temp_layer(spark, "raw")

    def load_and_get_watermark(table: SourceTable) -> tuple[str, datetime]:
        return table.name, get_table_watermark(extracts.copy(table, FIRST, raw))

    watermarks = run_concurrently(spark, load_and_get_watermark, SOURCE_TABLES)
    return create_small_dataframe(
        spark, watermarks, "table_name string, watermark timestamp_ntz"
    )


def control_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's watermark from the control table and its count of pending source rows."""
    extracts = Extracts(spark, data_dir)
    source = extracts.source(SECOND)
    control_df = extracts.read(_CONTROL_TABLE)

    def summarize_backlog(table: SourceTable) -> DataFrame:
        watermark = timestamp_literal(
            get_stored_watermark(control_df, table.name)
        ).alias("watermark")
        pending_df = scan_incremental(source, table, control_df)
        return pending_df.agg(watermark, F.count("*").alias("pending_rows"))

    tables = map(as_in_control, SOURCE_TABLES)
    return union_with_labels(
        {table.name: summarize_backlog(table) for table in tables}, "table_name"
    )


def batch_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each table's pending rows and return its new watermark, or null if none were pending."""
    raw, results = _load_pending_rows(
        spark, data_dir, SOURCE_TABLES, SECOND_SNAPSHOT_TIME
    )

    def get_next_watermark(result: LoadResult) -> tuple[str, datetime | None]:
        watermark = get_stored_watermark(raw.read(_CONTROL_TABLE), result.table_name)
        return result.table_name, watermark if result.status == LOADED else None

    schema = "table_name string, next_watermark timestamp_ntz"
    return create_small_dataframe(spark, map(get_next_watermark, results), schema)


def control_upsert(
    spark: SparkSession, data_dir: str, load_time: datetime = SECOND_SNAPSHOT_TIME
) -> DataFrame:
    """Load all pending rows and return the full updated control table."""
    raw, _ = _load_pending_rows(spark, data_dir, SOURCE_TABLES, load_time)
    return raw.read(_CONTROL_TABLE)


def load_timestamp(
    spark: SparkSession, data_dir: str, load_time: datetime = SECOND_SNAPSHOT_TIME
) -> DataFrame:
    """Load the pending sales and tag each with the load time recorded in the control table."""
    raw, (result,) = _load_pending_rows(spark, data_dir, [SALES], load_time)
    control_entry = raw.read(_CONTROL_TABLE).filter(
        F.col("table_name") == result.table_name
    )
    load_date = control_entry.select("load_date").scalar().alias("load_date")
    return raw.read(SALES.name).select(SALES.key, TIMESTAMP_COLUMN, load_date)


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product staging view, load its base table incrementally, then read the view."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    product_table = extracts.copy(PRODUCT.source, FIRST, warehouse.raw)
    PRODUCT.staging.publish(warehouse.raw, warehouse.staging)
    sync_table(product_table, extracts.snapshot(PRODUCT.entity), PRODUCT.raw_id)
    return warehouse.staging.read(PRODUCT.staging.name)


def materialize_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a custom sales mart from both snapshots, using natural keys instead of hashed keys."""
    extracts = Extracts(spark, data_dir)
    marts = create_temp_layer(spark, "marts")
    model = Mart(
        "sales", STG_SALES, tuple(STG_SALES.columns), "sale_id", by_id_block("sale_id")
    )
    for snapshot_id in (FIRST, SECOND):
        model.refresh(extracts.staged(STG_SALES, snapshot_id), marts)
    return marts.read(model.name)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashed surrogate keys for each sale's id and date."""
    return (
        Extracts(spark, data_dir)
        .snapshot(SALES.name)
        .select(
            SALES.key,
            hashed_key(SALES.key).alias("sale_key"),
            "saledate",
            hashed_key("saledate").alias("sale_date_key"),
        )
    )


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's composite key in the fact table, or null if any component is missing."""
    return (
        Extracts(spark, data_dir).staged(STG_SALES).select("sale_id", "fact_sales_key")
    )


def format_timestamps_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every timestamp column in the sales feed as a string, truncated to milliseconds."""
    feed = Extracts(spark, data_dir).read("sales_feed")
    return feed.withColumns(
        {name: format_millis(F.col(name)) for name in timestamp_columns(feed)}
    )


def format_timestamp_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sale's timestamp in whole seconds, matching the control table's precision."""
    sales = Extracts(spark, data_dir).snapshot(SALES.name)
    return sales.select(
        SALES.key, format_seconds(F.col(TIMESTAMP_COLUMN)).alias(TIMESTAMP_COLUMN)
    )


def parse_timestamp_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text extract's raw and parsed timestamps. Malformed values parse to null."""
    extract_df = Extracts(spark, data_dir).read("sales_extract")
    return extract_df.select(
        "line_no",
        TIMESTAMP_COLUMN,
        parse_timestamp(F.col(TIMESTAMP_COLUMN)).alias("parsed_stamp"),
    )


def coalesce_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's timestamp, replacing nulls with the default minimum timestamp."""
    sales = Extracts(spark, data_dir).snapshot(SALES.name)
    return sales.select(
        SALES.key, timestamp_or_default(F.col(TIMESTAMP_COLUMN)).alias(TIMESTAMP_COLUMN)
    )


def _load_pending_rows(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[SourceTable],
    load_time: datetime,
) -> tuple[Layer, list[LoadResult]]:
    """Load only the pending rows into empty raw tables, using a copy of the control table."""
    extracts = Extracts(spark, data_dir)
    raw = create_temp_layer(spark, "raw")
    source = extracts.source(SECOND)
    control_table = raw.table(_CONTROL_TABLE)
    control_table.replace(extracts.read(_CONTROL_TABLE))
    for table in tables:
        raw.table(table.name).ensure_columns(source.read(table).schema)
    tables_to_load = list(map(as_in_control, tables))
    results = sync_by_control_table(
        source, raw, control_table, tables_to_load, load_time=load_time
    )
    require_success(results)
    return raw, results
