"""Jobs that load the first and then the second snapshot into raw tables."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidestar.functions.stamps import TIMESTAMP_COLUMN, timestamp_literal
from tidestar.jobs.extracts import (
    FIRST,
    SECOND,
    SECOND_SNAPSHOT_TIME,
    Extracts,
    as_in_control,
    union_source_tables,
    create_temp_layer,
    read_stored_tables,
)
from tidestar.operators.diff import flag_matching_keys
from tidestar.operators.merge import ACTION, KEPT, stage_merge
from tidestar.operators.stack import row_counts, union_with_labels
from tidestar.plans import control_loads, daily_loads, full_loads, watermark_loads
from tidestar.plans.load_log import log_run
from tidestar.plans.results import FAILED, require_success, results_to_dataframe
from tidestar.quality.profiles import profile_schema_drift
from tidestar.session import run_concurrently
from tidestar.sources.base import SourceTable
from tidestar.star import CUSTOMER, PRODUCT, SALES, SOURCE_TABLES
from tidestar.tables import Layer, Table


def load_full_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the four raw tables with each snapshot in turn and return their final rows."""
    extracts = Extracts(spark, data_dir)
    raw = create_temp_layer(spark, "raw")
    for snapshot_id in (FIRST, SECOND):
        full_loads.load_full_replace(extracts.source(snapshot_id), raw, SOURCE_TABLES)
    return union_source_tables(read_stored_tables(raw), "loyaltytier")


def load_bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both full snapshots to the four raw tables with schema evolution and return their rows."""
    extracts = Extracts(spark, data_dir)
    raw = create_temp_layer(spark, "raw")
    for snapshot_id in (FIRST, SECOND):
        full_loads.load_bulk_append(
            extracts.source(snapshot_id, with_catalog=True), raw, SOURCE_TABLES
        )
    return union_source_tables(read_stored_tables(raw), "legacycode", "loyaltytier")


def sync_by_target_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both snapshots incrementally into the four raw tables and return their rows."""
    extracts = Extracts(spark, data_dir)
    raw = create_temp_layer(spark, "raw")
    for snapshot_id in (FIRST, SECOND):
        source = extracts.source(snapshot_id, with_catalog=True)
        watermark_loads.sync_by_target_watermark(source, raw, SOURCE_TABLES)
    return union_source_tables(read_stored_tables(raw), "legacycode", "loyaltytier")


def sync_by_control_table(
    spark: SparkSession, data_dir: str, load_time: datetime = SECOND_SNAPSHOT_TIME
) -> DataFrame:
    """Load the second snapshot using the control table's watermarks and return per-table results.

    EMPLOYEE is requested but has no source data, so its load fails while the others continue.
    """
    extracts = Extracts(spark, data_dir)
    raw = create_temp_layer(spark, "raw")
    control_table = _set_up_control_table_load(extracts, raw, SOURCE_TABLES)
    tables_to_load = [
        *map(as_in_control, SOURCE_TABLES),
        SourceTable("EMPLOYEE", "employeeid"),
    ]
    results = control_loads.sync_by_control_table(
        extracts.source(SECOND),
        raw,
        control_table,
        sorted(tables_to_load, key=lambda table: table.name),
        load_time=load_time,
    )
    loaded_tables = [result.table_name for result in results if result.status != FAILED]
    target_counts = row_counts(
        {name: raw.read(name) for name in loaded_tables}, "target_rows"
    )
    control_df = control_table.read().withColumnRenamed(
        TIMESTAMP_COLUMN, "control_watermark"
    )
    return (
        results_to_dataframe(spark, results)
        .select("table_name", "status", "rows_fetched", "rows_inserted")
        .join(target_counts, "table_name", "left")
        .join(control_df, "table_name", "left")
    )


def sync_control_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a sales load interrupted between the data write and the control table update.

    Returns the final sales rows, each with the watermark that the next load would use.
    """
    extracts = Extracts(spark, data_dir)
    raw = create_temp_layer(spark, "raw")
    control_table = _set_up_control_table_load(extracts, raw, [SALES])
    source = extracts.source(SECOND)
    sales_table = as_in_control(SALES)

    control_loads.store_changes(source, raw, control_table, sales_table)
    require_success(
        control_loads.sync_by_control_table(source, raw, control_table, [sales_table])
    )

    watermark = control_loads.get_stored_watermark(
        control_table.read(), sales_table.name
    )
    return raw.read(sales_table.name).withColumn(
        "control_watermark", timestamp_literal(watermark)
    )


def scan_incremental(
    spark: SparkSession, data_dir: str, table_name: str = "SALES"
) -> DataFrame:
    """Return the rows of a source table that changed since its watermark in the control table."""
    extracts = Extracts(spark, data_dir)
    table = {table.name: table for table in map(as_in_control, SOURCE_TABLES)}[
        table_name
    ]
    control_df = extracts.read("etl_batch_control")
    return control_loads.scan_incremental(extracts.source(SECOND), table, control_df)


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full second customer snapshot into the first and tag each row with its merge action."""
    extracts = Extracts(spark, data_dir)
    target = extracts.copy(CUSTOMER.source, FIRST, create_temp_layer(spark, "raw"))
    delta = extracts.snapshot(CUSTOMER.entity)
    key = CUSTOMER.raw_id
    merge = stage_merge(target, target.widened(delta.schema), delta, key)
    merge.draft.publish()
    actions = merge.changes().select(f"after.{key}", ACTION)
    return target.read().join(actions, key, "left").fillna({ACTION: KEPT})


def evolve_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both snapshots and report schema drift, marking each column as kept, added or retired."""
    extracts = Extracts(spark, data_dir)
    raw = create_temp_layer(spark, "raw")
    tables = [CUSTOMER.source, PRODUCT.source, SALES]
    sources = [
        extracts.source(snapshot_id, with_catalog=True)
        for snapshot_id in (FIRST, SECOND)
    ]
    for source in sources:
        full_loads.load_bulk_append(source, raw, tables)
    drift_profiles = {}
    for table in tables:
        old_schema, new_schema = (source.declared_schema(table) for source in sources)
        drift_profiles[table.name] = profile_schema_drift(
            raw.read(table.name), old_schema, new_schema
        )
    return union_with_labels(drift_profiles, "table_name")


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three loads, the last against an unchanged source, and return the load log."""
    extracts = Extracts(spark, data_dir)
    raw = create_temp_layer(spark, "raw")
    load_log = raw.table("load_log")
    for run_no, snapshot_id in enumerate((FIRST, SECOND, SECOND), start=1):
        source = extracts.source(snapshot_id)
        results = watermark_loads.sync_by_target_watermark(source, raw, SOURCE_TABLES)
        log_run(load_log, run_no, results, source, raw, SOURCE_TABLES)
    count_columns = (
        "source_rows",
        "rows_fetched",
        "rows_inserted",
        "rows_updated",
        "target_rows",
    )
    return load_log.read().select("run_no", "table_name", "watermark", *count_columns)


def run_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sales feed as daily watermark loads and return a log of what each fetched and missed."""
    changes = Extracts(spark, data_dir).read("sales_feed")
    raw = create_temp_layer(spark, "raw")
    target = raw.table(SALES.name, SALES.partitioning)
    load_log = raw.table("load_log")
    daily_loads.run_daily_loads(changes, SALES.key, target, load_log)
    return load_log.read()


def sync_with_lookback(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Load sales with a lookback window; ``recovered`` flags rows that would be missed without it."""
    extracts = Extracts(spark, data_dir)
    target = extracts.copy(SALES, FIRST, create_temp_layer(spark, "raw"))
    source_df = extracts.snapshot(SALES.name).select(target.read().columns)
    _, recovered_df = watermark_loads.sync_with_lookback(
        target, source_df, SALES.key, lookback
    )
    return flag_matching_keys(target.read(), recovered_df, SALES.key, "recovered")


def sync_with_soft_deletes(
    spark: SparkSession, data_dir: str, deleted_at: datetime = SECOND_SNAPSHOT_TIME
) -> DataFrame:
    """Load sales incrementally and soft-delete rows that no longer exist in the source."""
    extracts = Extracts(spark, data_dir)
    target = extracts.copy(SALES, FIRST, create_temp_layer(spark, "raw"))
    source_df = extracts.snapshot(SALES.name).select(target.read().columns)
    watermark_loads.sync_with_soft_deletes(target, source_df, SALES.key, deleted_at)
    return target.read()


def _set_up_control_table_load(
    extracts: Extracts, raw: Layer, tables: Sequence[SourceTable]
) -> Table:
    """Load the first snapshot, add the second's new columns, and return a copy of the control table."""

    def seed_table(table: SourceTable) -> None:
        extracts.copy(table, FIRST, raw).ensure_columns(
            extracts.snapshot(table.name).schema
        )

    run_concurrently(raw.spark, seed_table, tables)
    control_table = raw.table("etl_batch_control")
    control_table.replace(extracts.read("etl_batch_control"))
    return control_table
