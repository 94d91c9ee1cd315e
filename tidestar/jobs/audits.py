"""Data quality, reconciliation and profiling jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidestar.functions.keys import hashed_key
from tidestar.jobs.extracts import (
    FIRST,
    SECOND,
    SECOND_SNAPSHOT_TIME,
    Extracts,
    create_temp_layer,
    create_temp_warehouse,
)
from tidestar.operators.merge import merge_rows
from tidestar.operators.stack import union_with_labels, union_all
from tidestar.operators.watermark import filter_after_watermark, newest_stamp
from tidestar.plans.full_loads import load_bulk_append
from tidestar.plans.marts import refresh_marts
from tidestar.plans.results import require_success
from tidestar.plans.staging import StagingModel
from tidestar.plans.watermark_loads import sync_by_target_watermark
from tidestar.quality import (
    anomalies,
    checks,
    duplicates,
    integrity,
    profiles,
    reconcile,
)
from tidestar.star import (
    CUSTOMER,
    DIMENSIONS,
    FCT_SALES,
    MODEL_CHECKS,
    REQUIRED_SALE_COLUMNS,
    SALES,
    SOURCE_TABLES,
    STG_SALES,
)
from tidestar.tables.scratch import materialize


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both snapshots, refresh the dimensions, and run all declared checks on the models."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    models = [dimension.mart for dimension in DIMENSIONS]
    for snapshot in (FIRST, SECOND):
        load_bulk_append(extracts.source(snapshot), warehouse.raw, SOURCE_TABLES)
        require_success(
            refresh_marts(warehouse.raw, warehouse.staging, warehouse.marts, models)
        )
    STG_SALES.publish(warehouse.raw, warehouse.staging)
    return warehouse.run_checks(MODEL_CHECKS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs when change feeds are appended to their tables instead of merged."""
    extracts = Extracts(spark, data_dir)

    def find_duplicates(model: StagingModel, column: str) -> DataFrame:
        input_dfs = [
            extracts.snapshot(model.raw_table),
            extracts.read(f"{model.raw_table}_feed"),
        ]
        duplicates_df = checks.repeated_values(
            model.apply(union_all(input_dfs)), column
        )
        return duplicates_df.select(F.lit(column).alias("column_name"), "*")

    model_keys = [(CUSTOMER.staging, CUSTOMER.id), (STG_SALES, "sale_id")]
    return union_with_labels(
        {model.name: find_duplicates(model, column) for model, column in model_keys},
        "model",
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged sales with nulls in required columns, returning one row per violation."""
    sales_df = Extracts(spark, data_dir).staged(STG_SALES).select(*STG_SALES.columns)
    return checks.rows_with_nulls(sales_df, REQUIRED_SALE_COLUMNS)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, product and region IDs in sales that have no matching dimension row."""
    raw_dfs = Extracts(spark, data_dir).snapshots()
    sales_df = STG_SALES.apply(raw_dfs[SALES.name])
    missing_members = {
        dim.entity: integrity.find_missing_members(
            dim, dim.mart.rows_for(raw_dfs[dim.entity]), sales_df
        )
        for dim in DIMENSIONS
    }
    return union_with_labels(missing_members, "dimension")


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale IDs that would conflict when merging the raw change feed into the sales table."""
    extracts = Extracts(spark, data_dir)
    feed_df = extracts.read("sales_feed")
    sales_df = extracts.snapshot(SALES.name)
    return integrity.find_merge_conflicts(feed_df, sales_df, SALES.key)


def fact_double_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales double-counted by an incremental merge on the fact table's composite key."""
    extracts = Extracts(spark, data_dir)
    staged_dfs = (extracts.staged(STG_SALES, snapshot) for snapshot in (FIRST, SECOND))
    # Hashed keys are much wider than IDs, so hash only the sales in the final result.
    first_df, second_df = map(STG_SALES.with_plain_keys, staged_dfs)
    delta_df = filter_after_watermark(second_df, newest_stamp(first_df))
    # Only sales in the delta can gain a row. Materialize them, as the merge reads them repeatedly.
    target_df = materialize(first_df.join(delta_df, "sale_id", "left_semi"))
    double_counted_df = integrity.find_double_counted_sales(
        merge_rows(target_df, delta_df, FCT_SALES.unique_key), delta_df
    )
    return double_counted_df.withColumn("sale_key", hashed_key("sale_id"))


def reconcile_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that differ between the source and an incrementally loaded target."""
    return reconcile.find_drifted_sales(*_source_and_loaded_sales(spark, data_dir))


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare control totals of the source and an incrementally loaded target by day and region."""
    return reconcile.daily_control_totals(*_source_and_loaded_sales(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that were inserted, updated or deleted between the two snapshots."""
    extracts = Extracts(spark, data_dir)
    first_df, second_df = (
        extracts.snapshot(SALES.name, snapshot) for snapshot in (FIRST, SECOND)
    )
    return reconcile.diff_snapshots(first_df, second_df)


def table_watermarks(
    spark: SparkSession, data_dir: str, now: datetime = SECOND_SNAPSHOT_TIME
) -> DataFrame:
    """Report each source table's watermark, freshness and timestamps that would disrupt loads."""
    tables = Extracts(spark, data_dir).snapshots()
    health_by_table = {
        name: profiles.profile_watermark_health(df, now) for name, df in tables.items()
    }
    return union_with_labels(health_by_table, "table_name")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts, distinct counts and string lengths for every source column."""
    tables = Extracts(spark, data_dir).snapshots()
    profiles_by_table = {
        name: profiles.profile_columns(df) for name, df in tables.items()
    }
    return union_with_labels(profiles_by_table, "table_name")


def duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales recorded under different IDs."""
    return duplicates.duplicate_sales(Extracts(spark, data_dir).staged(STG_SALES))


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that are linked by a shared current or historical name."""
    extracts = Extracts(spark, data_dir)
    snapshot_dfs = [
        extracts.snapshot(CUSTOMER.entity, snapshot) for snapshot in (FIRST, SECOND)
    ]
    versions_df = union_all([*snapshot_dfs, extracts.read("customer_feed")])
    return duplicates.duplicate_customer_groups(CUSTOMER.staging.apply(versions_df))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per day and flag large deviations from the day-of-week baseline."""
    return anomalies.detect_daily_volume_anomalies(
        Extracts(spark, data_dir).staged(STG_SALES)
    )


def sale_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose amount is an outlier for their product."""
    return anomalies.detect_amount_outliers(Extracts(spark, data_dir).staged(STG_SALES))


def _source_and_loaded_sales(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    extracts = Extracts(spark, data_dir)
    raw_layer = create_temp_layer(spark, "raw")
    for snapshot in (FIRST, SECOND):
        sync_by_target_watermark(extracts.source(snapshot), raw_layer, [SALES])
    return extracts.snapshot(SALES.name), raw_layer.read(SALES.name)
