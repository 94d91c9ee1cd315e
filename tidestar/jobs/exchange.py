"""Import and export jobs: CSV export, JDBC round trips and text extract parsing."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidestar.functions.parsing import is_blank, parse_timestamp
from tidestar.functions.stamps import (
    TIMESTAMP_COLUMN,
    format_millis,
    format_seconds,
    timestamp_or_default,
)
from tidestar.jobs.extracts import FIRST, Extracts, union_source_tables
from tidestar.operators.conform import INVALID_COLUMNS, parse_text_columns
from tidestar.operators.stack import union_with_labels
from tidestar.operators.watermark import newest_stamp
from tidestar.session import is_local, run_concurrently
from tidestar.sources import csv_files
from tidestar.sources.base import SourceTable
from tidestar.sources.database import JdbcDatabase
from tidestar.star import SALES
from tidestar.tables.scratch import materialize, create_scratch_folder

JDBC_CONF_PREFIX = "spark.tidestar.jdbc."
"""Spark config keys with this prefix are JDBC options, e.g. ``spark.tidestar.jdbc.url``."""

_EMBEDDED_JDBC_OPTIONS = {"url": "jdbc:derby:memory:tidestar;create=true"}


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four source tables to CSV folders and return the rows read back from them."""
    tables = Extracts(spark, data_dir).snapshots()
    export_dir = create_scratch_folder(spark, "exports").path

    def round_trip(name: str) -> DataFrame:
        csv_files.export_csv(tables[name], f"{export_dir}/{name}")
        return csv_files.read_export(spark, f"{export_dir}/{name}")

    return union_source_tables(
        dict(zip(tables, run_concurrently(spark, round_trip, tables))), "loyaltytier"
    )


def copy_through_database(
    spark: SparkSession, data_dir: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write the first sales snapshot over JDBC, append new sales, and return full and delta scans.

    Connection settings come from ``options`` or the Spark config. The fallback is Spark's embedded
    Derby database, which runs in-process and is therefore only reachable in local mode.
    """
    extracts = Extracts(spark, data_dir)
    database = JdbcDatabase(spark, options or _get_jdbc_options(spark))
    table = SourceTable(f"sales_{uuid4().hex[:12]}", SALES.key)
    initial_sales = extracts.snapshot(SALES.name, FIRST)
    new_sales = (
        extracts.snapshot(SALES.name)
        .join(initial_sales, SALES.key, "left_anti")
        .select(initial_sales.columns)
    )

    database.replace(table.name, initial_sales)
    try:
        database.append(table.name, new_sales)
        scans = {
            "full": database.read(table),
            "delta": database.read(table, newest_stamp(initial_sales)),
        }
        return materialize(union_with_labels(scans, "scan"))
    finally:
        database.execute(f"DROP TABLE {table.name}")


def cast_by_source_types(
    spark: SparkSession, data_dir: str, table_name: str = "sales_extract"
) -> DataFrame:
    """Cast a text extract to the catalog's declared types and count the invalid values per row."""
    extracts = Extracts(spark, data_dir)
    typed_df = parse_text_columns(
        extracts.read(table_name), extracts.catalog(table_name).schema(table_name)
    )
    return typed_df.withColumn("invalid_values", F.size(INVALID_COLUMNS)).drop(
        INVALID_COLUMNS
    )


def normalize_stamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text extract's timestamps and format them at millisecond and second precision."""
    raw_ts = F.col(TIMESTAMP_COLUMN)
    parsed_ts = F.col("parsed_stamp")
    status = (
        F.when(is_blank(raw_ts), "missing")
        .when(parsed_ts.isNull(), "invalid")
        .otherwise("ok")
    )
    extract_df = Extracts(spark, data_dir).read("sales_extract")
    return extract_df.withColumn("parsed_stamp", parse_timestamp(raw_ts)).select(
        "line_no",
        status.alias("status"),
        parsed_ts,
        format_millis(parsed_ts).alias("text_millis"),
        format_seconds(parsed_ts).alias("text_seconds"),
        timestamp_or_default(parsed_ts).alias("stamp_or_floor"),
    )


def _get_jdbc_options(spark: SparkSession) -> dict[str, str]:
    options = {
        key.removeprefix(JDBC_CONF_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_CONF_PREFIX)
    }
    if not options and not is_local(spark):
        raise ValueError(
            f"set {JDBC_CONF_PREFIX}url to a database that all executors can reach"
        )
    return options or _EMBEDDED_JDBC_OPTIONS
