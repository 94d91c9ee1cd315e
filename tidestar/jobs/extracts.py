"""Access to the jobs' input folder, which holds one ``<name>.parquet`` table for each of:

* two snapshots (``_snap1``, ``_snap2``) of ``customer``, ``product`` and ``sales``, plus ``region_snap``;
* subsequent changes: ``sales_feed``, ``customer_feed`` and the text dump ``sales_extract``;
* the source's ``column_catalog`` and the loaders' ``etl_batch_control``.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidestar.functions.stamps import TIMESTAMP_COLUMN
from tidestar.operators.stack import union_with_labels
from tidestar.plans.staging import StagingModel
from tidestar.plans.warehouse import Warehouse
from tidestar.session import run_concurrently
from tidestar.sources.base import SourceTable
from tidestar.sources.catalog import ColumnCatalog
from tidestar.sources.files import FileSource, parquet_path, read_parquet
from tidestar.star import SALE_VALUE_COLUMNS, SOURCE_TABLES
from tidestar.tables import Layer, Table
from tidestar.tables.scratch import create_scratch_folder

FIRST, SECOND = "snap1", "snap2"

SECOND_SNAPSHOT_TIME = datetime(2025, 8, 1)
"""When the second snapshot was taken. Jobs use it as the default current time."""


class Extracts:
    """Reader for the tables in an input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def read(self, name: str) -> DataFrame:
        return read_parquet(self._spark, self._folder, name)

    def snapshot(self, table: str, snapshot_id: str = SECOND) -> DataFrame:
        return self.read(_file_name(table, snapshot_id))

    def snapshots(self, snapshot_id: str = SECOND) -> dict[str, DataFrame]:
        """Read the given snapshot of all four source tables, keyed by table name."""
        names = [table.name for table in SOURCE_TABLES]
        dfs = run_concurrently(
            self._spark, lambda name: self.snapshot(name, snapshot_id), names
        )
        return dict(zip(names, dfs))

    def staged(self, model: StagingModel, snapshot_id: str = SECOND) -> DataFrame:
        return model.apply(self.snapshot(model.raw_table, snapshot_id))

    def source(self, snapshot_id: str, *, with_catalog: bool = False) -> FileSource:
        """Return a file source backed by the given snapshot."""
        file_names = {
            table.name: _file_name(table.name, snapshot_id) for table in SOURCE_TABLES
        }
        catalog = self.catalog(*file_names.values()) if with_catalog else None
        return FileSource(self._spark, self._folder, file_names, catalog)

    def catalog(self, *tables: str) -> ColumnCatalog:
        return ColumnCatalog(self.read("column_catalog"), tables)

    def attach(self, table: str, snapshot_id: str, raw: Layer) -> None:
        """Register a snapshot as a raw table without copying its data."""
        raw.database.publish_files(
            table, parquet_path(self._folder, _file_name(table, snapshot_id))
        )

    def copy(self, table: SourceTable, snapshot_id: str, layer: Layer) -> Table:
        """Write an exact copy of a snapshot to ``layer`` and return the target table."""
        target = layer.table(table.name, table.partitioning)
        target.replace(self.snapshot(table.name, snapshot_id))
        return target


def create_temp_layer(spark: SparkSession, label: str) -> Layer:
    """Create an empty layer in the shared scratch folder."""
    return Layer(spark, create_scratch_folder(spark, label).path)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with its own databases in the shared scratch folder."""
    folder = create_scratch_folder(spark, "warehouse")
    return Warehouse.at(spark, folder.path, folder.name.replace("-", "_"))


def as_in_control(table: SourceTable) -> SourceTable:
    """Return ``table`` with its name uppercased to match the control table."""
    return replace(table, name=table.name.upper())


def union_source_tables(
    tables: Mapping[str, DataFrame], *customer_columns: str
) -> DataFrame:
    """Union the four source tables, mapping their ids and names to ``row_id`` and ``row_name``."""
    renamed = {
        table.name: tables[table.name].withColumnsRenamed(
            {table.key: "row_id", f"{table.name}name": "row_name"}
        )
        for table in SOURCE_TABLES
    }
    return union_with_labels(renamed, "table_name").select(
        "table_name",
        "row_id",
        "row_name",
        *customer_columns,
        *SALE_VALUE_COLUMNS,
        "saleschannel",
        TIMESTAMP_COLUMN,
    )


def read_stored_tables(layer: Layer) -> dict[str, DataFrame]:
    """Read the layer's copies of the four source tables, keyed by table name."""
    return {table.name: layer.read(table.name) for table in SOURCE_TABLES}


def _file_name(table: str, snapshot_id: str) -> str:
    table = table.lower()
    return "region_snap" if table == "region" else f"{table}_{snapshot_id}"
