"""Fault injection: interrupt the daily run and show that a retry loses or duplicates no data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidestar.jobs.extracts import (
    FIRST,
    SECOND,
    Extracts,
    create_temp_warehouse,
    read_stored_tables,
)
from tidestar.operators.merge import ACTION, KEPT
from tidestar.operators.stack import union_with_labels
from tidestar.plans.results import require_success, all_succeeded
from tidestar.plans.warehouse import Warehouse, refresh_warehouse
from tidestar.quality.profiles import compute_table_totals
from tidestar.star import MARTS, SALES
from tidestar.tables import Draft, Layer, Partitioning, Table, Version


def refresh_warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table totals visible after an interrupted sales write and after the retry."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    require_success(refresh_warehouse(extracts.source(FIRST), warehouse))

    faulty_layer = _FaultyLayer(spark, warehouse.raw.path, warehouse.raw.database.name)
    if all_succeeded(
        refresh_warehouse(extracts.source(SECOND), replace(warehouse, raw=faulty_layer))
    ):
        raise RuntimeError("the stopped run was not reported as failed")
    after_failure_df = _visible_table_totals(warehouse)

    require_success(refresh_warehouse(extracts.source(SECOND), warehouse))
    return union_with_labels(
        {"stopped": after_failure_df, "retried": _visible_table_totals(warehouse)},
        "phase",
    )


class _FaultyTable(Table):
    """Simulates a crash by failing after writing only the changed rows, leaving orphan files."""

    def draft(self, base: Version, df: DataFrame, **kwargs) -> Draft:
        super().draft(
            base, df.filter(F.col(ACTION) != KEPT) if ACTION in df.columns else df
        )
        raise InterruptedError("stopped during the write, as a drill")

    def publish(self, version: Version) -> Version:
        raise InterruptedError("stopped with no rows to write, as a drill")


class _FaultyLayer(Layer):
    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        table = super().table(name, partitioning)
        if name != SALES.name:
            return table
        return _FaultyTable(self.spark, table.path, partitioning, self.database)


def _visible_table_totals(warehouse: Warehouse) -> DataFrame:
    marts = {model.name: warehouse.marts.read(model.name) for model in MARTS}
    tables = read_stored_tables(warehouse.raw) | marts
    return union_with_labels(
        {name: compute_table_totals(df) for name, df in tables.items()}, "table_name"
    )
