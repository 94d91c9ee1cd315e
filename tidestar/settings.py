"""TOML configuration for the source, the warehouse, the tables to load and data quality checks.

``examples/warehouse.toml`` shows every setting. ``${NAME}`` placeholders in values are expanded
from environment variables, so that credentials stay out of the file.
"""

from __future__ import annotations

import os
import re
import tomllib
from collections import Counter
from collections.abc import Mapping
from dataclasses import replace
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidestar.plans.erasure import WithoutErased
from tidestar.plans.full_loads import load_full_replace
from tidestar.plans.marts import Mart
from tidestar.plans.results import LoadResult
from tidestar.plans.warehouse import LAYERS, Warehouse, refresh_warehouse
from tidestar.quality.checks import Check
from tidestar.sources.base import Source, SourceTable
from tidestar.sources.catalog import ColumnCatalog
from tidestar.sources.database import JdbcDatabase
from tidestar.sources.files import FileSource, read_parquet
from tidestar.star import MARTS, MODEL_CHECKS, SOURCE_TABLES
from tidestar.tables import Layer, by_id_block


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid."""


class Settings:
    """Validated settings. Those required by every run are checked here, before Spark starts."""

    def __init__(self, values: Mapping[str, Any], env: Mapping[str, str] = os.environ):
        self._values = _expand_variables(values, env)
        self._places = [self._place(layer) for layer in LAYERS]
        self.spark: dict[str, str] = self._values.get("spark", {})
        self.tables = self._tables() or list(SOURCE_TABLES)
        self.checks = self._checks() or list(MODEL_CHECKS)
        self.marts = {model.name: model for model in MARTS}
        for name, key in self._values.get("unique_keys", {}).items():
            self.marts[name] = self._with_unique_key(name, key)

    @classmethod
    def from_file(
        cls, path: str | Path, env: Mapping[str, str] = os.environ
    ) -> Settings:
        try:
            return cls(tomllib.loads(Path(path).read_text(encoding="utf-8")), env)
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"cannot read {path}: {error}") from error

    def required(self, *path: str) -> Any:
        value = self._values
        for name in path:
            if not isinstance(value, Mapping) or not value.get(name):
                raise SettingsError(f"the setting {'.'.join(path)} is missing")
            value = value[name]
        return value

    def table(self, name: str) -> SourceTable:
        for table in self.tables:
            if table.name.lower() == name.lower():
                return table
        raise SettingsError(f"{name} is not among the tables")

    def warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(
            *(Layer(spark, path, database) for path, database in self._places)
        )

    def source(self, spark: SparkSession) -> Source:
        """Build the source from ``source.jdbc`` if set, otherwise from ``source.folder``.

        Customers who were erased from the warehouse are filtered out of every read.
        """
        raw_path, _ = self._places[0]
        return WithoutErased(self._unfiltered_source(spark), Layer(spark, raw_path))

    def refresh(self, spark: SparkSession) -> list[LoadResult]:
        """Run the daily warehouse refresh with these settings."""
        models = list(self.marts.values())
        return refresh_warehouse(
            self.source(spark), self.warehouse(spark), self.tables, models
        )

    def check(self, spark: SparkSession, *, reload: bool = False) -> DataFrame:
        """Run quality checks on stored data. If ``reload`` is set, fully reload all tables first."""
        warehouse = self.warehouse(spark)
        if reload:
            load_full_replace(self.source(spark), warehouse.raw, self.tables)
        warehouse.publish_names()
        return warehouse.run_checks(self.checks)

    def _unfiltered_source(self, spark: SparkSession) -> Source:
        source_config = self.required("source")
        catalog = None
        if "jdbc" in source_config:
            if "catalog" in source_config:
                catalog_df = JdbcDatabase(spark, source_config["jdbc"]).query(
                    source_config["catalog"]
                )
                catalog = ColumnCatalog(
                    catalog_df, [table.source_name for table in self.tables]
                )
            return JdbcDatabase(spark, source_config["jdbc"], catalog=catalog)

        folder = self.required("source", "folder")
        file_names = source_config.get("files", {})
        if "catalog" in source_config:
            table_names = [*file_names.values(), *(table.name for table in self.tables)]
            catalog = ColumnCatalog(
                read_parquet(spark, folder, source_config["catalog"]), table_names
            )
        return FileSource(spark, folder, file_names, catalog)

    def _place(self, layer: str) -> tuple[str, str]:
        """Return a layer's path and database, with defaults from the warehouse root and name."""
        layer_config = self.required("warehouse").get(layer, {})
        path = (
            layer_config.get("path") or f"{self.required('warehouse', 'root')}/{layer}"
        )
        return (
            path,
            layer_config.get("database")
            or f"{self.required('warehouse', 'name')}_{layer}",
        )

    def _tables(self) -> list[SourceTable]:
        tables = []
        for source_name, table_config in self._values.get("tables", {}).items():
            key = self.required("tables", source_name, "key").lower()
            partitioning = by_id_block(key, width=table_config.get("ids_per_partition"))
            tables.append(
                SourceTable(
                    table_config.get("name", source_name),
                    key,
                    partitioning,
                    source_name,
                )
            )
        for name, count in Counter(table.name.lower() for table in tables).items():
            if count > 1:
                raise SettingsError(
                    f"{count} tables would be stored as {name}; give them names"
                )
        return tables

    def _checks(self) -> list[Check]:
        try:
            return [
                Check(model, column, kind)
                for model, columns in self._values.get("checks", {}).items()
                for column, kinds in columns.items()
                for kind in kinds
            ]
        except (AttributeError, TypeError, ValueError) as error:
            raise SettingsError(
                f'checks must read model.column = ["kind"]: {error}'
            ) from error

    def _with_unique_key(self, name: str, key: str) -> Mart:
        if name not in self.marts or key not in self.marts[name].staging.keys:
            raise SettingsError(f"there is no mart {name} with the key {key}")
        return replace(self.marts[name], unique_key=key)


def _expand_variables(value: Any, env: Mapping[str, str]) -> Any:
    def resolve_placeholder(placeholder: re.Match) -> str:
        if placeholder[1] not in env:
            raise SettingsError(f"the environment variable {placeholder[1]} is not set")
        return env[placeholder[1]]

    if isinstance(value, Mapping):
        return {
            name: _expand_variables(nested_value, env)
            for name, nested_value in value.items()
        }
    return (
        re.sub(r"\$\{(\w+)\}", resolve_placeholder, value)
        if isinstance(value, str)
        else value
    )
