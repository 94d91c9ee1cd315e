"""Staging views that rename raw columns to warehouse names and prepend hashed keys."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidestar.functions.keys import hashed_key_sql, natural_key, validate_key_types
from tidestar.functions.names import quoted
from tidestar.tables import Layer


@dataclass(frozen=True)
class StagingModel:
    """A view over one raw table. Unmapped raw columns are excluded from the marts.

    ``columns`` maps each staged name to its raw column, and ``keys`` maps each key to the staged
    columns that it hashes.
    """

    name: str
    raw_table: str
    columns: Mapping[str, str]
    keys: Mapping[str, tuple[str, ...]]

    def apply(self, raw_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Transform raw rows into staged rows, appending the raw columns in ``extra_cols``."""
        return self.with_keys(
            raw_df.selectExpr(*self._renames(), *map(quoted, extra_cols))
        )

    def with_keys(self, staged_df: DataFrame) -> DataFrame:
        """Prepend the hashed key columns to a DataFrame that already uses the staged names."""
        validate_key_types(staged_df.schema, self._key_parts())
        return staged_df.selectExpr(*self._hashes(), "*")

    def with_plain_keys(self, staged_df: DataFrame) -> DataFrame:
        """Add the keys as unhashed natural keys, for operations that only compare them."""
        return staged_df.withColumns(
            {key: natural_key(*parts) for key, parts in self.keys.items()}
        )

    def publish(self, raw: Layer, staging: Layer) -> None:
        """Publish the named view. It stores no rows and always reflects the current raw table."""
        rename_query = (
            f"SELECT {', '.join(self._renames())} FROM {raw.qualified(self.raw_table)}"
        )
        validate_key_types(raw.spark.sql(rename_query).schema, self._key_parts())
        select_list = ", ".join([*self._hashes(), *map(quoted, self.columns)])
        staging.database.publish_view(
            self.name, f"SELECT {select_list} FROM ({rename_query})"
        )

    def _key_parts(self) -> set[str]:
        return {part for parts in self.keys.values() for part in parts}

    def _renames(self) -> list[str]:
        return [
            f"{quoted(raw)} AS {quoted(name)}" for name, raw in self.columns.items()
        ]

    def _hashes(self) -> list[str]:
        return [
            f"{hashed_key_sql(*parts)} AS {quoted(key)}"
            for key, parts in self.keys.items()
        ]
