"""Marts: materialized tables that are refreshed incrementally from a staging view."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidestar.functions.keys import hashed_key
from tidestar.plans.results import LoadResult
from tidestar.plans.staging import StagingModel
from tidestar.plans.watermark_loads import sync_table
from tidestar.session import capture_exceptions, run_concurrently
from tidestar.tables import Layer, Partitioning, Table
from tidestar.tables.packing import Packing


@dataclass(frozen=True)
class Mart:
    """A table of selected columns from a staging view, upserted on ``unique_key``."""

    name: str
    staging: StagingModel
    columns: tuple[str, ...]
    unique_key: str
    partitioning: Partitioning

    @property
    def packing(self) -> Packing:
        keys = self.staging.keys
        key_by_column = {
            parts[0]: key for key, parts in keys.items() if len(parts) == 1
        }
        composite_keys = {
            key: tuple(key_by_column[part] for part in parts)
            for key, parts in keys.items()
            if len(parts) > 1 and key_by_column.keys() >= set(parts)
        }
        return Packing(dict.fromkeys(keys, ()) | composite_keys)

    def table(self, marts: Layer) -> Table:
        return marts.table(self.name, self.partitioning).with_packing(self.packing)

    def rows_for(self, raw_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Transform raw rows into mart rows, appending the raw columns in ``extra_cols``."""
        return self.staging.apply(raw_df, *extra_cols).select(
            *self.columns, *extra_cols
        )

    def refresh(
        self,
        staged_df: DataFrame,
        marts: Layer,
        *,
        full_refresh: bool = False,
        refill_empty: bool = False,
    ) -> LoadResult:
        """Upsert the staged rows that are newer than the mart's watermark.

        The first run and a full refresh write all staged rows instead, regardless of timestamp.
        With ``refill_empty``, an empty mart is also fully reloaded.
        """
        table = self.table(marts)
        if table.exists() and not (
            full_refresh or (refill_empty and table.current().is_empty)
        ):
            return sync_table(table, staged_df.select(*self.columns), self.unique_key)

        # Hashed keys are much wider than ids, so compute them after the shuffle.
        keys = self.staging.keys
        columns = [
            hashed_key(*keys[name]).alias(name) if name in keys else F.col(name)
            for name in self.columns
        ]
        return LoadResult.of_insert(
            self.name, table.replace(staged_df.drop(*keys), select=columns)
        )


def refresh_marts(
    raw: Layer,
    staging: Layer,
    marts: Layer,
    models: Sequence[Mart],
    **refresh_options: bool,
) -> list[LoadResult]:
    """Publish the staging views, then refresh every mart from its view.

    Marts are independent, so they run concurrently, and failures are reported rather than raised.
    ``refresh_options``, such as ``full_refresh``, are passed to ``Mart.refresh``.
    """
    views = {model.staging.name: model.staging for model in models}
    publish_view = capture_exceptions(lambda view: view.publish(raw, staging))
    view_errors = dict(
        zip(views, run_concurrently(raw.spark, publish_view, views.values()))
    )

    def refresh_mart(model: Mart) -> LoadResult:
        if error := view_errors[model.staging.name]:
            return LoadResult.of_error(model.name, error)
        try:
            return model.refresh(
                staging.read(model.staging.name), marts, **refresh_options
            )
        except Exception as error:
            return LoadResult.of_error(model.name, error)

    return run_concurrently(marts.spark, refresh_mart, models)
