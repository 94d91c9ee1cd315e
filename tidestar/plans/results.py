"""Per-table results of loads and model runs."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidestar.operators.merge import MergeResult
from tidestar.session import create_small_dataframe

log = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped"
FAILED = "failed"
NOT_RUN = "not_run"


@dataclass(frozen=True)
class LoadResult:
    """One table's load outcome and the watermark used. Counts are null unless it completed."""

    table_name: str
    status: str
    watermark: datetime | None = None
    rows_fetched: int | None = None
    rows_inserted: int | None = None
    rows_updated: int | None = None
    rows_written: int | None = None
    error: str | None = None

    @classmethod
    def of_merge(
        cls, table_name: str, merge: MergeResult, watermark: datetime | None
    ) -> "LoadResult":
        status = LOADED if merge.delta_rows else SKIPPED
        counts = (merge.delta_rows, merge.inserted, merge.delta_rows - merge.inserted)
        return cls(table_name, status, watermark, *counts, merge.draft.rows_written)

    @classmethod
    def of_insert(cls, table_name: str, n_rows: int) -> "LoadResult":
        return cls(table_name, LOADED, None, n_rows, n_rows, 0, n_rows)

    @classmethod
    def of_skip(cls, table_name: str) -> "LoadResult":
        return cls(table_name, SKIPPED, None, 0, 0, 0, 0)

    @classmethod
    def of_error(cls, table_name: str, error: Exception) -> "LoadResult":
        log.error("%s failed", table_name, exc_info=error)
        summary = str(error).strip().partition("\n")[0]
        return cls(table_name, FAILED, error=f"{type(error).__name__}: {summary}")


class LoadError(RuntimeError):
    """Raised when a table fails to load. ``results`` holds the outcome of each table in the run."""

    def __init__(self, failed_result: LoadResult, results: Sequence[LoadResult]):
        super().__init__(
            f"loading {failed_result.table_name} failed: {failed_result.error}"
        )
        self.results = list(results)


def all_succeeded(results: Iterable[LoadResult]) -> bool:
    return all(result.status in (LOADED, SKIPPED) for result in results)


def require_success(results: Sequence[LoadResult]) -> None:
    """Raise ``LoadError`` on the first failed result, for runs that only report their failures."""
    for result in results:
        if result.status == FAILED:
            raise LoadError(result, results)


def results_to_dataframe(
    spark: SparkSession, results: Iterable[LoadResult]
) -> DataFrame:
    """Convert the results to a DataFrame for a log table or a report."""
    return create_small_dataframe(
        spark,
        map(astuple, results),
        "table_name string, status string, watermark timestamp_ntz, rows_fetched bigint, "
        "rows_inserted bigint, rows_updated bigint, rows_written bigint, error string",
    )
