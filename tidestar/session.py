"""Helpers for creating a Spark session and running independent jobs on it concurrently."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_TABLES = 4

_DEFAULT_SETTINGS = {
    "spark.app.name": "tidestar",
    "spark.ui.enabled": "false",
    # A run issues many short queries with similar plans, so cache their generated code and skip
    # recording the Python call site of every column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to ``settings`` and the cluster."""
    builder = SparkSession.builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items concurrently, so large tables don't block small ones.

    Results are returned in input order. All items finish before the first error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_TABLES) as pool:
        # Wrap once per item: every thread needs its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def capture_exceptions(
    func: Callable[[Item], Result],
) -> Callable[[Item], Result | Exception]:
    """Wrap ``func`` to return exceptions instead of raising, so callers can report failures."""

    def wrapper(item: Item) -> Result | Exception:
        try:
            return func(item)
        except Exception as error:
            return error

    return wrapper


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as one status per table, via Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
