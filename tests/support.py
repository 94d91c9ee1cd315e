"""Shared test helpers."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from tidestar.operators.watermark import filter_after_watermark
from tidestar.sources.base import Source, SourceTable

ITEMS = "id bigint, name string, last_updated_date timestamp_ntz"
RAW_SALES_SCHEMA = (
    "saleid bigint, customerid bigint, productid bigint, regionid bigint, "
    "saleamount decimal(18,2), saledate date, last_updated_date timestamp_ntz"
)


class DataFrameSource(Source):
    """A source backed by DataFrames, which tests can replace between loads."""

    def __init__(self, **tables: DataFrame):
        self.tables = tables

    def read(self, table: SourceTable, after: datetime | None = None) -> DataFrame:
        df = self.tables[table.name.lower()]
        return df if after is None else filter_after_watermark(df, after)

    def declared_schema(self, table: SourceTable) -> StructType:
        return self.tables[table.name.lower()].schema


def day(day_of_month: int, *time_parts: int) -> datetime:
    """Return a timestamp on the given day of January 2025."""
    return datetime(2025, 1, day_of_month, *time_parts)


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    assert Counter(map(tuple, actual.collect())) == Counter(map(tuple, expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def plans_written(monkeypatch) -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write in the block, one operator per line."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def list_checkpoint_dir(spark) -> set[str]:
    return {
        path.name for path in Path(spark.conf.get("spark.checkpoint.dir")).iterdir()
    }


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def assert_matches_sql(actual: pa.Table, sql: str, folder: str) -> None:
    """Assert that the schema and rows match the result of ``sql`` over the folder's tables."""
    connection = connect_duckdb(folder)
    connection.sql(sql).create("wanted")
    connection.register("got", actual)
    expected_rel = connection.table("wanted")
    actual_rel = connection.view("got")
    assert list(zip(actual_rel.columns, actual_rel.types)) == list(
        zip(expected_rel.columns, expected_rel.types)
    )
    extra = connection.sql("FROM got EXCEPT ALL FROM wanted").fetchall()
    missing = connection.sql("FROM wanted EXCEPT ALL FROM got").fetchall()
    assert (extra, missing) == ([], [])


def run_cases_concurrently(request, run_case: Callable) -> dict[tuple, Future]:
    """Run a module's selected ``(name, folder)`` test cases in a thread pool.

    Small jobs spend most of their time waiting, so this makes the suite several times faster.
    """
    cases = {
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_case, *case) for case in sorted(cases)}
