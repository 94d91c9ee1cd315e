"""Source tables that were extracted to Parquet files."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidestar.operators.conform import fold_column_names
from tidestar.operators.watermark import filter_after_watermark
from tidestar.sources.base import Source, SourceTable
from tidestar.sources.catalog import ColumnCatalog


def parquet_path(folder: str, name: str) -> str:
    """Return the Parquet path for table ``name``, which may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(parquet_path(folder, name))


class FileSource(Source):
    """A source backed by a folder of ``<name>.parquet`` tables.

    ``file_names`` maps a table's source or target name to the name used in the folder and the
    catalog. Without a ``catalog``, target tables use the schema of the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_names: Mapping[str, str] | None = None,
        catalog: ColumnCatalog | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._file_names = {
            name.lower(): file for name, file in (file_names or {}).items()
        }
        self._catalog = catalog

    def read(self, table: SourceTable, after: datetime | None = None) -> DataFrame:
        df = fold_column_names(
            read_parquet(self._spark, self._folder, self._file_name(table))
        )
        return df if after is None else filter_after_watermark(df, after)

    def declared_schema(self, table: SourceTable) -> StructType | None:
        return self._catalog and self._catalog.schema(self._file_name(table))

    def _file_name(self, table: SourceTable) -> str:
        default_name = self._file_names.get(table.name.lower(), table.name.lower())
        return self._file_names.get(table.source_name.lower(), default_name)
