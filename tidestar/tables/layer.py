"""A warehouse layer, which resolves its tables and views by name."""

from pyspark.sql import DataFrame, SparkSession

from tidestar.tables.folders import Folder
from tidestar.tables.partitioning import Partitioning
from tidestar.tables.table import Table
from tidestar.tables.views import Database


class Layer:
    """A directory with a subdirectory per table and an optional catalog database for SQL and views."""

    def __init__(self, spark: SparkSession, path: str, database: str | None = None):
        self.spark = spark
        self.path = Folder(spark, path).path
        self._database = Database(spark, database, self.path) if database else None

    @property
    def database(self) -> Database:
        if self._database is None:
            raise ValueError(
                f"the layer at {self.path} needs a database name to serve views"
            )
        return self._database

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Return the table with the given case-insensitive name. It need not exist yet."""
        return Table(
            self.spark, f"{self.path}/{name.lower()}", partitioning, self._database
        )

    def has(self, name: str) -> bool:
        """Return whether a stored table or view with the given name exists."""
        return self.table(name).exists() or bool(
            self._database and self._database.has(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read the current rows of the named table or view."""
        table = self.table(name)
        if self._database is None or table.exists():
            return table.read()
        return self._database.read(name)

    def qualified(self, name: str) -> str:
        """Return the qualified SQL name for querying the current rows of a table or view.

        Stored tables are re-registered because they persist across sessions and the catalog may not.
        """
        table = self.table(name)
        if table.exists():
            table.register()
        return self.database.qualified(name)
