"""Register tables and views in the Spark catalog for SQL users and other models."""

import hashlib
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidestar.functions.names import quoted

# No leading underscore: the Hive metastore cannot parse one in a partition filter.
_FOLDER_PROPERTY = "stored_in_folder"


class Database:
    """A catalog database, created at ``location`` if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self._published: dict[str, str] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {_quote_sql_string(location)}"
        )

    def qualified(self, name: str) -> str:
        return f"{quoted(self.name)}.{quoted(name)}"

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def publish_view(self, name: str, query: str) -> None:
        """Create the view, or atomically replace its definition."""
        command = "ALTER" if self.has(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.qualified(name)} AS {query}")
        self._published[name] = query

    def publish_files(self, name: str, path: str) -> None:
        """Register a view over externally loaded Parquet files without copying them."""
        self.publish_view(name, f"SELECT * FROM parquet.{quoted(path)}")

    def publish_folders(
        self,
        name: str,
        schema: StructType,
        root: str,
        folders: Mapping[str, int],
        partition_alias: str | None = None,
    ) -> None:
        """Publish ``name`` as a view over exactly the given Parquet directories under ``root``.

        The directories become partitions of an external table, and the view selects the active
        ones. Redefining the view is atomic for SQL readers, however many directories changed.
        ``partition_alias`` exposes the partition number as the last column, for partition pruning.
        """
        columns_ddl = schema.toNullable().toDDL()
        alias_cols = [quoted(partition_alias)] if partition_alias else []
        partition_ddl = ", ".join(
            [f"{_FOLDER_PROPERTY} STRING", *(f"{col} BIGINT" for col in alias_cols)]
        )
        schema_hash = hashlib.sha256(
            f"{columns_ddl}, {partition_ddl}".encode()
        ).hexdigest()[:8]
        backing_table = self.qualified(f"{name}__files_{schema_hash}")
        predicate = (
            f"{_FOLDER_PROPERTY} IN ({', '.join(map(_quote_sql_string, folders))})"
            if folders
            else "FALSE"
        )
        select_list = ", ".join([*map(quoted, schema.names), *alias_cols])
        query = f"SELECT {select_list} FROM {backing_table} WHERE {predicate}"
        if self._published.get(name) == query:
            return

        def build_partition_clause(folder: str) -> str:
            assignments = [f"{_FOLDER_PROPERTY} = {_quote_sql_string(folder)}"]
            assignments += [f"{col} = {folders[folder]}" for col in alias_cols]
            return f"PARTITION ({', '.join(assignments)}) LOCATION {_quote_sql_string(f'{root}/{folder}')}"

        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {backing_table} ({columns_ddl}) USING parquet "
            f"PARTITIONED BY ({partition_ddl}) LOCATION {_quote_sql_string(root)}"
        )
        if partition_clauses := " ".join(map(build_partition_clause, folders)):
            self.spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {partition_clauses}"
            )
        self.publish_view(name, query)

    def forget_folders(self, name: str, *, keep: Collection[str]) -> None:
        """Drop the catalog partitions of ``name`` not in ``keep``, leaving their files in place."""
        show_tables_sql = f"SHOW TABLES IN {quoted(self.name)} LIKE {_quote_sql_string(f'{name}__files_*')}"
        for table in self.spark.sql(show_tables_sql).collect():
            backing_table = self.qualified(table.tableName)
            stale_specs = []
            for (partition,) in self.spark.sql(
                f"SHOW PARTITIONS {backing_table}"
            ).collect():
                spec = dict(
                    map(unquote, part.split("=")) for part in partition.split("/")
                )
                if spec[_FOLDER_PROPERTY] not in keep:
                    assignments = (
                        f"{quoted(key)} = {_quote_sql_string(value)}"
                        for key, value in spec.items()
                    )
                    stale_specs.append(f"PARTITION ({', '.join(assignments)})")
            if stale_specs:
                self.spark.sql(
                    f"ALTER TABLE {backing_table} DROP IF EXISTS {', '.join(stale_specs)}"
                )


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
