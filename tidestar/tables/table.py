"""A versioned Parquet table with staged writes and atomic commits.

Spark cannot overwrite Parquet files while it reads them, and its partition overwrite is not atomic:
a partial load would advance the table's watermark past rows it never stored. Each write therefore
goes to a new directory, and a version manifest lists the directories that make up the table::

    sales/_write=id-<random>/_partition=12/part-*.parquet
    sales/_versions/0000000002.json

Changes become visible atomically, and unchanged partitions are never copied. A table supports
one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidestar.functions.names import quoted
from tidestar.functions.stamps import TIMESTAMP_COLUMN
from tidestar.operators.size import is_broadcastable
from tidestar.tables.folders import Folder, OwnedFolder
from tidestar.tables.packing import NO_PACKING, Packing
from tidestar.tables.partitioning import PARTITION, UNPARTITIONED, Partitioning
from tidestar.tables.scratch import COMPRESSION_OPTIONS
from tidestar.tables.views import Database

log = logging.getLogger(__name__)

_WRITE = "_write"

_written_by_this_run: defaultdict[str, set[OwnedFolder]] = defaultdict(set)
"""Directories written by this run, by table path. ``remove_superseded`` may delete only these."""


class MissingTableError(LookupError):
    """Raised when the table does not exist."""


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``notes`` lets a job commit progress metadata together with its data.

    ``top_stamp`` is an upper bound on row timestamps and was written to ``top_folder``.
    """

    number: int
    schema: StructType
    partitioning: Partitioning
    folders: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, int] = field(default_factory=dict)
    top_stamp: str = ""
    top_folder: str = ""

    @property
    def is_empty(self) -> bool:
        return not self.folders

    @property
    def newest_stamp(self) -> datetime | None:
        """The maximum row timestamp, or ``None`` if it is not known from metadata alone."""
        return (
            datetime.fromisoformat(self.top_stamp)
            if self.top_folder in self.folders
            else None
        )

    def with_columns(self, schema: StructType) -> Version:
        """Return a copy with new columns from ``schema`` appended, matched case-insensitively."""
        existing_names = {name.lower() for name in self.schema.names}
        new_fields = [
            column for column in schema if column.name.lower() not in existing_names
        ]
        return replace(self, schema=StructType([*self.schema, *new_fields]))

    def to_json(self) -> str:
        serialized = {
            "schema": self.schema.jsonValue(),
            "partitioning": vars(self.partitioning),
        }
        return json.dumps(vars(self) | serialized)

    @classmethod
    def from_json(cls, text: str) -> Version:
        manifest = json.loads(text)
        spec = manifest["partitioning"]
        manifest["partitioning"] = Partitioning(
            **spec | {"fixed_by": tuple(spec["fixed_by"])}
        )
        manifest["schema"] = StructType.fromJson(manifest["schema"])
        return cls(**manifest)


@dataclass(frozen=True)
class Draft:
    """A staged table version that is fully written but not yet visible to readers."""

    table: Table
    version: Version
    rows_written: int = 0
    metrics: Mapping[str, Any] = field(default_factory=dict)
    folder: OwnedFolder | None = None

    def read(self) -> DataFrame:
        return self.table.read(self.version)

    def publish(self, notes: Mapping[str, int] | None = None) -> Version:
        merged_notes = {**self.version.notes, **(notes or {})}
        return self.table.publish(replace(self.version, notes=merged_notes))

    def discard(self) -> None:
        if self.folder:
            self.folder.remove()


class Table:
    """A versioned table at ``path``, registered under its directory name if ``database`` is given.

    ``partitioning`` applies on create or replace; other writes use the stored partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        database: Database | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.name = self.path.rsplit("/", 1)[-1]
        self._partitioning = partitioning
        self._database = database
        self.packing = NO_PACKING

    def with_packing(self, packing: Packing) -> Table:
        """Return a handle to the same table that packs hashed keys during shuffles."""
        table = copy(self)
        table.packing = packing
        return table

    def exists(self) -> bool:
        return self._latest() is not None

    def current(self) -> Version:
        version = self._latest()
        if version is None:
            raise MissingTableError(f"there is no table at {self.path}")
        return version

    def notes(self) -> Mapping[str, int]:
        """Return the current version's notes, or an empty mapping if the table does not exist."""
        version = self._latest()
        return version.notes if version else {}

    def read(
        self, version: Version | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current snapshot, or ``version``. Later writes do not affect the result.

        If the partitioning sets ``shown_as``, the partition number is omitted from the output
        schema, but filters on the result can still use that name for partition pruning.
        """
        version = version or self.current()
        paths = [
            f"{self.path}/{folder}"
            for folder, partition in version.folders.items()
            if partitions is None or partition in partitions
        ]
        if not (partition_alias := version.partitioning.shown_as):
            return self.spark.read.schema(version.schema).parquet(*paths)
        read_schema = (
            StructType([*version.schema]).add(_WRITE, "string").add(PARTITION, "long")
        )
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.withColumnRenamed(PARTITION, partition_alias).drop(
            _WRITE, partition_alias
        )

    def partitions_of_period(self, date_col: str, start: date, end: date) -> set[int]:
        """Return the partitions that may contain rows with ``date_col`` in the inclusive range.

        If ``date_col`` determines the partition, they are computed without scanning data files.
        """
        version = self.current()
        if version.partitioning.is_fixed_by(date_col):
            dates = F.explode(F.sequence(F.lit(start), F.lit(end))).alias(date_col)
            return version.partitioning.numbers_in(self.spark.range(1).select(dates))
        return version.partitioning.numbers_in(
            self.read().filter(F.col(date_col).between(start, end))
        )

    def read_period(self, date_col: str, start: date, end: date) -> DataFrame:
        """Read rows with ``date_col`` in the inclusive range, listing only matching partitions."""
        partitions = self.partitions_of_period(date_col, start, end)
        return self.read(partitions=partitions).filter(
            F.col(date_col).between(start, end)
        )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions that ``df`` would be written to."""
        version = self.current()
        return self.read(
            version, () if version.is_empty else version.partitioning.numbers_in(df)
        )

    def widened(self, schema: StructType) -> Version:
        """Return the current (or empty initial) version with missing columns added, uncommitted."""
        return (self._latest() or self._emptied(StructType())).with_columns(schema)

    def ensure_columns(self, schema: StructType) -> None:
        """Create the table, or append any missing columns to its schema.

        No data is rewritten: new columns are null in existing rows. Columns are never dropped,
        renamed or retyped.
        """
        self.publish(self.widened(schema))

    def replace(
        self,
        df: DataFrame,
        *,
        notes: Mapping[str, int] | None = None,
        select: Sequence[Column] | None = None,
    ) -> int:
        """Overwrite the table's data and schema, and return the number of rows written."""
        schema = df.select(*select).schema if select else df.schema
        draft = self.draft(self._emptied(schema), df, select=select)
        draft.publish(notes)
        return draft.rows_written

    def append(self, df: DataFrame, *, notes: Mapping[str, int] | None = None) -> int:
        """Append ``df`` and return its row count, creating the table or columns as needed."""
        draft = self.draft(self.widened(df.schema), df)
        draft.publish(notes)
        return draft.rows_written

    def draft(
        self,
        base: Version,
        df: DataFrame,
        *,
        replacing: Collection[int] = (),
        metrics: Mapping[str, Column] | None = None,
        arranged: bool = False,
        select: Sequence[Column] | None = None,
    ) -> Draft:
        """Stage a new version with ``df`` and the partitions of ``base`` not in ``replacing``.

        Columns missing from ``df`` read as null. Extra columns are not stored, but ``metrics`` may
        aggregate them. ``arranged`` means ``df`` is already clustered by partition; if it also has
        a ``PARTITION`` column and is sorted by it, it is not sorted again.
        ``select`` defers the output projection until after the shuffle and sort, which is cheaper
        when it makes rows much wider. It must pass the timestamp column through unchanged.
        """
        if base.is_empty:
            base = replace(base, partitioning=base.partitioning.fitted_to(df))
        partitioning = base.partitioning
        if partitioning != UNPARTITIONED and not arranged:
            packing = self.packing.within(df.schema)
            is_large = not is_broadcastable(df)
            if is_large and self.packing.keys:
                df = partitioning.deal(df, packing)
            elif is_large or select:
                df = partitioning.arrange(df, packing)
        if not (arranged and PARTITION in df.columns):
            df = df.withColumn(PARTITION, partitioning.number())
        folder = OwnedFolder(self.spark, self.path, f"{_WRITE}=id")
        columns = select or self._stored_columns(base, df)
        all_metrics = {**(metrics or {}), **_max_stamp_metrics(base, df)}
        stats = _write(df, columns, partitioning, folder, all_metrics)
        _written_by_this_run[self.path].add(folder)

        retained = {
            path: number
            for path, number in base.folders.items()
            if number not in replacing
        }
        partition_dirs = folder.matching(f"{PARTITION}=*")
        added = {
            f"{folder.name}/{name}": int(name.partition("=")[2])
            for name in partition_dirs
        }
        version = replace(base, folders=retained | added)
        if stats.get("top_stamp") and (
            not retained or stats["top_stamp"] >= base.top_stamp
        ):
            top_folder = f"{folder.name}/{PARTITION}={stats['top_partition']}"
            version = replace(
                version, top_stamp=stats["top_stamp"], top_folder=top_folder
            )
        return Draft(self, version, stats["row_count"], stats, folder)

    def publish(self, pending: Version) -> Version:
        """Commit a modified copy of the current version, skipping the commit if it is unchanged.

        Raises ``FileExistsError`` if a concurrent writer has already committed the next version.
        """
        version = pending
        if pending != self._latest():
            version = replace(pending, number=pending.number + 1)
            self._folder.create_text(
                f"_versions/{version.number:010d}.json", version.to_json()
            )
            log.info("published version %d of %s", version.number, self.path)
        # Register even if unchanged: a previous run may have stopped just before this step.
        self.register(version)
        return version

    def register(self, version: Version | None = None) -> None:
        """Point the catalog view at ``version`` (default: current), if a database is configured."""
        if self._database:
            version = version or self.current()
            self._database.publish_folders(
                self.name,
                version.schema,
                self.path,
                version.folders,
                version.partitioning.shown_as,
            )

    def remove_superseded(self) -> None:
        """Delete directories written by this run that the current version no longer references.

        Call only when no draft is pending and no reader needs an earlier version. Directories
        written by other runs are never deleted; see ``unused_folders``.
        """
        active_dirs = self.current().folders
        if self._database:
            self._database.forget_folders(self.name, keep=active_dirs)
        for folder in list(_written_by_this_run[self.path]):
            subdirs = folder.matching(f"{PARTITION}=*")
            superseded = [
                name for name in subdirs if f"{folder.name}/{name}" not in active_dirs
            ]
            for name in superseded:
                folder.remove(name)
            if superseded == subdirs:
                folder.remove()
                _written_by_this_run[self.path].remove(folder)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from old versions and aborted runs, for a retention job.

        The library does not delete them, because a reader may still be using them.
        """
        active_dirs = self.current().folders
        all_dirs = self._folder.matching(f"*/{PARTITION}=*")
        return [
            f"{self.path}/{folder}" for folder in all_dirs if folder not in active_dirs
        ]

    def _latest(self) -> Version | None:
        manifest_path = self._folder.last_matching("_versions/*.json")
        return (
            Version.from_json(self._folder.read_text(manifest_path))
            if manifest_path
            else None
        )

    def _emptied(self, schema: StructType) -> Version:
        base = self._latest() or Version(0, schema, UNPARTITIONED)
        return Version(
            base.number, schema, self._partitioning or base.partitioning, {}, base.notes
        )

    def _stored_columns(self, base: Version, df: DataFrame) -> list[str]:
        """Return the table columns present in ``df``, raising ``TypeError`` on a type mismatch."""
        input_types = _get_column_types(df.schema)
        for name, expected_type in _get_column_types(base.schema).items():
            if input_types.get(name, expected_type) != expected_type:
                raise TypeError(f"{self.name}.{name} cannot hold {input_types[name]}")
        return [
            quoted(name) for name in base.schema.names if name.lower() in input_types
        ]


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name.lower(): column.dataType.simpleString() for column in schema}


def _max_stamp_metrics(base: Version, df: DataFrame) -> dict[str, Column]:
    if (
        not _get_column_types(base.schema).get(TIMESTAMP_COLUMN)
        == _get_column_types(df.schema).get(TIMESTAMP_COLUMN)
        == "timestamp_ntz"
    ):
        return {}
    return {
        "top_stamp": F.max(TIMESTAMP_COLUMN).cast("string"),
        "top_partition": F.max_by(PARTITION, TIMESTAMP_COLUMN),
    }


def _write(
    df: DataFrame,
    columns: Sequence[Column | str],
    partitioning: Partitioning,
    folder: OwnedFolder,
    metrics: Mapping[str, Column],
) -> dict[str, Any]:
    """Write ``columns`` partitioned by ``PARTITION`` and return the observed metrics.

    Metrics are collected in the write stage, the only stage where task retries do not double-count.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = df.observe(observation, F.count("*").alias("row_count"), *metric_cols)
    try:
        if partitioning == UNPARTITIONED:
            writer = observed_df.select(*columns).write.options(**COMPRESSION_OPTIONS)
            writer.parquet(f"{folder.path}/{PARTITION}=0")
        else:
            sorted_df = observed_df.sortWithinPartitions(PARTITION).select(
                *columns, PARTITION
            )
            sorted_df.write.options(**COMPRESSION_OPTIONS).partitionBy(
                PARTITION
            ).parquet(folder.path)
    except Exception:
        folder.remove()
        raise
    stats = observation.get
    if not stats["row_count"]:
        folder.remove()
    return stats
