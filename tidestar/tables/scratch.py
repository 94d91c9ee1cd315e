"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidestar.session import is_local
from tidestar.tables.folders import OwnedFolder

COMPRESSION_OPTIONS = {"compression": "zstd"}
"""Parquet options that halve the size of hash keys, which Spark's default codec cannot compress."""


@dataclass(frozen=True)
class Copy:
    """A materialized copy of a DataFrame, with metrics observed on exactly the rows written."""

    rows: DataFrame
    row_count: int
    metrics: dict[str, Any]
    folder: OwnedFolder


Store = Callable[..., Copy]
"""A callable that takes the arguments of ``write_copy`` and manages the copy's lifetime."""


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """A new folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    scratch_root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_root = _get_local_scratch_root()
    return OwnedFolder(spark, scratch_root, prefix)


def write_copy(
    rows: DataFrame, options: Mapping[str, str] | None = None, /, **metrics: Column
) -> Copy:
    """Write ``rows`` to scratch storage, computing the ``metrics`` aggregates in the same pass."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "copy")
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = rows.observe(
        observation, F.count("*").alias("row_count"), *metric_columns
    )
    try:
        observed_df.write.options(**(options or {})).parquet(folder.path)
    except Exception:
        folder.remove()
        raise
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    metric_values = observation.get
    return Copy(materialized_df, metric_values["row_count"], metric_values, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage, for results that are read more than once."""
    return write_copy(rows).rows


@contextmanager
def temporary_copy(
    rows: DataFrame, options: Mapping[str, str] | None = None, /, **metrics: Column
) -> Iterator[Copy]:
    """Like ``write_copy``, but delete the copy when the context exits, even on error."""
    copy = write_copy(rows, options, **metrics)
    with copy.folder:
        yield copy


@contextmanager
def temporary_copies() -> Iterator[Store]:
    """Yield a function like ``write_copy`` whose copies are all deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows, **metrics: stack.enter_context(
            temporary_copy(rows, **metrics)
        )


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tidestar-")
