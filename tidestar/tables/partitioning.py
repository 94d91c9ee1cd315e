"""Partitioning schemes for large tables, so that a change rewrites only the affected partitions.

Never partition by the change timestamp: every update would move its row to another partition.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
)

from tidestar.functions.names import normalize_name_case, quoted
from tidestar.tables.packing import NO_PACKING, Packing

PARTITION = "_partition"

MIN_BLOCK_WIDTH = 2_500
MAX_BLOCKS = 4096

ROWS_PER_WRITER = 1_000_000
"""Target number of rows that each task sorts and writes after ``Partitioning.deal``."""

KEY_BYTES_PER_WRITER = 100_000_000
"""Limit on hash key bytes per write task, since rows that already include their hash keys are wide."""

_GROWTH_FACTOR = 64
_NUM_QUANTILES = 16
_NUM_STRIPES = 16


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme, defined by a SQL expression that computes each row's partition ID.

    ``fixed_by`` lists the expression's source column, followed by any keys that determine it. An
    upsert on one of these can prune partitions from the delta alone; any other key requires
    scanning the table first. ``shown_as`` exposes the partition ID as a column for readers to
    filter on. If ``sized_by`` is set, the expression is a placeholder until the table is first
    populated.
    """

    expression: str
    fixed_by: tuple[str, ...] = ()
    shown_as: str | None = None
    sized_by: str | None = None

    def is_fixed_by(self, key: str) -> bool:
        return self == UNPARTITIONED or key in self.fixed_by

    def can_number(self, rows: DataFrame) -> bool:
        """Return whether ``rows`` contains the partition expression's source column."""
        return all(
            name.lower() in normalize_name_case(rows.columns)
            for name in self.fixed_by[:1]
        )

    def number(self) -> Column:
        """Return the partition ID column, which is -1 where the expression is null."""
        return F.expr(f"coalesce(CAST({self.expression} AS BIGINT), -1L)")

    def numbers_in(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition IDs of ``rows``."""
        return set(rows.agg(F.collect_set(self.number())).first()[0])

    def fitted_to(self, rows: DataFrame) -> Self:
        """Return this partitioning sized for a table whose initial load is ``rows``.

        Block count and block size both scale with the square root of the row count: 8 blocks for
        150,000 rows, 2,000 for ten billion. The width is based on the densest ID range, so gaps
        elsewhere do not produce oversized blocks. Non-integer keys are hash partitioned instead.
        """
        if self.sized_by is None:
            return self
        key = quoted(self.sized_by)
        match rows.select(key).schema[0].dataType:
            case IntegralType() | DecimalType(scale=0):
                probabilities = [i / _NUM_QUANTILES for i in range(_NUM_QUANTILES + 1)]
                quantiles_expr = F.percentile_approx(
                    F.col(key).cast("double"), probabilities, 1000
                )
            case _:
                quantiles_expr = None
        row_count, quantiles = rows.agg(F.count(key), F.lit(quantiles_expr)).first()

        target_blocks = min(
            MAX_BLOCKS, math.ceil(math.sqrt(row_count / MIN_BLOCK_WIDTH)) or 1
        )
        if quantiles_expr is None:
            return replace(self, expression=f"pmod(xxhash64({key}), {target_blocks})")
        min_span = min(
            (high - low for low, high in pairwise(quantiles or []) if high > low),
            default=0,
        )
        width = min(
            max(MIN_BLOCK_WIDTH, math.ceil(min_span * _NUM_QUANTILES / target_blocks)),
            2**62,
        )
        blocks = min(MAX_BLOCKS, target_blocks * _GROWTH_FACTOR)
        return replace(self, expression=_id_block_expr(self.sized_by, width, blocks))

    def arrange(self, rows: DataFrame, packing: Packing = NO_PACKING) -> DataFrame:
        """Cluster rows by partition before writing, to avoid producing many small files.

        A partition fed by many tasks is salted into several stripes, and rebalancing further splits
        any that are very large, so no single task has to write a hot partition.
        """
        if self == UNPARTITIONED:
            return rows
        shuffle_keys = {
            PARTITION: self.number(),
            "_stripe": F.spark_partition_id() % _NUM_STRIPES,
        }
        keyed_df = rows.withColumns(shuffle_keys)
        if not packing.keys:
            return keyed_df.hint("rebalance", *shuffle_keys).drop(*shuffle_keys)
        shuffled_df = keyed_df.select(packing.packed(keyed_df.columns)).hint(
            "rebalance", *shuffle_keys
        )
        return shuffled_df.select(packing.unpacked(keyed_df.columns)).drop(
            *shuffle_keys
        )

    def deal(self, rows: DataFrame, packing: Packing = NO_PACKING) -> DataFrame:
        """Cluster rows like ``arrange``, but allocate write tasks by each partition's row count.

        Rebalancing cannot split a single shuffle block, which holds nearly all of a map task's rows
        when the input is sorted. This method avoids that skew at the cost of an extra counting pass.
        """
        rows_per_task = min(
            ROWS_PER_WRITER, KEY_BYTES_PER_WRITER // (packing.text_bytes or 1)
        )
        row_counts = rows.groupBy(self.number()).count().collect()
        task_counts = {
            partition_id: math.ceil(count / rows_per_task)
            for partition_id, count in row_counts
        }
        if not task_counts:
            return rows

        def lookup_by_partition(values: Iterable[int]) -> Column:
            map_entries = ", ".join(
                f"{partition_id}L, {value}"
                for partition_id, value in zip(task_counts, values)
            )
            return F.expr(f"map({map_entries})")[self.number()]

        hashable_types = NumericType | StringType | DateType
        hash_columns = [
            quoted(field.name)
            for field in rows.schema
            if isinstance(field.dataType, hashable_types)
        ]
        salt = F.pmod(
            F.xxhash64(*hash_columns, F.spark_partition_id()),
            lookup_by_partition(task_counts.values()),
        )
        task_id = (
            lookup_by_partition(accumulate(task_counts.values(), initial=0)) + salt
        )
        # Default to task 0: a concurrent write may have added a source partition since the count.
        assigned_df = rows.withColumn(
            "_task", F.coalesce(task_id.cast("int"), F.lit(0))
        )
        packed_df = assigned_df.select(packing.packed(assigned_df.columns))
        shuffled_df = packed_df.repartitionById(sum(task_counts.values()), "_task")
        return shuffled_df.select(packing.unpacked(rows.columns))


UNPARTITIONED = Partitioning("0")


def by_id_block(
    column: str,
    *,
    width: int | None = None,
    blocks: int = MAX_BLOCKS,
    fixed_by: tuple[str, ...] = (),
) -> Partitioning:
    """Partition into blocks of ``width`` consecutive IDs, as most inserts and updates hit recent IDs.

    Partition IDs wrap around at ``blocks``, which bounds the partition count even for random IDs.
    If ``width`` is omitted, both are derived from the table's initial data and recomputed whenever
    the table is replaced.
    """
    if width is None:
        return Partitioning("0", (column, *fixed_by), sized_by=column)
    return Partitioning(_id_block_expr(column, width, blocks), (column, *fixed_by))


def by_month(
    column: str, *, fixed_by: tuple[str, ...] = (), shown_as: str | None = None
) -> Partitioning:
    """Partition by calendar month, with partition IDs in ``yyyyMM`` format."""
    date_expr = f"CAST({quoted(column)} AS DATE)"
    return Partitioning(
        f"year({date_expr}) * 100 + month({date_expr})", (column, *fixed_by), shown_as
    )


def by_day(
    column: str, *, fixed_by: tuple[str, ...] = (), shown_as: str | None = None
) -> Partitioning:
    """Partition by calendar day, with partition IDs in ``yyyyMMdd`` format."""
    date_expr = f"CAST({quoted(column)} AS DATE)"
    partition_expr = (
        f"year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})"
    )
    return Partitioning(partition_expr, (column, *fixed_by), shown_as)


def _id_block_expr(column: str, width: int, blocks: int) -> str:
    return f"pmod({quoted(column)}, {width * blocks}) DIV {width}"
