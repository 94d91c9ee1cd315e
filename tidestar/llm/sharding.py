"""Size-balanced sharding using longest-processing-time scheduling (Graham, 1969).

Groups of rows that must be co-located are processed in descending size order, and each is assigned
to the currently least-loaded shard. No shard then exceeds the least-loaded one by more than its own
smallest group.

Groups of equal size are interchangeable, so the heap never handles individual groups. The scheduler
reads the group count per size and emits ranges of positions in the sorted order, which Spark joins
back. This matches the sequential schedule exactly, while the single task streams only the distinct
sizes: fewer than the square root of twice the total size.
"""

import heapq
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidestar.operators.lookup import join_lookup_tables
from tidestar.operators.ordered import RunningSum, add_window_measures
from tidestar.tables.scratch import materialize, temporary_copy

_MOST_GROUPS_PER_RANGE = 100_000


def assign_shards(
    rows: DataFrame, n_shards: int, *, size: Column, group: Column, order: Sequence[str]
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard by ``order``.

    Rows with the same ``group`` share a shard; null is a regular group. The group key is shuffled,
    so pass a digest rather than a large value. A null or negative ``size`` counts as 0. Ties are
    broken by the lower group value and the lower shard number. Duplicate rows each count and each
    get a slot. A group is never split, regardless of size. Empty input gives empty output, and the
    two added columns overwrite existing ones of the same name.
    """
    sort_key = F.struct(*(F.col("row")[name].alias(name) for name in order)).alias(
        "position"
    )
    sharded_df = _with_shard(rows, n_shards, size, group).select(
        "row", "shard", sort_key
    )
    numbered_df = add_window_measures(
        sharded_df, ["shard"], ["position"], place=RunningSum(F.lit(1))
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("place") - 1)
    )
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(
    rows: DataFrame, path: str, n_shards: int, *, size: Column, group: Column
) -> None:
    """Shard as in ``assign_shards`` and write ``shard=N`` Parquet partitions to a new ``path``."""
    row = F.col("row").withField("shard", F.col("shard")).alias("row")
    sharded_df = _with_shard(rows, n_shards, size, group).select(row).select("row.*")
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _with_shard(
    rows: DataFrame, n_shards: int, size: Column, group: Column
) -> DataFrame:
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = rows.select(
        F.struct("*").alias("row"),
        F.struct(group.alias("value")).alias("group"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.struct("*").cast("string")).alias("salt"),
    )
    with temporary_copy(
        keyed_df.groupBy("group").agg(F.sum("size").alias("size"))
    ) as groups:
        assignments = materialize(_assign_groups_to_shards(groups.rows, n_shards))
    return join_lookup_tables(keyed_df, {"group": assignments}, spread_by="salt")


def _assign_groups_to_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    sort_keys_df = groups.select("group", (-F.col("size")).alias("lightness"))
    ranked_groups = add_window_measures(
        sort_keys_df, [], ["lightness", "group"], place=RunningSum(F.lit(1))
    )
    ranges = (
        groups.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
        .mapInArrow(
            partial(_allocate_largest_first, n_shards),
            "first long, last long, shard int",
        )
        .repartition("first")
    )
    shard_by_rank = ranges.select(
        F.explode(F.sequence("first", "last")).alias("place"), "shard"
    )
    return ranked_groups.join(shard_by_rank, "place").select("group", "shard")


def _allocate_largest_first(
    n_shards: int, sizes: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Allocate group ranges to shards with a min-heap, given the counts per size, largest first.

    If groups were assigned individually, the least-loaded shard would get at least an even share of
    the remaining groups of a given size, so that share is assigned in one step.
    """
    schema = pa.schema({"first": pa.int64(), "last": pa.int64(), "shard": pa.int32()})
    heap = [(0, shard) for shard in range(n_shards)]
    n_assigned = 0
    for batch in sizes:
        ranges = []
        for size, remaining in zip(
            batch["size"].to_pylist(), batch["count"].to_pylist()
        ):
            while remaining:
                load, shard = heap[0]
                n_groups = min(-(-remaining // n_shards), _MOST_GROUPS_PER_RANGE)
                heapq.heapreplace(heap, (load + n_groups * size, shard))
                ranges.append(
                    {
                        "first": n_assigned + 1,
                        "last": n_assigned + n_groups,
                        "shard": shard,
                    }
                )
                n_assigned = n_assigned + n_groups
                remaining = remaining - n_groups
            if len(ranges) >= len(batch):
                yield pa.RecordBatch.from_pylist(ranges, schema)
                ranges = []
        yield pa.RecordBatch.from_pylist(ranges, schema)
