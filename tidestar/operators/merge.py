"""Keyed upsert with SQL ``MERGE`` semantics, which Parquet tables don't support natively.

* A matched row is updated with every column in the delta, nulls included, and keeps the others.
* An unmatched delta row is inserted. A null key never matches.
* Nothing is deleted.
* Multiple delta rows matching the same target row are an error.

The same plan is used for stored tables of any size. Key hashes identify the partitions that contain
a matched row, and only those are rewritten: their rows are co-located with the delta in a single
shuffle, by partition and bucket, and written from that layout. Inserts into other partitions are
appended. Each bucket is one task, so a larger table uses more tasks rather than larger ones. A task
matches its rows in packed form, and sorts them a second time only if an update can move a row.
"""

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import accumulate
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tidestar.functions.names import quoted
from tidestar.functions.stamps import TIMESTAMP_COLUMN
from tidestar.operators.conform import conform_to_schema
from tidestar.tables import Draft, Table, Version
from tidestar.tables.packing import Packing
from tidestar.tables.partitioning import PARTITION
from tidestar.tables.scratch import COMPRESSION_OPTIONS, temporary_copy

ACTION = "merge_action"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

ROWS_PER_BUCKET = 1_000_000
"""Target rows per merge task. A key with more rows than this is salted across all buckets."""

KEY_BYTES_PER_BUCKET = 100_000_000
"""Maximum bytes of hashed keys per bucket. Caps the row count, since these keys make rows wide."""

HASHES_PER_TASK = 500_000
"""Number of key hashes each task counts when finding the partitions with a matched row."""


class AmbiguousMergeError(ValueError):
    """Multiple delta rows match the same target row."""


@dataclass(frozen=True)
class MergeResult:
    """The staged output of a merge and its metrics.

    ``changes()`` returns the affected rows in the format of ``match_rows``, as long as the delta is
    still readable. ``newest_stamp`` is the latest timestamp among the rows actually merged.
    """

    draft: Draft
    changes: Callable[[], DataFrame]
    delta_rows: int = 0
    inserted: int = 0
    newest_stamp: datetime | None = None


def match_rows(
    target: DataFrame, delta: DataFrame, key: str, only_if: Column | None = None
) -> DataFrame:
    """Return ``merge_action``, ``before`` and ``after`` for each row the delta affects.

    The last two are structs of the target's columns; ``before`` is null for an insert. ``only_if``
    restricts updates with a condition on ``old.<column>`` and ``new.<column>``.
    """
    target_key = F.col(f"old.{quoted(key)}")
    join_condition = F.col(f"new.{quoted(key)}") == target_key
    matched = target_key.isNotNull()
    action, *after = _build_merge_columns(
        target.columns, delta.columns, matched, F.lit(True), only_if
    )
    before = F.when(matched, F.struct("old.*")).alias("before")

    def join_to_target(incoming: DataFrame, stored: DataFrame) -> DataFrame:
        joined_df = incoming.alias("new").join(
            stored.alias("old"), join_condition, "left"
        )
        return joined_df.select(action, before, F.struct(*after).alias("after"))

    keyed_df, null_key_df = _split_null_keys(delta, key)
    return join_to_target(keyed_df, target).union(
        join_to_target(null_key_df, target.filter("FALSE"))
    )


def merge_rows(
    target: DataFrame, delta: DataFrame, key: str, only_if: Column | None = None
) -> DataFrame:
    """Return the merged target with each row's ``merge_action``. Ambiguous matches aren't checked.

    Uses a left join and an anti join instead of a full outer join, for which Spark can neither
    broadcast a side nor split a skewed key.
    """
    keyed_df, null_key_df = _split_null_keys(target, key)
    unmatched_df = keyed_df.join(
        delta.select(quoted(key)), key, "left_anti"
    ).unionByName(null_key_df)
    affected_df = match_rows(target, delta, key, only_if).select("after.*", ACTION)
    return affected_df.unionByName(unmatched_df.withColumn(ACTION, F.lit(KEPT)))


def upsert(
    table: Table, delta: DataFrame, key: str, *, only_if: Column | None = None
) -> MergeResult:
    """Atomically merge the delta into the stored table.

    Only partitions with a matched row are rewritten. An empty delta, or a replay of the last one,
    is a no-op.
    """
    with staged_merge(table, table.current(), delta, key, only_if=only_if) as result:
        result.draft.publish()
    return result


@contextmanager
def staged_merge(
    table: Table,
    base: Version,
    delta: DataFrame,
    key: str,
    *,
    only_if: Column | None = None,
) -> Iterator[MergeResult]:
    """Like ``stage_merge``, but read the delta only once, so its source may change concurrently.

    The delta is cast to the table's types and written to a staging copy, which is deleted on exit.
    """
    if base.is_empty:
        yield stage_merge(table, base, delta, key)
        return
    delta = conform_to_schema(delta, base.schema)
    with temporary_copy(
        delta, COMPRESSION_OPTIONS, **_delta_summary_metrics(base, delta, key)
    ) as staged:
        yield _merge_into(table, base, staged.rows, staged.metrics, key, only_if)


def stage_merge(
    table: Table,
    base: Version,
    delta: DataFrame,
    key: str,
    *,
    only_if: Column | None = None,
) -> MergeResult:
    """Merge the delta into the version ``base`` and write the result without publishing it."""
    delta = conform_to_schema(delta, base.schema)
    metrics = _delta_summary_metrics(base, delta, key)
    if not base.is_empty:
        summary = delta.agg(
            *(metric.alias(name) for name, metric in metrics.items())
        ).first()
        return _merge_into(table, base, delta, summary.asDict(), key, only_if)
    draft = table.draft(base, delta, metrics={"newest": metrics["newest"]})
    stats = (draft.rows_written, draft.rows_written, draft.metrics["newest"])
    return MergeResult(
        draft, lambda: match_rows(table.read(base), draft.read(), key), *stats
    )


def _delta_summary_metrics(
    base: Version, delta: DataFrame, key: str
) -> dict[str, Column]:
    """Build aggregates for row count, max timestamp and, if the key determines them, partitions."""
    max_timestamp = F.max(
        TIMESTAMP_COLUMN if TIMESTAMP_COLUMN in delta.columns else F.lit(None)
    )
    metrics = {"n_rows": F.count("*"), "newest": max_timestamp}
    if base.partitioning.is_fixed_by(key) and base.partitioning.can_number(delta):
        metrics["partitions"] = F.collect_set(base.partitioning.number())
    return metrics


def _merge_into(
    table: Table,
    base: Version,
    delta: DataFrame,
    summary: Mapping[str, Any],
    key: str,
    only_if: Column | None,
) -> MergeResult:
    n_rows = summary["n_rows"]
    max_timestamp = summary["newest"]
    if not n_rows:
        return MergeResult(
            Draft(table, base), lambda: match_rows(table.read(base, ()), delta, key)
        )

    packing = table.packing.within(base.schema)

    def pack_side(rows: DataFrame, alias: str) -> DataFrame:
        routing_cols = packing.packed([key])[0].alias(
            "key"
        ), base.partitioning.number().alias("partition")
        return rows.select(
            *routing_cols, F.struct(*packing.packed(rows.columns)).alias(alias)
        )

    candidates_df = pack_side(table.read(base, summary.get("partitions")), "old")
    if "partitions" in summary:
        routed_delta = nullcontext(pack_side(delta, "new"))
        partition_cols = [F.col("partition").alias(PARTITION)]
    else:
        padded_df = table.read(base, ()).unionByName(delta, allowMissingColumns=True)
        routed_delta = _route_to_target_partitions(
            pack_side(padded_df, "new"), candidates_df
        )
        partition_cols = []
    rows_per_bucket = min(
        ROWS_PER_BUCKET, KEY_BYTES_PER_BUCKET // (packing.text_bytes or 1)
    )
    with routed_delta as incoming:
        partition_stats = _collect_partition_stats(
            candidates_df, incoming, rows_per_bucket
        )
        matched_partitions = {
            stats.partition for stats in partition_stats if stats.matched
        }
        stored = table.read(base, matched_partitions)
        if any(stats.ambiguous for stats in partition_stats):
            _check_ambiguous_matches(stored, delta, key)
        get_changes = partial(match_rows, stored, delta, key, only_if)

        # After a restart or a day without changes, the delta's max timestamp equals the table's.
        if (
            max_timestamp
            and max_timestamp == base.newest_stamp
            and _is_noop_merge(get_changes())
        ):
            return MergeResult(
                Draft(table, base), get_changes, n_rows, 0, max_timestamp
            )

        combined_df = pack_side(stored, "old").unionByName(
            incoming, allowMissingColumns=True
        )
        pairs_df = _match_bucketed_rows(
            _repartition_into_buckets(combined_df, partition_stats, rows_per_bucket),
            key,
            packing,
        )
        has_old = F.col("has_old")
        has_new = F.col("has_new")
        merge_cols = _build_merge_columns(
            stored.columns, delta.columns, has_old, has_new, only_if
        )
        merged_df = pairs_df.select(*partition_cols, *merge_cols)
        metrics = {INSERTED: F.count_if(F.col(ACTION) == INSERTED)}
        draft = table.draft(
            base,
            merged_df,
            replacing=matched_partitions,
            metrics=metrics,
            arranged=True,
        )
    return MergeResult(
        draft, get_changes, n_rows, draft.metrics[INSERTED], max_timestamp
    )


@contextmanager
def _route_to_target_partitions(
    incoming: DataFrame, stored: DataFrame
) -> Iterator[DataFrame]:
    """Assign delta rows to their matches' partitions, when the key doesn't determine the partition.

    This shuffles all target keys, so the result is materialized until the context exits.
    """
    key_partitions_df = (
        stored.dropna(subset="key")
        .groupBy("key")
        .agg(F.collect_set("partition").alias("home"))
    )
    keyed_df, null_key_df = _split_null_keys(incoming, "key")
    target_partition = F.explode(F.coalesce("home", F.array("partition")))
    routed_df = keyed_df.join(key_partitions_df, "key", "left").withColumn(
        "partition", target_partition
    )
    with temporary_copy(
        routed_df.drop("home").unionByName(null_key_df), COMPRESSION_OPTIONS
    ) as staged:
        yield staged.rows


def _collect_partition_stats(
    stored: DataFrame, incoming: DataFrame, rows_per_bucket: int
) -> list[Row]:
    """Collect per-partition statistics from key hashes. A collision can only cause extra work."""
    hash_exprs = "partition", "IF(key IS NULL, NULL, xxhash64(key)) AS hash"
    hashes_df = stored.selectExpr(*hash_exprs, "1 AS old").union(
        incoming.selectExpr(*hash_exprs, "0 AS old")
    )
    key_counts_df = _count_by_key_hash(hashes_df)
    stats_df = key_counts_df.groupBy("partition").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(n_new) AS n_new"),
        F.expr("max(matched) AS matched"),
        F.expr("max(matched AND n_new > 1) AS ambiguous"),
        F.expr(
            f"collect_list(IF(n_rows > {rows_per_bucket}, (hash, matched), NULL)) AS hot"
        ),
    )
    return stats_df.collect()


def _count_by_key_hash(hashes_df: DataFrame) -> DataFrame:
    """Return exact counts per partition and hash, scaling the number of tasks with the input.

    Nearly all keys are distinct, so map-side aggregation would only fill the scan tasks' memory.
    It is used only for keys that a sketch identifies as frequent, so they don't overload one task.
    """

    def aggregate_counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy("partition", "hash").agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(*) - sum(old) AS n_new"),
            F.expr("hash IS NOT NULL AND min(old) < max(old) AS matched"),
        )

    group_hash = "xxhash64(partition, hash)"
    n_rows, top_k = hashes_df.selectExpr(
        "count(*)", f"approx_top_k({group_hash}, 1000)"
    ).first()
    is_frequent = F.expr(group_hash).isin(
        [item for item, count in top_k if count > HASHES_PER_TASK / 4]
    )
    n_tasks = math.ceil(n_rows / HASHES_PER_TASK) or 1
    infrequent_df = hashes_df.filter(~is_frequent).repartition(
        n_tasks, "partition", "hash"
    )
    return aggregate_counts(infrequent_df).union(
        aggregate_counts(hashes_df.filter(is_frequent))
    )


def _repartition_into_buckets(
    rows: DataFrame, partition_stats: Sequence[Row], rows_per_bucket: int
) -> DataFrame:
    """Repartition ``old`` and ``new`` rows into buckets of about ``rows_per_bucket``, one per task.

    Each partition gets as many buckets as its row count requires. Rows with a hot or null key are
    salted across all of them. A delta row that matches a hot key is replicated to each of them.
    """
    partition_sizes = {
        stats.partition: stats.n_rows if stats.matched else stats.n_new
        for stats in partition_stats
    }
    bucket_counts = {
        partition: math.ceil(size / rows_per_bucket)
        for partition, size in partition_sizes.items()
        if size
    }
    hot_keys = [
        (stats.partition, *key)
        for stats in partition_stats
        for key in stats.hot
        if key.hash is not None
    ]

    def build_partition_lookup(values: Iterable[int]) -> str:
        entries = ", ".join(
            f"{partition}L, {value}" for partition, value in zip(bucket_counts, values)
        )
        return f"map({entries})[partition]"

    def build_key_predicate(keys: Collection[tuple]) -> str:
        in_list = ", ".join(
            f"({partition}L, {key_hash}L)" for partition, key_hash, _ in keys
        )
        return (
            f"key IS NOT NULL AND (partition, xxhash64(key)) IN ({in_list})"
            if keys
            else "FALSE"
        )

    first_bucket = build_partition_lookup(accumulate(bucket_counts.values(), initial=0))
    n_buckets = build_partition_lookup(bucket_counts.values())
    salt = "xxhash64(string((old, new)), spark_partition_id())"
    bucket_hash = (
        f"IF(key IS NULL OR {build_key_predicate(hot_keys)}, {salt}, xxhash64(key))"
    )
    bucket_offsets = f"IF(everywhere, sequence(0L, {n_buckets} - 1L), array(pmod({bucket_hash}, {n_buckets})))"
    return (
        rows.selectExpr(
            "*",
            f"old IS NULL AND {build_key_predicate([k for k in hot_keys if k[-1]])} AS everywhere",
        )
        .selectExpr("*", f"explode({bucket_offsets}) AS place")
        .selectExpr(
            "old",
            "new",
            "everywhere",
            "partition",
            f"int({first_bucket} + place) AS bucket",
        )
        .repartitionById(sum(bucket_counts.values()), "bucket")
    )


def _match_bucketed_rows(
    bucketed_df: DataFrame, key: str, packing: Packing
) -> DataFrame:
    """Return each ``old`` row paired with its matching ``new`` row, plus unmatched ``new`` rows.

    Rows are unpacked and ordered by ``partition``. ``has_old`` and ``has_new`` indicate which sides
    are present; the fields of a missing side are null.
    """
    old, new = (
        F.struct(*packing.unpacked(bucketed_df.schema[side].dataType.names, side))
        for side in ("old", "new")
    )
    key_window = Window.partitionBy("partition", "key", "bucket")
    is_old = F.col("old").isNotNull()
    matching_new = F.when(
        F.col("key").isNotNull(), F.first("new", ignorenulls=True).over(key_window)
    )
    return (
        bucketed_df.withColumn("key", F.coalesce(old[key], new[key]))
        .withColumns(
            {"partner": matching_new, "key_is_stored": F.max(is_old).over(key_window)}
        )
        .filter("old IS NOT NULL OR key IS NULL OR NOT (key_is_stored OR everywhere)")
        .selectExpr("partition", "old", "IF(old IS NULL, new, partner) AS new")
        .withColumns({"has_old": is_old, "has_new": F.col("new").isNotNull()})
        .withColumns({"old": old, "new": new})
    )


def _build_merge_columns(
    columns: Sequence[str],
    delta_columns: Sequence[str],
    has_old: Column,
    has_new: Column,
    only_if: Column | None,
) -> list[Column]:
    """Return the merge action for an ``old``/``new`` pair, followed by the merged ``columns``."""
    should_apply = has_new if only_if is None else has_new & (~has_old | only_if)

    def merge_column(name: str) -> Column:
        old = F.col(f"old.{quoted(name)}")
        new = F.col(f"new.{quoted(name)}")
        return (
            F.when(should_apply, new).otherwise(old) if name in delta_columns else old
        ).alias(name)

    action = (
        F.when(~has_old, INSERTED)
        .when(should_apply, UPDATED)
        .otherwise(KEPT)
        .alias(ACTION)
    )
    return [action, *map(merge_column, columns)]


def _split_null_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows by non-null and null key. Null keys never match and would all go to one task."""
    key_col = F.col(quoted(key))
    return rows.filter(key_col.isNotNull()), rows.filter(key_col.isNull())


def _is_noop_merge(changes_df: DataFrame) -> bool:
    """Return whether no row would change. Always false for map columns, which can't be compared."""
    try:
        modified_df = changes_df.filter("NOT before <=> after")
    except AnalysisException:
        return False
    return modified_df.isEmpty()


def _check_ambiguous_matches(stored: DataFrame, delta: DataFrame, key: str) -> None:
    key_col = F.col(quoted(key)).alias("key")
    duplicate_keys_df = delta.groupBy(key_col).count().filter(F.col("count") > 1)
    example = duplicate_keys_df.join(
        stored.select(key_col).distinct(), "key", "left_semi"
    ).first()
    if example:
        raise AmbiguousMergeError(
            f"{example['count']} delta rows match the stored row with {key} = {example.key}"
        )
