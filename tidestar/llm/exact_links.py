"""Verify candidate groups by exact Jaccard similarity and merge matches into connected components.

Shingle sets are compared in *tiles* of bounded size. A tile emits one edge per set it connects,
never all pairs. Nearly every group fits in one tile. Larger groups are resolved in two steps:

1. Split the group into blocks and replicate its most central member (the pivot) to each. For a
   group of near-duplicates, this connects nearly all members at linear cost.
2. Compare the members still outside the main component with the whole group, block by block. This
   ensures that no connection within a group is missed, regardless of its size.

Step 2 alone would be quadratic for a large, mostly unconnected group (``is_crowd``), such as
templated pages that each have too much unique content to match. For these groups, each set's
shingles that occur in no other component are counted first. Two sets with many such shingles
(``is_remote``) provably cannot match, so their comparison is pruned.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidestar.llm.batches import group_slices, rebatch_by_key
from tidestar.operators.components import connected_components
from tidestar.operators.lookup import join_lookup_tables
from tidestar.tables.scratch import Store

SETS_PER_BLOCK = 500
SHINGLES_PER_BLOCK = 1_000_000

LARGE_GROUP_BLOCKS = 3
"""Above this many blocks outside the main component, counting shingles is cheaper than tiling."""

_IN_MAIN, _REMOTE = 1, 2
_KINDS = 4
"""A member's ``kind`` is a bitmask of these flags. Members that share a flag need no comparison."""


def verified_components(
    members: DataFrame, shingle_sets: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Return each matched ``node`` and its ``root``, in the format of ``connected_components``.

    ``members`` is the output of ``candidate_groups``, and ``shingle_sets`` has the ``shingles`` of
    each ``doc_id`` in it.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        with_shingles = tiles.join(shingle_sets, "doc_id").repartition("tile")
        sorted_tiles = with_shingles.sortWithinPartitions("tile", "label")
        return sorted_tiles.mapInArrow(
            partial(_link_tiles, percent), "node long, root long"
        )

    group_stats = members.groupBy("anchor").agg(
        F.ceil(F.sum(_block_fraction())).alias("blocks"),
        F.max_by("doc_id", "votes").alias("pivot"),
    )
    large_groups = store(group_stats.filter(F.col("blocks") > 1))
    members = join_lookup_tables(
        members, {"anchor": large_groups.rows}, spread_by="doc_id"
    )
    components = connected_components(find_edges(_blocks_around_pivot(members)))
    if not large_groups.row_count:
        return components

    large_group_members = members.filter(F.col("blocks").isNotNull())
    labelled = large_group_members.join(
        components.toDF("doc_id", "root"), "doc_id", "left"
    ).select(
        "anchor", "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("label")
    )
    labelled = store(labelled).rows
    unresolved = store(_unresolved_groups(labelled), crowds=F.count_if("is_crowd"))
    if not unresolved.row_count:
        return components

    pending = join_lookup_tables(
        labelled, {"anchor": unresolved.rows}, spread_by="doc_id"
    ).dropna(subset="main")
    kind = F.when(F.col("label") == F.col("main"), _IN_MAIN).otherwise(0)
    if unresolved.metrics["crowds"]:
        remote_flags = store(
            _flag_remote_sets(pending.filter("is_crowd"), shingle_sets, percent, store)
        )
        pending = pending.join(remote_flags.rows, "doc_id", "left")
        kind += F.when(F.col("is_remote"), _REMOTE).otherwise(0)
    new_edges = store(
        find_edges(_remaining_tiles(pending.withColumn("kind", kind), store))
    )
    return (
        connected_components(components.union(new_edges.rows))
        if new_edges.row_count
        else components
    )


def _block_fraction() -> Column:
    return F.greatest(
        F.col("n_shingles") / SHINGLES_PER_BLOCK, F.lit(1 / SETS_PER_BLOCK)
    )


def _assign_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("anchor", "doc_id"), blocks)


def _all_block_ids(blocks: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), blocks - 1)


def _blocks_around_pivot(members: DataFrame) -> DataFrame:
    blocks = F.coalesce("blocks", F.lit(1))
    all_blocks = _all_block_ids(blocks)
    is_pivot = F.col("doc_id") == F.col("pivot")
    block = F.explode(
        F.when(is_pivot, all_blocks).otherwise(F.array(_assign_block(blocks)))
    )
    return members.withColumn("block", block).select(
        F.xxhash64("anchor", "block").alias("tile"),
        "doc_id",
        F.col("doc_id").alias("label"),
    )


def _unresolved_groups(labelled: DataFrame) -> DataFrame:
    """Return multi-component groups with their largest component (``main``) and ``is_crowd``."""
    component_sizes = labelled.groupBy("anchor", "label").agg(
        F.sum(_block_fraction()).alias("share")
    )
    groups = component_sizes.groupBy("anchor").agg(
        F.max_by("label", "share").alias("main"),
        (F.sum("share") - F.max("share")).alias("outside"),
    )
    needs_pruning = (F.col("outside") > LARGE_GROUP_BLOCKS).alias("is_crowd")
    return groups.filter(F.col("outside") > 0).select("anchor", "main", needs_pruning)


def _flag_remote_sets(
    members: DataFrame, shingle_sets: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Compute ``is_remote`` per ``doc_id``. Two flagged sets in different components cannot match.

    A set's *exclusive* shingles occur in no other component, so in a cross-component pair they only
    add to the union, and the intersection is at most the mean of the two *shared* shingle counts. A
    match thus requires ``2 * percent * exclusive <= (100 - percent) * shared`` for at least one set.
    """
    with_shingles = (
        members.select("doc_id", "label").distinct().join(shingle_sets, "doc_id")
    )
    exploded = with_shingles.select(
        "doc_id", "label", F.explode("shingles").alias("shingle")
    )
    flags = exploded.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("is_shared")
    )
    flagged = join_lookup_tables(
        exploded, {"shingle": store(flags.filter("is_shared")).rows}, spread_by="doc_id"
    )
    n_shared = F.count("is_shared")
    is_remote = 2 * percent * (F.count("*") - n_shared) > (100 - percent) * n_shared
    return flagged.groupBy("doc_id").agg(is_remote.alias("is_remote"))


def _remaining_tiles(members: DataFrame, store: Store) -> DataFrame:
    """Build a tile for each pair of blocks in a group whose ``kind`` bitmasks are disjoint."""
    kind = F.col("kind")
    other_kind = F.col("other_kind")
    kind_sizes = (
        F.sum(F.when(kind == mask, _block_fraction())) for mask in range(_KINDS)
    )
    block_counts = store(
        members.groupBy("anchor").agg(F.array(*map(F.ceil, kind_sizes)).alias("blocks"))
    )
    paired = (
        join_lookup_tables(members, {"anchor": block_counts.rows}, spread_by="doc_id")
        .select("*", F.posexplode("blocks").alias("other_kind", "other_blocks"))
        .filter(kind.bitwiseAND(other_kind) == 0)
        .withColumn("other", F.explode(_all_block_ids(F.col("other_blocks"))))
    )
    block_key = _assign_block(F.col("blocks")[kind]) * _KINDS + kind
    other_key = F.col("other") * _KINDS + other_kind
    tile = F.xxhash64(
        "anchor", F.least(block_key, other_key), F.greatest(block_key, other_key)
    )
    return paired.select(tile.alias("tile"), "doc_id", "label")


def _link_tiles(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        labels, sets = batch["label"].to_numpy(), batch["shingles"]
        tile_slices = group_slices(batch["tile"].to_numpy())
        roots = np.concatenate(
            [
                _component_roots(sets[tile], labels[tile], percent)
                for tile in tile_slices
            ]
        )
        nodes, roots = np.unique(np.stack([labels, roots])[:, labels != roots], axis=1)
        yield pa.record_batch({"node": nodes, "root": roots})


def _component_roots(
    sets: pa.ListArray, labels: np.ndarray, percent: int
) -> np.ndarray:
    """Return the minimum label in each set's connected component.

    ``labels`` must be sorted ascending; sets with the same label are already connected. Each set is
    compared only with unvisited sets, so a tile of near-duplicates takes a few passes over its
    shingles rather than one per set.
    """
    encoded = sets.flatten().dictionary_encode()
    shingles = encoded.indices.to_numpy().astype(np.intp)
    sizes = sets.value_lengths().to_numpy().astype(np.intp)
    offsets = np.cumsum(sizes) - sizes
    in_current = np.zeros(len(encoded.dictionary), np.int32)

    roots, stack = labels.copy(), []
    unvisited = np.arange(len(labels))
    other_shingles = shingles
    while len(unvisited):
        current = stack.pop() if stack else unvisited[0]
        current_set = shingles[offsets[current] :][: sizes[current]]
        other_sizes = sizes[unvisited]
        in_current[current_set] = 1
        overlap = np.add.reduceat(
            in_current[other_shingles], np.cumsum(other_sizes) - other_sizes
        )
        in_current[current_set] = 0

        is_match = 100 * overlap >= percent * (len(current_set) + other_sizes - overlap)
        if is_match.any():
            is_match = np.isin(labels[unvisited], labels[unvisited[is_match]])
            roots[unvisited[is_match]] = roots[current]
            stack.extend(unvisited[is_match & (unvisited != current)])
            unvisited = unvisited[~is_match]
            other_shingles = other_shingles[np.repeat(~is_match, other_sizes)]
    return roots
