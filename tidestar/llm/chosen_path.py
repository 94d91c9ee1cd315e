"""Generate candidate groups for a set similarity join using Chosen Path trees.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018). Each
tree node samples a few MinHash signature positions and partitions its sets by the tokens at those
positions, so similar sets tend to land in the same child. A node is terminal in two cases:

* It is *small*: a single task compares all its signatures pairwise.
* It is *dense*: it retains such a large fraction of its parent that its sets are near-duplicates,
  and further splits would replicate them without separating them. The node becomes one group.

Any other node is much smaller than its parent and is split again. Levels run as Spark jobs over
narrow rows, so no node has to fit in a single task, and no task emits candidate pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidestar.llm.batches import rebatch_by_key
from tidestar.llm.odds import binomial_lower_bound
from tidestar.operators.lookup import join_lookup_tables
from tidestar.tables.scratch import Copy, Store

SIGNATURE_SIZE = 128

_BRANCHINGS = 2
"""Number of independent splits per non-root node, each on different signature positions."""

_PLANNED_LEVELS = 3


@dataclass(frozen=True)
class Forest:
    """Search parameters for finding sets with a Jaccard similarity of at least ``percent``.

    ``recall`` is the probability of finding a pair exactly at the threshold at a depth of three
    levels. Most pairs reach a terminal node on the first level, where the default false negative
    rate is about three in 100,000 at the threshold, and one in a million at a similarity of 0.85.
    """

    percent: int = 80
    recall: float = 0.999
    leaf_size: int = 250
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.recall < 1 and self.leaf_size > 1):
            raise ValueError(f"not a valid search: {self}")

    @property
    def tokens_per_level(self) -> int:
        """Maximum tokens per split such that a similar pair still shares one child on average."""
        similarity = min(self.percent / 100, 0.9)
        return max(1, math.floor(math.log(_BRANCHINGS) / -math.log(similarity)))

    @property
    def kept_together(self) -> float:
        """Probability that one split assigns a pair at the threshold to the same child."""
        return (self.percent / 100) ** self.tokens_per_level

    @property
    def trees(self) -> int:
        hit_prob = 1.0
        for _ in range(_PLANNED_LEVELS - 1):
            hit_prob = 1 - (1 - self.kept_together * hit_prob) ** _BRANCHINGS
        miss_prob = 1 - self.kept_together * hit_prob
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_prob))
            if miss_prob
            else 1
        )

    @property
    def min_equal_tokens(self) -> int:
        """Minimum matching signature tokens; pairs with fewer are very unlikely to be similar."""
        return binomial_lower_bound(
            SIGNATURE_SIZE, self.percent / 100, risk=(1 - self.recall) / 100
        )


def candidate_groups(sketches: Copy, forest: Forest, store: Store) -> DataFrame:
    """Return overlapping groups such that any two similar sets share one with high probability.

    ``sketches`` has a ``doc_id``, ``n_shingles`` and ``signature`` for each distinct set. The
    result has a row per group member: ``anchor`` (the group's minimum id), ``doc_id``,
    ``n_shingles`` and ``votes`` (the number of nodes that assigned it to the group). Keying groups
    by a member id deduplicates most of the groups found by multiple trees.
    """
    roots = F.transform(
        F.sequence(F.lit(1), F.lit(forest.trees)),
        lambda tree: F.struct(
            F.xxhash64(F.lit(forest.seed), tree).alias("node"),
            F.lit(sketches.row_count).alias("size"),
        ),
    )
    signatures = sketches.rows.select("doc_id", "n_shingles", "signature")
    active_sets = signatures.withColumn("parents", roots)
    n_splits = 1
    leaf_dfs, dense_dfs = [], []
    while True:
        children = _branch_to_children(active_sets, n_splits, forest)
        oversized = store(
            _oversized_nodes(children, forest), open=F.count_if(~F.col("dense"))
        )
        assignments = join_lookup_tables(
            children, {"node": oversized.rows}, spread_by="doc_id"
        )
        leaf_dfs.append(
            assignments.filter(F.col("size").isNull()).select("node", "doc_id")
        )
        dense_dfs.append(
            assignments.filter("dense").select("anchor", "doc_id", "n_shingles")
        )
        if not oversized.metrics["open"]:
            break
        parents = F.collect_list(F.struct("node", "size")).alias("parents")
        next_parents = (
            assignments.filter(~F.col("dense")).groupBy("doc_id").agg(parents)
        )
        active_sets = store(
            active_sets.drop("parents").join(next_parents, "doc_id")
        ).rows
        n_splits = _BRANCHINGS

    leaf_members = _screen_leaves(reduce(DataFrame.union, leaf_dfs), signatures, forest)
    members = reduce(DataFrame.union, dense_dfs, leaf_members)
    return members.groupBy("anchor", "doc_id", "n_shingles").agg(
        F.count("*").alias("votes")
    )


def _branch_to_children(
    active_sets: DataFrame, n_splits: int, forest: Forest
) -> DataFrame:
    """Assign each set to children of each of its ``parents`` by hashing sampled tokens."""
    paths = active_sets.select("*", F.inline("parents")).withColumn(
        "branching", F.explode(F.sequence(F.lit(1), F.lit(n_splits)))
    )
    positions = (
        F.pmod(F.hash("node", "branching", F.lit(i)), F.lit(SIGNATURE_SIZE))
        for i in range(forest.tokens_per_level)
    )
    tokens = (F.substring("signature", 2 * position + 1, 2) for position in positions)
    child = F.xxhash64("node", "branching", *tokens).alias("node")
    return paths.select(
        child, F.col("size").alias("parent_size"), "doc_id", "n_shingles"
    )


def _oversized_nodes(children: DataFrame, forest: Forest) -> DataFrame:
    """Return the nodes that exceed ``forest.leaf_size``, flagging the dense ones."""
    size = F.count("*")
    is_dense = size >= F.max("parent_size") * min(forest.kept_together, 0.75)
    nodes = children.groupBy("node").agg(
        size.alias("size"), F.min("doc_id").alias("anchor"), is_dense.alias("dense")
    )
    return nodes.filter(F.col("size") > forest.leaf_size)


def _screen_leaves(
    leaves: DataFrame, signatures: DataFrame, forest: Forest
) -> DataFrame:
    """Find candidate groups within each leaf.

    Most sets are in singleton leaves, which are dropped before the join with the signatures.
    """
    with_size = leaves.withColumn("size", F.count("*").over(Window.partitionBy("node")))
    screen_batches = partial(
        _screen_leaf_batches, forest.min_equal_tokens, forest.percent
    )
    return (
        with_size.filter(F.col("size") > 1)
        .drop("size")
        .join(signatures, "doc_id")
        .repartition("node")
        .sortWithinPartitions("node", "doc_id")
        .mapInArrow(screen_batches, "anchor long, doc_id long, n_shingles long")
    )


def _screen_leaf_batches(
    min_equal_tokens: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare signatures pairwise within each leaf, and group the sets that may be similar."""
    for batch in rebatch_by_key(batches, "node"):
        nodes, ids, sizes = (
            batch[name].to_numpy() for name in ("node", "doc_id", "n_shingles")
        )
        tokens = np.frombuffer(b"".join(batch["signature"].to_pylist()), "<u2")
        tokens = tokens.reshape(len(batch), -1)

        # Vectorized across leaves: compare each row with those at offsets 1, 2, 3, ... in its leaf.
        left = np.arange(len(batch))
        offset = 0
        candidate_pairs = []
        leaf_end = np.searchsorted(nodes, nodes, side="right")
        while len(left):
            offset += 1
            left = left[left + offset < leaf_end[left]]
            pairs = np.stack([left, left + offset])
            pairs = pairs[
                :, 100 * sizes[pairs].min(axis=0) >= percent * sizes[pairs].max(axis=0)
            ]
            equal_tokens = (tokens[pairs[0]] == tokens[pairs[1]]).sum(
                axis=1, dtype=np.uint8
            )
            candidate_pairs.append(pairs[:, equal_tokens >= min_equal_tokens])

        pairs = np.hstack(candidate_pairs)
        matched = np.unique(pairs)
        roots = _component_roots(len(batch), pairs)
        yield pa.record_batch(
            {
                "anchor": ids[roots[matched]],
                "doc_id": ids[matched],
                "n_shingles": sizes[matched],
            }
        )


def _component_roots(n_rows: int, pairs: np.ndarray) -> np.ndarray:
    """Return the lowest index in each row's connected component, by hooking and pointer jumping."""
    parent = np.arange(n_rows)
    while (unmerged := parent[pairs[0]] != parent[pairs[1]]).any():
        roots = parent[pairs[:, unmerged]]
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        parent = parent[parent]
    return parent
