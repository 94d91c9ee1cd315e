"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and a chain of n nodes needs about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidestar.operators.lookup import join_lookup_tables
from tidestar.tables.scratch import Copy, temporary_copy, write_copy


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest reachable node.

    Roots themselves are omitted. Each iteration is checkpointed to the shared directory, so losing
    an executor requires recomputing at most that iteration.
    """
    src, dst = (F.col(name) for name in edges.columns)
    oriented_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    graph = write_copy(oriented_edges)
    while graph.row_count:
        with graph.folder:
            graph = _run_star_iteration(graph.rows)
        if not graph.metrics["moved"]:
            break
    return graph.rows.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _run_star_iteration(edges: DataFrame) -> Copy:
    """Run large-star, then small-star. The intermediate result is reused, so it is materialised."""
    with temporary_copy(_large_star(edges)) as intermediate:
        return write_copy(_small_star(intermediate.rows), moved=F.count_if("moved"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest neighbour, if smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return join_lookup_tables(edges, {"low": min_neighbours}, spread_by="high").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_rewired = F.col("low") != F.col("lowest")
    return (
        join_lookup_tables(edges, {"high": min_neighbours}, spread_by="low")
        .select(
            F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("lowest").alias("low"),
            (F.col("moved") | is_rewired).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
