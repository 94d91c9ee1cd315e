"""Tests comparing the skew-aware operators with naive reference implementations."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_physical_plan
from tidestar.operators.components import connected_components
from tidestar.operators.days import daily_counts
from tidestar.operators.lookup import join_lookup_tables
from tidestar.operators.newest import get_latest_per_key
from tidestar.operators.ordered import (
    GroupSum,
    NextValue,
    PreviousValue,
    RunningSum,
    join_as_of,
    add_window_measures,
)
from tidestar.operators.sketches import (
    KeyBloomFilter,
    estimate_frequent_values,
    estimate_quantiles,
)
from tidestar.quality.profiles import estimate_cardinalities
from tidestar.tables.scratch import materialize


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows: a third with key 7, a third with a null key, and the rest uniform."""
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 7).when(id_col % 3 == 1, id_col % 50)
    return spark.range(3000).withColumns({"key": key, "value": F.hash(id_col) % 100})


def largest_partition_fraction(df) -> float:
    sizes = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    )
    return max(size for _, size, _ in sizes) / sum(size for _, size, _ in sizes)


def test_latest_per_key_returns_entire_row_and_treats_null_as_oldest(frame):
    df = frame(
        "id int, stamp int, tie int, name string",
        (1, None, 9, "a"),
        (1, 1, 1, "b"),
        (1, 1, 2, None),
        (2, None, None, "c"),
    )
    latest_df = get_latest_per_key(df, ["id"], ["stamp", "tie"], count_as="n")
    assert_rows_equal(latest_df, [(1, 1, 2, None, 3), (2, None, None, "c", 1)])
    assert "partial_max_by" in get_physical_plan(latest_df)


def test_lookup_matches_left_join_and_reduces_skew(spark, skewed, as_if_large):
    lookup_df = spark.range(20).select(
        F.col("id").cast("int").alias("key"), F.hash("id").alias("v")
    )
    joined_df = join_lookup_tables(skewed, {"key": lookup_df}, spread_by="id")
    reference_df = skewed.join(lookup_df, "key", "left")
    assert_rows_equal(joined_df, reference_df.collect())
    assert (
        largest_partition_fraction(joined_df)
        < 0.25
        < 0.33
        < largest_partition_fraction(reference_df)
    )


def test_lookup_joins_multiple_tables_with_and_without_hot_keys(
    spark, skewed, as_if_large
):
    lookups = {
        key: spark.range(10).select(
            F.col("id").alias(key), F.hash("id").alias(f"by_{key}")
        )
        for key in ("key", "id")
    }
    reference_df = skewed.join(lookups["key"], "key", "left").join(
        lookups["id"], "id", "left"
    )
    assert_rows_equal(
        join_lookup_tables(skewed, lookups, spread_by="id"), reference_df.collect()
    )


def test_lookup_broadcasts_small_table_without_shuffle(spark, skewed):
    plan = get_physical_plan(
        join_lookup_tables(skewed, {"key": spark.range(5).toDF("key")}, spread_by="id")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_on_struct_key_treats_null_fields_as_equal(frame, as_if_large):
    key = F.struct("a", "b").alias("key")
    df = frame("id int, a int, b int", (1, 1, None), (2, 1, 2), (3, None, 1)).select(
        "id", key
    )
    lookup_df = frame("a int, b int, v string", (1, None, "x")).select(key, "v")
    joined_df = join_lookup_tables(df, {"key": lookup_df}, spread_by="id").select(
        "id", "v"
    )
    assert_rows_equal(joined_df, [(1, "x"), (2, None), (3, None)])


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("is_large", [True, False])
def test_window_measures_match_native_window_functions(request, skewed, keys, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    value = F.col("value")
    sparse_value = F.when(F.col("id") % 1400 == 3, F.col("id"))
    measures = {
        "a": RunningSum(value),
        "b": GroupSum(value),
        "c": PreviousValue(sparse_value),
        "d": NextValue(value),
    }
    result_df = add_window_measures(skewed, keys, ["id"], **measures)
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("id")
    reference_df = skewed.select(
        "*",
        F.sum(value).over(ordered_window),
        F.sum(value).over(group_window),
        F.last(sparse_value, ignorenulls=True).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lead(value).over(ordered_window),
    )
    assert_rows_equal(result_df, reference_df.collect())


def test_window_measures_split_single_group_across_partitions(
    skewed, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "32"})
    result_df = add_window_measures(
        skewed, [], ["id"], so_far=RunningSum(F.col("value"))
    )
    assert largest_partition_fraction(result_df) < 0.2


def test_as_of_join_matches_brute_force_search(frame, as_if_large):
    rng = random.Random(1)
    keys = [None, 1, 1, 1, 2, 3]
    times = [None, *range(40)]
    events = [
        (event_id, rng.choice(keys), rng.choice(times)) for event_id in range(300)
    ]
    versions = {(rng.choice(keys), rng.choice(times)) for _ in range(25)}

    joined_df = join_as_of(
        frame("id int, key int, time int", *events),
        frame("key int, time int", *versions),
        "key",
        "time",
        event_id="id",
        into="version",
    )

    def find_version_as_of(key, time):
        if key is None or time is None:
            return None
        start_times = [
            start
            for version_key, start in versions
            if version_key == key and start is not None
        ]
        return max((start for start in start_times if start <= time), default=None)

    expected = [
        (event_id, find_version_as_of(key, time)) for event_id, key, time in events
    ]
    assert_rows_equal(joined_df.select("id", "version.time"), expected)


def test_connected_components_match_label_propagation_on_chain_star_and_random_edges(
    frame,
):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        (500, 500),
    ]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]

    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])

    components_df = connected_components(
        frame("a bigint, b bigint", *edges, *edges[:5], (None, 1))
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in labels.items() if node != root]
    )


def test_daily_counts_include_date_skipped_by_session_time_zone(frame, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    first, skipped, last = (date(2011, 12, day) for day in (29, 30, 31))
    counts_df = daily_counts(
        frame("day date", (first,), (last,), (last,), (None,)), "day", "n"
    )
    assert_rows_equal(counts_df, [(first, 1), (skipped, 0), (last, 2)])


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    key = (
        F.when(id_col % 100 == 0, -1)
        .when(id_col % 130 == 1, -2)
        .when(id_col % 5 > 0, id_col)
    )
    hot_keys = estimate_frequent_values(
        spark.range(300_000).select(key.alias("key")), ["key"], 0.009
    ).collect()
    assert [(row.key_value, row.total_rows) for row in hot_keys] == [(-1, 300_000)]
    assert abs(hot_keys[0].rows_estimate - 3000) <= 300


def test_sketches_are_merged_across_task_groups(spark, monkeypatch):
    monkeypatch.setattr("tidestar.operators.sketches._TASKS_PER_GROUP", 2)
    df = spark.range(400_000, numPartitions=8).withColumn(
        "key", F.greatest("id", F.lit(150_000))
    )

    (hot_key,) = estimate_frequent_values(df, ["key"], 0.01).collect()
    assert hot_key.key_value == 150_000 and abs(hot_key.rows_estimate - 150_001) <= 400
    for permille, value, n_values in estimate_quantiles(
        df, F.col("id"), [10, 500, 999]
    ).collect():
        assert n_values == 400_000 and abs(value - 400 * permille) <= 200
    cardinalities = {
        name: estimate for name, _, estimate in estimate_cardinalities(df).collect()
    }
    assert cardinalities == pytest.approx({"id": 400_000, "key": 250_000}, rel=0.03)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, layer):
    table = layer.table("filter")
    KeyBloomFilter(table, "id").build(spark.range(0, 40_000, 2))
    probes_df = spark.range(40_000).select(F.col("id").cast("int"))
    positives_df = (
        KeyBloomFilter(table, "id").classify(probes_df).filter("maybe_stored")
    )
    assert positives_df.filter("id % 2 = 0").count() == 20_000
    assert positives_df.filter("id % 2 = 1").count() < 0.01 * 20_000
    files = Path(table.path.removeprefix("file:")).rglob("*.*")
    assert sum(file.stat().st_size for file in files) <= 4 * 20_000


@pytest.mark.parametrize("key", ["struct(id = 0 AS first)", "binary(string(id = 0))"])
def test_salted_lookup_supports_struct_and_binary_keys(spark, as_if_large, key):
    df = spark.range(50).selectExpr("id", f"{key} AS key")
    lookup_df = materialize(spark.range(2).selectExpr(f"{key} AS key", "id AS found"))
    joined_df = join_lookup_tables(df, {"key": lookup_df}, spread_by="id").select(
        "id", "found"
    )
    assert_rows_equal(joined_df, [(row_id, min(row_id, 1)) for row_id in range(50)])


def test_salted_lookup_preserves_existing_salt_column(frame, as_if_large):
    df = frame("key long, id long, _salt string", *((1, n, "mine") for n in range(20)))
    joined_df = join_lookup_tables(
        df, {"key": frame("key long, name string", (1, "hot"))}, spread_by="id"
    )
    assert_rows_equal(joined_df, [(1, n, "mine", "hot") for n in range(20)])
