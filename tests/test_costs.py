"""Tests for shuffle volume, file sizes and per-task load during fact table maintenance."""

import re
from datetime import date
from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.support import (
    RAW_SALES_SCHEMA,
    assert_rows_equal,
    day,
    plans_written,
    list_checkpoint_dir,
)
from tidestar.jobs import audits
from tidestar.operators import merge
from tidestar.plans.repairs import rebuild_period
from tidestar.star import FCT_SALES, FCT_SALES_BY_SALE, STG_SALES
from tidestar.streaming.warehouse import WarehouseStreams
from tidestar.tables import partitioning
from tidestar.tables.packing import Packing

N_SALES = 4000


def raw_sales(spark, n_rows=N_SALES, *, stamp=day(1)):
    """Generate sales in a single month, each with a unique customer and product."""
    return spark.range(n_rows).selectExpr(
        "id AS saleid",
        f"id + {N_SALES} AS customerid",
        f"id + {2 * N_SALES} AS productid",
        "1L AS regionid",
        "CAST(id AS DECIMAL(18,2)) AS saleamount",
        "DATE '2025-01-15' AS saledate",
        f"TIMESTAMP_NTZ '{stamp}' AS last_updated_date",
    )


def staged_sales(spark, n_rows=N_SALES, *, stamp=day(1)):
    return STG_SALES.apply(raw_sales(spark, n_rows, stamp=stamp))


def assert_rows_per_merge_task(target_rows, fact_df) -> None:
    """Check rows per task. All sales share one month, so each file is one task's output."""
    rows_per_file = [
        count for _, count in fact_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == N_SALES
    assert max(rows_per_file) < 1.25 * target_rows


def collect_stage_metrics(spark, action) -> list:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def measure_shuffle_bytes(spark, action) -> int:
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def collect_task_metrics(spark, action) -> list:
    store = spark.sparkContext._jsc.sc().statusStore()
    metrics = []
    for stage in collect_stage_metrics(spark, action):
        tasks = store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
        metrics += [tasks.apply(i).taskMetrics().get() for i in range(tasks.size())]
    return metrics


def max_shuffle_records_per_task(spark, action) -> int:
    return max(
        metrics.shuffleReadMetrics().recordsRead()
        for metrics in collect_task_metrics(spark, action)
    )


def test_double_counts_are_detected_before_hashing_keys(
    spark, frame, tmp_path, as_if_large, monkeypatch
):
    for version, regions in ((1, (1, 1, None)), (2, (1, 2, None))):
        rows = [
            (sale_id, 1, 1, region, Decimal(version), date(2025, 1, 15), day(version))
            for sale_id, region in enumerate(regions)
        ]
        frame(RAW_SALES_SCHEMA, *rows).write.parquet(
            str(tmp_path / f"sales_snap{version}.parquet")
        )
    with plans_written(monkeypatch) as plans:
        audits.fact_double_counts(spark, str(tmp_path)).write.parquet(
            str(tmp_path / "doubled")
        )
    double_counts_df = spark.read.parquet(str(tmp_path / "doubled"))
    actual_df = double_counts_df.selectExpr(
        "sale_id", "cause", "sale_key = sha2(string(sale_id), 256)"
    )
    assert_rows_equal(actual_df, [(1, "key_changed", True), (2, "null_key", True)])
    assert not any(re.search("Exchange.*sha2", plan, re.DOTALL) for plan in plans)


def test_packing_round_trips_arbitrary_strings(frame):
    # Synthetic data: most of these values are deliberately malformed keys.
    values = [None, "", "00", "0a1b", "0A1B", "abc", "zz", "é", "\x00", " 0a "]
    rows = [
        (composite_key, part, "ff", 1)
        for part in values
        for composite_key in (*values, f"{part}ff")
    ]
    input_df = frame("`a.b` string, a string, b string, number int", *rows)
    packing = Packing({"a.b": ("a", "b"), "a": (), "b": (), "number": ()}).within(
        input_df.schema
    )
    for n_columns in (1, 2, 4):
        columns = input_df.columns[:n_columns]
        unpacked_df = input_df.select(packing.packed(columns)).select(
            packing.unpacked(columns)
        )
        assert_rows_equal(unpacked_df, (row[:n_columns] for row in rows))


def test_streaming_fact_merge_limits_rows_per_task(
    spark, layer, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(merge, "ROWS_PER_BUCKET", 500)
    input_dir = str(tmp_path / "inbox")
    for batch in (1, 2):
        changes_df = raw_sales(spark, N_SALES // batch, stamp=day(batch)).selectExpr(
            f"saleid + {batch * N_SALES} AS change_id",
            "*",
            "last_updated_date AS committed_at",
        )
        changes_df.write.mode("append").parquet(input_dir)
        fact_table = WarehouseStreams(
            {"sales": input_dir}, layer, layer, layer
        ).fct_sales()
    assert_rows_per_merge_task(500, fact_table.read())


def test_merge_by_sale_scans_existing_keys_once(spark, layer, as_if_large):
    model = FCT_SALES_BY_SALE
    initial_checkpoints = list_checkpoint_dir(spark)
    model.refresh(staged_sales(spark), layer)
    updated_df = raw_sales(spark, 1, stamp=day(2)).withColumn(
        "saledate", F.lit(date(2025, 2, 1))
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: model.refresh(STG_SALES.apply(updated_df), layer)
    )
    assert 0 < shuffle_bytes < 220 * N_SALES
    monthly_counts_df = layer.read(model.name).groupBy(F.month("sale_date")).count()
    assert_rows_equal(monthly_counts_df, [(1, N_SALES - 1), (2, 1)])
    assert list_checkpoint_dir(spark) == initial_checkpoints


def test_wide_keys_reduce_rows_per_merge_task(spark, layer, monkeypatch):
    monkeypatch.setattr(merge, "KEY_BYTES_PER_BUCKET", 640 * 500)
    FCT_SALES.refresh(staged_sales(spark), layer)
    FCT_SALES.refresh(staged_sales(spark, 10, stamp=day(2)), layer)
    assert_rows_per_merge_task(500, layer.read(FCT_SALES.name))


def test_rebuilt_month_is_shuffled_with_packed_keys(spark, layer, as_if_large):
    FCT_SALES.refresh(staged_sales(spark, 1), layer)
    table = FCT_SALES.table(layer)
    fact_df = FCT_SALES.rows_for(raw_sales(spark))
    january = ("sale_date", date(2025, 1, 1), date(2025, 1, 31))
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: rebuild_period(table, fact_df, *january))
        < 160 * N_SALES
    )
    assert_rows_equal(table.read(), fact_df.collect())


def test_single_input_partition_is_split_across_write_tasks(
    spark, layer, as_if_large, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_WRITER", 500)
    monkeypatch.setattr(partitioning, "KEY_BYTES_PER_WRITER", 640 * 250)
    sales_df = raw_sales(spark).coalesce(1)
    table = FCT_SALES.table(layer)
    fact_df = FCT_SALES.rows_for(sales_df)
    FCT_SALES.refresh(STG_SALES.apply(sales_df), layer)
    assert_rows_per_merge_task(500, table.read())
    assert_rows_equal(table.read(), fact_df.collect())

    rebuild_period(table, fact_df, "sale_date", date(2025, 1, 1), date(2025, 1, 31))
    assert_rows_per_merge_task(250, table.read())
    assert_rows_equal(table.read(), fact_df.collect())


@pytest.mark.parametrize(
    ("common", "n_changed"), [("7", N_SALES // 2 + 1), ("NULL", 1)]
)
def test_hot_key_does_not_skew_upsert_tasks(
    spark, layer, frame, monkeypatch, common, n_changed
):
    monkeypatch.setattr(merge, "ROWS_PER_BUCKET", 500)
    monkeypatch.setattr(merge, "HASHES_PER_TASK", 500)
    table = layer.table("items")
    updates_df = frame("id bigint, v int", (7, 1))
    key_expr = f"IF(id % 2 = 0, {common}, id) AS id"
    table.replace(spark.range(N_SALES).selectExpr(key_expr, "0 AS v", "id AS own"))
    assert (
        0
        < max_shuffle_records_per_task(
            spark, lambda: merge.upsert(table, updates_df, "id")
        )
        < 625
    )
    assert_rows_equal(
        table.read().groupBy("v").count(), [(0, N_SALES - n_changed), (1, n_changed)]
    )
