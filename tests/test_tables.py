"""Tests for table storage, catalog registration and the shared scratch directory."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal, get_physical_plan, list_checkpoint_dir
from tidestar.tables import Layer, MissingTableError, by_id_block, by_month
from tidestar.tables.scratch import temporary_copy, create_scratch_folder


def test_reading_missing_table_raises(layer):
    assert not layer.table("items").exists()
    with pytest.raises(MissingTableError):
        layer.read("items")


def test_replace_overwrites_data_and_schema_with_snapshot_isolation(layer, frame):
    table = layer.table("items")
    table.replace(frame("id bigint, old string", (1, "a")))
    snapshot_df = table.read()
    assert table.replace(frame("id string", ("x",), ("y",))) == 2
    assert_rows_equal(layer.read("ITEMS"), [("x",), ("y",)])
    assert_rows_equal(snapshot_df, [(1, "a")])


def test_table_can_be_replaced_from_itself(layer, frame):
    table = layer.table("items")
    table.replace(frame("id bigint", (1,), (2,)))
    table.replace(table.read().filter("id > 1"))
    assert_rows_equal(table.read(), [(2,)])


def test_failed_write_preserves_table_and_leaves_no_orphan_files(
    layer, spark, tmp_path
):
    table = layer.table("items")
    table.replace(spark.range(2))
    paths_before = set(tmp_path.rglob("*"))
    failing_expr = F.when(F.col("id") == 99, F.raise_error("broken")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(100, numPartitions=1).select(failing_expr.alias("id"))
        )
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert set(tmp_path.rglob("*")) == paths_before


def test_schema_evolution_appends_columns_without_rewriting_files(layer, frame):
    table = layer.table("items")
    table.replace(frame("id bigint, old string", (1, "a")))
    files = table.read().inputFiles()
    table.ensure_columns(StructType.fromDDL("new int, ID string"))
    assert table.read().dtypes == [("id", "bigint"), ("old", "string"), ("new", "int")]
    assert table.read().inputFiles() == files
    table.append(frame("new int, id bigint", (5, 2)))
    assert_rows_equal(table.read(), [(1, "a", None), (2, None, 5)])


def test_append_matches_columns_ignoring_case(layer, frame):
    table = layer.table("items")
    table.append(frame("id bigint", (1,)))
    table.append(frame("ID bigint", (2,)))
    assert_rows_equal(table.read(), [(1,), (2,)])


def test_append_rejects_mismatched_column_type(layer, frame):
    table = layer.table("items")
    table.replace(frame("id bigint", (1,)))
    with pytest.raises(TypeError, match="cannot hold string"):
        table.append(frame("id string", ("2",)))


def test_draft_is_invisible_until_published_and_fails_on_write_conflict(layer, frame):
    table = layer.table("items")
    table.replace(frame("id bigint", (1,)))
    first, second = (
        table.draft(table.current(), frame("id bigint", (n,))) for n in (2, 3)
    )
    assert_rows_equal(first.read(), [(1,), (2,)])
    assert_rows_equal(table.read(), [(1,)])
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert_rows_equal(table.read(), [(1,), (2,)])


def test_reopened_table_uses_stored_partitioning(layer, frame):
    layer.table("days", by_month("day")).replace(
        frame("day date", (date(2025, 1, 31),), (None,))
    )
    reopened = layer.table("days")
    reopened.append(frame("day date", (date(2025, 2, 1),)))
    assert sorted(reopened.current().folders.values()) == [-1, 202501, 202502]
    assert_rows_equal(
        reopened.read_beside(frame("day date", (date(2025, 2, 9),))),
        [(date(2025, 2, 1),)],
    )


def test_partition_count_is_bounded_for_random_ids(spark):
    ids_df = spark.range(1000).select(F.xxhash64("id").alias("id"))
    assert by_id_block("id", width=1000, blocks=4).numbers_in(ids_df) == {0, 1, 2, 3}


def test_skewed_partition_is_written_in_parallel_and_keeps_predicate_pushdown(
    spark, layer, as_if_large
):
    table = layer.table("items", by_id_block("id"))
    table.replace(spark.range(1000, numPartitions=16))
    assert len(table.current().folders) == 1 and len(table.read().inputFiles()) >= 4
    repartitioned_df = by_id_block("id").arrange(table.read().filter("id > 5"))
    assert "GreaterThan(id,5)" in get_physical_plan(repartitioned_df)


def test_superseded_folders_are_listed_and_retained(layer, spark):
    table = layer.table("items")
    table.replace(spark.range(1))
    (old_folder,) = table.current().folders
    table.replace(spark.range(2))
    assert [Path(path) for path in table.unused_folders()] == [
        Path(table.path, old_folder)
    ]


def test_cleanup_removes_only_superseded_folders_from_current_run(spark, tmp_path):
    table = Layer(spark, str(tmp_path), "tidied").table(
        "items", by_id_block("id", width=2)
    )
    table.replace(spark.range(1))
    table.replace(spark.range(4))
    table.draft(table.current(), spark.range(3, 4), replacing=[1]).publish()
    other_run_folder = tmp_path / "items" / "_write=id-of-another-run" / "_partition=0"
    other_run_folder.mkdir(parents=True)

    table.remove_superseded()
    assert table.unused_folders() == [f"file:{other_run_folder}"]
    assert len(list(tmp_path.glob("items/_write=*"))) == 3
    assert_rows_equal(spark.table("tidied.items"), [(0,), (1,), (3,)])
    (backing_table,) = (
        entry.name for entry in spark.catalog.listTables("tidied", "items__files_*")
    )
    assert spark.sql(f"SHOW PARTITIONS tidied.{backing_table}").count() == 2


def test_month_filter_prunes_partitions_in_api_and_sql(spark, tmp_path, frame):
    days = [date(2025, month, 15) for month in (1, 2, 3)]
    table = Layer(spark, str(tmp_path), "monthly").table(
        "days", by_month("day", shown_as="month")
    )
    table.ensure_columns(StructType.fromDDL("day date"))
    assert_rows_equal(table.read().filter("month = 202502"), [])
    for _ in range(2):
        table.append(frame("day date", *zip([*days, None])))
    assert table.read().columns == ["day"]

    for file in tmp_path.glob("days/*/_partition=20250[13]/*.parquet"):
        file.write_text("spoiled for the test: opening this would fail")
    for df in (table.read(), spark.table("monthly.days")):
        february_df = df.filter("month = 202502").select("day")
        assert re.search(
            r"PartitionFilters: \[.*= 202502", get_physical_plan(february_df)
        )
        assert_rows_equal(february_df, [(days[1],)] * 2)
    assert table.read_period("day", date(2025, 2, 1), date(2025, 2, 28)).count() == 2


def test_catalog_name_resolves_to_latest_version(spark, tmp_path, frame):
    layer = Layer(spark, str(tmp_path / "it's a layer"), "named_tables")
    table = layer.table("items", by_id_block("id", width=2))
    table.ensure_columns(StructType.fromDDL("id bigint"))
    assert_rows_equal(spark.table("named_tables.items"), [])
    table.append(frame("id bigint", (1,), (2,)))
    table.append(frame("id bigint, `unit price` int", (3, 7)))
    assert_rows_equal(spark.table("named_tables.items"), [(1, None), (2, None), (3, 7)])
    table.replace(frame("id bigint", (9,)))
    assert_rows_equal(spark.table("named_tables.items"), [(9,)])


def test_catalog_recovers_from_crash_between_commit_and_registration(spark, tmp_path):
    Layer(spark, str(tmp_path), "lagging").table("items").replace(spark.range(1))
    Layer(spark, str(tmp_path)).table("items").replace(spark.range(2))
    Layer(spark, str(tmp_path), "lagging").table("items").append(spark.range(0))
    assert_rows_equal(spark.table("lagging.items"), [(0,), (1,)])


def test_temporary_copy_is_cleaned_up_on_error(spark):
    entries_before = list_checkpoint_dir(spark)
    with pytest.raises(KeyError), temporary_copy(
        spark.range(5), top=F.max("id")
    ) as copy:
        assert (copy.row_count, copy.metrics["top"]) == (5, 4)
        assert list_checkpoint_dir(spark) == entries_before | {copy.folder.name}
        raise KeyError
    assert list_checkpoint_dir(spark) == entries_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "work")
