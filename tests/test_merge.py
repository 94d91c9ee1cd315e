"""Tests for keyed upserts and for conforming a delta to the target schema."""

from datetime import date, datetime
from decimal import Decimal
from uuid import uuid4

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tests.support import (
    ITEMS,
    assert_rows_equal,
    day,
    get_physical_plan,
    list_checkpoint_dir,
)
from tidestar.functions.parsing import MAX_LENGTH_KEY, TIME_OF_DAY_KEY
from tidestar.operators import merge as merging
from tidestar.operators.conform import conform_to_schema
from tidestar.operators.merge import AmbiguousMergeError, match_rows, merge_rows, upsert
from tidestar.operators.watermark import get_table_watermark
from tidestar.tables import by_id_block, by_month

ID_VALUE_SCHEMA = "id bigint, value int"


@pytest.fixture
def stored(layer, frame):
    def create_table(schema, *rows, partitioning=None):
        table = layer.table(uuid4().hex, partitioning)
        table.replace(frame(schema, *rows))
        return table

    return create_table


def reference_merge(target: list[tuple], delta: list[tuple]) -> list[tuple] | None:
    """Merge ``(id, value)`` rows into ``(id, value, own)`` rows, or return None if ambiguous."""
    result = []
    for key, value, target_only_value in target:
        matches = [
            new_value
            for delta_key, new_value in delta
            if key is not None and delta_key == key
        ]
        if len(matches) > 1:
            return None
        result.append((key, matches[0] if matches else value, target_only_value))
    target_keys = {key for key, _, _ in target} - {None}
    return result + [
        (key, value, None) for key, value in delta if key not in target_keys
    ]


small_nullable_ints = st.none() | st.integers(0, 7)


@settings(
    max_examples=25,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    target=st.lists(
        st.tuples(small_nullable_ints, small_nullable_ints, small_nullable_ints),
        max_size=8,
    ),
    delta=st.lists(st.tuples(small_nullable_ints, small_nullable_ints), max_size=5),
    partitioning=st.sampled_from(
        [None, by_id_block("id", width=3), by_id_block("value", width=3)]
    ),
)
def test_upsert_matches_reference_merge(stored, frame, target, delta, partitioning):
    table = stored(f"{ID_VALUE_SCHEMA}, own int", *target, partitioning=partitioning)
    expected = reference_merge(target, delta)
    if expected is None:
        with pytest.raises(AmbiguousMergeError):
            upsert(table, frame(ID_VALUE_SCHEMA, *delta), "id")
        assert_rows_equal(table.read(), target)
    else:
        result = upsert(table, frame(ID_VALUE_SCHEMA, *delta), "id")
        assert_rows_equal(table.read(), expected)
        assert (result.delta_rows, result.inserted) == (
            len(delta),
            len(expected) - len(target),
        )


def test_upsert_overwrites_with_null_and_older_values_and_is_idempotent(stored, frame):
    table = stored(ITEMS, (1, "a", day(5)), (2, "b", day(5)))
    for _ in range(2):
        result = upsert(table, frame(ITEMS, (1, None, day(1)), (3, "c", day(2))), "id")
        assert_rows_equal(
            table.read(), [(1, None, day(1)), (2, "b", day(5)), (3, "c", day(2))]
        )
        assert result.newest_stamp == day(2)


def test_null_keys_and_unmatched_duplicates_are_inserted(stored, frame, as_if_large):
    table = stored(ID_VALUE_SCHEMA, (None, 0), (1, 0), (1, 0))
    upsert(
        table,
        frame(ID_VALUE_SCHEMA, (None, 1), (None, 2), (5, 1), (5, 2), (1, 9)),
        "id",
    )
    assert_rows_equal(
        table.read(), [(None, 0), (None, 1), (None, 2), (5, 1), (5, 2), (1, 9), (1, 9)]
    )


def test_ambiguous_delta_fails_without_side_effects(spark, stored, frame):
    table = stored(ID_VALUE_SCHEMA, (1, 0))
    version = table.current()
    checkpoints = list_checkpoint_dir(spark)
    with pytest.raises(AmbiguousMergeError, match="2 delta rows .* id = 1"):
        upsert(table, frame(ID_VALUE_SCHEMA, (1, 1), (1, 2), (2, 3)), "id")
    assert (table.current(), table.unused_folders()) == (version, [])
    assert list_checkpoint_dir(spark) == checkpoints


def test_empty_delta_does_not_create_new_version(stored, frame):
    table = stored(ID_VALUE_SCHEMA, (1, 0))
    version = table.current()
    upsert(table, frame(ID_VALUE_SCHEMA), "id")
    assert table.current() == version


def test_only_affected_partitions_are_rewritten(stored, frame):
    table = stored(
        ID_VALUE_SCHEMA,
        (1, 0),
        (11, 0),
        (21, 0),
        partitioning=by_id_block("id", width=10),
    )
    before = table.current().folders
    upsert(table, frame(ID_VALUE_SCHEMA, (11, 1), (31, 1)), "id")
    after = table.current().folders
    assert sorted(before[folder] for folder in before.keys() & after.keys()) == [0, 2]


@pytest.mark.parametrize(
    "key", ["3000000000 + id + (id DIV 9000) * 1000000000", "string(id)"]
)
def test_auto_sized_partitions_limit_write_amplification(spark, layer, key):
    def make_df(start, end, value):
        return spark.range(start, end).selectExpr(f"{key} AS id", f"{value} AS value")

    table = layer.table("items", by_id_block("id"))
    table.replace(make_df(0, 40_000, 0))
    assert upsert(table, make_df(40_000, 40_003, 1), "id").draft.rows_written == 3
    assert (
        1 < upsert(table, make_df(20_000, 20_001, 1), "id").draft.rows_written < 11_000
    )
    assert_rows_equal(table.read().groupBy("value").count(), [(0, 39_999), (1, 4)])


def test_inserts_are_appended_and_only_matched_partition_is_rewritten(stored, frame):
    rows = [(row_id, 0) for row_id in (1, 2, 11, 12, 21)]
    table = stored(ID_VALUE_SCHEMA, *rows, partitioning=by_id_block("id", width=10))
    assert (
        upsert(
            table, frame(ID_VALUE_SCHEMA, (3, 1), (11, 1), (22, 1)), "id"
        ).draft.rows_written
        == 4
    )


@pytest.mark.parametrize("partitioning", [None, by_id_block("own", width=40)])
def test_hot_and_null_keys_are_distributed_across_buckets(
    stored, frame, as_if_large, monkeypatch, partitioning
):
    monkeypatch.setattr(merging, "ROWS_PER_BUCKET", 10)
    target = [(key, 0, i) for key in (1, 1, 2, None) for i in range(60)] + [(5, 0, 0)]
    delta = [
        (1, 7),
        (5, 7),
        *((key, value) for key in (3, None) for value in range(30)),
    ]
    table = stored(f"{ID_VALUE_SCHEMA}, own int", *target, partitioning=partitioning)
    upsert(table, frame(ID_VALUE_SCHEMA, *delta), "id")
    assert_rows_equal(table.read(), reference_merge(target, delta))
    files_df = (
        table.read()
        .filter("id IS DISTINCT FROM 5")
        .select("id", F.input_file_name())
        .distinct()
    )
    assert all(count > 3 for _, count in files_df.groupBy("id").count().collect())


def test_small_delta_is_merged_without_shuffling_unmatched_rows(stored):
    target_df, delta_df = (
        stored(ID_VALUE_SCHEMA, (row_id, 0)).read() for row_id in (1, 2)
    )
    assert "hashpartitioning" not in get_physical_plan(
        merge_rows(target_df, delta_df, "id")
    )


def test_cached_watermark_is_invalidated_when_latest_row_gets_older_timestamp(
    stored, frame
):
    rows = [(1, "a", day(3)), (11, "b", day(5))]
    table = stored(ITEMS, *rows, partitioning=by_id_block("id", width=10))
    steps = [
        ((1, "a", day(4)), day(5), day(5)),
        ((11, "b", None), None, day(4)),
        ((21, "c", day(2)), None, day(4)),
        (
            (21, "c", day(5, 0, 0, 0, 1000)),
            day(5, 0, 0, 0, 1000),
            day(5, 0, 0, 0, 1000),
        ),
    ]
    for row, cached_watermark, watermark in steps:
        upsert(table, frame(ITEMS, row), "id")
        assert (table.current().newest_stamp, get_table_watermark(table)) == (
            cached_watermark,
            watermark,
        )


def test_row_moves_partition_when_partition_column_is_mutable(stored, frame):
    schema = "id bigint, day date"
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    table = stored(
        schema, (1, january), (2, february), (3, march), partitioning=by_month("day")
    )
    before = table.current().folders
    upsert(table, frame(schema, (1, march)), "id")
    assert_rows_equal(table.read(), [(1, march), (2, february), (3, march)])
    assert [
        before[folder] for folder in before.keys() - table.current().folders.keys()
    ] == [202501]


def test_delta_without_partition_column_matches_target_row(stored, frame):
    rows = [(month, 0, date(2025, month, 1)) for month in (1, 2)]
    table = stored(
        f"{ID_VALUE_SCHEMA}, day date",
        *rows,
        partitioning=by_month("day", fixed_by=("id",)),
    )
    assert upsert(table, frame(ID_VALUE_SCHEMA, (2, 9)), "id").draft.rows_written == 1
    assert_rows_equal(table.read(), [rows[0], (2, 9, date(2025, 2, 1))])


def test_condition_applies_to_updates_but_not_inserts(stored, frame):
    table = stored(ID_VALUE_SCHEMA, (1, 5), (2, 5), (3, None))
    delta_df = frame(ID_VALUE_SCHEMA, (1, 4), (2, 6), (3, 1), (4, 0))
    upsert(table, delta_df, "id", only_if=F.col("new.value") > F.col("old.value"))
    assert_rows_equal(table.read(), [(1, 5), (2, 6), (3, None), (4, 0)])


def test_upsert_supports_special_column_names_and_nested_types(stored, frame):
    schema = "`item.no` bigint, `old` string, `new` array<int>, `a b` map<string,int>"
    table = stored(schema, (1, "x", [1], {"k": 1}), (2, "x", [], {}))
    upsert(table, frame(schema, (1, "y", [2, None], {"j": 2})), "item.no")
    rows = sorted(map(tuple, table.read().collect()))
    assert rows == [(1, "y", [2, None], {"j": 2}), (2, "x", [], {})]


def test_map_column_is_updated_when_timestamp_is_unchanged(stored, frame):
    schema = "id bigint, tags map<string,int>, last_updated_date timestamp_ntz"
    table = stored(schema, (1, {"a": 1}, day(1)))
    upsert(table, frame(schema, (1, {"a": 2}, day(1))), "id")
    assert table.read().first().tags == {"a": 2}


def test_match_rows_prunes_target_columns_overwritten_by_delta(stored, frame):
    target_df = stored(f"{ID_VALUE_SCHEMA}, own int", (1, 2, 3)).read()
    plan = get_physical_plan(
        match_rows(target_df, frame(ID_VALUE_SCHEMA, (1, 5)), "id").select("after.*")
    )
    assert "ReadSchema: struct<id:bigint,own:int>" in plan


def test_delta_is_conformed_to_target_column_names_and_types(stored, frame):
    table = stored(ITEMS, (1, "a", day(1)))
    upsert(
        table,
        frame("ID int, Last_Updated_Date string", (1, "2025-03-09 02:30:00")),
        "id",
    )
    assert_rows_equal(table.read(), [(1, "a", datetime(2025, 3, 9, 2, 30))])


def test_upsert_rejects_column_missing_from_target(stored, frame):
    with pytest.raises(ValueError, match="extra"):
        upsert(
            stored(ID_VALUE_SCHEMA, (1, 0)), frame("id bigint, extra int", (1, 1)), "id"
        )


@pytest.mark.parametrize(
    "field",
    [
        StructField("v", LongType()),
        StructField("v", StringType(), True, {MAX_LENGTH_KEY: 3}),
    ],
)
def test_conform_rejects_invalid_value_with_ansi_mode_disabled(frame, configure, field):
    configure({"spark.sql.ansi.enabled": "false"})
    assert (
        conform_to_schema(
            frame("v string", ("123",), (None,)), StructType([field])
        ).count()
        == 2
    )
    with pytest.raises(Exception, match="does not fit"):
        conform_to_schema(frame("v string", ("four",)), StructType([field])).collect()


@pytest.mark.parametrize(
    ("given", "wanted", "fitting", "stored_as", "unfitting"),
    [
        ("decimal(3,1)", "bigint", Decimal("2.0"), 2, Decimal("1.9")),
        ("double", "decimal(5,2)", 0.1, Decimal("0.10"), 0.125),
        ("int", "boolean", 1, True, 2),
        ("timestamp_ntz", "date", day(2), day(2).date(), day(2, 12)),
        ("string", "date", " 2025-08-01", date(2025, 8, 1), "2025-8-1 junk"),
        ("string", "bigint", "", None, "1.9"),
        ("string", "decimal(5,2)", "1.2300", Decimal("1.23"), "1.2301"),
        (
            "string",
            "timestamp_ntz",
            "2025-01-02 00:00:00.000001",
            day(2, 0, 0, 0, 1),
            "2025",
        ),
    ],
)
def test_conform_allows_only_lossless_casts(
    frame, given, wanted, fitting, stored_as, unfitting
):
    schema = StructType.fromDDL(f"v {wanted}")
    assert_rows_equal(
        conform_to_schema(frame(f"v {given}", (fitting,), (None,)), schema),
        [(stored_as,), (None,)],
    )
    with pytest.raises(Exception, match="does not fit"):
        conform_to_schema(frame(f"v {given}", (unfitting,)), schema).collect()


def test_conform_normalizes_time_of_day_across_source_types(frame):
    schema = StructType([StructField("v", StringType(), True, {TIME_OF_DAY_KEY: True})])
    values_by_type = {
        "timestamp_ntz": datetime(1970, 1, 1, 10, 11, 12),
        "string": "10:11:12",
    }
    for source_type, value in values_by_type.items():
        conformed_df = conform_to_schema(frame(f"v {source_type}", (value,)), schema)
        assert_rows_equal(
            conform_to_schema(conformed_df, schema), [("10:11:12.000000",)]
        )
