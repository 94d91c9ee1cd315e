"""Tests for star schema maintenance: fact models, the ledger, repairs and summaries."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import ITEMS, RAW_SALES_SCHEMA, assert_rows_equal, day, plans_written
from tidestar.functions.stamps import timestamp_literal
from tidestar.operators.merge import upsert
from tidestar.plans import ledger, repairs
from tidestar.plans.summaries import RevenueSummary
from tidestar.quality.integrity import find_double_counted_sales
from tidestar.sources.feeds import FEED_SCHEMAS
from tidestar.star import CUSTOMER, FCT_SALES, FCT_SALES_BY_SALE, SALES, STG_SALES
from tidestar.tables import by_id_block, by_month

CUSTOMERS_SCHEMA = (
    "customerid bigint, customername string, last_updated_date timestamp_ntz"
)
TABLES = [CUSTOMER.source, SALES]
MODELS = [CUSTOMER.mart, FCT_SALES]


def sale(sale_id, *, region=1, amount=10, month=1, stamp=day(1)):
    return (sale_id, 1, 1, region, Decimal(amount), date(2025, month, 15), stamp)


@pytest.mark.parametrize(
    ("model", "amounts"),
    [(FCT_SALES, [10, 10, 21, 22, 23]), (FCT_SALES_BY_SALE, [21, 22, 23])],
)
def test_changed_or_null_key_column_duplicates_sale_only_with_composite_key(
    layer, frame, model, amounts
):
    first_batch = [sale(1), sale(2), sale(3, region=None)]
    second_batch = [
        sale(1, amount=21, stamp=day(2)),
        sale(2, amount=22, month=2, stamp=day(2)),
        sale(3, amount=23, region=None, stamp=day(2)),
    ]
    for rows in (first_batch, second_batch, second_batch):
        model.refresh(STG_SALES.apply(frame(RAW_SALES_SCHEMA, *rows)), layer)
    assert_rows_equal(layer.read(model.name).select("sale_amount"), zip(amounts))


def test_double_counted_amount_includes_all_stale_rows_of_a_sale(layer, frame):
    for month in (1, 2, 3):
        row = sale(7, amount=month * 10, month=month, stamp=day(month))
        staged_df = STG_SALES.apply(frame(RAW_SALES_SCHEMA, row, sale(8)))
        FCT_SALES.refresh(staged_df, layer)
    double_counted_df = find_double_counted_sales(
        layer.read(FCT_SALES.name), staged_df
    ).drop("sale_key")
    assert_rows_equal(double_counted_df, [(7, "key_changed", 30, day(1), 30, day(3))])


def test_fact_merge_scans_and_shuffles_target_rows_once(
    layer, frame, as_if_large, monkeypatch
):
    initial_df = frame(RAW_SALES_SCHEMA, sale(1), sale(2), sale(3, month=2))
    FCT_SALES.refresh(STG_SALES.apply(initial_df), layer)
    with plans_written(monkeypatch) as plans:
        changes_df = frame(
            RAW_SALES_SCHEMA, sale(1, stamp=day(2)), sale(4, month=2, stamp=day(2))
        )
        result = FCT_SALES.refresh(STG_SALES.apply(changes_df), layer)
    _, merge_plan = plans
    assert (
        merge_plan.count("Exchange"),
        merge_plan.count("FileScan"),
        result.rows_written,
    ) == (1, 2, 3)


def test_ledger_supports_point_in_time_reads_and_posts_idempotently(
    layer, frame, as_if_large
):
    versions = [
        sale(1, amount=12),
        sale(2),
        sale(1, amount=12),
        sale(1, region=None),
        sale(None),
    ]
    feed = [
        (sequence, *version, day(9))
        for sequence, version in enumerate(versions, start=1)
    ]
    table = layer.table("ledger", SALES.partitioning)
    for batch, expected_count in ((feed[:3] * 2, 3), (feed, 2), (feed[::-1], 0)):
        ledger.initialize_ledger(table, frame(RAW_SALES_SCHEMA, sale(1)))
        assert (
            ledger.post_changes(table, frame(FEED_SCHEMAS["sales"], *batch))
            == expected_count
        )

    expected_totals = {0: [(1, 1, 10)], 3: [(1, 2, 22)], 4: [(1, 1, 10), (None, 1, 10)]}
    for change_id, totals in expected_totals.items():
        entries_df = ledger.get_entries_as_of(table.read(), change_id)
        assert_rows_equal(
            entries_df.groupBy("regionid").sum("n_sales", "saleamount"), totals
        )


def test_deduplication_keeps_latest_record_and_all_null_key_rows(layer, frame):
    table = layer.table("items")
    table.replace(frame(ITEMS, (1, "a", None), (1, "b", day(2)), (1, "c", day(1))))
    table.append(frame(ITEMS, (None, "d", None), (None, "e", None)))
    assert repairs.deduplicate_table(table, "id") == 3
    assert_rows_equal(
        table.read().select("name", "copies"), [("b", 3), ("d", 1), ("e", 1)]
    )


def test_backfill_updates_only_nulls_in_target_column(layer, frame):
    table = layer.table("items", by_id_block("id", width=10))
    table.replace(
        frame(ITEMS, (1, None, day(1)), (2, "own", day(1)), (3, None, day(1)))
    )
    table.append(frame(ITEMS, (11, "own", day(1))))
    unaffected_files = set(table.read(partitions=[1]).inputFiles())
    source_df = frame(ITEMS, *((item_id, " Web", day(9)) for item_id in (1, 2, 4, 11)))
    assert repairs.backfill_column(table, source_df, "id", "name") == 1
    expected_names = {1: " Web", 2: "own", 3: None, 11: "own"}
    assert_rows_equal(
        table.read(),
        [(item_id, name, day(1)) for item_id, name in expected_names.items()],
    )
    assert unaffected_files <= set(table.read().inputFiles())


def test_drift_repair_changes_only_drifted_rows_and_partitions(layer, frame):
    table = layer.table("items", by_id_block("id", width=10))
    table.replace(
        frame(f"{ITEMS}, own int", *((n, "x", day(1), n) for n in (1, 2, 11, 21)))
    )
    unaffected_files = set(table.read(partitions=[2]).inputFiles())
    source_df = frame(
        ITEMS, (1, None, day(1)), (2, "x", day(2)), (21, "x", day(1)), (22, "y", None)
    )

    repaired_df = repairs.repair_drift(table, source_df, "id", ["name"])
    assert_rows_equal(repaired_df, [(1, "update"), (11, "delete"), (22, "insert")])
    expected = [
        (1, None, day(1), 1),
        (2, "x", day(1), 2),
        (21, "x", day(1), 21),
        (22, "y", None, None),
    ]
    assert_rows_equal(table.read(), expected)
    assert unaffected_files <= set(table.read().inputFiles())

    version = table.current()
    assert_rows_equal(repairs.repair_drift(table, source_df, "id", ["name"]), [])
    assert table.current() == version


def test_rebuild_period_preserves_rows_outside_date_range(layer, frame):
    schema, days = "day date, version int", [None, date(2025, 1, 1), date(2025, 2, 1)]
    days += [date(2025, 2, 20), date(2025, 3, 1)]
    table = layer.table("fact", by_month("day"))
    table.replace(frame(schema, *((row_date, 1) for row_date in days)))
    january_files = set(table.read(partitions=[202501]).inputFiles())
    source_df = frame(schema, *((row_date, 2) for row_date in days[:4]))
    for _ in range(2):
        repairs.rebuild_period(
            table, source_df, "day", date(2025, 2, 10), date(2025, 3, 31)
        )
        assert_rows_equal(table.read(), zip(days, [1, 1, 1, 2]))
    assert january_files <= set(table.read().inputFiles())


def test_summary_stays_consistent_across_loads_replays_and_external_writes(
    layer, frame
):
    sales_table = layer.table("sales")
    totals_table = layer.table("totals")
    sales_table.replace(frame(RAW_SALES_SCHEMA, sale(1), sale(2, region=None)))
    summary = RevenueSummary(sales_table, totals_table, {"region": "regionid"})

    updates_df = frame(RAW_SALES_SCHEMA, sale(1, region=2, amount=-5, stamp=day(2)))
    summary.load(updates_df)
    summary.load(updates_df)
    summary.upsert(updates_df)
    assert_rows_equal(totals_table.read(), [(None, 1, 10), (2, 1, -5)])

    upsert(
        sales_table, frame(RAW_SALES_SCHEMA, sale(3, region=2, stamp=day(3))), "saleid"
    )
    summary.load(updates_df)
    assert_rows_equal(totals_table.read(), [(None, 1, 10), (2, 2, 5)])
