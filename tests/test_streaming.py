"""Tests for streaming jobs with out-of-order and duplicate input, restarted between batches."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import RAW_SALES_SCHEMA, assert_matches_sql, assert_rows_equal, day
from tidestar.session import run_concurrently
from tidestar.sources.feeds import FEED_SCHEMAS
from tidestar.sources.files import read_parquet
from tidestar.star import CUSTOMER, FCT_SALES_BY_SALE
from tidestar.streaming.warehouse import WarehouseStreams
from tidestar.tables import Layer, Table

CUSTOMERS_SCHEMA = (
    "customerid bigint, customername string, last_updated_date timestamp_ntz"
)


def make_sales_change(
    change_id, sale_id, *, customer=1, region=1, month=1, stamp=day(5), committed=day(9)
):
    """Build a sales change record, using ``change_id`` as the amount to identify its version."""
    values = (customer, 1, region, Decimal(change_id), date(2025, month, 15))
    return (change_id, sale_id, *values, stamp, committed)


@pytest.fixture
def state(spark, tmp_path):
    return Layer(spark, str(tmp_path / "state"))


@pytest.fixture
def streams(layer, state, tmp_path):
    input_dirs = {feed: f"{tmp_path}/{feed}" for feed in FEED_SCHEMAS}
    return WarehouseStreams(input_dirs, layer, layer, state)


@pytest.fixture
def deliver(frame, tmp_path):
    def append_changes(*changes, feed="sales"):
        df = frame(FEED_SCHEMAS[feed], *changes).coalesce(1)
        df.write.mode("append").parquet(f"{tmp_path}/{feed}")

    return append_changes


@pytest.fixture(params=["smoothly", "crashing"])
def run(request, monkeypatch):
    """Run a job to completion, optionally injecting a crash after it first changes each table."""
    original_publish = Table.publish

    def run_to_completion(job):
        crashed_tables = set()

        def publish_and_crash(table, base_version):
            version = original_publish(table, base_version)
            if (
                version != base_version
                and not version.is_empty
                and table.name not in crashed_tables
            ):
                crashed_tables.add(table.name)
                raise InterruptedError("crash for the test")
            return version

        with monkeypatch.context() as patch:
            if request.param == "crashing":
                patch.setattr(Table, "publish", publish_and_crash)
            while True:
                try:
                    return job().read()
                except Exception as error:
                    assert "crash for the test" in str(error)

    return run_to_completion


def test_upsert_keeps_latest_version_regardless_of_arrival_order(
    layer, state, frame, streams, deliver, run
):
    initial_rows = [
        (n, 1, 1, 1, Decimal(0), None, updated_at, "web")
        for n, updated_at in ((1, day(5)), (2, None))
    ]
    layer.table("sales").replace(
        frame(f"{RAW_SALES_SCHEMA}, saleschannel string", *initial_rows)
    )

    deliver(
        make_sales_change(10, 1), make_sales_change(12, 3), make_sales_change(15, 4)
    )
    deliver(make_sales_change(20, None), make_sales_change(21, 5, stamp=None))
    run(streams.raw_sales)
    deliver(
        make_sales_change(11, 2),
        make_sales_change(13, 3),
        make_sales_change(14, 4),
        make_sales_change(16, 4, stamp=day(4)),
        make_sales_change(12, 3),
    )
    sales_df = run(streams.raw_sales).select("saleid", "change_id", "saleschannel")

    assert_rows_equal(
        sales_df, [(1, None, "web"), (2, 11, "web"), (3, 13, None), (4, 15, None)]
    )
    rejected_df = state.read("raw_sales_rejected").select("change_id", "reason")
    assert_rows_equal(
        rejected_df, [(20, "missing_saleid"), (21, "missing_last_updated_date")]
    )


def test_processed_files_are_not_reread(streams, deliver, tmp_path):
    deliver(make_sales_change(1, 1))
    streams.raw_sales()
    for file in tmp_path.glob("sales/*.parquet"):
        file.write_text("spoiled for the test: reading this again would fail")
    deliver(make_sales_change(2, 2))
    assert_rows_equal(streams.raw_sales().read().select("saleid"), [(1,), (2,)])


def test_fact_has_one_row_per_composite_key(state, streams, deliver, run):
    deliver(
        make_sales_change(2, 1),
        make_sales_change(3, 1, month=2),
        make_sales_change(4, 1, region=None),
    )
    run(streams.fct_sales)
    deliver(
        make_sales_change(1, 1),
        make_sales_change(5, 1, month=2),
        make_sales_change(3, 1, month=2),
    )
    assert_rows_equal(run(streams.fct_sales).select("sale_amount"), [(2,), (5,)])
    assert_rows_equal(
        state.read("fct_sales_rejected").select("reason"), [("missing_regionid",)]
    )


def test_fact_by_sale_moves_updated_sale_to_new_month(layer, state, deliver, tmp_path):
    input_dirs = {"sales": f"{tmp_path}/sales"}
    streams = WarehouseStreams(input_dirs, layer, layer, state, FCT_SALES_BY_SALE)
    deliver(make_sales_change(2, 1), make_sales_change(4, 2))
    streams.fct_sales()
    deliver(make_sales_change(5, 1, month=2), make_sales_change(3, 2, month=3))
    fact_df = streams.fct_sales().read().select("sale_amount", "sale_date")
    assert_rows_equal(fact_df, [(5, date(2025, 2, 15)), (4, date(2025, 1, 15))])


def test_dimension_is_overwritten_only_by_newer_changes(
    layer, frame, streams, deliver, run
):
    initial_df = frame(CUSTOMERS_SCHEMA, (1, "kept", day(5)), (2, "old", day(5)))
    CUSTOMER.mart.refresh(CUSTOMER.staging.apply(initial_df), layer)
    changes = [(1, 1, "tie", day(5)), (2, 2, None, day(6)), (3, 3, "new", day(1))]
    deliver(*((*values, day(9)) for values in changes), feed="customer")
    names_df = run(streams.dim_customer).select("customer_id", "customer_name")
    assert_rows_equal(names_df, [(1, "kept"), (2, None), (3, "new")])


def test_each_change_is_written_exactly_once(streams, deliver, run):
    first_change = make_sales_change(1, 1, committed=day(1))
    null_key_change = make_sales_change(2, None, stamp=None)
    deliver(first_change, first_change, null_key_change)
    run(streams.sales_changes)
    deliver(make_sales_change(3, 1, committed=day(30)), first_change)
    change_log_df = run(streams.sales_changes).select("change_id", "commit_date")
    assert_rows_equal(
        change_log_df, [(1, day(1).date()), (2, day(9).date()), (3, day(30).date())]
    )


def test_revenue_is_current_after_each_batch(streams, deliver, run):
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    deliver(
        make_sales_change(10, 1),
        make_sales_change(20, 2, region=None),
        make_sales_change(99, None),
    )
    assert_rows_equal(
        run(streams.region_revenue), [(1, january, 1, 10), (None, january, 1, 20)]
    )
    deliver(make_sales_change(11, 1, month=2), make_sales_change(30, 3, month=2))
    deliver(make_sales_change(19, 2), make_sales_change(20, 2, region=None))
    assert_rows_equal(
        run(streams.region_revenue), [(1, february, 2, 41), (None, january, 1, 20)]
    )


def test_metrics_count_all_deliveries_and_distinct_changes(streams, deliver, run):
    dst_gap_hour = datetime(2025, 3, 9, 2)
    on_time_change = make_sales_change(
        1, 1, stamp=datetime(2025, 3, 9, 1), committed=dst_gap_hour
    )
    deliver(on_time_change, on_time_change, make_sales_change(2, None, stamp=None))
    run(streams.load_metrics)
    deliver(
        on_time_change,
        make_sales_change(3, 1, committed=dst_gap_hour.replace(minute=59)),
    )
    assert_rows_equal(
        run(streams.load_metrics),
        [(dst_gap_hour, 4, 2, 0, 0, 1), (day(9), 1, 1, 1, 1, 0)],
    )


def test_early_sales_status_is_updated_for_late_arriving_customers(
    layer, frame, streams, deliver, run
):
    layer.table("customer").replace(frame(CUSTOMERS_SCHEMA, (1, "known", None)))
    sales = [
        make_sales_change(i, i, customer=i, committed=day(9, 12)) for i in range(1, 6)
    ]

    deliver(*sales, make_sales_change(6, 6, customer=None))
    deliver((1, 2, "x", None, day(9, 20)), feed="customer")
    status_df = run(streams.early_sales).select("change_id", "status")
    assert_rows_equal(
        status_df, [(2, "overdue"), (3, "unknown"), (4, "unknown"), (5, "unknown")]
    )

    deliver(sales[4])
    customer_commits = [
        (2, day(9, 12)),
        (3, day(9, 13)),
        (4, day(9, 13, 0, 0, 1)),
        (1, day(20)),
    ]
    deliver(
        *(
            (10 + customer_id, customer_id, "x", None, committed_at)
            for customer_id, committed_at in customer_commits
        ),
        feed="customer",
    )
    status_df = run(streams.early_sales).select("change_id", "status")
    assert_rows_equal(status_df, [(3, "resolved"), (4, "overdue"), (5, "unknown")])


def test_erased_customer_is_removed_from_streaming_tables_and_not_restored_by_later_changes(
    layer, state, frame, streams, deliver, as_if_large
):
    def run_jobs():
        return [job().read() for job in (streams.raw_sales, streams.sales_changes)]

    deliver(
        make_sales_change(1, 1, customer=7),
        make_sales_change(2, 2),
        make_sales_change(3, 3, customer=7, stamp=None),
    )
    run_jobs()
    streams.erase(frame("customerid bigint", (7,)))
    deliver(make_sales_change(1, 1, customer=7), make_sales_change(4, 1, customer=7))
    deliver(
        (1, 7, "back", day(6), day(9)), (2, 1, "stays", day(6), day(9)), feed="customer"
    )
    sales_df, change_log_df = (
        df.select("change_id", "customerid") for df in run_jobs()
    )

    assert_rows_equal(sales_df, [(4, None), (2, 1)])
    assert_rows_equal(change_log_df, [(1, None), (2, 1), (3, None), (4, None)])
    assert_rows_equal(
        state.read("raw_sales_rejected").select("change_id", "customerid"), [(3, None)]
    )
    assert_rows_equal(
        streams.dim_customer().read().select("customer_name"), [("stays",)]
    )


def test_erased_customer_is_removed_from_early_sales_output_and_state(
    layer, state, frame, streams, deliver
):
    layer.table("customer").replace(frame(CUSTOMERS_SCHEMA, (1, "known", None)))
    deliver(make_sales_change(1, 1, customer=7))
    deliver((1, 7, "late", None, day(20)), feed="customer")
    streams.early_sales()
    streams.erase(frame("customerid bigint", (7,)))
    deliver(make_sales_change(2, 2, customer=7), make_sales_change(3, 3, customer=8))
    assert_rows_equal(
        streams.early_sales().read().select("change_id", "customerid"),
        [(1, None), (3, 8)],
    )
    assert_rows_equal(state.read("known_customers").select("customerid"), [(1,)])


def test_sample_feed_produces_latest_version_of_each_sale(
    spark, streams, data_root, tmp_path, as_if_large
):
    data_dir = str(data_root / "sf0.01")
    for batch in range(2):
        changes_df = read_parquet(spark, data_dir, "sales_feed").filter(
            f"change_id % 2 = {batch}"
        )
        changes_df.write.mode("append").parquet(f"{tmp_path}/sales")
        sales_df = streams.raw_sales().read()
    expected_sql = """
        SELECT * EXCLUDE (committed_at) FROM sales_feed
        WHERE saleid IS NOT NULL AND last_updated_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY saleid ORDER BY last_updated_date DESC, change_id DESC
        ) = 1
    """
    assert_matches_sql(sales_df.toArrow(), expected_sql, data_dir)


@pytest.mark.parametrize("name", WarehouseStreams.NAMES[1:])
def test_sample_feeds_produce_same_table_in_single_and_multiple_batches(
    spark, data_root, tmp_path, name
):
    data_dir = str(data_root / "sf0.001")

    def replay(num_batches):
        layer = Layer(spark, f"{tmp_path}/{num_batches}")
        layer.table("customer").replace(read_parquet(spark, data_dir, "customer_snap2"))
        input_dirs = {feed: f"{layer.path}/{feed}_inbox" for feed in FEED_SCHEMAS}
        for batch in range(num_batches):
            for feed, input_dir in input_dirs.items():
                changes_df = read_parquet(spark, data_dir, f"{feed}_feed")
                changes_df.filter(f"change_id % {num_batches} = {batch}").write.mode(
                    "append"
                ).parquet(input_dir)
            table = getattr(WarehouseStreams(input_dirs, layer, layer, layer), name)()
        return table.read()

    single_batch_df, multi_batch_df = run_concurrently(spark, replay, (1, 2))
    assert not single_batch_df.isEmpty()
    assert_rows_equal(multi_batch_df, single_batch_df.collect())
