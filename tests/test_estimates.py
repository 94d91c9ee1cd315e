"""Tests comparing the sketch-based jobs against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import connect_duckdb
from tidestar.jobs import estimates

SNAPSHOTS = {
    "customer": "customer_snap2",
    "product": "product_snap2",
    "region": "region_snap",
    "sales": "sales_snap2",
}


@pytest.fixture(params=["largest", "odd"])
def folder(request, data_root, extract_folders):
    return (
        str(data_root / "sf0.1")
        if request.param == "largest"
        else extract_folders["odd"]
    )


@pytest.fixture
def exact(folder):
    connection = connect_duckdb(folder)
    return lambda sql: connection.sql(sql).fetchall()


def is_close(estimate: int, exact_count: int) -> bool:
    return abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_column_cardinalities(spark, folder, exact):
    rows = estimates.approx_column_cardinality(spark, folder).collect()
    assert len(rows) == 18
    for table, column, non_null_count, estimate in rows:
        ((exact_count, distinct_count),) = exact(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {SNAPSHOTS[table]}"
        )
        assert non_null_count == exact_count >= estimate and is_close(
            estimate, distinct_count
        )


def test_distinct_buyers(spark, folder, exact):
    exact_rows = exact("""
        SELECT
            regionid, grain, date_trunc(grain, saledate)::DATE, count(*), count(DISTINCT customerid)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM sales_snap2)
        WHERE customerid IS NOT NULL AND regionid IS NOT NULL AND saledate IS NOT NULL
        GROUP BY ALL
        """)
    expected = {row[:4]: row[4] for row in exact_rows}
    actual = {
        row[:4]: row[4]
        for row in estimates.approx_distinct_buyers(spark, folder).collect()
    }
    assert actual.keys() == expected.keys()
    assert all(
        actual[key] >= 1 and is_close(actual[key], expected[key]) for key in expected
    )


def test_commit_lags(spark, folder, exact):
    rows = estimates.approx_commit_lag(spark, folder).collect()
    assert len(rows) == 8
    for feed, permille, n_changes, lag in rows:
        ((lags,),) = exact(f"""
            SELECT list_sort(list(epoch_us(committed_at) - epoch_us(last_updated_date)))
            FROM (SELECT DISTINCT * FROM {feed}_feed WHERE last_updated_date IS NOT NULL)
            """)
        target_rank = n_changes * permille / 1000
        tolerance = n_changes / 2000 + 1
        min_rank = bisect_left(lags, lag) + 1
        max_rank = bisect_right(lags, lag)
        assert n_changes == len(lags) and min_rank <= max_rank
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_hot_keys(spark, folder, exact):
    actual = {
        row[:2]: row[2:] for row in estimates.approx_hot_keys(spark, folder).collect()
    }
    ((total,),) = exact("SELECT count(*) FROM sales_snap2")
    exact_rows = exact("""
        SELECT name, id, count(*)
        FROM sales_snap2 UNPIVOT (id FOR name IN (customerid, productid, regionid))
        GROUP BY ALL
        """)
    exact_counts = {(name, key): count for name, key, count in exact_rows}
    assert actual.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    }
    for key, (estimate, total_rows) in actual.items():
        assert total_rows == total and exact_counts[key] >= 0.008 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_key_membership(spark, folder, exact):
    actual = {
        row[:2]: row[2]
        for row in estimates.approx_key_membership(spark, folder).collect()
    }
    exact_rows = exact("""
        SELECT saleid, count(DISTINCT change_id), saleid IN (SELECT saleid FROM sales_snap2)
        FROM sales_feed
        WHERE saleid IS NOT NULL
        GROUP BY saleid
        """)
    expected = {row[:2]: row[2] for row in exact_rows}
    assert actual.keys() == expected.keys()
    assert all(actual[key] for key in expected if expected[key])
    false_positive_flags = [actual[key] for key in expected if not expected[key]]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3
