"""Holdout accuracy, leakage and small-input tests for forecasts, segments and repeat scores."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_rows_equal
from tidestar.jobs import reports
from tidestar.jobs.extracts import Extracts
from tidestar.reports.forecast import forecast_region_sales
from tidestar.reports.repeat_purchases import score_repeat_purchases
from tidestar.reports.segments import segment_customers
from tidestar.star import REGION, STG_SALES

PURCHASES_SCHEMA = "customer_id bigint, sale_amount decimal(18,2), sale_date date"
SCALE_FACTORS = ["sf0.001", "sf0.1"]


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_forecast_outperforms_baseline_with_sufficient_data(spark, data_root, scale):
    data_dir = str(data_root / scale)
    result = reports.forecast_region_sales(spark, data_dir).toArrow()
    expected_sql = """
        SELECT
            r.regionid AS region_id,
            DATE '2025-07-01' + day::INT AS sale_date,
            count(*) FILTER (saledate = DATE '2025-07-01' + day::INT) AS actual_sales,
            count(*) FILTER (DATE '2025-07-01' - saledate BETWEEN 1 AND 56) / 56 AS baseline_sales
        FROM (SELECT regionid, unnest(range(31)) AS day FROM region_snap) r
        LEFT JOIN sales_snap2 USING (regionid)
        GROUP BY r.regionid, day
    """
    assert_matches_sql(result.drop_columns("forecast_sales"), expected_sql, data_dir)

    daily_pdf = result.to_pandas()
    forecast_error = ((daily_pdf.forecast_sales - daily_pdf.actual_sales) ** 2).sum()
    baseline_error = ((daily_pdf.baseline_sales - daily_pdf.actual_sales) ** 2).sum()
    assert (
        np.isfinite(daily_pdf.forecast_sales).all()
        and (daily_pdf.forecast_sales >= 0).all()
    )
    assert (
        forecast_error
        <= (0.7 if daily_pdf.actual_sales.sum() >= 5000 else 1.25) * baseline_error
    )


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_segments_have_low_within_cluster_variance_and_are_ordered_by_revenue(
    spark, data_root, scale
):
    data_dir = str(data_root / scale)
    result = reports.customer_segments(spark, data_dir).toArrow()
    expected_sql = """
        SELECT
            customerid AS customer_id,
            (DATE '2025-08-01' - max(saledate))::INT AS recency_days,
            count(*) AS n_sales,
            sum(saleamount)::DECIMAL(28, 2) AS revenue
        FROM sales_snap2
        WHERE customerid IS NOT NULL AND saleamount > 0 AND saledate < '2025-08-01'
        GROUP BY ALL
    """
    assert_matches_sql(result.drop_columns("segment"), expected_sql, data_dir)

    customers_pdf = result.to_pandas().astype(float)
    features = np.log1p(customers_pdf[["recency_days", "n_sales", "revenue"]])
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(customers_pdf.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.33 * (features**2).sum().sum()
    mean_revenue = customers_pdf.groupby("segment").revenue.mean()
    assert (
        list(mean_revenue.index) == [0, 1, 2, 3, 4]
        and mean_revenue.is_monotonic_increasing
    )


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_repeat_purchase_scores_have_high_auc_and_are_calibrated(
    spark, data_root, scale
):
    data_dir = str(data_root / scale)
    result = reports.repeat_purchase_scores(spark, data_dir).toArrow()
    expected_sql = """
        SELECT
            customerid AS customer_id,
            count(*) FILTER (saledate < '2025-05-01') AS prior_sales,
            bool_or(saledate BETWEEN '2025-05-01' AND '2025-07-31') AS bought_again
        FROM sales_snap2
        WHERE customerid IS NOT NULL
        GROUP BY ALL
        HAVING prior_sales > 0
    """
    assert_matches_sql(result.drop_columns("probability"), expected_sql, data_dir)

    customers_pdf = result.to_pandas()
    assert customers_pdf.probability.between(0, 1).all()
    assert (
        area_under_curve(customers_pdf.probability, customers_pdf.bought_again) >= 0.8
    )
    assert (
        abs(customers_pdf.probability.mean() - customers_pdf.bought_again.mean())
        <= 0.08
    )


def test_predictions_have_no_future_data_leakage(spark, extract_folders):
    extracts = Extracts(spark, extract_folders["supplied"])
    cutoff = date(2025, 5, 1)
    sales_df = extracts.staged(STG_SALES)
    regions_df = extracts.staged(REGION.staging)

    def collect_predictions(input_df):
        forecast_df = forecast_region_sales(
            input_df, regions_df, cutoff, date(2025, 5, 7)
        )
        scores_df = score_repeat_purchases(input_df, cutoff)
        return [
            row[-1] for df in (forecast_df, scores_df) for row in sorted(df.collect())
        ]

    history_df = sales_df.where(F.col("sale_date") < cutoff)
    assert collect_predictions(sales_df) == pytest.approx(
        collect_predictions(history_df), rel=1e-9
    )


def test_segmentation_handles_fewer_distinct_feature_vectors_than_segments(frame):
    small_sale = (Decimal(1), date(2025, 1, 1))
    large_sale = (Decimal(90), date(2025, 1, 1))
    sales_df = frame(
        PURCHASES_SCHEMA,
        (1, *large_sale),
        (2, *small_sale),
        (3, *small_sale),
        (None, *large_sale),
        (4, None, None),
    )
    segments_df = segment_customers(sales_df, date(2025, 2, 1)).select(
        "customer_id", "segment"
    )
    assert_rows_equal(segments_df, [(1, 1), (2, 0), (3, 0)])


def test_repeat_purchase_probability_defaults_to_half_without_training_data(frame):
    sales_df = frame(
        PURCHASES_SCHEMA, (1, None, date(2025, 4, 30)), (2, None, date(2025, 5, 1))
    )
    assert_rows_equal(
        score_repeat_purchases(sales_df, date(2025, 5, 1)), [(1, 1, False, 0.5)]
    )
