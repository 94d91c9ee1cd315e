"""Sales reporting and prediction jobs."""

import calendar
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidestar.jobs.extracts import FIRST, SECOND, SECOND_SNAPSHOT_TIME, Extracts
from tidestar.plans.staging import StagingModel
from tidestar.reports import customers, forecast, repeat_purchases, revenue, segments
from tidestar.star import CUSTOMER, PRODUCT, REGION, STG_SALES


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, revenue and customers for every combination of month, region and product."""
    return revenue.revenue_cube(
        *_stage_sales_and_dimensions(spark, data_dir, PRODUCT.staging, REGION.staging)
    )


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each region and month."""
    staged_dfs = _stage_sales_and_dimensions(
        spark, data_dir, PRODUCT.staging, REGION.staging
    )
    return revenue.top_products_by_region(*staged_dfs)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per region with trailing-week, year-to-date and prior-year figures."""
    return revenue.revenue_trend(
        *_stage_sales_and_dimensions(spark, data_dir, REGION.staging)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every product an ABC class based on cumulative revenue."""
    return revenue.product_abc_classes(
        *_stage_sales_and_dimensions(spark, data_dir, PRODUCT.staging)
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in monthly revenue between the first and second snapshots."""
    extracts = Extracts(spark, data_dir)
    previous_sales, current_sales = (
        extracts.staged(STG_SALES, snapshot_id) for snapshot_id in (FIRST, SECOND)
    )
    return revenue.revenue_restatement(previous_sales, current_sales)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime totals, primary region and revenue rank."""
    return customers.customer_value(
        *_stage_sales_and_dimensions(spark, data_dir, CUSTOMER.staging)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(Extracts(spark, data_dir).staged(STG_SALES))


def forecast_region_sales(
    spark: SparkSession, data_dir: str, start_date: date = date(2025, 7, 1)
) -> DataFrame:
    """Forecast daily sales per region from ``start_date`` to the end of that month."""
    end_date = start_date.replace(
        day=calendar.monthrange(start_date.year, start_date.month)[1]
    )
    return forecast.forecast_region_sales(
        *_stage_sales_and_dimensions(spark, data_dir, REGION.staging),
        start_date,
        end_date
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = SECOND_SNAPSHOT_TIME.date()
) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        Extracts(spark, data_dir).staged(STG_SALES), as_of
    )


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 5, 1)
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase in the three months from ``cutoff``."""
    sales = Extracts(spark, data_dir).staged(STG_SALES)
    return repeat_purchases.score_repeat_purchases(sales, cutoff)


def _stage_sales_and_dimensions(
    spark: SparkSession, data_dir: str, *dimensions: StagingModel
) -> list[DataFrame]:
    extracts = Extracts(spark, data_dir)
    return [extracts.staged(model) for model in (STG_SALES, *dimensions)]
