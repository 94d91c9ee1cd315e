"""Anomaly detection for daily sales volumes and sale amounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidestar.operators.days import daily_counts
from tidestar.operators.lookup import join_lookup_tables
from tidestar.operators.ordered import GroupSum, RunningSum, add_window_measures
from tidestar.tables.scratch import materialize

_BASELINE_WEEKS = 8


def detect_daily_volume_anomalies(sales_df: DataFrame) -> DataFrame:
    """Compare each day's staged sales count with the median for that weekday in preceding weeks.

    More than twice that ``baseline`` suggests a duplicate load, and less than half a missed one.
    """
    baseline_window = (
        Window.partitionBy(F.weekday("sale_date"))
        .orderBy("sale_date")
        .rowsBetween(-_BASELINE_WEEKS, -1)
    )
    prior_counts = F.col("earlier")
    mid = _BASELINE_WEEKS // 2
    median = F.when(
        F.size(prior_counts) == _BASELINE_WEEKS,
        (prior_counts[mid - 1] + prior_counts[mid]) / 2,
    )
    n_sales = F.col("n_sales")
    baseline = F.col("baseline")
    status = (
        F.when(baseline.isNull(), "no_baseline")
        .when(n_sales > 2 * baseline, "high")
        .when(n_sales < baseline / 2, "low")
        .otherwise("normal")
    )
    return (
        daily_counts(sales_df, "sale_date", "n_sales")
        .withColumn(
            "earlier", F.sort_array(F.collect_list(n_sales).over(baseline_window))
        )
        .withColumn("baseline", median)
        .select("sale_date", "n_sales", "baseline", status.alias("status"))
    )


def detect_amount_outliers(
    sales_df: DataFrame, *, min_sales: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return the staged sales more than ``iqr_multiplier`` IQRs outside their product's quartiles.

    Only positive amounts are considered, and only products with at least ``min_sales`` of them.
    """
    amount = F.col("sale_amount")
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    eligible_df = sales_df.filter(F.col("product_id").isNotNull() & (amount > 0))
    quartiles_df = materialize(_exact_quartiles(eligible_df, min_sales))
    margin = iqr_multiplier * (q3 - q1)
    return (
        join_lookup_tables(
            eligible_df, {"product_id": quartiles_df}, spread_by="sale_id"
        )
        .filter((amount > q3 + margin) | (amount < q1 - margin))
        .select("sale_id", "product_id", amount, q1, q3)
    )


def _exact_quartiles(sales_df: DataFrame, min_sales: int) -> DataFrame:
    """Compute each product's lower and upper amount quartiles using the nearest-rank method.

    Unlike ``percentile``, this never collects all amounts of a high-volume product in one task.
    """
    counts_df = sales_df.groupBy("product_id", "sale_amount").count()
    cumulative_df = add_window_measures(
        counts_df,
        keys=["product_id"],
        order=["sale_amount"],
        reached=RunningSum(F.col("count")),
        n_sales=GroupSum(F.col("count")),
    )

    def compute_quartile(quartile: int) -> Column:
        reaches_quartile = 4 * F.col("reached") >= quartile * F.col("n_sales")
        return F.min(F.when(reaches_quartile, F.col("sale_amount")))

    return (
        cumulative_df.filter(F.col("n_sales") >= min_sales)
        .groupBy("product_id")
        .agg(
            compute_quartile(1).alias("lower_quartile"),
            compute_quartile(3).alias("upper_quartile"),
        )
    )
