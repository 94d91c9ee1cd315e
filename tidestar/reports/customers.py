"""Customer reports: lifetime value, cohort retention and distinct buyers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidestar.functions.money import coalesce_to_zero, total
from tidestar.functions.nulls import all_not_null
from tidestar.operators.lookup import join_lookup_tables
from tidestar.operators.ordered import RunningSum, add_window_measures
from tidestar.operators.sketches import distinct_sketch
from tidestar.reports.revenue import sale_month
from tidestar.tables.scratch import materialize

GRAINS = ("month", "quarter", "year")


def customer_value(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return lifetime totals, main region and revenue rank per customer, with or without sales."""
    lifetime_totals = sales.groupBy("customer_id").agg(
        F.count("*").alias("n_sales"),
        F.count_distinct("product_id").alias("n_products"),
        F.sum("sale_amount").alias("revenue"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )
    region_sort_key = F.struct(-F.col("count"), "region_id")
    main_regions = (
        sales.filter(F.col("region_id").isNotNull())
        .groupBy("customer_id", "region_id")
        .count()
        .groupBy("customer_id")
        .agg(F.min_by("region_id", region_sort_key).alias("main_region_id"))
    )
    customer_metrics = materialize(
        customers.select("customer_id", "customer_name")
        .join(lifetime_totals, "customer_id", "left")
        .join(main_regions, "customer_id", "left")
        .fillna(0, ["n_sales", "n_products"])
        .withColumn("revenue", coalesce_to_zero("revenue"))
    )
    ranked_df = join_lookup_tables(
        customer_metrics,
        {"revenue": _rank_revenues(customer_metrics)},
        spread_by="customer_id",
    )
    return ranked_df.select(*customer_metrics.columns, "revenue_rank")


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    cohort_month = F.min("sale_month").over(Window.partitionBy("customer_id"))
    months_since = (
        F.months_between("sale_month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = (
        sales.filter(all_not_null("customer_id", "sale_date"))
        # Pre-aggregate by month so window partitions stay small even for high-volume customers.
        .groupBy("customer_id", sale_month())
        .agg(F.sum("sale_amount").alias("amount"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"), total("amount").alias("revenue"))
    )
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def daily_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Return the sales count and a mergeable HLL sketch of ``buyers`` per region and day."""
    return (
        sales.filter(all_not_null("customer_id", "region_id", "sale_date"))
        .groupBy("region_id", "sale_date")
        .agg(
            F.count("*").alias("n_sales"),
            distinct_sketch(F.col("customer_id")).alias("buyers"),
        )
    )


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct buyers per region by month, quarter and year."""
    period_starts = F.array(*(F.trunc("sale_date", grain) for grain in GRAINS))
    periods = F.explode(F.map_from_arrays(F.lit(list(GRAINS)), period_starts))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return (
        sketches.select("*", periods.alias("grain", "period_start"))
        .groupBy("region_id", "grain", "period_start")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.least(estimate, F.sum("n_sales")).alias("buyers_estimate"),
        )
    )


def _rank_revenues(customer_metrics: DataFrame) -> DataFrame:
    """Rank each distinct revenue as one plus the number of customers with higher revenue."""
    revenue_counts = (
        customer_metrics.groupBy("revenue")
        .count()
        .withColumn("descending", -F.col("revenue"))
    )
    cumulative_counts = add_window_measures(
        revenue_counts,
        keys=[],
        order=["descending"],
        reached=RunningSum(F.col("count")),
    )
    return cumulative_counts.select(
        "revenue", (F.col("reached") - F.col("count") + 1).alias("revenue_rank")
    )
