"""Revenue reports by month, region and product. Refunds are included; null amounts are ignored."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidestar.functions.money import TOTAL_TYPE, coalesce_to_zero, total
from tidestar.functions.nulls import all_not_null
from tidestar.operators.days import get_date_range, explode_dates
from tidestar.operators.diff import join_snapshots
from tidestar.operators.lookup import join_lookup_tables
from tidestar.operators.ordered import GroupSum, RunningSum, add_window_measures
from tidestar.star import PRODUCT, REGION

_CUBE_DIMENSIONS = ("sale_month", "region_id", "product_id")


def sale_month(date_col: Column | str = "sale_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month").alias("sale_month")


def revenue_cube(
    sales: DataFrame, products: DataFrame, regions: DataFrame
) -> DataFrame:
    """Build a cube of sales, revenue and exact distinct customers by month, region and product.

    ``rolled_up`` is the grouping ID bitmask of rolled-up dimensions: 4 for month, 2 for region and
    1 for product. It distinguishes subtotal rows from rows whose dimension value is actually null.
    """
    # The cube expands each row eight times, so pre-aggregate to the finest grain it needs.
    pre_aggregated_df = sales.groupBy(
        sale_month(), "region_id", "product_id", "customer_id"
    ).agg(F.count("*").alias("n_sales"), F.sum("sale_amount").alias("revenue"))
    # A cube over empty input has no grand total, so always add a placeholder row with zero sales.
    placeholder_df = sales.sparkSession.range(1, numPartitions=1).toDF("n_sales")
    cube_input_df = pre_aggregated_df.unionByName(
        placeholder_df, allowMissingColumns=True
    )
    cube_df = cube_input_df.cube(*_CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("n_sales").alias("n_sales"),
        total("revenue").alias("revenue"),
        F.count_distinct("customer_id").alias("n_customers"),
    )
    is_grand_total = F.col("rolled_up") == 2 ** len(_CUBE_DIMENSIONS) - 1
    return _add_dimension_names(
        cube_df.filter(is_grand_total | (F.col("n_sales") > 0)), products, regions
    ).select(
        "rolled_up",
        *_CUBE_DIMENSIONS,
        "region_name",
        "product_name",
        "n_sales",
        "revenue",
        "n_customers",
    )


def top_products_by_region(
    sales: DataFrame, products: DataFrame, regions: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by revenue per region and month, breaking ties by lowest ID.

    Spark also applies the rank limit before the shuffle, so no single task receives all of a
    region's products.
    """
    rank_window = Window.partitionBy("region_id", "sale_month").orderBy(
        F.desc("revenue"), "product_id"
    )
    top_products = (
        sales.filter(
            all_not_null("region_id", "product_id", "sale_date", "sale_amount")
        )
        .groupBy("region_id", sale_month(), "product_id")
        .agg(F.count("*").alias("n_sales"), total("sale_amount").alias("revenue"))
        .withColumn("product_rank", F.row_number().over(rank_window))
        .filter(F.col("product_rank") <= top_n)
    )
    key_columns = ("region_id", "sale_month", "product_rank", "product_id")
    return _add_dimension_names(top_products, products, regions).select(
        *key_columns, "region_name", "product_name", "n_sales", "revenue"
    )


def revenue_trend(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue per region, with trailing 7-day and year-to-date totals.

    ``revenue_year_before`` uses a 364-day lag so that it falls on the same weekday.
    """
    daily_revenue = sales.groupBy("region_id", "sale_date").agg(
        F.sum("sale_amount").alias("revenue")
    )
    date_range = get_date_range(sales, "sale_date").scalar()
    gap_filled_df = (
        explode_dates(regions.select("region_id"), date_range, "sale_date")
        .join(daily_revenue, ["region_id", "sale_date"], "left")
        .withColumn("revenue", coalesce_to_zero("revenue"))
    )
    region_window = Window.partitionBy("region_id").orderBy("sale_date")
    ytd_window = Window.partitionBy("region_id", F.year("sale_date")).orderBy(
        "sale_date"
    )
    return gap_filled_df.withColumns(
        {
            "revenue_7_days": F.sum("revenue")
            .over(region_window.rowsBetween(-6, 0))
            .cast(TOTAL_TYPE),
            "revenue_year_to_date": F.sum("revenue").over(ytd_window).cast(TOTAL_TYPE),
            "revenue_year_before": F.lag("revenue", 364).over(region_window),
        }
    )


def product_abc_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all products by revenue and assign ABC classes.

    A product is class A if higher-ranked products account for less than 80% of total revenue, B if
    less than 95%, and C otherwise. Products without positive revenue get ``none`` and a null rank.
    """
    product_revenue = sales.groupBy("product_id").agg(
        F.sum("sale_amount").alias("revenue")
    )
    revenue = F.col("revenue")
    all_products = (
        products.select("product_id")
        .join(product_revenue, "product_id", "left")
        .withColumn("revenue", coalesce_to_zero(revenue))
    )
    ranked_df = add_window_measures(
        all_products.withColumn("descending", -revenue),
        keys=[],
        order=["descending", "product_id"],
        place=RunningSum(F.lit(1)),
        so_far=RunningSum(revenue),
        overall=GroupSum(F.greatest(revenue, F.lit(0))),
    )
    preceding_revenue_x100 = 100 * (F.col("so_far").cast(TOTAL_TYPE) - revenue)
    total_revenue = F.col("overall").cast(TOTAL_TYPE)
    abc_class = (
        F.when(revenue <= 0, "none")
        .when(preceding_revenue_x100 < 80 * total_revenue, "A")
        .when(preceding_revenue_x100 < 95 * total_revenue, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "product_id",
        revenue,
        F.when(revenue > 0, F.col("place")).alias("product_rank"),
        F.when(revenue > 0, F.col("so_far").cast(TOTAL_TYPE)).alias(
            "cumulative_revenue"
        ),
        abc_class.alias("abc_class"),
    )


def revenue_restatement(old_sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Reconcile monthly revenue between two extracts, broken down by change type.

    ``new_revenue = old_revenue + added - removed + moved_in - moved_out + repriced``.
    """
    old, new = F.col("old"), F.col("new")
    in_both = old.isNotNull() & new.isNotNull()
    same_month = sale_month(old["sale_date"]).eqNullSafe(sale_month(new["sale_date"]))

    def build_entry(
        sale: Column, unmatched_kind: str, moved_kind: str, same_month_kind: str
    ) -> Column:
        kind = (
            F.when(~in_both, unmatched_kind)
            .when(same_month, same_month_kind)
            .otherwise(moved_kind)
            .alias("kind")
        )
        entry = F.struct(
            sale_month(sale["sale_date"]), kind, sale["sale_amount"].alias("amount")
        )
        return F.when(sale.isNotNull(), entry)

    def sum_amounts(*kinds: str) -> Column:
        return total(F.when(F.col("kind").isin(*kinds), F.col("amount")))

    entries = F.array(
        build_entry(old, "removed", "moved_out", "kept_old"),
        build_entry(new, "added", "moved_in", "kept_new"),
    )
    return (
        join_snapshots(old_sales, new_sales, "sale_id", ["sale_date", "sale_amount"])
        .select(F.inline(entries))
        .filter(F.col("kind").isNotNull())
        .groupBy("sale_month")
        .agg(
            sum_amounts("removed", "moved_out", "kept_old").alias("old_revenue"),
            *(
                sum_amounts(kind).alias(kind)
                for kind in ("added", "removed", "moved_in", "moved_out")
            ),
            (sum_amounts("kept_new") - sum_amounts("kept_old"))
            .cast(TOTAL_TYPE)
            .alias("repriced"),
            sum_amounts("added", "moved_in", "kept_new").alias("new_revenue"),
        )
    )


def _add_dimension_names(
    totals: DataFrame, products: DataFrame, regions: DataFrame
) -> DataFrame:
    """Join product and region names onto aggregated totals.

    After aggregation each product has few rows, but the region join key may still be skewed.
    """
    with_product_names = totals.join(
        products.select(PRODUCT.id, PRODUCT.label), PRODUCT.id, "left"
    )
    return join_lookup_tables(
        with_product_names,
        {REGION.id: regions.select(REGION.id, REGION.label)},
        spread_by=PRODUCT.id,
    )
