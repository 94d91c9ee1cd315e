"""Daily sales count forecasts by region.

The model is ``level * weekday factor * region share``. Factors are pooled over all regions, since
small regions have too few sales to estimate their own weekly seasonality.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidestar.operators.days import date_sequence, explode_dates
from tidestar.tables.scratch import materialize

_BASELINE_DAYS = 56

# Exponential decay half-lives. The level drifts, while weekday and region patterns are stable.
_LEVEL_HALF_LIFE_DAYS = 28
_PATTERN_HALF_LIFE_DAYS = 365


def forecast_region_sales(
    sales: DataFrame, regions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Forecast daily sales per region from ``start_date`` to ``end_date``, inclusive.

    The model is fitted only on days before ``start_date``. For comparison, the result includes the
    actual count and a baseline: the region's daily mean over the 8 weeks before ``start_date``.
    """
    region_ids = regions.select("region_id")
    daily_counts = materialize(
        sales.groupBy("region_id", "sale_date")
        .agg(F.count("*").alias("n_sales"))
        .join(region_ids, "region_id", "left_semi")
    )
    age_days = F.datediff(F.lit(start_date), "sale_date")
    history = daily_counts.filter(age_days > 0)

    recent_sales = F.sum(F.when(age_days <= _BASELINE_DAYS, F.col("n_sales")))
    weighted_volume = F.sum(
        _decay_weight(age_days, _PATTERN_HALF_LIFE_DAYS) * F.col("n_sales")
    )
    region_stats = history.groupBy("region_id").agg(
        (recent_sales / _BASELINE_DAYS).alias("baseline"),
        weighted_volume.alias("volume"),
    )
    region_share = F.try_divide("volume", history.agg(weighted_volume).scalar())

    return (
        explode_dates(
            region_ids, date_sequence(F.lit(start_date), F.lit(end_date)), "sale_date"
        )
        .withColumn("weekday", F.weekday("sale_date"))
        .join(daily_counts, ["region_id", "sale_date"], "left")
        .join(region_stats, "region_id", "left")
        .join(_estimate_weekday_totals(history, start_date), "weekday", "left")
        .select(
            "region_id",
            "sale_date",
            F.coalesce("n_sales", F.lit(0)).alias("actual_sales"),
            F.coalesce("baseline", F.lit(0.0)).alias("baseline_sales"),
            F.coalesce(F.col("expected") * region_share, F.lit(0.0)).alias(
                "forecast_sales"
            ),
        )
    )


def _estimate_weekday_totals(history: DataFrame, start_date: date) -> DataFrame:
    """Estimate the ``expected`` sales count across all regions for each ``weekday``."""
    daily_totals = _daily_totals_without_outliers(history, start_date)
    age_days = F.datediff(F.lit(start_date), "sale_date")
    pattern_weight = _decay_weight(age_days, _PATTERN_HALF_LIFE_DAYS)
    level_weight = _decay_weight(age_days, _LEVEL_HALF_LIFE_DAYS)
    weekday_stats = daily_totals.groupBy(F.weekday("sale_date").alias("weekday")).agg(
        F.try_divide(
            F.sum(pattern_weight * F.col("n_sales")), F.sum(pattern_weight)
        ).alias("factor"),
        F.sum(level_weight * F.col("n_sales")).alias("recent_sales"),
        F.sum(level_weight).alias("recent_days"),
    )
    global_window = Window.partitionBy()
    level = F.try_divide(
        F.sum("recent_sales").over(global_window),
        F.sum(F.col("recent_days") * F.col("factor")).over(global_window),
    )
    return weekday_stats.select("weekday", (level * F.col("factor")).alias("expected"))


def _daily_totals_without_outliers(history: DataFrame, start_date: date) -> DataFrame:
    """Return daily sales counts, filling missing days with zero and dropping outliers.

    An outlier, such as a demand spike or a closure, deviates from the rolling median for its
    weekday by more than 50% and by more than Poisson noise would explain.
    """
    history_end = F.lit(start_date - timedelta(days=1))
    date_spine = history.agg(
        date_sequence(F.min("sale_date"), history_end).alias("days")
    ).select(F.explode("days").alias("sale_date"), F.lit(0).alias("n_sales"))
    weekday_window = (
        Window.partitionBy(F.weekday("sale_date"))
        .orderBy("sale_date")
        .rowsBetween(-4, 4)
    )
    median = F.col("nearby")[(F.size("nearby") / 2).cast("int")]
    return (
        history.select(date_spine.columns)
        .unionByName(date_spine)
        .groupBy("sale_date")
        .agg(F.sum("n_sales").alias("n_sales"))
        .withColumn(
            "nearby", F.sort_array(F.collect_list("n_sales").over(weekday_window))
        )
        .filter(
            F.abs(F.col("n_sales") - median)
            <= F.greatest(median / 2, 4 * F.sqrt(median + 1))
        )
    )


def _decay_weight(age_days: Column, half_life_days: int) -> Column:
    return F.pow(0.5, age_days / half_life_days)
