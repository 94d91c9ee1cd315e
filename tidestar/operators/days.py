"""Gap-free date spines. Their size is bounded by the date range, not by the data volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_date_range(df: DataFrame, date_column: str) -> DataFrame:
    """Return one row with a ``days`` array spanning the earliest to the latest date."""
    return df.agg(
        F.min(date_column).alias("first"), F.max(date_column).alias("last")
    ).select(date_sequence(F.col("first"), F.col("last")).alias("days"))


def date_sequence(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive, or null if the range is empty."""
    # Use epoch days, because a sequence of dates depends on the session time zone.
    epoch_days = F.sequence(F.unix_date(start), F.unix_date(end))
    return F.when(start <= end, F.transform(epoch_days, F.date_from_unix_date))


def explode_dates(df: DataFrame, dates: Column, date_column: str) -> DataFrame:
    """Repeat each row once per date in the ``dates`` array, which may be a subquery."""
    return df.withColumn(date_column, dates).withColumn(
        date_column, F.explode(date_column)
    )


def daily_counts(df: DataFrame, date_column: str, count_column: str) -> DataFrame:
    """Count rows per day from the earliest to the latest date, filling missing days with 0."""
    counts_df = (
        df.filter(F.col(date_column).isNotNull())
        .groupBy(date_column)
        .agg(F.count("*").alias(count_column))
    )
    # Derive the date range from the counts so that both sides of the join share one input scan.
    date_range = get_date_range(counts_df.filter(F.col(count_column) > 0), date_column)
    return (
        date_range.select(F.explode("days").alias(date_column))
        .join(counts_df, date_column, "left")
        .fillna({count_column: 0})
    )
