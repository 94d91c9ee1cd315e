"""Deduplication to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidestar.functions.names import quoted


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    count_as: str | None = None
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key; nulls sort lowest.

    Uses an aggregate rather than a window, so each task reduces its share of a hot key to one row
    before the shuffle. ``count_as`` adds a column with the number of input rows for the key.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*map(quoted, order))).alias(
        "_newest"
    )
    latest_df = df.groupBy(*map(quoted, keys)).agg(latest, F.count("*").alias("_count"))
    output_cols = [
        F.col(quoted(name)) if name in keys else F.col("_newest")[name].alias(name)
        for name in df.columns
    ]
    return latest_df.select(
        *output_cols, *([F.col("_count").alias(count_as)] if count_as else [])
    )
