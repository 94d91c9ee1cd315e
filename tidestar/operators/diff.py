"""Row-level comparison of two table snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots into one row per primary key, with structs ``old`` and ``new``.

    Each struct holds the given columns and is null if the key is missing from that snapshot.
    """
    before = old_df.select(key, F.struct(*columns).alias("old"))
    after = new_df.select(key, F.struct(*columns).alias("new"))
    return before.join(after, key, "full")


def diff_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    compare_columns: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the changed rows, using null-safe comparison.

    ``carried`` columns are included but not compared. ``change_type`` is ``insert``, ``delete`` or
    ``update``. For updates, ``changed_columns`` is a comma-separated list of the differing columns.
    """
    before, after = F.col("old"), F.col("new")
    changed_names = [
        F.when(~before[name].eqNullSafe(after[name]), name) for name in compare_columns
    ]
    in_both = before.isNotNull() & after.isNotNull()
    change_type = (
        F.when(in_both, "update").when(before.isNull(), "insert").otherwise("delete")
    )
    return (
        join_snapshots(old_df, new_df, key, [*compare_columns, *carried])
        .filter(~in_both | F.coalesce(*changed_names).isNotNull())
        .withColumn("change_type", change_type)
        .withColumn(
            "changed_columns", F.when(in_both, F.concat_ws(",", *changed_names))
        )
    )


def flag_matching_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``lookup_df``."""
    flags_df = lookup_df.select(key).distinct().withColumn(flag_column, F.lit(True))
    return (
        df.join(flags_df, key, "left")
        .select(*df.columns, flag_column)
        .fillna({flag_column: False})
    )
