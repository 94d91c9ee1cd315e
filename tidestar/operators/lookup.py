"""Many-to-one joins that handle data skew by salting hot keys."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidestar.functions.names import quoted, unique_column_name
from tidestar.operators.size import is_broadcastable
from tidestar.operators.sketches import estimate_frequent_values

HOT_KEY_THRESHOLD = 0.0005
"""Fraction of rows at which a key is salted across tasks. At most 2,000 keys can reach it."""

_MAX_SALT_BUCKETS = 2048


def join_lookup_tables(
    df: DataFrame, lookups: Mapping[str, DataFrame], *, spread_by: str
) -> DataFrame:
    """Left-join each table in ``lookups``, which maps join keys to tables with one row per key.

    If either side is small, a regular join is used and Spark broadcasts where possible. For all
    other join keys, a single scan of ``df`` finds the hot values, including null. Their rows are
    salted by the ``spread_by`` column, and only the few matching lookup rows are replicated per
    salt. Struct key fields are compared null-safely. Streaming DataFrames cannot be scanned in
    advance and are not salted.
    """
    shuffle_keys = [
        key for key, lookup_df in lookups.items() if not is_broadcastable(lookup_df)
    ]
    skip_salting = not shuffle_keys or df.isStreaming or is_broadcastable(df)
    hot_hashes = {} if skip_salting else _find_hot_key_hashes(df, shuffle_keys)
    for key, lookup_df in lookups.items():
        if key in hot_hashes:
            df = _salted_join(df, lookup_df, key, hot_hashes[key], spread_by)
        else:
            df = df.join(lookup_df, key, "left")
    return df


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> dict[str, list[int]]:
    hashes_df = df.select(*(F.xxhash64(key).alias(key) for key in keys))
    hot_hashes = defaultdict(list)
    for row in estimate_frequent_values(hashes_df, keys, HOT_KEY_THRESHOLD).collect():
        hot_hashes[row.column_name].append(row.key_value)
    return hot_hashes


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_hashes: Sequence[int],
    spread_by: str,
) -> DataFrame:
    n_buckets = min(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_SALT_BUCKETS,
    )
    is_hot = F.expr(
        f"xxhash64({quoted(key)}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_hashes)})"
    )
    row_salt = F.when(is_hot, F.pmod(F.hash(spread_by), F.lit(n_buckets))).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, n_buckets - 1).otherwise(0))

    # Equal values of different types hash differently, so both sides must use the same key type.
    cast_lookup_df = lookup_df.withColumn(
        key, F.col(key).try_cast(df.schema.toNullable()[key].dataType)
    )
    salt_column = unique_column_name(df, "_salt")
    replicated_df = cast_lookup_df.withColumn(salt_column, F.explode(all_salts))
    return (
        df.withColumn(salt_column, row_salt)
        .join(replicated_df, [key, salt_column], "left")
        .drop(salt_column)
    )
