"""Fixed-size sketches that approximate counts and key sets."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tidestar.functions.names import quoted
from tidestar.functions.nulls import all_not_null
from tidestar.tables import Table

# With this many counters, a frequent-items count is off by less than 0.03% of the rows.
_MAX_ITEMS_TRACKED = 10_000

# 2^14 registers give distinct counts a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14

# A quantile sketch of this size has a rank error of about one row in 10,000.
_QUANTILE_SKETCH_SIZE = 32_768

_TASKS_PER_GROUP = 512

# A Bloom filter block has four 64-bit words for 16 keys, for a false positive rate of about 0.4%.
_BLOOM_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_KEYS_PER_BLOCK = 16
_BLOCKS_PER_FILE = 50_000


def group_by_adjacent_tasks(df: DataFrame) -> GroupedData:
    """Group the rows of adjacent tasks, to merge a whole table's sketches in two stages.

    A global aggregate would send every task's sketch to a single final task.
    """
    return df.groupBy(F.floor(F.spark_partition_id() / _TASKS_PER_GROUP))


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_PRECISION
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the non-null values estimated to occur in at least ``min_share`` of rows, in one pass.

    The columns must have the same type. Returns ``column_name``, ``key_value``, ``rows_estimate``
    and the exact ``total_rows``.
    """
    n_candidates = math.ceil(1 / min_share) + 1
    n_counters = max(_MAX_ITEMS_TRACKED, n_candidates)

    def build_sketch(name: str) -> Column:
        return F.expr(f"approx_top_k_accumulate({quoted(name)}, {n_counters})").alias(
            name
        )

    def estimate_top_k(name: str) -> Column:
        merged_sketch = f"approx_top_k_combine({quoted(name)}, {n_counters})"
        top_k = F.expr(f"approx_top_k_estimate({merged_sketch}, {n_candidates})")
        return F.struct(F.lit(name).alias("column_name"), top_k.alias("top"))

    return (
        group_by_adjacent_tasks(df)
        .agg(F.count("*").alias("_rows"), *map(build_sketch, columns))
        # Group by a constant so that empty input, which has no sketch to read, produces no row.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("_rows").alias("total_rows"),
            F.array(*map(estimate_top_k, columns)).alias("tops"),
        )
        .select("total_rows", F.inline("tops"))
        .select(
            "column_name",
            F.inline("top").alias("key_value", "rows_estimate"),
            "total_rows",
        )
        .filter(F.col("key_value").isNotNull())
        .filter(F.col("rows_estimate") >= F.col("total_rows") * min_share)
    )


def estimate_quantiles(
    df: DataFrame, value: Column, permilles: Sequence[int]
) -> DataFrame:
    """Return an observed ``value`` near the rank of each ``permille``, and the exact ``n_values``.

    The values must be non-null integers. Empty input produces no rows.
    """
    ranks = F.lit([permille / 1000 for permille in permilles])
    sketch = F.kll_sketch_agg_bigint(value, _QUANTILE_SKETCH_SIZE)
    merged_sketch = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(merged_sketch, ranks)
    quantile_map = F.map_from_arrays(F.lit(list(permilles)), quantiles)
    return (
        group_by_adjacent_tasks(df)
        .agg(F.count("*").alias("n_values"), sketch.alias("sketch"))
        .groupBy(F.lit("all"))
        .agg(F.sum("n_values").alias("n_values"), quantile_map.alias("found"))
        .select(F.explode("found").alias("permille", "value"), "n_values")
    )


class KeyBloomFilter:
    """A blocked Bloom filter of a table's keys, using about three bytes per key.

    The filter for a very large table doesn't fit on one machine, so it is stored as a table with
    one row per block. A key sets one bit in each word of one block, and a lookup is an equi-join.
    """

    def __init__(self, table: Table, key: str):
        self._table = table
        self._key = key

    def build(self, df: DataFrame) -> None:
        """Build and store the filter from the DataFrame's keys, replacing any existing filter."""
        keys_df = df.select(self._key).filter(all_not_null(self._key))
        n_blocks = keys_df.count() // _KEYS_PER_BLOCK + 1
        word_cols = [
            F.bit_or(self._bit(word)).alias(word) for word in _BLOOM_WORD_COLUMNS
        ]
        blocks_df = keys_df.groupBy(self._block(n_blocks).alias("block")).agg(
            *word_cols
        )
        # Avoid splitting a small filter into files whose footers would be larger than the data.
        coalesced_df = blocks_df.coalesce(n_blocks // _BLOCKS_PER_FILE + 1)
        self._table.replace(coalesced_df, notes={"blocks": n_blocks})

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``maybe_stored``, which is true for every key in the table and rare false positives."""
        version = self._table.current()
        join_condition = self._block(version.notes["blocks"]) == F.col("block")
        all_bits_set = F.least(
            *(
                F.col(word).bitwiseAND(self._bit(word)) != 0
                for word in _BLOOM_WORD_COLUMNS
            )
        )
        return df.join(self._table.read(version), join_condition, "left").select(
            *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias("maybe_stored")
        )

    def _hash(self, salt: str) -> Column:
        # Hash the key as a string so that an int in the delta matches the same bigint in the table.
        return F.xxhash64(F.lit(salt), F.col(self._key).cast("string"))

    def _block(self, n_blocks: int) -> Column:
        return F.pmod(self._hash("block"), F.lit(n_blocks))

    def _bit(self, word: str) -> Column:
        position = F.shiftright(
            self._hash("bits"), 6 * _BLOOM_WORD_COLUMNS.index(word)
        ).bitwiseAND(63)
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), position.cast("int")
        )
