"""Unions of multiple tables or per-table results."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, adding each one's name in a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def row_counts(tables: Mapping[str, DataFrame], count_col: str) -> DataFrame:
    """Return one row per ``table_name``, with its row count in ``count_col``."""
    counts = {
        name: df.agg(F.count("*").alias(count_col)) for name, df in tables.items()
    }
    return union_with_labels(counts, "table_name")
