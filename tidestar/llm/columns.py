"""DataFrame and Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidestar.functions.names import unique_column_name
from tidestar.tables.scratch import Copy

WHITESPACE_CHARS = r"\x20\x09-\x0D"
"""Word delimiters, for use inside a regex character class. ``bytes.split`` uses the same set."""

MOST_BROADCAST_IDS = 2_000_000


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` so the optimizer cannot inline it into downstream filters and lambdas."""
    return F.explode(F.array(value))


def map_batches(rows: DataFrame, func: Callable, schema: StructType) -> DataFrame:
    """Apply ``mapInArrow``, temporarily aliasing column names it would reject (dots, backticks)."""
    unsafe_names = [name for name in rows.columns if not name.isidentifier()]
    aliases = {
        name: unique_column_name(rows, f"_column{i}")
        for i, name in enumerate(unsafe_names)
    }
    renamed = rows.toDF(*(aliases.get(name, name) for name in rows.columns))
    fields = [
        StructField(aliases.get(field.name, field.name), field.dataType)
        for field in schema
    ]
    return renamed.mapInArrow(func, StructType(fields)).toDF(*schema.names)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def filter_by_doc_ids(docs: DataFrame, ids: Copy, how: str) -> DataFrame:
    """Semi- or anti-join on ``doc_id``. Small id sets are broadcast to avoid shuffling the text."""
    join_key = unique_column_name(docs, "_listed")
    ids_df = ids.rows.select(F.col("doc_id").alias(join_key))
    if ids.row_count <= MOST_BROADCAST_IDS:
        ids_df = F.broadcast(ids_df)
    return docs.join(ids_df, F.col("doc_id") == F.col(join_key), how)


def row_key(*extra_cols: Column) -> list[Column]:
    """Return a composite key (``doc_id``, ``text_hash``) that tolerates duplicate or null ids."""
    text_hash = F.xxhash64("text", *extra_cols).alias("text_hash")
    return [F.col("doc_id").cast("long").alias("doc_id"), text_hash]


def attach_findings(
    docs: DataFrame,
    findings: DataFrame,
    finding: Column,
    name: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add column ``name``: a sorted array of each row's distinct findings, joined on ``row_key``."""
    key = unique_column_name(docs, "_row_key")
    aggregated = findings.groupBy("doc_id", "text_hash").agg(
        F.collect_set(finding).alias(name)
    )
    aggregated = aggregated.select(F.struct("doc_id", "text_hash").alias(key), name)
    joined = docs.withColumn(key, F.struct(*row_key(*extra_cols))).join(
        aggregated, key, "left"
    )
    return joined.drop(key).withColumn(name, F.coalesce(F.sort_array(name), F.array()))
