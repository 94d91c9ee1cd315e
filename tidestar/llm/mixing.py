"""Mix sources to target weights using Poisson resampling.

A source whose target size exceeds its size in the corpus is upsampled at a rate above one. Each
document is repeated a Poisson-distributed number of times, with its source's rate as the mean.
Sampling is based on a hash of the document, so it is deterministic across reruns and task retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidestar.functions.names import unique_column_name
from tidestar.llm.columns import text_or_empty
from tidestar.operators.lookup import join_lookup_tables
from tidestar.tables.scratch import write_copy

COPIES_PER_TASK = 256
"""Documents with a higher expected copy count are replicated across multiple tasks."""


def named_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Column:
    """Return target weights by source name, defaulting to ``others`` for each unlisted source."""
    cases = F.when(F.lit(False), 0.0)
    for source, weight in weights.items():
        cases = cases.when(F.col("source").eqNullSafe(source), float(weight))
    return cases.otherwise(float(others))


def tempered_weights(exponent: float) -> Column:
    """Return temperature-scaled weights: exponent 1 is proportional to size, and 0 is uniform."""
    return F.pow("size", exponent)


def repetition_rates(
    docs: DataFrame, weight: Column, *, epochs: float = 1.0, size: Column | None = None
) -> DataFrame:
    """Compute the ``size``, ``target_share`` and required sampling ``rate`` of each ``source``.

    ``weight`` is an expression over ``source`` and ``size``, and need not sum to one. ``size``
    measures a document, by default in UTF-8 bytes. The expected mixture size is ``epochs`` times
    the corpus size. A null source is treated like any other. A source of size zero has nothing to
    contribute, so its share and rate are zero.
    """
    size = F.octet_length(text_or_empty()) if size is None else size
    source_sizes = docs.groupBy("source").agg(
        F.coalesce(F.sum(size), F.lit(0)).alias("size")
    )
    effective_weight = F.coalesce(
        F.when(F.col("size") > 0, weight.cast("double")), F.lit(0.0)
    )
    sources = write_copy(
        source_sizes.withColumn("weight", effective_weight),
        size=F.sum("size"),
        weight=F.sum("weight"),
        invalid=F.count_if(~F.col("weight").between(0.0, 1e300)),
    )
    if sources.metrics["invalid"] or not epochs >= 0:
        raise ValueError("weights and epochs must be finite and not negative")

    share = F.col("weight") / (sources.metrics["weight"] or 1.0)
    target_size = share * epochs * float(sources.metrics["size"] or 0)
    rate = F.coalesce(F.try_divide(target_size, F.col("size")), F.lit(0.0))
    return sources.rows.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def replicate(docs: DataFrame, rates: DataFrame, *, seed: int = 0) -> DataFrame:
    """Resample and shuffle the documents, adding ``copy`` and ``shuffle_key`` columns.

    ``rates`` has one ``rate`` per ``source``; sources without a rate are dropped. Rows are
    repartitioned and sorted within partitions by their random ``shuffle_key``. Ordering by that
    key gives the same order regardless of partitioning.

    The copy count depends on id, source and text, any of which may be null, so duplicate rows get
    the same count and are each replicated. Texts of any length, including empty ones, are copied
    unchanged. Empty input produces empty output. Existing ``copy`` and ``shuffle_key`` columns are
    overwritten.
    """
    temp_cols = [
        unique_column_name(docs, name)
        for name in ("_key", "_draw", "_rate", "_count", "_first")
    ]
    key_col, hash_col, rate_col, count_col, start_col = temp_cols
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "source", "text")
    keyed_docs = docs.withColumns({key_col: F.struct("source"), hash_col: row_hash})
    rate_lookup = rates.select(
        F.struct("source").alias(key_col), F.col("rate").alias(rate_col)
    )
    uniform = F.shiftrightunsigned(hash_col, 11) / float(1 << 53)
    with_rates = join_lookup_tables(
        keyed_docs, {key_col: rate_lookup}, spread_by=hash_col
    ).filter(F.col(rate_col) > 0)
    with_counts = with_rates.withColumn(
        count_col, poisson_quantile(uniform, F.col(rate_col))
    )

    batches = with_counts.withColumn(
        start_col, F.explode(_range_or_null(F.col(count_col), COPIES_PER_TASK))
    )
    if not rates.filter(F.col("rate") > COPIES_PER_TASK).isEmpty():
        is_high_rate = F.col(rate_col) > COPIES_PER_TASK
        batches = batches.filter(~is_high_rate).union(
            batches.filter(is_high_rate).repartition(hash_col, start_col)
        )

    last_copy = F.least(F.col(count_col), F.col(start_col) + COPIES_PER_TASK) - 1
    copies = batches.withColumn("copy", F.explode(F.sequence(start_col, last_copy)))
    mixture = copies.withColumn("shuffle_key", F.xxhash64(hash_col, "copy")).drop(
        *temp_cols
    )
    return mixture.repartition("shuffle_key").sortWithinPartitions("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    The PMF is computed in log space because ``exp(-mean)`` underflows for means above 745. The sum
    stops ten standard deviations above the mean, where the tail mass is below double precision.
    """

    def build_state(log_mass: Column, previous_cdf: Column, count: Column) -> Column:
        cdf = previous_cdf + F.exp(log_mass)
        return F.struct(
            log_mass.alias("log_mass"), cdf.alias("total"), count.alias("count")
        )

    def accumulate(acc: Column, count: Column) -> Column:
        next_state = build_state(
            acc["log_mass"] + F.log(mean / count), acc["total"], count
        )
        return F.when(acc["total"] > probability, acc).otherwise(next_state)

    counts = F.sequence(F.lit(1).cast("long"), F.ceil(mean + 10 * F.sqrt(mean) + 12))
    return F.aggregate(
        counts, build_state(-mean, F.lit(0.0), F.lit(0).cast("long")), accumulate
    )["count"]


def _range_or_null(stop: Column, step: int) -> Column:
    """Return ``range(0, stop, step)`` as an array, or null if the range is empty."""
    return F.when(
        stop > 0, F.sequence(F.lit(0).cast("long"), stop - 1, F.lit(step).cast("long"))
    )
