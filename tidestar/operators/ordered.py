"""Running totals and lag/lead values over groups of any size, including a whole table.

A window sends each group to one task. Here the rows are range-partitioned by the group keys and
sort order into ranges of similar size, so a large group spans many ranges. Windows run within a
range, and a group's carryover from other ranges comes from a summary of at most two rows per range.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidestar.functions.nulls import all_not_null
from tidestar.tables.scratch import write_copy


@dataclass(frozen=True)
class RunningSum:
    """The sum of a non-null value over the group's rows up to and including the current row."""

    value: Column

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        return F.sum(summary).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def result(self, carryover: Column, rows: WindowSpec) -> Column:
        running_sum = F.sum(self.value).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_sum + F.coalesce(carryover, F.lit(0))


@dataclass(frozen=True)
class GroupSum:
    """The sum of a non-null value over all of the group's rows."""

    value: Column

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(summary).over(unbounded_window)

    def result(self, carryover: Column, rows: WindowSpec) -> Column:
        return F.coalesce(carryover, self.carry(self.value, rows))


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null value in the group's preceding rows."""

    value: Column

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(summary, ignorenulls=True).over(preceding_window)

    def result(self, carryover: Column, rows: WindowSpec) -> Column:
        return F.coalesce(self.carry(self.value, rows), carryover)


@dataclass(frozen=True)
class NextValue:
    """The value of a non-null column in the group's next row, like ``lead``."""

    value: Column

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        return F.lead(summary).over(window)

    def result(self, carryover: Column, rows: WindowSpec) -> Column:
        return F.coalesce(self.carry(self.value, rows), carryover)


Measure = RunningSum | GroupSum | PreviousValue | NextValue


def add_window_measures(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add a column per measure, computed in ascending ``order`` within each group of ``keys``.

    Without keys, the whole table is one group. Nulls sort first and form a group of their own. The
    order should be unique within a group, since tied rows stay in one range.
    """
    # Range bounds are sampled, so materialize the partitioning before anything depends on it.
    partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    staged = write_copy(partitioned_df, first=F.min("_range"), last=F.max("_range"))
    ranged_df = staged.rows

    if staged.metrics["first"] == staged.metrics["last"]:
        carryovers = {name: F.lit(None) for name in measures}
    else:
        ranged_df = ranged_df.withColumn(
            "_group", F.struct(*keys) if keys else F.lit(0)
        )
        carryovers_df = F.broadcast(
            _compute_range_carryovers(ranged_df, order, measures)
        )
        ranged_df = ranged_df.join(carryovers_df, ["_group", "_range"], "left")
        carryovers = {name: F.col("_carried")[name] for name in measures}

    window = Window.partitionBy(*keys, "_range").orderBy(*order)
    measure_cols = [
        measure.result(carryovers[name], window).alias(name)
        for name, measure in measures.items()
    ]
    return ranged_df.select(*rows.columns, *measure_cols)


def join_as_of(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_col: str,
    *,
    event_id: str,
    into: str
) -> DataFrame:
    """Join each event to its key's latest version at or before its time, as the struct ``into``.

    Events and versions are unioned into one timeline and the last version is forward-filled, so no
    event is ever joined to all versions of its key. Versions must be unique by key and time.
    """
    valid_versions_df = versions_df.filter(all_not_null(key, time_col))
    timeline_df = events_df.withColumn("_is_event", F.lit(True)).unionByName(
        valid_versions_df.select(
            key,
            time_col,
            F.lit(False).alias("_is_event"),
            F.struct("*").alias("_version"),
        ),
        allowMissingColumns=True,
    )
    order = [time_col, "_is_event", event_id]
    filled_df = add_window_measures(
        timeline_df, [key], order, **{into: PreviousValue(F.col("_version"))}
    )
    return filled_df.filter("_is_event").select(*events_df.columns, into)


def _compute_range_carryovers(
    ranged_df: DataFrame, order: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute the carryover from other ranges for the first and last group of each range.

    No other group can cross a range boundary, so both broadcasts are bounded by the number of
    shuffle partitions.
    """
    bounds_df = ranged_df.groupBy("_range").agg(
        F.array(F.min("_group"), F.max("_group")).alias("_ends")
    )
    sort_key = F.struct(*order)
    summaries_df = (
        ranged_df.join(F.broadcast(bounds_df), "_range")
        .filter(F.array_contains("_ends", F.col("_group")))
        .groupBy("_group", "_range")
        .agg(
            *(
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    window = Window.partitionBy("_group").orderBy("_range")
    carryovers = [
        measure.carry(F.col(name), window).alias(name)
        for name, measure in measures.items()
    ]
    return summaries_df.select(
        "_group", "_range", F.struct(*carryovers).alias("_carried")
    )
