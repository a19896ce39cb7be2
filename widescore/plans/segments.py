"""Ordered window calculations over groups that are too large for one task.

A window partitioned by ``keys`` sends each group to a single task. Instead, rows are range-partitioned
into *segments*. Windows run within each segment, and offsets from earlier segments are joined from a table
with one row per group and segment. Keys must not be null, and ``sort_key`` must be unique within a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

SEGMENT = "segment"


def with_segment_ids(df: DataFrame, keys: Sequence[str], sort_key: Column) -> DataFrame:
    """Range-partition by ``keys`` and ``sort_key``, and add the partition id as a ``segment`` column.

    Spark resamples the range boundaries each time it plans the query, so checkpoint the result before
    reading it more than once, for example by passing it to ``with_running_totals``.
    """
    return df.repartitionByRange(*keys, sort_key).withColumn(
        SEGMENT, spark_partition_id()
    )


def sum_preceding(value: Column | str, window: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of an ordered window, returning 0 for the first row."""
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], sort_key: Column, totals: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each named expression in ``totals``."""
    group_window = Window.partitionBy(*keys).orderBy(SEGMENT)
    segment_window = (
        Window.partitionBy(*keys, SEGMENT)
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segment_totals_df = df.groupBy(*keys, SEGMENT).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offsets = struct(
        *(sum_preceding(name, group_window).alias(name) for name in totals)
    )
    return (
        df.withColumns(
            {name: F.sum(value).over(segment_window) for name, value in totals.items()}
        )
        .join(
            segment_totals_df.select(*keys, SEGMENT, offsets.alias("carried")),
            [*keys, SEGMENT],
        )
        .withColumns({name: col(name) + col("carried")[name] for name in totals})
        .drop("carried")
    )
