"""Helpers for joins on skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def aggregate_for_skew_join(
    df: DataFrame, join_key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per ``join_key``, for joining back to a DataFrame that may have a hot key.

    Spark splits a skewed join only if both sides come directly from a shuffle. Returning the key as an
    aggregate hides the groupBy's output partitioning, which forces the join to shuffle this side too.
    """
    return (
        df.groupBy(col(join_key).alias("_group"))
        .agg(F.max(join_key).alias(join_key), *aggregates)
        .drop("_group")
    )
