"""Helpers for intermediate tables and skew-resistant joins."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, desc, floor, log2

from widescore.session import new_scratch_path
from widescore.sources.folders import temporary_folder

MAX_BROADCAST_ROWS = 2_000_000

Materializer = Callable[[DataFrame], DataFrame]


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, to truncate lineage and survive executor loss."""
    path = path or new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temp_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with temporary_folder(spark, purpose) as folder:
        yield lambda rows: materialize(rows, f"{folder}/{uuid.uuid4().hex}")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if the row count is small. Assumes only a few numeric columns."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def most_frequent(
    rows: DataFrame, count_column: str, limit: int, within: Sequence[str]
) -> DataFrame:
    """Return up to ``limit`` rows per group with the highest positive ``count_column``. Assumes few groups.

    A log-scale histogram sets the cutoff to avoid a sort, so rows with similar counts are kept or dropped together.
    """
    binned = rows.withColumn("_bin", floor(8 * log2(count_column)))
    descending_window = Window.partitionBy(*within).orderBy(desc("_bin"))
    bins = binned.groupBy(*within, "_bin").agg(count("*").alias("_rows"))
    top_bins = bins.withColumn("_rows", F.sum("_rows").over(descending_window)).where(
        col("_rows") <= limit
    )
    return binned.join(broadcast(top_bins), [*within, "_bin"], "left_semi").select(
        rows.columns
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded``, preserving the schema."""
    ids = broadcast_if_small(excluded.select(col("doc_id").alias("unwanted_id")))
    return docs.join(ids, docs["doc_id"] == ids["unwanted_id"], "left_anti")


def binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents labelled 0 or 1, dropping those with conflicting labels."""
    valid = labels.select("doc_id", col(label_column).try_cast("double").alias("label"))
    valid = valid.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
    consistent = (
        valid.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where(col("label").isin(0, 1))
    )
    return consistent.select("doc_id", col("label").cast("int"))
