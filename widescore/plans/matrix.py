"""A distributed matrix and tree aggregation of its rows into model-sized summaries."""

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from widescore.functions.arrays import iter_blocks, to_matrix
from widescore.session import cached

# Minimum ratio of task input to output size once all cores are busy. The target input is capped at MAX_TASK_CELLS.
MIN_REDUCTION = 16
MAX_TASK_CELLS = 64_000_000
MERGE_TASK_BYTES = 16 << 20
MERGE_FAN_IN = 32
MAX_COLLECTED_BYTES = 64 << 20
MAX_BROADCAST_VALUES = 8_000_000
PACKED_BLOCK_CELLS = 500_000
PARTIAL_SCHEMA = "key long, slot long, summary binary"


@dataclass(frozen=True)
class Matrix:
    """A DataFrame with a ``features`` array column of length ``width``.

    ``height`` and ``partitions`` are upper bounds on the row and partition counts,
    known in advance so that plans can be sized without another count.
    """

    rows: DataFrame
    width: int
    height: int
    partitions: int

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def outside(self, held_out: int | None) -> "Matrix":
        """Return the training rows: those not in fold ``held_out``, or all rows if it is None."""
        train_df = (
            self.rows if held_out is None else self.rows.where(col("fold") != held_out)
        )
        return Matrix(train_df, self.width, self.height, self.partitions)

    def with_features(self, features: Column, width: int) -> "Matrix":
        """Return a matrix with ``features`` replaced by an array column of length ``width``."""
        return Matrix(
            self.rows.withColumn("features", features),
            width,
            self.height,
            self.partitions,
        )

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Cache the rows so that repeated passes over selected features avoid rescanning the wide source."""
        with cached(self.rows):
            yield self

    def packed(self, *extra_cols: str) -> "PackedMatrix":
        """Pack the features and integer ``extra_cols`` into binary blocks, suitable for caching across many passes."""
        width = self.width
        block_rows = max(1, PACKED_BLOCK_CELLS // max(1, self.width))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                batch.slice(start, block_rows)
                for batch in batches
                for start in range(0, len(batch), block_rows)
            ):
                extra_bytes = {
                    name: [block[name].to_numpy().astype(np.int64).tobytes()]
                    for name in extra_cols
                }
                yield pa.record_batch(
                    {
                        "features": [to_matrix(block["features"], width).tobytes()],
                        **extra_bytes,
                    }
                )

        schema = ", ".join(f"{name} binary" for name in ("features", *extra_cols))
        packed_df = self.rows.select("features", *extra_cols).mapInArrow(pack, schema)
        return PackedMatrix(packed_df, width, self.height, self.partitions)

    @staticmethod
    def arrays(
        batches: Iterator[pa.RecordBatch], width: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Convert a task's Arrow batches to tuples of a feature block followed by one array per extra column."""
        for block in iter_blocks(batches, width):
            yield to_matrix(block[0], width), *(
                column.to_numpy() for column in block.columns[1:]
            )


class PackedMatrix(Matrix):
    """A matrix for ``summarize`` whose ``rows`` are binary blocks that tasks can read without conversion."""

    @staticmethod
    def arrays(
        batches: Iterator[pa.RecordBatch], width: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for features, *extra_cols in zip(*batch.columns):
                extra_arrays = (
                    np.frombuffer(column.as_py(), np.int64) for column in extra_cols
                )
                yield np.frombuffer(features.as_buffer()).reshape(
                    -1, width
                ), *extra_arrays


def summarize[S](
    matrix: Matrix,
    summarize_block: Callable[..., Iterable[tuple[int, S]]],
    *extra_cols: Column | str,
    numbers: int,
    merge: Callable[[S, S], S] = operator.add,
) -> dict[int, S]:
    """Aggregate all rows into a small set of keyed summaries in one pass.

    ``summarize_block`` receives a block of feature rows and one array for each of ``extra_cols``, and
    yields (key, summary) pairs made of NumPy arrays and plain tuples. Summaries are merged within each
    partition, then tree-reduced on the executors, ``MERGE_FAN_IN`` at a time, until they are small
    enough to collect. ``numbers`` estimates the total number of values across all keys' summaries.
    The size collected to the driver depends on that, not on the number of rows or tasks.
    """
    width, to_arrays = matrix.width, matrix.arrays

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for block in to_arrays(batches, width)
            for pair in summarize_block(*block)
        )
        for key, summary in _merge_by_key(pairs, merge).items():
            yield _serialize_partial(key, TaskContext.get().partitionId(), summary)

    def merge_group(group: pa.Table) -> pa.Table:
        ((key, merged),) = _merge_by_key(_deserialize_partials(group), merge).items()
        return pa.table(_serialize_partial(key, group["slot"][0].as_py(), merged))

    n_cores = matrix.spark.sparkContext.defaultParallelism
    target_partitions = max(
        n_cores,
        matrix.height * width // min(MIN_REDUCTION * max(1, numbers), MAX_TASK_CELLS),
    )
    # Coalescing only some of the partitions would double the longest task's runtime for little gain.
    n_partials = (
        target_partitions
        if 2 * target_partitions <= matrix.partitions
        else matrix.partitions
    )
    partials_df = (
        matrix.rows.select("features", *extra_cols)
        .coalesce(n_partials)
        .mapInArrow(summarize_partition, PARTIAL_SCHEMA)
    )
    while n_partials > MERGE_FAN_IN or (
        n_partials > 1 and n_partials * numbers * 8 > MAX_COLLECTED_BYTES
    ):
        n_tasks = math.ceil(n_partials * max(1, numbers) * 8 / MERGE_TASK_BYTES)
        n_partials = math.ceil(n_partials / MERGE_FAN_IN)
        repartitioned_df = partials_df.withColumn(
            "slot", col("slot") % n_partials
        ).repartition(n_tasks, "key", "slot")
        partials_df = repartitioned_df.groupBy("key", "slot").applyInArrow(
            merge_group, PARTIAL_SCHEMA
        )
    return _merge_by_key(_deserialize_partials(partials_df.toArrow()), merge)


def batch_by_pass[T](
    items: Iterable[T], size_fn: Callable[[T], int]
) -> Iterator[list[T]]:
    """Batch consecutive items to share a pass, up to ``MAX_BROADCAST_VALUES``. An oversized item gets its own batch."""
    batch, n_values = [], 0
    for item in items:
        if batch and n_values + size_fn(item) > MAX_BROADCAST_VALUES:
            yield batch
            batch, n_values = [], 0
        batch.append(item)
        n_values += size_fn(item)
    if batch:
        yield batch


def _merge_by_key[S](
    pairs: Iterable[tuple[int, S]], merge: Callable[[S, S], S]
) -> dict[int, S]:
    merged = {}
    for key, summary in pairs:
        merged[key] = merge(merged[key], summary) if key in merged else summary
    return merged


def _deserialize_partials(partials: pa.Table) -> Iterator[tuple[int, object]]:
    return zip(
        partials["key"].to_pylist(),
        (pickle.loads(summary.as_buffer()) for summary in partials["summary"]),
    )


def _serialize_partial(key: int, slot: int, summary: object) -> pa.RecordBatch:
    return pa.record_batch(
        {"key": [int(key)], "slot": [slot], "summary": [pickle.dumps(summary)]}
    )
