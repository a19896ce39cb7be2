"""Executor-side conversions between Spark array columns and NumPy matrices."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BLOCK_CELLS = 4_000_000


def to_matrix(list_array: pa.Array | pa.ChunkedArray, n_cols: int) -> np.ndarray:
    """Convert Arrow lists of length ``n_cols`` to the rows of a read-only matrix. Null elements become NaN."""
    return (
        pc.list_flatten(list_array)
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), n_cols)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def rows_per_block(n_cols: int) -> int:
    return max(1, BLOCK_CELLS // max(1, n_cols))


def iter_blocks(batches: Iterable[pa.RecordBatch], n_cols: int) -> Iterator[pa.Table]:
    """Rechunk a task's batches into blocks of at most ``BLOCK_CELLS`` cells, regardless of row width."""
    block_rows = rows_per_block(n_cols)
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while buffer.num_rows >= block_rows:
            yield buffer.slice(0, block_rows)
            buffer = buffer.slice(block_rows)
    if buffer is not None and buffer.num_rows:
        yield buffer


def map_lists(
    transform: Callable[[np.ndarray], np.ndarray], array_col: Column | str, n_cols: int
) -> Column:
    """Apply a matrix-to-matrix function to an array column, one Arrow batch at a time."""

    @arrow_udf("array<double>")
    def transform_batch(values: pa.Array) -> pa.Array:
        return to_lists(transform(to_matrix(values, n_cols)))

    return transform_batch(array_col)
