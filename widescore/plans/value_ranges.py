"""Sort every column of a wide matrix with a single compact shuffle.

Rank statistics need each feature's values in order. Exploding the matrix would shuffle one row per
cell, and a window per feature would put a whole column in one task. Instead, each task sorts its own
block and run-length encodes it, producing one sorted *run* per feature. Runs are shuffled by feature and
*value range*, so each group holds a bounded number of distinct values regardless of row count or ties.

A table with very many rows needs so many ranges that splitting a block's runs would leave single cells.
In that case, runs from many blocks are first merged into per-feature *slabs*, each about the size of one
range, and the slabs are split instead.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, isnotnull, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from widescore.functions.arrays import rows_per_block, iter_blocks, to_matrix
from widescore.plans.matrix import Matrix
from widescore.session import checkpointed

RANGE_CELLS = 4_000_000
SAMPLES_PER_RANGE = 16
MIN_RUN_CELLS = 64
# Sorting needs about ten times the memory of its input, so each block is sorted a few columns at a time.
SORTED_CELLS = 250_000
RESULT_BATCH_BYTES = 16 << 20
RANGE_KEYS = ("feature_idx", "value_range")
RUN_SCHEMA = "feature_idx int, value_range int, n_cells long, entries binary"


@dataclass(frozen=True)
class SortKey:
    """Sort key for matrix cells: the cell values, optionally transformed by ``derive``.

    ``derive`` receives a block of feature rows and one array for each column named in ``needs``.
    """

    dtype: type = np.float64
    derive: Callable[..., np.ndarray] = np.asarray
    needs: tuple[str, ...] = ()

    @property
    def entry(self) -> np.dtype:
        """Structured dtype of a run entry: a value, a stratum and the number of matching rows."""
        return np.dtype(
            [("value", self.dtype), ("stratum", np.int32), ("count", np.int32)]
        )


BY_VALUE = SortKey()


def choose_range_count(matrix: Matrix, n_strata: int = 1) -> int:
    """Return the number of ranges per column needed for each range's value counts to fit in one task."""
    return max(1, math.ceil(matrix.height * n_strata / RANGE_CELLS))


def needs_slabs(matrix: Matrix, n_ranges: int) -> bool:
    """Return whether a block's runs are too short to split. If not, the range count across all columns is small."""
    return n_ranges > max(1, rows_per_block(matrix.width) // MIN_RUN_CELLS)


def boundaries(
    matrix: Matrix, n_ranges: int, key: SortKey = BY_VALUE, by_rows: bool = False
) -> DataFrame:
    """Return ``feature_idx`` and ``cuts``, the serialized ascending lower bounds of every range but the first.

    Ranges are roughly balanced by distinct value count, or by row count if ``by_rows`` is set. As in
    Spark's range partitioning, sampling only determines the boundaries; every row is still processed.
    """

    def compute_bounds(metadata: dict, pieces: Iterator[np.ndarray]) -> Iterator[tuple]:
        entries = np.concatenate(list(pieces))
        values = (
            np.sort(entries["value"].repeat(entries["count"]))
            if by_rows
            else np.unique(entries["value"])
        )
        yield metadata["feature_idx"], np.unique(
            values[np.arange(1, n_ranges) * len(values) // n_ranges]
        ).tobytes()

    fraction = min(1.0, SAMPLES_PER_RANGE * n_ranges / max(1, matrix.height))
    sampled_runs = build_sorted_runs(
        replace(matrix, rows=matrix.rows.sample(fraction, seed=0)), 1, key=key
    )
    return map_ranges(sampled_runs, compute_bounds, "feature_idx int, cuts binary", key)


def build_sorted_runs(
    matrix: Matrix,
    n_ranges: int,
    stratum: Column | None = None,
    key: SortKey = BY_VALUE,
) -> DataFrame:
    """Encode the finite cells of ``matrix`` as sorted runs (``RUN_SCHEMA``), ready to group by ``RANGE_KEYS``.

    ``stratum`` is a column of small non-negative integers, such as the label. Rows are counted per stratum.
    """
    width = matrix.width
    use_slabs = needs_slabs(matrix, n_ranges)
    bounds_by_feature = (
        {}
        if n_ranges == 1 or use_slabs
        else dict(boundaries(matrix, n_ranges, key).collect())
    )

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slab = TaskContext.get().partitionId() % n_ranges if use_slabs else 0
        for block in iter_blocks(batches, width) if width else ():
            cells = key.derive(
                to_matrix(block["features"], width),
                *(block[name].to_numpy() for name in key.needs),
            )
            strata = block["stratum"].to_numpy()
            step = max(1, SORTED_CELLS // len(cells))
            for start_col in range(0, width, step):
                runs = _build_runs(
                    cells[:, start_col : start_col + step],
                    strata,
                    start_col,
                    slab,
                    key.entry,
                )
                if len(runs):
                    yield (
                        _split_runs(runs, bounds_by_feature, key)
                        if bounds_by_feature
                        else runs
                    )

    def split_slab(slab: dict, pieces: Iterator[np.ndarray]) -> Iterator[tuple]:
        bounds = np.frombuffer(slab["cuts"] or b"", key.dtype)
        for chunks in _batch_by_size(pieces, len, RANGE_CELLS):
            yield from _split_entries_by_range(
                slab["feature_idx"], np.concatenate(chunks), bounds
            )

    strata = lit(0) if stratum is None else stratum
    runs = matrix.rows.select(
        "features", strata.alias("stratum"), *key.needs
    ).mapInArrow(sort_partition, RUN_SCHEMA)
    if not use_slabs:
        return runs
    # Send each slab its feature's boundaries in an empty header run. Checkpoint them so retries split identically.
    slab_ids = explode(sequence(lit(0), lit(n_ranges - 1))).alias("value_range")
    headers = checkpointed(boundaries(matrix, n_ranges, key)).select(
        "*", slab_ids, lit(b"").alias("entries")
    )
    slabs = runs.unionByName(headers, allowMissingColumns=True)
    return map_ranges(slabs, split_slab, RUN_SCHEMA, key, first=isnotnull("cuts"))


def map_ranges(
    runs: DataFrame,
    func: Callable[[dict, Iterator[np.ndarray]], Iterable[tuple]],
    schema: str,
    key: SortKey = BY_VALUE,
    first: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Shuffle ``runs`` and call ``func`` once per value range to produce rows matching ``schema``.

    ``func`` receives a dict of the metadata columns of the range's first run, and the entries of all its runs
    in bounded-size chunks. Runs matching ``first`` sort first. Ranges are located directly in the Arrow buffers,
    avoiding a Python object per run and the Python round trip per range that a grouped UDF would need.
    ``tasks`` overrides the session's number of shuffle partitions.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, np.ndarray]]:
        for batch in batches:
            features, ranges = (batch[name].to_numpy() for name in RANGE_KEYS)
            starts = np.flatnonzero(
                np.diff(features, prepend=-1) | np.diff(ranges, prepend=-1)
            )
            runs = batch["entries"].cast(pa.large_binary())
            _, offsets, data = runs.buffers()
            chunk_offsets = np.frombuffer(offsets, np.int64)[
                runs.offset + np.append(starts, len(runs))
            ].tolist()
            for metadata, (start, end) in zip(
                batch.drop_columns("entries").take(starts).to_pylist(),
                pairwise(chunk_offsets),
            ):
                yield metadata, np.frombuffer(data[start:end], key.entry)

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, group in groupby(
            iter_chunks(batches), lambda chunk: itemgetter(*RANGE_KEYS)(chunk[0])
        ):
            metadata, entries = next(group)
            yield from func(metadata, chain([entries], map(itemgetter(1), group)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _batch_by_size(
            iter_results(batches), _estimate_row_bytes, RESULT_BATCH_BYTES
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    sort_cols = [*RANGE_KEYS, *([] if first is None else [~first])]
    shuffled = runs.drop("n_cells").repartition(
        *([tasks] if tasks else []), *RANGE_KEYS
    )
    return shuffled.sortWithinPartitions(*sort_cols).mapInArrow(
        process_partition, schema
    )


def merge_value_counts(
    pieces: Iterable[np.ndarray], n_strata: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the entries of one range into sorted distinct values and their counts per stratum.

    Chunks are merged incrementally, so a value seen by every task uses no more memory than a rare one.
    """
    values = np.empty(0)
    counts = np.empty((0, n_strata), np.int64)
    for entries in pieces:
        n_seen = len(values)
        values, inverse = np.unique(
            np.concatenate([values, entries["value"]]), return_inverse=True
        )
        merged = np.bincount(
            inverse[n_seen:] * n_strata + entries["stratum"],
            entries["count"],
            len(values) * n_strata,
        )
        merged = merged.astype(np.int64).reshape(-1, n_strata)
        merged[inverse[:n_seen]] += counts
        counts = merged
    return values, counts


def _batch_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch consecutive items, flushing each batch once its total size reaches ``limit``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        if (size := size + size_of(item)) >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _estimate_row_bytes(row: tuple) -> int:
    return sum(len(value) if isinstance(value, bytes) else 64 for value in row)


def _split_entries_by_range(
    feature: int, entries: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple]:
    """Split one feature's entries at ``bounds``, yielding a ``RUN_SCHEMA`` row per non-empty range."""
    entries = entries.take(entries["value"].argsort(kind="stable"))
    for value_range, run in enumerate(
        np.split(entries, entries["value"].searchsorted(bounds))
    ):
        if len(run):
            yield feature, value_range, int(run["count"].sum()), run.tobytes()


def _split_runs(
    runs: pa.RecordBatch, bounds_by_feature: dict[int, bytes], key: SortKey
) -> pa.RecordBatch:
    rows = []
    for feature, run in zip(runs["feature_idx"].to_pylist(), runs["entries"]):
        entries = np.frombuffer(run.as_buffer(), key.entry)
        rows += _split_entries_by_range(
            feature,
            entries,
            np.frombuffer(bounds_by_feature.get(feature, b""), key.dtype),
        )
    return pa.record_batch([list(column) for column in zip(*rows)], schema=runs.schema)


def _build_runs(
    cells: np.ndarray,
    strata: np.ndarray,
    first_feature: int,
    slab: int,
    entry: np.dtype,
) -> pa.RecordBatch:
    """Build one run per column with finite values, combining its entries from all strata."""
    per_stratum = [
        _entries_of(cells[strata == stratum], stratum, entry)
        for stratum in np.unique(strata)
    ]
    lengths = np.column_stack([np.diff(col_offsets) for _, col_offsets in per_stratum])
    starts = lengths.cumsum().reshape(lengths.shape) - lengths
    merged = np.empty(lengths.sum(), entry)
    for (entries, col_offsets), stratum_starts, stratum_lengths in zip(
        per_stratum, starts.T, lengths.T
    ):
        merged.put(
            np.arange(len(entries))
            + np.repeat(stratum_starts - col_offsets[:-1], stratum_lengths),
            entries,
        )

    nonempty_cols = np.flatnonzero(lengths.any(axis=1))
    offsets = (
        np.append(starts[nonempty_cols, 0], len(merged)) * entry.itemsize
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(merged.view(np.uint8))]
    return pa.record_batch(
        {
            "feature_idx": (first_feature + nonempty_cols).astype(np.int32),
            "value_range": np.full(len(nonempty_cols), slab, np.int32),
            "n_cells": np.add.reduceat(
                merged["count"], starts[nonempty_cols, 0], dtype=np.int64
            ),
            "entries": pa.Array.from_buffers(pa.binary(), len(nonempty_cols), buffers),
        }
    )


def _entries_of(
    cells: np.ndarray, stratum: int, entry: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode each column's sorted finite values; return the concatenated entries and column offsets."""
    height, width = cells.shape
    columns = cells.T.copy()
    columns.sort(axis=1)
    is_new_value = np.ones(columns.shape, bool)
    is_new_value[:, 1:] = columns[:, 1:] != columns[:, :-1]
    value_starts = np.flatnonzero(is_new_value)

    entries = np.empty(len(value_starts), entry)
    entries["value"] = columns.ravel()[value_starts]
    entries["stratum"] = stratum
    entries["count"] = np.diff(value_starts, append=columns.size)
    is_finite = np.isfinite(entries["value"])
    if not is_finite.all():
        entries = entries[is_finite]
        value_starts = value_starts[is_finite]
    return entries, np.searchsorted(value_starts, np.arange(width + 1) * height)
