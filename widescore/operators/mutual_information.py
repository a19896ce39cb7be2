"""Nearest-neighbour mutual information between each continuous feature and the label (Ross, 2014).

For every row, take the distance to its k-th nearest neighbour of the same class, and count the rows
of either class that are strictly nearer. The lower the count, the better the feature separates the
classes, whether or not it does so monotonically.

Each cell is encoded as a complex *point*: its value is the real part and deterministic jitter is the
imaginary part. NumPy orders complex numbers by real and then imaginary part, so the jitter breaks ties
in values and distances but never overrides a true difference, however small.

Columns are processed one value range at a time. This resolves every row except the first and last k of
each class, whose neighbourhoods may extend into other ranges. Their radii are computed from the *boundary
points* of all ranges (the ``rim`` column), and they are then sent as *probes* (radius queries) to each
range they may overlap. The ``crowding`` column holds partial sums of digamma(neighbour count).
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, lit, struct, xxhash64

from widescore.functions.special import digamma
from widescore.operators.features import FeatureTable
from widescore.operators.splits import SEED
from widescore.plans.matrix import Matrix
from widescore.plans.value_ranges import (
    RANGE_KEYS,
    SortKey,
    map_ranges,
    needs_slabs,
    choose_range_count,
    build_sorted_runs,
)
from widescore.session import checkpointed, create_local_dataframe

N_NEIGHBOURS = 3
# Processing one point takes about as much memory as computing value counts for this many plain cells.
CELLS_PER_POINT = 8
# Few enough points for a task to sort their runs without spilling.
POINTS_PER_TASK = 4_000_000
PROBE_BATCH_SIZE = 16_000

BOUNDARY_POINT_DTYPE = np.dtype(
    [
        ("point", np.complex128),
        ("label", np.int32),
        ("value_range", np.int32),
        ("open", bool),
    ]
)
PROBE_SCHEMA = "feature_idx int, value_range int, probe long, ball binary"


def estimate_mutual_information(
    table: FeatureTable, n_neighbours: int = N_NEIGHBOURS, seed: int = SEED
) -> DataFrame:
    """Return one row per feature with its ``mi`` in nats over ``n_rows`` samples. Single-sample classes are ignored."""
    sizes = {label: size for label, size in enumerate(table.classes) if size > 1}
    neighbours = {label: min(n_neighbours, size - 1) for label, size in sizes.items()}
    n_rows = sum(sizes.values())
    estimates = np.zeros(table.width)
    if len(sizes) == 2:
        class_term = sum(
            size * (digamma(neighbours[label]) - digamma(size))
            for label, size in sizes.items()
        )
        estimates = np.maximum(
            0.0,
            digamma(n_rows)
            + (class_term - _sum_neighbour_digammas(table, neighbours, seed)) / n_rows,
        )
    rows = (
        (name, position, n_rows, estimates[position])
        for position, name in enumerate(table.names)
    )
    return create_local_dataframe(
        table.spark, rows, "feature string, feature_idx int, n_rows bigint, mi double"
    )


def add_jitter(features: np.ndarray, row_hashes: np.ndarray) -> np.ndarray:
    """Add uniform jitter as each cell's imaginary part, determined only by its row hash and column index."""
    # The increment and the two mixing steps of the SplitMix64 generator.
    bits = (
        row_hashes.view(np.uint64)[:, None]
        + np.arange(features.shape[1], dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= factor
    points = features.astype(np.complex128)
    points.imag = bits >> 11
    return points


BY_JITTERED_POINT = SortKey(np.complex128, add_jitter, ("row_hash",))


def _sum_neighbour_digammas(
    table: FeatureTable, neighbours: Mapping[int, int], seed: int
) -> np.ndarray:
    """For each feature, sum digamma(number of rows strictly within a row's radius) over all rows."""
    rows = table.rows.withColumn("row_hash", xxhash64(lit(seed), "id"))
    matrix = Matrix(rows, table.width, table.height, table.partitions)
    n_ranges = choose_range_count(matrix, CELLS_PER_POINT)
    runs = build_sorted_runs(matrix, n_ranges, col("label"), BY_JITTERED_POINT)

    def process_range(
        range_info: dict, chunks: Iterator[np.ndarray]
    ) -> Iterator[tuple]:
        entries = np.concatenate(list(chunks))
        yield range_info["feature_idx"], *_process_value_range(
            entries, range_info["value_range"], neighbours, n_ranges == 1
        )

    n_tasks = (
        math.ceil(table.height * table.width / POINTS_PER_TASK)
        if n_ranges > 1
        else None
    )
    partials_df = map_ranges(
        runs,
        process_range,
        "feature_idx int, crowding double, rim binary",
        BY_JITTERED_POINT,
        tasks=n_tasks,
    )
    if n_ranges > 1:
        per_range_df = checkpointed(partials_df)
        partials_df = per_range_df.drop("rim").unionByName(
            _settle_rims(runs, per_range_df, neighbours, needs_slabs(matrix, n_ranges))
        )
    totals = dict(partials_df.groupBy("feature_idx").sum("crowding").collect())
    return np.array([totals[feature_idx] for feature_idx in range(table.width)])


def _process_value_range(
    entries: np.ndarray,
    value_range: int,
    neighbours: Mapping[int, int],
    is_whole_column: bool,
) -> tuple[float, bytes]:
    """Return the digamma sum for a range's interior rows, along with its serialized boundary points."""
    order = np.argsort(entries["value"], kind="stable")
    points = entries["value"][order]
    labels = entries["stratum"][order]
    digamma_sum, boundary = 0.0, []
    for label, k in neighbours.items():
        indices = np.flatnonzero(labels == label)
        edge_offset = np.minimum(np.arange(len(indices)), np.arange(len(indices))[::-1])
        is_interior = (edge_offset >= k) | is_whole_column
        lower, upper = _kth_on_each_side(indices, k, -1, len(points))
        centres = indices[is_interior]
        radii = _kth_neighbour_distances(points[indices], k)[is_interior]
        n_left = _count_within_radius_on_side(
            points, centres, radii, centres - lower[is_interior], -1
        )
        n_right = _count_within_radius_on_side(
            points, centres, radii, upper[is_interior] - centres, 1
        )
        counts, frequencies = np.unique(1 + n_left + n_right, return_counts=True)
        digamma_sum += digamma(counts) @ frequencies
        boundary += [
            (points[indices[i]], label, value_range, not is_interior[i])
            for i in np.flatnonzero(edge_offset < 2 * k)
        ]
    return digamma_sum, np.array(boundary, BOUNDARY_POINT_DTYPE).tobytes()


def _settle_rims(
    runs: DataFrame,
    settled: DataFrame,
    neighbours: Mapping[int, int],
    many_ranges: bool,
) -> DataFrame:
    """Compute the digamma term of each unresolved boundary row. Each range receives at most 4k probes per class.

    Unless ``many_ranges`` is set, the probes are broadcast to avoid shuffling the runs again.
    """

    def build_feature_probes(boundary_table: pa.Table) -> pa.Table:
        return _build_probes(boundary_table, neighbours)

    @arrow_udf("double")
    def digamma_udf(counts: pa.Array) -> pa.Array:
        return pa.array(digamma(counts.to_numpy()))

    probes_df = settled.groupBy("feature_idx").applyInArrow(
        build_feature_probes, PROBE_SCHEMA
    )
    range_probes_df = probes_df.groupBy(*RANGE_KEYS).agg(
        collect_list(struct("probe", "ball")).alias("probes")
    )
    return (
        runs.join(
            range_probes_df.hint("shuffle_hash" if many_ranges else "broadcast"),
            list(RANGE_KEYS),
        )
        .mapInArrow(_count_in_runs, "feature_idx int, probe long, n_nearer long")
        .groupBy("feature_idx", "probe")
        .agg(F.sum("n_nearer").alias("n_nearer"))
        .select("feature_idx", digamma_udf("n_nearer").alias("crowding"))
    )


def _build_probes(boundary_table: pa.Table, neighbours: Mapping[int, int]) -> pa.Table:
    """For each unresolved row of a feature, build one probe per range between its k-th left and right neighbours."""
    boundary = np.frombuffer(
        b"".join(boundary_table["rim"].to_pylist()), BOUNDARY_POINT_DTYPE
    )
    boundary = boundary[np.argsort(boundary["point"])]
    probes = []
    for label, k in neighbours.items():
        indices = np.flatnonzero(boundary["label"] == label)
        class_rows = boundary[indices]
        balls = np.column_stack(
            [class_rows["point"], _kth_neighbour_distances(class_rows["point"], k)]
        )
        first, last = _kth_on_each_side(
            class_rows["value_range"],
            k,
            boundary["value_range"][0],
            boundary["value_range"][-1],
        )
        for i in np.flatnonzero(class_rows["open"]):
            probes += [
                (value_range, indices[i], balls[i].tobytes())
                for value_range in range(first[i], last[i] + 1)
            ]
    value_ranges, probe_ids, balls = zip(*probes)
    return pa.table(
        {
            "feature_idx": pa.repeat(boundary_table["feature_idx"][0], len(probes)),
            "value_range": pa.array(value_ranges, pa.int32()),
            "probe": pa.array(probe_ids, pa.int64()),
            "ball": pa.array(balls, pa.binary()),
        }
    )


def _count_in_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each run's points within the radius of each of its ``probes``, dropping zero counts."""
    for batch in batches:
        counts = []
        for entries, probes in zip(batch["entries"], batch["probes"]):
            balls = np.frombuffer(
                b"".join(probes.values.field("ball").to_pylist()), np.complex128
            ).reshape(-1, 2)
            counts.append(
                _count_within_radius(
                    np.frombuffer(entries.as_buffer(), BY_JITTERED_POINT.entry)[
                        "value"
                    ],
                    *balls.T,
                )
            )
        features = batch["feature_idx"].to_numpy().repeat(list(map(len, counts)))
        counts = np.concatenate(counts)
        columns = {
            "feature_idx": features,
            "probe": batch["probes"].flatten().field("probe"),
            "n_nearer": counts,
        }
        yield pa.record_batch(columns).filter(counts > 0)


def _count_within_radius(
    points: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    counts = np.zeros(len(centres), np.int64)
    for chunk in np.split(
        points, range(PROBE_BATCH_SIZE, len(points), PROBE_BATCH_SIZE)
    ):
        centre_idx, point_idx = np.nonzero(
            np.abs(chunk.real - centres.real[:, None]) <= radii.real[:, None]
        )
        offsets = chunk[point_idx] - centres[centre_idx]
        in_radius = (np.maximum(offsets, -offsets) < radii[centre_idx]) | (offsets == 0)
        counts += np.bincount(centre_idx[in_radius], minlength=len(centres))
    return counts


def _kth_on_each_side(
    values: np.ndarray, k: int, left_pad: complex, right_pad: complex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values ``k`` positions to the left and right of each entry, padding out-of-bounds positions."""
    padded = np.concatenate([np.full(k, left_pad), values, np.full(k, right_pad)])
    return padded[: len(values)], padded[2 * k :]


def _kth_neighbour_distances(ascending: np.ndarray, k: int) -> np.ndarray:
    """Return each point's distance to its k-th nearest neighbour, as the minimum over all left/right splits of k."""
    shifted = [
        _kth_on_each_side(ascending, step, -np.inf, np.inf) for step in range(k + 1)
    ]
    radii = [
        np.maximum(ascending - shifted[left][0], shifted[k - left][1] - ascending)
        for left in range(k + 1)
    ]
    return np.minimum.reduce(radii)


def _count_within_radius_on_side(
    points: np.ndarray,
    centres: np.ndarray,
    radii: np.ndarray,
    upper: np.ndarray,
    side: int,
) -> np.ndarray:
    """Count in-radius points on one side of each centre by binary search. ``upper`` is an exclusive offset bound."""
    lower = np.zeros_like(upper)
    active = np.flatnonzero(upper > 1)
    while len(active):
        centre = centres[active]
        mid = (lower[active] + upper[active]) // 2
        candidate = centre + side * mid
        in_radius = (
            points[np.maximum(centre, candidate)]
            - points[np.minimum(centre, candidate)]
            < radii[active]
        )
        lower[active] = np.where(in_radius, mid, lower[active])
        upper[active] = np.where(in_radius, upper[active], mid)
        active = active[upper[active] - lower[active] > 1]
    return lower
