"""Split a corpus into shards, minimizing the largest shard and keeping identical texts together.

Groups of identical texts are ordered by content hash, which also mixes sources and languages, and assigned
consecutive byte ranges. A binary search then finds the smallest shard capacity at which greedy packing fits
every group, and that capacity determines the split points.

The search never collects all groups. It starts from a few thousand group boundaries, enough to decide most
capacities, and fetches more only near the split points of a capacity that is still undecided.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
)

from widescore.errors import InputError
from widescore.llm.batches import temp_column_name
from widescore.llm.tables import Materializer, materialize, temp_tables
from widescore.plans.segments import with_segment_ids, with_running_totals
from widescore.session import checkpointed, create_local_dataframe

CELLS_PER_FETCH = 16_384
REBALANCE_PASSES = 20
OUTPUT_COLUMNS = ("doc_id", "size", "shard", "slot")


class Boundaries:
    """The start byte offsets of groups, fetched to the driver on demand.

    ``known`` is sorted and ends with the total size. ``hidden[i]`` is true if unfetched boundaries may lie
    between ``known[i]`` and ``known[i + 1]``.
    """

    def __init__(self, groups: DataFrame, total: int):
        self.groups, self.total = groups, total
        self.known = np.array([0, total])
        self.hidden = np.array([True, False])

    def smallest_capacity(self, n_shards: int) -> int:
        low, high = 0, self.total
        while high - low > 1:
            capacity = (low + high) // 2
            low, high = (
                (low, capacity) if self.fits(capacity, n_shards) else (capacity, high)
            )
        return high

    def fits(self, capacity: int, n_shards: int) -> bool:
        while self._fill(capacity, n_shards, at_best=False)[-1] < self.total:
            if (ends := self._fill(capacity, n_shards, at_best=True))[-1] < self.total:
                return False
            self._fetch_around(ends)
        return True

    def cuts(self, capacity: int, n_shards: int) -> list[int]:
        """Return the start offset of each shard.

        Greedy packing leaves all spare capacity at the end, so the largest multi-group shards are split while
        unused shards remain, and adjacent shards are then rebalanced. Neither step increases the maximum size.
        """
        while (ends := self._fill(capacity, n_shards, at_best=True)) != self._fill(
            capacity, n_shards, at_best=False
        ):
            self._fetch_around(ends)
        while len(self.known) <= n_shards and self.hidden.any():
            self._fetch(np.flatnonzero(self.hidden))
        indices = np.unique(self.known.searchsorted([0, *ends]))
        while len(indices) < min(n_shards + 1, len(self.known)):
            largest = np.argmax(np.diff(self.known[indices]) * (np.diff(indices) > 1))
            indices = np.insert(
                indices, largest + 1, self._middle(*indices[largest : largest + 2])
            )
        for i in [*range(len(indices) - 2, 0, -1)] * REBALANCE_PASSES:
            indices[i] = self._middle(indices[i - 1], indices[i + 1])
        return self.known[indices[:-1]].tolist()

    def _middle(self, first: int, last: int) -> int:
        """Return the index of the known boundary closest to the midpoint of boundaries ``first`` and ``last``."""
        return (
            first
            + 1
            + np.abs(
                2 * self.known[first + 1 : last] - self.known[first] - self.known[last]
            ).argmin()
        )

    def _fill(self, capacity: int, n_shards: int, at_best: bool) -> list[int]:
        """Return best- or worst-case end offsets of greedily packed shards. An oversized group gets its own shard."""
        ends, end = [], 0
        while end < self.total and len(ends) < n_shards:
            start_index, end_index = (
                self.known.searchsorted([end, end + capacity], "right") - 1
            )
            packed_end = (
                end + capacity
                if at_best and self.hidden[end_index]
                else self.known[end_index]
            )
            first_group_end = (
                end
                if not at_best and self.hidden[start_index]
                else self.known[start_index + 1]
            )
            ends.append(end := int(max(packed_end, first_group_end)))
        return ends

    def _fetch_around(self, ends: list[int]) -> None:
        """Fetch boundaries near ``ends``, within a radius that covers the likely split points of similar capacities."""
        radius = max(1, min(len(ends), CELLS_PER_FETCH // (32 * len(ends))))
        nearest = self.known.searchsorted([0, *ends], "right") - 1
        indices = np.unique(
            np.clip(
                nearest[:, None] + np.arange(-radius, radius + 1),
                0,
                len(self.known) - 1,
            )
        )
        self._fetch(indices[self.hidden[indices]])

    def _fetch(self, indices: np.ndarray) -> None:
        """Split the unresolved intervals at ``indices`` into cells and fetch each cell's first and last boundary."""
        lows = self.known[indices]
        highs = self.known[indices + 1]
        widths = -((lows - highs) // max(CELLS_PER_FETCH // len(indices), 4))
        cells = (
            _range_join(self.groups, lows, highs, widths)
            .groupBy("low", expr("(start - low) div value"))
            .agg(
                F.min("start").alias("first"),
                F.max("start").alias("last"),
                count("*").alias("n_groups"),
            )
            .toArrow()
        )
        first, last, n_groups = (
            cells[name].to_numpy() for name in ("first", "last", "n_groups")
        )
        unresolved_starts = np.union1d(
            np.setdiff1d(self.known[self.hidden], lows), first[n_groups > 2]
        )
        self.known = np.unique(np.concatenate([self.known, first, last]))
        self.hidden = np.isin(self.known, unresolved_starts)


def assign_shards(
    docs: DataFrame, n_shards: int, row_overhead: int = 16, carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``shard`` and ``slot`` for every row, followed by the ``carry`` columns.

    A row's size is the UTF-8 length of its text plus ``row_overhead``. Shards, and the slots within each, are
    numbered consecutively from 0. The largest shard is minimal over all splits of the ordered groups, and a shard
    is empty only if there are fewer groups than shards. The result does not depend on the input partitioning.

    Null text is treated as empty. Duplicate rows and rows with a null id each get their own slot. Other columns
    are dropped unless listed in ``carry``, and empty input returns no rows.
    """
    if n_shards < 1 or row_overhead < 1:
        raise InputError(
            "The number of shards and the overhead of a row must be positive"
        )
    text = coalesce(col("text").cast("string"), lit(""))
    rows = docs.select(
        unhex(substring(sha2(text, 256), 1, 32)).alias("group"),
        (octet_length(text).cast("long") + row_overhead).alias("size"),
        struct(
            "doc_id", *(name for name in carry if name.lower() not in OUTPUT_COLUMNS)
        ).alias("row"),
    )
    with temp_tables(docs.sparkSession, "shards") as store:
        with_offsets = store(_with_byte_offsets(rows, store))
        total = with_offsets.agg(F.sum("size")).first()[0] or 1
        groups = store(
            with_offsets.groupBy("group")
            .agg(F.min("start").alias("start"))
            .drop("group")
        )
        boundaries = Boundaries(groups, total)
        edges = np.array(
            [*boundaries.cuts(boundaries.smallest_capacity(n_shards), n_shards), total]
        )
        assigned = _range_join(
            with_offsets, edges[:-1], edges[1:], np.arange(len(edges) - 1)
        )
        first_ranks = assigned.where(col("start") == col("low")).select(
            "low", col("rank").alias("first_rank")
        )
        return materialize(
            assigned.join(broadcast(first_ranks), "low").select(
                "row.doc_id",
                "size",
                col("value").cast("int").alias("shard"),
                (col("rank") - col("first_rank")).alias("slot"),
                *(
                    col("row")[name].alias(name)
                    for name in rows.schema["row"].dataType.names[1:]
                ),
            )
        )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write documents with unique ids to the new directory ``path`` as Parquet, partitioned by shard.

    A shard may span several files depending on its size. File names sort in slot order.
    """
    assignments = assign_shards(docs, n_shards).select(
        col("doc_id").alias(join_key := temp_column_name()), "shard", "slot"
    )
    assigned = (
        docs.drop("shard", "slot")
        .join(assignments, col("doc_id").eqNullSafe(col(join_key)))
        .drop(join_key)
    )
    sorted_docs = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _with_byte_offsets(df: DataFrame, store: Materializer) -> DataFrame:
    """Add ``rank`` and byte offset ``start``. Range partitioning on (group, id) spreads skewed groups across tasks."""
    sort_key = struct("group", "row.doc_id")
    segmented = checkpointed(with_segment_ids(store(df), [], sort_key))
    totals = with_running_totals(
        segmented, [], sort_key, {"end": col("size"), "rank": lit(1)}
    )
    return totals.select(*df.columns, "rank", (col("end") - col("size")).alias("start"))


def _range_join(
    df: DataFrame, lows: np.ndarray, highs: np.ndarray, values: np.ndarray
) -> DataFrame:
    """Inner join rows to disjoint ranges on ``start``, adding the matching range's ``low`` bound and ``value``.

    Each range is replicated to the fixed-width bins it overlaps (at most three on average) to allow a hash join.
    """
    bin_size = int(-((lows - highs).sum() // len(lows)))
    binned_ranges = [
        (bin_index, low, high, value)
        for low, high, value in zip(lows.tolist(), highs.tolist(), values.tolist())
        for bin_index in range(low // bin_size, (high - 1) // bin_size + 1)
    ]
    ranges = create_local_dataframe(
        df.sparkSession, binned_ranges, "stride long, low long, high long, value long"
    )
    return (
        df.withColumn("stride", expr(f"start div {bin_size}"))
        .join(broadcast(ranges), "stride")
        .where((col("start") >= col("low")) & (col("start") < col("high")))
    )
