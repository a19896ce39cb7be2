"""Find the keys at given ranks (order statistics) without sorting the rows."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

HISTOGRAM_BITS = 11


class _KeyRange(NamedTuple):
    """An inclusive key range [low, high] within a group; ``skipped`` counts the group's rows below ``low``."""

    group: int
    low: int
    high: int
    skipped: int


def find_keys_at_ranks(
    df: DataFrame,
    group_col: Column,
    key_col: Column,
    target_ranks: Iterable[tuple[int, int]],
) -> dict[tuple[int, int], int]:
    """Return the 64-bit key at each (group, rank) in ``target_ranks``. Ranks are 0-based, in ascending key order.

    Each pass narrows the search for every rank to one histogram bin. Only bin counts are shuffled
    and collected, so groups can be of any size; 100 billion hashed keys take four passes.
    """
    pending = {
        (group_id, rank): _KeyRange(group_id, -(1 << 63), (1 << 63) - 1, 0)
        for group_id, rank in target_ranks
    }
    keyed_df = df.select(group_col.alias("member"), key_col.cast("long").alias("key"))
    keys_by_rank = {}
    while pending:
        bins = _compute_histograms(keyed_df, sorted(set(pending.values())))
        next_pending = {}
        for (group_id, rank), key_range in pending.items():
            subrange, count = next(
                (subrange, count)
                for subrange, count in bins[key_range]
                if rank < subrange.skipped + count
            )
            if rank == subrange.skipped or subrange.low == subrange.high:
                keys_by_rank[group_id, rank] = subrange.low
            elif rank == subrange.skipped + count - 1:
                keys_by_rank[group_id, rank] = subrange.high
            else:
                next_pending[group_id, rank] = subrange
        pending = next_pending
    return keys_by_rank


def _compute_histograms(
    keyed_df: DataFrame, ranges: list[_KeyRange]
) -> dict[_KeyRange, list[tuple[_KeyRange, int]]]:
    """Split each of the disjoint key ranges into ascending, non-empty bins with their row counts."""
    when_clauses = " ".join(
        f"WHEN member = {key_range.group} AND key BETWEEN {key_range.low}L AND {key_range.high}L THEN named_struct("
        f"'span', {idx}, 'bin', shiftright(key, {max(0, (key_range.high - key_range.low).bit_length() - HISTOGRAM_BITS)}))"
        for idx, key_range in enumerate(ranges)
    )
    histogram_df = (
        keyed_df.withColumn("place", expr(f"CASE {when_clauses} END"))
        .where(col("place").isNotNull())
        .groupBy("place.span", "place.bin")
        .agg(F.min("key"), F.max("key"), F.count("*"))
    )
    bins = {key_range: [] for key_range in ranges}
    rank_offsets = [key_range.skipped for key_range in ranges]
    for idx, _, low, high, count in sorted(histogram_df.collect()):
        bins[ranges[idx]].append(
            (_KeyRange(ranges[idx].group, low, high, rank_offsets[idx]), count)
        )
        rank_offsets[idx] += count
    return bins
