"""Exact Jaccard verification of MinHash buckets of any size, in tasks of bounded size.

*Members* are rows of ``bucket``, ``doc_id``, the document's current connected ``component``, and its ``weight``.
Each document is assigned to one group (``home``) with its likely duplicates, and each group is split into *blocks*.
A *tile* is one or two blocks; a task compares its full shingle sets and returns a spanning forest of the matches.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from widescore.llm import arrays
from widescore.llm.tables import Materializer
from widescore.plans.joins import aggregate_for_skew_join

# A document's weight is its shingle count plus a constant, which bounds both the bytes and the documents per block.
BLOCK_WEIGHT = 1 << 18
DOCUMENT_WEIGHT = 384
MATRIX_CELLS = 1 << 21


def filter_by_overlap_bound(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return ``doc_id`` and ``weight`` for documents with enough non-unique shingles to reach ``min_percent``.

    This prunes buckets whose documents only have a long passage in common.
    """
    by_shingle = shingle_sets.select(
        "doc_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_counts = (
        by_shingle.agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_owners"))
        .where(col("n_owners") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("n_private"))
    )
    size = F.size("shingles").cast("long")
    sizes = shingle_sets.groupBy("doc_id").agg(
        F.sum(size).alias("total"), F.min(size).alias("smallest")
    )
    return (
        sizes.join(unique_counts, "doc_id", "left")
        .where(
            100 * (col("total") - coalesce("n_private", lit(0)))
            >= min_percent * col("smallest")
        )
        .select("doc_id", (col("total") + DOCUMENT_WEIGHT).alias("weight"))
    )


def find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with the minimum component id as ``leader``."""
    members = members.drop("leader")
    bounds = aggregate_for_skew_join(
        members,
        "bucket",
        F.min("component").alias("leader"),
        F.max("component").alias("last"),
    )
    return members.join(
        bounds.where(col("leader") < col("last")).drop("last"), "bucket"
    )


@dataclass(frozen=True)
class Blocking:
    """The block assigned to each document (``documents``) and the blocks each bucket spans (``touched``)."""

    documents: DataFrame
    touched: DataFrame

    @classmethod
    def of_documents(cls, members: DataFrame, store: Materializer) -> "Blocking":
        """Group documents by the minimum ``leader`` of their buckets, for use before any edges are known."""
        return cls._divided(
            _with_leader(members).withColumn("bulk", lit(None).cast("long")),
            members,
            store,
        )

    @classmethod
    def of_components(cls, members: DataFrame, store: Materializer) -> "Blocking":
        """Give each large component its own group, and group other documents by their buckets' minimum ``leader``."""
        docs = _with_leader(members)
        component_sizes = aggregate_for_skew_join(
            docs,
            "component",
            F.sum("weight").alias("bulk"),
            count("*").alias("n_documents"),
        )
        large_components = component_sizes.where(
            (col("bulk") >= BLOCK_WEIGHT // 4) & (col("n_documents") > 1)
        ).drop("n_documents")
        return cls._divided(
            docs.join(large_components, "component", "left"), members, store
        )

    @classmethod
    def _divided(
        cls, docs: DataFrame, members: DataFrame, store: Materializer
    ) -> "Blocking":
        """Hash-partition groups into blocks. Each row also stores its group's ``first`` block to avoid later joins."""

        def assign_block(id_column: str) -> Column:
            return xxhash64("home", pmod(xxhash64(id_column), "n_blocks"))

        group_key = when(col("bulk").isNull(), xxhash64("leader")).otherwise(
            xxhash64("component", "bulk")
        )
        docs = docs.withColumn("home", group_key)
        n_blocks = ceil(F.sum("weight") / BLOCK_WEIGHT).alias("n_blocks")
        groups = aggregate_for_skew_join(
            docs, "home", n_blocks, F.min("doc_id").alias("first_id")
        )
        block_columns = assign_block("doc_id").alias("block"), assign_block(
            "first_id"
        ).alias("first")
        documents = store(
            docs.join(groups, "home").select(
                "doc_id", "component", "home", "bulk", *block_columns
            )
        )
        assigned = members.select("bucket", "doc_id").join(documents, "doc_id")
        bucket_blocks = assigned.groupBy("bucket", "home", "bulk", "block", "first")
        return cls(
            documents,
            store(
                bucket_blocks.agg(
                    F.min("component").alias("low"), F.max("component").alias("high")
                )
            ),
        )

    def nearby_tiles(self) -> DataFrame:
        """Pair each group's first block with its own blocks and with the first block of a group sharing a bucket."""
        hubs = aggregate_for_skew_join(
            self.touched, "bucket", F.min("first").alias("hub")
        )
        paired_block = explode(array("block", "hub")).alias("partner")
        return _distinct_tile_pairs(
            self.touched.join(hubs, "bucket").select("first", paired_block),
            "first",
            "partner",
        )

    def remaining_tiles(self) -> DataFrame:
        """Return all block pairs that contain members of the same bucket from different components.

        The blocks of a bucket's largest component are never paired with each other.
        """
        largest = aggregate_for_skew_join(
            self.touched, "bucket", F.max(struct("bulk", "home")).alias("largest")
        )
        left_blocks = self.touched.join(largest, "bucket")
        left_blocks = left_blocks.where(
            col("bulk").isNull() | (col("home") != col("largest.home"))
        )
        right_blocks = self.touched.select(
            "bucket", struct("block", "low", "high").alias("other")
        )
        spans_components = least("low", "other.low") < greatest("high", "other.high")
        # Rebalance so that Spark can split a skewed bucket again in the second join.
        return _distinct_tile_pairs(
            left_blocks.hint("rebalance", "block")
            .join(right_blocks, "bucket")
            .where(spans_components),
            "block",
            "other.block",
        )

    def across_blocks(self, members: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple blocks."""
        multi_block_buckets = aggregate_for_skew_join(
            self.touched, "bucket", count("*").alias("n_blocks")
        ).where(col("n_blocks") > 1)
        return members.join(multi_block_buckets, "bucket", "left_semi")

    def verify(
        self, tiles: DataFrame, shingle_sets: DataFrame, min_percent: int
    ) -> DataFrame:
        """Return edges (``low`` < ``high``) connecting all components that have similar documents in the same tile."""
        blocks = tiles.withColumn(
            "block", explode(array_distinct(array("left", "right")))
        )
        tile_docs = blocks.join(self.documents, "block").join(shingle_sets, "doc_id")
        by_tile = tile_docs.select("left", "right", "component", "shingles").groupBy(
            "left", "right"
        )
        return by_tile.applyInArrow(
            lambda tile: _spanning_links(tile, min_percent), "low long, high long"
        )


def _with_leader(members: DataFrame) -> DataFrame:
    return members.groupBy("doc_id", "component", "weight").agg(
        F.min("leader").alias("leader")
    )


def _distinct_tile_pairs(pairs: DataFrame, column_a: str, column_b: str) -> DataFrame:
    return pairs.select(
        least(column_a, column_b).alias("left"),
        greatest(column_a, column_b).alias("right"),
    ).distinct()


def _spanning_links(tile: pa.Table, min_percent: int) -> pa.Table:
    shingles, offsets = arrays.from_lists(tile["shingles"])
    sizes = np.diff(offsets)
    intersections = _intersection_sizes(shingles, offsets)
    adjacency = (100 + min_percent) * intersections >= min_percent * (
        sizes[:, None] + sizes
    )
    components = tile["component"].to_numpy()
    roots = components.copy()
    unvisited = np.ones(len(sizes), bool)
    for start in components.argsort():
        frontier = np.flatnonzero(adjacency[start]) if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = components[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return pa.table(
        {"low": roots[roots < components], "high": components[roots < components]}
    )


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute intersection sizes for all pairs of different sets from the incidence matrix of non-unique shingles."""
    n_sets = len(offsets) - 1
    _, codes = arrays.factorize(shingles)
    is_shared = np.bincount(codes) > 1
    rows = arrays.offsets_to_row_indices(offsets)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    intersections = np.zeros((n_sets, n_sets), np.int64)
    for start, end in pairwise(
        [*range(0, is_shared.sum(), max(MATRIX_CELLS // n_sets, 1)), is_shared.sum()]
    ):
        in_chunk = (columns >= start) & (columns < end)
        incidence = np.zeros((n_sets, end - start), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections
