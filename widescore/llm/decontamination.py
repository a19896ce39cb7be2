"""Benchmark contamination detection using size-partitioned MinHash containment search.

Containment is the fraction of a benchmark item's shingles that occur in a document. Jaccard similarity is
unsuitable here: a question quoted in a book has almost no similarity to the book. Only the items are sketched,
using their smallest shingle hashes; each min-hash occurs in a document with probability equal to the containment.

Items are partitioned by size, and each partition has its own sketch length. That length exceeds the number
of missing shingles allowed for the partition's largest item, so candidate generation has no false negatives.
Candidates are then verified against the full shingle sets.

Document texts are scanned once and never shuffled. Each task uses a size-capped Bloom filter to discard
shingles that occur in no item. All later steps are joins, so the benchmark can be of any size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_or,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    floor,
    log2,
    md5,
    shiftright,
    struct,
    to_json,
    unhex,
)

from widescore.errors import InputError
from widescore.llm.batches import map_blocks, sanitized_text, with_computed_columns
from widescore.llm.tables import materialize, exclude_documents, temp_tables
from widescore.llm.words import shingle_sets, split_terms, window_hashes

EXTRA_MIN_HASHES = 3
FILTER_BITS_PER_SHINGLE = 256
MAX_FILTER_BITS = 1 << 29
FILTER_SHIFTS = (0, 17, 34)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over hashes. Once it reaches its size cap, more hashes only raise the false positive rate."""

    slots: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, n_hashes: int) -> "BloomFilter":
        n_bits = min(
            1 << max(n_hashes * FILTER_BITS_PER_SHINGLE, 64).bit_length(),
            MAX_FILTER_BITS,
        )
        bit_indices = [
            shiftright("hash", shift).bitwiseAND(n_bits - 1) for shift in FILTER_SHIFTS
        ]
        nonzero_slots = (
            hashes.select(explode(array(*bit_indices)).alias("bit"))
            .groupBy(shiftright("bit", 6).cast("int").alias("slot"))
            .agg(bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
            .toArrow()
        )
        slots = np.zeros(n_bits // 64, np.int64)
        slots[nonzero_slots["slot"].to_numpy()] = nonzero_slots["bits"].to_numpy()
        return cls(slots)

    def positions_of_members(self, hashes: np.ndarray) -> np.ndarray:
        positions = np.arange(len(hashes))
        for shift in FILTER_SHIFTS:
            bit_indices = (hashes[positions] >> shift) & (64 * len(self.slots) - 1)
            positions = positions[
                (self.slots[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
            ]
        return positions


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Match documents to ``benchmark`` items (``item_id``, ``text``) with at least ``min_percent`` containment.

    Returns ``doc_id``, ``item_id``, ``n_shared``, ``n_item_shingles`` and ``containment``. A shingle is ``width``
    consecutive words, ignoring case and punctuation; a shorter item must match as a whole phrase.

    Null and empty texts on either side never match. Rows with the same ``doc_id``, including null, are treated as
    one document, and items are deduplicated. Items with the same text but different ids are reported separately.
    Other columns are ignored. The result is empty if either input is empty.
    """
    if width < 1 or not 0 < min_percent <= 100:
        raise InputError(
            "The shingle width must be positive, and the containment between 1 and 100 percent"
        )
    with temp_tables(docs.sparkSession, "decontamination") as store:
        items = store(_build_item_shingle_sets(benchmark, width))
        doc_shingles = store(_prefilter_shingles(docs, items))
        n_shared = F.size(array_intersect("shingles", "found")).cast("long")
        return materialize(
            _find_candidate_pairs(doc_shingles, items, min_percent)
            .join(items, "item")
            .join(doc_shingles, doc_shingles["doc_id"].eqNullSafe(col("candidate_id")))
            .select("doc_id", "item_id", n_shared.alias("n_shared"), "n_item_shingles")
            .where(100 * col("n_shared") >= min_percent * col("n_item_shingles"))
            .withColumn("containment", col("n_shared") / col("n_item_shingles"))
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Drop the documents reported by ``find_contamination``. Rows with a null ``doc_id`` are kept."""
    return exclude_documents(
        docs,
        find_contamination(docs, benchmark, width, min_percent)
        .select("doc_id")
        .distinct(),
    )


def _build_item_shingle_sets(benchmark: DataFrame, width: int) -> DataFrame:
    def compute_shingles(texts: pa.Array) -> dict:
        words = split_terms(texts)
        return {
            "width": np.minimum(np.diff(words.offsets), width),
            "shingles": shingle_sets(words, width),
        }

    items = benchmark.select("item_id", "text")
    return (
        with_computed_columns(
            items,
            [sanitized_text()],
            compute_shingles,
            "width int, shingles array<long>",
        )
        .where(col("width") > 0)
        .drop("text")
        .distinct()
        .withColumn("item", unhex(md5(to_json(struct("item_id", "shingles")))))
        .withColumn("n_item_shingles", F.size("shingles").cast("long"))
    )


def _prefilter_shingles(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``found``: the shingles shared with any item, plus Bloom filter false positives."""
    n_shingles, widths = items.agg(
        F.sum("n_item_shingles"), collect_set("width")
    ).first()
    bloom_filter = BloomFilter.of(
        items.select(explode("shingles").alias("hash")), n_shingles or 0
    )

    def probe_bloom_filter(texts: pa.Array, doc_ids: pa.Array) -> dict:
        words = split_terms(texts)
        hits = [np.empty((0, 2), np.int64)]
        for width in widths:
            windows = window_hashes(words.hashes, width).view(np.int64)
            starts = bloom_filter.positions_of_members(windows)
            row_indices = words.offsets.searchsorted(starts, "right") - 1
            hits.append(
                np.column_stack([row_indices, windows[starts]])[
                    starts + width <= words.offsets[row_indices + 1]
                ]
            )
        row_indices, hashes = np.concatenate(hits).T
        return {"doc_id": doc_ids.take(row_indices), "hash": hashes}

    hits = map_blocks(
        docs.select(sanitized_text(), col("doc_id").cast("long")),
        probe_bloom_filter,
        "doc_id long, hash long",
    )
    return hits.groupBy("doc_id").agg(collect_set("hash").alias("found"))


def _find_candidate_pairs(
    doc_shingles: DataFrame, items: DataFrame, min_percent: int
) -> DataFrame:
    """Return (``candidate_id``, ``item``) pairs whose missing min-hashes are within the missing-shingle limit."""

    def max_missing(size: Column) -> Column:
        return floor(size * (100 - min_percent) / 100)

    size = col("n_item_shingles")
    partition_bound = F.pow(2, ceil(log2(size)))
    sketch = F.slice(
        "shingles", 1, (max_missing(partition_bound) + EXTRA_MIN_HASHES).cast("int")
    )
    min_hashes = items.select(
        "item",
        (F.size(sketch) - max_missing(size)).alias("needed"),
        explode(sketch).alias("hash"),
    )
    return (
        doc_shingles.select(
            col("doc_id").alias("candidate_id"), explode("found").alias("hash")
        )
        .join(min_hashes, "hash")
        .groupBy("candidate_id", "item", "needed")
        .count()
        .where(col("count") >= col("needed"))
        .select("candidate_id", "item")
    )
