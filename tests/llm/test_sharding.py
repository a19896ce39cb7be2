import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from widescore.llm import queries
from widescore.llm.sharding import assign_shards, write_shards


def optimal_max_shard_size(texts: list[str | None], n_shards: int) -> int:
    """Return the smallest achievable maximum shard size, using dynamic programming over all shard boundaries."""
    size_by_hash = Counter()
    for encoded in ((text or "").encode() for text in texts):
        size_by_hash[hashlib.sha256(encoded).digest()] += len(encoded) + 16
    offsets = np.cumsum([0, *(size for _, size in sorted(size_by_hash.items()))])
    range_sizes = np.where(
        offsets[:, None] >= offsets, offsets[:, None] - offsets, offsets[-1]
    )
    best_max_sizes = offsets
    for _ in range(n_shards - 1):
        best_max_sizes = np.maximum(range_sizes, best_max_sizes).min(axis=1)
    return best_max_sizes[-1]


def assert_valid_shards(rows: list, texts: list[str | None], n_shards: int) -> None:
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text or ""].add(row.shard)
    assert Counter(row.text for row in rows) == Counter(texts)
    assert sorted(shard_sizes) == list(range(min(n_shards, len(shards_by_text))))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert max(shard_sizes.values()) == optimal_max_shard_size(texts, n_shards)


def generate_variable_length_texts(n: int) -> list[str]:
    rng = random.Random(n)
    return [f"{index}" + "é" * int(rng.lognormvariate(4, 1)) for index in range(n)]


@pytest.mark.parametrize(
    "texts, n_shards",
    [
        (generate_variable_length_texts(900), 7),
        (generate_variable_length_texts(500) + ["hot" * 90] * 250, 12),
        ([f"{n:02d}" for n in range(41)], 40),
    ],
    ids=["varied", "one group holds a third", "ties"],
)
def test_shard_boundaries_are_optimal_with_small_fetch_size(
    spark, configure, monkeypatch, texts, n_shards
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr("widescore.llm.sharding.CELLS_PER_FETCH", 16)
    assert_valid_shards(
        assign_shards(documents(spark, texts), n_shards, carry=["text"]).collect(),
        texts,
        n_shards,
    )


def test_shard_assignment_is_independent_of_partitioning(spark):
    docs = documents(spark, generate_variable_length_texts(200) * 2)
    coalesced_rows, repartitioned_rows = (
        sorted(assign_shards(df, 5).collect())
        for df in (docs.coalesce(1), docs.repartition(7))
    )
    assert coalesced_rows == repartitioned_rows


def test_handles_edge_case_rows(spark):
    texts = EDGE_CASE_TEXTS * 2
    docs = with_conflicting_columns(
        documents(spark, texts, [None, 1, 1] * 6),
        "size",
        "shard",
        "group",
        "start",
        "segment",
    )
    shards = assign_shards(docs, 40, carry=["text", "start", "size"])
    assert shards.columns == ["doc_id", "size", "shard", "slot", "text", "start"]
    assert_valid_shards(shards.collect(), texts, 40)
    assert assign_shards(docs.limit(0), 40).collect() == []


def test_write_shards_stores_documents_in_slot_order(spark, tmp_path, as_if_large):
    texts = generate_variable_length_texts(100)
    write_shards(documents(spark, texts), f"{tmp_path}/shards", 3)
    shard_files = [
        sorted(shard_dir.glob("part-*"))
        for shard_dir in tmp_path.glob("shards/shard=*")
    ]
    shards = [
        [row for file in files for row in pq.read_table(file).to_pylist()]
        for files in shard_files
    ]
    assert [
        [row["slot"] for row in rows] == list(range(len(rows))) for rows in shards
    ] == [True] * 3
    assert sorted(row["text"] for rows in shards for row in rows) == sorted(texts)


def test_balanced_shards_on_sample_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = queries.balanced_shards(spark, data_dir).join(docs, "doc_id").collect()
    assert_valid_shards(
        rows, [doc["text"] for doc in read_sample_rows(data_dir, "documents")], 40
    )
    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert np.ptp(shard_sizes) <= max(row.size for row in rows)
    assert all(row.text_crc32 == zlib.crc32(row.text.encode()) for row in rows)
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
