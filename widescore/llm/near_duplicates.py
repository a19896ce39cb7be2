"""Near-duplicate document clustering: Circulant MinHash, LSH banding, and exact Jaccard verification.

Documents that share a band key fall in the same *bucket*. A bucket may hold much of the corpus, so its pairs are
never materialized, yet a pair is only skipped if it provably cannot change the clusters:

1. Documents with identical shingle sets are linked directly, and one is chosen as their representative.
2. A document with too many shingles that no other candidate has cannot match, and is pruned from its buckets.
3. The rest are packed into blocks of bounded size, and a number of block pairs that is linear in the data is
   verified. This resolves typical clusters, and connects the bulk of very large ones.
4. If a bucket still spans several clusters, the blocks of different clusters are verified against each other.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from widescore.errors import InputError
from widescore.llm import arrays, verification
from widescore.llm.batches import map_blocks, sanitized_text
from widescore.llm.components import (
    connected_components,
    merge_roots,
    replace_with_roots,
)
from widescore.llm.minhash import CirculantMinHash
from widescore.llm.tables import (
    Materializer,
    broadcast_if_small,
    materialize,
    exclude_documents,
    temp_tables,
)
from widescore.llm.words import shingle_sets, split_words
from widescore.plans.joins import aggregate_for_skew_join


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    false_negative_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Text is ASCII-lowercased and split on ASCII whitespace. A document's shingle set is its distinct n-grams of
    ``width`` words, or its whole word sequence if that is shorter. Documents are linked if the Jaccard similarity of
    their full sets is at least ``min_percent``. ``component_id`` is the smallest id in the connected component, and
    that document is kept. Banding misses a pair exactly at the threshold with probability ``false_negative_rate``,
    and more similar pairs less often.

    A null text or one without words has no shingles and no links. Rows that share a ``doc_id`` are all returned,
    and are treated as one document with the links of all its texts. A row with a null id is never linked and is kept.
    Other columns are ignored, and empty input returns no rows.
    """
    if width < 1 or not 0 < min_percent <= 100:
        raise InputError(
            "The shingle width must be positive, and the similarity between 1 and 100 percent"
        )
    texts = docs.select("text", col("doc_id").cast("long"))
    minhash = CirculantMinHash.for_similarity(
        min_percent / 100, false_negative_rate, seed
    )
    with temp_tables(docs.sparkSession, "near-duplicates") as store:
        signatures = store(_compute_signatures(texts, width, minhash))
        valid_signatures = signatures.where(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        members = store(_find_candidate_buckets(valid_signatures))
        candidate_sets = store(
            _build_shingle_sets(
                texts, store(members.select("doc_id").distinct()), width
            )
        )
        roots = _cluster_documents(
            _link_identical_sets(valid_signatures),
            members,
            candidate_sets,
            min_percent,
            store,
        )
        clustered = replace_with_roots(
            signatures.select("doc_id", "n_shingles", col("doc_id").alias("root")),
            "root",
            roots,
        )
        is_representative = col("doc_id").eqNullSafe(col("component_id"))
        return materialize(
            clustered.withColumnRenamed("root", "component_id").withColumn(
                "kept", is_representative
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep one full row per ``find_near_duplicates`` cluster, choosing arbitrarily among rows that share an id."""
    clusters = find_near_duplicates(docs, width, min_percent).where(
        col("doc_id").isNotNull()
    )
    duplicates = materialize(
        clusters.groupBy("doc_id", "kept")
        .count()
        .where(~col("kept") | (col("count") > 1))
    )
    unique_docs = exclude_documents(docs, duplicates)
    repeated_ids = duplicates.where("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    )


def _shingle_texts(texts: pa.Array, width: int) -> list[np.ndarray]:
    return shingle_sets(split_words(pc.ascii_lower(texts)), width)


def _compute_signatures(
    texts: DataFrame, width: int, minhash: CirculantMinHash
) -> DataFrame:
    def hash_block(block: pa.Array, doc_ids: pa.Array) -> dict:
        sets = _shingle_texts(block, width)
        sizes = np.array([len(shingles) for shingles in sets])
        band_keys = minhash.band_keys([shingles for shingles in sets if len(shingles)])
        return {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "bands": arrays.to_lists(
                band_keys.ravel(),
                arrays.lengths_to_offsets((sizes > 0) * minhash.n_bands),
            ),
        }

    schema = "doc_id long, n_shingles long, fingerprint binary, bands array<long>"
    return map_blocks(texts.select(sanitized_text(), "doc_id"), hash_block, schema)


def _build_shingle_sets(
    texts: DataFrame, candidate_ids: DataFrame, width: int
) -> DataFrame:
    candidates = texts.join(
        broadcast_if_small(candidate_ids), "doc_id", "left_semi"
    ).select(sanitized_text(), "doc_id")
    schema = "doc_id long, shingles array<long>"
    return map_blocks(
        candidates,
        lambda block, doc_ids: {
            "doc_id": doc_ids,
            "shingles": _shingle_texts(block, width),
        },
        schema,
    )


def _link_identical_sets(signatures: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the smallest ``doc_id`` with the same shingle set."""
    with_min_id = signatures.join(
        aggregate_for_skew_join(
            signatures, "fingerprint", F.min("doc_id").alias("low")
        ),
        "fingerprint",
    )
    return with_min_id.where(col("low") < col("doc_id")).select(
        "low", col("doc_id").alias("high")
    )


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``doc_id`` for distinct shingle sets that share a band, using each set's smallest id."""
    representatives = signatures.groupBy("fingerprint", "bands").agg(
        F.min("doc_id").alias("doc_id")
    )
    members = representatives.select(explode("bands").alias("bucket"), "doc_id")
    shared_buckets = aggregate_for_skew_join(
        members, "bucket", count("*").alias("n_members")
    ).where(col("n_members") > 1)
    return members.join(shared_buckets, "bucket", "left_semi")


def _cluster_documents(
    known_edges: DataFrame,
    members: DataFrame,
    candidate_sets: DataFrame,
    min_percent: int,
    store: Materializer,
) -> DataFrame:
    """Return the component root of every document that is not itself a root."""
    members = members.join(
        store(verification.filter_by_overlap_bound(candidate_sets, min_percent)),
        "doc_id",
    )
    members = store(
        verification.find_unresolved_members(
            members.withColumn("component", col("doc_id"))
        )
    )
    first_pass = verification.Blocking.of_documents(members, store)
    edges = first_pass.verify(first_pass.nearby_tiles(), candidate_sets, min_percent)
    roots = connected_components(store(edges.unionByName(known_edges)), store)

    members = store(
        verification.find_unresolved_members(
            replace_with_roots(first_pass.across_blocks(members), "component", roots)
        )
    )
    if members.isEmpty():
        return roots
    second_pass = verification.Blocking.of_components(members, store)
    edges = store(
        second_pass.verify(second_pass.remaining_tiles(), candidate_sets, min_percent)
    )
    return (
        roots
        if edges.isEmpty()
        else merge_roots(roots, connected_components(edges, store))
    )
