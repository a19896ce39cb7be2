import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    reference_split_words,
)
from widescore.llm import queries, verification
from widescore.llm.components import connected_components
from widescore.llm.minhash import CirculantMinHash
from widescore.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from widescore.llm.tables import materialize
from widescore.llm.words import mix64
from widescore.session import create_local_dataframe

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(
    texts: dict[int, str | None], width: int, min_percent: int
) -> list[tuple]:
    shingle_sets, inverted_index, component = (
        {},
        defaultdict(list),
        {doc_id: doc_id for doc_id in texts},
    )
    for doc_id, text in texts.items():
        words = reference_split_words((text or "").translate(ASCII_LOWER))
        shingle_sets[doc_id] = shingles = {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= min_percent * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                low, high = sorted([component[doc_id], component[other_id]])
                component |= {
                    member: low for member, root in component.items() if root == high
                }
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in component.items()
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(["this", "that", f"new{rng.random()}"])
    return " ".join(words)


def test_signatures_match_two_permutation_definition():
    minhash = CirculantMinHash.for_similarity(0.85, 1e-6, seed=1)
    shingles = np.random.default_rng(0).integers(-(1 << 63), 1 << 63, 100_000)
    hashes = np.sort(mix64(shingles.view(np.uint64) ^ minhash.salt))
    signature = minhash.signatures([shingles])[0]
    for shift in (0, 1, len(signature) - 1):
        ranks = np.roll(minhash.ranks[: 1 << 16], -shift)
        assert signature[shift] == hashes[ranks[hashes >> 48].argmin()]
    assert (1 - 0.85**minhash.band_rows) ** minhash.n_bands <= 1e-6


def test_signature_and_band_collision_rates_track_jaccard_similarity():
    minhash = CirculantMinHash.for_similarity(0.8, 1e-6, seed=0)
    unions = np.random.default_rng(0).integers(1 << 62, size=(400, 100))
    left = list(unions[:, :90].copy())
    right = list(unions[:, 10:].copy())
    assert (
        minhash.signatures(left) == minhash.signatures(right)
    ).mean() == pytest.approx(0.8, abs=0.01)
    band_matches = minhash.band_keys(left) == minhash.band_keys(right)
    assert band_matches.mean() == pytest.approx(0.8**minhash.band_rows, abs=0.02)
    assert band_matches.any(axis=1).all()


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [sorted(pair) for pair in zip(chain, chain[1:])] + [
        (leaf, 999) for leaf in range(100, 200)
    ]
    roots = connected_components(
        create_local_dataframe(spark, edges, "low long, high long"), materialize
    ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 200), 999)
    ]


@pytest.mark.parametrize(
    "width, min_percent, block_weight", [(5, 80, 1 << 18), (3, 85, 3000)]
)
def test_groups_match_brute_force(spark, monkeypatch, width, min_percent, block_weight):
    monkeypatch.setattr(verification, "BLOCK_WEIGHT", block_weight)
    rng, chain = random.Random(0), [generate_text(1)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    edited_copies = [
        apply_random_edits(generate_text(2), rng.randint(0, 6), rng) for _ in range(120)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 100)} {generate_text(100 + seed, rng.randint(2, 50))}"
        for seed in range(60)
    ]
    texts = [
        *chain,
        *edited_copies,
        *shared_prefix_texts,
        *[generate_text(4)] * 100,
        generate_text(4).upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    ids = rng.sample(range(-(10**12), 10**12), len(texts))
    groups = find_near_duplicates(
        documents(spark, texts, ids), width, min_percent
    ).collect()
    assert sorted(groups) == brute_force_near_duplicates(
        dict(zip(ids, texts)), width, min_percent
    )


def test_tile_count_is_linear_in_block_count_for_large_groups(spark, monkeypatch):
    monkeypatch.setattr(verification, "BLOCK_WEIGHT", 8000)
    original_verify = verification.Blocking.verify
    counts = []

    def verify_spy(blocking, tiles, *args):
        counts.append((tiles.count(), blocking.documents.count()))
        return original_verify(blocking, tiles, *args)

    monkeypatch.setattr(verification.Blocking, "verify", verify_spy)
    rng = random.Random(0)
    near_duplicates = [apply_random_edits(generate_text(0), 1, rng) for _ in range(600)]
    shared_prefix_texts = [
        f"{generate_text(1, 100)} {generate_text(100 + seed, 30)}"
        for seed in range(600)
    ]
    groups = find_near_duplicates(
        documents(spark, near_duplicates + shared_prefix_texts)
    )
    assert groups.where("kept").count() == 1 + len(shared_prefix_texts)
    n_blocks = len(near_duplicates) * (120 + verification.DOCUMENT_WEIGHT) / 8000
    assert sum(n_tiles for n_tiles, _ in counts) <= 1.5 * n_blocks
    assert max(n_docs for _, n_docs in counts) <= len(near_duplicates)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(20)]
    long_text = generate_text(0, 30_000)
    texts = [
        *map(" ".join, [words, words[:17], words[4:]]),
        f"{long_text} end",
        f"{long_text} {generate_text(1, 9000, 'de')}",
    ]
    groups = find_near_duplicates(
        documents(spark, [*texts, long_text]), width=1, min_percent=85
    ).orderBy("doc_id")
    assert [row.component_id for row in groups.collect()] == [0, 0, 2, 3, 4, 3]


def test_deduplication_handles_edge_cases(spark):
    texts = ["same text"] * 5 + [None, None]
    ids = [1, 1, 2, 2, None, 3, 4]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "kept", "component_id", "root", "bands"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [1, None, 3, 4]
    )
    assert find_near_duplicates(docs.limit(0)).collect() == []


def test_groups_match_brute_force_on_sample_data(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(data_dir, "documents")
    }
    assert sorted(
        queries.near_duplicate_groups(spark, data_dir).collect()
    ) == brute_force_near_duplicates(texts, 3, 85)
