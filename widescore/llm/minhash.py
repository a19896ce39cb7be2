"""Circulant MinHash (Li and Li, "C-MinHash", 2022) with LSH banding."""

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from widescore.llm.words import GOLDEN_RATIO_64, mix64

CELL_BITS = 16
MIN_BAND_PROBABILITY = 0.25
MAX_BAND_ROWS = 32
SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes a full MinHash signature from two permutations.

    The first hashes the shingles, and the leading bits of each hash select its cell. The second ranks the
    cells and is circularly shifted by one for each successive signature position. A shingle's ranks under
    all shifts are therefore contiguous in memory.
    """

    n_bands: int
    band_rows: int
    salt: np.uint64
    ranks: np.ndarray
    cells_by_rank: np.ndarray

    @classmethod
    def for_similarity(
        cls, similarity: float, false_negative_rate: float, seed: int
    ) -> "CirculantMinHash":
        """Choose bands so two sets of this Jaccard similarity share none with probability at most ``false_negative_rate``."""
        band_rows = max(
            (
                rows
                for rows in range(1, MAX_BAND_ROWS + 1)
                if similarity**rows >= MIN_BAND_PROBABILITY
            ),
            default=1,
        )
        n_bands = (
            math.ceil(
                math.log(false_negative_rate) / math.log1p(-(similarity**band_rows))
            )
            if similarity < 1
            else 1
        )
        rng = np.random.default_rng(seed)
        ranks = rng.permutation(1 << CELL_BITS).astype(np.uint16)
        wrapped_ranks = np.resize(ranks, len(ranks) + n_bands * band_rows - 1)
        return cls(
            n_bands,
            band_rows,
            rng.integers(1 << 64, dtype=np.uint64),
            wrapped_ranks,
            ranks.argsort().astype(np.uint16),
        )

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the signature of each non-empty set: for each shift, the smallest hash in the minimum-rank cell."""
        length = self.n_bands * self.band_rows
        ranks_by_cell = sliding_window_view(self.ranks, length)
        shifts = np.arange(length, dtype=np.uint16)
        signatures = np.empty((len(shingle_sets), length), np.uint64)
        for signature, shingles in zip(signatures, shingle_sets):
            hashes = np.sort(mix64(shingles.view(np.uint64) ^ self.salt))
            cells = (hashes >> (64 - CELL_BITS)).astype(np.intp)
            min_ranks = ranks_by_cell[cells[0]]
            for start in range(0, len(cells), SHINGLES_PER_STEP):
                min_ranks = np.minimum(
                    min_ranks,
                    ranks_by_cell[cells[start : start + SHINGLES_PER_STEP]].min(axis=0),
                )
            min_rank_cells = (self.cells_by_rank[min_ranks] - shifts).astype(np.uint64)
            signature[:] = hashes[
                hashes.searchsorted(min_rank_cells << (64 - CELL_BITS))
            ]
        return signatures

    def band_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket key per non-empty set and band. Sets share a key if all rows of that band match."""
        signatures = self.signatures(shingle_sets)
        positional_hashes = mix64(
            signatures
            + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
        )
        return (
            positional_hashes.reshape(len(shingle_sets), self.n_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )
