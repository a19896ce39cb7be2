"""Language-independent text structure statistics."""

import numpy as np

from widescore.llm.arrays import (
    factorize,
    offsets_to_row_indices,
    row_sums,
    is_utf8_start_byte,
)
from widescore.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    hash_spans,
    is_any_of,
    is_space,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3
COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def structure_counts(words: Words) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS_SCHEMA`` columns for each text.

    ``word_chars`` counts the code points in words and ``n_symbols`` counts occurrences of ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by a trigram that occurs more than once in the text, including its first occurrence.
    """
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": row_sums(
            is_utf8_start_byte(words.data) & ~is_space(words.data), words.text_offsets
        ),
        "n_symbols": row_sums(is_any_of(words.data, SYMBOLS), words.text_offsets),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(words: Words) -> np.ndarray:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends + 1])[:-1]
    has_word = words.starts.searchsorted(starts) < words.starts.searchsorted(ends)
    starts, ends = starts[has_word], ends[has_word]
    offsets = starts.searchsorted(words.text_offsets)
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[
        np.unique(
            _salt_hashes_by_text(
                hash_spans(words.data, starts, ends), offsets_to_row_indices(offsets)
            ),
            return_index=True,
        )[1]
    ] = 0
    return row_sums(is_duplicate, offsets)


def _count_repeated_words(words: Words) -> np.ndarray:
    row_indices = offsets_to_row_indices(words.offsets)
    ngram_hashes = window_hashes(words.hashes, REPEAT_WIDTH)
    valid_starts = np.flatnonzero(
        row_indices[: len(ngram_hashes)] == row_indices[REPEAT_WIDTH - 1 :]
    )
    _, codes = factorize(
        _salt_hashes_by_text(ngram_hashes[valid_starts], row_indices[valid_starts])
    )
    repeated_starts = valid_starts[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(len(row_indices), bool)
    for offset in range(REPEAT_WIDTH):
        is_covered[repeated_starts + offset] = True
    return row_sums(is_covered, words.offsets)


def _salt_hashes_by_text(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with their row index so that they only match within the same text."""
    return hashes + row_indices.astype(np.uint64) * GOLDEN_RATIO_64
