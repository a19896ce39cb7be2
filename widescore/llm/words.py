"""Tokenize batches of texts into words and shingles, represented as 64-bit hashes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from widescore.llm.arrays import (
    to_byte_buffers,
    lengths_to_offsets,
    sorted_unique,
    span_indices,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Matches a character from a script written without spaces, or non-ASCII punctuation.
NON_ASCII_BREAK_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pN\pM]"


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Words are byte spans of ``data``, where each text is newline-terminated."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, preserving case and punctuation."""
    data, text_offsets = _to_newline_terminated_bytes(texts)
    return _words_from_mask(data, text_offsets, ~is_space(data))


def split_terms(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric runs and single Chinese or Japanese characters, dropping punctuation."""
    data, text_offsets = _to_newline_terminated_bytes(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_BREAK_PATTERN, r" \1 "
        )
    )
    return _words_from_mask(
        data,
        text_offsets,
        in_range(data, "a", "z") | in_range(data, "0", "9") | (data >= 0x80),
    )


def shingle_sets(words: Words, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``shingle_size`` words produces one shingle, or none if it has no words.
    """
    shingle_hashes = window_hashes(words.hashes, shingle_size).view(np.int64)
    return [
        (
            sorted_unique(shingle_hashes[start : end - shingle_size + 1])
            if end - start >= shingle_size
            else window_hashes(words.hashes[start:end], max(end - start, 1)).view(
                np.int64
            )
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` elements."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    chunk_idx = span_indices(np.ones_like(n_extra_chunks), n_extra_chunks)
    chunks = uint64_view[np.repeat(starts[long_spans], n_extra_chunks) + 8 * chunk_idx]
    chunks &= LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_spans], n_extra_chunks) - 8 * chunk_idx, 8)
    ]
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(chunks) + chunk_idx.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(n_extra_chunks)[:-1],
    )
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers that maps nearby values far apart."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for character in characters:
        mask |= data == character
    return mask


def _to_newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return to_byte_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )


def _words_from_mask(
    data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    starts, ends = (
        np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(
        data,
        text_offsets,
        starts,
        ends,
        hash_spans(data, starts, ends),
        starts.searchsorted(text_offsets),
    )
