"""SentencePiece encoding and decoding for BPE vocabularies.

Encoding starts from single characters. Adjacent pairs that form a piece are *merge candidates*; the
highest-scoring pair is merged, with ties going to the leftmost, and its two neighbouring pairs are recomputed.

No merge can span two bytes that are never adjacent in any piece. Texts are split at these boundaries into
*segments*, and each distinct segment of an Arrow batch is encoded once. No shuffle is needed.
"""

import heapq
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from widescore.llm import arrays
from widescore.llm.batches import sanitized_text, with_computed_columns
from widescore.llm.piece_vocabulary import (
    CONTROL,
    NO_PIECE,
    NORMAL,
    SPACE_MARK,
    PieceVocabulary,
)

IDS, DECODED = "ids array<int>", "decoded string"
ENCODING_BLOCK_BYTES = 2 << 20
MAX_VECTORIZED_SYMBOLS = 48


def encode(
    docs: DataFrame, vocabulary: PieceVocabulary, check_every: int = 32
) -> DataFrame:
    """Add ``ids``, the piece ids of the full ``text``, without BOS or EOS tokens.

    Every segment of every text is checked against the sentencepiece library, and any mismatch fails the job.
    Segmentation is also checked, on the first text of each batch and every ``check_every``-th after it.

    Null and empty texts produce no ids. All rows, including duplicates, and all other columns are preserved;
    an existing ``ids`` column is overwritten.
    """
    return with_computed_columns(
        docs,
        [sanitized_text()],
        _make_encoder(vocabulary, check_every),
        IDS,
        ENCODING_BLOCK_BYTES,
    )


def decode(
    df: DataFrame, vocabulary: PieceVocabulary, check_every: int = 32
) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, checking every ``check_every``-th row of a batch against sentencepiece.

    A null or empty list decodes to an empty string, null ids are skipped, and each invalid UTF-8 byte becomes
    U+FFFD. An out-of-range id fails the job. An existing ``decoded`` column is overwritten.
    """
    return with_computed_columns(
        df, [col("ids")], _make_decoder(vocabulary, check_every), DECODED
    )


def round_trip(
    docs: DataFrame, vocabulary: PieceVocabulary, check_every: int = 32
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one step, so that a task needs one Python worker rather than two."""
    encoder = _make_encoder(vocabulary, check_every)
    decoder = _make_decoder(vocabulary, check_every)

    def round_trip_block(texts: pa.Array) -> dict:
        encoded = encoder(texts)
        return encoded | decoder(encoded["ids"])

    return with_computed_columns(
        docs,
        [sanitized_text()],
        round_trip_block,
        f"{IDS}, {DECODED}",
        ENCODING_BLOCK_BYTES,
    )


def encode_texts(
    texts: pa.Array,
    vocabulary: PieceVocabulary,
    checker: SentencePieceProcessor | None = None,
) -> pa.ListArray:
    """Encode a block of texts into piece ids, validating each distinct segment against ``checker`` if given."""
    unescaped = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    data, offsets = arrays.to_byte_buffers(
        pc.if_else(
            pc.equal(unescaped, ""), "", pc.binary_join_element_wise("", unescaped, " ")
        )
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable_bytes[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = arrays.to_binary(data, boundaries).dictionary_encode()
    distinct_encodings = _apply_bpe_merges(
        *_initial_symbols(segments.dictionary, vocabulary), vocabulary
    )
    if checker is not None:
        _check_against_reference(
            distinct_encodings,
            checker.encode(
                segments.dictionary.cast(pa.string()).to_pylist(), num_threads=1
            ),
        )
    encoded = distinct_encodings.take(segments.indices)
    return arrays.to_lists(
        encoded.values, encoded.offsets.to_numpy()[boundaries.searchsorted(offsets)]
    )


def decode_ids(ids: pa.ListArray, vocabulary: PieceVocabulary) -> pa.Array:
    """Decode a block of piece id lists into texts."""
    pieces, offsets = arrays.from_lists(ids)
    if len(pieces) and not 0 <= pieces.min() <= pieces.max() < len(vocabulary):
        raise ValueError(f"Piece ids must lie between 0 and {len(vocabulary) - 1}")
    non_control_mask = vocabulary.kinds[pieces] != CONTROL
    pieces = pieces[non_control_mask]
    offsets = arrays.lengths_to_offsets(arrays.row_sums(non_control_mask, offsets))
    data, piece_offsets = arrays.to_byte_buffers(vocabulary.surfaces.take(pieces))
    starts_with_normal_piece = np.append(vocabulary.kinds[pieces] == NORMAL, False)[
        offsets[:-1]
    ]
    texts = arrays.to_binary(data, piece_offsets[offsets]).to_pylist()
    return pa.array(
        [
            _decode_utf8(text.removeprefix(b" ") if strip_prefix else text)
            for text, strip_prefix in zip(texts, starts_with_normal_piece)
        ],
        pa.string(),
    )


def _make_encoder(
    vocabulary: PieceVocabulary, check_every: int
) -> Callable[[pa.Array], dict]:
    processor = vocabulary.library()
    segment_processor = vocabulary.library(opens_with_space=False)

    def encode_block(texts: pa.Array) -> dict:
        ids = encode_texts(texts, vocabulary, segment_processor)
        _check_against_reference(
            ids[::check_every],
            processor.encode(texts[::check_every].to_pylist(), num_threads=1),
        )
        return {"ids": ids}

    return encode_block


def _make_decoder(
    vocabulary: PieceVocabulary, check_every: int
) -> Callable[[pa.ListArray], dict]:
    processor = vocabulary.library()

    def decode_block(ids: pa.ListArray) -> dict:
        ids = _drop_null_ids(ids)
        texts = decode_ids(ids, vocabulary)
        _check_against_reference(
            texts[::check_every],
            [
                processor.decode(row) if row else ""
                for row in ids[::check_every].to_pylist()
            ],
        )
        return {"decoded": texts}

    return decode_block


def _initial_symbols(
    segments: pa.Array, vocabulary: PieceVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Map each character to a piece, falling back to one piece per byte for out-of-vocabulary characters."""
    data, offsets = arrays.to_byte_buffers(segments)
    is_start_byte = arrays.is_utf8_start_byte(data)
    char_ids = arrays.lookup_sorted(
        vocabulary.characters,
        vocabulary.character_ids,
        arrays.code_points(data),
        NO_PIECE,
    )
    pieces = char_ids[np.cumsum(is_start_byte) - 1]
    is_symbol = is_start_byte | (pieces == NO_PIECE)
    symbols = np.where(pieces == NO_PIECE, vocabulary.byte_ids[data], pieces)[is_symbol]
    return symbols, arrays.lengths_to_offsets(arrays.row_sums(is_symbol, offsets))


def _apply_bpe_merges(
    symbols: np.ndarray, offsets: np.ndarray, vocabulary: PieceVocabulary
) -> pa.ListArray:
    """Apply BPE merges to every segment until no candidates remain.

    Short segments are vectorized as the rows of a matrix. A merge shortens a row by one, so each
    iteration adds the segments of the next smaller length. Long segments keep their candidates in a heap.
    """
    lengths = np.diff(offsets)
    result = np.full(len(symbols), NO_PIECE, np.int32)
    for segment in np.flatnonzero(lengths > MAX_VECTORIZED_SYMBOLS):
        span = slice(offsets[segment], offsets[segment + 1])
        result[span] = _merge_by_heap(symbols[span], vocabulary)

    starts = np.empty(0, np.int64)
    rows, candidates = (
        np.empty((0, MAX_VECTORIZED_SYMBOLS - delta), np.int32) for delta in (0, 1)
    )
    for length in range(MAX_VECTORIZED_SYMBOLS, 1, -1):
        new_starts = offsets[:-1][lengths == length]
        new_rows = symbols[new_starts[:, None] + np.arange(length)]
        starts = np.concatenate([starts, new_starts])
        rows = np.concatenate([rows, new_rows])
        candidates = np.concatenate(
            [candidates, vocabulary.merged(new_rows[:, :-1], new_rows[:, 1:])]
        )
        done = candidates.max(axis=1) == NO_PIECE
        result[starts[done, None] + np.arange(length)] = rows[done]
        starts = starts[~done]
        rows, candidates = _merge_best_pairs(rows[~done], candidates[~done], vocabulary)
    result[starts] = rows[:, 0]
    singleton_starts = offsets[:-1][lengths == 1]
    result[singleton_starts] = symbols[singleton_starts]
    is_piece = result != NO_PIECE
    return arrays.to_lists(
        result[is_piece], arrays.lengths_to_offsets(arrays.row_sums(is_piece, offsets))
    )


def _merge_best_pairs(
    rows: np.ndarray, candidates: np.ndarray, vocabulary: PieceVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the highest-scoring pair in every row, and recompute the candidates on both sides of it."""
    n_rows, n_pairs = candidates.shape
    row_indices = np.arange(n_rows)
    best = vocabulary.scores[candidates].argmax(axis=1)
    keep_mask = np.arange(n_pairs + 1) != best[:, None]
    rows = rows[keep_mask].reshape(n_rows, n_pairs)
    rows[row_indices, best] = candidates[row_indices, best]
    candidates = candidates[keep_mask[:, :-1]].reshape(n_rows, n_pairs - 1)
    for position in (best - 1, best):
        row = np.flatnonzero((position >= 0) & (position < n_pairs - 1))
        candidates[row, position[row]] = vocabulary.merged(
            rows[row, position[row]], rows[row, position[row] + 1]
        )
    return rows, candidates


def _merge_by_heap(symbols: np.ndarray, vocabulary: PieceVocabulary) -> list[int]:
    """Apply BPE merges to one segment of any length, leaving ``NO_PIECE`` at positions vacated by a merge."""
    pieces, n_symbols = symbols.tolist(), len(symbols)
    next_index = list(range(1, n_symbols + 1))
    prev_index = list(range(-1, n_symbols))
    heap: list[tuple] = []

    def push_candidates(left_indices: list[int]) -> None:
        left_indices = [
            left for left in left_indices if left >= 0 and next_index[left] < n_symbols
        ]
        pairs = [(pieces[left], pieces[next_index[left]]) for left in left_indices]
        merged = vocabulary.merged(*np.array(pairs, np.int64).reshape(-1, 2).T).tolist()
        for left, pair, piece in zip(left_indices, pairs, merged):
            if piece != NO_PIECE:
                heapq.heappush(
                    heap, (-float(vocabulary.scores[piece]), left, pair, piece)
                )

    push_candidates(list(range(n_symbols)))
    while heap:
        _, left, pair, piece = heapq.heappop(heap)
        right = next_index[left]
        if right < n_symbols and (pieces[left], pieces[right]) == pair:
            pieces[left], pieces[right] = piece, NO_PIECE
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            push_candidates([prev_index[left], left])
    return pieces


def _drop_null_ids(ids: pa.ListArray) -> pa.ListArray:
    values = ids.flatten()
    offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    if values.null_count:
        offsets = arrays.lengths_to_offsets(
            arrays.row_sums(values.is_valid().to_numpy(zero_copy_only=False), offsets)
        )
    return arrays.to_lists(values.drop_null(), offsets)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def _check_against_reference(actual: pa.Array, expected: list) -> None:
    if not actual.equals(pa.array(expected, actual.type)):
        raise RuntimeError(
            "A batch differs from what the sentencepiece library makes of it"
        )
