"""Load a SentencePiece BPE model into lookup tables."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from widescore.errors import InputError
from widescore.llm.arrays import lookup_sorted

SPACE_MARK = "▁"
# Field numbers and enum values from the SentencePiece model protobuf.
PIECES = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE = 2

NO_PIECE = -1


@dataclass(frozen=True)
class PieceVocabulary:
    """A model's pieces, indexed by id. Loaded once and serialized with the tasks, so executors do not need the file."""

    model_file: bytes
    surfaces: pa.LargeBinaryArray
    kinds: np.ndarray
    scores: np.ndarray
    characters: np.ndarray
    character_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ids: np.ndarray
    joinable_bytes: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> "PieceVocabulary":
        """Load a BPE model with byte fallback and no normalization; raise ``InputError`` for any other model."""
        model_proto = Path(path).read_bytes()
        model_fields = dict(_iter_protobuf_fields(model_proto))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in _iter_protobuf_fields(model_proto)
            if field_number == PIECES
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(model_fields.get(field_number, b"")))
            for field_number in (TRAINER, NORMALIZER)
        )
        texts = [
            entry[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
        ]
        kinds = np.array([entry.get(PIECE_KIND, NORMAL) for entry in entries], np.int8)
        piece_to_id = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if kinds[piece_id] == NORMAL
        }
        requirements = {
            "a merge-type (BPE) vocabulary": trainer.get(MODEL_TYPE) == BPE,
            "byte fallback": trainer.get(BYTE_FALLBACK),
            "no normalization rules": not normalizer.get(CHARACTER_MAP)
            and not model_fields.get(DENORMALIZER),
            "all spaces kept": not normalizer.get(SQUEEZE_SPACES, 1)
            and normalizer.get(ESCAPE_SPACES, 1),
            "a space before the first word": normalizer.get(DUMMY_PREFIX, 1)
            and not trainer.get(SPACE_AS_SUFFIX),
            "no user-defined or unused pieces": np.isin(
                kinds, [NORMAL, UNKNOWN, CONTROL, BYTE]
            ).all(),
            "a piece for each character that it merges": set("".join(piece_to_id))
            <= piece_to_id.keys(),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise InputError(
                f"The SentencePiece model {path} must have {', '.join(unmet)}"
            )

        special_surfaces = {
            UNKNOWN: trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()),
            CONTROL: b"",
        }
        surfaces = [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special_surfaces.get(kind, text.encode())
            )
            for text, kind in zip(texts, kinds.tolist())
        ]
        characters = sorted(
            (ord(text), piece_id)
            for text, piece_id in piece_to_id.items()
            if len(text) == 1
        )
        merges = sorted(
            (
                piece_to_id[text[:split]] * len(texts) + piece_to_id[text[split:]],
                piece_id,
            )
            for text, piece_id in piece_to_id.items()
            for split in range(1, len(text))
            if text[:split] in piece_to_id and text[split:] in piece_to_id
        )
        scores = [
            struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        ]
        return cls(
            model_file=model_proto,
            surfaces=pa.array(surfaces, pa.large_binary()),
            kinds=kinds,
            scores=np.array([*scores, -np.inf], np.float32),
            characters=np.array(
                [code_point for code_point, _ in characters], np.uint32
            ),
            character_ids=np.array([piece_id for _, piece_id in characters], np.int32),
            byte_ids=np.array(
                sorted(np.flatnonzero(kinds == BYTE), key=surfaces.__getitem__),
                np.int32,
            ),
            pairs=np.array([pair_key for pair_key, _ in merges], np.int64),
            pair_ids=np.array([piece_id for _, piece_id in merges], np.int32),
            joinable_bytes=_joinable_bytes(
                [surfaces[piece_id] for piece_id in piece_to_id.values()]
            ),
        )

    def __len__(self) -> int:
        return len(self.kinds)

    def library(self, opens_with_space: bool = True) -> SentencePieceProcessor:
        """The same model in the sentencepiece library. A repeated field of the file overrides the earlier one."""
        override = bytes([NORMALIZER << 3 | 2, 2, DUMMY_PREFIX << 3, opens_with_space])
        return SentencePieceProcessor(model_proto=self.model_file + override)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or ``NO_PIECE``, whose score is negative infinity."""
        return lookup_sorted(
            self.pairs,
            self.pair_ids,
            left.astype(np.int64) * len(self) + right,
            NO_PIECE,
        )


def _joinable_bytes(surfaces: list[bytes]) -> np.ndarray:
    """Return a mask of byte pairs that can be adjacent within a piece or character, indexed by big-endian value."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for pair in {pair for surface in surfaces for pair in zip(surface, surface[1:])}:
        joinable[pair] = True
    return joinable.ravel()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            length, start = (
                _read_varint(message, position)
                if wire_type == 2
                else (4 if wire_type == 5 else 8, position)
            )
            value = message[start : start + length]
            position = start + length
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
