"""Text quality rules based on tokenizer fertility, measured with public vocabularies.

Prose in a given language tokenizes at a stable rate. Markup, all-caps text and encoding errors produce more
tokens or trigger byte fallback, and repetition lowers token entropy. Typical values vary by language and
script, so each gets its own tolerance bands, estimated from all of its documents.
"""

import base64
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    percentile,
    rint,
    struct,
    when,
)

from widescore.llm import arrays
from widescore.llm.batches import sanitized_text, with_computed_columns
from widescore.llm.piece_vocabulary import BYTE, PieceVocabulary
from widescore.llm.pieces import encode_texts
from widescore.llm.structure import COUNTS_SCHEMA, structure_counts
from widescore.llm.tables import materialize
from widescore.llm.words import Words, split_words
from widescore.plans.joins import aggregate_for_skew_join

BLOCK_BYTES = 3 << 20
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Entropy is normalized by the maximum entropy of this many distinct tokens, or of the text's token count if lower.
ENTROPY_TOKENS = 256
# Standard byte-level BPE pre-tokenization for words without spaces; long runs are split to keep merge time linear.
WORD_PARTS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}{1,100}| ?\p{N}{1,100}| ?[^ \p{L}\p{N}]{1,100}"
)
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Hangul",
    "Hiragana",
    "Han",
)
OTHER_SCRIPT = "Other"


@dataclass(frozen=True)
class Tokenizer:
    """Encodes each word to token ids as if preceded by a space, and flags the ids of byte-fallback tokens."""

    encode_words: Callable[[pa.Array], pa.ListArray]
    is_fallback: np.ndarray

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "Tokenizer":
        vocabulary = PieceVocabulary.load(path)
        return cls(
            partial(encode_texts, vocabulary=vocabulary), vocabulary.kinds == BYTE
        )

    @classmethod
    def from_ranks(cls, path: str | Path) -> "Tokenizer":
        """Load a byte-level ``.tiktoken`` file. Tokens that are not valid UTF-8 on their own count as fallback."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            Path(path).stem,
            pat_str=WORD_PARTS,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        lengths, is_fallback = (
            np.zeros(max(ranks.values()) + 1, dtype) for dtype in (np.int64, bool)
        )
        lengths[list(ranks.values())] = [len(token) for token in ranks]
        is_fallback[list(ranks.values())] = [
            token.decode(errors="ignore").encode() != token for token in ranks
        ]

        def encode_words(words: pa.Array) -> pa.ListArray:
            data, offsets = arrays.to_byte_buffers(
                pc.binary_join_element_wise("", words, " ")
            )
            token_ids = encoding.encode_to_numpy(data.tobytes().decode()).astype(
                np.int32
            )
            return arrays.to_lists(
                token_ids,
                arrays.lengths_to_offsets(lengths[token_ids]).searchsorted(offsets),
            )

        return cls(encode_words, is_fallback)


@dataclass(frozen=True)
class ToleranceBand:
    """A metric's accepted range: the quartiles extended by a multiple of the IQR or by the margin, whichever is larger."""

    relative_margin: float = 0.0
    margin: float = 0.0
    rejects_low: bool = True
    rejects_high: bool = True

    def excludes(
        self, value: Column, quartiles: Column, iqr_multiplier: float
    ) -> Column:
        q1, q3 = quartiles[0], quartiles[1]
        tolerance = greatest(
            iqr_multiplier * (q3 - q1),
            self.margin + self.relative_margin * (q1 + q3) / 2,
        )
        return ((value < q1 - tolerance) & self.rejects_low) | (
            (value > q3 + tolerance) & self.rejects_high
        )


BANDS = {
    "chars_per_token": ToleranceBand(relative_margin=0.2),
    "fallback_share": ToleranceBand(margin=0.05, rejects_low=False),
    "token_entropy": ToleranceBand(relative_margin=0.15, rejects_high=False),
}


def measure_fertility(
    docs: DataFrame, tokenizers: Mapping[str, Tokenizer]
) -> DataFrame:
    """Add the ``structure_counts`` columns, the dominant ``script`` and ``<name>_<metric>`` for each tokenizer.

    The metrics in ``BANDS`` are computed over all words of the text, excluding whitespace. All values are 0 for
    null texts and texts without words. Existing columns with the same names are overwritten.
    """

    def compute_metrics(texts: pa.Array) -> dict:
        words = split_words(texts)
        columns = structure_counts(words) | {"script": _detect_dominant_scripts(words)}
        unique_words, inverse = _distinct_words(words)
        for name, tokenizer in tokenizers.items():
            tokens_by_word = tokenizer.encode_words(unique_words).take(inverse)
            token_ids = tokens_by_word.values.to_numpy()
            offsets = tokens_by_word.offsets.to_numpy()[words.offsets]
            n_tokens = np.maximum(np.diff(offsets), 1)
            columns[f"{name}_chars_per_token"] = columns["word_chars"] / n_tokens
            columns[f"{name}_fallback_share"] = (
                arrays.row_sums(tokenizer.is_fallback[token_ids], offsets) / n_tokens
            )
            columns[f"{name}_token_entropy"] = _relative_entropy(token_ids, offsets)
        return columns

    metrics_schema = ", ".join(
        f"{column} double" for column in _bands_by_column(tokenizers)
    )
    return with_computed_columns(
        docs,
        [sanitized_text()],
        compute_metrics,
        f"{COUNTS_SCHEMA}, script string, {metrics_schema}",
        BLOCK_BYTES,
    )


def apply_fertility_rules(
    docs: DataFrame,
    tokenizers: Mapping[str, Tokenizer],
    iqr_multiplier: float = 3.0,
    min_documents: int = 20,
) -> DataFrame:
    """Return ``doc_id``, the ``measure_fertility`` columns, ``base_failed``, ``kept`` and ``out_of_band`` for each row.

    A text fails the base rules if it has fewer than 50 words or more than half of its words are in repeats, so null
    and empty texts fail. Other texts are kept unless a metric is outside the tolerance bands for their ``lang``. If
    ``lang`` is null or missing, or has fewer than ``min_documents`` texts that pass the base rules, the bands for
    the script are used instead. If those are also unavailable, no bands apply.
    ``out_of_band`` lists the failing metrics. Duplicate rows are preserved; other columns are ignored.
    """
    lang = (
        col("lang").cast("string")
        if "lang" in docs.columns
        else lit(None).cast("string")
    )
    metrics = measure_fertility(
        docs.select("doc_id", "text", lang.alias("lang")), tokenizers
    ).drop("text")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    metrics = materialize(
        metrics.withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)
    )
    bands = _bands_by_column(tokenizers)

    def compute_quartiles(group_col: str) -> DataFrame:
        # Rounding limits the number of distinct values, which bounds the exact percentile's aggregation state.
        quartile_exprs = (
            percentile(rint(1e3 * col(name)) / 1e3, [0.25, 0.75]).alias(name)
            for name in bands
        )
        valid_docs = metrics.where(~col("base_failed"))
        groups = aggregate_for_skew_join(
            valid_docs,
            group_col,
            count("*").alias("n"),
            struct(*quartile_exprs).alias("found"),
        )
        return groups.where(col("n") >= min_documents).select(
            group_col, col("found").alias(f"{group_col}_quartiles")
        )

    quartiles = coalesce("lang_quartiles", "script_quartiles")
    violations = (
        when(band.excludes(col(name), quartiles[name], iqr_multiplier), name)
        for name, band in bands.items()
    )
    out_of_band = concat_ws(",", *violations)
    return (
        metrics.join(compute_quartiles("lang"), "lang", "left")
        .join(broadcast(compute_quartiles("script")), "script", "left")
        .select(
            *metrics.drop("lang").columns,
            (~col("base_failed") & (out_of_band == "")).alias("kept"),
            out_of_band.alias("out_of_band"),
        )
    )


def _bands_by_column(tokenizers: Mapping[str, Tokenizer]) -> dict[str, ToleranceBand]:
    return {
        f"{name}_{metric}": band
        for name in tokenizers
        for metric, band in BANDS.items()
    }


def _distinct_words(words: Words) -> tuple[pa.Array, np.ndarray]:
    hashes, inverse = arrays.factorize(words.hashes)
    unique_indices = np.empty(len(hashes), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    starts = words.starts[unique_indices]
    lengths = words.ends[unique_indices] - words.starts[unique_indices]
    unique_words = arrays.to_binary(
        words.data[arrays.span_indices(starts, lengths)],
        arrays.lengths_to_offsets(lengths),
    )
    return unique_words.cast(pa.string()), inverse


def _relative_entropy(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    keys, counts = np.unique(
        arrays.offsets_to_row_indices(offsets) << 32 | token_ids, return_counts=True
    )
    n_tokens = np.diff(offsets)
    probabilities = counts / n_tokens[keys >> 32]
    entropy = np.bincount(
        keys >> 32, -probabilities * np.log2(probabilities), len(n_tokens)
    )
    return entropy / np.log2(np.clip(n_tokens, 2, ENTROPY_TOKENS))


def _detect_dominant_scripts(words: Words) -> np.ndarray:
    """Return the script with the most characters in each text."""
    code_points = arrays.code_points(words.data)
    unique_codes = np.flatnonzero(np.bincount(code_points))
    characters = pa.array(map(chr, unique_codes), pa.string())
    script_lookup = np.zeros(unique_codes[-1] + 1, np.uint8)
    for script_id, script in enumerate(SCRIPTS, 1):
        script_lookup[
            unique_codes[
                np.asarray(pc.match_substring_regex(characters, rf"\p{{{script}}}"))
            ]
        ] = script_id
    script_ids = script_lookup[code_points]
    offsets = arrays.lengths_to_offsets(
        arrays.row_sums(arrays.is_utf8_start_byte(words.data), words.text_offsets)
    )
    script_counts = np.zeros((len(SCRIPTS) + 1, len(offsets) - 1), np.int64)
    for script_id in set(script_lookup[unique_codes].tolist()) - {0}:
        script_counts[script_id] = arrays.row_sums(script_ids == script_id, offsets)
    return np.array([OTHER_SCRIPT, *SCRIPTS])[script_counts.argmax(axis=0)]
