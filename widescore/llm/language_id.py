"""Language identification using one character-level Kneser-Ney model per language.

Each text is assigned the language with the lowest per-character cross-entropy. Rejection thresholds and
confidence scores are calibrated on held-out texts.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    lit,
    percentile,
    pmod,
    stack,
    xxhash64,
)

from widescore.llm import arrays
from widescore.llm.batches import map_blocks, sanitized_text, with_computed_columns
from widescore.llm.kneser_ney import NGramEncoder, KneserNey
from widescore.llm.tables import most_frequent, temp_tables
from widescore.session import create_local_dataframe

UNDETERMINED = "und"
NGRAM_ENCODER = NGramEncoder(order=4, bits=15)
PADDING, BREAK, FIRST_LETTER = 1, 2, 3
N_SYMBOLS = 1 << NGRAM_ENCODER.bits
BLOCK_BYTES = 2 << 20
CHUNK_SYMBOLS = 3 << 20
CALIBRATION_FOLDS = 10
SHARPNESS_GRID = np.geomspace(1 / 64, 16, 21)
RESULT_SCHEMA = "best_lang string, cross_entropy double, confidence double, rejected boolean, detected_lang string"


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    models: list[KneserNey]
    max_entropies: np.ndarray
    sharpness: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        false_rejection_rate: float = 0.005,
        max_ngrams: int = 2_000_000,
    ) -> "LanguageIdentifier":
        """Train on the full ``text`` of every row with a non-null ``lang``.

        The models retain their most frequent n-grams, up to ``max_ngrams`` in total. Calibration models are trained
        without a 10% holdout set, then tuned on it to reject at most ``false_rejection_rate`` of each language.
        """
        spark = docs.sparkSession
        labelled = docs.select("text", col("lang").cast("string")).where(
            col("lang").isNotNull()
        )
        languages = sorted(
            row.lang for row in labelled.select("lang").distinct().collect()
        )
        language_ids = broadcast(
            create_local_dataframe(
                spark, enumerate(languages), "language int, lang string"
            )
        )
        is_holdout = pmod(xxhash64("text"), CALIBRATION_FOLDS) == 0
        texts = labelled.join(language_ids, "lang").select(
            sanitized_text(), "language", is_holdout.alias("set_aside")
        )

        with temp_tables(spark, "languages") as store:
            counts = store(
                NGRAM_ENCODER.with_continuations(
                    store(_count_ngrams(texts, len(languages)))
                )
            )
            retained_counts = most_frequent(
                counts, "count", max_ngrams // max(len(languages), 1), within=["model"]
            )
            rows = NGRAM_ENCODER.collect(retained_counts, counts)
        models = [
            KneserNey.from_counts(NGRAM_ENCODER, rows[rows["model"] == model_id])
            for model_id in range(2 * len(languages))
        ]
        uncalibrated = cls(
            languages, models[len(languages) :], np.full(len(languages), np.inf)
        )
        calibrated = uncalibrated._calibrated(
            texts.where("set_aside").drop("set_aside"), false_rejection_rate
        )
        return replace(calibrated, models=models[: len(languages)])

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the ``RESULT_SCHEMA`` columns, computed only from each row's full text and without a shuffle.

        ``best_lang`` has the lowest ``cross_entropy``, in bits per character, and ``confidence`` is its calibrated
        probability; ties are broken alphabetically. ``detected_lang`` equals ``best_lang``, or "und" if the text is
        ``rejected`` for exceeding that language's cross-entropy threshold.

        Both columns are "und", with confidence 0, if the text is null or has no letters, or if no languages were
        trained. All rows and other columns are preserved; existing columns with these names are overwritten.
        """
        labels = np.array([*self.languages, UNDETERMINED], object)
        thresholds = np.append(self.max_entropies, -np.inf)

        def predict(texts: pa.Array) -> dict:
            entropies, lengths, has_letter = self.cross_entropies(texts)
            is_scorable = has_letter & bool(self.languages)
            best_ids = np.where(
                is_scorable, entropies.argmin(axis=1) if self.languages else -1, -1
            )
            min_entropies = entropies.min(axis=1, initial=np.inf)
            confidence = np.exp(
                _log_posteriors(entropies, lengths, self.sharpness)
            ).max(axis=1, initial=0)
            rejected = min_entropies > thresholds[best_ids]
            return {
                "best_lang": labels[best_ids],
                "cross_entropy": pa.array(min_entropies, mask=~is_scorable),
                "confidence": confidence * is_scorable,
                "rejected": rejected,
                "detected_lang": labels[np.where(rejected, -1, best_ids)],
            }

        return with_computed_columns(
            docs, [sanitized_text()], predict, RESULT_SCHEMA, BLOCK_BYTES
        )

    def cross_entropies(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's cross-entropy per model (bits per symbol), symbol count, and whether it has a letter."""
        symbols, offsets, has_letter = _encode_symbols(texts)
        total_bits = np.zeros((len(texts), len(self.models)))
        for ngrams, inverse, chunk_offsets in _iter_ngram_chunks(symbols, offsets):
            for language_id, model in enumerate(self.models):
                neg_log_probs = -np.log2(
                    model.probabilities(ngrams, 1 / N_SYMBOLS)
                ) * _is_not_padding(ngrams)
                total_bits[:, language_id] += arrays.row_sums(
                    neg_log_probs.take(inverse), chunk_offsets
                )
        lengths = np.maximum(np.diff(offsets) - (NGRAM_ENCODER.order - 1), 1)
        return total_bits / lengths[:, None], lengths, has_letter

    def _calibrated(
        self, holdout: DataFrame, false_rejection_rate: float
    ) -> "LanguageIdentifier":
        def score_holdout(texts: pa.Array, language_ids: pa.Array) -> dict:
            entropies, lengths, has_letter = self.cross_entropies(texts)
            label_index = (
                np.flatnonzero(has_letter),
                language_ids.to_numpy()[has_letter],
            )
            losses = [
                -_log_posteriors(entropies, lengths, sharpness)[label_index]
                for sharpness in SHARPNESS_GRID
            ]
            return {
                "language": label_index[1],
                "entropy": entropies[label_index].round(3),
                "losses": list(np.column_stack(losses)),
            }

        scores = map_blocks(
            holdout,
            score_holdout,
            "language int, entropy double, losses array<double>",
            BLOCK_BYTES,
        )
        loss_sums = array(
            *(F.sum(col("losses")[i]) for i in range(len(SHARPNESS_GRID)))
        )
        stats = scores.groupBy("language").agg(
            count("*"), percentile("entropy", 1 - false_rejection_rate), loss_sums
        )
        thresholds, losses = self.max_entropies.copy(), np.zeros(len(SHARPNESS_GRID))
        for language_id, n_texts, quantile, language_losses in stats.collect():
            # Raise the threshold because a small-sample quantile underestimates the tail.
            thresholds[language_id] = quantile * (1 + 1 / np.sqrt(n_texts))
            losses += language_losses
        return replace(
            self,
            max_entropies=thresholds,
            sharpness=SHARPNESS_GRID[losses.argmin()] if losses.any() else 1.0,
        )


def _count_ngrams(texts: DataFrame, n_languages: int) -> DataFrame:
    """Return the ``count`` per ``model`` and ``gram``. Calibration models are numbered after the final models."""

    def count_block(
        block: pa.Array, language_ids: pa.Array, is_holdout: pa.Array
    ) -> dict:
        groups = 2 * language_ids.to_numpy().astype(np.int64) + np.asarray(is_holdout)
        chunk_counts = []
        for ngrams, inverse, offsets in _iter_ngram_chunks(*_encode_symbols(block)[:2]):
            keys, counts = np.unique(
                np.repeat(groups << 32, np.diff(offsets)) | inverse, return_counts=True
            )
            ngrams = ngrams[keys & 0xFFFFFFFF]
            chunk_counts.append(
                np.column_stack([keys >> 32, ngrams, counts])[_is_not_padding(ngrams)]
            )
        groups, ngrams, counts = np.concatenate(chunk_counts).T
        return {
            "language": groups // 2,
            "gram": ngrams,
            "final": counts,
            "trial": counts * (1 - groups % 2),
        }

    counts = map_blocks(
        texts,
        count_block,
        "language int, gram long, final long, trial long",
        BLOCK_BYTES,
    )
    counts = counts.groupBy("language", "gram").agg(
        F.sum("final").alias("final"), F.sum("trial").alias("trial")
    )
    unpivoted = stack(
        lit(2), "language", "final", col("language") + n_languages, "trial"
    ).alias("model", "count")
    return counts.select("gram", unpivoted).where(col("count") > 0)


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode each text as padding, then hashed lowercase letters and marks, collapsing other runs to one ``BREAK``."""
    data, offsets = arrays.to_byte_buffers(texts)
    code_points = arrays.code_points(data).astype(np.intp)
    offsets = arrays.lengths_to_offsets(
        arrays.row_sums(arrays.is_utf8_start_byte(data), offsets)
    )
    code_counts = np.bincount(code_points)
    symbol_lookup = np.full(len(code_counts), BREAK, np.uint16)
    is_letter = np.zeros(len(code_counts), bool)
    for code in np.flatnonzero(code_counts):
        if (category := unicodedata.category(chr(code))[0]) in "LM":
            symbol_lookup[code] = FIRST_LETTER + ord(chr(code).lower()[0]) % (
                N_SYMBOLS - FIRST_LETTER
            )
            is_letter[code] = category == "L"
    padded = np.insert(
        symbol_lookup.take(code_points),
        np.repeat(offsets, NGRAM_ENCODER.order - 1),
        PADDING,
    )
    padded_offsets = offsets + np.arange(len(offsets)) * (NGRAM_ENCODER.order - 1)
    redundant_breaks = 1 + np.flatnonzero(
        (padded[1:] == BREAK) & (padded[:-1] <= BREAK)
    )
    has_letter = arrays.row_sums(is_letter.take(code_points), offsets) > 0
    return (
        np.delete(padded, redundant_breaks),
        padded_offsets - redundant_breaks.searchsorted(padded_offsets),
        has_letter,
    )


def _iter_ngram_chunks(
    symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the distinct n-grams, inverse indices and text offsets for each chunk of bounded size."""
    for start in range(0, offsets[-1], CHUNK_SYMBOLS):
        keys = NGRAM_ENCODER.keys(
            symbols[start : start + CHUNK_SYMBOLS + NGRAM_ENCODER.order - 1]
        )
        ngrams, inverse = arrays.factorize(keys)
        yield ngrams, inverse.astype(np.intp), np.clip(offsets - start, 0, len(keys))


def _is_not_padding(ngrams: np.ndarray) -> np.ndarray:
    return ngrams & NGRAM_ENCODER.last(1) != PADDING


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return log posteriors per language. Logits scale with sqrt(length), as the standard error shrinks at that rate."""
    logits = -sharpness * np.sqrt(lengths)[:, None] * entropies
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
