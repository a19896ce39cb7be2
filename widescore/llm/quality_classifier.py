"""Document quality scoring with a factorisation machine over word, structure and metadata features.

Pairwise interactions let the effect of one feature depend on the others: many short lines are
normal in a poem but signal low quality in a long text full of symbols.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    log2,
    pmod,
    rint,
    signum,
    size,
    xxhash64,
)
from pyspark.sql.types import NumericType

from widescore.llm import arrays
from widescore.llm.batches import map_blocks, sanitized_text, with_computed_columns
from widescore.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
)
from widescore.llm.structure import structure_counts
from widescore.llm.tables import Materializer, binary_labels, temp_tables
from widescore.llm.words import Words, in_range, is_any_of, split_words

WORD_FEATURES = 1 << 17
METADATA_FEATURES = 1 << 12
METADATA_VALUE = 0.25
N_STATISTICS = 14
VALUES_PER_SHARD = 2_500_000
N_FEATURES = WORD_FEATURES + METADATA_FEATURES + N_STATISTICS


@dataclass(frozen=True)
class QualityClassifier:
    machine: FactorisationMachine
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_documents: int = 20_000,
        training: TrainingConfig = TrainingConfig(),
    ) -> "QualityClassifier":
        """Train on the ``quality`` column of ``labels``, where 1 is good, using the text and ``metadata`` columns.

        The model is fitted to a random sample of at most ``max_documents`` labelled documents. Null, unmatched and
        conflicting labels are ignored, and duplicate rows count once. Without labels every score is 0.5, so that
        nothing is rejected.
        """
        sort_keys = [xxhash64("doc_id", lit(training.seed)), col("doc_id")]
        valid_labels = binary_labels(labels, "quality").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        # Downsample first so the single task that applies the limit stays small, regardless of the partition count.
        downsampled = valid_labels.where(
            pmod(sort_keys[0], max(valid_labels.count(), 1)) < 2 * max_documents
        )
        inputs = docs.select("doc_id", *_build_input_columns(docs, metadata))
        sample = inputs.join(
            broadcast(downsampled.orderBy(*sort_keys).limit(max_documents)), "doc_id"
        )

        def featurize_block(
            texts: pa.Array, tags: pa.Array, doc_ids: pa.Array, block_labels: pa.Array
        ) -> dict:
            rows = featurize(texts, tags)
            features, values = (
                arrays.to_lists(flat_array, rows.offsets)
                for flat_array in (rows.features, rows.values)
            )
            return {
                "doc_id": doc_ids,
                "label": block_labels,
                "features": features,
                "values": values,
            }

        schema = "doc_id long, label int, features array<int>, values array<float>"
        with temp_tables(docs.sparkSession, "quality") as store:
            examples = map_blocks(
                sample.select("text", "tags", col("doc_id").cast("long"), "label"),
                featurize_block,
                schema,
            )
            return cls(
                _fit_averaged_model(store(examples.distinct()), training, store),
                tuple(metadata),
            )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add ``output_col``, the probability that the full text is of good quality, without a shuffle.

        A null text is scored as an empty string, and null metadata is treated as its own category. All rows and
        all other columns are preserved; an existing ``output_col`` is overwritten.
        """

        def score_block(texts: pa.Array, tags: pa.Array) -> dict:
            return {output_col: self.machine.probabilities(featurize(texts, tags))}

        return with_computed_columns(
            docs,
            _build_input_columns(docs, self.metadata),
            score_block,
            f"`{output_col}` double",
        )


def featurize(texts: pa.Array, tags: pa.ListArray) -> SparseRows:
    """Build sparse features: square roots of hashed term frequencies, hashed metadata ``tags``, and text statistics."""
    words = split_words(pc.ascii_lower(texts))
    word_keys = arrays.offsets_to_row_indices(words.offsets) * N_FEATURES + (
        words.hashes % WORD_FEATURES
    ).astype(np.int64)
    word_keys, counts = np.unique(word_keys, return_counts=True)
    row_indices = word_keys // N_FEATURES
    term_freqs = counts / np.diff(words.offsets)[row_indices]
    tag_features, tag_offsets = arrays.from_lists(tags)
    tag_keys = arrays.sorted_unique(
        arrays.offsets_to_row_indices(tag_offsets) * N_FEATURES
        + WORD_FEATURES
        + tag_features
    )
    statistic_keys = np.arange(1, len(texts) + 1)[:, None] * N_FEATURES + np.arange(
        -N_STATISTICS, 0
    )

    keys = np.concatenate([word_keys, tag_keys, statistic_keys.ravel()])
    statistics = _compute_text_statistics(texts, words, row_indices, term_freqs)
    values = np.concatenate(
        [
            np.sqrt(term_freqs),
            np.full(len(tag_keys), METADATA_VALUE),
            statistics.ravel(),
        ]
    )
    order = keys.argsort(kind="stable")
    offsets = keys[order].searchsorted(np.arange(len(texts) + 1) * N_FEATURES)
    return SparseRows(
        (keys[order] % N_FEATURES).astype(np.int32),
        values[order].astype(np.float32),
        offsets,
    )


def _fit_averaged_model(
    examples: DataFrame, training: TrainingConfig, store: Materializer
) -> FactorisationMachine:
    """Fit one model per bounded-size shard, all with the same initialization, and average their parameters."""

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        (features, offsets), (values, _) = arrays.from_lists(
            shard["features"]
        ), arrays.from_lists(shard["values"])
        rows = SparseRows(features, values, offsets)
        model = FactorisationMachine.fit(
            rows, shard["label"].to_numpy(), N_FEATURES, training
        )
        parameters = np.column_stack([model.weights, model.factors]).tobytes()
        return pa.table(
            {"n_rows": [len(shard)], "bias": [model.bias], "parameters": [parameters]}
        )

    n_shards = math.ceil(
        (examples.agg(F.sum(size("features"))).first()[0] or 1) / VALUES_PER_SHARD
    )
    shards = examples.withColumn("shard", pmod(xxhash64("doc_id"), n_shards)).groupBy(
        "shard"
    )
    shard_models = store(
        shards.applyInArrow(fit_shard, "n_rows long, bias double, parameters binary")
    )
    n_rows = examples.count()
    bias = 0.0
    mean_params = np.zeros((N_FEATURES, 1 + training.rank))
    for model in shard_models.toLocalIterator():
        bias += model.n_rows / n_rows * model.bias
        mean_params += (
            model.n_rows
            / n_rows
            * np.frombuffer(model.parameters, np.float32).reshape(mean_params.shape)
        )
    return FactorisationMachine(
        bias,
        mean_params[:, 0].astype(np.float32),
        mean_params[:, 1:].astype(np.float32),
    )


def _build_input_columns(docs: DataFrame, metadata: Sequence[str]) -> list[Column]:
    """Return the text column and a hashed feature index per metadata value; numbers are bucketed on a log scale."""

    def hash_feature(col_name: str) -> Column:
        value = col(col_name)
        if isinstance(docs.schema[col_name].dataType, NumericType):
            value = signum(value) * rint(log2(F.abs(value.cast("double")) + 1))
        return pmod(xxhash64(lit(col_name), value.cast("string")), METADATA_FEATURES)

    return [
        sanitized_text(),
        array(*map(hash_feature, metadata)).cast("array<long>").alias("tags"),
    ]


def _compute_text_statistics(
    texts: pa.Array, words: Words, row_indices: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Return a row of roughly unit-scale statistics per text. ``term_freqs`` are relative frequencies in each text."""
    counts = structure_counts(words)
    n_words = np.maximum(counts["n_words"], 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_lines = arrays.row_sums(words.data == ord("\n"), words.text_offsets)
    raw_bytes, text_offsets = arrays.to_byte_buffers(texts)
    last_bytes = words.data[words.ends - 1]
    is_consecutive_repeat = (words.hashes == np.roll(words.hashes, 1)) & (
        np.diff(arrays.offsets_to_row_indices(words.offsets), prepend=-1) == 0
    )
    proportions = [
        counts["n_symbols"] / n_chars,
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / n_words,
        arrays.row_sums(in_range(raw_bytes, "A", "Z"), text_offsets) / n_chars,
        arrays.row_sums(in_range(raw_bytes, "0", "9"), text_offsets) / n_chars,
        arrays.row_sums(is_any_of(last_bytes, b".,;:"), words.offsets) / n_words,
        arrays.row_sums(is_any_of(last_bytes, b"!?"), words.offsets) / n_words,
        arrays.row_sums(is_consecutive_repeat, words.offsets) / n_words,
        np.minimum(n_lines / n_words, 1),
        np.bincount(row_indices, minlength=len(texts)) / n_words,
        np.bincount(row_indices, term_freqs**2, len(texts)),
    ]
    scale_features = [
        np.log(n_words) / 8,
        np.log(np.maximum(n_chars / n_words, 1)) / 2,
        np.ones(len(texts)),
    ]
    return np.column_stack(
        [*(2 * np.sqrt(proportion) for proportion in proportions), *scale_features]
    )
