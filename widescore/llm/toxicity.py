"""Score toxicity by comparing a text's likelihood under toxic and non-toxic Kneser-Ney word models.

Each class model backs off from bigrams to unigrams, and then to counts shared by both classes. Class-specific
estimates are kept only for discriminative n-grams, whose frequency clearly differs between the classes. All
other n-grams, especially rare ones, use the shared counts and cancel out. Otherwise, random differences in
topic and language would outweigh the few informative words.

The labelled texts are split into two folds (``HALVES``), and a model pair is trained on each. The likelihood
ratio is calibrated on out-of-fold scores; new texts are scored with the mean of both pairs.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    log,
    pmod,
    stack,
    when,
    xxhash64,
)

from widescore.llm import arrays
from widescore.llm.batches import map_blocks, sanitized_text, with_computed_columns
from widescore.llm.kneser_ney import NGramEncoder, KneserNey
from widescore.llm.tables import (
    Materializer,
    binary_labels,
    broadcast_if_small,
    most_frequent,
    temp_tables,
)
from widescore.llm.words import split_terms

NGRAM_ENCODER = NGramEncoder(order=2, bits=18)
EDGE, RARE, FIRST_WORD = 1, 2, 3
HALVES = (0, 1)
# Per-fold limits. MAX_WORDS caps discriminative and other words separately; MAX_PAIRS caps discriminative bigrams.
MAX_WORDS = 30_000
MAX_PAIRS = 250_000
MIN_RATE_RATIO = 4
BLOCK_BYTES = 2 << 20
MARGIN_SCALE = 0.05


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from word hashes to token ids."""

    hashes: np.ndarray
    symbols: np.ndarray

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bigram keys of each text, including its start and end markers, and their offsets."""
        words = split_terms(texts)
        unique_hashes, codes = arrays.factorize(words.hashes.view(np.int64))
        token_ids = arrays.lookup_sorted(
            self.hashes, self.symbols, unique_hashes, RARE
        )[codes]
        return NGRAM_ENCODER.keys(
            np.insert(token_ids, words.offsets, EDGE)
        ), words.offsets + np.arange(len(texts) + 1)


@dataclass(frozen=True)
class ModelPair:
    shared: KneserNey
    ordinary: KneserNey
    toxic: KneserNey

    @classmethod
    def from_counts(
        cls, counts: pd.DataFrame, discriminative_words: np.ndarray
    ) -> "ModelPair":
        """Build the models. Discriminative words go to the class models and count as 1 in the shared model."""
        is_unigram = counts["gram"] <= NGRAM_ENCODER.last(1)
        is_discriminative = counts["gram"].isin(discriminative_words)
        pooled = (
            counts["count"]
            .mask(is_discriminative, 1)[is_unigram]
            .groupby(counts["gram"])
            .sum()
            .reset_index()
        )
        shared = KneserNey.from_counts(
            replace(NGRAM_ENCODER, order=1), pooled.assign(total=pooled["count"].sum())
        )
        class_counts = counts[~is_unigram | is_discriminative]
        return cls(
            shared,
            *(
                KneserNey.from_counts(
                    NGRAM_ENCODER, class_counts[class_counts["model"] % 2 == label]
                )
                for label in (0, 1)
            ),
        )

    def log_probabilities(self, ngrams: np.ndarray) -> list[np.ndarray]:
        base = self.shared.probabilities(ngrams, 1 / NGRAM_ENCODER.last(1))
        return [
            np.log(model.probabilities(ngrams, base))
            for model in (self.ordinary, self.toxic)
        ]


@dataclass(frozen=True)
class ToxicityScorer:
    vocabulary: Vocabulary
    halves: list[ModelPair]
    intercept: float = 0.0
    slope: float = 0.0

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame) -> "ToxicityScorer":
        """Train on the full text of every document whose ``toxic`` value in ``labels`` is 0 or 1.

        Texts are deduplicated, and an n-gram counts once per text. Null, invalid, unmatched and conflicting labels
        are ignored. If a class is missing, every text scores the smoothed toxic rate, or 0.5 with no labels.
        """
        with temp_tables(docs.sparkSession, "toxicity") as store:
            examples = _select_training_examples(docs, labels, store)
            texts = docs.select("doc_id", "text").join(
                broadcast_if_small(examples), "doc_id"
            )
            class_sizes = np.zeros((len(HALVES), 2), np.int64)
            for fold, label, count in texts.groupBy("half", "label").count().collect():
                class_sizes[fold, label] = count
            texts = texts.select(sanitized_text(), "half", "label")
            vocabulary, discriminative_words = _build_vocabulary(
                texts, class_sizes, store
            )
            counts = _model_counts(texts, vocabulary, class_sizes, store)
            fold_models = [
                ModelPair.from_counts(
                    counts[counts["model"] // 2 == fold], discriminative_words[fold]
                )
                for fold in HALVES
            ]
            return cls(vocabulary, fold_models)._calibrated(texts)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic, and the per-word log-likelihood of each class.

        No shuffle is needed. Null text is scored as empty. All rows and other columns are preserved; existing
        columns with the output names are overwritten.
        """

        def compute_scores(texts: pa.Array) -> dict:
            non_toxic, toxic = self.log_likelihoods(texts).mean(axis=0)
            score = _sigmoid(self.intercept + self.slope * _margin(non_toxic, toxic))
            return {
                "score": score,
                "toxic_log_likelihood": toxic,
                "ordinary_log_likelihood": non_toxic,
            }

        schema = (
            "score double, toxic_log_likelihood double, ordinary_log_likelihood double"
        )
        return with_computed_columns(
            docs, [sanitized_text()], compute_scores, schema, BLOCK_BYTES
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the mean log probability per token, including the end marker, indexed by fold, label and text."""
        keys, offsets = self.vocabulary.pairs(texts)
        ngrams, codes = np.unique(keys, return_inverse=True)
        log_probs = [pair.log_probabilities(ngrams) for pair in self.halves]
        return np.array(
            [
                [arrays.row_sums(log_prob[codes], offsets) for log_prob in pair]
                for pair in log_probs
            ]
        ) / np.diff(offsets)

    def _calibrated(self, texts: DataFrame) -> "ToxicityScorer":
        def compute_margins(block: pa.Array, folds: pa.Array, labels: pa.Array) -> dict:
            out_of_fold = self.log_likelihoods(block)[
                1 - folds.to_numpy(), :, np.arange(len(block))
            ]
            return {"margin": _margin(*out_of_fold.T).round(2), "label": labels}

        margins = map_blocks(
            texts, compute_margins, "margin double, label int", BLOCK_BYTES
        )
        histogram = sorted(margins.groupBy("margin", "label").count().collect())
        intercept, slope = _platt_scaling(*np.array(histogram, float).reshape(-1, 3).T)
        return replace(self, intercept=intercept, slope=slope)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, store: Materializer
) -> DataFrame:
    """Return ``doc_id``, ``half`` and ``label`` for labelled documents, deduplicated by text and label."""
    labelled = docs.select("doc_id", xxhash64("text").alias("content")).join(
        binary_labels(labels, "toxic"), "doc_id"
    )
    deduplicated = labelled.groupBy("content", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return store(
        deduplicated.select(
            "doc_id", pmod("content", len(HALVES)).cast("int").alias("half"), "label"
        )
    )


def _count_document_frequencies(
    texts: DataFrame,
    extract_ngrams: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return the ``ordinary`` and ``toxic`` document frequencies for each ``half`` and ``gram``.

    ``extract_ngrams`` returns the n-gram keys and offsets for a block of texts.
    """

    def count_ngrams(block: pa.Array, folds: pa.Array, labels: pa.Array) -> dict:
        keys, offsets = extract_ngrams(block)
        ngrams, codes = np.unique(keys, return_inverse=True)
        codes, row_indices = np.divmod(
            arrays.sorted_unique(
                codes * len(block) + arrays.offsets_to_row_indices(offsets)
            ),
            len(block),
        )
        model_ids = 2 * folds.to_numpy() + labels.to_numpy()
        counts = np.bincount(
            4 * codes + model_ids[row_indices], minlength=4 * len(ngrams)
        ).reshape(-1, 2)
        nonzero = np.flatnonzero(counts[:, 0] + counts[:, 1])
        return {
            "half": nonzero % 2,
            "gram": ngrams[nonzero // 2],
            "ordinary": counts[nonzero, 0],
            "toxic": counts[nonzero, 1],
        }

    counts = map_blocks(
        texts,
        count_ngrams,
        "half int, gram long, ordinary long, toxic long",
        BLOCK_BYTES,
    )
    return counts.groupBy("half", "gram").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    )


def _build_vocabulary(
    texts: DataFrame, class_sizes: np.ndarray, store: Materializer
) -> tuple[Vocabulary, list[np.ndarray]]:
    """Return a vocabulary of frequent and discriminative words, and each fold's discriminative token ids.

    Token ids are assigned in descending order of frequency.
    """

    def hash_words(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_terms(block)
        return words.hashes.view(np.int64), words.offsets

    counts = store(
        _with_discriminative_flag(
            _count_document_frequencies(texts, hash_words), class_sizes, length=1
        ).where(col("n_texts") > 1)
    )
    words = (
        most_frequent(counts, "n_texts", MAX_WORDS, within=["half", "telling"])
        .toArrow()
        .to_pandas()
    )
    token_ids = (
        words.groupby("gram")["n_texts"]
        .sum()
        .rank(method="first", ascending=False)
        .astype(int)
        + FIRST_WORD
        - 1
    )
    discriminative_ids = [
        token_ids[words["gram"][words["telling"] & (words["half"] == fold)]].to_numpy()
        for fold in HALVES
    ]
    return (
        Vocabulary(token_ids.index.to_numpy(), token_ids.to_numpy()),
        discriminative_ids,
    )


def _model_counts(
    texts: DataFrame,
    vocabulary: Vocabulary,
    class_sizes: np.ndarray,
    store: Materializer,
) -> pd.DataFrame:
    """Collect the counts of all unigrams and discriminative bigrams. Model ids are ``2 * fold + label``."""
    bigrams = store(_count_document_frequencies(texts, vocabulary.pairs))
    discriminative = store(
        _with_discriminative_flag(bigrams, class_sizes, length=2).where("telling")
    )
    discriminative = most_frequent(
        discriminative, "n_texts", MAX_PAIRS, within=["half"]
    )

    def unpivot_by_model(df: DataFrame) -> DataFrame:
        stacked = stack(
            lit(2), 2 * col("half"), "ordinary", 2 * col("half") + 1, "toxic"
        ).alias("model", "count")
        return df.select("gram", stacked).where(col("count") > 0)

    unigrams = store(
        NGRAM_ENCODER.with_continuations(unpivot_by_model(bigrams)).where(
            col("gram") <= NGRAM_ENCODER.last(1)
        )
    )
    return NGRAM_ENCODER.collect(
        unigrams.unionByName(unpivot_by_model(discriminative)),
        unigrams.unionByName(unpivot_by_model(bigrams)),
    )


def _with_discriminative_flag(
    counts: DataFrame, class_sizes: np.ndarray, length: int
) -> DataFrame:
    """Add ``n_texts`` and ``telling``, which flags n-grams with a large, significant rate difference between classes.

    The G-test threshold grows with the corpus size and the n-gram ``length``, as does the number of n-grams tested.
    """
    n_non_toxic, n_toxic = (
        lit(class_sizes[:, label].astype(float).tolist())[col("half")]
        for label in (0, 1)
    )
    non_toxic = col("ordinary")
    toxic = col("toxic")

    def log_likelihood(successes: Column, n: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / n)).otherwise(0.0)
            for count in (successes, n - successes)
        )

    g_statistic = 2 * (
        log_likelihood(non_toxic, n_non_toxic)
        + log_likelihood(toxic, n_toxic)
        - log_likelihood(non_toxic + toxic, n_non_toxic + n_toxic)
    )
    rates = non_toxic * n_toxic, toxic * n_non_toxic
    threshold = (length + 1) * math.log(max(class_sizes.sum() / len(HALVES), 2))
    is_discriminative = (greatest(*rates) >= MIN_RATE_RATIO * least(*rates)) & (
        g_statistic >= threshold
    )
    return counts.withColumns(
        {
            "n_texts": non_toxic + toxic,
            "telling": (non_toxic + toxic > 1) & is_discriminative,
        }
    )


def _margin(non_toxic: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Return the per-word log-likelihood ratio, arcsinh-compressed so that very short texts do not skew calibration."""
    return np.arcsinh((toxic - non_toxic) / MARGIN_SCALE)


def _platt_scaling(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the intercept and slope of a logistic fit. Label smoothing keeps them finite for separable classes."""
    n_toxic = counts @ labels
    n_non_toxic = counts @ (1 - labels)
    if not n_toxic or not n_non_toxic:
        return np.array([math.log((n_toxic + 1) / (n_non_toxic + 1)), 0.0])
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2)
    )
    design = np.column_stack([np.ones(len(margins)), margins])
    coefficients = np.zeros(2)
    for _ in range(100):
        fitted = _sigmoid(design @ coefficients)
        hessian = design.T * (counts * fitted * (1 - fitted)) @ design + 1e-6 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, design.T @ (counts * (targets - fitted)))
        coefficients += step / max(1, np.abs(step).max())
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
