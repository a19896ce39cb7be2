"""Interpolated Kneser-Ney language models, with n-grams counted in Spark and stored in sorted arrays for batch scoring."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from widescore.llm.arrays import lookup_sorted

DISCOUNT = 0.75


@dataclass(frozen=True)
class NGramEncoder:
    """Packs n-grams into 64-bit keys, with ``bits`` per symbol. Symbols start at 1, so different orders never collide."""

    order: int
    bits: int

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        """Return the key for each sliding window of ``order`` symbols."""
        n_windows = max(len(symbols) - self.order + 1, 0)
        keys = np.zeros(n_windows, np.int64)
        for offset in range(self.order):
            keys <<= self.bits
            keys |= symbols[offset : offset + n_windows]
        return keys

    def last(self, n_symbols: int) -> int:
        """Return the bitmask that selects the last ``n_symbols`` symbols of an n-gram."""
        return (1 << self.bits * n_symbols) - 1

    def with_continuations(self, counts: DataFrame) -> DataFrame:
        """Append continuation counts (distinct preceding symbols) for all lower orders to ``model``, ``gram``, ``count``."""
        counts_by_order = [counts]
        for order in range(self.order - 1, 0, -1):
            suffix = col("gram").bitwiseAND(self.last(order)).alias("gram")
            counts_by_order.append(counts_by_order[-1].groupBy("model", suffix).count())
        return reduce(DataFrame.unionByName, counts_by_order)

    def collect(self, retained_counts: DataFrame, counts: DataFrame) -> pd.DataFrame:
        """Collect ``retained_counts``, a bounded subset of ``counts``, with each context's ``total`` before pruning."""
        context = shiftright("gram", self.bits).alias("context")
        totals = counts.groupBy("model", context).agg(F.sum("count").alias("total"))
        rows = (
            retained_counts.select("model", "gram", "count", context)
            .join(totals, ["model", "context"])
            .drop("context")
        )
        return rows.toArrow().sort_by("gram").to_pandas()


@dataclass(frozen=True)
class KneserNey:
    """``P(symbol | context) = mass(context, symbol) + backoff(context) × P(symbol | shorter context)``."""

    layout: NGramEncoder
    grams: np.ndarray
    masses: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def from_counts(cls, encoder: NGramEncoder, counts: pd.DataFrame) -> "KneserNey":
        """Build a model from its rows in the output of ``NGramEncoder.collect``.

        Probability mass from discounting and pruning goes to the backoff weight, so probabilities sum to 1.
        """
        ngrams = counts["gram"].to_numpy()
        masses = (counts["count"].to_numpy() - DISCOUNT) / counts["total"].to_numpy()
        contexts, inverse = np.unique(ngrams >> encoder.bits, return_inverse=True)
        return cls(
            encoder, ngrams, masses, contexts, 1.0 - np.bincount(inverse, masses)
        )

    def probabilities(
        self, keys: np.ndarray, base_probability: float | np.ndarray
    ) -> np.ndarray:
        """Return the probability of each key's last symbol given its context. Unigrams back off to ``base_probability``."""
        probabilities = base_probability
        for order in range(1, self.layout.order + 1):
            ngrams = keys & self.layout.last(order)
            backoffs = lookup_sorted(
                self.contexts, self.backoffs, ngrams >> self.layout.bits, 1.0
            )
            probabilities = (
                lookup_sorted(self.grams, self.masses, ngrams, 0.0)
                + backoffs * probabilities
            )
        return probabilities
