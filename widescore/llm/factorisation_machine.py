"""A second-order factorisation machine (Rendle, 2010) on sparse rows."""

from dataclasses import dataclass

import numpy as np

from widescore.llm import arrays


@dataclass(frozen=True)
class SparseRows:
    """A feature matrix in compressed sparse row (CSR) format. Feature indices are unique within each row."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = arrays.span_indices(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            arrays.lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch AdaGrad with log loss."""

    rank: int = 8
    steps: int = 1000
    batch_size: int = 48
    learning_rate: float = 0.2
    factor_learning_rate: float = 0.02
    l2: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """Models log-odds as ``bias + Σ wᵢxᵢ + Σᵢ<ⱼ ⟨vᵢ, vⱼ⟩ xᵢxⱼ``, with one weight and one latent factor vector per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        training: TrainingConfig,
    ) -> "FactorisationMachine":
        """Train on 0/1 labels. If either class is absent, the model always predicts the smoothed label mean."""
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        model = cls(
            bias,
            np.zeros(n_features, np.float32),
            np.zeros((n_features, training.rank), np.float32),
        )
        if not 0 < labels.sum() < len(labels):
            return model
        rng = np.random.default_rng(training.seed)
        seen_features = arrays.sorted_unique(rows.features)
        model.factors[seen_features] = rng.normal(0, 0.01, model.factors.shape)[
            seen_features
        ]
        param_groups = (model.weights, training.learning_rate), (
            model.factors,
            training.factor_learning_rate,
        )
        accumulators = [np.full_like(params, 1e-3) for params, _ in param_groups]
        for batch_indices in rng.integers(
            len(labels), size=(training.steps, training.batch_size)
        ):
            active_features, *gradients = model.gradients(
                rows.take(batch_indices), labels[batch_indices]
            )
            for (params, learning_rate), accumulator, gradient in zip(
                param_groups, accumulators, gradients
            ):
                gradient += training.l2 * params[active_features]
                accumulator[active_features] = squared_grad_sum = (
                    accumulator[active_features] + gradient**2
                )
                params[active_features] -= (
                    learning_rate * gradient / np.sqrt(squared_grad_sum)
                )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the features present in ``rows`` and the gradients of the mean loss for their weights and factors."""
        probabilities, terms, sums = self._forward(rows)
        row_indices = arrays.offsets_to_row_indices(rows.offsets)
        entry_grads = ((probabilities - labels) / len(labels))[
            row_indices
        ] * rows.values
        active_features, inverse = arrays.factorize(rows.features)
        factor_grads = [
            np.bincount(inverse, entry_grads * other_sums)
            for other_sums in (sums[row_indices] - terms).T
        ]
        return (
            active_features,
            np.bincount(inverse, entry_grads),
            np.column_stack(factor_grads),
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, summing pairwise interactions in linear time as half of ``(Σ vᵢxᵢ)² − Σ (vᵢxᵢ)²``."""
        terms = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        sums = arrays.row_sums(terms, rows.offsets)
        unary_terms = self.weights[rows.features] * rows.values - 0.5 * np.einsum(
            "ij,ij->i", terms, terms
        )
        log_odds = (
            self.bias
            + arrays.row_sums(unary_terms.astype(np.float64), rows.offsets)
            + 0.5 * (sums**2).sum(axis=1)
        )
        return 0.5 + 0.5 * np.tanh(log_odds / 2), terms, sums
