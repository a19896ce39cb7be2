"""Batched fitting of L2-regularized logistic regression models.

A grid search over seven regularization strengths and five folds needs 35 fits and a refit. Run
sequentially, each would scan the table dozens of times. Here a single pass computes the loss, gradient
and Hessian of every unconverged fit, and Newton's method needs three to six such passes in total.

The Hessian grows quadratically with the number of inputs, so very wide models approximate it from past
gradients (L-BFGS). Both solvers share the same passes and the same convergence and failure criteria.
"""

from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Collection, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

import numpy as np

from widescore.errors import CannotFitError
from widescore.functions.special import sigmoid
from widescore.models.recipes import Linear
from widescore.models.training_set import TrainingSet
from widescore.operators.features import FeatureTable
from widescore.operators.scaling import Projection, precompute_projections
from widescore.plans.matrix import Matrix, batch_by_pass, summarize

MAX_NEWTON_INPUTS = 1000
MAX_VALUES_PER_PASS = 8_000_000
# Both solvers converge once a step would reduce the mean loss by less than this, and fail at the iteration limit.
TOLERANCE = 1e-12
LBFGS_HISTORY_SIZE = 40
# Small enough for a slice to stay in the CPU cache while every fit processes it.
SLICE_CELLS = 100_000


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A fitted linear model of the log-odds of being a case."""

    coefficients: np.ndarray
    intercept: float

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.coefficients + self.intercept

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(inputs))


def fit_linear(
    table: FeatureTable, problems: Sequence[tuple[TrainingSet, Linear]]
) -> list[LinearModel]:
    """Fit each classifier on its training set, sharing passes over ``table`` as far as memory allows.

    The combined inputs of all fits are cached if they are narrow, or expensive and not much wider than the table.
    L-BFGS needs so many passes that its rows are always packed into blocks and cached.
    """
    searches = [
        (_NewtonSolver if problem[0].n_inputs <= MAX_NEWTON_INPUTS else _LbfgsSolver)(
            *problem
        )
        for problem in problems
    ]
    unique_projections = dict.fromkeys(search.projection for search in searches)
    for projections in batch_by_pass(
        unique_projections, lambda projection: projection.n_loadings
    ):
        _fit_batch(
            table,
            projections,
            [search for search in searches if search.projection in projections],
        )
    return [search.result() for search in searches]


def _fit_batch(
    table: FeatureTable,
    projections: Sequence[Projection],
    searches: Sequence["_Search"],
) -> None:
    has_rotation = any(projection.rotation is not None for projection in projections)
    uses_lbfgs = not all(search.needs_curvature for search in searches)
    inputs = table
    if (
        0
        < sum(projection.n_outputs for projection in projections)
        <= table.width * (2 if has_rotation or uses_lbfgs else 0.5)
    ):
        inputs, precomputed = precompute_projections(table, projections)
        for search in searches:
            search.projection = precomputed[search.projection]
    if uses_lbfgs:
        inputs = inputs.packed("label", "fold")
    with nullcontext() if inputs is table else inputs.cached():
        _solve(inputs, searches)


def compute_objective(
    table: FeatureTable, classifier: Linear, projection: Projection, model: LinearModel
) -> float:
    """Return the model's weighted mean log-loss over all rows of ``table``, plus its L2 penalty."""
    weights = np.array(
        table.classes.balanced_weights() if classifier.balanced else (1.0, 1.0)
    )

    def compute_block_loss(
        features: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        yield 0, weights[labels] @ _log_loss(
            model.log_odds(projection(features)), labels
        )

    penalty = (
        classifier.penalty(table.height) * (model.coefficients @ model.coefficients) / 2
    )
    return float(
        summarize(table, compute_block_loss, "label", numbers=1)[0] / table.height
        + penalty
    )


class _Search(ABC):
    """Optimizer state for one fit. ``point`` holds the next coefficients to evaluate, followed by the intercept."""

    needs_curvature: bool

    def __init__(self, training: TrainingSet, classifier: Linear):
        self.held_out = training.held_out
        self.projection = training.projection
        self.weights = np.array(training.weights(classifier.balanced)) / training.n_rows
        self.penalties = np.append(
            np.full(training.n_inputs, classifier.penalty(training.n_rows)), 0.0
        )
        self.steps_left = classifier.max_iterations
        controls, cases = self.weights * training.classes
        self.best_point = np.append(
            np.zeros(training.n_inputs), np.log(cases / controls)
        )
        self.best_value = -cases * np.log(cases) - controls * np.log(controls)
        self.point = self.best_point + _init_from_lda(
            training, classifier.penalty(training.n_rows) / (cases * controls)
        )
        self.done = False

    def advance(self, derivatives: np.ndarray) -> None:
        """Take an optimization step from ``point``, or backtrack by half if the objective increased."""
        n_params = len(self.point)
        objective = derivatives[0] + self.penalties @ self.point**2 / 2
        self.steps_left -= 1
        if self.steps_left < 0 or not np.isfinite(derivatives).all():
            raise CannotFitError("The logistic model does not converge")
        if objective > self.best_value + 1e-13:
            self.point = (self.point + self.best_point) / 2
            return
        gradient = derivatives[1 : 1 + n_params] + self.penalties * self.point
        step = self._step(gradient, derivatives[1 + n_params :])
        self.best_point, self.best_value = self.point, objective
        self.point = self.point - step
        self.done = gradient @ step < TOLERANCE

    @property
    def n_derivatives(self) -> int:
        return len(self.point) ** (1 + self.needs_curvature)

    def result(self) -> LinearModel:
        return LinearModel(self.point[:-1], float(self.point[-1]))

    @abstractmethod
    def _step(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Return the gradient multiplied by the exact or approximate inverse Hessian."""


class _NewtonSolver(_Search):
    needs_curvature = True

    def _step(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        penalized_hessian = hessian.reshape(len(gradient), -1) + np.diag(self.penalties)
        # Diagonal preconditioning and slight damping keep the system solvable with unscaled or duplicated inputs.
        scale = np.maximum(penalized_hessian.diagonal(), 1e-300) ** -0.5
        return scale * np.linalg.solve(
            penalized_hessian * np.outer(scale, scale) + 1e-12 * np.eye(len(scale)),
            scale * gradient,
        )


class _LbfgsSolver(_Search):
    needs_curvature = False

    def __init__(self, training: TrainingSet, classifier: Linear):
        super().__init__(training, classifier)
        self.scales = 1 / (np.append(training.variances, 1.0) + 4 * self.penalties)
        self.history: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=LBFGS_HISTORY_SIZE
        )
        self.gradient = None

    def _step(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        if self.gradient is not None:
            param_delta = self.point - self.best_point
            grad_delta = gradient - self.gradient
            if param_delta @ grad_delta > 0:
                self.history.append((param_delta, grad_delta))
        self.gradient, step, alphas = gradient, gradient.copy(), []
        if not self.history:
            return self.scales * step / np.sqrt(len(step))
        for param_delta, grad_delta in reversed(self.history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        param_delta, grad_delta = self.history[-1]
        step *= self.scales * (param_delta @ grad_delta) / (grad_delta**2 @ self.scales)
        for param_delta, grad_delta in self.history:
            step += (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta
        return step


def _init_from_lda(training: TrainingSet, ridge: float) -> np.ndarray:
    """Compute a warm start with linear discriminant analysis, which needs no pass over the data and saves a few."""
    if training.covariance is None:
        return np.zeros(training.n_inputs + 1)
    input_cov = training.covariance[:-1, :-1]
    input_label_cov = training.covariance[:-1, -1]
    mean_diff = input_label_cov / training.covariance[-1, -1]
    within_class_cov = input_cov - np.outer(mean_diff, input_label_cov)
    coefficients = np.linalg.solve(
        within_class_cov + np.diag(ridge + 1e-4 * input_cov.diagonal()), mean_diff
    )
    midpoint = mean_diff * (0.5 - training.classes.cases / training.n_rows)
    return np.append(coefficients, -midpoint @ coefficients)


def _solve(matrix: Matrix, searches: Collection[_Search]) -> None:
    while unconverged := [search for search in searches if not search.done]:
        cumulative_sizes = np.cumsum([search.n_derivatives for search in unconverged])
        _take_step(
            matrix,
            unconverged[
                : max(1, np.searchsorted(cumulative_sizes, MAX_VALUES_PER_PASS))
            ],
        )


def _take_step(matrix: Matrix, searches: Sequence[_Search]) -> None:
    trials_by_training_set: dict[tuple[int | None, Projection], list] = {}
    for index, search in enumerate(searches):
        trial = index, search.point, search.weights, search.needs_curvature
        trials_by_training_set.setdefault(
            (search.held_out, search.projection), []
        ).append(trial)

    def compute_derivatives(
        features: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        for (held_out, projection), trials in trials_by_training_set.items():
            train_indices = np.flatnonzero(folds != held_out)
            rows_per_slice = max(1024, SLICE_CELLS // features.shape[1])
            for row_indices in np.split(
                train_indices, range(rows_per_slice, len(train_indices), rows_per_slice)
            ):
                inputs = projection(
                    features
                    if len(row_indices) == len(features)
                    else features[row_indices]
                )
                slice_labels = labels[row_indices]
                for index, point, weights, with_hessian in trials:
                    yield index, _compute_loss_and_derivatives(
                        inputs, slice_labels, weights[slice_labels], point, with_hessian
                    )

    n_values = sum(search.n_derivatives for search in searches)
    for index, total in summarize(
        matrix, compute_derivatives, "label", "fold", numbers=n_values
    ).items():
        searches[index].advance(total)


def _compute_loss_and_derivatives(
    inputs: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    point: np.ndarray,
    with_hessian: bool,
) -> np.ndarray:
    """Return the weighted log-loss, gradient and optional Hessian at ``point`` as one vector that can be summed."""
    log_odds = inputs @ point[:-1] + point[-1]
    probabilities = sigmoid(log_odds)
    residuals = weights * (probabilities - labels)
    loss = weights @ _log_loss(log_odds, labels)
    gradient = np.append(residuals @ inputs, residuals.sum())
    if not with_hessian:
        return np.append(loss, gradient)
    weighted_inputs = np.column_stack([inputs, np.ones(len(inputs))])
    weighted_inputs *= np.sqrt(weights * probabilities * (1 - probabilities))[:, None]
    return np.concatenate(
        [[loss], gradient, (weighted_inputs.T @ weighted_inputs).ravel()]
    )


def _log_loss(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return (
        np.maximum(log_odds, 0)
        - labels * log_odds
        + np.log1p(np.exp(-np.abs(log_odds)))
    )
