"""Classifier and preprocessing configurations.

These are plain value objects, so a hyperparameter search can detect work shared by its candidates and run it once.
"""

from dataclasses import dataclass

from widescore.errors import InputError
from widescore.operators.reduction import Reducer
from widescore.operators.splits import SEED


@dataclass(frozen=True)
class Logistic:
    """Logistic regression minimizing ``c * sum(weight * log-loss) + |coefficients|^2 / 2`` (intercept unpenalized).

    With ``balanced``, cases and controls in the training set get the same total weight; otherwise every weight is 1.
    """

    c: float = 2.0
    balanced: bool = True
    max_iterations: int = 2000

    def __post_init__(self):
        if not self.c > 0:
            raise InputError(f"C must be positive, not {self.c}")

    def penalty(self, n_rows: int) -> float:
        """Return the L2 strength relative to the mean loss, which differs between a fold and the final fit."""
        return 1 / (self.c * n_rows)


@dataclass(frozen=True)
class LogLoss:
    """Linear model minimizing ``mean(weight * log-loss) + alpha * |coefficients|^2 / 2`` (intercept unpenalized).

    This is the objective of stochastic gradient descent (SGD) with log-loss. Per-row updates cannot be
    distributed, so it is solved with full-batch passes, which reach the optimum that SGD only approximates.
    """

    alpha: float = 1e-4
    balanced: bool = False
    max_iterations: int = 1000

    def __post_init__(self):
        if not self.alpha > 0:
            raise InputError(f"alpha must be positive, not {self.alpha}")

    def penalty(self, n_rows: int) -> float:
        return self.alpha


@dataclass(frozen=True)
class Forest:
    """A random forest trained on bootstrap samples, considering ``sqrt(n_inputs)`` features per split."""

    n_trees: int = 300
    max_depth: int = 10
    min_leaf: int = 2
    min_split: int = 5
    balanced: bool = True
    seed: int = SEED


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log-loss."""

    n_trees: int = 400
    max_depth: int = 7
    learning_rate: float = 0.05
    row_fraction: float = 0.8
    feature_fraction: float = 0.8
    min_leaf: int = 20
    max_leaves: int = 31
    balanced: bool = False
    seed: int = SEED


Linear = Logistic | LogLoss
Classifier = Linear | Forest | Boosting


@dataclass(frozen=True)
class Inputs:
    """Preprocessing configuration for a classifier. Every step is fitted on the training rows only.

    ``features`` selects features by name, and ``screen`` is the minimum AUC they must then reach.
    Unlike filtering the table's features up front, ``screen`` does not leak held-out labels.
    """

    features: tuple[str, ...] | None = None
    screen: float | None = None
    standardize: bool = True
    reducer: Reducer | None = None


STANDARDIZED = Inputs()
UNSCALED = Inputs(standardize=False)


@dataclass(frozen=True)
class Recipe:
    """A classifier and its preprocessing configuration."""

    classifier: Classifier
    inputs: Inputs = STANDARDIZED
