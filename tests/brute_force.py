"""Brute-force reference implementations on dense matrices. They share no code with the library."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa


@dataclass
class Dense:
    """A cohort's valid samples as dense arrays, sorted by id."""

    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray
    names: np.ndarray
    ancestries: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Dense":
        cohort = table.to_pandas().drop_duplicates("id").sort_values("id")
        cohort = cohort[
            cohort.breast_cancer.isin([0, 1]) & cohort.predicted_ancestry.notna()
        ]
        if "scores" in cohort:
            cohort = cohort[
                cohort.scores.map(
                    lambda scores: scores is not None and len(scores) == 5460
                )
            ]
            names, scores = [f"prs_{n:04d}" for n in range(5460)], np.stack(
                cohort.scores
            )
        else:
            names = sorted(
                set(cohort.columns) - {"id", "predicted_ancestry", "breast_cancer"}
            )
            scores = cohort[names].to_numpy(float)
        is_finite = np.isfinite(scores).all(axis=1)
        cohort, ancestries = (
            cohort[is_finite],
            cohort.predicted_ancestry[is_finite].to_numpy(),
        )
        levels = sorted(set(ancestries))[1:]
        x = np.column_stack(
            [scores[is_finite], *(ancestries == level for level in levels)]
        )
        names = np.array(names + [f"predicted_ancestry_{level}" for level in levels])
        return cls(
            cohort.id.to_numpy(),
            x,
            cohort.breast_cancer.to_numpy(int),
            names,
            ancestries,
        )

    def screened(self, threshold: float) -> "Dense":
        selected = aucs(self.x, self.y) >= threshold
        return Dense(
            self.ids, self.x[:, selected], self.y, self.names[selected], self.ancestries
        )

    def encode(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and feature matrix for the scorable rows of another table."""
        cohort = table.to_pandas().drop_duplicates("id").sort_values("id")
        cohort = cohort[cohort.predicted_ancestry.isin(set(self.ancestries))]
        if "scores" in cohort:
            cohort = cohort[
                cohort.scores.map(
                    lambda scores: scores is not None and len(scores) == 5460
                )
            ]
            scores = pd.DataFrame(np.stack(cohort.scores), cohort.index)
            cohort = cohort.join(scores.rename(columns="prs_{:04d}".format))
        indicator_names = "predicted_ancestry_" + cohort.predicted_ancestry
        columns = [
            cohort[name] if name in cohort else indicator_names == name
            for name in self.names
        ]
        x = np.column_stack(columns).astype(float)
        is_finite = np.isfinite(x).all(axis=1)
        return cohort.id.to_numpy()[is_finite], x[is_finite]


def auc(values: np.ndarray, y: np.ndarray) -> float:
    """Compute ROC AUC by comparing every case with every control."""
    cases = values[y == 1][:, None]
    controls = values[y == 0]
    return ((cases > controls).sum() + (cases == controls).sum() / 2) / (
        cases.size * controls.size
    )


def aucs(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.array([auc(column, y) for column in x.T])


def mutual_information(values: np.ndarray, y: np.ndarray) -> float:
    """Compute the k-NN estimate of mutual information from the full distance matrix.

    Harmonic numbers replace the digamma function because its constant term cancels.
    """
    psi = np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(y)))])
    distances = np.abs(values[:, None] - values)
    total = 0.0
    for row, label in zip(distances, y):
        class_size = (y == label).sum()
        k = min(3, class_size - 1)
        total += (
            psi[k] - psi[class_size] - psi[(row < np.sort(row[y == label])[k]).sum()]
        )
    return max(0.0, psi[len(y)] + total / len(y))


def ordered_folds(y: np.ndarray, n_folds: int = 5) -> np.ndarray:
    """Assign stratified folds without shuffling. The labels must be in id order."""
    round_robin = np.arange(len(y)) % n_folds
    folds = np.empty(len(y), int)
    for label in (0, 1):
        folds[y == label] = np.sort(round_robin[np.sort(y) == label])
    return folds


def standardize(
    x: np.ndarray, like: np.ndarray | None = None, ddof: int = 0
) -> np.ndarray:
    like = x if like is None else like
    constant = np.ptp(like, axis=0) == 0
    return (x - np.where(constant, like[0], like.mean(axis=0))) / np.where(
        constant, 1, like.std(axis=0, ddof=ddof)
    )


def principal_components(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the explained variance ratios and components (as columns) from the SVD of centred data."""
    _, singular_values, components = np.linalg.svd(z, full_matrices=False)
    signs = [np.sign(row[np.argmax(np.abs(row).round(9))]) for row in components]
    return singular_values**2 / (singular_values**2).sum(), components.T * signs


def pls_scores(x: np.ndarray, y: np.ndarray, n_components: int = 100) -> np.ndarray:
    """Compute partial least squares scores, deflating ``x`` after each component."""
    x = standardize(x, ddof=1)
    y = y - y.mean()
    scores = []
    initial_norm = np.linalg.norm(x.T @ y)
    while (
        len(scores) < n_components
        and np.linalg.norm(v := x.T @ y) >= 1e-6 * initial_norm
    ):
        t = x @ v / np.linalg.norm(v)
        x = x - np.outer(t, t @ x) / (t @ t)
        scores.append(t)
    return np.column_stack(scores)


def logistic(x: np.ndarray, y: np.ndarray, c: float, balanced: bool) -> np.ndarray:
    """Fit L2 logistic regression by iteratively reweighted least squares. Return the coefficients, intercept last."""
    weights = c * (len(y) / (2 * np.bincount(y)))[y] if balanced else np.full(len(y), c)
    design = np.column_stack([x - x.mean(axis=0), np.ones(len(y))])
    ridge = np.diag([1.0] * x.shape[1] + [0.0])
    beta = np.zeros(design.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-design @ beta))
        working_weights = weights * p * (1 - p)
        response = working_weights * (design @ beta) + weights * (y - p)
        beta = np.linalg.solve(
            design.T * working_weights @ design + ridge, design.T @ response
        )
    return np.append(beta[:-1], beta[-1] - x.mean(axis=0) @ beta[:-1])


def predict(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x @ beta[:-1] - beta[-1]))


def log_loss_objective(
    x: np.ndarray, y: np.ndarray, beta: np.ndarray, alpha: float
) -> float:
    return (
        np.logaddexp(0, (1 - 2 * y) * (x @ beta[:-1] + beta[-1])).mean()
        + alpha * (beta[:-1] ** 2).sum() / 2
    )


def held_out_probabilities(
    x: np.ndarray,
    y: np.ndarray,
    test_mask: np.ndarray,
    c: float,
    balanced: bool = True,
    scale: bool = True,
    n_components: int = 0,
) -> np.ndarray:
    """Predict probabilities for the ``test_mask`` rows, fitting scaling, PCA and logistic regression on the rest."""
    x = standardize(x, like=x[~test_mask]) if scale else x
    x = (
        x @ principal_components(x[~test_mask])[1][:, :n_components]
        if n_components
        else x
    )
    return predict(x[test_mask], logistic(x[~test_mask], y[~test_mask], c, balanced))


def fold_aucs(
    x: np.ndarray, y: np.ndarray, folds: np.ndarray, c: float, **options
) -> np.ndarray:
    test_masks = (folds == fold for fold in np.unique(folds))
    return np.array(
        [
            auc(held_out_probabilities(x, y, mask, c, **options), y[mask])
            for mask in test_masks
        ]
    )
