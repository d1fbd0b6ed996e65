"""In-memory reference implementations used to validate the Spark models."""

from __future__ import annotations

import numpy as np
import pandas as pd


def fit_least_squares(train_df: pd.DataFrame, label: str, features: list[str]):
    """Fit OLS and return a predict function and the coefficients. Null features are imputed with training means."""
    train_df = train_df[train_df[label].notna()]
    means = train_df[features].astype(float).mean().fillna(0)

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        centred = (df[features].astype(float) - means).fillna(0)
        return np.column_stack([np.ones(len(df)), centred])

    norms = np.linalg.norm(build_design_matrix(train_df), axis=0).clip(min=1e-300)
    beta = (
        np.linalg.lstsq(
            build_design_matrix(train_df) / norms,
            train_df[label].to_numpy(float),
            rcond=None,
        )[0]
        / norms
    )
    return (lambda df: build_design_matrix(df) @ beta), pd.Series(beta[1:], features)


def compute_regression_metrics(
    actual: pd.Series, predicted: np.ndarray
) -> tuple[float, float, float]:
    """Return R-squared, mean absolute error and root mean squared error."""
    error = predicted - actual
    return (
        1 - (error**2).mean() / actual.var(ddof=0),
        error.abs().mean(),
        np.sqrt((error**2).mean()),
    )


class ReferenceLogisticRegression:
    """Class-balanced logistic regression on standardised numeric and one-hot features, fitted by Newton's method."""

    def __init__(
        self,
        train_df: pd.DataFrame,
        label: str,
        numbers: list[str],
        categorical_columns: list[str],
        penalty: float = 1e-10,
    ):
        self.means = train_df[numbers].astype(float).mean().fillna(0)
        self.levels = {
            name: train_df[name].map(repr).unique() for name in categorical_columns
        }
        encoded_df = self._slots(train_df)
        self.center = encoded_df.mean()
        stddev = encoded_df.std()
        stddev = stddev[stddev > 0]

        design_matrix = np.column_stack(
            [np.ones(len(train_df)), (encoded_df - self.center)[stddev.index] / stddev]
        )
        target = train_df[label].to_numpy(float)
        weights = np.where(target == 1, 0.5 / target.sum(), 0.5 / (1 - target).sum())
        ridge = np.diag([0.0] + [penalty] * len(stddev))
        beta = np.zeros(design_matrix.shape[1])
        for _ in range(60):
            fitted = _sigmoid(design_matrix @ beta)
            hessian = (
                design_matrix.T
                @ (design_matrix * (weights * fitted * (1 - fitted))[:, None])
                + ridge
            )
            beta -= np.linalg.solve(
                hessian, design_matrix.T @ (weights * (fitted - target)) + ridge @ beta
            )
        self.baseline = beta[0]
        self.coefficients = beta[1:] / stddev

    def _slots(self, df: pd.DataFrame) -> pd.DataFrame:
        encoded_columns = {
            (name, ""): df[name].astype(float).fillna(mean)
            for name, mean in self.means.items()
        }
        for name, levels in self.levels.items():
            values = df[name].map(repr)
            encoded_columns |= {
                (name, level): (values == level).astype(float) for level in levels
            }
        return pd.DataFrame(encoded_columns)

    def contributions(self, df: pd.DataFrame) -> pd.DataFrame:
        """Return one column per feature with its log-odds contribution, centred on the training mean."""
        terms = (self._slots(df) - self.center)[
            self.coefficients.index
        ] * self.coefficients
        return terms.T.groupby(level=0).sum().T

    def probability(self, df: pd.DataFrame) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self.baseline + self.contributions(df).sum(axis=1).to_numpy())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def compute_classifier_metrics(
    labels: np.ndarray, probabilities: np.ndarray
) -> dict[str, float]:
    """Return ROC AUC (exact, over all positive-negative pairs), accuracy, precision, recall and F1."""
    actual_positive = labels == 1
    predicted_positive = probabilities >= 0.5
    pairwise_diffs = (
        probabilities[actual_positive][:, None] - probabilities[~actual_positive]
    )
    precision = actual_positive[predicted_positive].mean()
    recall = predicted_positive[actual_positive].mean()
    return {
        "roc_auc": (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2,
        "accuracy": (actual_positive == predicted_positive).mean(),
        "precision": precision,
        "recall": recall,
        "f1_score": 2 * precision * recall / (precision + recall),
    }
