"""Reference category model for validating fitted models, solved to machine precision by Newton's method."""

from __future__ import annotations

import numpy as np


class ReferenceModel:
    """Multinomial logistic regression with balanced class weights and L2 regularisation.

    `weights` has one row per observed class: the intercept, followed by the coefficients.
    """

    def __init__(self, features: np.ndarray, targets: np.ndarray) -> None:
        self.means = features.mean(axis=0)
        self.deviations = np.where(
            np.ptp(features, axis=0) > 0, features.std(axis=0), 1
        )
        self.classes, self.labels, class_counts = np.unique(
            targets, return_inverse=True, return_counts=True
        )
        self.job_weights = (len(targets) / (len(class_counts) * class_counts))[
            self.labels
        ]
        self.features = features
        self.weights = self._solve()

    def probabilities(
        self, features: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        logits = (
            self._design(features) @ (self.weights if weights is None else weights).T
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def objective(self, weights: np.ndarray) -> float:
        true_class_probs = self.probabilities(self.features, weights)[
            np.arange(len(self.labels)), self.labels
        ]
        return (
            -self.job_weights @ np.log(true_class_probs)
            + (weights[:, 1:] ** 2).sum() / 2
        )

    def _design(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(features)), (features - self.means) / self.deviations]
        )

    def _solve(self) -> np.ndarray:
        design_matrix = self._design(self.features)
        n_classes = len(self.classes)
        weights = np.zeros((n_classes, design_matrix.shape[1]))
        penalty_mask = np.tile(np.arange(design_matrix.shape[1]) > 0, n_classes)
        for _ in range(100):
            probs = self.probabilities(self.features, weights)
            residuals = (probs - np.eye(n_classes)[self.labels]) * self.job_weights[
                :, None
            ]
            gradient = (
                residuals.T @ design_matrix
            ).ravel() + penalty_mask * weights.ravel()
            covariances = (
                self.job_weights
                * probs.T[:, None]
                * (np.eye(n_classes)[..., None] - probs.T)
            )
            hessian = np.block(
                [
                    [design_matrix.T * cov @ design_matrix for cov in row]
                    for row in covariances
                ]
            )
            step = np.linalg.solve(hessian + np.diag(penalty_mask + 1e-9), gradient)
            if gradient @ step < 1e-9:
                return weights
            step = step.reshape(weights.shape)
            while self.objective(weights - step) > self.objective(weights):
                step /= 2
            weights = weights - step
        raise AssertionError("Newton's method did not converge")


def area_under_curve(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    differences = scores[is_positive][:, None] - scores[~is_positive]
    return (np.sign(differences).mean() + 1) / 2
