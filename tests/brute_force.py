"""Brute-force reference implementations used to verify the library's optimised algorithms."""

import numpy as np


def pairwise_auc(scores, outcomes) -> float | None:
    scores = np.asarray(scores)
    outcomes = np.asarray(outcomes)
    differences = scores[outcomes == 1][:, None] - scores[outcomes == 0]
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def fit_logistic_newton(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the intercept and weights that minimise ``penalised_loss``, using Newton's method."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        scores = logistic_scores(coefficients, features)
        hessian = (design.T * scores * (1 - scores)) @ design + penalty
        coefficients -= np.linalg.solve(
            hessian, design.T @ (scores - labels) + penalty @ coefficients
        )
    return coefficients


def logistic_scores(coefficients: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-coefficients[0] - features @ coefficients[1:]))


def log_losses(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return -np.log(np.where(labels == 1, scores, 1 - scores))


def penalised_loss(
    coefficients: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> float:
    return (
        log_losses(logistic_scores(coefficients, features), labels).sum()
        + coefficients[1:] @ coefficients[1:] / 2
    )


def fit_isotonic(scores, outcomes) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores and their fitted values, using the max-min formula over all score intervals."""
    scores, outcomes = np.asarray(scores), np.asarray(outcomes)
    knots = np.unique(scores)

    def interval_mean(low: float, high: float) -> float:
        return outcomes[(scores >= low) & (scores <= high)].mean()

    fitted_values = [
        max(
            min(interval_mean(low, high) for high in knots[i:])
            for low in knots[: i + 1]
        )
        for i in range(len(knots))
    ]
    return knots, np.array(fitted_values)
