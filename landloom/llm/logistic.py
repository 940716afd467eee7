"""Logistic regression on a bounded sample, for the text operators' small final-stage models."""

import numpy as np

MAX_ITERATIONS = 100


def sigmoid(log_odds):
    """Convert log-odds to a probability without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def logit(probability):
    """Convert a probability strictly between 0 and 1 to log-odds."""
    return np.log(probability) - np.log1p(-probability)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit weights to targets in [0, 1] by Newton's method, L2-regularized toward `prior`."""
    weights = prior.astype(float)
    for _ in range(MAX_ITERATIONS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - targets) + weights - prior
        hessian = (features.T * (predicted * (1 - predicted))) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return weights
