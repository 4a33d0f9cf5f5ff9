"""Logistic regression on a bounded sample of labelled rows."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit MAP weights under a Gaussian prior using Newton's method. Return the prior mean if there are no rows."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return np.sum(
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(np.float64)
    while True:
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + penalty * (weights - prior)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        previous_loss = loss(weights)
        while (new_loss := loss(weights - step)) > previous_loss:
            step /= 2
        weights -= step
        if not previous_loss - new_loss > 1e-6:
            return weights
