"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS = 2000
BATCH_ROWS = 64
LEARNING_RATE = 0.01
# Group lasso penalty on each feature's weights, divided by the square root of the number of examples. It suppresses
# features that only fit noise, which matters when there are few labels.
SPARSITY = 0.1
CALIBRATION_FOLDS = 4
TEMPERATURES = np.geomspace(0.1, 10, 201)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class NeuralNetwork:
    """A binary classifier with standardised inputs, one hidden ReLU layer and a single output logit."""

    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of class 1 for each row, independent of the other rows in the batch."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        hidden = (
            np.einsum(
                "ij,jk->ik", (features - self.centre) / self.spread, hidden_weights
            )
            + hidden_bias
        )
        return np.einsum("ik,k->i", np.maximum(hidden, 0), output_weights) + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of class 1 for each row."""
        return sigmoid(self.logits(features) / self.temperature)


def train_calibrated(
    features: np.ndarray, labels: np.ndarray, seed: int = 0
) -> NeuralNetwork:
    """Train on all examples and fit the temperature on out-of-fold logits. Requires at least two examples."""
    folds = np.empty(len(labels), int)
    logits = np.empty(len(labels))
    folds[np.argsort(labels, kind="stable")] = (
        np.arange(len(labels)) % CALIBRATION_FOLDS
    )
    for fold in np.unique(folds):
        held_out = folds == fold
        logits[held_out] = train(features[~held_out], labels[~held_out], seed).logits(
            features[held_out]
        )
    return replace(
        train(features, labels, seed), temperature=fit_temperature(logits, labels)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss. Platt's label smoothing keeps it finite on separable classes."""
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    losses = [
        np.sum(np.logaddexp(0, logits / t) - targets * logits / t) for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def train(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> NeuralNetwork:
    """Minimise the regularised log loss with Adam on random mini-batches."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    # Floor the scale so that a feature that is nearly constant in training is not amplified at inference time.
    scale = np.maximum(std, 0.1 * std.mean() + 1e-6)
    scaled_features = (features - mean) / scale
    penalty = SPARSITY / np.sqrt(len(labels))
    weights = (
        rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    )
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        batch = rng.integers(len(labels), size=BATCH_ROWS)
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = _compute_gradients(
            weights, scaled_features[batch], labels[batch], penalty
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return NeuralNetwork(mean, scale, weights)


def _compute_gradients(
    weights: tuple, inputs: np.ndarray, labels: np.ndarray, penalty: float
) -> list[np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    error = (sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    hidden_error = np.outer(error, output_weights) * (hidden > 0)
    weight_norms = np.linalg.norm(hidden_weights, axis=1, keepdims=True) + 1e-8
    return [
        inputs.T @ hidden_error + penalty * hidden_weights / weight_norms,
        hidden_error.sum(axis=0),
        hidden.T @ error + penalty * output_weights,
        error.sum(keepdims=True),
    ]
