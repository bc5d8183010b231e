"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
TRAINING_STEPS = 600
BATCH_SIZE = 256
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.003
NUM_FOLDS = 4
TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    # Hidden layer weights and biases, followed by the output layer weights and bias.
    parameters: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return _forward(self.parameters, (inputs - self.centre) / self.scale)[1]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)


def fit_network(
    inputs: np.ndarray,
    labels: np.ndarray,
    group_widths: Sequence[int],
    prior: float = 0.5,
) -> Network:
    """Fit a classifier to 0/1 labels. ``group_widths`` gives the column count of each feature group.

    The temperature is fitted on out-of-fold logits (Guo et al., 2017). If either class is missing,
    the model predicts a constant probability: the positive rate, smoothed with two
    pseudo-observations at the ``prior`` rate.
    """
    num_positive = int(labels.sum())
    num_negative = len(labels) - num_positive
    if not num_positive or not num_negative:
        num_features = inputs.shape[1]
        odds = (num_positive + 2 * prior) / (num_negative + 2 * (1 - prior))
        constant_parameters = [
            np.zeros((num_features, 1)),
            np.zeros(1),
            np.zeros(1),
            np.log(odds),
        ]
        return Network(
            np.zeros(num_features), np.ones(num_features), constant_parameters
        )
    folds = np.empty(len(labels), int)
    folds[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % NUM_FOLDS
    logits = np.empty(len(labels))
    for fold in np.unique(folds):
        held_out = folds == fold
        logits[held_out] = _train(
            inputs[~held_out], labels[~held_out], group_widths
        ).logits(inputs[held_out])
    # Platt's label smoothing prevents overconfidence when the sample is classified perfectly.
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    return replace(
        _train(inputs, labels, group_widths),
        temperature=fit_temperature(logits, targets),
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search for the temperature that minimises the cross-entropy."""

    def loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        return np.mean(np.logaddexp(0, scaled_logits) - targets * scaled_logits)

    return float(min(TEMPERATURES, key=loss))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))


def _forward(
    parameters: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_biases, output_weights, output_bias = parameters
    hidden = np.maximum(inputs @ hidden_weights + hidden_biases, 0)
    return hidden, hidden @ output_weights + output_bias


def _train(
    inputs: np.ndarray, labels: np.ndarray, group_widths: Sequence[int]
) -> Network:
    """Minimise the cross-entropy with Adam, after scaling each feature group to a total variance of 1."""
    centre = inputs.mean(axis=0, dtype=float)
    variances = inputs.var(axis=0, dtype=float)
    group_stds = np.sqrt(
        np.add.reduceat(variances, np.cumsum(group_widths) - group_widths)
    )
    scale = np.repeat(np.where(group_stds > 1e-6, group_stds, 1), group_widths)
    rng = np.random.default_rng(0)
    parameters = [
        rng.normal(0, 0.3, (inputs.shape[1], HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(()),
    ]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=BATCH_SIZE)
        gradients = _compute_gradients(
            parameters, (inputs[batch] - centre) / scale, labels[batch]
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(centre, scale, parameters)


def _compute_gradients(
    parameters: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden_weights, _, output_weights, _ = parameters
    hidden, logits = _forward(parameters, inputs)
    errors = (sigmoid(logits) - labels) / len(labels)
    hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ errors + WEIGHT_DECAY * output_weights,
        errors.sum(),
    ]
