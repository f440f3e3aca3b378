"""A two-layer neural network for binary classification, calibrated with temperature scaling.

See Kingma and Ba, "Adam", ICLR 2015, and Guo, Pleiss, Sun and Weinberger, "On calibration of modern
neural networks", ICML 2017.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.999
_TEMPERATURE_BOUNDS = (0.05, 20.0)


class Network(NamedTuple):
    """Weights and biases of a ReLU hidden layer and a single output unit."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def activations(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden + self.hidden_bias, 0)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.activations(inputs) @ self.output + self.output_bias

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, decay: float
    ) -> Network:
        """Return the gradient of the mean log loss plus the L2 penalty ``decay * sum(w**2) / 2``."""
        activations = self.activations(inputs)
        output_errors = (
            sigmoid(activations @ self.output + self.output_bias) - targets
        ) / len(targets)
        hidden_errors = np.outer(output_errors, self.output) * (activations > 0)
        return Network(
            inputs.T @ hidden_errors + decay * self.hidden,
            hidden_errors.sum(axis=0),
            output_errors @ activations + decay * self.output,
            output_errors.sum(keepdims=True),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Smooth labels by the rule of succession to avoid overconfidence on small separable data."""
    n_positive = labels.sum()
    return np.where(
        labels, 1 - 1 / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )


def train_network(
    inputs: np.ndarray, labels: np.ndarray, n_hidden: int, n_steps: int, decay: float
) -> Network:
    """Train with Adam, linear learning rate decay and a fixed seed. With no rows, all logits are 0.

    Inputs are centred and scaled for training, and that transform is folded into the first layer.
    """
    rng = np.random.default_rng(0)
    n_inputs = inputs.shape[1]
    initial_weights = rng.normal(0, n_inputs**-0.5, (n_inputs, n_hidden))
    network = Network(
        initial_weights, np.zeros(n_hidden), np.zeros(n_hidden), np.zeros(1)
    )
    if not len(labels):
        return network
    input_mean = inputs.mean(axis=0)
    input_std = max((inputs - input_mean).std(), 1e-3)
    scaled = (inputs - input_mean) / input_std
    targets = smooth_labels(labels)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        grads = network.gradient(scaled[batch_indices], targets[batch_indices], decay)
        bias_correction = (1 - _SCALE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        step_size = _LEARNING_RATE * bias_correction * (1 - step / (n_steps + 1))
        for param, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SCALE_MOMENTUM) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    hidden = network.hidden / input_std
    return network._replace(
        hidden=hidden, hidden_bias=network.hidden_bias - input_mean @ hidden
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out rows, or 1 if all logits are 0.

    The loss is convex in the inverse temperature, so bisection on its derivative finds the minimum.
    """
    if not logits.any():
        return 1.0
    targets, (low, high) = smooth_labels(labels), _TEMPERATURE_BOUNDS
    while high / low > 1 + 1e-9:
        middle = (low * high) ** 0.5
        is_overconfident = (sigmoid(logits / middle) - targets) @ logits > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return high
