"""A two-layer network for binary classification, with temperature-calibrated probabilities."""

from dataclasses import dataclass, replace

import numpy as np

from rainshed.llm.calibration import fit_temperature, sigmoid

_STEPS = 1_200
_BATCH_SIZE = 256
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4
_FOLDS = 3


@dataclass(frozen=True)
class Network:
    """A network with one hidden ReLU layer. The last row of each layer's weights is its bias."""

    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def activations(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden[:-1] + self.hidden[-1], 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.activations(features) @ self.output[:-1] + self.output[-1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int = 32, seed: int = 0
) -> Network:
    """Train on all examples and fit the temperature on out-of-fold logits.

    With no training examples, every predicted probability is 0.5.
    """
    rng = np.random.default_rng(seed)
    folds = np.empty(len(labels), int)
    folds[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _FOLDS
    out_of_fold_logits = np.zeros(len(labels))
    for fold in range(_FOLDS):
        is_held_out = folds == fold
        fold_network = _train(
            features[~is_held_out], labels[~is_held_out], hidden_units, rng
        )
        out_of_fold_logits[is_held_out] = fold_network.logits(features[is_held_out])
    network = _train(features, labels, hidden_units, rng)
    return replace(network, temperature=fit_temperature(out_of_fold_logits, labels))


def _train(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    rng: np.random.Generator,
) -> Network:
    """Minimise cross-entropy with Adam, decaying the learning rate linearly to zero."""
    network = Network(
        rng.normal(0, 0.1, (features.shape[1] + 1, hidden_units)),
        np.zeros(hidden_units + 1),
    )
    layers = [network.hidden, network.output]
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    for step in range(1, _STEPS + 1 if len(labels) else 0):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        gradients = _compute_gradients(network, features[batch], labels[batch])
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for layer, gradient, m, v in zip(
            layers, gradients, first_moments, second_moments
        ):
            gradient += _WEIGHT_DECAY * layer
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            layer -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _compute_gradients(
    network: Network, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    activations = network.activations(features)
    errors = (sigmoid(network.logits(features)) - labels) / len(labels)
    hidden_errors = np.outer(errors, network.output[:-1]) * (activations > 0)
    return [
        np.vstack([features.T @ hidden_errors, hidden_errors.sum(axis=0)]),
        np.append(activations.T @ errors, errors.sum()),
    ]
