"""Convert a classifier's raw outputs into calibrated probabilities."""

import numpy as np

_TEMPERATURES = np.geomspace(0.05, 20, 241)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out 0/1 labels, or 1 if none exist.

    Platt's label smoothing prevents overconfidence on perfectly separated examples.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (np.logaddexp(0, scaled) - targets * scaled).sum()

    return float(min(_TEMPERATURES, key=log_loss))


def find_threshold_at_precision(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the threshold that maximises recall at the given precision or better.

    It lies midway between the lowest accepted score and the next. If no threshold meets the
    precision, or there are no examples, returns 1, which no calibrated score reaches.
    """
    negated_scores, inverse = np.unique(-scores, return_inverse=True)
    true_pos = np.bincount(inverse, labels).cumsum()
    predicted_pos = np.bincount(inverse).cumsum()
    eligible_true_pos = np.where(true_pos >= precision * predicted_pos, true_pos, 0)
    if not eligible_true_pos.any():
        return 1.0
    best_index = eligible_true_pos.argmax()
    return float(np.append(-negated_scores, 0)[best_index : best_index + 2].mean())
