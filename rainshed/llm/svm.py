"""Linear support vector machines trained by dual coordinate descent (Hsieh et al., ICML 2008)."""

import numpy as np

_MAX_EPOCHS = 30
_TOLERANCE = 0.05


def fit_svm(
    indices: list[np.ndarray],
    values: list[np.ndarray],
    labels: np.ndarray,
    width: int,
    cost: float,
) -> np.ndarray:
    """Fit linear SVM weights to sparse examples labelled +1 or -1, using squared hinge loss.

    No intercept is fitted; include a constant feature to get one.
    """
    weights = np.zeros(width)
    duals = np.zeros(len(labels))
    ridge = 0.5 / cost
    hessian_diag = [float(example @ example) + ridge for example in values]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(labels)):
            margin = labels[i] * (weights[indices[i]] @ values[i])
            step = max((1 - margin - ridge * duals[i]) / hessian_diag[i], -duals[i])
            if step:
                duals[i] += step
                weights[indices[i]] += step * labels[i] * values[i]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
