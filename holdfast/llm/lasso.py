"""Lasso logistic regression by coordinate descent (Friedman, Hastie and Tibshirani, 2010), for a bounded sample."""

import numpy as np

MAX_STEPS, MAX_SWEEPS, TOLERANCE = 40, 50, 1e-3


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean log loss plus ``penalty`` times the weights' L1 norm.

    ``features`` is a boolean matrix of shape (samples, features). ``labels`` must contain both classes.
    """
    with_intercept = np.insert(features, 0, True, axis=1)
    packed, group_ids = np.unique(
        np.packbits(with_intercept, axis=1), axis=0, return_inverse=True
    )
    design = np.unpackbits(packed, axis=1, count=1 + features.shape[1]).astype(
        np.float64
    )
    sample_weights = np.bincount(group_ids) / len(labels)
    positive_weights = np.bincount(group_ids, labels) / len(labels)

    weights = np.zeros(design.shape[1])
    for _ in range(MAX_STEPS):
        probs = 1 / (1 + np.exp(-(design @ weights)))
        gradient = design.T @ (positive_weights - sample_weights * probs)
        active = np.flatnonzero(
            (weights != 0)
            | (np.abs(gradient) > penalty)
            | (np.arange(len(weights)) == 0)
        )
        hessian = (
            design[:, active].T
            * (sample_weights * probs * (1 - probs))
            @ design[:, active]
        )
        gradient = gradient[active]
        new_weights = weights[active]
        for _ in range(MAX_SWEEPS):
            for j, hessian_row in enumerate(hessian):
                rho = gradient[j] + hessian_row[j] * new_weights[j]
                thresholded = (
                    np.sign(rho)
                    * max(abs(rho) - (penalty if j else 0), 0)
                    / hessian_row[j]
                )
                gradient -= hessian_row * (thresholded - new_weights[j])
                new_weights[j] = thresholded
        # The quadratic approximation is only valid locally, so cap the change in any margin at 2 per step.
        max_delta = np.abs(design[:, active] @ (new_weights - weights[active])).max()
        weights[active] = (
            new_weights
            if max_delta <= 2
            else weights[active] + (new_weights - weights[active]) * 2 / max_delta
        )
        if max_delta < TOLERANCE:
            break
    return float(weights[0]), weights[1:].round(9)
