"""Per-task partial aggregates for one iteration of logistic regression."""

import numpy as np


def compute_loss_and_derivatives(
    labels: np.ndarray, design: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the loss, gradient and flattened Hessian as a single vector.

    Each is summed over the observations in the (terms, rows) design matrix.
    """
    signs = 1 - 2 * labels
    neg_margins = signs * (coefficients @ design)
    # Derive both class probabilities from the smaller one, which stays numerically stable for extreme margins.
    odds = np.exp(-np.abs(neg_margins))
    residuals = signs * np.where(neg_margins > 0, 1, odds) / (1 + odds)
    weighted_design = design * (np.sqrt(odds) / (1 + odds))
    loss = np.maximum(neg_margins, 0).sum() + np.log1p(odds).sum()
    return np.concatenate(
        [[loss], design @ residuals, (weighted_design @ weighted_design.T).ravel()]
    )
