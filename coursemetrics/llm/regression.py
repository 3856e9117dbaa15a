"""Routines for fitting the classifiers' small models on bounded samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FOLDS = 5
_RIDGE = 0.003
_BLOCK_ROWS = 1024


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    initial_weights: np.ndarray | None = None,
    row_mask: np.ndarray | None = None,
) -> np.ndarray:
    """Fit a logistic regression with a small ridge penalty by damped Newton steps. Return the weights, bias last.

    Only rows selected by ``row_mask`` are used. They are processed in blocks to avoid copying the full sample.
    """
    row_indices = (
        np.arange(len(features)) if row_mask is None else np.flatnonzero(row_mask)
    )
    weights = (
        np.zeros(features.shape[1] + 1) if initial_weights is None else initial_weights
    )

    def iter_blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block in np.array_split(row_indices, len(row_indices) // _BLOCK_ROWS + 1):
            yield np.column_stack([features[block], np.ones(len(block))]), targets[
                block
            ]

    def compute_loss(candidate: np.ndarray) -> float:
        scored_blocks = (
            (design @ candidate, block_targets)
            for design, block_targets in iter_blocks()
        )
        log_loss = sum(
            np.logaddexp(0, margins).sum() - block_targets @ margins
            for margins, block_targets in scored_blocks
        )
        return log_loss + _RIDGE * candidate @ candidate / 2

    while True:
        gradient = _RIDGE * weights
        hessian = _RIDGE * np.eye(len(weights))
        for design, block_targets in iter_blocks():
            predicted = sigmoid(design @ weights)
            gradient += design.T @ (predicted - block_targets)
            design *= np.sqrt(predicted * (1 - predicted))[:, None]
            hessian += design.T @ design
        step = np.linalg.solve(hessian, gradient)
        while gradient @ step >= 1e-4 and compute_loss(weights - step) >= compute_loss(
            weights
        ):
            step = step / 2
        if gradient @ step < 1e-4:
            return weights - step
        weights = weights - step


def fit_calibrated(
    features: np.ndarray,
    labels: np.ndarray,
    extra_features: np.ndarray,
    extra_labels: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression on all rows, then calibrate it on the trusted ``features`` and ``labels`` only.

    Applies Platt scaling to cross-validated margins; see Platt (1999), "Probabilistic outputs for support
    vector machines". A model with no out-of-fold predictive power falls back to the class prior.
    """
    n_positive = int(labels.sum())
    n_negative = int((1 - labels).sum())
    baseline_weights = np.append(
        np.zeros(features.shape[1]), np.log((n_positive + 1) / (n_negative + 1))
    )
    if not n_positive or not n_negative:
        return baseline_weights

    all_features = np.vstack([features, extra_features])
    all_labels = np.append(labels, extra_labels)

    def fit(
        row_mask: np.ndarray, initial_weights: np.ndarray | None = None
    ) -> np.ndarray:
        return fit_logistic(
            all_features,
            all_labels,
            initial_weights,
            np.append(row_mask, np.ones(len(extra_labels), bool)),
        )

    weights = fit(np.ones(len(labels), bool))
    if min(n_positive, n_negative) < _FOLDS:
        return weights
    folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
    margins = np.empty(len(labels))
    for fold in range(_FOLDS):
        fold_weights = fit(folds != fold, weights)
        margins[folds == fold] = (
            features[folds == fold] @ fold_weights[:-1] + fold_weights[-1]
        )
    slope, intercept = fit_logistic(
        margins[:, None],
        np.where(labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)),
    )
    return (
        np.append(slope * weights[:-1], slope * weights[-1] + intercept)
        if slope > 0
        else baseline_weights
    )


def fit_noisy_or(
    labels: np.ndarray,
    bag_sizes: np.ndarray,
    occurrences: tuple[np.ndarray, np.ndarray, np.ndarray],
    support: np.ndarray,
    l1_penalty: float = 0.2,
    steps: int = 600,
) -> tuple[np.ndarray, float]:
    """Fit a noisy-OR multiple-instance logistic model from bag labels. Return the instance-level weights and bias.

    A bag is positive if any of its instances is. ``bag_sizes`` counts each bag's instances, and ``occurrences``
    holds the bag, within-bag instance and feature index of every feature occurrence. Weights are non-negative
    and regularised by ``l1_penalty``, so features that merely co-occur with a causal feature get zero weight.
    A causal feature that never occurs alone would also get zero weight, so each feature is additionally
    treated as a standalone positive instance, weighted by its ``support``.
    """
    bag_ids, instance_ids, feature_ids = occurrences
    _, first_indices, row_indices = np.unique(
        bag_ids.astype(np.int64) << 32 | instance_ids,
        return_index=True,
        return_inverse=True,
    )
    instance_bags = bag_ids[first_indices]
    n_featureless = bag_sizes - np.bincount(instance_bags, minlength=len(bag_sizes))
    weights = np.append(
        np.zeros(len(support)), np.log((labels.sum() + 0.1) / (bag_sizes.sum() + 1000))
    )
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(steps):
        margins = (
            np.bincount(row_indices, weights[feature_ids], len(instance_bags))
            + weights[-1]
        )
        # A bag is negative with probability exp(-hazard).
        hazard = np.bincount(
            instance_bags, np.logaddexp(0, margins), len(bag_sizes)
        ) + n_featureless * np.logaddexp(0, weights[-1])
        hazard_gradient = np.where(
            labels, -1 / np.expm1(np.clip(hazard, 1e-12, 50)), 1.0
        )
        margin_gradient = hazard_gradient[instance_bags] * sigmoid(margins)
        prior_gradient = -support * sigmoid(-weights[:-1] - weights[-1])
        bias_gradient = (
            margin_gradient.sum()
            + hazard_gradient @ n_featureless * sigmoid(weights[-1])
            + prior_gradient.sum()
        )
        gradient = np.append(
            np.bincount(feature_ids, margin_gradient[row_indices], len(support))
            + prior_gradient
            + l1_penalty,
            bias_gradient,
        )
        # Adam update, with the learning rate decaying linearly to zero.
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        weights -= (
            0.3 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-3)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights[:-1], float(weights[-1])
