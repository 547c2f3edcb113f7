"""Pool window-level logits into one logit per text.

A long clean text is likely to contain a false-positive window, so the maximum logit is combined with the top-k mean
using weights learned from the labels. k is capped regardless of length, so clean text cannot dilute a toxic passage.
"""

import numpy as np

from spintally.llm.toxicity.network import sigmoid
from spintally.llm.words import lengths_to_offsets, ranges

# Pool the top-scoring quarter of a text's windows, up to this limit.
TOP_K_WINDOWS = 4

# Weights equivalent to max pooling: a text gets the score of its highest-scoring window.
MAX_POOLING_WEIGHTS = (1.0, 0.0, 0.0)

_FIT_STEPS = 300


def peak_windows(logits: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    """Return the index of the highest-scoring window (first on ties) for each text that has windows."""
    return _argsort_logits_desc(logits, window_counts)[
        lengths_to_offsets(window_counts)[:-1][window_counts > 0]
    ]


def pooling_features(logits: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    """Return the features (max logit, top-k mean minus max logit, 1) for each text that has windows."""
    window_counts = window_counts[window_counts > 0]
    sorted_logits = logits[_argsort_logits_desc(logits, window_counts)]
    starts = lengths_to_offsets(window_counts)[:-1]
    k = np.minimum(-(-window_counts // 4), TOP_K_WINDOWS)
    top_k_means = (
        np.add.reduceat(sorted_logits[ranges(starts, k)], lengths_to_offsets(k)[:-1])
        / k
    )
    return np.column_stack(
        [
            sorted_logits[starts],
            top_k_means - sorted_logits[starts],
            np.ones(len(window_counts)),
        ]
    )


def fit_pooling(features: np.ndarray, labels: np.ndarray, odds: float) -> np.ndarray:
    """Fit pooling weights, reweighting samples so that label 1 has the given ``odds``. Requires both classes.

    This is a logistic regression regularised towards :data:`MAX_POOLING_WEIGHTS`. Each step minimises a quadratic
    bound on the loss (Jaakkola and Jordan, 2000), so it cannot overshoot even on confidently wrong predictions.
    """
    sample_weights = np.where(
        labels == 1, odds / labels.mean(), 1 / (1 - labels.mean())
    ) / (1 + odds)
    weights = np.array(MAX_POOLING_WEIGHTS)
    for _ in range(_FIT_STEPS):
        logits = features @ weights
        margins = np.abs(logits).clip(1e-6)
        hessian = (
            features.T * sample_weights * np.tanh(margins / 2) / (2 * margins)
        ) @ features + np.eye(len(weights))
        gradient = (
            features.T @ (sample_weights * (sigmoid(logits) - labels))
            + weights
            - MAX_POOLING_WEIGHTS
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _argsort_logits_desc(logits: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    return np.lexsort(
        (-logits, np.repeat(np.arange(len(window_counts)), window_counts))
    )
