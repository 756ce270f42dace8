"""Train a classifier from the votes of noisy labelers, without ground-truth labels.

Both steps take aggregated input: one row per distinct pattern, with its sample count.
"""

import numpy as np

# Prior labeler accuracy, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
RELIABILITY_RANGE = (0.5, 0.99)

L2_PENALTY = 0.5
TOLERANCE = 1e-7
MAX_ITERATIONS = 100_000


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximization.

    ``votes`` has one column per labeler containing 1, -1, or 0 (abstain). Labeler errors are
    assumed to be independent (Dawid and Skene, 1979). Rows with a single vote are ignored because
    they carry no information about accuracy.
    """
    is_informative = np.count_nonzero(votes, axis=1) > 1
    votes = votes[is_informative]
    counts = counts[is_informative]
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(MAX_ITERATIONS):
        posteriors = compute_posteriors(votes, reliabilities)
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        accuracies = (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(accuracies, *RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < TOLERANCE:
            return reliabilities
    raise RuntimeError("the labelers' reliabilities did not converge")


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each sample is positive, given its votes."""
    return _sigmoid(votes @ log_odds(reliabilities))


def fit_classifier(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft labels by Newton's method, L2-regularized towards ``prior``.

    A feature that never occurs in the training data keeps its prior weight.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        cross_entropy = counts @ (np.logaddexp(0, logits) - soft_labels * logits)
        return cross_entropy + L2_PENALTY / 2 * np.square(weights - prior).sum()

    weights = prior
    for _ in range(MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + L2_PENALTY * (
            weights - prior
        )
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(len(prior)), gradient)
        while np.abs(step).max() >= TOLERANCE and compute_loss(
            weights - step
        ) >= compute_loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < TOLERANCE:
            return weights
    raise RuntimeError("the classifier did not converge")


def log_odds(probability: np.ndarray | float) -> np.ndarray:
    """Return the logit of a probability."""
    return np.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
