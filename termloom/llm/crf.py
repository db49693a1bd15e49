"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

Sequences are processed as a batch. Their items are the rows of one matrix, and sequence ``i`` spans
``bounds[i]`` to ``bounds[i + 1]``. With binary labels, each message is a single log-odds value.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_MAX_ITERATIONS = 150
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF. ``weights`` map features to the emission score of label 1; ``transitions[a, b]`` scores b after a."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1 given its full sequence."""
        emissions = np.einsum("if,f->i", features, self.weights)
        forward, backward = _forward_backward(emissions, self.transitions, bounds)
        return _sigmoid(forward + backward - emissions)


def fit(
    features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, l2_penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximizing the conditional log-likelihood minus ``l2_penalty / 2`` times the squared weights."""
    scale = (
        np.sqrt(
            np.einsum("if,if->f", features, features, dtype=np.float64)
            / max(len(features), 1)
        )
        + 0.05
    )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = LinearChainCRF(params[:-4] / scale, params[-4:].reshape(2, 2))
        loss, weight_gradient, transition_gradient = log_loss(
            model, features, labels, bounds
        )
        gradient = np.concatenate(
            [weight_gradient / scale, transition_gradient.ravel()]
        )
        return loss + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    best_params = _minimize_lbfgs(
        compute_loss_and_gradient, np.zeros(features.shape[1] + 4)
    )
    return LinearChainCRF(best_params[:-4] / scale, best_params[-4:].reshape(2, 2))


def log_loss(
    model: LinearChainCRF, features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``labels`` and its gradients for the weights and transitions."""
    emissions = features @ model.weights
    transitions = model.transitions
    forward, backward = _forward_backward(emissions, transitions, bounds)
    last_indices = bounds[1:][np.diff(bounds) > 0] - 1
    left_indices = np.delete(np.arange(len(labels)), last_indices)

    pair_scores = np.repeat(transitions[:, :, None], len(left_indices), 2)
    pair_scores[1, :] += forward[left_indices]
    pair_scores[:, 1] += backward[left_indices + 1]
    log_partition = (
        np.logaddexp(*pair_scores[:, 0]).sum()
        + np.logaddexp(0, forward[last_indices]).sum()
    )
    pair_scores = np.exp(pair_scores - pair_scores.max((0, 1)))
    expected_counts = (pair_scores / pair_scores.sum((0, 1))).sum(2)
    observed_counts = np.bincount(
        2 * labels[left_indices] + labels[left_indices + 1], minlength=4
    ).reshape(2, 2)

    loss = log_partition - emissions @ labels - (observed_counts * transitions).sum()
    return (
        loss,
        (_sigmoid(forward + backward - emissions) - labels) @ features,
        expected_counts - observed_counts,
    )


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's forward and backward log-odds. Both include the item's own emission score."""
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths)
    first_indices = bounds[:-1][longest_first]
    last_indices = bounds[1:][longest_first] - 1
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )
    forward = emissions.copy()
    backward = emissions.copy()
    for step, n_active in enumerate(active_counts.tolist(), 1):
        forward_indices = first_indices[:n_active] + step
        backward_indices = last_indices[:n_active] - step
        forward[forward_indices] += _propagate_log_odds(
            forward[forward_indices - 1], transitions
        )
        backward[backward_indices] += _propagate_log_odds(
            backward[backward_indices + 1], transitions.T
        )
    return forward, backward


def _propagate_log_odds(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    score_zero, score_one = np.logaddexp(
        transitions[0, :, None], transitions[1, :, None] + log_odds
    )
    return score_one - score_zero


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_compute_search_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) + 1e-12:
            step /= 2
        if loss - trial[0] <= _TOLERANCE * abs(loss):
            return params + step
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _compute_search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        )
    return direction
