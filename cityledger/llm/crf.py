"""A linear-chain conditional random field with the states bad (0) and good (1) (Lafferty et al., 2001).

Sequences are passed as concatenated feature rows delimited by ``offsets``. Each step is vectorized across sequences,
so Python overhead scales with the longest sequence rather than the number of sequences. For marginals, long sequences
are split into chunks, which are also processed together and combined exactly using their 2x2 transfer matrices.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from cityledger.kernels.arrays import concat_ranges

_MIN_CHUNK_LENGTH = 128
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


def _compute_messages(
    emissions: np.ndarray,
    transitions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
    initial_messages: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return the total log weight of the paths from ``starts`` to each position and state, in direction ``step``."""
    messages = np.zeros((len(emissions), 2))
    messages[starts] = initial_messages
    order = np.argsort(-lengths, kind="stable")
    starts = starts[order]
    active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    for position, n_active in enumerate(active_counts[1:].tolist()):
        rows = starts[:n_active] + step * position
        log_bad = messages[rows, :1]
        log_good = messages[rows, 1:] + emissions[rows, None]
        messages[rows + step] = np.logaddexp(
            log_bad + transitions[0], log_good + transitions[1]
        )
    return messages


def _compute_forward_log_odds(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the log odds of the good state at each position, given only the preceding positions."""
    chunk_size = max(math.isqrt(np.diff(offsets).max(initial=0)), _MIN_CHUNK_LENGTH)
    chunk_counts = -(-np.diff(offsets) // chunk_size)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    starts = np.repeat(offsets[:-1], chunk_counts) + chunk_indices * chunk_size
    successors = np.flatnonzero(chunk_indices)
    # For each chunk with a predecessor, compute the predecessor's state-to-state transfer matrix in log space.
    transfers = np.tile([[0, -np.inf], [-np.inf, 0]], (len(successors), 1, 1))
    for position in range(chunk_size if len(successors) else 0):
        log_good = (
            transfers[:, :, 1:]
            + emissions[starts[successors - 1] + position, None, None]
        )
        transfers = np.logaddexp(
            transfers[:, :, :1] + transitions[0], log_good + transitions[1]
        )
    initial_messages = np.zeros((len(starts), 2))
    for chunk, transfer in zip(successors, transfers):
        outgoing_message = np.logaddexp(
            *(initial_messages[chunk - 1, :, None] + transfer)
        )
        initial_messages[chunk] = outgoing_message - outgoing_message.max()
    messages = _compute_messages(
        emissions,
        transitions,
        starts,
        np.diff(starts, append=len(emissions)),
        1,
        initial_messages,
    )
    return messages[:, 1] - messages[:, 0]


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
):
    """Return the good-state marginals, the expected transition counts and the log partition function.

    ``emissions`` are the log weights of the good state; those of the bad state are 0. Sequences must be non-empty.
    """
    lengths = np.diff(offsets)
    last_indices = offsets[1:] - 1
    unary_scores = np.stack([np.zeros_like(emissions), emissions], axis=1)
    forward = (
        _compute_messages(emissions, transitions, offsets[:-1], lengths, 1)
        + unary_scores
    )
    backward = _compute_messages(emissions, transitions.T, last_indices, lengths, -1)
    log_z = np.logaddexp(*forward[last_indices].T)
    log_z_by_position = np.repeat(log_z, lengths)

    nonfinal = np.delete(np.arange(len(emissions)), last_indices)
    pairwise_scores = (
        forward[nonfinal, :, None]
        + transitions
        + (unary_scores + backward)[nonfinal + 1, None, :]
    )
    marginals = np.exp(
        np.minimum(forward[:, 1] + backward[:, 1] - log_z_by_position, 0)
    )
    return (
        marginals,
        np.exp(pairwise_scores - log_z_by_position[nonfinal, None, None]).sum(axis=0),
        log_z.sum(),
    )


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``loss_fn`` must return a strictly convex loss and its gradient."""
    loss, gradient = loss_fn(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(iterations):
        if np.linalg.norm(gradient) < _TOLERANCE:
            break
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_delta @ direction / (step @ grad_delta)
            )
        while (trial := loss_fn(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if not direction @ (trial[1] - gradient) > 0:
            break
        history = [
            *history[1 - _LBFGS_HISTORY_SIZE :],
            (direction, trial[1] - gradient),
        ]
        params, (loss, gradient) = params + direction, trial
    return params


def _add_boundary_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append indicator features for the first and last positions of a sequence, which each lack a transition."""
    boundary_flags = np.zeros((len(features), 2))
    boundary_flags[offsets[:-1], 0] = boundary_flags[offsets[1:] - 1, 1] = 1
    return np.hstack([features, boundary_flags])


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted CRF. ``weights`` map features to the good state's log weight; ``transitions`` is indexed [from, to]."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        penalty: float = 1e-4,
        iterations: int = 60,
    ) -> LinearChainCRF:
        """Maximise the mean log-likelihood per position, minus ``penalty`` times half the weights' squared L2 norm."""
        features, nonfinal = _add_boundary_features(features, offsets), np.delete(
            np.arange(len(labels)), offsets[1:] - 1
        )
        observed = np.concatenate(
            [
                labels @ features,
                np.bincount(2 * labels[nonfinal] + labels[nonfinal + 1], minlength=4),
            ]
        )

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            marginals, transition_counts, log_z = forward_backward(
                features @ params[:-4], params[-4:].reshape(2, 2), offsets
            )
            expected = np.concatenate([marginals @ features, transition_counts.ravel()])
            loss = (log_z - observed @ params) / len(labels) + penalty * (
                params @ params
            ) / 2
            return loss, (expected - observed) / len(labels) + penalty * params

        params = np.zeros(features.shape[1] + 4)
        if len(labels):
            params = _minimise_lbfgs(compute_loss_and_gradient, params, iterations)
        return cls(params[:-4], params[-4:].reshape(2, 2))

    def marginals(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the good-state probability at each position, where ``scores`` is ``features @ feature_weights``."""
        emissions = scores.copy()
        emissions[offsets[:-1]] += self.weights[-2]
        emissions[offsets[1:] - 1] += self.weights[-1]
        backward = _compute_forward_log_odds(
            emissions[::-1], self.transitions.T, offsets[-1] - offsets[::-1]
        )[::-1]
        return np.exp(
            -np.logaddexp(
                0,
                -_compute_forward_log_odds(emissions, self.transitions, offsets)
                - emissions
                - backward,
            )
        )

    @property
    def feature_weights(self) -> np.ndarray:
        return self.weights[:-2]
