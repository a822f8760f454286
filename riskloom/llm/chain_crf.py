"""A linear-chain conditional random field (Lafferty et al., 2001), vectorized across sequences."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from riskloom.llm.learning import minimize_with_adam, softmax


def _positions_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the flat positions of the sequence elements at each timestep after the first."""
    sizes = np.diff(offsets)
    return [
        offsets[:-1][sizes > step] + step for step in range(1, sizes.max(initial=0))
    ]


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-element label marginals and expected transition counts with the forward-backward algorithm."""
    emission_probs = softmax(emissions)
    potentials = np.exp(transitions)
    timesteps = _positions_by_timestep(offsets)
    forward = emission_probs.copy()
    backward = np.ones_like(emission_probs)
    expected_counts = np.zeros_like(potentials)
    for positions in timesteps:
        unnormalized = forward[positions - 1] @ potentials * emission_probs[positions]
        forward[positions] = unnormalized / unnormalized.sum(axis=1, keepdims=True)
    for positions in reversed(timesteps):
        messages = emission_probs[positions] * backward[positions]
        messages /= (forward[positions - 1] @ potentials * messages).sum(
            axis=1, keepdims=True
        )
        backward[positions - 1] = messages @ potentials.T
        expected_counts += forward[positions - 1].T @ messages * potentials
    return forward * backward, expected_counts


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with feature-to-label emission ``weights`` and label-to-label scores in ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        n_labels: int = 2,
        l2_penalty: float = 1.0,
    ) -> Self:
        """Fit the model by maximizing the L2-regularized log-likelihood of the label sequences."""
        one_hot = np.eye(n_labels)[labels]
        observed_counts = sum(
            (
                one_hot[positions - 1].T @ one_hot[positions]
                for positions in _positions_by_timestep(offsets)
            ),
            np.zeros((n_labels, n_labels)),
        )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            emissions = (features @ params[n_labels:].astype(np.float32)).astype(
                np.float64
            )
            marginals, expected_counts = compute_marginals(
                emissions, params[:n_labels], offsets
            )
            weight_gradient = (marginals - one_hot).astype(np.float32).T @ features
            return (
                np.vstack([expected_counts - observed_counts, weight_gradient.T])
                + l2_penalty * params
            )

        params = minimize_with_adam(
            compute_gradient,
            (n_labels + features.shape[1], n_labels),
            steps=150,
            rate=0.3,
        )
        return cls(params[n_labels:], params[:n_labels])

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties go to the lower label."""
        best_scores = features @ self.weights
        timesteps = _positions_by_timestep(offsets)
        backpointers = np.zeros(best_scores.shape, np.int64)
        for positions in timesteps:
            path_scores = best_scores[positions - 1, :, None] + self.transitions
            backpointers[positions] = path_scores.argmax(axis=1)
            best_scores[positions] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for positions in reversed(timesteps):
            labels[positions - 1] = backpointers[positions, labels[positions]]
        return labels
