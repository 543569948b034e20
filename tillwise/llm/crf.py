"""A binary linear-chain conditional random field, vectorized over a batch of sequences."""

from dataclasses import dataclass

import numpy as np

from tillwise.llm.arrays import lengths_to_offsets
from tillwise.llm.training import minimise_with_adam

_NUM_ITERATIONS = 150
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores a labelling as ``weights`` times the features of positive items, plus ``transitions``.

    Sequences are concatenated along the rows of the feature matrix and must be non-empty.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels for each sequence using the Viterbi algorithm."""
        best_scores = self._emissions(features)
        backpointers = np.zeros(best_scores.shape, np.intp)
        timesteps = _indices_by_timestep(lengths)
        for indices in timesteps:
            scores = best_scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = scores[:, 1] > scores[:, 0]
            best_scores[indices] += np.maximum(scores[:, 0], scores[:, 1])
        labels = best_scores.argmax(axis=1)
        for indices in reversed(timesteps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels.astype(bool)

    def expectations(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute positive-label marginals and expected transition counts by forward-backward."""
        emissions = self._emissions(features)
        timesteps = _indices_by_timestep(lengths)
        forward = emissions.copy()
        backward = np.zeros(emissions.shape)
        for indices in timesteps:
            forward_scores = forward[indices - 1, :, None] + self.transitions
            forward[indices] += np.logaddexp(forward_scores[:, 0], forward_scores[:, 1])
        log_partition = np.logaddexp(*forward[lengths_to_offsets(lengths)[1:] - 1].T)
        forward -= np.repeat(log_partition, lengths)[:, None]
        expected_counts = np.zeros((2, 2))
        for indices in reversed(timesteps):
            backward_scores = (
                self.transitions + (emissions[indices] + backward[indices])[:, None, :]
            )
            backward[indices - 1] = np.logaddexp(
                backward_scores[:, :, 0], backward_scores[:, :, 1]
            )
            expected_counts += np.exp(
                forward[indices - 1, :, None] + backward_scores
            ).sum(axis=0)
        return np.exp(forward[:, 1] + backward[:, 1]), expected_counts

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        return np.outer(features @ self.weights, (0, 1))


def fit_crf(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional likelihood of the labels with an L2 penalty."""
    labels = labels.astype(np.intp)
    non_start_indices = np.delete(
        np.arange(len(labels)), lengths_to_offsets(lengths)[:-1]
    )
    observed_counts = np.bincount(
        2 * labels[non_start_indices - 1] + labels[non_start_indices], minlength=4
    )

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        marginals, expected_counts = build_model(params).expectations(features, lengths)
        gradients = (
            marginals - labels
        ) @ features, expected_counts.ravel() - observed_counts
        return np.concatenate(gradients) + _L2_PENALTY * params

    return build_model(
        minimise_with_adam(
            compute_gradient,
            np.zeros(features.shape[1] + 4),
            _NUM_ITERATIONS,
            _LEARNING_RATE,
        )
    )


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the row indices across all sequences for each timestep after the first."""
    order = np.argsort(lengths)
    starts = lengths_to_offsets(lengths)[order]
    timesteps = np.arange(1, lengths.max(initial=1))
    finished_counts = lengths[order].searchsorted(timesteps, "right")
    return [
        starts[n_finished:] + t for t, n_finished in zip(timesteps, finished_counts)
    ]
