"""A linear-chain conditional random field (Lafferty et al., 2001) with batched training and decoding."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.arrays import offsets_to_parent_indices
from tillwatch.llm.optimize import minimize

CONTEXT_RADIUS = 3
PAD_SYMBOL = 0


class Sequences:
    """A batch of concatenated symbol sequences, delimited by ``offsets`` and padded with ``PAD_SYMBOL``.

    ``windows`` has one row for each relative position up to ``CONTEXT_RADIUS`` before and after a token.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        sequence_indices = offsets_to_parent_indices(offsets)
        padded_indices = np.arange(len(symbols)) + CONTEXT_RADIUS * (
            sequence_indices + 1
        )
        padded = np.full(
            len(symbols) + CONTEXT_RADIUS * len(offsets), PAD_SYMBOL, np.int32
        )
        padded[padded_indices] = symbols
        self.windows = np.stack(
            [
                padded[padded_indices + shift]
                for shift in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
            ]
        )
        self.places = np.arange(len(symbols)) - offsets[sequence_indices]

    def pieces(self, length: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and exclusive ends of the sequences, or of pieces of at most ``length``, longest first."""
        starts = np.flatnonzero(self.places % (length or len(self)) == 0)
        ends = np.append(starts, len(self))[1:]
        order = np.argsort(starts - ends)
        return starts[order], ends[order]

    def __len__(self) -> int:
        return self.windows.shape[1]


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with emission weights per (window position, symbol, label) and transition weights per label pair.

    Every sequence starts with a transition from label 0.
    """

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: Sequences,
        labels: np.ndarray,
        n_symbols: int,
        n_labels: int,
        penalty: float,
    ) -> LinearChainCrf:
        """Fit a model by maximizing the log-likelihood of ``labels`` with an L2 ``penalty`` on the weights."""
        shape = (2 * CONTEXT_RADIUS + 1, n_symbols, n_labels)
        one_hot_labels = np.eye(n_labels)[labels]
        previous_labels = np.where(sequences.places == 0, 0, np.roll(labels, 1))
        observed_transitions = np.eye(n_labels)[previous_labels].T @ one_hot_labels

        def unpack_weights(weights: np.ndarray) -> LinearChainCrf:
            return cls(
                weights[n_labels**2 :].reshape(shape),
                weights[: n_labels**2].reshape(n_labels, n_labels),
            )

        def count_features(
            marginals: np.ndarray, transition_counts: np.ndarray
        ) -> np.ndarray:
            marginals_by_label = np.ascontiguousarray(marginals.T)
            emission_counts = [
                [np.bincount(row, probs, n_symbols) for probs in marginals_by_label]
                for row in sequences.windows
            ]
            return np.concatenate(
                [transition_counts.ravel(), np.swapaxes(emission_counts, 1, 2).ravel()]
            )

        observed_counts = count_features(one_hot_labels, observed_transitions)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, marginals, transition_counts = unpack_weights(
                weights
            ).forward_backward(sequences)
            loss = (
                log_partition
                - observed_counts @ weights
                + penalty / 2 * weights @ weights
            )
            return (
                loss,
                count_features(marginals, transition_counts)
                - observed_counts
                + penalty * weights,
            )

        return unpack_weights(
            minimize(objective, len(observed_counts), tolerance=1e-4).astype(np.float32)
        )

    def viterbi(self, sequences: Sequences, piece_length: int = 192) -> np.ndarray:
        """Return each token's label on the highest-scoring path through its sequence. Ties go to the lower label.

        Each timestep is vectorized across all sequences. To keep a long sequence from becoming a straggler, it is split
        into pieces, and a piece is recomputed whenever its boundary state changes. Two passes nearly always suffice.
        """
        starts, ends = sequences.pieces(piece_length)
        is_continuation = sequences.places[starts] > 0
        best_scores = np.zeros(
            (len(sequences), len(self.transitions)), self.transitions.dtype
        )
        pending = np.ones(len(starts), bool)
        while pending.any():
            boundary_scores = best_scores[starts - 1]
            scores = boundary_scores[pending].T.copy()
            scores[1:, ~is_continuation[pending]] = -np.inf
            for indices in _get_timestep_indices(starts[pending], ends[pending]):
                scores = (
                    scores[:, None, : len(indices)] + self.transitions[:, :, None]
                ).max(axis=0)
                scores += self._scores(sequences.windows[:, indices]).T
                scores = scores - scores[0]
                best_scores[indices] = scores.T
            pending = is_continuation & (
                best_scores[starts - 1] != boundary_scores
            ).any(axis=1)

        labels = np.zeros(len(sequences) + 1, np.int64)
        has_next = sequences.windows[CONTEXT_RADIUS + 1, :, None] != PAD_SYMBOL
        pending = np.ones(len(starts), bool)
        while pending.any():
            boundary_labels = labels[ends]
            for indices in reversed(
                _get_timestep_indices(starts[pending], ends[pending])
            ):
                transition_scores = (
                    self.transitions.T.take(labels[indices + 1], axis=0)
                    * has_next[indices]
                )
                labels[indices] = (
                    best_scores.take(indices, axis=0) + transition_scores
                ).argmax(axis=1)
            pending = has_next[ends - 1, 0] & (labels[ends] != boundary_labels)
        return labels[:-1]

    def forward_backward(
        self, sequences: Sequences
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, per-token label marginals and expected transition counts."""
        scores = self._scores(sequences.windows)
        timesteps = _get_timestep_indices(*sequences.pieces())
        max_scores = scores.max(axis=1, keepdims=True)
        exp_emissions = np.exp(scores - max_scores)
        exp_transitions = np.exp(self.transitions)
        forward = np.empty_like(exp_emissions)
        backward = np.ones_like(exp_emissions)
        scale = np.empty_like(max_scores)
        for step, indices in enumerate(timesteps):
            unnormalized = (
                forward[indices - 1] @ exp_transitions if step else exp_transitions[0]
            ) * exp_emissions[indices]
            scale[indices] = unnormalized.sum(axis=1, keepdims=True)
            forward[indices] = unnormalized / scale[indices]
        transition_counts = np.zeros_like(exp_transitions)
        for indices in reversed(timesteps[1:]):
            weighted_backward = (
                exp_emissions[indices] * backward[indices] / scale[indices]
            )
            backward[indices - 1] = weighted_backward @ exp_transitions.T
            transition_counts += (
                forward[indices - 1].T @ weighted_backward * exp_transitions
            )
        marginals = forward * backward
        transition_counts[0] += marginals[sequences.places == 0].sum(axis=0)
        return np.log(scale).sum() + max_scores.sum(), marginals, transition_counts

    def _scores(self, windows: np.ndarray) -> np.ndarray:
        return sum(
            weights.take(symbols, axis=0)
            for weights, symbols in zip(self.emissions, windows)
        )


def _get_timestep_indices(starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep across all pieces. Pieces must be sorted longest first."""
    active_counts = len(starts) - np.cumsum(np.bincount(ends - starts))[:-1]
    return [starts[:count] + step for step, count in enumerate(active_counts)]
