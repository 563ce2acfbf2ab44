"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from itertools import pairwise

import numpy as np

from likeminded.llm.batches import lengths_to_offsets, lengths_to_parent_indices


class Posterior:
    """Exact posterior label probabilities for the sequences concatenated in ``scores``.

    ``scores`` has one row per position and one column per label. ``start`` holds the initial label
    scores and ``transitions`` the label-to-label transition scores. Positions are packed in
    time-major order, longest sequence first, so each time step is vectorized across all sequences.
    """

    def __init__(
        self,
        scores: np.ndarray,
        lengths: np.ndarray,
        start: np.ndarray,
        transitions: np.ndarray,
    ):
        sequence_indices = lengths_to_parent_indices(lengths)
        self._step = (
            np.arange(len(sequence_indices))
            - lengths_to_offsets(lengths)[sequence_indices]
        )
        self._active = np.bincount(self._step)
        step_offsets = lengths_to_offsets(self._active)
        self._slot = (
            step_offsets[self._step]
            + np.argsort(np.argsort(-lengths, kind="stable"))[sequence_indices]
        )
        step_ranges = list(pairwise(step_offsets.tolist()))

        self._moves = np.exp(transitions)
        emissions = np.empty(scores.shape)
        emissions[self._slot] = np.exp(scores - scores.max(axis=1, keepdims=True))
        forward = np.empty(scores.shape)
        backward = np.ones(scores.shape)
        ones = np.ones((len(start), 1))
        prior = np.exp(start)[None]
        for begin, end in step_ranges:
            prior = prior[: end - begin]
            step_emissions = emissions[begin:end]
            step_emissions /= (prior * step_emissions) @ ones
            prior = (
                np.multiply(prior, step_emissions, out=forward[begin:end]) @ self._moves
            )
        for (prev_begin, _), (begin, end) in reversed(list(pairwise(step_ranges))):
            weighted_backward = emissions[begin:end] * backward[begin:end]
            backward[prev_begin : prev_begin + end - begin] = (
                weighted_backward @ self._moves.T
            )
        self._evidence = emissions
        self._forward = forward
        self._backward = backward

    def labels(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        return (self._forward * self._backward)[self._slot]

    def transitions(self) -> np.ndarray:
        """Return the expected label-to-label transition counts, summed over all sequences."""
        has_previous = self._step > 0
        current_slots = self._slot[has_previous]
        previous_slots = current_slots - self._active[self._step[has_previous] - 1]
        weighted_backward = (
            self._evidence[current_slots] * self._backward[current_slots]
        )
        return self._moves * (self._forward[previous_slots].T @ weighted_backward)
