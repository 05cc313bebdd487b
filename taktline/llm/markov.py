"""Forward-backward recursions for a hidden Markov model (Rabiner, 1989), vectorized over a batch of sequences."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from taktline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)


class HmmParameters(NamedTuple):
    """Initial state, transition and emission probabilities, or the corresponding expected counts."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def around(
        cls, frequencies: np.ndarray, num_states: int, seed: int
    ) -> HmmParameters:
        """Initialize the parameters by randomly perturbing the symbol frequencies for each state.

        Half of the states favor self-transitions, so they capture languages and topics. The rest form persistent
        three-state cycles, so they can capture word order.
        """
        rng = np.random.default_rng(seed)
        state_ids = np.arange(num_states)
        groups = np.minimum(
            state_ids, num_states // 2 + np.abs(state_ids - num_states // 2) // 3
        )
        group_noise, state_noise = rng.lognormal(size=(2, len(frequencies), num_states))
        transitions = 1.0 + 10 * (groups[:, None] == groups)
        next_states = np.where(
            np.append(groups[1:], -1) == groups,
            state_ids + 1,
            np.searchsorted(groups, groups),
        )
        transitions[state_ids, next_states] += 10 * num_states
        return cls(
            np.ones(num_states),
            transitions,
            frequencies[:, None] * group_noise[:, groups] * state_noise,
        ).normalized()

    def normalized(self) -> HmmParameters:
        return HmmParameters(
            self.initial / self.initial.sum(),
            self.transitions / self.transitions.sum(axis=1, keepdims=True),
            self.emissions / self.emissions.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        order, steps = _time_major_order(offsets)
        log_probs = np.empty(len(symbols))
        log_probs[order] = np.log10(self._forward(symbols[order], steps))
        return segment_sums(log_probs, offsets)

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> HmmParameters:
        """Run the Baum-Welch E-step in single precision."""
        model = HmmParameters(*(param.astype(np.float32) for param in self))
        order, steps = _time_major_order(offsets)
        symbols, num_states = symbols[order].astype(np.intp), len(self.initial)
        alphas = np.empty((len(symbols), num_states), np.float32)
        scales = model._forward(symbols, steps, alphas)

        posteriors = np.empty((num_states, len(symbols)), np.float32)
        transition_sums = np.zeros((num_states, num_states))
        weighted_beta = alphas[:0]
        for step in reversed(steps):
            beta = np.ones_like(alphas[step])
            beta[: len(weighted_beta)] = weighted_beta @ model.transitions.T
            transition_sums += alphas[step][: len(weighted_beta)].T @ weighted_beta
            posteriors[:, step] = (alphas[step] * beta).T
            weighted_beta = (
                model.emissions.take(symbols[step], axis=0) * beta / scales[step, None]
            )
        emission_counts = np.column_stack(
            [
                np.bincount(symbols, weights, len(self.emissions))
                for weights in posteriors
            ]
        )
        return HmmParameters(
            posteriors[:, steps[0]].sum(axis=1, dtype=np.float64),
            transition_sums * self.transitions,
            emission_counts,
        )

    def _forward(
        self, symbols: np.ndarray, steps: list[slice], alphas: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's probability given the preceding ones. Scaling by it prevents underflow at any length."""
        scales = np.empty(len(symbols), self.emissions.dtype)
        prior = self.initial[None]
        ones = np.ones_like(self.initial)
        for step in steps:
            alpha = self.emissions.take(symbols[step], axis=0)
            alpha *= prior[: len(alpha)]
            scales[step] = scale = alpha @ ones
            alpha /= scale[:, None]
            prior = alpha @ self.transitions
            if alphas is not None:
                alphas[step] = alpha
        return scales


def _time_major_order(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the indices that sort symbols by time step, longest sequence first, and a slice for each time step."""
    lengths = np.diff(offsets)
    batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    order = offsets[np.argsort(-lengths, kind="stable")][
        concat_ranges(0, batch_sizes)
    ] + offsets_to_segment_ids(step_offsets)
    return order, [
        slice(start, stop) for start, stop in pairwise(step_offsets.tolist())
    ]
