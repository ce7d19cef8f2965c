"""Batched forward-backward algorithm for linear-chain conditional random fields (CRFs)."""

from typing import NamedTuple

import numpy as np

from tracktally.llm.batches import lengths_to_offsets, concat_ranges


class Marginals(NamedTuple):
    """Per-position label probabilities and expected label transition counts."""

    labels: np.ndarray
    transitions: np.ndarray


def required_context_length(transitions: np.ndarray, tolerance: float = 1e-9) -> int:
    """Return the distance beyond which a position changes marginals by at most ``tolerance``.

    For any scores, each step shrinks a difference by at least Birkhoff's contraction coefficient.
    """
    differences = transitions[:, None, :] - transitions[None, :, :]
    diameter = np.ptp(differences, axis=2).max()
    if diameter <= tolerance:
        return 0
    return (
        int(np.log(tolerance / diameter) / np.log(np.tanh(min(diameter, 60) / 4))) + 2
    )


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> Marginals:
    """Compute marginals from the concatenated label ``scores`` of sequences with these ``lengths``.

    Scores and ``transitions[from, to]`` are log-potentials. Sequences are packed in time-major
    order, longest first, so each time step is a single matrix product across the batch.
    """
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = concat_ranges(np.zeros_like(lengths), lengths)
    batch_sizes = np.bincount(steps, minlength=1)
    offsets = lengths_to_offsets(batch_sizes)
    packed_indices = offsets[steps] + np.repeat(ranks, lengths)

    emissions = np.empty(scores.shape)
    emissions[packed_indices] = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    ones = np.ones_like(transitions)
    step_pairs = list(
        zip(offsets[:-2].tolist(), offsets[1:-1].tolist(), batch_sizes[1:].tolist())
    )

    # Both passes include the current position's emission potential and are rescaled at every step.
    forward, backward = emissions.copy(), emissions
    for prev_start, next_start, count in step_pairs:
        forward_msg = forward[prev_start : prev_start + count] @ exp_transitions
        forward[next_start : next_start + count] *= forward_msg / (forward_msg @ ones)
    joint = forward.copy()
    for prev_start, next_start, count in reversed(step_pairs):
        backward_msg = backward[next_start : next_start + count] @ exp_transitions.T
        backward_msg /= backward_msg @ ones
        backward[prev_start : prev_start + count] *= backward_msg
        joint[prev_start : prev_start + count] *= backward_msg

    non_initial = np.flatnonzero(steps)
    alpha = forward[packed_indices[non_initial - 1]]
    beta = backward[packed_indices[non_initial]]
    expected_counts = exp_transitions * (
        (alpha / ((alpha @ exp_transitions * beta) @ ones)).T @ beta
    )
    return Marginals((joint / (joint @ ones))[packed_indices], expected_counts)
