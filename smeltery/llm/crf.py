"""A linear-chain conditional random field (CRF), vectorized over many short sequences."""

from dataclasses import dataclass

import numpy as np

from smeltery.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    offsets_to_row_indices,
    split_rows_by_size,
    take_rows,
)

_FEATURE_BATCH_SIZE = 1 << 15
_CHAINS_PER_STEP = 48
_LEARNING_RATE = 0.15
_REGULARISATION = 0.1


@dataclass(frozen=True)
class Features:
    """The feature ids of each distinct word, stored as a ragged array."""

    numbers: np.ndarray
    offsets: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute each word's score for each label, gathering weights in batches."""
        scores = np.zeros((len(self.offsets) - 1, weights.shape[1]))
        for start, end in split_rows_by_size(self.offsets, _FEATURE_BATCH_SIZE):
            offsets = self.offsets[start : end + 1]
            batch_weights = np.take(
                weights, self.numbers[offsets[0] : offsets[-1]], axis=0
            )
            scores[start:end] = reduce_rows(np.add, batch_weights, offsets - offsets[0])
        return scores


def compute_potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate scores into potentials, scaled so that each row's maximum is 1."""
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the label marginals at each position and the expected transition counts.

    `emissions` has one row from `compute_potentials` per position of the sequences delimited by
    `offsets`. Sequences are sorted by length and packed in time-major order, so those still active
    at a time step form a contiguous slice and advance with a single matrix multiplication.
    """
    lengths = np.diff(offsets)
    transition_potentials = np.exp(transitions)
    sorted_starts = offsets[np.argsort(-lengths, kind="stable")]
    batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    step_offsets = lengths_to_offsets(batch_sizes)
    positions = sorted_starts[
        concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ] + offsets_to_row_indices(step_offsets)
    packed_emissions = np.take(emissions, positions, axis=0)
    ones = np.ones((len(transition_potentials), 1))
    step_slices = [
        (slice(prev, prev + count), slice(curr, curr + count))
        for prev, curr, count in zip(step_offsets, step_offsets[1:], batch_sizes[1:])
    ]

    forward = packed_emissions / (packed_emissions @ ones)
    for prev, curr in step_slices:
        unnormalized = (forward[prev] @ transition_potentials) * packed_emissions[curr]
        scale = unnormalized @ ones
        forward[curr] = unnormalized / scale
        packed_emissions[curr] /= scale

    backward = np.ones_like(forward)
    counts = np.zeros_like(transition_potentials)
    for prev, curr in reversed(step_slices):
        message = backward[curr] * packed_emissions[curr]
        backward[prev] = message @ transition_potentials.T
        counts += forward[prev].T @ message

    forward *= backward
    backward[positions] = forward
    return backward, counts * transition_potentials


def fit(
    features: Features,
    word_ids: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    shape: tuple[int, int],
    steps: int,
    random: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights of the given `shape` and transition weights to labelled sequences.

    Runs `steps` AdaGrad updates on the conditional log-likelihood, each on a random mini-batch.
    """
    weights = np.zeros(shape, np.float32)
    transitions = np.zeros((shape[1], shape[1]))
    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)
    positions = np.arange(len(word_ids))
    for _ in range(steps):
        sequence_ids = random.integers(len(offsets) - 1, size=_CHAINS_PER_STEP)
        batch_positions, batch_offsets = take_rows(positions, offsets, sequence_ids)
        unique_words, word_indices = np.unique(
            word_ids[batch_positions], return_inverse=True
        )
        batch_features = Features(
            *take_rows(features.numbers, features.offsets, unique_words)
        )
        emissions = compute_potentials(batch_features.scores(weights))[word_indices]
        targets = labels[batch_positions]
        emission_grad, transition_grad = forward_backward(
            emissions, batch_offsets, transitions
        )
        emission_grad[np.arange(len(targets)), targets] -= 1
        next_positions = np.delete(np.arange(len(targets)), batch_offsets[:-1])
        np.subtract.at(
            transition_grad, (targets[next_positions - 1], targets[next_positions]), 1
        )

        feature_ids, feature_indices = np.unique(
            batch_features.numbers, return_inverse=True
        )
        weight_grad = _sum_by_group(
            feature_indices,
            _sum_by_group(word_indices, emission_grad)[
                offsets_to_row_indices(batch_features.offsets)
            ],
        )
        weight_grad += _REGULARISATION * weights[feature_ids]
        weight_accumulator[feature_ids] += weight_grad**2
        weights[feature_ids] -= (
            _LEARNING_RATE * weight_grad / np.sqrt(weight_accumulator[feature_ids])
        )
        transition_accumulator += transition_grad**2
        transitions -= transition_grad / np.sqrt(transition_accumulator)
    return weights, transitions


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(group_ids, column) for column in values.T], axis=1)
