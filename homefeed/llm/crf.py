"""A linear-chain conditional random field (CRF) over words, vectorised across sequences.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). Score matrices have one row
per label and one column per word.
"""

from collections.abc import Iterable
from itertools import count
from typing import NamedTuple

import numpy as np

from homefeed.llm.batches import concat_ranges, lengths_to_offsets

_TABLE_WEIGHTS = 1 << 22
_SEGMENT_WORDS = 256
_ERROR_TOLERANCE = 1e-3


class Weights(NamedTuple):
    """A weight for each label and feature, stored in a flat table of bounded size.

    Each label's row is a slice of the table. With very many labels the rows overlap, so unrelated
    features of different labels share a weight, as in feature hashing.
    """

    table: np.ndarray
    row_starts: range
    row_length: int

    @classmethod
    def filled(cls, label_count: int, feature_count: int, value: float) -> "Weights":
        stride = min(feature_count, max(1, _TABLE_WEIGHTS // max(1, label_count)))
        table = np.full(
            stride * label_count + feature_count - stride, value, np.float32
        )
        return cls(table, range(0, stride * label_count, stride), feature_count)

    def rows(self) -> list[np.ndarray]:
        return [
            self.table[start : start + self.row_length] for start in self.row_starts
        ]


class Features(NamedTuple):
    """Flattened feature indices with per-word counts. Every word has at least one feature."""

    numbers: np.ndarray
    counts: np.ndarray

    def of(self, indices: np.ndarray) -> "Features":
        positions = concat_ranges(
            lengths_to_offsets(self.counts)[indices], self.counts[indices]
        )
        return Features(self.numbers[positions], self.counts[indices])

    def scores(self, weights: Weights) -> np.ndarray:
        starts = lengths_to_offsets(self.counts)[:-1]
        return np.array(
            [np.add.reduceat(row[self.numbers], starts) for row in weights.rows()]
        )


class LabelledSequences(NamedTuple):
    """A training batch: word features, true labels and the length of each sequence."""

    features: Features
    labels: np.ndarray
    lengths: np.ndarray


def word_marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute per-word label probabilities by forward-backward over sequences of any length."""
    emissions = np.ascontiguousarray(_emission_potentials(scores).T)
    exp_transitions = np.exp(transitions).astype(emissions.dtype)
    offsets = lengths_to_offsets(lengths)
    forward = _pass_messages(emissions, exp_transitions, offsets[:-1], lengths, 1)
    backward = _pass_messages(
        emissions, exp_transitions.T, offsets[1:] - 1, lengths, -1
    )
    marginals = (emissions * forward * backward).T
    return marginals / marginals.sum(axis=0)


def _pass_messages(
    emissions: np.ndarray,
    exp_transitions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Compute the forward or backward messages, with one row per word.

    Scanning a long sequence word by word would be slow, so a cursor starts every few hundred words
    from a uniform message, and all cursors advance together. Each continues into later segments
    and corrects their messages until its own matches the stored one, after which the remaining
    messages are already correct.
    """
    n_segments = -(-lengths // _SEGMENT_WORDS)
    segment_offsets = (
        concat_ranges(np.zeros_like(n_segments), n_segments) * _SEGMENT_WORDS
    )
    positions = np.repeat(starts, n_segments) + direction * segment_offsets
    ends = np.repeat(starts + direction * (lengths - 1), n_segments)
    messages = np.zeros_like(emissions)
    tolerance = 8 * np.finfo(emissions.dtype).eps
    incoming = np.ones((len(positions), len(exp_transitions)), emissions.dtype)
    for step in count():
        is_active = positions != ends
        if step >= _SEGMENT_WORDS:
            is_active &= (
                np.abs(messages[positions] - incoming) > tolerance * incoming
            ).any(axis=1)
        messages[positions] = incoming
        positions = positions[is_active]
        ends = ends[is_active]
        if not len(positions):
            return messages
        incoming = (incoming[is_active] * emissions[positions]) @ exp_transitions
        incoming /= incoming.sum(axis=1, keepdims=True)
        positions += direction


def _emission_potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(axis=0), -60))


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals and expected transition counts for short training sequences.

    Words are reordered by time step, longest sequences first. Each step of the two recursions then
    operates on one contiguous slice that covers all sequences still active.
    """
    by_length = np.argsort(-lengths, kind="stable")
    n_active = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    offsets = lengths_to_offsets(n_active).tolist()
    sequence_starts = lengths_to_offsets(lengths)[by_length]
    order = sequence_starts[
        concat_ranges(np.zeros_like(n_active), n_active)
    ] + np.repeat(np.arange(len(n_active)), n_active)
    emissions = _emission_potentials(scores).take(order, axis=1)
    exp_transitions = np.exp(transitions).astype(emissions.dtype)

    forward = emissions.copy()
    for t in range(len(n_active)):
        curr = forward[:, offsets[t] : offsets[t + 1]]
        if t:
            curr *= (
                exp_transitions.T
                @ forward[:, offsets[t - 1] : offsets[t - 1] + curr.shape[1]]
            )
        curr /= curr.sum(axis=0)

    backward = np.ones_like(emissions)
    expected = np.zeros_like(exp_transitions)
    for t in range(len(n_active) - 1, 0, -1):
        curr = slice(offsets[t], offsets[t + 1])
        prev = slice(offsets[t - 1], offsets[t - 1] + n_active[t])
        weighted_backward = emissions[:, curr] * backward[:, curr]
        message = exp_transitions @ weighted_backward
        normaliser = (forward[:, prev] * message).sum(axis=0)
        expected += (forward[:, prev] / normaliser) @ weighted_backward.T
        backward[:, prev] = message / normaliser

    marginals = np.empty_like(emissions)
    marginals[:, order] = forward * backward
    return marginals / marginals.sum(axis=0), expected * exp_transitions


def train(
    batches: Iterable[LabelledSequences],
    label_count: int,
    feature_count: int,
    learning_rate: float = 0.1,
) -> tuple[Weights, np.ndarray]:
    """Fit feature and transition weights with AdaGrad to maximise the likelihood of the labels."""
    weights, sq_grads = (
        Weights.filled(label_count, feature_count, value) for value in (0, 1)
    )
    transitions = np.zeros((label_count, label_count), np.float32)
    transition_sq_grads = np.ones_like(transitions)
    for features, labels, lengths in batches:
        marginals, expected = forward_backward(
            features.scores(weights), lengths, transitions
        )
        errors = (labels == np.arange(label_count)[:, None]) - marginals
        has_next = np.ones(len(labels), bool)
        has_next[np.cumsum(lengths) - 1] = False
        observed = np.zeros_like(transitions)
        np.add.at(observed, (labels[has_next], labels[np.flatnonzero(has_next) + 1]), 1)

        feature_ids, inverse = np.unique(features.numbers, return_inverse=True)
        for row, row_sq_grads, label_errors in zip(
            weights.rows(), sq_grads.rows(), errors
        ):
            if np.abs(label_errors).max() > _ERROR_TOLERANCE:
                gradient = np.bincount(
                    inverse, np.repeat(label_errors, features.counts)
                )
                row_sq_grads[feature_ids] += gradient**2
                row[feature_ids] += (
                    learning_rate * gradient / np.sqrt(row_sq_grads[feature_ids])
                )
        # Use a higher rate: the few transitions need large updates, and every word informs them.
        transition_sq_grads += (observed - expected) ** 2
        transitions += (
            5 * learning_rate * (observed - expected) / np.sqrt(transition_sq_grads)
        )
    return weights, transitions
