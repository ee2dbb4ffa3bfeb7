"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004), over batches of short token sequences.

A segmentation splits a sequence into labelled entities of bounded length and single non-entity tokens (label 0). Its
score is the sum of each entity's span-level feature weights and the transition weights between adjacent labels.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 16

_IMPOSSIBLE_SCORE = -1e6
_ROUNDING_TOLERANCE = 1e-3
_DECODE_BATCH_TOKENS = 16_384


class Candidates(NamedTuple):
    """Candidate entity spans, each covering ``size`` tokens before ``end`` in ``sequence``, with a row of ``features``.

    ``shape`` is (number of sequences, maximum sequence length, maximum entity length).
    """

    sequence: np.ndarray
    end: np.ndarray
    size: np.ndarray
    features: np.ndarray
    shape: tuple[int, int, int]


class Segments(NamedTuple):
    """Spans of one long sequence, each covering ``size`` tokens from ``first``, with ``scores`` per entity label."""

    first: np.ndarray
    size: np.ndarray
    scores: np.ndarray


class Entity(NamedTuple):
    sequence: int
    first: int
    end: int
    label: int


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF with ``weights`` by feature and entity label (from 1) and ``transitions`` by label pair (from 0)."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Iterable[tuple[Candidates, list[Entity]]],
        num_labels: int,
        learning_rate: float = 0.5,
    ) -> "SemiCrf":
        """Train by maximum likelihood with one AdaGrad step per batch. Every gold entity must be a candidate."""
        model = cls(
            np.zeros((1 << FEATURE_BITS, num_labels), np.float32),
            np.zeros((num_labels + 1, num_labels + 1), np.float32),
        )
        weight_accumulator, transition_accumulator = (
            np.full_like(param, 0.1) for param in (model.weights, model.transitions)
        )
        for candidates, entities in batches:
            segment_grad, transition_grad = model._gradients(candidates, entities)
            feature_ids, inverse = np.unique(
                candidates.features.ravel(), return_inverse=True
            )
            occurrence_grad = np.repeat(
                segment_grad.T, candidates.features.shape[1], axis=1
            )
            feature_grad = np.column_stack(
                [np.bincount(inverse, label_grad) for label_grad in occurrence_grad]
            )
            weight_accumulator[feature_ids] += feature_grad**2
            transition_accumulator += transition_grad**2
            model.weights[feature_ids] += (
                learning_rate * feature_grad / np.sqrt(weight_accumulator[feature_ids])
            )
            model.transitions[:] += (
                learning_rate * transition_grad / np.sqrt(transition_accumulator)
            )
        return model

    def decode(self, candidates: Candidates) -> Iterator[Entity]:
        """Yield the entities on each sequence's Viterbi path, decoding boundaries and labels jointly."""
        scores = self.segment_scores(candidates)
        alpha_end, alpha_start = self._forward(scores, np.max)
        backpointers = (alpha_end[..., None] + self.transitions).argmax(axis=2)
        for sequence in range(scores.shape[2]):
            end, label = len(scores) - 1, 0
            while end:
                start = end - 1
                if label:
                    prefix_scores = alpha_start[start::-1, sequence, label][
                        : scores.shape[1]
                    ]
                    start -= int(
                        (
                            prefix_scores
                            + scores[end, : len(prefix_scores), sequence, label]
                        ).argmax()
                    )
                    yield Entity(sequence, start, end, label)
                end = start
                label = int(backpointers[start, sequence, label])

    def decode_sparse(self, segments: Segments) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, label)`` for each entity in the best segmentation restricted to ``segments``.

        Tokens outside every segment have label 0, so the regions between them are decoded independently, batched by
        similar length.
        """
        order = np.argsort(segments.first, kind="stable")
        start, size, scores = (field[order] for field in segments)
        max_end = np.maximum.accumulate(start + size)
        is_region_start = start > np.append(-1, max_end)[:-1]
        offsets = start[is_region_start]
        region_ids = is_region_start.cumsum() - 1
        lengths = max_end[np.roll(is_region_start, -1)] - offsets
        decoder = SemiCrf(scores, self.transitions)
        length_buckets = np.ceil(np.log2(lengths)).astype(int)
        for bucket in np.unique(length_buckets):
            regions = np.flatnonzero(length_buckets == bucket)
            batch_size = max(_DECODE_BATCH_TOKENS >> bucket, 1)
            for batch in np.split(regions, range(batch_size, len(regions), batch_size)):
                indices = np.flatnonzero(np.isin(region_ids, batch))
                sequence = np.searchsorted(batch, region_ids[indices])
                end = start[indices] + size[indices] - offsets[region_ids[indices]]
                shape = (
                    len(batch),
                    int(lengths[batch].max()),
                    int(size[indices].max()),
                )
                for entity in decoder.decode(
                    Candidates(sequence, end, size[indices], indices[:, None], shape)
                ):
                    offset = int(offsets[batch[entity.sequence]])
                    yield offset + entity.first, offset + entity.end, entity.label

    def score_floors(self, max_size: int) -> np.ndarray:
        """Return pruning thresholds by ``size - 1`` and entity label, below which non-entity tokens always score higher."""
        transitions = self.transitions
        max_gain = (transitions[:, 1:] - transitions[:, :1]).max(axis=0) + (
            transitions[1:] - transitions[0]
        ).max(axis=1)
        return (
            np.arange(max_size, dtype=transitions.dtype)[:, None] * transitions[0, 0]
            - max_gain
            - _ROUNDING_TOLERANCE
        )

    def label_scores(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Sum feature weights by segment and entity label. Each array in ``features`` has one entry per segment."""
        scores = self.weights.take(features[0], axis=0)
        for feature in features[1:]:
            scores += self.weights.take(feature, axis=0)
        return scores

    def segment_scores(self, candidates: Candidates) -> np.ndarray:
        """Return scores by ``[end, size - 1, sequence, label]``, padding sequences with at least one non-entity token."""
        num_sequences, max_length, max_size = candidates.shape
        scores = np.full(
            (max_length + 2, max_size, num_sequences, len(self.transitions)),
            _IMPOSSIBLE_SCORE,
            np.float32,
        )
        scores[:, 0, :, 0] = 0
        label_scores = self.label_scores(candidates.features.T)
        scores[candidates.end, candidates.size - 1, candidates.sequence, 1:] = (
            label_scores
        )
        return scores

    def _forward(
        self, scores: np.ndarray, reduce_fn: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute forward scores at segment ends and segment starts, indexed by position, sequence and label."""
        alpha_end = np.full_like(scores[:, 0], _IMPOSSIBLE_SCORE)
        alpha_start = np.empty_like(alpha_end)
        alpha_end[0, :, 0] = 0
        for end in range(len(scores)):
            if max_size := min(end, scores.shape[1]):
                alpha_end[end] = reduce_fn(
                    alpha_start[end - max_size : end][::-1] + scores[end, :max_size],
                    axis=0,
                )
            alpha_start[end] = reduce_fn(
                alpha_end[end].T[:, :, None] + self.transitions[:, None], axis=0
            )
        return alpha_end, alpha_start

    def _backward(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute backward scores at segment ends and segment starts, indexed by position, sequence and label."""
        beta_end = np.zeros_like(scores[:, 0])
        beta_start = np.full_like(beta_end, _IMPOSSIBLE_SCORE)
        for start in reversed(range(len(scores) - 1)):
            ends = np.arange(start + 1, min(start + scores.shape[1] + 1, len(scores)))
            beta_start[start] = _logsumexp(
                scores[ends, ends - start - 1] + beta_end[ends], axis=0
            )
            beta_end[start] = _logsumexp(
                beta_start[start].T[:, :, None] + self.transitions.T[:, None], axis=0
            )
        return beta_end, beta_start

    def _gradients(
        self, candidates: Candidates, entities: list[Entity]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute log-likelihood gradients (observed minus expected counts) for candidate labels and transitions."""
        scores = self.segment_scores(candidates)
        (alpha_end, alpha_start), (beta_end, beta_start) = self._forward(
            scores, _logsumexp
        ), self._backward(scores)
        log_partition = alpha_end[-1, :, :1]
        sequence, end, size = candidates[:3]
        path_scores = (
            alpha_start[end - size, sequence]
            + scores[end, size - 1, sequence]
            + beta_end[end, sequence]
        )
        transition_log_marginals = (
            (alpha_end - log_partition)[..., None]
            + self.transitions
            + beta_start[:, :, None]
        )

        segment_counts = np.zeros_like(scores)
        transition_counts = np.zeros_like(self.transitions)
        labels = np.zeros(alpha_end.shape[:2], int)
        is_start = np.ones(alpha_end.shape[:2], bool)
        for entity in entities:
            segment_counts[
                entity.end, entity.end - entity.first - 1, entity.sequence, entity.label
            ] = 1
            labels[entity.first + 1 : entity.end + 1, entity.sequence] = entity.label
            is_start[entity.first + 2 : entity.end + 1, entity.sequence] = False
        np.add.at(
            transition_counts, (labels[:-1][is_start[1:]], labels[1:][is_start[1:]]), 1
        )
        segment_grad = segment_counts[end, size - 1, sequence] - np.exp(
            path_scores - log_partition[sequence]
        )
        return segment_grad[:, 1:], transition_counts - np.exp(
            transition_log_marginals
        ).sum(axis=(0, 1))


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_value).sum(axis=axis)) + max_value.squeeze(axis)
