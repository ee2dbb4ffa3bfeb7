"""Candidate segment generation and span-level feature extraction for PII detection.

Every span of up to ``MAX_ENTITY_TOKENS`` consecutive tokens in a text is a candidate, regardless of content or context.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skystrata.llm.batches import sizes_to_offsets
from skystrata.llm.semi_crf import FEATURE_BITS, Candidates, Segments, SemiCrf

MAX_ENTITY_TOKENS = 10
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Madame",
    "Monsieur",
    "Señor",
    "Señora",
)

# Each token includes its leading whitespace.
_TOKEN_PATTERN = re.compile(r"\s*+(?:\w++(?:[-.@/+%:']\w++)*+|\S)")
# The outline (coarse shape) collapses mixed alphanumeric runs and colon-separated groups to the same symbol.
_CODE_PATTERN = re.compile(r"[a0]{2,}|(?<=:)[a0]|[a0](?=:)")
_CONTEXT_TOKENS = 3
# Number of tokens scored at a time, chosen so that their arrays fit in the CPU cache.
_CHUNK_TOKENS = 8192
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Tokens:
    """A flat, dictionary-encoded token array for a batch of texts, padded with empty tokens between texts.

    Text ``i`` occupies positions ``firsts[i]:ends[i]``. For each position, ``codes`` holds its index into
    ``vocabulary`` and the columns of the feature matrix ``traits``, and ``offsets`` holds its start in code points.
    """

    vocabulary: list[str]
    traits: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Tokens":
        tokens, starts, ends = [], [], []
        for text in texts:
            tokens += [""] * _CONTEXT_TOKENS
            starts.append(len(tokens))
            tokens += _TOKEN_PATTERN.findall(text.rstrip())
            ends.append(len(tokens))
        padded_tokens = pa.array(
            tokens + [""] * (MAX_ENTITY_TOKENS + 1), pa.large_string()
        )
        encoded = padded_tokens.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        token_features = np.array(
            list(zip(*map(_get_token_features, vocabulary))), np.uint64
        )
        offsets = sizes_to_offsets(pc.utf8_length(padded_tokens).to_numpy())
        return cls(
            vocabulary,
            token_features,
            encoded.indices.to_numpy(),
            offsets,
            np.array(starts),
            np.array(ends),
        )

    def owners(self, positions: np.ndarray | int) -> np.ndarray:
        """Return the index of the text at or before each token position."""
        return np.searchsorted(self.firsts, positions, "right") - 1

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Convert the token range ``start:end`` to code point offsets within its text."""
        text_offset = self.offsets[self.firsts[self.owners(start)]]
        word = self.vocabulary[self.codes[start]].lstrip()
        return int(self.offsets[start + 1] - text_offset) - len(word), int(
            self.offsets[end] - text_offset
        )

    def candidate_at(
        self, text_index: int, char_start: int, char_end: int
    ) -> tuple[int, int] | None:
        """Return the text-relative token range of the candidate at these code point offsets, if there is one."""
        text_start = int(self.firsts[text_index])
        end = min(
            int(np.searchsorted(self.offsets, self.offsets[text_start] + char_end)),
            int(self.ends[text_index]),
        )
        for start in range(max(end - MAX_ENTITY_TOKENS, text_start), end):
            if self.span(start, end) == (char_start, char_end):
                return start - text_start, end - text_start
        return None

    def candidates(self) -> Candidates:
        """Return all candidate segments with their features, treating each text as one sequence."""
        parts = []
        for (
            starts,
            remaining,
            start_features,
            end_features,
            features_by_size,
        ) in self._runs():
            for size, span_features in enumerate(features_by_size, 1):
                aligned_end_features = [
                    feature[size - 1 :][: len(starts)] for feature in end_features
                ]
                features = np.stack(
                    [*start_features, *aligned_end_features, *span_features],
                    axis=1,
                    dtype=np.int32,
                )
                in_bounds = remaining >= size
                parts.append(
                    (
                        starts[in_bounds],
                        np.full(in_bounds.sum(), size),
                        features[in_bounds],
                    )
                )
        starts, size, features = map(np.concatenate, zip(*parts))
        text_indices = self.owners(starts)
        shape = (
            len(self.ends),
            int((self.ends - self.firsts).max()),
            MAX_ENTITY_TOKENS,
        )
        return Candidates(
            text_indices,
            starts + size - self.firsts[text_indices],
            size,
            features,
            shape,
        )

    def contenders(self, model: SemiCrf) -> Segments:
        """Score all segments and prune those that score too low to appear in an optimal segmentation."""
        parts = []
        min_scores = model.score_floors(MAX_ENTITY_TOKENS)
        for (
            starts,
            remaining,
            start_features,
            end_features,
            features_by_size,
        ) in self._runs():
            start_scores = model.label_scores(start_features)
            end_scores = model.label_scores(end_features)
            for size, span_features in enumerate(features_by_size, 1):
                scores = model.label_scores(span_features)
                scores += start_scores
                scores += end_scores[size - 1 :][: len(starts)]
                selected = np.unique(
                    np.flatnonzero(scores >= min_scores[size - 1])
                    // max(scores.shape[1], 1)
                )
                selected = selected[remaining[selected] >= size]
                parts.append(
                    (starts[selected], np.full(len(selected), size), scores[selected])
                )
        return Segments(*map(np.concatenate, zip(*parts)))

    def _runs(self) -> Iterator[tuple]:
        """Yield chunks of start positions, the tokens left in the text from each, and ``_extract_features`` output."""
        for chunk_start in range(_CONTEXT_TOKENS, self.ends[-1] + 1, _CHUNK_TOKENS):
            starts = np.arange(
                chunk_start, min(chunk_start + _CHUNK_TOKENS, self.ends[-1] + 1)
            )
            codes = self.codes[
                chunk_start
                - _CONTEXT_TOKENS : chunk_start
                + len(starts)
                + MAX_ENTITY_TOKENS
            ]
            yield starts, self.ends[self.owners(starts)] - starts, *_extract_features(
                self.traits.take(codes, axis=1), len(starts)
            )


def _extract_features(
    token_features: np.ndarray, num_positions: int
) -> tuple[list, list, Iterator[list]]:
    """Return hashed start-token features, end-token features, and per-size span features indexed by start token."""
    word, shape, outline, digits = token_features

    def shift(feature: np.ndarray, offset: int) -> np.ndarray:
        return feature[_CONTEXT_TOKENS + offset :][:num_positions]

    left_context = _combine_hashes(shift(outline, -2), shift(outline, -1))
    start_features = [
        _combine_hashes(shift(word, -2), shift(word, -1)),
        _combine_hashes(shift(outline, -1), shift(outline, 0)),
        _combine_hashes(left_context, shift(outline, 0)),
        shift(shape, 0),
        *(shift(word, offset) for offset in (-3, -2, -1, 0)),
    ]
    end_features = [
        _combine_hashes(outline[_CONTEXT_TOKENS:-1], outline[_CONTEXT_TOKENS + 1 :]),
        shape[_CONTEXT_TOKENS:-1],
        word[_CONTEXT_TOKENS:-1],
    ]

    def iter_span_features() -> Iterator[list[np.ndarray]]:
        span_outline, span_shape, span_digits = (
            shift(outline, 0),
            shift(shape, 0),
            shift(digits, 0),
        )
        for size in range(1, MAX_ENTITY_TOKENS + 1):
            outline_hash = _combine_hashes(span_outline, 0)
            feature_crosses = (
                outline_hash + other
                for other in (
                    span_digits,
                    shift(word, -1),
                    shift(word, -2),
                    left_context,
                )
            )
            span_features = [
                np.full(num_positions, size, np.uint64),
                span_outline,
                span_digits,
                span_shape,
                *feature_crosses,
            ]
            yield _hash_features(span_features, len(start_features) + len(end_features))
            span_outline = _combine_hashes(span_outline, shift(outline, size))
            span_shape = _combine_hashes(span_shape, shift(shape, size))
            span_digits = span_digits + shift(digits, size)

    return (
        _hash_features(start_features, 0),
        _hash_features(end_features, len(start_features)),
        iter_span_features(),
    )


def _hash_features(features: list[np.ndarray], start_index: int) -> list[np.ndarray]:
    salted = (
        feature ^ np.uint64(index << 32)
        for index, feature in enumerate(features, start_index)
    )
    return [
        (feature * _HASH_MULTIPLIER >> (64 - FEATURE_BITS)).view(np.int64)
        for feature in salted
    ]


class _TokenFeatures(NamedTuple):
    """Hashes of the lowercased token, its ``shape`` (Aa-000) and its ``outline`` (Aa-0), plus its digit count."""

    word: int
    shape: int
    outline: int
    digits: int


class _CharacterClasses(dict):
    """A lazily populated ``str.translate`` table that maps code points to character classes."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        return self.setdefault(
            code,
            "0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c,
        )


_CHARACTER_CLASSES = _CharacterClasses()


@lru_cache(maxsize=1 << 16)
def _get_token_features(token: str) -> _TokenFeatures:
    word = token.lstrip()
    classes = "title" if word in TITLES else word.translate(_CHARACTER_CLASSES)
    return _TokenFeatures(
        zlib.crc32(word.lower().encode()), *_get_shape_features(classes)
    )


@lru_cache(maxsize=1 << 12)
def _get_shape_features(classes: str) -> tuple[int, int, int]:
    shape = re.sub(r"([aA])\1+", r"\1", classes)
    outline = _CODE_PATTERN.sub("x", re.sub("0+", "0", shape))
    return zlib.crc32(shape.encode()), zlib.crc32(outline.encode()), classes.count("0")


def _combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    return ((mixed ^ mixed >> 32) + right) * _HASH_MULTIPLIER
