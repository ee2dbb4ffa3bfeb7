"""Tokenize a batch of texts into words without creating a Python object per word."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skystrata.llm.batches import sizes_to_offsets

# Articles, prepositions, conjunctions, pronouns and auxiliary verbs.
_STOP_WORDS_BY_LANGUAGE = {
    "English": "a an and are as at be been but by can did do does for from had has have in is it not of on or that "
    "the there this to was were will with",
    "French": "au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une",
    "German": "als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "Spanish": "al como con de del el en es la las lo los no para por que se su un una y",
}
STOP_WORDS = tuple(
    sorted(
        {word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()}
    )
)

_SPACE = ord(" ")


def _build_translation_table(separators: Iterable[int], fold_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    separator_set = set(separators)
    table = bytes(_SPACE if byte in separator_set else byte for byte in range(256))
    return table.lower() if fold_case else table


# Splits on ASCII whitespace and leaves words unchanged.
WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r", fold_case=False)
# Treats runs of ASCII letters, digits and non-ASCII characters as words, and lowercases A-Z.
ALPHANUMERIC_TABLE = _build_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in order, dictionary-encoded as ``codes`` into a ``vocabulary``.

    The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    _bytes: np.ndarray
    _text_starts: np.ndarray
    _word_edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize non-null texts using ``WHITESPACE_TABLE`` or ``ALPHANUMERIC_TABLE``."""
        joined = b" ".join(texts.cast(pa.large_binary()).to_pylist()).translate(
            translation_table
        )
        data = np.frombuffer(joined, np.uint8)
        word_spans = np.flatnonzero(
            np.diff(data != _SPACE, prepend=False, append=False)
        ).reshape(-1, 2)
        buffers = [
            sizes_to_offsets(word_spans[:, 1] - word_spans[:, 0]),
            joined.translate(None, b" "),
        ]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_spans), [None, *map(pa.py_buffer, buffers)]
        )
        encoded = words.dictionary_encode()
        text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        bounds = np.searchsorted(word_spans[:, 0], text_starts)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            bounds,
            data,
            text_starts,
            word_spans,
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        totals = np.add.reduceat(
            np.append(values, values.dtype.type(0)), self.bounds[:-1], dtype=np.int64
        )
        return np.where(self.counts > 0, totals, 0)

    def character_spans(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each word range ``start:stop`` within its text."""
        text_starts = self._text_starts[
            np.searchsorted(self.bounds, start, "right") - 1
        ]
        byte_offsets = np.stack(
            [text_starts, self._word_edges[start, 0], self._word_edges[stop - 1, 1]]
        )
        continuation_bytes = np.flatnonzero(self._bytes & 0xC0 == 0x80)
        text_starts, span_starts, span_ends = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        return span_starts - text_starts, span_ends - text_starts
