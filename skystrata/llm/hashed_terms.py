"""Feature hashing of lowercased words and their prefixes, which act as stems shared by inflected forms."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skystrata.llm.batches import expand_ranges, sizes_to_offsets
from skystrata.llm.words import ALPHANUMERIC_TABLE, Words

BUCKET_BITS = 18

_STEM_LENGTHS = (3, 4, 5, 6)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TermCounts(NamedTuple):
    """Sparse term counts: ``terms[i]`` occurs ``counts[i]`` times in ``texts[i]``; ``words`` is each text's length."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    words: np.ndarray


def count_terms(texts: pa.Array) -> TermCounts:
    """Compute hashed term frequencies for each text."""
    words = Words.of(
        pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " "),
        ALPHANUMERIC_TABLE,
    )
    keys = []
    for bucket_by_word in _hash_to_buckets(pc.utf8_lower(words.vocabulary)):
        valid_indices = np.flatnonzero((bucket_by_word >= 0)[words.codes])
        keys.append(
            words.owners[valid_indices] << BUCKET_BITS
            | bucket_by_word[words.codes[valid_indices]]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return TermCounts(*np.divmod(keys, 1 << BUCKET_BITS), counts, words.counts)


def _hash_to_buckets(vocabulary: pa.Array) -> np.ndarray:
    """Return one row of hash buckets for whole words and one per stem length, with -1 where a word is too short.

    A term's hash is the sum of its (position, character) hashes, so one cumulative sum gives every prefix hash.
    """
    lengths = pc.utf8_length(vocabulary).to_numpy()
    code_points = np.frombuffer(
        "".join(vocabulary.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    _, positions = expand_ranges(np.zeros_like(lengths), lengths)
    hash_sums = np.append(
        np.uint64(0),
        _mix_hash((positions << 32 | code_points).astype(np.uint64)).cumsum(),
    )
    starts = sizes_to_offsets(lengths)[:-1]
    term_lengths = np.stack(np.broadcast_arrays(lengths, *_STEM_LENGTHS))
    hashes = hash_sums[starts + np.minimum(term_lengths, lengths)] - hash_sums[starts]
    hashes[0] = _mix_hash(hashes[0])
    return np.where(
        term_lengths <= lengths, (hashes >> (64 - BUCKET_BITS)).astype(np.int64), -1
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = values * _HASH_MULTIPLIER
        values ^= values >> 32
    return values
