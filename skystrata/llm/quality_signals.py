"""Document-level quality signals that distinguish prose from menus, all-caps text, markup and repetition."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skystrata.llm.words import WHITESPACE_TABLE, STOP_WORDS, Words

_WORD_CLASSES = {
    "shouted": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "letterless": r"^\PL*$",
    "numeric": r"\pN",
    "decorated": r"[^\pL\pN]{2}",
    "sentence_ends": r"[.!?]$",
}
SIGNALS = (
    *_WORD_CLASSES,
    "long_words",
    "lack_of_common_words",
    "most_frequent_word",
    "stutters",
    "repeated_triples",
    "line_breaks",
    "length",
)

_LONG_WORD_LENGTH = 20
# Approximate fraction of stop words in typical prose.
_EXPECTED_STOP_WORD_RATIO = 0.15
# Pseudocount added to each ratio's denominator so that very short texts do not produce extreme signals.
_PRIOR_WORDS = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def compute_signals(texts: pa.Array) -> np.ndarray:
    """Return values in [0, 1], with one row per text and one column per ``SIGNALS`` entry. Empty text yields zeros."""
    words = Words.of(texts, WHITESPACE_TABLE)

    def count_words(vocabulary_mask: pa.Array) -> np.ndarray:
        return words.sums(vocabulary_mask.to_numpy(zero_copy_only=False)[words.codes])

    stop_word_counts = count_words(
        pc.is_in(
            pc.utf8_lower(words.vocabulary), pa.array(STOP_WORDS, pa.large_string())
        )
    )
    codes = words.codes.astype(np.uint32)
    text_indices = words.owners
    in_same_text = text_indices[2:] == text_indices[:-2]
    trigram_hashes = (
        codes[:-2] * _HASH_MULTIPLIER + codes[1:-1]
    ) * _HASH_MULTIPLIER + codes[2:]
    counts = [
        *(
            count_words(pc.match_substring_regex(words.vocabulary, pattern))
            for pattern in _WORD_CLASSES.values()
        ),
        count_words(pc.greater(pc.utf8_length(words.vocabulary), _LONG_WORD_LENGTH)),
        words.counts - stop_word_counts / _EXPECTED_STOP_WORD_RATIO,
        _aggregate_repeat_counts(np.maximum, text_indices, codes, len(texts)),
        np.bincount(
            text_indices[1:][
                (codes[1:] == codes[:-1]) & (text_indices[1:] == text_indices[:-1])
            ],
            minlength=len(texts),
        ),
        _aggregate_repeat_counts(
            np.add,
            text_indices[2:][in_same_text],
            trigram_hashes[in_same_text],
            len(texts),
        ),
        pc.count_substring(texts, "\n").to_numpy(),
    ]
    ratios = np.array(counts) / (words.counts + _PRIOR_WORDS)
    return np.column_stack([*ratios, np.log10(words.counts + 1) / 5]).clip(0, 1)


def _aggregate_repeat_counts(
    agg_func: np.ufunc, text_indices: np.ndarray, values: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count each value's repeats after its first occurrence in a text, then take the sum or maximum per text."""
    keys, counts = np.unique(text_indices << 32 | values, return_counts=True)
    aggregated = np.zeros(num_texts, np.int64)
    agg_func.at(aggregated, keys >> 32, counts - 1)
    return aggregated
