import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skystrata.llm.fm_index import FmIndex, suffix_array
from skystrata.llm.wavelet import WaveletMatrix

HYPOTHESIS_SETTINGS = settings(max_examples=40, deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(
    st.sampled_from([1, 2, 511, 512, 513, 1500]),
    st.sampled_from([1, 2, 5, 256, 257, 70_000]),
    st.integers(0, 99),
)
def test_wavelet_matrix_matches_input_sequence(size, alphabet_size, seed):
    symbols = np.random.default_rng(seed).integers(alphabet_size, size=size)
    positions = np.arange(size)
    ranks = np.array(
        [
            np.count_nonzero(symbols[:position] == symbols[position])
            for position in positions
        ]
    )
    matrix = WaveletMatrix.of(symbols)
    assert np.array_equal(matrix.decode(), symbols)
    assert np.array_equal(matrix.access(positions), (symbols, ranks))
    assert np.array_equal(matrix.rank(symbols, positions + 1), ranks + 1)
    assert np.array_equal(matrix.select(symbols, ranks), positions)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 4))
def test_suffixes_are_sorted(symbols, repeats):
    text = [*symbols * repeats, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(-1, 4), min_size=1, max_size=4),
)
def test_fm_index_matches_brute_force_search(text, pattern):
    index = FmIndex(np.array(text, int), sample_rate=5)
    [first], [end] = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, end))) == expected
