"""Tests for suffix arrays, LCP arrays and the FM-index against naive sorting and linear search."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from payoutlake.llm.fm_index import FMIndex
from payoutlake.llm.suffixes import build_lcp_array, build_suffix_array

letters = st.integers(1, 5)
texts = st.lists(
    st.sampled_from([b"\x00", b"a", b"ab", b"\xff", b"a" * 17, b"abc" * 9]), max_size=25
).map(b"".join)


@settings(deadline=None)
@given(texts)
def test_suffix_array_is_sorted(text):
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None)
@given(texts, st.integers(1, 60))
def test_depth_limited_suffix_array_has_correct_lcp_array(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[i : i + depth] for i in suffix_array]
    assert prefixes == sorted(prefixes) and sorted(suffix_array) == list(
        range(len(text))
    )
    expected = [
        len(os.path.commonprefix([prev, curr]))
        for prev, curr in zip([b"", *prefixes], prefixes, strict=False)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


def test_suffix_array_handles_symbols_too_wide_for_packed_sort_key():
    symbols = np.array([2, 0, 1, 0, 1, 0, 2, 0, 1]) << 60
    assert build_suffix_array(symbols).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:].tolist()
    )


@settings(deadline=None)
@given(
    st.lists(letters, max_size=200),
    st.lists(letters, min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_fm_index_finds_all_occurrences(text, pattern, sample_interval):
    index = FMIndex(np.array(text, np.int32), sample_interval)
    symbols = np.array([symbol if symbol in text else -1 for symbol in pattern])
    (first_row,), (count,) = index.search(
        symbols, np.array([0]), np.array([len(pattern)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(first_row + np.arange(count))) == expected
