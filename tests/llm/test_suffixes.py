"""Tests for the suffix array and related data structures against naive implementations."""

from __future__ import annotations

from itertools import combinations, product
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from postharbor.llm.suffixes import SuffixArray, WaveletTree, longest_previous_factors

texts = st.text("ab", min_size=1, max_size=40).map(lambda text: text + "$")
hypothesis_settings = settings(deadline=None, database=None)


def common(left, right):
    return len(commonprefix([left, right]))


@hypothesis_settings
@given(texts)
def test_suffix_order_and_longest_common_extensions(text):
    suffix_array = SuffixArray(np.array(list(text.encode())))
    assert suffix_array.order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    pairs = list(combinations(range(len(text)), 2))
    left, right = np.array(pairs).T
    assert suffix_array.common_after(left, right).tolist() == [
        common(text[a:], text[b:]) for a, b in pairs
    ]
    assert suffix_array.common_before(left, right).tolist() == [
        common(text[:a][::-1], text[:b][::-1]) for a, b in pairs
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 20), min_size=1, max_size=12))
def test_range_successor(values):
    queries = [
        (*endpoints, bound)
        for endpoints, bound in product(
            combinations(range(len(values) + 1), 2), range(35)
        )
    ]
    expected = [
        min((value for value in values[a:b] if value >= bound), default=-1)
        for a, b, bound in queries
    ]
    assert (
        WaveletTree(np.array(values)).successor(*np.array(queries).T).tolist()
        == expected
    )


@hypothesis_settings
@given(texts)
def test_longest_previous_factors(text):
    order = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [0, *(common(text[a:], text[b:]) for a, b in zip(order, order[1:]))]
    for start, length, source in zip(
        order, *longest_previous_factors(np.array(order), np.array(lcp))
    ):
        assert length == max(
            (common(text[earlier:], text[start:]) for earlier in range(start)),
            default=0,
        )
        assert (
            length == 0
            or order[source] < start
            and common(text[order[source] :], text[start:]) == length
        )
