"""Suffix order and common prefixes against plain sorting."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.suffixes import common_prefixes, suffix_order


@settings(max_examples=200, deadline=None)
@given(st.one_of(st.text("ab", max_size=900), st.text(max_size=300), st.just("a" * 700)), st.sampled_from([1, 7, 30, 100]))
def test_suffixes_match_sorting(text, most):
    raw = text.encode()
    data = np.frombuffer(raw, dtype=np.uint8)
    order = suffix_order(data)
    assert sorted(order) == list(range(len(raw)))
    heads = [raw[i:] for i in order]
    assert heads == sorted(heads)

    def shared(a, b):
        n = 0
        while n < most and max(a, b) + n < len(raw) and raw[a + n] == raw[b + n]:
            n += 1
        return n
    want = [0, *(shared(a, b) for a, b in zip(order, order[1:]))][:len(raw)]
    assert list(common_prefixes(data, order, most)) == want
