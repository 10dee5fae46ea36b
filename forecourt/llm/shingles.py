"""Sets of word shingles: what near-duplicate and containment measures compare."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .words import buffer_of, chunks, distinct, window_hashes, word_hashes, words_of

SHINGLE_WORDS = 5


def shingle_sets(texts: pa.Array, n: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text its distinct n-word shingles as sorted 64-bit hashes, A-Z read as a-z.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    data, offsets = buffer_of(texts)
    for i, j in chunks(offsets):
        part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        start, end, first = words_of(part, at)
        h = word_hashes(part, start, end, fold=True)
        runs = window_hashes(h, n)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= n:
                yield distinct(runs[a:b - n + 1])
            elif b > a:
                yield window_hashes(h[a:b], int(b - a)) ^ np.uint64(b - a)
            else:
                yield np.zeros(0, dtype=np.uint64)
