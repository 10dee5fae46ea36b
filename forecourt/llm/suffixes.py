"""Suffix arrays and common prefixes of a byte array, with numpy."""

from __future__ import annotations

import numpy as np

LANE = 256


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.

    Larsson and Sadakane's refinement: suffixes are sorted by a few bytes first; then every
    group that is still tied is sorted by the group of the suffix that follows those bytes,
    which doubles the sorted length. Groups of one are settled and not looked at again.
    """
    n = len(text)
    if not n:
        return np.zeros(0, dtype=np.int64)
    used = np.unique(text)
    code = np.zeros(int(used[-1]) + 1, dtype=np.uint64)
    code[used] = np.arange(1, len(used) + 1)
    width, place = int(len(used)).bit_length(), max(1, (n - 1).bit_length())
    symbols = code[text]
    h = (64 - place) // width
    key = np.zeros(n, dtype=np.uint64)
    for k in range(h):
        key <<= np.uint64(width)
        key[:max(n - k, 0)] |= symbols[k:]
    key = np.sort((key << np.uint64(place)) | np.arange(n, dtype=np.uint64))
    order = (key & np.uint64((1 << place) - 1)).astype(np.int64)
    key >>= np.uint64(place)
    new = np.ones(n, dtype=bool)
    np.not_equal(key[1:], key[:-1], out=new[1:])
    rank = np.zeros(n + 1, dtype=np.int64)  # 0: past the end
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    while True:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            return order
        at = order[tied]
        own = rank[at]
        key = own * (n + 1) + rank[np.minimum(at + h, n)]
        by = np.argsort(key)
        order[tied] = at = at[by]
        key = key[by]
        new[tied[1:]] |= key[1:] != key[:-1]
        start = np.ones(len(tied), dtype=bool)
        np.not_equal(key[1:], key[:-1], out=start[1:])
        rank[at] = tied[np.maximum.accumulate(np.where(start, np.arange(len(tied)), 0))] + 1
        h *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each place in ``order``, how many bytes its suffix shares with the one before it, up to ``most``.

    Kasai's rule: going through the text, the shared length falls by one at most from one
    suffix to the next. Many stretches of the text are walked side by side.
    """
    n = len(text)
    if not n:
        return np.zeros(0, dtype=np.int64)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    room = np.concatenate([text, np.zeros(most + 16, dtype=np.uint8)])
    eight = np.ndarray((n + most + 8,), dtype="<u8", buffer=room, strides=(1,))
    shared = np.zeros(n, dtype=np.int64)
    lane = np.arange(0, n, LANE)
    have = np.zeros(len(lane), dtype=np.int64)
    for step in range(LANE):
        i = lane + step
        i = i[i < n]
        j, h = before[i], np.maximum(have[:len(i)] - 1, 0)
        h[j < 0] = 0
        go = np.flatnonzero(j >= 0)
        while len(go):
            differ = eight[i[go] + h[go]] ^ eight[j[go] + h[go]]
            same = differ == 0
            low = np.where(same, np.uint64(1), differ & (~differ + np.uint64(1)))
            h[go] += np.where(same, 8, np.log2(low.astype(np.float64)).astype(np.int64) >> 3)
            go = go[same & (h[go] < most)]
        have[:len(i)] = h = np.minimum(h, np.minimum(most, n - np.maximum(i, j)))
        shared[i] = h
    return shared[order]
