"""Words and hashes of many texts at once, as numpy arrays.

Texts are taken as one UTF-8 buffer plus the offsets where each begins. A word is a
run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return. Hashes are 64-bit and depend on content alone, so every task agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
#: Bytes hashed at a time: the arrays of one chunk take about ten times eight bytes each.
CHUNK_BYTES = 1 << 18

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.Generator(np.random.PCG64(20_240_501)).integers(0, 1 << 63, 256, dtype=np.uint64) * U(2) + U(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x5851F42D4C957F2D
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> U(32))
    h *= U(0xD6E8FEB86659FD93)
    h ^= h >> U(32)
    h *= U(0xD6E8FEB86659FD93)
    h ^= h >> U(32)
    return h


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64; kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, CHUNK_BYTES + 1)
        have = np.full(size, base & (2**64 - 1), dtype=np.uint64)
        have[0] = 1
        have = _powers[base] = np.multiply.accumulate(have)
    return have[:n]


def buffer_of(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array and the offset of each (one more than texts); a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    a = pc.fill_null(texts.cast(pa.large_string()), "")
    at = np.frombuffer(a.buffers()[1], dtype=np.int64)[a.offset:a.offset + len(a) + 1]
    data = np.frombuffer(a.buffers()[2] or b"", dtype=np.uint8)
    return (data[at[0]:at[-1]], at - at[0]) if len(a) else (data[:0], np.zeros(1, dtype=np.int64))


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes each; a longer text is a range of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def words_of(data: np.ndarray, offsets: np.ndarray,
             breaks: np.ndarray = _BREAK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each text's words begin among them.

    ``breaks`` says which byte values separate words.
    """
    gap = breaks[data]
    begins = ~gap
    ends = begins.copy()
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    if len(data):
        first = begins.copy()
        first[1:] &= gap[:-1]
        first[inner] = begins[inner]
        ends[:-1] &= gap[1:]
        ends[inner - 1] = begins[inner - 1]
        begins = first
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash per word; ``fold`` reads A-Z as a-z."""
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    codes = (_BYTE[_LOWER] if fold else _BYTE)[data]
    codes *= _power(_BASE, len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes, out=total[1:])
    h = total[end] - total[start]
    h *= _power(pow(_BASE, -1, 2**64), len(data))[start]
    return mix(h + (end - start).astype(np.uint64))


def window_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` neighbours; entry i covers i to i + n - 1 (len(h) - n + 1 entries).

    Runs of 2, 4, 8 ... come from two halves; two overlapping ones of the last power cover n.
    """
    if len(h) < n:
        return np.zeros(0, dtype=np.uint64)
    have = 1
    while have * 2 <= n:
        h = mix(h[:-have] * U(0x9E3779B97F4A7C15) + h[have:])
        have *= 2
    if have < n:
        h = mix(h[:len(h) - (n - have)] * U(0xC2B2AE3D27D4EB4F) + h[n - have:])
    return h


def distinct(h: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    h = np.sort(h)
    keep = np.ones(len(h), dtype=bool)
    np.not_equal(h[1:], h[:-1], out=keep[1:])
    return h[keep]


def inside_one_text(starts: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which windows of ``n`` units lie in one text; ``starts``: first unit of each text, and the total at the end."""
    ok = np.ones(max(total - n + 1, 0), dtype=bool)
    for k in range(1, n):
        at = starts[1:-1] - k
        ok[at[(at >= 0) & (at < len(ok))]] = False
    return ok
