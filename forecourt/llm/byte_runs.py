"""Remove long runs of bytes that already stand earlier in the corpus, found with suffix arrays.

The corpus is cut into parts in the order of its ids. A part first tells the others which
short strings it holds, picked by content: of every 100-byte run the 36-byte string with the
smallest hash. Runs around strings that occur once can't repeat and are left out. Over the
bytes that remain, each part builds a suffix array; neighbours that share 100 bytes are equal
runs. Across parts, equal runs are found by their 64-bit hashes, which meet in common ranges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .exchange import SENT, answered, in_parts, meet, noted, put_back, send, set_aside, with_note
from .passages import _member, _not_first, _repeated
from .suffixes import common_prefixes, suffix_order
from .words import _BASE, _BYTE, _power, buffer_of, distinct, inside_one_text, mix

PICKED, COPIES, RUNS = 0, 1, 2
PICK_BYTES = 36
PART_BYTES = 3 << 20


class _Bytes:
    """The bytes of one part of the corpus and sums that give the hash of any run at once."""

    def __init__(self, table: pa.Table, n: int):
        self.n = n
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.data, self.offsets = buffer_of(self.table["text"])
        self.sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[self.data] * _power(_BASE, len(self.data)), out=self.sums[1:])
        self.back = _power(pow(_BASE, -1, 2**64), len(self.data) + 1)

    def hashes(self, start: np.ndarray, length: int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.back[start])

    def copies(self) -> np.ndarray:
        """A hash of every whole text; 0 for texts too short to hold a run."""
        a, b = self.offsets[:-1], self.offsets[1:]
        h = mix((self.sums[b] - self.sums[a]) * self.back[a] + (b - a).astype(np.uint64))
        return np.where(b - a >= self.n, h, np.uint64(0))

    def picked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of all runs inside one text; for each the number of its picked string; and those strings' hashes."""
        count, span = len(self.data) - self.n + 1, self.n - PICK_BYTES + 1
        if count <= 0:
            none = np.zeros(0, dtype=np.int64)
            return none, none, none.astype(np.uint64)
        places = len(self.data) - PICK_BYTES + 1
        bits = np.uint64((1 << places.bit_length()) - 1)
        h = (mix((self.sums[PICK_BYTES:] - self.sums[:places]) * self.back[:places]) & ~bits) \
            | np.arange(places, dtype=np.uint64)
        have = 1
        while have * 2 <= span:
            h = np.minimum(h[:-have], h[have:])
            have *= 2
        h = np.minimum(h[:count], h[span - have:span - have + count])
        runs = np.flatnonzero(inside_one_text(self.offsets, self.n, len(self.data)))
        place = (h[runs] & bits).astype(np.int64)
        new = np.ones(len(place), dtype=bool)
        np.not_equal(place[1:], place[:-1], out=new[1:])
        return runs, np.cumsum(new) - 1, self.hashes(place[new], PICK_BYTES)


def _judged(b: _Bytes, answers: pa.Table, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: whether a run starts there that this part holds first but others may hold too,
    and whether one starts there that surely stands earlier."""
    first, again = np.zeros(len(b.data), dtype=bool), np.zeros(len(b.data), dtype=bool)
    copies = b.copies()
    keys = distinct(copies[copies > 0])
    copied = _member(copies, keys[answered(keys, COPIES, answers, ranges)[1]]) | (_not_first(copies) & (copies > 0))
    runs, number, h = b.picked()
    in_copy = np.repeat(copied, np.diff(b.offsets))[runs]
    again[runs[in_copy]] = True
    keys = distinct(h)
    shared = keys[answered(keys, PICKED, answers, ranges)[0]]
    may_repeat = _member(h, shared) | _member(h, _repeated(h))
    runs = runs[may_repeat[number] & ~in_copy]
    if not len(runs):
        return first, again
    kept = np.flatnonzero(_covered(runs, b.n, len(b.data)))
    text = b.data[kept]
    order = suffix_order(text)
    shared = common_prefixes(text, order, b.n)
    whole = np.zeros(len(text), dtype=bool)
    whole[np.searchsorted(kept, runs)] = True
    group = np.cumsum(shared < b.n) - 1
    origin = np.full(group[-1] + 1, len(b.data), dtype=np.int64)
    live = whole[order]
    np.minimum.at(origin, group[live], kept[order[live]])
    by_place = np.empty(len(text), dtype=np.int64)
    by_place[order] = origin[group]
    own = runs == by_place[whole]
    first[runs[own]] = True
    again[runs[~own]] = True
    return first, again


def _covered(runs: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` bytes lie in a run that starts at one of ``runs``."""
    edge = np.zeros(total + 1, dtype=np.int32)
    edge[runs] += 1
    edge[runs + length] -= 1
    return np.cumsum(edge)[:-1] > 0


def drop_repeated_bytes(docs: DataFrame, length: int = 100, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with every byte removed that lies in a ``length``-byte string which also starts earlier.

    Texts count as UTF-8. Earlier means a smaller ``doc_id``, or the same document further up;
    strings are judged on the input and never cross documents. Adds ``kept`` (binary: what is
    left, which may cut a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (stretches
    removed), replacing columns of those names; ``text`` stays as it was. A null text counts as
    empty. Rows that share an id, or have none (these come last), are ordered by their text.
    """
    if length <= PICK_BYTES:
        raise ValueError(f"a run needs more than {PICK_BYTES} bytes")
    docs = set_aside(docs.drop("kept", "n_bytes", "n_removed", "n_spans"))
    texts, ranges = in_parts(docs, part_bytes)
    slim = texts.groupBy("_part")

    def first(key, table):
        b = _Bytes(table, length)
        copies = b.copies()
        return send(key[0].as_py(), {PICKED: distinct(b.picked()[2]), COPIES: distinct(copies[copies > 0])}, ranges)

    def second(key, table, answers):
        b = _Bytes(table, length)
        own, again = _judged(b, answers, ranges)
        sent = send(key[0].as_py(), {RUNS: distinct(b.hashes(np.flatnonzero(own), length))}, ranges)
        return with_note(sent, key[0].as_py(), np.packbits(np.concatenate([own, again])).tobytes())

    def last(key, table, answers):
        b = _Bytes(table, length)
        own, again = np.unpackbits(np.frombuffer(noted(answers), np.uint8), count=2 * len(b.data)).reshape(2, -1)
        own = np.flatnonzero(own)
        h = b.hashes(own, length)
        keys = distinct(h)
        later = own[_member(h, keys[answered(keys, RUNS, answers, ranges)[1]])]
        gone = _covered(np.concatenate([np.flatnonzero(again), later]), length, len(b.data))
        step = gone.copy()
        step[1:] &= ~gone[:-1]
        at = b.offsets[:-1][np.diff(b.offsets) > 0]
        step[at] = gone[at]
        lost, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[b.offsets]) for x in (gone, step))
        sizes = np.diff(b.offsets)
        ends = np.concatenate([[0], np.cumsum(sizes - lost)])
        kept = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int64)),
                                                                     pa.py_buffer(b.data[~gone])]).cast(pa.binary())
        out = b.table.drop_columns(["_part"]).append_column("kept", kept)
        for name, x in (("n_bytes", sizes), ("n_removed", lost), ("n_spans", spans)):
            out = out.append_column(name, pa.array(x, pa.int64()))
        return out

    picked = meet(slim.applyInArrow(first, SENT))
    runs = meet(slim.cogroup(picked.groupBy("_part")).applyInArrow(second, SENT))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) \
        + ", kept binary, n_bytes long, n_removed long, n_spans long"
    return put_back(slim.cogroup(runs.groupBy("_part")).applyInArrow(last, schema))
