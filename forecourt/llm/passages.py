"""Remove passages of many words that already stand earlier in the corpus.

A passage is a run of 20 words. Comparing every run with every other would send one
hash per word; instead only short runs at *cover positions* are hashed: the positions
0, 1, 3 and 9 of every 13. Any two positions share a shift below 13 that takes both to
a cover position, so two equal runs of 20 words always hold an equal run of 8 words at
cover positions of both. Where such an anchor occurs more than once, it is extended to
the full runs around it, and only those are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .exchange import SENT, answered, in_parts, meet, put_back, send, set_aside
from .words import buffer_of, chunks, distinct, inside_one_text, mix, window_hashes, word_hashes, words_of

PERIOD, COVER = 13, (0, 1, 3, 9)
ANCHORS, COPIES, RUNS = 0, 1, 2
PART_BYTES = 12 << 20


class _Words:
    """The words of one part of the corpus and the hashes of their runs."""

    def __init__(self, table: pa.Table, n: int):
        self.n = n
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.data, self.offsets = buffer_of(self.table["text"])
        start, end, hashes, first = [], [], [], [np.zeros(1, dtype=np.int64)]
        seen = 0
        for i, j in chunks(self.offsets):
            base = self.offsets[i]
            part = self.data[base:self.offsets[j]]
            s, e, f = words_of(part, self.offsets[i:j + 1] - base)
            hashes.append(word_hashes(part, s, e))
            start.append(s + base)
            end.append(e + base)
            first.append(f[1:] + seen)
            seen += len(s)
        none = np.zeros(0, dtype=np.int64)
        self.start, self.end = np.concatenate([none, *start]), np.concatenate([none, *end])
        self.first = np.concatenate(first)
        self.h = np.concatenate([np.zeros(0, dtype=np.uint64), *hashes])

    def copies(self) -> np.ndarray:
        """A hash of every text's whole word sequence; 0 for texts too short to hold a passage."""
        total = np.zeros(len(self.h) + 1, dtype=np.uint64)
        place = np.arange(len(self.h)) - np.repeat(self.first[:-1], np.diff(self.first))
        np.cumsum(mix(self.h + mix(place.astype(np.uint64) + np.uint64(1))), out=total[1:])
        size = np.diff(self.first)
        return np.where(size >= self.n, mix(total[self.first[1:]] - total[self.first[:-1]] + size.astype(np.uint64)), np.uint64(0))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the short runs at cover positions."""
        width = self.n - PERIOD + 1
        h = window_hashes(self.h, width)
        at = np.arange(len(h))
        at = at[np.isin(np.arange(PERIOD), COVER)[at % PERIOD] & inside_one_text(self.first, width, len(self.h))]
        return at, h[at]


def _repeated(values: np.ndarray) -> np.ndarray:
    """Sorted values that occur more than once."""
    v = np.sort(values)
    return np.unique(v[1:][v[1:] == v[:-1]])


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    at = np.searchsorted(among, values)
    ok = at < len(among)
    ok[ok] = among[at[ok]] == values[ok]
    return ok


def _not_first(values: np.ndarray) -> np.ndarray:
    """Which entries have an equal one before them."""
    again = np.zeros(len(values), dtype=bool)
    some = np.flatnonzero(_member(values, _repeated(values)))
    order = some[np.argsort(values[some], kind="stable")]
    again[order[1:]] = values[order[1:]] == values[order[:-1]]
    return again


def _open_runs(w: _Words, answers: pa.Table, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts that are copies of an earlier one; positions and hashes of runs that may repeat in the others."""
    copies = w.copies()
    keys = distinct(copies[copies > 0])
    copied = _member(copies, keys[answered(keys, COPIES, answers, ranges)[1]]) | (_not_first(copies) & (copies > 0))
    at, h = w.anchors()
    keys = distinct(h)
    hit = at[_member(h, keys[answered(keys, ANCHORS, answers, ranges)[0]]) | _member(h, _repeated(h))]
    # An anchor at a lies in the runs that start at a - 12 to a.
    edge = np.zeros(len(w.h) + 2, dtype=np.int32)
    np.add.at(edge, np.maximum(hit - (PERIOD - 1), 0), 1)
    np.add.at(edge, hit + 1, -1)
    runs = window_hashes(w.h, w.n)
    live = (np.cumsum(edge)[:len(runs)] > 0) & inside_one_text(w.first, w.n, len(w.h))
    live &= ~np.repeat(copied, np.diff(w.first))[:len(runs)]
    at = np.flatnonzero(live)
    return copied, at, runs[at]


def _cut(w: _Words, gone: np.ndarray) -> tuple[list[bytes | None], np.ndarray]:
    """Each text without the words marked gone (None: unchanged), and how many words each lost."""
    lost = np.add.reduceat(np.append(gone, False).astype(np.int64), w.first[:-1]) * (np.diff(w.first) > 0)
    texts: list[bytes | None] = [None] * len(lost)
    for i in np.flatnonzero(lost):
        a, b = w.first[i], w.first[i + 1]
        keep = np.concatenate([[False], ~gone[a:b], [False]])
        edge = np.flatnonzero(keep[1:] != keep[:-1]) + a
        texts[i] = b" ".join(w.data[w.start[x]:w.end[y - 1]].tobytes() for x, y in zip(edge[::2], edge[1::2]))
    return texts, lost


def drop_repeated_passages(docs: DataFrame, words: int = 20, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with every word removed that lies in a run of ``words`` words which also starts earlier.

    Earlier means a smaller ``doc_id``, or the same document further up; runs are judged
    on the input. Adds ``n_words`` and ``n_removed`` (replacing columns of those names).
    Texts that lose nothing stay as they are; in others the remaining stretches are joined
    by one blank. A null text counts as empty and stays null. Rows that share an id, or have
    none (these come last), are ordered by their text. ``words`` must be 14 or more.
    """
    if words <= PERIOD:
        raise ValueError(f"a passage needs more than {PERIOD} words")
    docs = set_aside(docs.drop("n_words", "n_removed"))
    texts, ranges = in_parts(docs, part_bytes)
    slim = texts.groupBy("_part")

    def first(key, table):
        w = _Words(table, words)
        copies = w.copies()
        return send(key[0].as_py(), {ANCHORS: distinct(w.anchors()[1]), COPIES: distinct(copies[copies > 0])}, ranges)

    def second(key, table, answers):
        return send(key[0].as_py(), {RUNS: distinct(_open_runs(_Words(table, words), answers, ranges)[2])}, ranges)

    def last(key, table, answers):
        w = _Words(table, words)
        copied, at, runs = _open_runs(w, answers, ranges)
        keys = distinct(runs)
        again = at[_member(runs, keys[answered(keys, RUNS, answers, ranges)[1]]) | _not_first(runs)]
        edge = np.zeros(len(w.h) + 1, dtype=np.int32)
        np.add.at(edge, again, 1)
        np.add.at(edge, again + words, -1)
        gone = (np.cumsum(edge)[:-1] > 0) | np.repeat(copied, np.diff(w.first))
        new, lost = _cut(w, gone)
        out = w.table.drop_columns(["_part"])
        old = out["text"].to_pylist() if lost.any() else None
        if old is not None:
            text = pa.array([o if t is None else t.decode("utf-8", "replace") for o, t in zip(old, new)], pa.string())
            out = out.set_column(out.column_names.index("text"), "text", text)
        return out.append_column("n_words", pa.array(np.diff(w.first), pa.int64())) \
            .append_column("n_removed", pa.array(lost, pa.int64()))

    anchors = meet(slim.applyInArrow(first, SENT))
    runs = meet(slim.cogroup(anchors.groupBy("_part")).applyInArrow(second, SENT))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", n_words long, n_removed long"
    return put_back(slim.cogroup(anchors.unionByName(runs).groupBy("_part")).applyInArrow(last, schema))
