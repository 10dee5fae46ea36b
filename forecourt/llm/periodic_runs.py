"""Find stretches of words that repeat with a period, such as a stuck phrase, and keep one round of each.

A run that goes round its period at least so many times holds each of its words that often. A
word that is rarer within its segment can't belong to a run there and splits the segment; the
halves have lower counts, which makes more words too rare, and so on until nothing changes. Little
ordinary text is left then.

What is left is scanned for lags, a doubling range at a time. Inside a run the next occurrence of
a window longer than the period is exactly one period away, and before and after the run it is
not. So a stretch of windows whose next occurrences share a distance is a run, with its ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import buffer_of, chunks, mix, word_hashes, words_of

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _common_words(word: np.ndarray, first: np.ndarray, times: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words in surviving segments, and where each segment begins among them."""
    code = np.unique(word, return_inverse=True)[1]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at, segment, settled = np.arange(len(word)), text, [np.zeros(0, dtype=np.int64)]
    while len(at):
        _, same, count = np.unique(segment * len(word) + code[at], return_inverse=True, return_counts=True)
        keep = count[same] >= times
        stable = np.bincount(segment, ~keep)[segment] == 0
        settled.append(at[stable])
        at, old = at[keep & ~stable], segment[keep & ~stable]
        if len(at):
            segment = np.cumsum(np.append(False, (np.diff(at) > 1) | (np.diff(old) > 0)))
            long = np.bincount(segment)[segment] >= shortest
            at, segment = at[long], segment[long]
    at = np.sort(np.concatenate(settled))
    return at, np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(text[at]) > 0))) if len(at) else at


def find_runs(word: np.ndarray, first: np.ndarray, times: int = 4, shortest: int = 6) -> np.ndarray:
    """Rows ``(position, length, period)`` for the runs of several texts, ordered by position and period.

    ``word`` holds a hash per word and ``first`` each text's first position (and the total at the end).
    """
    at, begin = _common_words(word, first, times, shortest)
    found = [np.zeros((0, 3), dtype=np.int64)]
    size = np.diff(np.append(begin, len(at)))
    # Windows are compared within segments only: ``room`` is how many words follow in the segment, itself included.
    room = np.repeat(begin + size, size) - np.arange(len(at))
    size = np.repeat(size, size)
    window, lag = word[at], 1
    live = np.arange(len(at))
    while True:
        live = live[(size[live] >= times * lag) & (room[live] >= 2 * lag)]
        if not len(live):
            break
        window = mix(window[:-lag] * np.uint64(0x9E3779B97F4A7C15) + window[lag:])  # now 2 * lag words long
        order = live[np.argsort(window[live], kind="stable")]
        away = np.zeros(len(at) + 1, dtype=np.int64)
        away[order[:-1]] = np.where(window[order[1:]] == window[order[:-1]], np.diff(order), 0)
        away[(away < lag) | (away >= 2 * lag)] = 0
        edge = np.flatnonzero(np.diff(away, prepend=0))
        a, b = edge[:-1], edge[1:]
        a, b, period = a[away[a] > 0], b[away[a] > 0], away[a[away[a] > 0]]
        length = b - a - 1 + 2 * lag + period
        ok = length >= np.maximum(shortest, times * period)
        found.append(np.stack([at[a[ok]], length[ok], period[ok]], axis=1))
        lag *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without(text: bytes, start: np.ndarray, gone: np.ndarray) -> str:
    """``text`` without the words marked gone and the white space after them; ``start``: each word's first byte."""
    edge = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    bounds = np.append(start, len(text))[edge]
    cuts = [0, *bounds.tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode("utf-8")


def collapse_runs(docs: DataFrame, times: int = 4, shortest: int = 6) -> DataFrame:
    """``(doc_id, text, n_words, runs)``: each text with its periodic runs cut down to their first round.

    A run is a stretch of at least ``shortest`` words that goes round its smallest period at least ``times``
    times (3 or more) and that no neighbouring word continues. ``runs`` lists ``start`` (word number from 0),
    ``length`` and ``period`` in words, by start and period. A word goes if any run holds it after that run's
    first round. Texts that lose nothing stay as they are. A null text has no words and stays null; rows that
    repeat or lack an id are treated like any other.
    """
    if times < 3:
        raise ValueError("a run goes round its period three times or more")

    def run(batches):
        for batch in batches:
            data, offsets = buffer_of(batch["text"])
            new, words, counts, spans = {}, [np.zeros(0, dtype=np.int64)], [0], [np.zeros((0, 3), dtype=np.int64)]
            for i, j in chunks(offsets):
                part = data[offsets[i]:offsets[j]]
                start, end, first = words_of(part, offsets[i:j + 1] - offsets[i])
                found = find_runs(word_hashes(part, start, end), first, times, shortest)
                text = np.searchsorted(first, found[:, 0], "right") - 1
                gone = np.zeros(len(start) + 1, dtype=np.int64)
                np.add.at(gone, found[:, 0] + found[:, 2], 1)
                np.add.at(gone, found[:, 0] + found[:, 1], -1)
                gone = np.cumsum(gone)[:-1] > 0
                for t in np.unique(text):
                    a, b = first[t], first[t + 1]
                    low, high = offsets[i + t], offsets[i + t + 1]
                    new[i + t] = _without(data[low:high].tobytes(), start[a:b] + offsets[i] - low, gone[a:b])
                found[:, 0] -= first[text]
                spans.append(found)
                words.append(np.diff(first))
                counts += np.bincount(text, minlength=j - i).tolist()
            spans = np.concatenate(spans)
            runs = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.StructArray.from_arrays(
                [pa.array(c) for c in spans.T], fields=list(RUN)))
            texts = batch["text"]
            if new:
                texts = pa.array([new.get(i, t) for i, t in enumerate(texts.to_pylist())], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts, pa.array(np.concatenate(words)), runs],
                                             names=["doc_id", "text", "n_words", "runs"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, text string, n_words long, runs array<struct<start long, length long, period long>>")
