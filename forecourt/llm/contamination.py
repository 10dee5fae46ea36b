"""Find test items that stand inside training documents.

A short item's shingles are a tiny share of a long document's, so whole-document MinHash
can't see it. Items are therefore partitioned by size, and each size class looks at
documents through windows of one and a half times its largest item, half an item apart:
every item lies whole in one window of its class, where a quarter of the shingles or more
are its own. A window that agrees with an item on any of its MinHash values makes the
document a candidate, which is verified by exact containment of the item's shingles.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import SHINGLE_WORDS, shingle_sets
from .words import buffer_of, chunks, distinct, inside_one_text, mix, window_hashes, word_hashes, words_of

HASHES = 32
#: Item text sent to every task at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 32 << 20
_TIMES = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


class _Class:
    """Items of one size class, found by any of their smallest hashes."""

    def __init__(self, most: int, items: dict[int, np.ndarray]):
        self.step = max(1, most // 2)
        self.by_value: list[dict[int, list[int]]] = []
        self.seen = np.zeros((HASHES, 1 << 16), dtype=bool)
        for t, a in enumerate(_TIMES):
            table = defaultdict(list)
            for item, shingles in items.items():
                least = int((shingles * a).min())
                table[least].append(item)
                self.seen[t, least >> 48] = True
            self.by_value.append(dict(table))

    def candidates(self, runs: np.ndarray, first: np.ndarray, size: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs; text i has the shingles ``runs[first[i]:first[i] + size[i]]``."""
        blocks = -(-size // self.step)
        text = np.repeat(np.arange(len(size)), blocks)
        place = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        begin = first[text] + place * self.step
        if not len(begin):
            return set()
        # Between two texts lie runs that cross them; each text's last block ends where its shingles do.
        edges = np.stack([begin, np.minimum(begin + self.step, (first + size)[text])], 1).reshape(-1)
        found = set()
        for t, a in enumerate(_TIMES):
            least = np.minimum.reduceat(np.append(runs * a, np.uint64(2**64 - 1)), edges)[::2]
            window = least.copy()
            for k in (1, 2):
                ok = text[k:] == text[:-k]
                window[:-k][ok] = np.minimum(window[:-k][ok], least[k:][ok])
            for i in np.flatnonzero(self.seen[t][window >> np.uint64(48)]):
                for item in self.by_value[t].get(int(window[i]), ()):
                    found.add((int(text[i]), item))
        return found


def _search(ids: list, sets: list[np.ndarray], counts: list[int], share: float):
    sizes = defaultdict(dict)
    brief = defaultdict(lambda: defaultdict(list))
    for i, (s, n) in enumerate(zip(sets, counts)):
        if n >= SHINGLE_WORDS:
            sizes[1 << (len(s) - 1).bit_length()][i] = s
        elif n:
            brief[n][int(s[0])].append(i)

    def run(batches):
        classes = [_Class(most, items) for most, items in sizes.items()]
        for batch in batches:
            data, offsets = buffer_of(batch["text"])
            rows, items, found = [], [], []
            for i, j in chunks(offsets):
                part = data[offsets[i]:offsets[j]]
                start, end, first = words_of(part, offsets[i:j + 1] - offsets[i])
                h = word_hashes(part, start, end, fold=True)
                runs = window_hashes(h, SHINGLE_WORDS)
                size = np.maximum(np.diff(first) - SHINGLE_WORDS + 1, 0)
                pairs = set().union(*(c.candidates(runs, first[:-1], size) for c in classes)) if len(runs) else set()
                own = {t: distinct(runs[first[t]:first[t] + size[t]]) for t in {t for t, _ in pairs}}
                for t, item in sorted(pairs):
                    common = np.sort(np.concatenate([own[t], sets[item]]))
                    inside = int((common[1:] == common[:-1]).sum()) / len(sets[item])
                    if inside >= share:
                        rows.append(i + t), items.append(ids[item]), found.append(inside)
                for n, table in brief.items():
                    w = window_hashes(h, n) ^ np.uint64(n)
                    hit = np.flatnonzero(np.isin(w, np.array(list(table), dtype=np.uint64)) & inside_one_text(first, n, len(h)))
                    at = np.searchsorted(first, hit, "right") - 1
                    for t, value in sorted({(int(t), int(w[k])) for t, k in zip(at, hit)}):
                        for item in table[value]:
                            rows.append(i + t), items.append(ids[item]), found.append(1.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
                                              pa.array(found, pa.float64())], names=["doc_id", "item_id", "containment"])
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, share: float = 0.8,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, item_id, containment)``: documents that hold ``share`` or more of an item's five-word shingles.

    ``benchmark`` has ``item_id`` and ``text``; A-Z reads as a-z. Items with fewer than five
    words match where the whole sequence occurs; items without words match nothing. Equal
    items, and rows that share a ``doc_id``, are all reported.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.col("text").isNotNull())
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toArrow()
        start, _, first = words_of(*buffer_of(block["text"]))
        hits = docs.mapInArrow(_search(block["item_id"].to_pylist(), list(shingle_sets(block["text"])),
                                       np.diff(first).tolist(), share), "doc_id long, item_id long, containment double")
        found = hits if found is None else found.unionByName(hits)
    return found
