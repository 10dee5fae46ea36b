"""Pack tokenized documents into as few fixed-length sequences as possible.

A document longer than a sequence is cut into whole sequences and one shorter first piece.
The shorter pieces are packed in blocks by a grouping genetic algorithm. A solution is a list
of bins; crossover takes the fullest bins of one parent whole, drops the other parent's bins
that hold the same pieces, and best-fits what that displaces. Several islands evolve each
block apart, pass their best solution on, and evolve again. A block is done as soon as it
needs no more sequences than its total length demands.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage

ISLANDS, EPOCHS, ROUNDS, POPULATION = 2, 2, 12, 6
#: Islands that one task evolves, one after another.
TASK_ISLANDS = 4
BLOCK_PIECES = 3000
#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def fast_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A byte-level BPE file as a tiktoken encoding, and the file's token id for each of its ranks."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocab = spec["model"]["vocab"]
    # Token strings spell bytes: printable ones as themselves, the others, in order, as characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merged = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    tokens = list(dict.fromkeys([*byte, *map("".join, merged)]))
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks={bytes(byte[c] for c in t): i for i, t in enumerate(tokens)},
                                 special_tokens={t: len(tokens) + i for i, t in enumerate(special)})
    return encoding, np.array([*(vocab[t] for t in tokens), *special.values()], dtype="<u4")


class _Encoder:
    """Token ids of texts as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        self.path = path
        self.fast, self.id = fast_encoding(path)

    def encode(self, text: str) -> bytes:
        try:
            return self.id[self.fast.encode_to_numpy(text, allowed_special="all")].tobytes()
        except ValueError:  # its pattern gives up on very long white space
            from tokenizers import Tokenizer
            ids = Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    """One encoder per Python worker, kept between its tasks."""
    return _Encoder(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: every document's tokens plus ``end_id``, cut to ``length``."""
    def run(batches):
        encoder = _encoder(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range(n % length or length, n + 1, length)]
                rows += [(doc, p, a, b - a, crc32(ids[4 * a:4 * b])) for p, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _best_fit(bins: list[list[int]], items, size: list[int], room: int) -> list[list[int]]:
    """Put each item, largest first, into the fullest bin that takes it, else into a new one."""
    bins = [list(b) for b in bins]
    free = sorted((room - sum(size[i] for i in b), k) for k, b in enumerate(bins))
    for i in sorted(items, key=lambda i: -size[i]):
        at = bisect_left(free, (size[i], -1))
        if at < len(free):
            left, k = free.pop(at)
            bins[k].append(i)
        else:
            left, k = room, len(bins)
            bins.append([i])
        if left > size[i]:
            insort(free, (left - size[i], k))
    return bins


def _fitness(bins: list[list[int]], size: list[int]) -> tuple[int, int]:
    return -len(bins), sum(sum(size[i] for i in b) ** 2 for b in bins)


def evolve(size: list[int], room: int, seed: int, elites: list[list[list[int]]] = ()) -> list[list[int]]:
    """The best packing found of pieces with the given sizes: bins of piece numbers."""
    rng = np.random.default_rng(seed)
    least = -(-sum(size) // room)
    people = [*elites, _best_fit([], range(len(size)), size, room)]
    best = max(people, key=lambda b: _fitness(b, size))
    if len(best) <= least:
        return best
    while len(people) < POPULATION:  # variety: start from random pairs of pieces that fit together
        some = rng.permutation(len(size))[:len(size) // 2]
        pairs = [[int(a), int(b)] for a, b in zip(some[::2], some[1::2]) if size[a] + size[b] <= room]
        used = {i for p in pairs for i in p}
        people.append(_best_fit(pairs, [i for i in range(len(size)) if i not in used], size, room))
    for _ in range(ROUNDS):
        one, other = (people[i] for i in rng.choice(len(people), 2, replace=False))
        full = sorted(other, key=lambda b: -sum(size[i] for i in b))[:max(1, len(other) // 2)]
        gift = [b for b, take in zip(full, rng.random(len(full)) < 0.6) if take]
        given = {i for b in gift for i in b}
        kept = [b for b in one if given.isdisjoint(b)]
        placed = given.union(*kept)
        child = _best_fit(gift + kept, [i for i in range(len(size)) if i not in placed], size, room)
        people.append(child)
        people.remove(min(people, key=lambda b: _fitness(b, size)))
        if len(child) <= least:
            break
    return max(people, key=lambda b: _fitness(b, size))


def _labels(bins: list[list[int]], n: int) -> list[int]:
    of = [0] * n
    for k, b in enumerate(bins):
        for i in b:
            of[i] = k
    return of


def _bins(labels) -> list[list[int]]:
    bins: dict[int, list[int]] = {}
    for i, k in enumerate(labels):
        bins.setdefault(int(k), []).append(i)
    return list(bins.values())


def pack_sequences(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``: where every piece of every document goes.

    ``tokenizer`` is the path of a byte-level BPE file. Sequences hold ``length`` tokens at most and
    have no gaps. A null text is empty and still takes its end token; rows that share an id, or have
    none, are packed like any other.
    """
    pieces = stage(tokenized_pieces(docs, tokenizer, length, end_id).withColumn("row", F.monotonically_increasing_id()),
                   "token-pieces")
    whole = pieces.where(F.col("length") == length).withColumn("sequence_id", -1 - F.col("row")) \
        .withColumn("offset", F.lit(0).cast("long"))
    loose = pieces.where(F.col("length") < length)
    blocks = loose.count() // BLOCK_PIECES + 1
    loose = loose.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))

    items = loose.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("row", "length"))).alias("items"))
    state = items.select("block", F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])).alias("island"),
                         F.col("items.length").alias("sizes"), F.lit(None).cast("array<int>").alias("best"),
                         F.lit(None).cast("array<int>").alias("guest"))
    for epoch in range(EPOCHS):
        def run(frames, epoch=epoch):
            for f in frames:
                best = []
                for block, island, sizes, own, guest in zip(f.block, f.island, f.sizes, f.best, f.guest):
                    known = [_bins(x) for x in (own, guest) if x is not None]
                    size = [int(s) for s in sizes]
                    seed = (int(block) * ISLANDS + int(island)) * EPOCHS + epoch
                    best.append(_labels(evolve(size, length, seed, known), len(size)))
                yield pd.DataFrame({"block": f.block, "island": f.island, "sizes": f.sizes, "best": best, "guest": None})
        state = stage(state.repartition(min(-(-blocks * ISLANDS // TASK_ISLANDS), 2000), "block", "island").mapInPandas(
            run, "block long, island int, sizes array<long>, best array<int>, guest array<int>"), "islands")
        if epoch + 1 < EPOCHS:
            guests = state.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("best").alias("guest"))
            state = state.drop("guest").join(guests, ["block", "island"])
    winner = state.groupBy("block").agg(F.min_by("best", F.struct(F.array_max("best"), "island")).alias("best"))

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    numbered = items.join(winner, "block").select("block", F.posexplode(F.arrays_zip(
        F.col("items.row").alias("row"), F.col("items.length").alias("length"), F.col("best").alias("bin"))).alias("at", "x")) \
        .select("block", "x.*")
    before = Window.partitionBy("block", "bin").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = numbered.select("row", (F.shiftleft("block", 32) + F.col("bin")).alias("sequence_id"),
                             F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset"))
    return whole.select(*columns).unionByName(loose.join(placed, "row").select(*columns))
