"""Group near-duplicate documents by the similarity of their word shingles.

One-permutation hashing splits the hash range into bins and keeps each bin's smallest
shingle hash; an empty bin borrows from a bin picked by a fixed hash (optimal
densification), so one pass over a text gives its whole signature. Bands of the signature
are bucket keys. A bucket links its members in stars to its smallest and its largest id,
so candidate pairs grow with the members, not with their square. Texts with equal sets are
one entry throughout, and every link is confirmed on the full shingle sets.

Each text is first compared with the one partner that it shares most buckets with, which joins
most copies of a text at the cost of one pair each. In a bucket of two or three the star is all
pairs, so these are compared too. Larger buckets whose members are still in different groups,
as in a family of forms that are similar but not similar enough, are put together into families;
a family is cut into blocks, and every two blocks are compared in full.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import stage
from .shingles import shingle_sets
from .words import mix

BANDS, ROWS = 40, 8
#: Shingles in a block of a family; each text counts ``TEXT_COST`` more, which bounds the texts in a block.
BLOCK_SHINGLES, TEXT_COST = 1 << 20, 1 << 10
#: Shingles compared at a time: columns of a table with a row per text.
COLUMNS = 1 << 12
U = np.uint64


def _signature(sets: np.ndarray, bins: int) -> np.ndarray:
    """The smallest hash of each bin of a sorted, non-empty set; empty bins borrow."""
    bounds = np.arange(bins, dtype=np.uint64) * U(2**64 // bins)
    at = np.searchsorted(sets, bounds)
    full = np.append(at[1:], len(sets)) > at
    sig = np.where(full, sets[np.minimum(at, len(sets) - 1)], U(0))
    empty = np.flatnonzero(~full)
    attempt = 0
    while len(empty):
        attempt += 1
        source = (mix(empty.astype(np.uint64) + U(attempt * bins)) % U(bins)).astype(np.int64)
        ok = full[source]
        sig[empty[ok]] = sig[source[ok]]
        empty = empty[~ok]
    return sig


def band_keys(sets: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One 64-bit bucket key per band of a set's signature."""
    sig = _signature(sets, bands * rows).reshape(bands, rows)
    key = np.arange(bands, dtype=np.uint64)
    for column in sig.T:
        key = mix(key * U(0x9E3779B97F4A7C15) + column)
    return key


def _sketch(batches):
    for batch in batches:
        size, own, keys = [], [], []
        for s in shingle_sets(batch["text"]):
            size.append(len(s))
            own.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            keys.append(band_keys(s).view(np.int64) if len(s) else None)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(size, pa.int64()), pa.array(own, pa.binary()),
                                          pa.array(keys, pa.list_(pa.int64()))],
                                         names=["doc_id", "n_shingles", "own", "keys"])


def _confirm(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            known: dict[int, np.ndarray] = {}
            for a, x, y in zip(batch["a"].to_pylist(), batch["a_text"], shingle_sets(batch["b_text"])):
                if a not in known:
                    known = {a: next(shingle_sets(pa.array([x.as_py()], pa.string())))}
                both = np.sort(np.concatenate([known[a], y]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    every, row = every[order], row[order]
    new = np.ones(len(every), dtype=bool)
    np.not_equal(every[1:], every[:-1], out=new[1:])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], np.cumsum(new[shared]) - 1
    # Counts within one slice of columns are exact in single precision.
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    cuts = np.searchsorted(column, np.arange(0, len(column) and column[-1] + 1 + COLUMNS, COLUMNS))
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        held = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        held[row[a:b], column[a:b] - i * COLUMNS] = 1
        common += (held @ held.T).astype(np.int64)
    np.fill_diagonal(common, [len(s) for s in sets])
    return common


def _linked(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Links that join the texts of a table as all links among them do, at most one per text."""
        sets = list(shingle_sets(table["text"]))
        size = np.array([len(s) for s in sets])
        # Rows that share an id may be without words.
        ids, sets, size = table["id"].to_numpy()[size > 0], [s for s in sets if len(s)], size[size > 0]
        common = _common(sets)
        link = 100 * common >= percent * (size[:, None] + size - common)
        label = ids
        while True:
            low = np.where(link, label, np.iinfo(np.int64).max).min(axis=1)
            if (low == label).all():
                break
            label = low
        joined = label != ids
        return pa.table({"a": label[joined], "b": ids[joined]})
    return run


def _families(members: DataFrame) -> DataFrame:
    """``(id, label)``: ``members (key, b)`` that share a key, directly or through others, get one label.

    Most settle with one link per member, to the smallest id met under any of its keys; keys that
    still hold several labels then join those.
    """
    low = members.groupBy("key").agg(F.min("b").alias("a"))
    labels = connected_components(members.join(low, "key").groupBy("b").agg(F.min("a").alias("a")))
    held = members.join(labels.withColumnRenamed("id", "b"), "b").select("key", "label").distinct()
    split = held.groupBy("key").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b").select("key", "a")
    links = held.join(split, "key").select("a", F.col("label").alias("b")).distinct()
    return connected_components(labels.select(F.col("id").alias("a"), F.col("label").alias("b")).unionByName(links))


def _links_in_families(entries: DataFrame, ends: DataFrame, labels: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links among members of buckets of four or more that have different labels so far."""
    members = entries.join(ends.where("members > 3").select("key"), "key").join(labels.withColumnRenamed("id", "b"), "b", "left")
    members = stage(members.select("key", "b", "n", F.coalesce("label", "b").alias("label")), "bucket-members")
    split = members.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y").select("key")
    members = stage(members.join(split, "key").select("key", "b", "n"), "split-buckets")
    sized = stage(_families(members).join(members.groupBy(F.col("b").alias("id")).agg(F.max("n").alias("n")), "id"), "families")
    blocks = sized.groupBy("label").agg(F.ceil(F.sum(F.col("n") + TEXT_COST) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    # Every block meets every block once; with two or more, a block meets itself in each meeting.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("filter(sequence(0, blocks - 1), i -> blocks = 1 or i != own)"))
    tiles = sized.join(blocks, "label").withColumn("own", own).select("id", "label", "own", other.alias("other")) \
        .select("id", "label", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return tiles.join(texts.select(F.col("doc_id").alias("id"), "text"), "id") \
        .groupBy("label", "i", "j").applyInArrow(lambda table: _linked(percent)(table.select(["id", "text"])), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Documents whose sets of distinct five-word shingles (A-Z read as a-z) overlap by
    ``percent`` of their union or more are linked; ``component_id`` is the smallest id that
    links reach, and ``kept`` marks that document. Null, empty and blank texts have no
    shingles and no links; shorter texts have one, their whole word sequence. A row without
    an id has no component and is kept. Rows that share an id share a component.
    """
    docs = docs.select("doc_id", "text")
    sketches = stage(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, own binary, keys array<long>"), "sketches")
    usable = sketches.where(F.col("doc_id").isNotNull() & F.col("own").isNotNull())
    classes = usable.groupBy("own").agg(F.min("doc_id").alias("first_id"))
    first = usable.groupBy("own").agg(F.min(F.struct("doc_id", "n_shingles", "keys")).alias("r")).select("r.*")
    entries = first.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("n"), F.explode("keys").alias("key"))
    ends = entries.groupBy("key").agg(F.min(F.struct("b", "n")).alias("low"), F.max(F.struct("b", "n")).alias("high"),
                                      F.count("*").alias("members")) \
        .where(F.col("low.b") < F.col("high.b"))
    pairs = entries.join(ends, "key").select("b", "n", "members", F.explode(F.array("low", "high")).alias("end")) \
        .where((F.col("end.b") != F.col("b"))
               & (100 * F.least("n", "end.n") >= percent * F.greatest("n", "end.n"))) \
        .groupBy("b", F.col("end.b").alias("a")).agg(F.count("*").alias("shared"), F.min("members").alias("members"))
    pairs = stage(pairs, "candidate-pairs")
    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("shared", -F.col("a"))).alias("a"))
    pairs = best.select("a", "b").unionByName(pairs.where("members <= 3").select("a", "b")) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    texts = docs.where(F.col("doc_id").isNotNull())
    pairs = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b") \
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
    links = pairs.select("a", "b", "a_text", "b_text").mapInArrow(_confirm(percent), "a long, b long")
    labels = connected_components(links)
    more = _links_in_families(entries, ends, labels, texts, percent)
    labels = connected_components(labels.select(F.col("id").alias("a"), F.col("label").alias("b")).unionByName(more)) \
        .withColumnRenamed("id", "first_id")
    classes = classes.join(labels, "first_id", "left").select("own", F.coalesce("label", "first_id").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", "own").join(classes, "own", "left") \
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id",
                        (F.col("component_id").isNull() | (F.col("component_id") == F.col("doc_id"))).alias("kept"))
