"""Approximate nearest neighbours by multiprobe p-stable hashing.

Random projections, cut into steps of a fixed width, give each vector a bucket per table.
A query visits its own bucket and then, per table, the neighbouring buckets in the order of
how likely they hold close vectors (how near the query lies to the border it would cross).
What all tables turn up is ranked by exact distance. Vectors are indexed in parts of bounded
size; queries meet every part in blocks, and each part returns its best few per query.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES, FUNCTIONS, PROBES = 8, 6, 24
#: Bucket width in units of the typical distance between two vectors.
WIDTH = 2.4
PART_ROWS, BLOCK_ROWS, SAMPLE_ROWS = 4096, 4096, 1000


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(-1, size)


class _Tables:
    """Hash tables over one part's vectors."""

    def __init__(self, x: np.ndarray, width: float):
        rng = np.random.default_rng(x.shape[1])
        self.a = rng.normal(size=(TABLES, x.shape[1], FUNCTIONS)) / width
        self.b = rng.uniform(size=(TABLES, 1, FUNCTIONS))
        self.code = rng.integers(1, 2**62, FUNCTIONS) | 1
        self.buckets = [np.floor(x @ a + b).astype(np.int64) @ self.code for a, b in zip(self.a, self.b)]
        self.order = [np.argsort(k) for k in self.buckets]
        self.sorted = [k[o] for k, o in zip(self.buckets, self.order)]
        self.moves = np.array(list(itertools.product((-1, 0, 1), repeat=FUNCTIONS)))

    def visit(self, q: np.ndarray) -> np.ndarray:
        """Rows in the buckets that query ``q`` probes."""
        hit = []
        for a, b, order, keys in zip(self.a, self.b, self.order, self.sorted):
            at = (q @ a + b)[0]
            own = np.floor(at)
            below = at - own
            cost = np.where(self.moves < 0, below**2, np.where(self.moves > 0, (1 - below)**2, 0)).sum(axis=1)
            probes = (self.moves[np.argsort(cost, kind="stable")[:PROBES]] + own.astype(np.int64)) @ self.code
            for lo, hi in zip(np.searchsorted(keys, probes), np.searchsorted(keys, probes, "right")):
                hit.append(order[lo:hi])
        return np.unique(np.concatenate(hit))


def _search(width: float, k: int):
    def run(key, rows, queries):
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if rows.num_rows and queries.num_rows:
            size = key[0].as_py()
            x, ids = _matrix(rows["v"], size), rows["vec_id"].to_numpy()
            tables = _Tables(x, width)
            for q, own in zip(_matrix(queries["v"], size), queries["vec_id"].to_pylist()):
                at = tables.visit(q)
                at = at[ids[at] != own]
                if len(at) < k:  # too few in the probed buckets: look at the whole part
                    at = np.flatnonzero(ids != own)
                far = np.sqrt(((x[at] - q) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], far))[:k]
                out["query_id"] += [own] * len(best)
                out["vec_id"] += ids[at[best]].tolist()
                out["score"] += far[best].tolist()
        return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))
    return run


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, v)``: vectors that are neither null nor zero and hold only finite numbers."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", v.alias("v")).where(
        F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite & F.exists(v, lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its ``k`` nearest vectors found, by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``. A query never finds its own id; ties go to the
    smaller id. Vectors that are null, zero or not finite take no part, and only vectors of equal
    length meet. The bucket width is fitted on at most 1,000 vectors.
    """
    rows, asked = usable_vectors(vectors), usable_vectors(queries)
    some = rows.select("v").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toArrow()["v"].to_pylist()
    far = [np.linalg.norm(np.subtract(a, b)) for a, b in zip(some, some[1:]) if len(a) == len(b)]
    width = WIDTH * float(np.median([d for d in far if d > 0] or [1.0]))
    parts, blocks = rows.count() // PART_ROWS + 1, asked.count() // BLOCK_ROWS + 1
    where = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    key = ["size", "part", "block"]
    left = rows.select("vec_id", "v", F.size("v").alias("size"), where,
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    right = asked.select("vec_id", "v", F.size("v").alias("size"), block,
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(
        _search(width, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
