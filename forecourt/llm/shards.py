"""Deal documents into shards that are balanced in bytes, tokens and rows at once.

Copies of one text form a group and stay together. Large groups are placed one by one, the
many small ones in parcels picked by the hash of their text, so what is placed is bounded by
the number of shards whatever the corpus holds. Placement is vector bin packing: largest
first, each parcel to the shard whose remaining room points most in the parcel's own
direction (the largest dot product). A group larger than a whole shard is split into quarters of one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage

PARCELS_PER_SHARD = 256
SLOT_SLICES = 64


def _place(parcels: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each parcel, given as (bytes, tokens, rows)."""
    size = parcels / np.maximum(parcels.sum(axis=0), 1)
    room = np.full((shards, 3), 1 / shards)
    shard = np.zeros(len(size), dtype=np.int64)
    for i in np.argsort(-size.max(axis=1), kind="stable"):
        fits = (room >= size[i]).all(axis=1)
        # Where nothing fits any more, the shard with most room in its tightest measure overflows least.
        score = np.where(fits, room @ size[i], -np.inf) if fits.any() else (room - size[i]).min(axis=1)
        shard[i] = np.argmax(score)
        room[shard[i]] -= size[i]
    return shard


def balance_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs (doc_id, text)``.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty. ``slot`` numbers the
    rows of a shard from 0 without gaps. Shard sizes differ by about one parcel, a 256th of a shard.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("copy"),
        (F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1).cast("long").alias("tokens")), "shard-rows")
    groups = rows.groupBy("copy").agg(F.sum("size").alias("b"), F.sum("tokens").alias("t"), F.count("*").alias("r"))
    whole = rows.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    part = F.greatest(*[F.col(c) / F.lit(max(n or 1, 1)) for c, n in zip("btr", whole)])
    # At most three groups' worth of parcels can each hold this share of some measure.
    large = groups.where(part > 1 / (shards * PARCELS_PER_SHARD)) \
        .select("copy", F.ceil(part * F.lit(4 * shards)).cast("int").alias("pieces"))
    pieces = F.when(F.col("pieces") > 4, F.pmod(F.xxhash64("doc_id"), F.col("pieces"))).otherwise(F.lit(0))
    light = F.pmod(F.xxhash64("copy"), F.lit(shards * PARCELS_PER_SHARD))
    dealt = rows.join(F.broadcast(large), "copy", "left").select(
        "doc_id", "size", "text_crc32", "tokens",
        F.when(F.col("pieces").isNull(), F.struct(F.lit(0).cast("long").alias("copy"), light.alias("part")))
        .otherwise(F.struct("copy", pieces.cast("long").alias("part"))).alias("parcel"))
    parcels = dealt.groupBy("parcel").agg(F.sum("size").alias("b"), F.sum("tokens").alias("t"),
                                          F.count("*").alias("r")).orderBy("parcel").collect()
    shard = _place(np.array([[p.b, p.t, p.r] for p in parcels], dtype=np.float64).reshape(-1, 3), shards)
    placed = spark.createDataFrame([(p.parcel.copy, p.parcel.part, int(s)) for p, s in zip(parcels, shard)],
                                   "copy long, part long, shard int") \
        .select(F.struct("copy", "part").alias("parcel"), "shard")
    dealt = dealt.join(F.broadcast(placed), "parcel").withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_SLICES)))
    # Slots: rows are numbered within slices of a shard, and each slice begins where the one before ends.
    counts = dealt.groupBy("shard", "slice").count()
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("shard", "slice").orderBy("doc_id")
    return dealt.withColumn("place", F.row_number().over(inside) - 1).join(F.broadcast(begins), ["shard", "slice"]) \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("place")).cast("long").alias("slot"))
