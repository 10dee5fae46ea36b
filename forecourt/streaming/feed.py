"""Streaming jobs over the profile change feed.

The feed is read as a stream in stored order. Second deliveries are dropped
by Spark's streaming deduplication on ``feed_id`` (state in the checkpoint,
kept without a watermark because copies may come much later). Each
micro-batch is then handled by ``foreachBatch`` with writes keyed by the
micro-batch id, so a restart repeats nothing.

``stream_profile_feed`` keeps the profiles table current. A change that
arrives after a later-dated change of the same car must still take its place
in change order, so each micro-batch re-derives the cars of the hash buckets
it touches from the stored profiles and every valid change logged for those
buckets, using the same merge as the batch job. Buckets it does not touch
are neither read nor rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import feed as feed_ops
from ..schema import PROFILE_FEED, PROFILES, TableSpec
from ..sources.batches import append_batch, read_batches
from ..sources.bucketed import (BUCKETS, bucket_of, compact, is_committed, parts_per_bucket, read_current,
                                read_history, read_version, write_version)
from ..sources.tables import read_table, table_path
from .sales import _batch_name, _run, read_stream

KNOWN_CARS = TableSpec("known_cars", T.StructType([T.StructField("car_id", T.LongType())]), key=("car_id",))

REJECTS = TableSpec("feed_rejects", T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("car_id", T.LongType()),
    T.StructField("reason", T.StringType())]), key=("feed_id",))


def _classified(batch: DataFrame) -> DataFrame:
    conformed = feed_ops.conform_feed(batch.withColumn("as_received", F.struct(*batch.columns)), "as_received")
    return conformed.select("as_received.*", feed_ops.reject_reason(conformed).alias("reason"))


def stream_feed_quarantine(spark: SparkSession, source: str, quarantine: str, passed: str, checkpoint: str,
                           max_files: int | None = None) -> DataFrame:
    """Route invalid feed rows to ``quarantine`` with a reason and valid ones on to ``passed``.

    Returns the quarantine table's content.
    """
    rows = read_stream(spark, source, PROFILE_FEED, max_files).dropDuplicates(["feed_id"])

    def write(df: DataFrame, batch_id: int) -> None:
        c = _classified(df).persist()
        name = _batch_name(batch_id)
        append_batch(c.where(F.col("reason").isNotNull()), quarantine, name, REJECTS)
        append_batch(c.where(F.col("reason").isNull()), passed, name, PROFILE_FEED)
        c.unpersist()

    _run(rows.writeStream.foreachBatch(write), checkpoint)
    return read_batches(spark, quarantine, REJECTS)


def stream_profile_feed(spark: SparkSession, root: str, source: str, work: str, checkpoint: str, now,
                        max_files: int | None = None, compact_after: int = 16) -> DataFrame:
    """Keep the profiles of snapshot ``root`` current from a feed stream; returns the profiles.

    ``work`` holds the quarantine, the change log and the profiles, the last
    two in hash buckets of ``car_id``. A micro-batch touches only the buckets
    of its cars: it appends its valid changes to those buckets of the log and
    rewrites those buckets of the profiles from the stored profiles and the
    bucket's whole change history, so a late change takes its place in change
    order. Other buckets are neither read nor written. A bucket whose log
    has grown to more than ``compact_after`` parts is compacted into one.
    """
    stored = read_table(spark, table_path(root, "profiles"), PROFILES)
    cars = read_table(spark, table_path(root, "cars"), "cars").select(F.col("id").alias("car_id")).distinct()
    quarantine, log, versions, known = (f"{work.rstrip('/')}/{n}"
                                        for n in ("quarantine", "changes", "profiles", "cars"))
    # Version 0 holds the current stored profiles; every rebuild starts from it.
    # The known car ids are bucketed the same way, so a micro-batch reads only its buckets.
    start = _batch_name(0)
    everything = list(range(BUCKETS))
    write_version(feed_ops.latest_profiles(stored), versions, start, everything, "car_id", PROFILES)
    write_version(cars, known, start, everything, "car_id", KNOWN_CARS)
    rows = read_stream(spark, source, PROFILE_FEED, max_files).dropDuplicates(["feed_id"])

    def write(df: DataFrame, batch_id: int) -> None:
        name = _batch_name(batch_id + 1)
        c = _classified(df).persist()
        append_batch(c.where(F.col("reason").isNotNull()), quarantine, name, REJECTS)
        # At most BUCKETS distinct values reach the driver.
        touched = [r[0] for r in c.where(F.col("car_id").isNotNull())
                   .select(bucket_of("car_id").alias("b")).distinct().collect()]
        write_version(c.where(F.col("reason").isNull()), log, name, touched, "car_id", PROFILE_FEED)
        c.unpersist()
        crowded = [b for b, n in parts_per_bucket(spark, log, touched).items() if n > compact_after]
        compact(spark, log, f"{name}c", crowded, "car_id", PROFILE_FEED)
        if not touched or is_committed(spark, versions, name):
            return
        history = read_history(spark, log, PROFILE_FEED, touched)
        initial = read_version(spark, versions, start, PROFILES, touched)
        ids = read_version(spark, known, start, KNOWN_CARS, touched).select(F.col("car_id").alias("id"))
        merged, _ = feed_ops.merge_feed(initial, history, ids, now)
        write_version(merged, versions, name, touched, "car_id", PROFILES)

    _run(rows.writeStream.foreachBatch(write), checkpoint)
    return read_current(spark, versions, PROFILES)
