"""Ordered statistics within groups, without putting a whole group in one task.

``Window.partitionBy(group)`` sends every row of a group to one task, so a
model that holds a third of all cars becomes a third of the job on one core.
``ordered_scan`` computes the same per-row quantities with two balanced
shuffles:

1. Range-partition all rows by ``(group, value, tiebreak...)``. A hot group is
   split into many contiguous slices of its order.
2. Within each ``(slice, group)`` compute local positions, running sums, the
   previous value, local ranks and tie counts with ordinary windows.
3. Summarise every ``(slice, group)`` into one row (count, sum, first and last
   value, tie runs at both ends). That table has at most
   ``slices + groups`` rows, and windows over it give each slice its offsets.
4. Join the offsets back on ``(slice, group)``.

The slices of step 1 are written once to the shared work folder and read by
steps 2 and 3, so both agree on where each slice begins.

Columns added (``value`` must not be NULL):

* ``_pos``   1-based position in ascending ``(value, tiebreak...)`` order
* ``_cum``   sum of ``value`` from the group's first row through this one
* ``_prev``  ``value`` of the preceding row, NULL on the first
* ``_lower`` rows of the group with a smaller ``value`` (rank minus one)
* ``_ties``  rows of the group with an equal ``value``
* ``_n``, ``_total``  rows and value sum of the whole group
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage


def _slices(df: DataFrame, group: str, order: list[str], partitions: int | None) -> DataFrame:
    """``df`` dealt into slices ``_pid`` of its order within groups ``_g``, written once and read back."""
    # The group travels as a one-field struct: never NULL itself, and equal
    # for equal values (NULL included), so plain equi-joins match NULL groups
    # and keep the partitioning of the windows.
    # A content hash makes the order total among rows that differ anywhere;
    # identical rows may take either position, which nobody can observe.
    d = df.withColumn("_g", F.struct(F.col(group).alias("g"))) \
        .withColumn("_u", F.xxhash64(*[F.col(c) for c in df.columns]))
    keys = ["_g", *order, "_u"]
    d = d.repartitionByRange(partitions, *keys) if partitions else d.repartitionByRange(*keys)
    # Range bounds are sampled anew by every plan that contains the exchange, so the
    # slices are written once: all later steps must see the same ones.
    return stage(d.withColumn("_pid", F.spark_partition_id()), "ordered-slices")


def ordered_scan(df: DataFrame, group: str, value: str, tiebreak: list[str],
                 partitions: int | None = None) -> DataFrame:
    """Add ordered statistics of ``value`` within ``group`` (see module docs)."""
    cols = df.columns
    order = [value, *tiebreak, "_u"]
    d = _slices(df, group, [value, *tiebreak], partitions)

    # Slice summaries from counts per (slice, group, value): aggregates only.
    per_value = d.groupBy("_pid", "_g", value).agg(F.count(F.lit(1)).alias("k"))
    s = per_value.groupBy("_pid", "_g").agg(
        F.sum("k").alias("cnt"),
        F.sum(F.col(value) * F.col("k")).alias("sm"),
        F.min(value).alias("first_v"),
        F.max(value).alias("last_v"),
        F.min_by("k", value).alias("head_run"),
        F.max_by("k", value).alias("tail_run"),
    )
    by_slice = Window.partitionBy("_g").orderBy("_pid")
    before = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_g")
    tail_chain = Window.partitionBy("_g", "last_v").orderBy("_pid")
    head_chain = Window.partitionBy("_g", "first_v").orderBy("_pid")
    s = s.select(
        "_pid", "_g", "first_v", "last_v", "head_run", "tail_run",
        F.coalesce(F.sum("cnt").over(before), F.lit(0)).alias("cnt_before"),
        F.coalesce(F.sum("sm").over(before), F.lit(0)).alias("sum_before"),
        F.lag("last_v").over(by_slice).alias("prev_last"),
        F.sum("cnt").over(whole).alias("_n"),
        F.sum("sm").over(whole).alias("_total"),
        F.coalesce(F.sum("tail_run").over(tail_chain.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("tail_before"),
        F.sum("head_run").over(head_chain.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("head_through"),
    )
    # Tie runs that cross slice borders: totals per (group, boundary value).
    tails = s.groupBy("_g", F.col("last_v").alias("first_v")).agg(F.sum("tail_run").alias("tail_total"))
    heads = s.groupBy("_g", F.col("first_v").alias("last_v")).agg(F.sum("head_run").alias("head_total"))
    s = s.join(tails, ["_g", "first_v"], "left").join(heads, ["_g", "last_v"], "left")
    all_same = F.col("first_v") == F.col("last_v")
    s = s.select(
        "_pid", "_g", "first_v", "last_v", "cnt_before", "sum_before", "prev_last",
        F.col("_n").cast("long").alias("_n"), "_total",
        F.when(all_same, F.col("tail_before")).otherwise(F.coalesce("tail_total", F.lit(0))).alias("carry_in"),
        F.when(all_same, F.col("head_total") - F.col("head_through"))
        .otherwise(F.coalesce("head_total", F.lit(0))).alias("carry_out"),
    )

    local = Window.partitionBy("_pid", "_g").orderBy(*order)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_value = Window.partitionBy("_pid", "_g").orderBy(value)
    same_value = Window.partitionBy("_pid", "_g", value)
    d = d.select(
        *cols, "_pid", "_g",
        F.row_number().over(local).alias("_lpos"),
        F.sum(value).over(running).alias("_lcum"),
        F.lag(value).over(local).alias("_lprev"),
        F.rank().over(by_value).alias("_lrank"),
        F.count(F.lit(1)).over(same_value).alias("_lties"),
    )

    j = d.join(s, ["_pid", "_g"], "inner")
    v = F.col(value)
    at_first = v == F.col("first_v")
    at_last = v == F.col("last_v")
    return j.select(
        *cols,
        (F.col("_lpos") + F.col("cnt_before")).alias("_pos"),
        (F.col("_lcum") + F.col("sum_before")).alias("_cum"),
        F.when(F.col("_lpos") == 1, F.col("prev_last")).otherwise(F.col("_lprev")).alias("_prev"),
        (F.col("_lrank") - 1 + F.col("cnt_before")
         - F.when(at_first, F.col("carry_in")).otherwise(F.lit(0))).alias("_lower"),
        (F.col("_lties") + F.when(at_first, F.col("carry_in")).otherwise(F.lit(0))
         + F.when(at_last, F.col("carry_out")).otherwise(F.lit(0))).alias("_ties"),
        "_n", "_total",
    )


def last_before(df: DataFrame, group: str, order: list[str], value: str, out: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` strictly before each row, in ``order`` within ``group``.

    Same plan shape as ``ordered_scan``: a range exchange splits a large group
    into slices, a window finds the last value inside each slice, and a table
    with one row per (slice, group) carries the last value of earlier slices
    forward. Rows tied on every ``order`` column and on their content may see
    each other in either order.
    """
    cols = df.columns
    d = _slices(df, group, order, partitions)
    at = F.struct(*[F.col(c) for c in order], F.col("_u"))
    s = d.groupBy("_pid", "_g").agg(F.max_by(value, F.when(F.col(value).isNotNull(), at)).alias("_slice_last"))
    earlier = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    s = s.select("_pid", "_g", F.last("_slice_last", ignorenulls=True).over(earlier).alias("_carried"))
    local = Window.partitionBy("_pid", "_g").orderBy(*order, "_u").rowsBetween(Window.unboundedPreceding, -1)
    d = d.select(*cols, "_pid", "_g", F.last(value, ignorenulls=True).over(local).alias("_local"))
    j = d.join(s, ["_pid", "_g"], "inner")
    return j.select(*cols, F.coalesce("_local", "_carried").alias(out))


def carry_forward(df: DataFrame, group: str, order: list[str], values: list[str], step: str, ahead: str,
                  partitions: int | None = None) -> DataFrame:
    """Each row with the state that its group has reached by then, in ``order``.

    Every column in ``values`` gets its last non-NULL value up to and including the row. ``_steps``
    counts the rows so far whose ``step`` is true, and ``_ahead`` is ``ahead`` of the next row, NULL
    on a group's last one. A large group is split into slices as in ``last_before``.
    """
    cols = df.columns
    d = _slices(df, group, order, partitions)
    at = F.struct(*[F.col(c) for c in order], F.col("_u"))
    s = d.groupBy("_pid", "_g").agg(
        F.count_if(step).alias("_slice_steps"), F.min_by(ahead, at).alias("_slice_first"),
        *[F.max_by(v, F.when(F.col(v).isNotNull(), at)).alias(f"_slice_{v}") for v in values])
    by_slice = Window.partitionBy("_g").orderBy("_pid")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    s = s.select("_pid", "_g", F.coalesce(F.sum("_slice_steps").over(earlier), F.lit(0)).alias("_steps_before"),
                 F.lead("_slice_first").over(by_slice).alias("_after"),
                 *[F.last(f"_slice_{v}", ignorenulls=True).over(earlier).alias(f"_carried_{v}") for v in values])
    local = Window.partitionBy("_pid", "_g").orderBy(*order, "_u")
    so_far = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.select(*[c for c in cols if c not in values], "_pid", "_g", F.count_if(step).over(so_far).alias("_local_steps"),
                 F.lead(ahead).over(local).alias("_local_ahead"),
                 *[F.last(v, ignorenulls=True).over(so_far).alias(v) for v in values])
    return d.join(s, ["_pid", "_g"]).select(
        *[F.coalesce(c, f"_carried_{c}").alias(c) if c in values else F.col(c) for c in cols],
        (F.col("_local_steps") + F.col("_steps_before")).alias("_steps"),
        F.coalesce("_local_ahead", "_after").alias("_ahead"))
