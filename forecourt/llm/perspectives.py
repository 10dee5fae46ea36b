"""Render dialogues once per participant, with that participant as the assistant.

Every speaker's own turns become assistant turns to learn from; everyone else appears as a
named user whose words are context only. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns rendered in one row; a longer dialogue continues in the next part.
PART_TURNS = 256


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """``(conv_id, speaker, part, n_turns, segments, text)`` from ``turns (conv_id, turn, role, text)``.

    ``segments`` are stretches of ``text``, in order, each with ``train``: true for what the
    speaker wrote and the mark that ends it, false for headers and for other people's turns.
    Turns without a ``conv_id`` belong to no dialogue and are left out.
    ``system`` turns are instructions, not a participant, and stay system turns for everyone.
    Parts cover ``part_turns`` turn numbers each. So that every part can be used alone, the system turns of part 0
    are repeated at the start of the others; ``n_turns`` doesn't count them there.

    Repeated deliveries of a turn count once. Turns without a number come first, turns that share
    one are ordered by speaker and text. A turn without a role is from ``unknown``; a null text is
    empty. Conversations with only system turns have no participants and no rows. ``<|`` inside a
    text is written ``< |``, so that no text can end its own turn.
    """
    clean = turns.select(
        "conv_id", "turn", F.coalesce(F.col("role"), F.lit("unknown")).alias("who"),
        F.replace(F.coalesce(F.col("text"), F.lit("")), F.lit("<|"), F.lit("< |")).alias("said")).distinct()
    clean = clean.withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long"))
    parts = clean.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("turn", "who", "said"))).alias("said"))
    given = clean.where((F.col("who") == "system") & (F.col("part") == 0)).groupBy("conv_id") \
        .agg(F.array_sort(F.collect_list(F.struct("turn", "who", "said"))).alias("given"))
    parts = parts.join(given, "conv_id", "left").select("conv_id", "part", F.size("said").alias("n_turns"), F.when(
        (F.col("part") != 0) & F.col("given").isNotNull(), F.concat("given", "said")).otherwise(F.col("said")).alias("said"))
    people = clean.where(F.col("who") != "system").select("conv_id", F.col("who").alias("speaker")).distinct()

    def segments(t):
        own, system = t["who"] == F.col("speaker"), t["who"] == "system"
        name = F.translate(t["who"], "\n|<>", "    ")
        head = F.when(own, F.lit("<|im_start|>assistant\n")).when(system, F.lit("<|im_start|>system\n")) \
            .otherwise(F.concat(F.lit("<|im_start|>user name="), name, F.lit("\n")))
        body = F.concat(t["said"], F.lit("<|im_end|>"))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("train")), F.struct(body.alias("text"), own.alias("train")),
                       F.struct(F.lit("\n").alias("text"), F.lit(False).alias("train")))

    pieces = F.flatten(F.transform("said", segments))
    return parts.join(people, "conv_id") \
        .select("conv_id", "speaker", "part", "n_turns", pieces.alias("segments")) \
        .withColumn("text", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
