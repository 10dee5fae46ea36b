"""Media files and the albums that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import MEDIA
from ..session import stage


def reassign_media(media: DataFrame, album_media: DataFrame, photo_albums: DataFrame, cars: DataFrame,
                   now) -> tuple[DataFrame, DataFrame]:
    """Move files to the car whose album holds them: ``(every media row, refused moves with reasons)``.

    An album entry claims its file for its car if the album belongs to that car and the car exists.
    A move is refused with ``several_cars`` if two or more other cars claim
    the file, and with ``fk_album_media_media`` if any album entry still refers to the file
    under its present car. Moved files get ``updated_at = now``; all else stays.
    """
    albums = photo_albums.select(F.col("id").alias("album_id"), "car_id", F.lit(True).alias("_album")).distinct()
    known = cars.select(F.col("id").alias("car_id"), F.lit(True).alias("_car")).distinct()
    entries = album_media.select("album_id", "car_id", "media_id").distinct() \
        .join(albums, ["album_id", "car_id"], "left").join(known, "car_id", "left")
    own = media.select(F.col("id").alias("media_id"), F.col("car_id").alias("_own"))
    elsewhere = F.when(F.col("_album") & F.col("_car") & (F.col("car_id") != F.col("_own")), F.col("car_id"))
    asked = entries.join(own, "media_id").groupBy("media_id", "_own").agg(
        F.min(elsewhere).alias("new_car_id"), F.max(elsewhere).alias("_other"),
        F.max(F.col("car_id") == F.col("_own")).alias("_held")).where(F.col("new_car_id").isNotNull())
    reason = F.when(F.col("new_car_id") != F.col("_other"), F.lit("several_cars")) \
        .when(F.col("_held"), F.lit("fk_album_media_media"))
    asked = stage(asked.select("media_id", F.col("_own").alias("car_id"), "new_car_id", reason.alias("reason")), "media-moves")
    moves = asked.where(F.col("reason").isNull()).select(F.col("media_id").alias("id"), "new_car_id")
    moved = media.join(moves, "id", "left") \
        .withColumn("updated_at", F.when(F.col("new_car_id").isNotNull(), F.lit(now).cast("timestamp")).otherwise(F.col("updated_at"))) \
        .withColumn("car_id", F.coalesce("new_car_id", "car_id"))
    return moved.select(*MEDIA.columns), asked.where(F.col("reason").isNotNull()).select("media_id", "car_id", "reason")
