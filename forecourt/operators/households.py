"""Households: buyers linked by a shared e-mail address or phone number.

Buyers and their contact keys (normalised e-mail, exact phone) form a graph whose
connected components are the households. Each key links its buyers in a star to
the smallest of them, so a contact shared by a third of all buyers adds one link
per buyer, not one per pair. A buyer with no link is its own household.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import email_key
from ..session import stage
from .components import connected_components


def contact_links(buyers: DataFrame) -> DataFrame:
    """Distinct ``(buyer_id, key)`` pairs: one per normalised e-mail and one per phone."""
    b = buyers.select(F.col("id").alias("buyer_id"), "email", "phone").where(F.col("buyer_id").isNotNull())
    mail = b.select("buyer_id", F.concat(F.lit("e:"), email_key("email")).alias("key"))
    phone = b.select("buyer_id", F.concat(F.lit("p:"), F.col("phone")).alias("key"))
    return mail.unionByName(phone).where(F.col("key").isNotNull()).distinct()


def households(buyers: DataFrame) -> DataFrame:
    """``(buyer_id, household_id, household_size)``: one row per distinct buyer id.

    ``household_id`` is the smallest buyer id of the household.
    """
    contacts = stage(contact_links(buyers), "household-links")
    centres = contacts.groupBy("key").agg(F.min("buyer_id").alias("b"))
    stars = contacts.join(centres, "key").select(F.col("buyer_id").alias("a"), "b")
    found = connected_components(stars)
    ids = buyers.select(F.col("id").alias("buyer_id")).where(F.col("buyer_id").isNotNull()).distinct()
    labels = stage(ids.join(found.withColumnRenamed("id", "buyer_id"), "buyer_id", "left").select(
        "buyer_id", F.coalesce("label", "buyer_id").alias("household_id")), "household-labels")
    sizes = labels.groupBy("household_id").agg(F.count(F.lit(1)).alias("household_size"))
    return labels.join(sizes, "household_id").select("buyer_id", "household_id", "household_size")
