"""Connected components of a graph given as a table of links.

Every node starts with its own id as label. A round offers each node, and the
node that its label names, the smallest label across its links, then replaces
every label by the label of the node it names. Labels only fall, and the second
step doubles the distance they travel, so a chain of a thousand nodes settles in
about a dozen rounds. Both steps are grouped minimums that combine map-side, so a
node with a third of all links is spread over many tasks. Each round's labels are
written to the shared work folder, which cuts lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, label)`` for every node of ``links (a, b)``; ``label`` is the smallest id of its component.

    Links count in both directions; repeated links and links of a node with itself
    are harmless, links with a NULL end are left out. Runs until no label changes.
    """
    links = links.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = stage(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                 "component-links")
    labels = stage(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("label")),
                   "component-labels")
    while True:
        own = labels.select(F.col("id").alias("a"), F.col("label").alias("a_label"))
        other = labels.select(F.col("id").alias("b"), F.col("label").alias("b_label"))
        crossing = both.join(own, "a").join(other, "b").where(F.col("b_label") < F.col("a_label"))
        offers = crossing.select(F.explode(F.array("a", "a_label")).alias("id"), "b_label") \
            .groupBy("id").agg(F.min("b_label").alias("offer"))
        hooked = stage(labels.join(offers, "id", "left").select(
            "id", F.least("label", "offer").alias("label"), F.col("label").alias("was")), "component-labels")
        named = hooked.select(F.col("id").alias("label"), F.col("label").alias("next"))
        labels = stage(hooked.join(named, "label").select("id", F.col("next").alias("label"), "was"),
                       "component-labels")
        moved = labels.where(F.col("label") < F.col("was")).limit(1).count()
        labels = labels.select("id", "label")
        if not moved:
            return labels
