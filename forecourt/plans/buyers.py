"""Buyer jobs: households of buyers who share contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.households import households
from ..sources.tables import read_table, table_path


def run_buyer_households(spark: SparkSession, root: str) -> DataFrame:
    return households(read_table(spark, table_path(root, "buyers"), "buyers"))


# The transitive closure of the links, computed recursively (fine for test-sized data).
HOUSEHOLDS_CTE = """b AS (
  SELECT DISTINCT id,
         CASE WHEN length(trim(email, ' ')) > 0 THEN translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
              'abcdefghijklmnopqrstuvwxyz') END AS mail, phone
  FROM buyers),
e AS (SELECT DISTINCT a.id AS x, c.id AS y FROM b a JOIN b c ON a.mail = c.mail OR a.phone = c.phone
      UNION SELECT id, id FROM b),
r(x, y) AS (SELECT x, y FROM e UNION SELECT r.x, e.y FROM r JOIN e ON r.y = e.x),
h AS (SELECT x AS buyer_id, min(y) AS household_id, count(DISTINCT y) AS household_size FROM r GROUP BY x)"""

BUYER_HOUSEHOLDS_SQL = f"WITH RECURSIVE {HOUSEHOLDS_CTE} SELECT * FROM h"
