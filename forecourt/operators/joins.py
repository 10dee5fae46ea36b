"""Broadcasting behind a size check.

``dealers`` and ``services`` are reference tables that stay small (a few
thousand dealers, a fixed list of services), so joins against them should
not shuffle the large side. The bound is still checked before broadcasting:
a count that stops after ``max_rows + 1`` rows. Beyond the bound the join is
left to the planner, and adaptive execution picks a broadcast or a
sort-merge join from the sizes it sees at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
