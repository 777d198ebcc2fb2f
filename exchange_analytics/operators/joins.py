"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup side may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``row_limit`` rows.

    The check reads at most ``row_limit + 1`` rows. A larger side is returned
    unmarked, so the planner (and adaptive execution at run time) picks a
    shuffle join instead.
    """
    n = df.limit(row_limit + 1).count()
    return F.broadcast(df) if n <= row_limit else df
