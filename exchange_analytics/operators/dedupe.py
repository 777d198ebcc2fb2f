"""Keeping one row per key.

A key's winning row is the greatest tuple of the ordering columns, NULL lowest,
with the remaining columns as tie-breakers so the choice never depends on row
order. The reduction is a plain ``groupBy`` on the key, so partial aggregation
runs before the shuffle and a hot key costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WINNER = "_winner"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: the row with the greatest ``order`` tuple.

    NULLs order lowest. Columns not named in ``keys`` or ``order`` break the
    remaining ties in their table order; fully equal rows collapse into one.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in order + rest])
    picked = df.groupBy(*keys).agg(F.max(ranked).alias(_WINNER))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"{_WINNER}.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def current_transactions(df: DataFrame) -> DataFrame:
    """Each transaction id once, by its current row.

    The current row has the greatest ``event_timestamp``, then the greatest
    ``tx_status``, ``currency``, ``amount`` and ``user_id``.
    """
    return latest_per_key(df, ["id"], ["event_timestamp", "tx_status", "currency", "amount", "user_id"])
