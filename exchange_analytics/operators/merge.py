"""Upserts: the merge rules of the warehouse refresh.

These are pure DataFrame functions; writing the result back (only the touched
partitions, through a staging folder) is done by the warehouse jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OLD = "_old_"


def prefer_new(new: Column, old: Column) -> Column:
    """First non-NULL of the incoming and the stored value."""
    return F.coalesce(new, old)


def _stored(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c) if c in keys else F.col(c).alias(_OLD + c) for c in df.columns])


def upsert_coalesce(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    stamp_col: str | None = "created_at",
    stamp: Column | None = None,
) -> DataFrame:
    """Rows of ``source`` merged onto ``target`` by key.

    ``source`` holds one row per key. Returns one row per source key: where
    the target holds the key, each column takes the source value unless it is
    NULL, else the stored one; ``stamp_col`` becomes ``stamp`` on every
    returned row. Target rows whose key is not in ``source`` are not returned;
    see :func:`upsert` for the whole table.
    """
    keys = list(keys)
    joined = source.join(_stored(target, keys), keys, "left")
    cols = []
    for c in source.columns:
        if c in keys:
            cols.append(F.col(c))
        elif stamp_col is not None and c == stamp_col and stamp is not None:
            cols.append(stamp.alias(c))
        else:
            cols.append(prefer_new(F.col(c), F.col(_OLD + c)).alias(c))
    return joined.select(*cols)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    stamp_col: str | None = "created_at",
    stamp: Column | None = None,
) -> DataFrame:
    """The whole table after the upsert: untouched target rows plus merged rows.

    Nothing is deleted, and applying the same source twice changes nothing.
    """
    keys = list(keys)
    untouched = target.join(source.select(*keys).distinct(), keys, "left_anti")
    merged = upsert_coalesce(target, source, keys, stamp_col, stamp)
    return untouched.unionByName(merged)


def upsert_latest(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stamp_col: str | None = "created_at",
    stamp: Column | None = None,
) -> DataFrame:
    """:func:`upsert` onto a target that may repeat keys, moving each table only once.

    Where the target repeats a key of ``source``, the row with the greatest
    ``order`` tuple is merged and the others go; NULLs order lowest, and the
    remaining columns break ties. Repeated keys that are not in ``source`` stay.
    """
    keys = list(keys)
    rest = [c for c in target.columns if c not in keys and c not in order]
    latest_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in [*order, *rest]])
    ranked = _stored(target.withColumn("_rank", F.row_number().over(latest_first)), keys)
    joined = ranked.join(source.withColumn("_in_source", F.lit(True)), keys, "full")
    joined = joined.where(F.col("_in_source").isNull() | F.coalesce(F.col(_OLD + "_rank") == 1, F.lit(True)))
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif stamp_col is not None and c == stamp_col and stamp is not None:
            cols.append(F.when(F.col("_in_source"), stamp).otherwise(F.col(_OLD + c)).alias(c))
        else:
            cols.append(prefer_new(F.col(c), F.col(_OLD + c)).alias(c))
    return joined.select(*cols)


def upsert_extrema(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    earliest: Sequence[str],
    latest: Sequence[str],
    stamp_col: str | None = "created_at",
    stamp: Column | None = None,
) -> DataFrame:
    """Whole-table upsert that widens first/last times.

    For a key in both inputs, each ``earliest`` column takes the earlier value
    and each ``latest`` column the later one, a NULL yielding to a value
    (``least``/``greatest`` skip NULLs); other columns follow
    :func:`upsert_coalesce`. Keys only in one input are kept as they are.
    """
    keys = list(keys)
    joined = _stored(target, keys).join(source.withColumn("_in_source", F.lit(True)), keys, "full")
    in_source = F.coalesce(F.col("_in_source"), F.lit(False))
    cols = []
    for c in source.columns:
        if c in keys:
            cols.append(F.col(c))
            continue
        new, old = F.col(c), F.col(_OLD + c)
        if c in earliest:
            value = F.least(new, old)
        elif c in latest:
            value = F.greatest(new, old)
        elif stamp_col is not None and c == stamp_col and stamp is not None:
            value = F.when(in_source, stamp).otherwise(old)
        else:
            value = F.when(in_source, prefer_new(new, old)).otherwise(old)
        cols.append(value.alias(c))
    return joined.select(*cols)
