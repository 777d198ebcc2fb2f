"""Spread alerts as a stream of changes: raised, and withdrawn by a rewrite.

Consumers follow the changes instead of comparing whole alert lists. The writes
of each book and hour are kept as keyed state, so a batch touches only the hours
that it brings writes for, and a write counts in its place however late it comes.
Where a late write alters a change already told, the change is told again and the
newer telling replaces the older one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from exchange_analytics import schemas
from exchange_analytics.plans import defaults
from exchange_analytics.plans.storage import data_files

CHANGES = "book string, orderbook_timestamp timestamp, threshold double, changed_at timestamp, change string, spread double"

_VALUES = ["second", "staged", "bid", "ask", "spread"]
# A write with what was last told of it: the alert levels before and after it, 0 and 0 if nothing.
_WRITE = np.dtype([(name, "<i8") for name in _VALUES[:2]] + [(name, "<f8") for name in _VALUES[2:]] + [("before", "i1"), ("after", "i1")])
_TOLD = "book string, second long, staged long, before int, after int, spread double"
_HOUR = 3_600_000_000


def merge_writes(known: np.ndarray, new: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All writes, one per second and staging time, and those of which something new is to be told.

    Of writes staged at the same time the one with the greatest bid, then ask,
    then spread counts. A write's level is the number of thresholds below its
    spread; a change is a level other than that of the write before.
    """
    writes = np.concatenate([known, new])
    fresh = np.arange(len(writes)) >= len(known)
    order = np.lexsort((~fresh, writes["spread"], writes["ask"], writes["bid"], writes["staged"], writes["second"]))
    writes, fresh = writes[order], fresh[order]
    second, staged = writes["second"], writes["staged"]
    last = np.append((second[1:] != second[:-1]) | (staged[1:] != staged[:-1]), True)
    first = np.flatnonzero(np.append(True, last[:-1]))
    # What was told of a write holds until its successor of the same time is told.
    told = [np.maximum.reduceat(writes[side], first) for side in ("before", "after")]
    writes, fresh = writes[last], fresh[last]
    after = np.searchsorted(thresholds, writes["spread"], side="left")
    before = np.where(np.append(False, writes["second"][1:] == writes["second"][:-1]), np.append(0, after[:-1]), 0)
    changed = before != after
    before, after = np.where(changed, before, 0), np.where(changed, after, 0)
    tell = (before != told[0]) | (after != told[1]) | (fresh & changed)
    writes["before"], writes["after"] = before, after
    return writes, writes[tell]


def _follow(thresholds: np.ndarray):
    def follow(key: tuple, parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(parts))
        new = np.zeros(len(rows), _WRITE)
        for name in _VALUES:
            new[name] = rows[name].to_numpy()
        known = np.frombuffer(state.get[0], _WRITE) if state.exists else new[:0]
        writes, tell = merge_writes(known, new, thresholds)
        state.update((writes.tobytes(),))
        yield pd.DataFrame({"book": key[0], **{name: tell[name] for name in ("second", "staged", "before", "after", "spread")}})

    return follow


def start_alert_changes(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    thresholds: Sequence[float] = defaults.ALERT_THRESHOLDS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    landing_format: str = "parquet",
) -> StreamingQuery:
    """Follow the alerts of all staged writes in ``landing_dir``.

    Every batch writes what it tells to ``<out_dir>/batch_id=<n>``; a batch that
    is replayed after a stop replaces its own folder. Writes without a book, a
    second, a staging time or a price are left out. A checkpoint belongs to one
    list of thresholds.
    """
    reader = spark.readStream.schema(schemas.STAGED_SPREADS).format(landing_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    second, staged = F.unix_micros("orderbook_timestamp").alias("second"), F.unix_micros("staged_at").alias("staged")
    writes = reader.load(landing_dir).select("book", second, staged, "bid", "ask", "spread").dropna()
    told = writes.withColumn("hour", F.floor(F.col("second") / _HOUR)).groupBy("book", "hour").applyInPandasWithState(
        _follow(np.sort(np.array(thresholds, float))), _TOLD, "writes binary", "append", GroupStateTimeout.NoTimeout
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = told.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_alert_changes(spark: SparkSession, out_dir: str, thresholds: Sequence[float] = defaults.ALERT_THRESHOLDS) -> DataFrame:
    """One row per change told so far: the alert, when and how it changed, and the spread that changed it."""
    if not data_files(spark, out_dir, first_only=True):
        return spark.createDataFrame([], CHANGES)
    told = spark.read.schema(f"{_TOLD}, batch_id long").parquet(out_dir)
    newest = told.groupBy("book", "second", "staged").agg(F.max_by(F.struct("before", "after", "spread"), "batch_id").alias("told"))
    levels = F.array(*[F.lit(float(t)) for t in sorted(thresholds)])
    before, after = F.col("told.before"), F.col("told.after")
    return newest.where(before != after).select(
        "book",
        F.timestamp_micros("second").alias("orderbook_timestamp"),
        F.explode(F.slice(levels, F.least(before, after) + 1, F.abs(after - before))).alias("threshold"),
        F.timestamp_micros("staged").alias("changed_at"),
        F.when(after > before, "raised").otherwise("withdrawn").alias("change"),
        F.col("told.spread").alias("spread"),
    )


def standing_alerts(changes: DataFrame) -> DataFrame:
    """Alerts whose last change is that they were raised."""
    last = changes.groupBy("book", "orderbook_timestamp", "threshold").agg(F.max_by(F.struct("change", "spread"), "changed_at").alias("last"))
    return last.where("last.change = 'raised'").select("book", "orderbook_timestamp", "threshold")


# DuckDB statement of all changes once every staged write has been read.
ALERT_CHANGES_SQL = """
WITH writes AS (
    SELECT book, orderbook_timestamp, staged_at, spread FROM staged_spreads
    QUALIFY ROW_NUMBER() OVER (PARTITION BY book, orderbook_timestamp, staged_at ORDER BY bid DESC, ask DESC, spread DESC) = 1
), levels AS (
    SELECT *, spread > threshold AS stands,
           LAG(spread > threshold, 1, FALSE) OVER (PARTITION BY book, orderbook_timestamp, threshold ORDER BY staged_at) AS stood
    FROM writes, (SELECT UNNEST([0.1, 0.5, 1.0])::DOUBLE AS threshold)
)
SELECT book, orderbook_timestamp, threshold, staged_at AS changed_at,
       CASE WHEN stands THEN 'raised' ELSE 'withdrawn' END AS change, spread
FROM levels WHERE stands <> stood
"""
