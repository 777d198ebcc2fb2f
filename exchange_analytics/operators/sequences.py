"""Time-ordered operators whose window partitions stay bounded.

A window partitioned by a book or a user alone would send all of a hot key's
rows to one task. These operators cut time into chunks, do the ordered work
inside ``(key, chunk)`` partitions, and stitch chunk boundaries on summary
rows, whose number per key is bounded by the calendar rather than the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exchange_analytics.functions.times import MICROS_PER_SECOND

_MICROS = "_micros"
_CHUNK = "_chunk"


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts))


def _floor_div(x: Column, step: int) -> Column:
    s = F.lit(step).cast("long")
    return ((x - F.pmod(x, s)) / s).cast("long")


def chain_segments(
    segments: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap_micros: int,
    chain_col: str = "chain_start",
) -> DataFrame:
    """Label each segment with the start of the chain it belongs to.

    Segments of one key are taken in start order; a segment continues the
    previous one's chain when ``start - previous end <= max_gap_micros``. The
    window runs per key over segment rows, so callers pass summaries
    (buckets, runs), never raw events.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(start))
    prev_end = F.lag(F.unix_micros(F.col(end))).over(w)
    breaks = F.when(
        prev_end.isNull() | ((F.unix_micros(F.col(start)) - prev_end) > F.lit(max_gap_micros)), F.lit(1)
    ).otherwise(F.lit(0))
    labelled = segments.withColumn("_new_chain", breaks).withColumn(
        "_chain_no", F.sum("_new_chain").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    chain_w = Window.partitionBy(*keys, "_chain_no")
    return labelled.withColumn(chain_col, F.min(start).over(chain_w)).drop("_new_chain", "_chain_no")


def gap_sessions(
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_seconds: int,
) -> DataFrame:
    """Sessions of events separated by more than ``gap_seconds``.

    Returns ``keys, session_start, session_end, n_events``. Events are first
    summarised into buckets ``gap_seconds`` wide: two events in one bucket are
    less than a gap apart, so a bucket never splits. Only the bucket summaries
    are ordered per key.
    """
    keys = list(keys)
    gap = gap_seconds * MICROS_PER_SECOND
    buckets = (
        events.where(F.col(ts).isNotNull())
        .groupBy(*keys, _floor_div(_micros(ts), gap).alias("_bucket"))
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    chained = chain_segments(buckets, keys, "_first", "_last", gap, "session_start")
    return chained.groupBy(*keys, "session_start").agg(
        F.max("_last").alias("session_end"), F.sum("_n").alias("n_events")
    )


def consecutive_runs(
    rows: DataFrame,
    keys: Sequence[str],
    ts: str,
    step_seconds: int = 1,
    chunk_seconds: int = 86_400,
    extra_aggs: dict[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Maximal runs of rows ``step_seconds`` apart, per key.

    ``rows`` holds at most one row per key and timestamp, on a whole-step grid.
    Returns ``keys, run_start, run_end, n_rows`` plus ``extra_aggs``: output
    name -> (``"max"``, ``"min"`` or ``"sum"``, input column).

    Level 1 numbers rows inside ``(key, chunk)`` partitions (``ts - rank * step``
    is constant along a run). Level 2 links runs that touch a chunk edge, over
    at most two summary rows per key and chunk.
    """
    keys = list(keys)
    extra_aggs = extra_aggs or {}
    step = step_seconds * MICROS_PER_SECOND
    chunk = chunk_seconds * MICROS_PER_SECOND
    base = rows.withColumn(_MICROS, _micros(ts)).withColumn(_CHUNK, _floor_div(F.col(_MICROS), chunk))
    w = Window.partitionBy(*keys, _CHUNK).orderBy(F.col(_MICROS))
    base = base.withColumn("_run", F.col(_MICROS) - F.row_number().over(w).cast("long") * F.lit(step))
    runs = base.groupBy(*keys, _CHUNK, "_run").agg(
        F.min(ts).alias("run_start"),
        F.max(ts).alias("run_end"),
        F.count(F.lit(1)).alias("n_rows"),
        *[_AGGS[fn](col).alias(name) for name, (fn, col) in extra_aggs.items()],
    )
    chunk_first = F.col(_CHUNK) * F.lit(chunk)
    chunk_last = chunk_first + F.lit(chunk - step)
    edge = (F.unix_micros("run_start") == chunk_first) | (F.unix_micros("run_end") == chunk_last)
    edge_runs = chain_segments(runs.where(edge), keys, "run_start", "run_end", step, "_chain_start")
    linked = runs.join(
        edge_runs.select(*keys, "run_start", "_chain_start"), [*keys, "run_start"], "left"
    ).withColumn("_episode", F.coalesce(F.col("_chain_start"), F.col("run_start")))
    return linked.groupBy(*keys, F.col("_episode").alias("run_start")).agg(
        F.max("run_end").alias("run_end"),
        F.sum("n_rows").alias("n_rows"),
        *[_AGGS[fn](name).alias(name) for name, (fn, _) in extra_aggs.items()],
    )


# Aggregates that can be applied again to their own partial results.
_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def trailing_window(
    rows: DataFrame,
    keys: Sequence[str],
    ts: str,
    lookback_seconds: int,
    aggs: dict[str, Column],
    chunk_seconds: int = 3_600,
) -> DataFrame:
    """Aggregates over each row's trailing window ``(t - lookback, t]`` per key.

    Rows in the last ``lookback_seconds`` of a chunk are copied into the next
    chunk as context, so each ``(key, chunk)`` window partition holds at most
    one chunk plus one lookback of rows; context copies are dropped after the
    window is evaluated.
    """
    keys = list(keys)
    if lookback_seconds > chunk_seconds:
        raise ValueError("lookback must not exceed the chunk length")
    look = lookback_seconds * MICROS_PER_SECOND
    chunk = chunk_seconds * MICROS_PER_SECOND
    micros = _micros(ts)
    own = _floor_div(micros, chunk)
    near_end = micros >= (own + F.lit(1)) * F.lit(chunk) - F.lit(look)
    homes = F.when(
        near_end,
        F.array(
            F.struct(own.alias("c"), F.lit(False).alias("ctx")),
            F.struct((own + F.lit(1)).alias("c"), F.lit(True).alias("ctx")),
        ),
    ).otherwise(F.array(F.struct(own.alias("c"), F.lit(False).alias("ctx"))))
    spread = rows.withColumn("_home", F.explode(homes)).withColumn(_MICROS, micros)
    spread = spread.withColumn(_CHUNK, F.col("_home.c")).withColumn("_context", F.col("_home.ctx")).drop("_home")
    w = Window.partitionBy(*keys, _CHUNK).orderBy(F.col(_MICROS)).rangeBetween(-(look - 1), 0)
    out = spread
    for name, agg in aggs.items():
        out = out.withColumn(name, agg.over(w))
    return out.where(~F.col("_context")).drop(_MICROS, _CHUNK, "_context")
