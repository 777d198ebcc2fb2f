"""Streaming jobs: a stop and restart from the checkpoint gives the batch result."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from table_checks import assert_same_rows, tables_dir
from exchange_analytics import schemas
from exchange_analytics.plans import spreads
from exchange_analytics.session import new_workspace
from exchange_analytics.sources import read_table
from exchange_analytics.streaming import activity as stream_activity
from exchange_analytics.streaming import spreads as stream_spreads

ONCE = {"availableNow": True}


def _land(df, landing, k, n):
    """Append the k-th of n slices (by row hash) to the landing folder as its own file."""
    df.where(F.pmod(F.xxhash64(*df.columns), F.lit(n)) == k).coalesce(1).write.mode("append").parquet(landing)


def test_observations_survive_a_restart(spark):
    folder = tables_dir("odd")
    snaps = read_table(spark, folder, "orderbook_snapshots")
    catalog = read_table(spark, folder, "book_catalog")
    work = new_workspace(spark, "test-stream-obs")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    for phase in (range(0, 2), range(2, 4)):
        for k in phase:
            _land(snaps, landing, k, 4)
        q = stream_spreads.start_spread_observations(spark, landing, catalog, out, ckpt, ONCE, 1)
        q.awaitTermination()
    batch = spreads.spread_observations(spark, folder)
    assert_same_rows([tuple(r) for r in stream_spreads.read_stream_observations(spark, out).collect()],
                     [tuple(r) for r in batch.collect()], "stream vs batch")
    assert stream_spreads.read_stream_quarantine(spark, out).count() == spreads.spread_rejects(spark, folder).count()


def test_rewritten_file_retracts_its_alert(spark):
    work = new_workspace(spark, "test-stream-alerts")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    t = datetime(2024, 7, 3, 10, 0, 0)
    first = [("b-20240703_100000.json", t, "b", 99.0, 100.0, 1.0, t),
             ("b-20240703_100001.json", t + timedelta(seconds=1), "b", 98.0, 100.0, 2.0, t)]
    rewrite = [("b-20240703_100000.json", t, "b", 99.99, 100.0, 0.01, t + timedelta(days=2))]
    for rows in (first, rewrite):
        spark.createDataFrame(rows, schemas.STAGED_SPREADS).coalesce(1).write.mode("append").parquet(landing)
        q = stream_spreads.start_spread_alerts(spark, landing, None, out, ckpt, trigger=ONCE, max_files_per_trigger=1)
        q.awaitTermination()
    got = sorted((r["orderbook_timestamp"], r["threshold"]) for r in stream_spreads.read_stream_alerts(spark, out).collect())
    assert got == [(t + timedelta(seconds=1), 0.1), (t + timedelta(seconds=1), 0.5), (t + timedelta(seconds=1), 1.0)]


def test_hourly_logins_count_late_rows(spark):
    work = new_workspace(spark, "test-stream-logins")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    t = datetime(2024, 7, 3, 10, 15)
    batches = [
        [(1, "u1", t, "login"), (2, "u2", t, "login"), (3, "u1", t + timedelta(minutes=5), "login")],
        [(4, "u3", t - timedelta(days=3), "login"), (5, "u1", t, "Login"), (6, "u2", t + timedelta(minutes=1), "login")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schemas.USER_EVENTS).coalesce(1).write.mode("append").parquet(landing)
        stream_activity.start_logins_per_hour(spark, landing, out, ckpt, ONCE, 1).awaitTermination()
    got = sorted(tuple(r) for r in stream_activity.read_logins_per_hour(spark, out).collect())
    assert got == [(datetime(2024, 6, 30, 10), 1, 1), (datetime(2024, 7, 3, 10), 4, 2)]


def test_ten_minute_spans_stream(spark):
    work = new_workspace(spark, "test-stream-spans")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    t = datetime(2024, 7, 3, 10, 0, 0)
    rows = [(f"b-{s}", t + timedelta(seconds=s), "b", 1.0, 2.0, 50.0, t) for s in range(600)]
    rows += [("b-dup", t, "b", 1.0, 2.0, 50.0, t + timedelta(minutes=1))]  # a second written twice
    rows += [(f"b-{s}", t + timedelta(minutes=10, seconds=s), "b", 1.0, 2.0, 50.0, t) for s in range(5)]
    newer = [("b-new", t + timedelta(hours=3), "b", 1.0, 2.0, 50.0, t)]
    late = [("b-late", t + timedelta(minutes=10, seconds=9), "b", 1.0, 2.0, 50.0, t + timedelta(hours=4))]
    for batch in (rows, newer, late):
        spark.createDataFrame(batch, schemas.STAGED_SPREADS).coalesce(1).write.mode("append").parquet(landing)
        stream_spreads.start_ten_minute_batches(spark, landing, out, ckpt, trigger=ONCE).awaitTermination()
    got = sorted((r["window_start"], r["n_observations"], r["complete"]) for r in stream_spreads.read_stream_spans(spark, out).collect())
    assert got == [(t, 600, True), (t + timedelta(minutes=10), 6, False), (t + timedelta(hours=3), 1, False)]
