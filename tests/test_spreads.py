"""Snapshot reduction, rejects, alerts and the sequence operators behind them."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from table_checks import duck, tables_dir
from exchange_analytics.operators import consecutive_runs, gap_sessions, trailing_window
from exchange_analytics.plans import spreads
from exchange_analytics.plans.spreads import alerts, evaluate_snapshots

T0 = datetime(2024, 7, 7, 19, 50, 10, 250000, tzinfo=timezone.utc)


def _body(bids, asks):
    return json.dumps({"success": True, "payload": {"bids": [{"price": p} for p in bids], "asks": [{"price": p} for p in asks]}})


def test_snapshot_cases(spark):
    # Order-book bodies made up for the test; several are deliberately broken.
    cases = [
        ("golden", _body(["2998000", "2999010"], ["3000000", "3001000"]), 0.033),
        ("text_order", _body(["9", "10"], ["100", "20"]), 50.0),
        ("locked", _body(["5"], ["5"]), 0.0),
        ("crossed", _body(["101"], ["100"]), -1.0),
        ("empty_side", _body([], ["1"]), None),
        ("bad_level", _body(["1", "x"], ["2"]), None),
        ("nan", _body(["1", "NaN"], ["2"]), None),
        ("infinite", _body(["1"], ["Infinity"]), None),
        ("zero_ask", _body(["1"], ["0"]), None),
        ("truncated", _body(["1"], ["2"])[:20], None),
        ("no_payload", json.dumps({"success": False, "error": {"code": "0201"}}), None),
        ("no_body", None, None),
    ]
    rows = [(name, T0, T0, body) for name, body, _ in cases]
    df = spark.createDataFrame(rows, "book string, captured_at timestamp, landed_at timestamp, body string")
    got = {r["book"]: r for r in evaluate_snapshots(df).collect()}
    for name, _, spread in cases:
        r = got[name]
        if spread is None:
            assert r["reason"] is not None, name
        else:
            assert r["reason"] is None and r["spread"] == spread, name
            assert r["orderbook_timestamp"].replace(tzinfo=None) == datetime(2024, 7, 7, 19, 50, 10)


def test_every_monitored_snapshot_is_accepted_or_rejected(spark):
    folder = tables_dir("odd")
    n_obs = spreads.spread_observations(spark, folder).count()
    n_rej = spreads.spread_rejects(spark, folder).count()
    expected = duck(folder).execute(
        "SELECT COUNT(*) FROM orderbook_snapshots WHERE book IN (SELECT book FROM book_catalog WHERE monitored)"
    ).fetchone()[0]
    assert n_obs + n_rej == expected
    assert n_rej > 0


def test_alert_thresholds_are_strict(spark):
    df = spark.createDataFrame([("b", T0, 1.0), ("b", T0 + timedelta(seconds=1), 0.0), ("b", T0 + timedelta(seconds=2), -2.0)],
                               "book string, orderbook_timestamp timestamp, spread double")
    assert sorted(r["threshold"] for r in alerts(df).collect()) == [0.1, 0.5]
    assert [r["threshold"] for r in alerts(df, [0.9]).collect()] == [0.9]


def _seconds_frame(spark, secs, values):
    base = datetime(2024, 7, 1)
    rows = [("b", base + timedelta(seconds=s), v) for s, v in zip(secs, values)]
    return spark.createDataFrame(rows, "book string, orderbook_timestamp timestamp, spread double"), base


def test_consecutive_runs_match_brute_force_across_chunks(spark):
    rng = random.Random(7)
    secs = sorted(rng.sample(range(0, 400), 250))
    values = [rng.random() for _ in secs]
    df, base = _seconds_frame(spark, secs, values)
    # Chunks of 50 seconds force many runs across chunk edges.
    got = consecutive_runs(df, ["book"], "orderbook_timestamp", 1, 50, {"max_spread": ("max", "spread")}).collect()
    got = sorted((int((r["run_start"] - base).total_seconds()), int((r["run_end"] - base).total_seconds()),
                  r["n_rows"], r["max_spread"]) for r in got)
    expected, start = [], None
    for i, s in enumerate(secs):
        if start is None:
            start, vals = s, [values[i]]
        elif s == secs[i - 1] + 1:
            vals.append(values[i])
        else:
            expected.append((start, secs[i - 1], len(vals), max(vals)))
            start, vals = s, [values[i]]
    expected.append((start, secs[-1], len(vals), max(vals)))
    assert got == sorted(expected)


def test_gap_sessions_match_brute_force(spark):
    rng = random.Random(3)
    base = datetime(2024, 7, 1)
    offsets = sorted(rng.choice([0, 60, 1800, 1801, 3600, 7200]) + rng.randrange(0, 20000) for _ in range(300))
    offsets += [offsets[10], offsets[10]]  # repeated logins at one instant
    offsets.sort()
    df = spark.createDataFrame([("u", base + timedelta(seconds=o)) for o in offsets], "user_id string, t timestamp")
    got = sorted((int((r["session_start"] - base).total_seconds()), int((r["session_end"] - base).total_seconds()),
                  r["n_events"]) for r in gap_sessions(df, ["user_id"], "t", 1800).collect())
    expected, first, last, n = [], offsets[0], offsets[0], 1
    for o in offsets[1:]:
        if o - last > 1800:
            expected.append((first, last, n))
            first, n = o, 0
        last, n = o, n + 1
    expected.append((first, last, n))
    assert got == sorted(expected)


def test_trailing_window_matches_brute_force(spark):
    rng = random.Random(11)
    secs = sorted(rng.sample(range(0, 900), 400))
    values = [rng.uniform(-1, 2) for _ in secs]
    df, base = _seconds_frame(spark, secs, values)
    out = trailing_window(df, ["book"], "orderbook_timestamp", 60,
                          {"avg": F.avg("spread"), "n": F.count(F.lit(1))}, chunk_seconds=120).collect()
    got = {int((r["orderbook_timestamp"] - base).total_seconds()): (r["avg"], r["n"]) for r in out}
    assert len(got) == len(secs)
    for s in secs:
        window = [v for t, v in zip(secs, values) if s - 60 < t <= s]
        avg, n = got[s]
        assert n == len(window)
        assert abs(avg - sum(window) / len(window)) < 1e-9


def test_rejected_rows_match_statement(spark):
    from table_checks import compare_with_sql

    for scale in ("sf0.001", "odd"):
        folder = tables_dir(scale)
        rejects = spreads.spread_rejects(spark, folder)
        compare_with_sql(rejects.select("book", "captured_at"), spreads.REJECTED_SNAPSHOTS_SQL, folder, scale)
        assert rejects.where("reason IS NULL").count() == 0


def test_collector_gaps_across_midnight(spark):
    base = datetime(2024, 7, 1, 23, 59, 50)
    secs = [0, 1, 2, 5, 30, 31, 86400 * 2]  # a gap inside the day, one across midnight, one across days
    rows = [("b", base + timedelta(seconds=s), 1.0, 2.0, 50.0, base) for s in secs]
    df = spark.createDataFrame(rows, "book string, orderbook_timestamp timestamp, bid double, ask double, "
                                     "spread double, staged_at timestamp")
    got = sorted((r["gap_start"], r["gap_end"], r["n_missing"]) for r in spreads.collector_gap_rows(df).collect())

    def t(s):
        return base + timedelta(seconds=s)

    assert got == [(t(3), t(4), 2), (t(6), t(29), 24), (t(32), t(86400 * 2 - 1), 86400 * 2 - 32)]
