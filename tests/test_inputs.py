"""Ordinary but awkward inputs: none at all, damaged archives, nearly valid JSON, stages in a row."""

from __future__ import annotations

import json
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal

from exchange_analytics import schemas
from exchange_analytics.plans import activity, lake, spreads
from exchange_analytics.session import new_workspace
from exchange_analytics.sources.tables import TABLES
from exchange_analytics.sources.zipped import scan_zipped_csv

T0 = datetime(2024, 7, 3, 10, 0, 0, 250_000)
BODY = json.dumps({"payload": {"bids": [{"price": "1"}], "asks": [{"price": "2"}]}})


def _tables(spark, snapshots, lake_rows=()):
    folder = new_workspace(spark, "test-inputs")
    rows = {
        "orderbook_snapshots": snapshots,
        "book_catalog": [("b", "x", "y", True, 2)],
        "lake_spreads": list(lake_rows),
    }
    for name, data in rows.items():
        spark.createDataFrame(data, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_one_valid_document_is_wanted(spark):
    """Bodies made up for the test."""
    bodies = {
        "good": BODY,
        "odd flag": BODY.replace('{"payload"', '{"success": "true", "payload"'),
        "text after": BODY + " x",
        "two": BODY + BODY,
        "two in a list": f"{BODY},{BODY}",
        "quotes": BODY.replace('"', "'"),
        "line end": BODY.replace('"2"', '"2\\n"'),
    }
    rows = [("b", T0 + timedelta(seconds=i), T0, body) for i, body in enumerate(bodies.values())]
    found = spreads.evaluate_snapshots(spark.createDataFrame(rows, TABLES["orderbook_snapshots"])).orderBy("captured_at")
    assert [r.reason is None for r in found.collect()] == [True, True, False, False, False, False, False]


def test_no_rejects_empty_input_and_reruns(spark):
    full, empty = _tables(spark, [("b", T0, T0, BODY)]), _tables(spark, [])
    assert spreads.spread_rejects(spark, full).count() == 0
    assert spreads.spread_observations(spark, empty).count() == 0
    out = new_workspace(spark, "test-rerun")
    assert [spreads.spread_observations(spark, full, out).count() for _ in range(2)] == [1, 1]


def test_responses_reach_the_lake_and_foreign_rows_survive(spark):
    held = (T0.replace(microsecond=0), "b", 1.0, 2.0, 50.0, T0.date())
    folder = _tables(spark, [("b", T0, T0, BODY), ("b", T0, T0, None)], [held, held])
    root = f"{new_workspace(spark, 'test-chain')}/lake"
    assert [tuple(r) for r in lake.order_books_to_lake(spark, folder, root).collect()] == [held] * 3
    other = spark.createDataFrame([(held[0], "b", 5.0, 6.0, 7.0, held[5])], schemas.LAKE_SPREADS)
    lake.write_lake(other, root)
    again = [tuple(r) for r in lake.order_books_to_lake(spark, folder, root).collect()]
    assert sorted(again) == sorted([held] * 3 + [tuple(other.first())])


def test_damaged_archives_are_reported_whole(spark, tmp_path):
    """Archives made up and damaged for the test."""
    text = "id,name\n" + "".join(f"{i},{i * 7919 % 10007}\n" for i in range(30_000))
    for name in ("good", "bad"):
        with zipfile.ZipFile(tmp_path / f"{name}.zip", "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("t.csv", text if name == "bad" else "id,name\n1," + "x" * 200_000 + ",more\n")
    raw = bytearray((tmp_path / "bad.zip").read_bytes())
    raw[len(raw) // 2 : len(raw) // 2 + 50] = bytes(50)
    (tmp_path / "bad.zip").write_bytes(raw)
    rows = scan_zipped_csv(spark, str(tmp_path)).collect()
    assert sorted((r.archive[-8:], r.status) for r in rows) == [("/bad.zip", "corrupt"), ("good.zip", "record")]
    record = next(r.fields for r in rows if r.status == "record")
    assert len(record["name"]) == 200_000 and record["_2"] == "more"


def test_quantiles_are_amounts_of_the_currency(spark):
    amount = Decimal("123456789012.12345678")
    found = activity.amount_quantiles(spark.createDataFrame([("mxn", amount)], "currency string, amount decimal(28,8)")).first()
    assert (found.p50_amount, found.p99_amount) == (amount, amount)


def test_conversion_window_is_the_same_in_every_session_zone(spark):
    login = datetime(2024, 3, 8, 12)
    zone = spark.conf.get("spark.sql.session.timeZone")
    for name in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        events = spark.createDataFrame([(1, "u", login, "login")], schemas.USER_EVENTS)
        deposits = spark.createDataFrame([("u", login + timedelta(days=7))], "user_id string, event_timestamp timestamp")
        spark.conf.set("spark.sql.session.timeZone", name)
        assert activity.login_conversion(events, deposits).first().n_converted == 1
    spark.conf.set("spark.sql.session.timeZone", zone)
