"""Column helpers on small hand-built rows."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from exchange_analytics.functions import (
    composite_key,
    lookback_bounds,
    normalize_label,
    spread_pct,
    surrogate_key,
    utc_day,
    utc_floor,
    utc_hour_of_day,
    week_start,
)


def test_golden_spreads(spark):
    # Best bid/ask pairs of two recorded observations and their stored spreads.
    df = spark.createDataFrame([(2999010.0, 3000000.0), (18.421, 18.425)], "bid double, ask double")
    got = [r[0] for r in df.select(spread_pct("bid", "ask")).collect()]
    assert got[0] == 0.033
    assert got[1] == 0.021709633649939407


def test_spread_edge_values(spark):
    df = spark.createDataFrame([(5.0, 5.0), (101.0, 100.0), (1.0, 0.0)], "bid double, ask double")
    assert [r[0] for r in df.select(spread_pct("bid", "ask")).collect()] == [0.0, -1.0, None]


def test_normalize_label_strips_unicode_space(spark):
    df = spark.createDataFrame([("\tpending\n",), (" Complete ",), (None,), ("failed",)], "s string")
    assert [r[0] for r in df.select(normalize_label("s")).collect()] == ["PENDING", "COMPLETE", None, "FAILED"]


def test_keys(spark):
    df = spark.createDataFrame([(1, "DEPOSIT"), (1, "WITHDRAWAL"), (1, "LOGIN"), (None, "LOGIN")], "id long, t string")
    rows = df.select(surrogate_key("id"), composite_key("id", "t")).collect()
    assert rows[0][0] == "c4ca4238a0b923820dcc509a6f75849b"
    assert [r[1] for r in rows] == [
        "c07bf0feeabe98a8cdba749405aa7432",
        "af560df64f8a6edacc0edcc4b408620c",
        "35a030c026493a782d5183d6c28f23c7",
        None,
    ]


def test_utc_calendar_helpers_ignore_session_zone(spark):
    ts = datetime(2024, 7, 1, 23, 59, 59, 999999, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
        row = df.select(
            utc_day("ts"), utc_hour_of_day("ts"), F.unix_micros(utc_floor("ts", 3600)), week_start(utc_day("ts"))
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row[0] == date(2024, 7, 1)
    assert row[1] == 23
    assert row[2] == int(datetime(2024, 7, 1, 23, tzinfo=timezone.utc).timestamp()) * 1_000_000
    assert row[3] == date(2024, 7, 1)


def test_lookback_bounds():
    start, pivot = lookback_bounds("2024-07-01", 30)
    assert start == datetime(2024, 6, 1, tzinfo=timezone.utc)
    assert pivot == datetime(2024, 7, 1, tzinfo=timezone.utc)
    with pytest.raises(ValueError):
        lookback_bounds("2024-13-01", 30)
