"""Order-book depth, dimension history and the lake's archive, against hand-worked or brute-force answers."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from exchange_analytics import schemas
from exchange_analytics.plans import archive, depth, integrity, lake, spreads, valuation, warehouse
from exchange_analytics.session import new_workspace
from exchange_analytics.sources import read_lake
from table_checks import tables_dir

T0 = datetime(2024, 7, 3, 10)


def _filled(levels, size):
    missing, paid = size, 0.0
    for price, amount in levels:
        part = min(missing, amount)
        missing, paid = missing - part, paid + price * float(part)
    return None if missing else paid / float(size)


def test_depth_equals_a_walk_through_the_levels(spark):
    """Levels made up for the test, some without a usable amount."""
    asks = [("12", "3"), ("10", "0.25"), ("11", "1"), ("9", "-1"), ("9.5", None), ("9.6", "NaN"), ("9.7", "0")]
    bids = [("7", "0.5"), ("8", "0.1"), ("6", "1" + "0" * 30)]
    body = json.dumps(
        {"payload": {"asks": [{"price": p, "amount": a} for p, a in asks], "bids": [{"price": p, "amount": a} for p, a in bids]}}
    )
    found = depth.effective_spreads(spark.createDataFrame([("b", T0, T0, body)], schemas.ORDERBOOK_SNAPSHOTS), (0.1, 1, 4.25, 5))
    buys = [(10.0, Decimal("0.25")), (11.0, Decimal(1)), (12.0, Decimal(3))]
    sells = [(8.0, Decimal("0.1")), (7.0, Decimal("0.5")), (6.0, Decimal(10) ** 30)]
    rows = found.orderBy("order_size").collect()
    assert [r.order_size for r in rows] == [0.1, 1.0, 4.25, 5.0]
    for row in rows:
        size = Decimal(str(row.order_size))
        assert row.buy_price == pytest.approx(_filled(buys, size)) if _filled(buys, size) else row.buy_price is None
        assert row.sell_price == pytest.approx(_filled(sells, size))
    assert rows[0].effective_spread == (10.0 - 8.0) * 100 / 10.0 and rows[3].effective_spread is None


def test_depth_has_every_accepted_snapshot_in_every_size(spark):
    folder = tables_dir("odd")
    accepted = spreads.spread_observations(spark, folder).count()
    assert depth.effective_spread_by_size(spark, folder).count() == accepted * len(depth.ORDER_SIZES)


def test_prices_in_force_carry_over_days(spark):
    prices = spark.createDataFrame(
        [("btc", T0, 5.0), ("btc", T0 + timedelta(days=3), 7.0)], "currency string, second timestamp, mxn_price double"
    )
    times = [T0 - timedelta(seconds=1), T0, T0 + timedelta(days=2), T0 + timedelta(days=3), T0 + timedelta(days=400), None]
    rows = [(t, currency, Decimal(2)) for t in times for currency in ("BTC", "Mxn", None)]
    found = valuation.value_transactions(
        spark.createDataFrame(rows, "event_tstamp timestamp, currency string, amount decimal(28,8)"), prices
    ).collect()
    values = {(r.event_tstamp, r.currency): r.value_mxn for r in found}
    assert [values[t, "BTC"] for t in times] == [None, 10.0, 10.0, 14.0, 14.0, None]
    assert {values[t, "Mxn"] for t in times} == {2.0} and {values[t, None] for t in times} == {None}


def test_consistent_tables_have_no_violations(spark):
    login = spark.createDataFrame([("c", "u", 1, T0, "LOGIN", "COMPLETED", T0)], schemas.FCT_SYSTEM_ACTIVITY)
    users = spark.createDataFrame([("u", "c", T0, T0, None, None, None, None, T0)], schemas.DIM_USERS)
    none = spark.createDataFrame([], schemas.FCT_ACTIVE_USERS)
    assert integrity.unmatched_records(none, login).isEmpty() and integrity.unknown_users(none, login, users).isEmpty()
    assert integrity.narrow_times(login, users).isEmpty()
    early = login.withColumn("event_tstamp", login.event_tstamp - timedelta(seconds=1))
    assert [tuple(r) for r in integrity.narrow_times(early, users).collect()] == [("narrow_times", "u")]


def test_history_keeps_each_day(spark):
    folder = tables_dir("sf0.001")
    root, history = new_workspace(spark, "test-history"), new_workspace(spark, "test-history")
    days = {"first_pivot": "2024-07-16", "last_pivot": "2024-07-17"}
    first = {(r.refresh_date, r.user_id): r for r in warehouse.dim_users_history(spark, folder, root, history, **days).collect()}
    more = {"first_pivot": "2024-07-18", "last_pivot": "2024-07-18"}
    both = {(r.refresh_date, r.user_id): r for r in warehouse.dim_users_history(spark, folder, root, history, **more).collect()}
    assert {day for day, _ in both} == {date(2024, 7, 16), date(2024, 7, 17), date(2024, 7, 18)}
    assert all(both[key] == row for key, row in first.items())
    for (day, user), row in both.items():
        later = both.get((day + timedelta(days=1), user))
        if day == date(2024, 7, 18):
            continue
        for column in warehouse.FIRST_COLUMNS:
            assert row[column] is None or later[column] <= row[column]
        for column in warehouse.LAST_COLUMNS:
            assert row[column] is None or later[column] >= row[column]


def test_late_rows_join_their_archived_day(spark):
    folder = new_workspace(spark, "test-tables")
    starts = [T0 + timedelta(days=d, seconds=s) for d in range(-4, 2) for s in range(3)]
    before = sorted((t, book, 1.0, 2.0, 50.0, t.date()) for t in starts for book in ("b", "c"))
    spark.createDataFrame(before, schemas.LAKE_SPREADS).write.parquet(f"{folder}/lake_spreads.parquet")
    root, kept = new_workspace(spark, "test-lake"), new_workspace(spark, "test-archive")

    def run():
        return sorted(map(tuple, archive.archive_lake_partitions(spark, folder, root, kept, "2024-07-01").collect()))

    first = run()
    assert first == sorted((b, T0.date() + timedelta(days=d), d < -2, 3) for d in range(-4, 2) for b in "bc") == run()
    assert sorted(map(tuple, read_lake(spark, root).unionByName(read_lake(spark, kept)).collect())) == before
    lake.write_lake(spark.createDataFrame(before[:1], schemas.LAKE_SPREADS), root)
    assert run() == [(*first[0][:3], 4), *first[1:]]
