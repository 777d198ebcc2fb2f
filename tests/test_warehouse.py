"""Two warehouse loads on hand-written rows, and the merge laws on the test tables."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_checks import tables_dir
from exchange_analytics import schemas
from exchange_analytics.operators import upsert_latest
from exchange_analytics.plans import storage, warehouse
from exchange_analytics.plans.facts import activity_fact, load_sources, user_dimension
from exchange_analytics.plans.storage import current_version, day_name, read_back, read_folders
from exchange_analytics.session import new_workspace

PIVOT, OFFSET = "2024-07-01", 30


def _sources(spark, deposits, withdrawals, events, users):
    return {
        "deposits": spark.createDataFrame(deposits, schemas.TRANSACTIONS),
        "withdrawals": spark.createDataFrame(withdrawals, schemas.TRANSACTIONS),
        "user_events": spark.createDataFrame(events, schemas.USER_EVENTS),
        "user_ids": spark.createDataFrame([(u,) for u in users], schemas.USER_IDS),
    }


def d(*parts):
    return datetime(*parts)


# Source rows of two loads, made up for the test.
FIRST_DEPOSITS = [
    (1, "u1", d(2024, 5, 10, 9), "complete", "mxn", Decimal("100")),
    (2, "u1", d(2024, 6, 1), "\tpending\t", "mxn", Decimal("50")),
    (3, "u2", d(2024, 6, 15, 12), "failed", "btc", Decimal("0.5")),
]
WITHDRAWALS = [(2, "u2", d(2024, 6, 15, 13), "complete", "usd", Decimal("20"))]
FIRST_EVENTS = [(1, "u1", d(2024, 5, 1, 8), "login"), (2, "u1", d(2024, 6, 20, 8), "Login")]
SECOND_DEPOSITS = [
    (1, "u1", d(2024, 5, 10, 9), "complete", "mxn", Decimal("999")),
    (2, "u1", d(2024, 6, 1), "complete", "mxn", None),
    (4, "u1", d(2024, 6, 30, 23, 59, 59), "complete", "mxn", Decimal("5")),
    (5, "u1", d(2024, 7, 1), "complete", "mxn", Decimal("7")),
]
SECOND_EVENTS = FIRST_EVENTS + [(3, "u1", d(2024, 6, 25, 8), "login")]


def _run(spark, root, sources, stamp):
    run = warehouse.Refresh(spark, sources, root, PIVOT, OFFSET, stamp)
    run.transactions()
    run.activity()
    run.dimension_from_fact()
    run.finish()
    return {
        "fct_active_users": read_back(spark, run.path("fct_active_users"), schemas.FCT_ACTIVE_USERS),
        "fct_system_activity": read_back(spark, run.path("fct_system_activity"), schemas.FCT_SYSTEM_ACTIVITY),
        "dim_users": read_back(spark, run.path("dim_users"), schemas.DIM_USERS),
    }


def _day_folders(spark, path, *days):
    """Folders that hold the given days in the table's newest version."""
    return current_version(spark, path).folders(map(day_name, days))


@pytest.fixture(scope="module")
def two_loads(spark):
    root = new_workspace(spark, "test-warehouse")
    first = _sources(spark, FIRST_DEPOSITS, WITHDRAWALS, FIRST_EVENTS, ["u1", "u3"])
    t1 = {k: sorted(map(tuple, v.collect())) for k, v in _run(spark, root, first, "2024-07-01 03:00:00").items()}
    old_day = _day_folders(spark, f"{root}/fct_active_users", date(2024, 5, 10))
    second = _sources(spark, SECOND_DEPOSITS, WITHDRAWALS, SECOND_EVENTS, ["u1", "u3"])
    t2 = {k: sorted(map(tuple, v.collect())) for k, v in _run(spark, root, second, "2024-07-02 03:00:00").items()}
    files_after = _day_folders(spark, f"{root}/fct_active_users", date(2024, 5, 10))
    t3 = {k: sorted(map(tuple, v.collect())) for k, v in _run(spark, root, second, "2024-07-02 03:00:00").items()}
    return t1, t2, t3, old_day, files_after


def test_first_load_counts(two_loads):
    t1 = two_loads[0]
    assert (len(t1["fct_active_users"]), len(t1["fct_system_activity"]), len(t1["dim_users"])) == (4, 5, 3)
    statuses = {r[2]: r[5] for r in t1["fct_active_users"] if r[4] == "DEPOSIT"}
    assert statuses[2] == "PENDING"
    no_deposit = [r[0] for r in t1["dim_users"] if r[4] is None]
    assert no_deposit == ["u3"]


def test_second_load_rules(two_loads):
    _, t2, _, _, _ = two_loads
    assert (len(t2["fct_active_users"]), len(t2["fct_system_activity"]), len(t2["dim_users"])) == (5, 7, 3)
    tx = {(r[2], r[4]): r for r in t2["fct_active_users"]}
    assert tx[(1, "DEPOSIT")][7] == Decimal("100")  # outside the window: unchanged
    assert tx[(2, "DEPOSIT")][5] == "COMPLETE" and tx[(2, "DEPOSIT")][7] == Decimal("50")
    assert tx[(2, "DEPOSIT")][8] == d(2024, 7, 2, 3)
    assert (2, "WITHDRAWAL") in tx
    assert tx[(3, "DEPOSIT")][8] == d(2024, 7, 1, 3)  # absent from the source: kept as stored
    assert (4, "DEPOSIT") in tx and (5, "DEPOSIT") not in tx
    dim = {r[0]: r for r in t2["dim_users"]}
    assert dim["u1"][2] == d(2024, 5, 1, 8) and dim["u1"][3] == d(2024, 6, 25, 8)


def test_rerun_changes_nothing(two_loads):
    _, t2, t3, _, _ = two_loads
    assert t2 == t3


def test_untouched_partition_keeps_its_files(two_loads):
    _, _, _, before, after = two_loads
    assert before and before == after


def test_incremental_laws_on_test_tables(spark):
    folder = tables_dir("odd")
    stored = spark.read.parquet(f"{folder}/stored_dim_users.parquet")
    result = warehouse.dim_users_incremental(spark, folder)
    joined = stored.alias("s").join(result.alias("r"), "user_id", "left")
    assert joined.where(F.col("r.rec_code").isNull()).count() == 0  # nobody removed
    for c in warehouse.FIRST_COLUMNS:
        assert joined.where(F.col(f"r.{c}") > F.col(f"s.{c}")).count() == 0
        assert joined.where(F.col(f"s.{c}").isNotNull() & F.col(f"r.{c}").isNull()).count() == 0
    for c in warehouse.LAST_COLUMNS:
        assert joined.where(F.col(f"r.{c}") < F.col(f"s.{c}")).count() == 0


def test_fact_refresh_keeps_keys_unique_and_is_repeatable(spark):
    folder = tables_dir("sf0.001")
    root = new_workspace(spark, "test-refresh")
    once = warehouse.fct_system_activity_incremental(spark, folder, root)
    first = sorted(map(tuple, once.collect()))
    assert once.groupBy("rec_code").count().where("count > 1").count() == 0
    again = sorted(map(tuple, warehouse.fct_system_activity_incremental(spark, folder, root).collect()))
    assert first == again


def test_backfill_replays_days_in_order_without_removing_rows(spark):
    folder = tables_dir("sf0.001")
    root = new_workspace(spark, "test-backfill")
    report = warehouse.warehouse_backfill(spark, folder, root, "2024-07-30", "2024-08-01").collect()
    by_table = {}
    for r in sorted(report, key=lambda r: r["pivot_date"]):
        by_table.setdefault(r["table_name"], []).append(r["row_count"])
    assert set(by_table) == {"fct_active_users", "fct_system_activity", "dim_users"}
    for counts in by_table.values():
        assert len(counts) == 3 and counts == sorted(counts)
    again = warehouse.warehouse_refresh(spark, folder, root, "2024-08-01", 30, "2024-08-01 03:00:00").collect()
    assert {r["table_name"]: r["row_count"] for r in again} == {t: c[-1] for t, c in by_table.items()}


def test_consecutive_windows_equal_a_full_load_on_append_only_input(spark):
    rng = random.Random(5)
    start = d(2024, 1, 1)
    deposits = [(i, f"u{rng.randrange(6)}", start + timedelta(seconds=rng.randrange(36 * 86400)),
                 rng.choice(["complete", " pending", "failed\t"]), rng.choice(["mxn", "btc"]), Decimal(rng.randrange(1, 500)))
                for i in range(1, 300)]
    withdrawals = [(i, f"u{rng.randrange(6)}", start + timedelta(seconds=rng.randrange(36 * 86400)), "complete", "mxn",
                    Decimal(rng.randrange(1, 50))) for i in range(1, 120)]
    events = [(i, f"u{rng.randrange(6)}", start + timedelta(seconds=rng.randrange(36 * 86400)),
               rng.choice(["login", "logout", "Login"])) for i in range(1, 400)]
    users = [f"u{k}" for k in range(8)]

    def upto(rows, pivot):
        return [r for r in rows if r[2] < pivot]

    root = new_workspace(spark, "test-windows")
    first_pivot = start + timedelta(days=12)
    for k, pivot in enumerate([first_pivot + timedelta(days=6 * j) for j in range(5)]):
        src = _sources(spark, upto(deposits, pivot), upto(withdrawals, pivot), upto(events, pivot), users)
        run = warehouse.Refresh(spark, src, root, pivot.date(), 6, pivot)
        run.transactions()
        run.activity()
        run.dimension_from_fact()
        run.finish()
    full_root = new_workspace(spark, "test-full")
    src = _sources(spark, deposits, withdrawals, events, users)
    run = warehouse.Refresh(spark, src, full_root, first_pivot.date() + timedelta(days=24), 6, "2024-03-01 00:00:00")
    run.transactions()
    run.activity()
    run.dimension_from_fact()
    run.finish()
    for table, schema in (("fct_active_users", schemas.FCT_ACTIVE_USERS),
                          ("fct_system_activity", schemas.FCT_SYSTEM_ACTIVITY), ("dim_users", schemas.DIM_USERS)):
        a = read_back(spark, f"{root}/{table}", schema).drop("created_at")
        b = read_back(spark, f"{full_root}/{table}", schema).drop("created_at")
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect())), table


def test_moved_time_empties_its_old_day_and_edge_rows(spark):
    root = new_workspace(spark, "test-moves")
    first = _sources(
        spark,
        [(7, "u1", d(2024, 5, 20, 10), "pending", "mxn", Decimal("1")),
         (8, "u1", None, "complete", "mxn", Decimal("2"))],  # a stored row without a time
        [], [], ["u1"],
    )
    _run(spark, root, first, "2024-06-01 00:00:00")
    fact = f"{root}/fct_active_users"
    assert _day_folders(spark, fact, date(2024, 5, 20))
    second = _sources(
        spark,
        [(7, "u1", d(2024, 6, 10, 10), "complete", "mxn", Decimal("1")),  # its time moved into the window
         (7, "u1", d(2024, 6, 10, 9), "complete", "mxn", Decimal("1")),   # an older copy of the same id
         (None, "u2", d(2024, 6, 11), "complete", "mxn", Decimal("3"))],  # no id: left out of merges
        [], [], ["u1"],
    )
    t2 = _run(spark, root, second, "2024-07-01 03:00:00")
    rows = sorted(map(tuple, t2["fct_active_users"].collect()), key=repr)
    by_id = {r[2]: r for r in rows}
    assert set(by_id) == {7, 8}
    assert by_id[7][3] == d(2024, 6, 10, 10) and by_id[7][5] == "COMPLETE"
    assert by_id[8][3] is None  # kept, whatever its time
    assert not _day_folders(spark, fact, date(2024, 5, 20))  # the old day lost its only row


def _days_read(df):
    """Days of the partition folders whose files a query opens."""
    return {part.removeprefix("event_date=") for name in df.inputFiles() for part in name.split("/") if part.startswith("event_date=")}


def test_dimension_window_reads_only_window_days(spark):
    folder = tables_dir("sf0.001")
    root = new_workspace(spark, "test-prune")
    warehouse.seed_warehouse(spark, folder, root)
    run = warehouse.Refresh(spark, {}, root, "2024-08-01", 30, "2024-08-01 03:00:00")
    captured = {}
    run._dimension = lambda full, window: captured.setdefault("window", window)
    run.dimension_from_fact()
    days = _days_read(captured["window"])
    assert days and min(days) >= "2024-07-02" and max(days) < "2024-08-01"
    run.finish()


def test_refresh_opens_only_days_that_hold_incoming_keys(spark, monkeypatch):
    """Made up for the test: one deposit a day, of which a refresh brings two again, one of them moved."""
    root = new_workspace(spark, "test-key-days")
    days = [d(2024, 6, n, 12) for n in range(1, 29)]
    rows = [(n, "u1", t, "pending", "mxn", Decimal("1")) for n, t in enumerate(days)] + [(99, "u1", None, "pending", "mxn", None)]
    opened = []

    def noted(spark_, path, folders, schema):
        found = read_folders(spark_, path, folders, schema)
        opened.append(_days_read(found))
        return found

    def refresh(deposits, stamp):
        run = warehouse.Refresh(spark, _sources(spark, deposits, [], [], ["u1"]), root, PIVOT, OFFSET, stamp)
        run.transactions()
        run.finish()

    refresh(rows, "2024-07-01 01:00:00")
    refresh(rows[:1], "2024-07-01 02:00:00")  # builds the index
    monkeypatch.setattr(warehouse, "read_folders", noted)
    monkeypatch.setattr(warehouse, "MOST_KEY_RUNS", 2)
    refresh([(3, "u1", days[3], "complete", "mxn", None), (7, "u1", days[20], "complete", "mxn", None)], "2024-07-01 03:00:00")
    assert set().union(*opened) == {"2024-06-04", "2024-06-08", "2024-06-21"}
    found = {r.tx_id: r for r in read_back(spark, f"{root}/fct_active_users", schemas.FCT_ACTIVE_USERS).collect()}
    assert len(found) == 29 and found[7].event_tstamp == days[20] and found[7].amount == Decimal("1")
    assert {n for n, r in found.items() if r.event_status == "COMPLETE"} == {3, 7}
    # The moved row is found on its new day.
    refresh([(7, "u1", days[21], "failed", "mxn", None)], "2024-07-01 04:00:00")
    found = read_back(spark, f"{root}/fct_active_users", schemas.FCT_ACTIVE_USERS).where("tx_id = 7").collect()
    assert [(r.event_tstamp, r.event_status) for r in found] == [(days[21], "FAILED")]
    assert len(current_version(spark, f"{root}/fct_active_users").keys) == 1


def test_repeated_keys_of_a_first_load_become_one_row(spark):
    """Made up for the test: three equal source rows."""
    root = new_workspace(spark, "test-repeated-keys")
    deposits = [(77, "u1", d(2024, 6, 20), "complete", "mxn", Decimal("1"))] * 3
    for stamp in ("2024-07-01 03:00:00", "2024-07-02 03:00:00", "2024-07-03 03:00:00"):
        run = warehouse.Refresh(spark, _sources(spark, deposits, [], FIRST_EVENTS, ["u1"]), root, PIVOT, OFFSET, stamp)
        run.transactions()
        run.finish()
    assert read_back(spark, f"{root}/fct_active_users", schemas.FCT_ACTIVE_USERS).count() == 1


def test_readers_see_a_whole_version_and_a_stopped_refresh_none(spark, monkeypatch):
    root = new_workspace(spark, "test-versions")
    fact = f"{root}/fct_active_users"

    def read():
        return read_back(spark, fact, schemas.FCT_ACTIVE_USERS)

    def refresh(deposits, stamp):
        run = warehouse.Refresh(spark, _sources(spark, deposits, WITHDRAWALS, [], ["u1"]), root, PIVOT, OFFSET, stamp)
        run.transactions()
        run.finish()

    refresh(FIRST_DEPOSITS, "2024-07-01 03:00:00")
    began_before = read()
    old = sorted(map(tuple, read().collect()))
    publish = storage.publish

    def read_first(*version):
        assert sorted(map(tuple, read().collect())) == old
        publish(*version)

    def stop(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "publish", stop)
        with pytest.raises(OSError, match="stopped"):
            refresh(SECOND_DEPOSITS, "2024-07-02 03:00:00")
    assert sorted(map(tuple, read().collect())) == old
    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "publish", read_first)
        refresh(SECOND_DEPOSITS, "2024-07-02 03:00:00")
    new = sorted(map(tuple, read().collect()))
    assert new != old and sorted(map(tuple, began_before.collect())) == old
    assert storage.superseded_runs(spark, fact)
    used = {part for name in read().inputFiles() for part in name.split("/") if part.startswith("run=")}
    assert not used & {folder.rsplit("/", 1)[-1] for folder in storage.superseded_runs(spark, fact)}
    with pytest.raises(RuntimeError, match="another job"):
        publish(spark, fact, storage.Version(), [], [])


def test_empty_backfill_range_changes_nothing(spark):
    folder = tables_dir("sf0.001")
    assert warehouse.warehouse_backfill(spark, folder, first_pivot="2024-08-02", last_pivot="2024-08-01").count() == 0


def test_upsert_moves_each_table_once_and_merges_the_latest_repeat(spark):
    """Made up for the test: stored keys 1 and 2 repeat, of which only 1 arrives again."""
    columns = "k long, at long, value string, created_at string"
    stored = spark.createDataFrame(
        [(1, 5, "old", "a"), (1, 7, "new", "a"), (1, None, "none", "a"), (2, 1, "x", "a"), (2, 1, "x", "a"), (None, 3, "y", "a")], columns
    )
    incoming = spark.createDataFrame([(1, 8, None, "b"), (3, 9, "z", "b")], columns)
    merged = upsert_latest(stored, incoming, ["k"], ["at"], "created_at", F.lit("b"))
    rows = sorted(map(tuple, merged.collect()), key=repr)
    assert rows == sorted(
        [(1, 8, "new", "b"), (2, 1, "x", "a"), (2, 1, "x", "a"), (3, 9, "z", "b"), (None, 3, "y", "a")], key=repr
    )
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Scan") == 2
    assert merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 2


def test_history_of_a_range_equals_its_daily_refreshes_and_writes_the_fact_once(spark):
    """Made up for the test: ids that repeat over days, lose their user or moved since they were stored."""
    rng = random.Random(7)
    folder, offset, pivots = new_workspace(spark, "test-tables"), 3, [date(2024, 7, n) for n in range(10, 14)]

    def rows(ids, last):
        user = [None, *(f"u{n}" for n in range(12))]
        when = [None, *(d(2024, 7, 4) + timedelta(hours=6 * n) for n in range(last))]
        return [(rng.choice([None, *range(ids)]), rng.choice(user), rng.choice(when)) for _ in range(2 * ids)]

    def transactions():
        return [(*row, rng.choice(["complete", "failed", None]), "mxn", Decimal("1")) for row in rows(40, 52)]

    events = [(*row, "login") for row in rows(60, 52)]
    sources = _sources(spark, transactions(), transactions(), events, [f"u{n}" for n in range(0, 15, 4)])
    old = _sources(spark, transactions(), transactions(), events[:50], [])
    stored = activity_fact(old["user_events"], old["deposits"], old["withdrawals"], "2024-07-01").where("rec_code IS NOT NULL")
    tables = sources | {
        "stored_system_activity": stored,
        "stored_dim_users": user_dimension(stored.where("event_tstamp < '2024-07-08'"), None, "2024-07-01").where("user_id < 'u5'"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    sources = load_sources(spark, folder)

    daily, expected = new_workspace(spark, "test-daily"), []
    warehouse.seed_warehouse(spark, folder, daily, ["fct_system_activity", "dim_users"])
    for day in pivots:
        run = warehouse.Refresh(spark, sources, daily, day, offset, f"{day} 03:00:00")
        run.activity()
        run.dimension_from_fact()
        run.finish()
        expected += [(day, *row) for row in read_back(spark, f"{daily}/dim_users", schemas.DIM_USERS).collect()]

    root = new_workspace(spark, "test-range")
    warehouse.seed_warehouse(spark, folder, root, ["fct_system_activity", "dim_users"])
    seeded = current_version(spark, f"{root}/fct_system_activity").number
    found = warehouse.dim_users_history(spark, folder, root, None, pivots[0], pivots[-1], offset).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    for table, schema in (("fct_system_activity", schemas.FCT_SYSTEM_ACTIVITY), ("dim_users", schemas.DIM_USERS)):
        ranged, by_day = (sorted(map(tuple, read_back(spark, f"{at}/{table}", schema).collect()), key=repr) for at in (root, daily))
        assert ranged == by_day, table
    assert current_version(spark, f"{root}/fct_system_activity").number <= seeded + 1
