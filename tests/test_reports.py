"""Approximate reports, the export, and the plans Spark builds for the jobs."""

from __future__ import annotations

import gzip
import math
import os

from table_checks import duck, tables_dir
from exchange_analytics.plans import activity, export, lake, questions, spreads
from exchange_analytics.plans.storage import data_files
from exchange_analytics.session import new_workspace
from exchange_analytics.sources import read_table


def _rank_ok(values, q, got, tol):
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(abs(p - target) <= tol * n for p in positions)


def test_approx_daily_active_users_within_five_percent(spark):
    folder = tables_dir("sf0.1")
    exact = {r[0]: r[1] for r in activity.daily_active_users(spark, folder).select("day", "n_users").collect()}
    approx = {r[0]: r[1] for r in activity.approx_daily_active_users(spark, folder).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, day


def test_deposit_quantiles_rank_error(spark):
    folder = tables_dir("sf0.01")
    got = {r[0]: r for r in activity.deposit_amount_quantiles(spark, folder).collect()}
    rows = duck(folder).execute(
        "SELECT currency, amount FROM deposits WHERE currency IS NOT NULL AND amount IS NOT NULL"
    ).fetchall()
    by_currency = {}
    for c, a in rows:
        by_currency.setdefault(c, []).append(a)
    assert set(got) == set(by_currency)
    for c, values in by_currency.items():
        assert got[c]["n_deposits"] == len(values)
        assert _rank_ok(values, 0.5, got[c]["p50_amount"], 0.01)
        assert _rank_ok(values, 0.99, got[c]["p99_amount"], 0.01)


def test_spread_quantiles_rank_error(spark):
    folder = tables_dir("sf0.1")
    got = {(r[0], r[1]): r for r in lake.spread_quantiles_by_book_day(spark, folder).collect()}
    rows = duck(folder).execute("SELECT book, date, spread FROM lake_spreads").fetchall()
    groups = {}
    for b, dt, s in rows:
        groups.setdefault((b, dt), []).append(s)
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert _rank_ok(values, 0.5, got[key]["p50_spread"], 0.01)
        assert _rank_ok(values, 0.95, got[key]["p95_spread"], 0.01)


def test_export_parts_stay_under_budget_and_round_trip(spark):
    folder = tables_dir("sf0.01")
    root = new_workspace(spark, "test-export")
    df = read_table(spark, folder, "stored_system_activity")
    budget = 64 * 1024
    export.export_csv_parts(df, f"{root}/t", budget)
    parts = data_files(spark, f"{root}/t")
    assert len(parts) > 1
    for p in parts:
        with gzip.open(p.replace("file:", ""), "rb") as fh:
            text = fh.read()
        assert len(text) <= budget
        assert text.startswith(b"rec_code,")
    back = export.read_csv_table(spark, f"{root}/t", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_a_wide_line_leaves_other_parts_full(spark):
    """Made-up lines of 100 bytes, one of a tenth of a part and two of most of a part."""
    budget = 100_000
    root = new_workspace(spark, "test-export-wide")
    rows = [(i, "x" * 90) for i in range(20_000)] + [(-1, "y" * 10_000), (-2, "z" * 90_000), (-3, "z" * 90_000)]
    df = spark.createDataFrame(rows, "id long, text string").repartition(5)
    parts = export.export_csv_parts(df, f"{root}/t", budget)
    sizes = []
    for p in data_files(spark, f"{root}/t"):
        with gzip.open(p.replace("file:", ""), "rb") as fh:
            sizes.append(len(fh.read()))
    assert parts == len(sizes) and max(sizes) <= budget
    assert sum(size < 0.79 * budget for size in sizes) <= 1
    assert sorted(map(tuple, export.read_csv_table(spark, f"{root}/t", df.schema).collect())) == sorted(rows)
    assert export.export_csv_parts(df.limit(0), f"{root}/none", budget) == 1
    assert export.read_csv_table(spark, f"{root}/none", df.schema).count() == 0


def test_export_report(spark):
    folder = tables_dir("sf0.001")
    report = {r[0]: (r[1], r[2]) for r in export.export_warehouse_archives(spark, folder).collect()}
    for name in export.EXPORTED_TABLES:
        n = duck(folder).execute(f"SELECT COUNT(*) FROM {name}").fetchone()[0]
        assert report[name][0] == n and report[name][1] >= 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_reduction_has_no_shuffle_or_python(spark):
    folder = tables_dir("sf0.001")
    snaps = read_table(spark, folder, "orderbook_snapshots")
    plan = _plan(spreads.evaluate_snapshots(snaps))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_day_questions_push_filters_to_the_scan(spark):
    folder = tables_dir("sf0.001")
    plan = _plan(questions.active_users_on_day(spark, folder))
    assert "PushedFilters: [IsNotNull(event_timestamp), GreaterThanOrEqual(event_timestamp" in plan


def test_scans_read_only_needed_columns(spark):
    folder = tables_dir("sf0.001")
    plan = _plan(questions.deposit_currencies_on_day(spark, folder))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<event_timestamp:timestamp,currency:string>" in scan


def test_no_python_in_any_report(spark):
    folder = tables_dir("sf0.001")
    for job in (activity.daily_active_users, activity.login_sessions, spreads.alert_episodes,
                spreads.spread_moving_average, activity.top_depositors_by_currency):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_no_test_data_folder_named_in_library():
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for base, _, files in os.walk(os.path.join(here, "exchange_analytics")):
        for name in files:
            if name.endswith(".py"):
                with open(os.path.join(base, name)) as fh:
                    assert "testdata" not in fh.read(), name
