"""Every job with a DuckDB statement of its result is compared with it.

A job ``name`` in a plans module is paired with that module's ``NAME_SQL``
constant. The comparison runs on the smallest scale and on the table copy
with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import inspect

import pytest

from table_checks import compare_with_sql, tables_dir
from exchange_analytics.plans import (
    activity,
    archive,
    facts,
    integrity,
    lake,
    quality,
    questions,
    snapshots,
    spreads,
    valuation,
    warehouse,
)

MODULES = (questions, activity, snapshots, facts, spreads, lake, archive, quality, integrity, valuation, warehouse)


def _pairs():
    found = []
    for module in MODULES:
        for attr in dir(module):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            name = attr[: -len("_SQL")].lower()
            job = getattr(module, name, None)
            if callable(job) and list(inspect.signature(job).parameters)[:2] == ["spark", "tables_dir"]:
                found.append(pytest.param(job, getattr(module, attr), id=name))
    return found


PAIRS = _pairs()


def test_pairs_cover_the_jobs():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_statement(spark, job, sql, scale):
    folder = tables_dir(scale)
    compare_with_sql(job(spark, folder), sql, folder, job.__name__)


@pytest.mark.parametrize("name", ["daily_active_users", "monthly_active_users", "alert_counts_by_book_hour",
                                  "frequent_depositor_counts_by_day", "login_to_deposit_conversion",
                                  "status_counts_by_day", "spread_by_hour_of_day", "ten_minute_batches"])
def test_results_do_not_depend_on_session_time_zone(spark, name):
    job, sql = {p.id: p.values for p in PAIRS}[name]
    folder = tables_dir("sf0.001")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = [tuple(r) for r in job(spark, folder).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    from table_checks import assert_same_rows, duck

    assert_same_rows(rows, duck(folder).execute(sql).fetchall(), name)
