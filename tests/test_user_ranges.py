"""Active users of every range of days, against sets of users, in summaries built in several steps."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from exchange_analytics.plans import user_ranges
from exchange_analytics.plans.user_ranges import extend_summary, users_in_ranges
from exchange_analytics.session import new_workspace
from table_checks import compare_with_sql, tables_dir

FIRST = date(2024, 2, 27)


def test_ranges_equal_sets_of_users(spark, monkeypatch):
    rng = random.Random(3)
    start = datetime(2024, 2, 27)
    rows = [(f"u{rng.randrange(9)}", start + timedelta(minutes=rng.randrange(9 * 1440))) for _ in range(60)]
    rows += [(None, start), ("u1", None), ("u2", start), ("u2", start), ("u3", start - timedelta(days=9))]
    activity = spark.createDataFrame(rows, "user_id string, event_timestamp timestamp")
    root = new_workspace(spark, "test-ranges")
    extend_summary(spark, root, activity, FIRST + timedelta(days=3))
    with monkeypatch.context() as patched:
        # Stopped between its two steps, then repeated.
        publish = user_ranges.publish
        patched.setattr(user_ranges, "publish", lambda *a, **k: publish(*a, **k) if not k else (_ for _ in ()).throw(OSError()))
        try:
            extend_summary(spark, root, activity, FIRST + timedelta(days=4))
        except OSError:
            pass
    for n in (4, 4, 2, 8):
        extend_summary(spark, root, activity, FIRST + timedelta(days=n))
    found = {(r.first_day, r.last_day): r.n_users for r in users_in_ranges(spark, root, FIRST, FIRST + timedelta(days=8)).collect()}
    days = [FIRST + timedelta(days=n) for n in range(9)]
    expected = {
        (a, b): len({u for u, t in rows if u and t and a <= t.date() <= b}) for a in days for b in days if a <= b
    }
    assert found == expected


def test_all_ranges_of_the_transactions(spark):
    folder = tables_dir("odd")
    compare_with_sql(user_ranges.active_users_any_range(spark, folder), user_ranges.ACTIVE_USERS_ANY_RANGE_SQL, folder)
