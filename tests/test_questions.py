"""Business questions with parameters other than the defaults."""

from __future__ import annotations

from table_checks import duck, tables_dir
from exchange_analytics.plans import questions


def test_last_login_known_unknown_and_without_logins(spark):
    folder = tables_dir("odd")
    assert questions.last_login(spark, folder, user_id="no-such-user").count() == 0
    listed_only = duck(folder).execute(
        "SELECT user_id FROM user_ids WHERE user_id NOT IN "
        "(SELECT user_id FROM user_events WHERE event_name = 'login' AND user_id IS NOT NULL) LIMIT 1"
    ).fetchone()[0]
    rows = questions.last_login(spark, folder, user_id=listed_only).collect()
    assert len(rows) == 1 and rows[0]["last_login_tstamp"] is None


def test_questions_take_other_days_and_thresholds(spark):
    folder = tables_dir("sf0.01")
    con = duck(folder)
    n = con.execute(
        "SELECT COUNT(DISTINCT user_id) FROM (SELECT user_id, event_timestamp FROM deposits UNION ALL "
        "SELECT user_id, event_timestamp FROM withdrawals) t WHERE event_timestamp >= TIMESTAMPTZ '2024-03-03 00:00:00+00' "
        "AND event_timestamp < TIMESTAMPTZ '2024-03-04 00:00:00+00'"
    ).fetchone()[0]
    assert questions.active_users_on_day(spark, folder, day="2024-03-03").first()[0] == n
    strict = questions.frequent_depositors(spark, folder).count()
    loose = questions.frequent_depositor_rows(
        questions.load_sources(spark, folder)["deposits"], "2024-07-15", threshold=2
    ).count()
    assert loose >= strict > 0
