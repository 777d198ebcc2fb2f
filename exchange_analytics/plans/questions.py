"""The warehouse's business questions.

Each question has a DataFrame function over warehouse-shaped inputs and a job
``(spark, tables_dir)`` that builds those inputs lazily from the sources and
asks it with the default parameters. Day filters are written as timestamp
ranges so they reach the Parquet scans as pushed filters.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exchange_analytics.functions import ts_literal
from exchange_analytics.functions.times import to_date, to_utc_datetime
from exchange_analytics.operators import current_transactions
from exchange_analytics.plans import defaults
from exchange_analytics.plans.facts import (
    DEPOSIT,
    LOGIN,
    WITHDRAWAL,
    activity_fact,
    activity_rows,
    load_sources,
    logins,
    transactions_fact,
    user_dimension,
)


def on_day(ts: str, day) -> Column:
    """``ts`` falls on the UTC calendar day ``day``."""
    start = to_utc_datetime(to_date(day))
    return (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(start + timedelta(days=1)))


def between_days(ts: str, first_day, last_day) -> Column:
    """``ts`` falls on a UTC day from ``first_day`` to ``last_day``, both included."""
    start = to_utc_datetime(to_date(first_day))
    end = to_utc_datetime(to_date(last_day)) + timedelta(days=1)
    return (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end))


# Questions over the warehouse shape -----------------------------------------


def count_active_users(fct_active_users: DataFrame, day) -> DataFrame:
    """Distinct users with a deposit or withdrawal on ``day`` (any status)."""
    return fct_active_users.where(on_day("event_tstamp", day)).agg(
        F.count_distinct("user_id").alias("n_users")
    )


def users_without_deposit_rows(dim_users: DataFrame) -> DataFrame:
    """Known users whose first deposit time is NULL."""
    return dim_users.where(F.col("first_deposit_tstamp").isNull()).select("user_id")


def count_users_without_deposit(dim_users: DataFrame) -> DataFrame:
    return users_without_deposit_rows(dim_users).agg(F.count_distinct("user_id").alias("n_users"))


def frequent_depositor_rows(deposits: DataFrame, day, threshold: int = defaults.FREQUENT_DEPOSITS) -> DataFrame:
    """Users with more than ``threshold`` deposit ids whose current row is before ``day``.

    The day itself is excluded; every status counts.
    """
    cutoff = ts_literal(to_date(day))
    current = current_transactions(deposits)
    return (
        current.where((F.col("event_timestamp") < cutoff) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("id").alias("n_deposits"))
        .where(F.col("n_deposits") > F.lit(threshold))
    )


def last_login_of(dim_users: DataFrame, user_id: str) -> DataFrame:
    """``(user_id, last_login_tstamp)`` for a known user; no row for an unknown one."""
    return dim_users.where(F.col("user_id") == F.lit(user_id)).select("user_id", "last_login_tstamp")


def logins_between_of(activity: DataFrame, user_id: str | None, first_day, last_day) -> DataFrame:
    """Distinct login instants per user between two days (both included).

    ``activity`` is shaped as ``fct_system_activity``; ``user_id=None`` asks
    for every user at once.
    """
    rows = activity.where((F.col("event_type") == F.lit(LOGIN)) & between_days("event_tstamp", first_day, last_day))
    rows = rows.where(F.col("user_id").isNotNull())
    if user_id is not None:
        rows = rows.where(F.col("user_id") == F.lit(user_id))
    return rows.groupBy("user_id").agg(F.count_distinct("event_tstamp").alias("n_logins"))


def count_currencies(fct_active_users: DataFrame, event_type: str, day) -> DataFrame:
    """Distinct currencies (as stored) of one transaction type on ``day``."""
    return fct_active_users.where(
        (F.col("event_type") == F.lit(event_type)) & on_day("event_tstamp", day)
    ).agg(F.count_distinct("currency").alias("n_currencies"))


def deposit_total(deposits: DataFrame, currency: str, day) -> DataFrame:
    """Exact total and id count of deposits in ``currency`` on ``day``, by current row.

    Only ids with some row matching the currency and day can have a matching
    current row, so just those ids are reduced to their current row: the
    semi join keeps the dedupe shuffle to the candidates.
    """
    match = (F.col("currency") == F.lit(currency)) & on_day("event_timestamp", day)
    candidates = deposits.where(match).select("id").distinct()
    current = current_transactions(deposits.join(candidates, "id", "left_semi"))
    return current.where(match).agg(
        F.sum("amount").cast("decimal(38,8)").alias("total_amount"), F.count("id").alias("n_deposits")
    )


def most_active_user(events: DataFrame) -> str | None:
    """The user with the most app events (ties: the smallest id); one scalar."""
    row = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("user_id").asc())
        .select("user_id")
        .first()
    )
    return row[0] if row else None


# Jobs with the default parameters -------------------------------------------


def _fct_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = load_sources(spark, tables_dir)
    return transactions_fact(src["deposits"], src["withdrawals"], defaults.LOAD_STAMP)


def _dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = load_sources(spark, tables_dir)
    activity = activity_rows(src["user_events"], src["deposits"], src["withdrawals"])
    return user_dimension(activity, src["user_ids"], defaults.LOAD_STAMP)


def active_users_on_day(spark: SparkSession, tables_dir: str, day=defaults.QUESTION_DAY) -> DataFrame:
    """How many users made a deposit or a withdrawal on a day."""
    return count_active_users(_fct_active_users(spark, tables_dir), day)


def users_without_deposit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which known users have never made a deposit."""
    return users_without_deposit_rows(_dim_users(spark, tables_dir))


def users_without_deposit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many known users have never made a deposit."""
    return count_users_without_deposit(_dim_users(spark, tables_dir))


def frequent_depositors(spark: SparkSession, tables_dir: str, day=defaults.QUESTION_DAY) -> DataFrame:
    """Which users made more than five deposits before a day."""
    return frequent_depositor_rows(load_sources(spark, tables_dir)["deposits"], day)


def last_login(spark: SparkSession, tables_dir: str, user_id: str | None = None) -> DataFrame:
    """When a user last logged in (default user: the one with the most app events)."""
    src = load_sources(spark, tables_dir)
    user = user_id if user_id is not None else most_active_user(src["user_events"])
    return last_login_of(_dim_users(spark, tables_dir), user)


def logins_between(
    spark: SparkSession,
    tables_dir: str,
    user_id: str | None = None,
    first_day=defaults.LOGIN_RANGE[0],
    last_day=defaults.LOGIN_RANGE[1],
) -> DataFrame:
    """How many distinct times a user logged in between two days."""
    src = load_sources(spark, tables_dir)
    user = user_id if user_id is not None else most_active_user(src["user_events"])
    activity = activity_fact(src["user_events"], src["deposits"], src["withdrawals"], defaults.LOAD_STAMP)
    return logins_between_of(activity, user, first_day, last_day)


def login_counts_between_all_users(
    spark: SparkSession, tables_dir: str, first_day=defaults.LOGIN_RANGE[0], last_day=defaults.LOGIN_RANGE[1]
) -> DataFrame:
    """Distinct login count between two days for every user at once."""
    src = load_sources(spark, tables_dir)
    rows = logins(src["user_events"]).select(
        "user_id", F.lit(LOGIN).alias("event_type"), F.col("event_timestamp").alias("event_tstamp")
    )
    return logins_between_of(rows, None, first_day, last_day)


def deposit_currencies_on_day(spark: SparkSession, tables_dir: str, day=defaults.QUESTION_DAY) -> DataFrame:
    """Number of distinct currencies deposited on a day."""
    return count_currencies(_fct_active_users(spark, tables_dir), DEPOSIT, day)


def withdrawal_currencies_on_day(spark: SparkSession, tables_dir: str, day=defaults.QUESTION_DAY) -> DataFrame:
    """Number of distinct currencies withdrawn on a day."""
    return count_currencies(_fct_active_users(spark, tables_dir), WITHDRAWAL, day)


def deposit_total_on_day(
    spark: SparkSession, tables_dir: str, currency: str = defaults.QUESTION_CURRENCY, day=defaults.QUESTION_DAY
) -> DataFrame:
    """Total amount deposited in one currency on a day."""
    return deposit_total(load_sources(spark, tables_dir)["deposits"], currency, day)


def first_last_deposit_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest deposit time over the whole table; NULLs when none."""
    deposits = load_sources(spark, tables_dir)["deposits"]
    return deposits.agg(F.min("event_timestamp").alias("first_ts"), F.max("event_timestamp").alias("last_ts"))


# DuckDB statements of the same questions, over the source tables, used to
# check the jobs above.

ACTIVE_USERS_ON_DAY_SQL = """
SELECT COUNT(DISTINCT user_id) AS n_users
FROM (SELECT user_id, event_timestamp FROM deposits
      UNION ALL SELECT user_id, event_timestamp FROM withdrawals) t
WHERE event_timestamp >= TIMESTAMPTZ '2024-07-15 00:00:00+00'
  AND event_timestamp <  TIMESTAMPTZ '2024-07-16 00:00:00+00'
"""

KNOWN_USERS_SQL = """
SELECT user_id FROM user_ids
UNION SELECT user_id FROM user_events WHERE event_name = 'login'
UNION SELECT user_id FROM deposits
UNION SELECT user_id FROM withdrawals
"""

USERS_WITHOUT_DEPOSIT_SQL = f"""
SELECT k.user_id FROM ({KNOWN_USERS_SQL}) k
WHERE k.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM deposits d
                  WHERE d.user_id = k.user_id AND d.event_timestamp IS NOT NULL)
"""

USERS_WITHOUT_DEPOSIT_COUNT_SQL = f"SELECT COUNT(*) AS n_users FROM ({USERS_WITHOUT_DEPOSIT_SQL}) u"

CURRENT_DEPOSITS_SQL = """
SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY id
    ORDER BY event_timestamp DESC NULLS LAST, tx_status DESC NULLS LAST, currency DESC NULLS LAST,
             amount DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
  FROM deposits) WHERE rn = 1
"""

FREQUENT_DEPOSITORS_SQL = f"""
SELECT user_id, COUNT(*) AS n_deposits FROM ({CURRENT_DEPOSITS_SQL}) c
WHERE event_timestamp < TIMESTAMPTZ '2024-07-15 00:00:00+00' AND user_id IS NOT NULL
GROUP BY user_id HAVING COUNT(*) > 5
"""

MOST_ACTIVE_USER_SQL = """
SELECT user_id FROM user_events WHERE user_id IS NOT NULL
GROUP BY user_id ORDER BY COUNT(*) DESC, user_id ASC LIMIT 1
"""

LAST_LOGIN_SQL = f"""
SELECT k.user_id,
       (SELECT MAX(e.event_timestamp) FROM user_events e
        WHERE e.user_id = k.user_id AND e.event_name = 'login') AS last_login_tstamp
FROM ({KNOWN_USERS_SQL}) k
WHERE k.user_id = ({MOST_ACTIVE_USER_SQL})
"""

LOGINS_BETWEEN_SQL = f"""
SELECT user_id, COUNT(DISTINCT event_timestamp) AS n_logins FROM user_events
WHERE event_name = 'login' AND user_id = ({MOST_ACTIVE_USER_SQL})
  AND event_timestamp >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND event_timestamp <  TIMESTAMPTZ '2024-07-16 00:00:00+00'
GROUP BY user_id
"""

LOGIN_COUNTS_BETWEEN_ALL_USERS_SQL = """
SELECT user_id, COUNT(DISTINCT event_timestamp) AS n_logins FROM user_events
WHERE event_name = 'login' AND user_id IS NOT NULL
  AND event_timestamp >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND event_timestamp <  TIMESTAMPTZ '2024-07-16 00:00:00+00'
GROUP BY user_id
"""

DEPOSIT_CURRENCIES_ON_DAY_SQL = """
SELECT COUNT(DISTINCT currency) AS n_currencies FROM deposits
WHERE event_timestamp >= TIMESTAMPTZ '2024-07-15 00:00:00+00'
  AND event_timestamp <  TIMESTAMPTZ '2024-07-16 00:00:00+00'
"""

WITHDRAWAL_CURRENCIES_ON_DAY_SQL = DEPOSIT_CURRENCIES_ON_DAY_SQL.replace("FROM deposits", "FROM withdrawals")

DEPOSIT_TOTAL_ON_DAY_SQL = f"""
SELECT CAST(SUM(amount) AS DECIMAL(38,8)) AS total_amount, COUNT(*) AS n_deposits
FROM ({CURRENT_DEPOSITS_SQL}) c
WHERE currency = 'mxn'
  AND event_timestamp >= TIMESTAMPTZ '2024-07-15 00:00:00+00'
  AND event_timestamp <  TIMESTAMPTZ '2024-07-16 00:00:00+00'
"""

FIRST_LAST_DEPOSIT_OVERALL_SQL = """
SELECT MIN(event_timestamp) AS first_ts, MAX(event_timestamp) AS last_ts FROM deposits
"""
