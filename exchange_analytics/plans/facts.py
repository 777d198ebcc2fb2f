"""Shaping the warehouse: the two facts and the user dimension.

``fct_active_users`` holds one row per deposit or withdrawal record,
``fct_system_activity`` one row per login, deposit or withdrawal, and
``dim_users`` one row per known user with first and last times per activity.
All three are projections and one grouped aggregate; nothing is collected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exchange_analytics import schemas
from exchange_analytics.functions import composite_key, load_stamp, normalize_label, surrogate_key
from exchange_analytics.plans import defaults
from exchange_analytics.plans.storage import read_back, write_table
from exchange_analytics.session import new_workspace
from exchange_analytics.sources import read_table

DEPOSIT, WITHDRAWAL, LOGIN = "DEPOSIT", "WITHDRAWAL", "LOGIN"
LOGIN_COMPLETED = "COMPLETED"
# The event name that counts as a login: exact and case-sensitive, so
# 'Login' or ' login' do not qualify.
LOGIN_EVENT = "login"


def stamp_column(loaded_at: str | datetime | Column | None) -> Column:
    """The load stamp as a literal; a Column (e.g. the write time of a stream) is used as is."""
    if isinstance(loaded_at, Column):
        return loaded_at
    return F.lit(load_stamp(loaded_at))


def logins(events: DataFrame, login_event: str = LOGIN_EVENT) -> DataFrame:
    """App events whose name is exactly the login name."""
    return events.where(F.col("event_name") == F.lit(login_event))


def transactions_fact(deposits: DataFrame, withdrawals: DataFrame, loaded_at=None) -> DataFrame:
    """``fct_active_users`` rows: every deposit and withdrawal record, repeats kept.

    ``rec_code`` is the MD5 of the id alone, so a deposit and a withdrawal
    sharing an id share it; the table's key is ``(rec_code, event_type)``.
    """
    stamp = stamp_column(loaded_at)

    def shape(df: DataFrame, event_type: str) -> DataFrame:
        return df.select(
            surrogate_key("id").alias("rec_code"),
            F.col("user_id"),
            F.col("id").alias("tx_id"),
            F.col("event_timestamp").alias("event_tstamp"),
            F.lit(event_type).alias("event_type"),
            normalize_label("tx_status").alias("event_status"),
            F.col("currency"),
            F.col("amount"),
            stamp.alias("created_at"),
        )

    return shape(deposits, DEPOSIT).unionByName(shape(withdrawals, WITHDRAWAL))


def activity_fact(
    events: DataFrame, deposits: DataFrame, withdrawals: DataFrame, loaded_at=None, login_event: str = LOGIN_EVENT
) -> DataFrame:
    """``fct_system_activity`` rows: logins, deposits and withdrawals in one shape.

    ``rec_code`` is the MD5 of the id's text followed by the type.
    """
    stamp = stamp_column(loaded_at)
    login_rows = logins(events, login_event).select(
        composite_key("id", F.lit(LOGIN)).alias("rec_code"),
        F.col("user_id"),
        F.col("id").alias("event_id"),
        F.col("event_timestamp").alias("event_tstamp"),
        F.lit(LOGIN).alias("event_type"),
        F.lit(LOGIN_COMPLETED).alias("event_status"),
        stamp.alias("created_at"),
    )

    def shape(df: DataFrame, event_type: str) -> DataFrame:
        return df.select(
            composite_key("id", F.lit(event_type)).alias("rec_code"),
            F.col("user_id"),
            F.col("id").alias("event_id"),
            F.col("event_timestamp").alias("event_tstamp"),
            F.lit(event_type).alias("event_type"),
            normalize_label("tx_status").alias("event_status"),
            stamp.alias("created_at"),
        )

    return login_rows.unionByName(shape(deposits, DEPOSIT)).unionByName(shape(withdrawals, WITHDRAWAL))


def activity_rows(events: DataFrame, deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """``(user_id, event_type, event_tstamp)`` over logins, deposits and withdrawals."""

    def pick(df: DataFrame, event_type: str) -> DataFrame:
        return df.select(
            "user_id", F.lit(event_type).alias("event_type"), F.col("event_timestamp").alias("event_tstamp")
        )

    return pick(logins(events), LOGIN).unionByName(pick(deposits, DEPOSIT)).unionByName(pick(withdrawals, WITHDRAWAL))


def first_last_times() -> list[Column]:
    """The first and last time of each type of activity, as aggregates over ``(event_type, event_tstamp)``."""

    def when_type(t: str) -> Column:
        return F.when(F.col("event_type") == F.lit(t), F.col("event_tstamp"))

    return [
        F.min(when_type(LOGIN)).alias("first_login_tstamp"),
        F.max(when_type(LOGIN)).alias("last_login_tstamp"),
        F.min(when_type(DEPOSIT)).alias("first_deposit_tstamp"),
        F.max(when_type(DEPOSIT)).alias("last_deposit_tstamp"),
        F.min(when_type(WITHDRAWAL)).alias("first_withdrawal_tstamp"),
        F.max(when_type(WITHDRAWAL)).alias("last_withdrawal_tstamp"),
    ]


def user_dimension(activity: DataFrame, users: DataFrame | None, loaded_at=None) -> DataFrame:
    """``dim_users``: every user of ``activity`` or ``users``, once.

    ``activity`` is ``(user_id, event_type, event_tstamp)``. One grouped pass
    computes all six first/last times (NULL times ignored; NULL when the user
    has no timed row of that type); partial aggregation absorbs hot users.
    """
    rows = activity.select("user_id", "event_type", "event_tstamp")
    if users is not None:
        rows = rows.unionByName(
            users.select(
                "user_id",
                F.lit(None).cast("string").alias("event_type"),
                F.lit(None).cast("timestamp").alias("event_tstamp"),
            )
        )

    summary = rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*first_last_times())
    return summary.select(
        "user_id",
        surrogate_key("user_id").alias("rec_code"),
        "first_login_tstamp",
        "last_login_tstamp",
        "first_deposit_tstamp",
        "last_deposit_tstamp",
        "first_withdrawal_tstamp",
        "last_withdrawal_tstamp",
        stamp_column(loaded_at).alias("created_at"),
    )


def load_sources(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four warehouse sources, conformed to their declared schemas."""
    return {name: read_table(spark, tables_dir, name) for name in ("deposits", "withdrawals", "user_events", "user_ids")}


# Jobs ----------------------------------------------------------------------


def fct_active_users_first_load(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, loaded_at=defaults.LOAD_STAMP
) -> DataFrame:
    """First load of the transaction fact; writes it partitioned by event day and reads it back."""
    src = load_sources(spark, tables_dir)
    fact = transactions_fact(src["deposits"], src["withdrawals"], loaded_at)
    path = f"{warehouse_dir or new_workspace(spark, 'warehouse')}/fct_active_users"
    write_table(fact, path, "event_tstamp")
    return read_back(spark, path, schemas.FCT_ACTIVE_USERS)


def fct_system_activity_first_load(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, loaded_at=defaults.LOAD_STAMP
) -> DataFrame:
    """First load of the activity fact; writes it partitioned by event day and reads it back."""
    src = load_sources(spark, tables_dir)
    fact = activity_fact(src["user_events"], src["deposits"], src["withdrawals"], loaded_at)
    path = f"{warehouse_dir or new_workspace(spark, 'warehouse')}/fct_system_activity"
    write_table(fact, path, "event_tstamp")
    return read_back(spark, path, schemas.FCT_SYSTEM_ACTIVITY)


def dim_users_first_load(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, loaded_at=defaults.LOAD_STAMP
) -> DataFrame:
    """The user dimension built from the sources; written, then read back."""
    src = load_sources(spark, tables_dir)
    dim = user_dimension(
        activity_rows(src["user_events"], src["deposits"], src["withdrawals"]), src["user_ids"], loaded_at
    )
    path = f"{warehouse_dir or new_workspace(spark, 'warehouse')}/dim_users"
    write_table(dim, path)
    return read_back(spark, path, schemas.DIM_USERS)


def dim_users_from_activity_fact(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, loaded_at=defaults.LOAD_STAMP
) -> DataFrame:
    """The user dimension rebuilt from the stored activity fact and the user list."""
    activity = read_table(spark, tables_dir, "stored_system_activity")
    users = read_table(spark, tables_dir, "user_ids")
    dim = user_dimension(activity, users, loaded_at)
    path = f"{warehouse_dir or new_workspace(spark, 'warehouse')}/dim_users"
    write_table(dim, path)
    return read_back(spark, path, schemas.DIM_USERS)


# DuckDB statements of the first loads, over the source tables, used to check
# the jobs above. The load stamp is the default one.

_WS = r"'^[\s\p{Z}]+|[\s\p{Z}]+$'"
_STAMP = "TIMESTAMPTZ '2024-08-01 03:00:00+00'"


def _status_sql(col: str) -> str:
    return f"upper(regexp_replace({col}, {_WS}, '', 'g'))"


FCT_ACTIVE_USERS_FIRST_LOAD_SQL = f"""
SELECT md5(CAST(id AS VARCHAR)) AS rec_code, user_id, id AS tx_id, event_timestamp AS event_tstamp,
       'DEPOSIT' AS event_type, {_status_sql('tx_status')} AS event_status, currency, amount,
       {_STAMP} AS created_at FROM deposits
UNION ALL
SELECT md5(CAST(id AS VARCHAR)), user_id, id, event_timestamp, 'WITHDRAWAL', {_status_sql('tx_status')},
       currency, amount, {_STAMP} FROM withdrawals
"""

FCT_SYSTEM_ACTIVITY_FIRST_LOAD_SQL = f"""
SELECT md5(CAST(id AS VARCHAR) || 'LOGIN') AS rec_code, user_id, id AS event_id,
       event_timestamp AS event_tstamp, 'LOGIN' AS event_type, 'COMPLETED' AS event_status,
       {_STAMP} AS created_at
FROM user_events WHERE event_name = 'login'
UNION ALL
SELECT md5(CAST(id AS VARCHAR) || 'DEPOSIT'), user_id, id, event_timestamp, 'DEPOSIT',
       {_status_sql('tx_status')}, {_STAMP} FROM deposits
UNION ALL
SELECT md5(CAST(id AS VARCHAR) || 'WITHDRAWAL'), user_id, id, event_timestamp, 'WITHDRAWAL',
       {_status_sql('tx_status')}, {_STAMP} FROM withdrawals
"""


def _dimension_sql(activity_sql: str) -> str:
    return f"""
WITH a AS ({activity_sql}),
u AS (SELECT user_id FROM a UNION SELECT user_id FROM user_ids)
SELECT u.user_id, md5(u.user_id) AS rec_code,
       MIN(CASE WHEN a.t = 'LOGIN' THEN a.ts END) AS first_login_tstamp,
       MAX(CASE WHEN a.t = 'LOGIN' THEN a.ts END) AS last_login_tstamp,
       MIN(CASE WHEN a.t = 'DEPOSIT' THEN a.ts END) AS first_deposit_tstamp,
       MAX(CASE WHEN a.t = 'DEPOSIT' THEN a.ts END) AS last_deposit_tstamp,
       MIN(CASE WHEN a.t = 'WITHDRAWAL' THEN a.ts END) AS first_withdrawal_tstamp,
       MAX(CASE WHEN a.t = 'WITHDRAWAL' THEN a.ts END) AS last_withdrawal_tstamp,
       {_STAMP} AS created_at
FROM u LEFT JOIN a ON a.user_id = u.user_id
WHERE u.user_id IS NOT NULL
GROUP BY u.user_id
"""


DIM_USERS_FIRST_LOAD_SQL = _dimension_sql(
    """
SELECT user_id, 'LOGIN' AS t, event_timestamp AS ts FROM user_events WHERE event_name = 'login'
UNION ALL SELECT user_id, 'DEPOSIT', event_timestamp FROM deposits
UNION ALL SELECT user_id, 'WITHDRAWAL', event_timestamp FROM withdrawals
"""
)

DIM_USERS_FROM_ACTIVITY_FACT_SQL = _dimension_sql(
    "SELECT user_id, event_type AS t, event_tstamp AS ts FROM stored_system_activity"
)
