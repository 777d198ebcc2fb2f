"""Contradictions between the stored facts and the user dimension."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exchange_analytics.plans.facts import DEPOSIT, LOGIN, WITHDRAWAL, user_dimension
from exchange_analytics.sources import read_table

KINDS = ("login", "deposit", "withdrawal")


def unmatched_records(transactions: DataFrame, activity: DataFrame) -> DataFrame:
    """Transactions that one fact holds and the other lacks, found in one grouped pass."""
    sides = transactions.select(F.col("tx_id").alias("id"), "event_type", F.lit(True).alias("transaction")).unionByName(
        activity.select(F.col("event_id").alias("id"), "event_type", F.lit(False).alias("transaction"))
    )
    held = sides.groupBy("id", "event_type").agg(
        F.bool_or("transaction").alias("in_transactions"), F.bool_or(~F.col("transaction")).alias("in_activity")
    )
    check = F.when(~F.col("in_activity"), F.lit("missing_activity")).when(
        ~F.col("in_transactions") & F.col("event_type").isin(DEPOSIT, WITHDRAWAL), F.lit("missing_transaction")
    )
    key = F.concat(F.col("id").cast("string"), "event_type")
    return held.select(check.alias("check_name"), key.alias("record_key")).where(F.col("check_name").isNotNull())


def unknown_users(transactions: DataFrame, activity: DataFrame, users: DataFrame) -> DataFrame:
    """Users of either fact that the dimension lacks."""
    active = transactions.select("user_id").unionByName(activity.select("user_id")).dropna().distinct()
    missing = active.join(users.select("user_id"), "user_id", "left_anti")
    return missing.select(F.lit("missing_user").alias("check_name"), F.col("user_id").alias("record_key"))


def narrow_times(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Users with activity outside the first and last times that the dimension states."""
    seen = user_dimension(activity.where(F.col("event_type").isin(LOGIN, DEPOSIT, WITHDRAWAL)), None).alias("seen")

    def outside(kind: str) -> Column:
        first, last = f"first_{kind}_tstamp", f"last_{kind}_tstamp"
        early = F.col(f"seen.{first}") < F.col(f"stated.{first}")
        late = F.col(f"seen.{last}") > F.col(f"stated.{last}")
        # A comparison with a missing time is NULL, which here means outside.
        return F.col(f"seen.{first}").isNotNull() & F.coalesce(early | late, F.lit(True))

    both = seen.join(users.alias("stated"), "user_id")
    found = both.where(reduce(Column.__or__, [outside(kind) for kind in KINDS]))
    return found.select(F.lit("narrow_times").alias("check_name"), F.col("user_id").alias("record_key")).distinct()


def warehouse_integrity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and users on which the stored warehouse tables contradict each other."""
    transactions = read_table(spark, tables_dir, "stored_active_users")
    activity = read_table(spark, tables_dir, "stored_system_activity")
    users = read_table(spark, tables_dir, "stored_dim_users")
    return (
        unmatched_records(transactions, activity)
        .unionByName(unknown_users(transactions, activity, users))
        .unionByName(narrow_times(activity, users))
    )


# DuckDB statement of the violations, used to check the job above.
WAREHOUSE_INTEGRITY_VIOLATIONS_SQL = """
SELECT DISTINCT 'missing_activity' AS check_name, CAST(tx_id AS VARCHAR) || event_type AS record_key
FROM stored_active_users t
WHERE NOT EXISTS (SELECT 1 FROM stored_system_activity a WHERE a.event_id = t.tx_id AND a.event_type = t.event_type)
UNION ALL
SELECT DISTINCT 'missing_transaction', CAST(event_id AS VARCHAR) || event_type
FROM stored_system_activity a
WHERE event_type IN ('DEPOSIT', 'WITHDRAWAL')
  AND NOT EXISTS (SELECT 1 FROM stored_active_users t WHERE a.event_id = t.tx_id AND a.event_type = t.event_type)
UNION ALL
SELECT DISTINCT 'missing_user', user_id
FROM (SELECT user_id FROM stored_active_users UNION SELECT user_id FROM stored_system_activity) u
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_dim_users d WHERE d.user_id = u.user_id)
UNION ALL
SELECT DISTINCT 'narrow_times', d.user_id
FROM stored_dim_users d JOIN stored_system_activity a ON a.user_id = d.user_id
WHERE a.event_tstamp IS NOT NULL AND CASE a.event_type
  WHEN 'LOGIN' THEN NOT COALESCE(a.event_tstamp BETWEEN d.first_login_tstamp AND d.last_login_tstamp, FALSE)
  WHEN 'DEPOSIT' THEN NOT COALESCE(a.event_tstamp BETWEEN d.first_deposit_tstamp AND d.last_deposit_tstamp, FALSE)
  WHEN 'WITHDRAWAL'
    THEN NOT COALESCE(a.event_tstamp BETWEEN d.first_withdrawal_tstamp AND d.last_withdrawal_tstamp, FALSE)
  ELSE FALSE END
"""
