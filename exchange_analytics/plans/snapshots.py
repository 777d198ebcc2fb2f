"""Every user's recent activity as it stood at given moments, for training and targeting.

A moment sees only what happened before it, so nothing later leaks into its rows.
Each row of a source works out once which moments count it; rows that the same
moments count are added up by user and day before they are spread over the moments.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchange_analytics.functions import utc_day
from exchange_analytics.functions.times import MICROS_PER_DAY
from exchange_analytics.plans.facts import load_sources

#: Every Monday from 2024-01-08 to 2024-07-29, 00:00 UTC.
MONDAYS = tuple(datetime(2024, 1, 8, tzinfo=timezone.utc) + timedelta(weeks=w) for w in range(30))
RECENT_DAYS = 30
KINDS = ("logins", "deposits", "withdrawals")


def activity_snapshots(
    events: DataFrame, deposits: DataFrame, withdrawals: DataFrame, moments: Sequence[datetime] = MONDAYS, days: int = RECENT_DAYS
) -> DataFrame:
    """One row per moment and user with any login, deposit or withdrawal before it.

    Of an id's rows a moment counts the latest that it sees, for that row's user.
    ``n_logins``, ``n_deposits``, ``n_withdrawals`` and ``n_active_days`` cover the
    ``days`` before the moment, ``last_active_at`` all time before it. Moments are
    aware datetimes; repeated ones count once. Rows without a time are never seen.
    """
    at = sorted({round(m.timestamp() * 1_000_000) for m in moments})
    if not at:
        raise ValueError("no moments given")
    marks = F.array(*map(F.lit, at))

    def reached(time: Column) -> Column:
        """Number of moments up to a time."""
        return F.size(F.filter(marks, lambda m: m <= time))

    none = F.lit(None)
    logins = events.where("event_name = 'login'").select(
        F.lit(0).alias("kind"), "id", "user_id", "event_timestamp",
        none.cast("string").alias("tx_status"), none.cast("string").alias("currency"), none.cast("decimal(28,8)").alias("amount"),
    )
    rows = logins
    for kind, table in ((1, deposits), (2, withdrawals)):
        rows = rows.unionByName(table.select(F.lit(kind).alias("kind"), *[c for c in logins.columns if c != "kind"]))
    versions = Window.partitionBy("kind", "id").orderBy("event_timestamp", "tx_status", "currency", "amount", "user_id")
    time = F.unix_micros("event_timestamp")
    seen = rows.where("event_timestamp IS NOT NULL").withColumn("next", F.lead(time).over(versions)).where("user_id IS NOT NULL")
    seen = seen.select(
        "user_id", "kind", "event_timestamp", utc_day("event_timestamp").alias("day"),
        reached(time).alias("first"),
        F.when(F.col("next").isNull(), len(at)).otherwise(reached(F.col("next"))).alias("stop"),
        reached(time + days * MICROS_PER_DAY).alias("recent_stop"),
    ).where("first < stop")

    counts = [F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    # By user and day, and by the moments that count the rows.
    daily = seen.groupBy("user_id", "day", "first", "stop", "recent_stop").agg(*counts, F.max("event_timestamp").alias("last_active_at"))

    def over_moments(df: DataFrame, stop: Column) -> DataFrame:
        return df.where(F.col("first") < stop).withColumn("moment", F.explode(F.sequence("first", stop - 1)))

    totals = [F.sum(f"n_{name}").alias(f"n_{name}") for name in KINDS]
    recent = over_moments(daily, F.least("stop", "recent_stop")).groupBy("user_id", "moment", "day")
    recent = recent.agg(*totals).groupBy("user_id", "moment").agg(*totals, F.count("*").alias("n_active_days"))
    ever = daily.groupBy("user_id", "first", "stop").agg(F.max("last_active_at").alias("last_active_at"))
    ever = over_moments(ever, F.col("stop")).groupBy("user_id", "moment").agg(F.max("last_active_at").alias("last_active_at"))
    numbers = [*(f"n_{name}" for name in KINDS), "n_active_days"]
    return ever.join(recent, ["user_id", "moment"], "left").select(
        F.timestamp_micros(F.get(marks, F.col("moment"))).alias("snapshot_at"),
        "user_id",
        *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers],
        "last_active_at",
    )


def user_activity_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly snapshots of every user's last thirty days."""
    s = load_sources(spark, tables_dir)
    return activity_snapshots(s["user_events"], s["deposits"], s["withdrawals"])


# DuckDB statement of the weekly snapshots: every moment looks at all rows before it.
USER_ACTIVITY_SNAPSHOTS_SQL = """
WITH moments AS (
    SELECT UNNEST(generate_series(TIMESTAMPTZ '2024-01-08 00:00:00+00', TIMESTAMPTZ '2024-07-29 00:00:00+00', INTERVAL 7 DAY)) AS snapshot_at
), activity AS (
    SELECT 'login' AS kind, id, user_id, event_timestamp, NULL AS tx_status, NULL AS currency, NULL AS amount
    FROM user_events WHERE event_name = 'login'
    UNION ALL SELECT 'deposit', id, user_id, event_timestamp, tx_status, currency, amount FROM deposits
    UNION ALL SELECT 'withdrawal', id, user_id, event_timestamp, tx_status, currency, amount FROM withdrawals
), counted AS (
    SELECT snapshot_at, kind, user_id, event_timestamp, event_timestamp >= snapshot_at - INTERVAL 30 DAY AS recent
    FROM moments JOIN activity ON event_timestamp < snapshot_at
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY snapshot_at, kind, id
        ORDER BY event_timestamp DESC, tx_status DESC NULLS LAST, currency DESC NULLS LAST, amount DESC NULLS LAST, user_id DESC NULLS LAST
    ) = 1
)
SELECT snapshot_at, user_id, COUNT(*) FILTER (recent AND kind = 'login') AS n_logins,
       COUNT(*) FILTER (recent AND kind = 'deposit') AS n_deposits, COUNT(*) FILTER (recent AND kind = 'withdrawal') AS n_withdrawals,
       COUNT(DISTINCT CAST(timezone('UTC', event_timestamp) AS DATE)) FILTER (recent) AS n_active_days,
       MAX(event_timestamp) AS last_active_at
FROM counted WHERE user_id IS NOT NULL GROUP BY snapshot_at, user_id
"""
