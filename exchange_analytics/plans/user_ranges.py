"""Distinct active users between any two days, from a small stored summary.

A user is new to a range of days on their first active day in it, that is, on an
active day whose previous one lies before the range. So the number of users per
active day and previous active day answers every range exactly, and its size
depends on the calendar alone. Beside it, each user's latest active day is kept,
which is all that later days need: no transaction is read twice.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from exchange_analytics.functions import utc_day
from exchange_analytics.functions.times import to_date, ts_literal
from exchange_analytics.plans.storage import current_version, publish, read_folders, write_run
from exchange_analytics.session import new_workspace
from exchange_analytics.sources import read_table

FIRST_DAY, LAST_DAY = "2024-01-01", "2024-07-31"

RETURNS = T.StructType([T.StructField("previous", T.DateType()), T.StructField("n", T.LongType()), T.StructField("day", T.DateType())])
LATEST = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("latest", T.DateType())])


def covered_until(spark: SparkSession, summary_dir: str) -> date | None:
    """The last day that the summary covers."""
    covered = current_version(spark, f"{summary_dir}/latest").followers
    return to_date(covered[0]) if covered else None


def extend_summary(spark: SparkSession, summary_dir: str, activity: DataFrame, until: str | date) -> None:
    """Add the days after the last covered one, up to ``until``, from ``(user_id, event_timestamp)`` rows.

    Rows of other days, and those without a user or time, are left out. A call
    for covered days changes nothing; one that was stopped can be repeated.
    """
    until, covered = to_date(until), covered_until(spark, summary_dir)
    if covered is not None and until <= covered:
        return
    # Stated on the time itself, so that the scan skips other days.
    rows = activity.where(F.col("user_id").isNotNull() & (F.col("event_timestamp") < ts_literal(until + timedelta(days=1))))
    if covered is not None:
        rows = rows.where(F.col("event_timestamp") >= ts_literal(covered + timedelta(days=1)))
    rows = rows.select("user_id", utc_day("event_timestamp").alias("day"))
    latest_path, returns_path = f"{summary_dir}/latest", f"{summary_dir}/returns"
    before = current_version(spark, latest_path)
    known = read_folders(spark, latest_path, before.folders(), LATEST).withColumnRenamed("latest", "day")
    days = rows.distinct().withColumn("new", F.lit(True)).unionByName(known.withColumn("new", F.lit(False)))
    # One row per user and active day.
    by_user = Window.partitionBy("user_id").orderBy("day")
    new = days.withColumn("previous", F.lag("day").over(by_user)).where("new")
    returns = new.groupBy("day", "previous").agg(F.count("*").alias("n"))

    stored = current_version(spark, returns_path)
    written = write_run(returns, returns_path, "day")
    names = {folder.rsplit("/", 1)[-1] for folder in written}
    publish(spark, returns_path, stored, [f for f in stored.partitions if f.rsplit("/", 1)[-1] not in names] + written)
    latest = days.groupBy("user_id").agg(F.max("day").alias("latest"))
    publish(spark, latest_path, before, write_run(latest, latest_path, None), followers=[until.isoformat()])


def users_in_ranges(spark: SparkSession, summary_dir: str, first: str | date, last: str | date) -> DataFrame:
    """``(first_day, last_day, n_users)`` for every range of days between ``first`` and ``last``."""
    folder = f"{summary_dir}/returns"
    first, last = F.lit(to_date(first)), F.lit(to_date(last))
    returns = read_folders(spark, folder, current_version(spark, folder).folders(), RETURNS).where(F.col("day").between(first, last))
    # A user who comes back counts for ranges that begin after the previous active day.
    begins = F.explode(F.sequence(F.greatest(F.date_add("previous", 1), first), "day"))
    arriving = returns.select(begins.alias("first_day"), F.col("day").alias("last_day"), "n")
    arriving = arriving.groupBy("first_day", "last_day").agg(F.sum("n").alias("n"))
    ranges = spark.range(1).select(F.explode(F.sequence(first, last)).alias("first_day"))
    ranges = ranges.select("first_day", F.explode(F.sequence("first_day", last)).alias("last_day"))
    so_far = Window.partitionBy("first_day").orderBy("last_day")
    n_users = F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("long")
    return ranges.join(arriving, ["first_day", "last_day"], "left").select("first_day", "last_day", n_users.alias("n_users"))


def active_users_any_range(
    spark: SparkSession,
    tables_dir: str,
    summary_dir: str | None = None,
    first_day: str | date = FIRST_DAY,
    last_day: str | date = LAST_DAY,
) -> DataFrame:
    """Distinct users with a deposit or withdrawal in every range of days.

    A new summary is built up to the day before the last one, which is then added
    as a daily job would add it.
    """
    root = summary_dir or new_workspace(spark, "user-ranges")
    activity = [read_table(spark, tables_dir, name).select("user_id", "event_timestamp") for name in ("deposits", "withdrawals")]
    activity = activity[0].unionByName(activity[1])
    for day in (to_date(last_day) - timedelta(days=1), last_day):
        extend_summary(spark, root, activity, day)
    return users_in_ranges(spark, root, first_day, last_day)


# DuckDB statement of the default ranges, used to check the job above.
ACTIVE_USERS_ANY_RANGE_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY)) AS DATE) AS day),
active AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', event_timestamp) AS DATE) AS day
  FROM (SELECT user_id, event_timestamp FROM deposits UNION ALL SELECT user_id, event_timestamp FROM withdrawals) t
  WHERE user_id IS NOT NULL)
SELECT a.day AS first_day, b.day AS last_day, COUNT(DISTINCT user_id) AS n_users
FROM days a JOIN days b ON a.day <= b.day LEFT JOIN active ON active.day BETWEEN a.day AND b.day
GROUP BY 1, 2
"""
