"""Reports on account activity over the whole history.

Distinct counts are reduced in two steps (per day and user, then per day),
so partial aggregation absorbs a hot account before any shuffle. Ordered
per-user work runs over per-day or per-month summaries, whose row count per
user is bounded by the calendar; the only windows over a whole result run on
one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchange_analytics.functions import month_start, normalize_label, utc_day, week_start
from exchange_analytics.functions.times import to_date
from exchange_analytics.operators import current_transactions, gap_sessions
from exchange_analytics.plans import defaults
from exchange_analytics.plans.facts import DEPOSIT, WITHDRAWAL, load_sources, logins


def _typed(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Both transaction tables stacked, with ``event_type`` by table."""
    return deposits.withColumn("event_type", F.lit(DEPOSIT)).unionByName(
        withdrawals.withColumn("event_type", F.lit(WITHDRAWAL))
    )


def _current_typed(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Current rows (each id once) of each table, stacked with ``event_type``."""
    return _typed(current_transactions(deposits), current_transactions(withdrawals))


def active_users_by_period(deposits: DataFrame, withdrawals: DataFrame, period: Column, name: str) -> DataFrame:
    """Distinct users per period, in total and per kind.

    ``period`` is an expression over ``event_timestamp``. Every period with a
    timed row appears, even when all its rows lack a user.
    """
    rows = _typed(deposits, withdrawals).where(F.col("event_timestamp").isNotNull())
    per_user = rows.groupBy(period.alias(name), F.col("user_id")).agg(
        F.max(F.col("event_type") == F.lit(DEPOSIT)).alias("_dep"),
        F.max(F.col("event_type") == F.lit(WITHDRAWAL)).alias("_wd"),
    )
    return per_user.groupBy(name).agg(
        F.count("user_id").alias("n_users"),
        F.count(F.when(F.col("_dep"), F.col("user_id"))).alias("n_depositors"),
        F.count(F.when(F.col("_wd"), F.col("user_id"))).alias("n_withdrawers"),
    )


def approx_active_users_by_day(deposits: DataFrame, withdrawals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily distinct users estimated with HyperLogLog++ in one aggregation pass."""
    rows = _typed(deposits, withdrawals).where(F.col("event_timestamp").isNotNull())
    return rows.groupBy(utc_day("event_timestamp").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("n_users_approx")
    )


def rolling_active_users(deposits: DataFrame, withdrawals: DataFrame, days: int = 30) -> DataFrame:
    """Distinct users active in the trailing ``days`` days, for every day of the history.

    A user active on day ``d`` covers ``[d, d + days)``; consecutive active
    days of one user are clipped so the covered spans do not overlap, which
    turns the distinct count into a running sum of +1/-1 day deltas.
    """
    rows = _typed(deposits, withdrawals).where(F.col("event_timestamp").isNotNull())
    timed_days = rows.select(utc_day("event_timestamp").alias("day"))
    pairs = (
        rows.where(F.col("user_id").isNotNull())
        .select("user_id", utc_day("event_timestamp").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("user_id").orderBy("day")
    spans = pairs.withColumn("_next", F.lead("day").over(w)).withColumn(
        "_end", F.least(F.date_add("day", days), F.coalesce(F.col("_next"), F.date_add("day", days)))
    )
    deltas = (
        spans.select(F.col("day"), F.lit(1).alias("d"))
        .unionByName(spans.select(F.col("_end").alias("day"), F.lit(-1).alias("d")))
        .groupBy("day")
        .agg(F.sum("d").alias("d"))
    )
    bounds = timed_days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # One row per calendar day: the running sum over days is a small, bounded window.
    daily = calendar.join(deltas, "day", "left").fillna(0, ["d"])
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", F.sum("d").over(running).cast("long").alias("n_users"))


def transaction_totals(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Per UTC day, type and currency: id count and exact amount sum, by current row."""
    rows = _current_typed(deposits, withdrawals).where(F.col("event_timestamp").isNotNull())
    return rows.groupBy(utc_day("event_timestamp").alias("day"), "event_type", "currency").agg(
        F.count("id").alias("n_tx"), F.sum("amount").cast("decimal(38,8)").alias("total_amount")
    )


def currencies_per_day(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Distinct currencies (as stored) per UTC day and type; may be 0."""
    rows = _typed(deposits, withdrawals).where(F.col("event_timestamp").isNotNull())
    return rows.groupBy(utc_day("event_timestamp").alias("day"), "event_type").agg(
        F.count_distinct("currency").alias("n_currencies")
    )


def frequent_depositors_per_day(
    deposits: DataFrame, first_day, last_day, threshold: int = defaults.FREQUENT_DEPOSITS
) -> DataFrame:
    """For each day D, users with more than ``threshold`` current deposits before D.

    Per user and day the deposits are counted, a running count over the
    user's days finds the day the threshold is crossed, and the user counts
    from the next day on.
    """
    current = current_transactions(deposits).where(
        F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    per_day = current.groupBy("user_id", utc_day("event_timestamp").alias("day")).agg(F.count("id").alias("n"))
    w = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    crossed = (
        per_day.withColumn("cum", F.sum("n").over(w))
        .where(F.col("cum") > F.lit(threshold))
        .groupBy("user_id")
        .agg(F.min("day").alias("crossed"))
    )
    lo, hi = to_date(first_day), to_date(last_day)
    # Users already frequent before the first reported day count from that day.
    becomes = crossed.groupBy(F.greatest(F.date_add("crossed", 1), F.lit(lo)).alias("day")).agg(
        F.count(F.lit(1)).alias("d")
    )
    spark = deposits.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))
    daily = calendar.join(becomes, "day", "left").fillna(0, ["d"])
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", F.sum("d").over(running).cast("long").alias("n_users"))


def net_flows(deposits: DataFrame, withdrawals: DataFrame, status: str = "COMPLETE") -> DataFrame:
    """Completed deposits minus completed withdrawals per user and currency.

    Both tables are stacked with signed columns and summed in a single
    aggregation (no join).
    """
    zero = F.lit(0).cast("decimal(28,8)")

    def kept(df: DataFrame) -> DataFrame:
        return current_transactions(df).where(
            (normalize_label("tx_status") == F.lit(status))
            & F.col("user_id").isNotNull()
            & F.col("currency").isNotNull()
            & F.col("amount").isNotNull()
        )

    rows = (
        kept(deposits)
        .select("user_id", "currency", F.col("amount").alias("dep"), zero.alias("wd"))
        .unionByName(kept(withdrawals).select("user_id", "currency", zero.alias("dep"), F.col("amount").alias("wd")))
    )
    # The net is summed from per-row differences: subtracting two decimal(38,8)
    # sums would overflow the precision and round to seven places.
    return rows.groupBy("user_id", "currency").agg(
        F.sum("dep").cast("decimal(38,8)").alias("deposited"),
        F.sum("wd").cast("decimal(38,8)").alias("withdrawn"),
        F.sum(F.col("dep") - F.col("wd")).cast("decimal(38,8)").alias("net"),
    )


def top_depositors(deposits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the largest deposit totals per currency.

    ``row_number() <= k`` lets Spark cut each map partition to ``k`` rows per
    currency before the shuffle, so a currency's final window sees at most
    ``k`` rows per partition, however many users it has.
    """
    rows = current_transactions(deposits).where(
        F.col("currency").isNotNull() & F.col("user_id").isNotNull() & F.col("amount").isNotNull()
    )
    totals = rows.groupBy("currency", "user_id").agg(F.sum("amount").cast("decimal(38,8)").alias("total_amount"))
    w = Window.partitionBy("currency").orderBy(F.col("total_amount").desc(), F.col("user_id").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
    return ranked.select("currency", F.col("rank").cast("int").alias("rank"), "user_id", "total_amount")


def login_conversion(events: DataFrame, deposits: DataFrame, days: int = 7) -> DataFrame:
    """Weekly cohorts by first login; share with a first deposit within ``days`` of it."""
    none = F.lit(None).cast("timestamp")
    rows = (
        logins(events)
        .select("user_id", F.col("event_timestamp").alias("login"), none.alias("deposit"))
        .unionByName(deposits.select("user_id", none.alias("login"), F.col("event_timestamp").alias("deposit")))
        .where(F.col("user_id").isNotNull())
    )
    firsts = rows.groupBy("user_id").agg(F.min("login").alias("first_login"), F.min("deposit").alias("first_deposit"))
    converted = (F.col("first_deposit") >= F.col("first_login")) & (
        # In microseconds: calendar days vary where the session's clock changes.
        F.unix_micros("first_deposit") - F.unix_micros("first_login") <= int(days) * 86_400_000_000
    )
    cohorts = firsts.where(F.col("first_login").isNotNull()).select(
        week_start(utc_day("first_login")).alias("cohort_week"), F.coalesce(converted, F.lit(False)).alias("conv")
    )
    return cohorts.groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("n_users"), F.count(F.when(F.col("conv"), F.lit(1))).alias("n_converted")
    ).withColumn("conversion", F.col("n_converted").cast("double") / F.col("n_users").cast("double"))


def deposit_retention(deposits: DataFrame) -> DataFrame:
    """Monthly depositor cohorts and how many deposit again k months later."""
    months = (
        deposits.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .select("user_id", month_start(utc_day("event_timestamp")).alias("month"))
        .distinct()
    )
    with_cohort = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    offset = (F.year("month") - F.year("cohort_month")) * 12 + (F.month("month") - F.month("cohort_month"))
    counts = with_cohort.groupBy("cohort_month", offset.cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("n_users")
    )
    cohort_w = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("month_offset") == 0, F.col("n_users"))).over(cohort_w)
    return counts.withColumn("cohort_size", size.cast("long"))


def activity_row_counts(events: DataFrame, deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Activity rows (logins, deposits, withdrawals) per user, repeats counted."""
    rows = (
        logins(events)
        .select("user_id")
        .unionByName(deposits.select("user_id"))
        .unionByName(withdrawals.select("user_id"))
    )
    return rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))


def missing_from_list(events: DataFrame, deposits: DataFrame, withdrawals: DataFrame, users: DataFrame) -> DataFrame:
    """Active users absent from the user list snapshot, with their activity row count."""
    return activity_row_counts(events, deposits, withdrawals).join(users.select("user_id"), "user_id", "left_anti")


def dormant_users(users: DataFrame, events: DataFrame, deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Listed users that occur in no activity row of any kind."""
    seen = (
        events.select("user_id")
        .unionByName(deposits.select("user_id"))
        .unionByName(withdrawals.select("user_id"))
        .where(F.col("user_id").isNotNull())
        .distinct()
    )
    return users.select("user_id").join(seen, "user_id", "left_anti")


def status_counts(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Rows per UTC day, type and normalised status (NULL is its own group)."""
    rows = _typed(deposits, withdrawals).where(F.col("event_timestamp").isNotNull())
    return rows.groupBy(
        utc_day("event_timestamp").alias("day"), "event_type", normalize_label("tx_status").alias("status")
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def amount_quantiles(deposits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of deposit amounts per currency.

    ``percentile_approx`` merges per-partition sketches, so a currency's rows
    are never gathered in one task; its rank error is at most n / accuracy.
    """
    rows = deposits.where(F.col("currency").isNotNull() & F.col("amount").isNotNull())
    q = rows.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_deposits"), F.percentile_approx("amount", [0.5, 0.99], accuracy).alias("_q")
    )
    def nearest(i: int, name: str):
        apart = F.abs(F.col("amount").cast("double") - F.col("_q")[i].cast("double"))
        return F.min_by("amount", F.struct(apart, "amount")).alias(name)

    joined = rows.select("currency", "amount").join(q, "currency")
    return joined.groupBy("currency", "n_deposits").agg(nearest(0, "p50_amount"), nearest(1, "p99_amount"))


def sessions_of_logins(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's logins grouped into sessions split by more than ``gap_minutes``."""
    rows = logins(events).where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    s = gap_sessions(rows, ["user_id"], "event_timestamp", gap_minutes * 60)
    return s.select("user_id", "session_start", "session_end", F.col("n_events").alias("n_logins"))


# Jobs ----------------------------------------------------------------------


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users on every day of the history, also split by kind."""
    s = load_sources(spark, tables_dir)
    return active_users_by_period(s["deposits"], s["withdrawals"], utc_day("event_timestamp"), "day")


def monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users in every calendar month, also split by kind."""
    s = load_sources(spark, tables_dir)
    return active_users_by_period(
        s["deposits"], s["withdrawals"], month_start(utc_day("event_timestamp")), "month"
    )


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily active users in one cheap pass."""
    s = load_sources(spark, tables_dir)
    return approx_active_users_by_day(s["deposits"], s["withdrawals"])


def rolling_active_users_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users active over the trailing 30 days, for every day."""
    s = load_sources(spark, tables_dir)
    return rolling_active_users(s["deposits"], s["withdrawals"], 30)


def totals_by_day_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit and withdrawal counts and amounts per day and currency."""
    s = load_sources(spark, tables_dir)
    return transaction_totals(s["deposits"], s["withdrawals"])


def currencies_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct currencies deposited and withdrawn on every day."""
    s = load_sources(spark, tables_dir)
    return currencies_per_day(s["deposits"], s["withdrawals"])


def frequent_depositor_counts_by_day(
    spark: SparkSession, tables_dir: str, first_day: str = "2024-01-01", last_day: str = defaults.PIVOT_DATE
) -> DataFrame:
    """How many users had made more than five deposits before each day."""
    return frequent_depositors_per_day(load_sources(spark, tables_dir)["deposits"], first_day, last_day)


def net_flows_by_user_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed deposits minus completed withdrawals per user and currency."""
    s = load_sources(spark, tables_dir)
    return net_flows(s["deposits"], s["withdrawals"])


def top_depositors_by_currency(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten largest depositors of each currency."""
    return top_depositors(load_sources(spark, tables_dir)["deposits"], k)


def login_to_deposit_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly first-login cohorts and their seven-day deposit conversion."""
    s = load_sources(spark, tables_dir)
    return login_conversion(s["user_events"], s["deposits"])


def deposit_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention of depositor cohorts."""
    return deposit_retention(load_sources(spark, tables_dir)["deposits"])


def users_missing_from_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users missing from the user list snapshot."""
    s = load_sources(spark, tables_dir)
    return missing_from_list(s["user_events"], s["deposits"], s["withdrawals"], s["user_ids"])


def dormant_listed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed users with no recorded activity of any kind."""
    s = load_sources(spark, tables_dir)
    return dormant_users(s["user_ids"], s["user_events"], s["deposits"], s["withdrawals"])


def status_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily transaction counts by normalised status."""
    s = load_sources(spark, tables_dir)
    return status_counts(s["deposits"], s["withdrawals"])


def deposit_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th-percentile deposit amount per currency."""
    return amount_quantiles(load_sources(spark, tables_dir)["deposits"])


def login_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login sessions per user, split by more than thirty idle minutes."""
    return sessions_of_logins(load_sources(spark, tables_dir)["user_events"])


# DuckDB statements of the exact reports above, over the source tables, used
# to check the jobs. Days are UTC days.

_UTC_DAY = "CAST(timezone('UTC', event_timestamp) AS DATE)"
_WS = r"'^[\s\p{Z}]+|[\s\p{Z}]+$'"

_STACKED_SQL = """
SELECT *, 'DEPOSIT' AS event_type FROM deposits
UNION ALL SELECT *, 'WITHDRAWAL' AS event_type FROM withdrawals
"""


def _current_sql(table: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY id
    ORDER BY event_timestamp DESC NULLS LAST, tx_status DESC NULLS LAST, currency DESC NULLS LAST,
             amount DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
  FROM {table}) WHERE rn = 1
"""


_CURRENT_STACKED_SQL = f"""
SELECT *, 'DEPOSIT' AS event_type FROM ({_current_sql('deposits')})
UNION ALL SELECT *, 'WITHDRAWAL' AS event_type FROM ({_current_sql('withdrawals')})
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_UTC_DAY} AS day,
       COUNT(DISTINCT user_id) AS n_users,
       COUNT(DISTINCT CASE WHEN event_type = 'DEPOSIT' THEN user_id END) AS n_depositors,
       COUNT(DISTINCT CASE WHEN event_type = 'WITHDRAWAL' THEN user_id END) AS n_withdrawers
FROM ({_STACKED_SQL}) t WHERE event_timestamp IS NOT NULL GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(date_trunc('month', {_UTC_DAY}) AS DATE) AS month,
       COUNT(DISTINCT user_id) AS n_users,
       COUNT(DISTINCT CASE WHEN event_type = 'DEPOSIT' THEN user_id END) AS n_depositors,
       COUNT(DISTINCT CASE WHEN event_type = 'WITHDRAWAL' THEN user_id END) AS n_withdrawers
FROM ({_STACKED_SQL}) t WHERE event_timestamp IS NOT NULL GROUP BY 1
"""

ROLLING_ACTIVE_USERS_30D_SQL = f"""
WITH t AS (SELECT user_id, {_UTC_DAY} AS d FROM ({_STACKED_SQL}) s WHERE event_timestamp IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS day FROM t)
SELECT cal.day, COUNT(DISTINCT t.user_id) AS n_users
FROM cal LEFT JOIN t ON t.d BETWEEN cal.day - INTERVAL 29 DAY AND cal.day
GROUP BY cal.day
"""

TOTALS_BY_DAY_CURRENCY_SQL = f"""
SELECT {_UTC_DAY} AS day, event_type, currency, COUNT(*) AS n_tx,
       CAST(SUM(amount) AS DECIMAL(38,8)) AS total_amount
FROM ({_CURRENT_STACKED_SQL}) c WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""

CURRENCIES_BY_DAY_SQL = f"""
SELECT {_UTC_DAY} AS day, event_type, COUNT(DISTINCT currency) AS n_currencies
FROM ({_STACKED_SQL}) t WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
"""

FREQUENT_DEPOSITOR_COUNTS_BY_DAY_SQL = f"""
WITH c AS (SELECT * FROM ({_current_sql('deposits')}) x
           WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
r AS (SELECT user_id, timezone('UTC', event_timestamp) AS t,
             ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_timestamp) AS rn FROM c),
sixth AS (SELECT user_id, t FROM r WHERE rn = 6),
cal AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-08-01', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT cal.day, COUNT(sixth.user_id) AS n_users
FROM cal LEFT JOIN sixth ON sixth.t < cal.day GROUP BY cal.day
"""

NET_FLOWS_BY_USER_CURRENCY_SQL = f"""
WITH k AS (
  SELECT * FROM ({_CURRENT_STACKED_SQL}) c
  WHERE upper(regexp_replace(tx_status, {_WS}, '', 'g')) = 'COMPLETE'
    AND user_id IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL)
SELECT user_id, currency,
       CAST(COALESCE(SUM(CASE WHEN event_type = 'DEPOSIT' THEN amount END), 0) AS DECIMAL(38,8)) AS deposited,
       CAST(COALESCE(SUM(CASE WHEN event_type = 'WITHDRAWAL' THEN amount END), 0) AS DECIMAL(38,8)) AS withdrawn,
       CAST(COALESCE(SUM(CASE WHEN event_type = 'DEPOSIT' THEN amount END), 0)
          - COALESCE(SUM(CASE WHEN event_type = 'WITHDRAWAL' THEN amount END), 0) AS DECIMAL(38,8)) AS net
FROM k GROUP BY 1, 2
"""

TOP_DEPOSITORS_BY_CURRENCY_SQL = f"""
SELECT currency, CAST(rank AS INTEGER) AS rank, user_id, total_amount FROM (
  SELECT currency, user_id, total_amount,
         ROW_NUMBER() OVER (PARTITION BY currency ORDER BY total_amount DESC, user_id ASC) AS rank
  FROM (SELECT currency, user_id, CAST(SUM(amount) AS DECIMAL(38,8)) AS total_amount
        FROM ({_current_sql('deposits')}) c
        WHERE currency IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL
        GROUP BY 1, 2) s) r
WHERE rank <= 10
"""

LOGIN_TO_DEPOSIT_CONVERSION_SQL = """
WITH fl AS (SELECT user_id, MIN(event_timestamp) AS first_login FROM user_events
            WHERE event_name = 'login' AND user_id IS NOT NULL GROUP BY 1),
fd AS (SELECT user_id, MIN(event_timestamp) AS first_deposit FROM deposits
       WHERE user_id IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('week', CAST(timezone('UTC', first_login) AS DATE)) AS DATE) AS cohort_week,
       COUNT(*) AS n_users,
       COUNT(*) FILTER (WHERE first_deposit >= first_login
                          AND first_deposit <= first_login + INTERVAL 7 DAY) AS n_converted,
       CAST(COUNT(*) FILTER (WHERE first_deposit >= first_login
                               AND first_deposit <= first_login + INTERVAL 7 DAY) AS DOUBLE)
         / CAST(COUNT(*) AS DOUBLE) AS conversion
FROM fl LEFT JOIN fd USING (user_id) WHERE first_login IS NOT NULL GROUP BY 1
"""

DEPOSIT_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', {_UTC_DAY}) AS DATE) AS month
           FROM deposits WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
c AS (SELECT user_id, MIN(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
       COUNT(DISTINCT m.user_id) AS n_users, s.cohort_size
FROM m JOIN c USING (user_id) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, month_offset, s.cohort_size
"""

USERS_MISSING_FROM_LIST_SQL = """
SELECT user_id, COUNT(*) AS n_rows FROM (
  SELECT user_id FROM user_events WHERE event_name = 'login'
  UNION ALL SELECT user_id FROM deposits
  UNION ALL SELECT user_id FROM withdrawals) a
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_ids)
GROUP BY user_id
"""

DORMANT_LISTED_USERS_SQL = """
SELECT user_id FROM user_ids u
WHERE NOT EXISTS (SELECT 1 FROM deposits d WHERE d.user_id = u.user_id)
  AND NOT EXISTS (SELECT 1 FROM withdrawals w WHERE w.user_id = u.user_id)
  AND NOT EXISTS (SELECT 1 FROM user_events e WHERE e.user_id = u.user_id)
"""

STATUS_COUNTS_BY_DAY_SQL = f"""
SELECT {_UTC_DAY} AS day, event_type, upper(regexp_replace(tx_status, {_WS}, '', 'g')) AS status,
       COUNT(*) AS n_rows
FROM ({_STACKED_SQL}) t WHERE event_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

LOGIN_SESSIONS_SQL = """
WITH l AS (SELECT user_id, event_timestamp AS t, COUNT(*) AS c FROM user_events
           WHERE event_name = 'login' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
           GROUP BY 1, 2),
g AS (SELECT user_id, t, c,
             CASE WHEN LAG(t) OVER (PARTITION BY user_id ORDER BY t) IS NULL
                    OR t - LAG(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS brk FROM l),
s AS (SELECT user_id, t, c, SUM(brk) OVER (PARTITION BY user_id ORDER BY t
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, MIN(t) AS session_start, MAX(t) AS session_end, CAST(SUM(c) AS BIGINT) AS n_logins
FROM s GROUP BY user_id, sid
"""
