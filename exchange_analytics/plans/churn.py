"""Churn scores: how likely each known user is to make no deposit or withdrawal in the next 30 days.

Features are computed per user as of a cutoff in one grouped pass over the
activity (recency, frequency and tenure of transactions and logins). A
logistic regression (Spark MLlib, distributed L-BFGS) is trained on the
cutoff one horizon earlier, whose labels are already known, and applied at
the scoring cutoff.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exchange_analytics.functions.times import to_date, to_utc_datetime
from exchange_analytics.plans import defaults
from exchange_analytics.plans.facts import DEPOSIT, LOGIN, WITHDRAWAL, activity_rows, load_sources

HORIZON_DAYS = 30
FEATURES = [
    "days_since_tx",
    "days_since_login",
    "tenure_days",
    "n_tx_30d",
    "n_tx_90d",
    "n_logins_30d",
    "n_logins_90d",
    "has_tx",
]
# Days used for "never" in the recency features.
NEVER = 3650.0


def _days_before(cutoff, ts: Column) -> Column:
    return (F.lit(cutoff).cast("long") - ts.cast("long")) / F.lit(86_400.0)


def user_features(activity: DataFrame, users: DataFrame, cutoff_day, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Features as of ``cutoff_day`` and the label of the following ``horizon_days``.

    ``activity`` is ``(user_id, event_type, event_tstamp)``. Users are those
    listed or active before the cutoff. ``churned`` is 1.0 when the user has
    no deposit or withdrawal in ``[cutoff, cutoff + horizon)`` (only known
    once that window has passed).
    """
    cutoff = to_utc_datetime(to_date(cutoff_day))
    end = cutoff + timedelta(days=horizon_days)
    ts, kind = F.col("event_tstamp"), F.col("event_type")
    is_tx = kind.isin(DEPOSIT, WITHDRAWAL)
    before = ts < F.lit(cutoff)
    age = _days_before(cutoff, ts)
    # A row without a time still makes its user known.
    rows = activity.where(F.col("user_id").isNotNull() & (ts.isNull() | (ts < F.lit(end)))).select(
        "user_id", "event_type", "event_tstamp"
    )
    listed = users.select("user_id", F.lit(None).cast("string").alias("event_type"),
                          F.lit(None).cast("timestamp").alias("event_tstamp"))
    agg = rows.unionByName(listed).groupBy("user_id").agg(
        F.max(F.when(is_tx & before, ts)).alias("_last_tx"),
        F.max(F.when((kind == F.lit(LOGIN)) & before, ts)).alias("_last_login"),
        F.min(F.when(before, ts)).alias("_first"),
        F.count(F.when(is_tx & before & (age <= 30), 1)).alias("n_tx_30d"),
        F.count(F.when(is_tx & before & (age <= 90), 1)).alias("n_tx_90d"),
        F.count(F.when((kind == F.lit(LOGIN)) & before & (age <= 30), 1)).alias("n_logins_30d"),
        F.count(F.when((kind == F.lit(LOGIN)) & before & (age <= 90), 1)).alias("n_logins_90d"),
        F.count(F.when(is_tx & ~before, 1)).alias("_tx_after"),
        F.count(F.when(before, 1)).alias("_n_before"),
        F.max(F.when(ts.isNull(), F.lit(1))).alias("_listed"),
    )
    return agg.where((F.col("_n_before") > 0) | F.col("_listed").isNotNull()).select(
        "user_id",
        F.coalesce(_days_before(cutoff, F.col("_last_tx")), F.lit(NEVER)).alias("days_since_tx"),
        F.coalesce(_days_before(cutoff, F.col("_last_login")), F.lit(NEVER)).alias("days_since_login"),
        F.coalesce(_days_before(cutoff, F.col("_first")), F.lit(0.0)).alias("tenure_days"),
        F.col("n_tx_30d").cast("double"),
        F.col("n_tx_90d").cast("double"),
        F.col("n_logins_30d").cast("double"),
        F.col("n_logins_90d").cast("double"),
        F.col("_last_tx").isNotNull().cast("double").alias("has_tx"),
        (F.col("_tx_after") == 0).cast("double").alias("churned"),
    )


def _log_scaled(df: DataFrame) -> DataFrame:
    return df.select("user_id", "churned", *[F.log1p(F.col(c)).alias(c) for c in FEATURES])


def train_model(training: DataFrame, reg: float = 0.01):
    """Logistic regression of ``churned`` on the log-scaled features."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    data = assembler.transform(_log_scaled(training))
    model = LogisticRegression(featuresCol="features", labelCol="churned", regParam=reg, maxIter=50).fit(data)
    return assembler, model


def score(assembler, model, features: DataFrame) -> DataFrame:
    """``user_id, churn_score`` (probability of no transaction in the horizon)."""
    scored = model.transform(assembler.transform(_log_scaled(features)))
    return scored.select("user_id", vector_to_array("probability")[1].alias("churn_score"))


def churn_scores(
    activity: DataFrame, users: DataFrame, as_of, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Scores as of ``as_of`` from a model trained one horizon earlier."""
    train_cutoff = to_date(as_of) - timedelta(days=horizon_days)
    training = user_features(activity, users, train_cutoff, horizon_days)
    assembler, model = train_model(training)
    current = user_features(activity, users, as_of, horizon_days)
    return score(assembler, model, current).join(
        current.select("user_id", "days_since_tx", "n_tx_90d", "n_logins_30d"), "user_id"
    ).withColumn("as_of", F.lit(to_date(as_of)))


def user_churn_scores(spark: SparkSession, tables_dir: str, as_of: str = defaults.PIVOT_DATE) -> DataFrame:
    """Churn score of every known user as of the pivot day."""
    s = load_sources(spark, tables_dir)
    activity = activity_rows(s["user_events"], s["deposits"], s["withdrawals"])
    return churn_scores(activity, s["user_ids"], as_of)
