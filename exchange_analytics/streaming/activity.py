"""Streaming account activity: the activity fact and hourly login counts.

The activity fact is appended with Spark's file sink, which commits each
micro-batch exactly once through its metadata log and checkpoint. Hourly
login counts keep one small partial per batch (``(hour, user) -> logins``,
overwritten by batch id) and recompute the hours each batch touches, so no
watermark is needed and late rows count in their own hour.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from exchange_analytics import schemas
from exchange_analytics.functions import utc_day, utc_floor
from exchange_analytics.plans.facts import activity_fact, logins
from exchange_analytics.plans.storage import DAY_PARTITION, data_files


def _stream(spark: SparkSession, path: str, schema, fmt: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def start_system_activity(
    spark: SparkSession,
    events_dir: str,
    deposits_dir: str,
    withdrawals_dir: str,
    fact_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    landing_format: str = "parquet",
) -> StreamingQuery:
    """Append logins, deposits and withdrawals to the day-partitioned activity fact.

    ``created_at`` is the time each micro-batch is written.
    """
    events = _stream(spark, events_dir, schemas.USER_EVENTS, landing_format, max_files_per_trigger)
    deposits = _stream(spark, deposits_dir, schemas.TRANSACTIONS, landing_format, max_files_per_trigger)
    withdrawals = _stream(spark, withdrawals_dir, schemas.TRANSACTIONS, landing_format, max_files_per_trigger)
    rows = activity_fact(events, deposits, withdrawals, loaded_at=F.current_timestamp())
    writer = (
        rows.withColumn(DAY_PARTITION, utc_day("event_tstamp"))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(DAY_PARTITION)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(fact_dir)


def read_streamed_activity(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The activity fact as committed by :func:`start_system_activity`."""
    if not data_files(spark, fact_dir, first_only=True):
        return spark.createDataFrame([], schemas.FCT_SYSTEM_ACTIVITY)
    return spark.read.parquet(fact_dir).select(*[f.name for f in schemas.FCT_SYSTEM_ACTIVITY.fields])


def _date_folder(file_path: str) -> date:
    for part in file_path.split("/"):
        if part.startswith("date="):
            return date.fromisoformat(part.split("=", 1)[1])
    raise ValueError(f"not in a date partition: {file_path}")


def start_logins_per_hour(
    spark: SparkSession,
    events_dir: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    landing_format: str = "parquet",
) -> StreamingQuery:
    """Maintain hourly login counts and distinct login users.

    Batch ``n`` writes its per-(hour, user) login counts to
    ``<out_dir>/partials/batch_id=<n>`` and then rebuilds the touched days of
    ``<out_dir>/hourly`` from all partials of those days.
    """
    partials, hourly = f"{out_dir}/partials", f"{out_dir}/hourly"

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = logins(df).where(F.col("event_timestamp").isNotNull())
        per_user = rows.groupBy(
            utc_floor("event_timestamp", 3_600).alias("hour_start"), F.col("user_id")
        ).agg(F.count(F.lit(1)).alias("n"))
        per_user = per_user.withColumn("date", utc_day("hour_start"))
        per_user.write.mode("overwrite").partitionBy("date").parquet(f"{partials}/batch_id={batch_id}")
        # The days this batch touched, from its partition folders.
        days = sorted({_date_folder(f) for f in data_files(spark, f"{partials}/batch_id={batch_id}")})
        if not days:
            return
        # The summary reads only the partials, never the hourly table it
        # replaces, so it is written there directly (dynamic overwrite).
        touched = spark.read.parquet(partials).where(F.col("date").isin(days))
        summary = touched.groupBy("date", "hour_start").agg(
            F.sum("n").alias("n_logins"), F.count_distinct("user_id").alias("n_users")
        )
        (
            summary.repartition("date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(hourly)
        )

    src = _stream(spark, events_dir, schemas.USER_EVENTS, landing_format, max_files_per_trigger)
    writer = src.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_logins_per_hour(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hourly ``hour_start, n_logins, n_users`` as maintained so far."""
    path = f"{out_dir}/hourly"
    if not data_files(spark, path, first_only=True):
        return spark.createDataFrame([], "hour_start timestamp, n_logins long, n_users long")
    return spark.read.parquet(path).select("hour_start", F.col("n_logins").cast("long"), "n_users")
