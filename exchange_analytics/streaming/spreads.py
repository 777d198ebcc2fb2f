"""Streaming spread jobs: observations, alerts and the lake, as Structured Streaming queries.

Each query reads a landing folder with the file source and processes
micro-batches with ``foreachBatch``. Progress lives in the checkpoint; every
batch's writes are idempotent (keyed by batch id, or derived from merged
state), so a batch replayed after a failure or restart neither loses nor
repeats rows. No watermark is set: late files are processed like any other
and land in their own observation's partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from exchange_analytics import schemas
from exchange_analytics.functions import utc_day
from exchange_analytics.plans import defaults
from exchange_analytics.plans.lake import (
    PARTITIONS,
    LakeLoader,
    latest_with_date,
    merge_latest,
    partition_predicate,
)
from exchange_analytics.plans.spreads import (
    OBSERVATION_COLUMNS,
    alerts,
    evaluate_snapshots,
    latest_per_second,
    only_monitored,
    ten_minute_spans,
)
from exchange_analytics.plans.storage import data_files, remove_own_folder
from exchange_analytics.session import new_workspace

TEN_MINUTES = "10 minutes"


def _source(spark: SparkSession, landing_dir: str, schema, fmt: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing_dir)


def _start(df: DataFrame, batch_fn, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# Observations ----------------------------------------------------------------


def start_spread_observations(
    spark: SparkSession,
    landing_dir: str,
    catalog: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    landing_format: str = "parquet",
) -> StreamingQuery:
    """Reduce landed responses to observations continuously.

    Each micro-batch is evaluated once and written to
    ``<out_dir>/evaluated/batch_id=<n>/outcome=accepted|rejected``; rewriting
    the same batch id replaces that batch's folder, so replays are exact.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        evaluated = evaluate_snapshots(only_monitored(df, catalog))
        outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
        evaluated.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(
            f"{out_dir}/evaluated/batch_id={batch_id}"
        )

    src = _source(spark, landing_dir, schemas.ORDERBOOK_SNAPSHOTS, landing_format, max_files_per_trigger)
    return _start(src, batch, checkpoint, trigger)


def read_stream_observations(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted observations written so far by :func:`start_spread_observations`."""
    if not data_files(spark, f"{out_dir}/evaluated", first_only=True):
        return spark.createDataFrame([], schemas.SPREAD_OBSERVATION)
    return spark.read.parquet(f"{out_dir}/evaluated").where(F.col("outcome") == "accepted").select(*OBSERVATION_COLUMNS)


def read_stream_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected snapshots (book, captured_at, reason) written so far."""
    return spark.read.parquet(f"{out_dir}/evaluated").where(F.col("outcome") == "rejected").select(
        "book", "captured_at", "reason"
    )


# Alerts ------------------------------------------------------------------------


def start_spread_alerts(
    spark: SparkSession,
    landing_dir: str,
    catalog: DataFrame | None,
    out_dir: str,
    checkpoint: str,
    thresholds: Sequence[float] = defaults.ALERT_THRESHOLDS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    landing_format: str = "parquet",
) -> StreamingQuery:
    """Maintain spread alerts over the latest write of every staged file.

    Each batch merges its rows into ``<out_dir>/latest`` (one row per book and
    second, latest write winning) and recomputes the alerts of the touched
    ``(book, date)`` partitions into ``<out_dir>/alerts``. An alert whose
    file is rewritten below the threshold disappears. With ``catalog=None``
    every staged book is alerted on.
    """
    latest_path, alerts_path = f"{out_dir}/latest", f"{out_dir}/alerts"

    def batch(df: DataFrame, batch_id: int) -> None:
        work = new_workspace(spark, f"alerts-{batch_id}")
        rows = latest_with_date(df, catalog) if catalog is not None else _all_books(df)
        rows.write.mode("overwrite").parquet(f"{work}/incoming")
        incoming = spark.read.parquet(f"{work}/incoming")
        parts = sorted({(r[0], r[1]) for r in incoming.select(*PARTITIONS).distinct().collect()})
        if parts:
            merge_latest(spark, incoming, latest_path, parts, f"{work}/latest")
            current = spark.read.parquet(latest_path).where(partition_predicate(parts))
            # Every touched partition gets a row (a NULL-threshold placeholder
            # when none of its observations alerts), so the dynamic overwrite
            # also clears alerts that a rewrite removed.
            fired = alerts(current, thresholds).withColumn("date", utc_day("orderbook_timestamp"))
            fired = current.select(*PARTITIONS).distinct().join(fired, PARTITIONS, "left")
            # Derived from the state table only, so written to the alerts table directly.
            (
                fired.repartition(*PARTITIONS)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*PARTITIONS)
                .parquet(alerts_path)
            )
        remove_own_folder(spark, work)

    src = _source(spark, landing_dir, schemas.STAGED_SPREADS, landing_format, max_files_per_trigger)
    return _start(src, batch, checkpoint, trigger)


def _all_books(df: DataFrame) -> DataFrame:
    return latest_per_second(df).withColumn("date", utc_day("orderbook_timestamp"))


def read_stream_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current alerts (book, orderbook_timestamp, spread, threshold)."""
    path = f"{out_dir}/alerts"
    if not data_files(spark, path, first_only=True):
        return spark.createDataFrame([], "book string, orderbook_timestamp timestamp, spread double, threshold double")
    return (
        spark.read.parquet(path)
        .where(F.col("threshold").isNotNull())
        .select("book", "orderbook_timestamp", "spread", "threshold")
    )


# Lake ----------------------------------------------------------------------------


def start_spreads_to_lake(
    spark: SparkSession,
    landing_dir: str,
    catalog: DataFrame,
    lake_dir: str,
    checkpoint: str,
    fmt: str = "csv",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    landing_format: str = "parquet",
) -> StreamingQuery:
    """Append staged observations to the partitioned lake, every ten minutes by default.

    Each micro-batch goes through :class:`LakeLoader`, so a rewrite of a
    staged file replaces its earlier content even when it arrives later, and
    a replayed batch adds nothing.
    """
    loader = LakeLoader(spark, lake_dir, fmt)

    def batch(df: DataFrame, batch_id: int) -> None:
        loader.load(df, catalog)

    src = _source(spark, landing_dir, schemas.STAGED_SPREADS, landing_format, max_files_per_trigger)
    return _start(src, batch, checkpoint, trigger or {"processingTime": TEN_MINUTES})


# Ten-minute spans ----------------------------------------------------------------


def start_ten_minute_batches(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    full: int = 600,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    landing_format: str = "parquet",
) -> StreamingQuery:
    """Observed seconds per book and clock-aligned ten-minute span, as a stream.

    Each batch merges its seconds into ``<out_dir>/latest`` and counts the
    touched days again into ``<out_dir>/spans``, so a late row counts in its
    own span however late it is. Repeated writes of one second count once.
    """
    latest_path, spans_path = f"{out_dir}/latest", f"{out_dir}/spans"

    def batch(df: DataFrame, batch_id: int) -> None:
        work = new_workspace(spark, f"spans-{batch_id}")
        _all_books(df).write.mode("overwrite").parquet(f"{work}/incoming")
        incoming = spark.read.parquet(f"{work}/incoming")
        parts = sorted({(r[0], r[1]) for r in incoming.select(*PARTITIONS).distinct().collect()})
        if parts:
            merge_latest(spark, incoming, latest_path, parts, f"{work}/latest")
            current = spark.read.parquet(latest_path).where(partition_predicate(parts))
            (
                ten_minute_spans(current, full)
                .withColumn("date", utc_day("window_start"))
                .repartition(*PARTITIONS)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*PARTITIONS)
                .parquet(spans_path)
            )
        remove_own_folder(spark, work)

    src = _source(spark, landing_dir, schemas.STAGED_SPREADS, landing_format, max_files_per_trigger)
    return _start(src, batch, checkpoint, trigger or {"processingTime": TEN_MINUTES})


def read_stream_spans(spark: SparkSession, out_dir: str) -> DataFrame:
    """Spans counted so far by :func:`start_ten_minute_batches`."""
    columns = "book string, window_start timestamp, window_end timestamp, n_observations long, complete boolean"
    if not data_files(spark, f"{out_dir}/spans", first_only=True):
        return spark.createDataFrame([], columns)
    return spark.read.parquet(f"{out_dir}/spans").select("book", "window_start", "window_end", "n_observations", "complete")
