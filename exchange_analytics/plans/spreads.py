"""Market monitoring: spread observations, alerts and collector diagnostics.

Snapshots are reduced row by row with built-in JSON and array functions (no
shuffle). Staged observations are first reduced to one row per book and
second; ordered per-book work (episodes, moving averages) runs in bounded
``(book, chunk)`` partitions instead of one partition per book.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchange_analytics import schemas
from exchange_analytics.functions import format_timestamp, parse_order_book, price_to_double, spread_pct, utc_day, utc_floor
from exchange_analytics.functions.prices import CORRUPT_FIELD, is_one_document
from exchange_analytics.operators import consecutive_runs, latest_per_key, trailing_window
from exchange_analytics.operators.joins import broadcast_if_small
from exchange_analytics.plans import defaults
from exchange_analytics.session import new_workspace
from exchange_analytics.sources import TIMESTAMP_TEXT, read_json_records, read_table

OBSERVATION_COLUMNS = ["orderbook_timestamp", "book", "bid", "ask", "spread"]

# Rejection reasons, in the order they are tested.
NO_BODY = "no body"
BAD_JSON = "unparsable JSON"
NO_PAYLOAD = "no payload"
EMPTY_SIDE = "empty side"
BAD_PRICE = "unparsable or non-finite price"
ZERO_ASK = "zero lowest ask"


def monitored_books(catalog: DataFrame) -> DataFrame:
    """Books the spread jobs process, from the catalog."""
    return catalog.where(F.col("monitored")).select("book").distinct()


def only_monitored(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose book equals a monitored book exactly (case-sensitive)."""
    return df.join(broadcast_if_small(monitored_books(catalog)), "book", "left_semi")


def evaluate_snapshots(snapshots: DataFrame, with_levels: bool = False) -> DataFrame:
    """Reduce each landed response to an observation or a rejection reason.

    Returns ``book, captured_at, landed_at, orderbook_timestamp, bid, ask, spread,
    reason``; ``reason`` is NULL for an accepted snapshot. One bad level on
    either side rejects the whole snapshot. ``with_levels`` adds the levels of
    both sides as they came, ``asks`` and ``bids``.
    """
    landed = "landed_at" if "landed_at" in snapshots.columns else F.lit(None).cast("timestamp").alias("landed_at")
    parsed = snapshots.select("book", "captured_at", landed, "body", parse_order_book("body").alias("_doc"))
    # Each level's price is parsed once, in its own projection; a level that
    # is not finite decimal text becomes NULL.
    priced = parsed.select(
        "book",
        "captured_at",
        "landed_at",
        "body",
        "_doc",
        F.transform("_doc.payload.bids", lambda lvl: price_to_double(lvl["price"])).alias("_bids"),
        F.transform("_doc.payload.asks", lambda lvl: price_to_double(lvl["price"])).alias("_asks"),
    )
    bids, asks = F.col("_bids"), F.col("_asks")

    def bad_level(prices: Column) -> Column:
        return F.exists(prices, lambda p: p.isNull())

    bid, ask = F.array_max(bids), F.array_min(asks)
    reason = (
        F.when(F.col("body").isNull(), F.lit(NO_BODY))
        .when(F.col("_doc").isNull() | F.col(f"_doc.{CORRUPT_FIELD}").isNotNull(), F.lit(BAD_JSON))
        .when(~is_one_document("body"), F.lit(BAD_JSON))
        .when(F.col("_doc.payload").isNull(), F.lit(NO_PAYLOAD))
        .when(F.coalesce(F.size(bids), F.lit(0)) <= 0, F.lit(EMPTY_SIDE))
        .when(F.coalesce(F.size(asks), F.lit(0)) <= 0, F.lit(EMPTY_SIDE))
        .when(bad_level(bids) | bad_level(asks), F.lit(BAD_PRICE))
        .when(ask == F.lit(0.0), F.lit(ZERO_ASK))
    )
    return priced.select(
        "book",
        "captured_at",
        "landed_at",
        utc_floor("captured_at", 1).alias("orderbook_timestamp"),
        bid.alias("bid"),
        ask.alias("ask"),
        spread_pct(bid, ask).alias("spread"),
        reason.alias("reason"),
        *([F.col("_doc.payload.asks").alias("asks"), F.col("_doc.payload.bids").alias("bids")] if with_levels else []),
    )


def accepted(evaluated: DataFrame) -> DataFrame:
    return evaluated.where(F.col("reason").isNull()).select(*OBSERVATION_COLUMNS)


def rejected(evaluated: DataFrame) -> DataFrame:
    return evaluated.where(F.col("reason").isNotNull()).select("book", "captured_at", "reason")


def stage_observations(observations: DataFrame, staging_dir: str, mode: str = "append") -> None:
    """Write observations to the JSON staging folder, many records per file.

    Each carries the name of its staged file, ``<book>-<time>.json``, and when
    it was written, which the lake loader needs.
    """
    name = F.concat("book", F.lit("-"), format_timestamp("orderbook_timestamp", "yyyyMMdd_HHmmss"), F.lit(".json"))
    written = F.col("staged_at") if "staged_at" in observations.columns else F.current_timestamp()
    staged = observations.withColumn("file_name", name).withColumn("staged_at", written)
    staged.write.mode(mode).option("timestampFormat", TIMESTAMP_TEXT).json(staging_dir)


def evaluate_into(snapshots: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Evaluate monitored snapshots once into ``<out_dir>/evaluated``, split by outcome."""
    evaluated = evaluate_snapshots(only_monitored(snapshots, catalog))
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    evaluated = evaluated.withColumn("outcome", outcome)
    path = f"{out_dir}/evaluated"
    evaluated.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(path)
    # With its schema declared, a run without any rows reads back as empty.
    return snapshots.sparkSession.read.schema(evaluated.schema).parquet(path)


def process_snapshots(snapshots: DataFrame, catalog: DataFrame, out_dir: str) -> tuple[str, DataFrame]:
    """Evaluate monitored snapshots, quarantine rejects, stage accepted rows as JSON.

    A rerun into the same folder replaces what the earlier run left there.
    Returns the staging path and the rejected rows.
    """
    done = evaluate_into(snapshots, catalog, out_dir)
    stage_observations(accepted(done.where(F.col("outcome") == "accepted")), f"{out_dir}/staged", mode="overwrite")
    return f"{out_dir}/staged", rejected(done.where(F.col("outcome") == "rejected"))


def latest_per_second(staged: DataFrame) -> DataFrame:
    """One observation per book and second: the latest write of its staged file.

    Ties on ``staged_at`` go to the greatest bid, then ask, then spread.
    """
    latest = latest_per_key(staged, ["book", "orderbook_timestamp"], ["staged_at", "bid", "ask", "spread"])
    return latest.select("book", "orderbook_timestamp", "bid", "ask", "spread", "staged_at")


def alerts(observations: DataFrame, thresholds: Sequence[float] = defaults.ALERT_THRESHOLDS) -> DataFrame:
    """One row per observation and threshold its spread is strictly above."""
    levels = F.array(*[F.lit(float(t)) for t in thresholds])
    return observations.select(
        "book",
        "orderbook_timestamp",
        "spread",
        F.explode(F.filter(levels, lambda t: F.col("spread") > t)).alias("threshold"),
    )


def alert_counts(alert_rows: DataFrame) -> DataFrame:
    """Alerts per book, UTC hour and threshold."""
    return alert_rows.groupBy(
        "book", utc_floor("orderbook_timestamp", 3_600).alias("hour_start"), "threshold"
    ).agg(F.count(F.lit(1)).alias("n_alerts"))


def episodes(observations: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Maximal runs of consecutive seconds with the spread strictly above ``threshold``."""
    above = observations.where(F.col("spread") > F.lit(float(threshold))).select(
        "book", "orderbook_timestamp", "spread"
    )
    runs = consecutive_runs(
        above, ["book"], "orderbook_timestamp", step_seconds=1, chunk_seconds=86_400,
        extra_aggs={"max_spread": ("max", "spread")},
    )
    return runs.select(
        "book",
        F.col("run_start").alias("start_ts"),
        F.col("run_end").alias("end_ts"),
        F.col("n_rows").alias("n_seconds"),
        "max_spread",
    )


def collector_run_rows(observations: DataFrame) -> DataFrame:
    """Maximal runs of consecutive observed seconds per book (the collector's uptime)."""
    runs = consecutive_runs(
        observations.select("book", "orderbook_timestamp"), ["book"], "orderbook_timestamp", 1, 86_400
    )
    return runs.select("book", "run_start", "run_end", F.col("n_rows").alias("n_seconds"))


def collector_gap_rows(observations: DataFrame, min_missing: int = 1) -> DataFrame:
    """Runs of at least ``min_missing`` missing seconds between two observations of a book.

    Gaps inside a day come from ``lag`` within ``(book, day)`` partitions;
    a gap across midnight from a per-book window over one summary row per
    day (first and last observed second), so no partition holds more than
    one day of one book. Seconds before a book's first observation are not
    a gap.
    """
    obs = observations.select("book", "orderbook_timestamp").distinct().withColumn(
        "date", utc_day("orderbook_timestamp")
    )
    secs = F.unix_seconds("orderbook_timestamp")
    w = Window.partitionBy("book", "date").orderBy("orderbook_timestamp")
    within = obs.select(
        "book", F.lag(secs).over(w).alias("_prev"), secs.alias("_next")
    ).where(F.col("_prev").isNotNull())
    days = obs.groupBy("book", "date").agg(F.min("orderbook_timestamp").alias("_first"), F.max("orderbook_timestamp").alias("_last"))
    dw = Window.partitionBy("book").orderBy("date")
    across = days.select(
        "book", F.lag(F.unix_seconds("_last")).over(dw).alias("_prev"), F.unix_seconds("_first").alias("_next")
    ).where(F.col("_prev").isNotNull())
    gaps = within.unionByName(across).where(F.col("_next") - F.col("_prev") - 1 >= F.lit(min_missing))
    return gaps.select(
        "book",
        F.timestamp_seconds(F.col("_prev") + 1).alias("gap_start"),
        F.timestamp_seconds(F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("_prev") - 1).cast("long").alias("n_missing"),
    )


def alert_delays(observations: DataFrame, thresholds: Sequence[float] = defaults.ALERT_THRESHOLDS) -> DataFrame:
    """Per book and alert level: alerts, and the mean and largest delay from second to staging.

    ``observations`` carry ``staged_at`` (one row per book and second); the
    delay is in whole seconds, rounded down.
    """
    delay = F.floor((F.unix_micros("staged_at") - F.unix_micros("orderbook_timestamp")) / F.lit(1_000_000))
    levels = F.array(*[F.lit(float(t)) for t in thresholds])
    fired = observations.select(
        "book", delay.cast("long").alias("_delay"),
        F.explode(F.filter(levels, lambda t: F.col("spread") > t)).alias("threshold"),
    )
    return fired.groupBy("book", "threshold").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.avg("_delay").alias("avg_delay_seconds"),
        F.max("_delay").alias("max_delay_seconds"),
    )


def alert_shares(observations: DataFrame, thresholds: Sequence[float] = defaults.ALERT_THRESHOLDS) -> DataFrame:
    """Per book, UTC day and threshold: observed seconds, alerts and their share.

    Each observation is paired with every threshold by a generator (no
    join), then counted in one partial aggregation.
    """
    levels = F.array(*[F.lit(float(t)) for t in thresholds])
    rows = observations.select("book", "orderbook_timestamp", "spread", F.explode(levels).alias("threshold"))
    counted = rows.groupBy("book", utc_day("orderbook_timestamp").alias("date"), "threshold").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.count(F.when(F.col("spread") > F.col("threshold"), 1)).alias("n_alerts"),
    )
    return counted.withColumn("alert_share", F.col("n_alerts").cast("double") / F.col("n_observations").cast("double"))


def coverage(staged: DataFrame) -> DataFrame:
    """Distinct observed seconds per book and UTC day, and their share of the day."""
    return (
        staged.groupBy("book", utc_day("orderbook_timestamp").alias("date"))
        .agg(F.count_distinct("orderbook_timestamp").alias("n_seconds"))
        .withColumn("coverage", F.col("n_seconds").cast("double") / F.lit(86_400.0))
    )


def late_rows(staged: DataFrame) -> DataFrame:
    """Staged rows written on a later UTC day than their observation."""
    delay = F.floor(
        (F.unix_micros("staged_at") - F.unix_micros("orderbook_timestamp")) / F.lit(1_000_000)
    ).cast("long")
    return staged.where(utc_day("staged_at") > utc_day("orderbook_timestamp")).select(
        "file_name", "book", "orderbook_timestamp", "staged_at", delay.alias("delay_seconds")
    )


def candles(observations: DataFrame) -> DataFrame:
    """One-minute open/high/low/close of the mid price per book."""
    mid = (F.col("bid") + F.col("ask")) / F.lit(2.0)
    return (
        observations.withColumn("_mid", mid)
        .groupBy("book", utc_floor("orderbook_timestamp", 60).alias("minute_start"))
        .agg(
            F.min_by("_mid", "orderbook_timestamp").alias("open_mid"),
            F.max("_mid").alias("high_mid"),
            F.min("_mid").alias("low_mid"),
            F.max_by("_mid", "orderbook_timestamp").alias("close_mid"),
            F.count(F.lit(1)).alias("n_observations"),
        )
    )


def crossed(observations: DataFrame) -> DataFrame:
    """Observations of locked (bid = ask) or crossed (bid > ask) books."""
    state = F.when(F.col("bid") == F.col("ask"), F.lit("locked")).otherwise(F.lit("crossed"))
    return observations.where(F.col("bid") >= F.col("ask")).select(
        "book", "orderbook_timestamp", "bid", "ask", "spread", state.alias("state")
    )


def moving_average(observations: DataFrame, seconds: int = 60) -> DataFrame:
    """Trailing mean spread over ``(t - seconds, t]`` per book, at each observation."""
    out = trailing_window(
        observations.select("book", "orderbook_timestamp", "spread"),
        ["book"],
        "orderbook_timestamp",
        seconds,
        {"avg_spread_60s": F.avg("spread"), "n_in_window": F.count(F.lit(1))},
    )
    return out.select("book", "orderbook_timestamp", "spread", "avg_spread_60s", "n_in_window")


def ten_minute_spans(observations: DataFrame, full: int = 600) -> DataFrame:
    """Observed seconds per book and clock-aligned ten-minute span; flags full spans."""
    start = utc_floor("orderbook_timestamp", 600)
    counted = observations.groupBy("book", start.alias("window_start")).agg(
        F.count_distinct("orderbook_timestamp").alias("n_observations")
    )
    return counted.select(
        "book",
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(600 * 1_000_000)).alias("window_end"),
        "n_observations",
        (F.col("n_observations") == F.lit(full)).alias("complete"),
    )


def touched_partitions(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(book, date)`` lake partitions a staged batch of monitored books touches."""
    return only_monitored(staged, catalog).select("book", utc_day("orderbook_timestamp").alias("date")).distinct()


# Jobs ----------------------------------------------------------------------


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_spreads")


def _per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_per_second(_staged(spark, tables_dir))


def spread_observations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted observations of monitored books, read back from the JSON staging folder."""
    out = out_dir or new_workspace(spark, "spreads")
    staged, _ = process_snapshots(
        read_table(spark, tables_dir, "orderbook_snapshots"), read_table(spark, tables_dir, "book_catalog"), out
    )
    return read_json_records(spark, staged, schemas.SPREAD_OBSERVATION).select(*OBSERVATION_COLUMNS)


def spread_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected snapshots of monitored books with their reason, from the quarantine table."""
    out = out_dir or new_workspace(spark, "spreads")
    snapshots = read_table(spark, tables_dir, "orderbook_snapshots")
    return rejected(evaluate_into(snapshots, read_table(spark, tables_dir, "book_catalog"), out))


def latest_spread_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One staged observation per book and second, the latest write winning."""
    return _per_second(spark, tables_dir)


def spread_alerts(
    spark: SparkSession, tables_dir: str, thresholds: Sequence[float] = defaults.ALERT_THRESHOLDS
) -> DataFrame:
    """Alerts for every observation above 0.1, 0.5 or 1.0 percent (or custom levels)."""
    return alerts(_per_second(spark, tables_dir), thresholds)


def alert_counts_by_book_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each alert level fires per book and hour."""
    return alert_counts(alerts(_per_second(spark, tables_dir)))


def alert_episodes(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Consecutive seconds above 0.5 percent grouped into episodes per book."""
    return episodes(_per_second(spark, tables_dir), threshold)


def book_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's seconds observed per book."""
    return coverage(_staged(spark, tables_dir))


def late_staged_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged observations written after their own day ended."""
    return late_rows(_staged(spark, tables_dir))


def mid_price_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute mid-price candles per book."""
    return candles(_per_second(spark, tables_dir))


def crossed_book_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locked and crossed book observations."""
    return crossed(_per_second(spark, tables_dir))


def spread_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing one-minute mean spread per book at each observed second."""
    return moving_average(_per_second(spark, tables_dir))


def ten_minute_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations per book and ten-minute span, flagging full spans of 600."""
    return ten_minute_spans(_per_second(spark, tables_dir))


def collector_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of consecutive observed seconds per book, with their length."""
    return collector_run_rows(_per_second(spark, tables_dir))


def collector_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of missing seconds per book, with their length."""
    return collector_gap_rows(_per_second(spark, tables_dir))


def alert_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after the observed second each alert level's observations were staged."""
    return alert_delays(_per_second(spark, tables_dir))


def alert_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each alert level is exceeded, as a share of each book's observed seconds per day."""
    return alert_shares(_per_second(spark, tables_dir))


def staged_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake partitions a staged batch will touch."""
    return touched_partitions(_staged(spark, tables_dir), read_table(spark, tables_dir, "book_catalog"))


# DuckDB statements of the same results, over the source tables, used to check
# the jobs above.

LATEST_SPREAD_PER_SECOND_SQL = """
SELECT book, orderbook_timestamp, bid, ask, spread, staged_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY book, orderbook_timestamp
                               ORDER BY staged_at DESC, bid DESC, ask DESC, spread DESC) AS rn
  FROM staged_spreads) WHERE rn = 1
"""

SPREAD_ALERTS_SQL = f"""
SELECT o.book, o.orderbook_timestamp, o.spread, t.threshold
FROM ({LATEST_SPREAD_PER_SECOND_SQL}) o
JOIN (VALUES (0.1::DOUBLE), (0.5::DOUBLE), (1.0::DOUBLE)) t(threshold) ON o.spread > t.threshold
"""

ALERT_COUNTS_BY_BOOK_HOUR_SQL = f"""
SELECT book, timezone('UTC', date_trunc('hour', timezone('UTC', orderbook_timestamp))) AS hour_start, threshold,
       COUNT(*) AS n_alerts
FROM ({SPREAD_ALERTS_SQL}) a GROUP BY 1, 2, 3
"""

ALERT_EPISODES_SQL = f"""
WITH a AS (SELECT book, orderbook_timestamp AS t, spread FROM ({LATEST_SPREAD_PER_SECOND_SQL}) o
           WHERE spread > 0.5),
g AS (SELECT *, epoch(t) - ROW_NUMBER() OVER (PARTITION BY book ORDER BY t) AS grp FROM a)
SELECT book, MIN(t) AS start_ts, MAX(t) AS end_ts, COUNT(*) AS n_seconds, MAX(spread) AS max_spread
FROM g GROUP BY book, grp
"""

BOOK_COVERAGE_BY_DAY_SQL = """
SELECT book, CAST(timezone('UTC', orderbook_timestamp) AS DATE) AS date,
       COUNT(DISTINCT orderbook_timestamp) AS n_seconds,
       COUNT(DISTINCT orderbook_timestamp) / 86400.0 AS coverage
FROM staged_spreads GROUP BY 1, 2
"""

LATE_STAGED_OBSERVATIONS_SQL = """
SELECT file_name, book, orderbook_timestamp, staged_at,
       CAST(floor((epoch_us(staged_at) - epoch_us(orderbook_timestamp)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM staged_spreads
WHERE CAST(timezone('UTC', staged_at) AS DATE) > CAST(timezone('UTC', orderbook_timestamp) AS DATE)
"""

MID_PRICE_CANDLES_SQL = f"""
SELECT book, timezone('UTC', date_trunc('minute', timezone('UTC', orderbook_timestamp))) AS minute_start,
       arg_min((bid + ask) / 2.0, orderbook_timestamp) AS open_mid,
       MAX((bid + ask) / 2.0) AS high_mid, MIN((bid + ask) / 2.0) AS low_mid,
       arg_max((bid + ask) / 2.0, orderbook_timestamp) AS close_mid,
       COUNT(*) AS n_observations
FROM ({LATEST_SPREAD_PER_SECOND_SQL}) o GROUP BY 1, 2
"""

CROSSED_BOOK_OBSERVATIONS_SQL = f"""
SELECT book, orderbook_timestamp, bid, ask, spread,
       CASE WHEN bid = ask THEN 'locked' ELSE 'crossed' END AS state
FROM ({LATEST_SPREAD_PER_SECOND_SQL}) o WHERE bid >= ask
"""

SPREAD_MOVING_AVERAGE_SQL = f"""
WITH o AS ({LATEST_SPREAD_PER_SECOND_SQL})
SELECT a.book, a.orderbook_timestamp, a.spread, AVG(b.spread) AS avg_spread_60s, COUNT(*) AS n_in_window
FROM o a JOIN o b ON a.book = b.book
  AND b.orderbook_timestamp > a.orderbook_timestamp - INTERVAL 60 SECOND
  AND b.orderbook_timestamp <= a.orderbook_timestamp
GROUP BY a.book, a.orderbook_timestamp, a.spread
"""

TEN_MINUTE_BATCHES_SQL = f"""
SELECT book, timezone('UTC', make_timestamp(CAST(floor(epoch_us(orderbook_timestamp) / 600000000.0) AS BIGINT) * 600000000)) AS window_start,
       timezone('UTC', make_timestamp(CAST(floor(epoch_us(orderbook_timestamp) / 600000000.0) AS BIGINT) * 600000000 + 600000000)) AS window_end,
       COUNT(DISTINCT orderbook_timestamp) AS n_observations,
       COUNT(DISTINCT orderbook_timestamp) = 600 AS complete
FROM ({LATEST_SPREAD_PER_SECOND_SQL}) o GROUP BY 1, 2, 3
"""

STAGED_PARTITIONS_SQL = """
SELECT DISTINCT s.book, CAST(timezone('UTC', s.orderbook_timestamp) AS DATE) AS date
FROM staged_spreads s WHERE s.book IN (SELECT book FROM book_catalog WHERE monitored)
"""

_PRICE_TEXT = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"

_PRICES_SQL = """
SELECT book, captured_at, body, ok_json,
       json_extract(doc, '$.payload') AS payload,
       json_extract_string(doc, '$.payload.bids[*].price') AS bids,
       json_extract_string(doc, '$.payload.asks[*].price') AS asks,
       json_array_length(json_extract(doc, '$.payload.bids')) AS n_bids,
       json_array_length(json_extract(doc, '$.payload.asks')) AS n_asks
FROM (SELECT s.book, s.captured_at, s.body, COALESCE(json_valid(s.body), FALSE) AS ok_json,
             CASE WHEN json_valid(s.body) THEN s.body END AS doc
      FROM orderbook_snapshots s
      WHERE s.book IN (SELECT book FROM book_catalog WHERE monitored)) v
"""

_CHECKED_SQL = f"""
SELECT *,
  body IS NOT NULL AND ok_json AND payload IS NOT NULL AND json_type(payload) = 'OBJECT'
  AND COALESCE(n_bids, 0) > 0 AND COALESCE(n_asks, 0) > 0
  AND len(bids) = n_bids AND len(asks) = n_asks
  AND len(list_filter(bids, lambda x: x IS NULL OR NOT regexp_full_match(x, {_PRICE_TEXT})
                              OR NOT isfinite(TRY_CAST(x AS DOUBLE)))) = 0
  AND len(list_filter(asks, lambda x: x IS NULL OR NOT regexp_full_match(x, {_PRICE_TEXT})
                              OR NOT isfinite(TRY_CAST(x AS DOUBLE)))) = 0 AS valid
FROM ({_PRICES_SQL}) p
"""

SPREAD_OBSERVATIONS_SQL = f"""
WITH v AS (
  SELECT book, captured_at,
         list_max(list_transform(bids, lambda x: CAST(x AS DOUBLE))) AS bid,
         list_min(list_transform(asks, lambda x: CAST(x AS DOUBLE))) AS ask
  FROM ({_CHECKED_SQL}) c WHERE valid)
SELECT date_trunc('second', captured_at) AS orderbook_timestamp, book, bid, ask,
       ((ask - bid) * 100) / ask AS spread
FROM v WHERE ask <> 0
"""

REJECTED_SNAPSHOTS_SQL = f"""
SELECT book, captured_at FROM ({_CHECKED_SQL}) c
WHERE NOT COALESCE(valid, FALSE)
   OR list_min(list_transform(asks, lambda x: TRY_CAST(x AS DOUBLE))) = 0
"""

COLLECTOR_RUNS_SQL = f"""
WITH o AS (SELECT book, orderbook_timestamp AS t FROM ({LATEST_SPREAD_PER_SECOND_SQL}) x),
g AS (SELECT *, epoch(t) - ROW_NUMBER() OVER (PARTITION BY book ORDER BY t) AS grp FROM o)
SELECT book, MIN(t) AS run_start, MAX(t) AS run_end, COUNT(*) AS n_seconds FROM g GROUP BY book, grp
"""

ALERT_SHARE_BY_DAY_SQL = f"""
SELECT o.book, CAST(timezone('UTC', o.orderbook_timestamp) AS DATE) AS date, t.threshold,
       COUNT(*) AS n_observations, COUNT(*) FILTER (WHERE o.spread > t.threshold) AS n_alerts,
       CAST(COUNT(*) FILTER (WHERE o.spread > t.threshold) AS DOUBLE) / COUNT(*) AS alert_share
FROM ({LATEST_SPREAD_PER_SECOND_SQL}) o, (VALUES (0.1::DOUBLE), (0.5::DOUBLE), (1.0::DOUBLE)) t(threshold)
GROUP BY 1, 2, 3
"""

COLLECTOR_GAPS_SQL = f"""
WITH o AS (SELECT DISTINCT book, epoch(orderbook_timestamp)::BIGINT AS s FROM ({LATEST_SPREAD_PER_SECOND_SQL}) x),
l AS (SELECT book, LAG(s) OVER (PARTITION BY book ORDER BY s) AS prev, s FROM o)
SELECT book, to_timestamp(prev + 1) AS gap_start, to_timestamp(s - 1) AS gap_end, s - prev - 1 AS n_missing
FROM l WHERE prev IS NOT NULL AND s - prev - 1 >= 1
"""

ALERT_LATENCY_SQL = f"""
SELECT o.book, t.threshold, COUNT(*) AS n_alerts,
       AVG(floor((epoch_us(o.staged_at) - epoch_us(o.orderbook_timestamp)) / 1000000.0)) AS avg_delay_seconds,
       CAST(MAX(floor((epoch_us(o.staged_at) - epoch_us(o.orderbook_timestamp)) / 1000000.0)) AS BIGINT)
         AS max_delay_seconds
FROM ({LATEST_SPREAD_PER_SECOND_SQL}) o
JOIN (VALUES (0.1::DOUBLE), (0.5::DOUBLE), (1.0::DOUBLE)) t(threshold) ON o.spread > t.threshold
GROUP BY 1, 2
"""
