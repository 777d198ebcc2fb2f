"""Deposits and withdrawals valued in pesos at the market price of their moment.

The price in force is looked up once per currency and second, of which the
calendar bounds the number, and then joined to the transactions: a currency that
most transactions use never has to be ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchange_analytics.functions import utc_day, utc_floor
from exchange_analytics.operators.dedupe import current_transactions
from exchange_analytics.plans.facts import DEPOSIT, WITHDRAWAL
from exchange_analytics.plans.spreads import SPREAD_OBSERVATIONS_SQL, accepted, evaluate_snapshots, only_monitored
from exchange_analytics.session import new_workspace
from exchange_analytics.sources import read_table

PESO = "mxn"
PESO_BOOK = f"_{PESO}"


def peso_prices(observations: DataFrame) -> DataFrame:
    """``currency, second, mxn_price``: the highest mid price of each second of the peso books."""
    return (
        observations.where(F.col("book").endswith(PESO_BOOK))
        .groupBy(
            F.regexp_replace("book", f"{PESO_BOOK}$", "").alias("currency"), F.col("orderbook_timestamp").alias("second")
        )
        .agg(F.max((F.col("bid") + F.col("ask")) / 2).alias("mxn_price"))
    )


def prices_in_force(moments: DataFrame, prices: DataFrame) -> DataFrame:
    """For each ``currency, second`` of ``moments``, the latest price not after it.

    Seconds are ordered within one day of a currency; the price that a day
    starts with comes from one row per earlier day.
    """
    tick = F.struct(F.col("second").alias("priced_at"), "mxn_price")
    known = prices.select("currency", "second", tick.alias("tick"), F.lit(False).alias("asked"))
    asked = moments.select(
        "currency", "second", F.lit(None).cast(known.schema["tick"].dataType).alias("tick"), F.lit(True).alias("asked")
    )
    points = (
        known.unionByName(asked)
        .groupBy("currency", "second")
        .agg(F.max("tick").alias("tick"), F.bool_or("asked").alias("asked"))
        .withColumn("day", utc_day("second"))
    )
    earlier = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = points.groupBy("currency", "day").agg(F.max("tick").alias("last"))
    openings = days.select("currency", "day", F.max("last").over(earlier).alias("opening"))
    so_far = Window.partitionBy("currency", "day").orderBy("second")
    found = points.withColumn("latest", F.max("tick").over(so_far)).where("asked").join(openings, ["currency", "day"])
    return found.select("currency", "second", F.coalesce("latest", "opening").alias("tick")).select(
        "currency", "second", "tick.priced_at", "tick.mxn_price"
    )


def value_transactions(transactions: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``priced_at``, ``mxn_price`` and ``value_mxn`` to rows with a time, currency and amount."""
    code = F.lower("currency")
    keyed = transactions.withColumn("_currency", F.when(code != PESO, code)).withColumn(
        "_second", utc_floor("event_tstamp", 1)
    )
    moments = keyed.select(F.col("_currency").alias("currency"), F.col("_second").alias("second")).dropna().distinct()
    found = prices_in_force(moments, prices).select(
        F.col("currency").alias("_currency"), F.col("second").alias("_second"), "priced_at", "mxn_price"
    )
    price = F.when(code == PESO, F.lit(1.0)).otherwise(F.col("mxn_price"))
    return (
        keyed.join(found, ["_currency", "_second"], "left")
        .select(*transactions.columns, "priced_at", price.alias("mxn_price"))
        .withColumn("value_mxn", F.col("amount").cast("double") * F.col("mxn_price"))
    )


def transaction_values_in_mxn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deposit and withdrawal, by its current row, with its value in pesos."""

    def current(table: str, event_type: str) -> DataFrame:
        return current_transactions(read_table(spark, tables_dir, table)).select(
            F.lit(event_type).alias("event_type"),
            F.col("id").alias("tx_id"),
            "user_id",
            F.col("event_timestamp").alias("event_tstamp"),
            "currency",
            "amount",
        )

    snapshots = read_table(spark, tables_dir, "orderbook_snapshots").where(F.col("book").endswith(PESO_BOOK))
    observations = accepted(evaluate_snapshots(only_monitored(snapshots, read_table(spark, tables_dir, "book_catalog"))))
    # Written once: responses are large, and their prices are used twice.
    path = f"{new_workspace(spark, 'valuation')}/prices"
    peso_prices(observations).write.parquet(path)
    transactions = current("deposits", DEPOSIT).unionByName(current("withdrawals", WITHDRAWAL))
    return value_transactions(transactions, spark.read.parquet(path))


_CURRENT_SQL = """
SELECT '{kind}' AS event_type, id AS tx_id, user_id, event_timestamp AS event_tstamp, currency, amount
FROM {table}
QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY event_timestamp DESC NULLS LAST, tx_status DESC NULLS LAST,
                           currency DESC NULLS LAST, amount DESC NULLS LAST, user_id DESC NULLS LAST) = 1
"""

# DuckDB statement of the valued transactions, used to check the job above.
TRANSACTION_VALUES_IN_MXN_SQL = f"""
WITH t AS ({_CURRENT_SQL.format(kind=DEPOSIT, table='deposits')}
           UNION ALL {_CURRENT_SQL.format(kind=WITHDRAWAL, table='withdrawals')}),
p AS (SELECT regexp_replace(book, '_mxn$', '') AS code, orderbook_timestamp AS second, MAX((bid + ask) / 2) AS price
      FROM ({SPREAD_OBSERVATIONS_SQL}) o WHERE book LIKE '%\\_mxn' ESCAPE '\\' GROUP BY 1, 2),
v AS (SELECT t.*, p.second AS priced_at, CASE WHEN lower(t.currency) = 'mxn' THEN 1 ELSE p.price END AS mxn_price
      FROM t ASOF LEFT JOIN p ON lower(t.currency) = p.code AND t.event_tstamp >= p.second)
SELECT event_type, tx_id, user_id, event_tstamp, currency, amount, priced_at, mxn_price,
       CAST(amount AS DOUBLE) * mxn_price AS value_mxn
FROM v
"""
