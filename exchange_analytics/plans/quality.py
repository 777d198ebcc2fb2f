"""Checks on the raw sources and the stored facts, run before merges rely on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchange_analytics.plans.facts import load_sources, transactions_fact
from exchange_analytics.plans.warehouse import TX_KEYS, TX_ORDER
from exchange_analytics.operators import latest_per_key
from exchange_analytics.sources import read_table

SOURCE_TABLES = ("deposits", "withdrawals", "user_events", "user_ids")
DRIFT_COLUMNS = ["user_id", "tx_id", "event_tstamp", "event_status", "currency", "amount"]


def repeated_ids(df: DataFrame, source: str) -> DataFrame:
    """Ids on more than one row: row count and number of distinct full rows.

    Rows are first collapsed to distinct full rows with their multiplicity
    (NULLs equal), then counted per id: two partial aggregations, no join.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("id")
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > F.lit(1))
        .select(F.lit(source).alias("source"), "id", "n_rows", "n_versions")
    )


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table rows, NULLs in the column and repeated rows.

    A single pipeline: distinct full rows with multiplicities, then one
    aggregate of row count, distinct count and per-column NULL counts, then
    an unpivot to one row per column.
    """
    cols = df.columns
    versions = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    wide = versions.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias(c) for c in cols],
    ).withColumn("n_repeated", F.col("n_rows") - F.col("_distinct"))
    long = wide.unpivot(["n_rows", "n_repeated"], cols, "column_name", "n_nulls")
    return long.select(
        F.lit(table_name).alias("table_name"), "column_name", "n_rows", F.col("n_nulls").cast("long"), "n_repeated"
    )


def drift(stored: DataFrame, source_fact: DataFrame) -> DataFrame:
    """Keys new, gone, changed or unchanged between the sources and the stored fact."""
    current = latest_per_key(source_fact, TX_KEYS, TX_ORDER)
    s = current.select(*TX_KEYS, *[F.col(c).alias(f"src_{c}") for c in DRIFT_COLUMNS], F.lit(True).alias("_in_src"))
    t = stored.select(*TX_KEYS, *[F.col(c).alias(f"old_{c}") for c in DRIFT_COLUMNS], F.lit(True).alias("_in_old"))
    joined = s.join(t, TX_KEYS, "full")
    same = F.lit(True)
    for c in DRIFT_COLUMNS:
        same = same & F.col(f"src_{c}").eqNullSafe(F.col(f"old_{c}"))
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("new"))
        .when(F.col("_in_src").isNull(), F.lit("gone"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.groupBy("event_type", change.alias("change")).agg(F.count(F.lit(1)).alias("n_keys"))


# Jobs -----------------------------------------------------------------------


def duplicate_source_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source ids occurring on several rows, split into exact repeats and versions."""
    s = load_sources(spark, tables_dir)
    parts = [repeated_ids(s[name], name) for name in ("deposits", "withdrawals", "user_events")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def source_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, NULLs per column and repeated rows of each raw source.

    Each source is validated against its declared schema as it is read; a
    missing or mistyped column stops the report before any counting.
    """
    tables = {name: read_table(spark, tables_dir, name) for name in SOURCE_TABLES}
    parts = [profile(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the stored transaction fact differs from the current sources, per type."""
    s = load_sources(spark, tables_dir)
    source_fact = transactions_fact(s["deposits"], s["withdrawals"], None)
    return drift(read_table(spark, tables_dir, "stored_active_users"), source_fact)


# DuckDB statements of the same reports, used to check the jobs above.


def _repeated_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS source, id, COUNT(*) AS n_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table} t2 WHERE t2.id = t.id)) AS n_versions
FROM {table} t GROUP BY id HAVING COUNT(*) > 1
"""


DUPLICATE_SOURCE_IDS_SQL = " UNION ALL ".join(_repeated_sql(t) for t in ("deposits", "withdrawals", "user_events"))

_COLUMNS = {
    "deposits": ["id", "user_id", "event_timestamp", "tx_status", "currency", "amount"],
    "withdrawals": ["id", "user_id", "event_timestamp", "tx_status", "currency", "amount"],
    "user_events": ["id", "user_id", "event_timestamp", "event_name"],
    "user_ids": ["user_id"],
}


def _profile_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, (SELECT COUNT(*) FROM {table}) AS n_rows,
       (SELECT COUNT(*) FROM {table} WHERE {c} IS NULL) AS n_nulls,
       (SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeated
"""
        for c in _COLUMNS[table]
    )


SOURCE_QUALITY_REPORT_SQL = " UNION ALL ".join(_profile_sql(t) for t in SOURCE_TABLES)

FACT_DRIFT_REPORT_SQL = r"""
WITH src AS (
  SELECT md5(CAST(id AS VARCHAR)) AS rec_code, user_id, id AS tx_id, event_timestamp AS event_tstamp,
         'DEPOSIT' AS event_type, upper(regexp_replace(tx_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS event_status,
         currency, amount FROM deposits
  UNION ALL
  SELECT md5(CAST(id AS VARCHAR)), user_id, id, event_timestamp, 'WITHDRAWAL',
         upper(regexp_replace(tx_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), currency, amount FROM withdrawals),
cur AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY rec_code, event_type
          ORDER BY event_tstamp DESC NULLS LAST, event_status DESC NULLS LAST, currency DESC NULLS LAST,
                   amount DESC NULLS LAST, user_id DESC NULLS LAST) AS rn FROM src) WHERE rn = 1)
SELECT COALESCE(c.event_type, s.event_type) AS event_type,
       CASE WHEN s.rec_code IS NULL THEN 'new'
            WHEN c.rec_code IS NULL THEN 'gone'
            WHEN c.user_id IS NOT DISTINCT FROM s.user_id AND c.tx_id IS NOT DISTINCT FROM s.tx_id
             AND c.event_tstamp IS NOT DISTINCT FROM s.event_tstamp
             AND c.event_status IS NOT DISTINCT FROM s.event_status
             AND c.currency IS NOT DISTINCT FROM s.currency AND c.amount IS NOT DISTINCT FROM s.amount
            THEN 'same' ELSE 'changed' END AS change,
       COUNT(*) AS n_keys
FROM cur c FULL OUTER JOIN stored_active_users s ON c.rec_code = s.rec_code AND c.event_type = s.event_type
GROUP BY 1, 2
"""
