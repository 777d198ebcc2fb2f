"""The first load of the warehouse from landed CSV files and ZIP archives."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exchange_analytics import schemas
from exchange_analytics.functions import load_stamp
from exchange_analytics.plans import defaults
from exchange_analytics.plans.facts import activity_fact, transactions_fact, user_dimension
from exchange_analytics.plans.storage import path_exists, read_back, write_table
from exchange_analytics.plans.warehouse import FIRST_COLUMNS, LAST_COLUMNS, write_dimension
from exchange_analytics.session import new_workspace
from exchange_analytics.sources import read_csv_table
from exchange_analytics.sources.zipped import member_table, scan_report, scan_zipped_csv

SOURCES = ("deposits", "withdrawals", "user_events", "user_ids")
TOTAL = "decimal(38,8)"


def _empty_as_null(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name
            for f in df.schema.fields
        ]
    )


def landed_sources(spark: SparkSession, landing_dir: str, work: str) -> dict[str, DataFrame]:
    """The source tables from ``<table>.csv`` under ``landing_dir`` and in its archives, read once.

    ``<work>/archives`` keeps what became of each archive and member.
    """
    scan_zipped_csv(spark, landing_dir).write.parquet(f"{work}/members")
    members = spark.read.parquet(f"{work}/members")
    scan_report(members).write.mode("overwrite").parquet(f"{work}/archives")
    found = {}
    for table in SOURCES:
        rows = member_table(members, table, schemas.TABLES[table])
        plain = f"{landing_dir}/{table}.csv"
        if path_exists(spark, plain):
            rows = rows.unionByName(_empty_as_null(read_csv_table(spark, plain, schemas.TABLES[table])))
        rows.write.parquet(f"{work}/{table}")
        found[table] = spark.read.parquet(f"{work}/{table}")
    return found


def table_summary(df: DataFrame, name: str) -> DataFrame:
    """Rows, users, first and last time and total amount of a warehouse table."""
    dimension = "event_tstamp" not in df.columns
    times = [F.col(c) for c in (FIRST_COLUMNS + LAST_COLUMNS if dimension else ["event_tstamp"] * 2)]
    amount = F.sum("amount") if "amount" in df.columns else F.lit(None)
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.min(F.least(*times)).alias("first_tstamp"),
        F.max(F.greatest(*times)).alias("last_tstamp"),
        amount.cast(TOTAL).alias("total_amount"),
    ).select(F.lit(name).alias("table_name"), "*")


def load_warehouse(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    loaded_at: str | datetime | None = defaults.LOAD_STAMP,
) -> DataFrame:
    """Write both facts and then the user dimension from landed files; report what each holds.

    Archive members that are not CSV are skipped, and damaged archives are
    noted in ``<warehouse_dir>/archive_report`` without failing the load.
    """
    root = warehouse_dir or new_workspace(spark, "warehouse")
    work = new_workspace(spark, "landed")
    stamp = load_stamp(loaded_at)
    src = landed_sources(spark, landing_dir, work)
    spark.read.parquet(f"{work}/archives").write.mode("overwrite").parquet(f"{root}/archive_report")

    write_table(transactions_fact(src["deposits"], src["withdrawals"], stamp), f"{root}/fct_active_users", "event_tstamp")
    activity = activity_fact(src["user_events"], src["deposits"], src["withdrawals"], stamp)
    write_table(activity, f"{root}/fct_system_activity", "event_tstamp")
    written = read_back(spark, f"{root}/fct_system_activity", schemas.FCT_SYSTEM_ACTIVITY)
    write_dimension(user_dimension(written, src["user_ids"], stamp), f"{root}/dim_users")

    return (
        table_summary(read_back(spark, f"{root}/fct_active_users", schemas.FCT_ACTIVE_USERS), "fct_active_users")
        .unionByName(table_summary(written, "fct_system_activity"))
        .unionByName(table_summary(read_back(spark, f"{root}/dim_users", schemas.DIM_USERS), "dim_users"))
    )
