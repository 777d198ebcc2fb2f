"""The daily warehouse refresh: lookback upserts into day-partitioned facts.

A refresh reads the source rows of the window ``[pivot - offset, pivot)``,
reduces them to one row per key, and merges them into the stored fact:
stored rows whose key is not in the window are kept as they are, matched
keys take each non-NULL incoming value, new keys are inserted, nothing is
deleted. Only the day partitions holding a matched or an incoming row are opened
and written anew; every other file stays as it is. An index from keys to days,
kept with each fact, tells where the keys lie. Repeating a refresh with the same
stamp changes nothing.

The user dimension is merged by widening: first times only move earlier and
last times only later.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exchange_analytics import schemas
from exchange_analytics.functions import load_stamp, lookback_bounds, surrogate_key, utc_day
from exchange_analytics.functions.times import MICROS_PER_DAY, to_date
from exchange_analytics.operators import latest_per_key, upsert_extrema, upsert_latest
from exchange_analytics.plans import defaults
from exchange_analytics.plans.facts import (
    activity_fact,
    activity_rows,
    first_last_times,
    load_sources,
    transactions_fact,
    user_dimension,
)
from exchange_analytics.plans.storage import (
    DAY_PARTITION,
    current_version,
    data_files,
    day_name,
    has_rows,
    path_exists,
    publish,
    read_back,
    read_days,
    read_folders,
    remove_own_folder,
    replace_table,
    with_day,
    with_day_partition,
    write_run,
    write_table,
)
from exchange_analytics.session import new_workspace
from exchange_analytics.sources import read_table

TX_KEYS = ["rec_code", "event_type"]
TX_ORDER = ["event_tstamp", "event_status", "currency", "amount", "user_id"]
ACTIVITY_KEYS = ["rec_code"]
ACTIVITY_ORDER = ["event_tstamp", "event_status", "user_id"]

FIRST_COLUMNS = ["first_login_tstamp", "first_deposit_tstamp", "first_withdrawal_tstamp"]
LAST_COLUMNS = ["last_login_tstamp", "last_deposit_tstamp", "last_withdrawal_tstamp"]


def in_window(ts: str, start: datetime, pivot: datetime):
    """``start <= ts < pivot``; a NULL time is outside."""
    return (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(pivot))


def _window_days(start: datetime, pivot: datetime) -> list[date]:
    days, d = [], start.date()
    while d < pivot.date():
        days.append(d)
        d += timedelta(days=1)
    return days


# Runs of a fact's index before they are merged into one.
MOST_KEY_RUNS = 60
KEY_DAYS = T.StructType([T.StructField("key", T.LongType()), T.StructField(DAY_PARTITION, T.DateType())])


def _key_days(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.select(F.xxhash64(*keys).alias("key"), DAY_PARTITION)


def _write_keys(entries: DataFrame, path: str) -> str:
    """Add a run of ``(hash of the key, day)`` to a fact's index; each run is sorted, so that few keys open few row groups."""
    run = f"keys={uuid.uuid4().hex}"
    entries.sortWithinPartitions("key").write.parquet(f"{path}/{run}")
    return run


def _locate(arriving: DataFrame, index: DataFrame) -> DataFrame:
    """For each arriving key and day, the days where the index has the key (``held``), and whether its own is one of them (``known``)."""
    entries = index.select("key", F.struct(DAY_PARTITION).alias("at"))
    return (
        arriving.join(entries, "key", "left")
        .groupBy("key", DAY_PARTITION)
        .agg(
            F.collect_set("at").alias("held"),
            F.coalesce(F.max(F.col(f"at.{DAY_PARTITION}") == F.col(DAY_PARTITION)), F.lit(False)).alias("known"),
        )
    )


def _days(rows: DataFrame) -> list[date | None]:
    """The distinct days of the rows: at most one per day of the calendar."""
    return sorted((r[0] for r in rows.select(DAY_PARTITION).distinct().collect()), key=lambda d: (d is None, d))


def refresh_fact(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    schema: T.StructType,
    keys: list[str],
    order: list[str],
    start: datetime,
    pivot: datetime,
    work_dir: str,
) -> list[date | None]:
    """Upsert the windowed ``source`` (fact-shaped, stamped) into the fact at ``target_path``.

    An empty or missing target is a first load of every source row. Incoming
    keys are looked up across all stored days, since an event's time may move:
    the fact's index names the days that may hold them, and only those are
    opened. It is built from the fact when a refresh first needs it, and grows by
    the keys that are new on their day. Where the target repeats a key, its
    latest row is merged and the others go. Returns the day partitions rewritten.
    """
    if not has_rows(spark, target_path, schema):
        write_table(source, target_path, "event_tstamp")
        return []
    incoming_path = f"{work_dir}/incoming"
    keyed = _mergeable(source, keys, start, pivot)
    latest_per_key(keyed, keys, order).write.mode("overwrite").parquet(incoming_path)
    return merge_fact(spark, spark.read.parquet(incoming_path), target_path, schema, keys, order, work_dir)


def _mergeable(source: DataFrame, keys: list[str], start: datetime, pivot: datetime) -> DataFrame:
    """The source rows of a window; a row without a key (NULL id) cannot be matched, so merges leave it out."""
    keyed = source.where(in_window("event_tstamp", start, pivot))
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    return keyed


def merge_fact(
    spark: SparkSession, rows: DataFrame, target_path: str, schema: T.StructType, keys: list[str], order: list[str], work_dir: str
) -> list[date | None]:
    """Merge stamped rows, one per key and read several times, into a fact that has rows; returns the days rewritten."""
    before = current_version(spark, target_path)
    incoming = with_day_partition(rows, "event_tstamp")

    def stored(days: list[date | None] | None = None) -> DataFrame:
        names = None if days is None else map(day_name, days)
        return read_folders(spark, target_path, before.folders(names), with_day(schema))

    index_runs = before.keys or [_write_keys(_key_days(stored(), keys), target_path)]
    index = spark.read.schema(KEY_DAYS).parquet(*[f"{target_path}/{run}" for run in index_runs])
    _locate(_key_days(incoming, keys), index).write.parquet(f"{work_dir}/located")
    located = spark.read.parquet(f"{work_dir}/located")
    arriving = _days(incoming)
    # Days that receive rows are rewritten anyway; only the others must be searched for the keys themselves.
    elsewhere = [d for d in _days(located.select(F.explode("held").alias("at")).select("at.*")) if d not in arriving]
    if elsewhere:
        elsewhere = _days(stored(elsewhere).join(incoming.select(*keys), keys, "left_semi"))
    touched = sorted([*arriving, *elsewhere], key=lambda d: (d is None, d))
    if not touched:
        return []

    affected = stored(touched).drop(DAY_PARTITION)
    merged = upsert_latest(affected, incoming.drop(DAY_PARTITION), keys, order)
    content = with_day_partition(merged, "event_tstamp")
    written = write_run(content, target_path, DAY_PARTITION)
    new_keys = located.where("not known").select("key", DAY_PARTITION)
    if len(index_runs) >= MOST_KEY_RUNS:
        index_runs = [_write_keys(index.unionByName(new_keys).distinct(), target_path)]
    elif not new_keys.isEmpty():
        index_runs = [*index_runs, _write_keys(new_keys, target_path)]
    replaced = set(before.folders(map(day_name, touched)))
    publish(spark, target_path, before, [f for f in before.partitions if f not in replaced] + written, index_runs)
    return touched


def write_dimension(df: DataFrame, path: str) -> None:
    """Replace the whole ``dim_users``; its rows are written where they were computed, without another shuffle."""
    replace_table(df, path, None)


def refresh_dimension(
    spark: SparkSession,
    full_summary: Callable[[], DataFrame],
    window_summary: DataFrame,
    target_path: str,
    stamp: datetime,
) -> None:
    """Widen the stored dimension with a window summary (or load it first from ``full_summary``)."""
    if not has_rows(spark, target_path, schemas.DIM_USERS):
        write_dimension(full_summary(), target_path)
        return
    stored = read_back(spark, target_path, schemas.DIM_USERS)
    merged = upsert_extrema(stored, window_summary, ["user_id"], FIRST_COLUMNS, LAST_COLUMNS, "created_at", F.lit(stamp))
    write_dimension(merged, target_path)


# Importing existing warehouse state --------------------------------------------


STORED = {
    "fct_active_users": "stored_active_users",
    "fct_system_activity": "stored_system_activity",
    "dim_users": "stored_dim_users",
}


def seed_warehouse(spark: SparkSession, tables_dir: str, warehouse_dir: str, tables: Iterable[str] = tuple(STORED)) -> None:
    """Lay the stored warehouse tables out as this library's tables in ``warehouse_dir``.

    A table that was never stored is left out: its next refresh is a first load.
    """
    for table in tables:
        source = STORED[table]
        if not any(path_exists(spark, f"{tables_dir}/{source}.{kind}") for kind in ("parquet", "csv")):
            continue
        stored = read_table(spark, tables_dir, source)
        if table == "dim_users":
            write_dimension(stored, f"{warehouse_dir}/{table}")
        else:
            write_table(stored, f"{warehouse_dir}/{table}", "event_tstamp")


# The refresh -------------------------------------------------------------------


class Refresh:
    """One daily refresh of the three warehouse tables with a single load stamp."""

    def __init__(
        self,
        spark: SparkSession,
        sources: dict[str, DataFrame],
        warehouse_dir: str,
        pivot_date=defaults.PIVOT_DATE,
        offset_days: int = defaults.OFFSET_DAYS,
        loaded_at=defaults.LOAD_STAMP,
        ):
        self.spark = spark
        self.src = sources
        self.root = warehouse_dir
        self.start, self.pivot = lookback_bounds(pivot_date, offset_days)
        self.stamp = load_stamp(loaded_at)
        self.work = new_workspace(spark, "refresh")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def transactions(self) -> list:
        src = transactions_fact(self.src["deposits"], self.src["withdrawals"], self.stamp)
        return refresh_fact(
            self.spark, src, self.path("fct_active_users"), schemas.FCT_ACTIVE_USERS, TX_KEYS, TX_ORDER,
            self.start, self.pivot, f"{self.work}/fct_active_users",
        )

    def activity(self) -> list:
        src = activity_fact(self.src["user_events"], self.src["deposits"], self.src["withdrawals"], self.stamp)
        return refresh_fact(
            self.spark, src, self.path("fct_system_activity"), schemas.FCT_SYSTEM_ACTIVITY, ACTIVITY_KEYS,
            ACTIVITY_ORDER, self.start, self.pivot, f"{self.work}/fct_system_activity",
        )

    def dimension_from_sources(self) -> None:
        """Dimension refresh whose window summary comes from the sources."""
        activity = activity_rows(self.src["user_events"], self.src["deposits"], self.src["withdrawals"])
        window = activity.where(in_window("event_tstamp", self.start, self.pivot))
        self._dimension(lambda: activity, window)

    def dimension_from_fact(self) -> None:
        """Dimension refresh whose window summary comes from the refreshed activity fact.

        Only the window's days of the fact are listed and read.
        """
        path = self.path("fct_system_activity")
        days = read_days(self.spark, path, schemas.FCT_SYSTEM_ACTIVITY, _window_days(self.start, self.pivot))
        window = days.where(in_window("event_tstamp", self.start, self.pivot))
        self._dimension(lambda: read_back(self.spark, path, schemas.FCT_SYSTEM_ACTIVITY), window)

    def _dimension(self, full_activity: Callable[[], DataFrame], window_activity: DataFrame) -> None:
        users = self.src["user_ids"]
        refresh_dimension(
            self.spark,
            lambda: user_dimension(full_activity(), users, self.stamp),
            user_dimension(window_activity, users, self.stamp),
            self.path("dim_users"),
            self.stamp,
        )

    def finish(self) -> None:
        remove_own_folder(self.spark, self.work)

    def register_views(self) -> None:
        read_back(self.spark, self.path("fct_active_users"), schemas.FCT_ACTIVE_USERS).createOrReplaceTempView(
            "fct_active_users"
        )
        read_back(self.spark, self.path("fct_system_activity"), schemas.FCT_SYSTEM_ACTIVITY).createOrReplaceTempView(
            "fct_system_activity"
        )
        read_back(self.spark, self.path("dim_users"), schemas.DIM_USERS).createOrReplaceTempView("dim_users")

    def row_counts(self) -> DataFrame:
        """``(table_name, row_count)`` of the three tables as written."""
        parts = [
            read_back(self.spark, self.path(name), schema).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, schema in (
                ("fct_active_users", schemas.FCT_ACTIVE_USERS),
                ("fct_system_activity", schemas.FCT_SYSTEM_ACTIVITY),
                ("dim_users", schemas.DIM_USERS),
            )
        ]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


class RefreshRange:
    """The daily refreshes of the activity fact and the dimension from ``first`` to ``last``, moving each row once.

    Over the same sources, they differ only in the rows that enter and leave their
    windows. So each row carries the first and the last refresh day on which it counts, and
    the tables of every day follow from that. Both tables must hold rows.
    """

    def __init__(
        self, spark: SparkSession, sources: dict[str, DataFrame], warehouse_dir: str, first: date, last: date, offset_days: int, stamp_time: str
    ):
        self.spark, self.src = spark, sources
        self.fact, self.users = f"{warehouse_dir}/fct_system_activity", f"{warehouse_dir}/dim_users"
        self.first, self.last, self.offset_days = first, last, offset_days
        self.start, self.pivot = lookback_bounds(first, offset_days)[0], lookback_bounds(last, offset_days)[1]
        self.stamp = load_stamp(f"{last.isoformat()} {stamp_time}")
        self.work = new_workspace(spark, "refresh")

    def _enters(self) -> Column:
        """The first refresh day whose window holds the event; NULL if none does."""
        entry = F.greatest(F.lit(self.first), F.date_add(utc_day("event_tstamp"), 1))
        return F.when(in_window("event_tstamp", self.start, self.pivot) & (entry <= self._leaves()), entry)

    def _leaves(self) -> Column:
        """The last refresh day whose window holds the event."""
        return F.least(F.lit(self.last), F.date_add(utc_day("event_tstamp"), self.offset_days))

    def _stamp_of(self, day: Column) -> Column:
        days_back = F.datediff(F.lit(self.last), day).cast("long")
        return F.timestamp_micros(F.unix_micros(F.lit(self.stamp)) - days_back * F.lit(MICROS_PER_DAY))

    def activity(self) -> list:
        """Merge into the activity fact what the last of the refreshes leaves there.

        A refresh takes a key's latest row in its window, until a later day brings
        another, which keeps earlier values where its own are NULL.
        """
        schema, keys = schemas.FCT_SYSTEM_ACTIVITY, ACTIVITY_KEYS
        self.before = current_version(self.spark, self.fact)
        source = activity_fact(self.src["user_events"], self.src["deposits"], self.src["withdrawals"], self.stamp)
        rows = _mergeable(source, keys, self.start, self.pivot).withColumn("enters", self._enters()).where("enters IS NOT NULL")
        by_day = Window.partitionBy(*keys).orderBy("enters")
        following = F.lead("enters").over(by_day)
        values = [F.last(c, ignorenulls=True).over(by_day).alias(c) for c in schema.names if c not in keys]
        latest_per_key(rows, [*keys, "enters"], ACTIVITY_ORDER).select(
            *keys,
            *values,
            "enters",
            F.least(self._leaves(), F.date_sub(following, 1)).alias("leaves"),
            F.first("enters").over(by_day).alias("key_enters"),
            following.isNull().alias("is_last"),
        ).write.parquet(f"{self.work}/taken")
        self.taken = self.spark.read.parquet(f"{self.work}/taken")
        final = self.taken.where("is_last").withColumn("created_at", self._stamp_of(F.col("leaves"))).select(*schema.names)
        self.touched = merge_fact(self.spark, final, self.fact, schema, keys, ACTIVITY_ORDER, f"{self.work}/fct_system_activity")
        return self.touched

    def _active(self) -> DataFrame:
        """``(user_id, event_type, event_tstamp, enters, leaves)``: the fact's rows on the refresh days whose windows hold them.

        A stored row counts until the sources bring its key, and lends its user to one without.
        """
        days = {*self.touched, *_window_days(self.start, self.pivot)}
        folders = self.before.folders(map(day_name, days))
        latest_first = Window.partitionBy(*ACTIVITY_KEYS).orderBy(*[F.col(c).desc_nulls_last() for c in ACTIVITY_ORDER])
        stored = read_folders(self.spark, self.fact, folders, schemas.FCT_SYSTEM_ACTIVITY).select(
            *ACTIVITY_KEYS,
            F.struct("user_id", "event_type", "event_tstamp", self._enters().alias("enters"), self._leaves().alias("leaves")).alias("old"),
            F.first("user_id").over(latest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("old_user"),
        )
        taken = F.struct(F.coalesce("user_id", "old_user").alias("user_id"), "event_type", "event_tstamp", "enters", "leaves")
        until = F.least("old.leaves", F.date_sub("key_enters", 1))
        kept = F.struct("old.user_id", "old.event_type", "old.event_tstamp", "old.enters", until.alias("leaves"))
        both = stored.join(self.taken, ACTIVITY_KEYS, "full").select(F.inline(F.array(taken, kept)))
        return both.where("enters <= leaves")

    def dimensions(self) -> None:
        """Gather each user's stored row and what the refresh days add to it, then write the dimension of the last day."""
        listed = self.src["user_ids"].select(
            "user_id",
            F.lit(None).cast("string").alias("event_type"),
            F.lit(None).cast("timestamp").alias("event_tstamp"),
            F.lit(self.first).alias("enters"),
            F.lit(self.last).alias("leaves"),
        )
        added = (
            self._active().unionByName(listed)
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id", "enters")
            .agg(*first_last_times(), F.max("leaves").alias("leaves"))
            .groupBy("user_id")
            .agg(F.collect_list(F.struct("enters", "leaves", *FIRST_COLUMNS, *LAST_COLUMNS)).alias("added"))
        )
        stored = read_back(self.spark, self.users, schemas.DIM_USERS).withColumn("is_stored", F.lit(True))
        stored.join(added, "user_id", "full").write.parquet(f"{self.work}/users")
        write_dimension(self.dimension_on(self.last), self.users)

    def dimension_on(self, day: date) -> DataFrame:
        """The user dimension as the refresh of ``day`` leaves it."""
        users = self.spark.read.parquet(f"{self.work}/users")
        users = users.withColumn("added", F.filter("added", lambda a: a["enters"] <= F.lit(day)))

        def of(column: str) -> Column:
            return F.transform("added", lambda a: a[column])

        users = users.withColumn("seen", F.array_max(of("leaves"))).where("is_stored OR seen IS NOT NULL")
        values = {c: F.least(c, F.array_min(of(c))) for c in FIRST_COLUMNS} | {c: F.greatest(c, F.array_max(of(c))) for c in LAST_COLUMNS}
        values["rec_code"] = F.when(F.col("seen").isNull(), F.col("rec_code")).otherwise(surrogate_key("user_id"))
        values["created_at"] = F.when(F.col("seen").isNull(), F.col("created_at")).otherwise(
            self._stamp_of(F.least("seen", F.lit(day)))
        )
        return users.select(*[values.get(c, F.col(c)).alias(c) for c in schemas.DIM_USERS.names])

    def finish(self) -> None:
        remove_own_folder(self.spark, self.work)


def _prepared(spark: SparkSession, tables_dir: str, warehouse_dir: str | None, *tables: str) -> str:
    """The warehouse to refresh; a new one starts from the named stored tables, or all of them."""
    if warehouse_dir is not None and data_files(spark, warehouse_dir, first_only=True):
        return warehouse_dir
    root = warehouse_dir or new_workspace(spark, "warehouse")
    seed_warehouse(spark, tables_dir, root, tables or tuple(STORED))
    return root


# Jobs ----------------------------------------------------------------------------


def fct_active_users_incremental(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    pivot_date=defaults.PIVOT_DATE,
    offset_days: int = defaults.OFFSET_DAYS,
    loaded_at=defaults.LOAD_STAMP,
) -> DataFrame:
    """Daily upsert of the last 30 days of deposits and withdrawals into the stored fact.
    """
    root = _prepared(spark, tables_dir, warehouse_dir, "fct_active_users")
    run = Refresh(
        spark, load_sources(spark, tables_dir), root, pivot_date, offset_days, loaded_at
    )
    run.transactions()
    run.finish()
    return read_back(spark, run.path("fct_active_users"), schemas.FCT_ACTIVE_USERS)


def fct_system_activity_incremental(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    pivot_date=defaults.PIVOT_DATE,
    offset_days: int = defaults.OFFSET_DAYS,
    loaded_at=defaults.LOAD_STAMP,
) -> DataFrame:
    """Daily upsert of the last 30 days of logins, deposits and withdrawals into the stored fact."""
    root = _prepared(spark, tables_dir, warehouse_dir, "fct_system_activity")
    run = Refresh(
        spark, load_sources(spark, tables_dir), root, pivot_date, offset_days, loaded_at
    )
    run.activity()
    run.finish()
    return read_back(spark, run.path("fct_system_activity"), schemas.FCT_SYSTEM_ACTIVITY)


def dim_users_incremental(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    pivot_date=defaults.PIVOT_DATE,
    offset_days: int = defaults.OFFSET_DAYS,
    loaded_at=defaults.LOAD_STAMP,
) -> DataFrame:
    """Daily widening of the stored user dimension with the last 30 days of activity."""
    root = _prepared(spark, tables_dir, warehouse_dir, "dim_users")
    run = Refresh(spark, load_sources(spark, tables_dir), root, pivot_date, offset_days, loaded_at)
    run.dimension_from_sources()
    run.finish()
    return read_back(spark, run.path("dim_users"), schemas.DIM_USERS)


def warehouse_refresh(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    pivot_date=defaults.PIVOT_DATE,
    offset_days: int = defaults.OFFSET_DAYS,
    loaded_at=defaults.LOAD_STAMP,
) -> DataFrame:
    """Refresh both facts, then the dimension from the refreshed activity fact.

    Registers ``fct_active_users``, ``fct_system_activity`` and ``dim_users``
    as views and returns each written table's row count.
    """
    root = _prepared(spark, tables_dir, warehouse_dir)
    run = Refresh(
        spark, load_sources(spark, tables_dir), root, pivot_date, offset_days, loaded_at
    )
    run.transactions()
    run.activity()
    run.dimension_from_fact()
    run.finish()
    run.register_views()
    return run.row_counts()


def warehouse_backfill(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    first_pivot="2024-07-30",
    last_pivot=defaults.PIVOT_DATE,
    offset_days: int = defaults.OFFSET_DAYS,
    stamp_time: str = "03:00:00",
) -> DataFrame:
    """Replay the daily refresh for each pivot day in order, from the stored state.

    Each day's run is stamped ``<pivot> <stamp_time>``. Returns the row count
    of every table after each day: ``pivot_date, table_name, row_count``; a
    range without days changes nothing and has no rows.
    """
    root = _prepared(spark, tables_dir, warehouse_dir)
    sources = load_sources(spark, tables_dir)
    day, last = to_date(first_pivot), to_date(last_pivot)
    run, reports = None, []
    while day <= last:
        run = Refresh(spark, sources, root, day, offset_days, f"{day.isoformat()} {stamp_time}")
        run.transactions()
        run.activity()
        run.dimension_from_fact()
        run.finish()
        counts = [(day, r["table_name"], r["row_count"]) for r in run.row_counts().collect()]
        reports.extend(counts)
        day += timedelta(days=1)
    if run is not None:
        run.register_views()
    return spark.createDataFrame(reports, "pivot_date date, table_name string, row_count long")


def dim_users_history(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    history_dir: str | None = None,
    first_pivot="2024-07-16",
    last_pivot=defaults.PIVOT_DATE,
    offset_days: int = defaults.OFFSET_DAYS,
    stamp_time: str = "03:00:00",
) -> DataFrame:
    """The user dimension as each daily refresh left it, one row per refresh day and user.

    Each day refreshes the activity fact and the dimension, whose state goes to
    its own ``refresh_date`` partition; earlier days stay as they are. The days
    share their sources, so they are refreshed as one range once both tables hold rows.
    """
    root = _prepared(spark, tables_dir, warehouse_dir, "fct_system_activity", "dim_users")
    history = history_dir or f"{new_workspace(spark, 'history')}/dim_users"
    sources = load_sources(spark, tables_dir)
    day, last = to_date(first_pivot), to_date(last_pivot)

    def keep(dimension: DataFrame, refreshed: date) -> None:
        dimension.write.mode("overwrite").parquet(f"{history}/refresh_date={refreshed.isoformat()}")

    stored = {"fct_system_activity": schemas.FCT_SYSTEM_ACTIVITY, "dim_users": schemas.DIM_USERS}
    while day <= last and not all(has_rows(spark, f"{root}/{name}", schema) for name, schema in stored.items()):
        run = Refresh(spark, sources, root, day, offset_days, f"{day.isoformat()} {stamp_time}")
        run.activity()
        run.dimension_from_fact()
        run.finish()
        keep(read_back(spark, run.path("dim_users"), schemas.DIM_USERS), day)
        day += timedelta(days=1)
    if day <= last:
        run = RefreshRange(spark, sources, root, day, last, offset_days, stamp_time)
        run.activity()
        run.dimensions()
        while day <= last:
            keep(run.dimension_on(day), day)
            day += timedelta(days=1)
        run.finish()
    schema = T.StructType([T.StructField("refresh_date", T.DateType()), *schemas.DIM_USERS.fields])
    if not data_files(spark, history, first_only=True):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(history).select(*schema.names)


# DuckDB statements of the default refresh (pivot 2024-08-01, 30 days, stamp
# 2024-08-01 03:00:00 UTC) over the source and stored tables, used to check
# the jobs above.

_WS = r"'^[\s\p{Z}]+|[\s\p{Z}]+$'"
_STAMP = "TIMESTAMPTZ '2024-08-01 03:00:00+00'"
_IN_WINDOW = (
    "event_tstamp >= TIMESTAMPTZ '2024-07-02 00:00:00+00' AND event_tstamp < TIMESTAMPTZ '2024-08-01 00:00:00+00'"
)


def _incremental_sql(source_sql: str, stored: str, keys: list[str], order: list[str], columns: list[str]) -> str:
    key_list = ", ".join(keys)
    order_list = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    on = " AND ".join(f"i.{k} = s.{k}" for k in keys)
    merged = ", ".join(
        f"i.{c}" if c in keys else (f"{_STAMP} AS created_at" if c == "created_at" else f"COALESCE(i.{c}, s.{c}) AS {c}")
        for c in columns
    )
    plain = ", ".join(columns)
    return f"""
WITH src AS (SELECT * FROM ({source_sql}) x WHERE {_IN_WINDOW} AND rec_code IS NOT NULL),
inc AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY {key_list} ORDER BY {order_list}) AS rn FROM src) r
        WHERE rn = 1)
SELECT {plain} FROM {stored} s WHERE NOT EXISTS (SELECT 1 FROM inc i WHERE {on})
UNION ALL
SELECT {merged} FROM inc i LEFT JOIN {stored} s ON {on}
"""


def _fact_sources():
    from exchange_analytics.plans.facts import FCT_ACTIVE_USERS_FIRST_LOAD_SQL, FCT_SYSTEM_ACTIVITY_FIRST_LOAD_SQL

    return FCT_ACTIVE_USERS_FIRST_LOAD_SQL, FCT_SYSTEM_ACTIVITY_FIRST_LOAD_SQL


FCT_ACTIVE_USERS_INCREMENTAL_SQL = _incremental_sql(
    _fact_sources()[0], "stored_active_users", TX_KEYS, TX_ORDER, [f.name for f in schemas.FCT_ACTIVE_USERS.fields]
)

FCT_SYSTEM_ACTIVITY_INCREMENTAL_SQL = _incremental_sql(
    _fact_sources()[1],
    "stored_system_activity",
    ACTIVITY_KEYS,
    ACTIVITY_ORDER,
    [f.name for f in schemas.FCT_SYSTEM_ACTIVITY.fields],
)


def _dim_incremental_sql(window_activity_sql: str) -> str:
    firsts = ", ".join(f"LEAST(m.{c}, d.{c}) AS {c}" for c in FIRST_COLUMNS)
    lasts = ", ".join(f"GREATEST(m.{c}, d.{c}) AS {c}" for c in LAST_COLUMNS)
    return f"""
WITH a AS ({window_activity_sql}),
u AS (SELECT user_id FROM a UNION SELECT user_id FROM user_ids),
m AS (SELECT u.user_id, md5(u.user_id) AS rec_code,
             MIN(CASE WHEN a.t = 'LOGIN' THEN a.ts END) AS first_login_tstamp,
             MAX(CASE WHEN a.t = 'LOGIN' THEN a.ts END) AS last_login_tstamp,
             MIN(CASE WHEN a.t = 'DEPOSIT' THEN a.ts END) AS first_deposit_tstamp,
             MAX(CASE WHEN a.t = 'DEPOSIT' THEN a.ts END) AS last_deposit_tstamp,
             MIN(CASE WHEN a.t = 'WITHDRAWAL' THEN a.ts END) AS first_withdrawal_tstamp,
             MAX(CASE WHEN a.t = 'WITHDRAWAL' THEN a.ts END) AS last_withdrawal_tstamp
      FROM u LEFT JOIN a ON a.user_id = u.user_id WHERE u.user_id IS NOT NULL GROUP BY u.user_id)
SELECT COALESCE(m.user_id, d.user_id) AS user_id,
       CASE WHEN m.user_id IS NOT NULL THEN m.rec_code ELSE d.rec_code END AS rec_code,
       LEAST(m.first_login_tstamp, d.first_login_tstamp) AS first_login_tstamp,
       GREATEST(m.last_login_tstamp, d.last_login_tstamp) AS last_login_tstamp,
       LEAST(m.first_deposit_tstamp, d.first_deposit_tstamp) AS first_deposit_tstamp,
       GREATEST(m.last_deposit_tstamp, d.last_deposit_tstamp) AS last_deposit_tstamp,
       LEAST(m.first_withdrawal_tstamp, d.first_withdrawal_tstamp) AS first_withdrawal_tstamp,
       GREATEST(m.last_withdrawal_tstamp, d.last_withdrawal_tstamp) AS last_withdrawal_tstamp,
       CASE WHEN m.user_id IS NOT NULL THEN {_STAMP} ELSE d.created_at END AS created_at
FROM m FULL OUTER JOIN stored_dim_users d ON m.user_id = d.user_id
"""


DIM_USERS_INCREMENTAL_SQL = _dim_incremental_sql(
    f"""
SELECT * FROM (
  SELECT user_id, 'LOGIN' AS t, event_timestamp AS ts FROM user_events WHERE event_name = 'login'
  UNION ALL SELECT user_id, 'DEPOSIT', event_timestamp FROM deposits
  UNION ALL SELECT user_id, 'WITHDRAWAL', event_timestamp FROM withdrawals) x
WHERE {_IN_WINDOW.replace('event_tstamp', 'ts')}
"""
)

WAREHOUSE_REFRESH_SQL = f"""
WITH act AS ({FCT_SYSTEM_ACTIVITY_INCREMENTAL_SQL})
SELECT 'fct_active_users' AS table_name, COUNT(*) AS row_count FROM ({FCT_ACTIVE_USERS_INCREMENTAL_SQL}) t
UNION ALL
SELECT 'fct_system_activity', COUNT(*) FROM act
UNION ALL
SELECT 'dim_users', COUNT(*) FROM ({_dim_incremental_sql(
    "SELECT user_id, event_type AS t, event_tstamp AS ts FROM act WHERE " + _IN_WINDOW)}) d
"""
