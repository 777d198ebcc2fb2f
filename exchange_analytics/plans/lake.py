"""The spread lake: ``<root>/book=<book>/date=<yyyy-MM-dd>/`` in CSV or Parquet.

Others may write to the lake too. The loader therefore keeps, next to it, a
table of every row in the partitions it has touched: the latest write of each
staged file, and the rows of each file that others left, with that file's name.
A load publishes the table's next version and then writes the touched partitions
from it, in files that carry the version's number. So:

* a staged file counts once, and a rewrite replaces its earlier content;
* rerunning a load (or replaying a stream batch) adds nothing;
* a load that was stopped anywhere is completed by the next one, and equal rows
  of others stay;
* partitions without staged rows keep their files untouched;
* each touched partition ends with a single data file;
* every load appends the partitions it touched to ``_loader/loads``.

Folders starting with ``_`` are ignored by Spark's file listing, so readers
of the lake never see the loader's state.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exchange_analytics import schemas
from exchange_analytics.functions import utc_day, utc_hour_of_day
from exchange_analytics.functions.times import to_date, ts_literal
from exchange_analytics.operators import latest_per_key
from exchange_analytics.plans.spreads import (
    OBSERVATION_COLUMNS,
    evaluate_into,
    latest_per_second,
    only_monitored,
    stage_observations,
)
from exchange_analytics.plans.storage import (
    DAY_PARTITION,
    Version,
    current_version,
    data_files,
    day_name,
    publish,
    read_back,
    read_days,
    remove_own_folder,
    write_run,
)
from exchange_analytics.session import new_workspace
from exchange_analytics.sources import TIMESTAMP_TEXT, check_format, read_lake, read_staged_json, read_table
from exchange_analytics.sources.lake import read_lake_files

PARTITIONS = ["book", "date"]
LAKE_COLUMNS = [f.name for f in schemas.LAKE_SPREADS.fields]
STATE_ORDER = ["staged_at", "bid", "ask", "spread"]


def write_lake(
    df: DataFrame, root: str, fmt: str = "csv", mode: str = "append", dynamic: bool = False, prefix: str = "part"
) -> None:
    """Write lake rows partitioned by book and day, one file per partition, named with ``prefix``.

    ``repartition(book, date)`` sends each partition's rows to one task; a
    lake partition holds at most one observation per second of one day, so
    its size is bounded.
    """
    check_format(fmt)
    writer = df.select(*LAKE_COLUMNS).repartition(*PARTITIONS).write.mode(mode).partitionBy(*PARTITIONS)
    writer = writer.option("mapreduce.output.basename", prefix)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if fmt == "csv":
        writer.option("header", True).option("timestampFormat", TIMESTAMP_TEXT).csv(root)
    else:
        writer.parquet(root)


def read_lake_or_empty(spark: SparkSession, root: str, fmt: str) -> DataFrame:
    if not data_files(spark, root, first_only=True):
        return spark.createDataFrame([], schemas.LAKE_SPREADS)
    return read_lake(spark, root, fmt)


# Separator of the combined partition key; book names never contain it.
_KEY_SEP = "\u0001"


def partition_predicate(parts: list[tuple]) -> Column:
    """``(book, date)`` in the given pairs, on the partition columns (prunes the listing).

    One ``isin`` over a combined key, which the optimizer turns into a hash
    set, instead of one OR term per partition.
    """
    if not parts:
        return F.lit(False)
    key = F.concat(F.col("book"), F.lit(_KEY_SEP), F.col("date").cast("string"))
    return key.isin([f"{b}{_KEY_SEP}{d.isoformat() if hasattr(d, 'isoformat') else d}" for b, d in parts])


def replace_lake_partitions(spark: SparkSession, content: DataFrame, root: str, fmt: str, staging: str) -> None:
    """Make the partitions present in ``content`` hold exactly its rows.

    The rows go to ``staging`` first (never overwrite a path while reading it)
    and are then swapped in with dynamic partition overwrite.
    """
    content.select(*LAKE_COLUMNS).write.mode("overwrite").parquet(staging)
    write_lake(spark.read.parquet(staging), root, fmt, mode="overwrite", dynamic=True)


def compact_lake(spark: SparkSession, root: str, fmt: str = "csv", parts: list[tuple] | None = None) -> None:
    """Rewrite lake partitions (all, or the listed ones) as one file each, rows unchanged."""
    check_format(fmt)
    if not data_files(spark, root, first_only=True):
        return
    rows = read_lake(spark, root, fmt)
    if parts is not None:
        rows = rows.where(partition_predicate(parts))
    # The loader knows which rows of its partitions are whose, and writes them itself.
    loader = LakeLoader(spark, root, fmt)
    loaded = [p for p in loader.partitions() if parts is None or p in {(b, to_date(d)) for b, d in parts}]
    loader.write_again(loaded)
    rows = rows.where(~partition_predicate(loaded))
    work = new_workspace(spark, "compact")
    replace_lake_partitions(spark, rows, root, fmt, f"{work}/rows")
    remove_own_folder(spark, work)


def merge_latest(spark: SparkSession, incoming: DataFrame, state_path: str, parts: list[tuple], work: str) -> None:
    """Merge one-row-per-second observations into a ``(book, date)``-partitioned state.

    Per book and second the latest write wins (``staged_at``, then bid, ask,
    spread), so merging the same rows again changes nothing. Only the listed
    partitions are read and replaced.
    """
    state = spark.read.parquet(state_path) if data_files(spark, state_path, first_only=True) else None
    merged = incoming if state is None else state.where(partition_predicate(parts)).unionByName(incoming)
    latest_per_key(merged, ["book", "orderbook_timestamp"], STATE_ORDER).write.mode("overwrite").parquet(work)
    (
        spark.read.parquet(work)
        .repartition(*PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(state_path)
    )


def latest_with_date(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monitored staged rows reduced to one per book and second, with their day."""
    return latest_per_second(only_monitored(staged, catalog)).withColumn("date", utc_day("orderbook_timestamp"))


STATE = T.StructType(
    [*schemas.LAKE_SPREADS.fields, T.StructField("staged_at", T.TimestampType()), T.StructField("file", T.StringType())]
)


def _folder(part: tuple[str, date]) -> str:
    return f"book={part[0]}/date={part[1].isoformat()}"


def _part(folder: str) -> tuple[str, date]:
    book, day = folder.rsplit("/date=", 1)
    return book.removeprefix("book="), to_date(day)


class LakeLoader:
    """Loads staged observation files into a lake, once per file and restart-safe.

    Its table has the lake's columns, with ``staged_at`` for a staged file's
    latest write and ``file`` for a row that others wrote. A row with a file and
    no time stands for a file whose rows were replaced. One load may run at a time.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "csv"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = check_format(fmt)
        self.state = f"{self.root}/_loader/state"
        # Append-only log of the partitions each load touched.
        self.loads = f"{self.root}/_loader/loads"

    def load(self, staged: DataFrame, catalog: DataFrame) -> DataFrame:
        """Load a batch of ``staged_spreads`` rows; returns the ``(book, date)`` partitions touched."""
        work = new_workspace(self.spark, "lake-load")
        latest_with_date(staged, catalog).write.parquet(f"{work}/incoming")
        incoming = self.spark.read.parquet(f"{work}/incoming").select(*LAKE_COLUMNS, "staged_at", F.lit(None).cast("string").alias("file"))
        touched = self._write(incoming, _partitions(incoming))
        remove_own_folder(self.spark, work)
        return touched

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make the partitions that ``rows`` fall in hold these rows alone; returns the partitions."""
        work = new_workspace(self.spark, "lake-replace")
        rows.select(*LAKE_COLUMNS).write.parquet(f"{work}/rows")
        kept = self.spark.read.parquet(f"{work}/rows").withColumn("staged_at", F.lit(None).cast("timestamp"))
        kept = kept.withColumn("file", F.lit(work.rsplit("/", 1)[-1]))
        touched = self._write(kept, _partitions(kept), alone=True)
        remove_own_folder(self.spark, work)
        return touched

    def write_again(self, parts: list[tuple[str, date]]) -> None:
        """Bring loaded partitions to a single file each, with the rows that others added since."""
        self._write(self.spark.createDataFrame([], STATE), set(parts))

    def partitions(self) -> list[tuple[str, date]]:
        """Partitions that this loader has written."""
        return sorted(_partitions(read_back(self.spark, self.state, STATE)))

    def forget_before(self, cutoff: date) -> None:
        """Take partitions of earlier days for those of others from now on."""
        before = current_version(self.spark, self.state)
        if before.number:
            kept = [f for f in before.partitions if f.rsplit("=", 1)[-1] >= cutoff.isoformat()]
            unfinished = [f for f in self._unfinished(before) if _part(f)[1] >= cutoff]
            self._follow(kept, unfinished, before)

    def _unfinished(self, version: Version) -> list[str]:
        """Partitions that a load published and did not come to write."""
        prefix = _prefix(version.number)
        return [f for f in version.followers if not any(_name(p).startswith(prefix) for p in data_files(self.spark, f"{self.root}/{f}"))]

    def _write(self, rows: DataFrame, parts: set[tuple[str, date]], alone: bool = False) -> DataFrame:
        """Add rows to the partitions, or replace them ``alone``, and finish what an earlier load left."""
        spark = self.spark
        before = current_version(spark, self.state)
        left = {_part(f) for f in self._unfinished(before)}
        if not parts | left:
            return spark.createDataFrame([], "book string, date date")
        days = {day for _, day in parts | left}
        known = read_days(spark, self.state, STATE, days)
        loaded = _partitions(known)
        # Files of others; in partitions new to the loader, every file is.
        others = []
        for part in parts | left:
            for path in data_files(spark, f"{self.root}/{_folder(part)}"):
                if part not in loaded or not _name(path).startswith(OWN):
                    others.append(path)
        new = read_lake_files(spark, self.root, self.fmt, others).withColumn("staged_at", F.lit(None).cast("timestamp"))
        new = new.join(known.select(*PARTITIONS, "file").distinct(), [*PARTITIONS, "file"], "left_anti").select(*STATE.names)
        if alone:
            here = partition_predicate(sorted(parts))
            gone = new.unionByName(known).where(here & F.col("file").isNotNull()).select(*PARTITIONS, "file").distinct()
            gone = gone.select(*[F.col(c) if c in gone.columns else F.lit(None).cast(STATE[c].dataType).alias(c) for c in STATE.names])
            new, known = new.where(~here).unionByName(gone).unionByName(rows), known.where(~here)
            rows = rows.limit(0)
        own = latest_per_key(known.where("file IS NULL").unionByName(rows), ["book", "orderbook_timestamp"], STATE_ORDER)
        content = own.unionByName(known.where("file IS NOT NULL")).unionByName(new).withColumn(DAY_PARTITION, F.col("date"))
        written = write_run(content, self.state, DAY_PARTITION)
        replaced = set(before.folders(map(day_name, days)))
        self._follow([f for f in before.partitions if f not in replaced] + written, map(_folder, parts | left), before)
        touched = spark.createDataFrame(sorted(parts | left), "book string, date date")
        touched.withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(self.loads)
        return touched

    def _follow(self, partitions: list[str], followers: Iterable[str], before: Version) -> None:
        """Publish the table's next version and write the lake's partitions from it."""
        followers = list(followers)
        publish(self.spark, self.state, before, partitions, followers=followers)
        if followers:
            parts = sorted(map(_part, followers))
            rows = read_days(self.spark, self.state, STATE, {day for _, day in parts}).where(partition_predicate(parts))
            rows = rows.where("orderbook_timestamp IS NOT NULL")
            write_lake(rows, self.root, self.fmt, mode="overwrite", dynamic=True, prefix=_prefix(before.number + 1))


OWN = "loaded-"


def _prefix(version: int) -> str:
    return f"{OWN}{version:012d}"


def _name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _partitions(rows: DataFrame) -> set[tuple[str, date]]:
    """The ``(book, date)`` pairs of the rows: at most one per book and day."""
    return {(r[0], r[1]) for r in rows.select(*PARTITIONS).distinct().collect()}


# Lake statistics -----------------------------------------------------------------


def daily_stats(lake: DataFrame) -> DataFrame:
    """Observation count, spread extremes and means per book and day."""
    return lake.groupBy("book", "date").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"),
        F.avg("spread").alias("avg_spread"),
        F.avg("bid").alias("avg_bid"),
        F.avg("ask").alias("avg_ask"),
    )


def daily_quantiles(lake: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th-percentile spread per book and day (merged sketches)."""
    q = lake.groupBy("book", "date").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.percentile_approx("spread", [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select("book", "date", "n_observations", F.col("_q")[0].alias("p50_spread"), F.col("_q")[1].alias("p95_spread"))


def hour_of_day_profile(lake: DataFrame) -> DataFrame:
    """Mean and largest spread per book and UTC hour of the day."""
    return lake.groupBy("book", utc_hour_of_day("orderbook_timestamp").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n_observations"), F.avg("spread").alias("avg_spread"), F.max("spread").alias("max_spread")
    )


# Jobs ------------------------------------------------------------------------------


def seed_lake(spark: SparkSession, tables_dir: str, root: str, fmt: str = "csv") -> None:
    """Lay the ``lake_spreads`` table out as a partitioned lake at ``root``."""
    write_lake(read_table(spark, tables_dir, "lake_spreads"), root, fmt, mode="overwrite")


def load_spread_lake(spark: SparkSession, tables_dir: str, lake_dir: str | None = None, fmt: str = "csv") -> DataFrame:
    """Load the staged observations into a lake that starts as ``lake_spreads``; read it back."""
    check_format(fmt)
    root = lake_dir or f"{new_workspace(spark, 'lake')}/spreads"
    if not data_files(spark, root, first_only=True):
        seed_lake(spark, tables_dir, root, fmt)
    LakeLoader(spark, root, fmt).load(
        read_table(spark, tables_dir, "staged_spreads"), read_table(spark, tables_dir, "book_catalog")
    )
    return read_lake(spark, root, fmt)


def _latest_accepted(snapshots: DataFrame, catalog: DataFrame, work: str) -> DataFrame:
    """One observation per monitored book and second: that of the latest accepted response."""
    done = evaluate_into(snapshots, catalog, work)
    return latest_per_key(
        done.where("outcome = 'accepted'"), ["book", "orderbook_timestamp"], ["captured_at", "landed_at", "bid", "ask"]
    )


def order_books_to_lake(spark: SparkSession, tables_dir: str, lake_dir: str | None = None, fmt: str = "csv") -> DataFrame:
    """Take landed order-book responses into the lake in one run; read it back.

    Responses are reduced, rejects quarantined, and one observation per book
    and second staged as JSON: that of the latest accepted response. The lake
    loads what was staged. It starts as ``lake_spreads``.
    """
    check_format(fmt)
    root = lake_dir or f"{new_workspace(spark, 'lake')}/spreads"
    if not data_files(spark, root, first_only=True):
        seed_lake(spark, tables_dir, root, fmt)
    work = new_workspace(spark, "order-books")
    catalog = read_table(spark, tables_dir, "book_catalog")
    latest = _latest_accepted(read_table(spark, tables_dir, "orderbook_snapshots"), catalog, work)
    # Stamped by the capture, so that a later run stages equal files.
    stage_observations(latest.select(*OBSERVATION_COLUMNS, F.col("captured_at").alias("staged_at")), f"{work}/staged")
    LakeLoader(spark, root, fmt).load(read_staged_json(spark, f"{work}/staged", schemas.STAGED_SPREADS), catalog)
    return read_lake(spark, root, fmt)


def rebuild_lake_partitions(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    first_day: str | date = "2024-07-01",
    last_day: str | date = "2024-07-03",
    books: Iterable[str] | None = None,
    fmt: str = "csv",
) -> DataFrame:
    """Replace the lake's rows of some days by new observations from the landed responses; read the lake back.

    Only books and days with an accepted response are replaced, so missing
    responses never empty a partition. ``books`` defaults to the monitored ones.
    """
    check_format(fmt)
    root = lake_dir or f"{new_workspace(spark, 'lake')}/spreads"
    if not data_files(spark, root, first_only=True):
        seed_lake(spark, tables_dir, root, fmt)
    catalog = read_table(spark, tables_dir, "book_catalog")
    if books is not None:
        catalog = catalog.withColumn("monitored", F.col("book").isin(list(books)))
    in_range = (F.col("captured_at") >= ts_literal(to_date(first_day))) & (
        F.col("captured_at") < ts_literal(to_date(last_day) + timedelta(days=1))
    )
    snapshots = read_table(spark, tables_dir, "orderbook_snapshots").where(in_range)
    work = new_workspace(spark, "order-books")
    latest = _latest_accepted(snapshots, catalog, work).withColumn("date", utc_day("orderbook_timestamp"))
    LakeLoader(spark, root, fmt).replace(latest)
    return read_lake(spark, root, fmt)


def compact_lake_partitions(spark: SparkSession, tables_dir: str, lake_dir: str | None = None, fmt: str = "csv") -> DataFrame:
    """Compact every partition of the lake holding ``lake_spreads`` to one file; read it back."""
    root = lake_dir or f"{new_workspace(spark, 'lake')}/spreads"
    if not data_files(spark, root, first_only=True):
        seed_lake(spark, tables_dir, root, fmt)
    compact_lake(spark, root, fmt)
    return read_lake(spark, root, fmt)


def read_lake_partition(
    spark: SparkSession,
    tables_dir: str,
    book: str = "usd_mxn",
    day: str = "2024-07-01",
    lake_dir: str | None = None,
    fmt: str = "csv",
) -> DataFrame:
    """One book's observations for one day, read from that partition only."""
    root = lake_dir or f"{new_workspace(spark, 'lake')}/spreads"
    if not data_files(spark, root, first_only=True):
        seed_lake(spark, tables_dir, root, fmt)
    return read_lake(spark, root, fmt, book=book, day=day).select("orderbook_timestamp", "book", "bid", "ask", "spread")


def spread_stats_by_book_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spread summary per book from the lake."""
    return daily_stats(read_table(spark, tables_dir, "lake_spreads"))


def spread_quantiles_by_book_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median and 95th-percentile spread per book."""
    return daily_quantiles(read_table(spark, tables_dir, "lake_spreads"))


def spread_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average spread per book and hour of the day across the lake."""
    return hour_of_day_profile(read_table(spark, tables_dir, "lake_spreads"))


# DuckDB statements of the exact results above, used to check the jobs.

_LATEST_STAGED_SQL = """
SELECT orderbook_timestamp, book, bid, ask, spread, CAST(timezone('UTC', orderbook_timestamp) AS DATE) AS date
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY book, orderbook_timestamp
                                   ORDER BY staged_at DESC, bid DESC, ask DESC, spread DESC) AS rn
      FROM staged_spreads
      WHERE book IN (SELECT book FROM book_catalog WHERE monitored)) s
WHERE rn = 1
"""

LOAD_SPREAD_LAKE_SQL = f"""
SELECT orderbook_timestamp, book, bid, ask, spread, date FROM lake_spreads
UNION ALL
{_LATEST_STAGED_SQL}
"""

COMPACT_LAKE_PARTITIONS_SQL = "SELECT orderbook_timestamp, book, bid, ask, spread, date FROM lake_spreads"

READ_LAKE_PARTITION_SQL = """
SELECT orderbook_timestamp, book, bid, ask, spread FROM lake_spreads
WHERE book = 'usd_mxn' AND date = DATE '2024-07-01'
"""

SPREAD_STATS_BY_BOOK_DAY_SQL = """
SELECT book, date, COUNT(*) AS n_observations, MIN(spread) AS min_spread, MAX(spread) AS max_spread,
       AVG(spread) AS avg_spread, AVG(bid) AS avg_bid, AVG(ask) AS avg_ask
FROM lake_spreads GROUP BY 1, 2
"""

SPREAD_BY_HOUR_OF_DAY_SQL = """
SELECT book, CAST(hour(timezone('UTC', orderbook_timestamp)) AS INTEGER) AS hour_of_day,
       COUNT(*) AS n_observations, AVG(spread) AS avg_spread, MAX(spread) AS max_spread
FROM lake_spreads GROUP BY 1, 2
"""
