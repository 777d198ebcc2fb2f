"""Warehouse tables: partitioned Parquet whose versions replace each other in one step.

A table's rows lie in ``<path>/run=<id>/<partition>/``, where each run of a job
writes a folder of its own and nothing is written there twice. A small file in
``<path>/_versions/`` lists the partition folders that make up the table, and the
newest such file counts. A refresh writes the partitions it changes, then a list
that names them beside the unchanged ones. Readers see the table before or after
it, never between, and write nothing; a run that fails leaves the table as it was.

Folders that no list names any more stay until :func:`superseded_runs` of them are
removed by whoever keeps the store. One refresh at a time may write a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exchange_analytics.functions import utc_day
from exchange_analytics.sources import conform
from exchange_analytics.sources.tables import path_exists

DAY_PARTITION = "event_date"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
VERSIONS = "_versions"


class _Folder(NamedTuple):
    name: str
    path: str


# File-system helpers (Hadoop FileSystem, so any cluster store works) --------


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def data_files(spark: SparkSession, path: str, first_only: bool = False) -> list[str]:
    """Data files under ``path``, recursively, skipping ``_``/``.`` entries.

    With ``first_only`` the listing stops at the first data file, which is
    all an existence check needs on a large table.
    """
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    root = str(fs.makeQualified(p).toString()).rstrip("/")
    found = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        rel = str(status.getPath().toString())[len(root) :]
        if any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            continue
        found.append(str(status.getPath().toString()))
        if first_only:
            break
    return found


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created (never a caller's path)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the files directly under ``source`` into ``target``, each in one step."""
    fs, folder = _fs_path(spark, source)
    for status in fs.listStatus(folder):
        name = str(status.getPath().getName())
        moved = _fs_path(spark, f"{target}/{name}")[1]
        fs.mkdirs(moved.getParent())
        if not fs.rename(status.getPath(), moved):
            raise OSError(f"cannot move {status.getPath()} to {moved}")


def subfolders(spark: SparkSession, path: str) -> list[_Folder]:
    """Folders directly under ``path``; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [_Folder(str(f.getPath().getName()), str(f.getPath())) for f in fs.listStatus(p) if f.isDirectory()]


# Versions -------------------------------------------------------------------


@dataclass
class Version:
    """What a table consists of: partition folders, and runs of its index from keys to days.

    ``followers`` names what outside the table is written from this version.
    """

    number: int = 0
    partitions: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    followers: list[str] = field(default_factory=list)

    def folders(self, names: Iterable[str] | None = None) -> list[str]:
        """The folders of all partitions, or of the named ones that the table holds."""
        wanted = None if names is None else set(names)
        return [folder for folder in self.partitions if wanted is None or folder.rsplit("/", 1)[-1] in wanted]


def current_version(spark: SparkSession, path: str) -> Version:
    """The newest version of the table at ``path``; version 0, without partitions, if it has none."""
    fs, folder = _fs_path(spark, f"{path}/{VERSIONS}")
    if not fs.exists(folder):
        return Version()
    names = [str(f.getPath().getName()) for f in fs.listStatus(folder)]
    newest = max((name for name in names if name.isdigit()), default=None)
    if newest is None:
        return Version()
    stream = fs.open(_fs_path(spark, f"{path}/{VERSIONS}/{newest}")[1])
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Version(int(newest), **json.loads(text))


def publish(
    spark: SparkSession, path: str, before: Version, partitions: list[str], keys: Iterable[str] = (), followers: Iterable[str] = ()
) -> None:
    """Make the given folders the table, if it is still as it was ``before``."""
    text = json.dumps({"partitions": sorted(partitions), "keys": list(keys), "followers": sorted(followers)}, indent=0)
    fs, draft = _fs_path(spark, f"{path}/{VERSIONS}/.{uuid.uuid4().hex}")
    target = _fs_path(spark, f"{path}/{VERSIONS}/{before.number + 1:012d}")[1]
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"{path} was written by another job; run this one again")


def superseded_runs(spark: SparkSession, path: str) -> list[str]:
    """Folders of earlier versions that the table no longer uses; readers that began before may still."""
    now = current_version(spark, path)
    used = {folder.split("/", 1)[0] for folder in [*now.partitions, *now.keys]}
    return [f.path for f in subfolders(spark, path) if f.name.startswith(("run=", "keys=")) and f.name not in used]


# Tables ---------------------------------------------------------------------


def with_day_partition(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumn(DAY_PARTITION, utc_day(ts_col))


def day_name(day: date | None) -> str:
    """Folder name of a day partition."""
    return f"{DAY_PARTITION}={NULL_PARTITION if day is None else day.isoformat()}"


def write_run(df: DataFrame, path: str, partition: str | None) -> list[str]:
    """Write rows into new partition folders of ``path`` and return them; the table does not change yet.

    Without a partition column there is one folder.

    Rows are rebalanced on the partition: adaptive execution splits a large one
    across several tasks and packs small ones together, so files stay few and
    bounded in size without a sampling pass.
    """
    run = f"run={uuid.uuid4().hex}"
    if partition is None:
        df.write.parquet(f"{path}/{run}")
        return [run]
    df.hint("rebalance", partition).write.partitionBy(partition).parquet(f"{path}/{run}")
    return [f"{run}/{f.name}" for f in subfolders(df.sparkSession, f"{path}/{run}") if "=" in f.name]


def write_table(df: DataFrame, path: str, day_from: str | None = None) -> None:
    """Replace a whole table, partitioned by the UTC day of ``day_from`` when given."""
    if day_from is None:
        replace_table(df, path, None)
    else:
        replace_table(with_day_partition(df, day_from), path, DAY_PARTITION)


def replace_table(df: DataFrame, path: str, partition: str | None) -> None:
    """Replace a whole table, partitioned by the column ``partition`` when given."""
    spark = df.sparkSession
    before = current_version(spark, path)
    publish(spark, path, before, write_run(df, path, partition))


def read_folders(spark: SparkSession, path: str, folders: list[str], schema: T.StructType) -> DataFrame:
    """Rows of some of a table's folders; columns of the schema that are not in the files come from their names."""
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{folder}" for folder in folders])
    return rows.select(*schema.names)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written table with its declared columns."""
    return conform(read_folders(spark, path, current_version(spark, path).folders(), schema), schema, path)


def with_day(schema: T.StructType) -> T.StructType:
    """The schema of a day-partitioned table with its partition column."""
    return T.StructType([*schema.fields, T.StructField(DAY_PARTITION, T.DateType(), True)])


def read_days(spark: SparkSession, path: str, schema: T.StructType, days: Iterable[date | None]) -> DataFrame:
    """The given days of a day-partitioned table, opening only their folders."""
    return read_folders(spark, path, current_version(spark, path).folders(map(day_name, days)), schema)


def has_rows(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """True when ``path`` holds a table with at least one row."""
    return not read_back(spark, path, schema).isEmpty()
