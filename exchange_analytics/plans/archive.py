"""Moving old partitions of the spread lake into an archive of the same layout.

Data files are moved whole, by renaming, so each lies in exactly one of the two
places at any time and no row is rewritten. A run that stops halfway is completed
by the next one, and files that reach the lake later join their day's files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchange_analytics.functions.times import to_date
from exchange_analytics.plans.lake import PARTITIONS, LakeLoader, read_lake_or_empty, seed_lake
from exchange_analytics.plans.storage import NULL_PARTITION, data_files, move_files, subfolders
from exchange_analytics.session import new_workspace

CUTOFF = "2024-07-01"


def _move_days(spark: SparkSession, source: str, target: str, cutoff: date) -> None:
    for book in subfolders(spark, source):
        if not book.name.startswith("book="):
            continue
        for day in subfolders(spark, book.path):
            value = day.name.removeprefix("date=")
            if value != NULL_PARTITION and to_date(value) < cutoff:
                move_files(spark, day.path, f"{target}/{book.name}/{day.name}")


def archive_partitions(spark: SparkSession, lake_dir: str, archive_dir: str, cutoff: str | date, fmt: str = "csv") -> None:
    """Move the lake's partitions from before ``cutoff`` to the archive, on the same file system.

    The lake loader forgets those days first, so that it adds only rows that
    arrive later.
    """
    LakeLoader(spark, lake_dir, fmt).forget_before(to_date(cutoff))
    _move_days(spark, lake_dir.rstrip("/"), archive_dir.rstrip("/"), to_date(cutoff))


def archive_lake_partitions(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    archive_dir: str | None = None,
    cutoff: str | date = CUTOFF,
    fmt: str = "csv",
) -> DataFrame:
    """Archive the old partitions of the lake holding ``lake_spreads``; report where each lies."""
    root = lake_dir or f"{new_workspace(spark, 'lake')}/spreads"
    archive = archive_dir or f"{new_workspace(spark, 'archive')}/spreads"
    if not data_files(spark, root, first_only=True) and not data_files(spark, archive, first_only=True):
        seed_lake(spark, tables_dir, root, fmt)
    archive_partitions(spark, root, archive, cutoff, fmt)

    def report(place: str, archived: bool) -> DataFrame:
        counts = read_lake_or_empty(spark, place, fmt).groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("row_count"))
        return counts.select(*PARTITIONS, F.lit(archived).alias("archived"), "row_count")

    return report(root, False).unionByName(report(archive, True))


# DuckDB statement of the report, used to check the job above.
ARCHIVE_LAKE_PARTITIONS_SQL = f"""
SELECT book, date, date < DATE '{CUTOFF}' AS archived, COUNT(*) AS row_count FROM lake_spreads GROUP BY book, date
"""
