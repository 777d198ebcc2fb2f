"""Reading the spread lake back, partition by partition.

The lake is ``<root>/book=<book>/date=<yyyy-MM-dd>/part-*`` in CSV (the
default) or Parquet. ``book`` and ``date`` live only in the path.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exchange_analytics.functions.times import to_date
from exchange_analytics.schemas import LAKE_SPREADS
from exchange_analytics.sources.tables import TIMESTAMP_TEXT, conform, path_exists

LAKE_FORMATS = ("csv", "parquet")


def check_format(fmt: str) -> str:
    if fmt not in LAKE_FORMATS:
        raise ValueError(f"lake format must be one of {LAKE_FORMATS}, not {fmt!r}")
    return fmt


def read_lake(
    spark: SparkSession,
    root: str,
    fmt: str = "csv",
    book: str | None = None,
    day: str | date | None = None,
) -> DataFrame:
    """All lake rows, or one book and/or day.

    One book's day is opened as its folder alone. Other filters on the partition
    columns are applied to the file listing, so only matching folders are read. CSV is read by header and
    cast by name, which keeps a file that also carries ``book`` from shifting
    values into a neighbouring column.
    """
    check_format(fmt)
    path = root
    if book is not None and day is not None:
        partition = f"{root}/book={book}/date={to_date(day).isoformat()}"
        path = partition if path_exists(spark, partition) else root
    df = conform(_lake_rows(spark, root, fmt, [path]), LAKE_SPREADS, root)
    if book is not None:
        df = df.where(F.col("book") == F.lit(book))
    if day is not None:
        df = df.where(F.col("date") == F.lit(to_date(day)))
    return df


def _lake_rows(spark: SparkSession, root: str, fmt: str, paths: list[str]) -> DataFrame:
    reader = spark.read.option("basePath", root)
    if fmt == "parquet":
        raw = reader.parquet(*paths)
    else:
        raw = reader.option("header", True).option("inferSchema", False).option("timestampFormat", TIMESTAMP_TEXT).csv(paths)
    return raw.withColumn("date", F.col("date").cast("string"))


def read_lake_files(spark: SparkSession, root: str, fmt: str, files: list[str]) -> DataFrame:
    """Rows of some of the lake's data files; ``file`` tells each file as it stands from all others."""
    schema = T.StructType([*LAKE_SPREADS.fields, T.StructField("file", T.StringType())])
    if not files:
        return spark.createDataFrame([], schema)
    file = F.concat_ws(" ", "_metadata.file_name", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time"))
    return conform(_lake_rows(spark, root, fmt, files).withColumn("file", file), schema, root)
