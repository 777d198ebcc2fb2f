"""CSV members of ZIP archives, read in parallel as typed tables.

Archives are loaded with the ``binaryFile`` source (one archive per row, so
archives spread across tasks) and opened on the executors with
``mapInPandas``. Each CSV member's records are emitted in bounded chunks as
JSON objects of ``header name -> text``; they are decoded to maps, bound by
name and cast on the JVM side. Non-CSV members are skipped, and an archive
that cannot be opened is reported instead of failing the job.
"""

from __future__ import annotations

import csv
import io
import json
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exchange_analytics.sources.tables import conform

# Records per emitted batch: bounds executor memory for large members.
CHUNK_ROWS = 10_000

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("fields", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)

OK, CORRUPT, SKIPPED = "record", "corrupt", "skipped"


def _frame(rows: list[dict]) -> pd.DataFrame:
    # Plain object columns: Arrow-backed pandas strings would reach Spark as
    # chunked arrays, which its Arrow writer does not take.
    return pd.DataFrame(
        {f.name: pd.Series([r.get(f.name) for r in rows], dtype=object) for f in SCAN_SCHEMA.fields}
    )


DAMAGED = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, OSError, EOFError, ValueError, RuntimeError, NotImplementedError, csv.Error)


def _records(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[dict[str, str]]:
    """Records by header name; fields beyond the header are named by their position."""
    with archive.open(info) as raw:
        reader = csv.reader(io.TextIOWrapper(raw, encoding="utf-8", newline=""))
        header = next(reader, None) or []
        for record in reader:
            names = header + [f"_{i}" for i in range(len(header), len(record))]
            yield dict(zip(names, record))


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
                members = archive.infolist()
            except DAMAGED as err:
                yield _frame([{"archive": path, "status": CORRUPT, "detail": str(err)}])
                continue
            for info in members:
                if info.is_dir():
                    continue
                if not info.filename.lower().endswith(".csv"):
                    yield _frame([{"archive": path, "member": info.filename, "status": SKIPPED, "detail": "not CSV"}])
                    continue
                try:
                    # Read to its end first, so that a damaged member gives no records.
                    for _ in _records(archive, info):
                        pass
                except DAMAGED as err:
                    yield _frame([{"archive": path, "member": info.filename, "status": CORRUPT, "detail": str(err)}])
                    continue
                numbered = enumerate(_records(archive, info), start=1)
                while chunk := list(islice(numbered, CHUNK_ROWS)):
                    yield _frame(
                        [
                            {"archive": path, "member": info.filename, "record_no": n, "fields": json.dumps(record), "status": OK}
                            for n, record in chunk
                        ]
                    )


def scan_zipped_csv(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """One row per CSV record of every archive under ``path``, plus status rows.

    ``status`` is ``record`` for data, ``skipped`` for a non-CSV member and
    ``corrupt`` for an archive or member that could not be read.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    # Each task reads its archives where it runs; their bytes are not shuffled.
    scanned = archives.mapInPandas(_scan, SCAN_SCHEMA)
    return scanned.withColumn("fields", F.from_json("fields", T.MapType(T.StringType(), T.StringType())))


def member_table(scan: DataFrame, table: str, schema: T.StructType, null_value: str = "") -> DataFrame:
    """Records of the members named ``<table>.csv`` (any folder), bound by header name.

    A field equal to ``null_value`` (empty by default, as Spark's CSV reader
    treats it) is NULL; a column absent from a member's header is NULL too.
    """
    name = F.regexp_extract(F.col("member"), r"([^/]+)\.csv$", 1)
    records = scan.where((F.col("status") == F.lit(OK)) & (name == F.lit(table)))

    def field(col: str):
        value = F.col("fields").getItem(col)
        return F.when(value != F.lit(null_value), value)

    text = records.select(*[field(f.name).alias(f.name) for f in schema.fields])
    return conform(text, schema, table)


def scan_report(scan: DataFrame) -> DataFrame:
    """Per archive and member: status and record count (corrupt archives included)."""
    return scan.groupBy("archive", "member", "status").agg(
        F.count(F.when(F.col("status") == F.lit(OK), 1)).alias("n_records"), F.max("detail").alias("detail")
    )
