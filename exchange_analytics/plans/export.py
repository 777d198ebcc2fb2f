"""Exporting warehouse tables as gzip CSV in parts of bounded size.

Every line is measured with ``to_csv`` under the writer's own options. Running
totals of these bytes over the whole table tell which part a row belongs to, so
each part comes close to the budget and a wide row fills up only its own part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exchange_analytics.plans.storage import data_files, remove_own_folder
from exchange_analytics.session import new_workspace
from exchange_analytics.sources import TIMESTAMP_TEXT, read_csv_table, read_table

PART_BYTES = 100 * 1024 * 1024
# The writer would trim surrounding white space by default; values must
# round-trip exactly.
CSV_OPTIONS = {
    "timestampFormat": TIMESTAMP_TEXT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
EXPORTED_TABLES = ("stored_active_users", "stored_system_activity", "stored_dim_users")


def _as_text(df: DataFrame) -> DataFrame:
    """Decimals as plain text, so ``0.00000000`` is not written as ``0E-8``."""
    return df.select(
        *[
            F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _with_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task's number, and the bytes and the number of wide lines before each row."""
    task, before = TaskContext.get().partitionId(), {"size": 0, "wide": 0}
    for batch in batches:
        columns = [*batch.columns, pa.array(np.full(batch.num_rows, task, np.int32))]
        for name in before:
            own = batch.column(name).to_numpy()
            ends = before[name] + np.cumsum(own)
            columns.append(pa.array(ends - own))
            before[name] += int(own.sum())
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "task", "start", "wide_start"])


def export_csv_parts(df: DataFrame, path: str, part_bytes: int = PART_BYTES) -> int:
    """Write ``df`` as gzip CSV parts with a header; returns the number of parts.

    No part holds more than ``part_bytes`` before compression, header included,
    unless a single line does. A line of over half a part has a part of its own;
    the others fill up their parts but for the width of the widest of them, twice.
    """
    spark = df.sparkSession
    work = new_workspace(spark, "export-lines")
    text = _as_text(df)
    header = len(",".join(df.columns).encode("utf-8")) + 1
    line = F.struct(*text.columns)
    size = (F.octet_length(F.to_csv(line, CSV_OPTIONS)) + 1).cast("long")
    lines = text.select(line.alias("line"), size.alias("size")).withColumn("wide", (F.col("size") > part_bytes // 2).cast("long"))
    lines = lines.withColumn("size", F.when(F.col("wide") == 0, F.col("size")).otherwise(0))
    zero = F.lit(0).cast("long")
    schema = lines.withColumns({"task": F.lit(0), "start": zero, "wide_start": zero}).schema
    # Written once, so that every row keeps its place when a task runs again.
    lines.mapInArrow(_with_starts, schema).write.parquet(work)
    lines = spark.read.schema(schema).parquet(work)
    total, wide, widest = (n or 0 for n in lines.agg(F.sum("size"), F.sum("wide"), F.max("size")).first())
    # A part takes the lines that start in its stretch; the last one may end beyond it.
    stretch = max(part_bytes - header - widest, 1)
    shared = -(-total // stretch)
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = lines.groupBy("task").agg(F.sum("size").alias("bytes"), F.sum("wide").alias("n"))
    tasks = tasks.select("task", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "n")])
    # One row per task that wrote lines.
    placed = lines.join(F.broadcast(tasks), "task")
    own = F.lit(shared) + F.col("n_before") + F.col("wide_start")
    part = F.when(F.col("wide") == 1, own).otherwise(F.floor((F.col("bytes_before") + F.col("start")) / F.lit(stretch))).cast("int")
    parts = shared + wide or 1
    (
        placed.repartitionById(parts, part)
        .select("line.*")
        .write.mode("overwrite")
        .option("header", True)
        .option("compression", "gzip")
        .options(**CSV_OPTIONS)
        .csv(path)
    )
    remove_own_folder(spark, work)
    return parts


def write_csv_table(df: DataFrame, path: str) -> None:
    """Replace a table at ``path`` with plain CSV parts carrying a header.

    The same text conventions as the export: microseconds and offsets kept,
    decimals as plain text, white space untouched.
    """
    _as_text(df).write.mode("overwrite").option("header", True).options(**CSV_OPTIONS).csv(path)


def export_warehouse_archives(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Export the three warehouse tables; report rows read back and parts per table."""
    root = out_dir or new_workspace(spark, "export")
    report = []
    for name in EXPORTED_TABLES:
        df = read_table(spark, tables_dir, name)
        path = f"{root}/{name}"
        export_csv_parts(df, path, part_bytes)
        back = read_csv_table(spark, path, df.schema)
        report.append((name, back.count(), len(data_files(spark, path))))
    return spark.createDataFrame(report, "table_name string, row_count long, n_parts long")

