"""Typed readers for the exchange's tables.

Every reader binds columns by name to a declared schema, never by position,
and never infers types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exchange_analytics.schemas import TABLES

# Timestamps in text files carry microseconds and their UTC offset, so a round
# trip through CSV or JSON is exact whatever the session time zone.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it in an incompatible type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Select the declared columns by name and cast them to their declared types.

    Raises ``SchemaMismatch`` when a column is missing, or when its stored type
    cannot be cast safely (text into a number or a timestamp is allowed and
    goes through ``try_cast``, so junk becomes NULL rather than failing).
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{source}: missing columns {missing}")
    cols = []
    for field in schema.fields:
        stored = present[field.name]
        c = F.col(field.name)
        if stored == field.dataType:
            cols.append(c)
        elif isinstance(stored, T.StringType):
            cols.append(_from_text(c, field.dataType).alias(field.name))
        elif _widening(stored, field.dataType):
            cols.append(c.cast(field.dataType).alias(field.name))
        else:
            raise SchemaMismatch(
                f"{source}: column {field.name} is {stored.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return df.select(*cols)


def _from_text(c, dtype: T.DataType):
    if isinstance(dtype, T.TimestampType):
        return F.coalesce(F.try_to_timestamp(c, F.lit(TIMESTAMP_TEXT)), F.try_to_timestamp(c))
    if isinstance(dtype, T.BooleanType):
        return F.lower(F.trim(c)).try_cast("boolean")
    return F.trim(c).try_cast(dtype) if not isinstance(dtype, T.StringType) else c


def _widening(stored: T.DataType, declared: T.DataType) -> bool:
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    if isinstance(stored, numeric) and isinstance(declared, numeric):
        return True
    if isinstance(stored, (T.TimestampType, T.TimestampNTZType)) and isinstance(declared, T.TimestampType):
        return True
    if isinstance(stored, (T.DateType, T.TimestampType)) and isinstance(declared, T.DateType):
        return True
    return False


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``root`` and conform it to its declared schema.

    ``<root>/<name>.parquet`` is preferred; a snapshot landed as
    ``<root>/<name>.csv`` (a file or a folder of parts, with a header) is
    read by header name instead.
    """
    declared = schema or TABLES[name]
    parquet = table_path(root, name)
    csv_path = f"{root.rstrip('/')}/{name}.csv"
    if not path_exists(spark, parquet) and path_exists(spark, csv_path):
        return read_csv_table(spark, csv_path, declared)
    return conform(spark.read.parquet(parquet), declared, name)


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    delimiter: str = ",",
    timestamp_format: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV table with a header, binding its columns by header name.

    Columns may come in any order and extra ones are ignored; every value is
    read as text and then cast, because ``read.csv(schema=...)`` would bind by
    position. Without ``multi_line``, values may hold no line breaks, and large
    files are split over tasks.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("delimiter", delimiter)
        .csv(path)
    )
    if timestamp_format:
        cols = []
        for field in schema.fields:
            if isinstance(field.dataType, T.TimestampType) and field.name in raw.columns:
                cols.append(F.try_to_timestamp(F.col(field.name), F.lit(timestamp_format)).alias(field.name))
            elif field.name in raw.columns:
                cols.append(F.col(field.name))
        raw = raw.select(*cols)
    return conform(raw, schema, path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.json") -> DataFrame:
    """Read one-record-per-line (or one-record-per-file) JSON with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("pathGlobFilter", glob)
        .option("timestampFormat", TIMESTAMP_TEXT)
        .option("recursiveFileLookup", True)
        .json(path)
    )


def read_staged_json(spark: SparkSession, path: str, schema: T.StructType, books: list[str] | None = None) -> DataFrame:
    """Load staged observation files, keeping only the given books.

    Books are compared on the ``book`` column, exactly, so ``btc_usd`` never
    claims ``btc_usdt``'s files the way a file-name prefix would.
    """
    df = read_json_records(spark, path, schema)
    return df.where(F.col("book").isin(books)) if books is not None else df


def read_landed_responses(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Landed order-book responses ``(book, captured_at, landed_at, body)``."""
    schema = TABLES["orderbook_snapshots"]
    if fmt == "parquet":
        return conform(spark.read.parquet(path), schema, path)
    return read_json_records(spark, path, schema)
