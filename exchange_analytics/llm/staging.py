"""Working tables that cut a plan's lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from exchange_analytics.session import new_workspace


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The copy is computed once, can be read again after an executor is lost,
    and carries no partitioning, so later joins may split its hot keys.
    """
    spark = df.sparkSession
    path = new_workspace(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
