"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)``, works on all that the stage
before it kept and returns the documents that go on; the last one returns the
pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchange_analytics.llm.line_quality import GOOD_SCORE, fit, score_documents
from exchange_analytics.llm.mixing import apply_mix
from exchange_analytics.llm.near_duplicates import near_duplicates
from exchange_analytics.llm.packing import pack_documents
from exchange_analytics.llm.staging import free_name, materialize
from exchange_analytics.llm.tokens import default_tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose lines read as junk."""
    model = fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    score = free_name(docs, "quality_score")
    return score_documents(docs, model, score_col=score).where(F.col(score) >= GOOD_SCORE).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates, the first in the table's order, whatever the ids."""
    row = free_name(docs, "row_number")
    # Written once, since the numbers must not change between reads.
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    dropped = near_duplicates(numbered, id_col=row).where(~F.col("kept")).select(F.col("doc_id").alias(row))
    return numbered.join(dropped, row, "left_anti").drop(row)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out or repeat documents until the sources stand in their target shares."""
    return apply_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Fill training sequences with documents that share their vocabulary."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
