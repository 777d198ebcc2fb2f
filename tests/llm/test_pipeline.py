"""All stages of the corpus pipeline over made-up documents with awkward rows and columns."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from exchange_analytics.session import new_workspace

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, times string, mixed_id int, quality_score double, row_number int"
WORDS = "the river ran slowly past old mills while farmers carried grain toward quiet market towns before winter".split()


def _prose(seed):
    random.seed(seed)
    return "\n".join(" ".join(random.choices(WORDS, k=12)).capitalize() + "." for _ in range(12))


@pytest.fixture()
def folder(spark):
    path = new_workspace(spark, "test-pipeline")
    rows = [(i, _prose(i)) for i in range(60)] + [(100 + i, "BUY NOW!!! $$$ 999 >>> CLICK!!!\n" * 8) for i in range(40)]
    copy = _prose(1000)
    rows += [(200, copy), (200, copy), (None, copy), (None, None), (201, "")]
    documents = [(i, text, "en", "ab"[n % 2], len(text or ""), "kept", n, 0.25, n) for n, (i, text) in enumerate(rows)]
    spark.createDataFrame(documents, COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i, _ in rows[:100]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_one_copy(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good(spark, docs, folder)
    kept = {r.mixed_id for r in good.select("mixed_id").collect()}
    assert kept >= set(range(60)) | {100, 101, 102} and not kept & set(range(60, 100))
    assert good.columns == docs.columns and {r[0] for r in good.select("quality_score").collect()} == {0.25}

    single = corpus_pipeline.drop_near_duplicates(spark, good, folder)
    assert single.columns == docs.columns
    left = sorted(r.mixed_id for r in single.select("mixed_id").collect())
    assert left == sorted(kept - {101, 102})

    mixed = corpus_pipeline.mix(spark, single, folder)
    assert mixed.columns == docs.columns and {r[0] for r in mixed.select("times").collect()} == {"kept"}
    assert {r.mixed_id for r in mixed.select("mixed_id").collect()} <= set(left)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_whole_run(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} >= {0, 1, 2}


def test_empty_tables(spark, folder):
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix):
        assert stage(spark, empty, folder).count() == 0
