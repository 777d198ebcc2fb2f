"""Benchmark passages against a plain comparison of word lists, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from exchange_analytics.llm.decontamination import benchmark_passages, without_contaminated, without_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own = words(text)
    hit, found = set(), set()
    for item, passage in items:
        wanted = words(passage)
        size = min(window, len(wanted))
        for i in range(len(wanted) - size + 1 if wanted else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == wanted[i : i + size]:
                    hit.update(range(j, j + size))
                    found |= {item} - {None}
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_hits_equal_a_plain_comparison(spark, block_bytes):
    rng = random.Random(4)
    vocabulary = ["red", "Fox", "ran", "é", "7", "日本"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(str(i), text(rng.randrange(1, 9))) for i in range(12)] + [("a", None), ("b", ""), ("c", "..."), (None, "fox fox fox"), ("2", "red")]
    texts = [text(rng.randrange(40)) for _ in range(60)] + [None, "", "?!", items[3][1], "fox", "red"] * 2
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    documents = spark.createDataFrame([(i % 5, t, "x", None) for i, t in enumerate(texts)], "doc_id long, text string, items string, spans string")
    found = benchmark_passages(documents, benchmark, window=4, block_bytes=block_bytes).collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in found] == [expected(t, items, 4) for t in texts]
    for row, text_ in zip(found, texts, strict=True):
        spelled = [words((text_ or "").encode()[s.start : s.stop].decode()) for s in row.spans]
        assert sum(map(len, spelled)) == row.n_hit


def test_passages_are_cut_out_or_their_documents_dropped(spark):
    benchmark = spark.createDataFrame([(1, "one two three, four")], "item_id long, text string")
    rows = [(1, "Été: One, two THREE four! End one two"), (2, "one two three"), (3, None), (1, "x one two three four y one two three four")]
    documents = spark.createDataFrame(rows, "row long, text string")
    assert [tuple(r) for r in without_contaminated(documents, benchmark).collect()] == rows[1:3]
    cut = [tuple(r) for r in without_passages(documents, benchmark).collect()]
    assert cut == [(1, "Été: ! End one two"), *rows[1:3], (1, "x  y ")]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    documents = spark.createDataFrame([("some text",)], "text string")
    assert [(r.n_words, r.n_hit) for r in benchmark_passages(documents, benchmark).collect()] == [(2, 0)]
    assert benchmark_passages(documents.limit(0), benchmark).count() == 0
