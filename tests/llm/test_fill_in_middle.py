"""Fill-in-the-middle forms against a plain cut of the text, and back to the text."""

from __future__ import annotations

import hashlib
import re

from exchange_analytics.llm.fill_in_middle import fill_in_middle, parts, restored

# Made up for the test: markers, characters beyond the basic plane, signs of patterns and replacements.
TEXTS = [
    "A plain line, of 7 words;\nand\tanother $1 \\2 one.",
    "naïve 日本語 😀😀 x", "", None, "a", "  ", "<P> is a marker", "ends in <M>", "<", "P>", "<<S", "\r\n\r\n", "a\x00b",
    "word " * 30_000, "é" * 1_000, "abc" * 50_000,
]


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(units), "plain", text, None
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", (prefix, middle, suffix)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", (prefix, middle, suffix)


def test_forms_equal_a_plain_cut_and_give_the_text_back(spark):
    rows = [(i * len(TEXTS) + j, text, "x") for i in range(12) for j, text in enumerate(TEXTS)] + [(None, "no id", "y"), (3, "again", "z")] * 2
    found = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string"))
    found = found.select("*", parts(found.output, found.form).alias("parts"), restored(found.output, found.form).alias("back")).collect()
    assert {r.form for r in found} == {"psm", "spm", "plain"}
    for (doc_id, text, _), row in zip(rows, found, strict=True):
        assert (row.doc_id, row.n, row.form, row.output, row.parts and tuple(row.parts)) == (doc_id, *expected(doc_id, text))
        assert row.back == (text or "")


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
