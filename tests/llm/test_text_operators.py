"""Page text, line quality, licence notices and fingerprints on small made-up inputs."""

from __future__ import annotations

import itertools
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from exchange_analytics.llm.html_text import extract_text, main_text
from exchange_analytics.llm.license_scan import scan_licenses
from exchange_analytics.llm.license_texts import TEMPLATES
from exchange_analytics.llm.line_quality import LineField, fit, line_features, score_documents, train
from exchange_analytics.llm.multiset_hash import combine, fingerprint, likeness, paragraph_sums

PROSE = "The harbour lay quiet, and the boats, tied in a row, moved a little. Nobody spoke; the evening was long."


def test_main_text_leaves_out_what_surrounds_it():
    """A page made up for the test, without an article element."""
    page = f"""<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
    <header><h2>Site</h2></header><nav><ul><li><a href=x>Home</a></ul></nav>
    <div class="cookie-notice">We use cookies.</div>
    <div id=main-col><h1>A &amp; B</h1><p>{PROSE}<p>{PROSE.upper()}<br>
    And <b>more</b>,  with&nbsp;space.</div><div class="comments"><p>{PROSE} First!</p></div>
    <form><p>Sign up</p></form><footer>&copy; us</footer></body></html>"""
    text = main_text(page)
    assert text == f"A & B\n{PROSE}\n{PROSE.upper()} And more, with space."


def test_main_text_outside_article_elements():
    """Pages made up for the test: teasers are articles, the text is not; and an article with short cells."""
    teasers = "".join(f"<article><h3><a href=x>Story {i}</a></h3><p><a href=x>Read on</a></article>" for i in range(5))
    text = main_text(f"<body>{teasers}<div id=text><h1>Evening</h1><p>{PROSE}<p>{PROSE}</div>{teasers}</body>")
    assert text == f"Evening\n{PROSE}\n{PROSE}"
    text = main_text(f"<main><p>{PROSE * 9}<table><tr><td>1<td>22<td>3</table></main><div>Top</div><div>Up</div><div>x</div>")
    assert text == f"{PROSE * 9}\n1\n22\n3"


def test_names_links_and_layouts_lose_no_article():
    """Pages made up for the test: names of the layout, a linked headline and references, an advert longer than the text."""
    side = f"<div class=sidebar><p>{PROSE}</div>"
    assert main_text(f'<div class="layout has-sidebar"><article><p>{PROSE}</article>{side}</div>') == PROSE
    widgets = f'<div class="elementor-widget text"><p>{PROSE}</div>' * 3
    assert main_text(f"<article>{widgets}<div class=comments>{PROSE}</div></article>") == "\n".join([PROSE] * 3)
    linked = f"<article><h1><a href=x>Head</a></h1><p>{PROSE}<ul><li><a href=y>One</a><li><a href=z>Two</a></ul></article>"
    assert main_text(linked) == f"Head\n{PROSE}\nOne\nTwo"
    assert main_text(f"<div class=ad>{PROSE}</div>{side}<article><h1>Hi</h1><p>Short.</article>") == "Hi\nShort."


def test_path_scores_choose_the_content():
    """Made up for the test: without articles or names, only text and punctuation tell prose from a list of teasers."""
    teasers = "".join(f"<section><b>Item {i} of the long list of things on offer today</b></section>" for i in range(4))
    prose = "".join(f"<p>{PROSE}" for _ in range(4))
    assert main_text(f"<div>{teasers}</div><div>{prose}</div>") == "\n".join([PROSE] * 4)


@pytest.mark.parametrize("broken", ['<p "', "<!", '<script "', "<a b='>", "<b", "</"])
def test_broken_pages_end_soon(broken):
    begun = time.monotonic()
    main_text(f"<p>{PROSE}</p>" + broken * (1_000_000 // len(broken)))
    assert time.monotonic() - begun < 20


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<!-- open", "<nav>only</nav>", "<script>x"])
def test_pages_without_text(page):
    assert len(main_text(page)) <= 2


def test_pages_keep_their_rows_and_columns(spark):
    rows = [(1, "u", f"<article><p>{PROSE}</article>", "x"), (1, "u", None, None), (None, None, "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_text(pages).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in found] == [(1, PROSE, len(PROSE)), (1, "", 0), (None, "", 0)]
    assert extract_text(pages.limit(0)).count() == 0


def test_marginals_equal_all_labellings_summed():
    random = np.random.default_rng(1)
    features, lines = random.normal(size=(9, 4)), np.array([0, 4, 5, 9])
    model = LineField(random.normal(size=4), random.normal(size=(2, 2)))
    found, expected = model.marginals(features, lines)
    wanted, pairs = np.zeros(9), np.zeros((2, 2))
    for start, stop in zip(lines, lines[1:]):
        total = 0.0
        share, own = np.zeros(stop - start), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(stop - start)):
            steps = list(zip(labels, labels[1:]))
            score = sum(features[start + i] @ model.weights for i, y in enumerate(labels) if y)
            weight = np.exp(score + sum(model.pairs[s] for s in steps))
            total += weight
            share += weight * np.array(labels)
            for s in steps:
                own[s] += weight
        wanted[start:stop] = share / total
        pairs += own / total
    assert np.allclose(found, wanted) and np.allclose(expected, pairs)


def test_quality_on_held_out_texts(spark):
    """Junk and prose made up for the test."""
    junk = ["BUY!! NOW!! " * 20, "@@@ ### $$$ " * 30, "the the the the " * 20]
    rows = [(i, (PROSE + "\n") * (1 + i % 4) if i % 2 else junk[i % 3] + f"\nline {i}") for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "\n\n"), (1003, PROSE * 2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    scores = {r.doc_id: r.quality_score for r in score_documents(documents, fit(documents, labels, most=150)).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] > 0.5) == i % 2 for i in range(400)]) > 0.97 and scores[1003] > 0.5
    nothing = train(pa.array([], pa.string()), np.array([], int))
    assert nothing.scores(pa.array(["x", None])).tolist() == [0.5, 0.5]


def test_lines_follow_their_texts():
    features, length, lines = line_features(pa.array(["ab\nc", None, "", "\n", "x" * 9]))
    assert lines.tolist() == [0, 2, 3, 4, 6, 7] and length.tolist() == [2, 1, 0, 0, 0, 0, 9]


def test_licences_are_found_where_they_lie(spark):
    full = TEMPLATES["MIT"][2].replace("free of charge", "without any charge")
    texts = [
        f"é word {TEMPLATES['Apache-2.0'][0]} more",
        f"{PROSE}\n{full}\n{PROSE}",
        PROSE,
        None,
        "",
        "Released under the",
        " ".join([PROSE] * 500 + [TEMPLATES["CC-BY-4.0"][0]]),
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licenses(documents).collect()}
    assert {i: r.license for i, r in found.items()} == {0: "Apache-2.0", 1: "MIT", 6: "CC-BY-4.0"}
    assert texts[0][found[0].start_char : found[0].end_char] == TEMPLATES["Apache-2.0"][0]
    assert texts[1][found[1].start_char : found[1].end_char] == full and 0.9 < found[1].coverage < 1
    assert scan_licenses(documents.limit(0)).count() == 0


def test_licences_with_shared_wording_are_told_apart(spark):
    names = ["BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "GPL-2.0", "LGPL-3.0", "LGPL-2.1", "AGPL-3.0", "MIT", "ISC", "Apache-2.0"]
    rows = [(name, f"{PROSE}\n{text}\n{PROSE}", len(text)) for name in names for text in TEMPLATES[name]]
    documents = spark.createDataFrame([(i, text) for i, (_, text, _) in enumerate(rows)], "doc_id long, text string")
    found = sorted((r.doc_id, r.license, r.coverage, r.end_char - r.start_char) for r in scan_licenses(documents).collect())
    assert found == [(i, name, 1.0, length) for i, (name, _, length) in enumerate(rows)]


def test_fingerprints_follow_paragraphs(spark):
    one, two, three = PROSE, "Another short one.", "A third, with more words than that."
    texts = [f"{one}\n{two}\n{three}", f"{three}\n\n{one}\n{two}", f"{one}\n{two}", three, "", None, f"{one}\n{one}", one, "x " * 50_000]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(7, one, "kept")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row string")
    sums = paragraph_sums(documents).select("doc_id", "row", "vector", fingerprint(F.col("vector")).alias("print"))
    prints = {r.doc_id: r.print for r in sums.collect()}
    assert sums.count() == 10 and prints[0] == prints[1] and prints[4] == prints[5] and prints[6] != prints[7]
    assert len({prints[i] for i in (0, 2, 3, 4, 6, 7, 8)}) == 7
    v = {r.doc_id: r.vector for r in sums.collect()}
    pairs = spark.createDataFrame([(v[2], v[3], v[0])], "a array<long>, b array<long>, c array<long>")
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    row = pairs.select((combine(a, b) == c).alias("inserted"), (combine(c, b, -1) == a).alias("deleted"), likeness(a, c), likeness(a, b), likeness(c, c)).first()
    assert row[0] and row[1] and row[2] > 0.6 and row[3] < 0.4 and row[4] == 1
