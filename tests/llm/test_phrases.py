"""Collocations against a plain count of all phrases, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from exchange_analytics.llm.phrases import collocations, phrase_counts

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def counted(rows, longest):
    """Frequencies by language and phrase, and words by language."""
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                for i in range(len(found) - size + 1):
                    counts[lang or "und", tuple(found[i : i + size])] += 1
    return counts, +words


def expected(rows, longest, least):
    counts, words = counted(rows, longest)
    out = set()
    for (lang, phrase), a in counts.items():
        if len(phrase) < 2 or a < least:
            continue
        around = [
            n
            for (other, longer), n in counts.items()
            if other == lang and n >= least and len(longer) > len(phrase)
            and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer)))
        ]
        if any(100 * n >= 50 * a for n in around):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            l, r = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((int(Fraction(1_000_000 * a * a, l * r)), k, l, r))
        score, _, l, r = min(cuts)
        out.add((lang, " ".join(phrase), a, l, r, words[lang], score))
    return out


def made_up_rows(seed):
    """Texts of few words, so that many phrases are frequent; some repeat, some are odd."""
    rng = random.Random(seed)
    words = ["the", "The", "red", "fox", "ran", "été", "İx", "a-b", "x", "日本"]
    rows = [
        ("".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", " ; "]) for _ in range(rng.randrange(60))), rng.choice(["en", "EN", "fr", None]))
        for _ in range(80)
    ]
    return rows + [rows[0]] * 5 + [("", "en"), (None, "en"), (None, None), (" .,\t", "de"), ("word", "es")]


@pytest.mark.parametrize(("longest", "least", "shards"), [(3, 10, 3), (3, 10, 1), (4, 3, 2), (2, 5, 4)])
def test_collocations_equal_a_plain_count(spark, longest, least, shards):
    rows = made_up_rows(longest)
    documents = spark.createDataFrame([(i % 7, text, lang, "x", 1) for i, (text, lang) in enumerate(rows)], SCHEMA)
    found = [tuple(r) for r in collocations(documents, longest, least, shards=shards).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, longest, least)


def test_a_crowded_table_of_active_phrases_loses_none(spark):
    rows = made_up_rows(9)
    documents = spark.createDataFrame([(i, text, lang, None, None) for i, (text, lang) in enumerate(rows)], SCHEMA)
    frequent, words = phrase_counts(documents, 3, 4, cells=64)
    counts, sizes = counted(rows, 3)
    assert {(r.lang, tuple(r.phrase.split(" "))): r.n for r in frequent.collect()} == {k: n for k, n in counts.items() if n >= 4}
    assert {r.lang: r.n for r in words.collect()} == dict(sizes)


def test_no_documents_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).count() == 0
