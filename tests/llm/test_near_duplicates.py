"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from exchange_analytics.llm.near_duplicates import MINIMA, band_rows, near_duplicates
from exchange_analytics.llm.word_hashes import shingle_hashes, word_hashes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows, percent):
    sets = {i: shingle_set(t) for i, t in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    low = min(component[a], component[b])
                    changed |= component[a] != component[b]
                    component[a] = component[b] = low
    return {(i, len(s), component[i], component[i] == i) for i, s in sets.items()}


def made_up_rows():
    """Invented texts: copies, edited copies, chains of edits, short, empty, null and very long ones."""
    random.seed(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        words = random.choices(vocabulary, k=random.randint(60, 200))
        for copy in range(6):
            rows.append(" ".join(words).upper() if copy == 3 else "\n".join(words))
            words = list(words)
            if copy % 2:
                words[random.randrange(len(words))] = f"edit{copy}"
    rows += ["", None, " \t\n", "one two", "One  TWO", "one two three", "a b c d e", "  x", "é É"]
    rows.append(" ".join(random.choices(vocabulary, k=60_000)))
    random.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("percent", [80, 85])
def test_matches_brute_force(spark, percent):
    rows = made_up_rows()
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    assert {tuple(r) for r in near_duplicates(documents, threshold_percent=percent).collect()} == brute_force(rows, percent)


def test_large_group_is_compared_in_blocks(spark):
    """Invented copies of one text, each edited elsewhere, fill several blocks."""
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(words[: 2 * i + 1] + [f"new{i}"] + words[2 * i + 1 :])) for i in range(140)]
    result = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in result} == {0} and sum(r.kept for r in result) == 1


def test_null_ids_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f")]
    found = sorted(near_duplicates(spark.createDataFrame(rows, schema)).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert [tuple(r) for r in found] == [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (None, 2, None, True)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_word_hashes_follow_the_words():
    texts = pa.array(["Ab cd", None, "", "x\tab\ncd ", "cd ab", "ab", " cd"])
    words, offsets = word_hashes(texts)
    assert offsets.tolist() == [0, 2, 2, 2, 5, 7, 8, 9]
    assert words[0] == words[3] == words[6] == words[7] and words[1] == words[4] == words[5] == words[8]
    assert words[0] != words[1] != words[2]
    shingles, at = shingle_hashes(words, offsets, 2)
    assert at.tolist() == [0, 1, 1, 1, 3, 4, 5, 6] and shingles[0] == shingles[2] != shingles[3]


@pytest.mark.parametrize("percent", [50, 70, 80, 85, 95, 100])
def test_pairs_at_the_threshold_share_a_band(percent):
    rows = band_rows(percent)
    assert (1 - (percent / 100) ** rows) ** (MINIMA // rows) <= 0.001


def test_pairs_just_above_the_threshold_are_linked(spark):
    """Invented pairs of texts with 100 shingles in common of 124, a similarity of 0.806."""
    rows = []
    for pair in range(1500):
        words = [f"p{pair}w{i}" for i in range(104)]
        rows += [(2 * pair + side, " ".join([*words, *(f"p{pair}s{side}e{i}" for i in range(12))])) for side in (0, 1)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), threshold_percent=80)
    assert found.where("not kept").count() >= 1490
