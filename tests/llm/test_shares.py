"""Source mixing against its target rule, and linked vectors against all pairs."""

from __future__ import annotations

import random

import numpy as np

from exchange_analytics.llm.embedding_duplicates import Cells, similar_vectors
from exchange_analytics.llm.mixing import apply_mix, mix_sources, words_taken

DOCUMENTS = "doc_id long, text string, source string"


def expected_targets(sizes):
    """Share by weight, cap at twice the size, and share the rest again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, targets, open_sources = 1.5 * sum(sizes.values()), {}, set(order)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit > 2 * sizes[s]}
        for s in full or open_sources:
            targets[s] = 2 * sizes[s] if full else weights[s] * unit
        left -= sum(targets[s] for s in full)
        open_sources -= full or set(open_sources)
    return targets


def test_mix_meets_its_targets(spark):
    """Invented documents; one source holds a third of them, one is null, one has no words."""
    random.seed(2)
    rows = [(i, "w " * random.randint(0, 900), random.choice(["a", "a", "é", "Z", None, "m"])) for i in range(900)]
    rows += [(900, "w " * 60_000, "Z"), (901, None, "none"), (902, "", "a"), (903, "x y", "a"), (903, "x y", "a")]
    mix = mix_sources(spark.createDataFrame(rows, DOCUMENTS))
    taken = words_taken(mix).collect()
    assert len(taken) == len(rows)
    source = {i: s for i, _, s in rows}
    sizes, words, targets = {}, {}, {}
    for row in taken:
        s = source[row.doc_id]
        sizes[s], words[s] = sizes.get(s, 0) + row.size, words.get(s, 0) + row.taken
        targets[s] = row.target
        assert 0 <= row.taken <= 2 * row.size
    wanted = expected_targets(sizes)
    for s, target in targets.items():
        assert abs(target - wanted[s]) < 1e-6 * max(target, 1)
        assert abs(words[s] - target) <= 6 * 512
    slots = [r.slot for r in mix.where("slot is not null").select("slot").distinct().collect()]
    assert max(slots) < len(slots) + 12


def test_small_sources_get_their_targets(spark):
    """Invented documents: 200 sources of 20 to 400 words beside one of 3 million."""
    rows = [(i, "w " * (20 + 2 * (i % 191)), f"small{i}") for i in range(200)]
    rows += [(200 + i, "w " * 3000, "large") for i in range(1000)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    mix = mix_sources(documents)
    taken = words_taken(mix).collect()
    assert all(0 <= r.taken - r.target < 1 for r in taken if r.doc_id < 200)
    assert abs(sum(r.taken for r in taken if r.doc_id >= 200) - next(r.target for r in taken if r.doc_id == 200)) < 1
    slots = [r.slot for r in mix.where("slot is not null and words > 0").select("slot", "number").distinct().collect()]
    assert len(slots) == len(set(slots))
    assert {r.doc_id for r in apply_mix(documents).select("doc_id").collect()} >= set(range(200))


def test_mixed_documents_repeat(spark):
    rows = [(i, "w " * 100, "a") for i in range(60)] + [(100 + i, "w " * 100, "b") for i in range(60)]
    mixed = apply_mix(spark.createDataFrame(rows, DOCUMENTS))
    counts = {}
    for row in mixed.collect():
        counts[row.doc_id] = counts.get(row.doc_id, 0) + 1
    assert mixed.columns == ["doc_id", "text", "source"] and set(counts.values()) <= {1, 2}
    assert apply_mix(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_vectors_equal_brute_force(spark):
    """Invented vectors: a dense group, scattered pairs, copies, and ones that cannot be compared."""
    random_numbers = np.random.default_rng(4)
    centre = random_numbers.normal(size=16)
    vectors = [centre + random_numbers.normal(size=16) * 0.12 for _ in range(700)]
    for _ in range(1500):
        one = random_numbers.normal(size=16)
        vectors += [one, one * 2 + random_numbers.normal(size=16) * 0.2]
    vectors += [vectors[0]] * 20
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    n = len(rows)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0] * 5]
    rows += [(n + i, v) for i, v in enumerate(odd)] + [(None, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in similar_vectors(table).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    wanted = linked.sum(axis=1) - 1
    links = np.array([found[i].n_links for i in range(n)])
    assert links.sum() > 0.99 * wanted.sum() and (links <= wanted).all()
    assert all(found[i].component_id <= i and (found[i].component_id == i) == found[i].kept for i in range(n))
    assert all(tuple(found[n + i])[1:] == (0, n + i, True) for i in range(len(odd))) and found[None].n_links == 0
    assert similar_vectors(table.limit(0)).count() == 0


def test_vectors_travel_to_few_cells_and_still_meet():
    """Invented vectors with partners at a cosine of 0.9, placed as in tables of two sizes."""
    random_numbers = np.random.default_rng(8)

    def unit(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    sample, one, aside = (unit(random_numbers.normal(size=(2000, 64))) for _ in range(3))
    other = 0.9 * one + np.sqrt(0.19) * unit(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    for rows in (50_000, 5_000_000):
        cells = Cells(sample, rows, 0.9)
        assert cells.reach <= 12
        met = (cells.place(one)[:, :, None] == cells.place(other)[:, None, :]).any(axis=(1, 2))
        assert met.mean() > 0.99
        assert np.bincount(cells.place(one).ravel()).max() < 0.05 * len(one)
