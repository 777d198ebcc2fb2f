"""Near-duplicate documents by b-bit MinHash.

Each document is a set of five-word shingles. Bands of full minima find
candidates; only the low bits of the minima are kept, packed into bit planes,
and compared by counting bits; surviving pairs are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchange_analytics.llm.batches import text_slices
from exchange_analytics.llm.components import connected_components
from exchange_analytics.llm.staging import materialize
from exchange_analytics.llm.word_hashes import mix, shingle_hashes, word_hashes

MINIMA = 320
# Share of the pairs just at the threshold that may have no band in common.
MOST_MISSED = 0.001
BITS = 2
SHINGLE_WORDS = 5

# Packed signatures estimate a similarity with a standard error of about 0.03;
# a pair is only dismissed when it seems this far below the threshold.
ESTIMATE_MARGIN = 0.15

# A cluster of candidates is compared in blocks: up to SPREAD_BLOCKS of them to
# share the work out, more only to keep a block within its largest size.
SMALL_BLOCK = 64
SPREAD_BLOCKS = 48
LARGE_BLOCK = 4096
LARGE_BLOCK_SHINGLES = 2_000_000


def band_rows(threshold_percent: int) -> int:
    """Most minima a band can have for pairs at the threshold to share one, but for ``MOST_MISSED``."""
    for rows in range(MINIMA, 1, -1):
        if (1 - (threshold_percent / 100) ** rows) ** (MINIMA // rows) <= MOST_MISSED:
            return rows
    return 1


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.Generator(np.random.PCG64(7))
    return random.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1), random.integers(0, 1 << 32, MINIMA, dtype=np.uint32)


def _minima(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each non-empty set, the smallest value under every permutation."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    factors, shifts = _permutations()
    out = np.empty((len(factors), len(starts)), np.uint32)
    values = np.empty_like(folded)
    for i, (factor, shift) in enumerate(zip(factors, shifts)):
        np.multiply(folded, factor, out=values)
        np.add(values, shift, out=values)
        np.minimum.reduceat(values, starts, out=out[i])
    return out


def band_keys(minima: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per set and band, from the band's ``rows`` full minima."""
    bands = MINIMA // rows
    keys = np.empty((minima.shape[1], bands), np.int64)
    for band in range(bands):
        key = np.full(minima.shape[1], band + 1, np.uint64)
        for row in minima[band * rows : (band + 1) * rows]:
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
        keys[:, band] = key.view(np.int64)
    return keys


def packed_signatures(minima: np.ndarray) -> np.ndarray:
    """The lowest bits of the minima, as one packed plane of 64-bit words per bit."""
    low = mix(minima.astype(np.uint64))
    planes = [np.packbits(((low >> np.uint64(b)) & np.uint64(1)).astype(np.uint8).T, axis=1) for b in range(BITS)]
    return np.ascontiguousarray(np.concatenate(planes, axis=1)).view(np.uint64)


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to many, corrected for chance agreement of the kept bits."""
    differing = (one ^ many).reshape(len(many), BITS, -1)
    differing = np.bitwise_or.reduce(differing, axis=1)
    agreeing = 1 - np.bitwise_count(differing).sum(axis=1, dtype=np.int64) / MINIMA
    chance = 0.5**BITS
    return (agreeing - chance) / (1 - chance)


def _distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, and their n + 1 offsets."""
    words, offsets = word_hashes(texts)
    shingles, offsets = shingle_hashes(words, offsets, SHINGLE_WORDS)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    first = np.ones(len(shingles), bool)
    first[1:] = shingles[1:] != shingles[:-1]
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    kept = np.concatenate([[0], np.cumsum(first)])
    return shingles[first], kept[offsets]


SIGNATURE_SCHEMA = "id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"


def _sign(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        shingles, offsets = _distinct_shingles(batch.column("text"))
        sizes = np.diff(offsets)
        full = np.flatnonzero(sizes)
        n = len(sizes)
        sums = np.zeros((2, n), np.uint64)
        bands = [None] * n
        signatures = [None] * n
        if len(full):
            starts = offsets[:-1][full]
            for i in range(2):
                sums[i, full] = np.add.reduceat(mix(shingles + np.uint64(i + 1)), starts)
            minima = _minima(shingles, starts)
            for at, keys, packed in zip(full, band_keys(minima, rows), packed_signatures(minima)):
                bands[at], signatures[at] = keys, packed.tobytes()
        yield pa.record_batch(
            {
                "id": batch.column("id"),
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_a": pa.array(sums[0].view(np.int64)),
                "set_b": pa.array(sums[1].view(np.int64)),
                "bands": pa.array(bands, pa.list_(pa.int64())),
                "signature": pa.array(signatures, pa.binary()),
            }
        )


def _confirm(threshold_percent: int):
    """Links within one block, or between two, as a spanning forest ``(a, b)``."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["side", "id"], kind="stable")
        ids, sides = group["id"].to_numpy(), group["side"].to_numpy()
        signatures = np.frombuffer(b"".join(group["signature"]), np.uint64).reshape(len(group), -1)
        shingles, offsets = _distinct_shingles(pa.array(group["text"], pa.string()))
        sets = [shingles[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        sizes = np.diff(offsets)
        parent = list(range(len(ids)))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        cross = int(np.searchsorted(sides, 1))
        for i in range(cross if cross < len(ids) else len(ids) - 1):
            first = cross if cross < len(ids) else i + 1
            likely = estimated_similarity(signatures[i], signatures[first:]) >= threshold_percent / 100 - ESTIMATE_MARGIN
            # The smaller set must be large enough for any overlap to suffice.
            small, large = np.minimum(sizes[i], sizes[first:]), np.maximum(sizes[i], sizes[first:])
            for j in (np.flatnonzero(likely & (100 * small >= threshold_percent * large)) + first).tolist():
                a, b = root(i), root(j)
                if a == b:
                    continue
                both = np.concatenate([sets[i], sets[j]])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                if 100 * shared >= threshold_percent * (len(both) - shared):
                    parent[max(a, b)] = min(a, b)
        roots = np.array([root(i) for i in range(len(ids))])
        linked = roots != np.arange(len(ids))
        return pd.DataFrame({"a": ids[linked], "b": ids[roots[linked]]})

    return compare


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold_percent: int = 80) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id, kept)`` per document.

    Documents are linked when the intersection of their shingle sets is at
    least ``threshold_percent`` hundredths of the union; ``component_id`` is
    the smallest id reachable over links and ``kept`` marks that document. A
    null, empty or blank text has no shingles and no links. A row without an
    id is never linked: it has no component and is kept. Rows that share an id
    share a component. An empty table gives an empty result.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = band_rows(threshold_percent)
    signed = materialize(docs.mapInArrow(lambda batches: _sign(batches, rows), SIGNATURE_SCHEMA), "signatures")

    # Documents with equal sets are one class, known by its smallest id.
    usable = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    classes = materialize(
        signed.where(usable).groupBy("set_a", "set_b").agg(F.min("id").alias("class_id")), "equal-sets"
    )
    members = signed.select("id", "n_shingles", F.when(usable, F.col("set_a")).alias("set_a"), "set_b")
    members = members.join(classes, ["set_a", "set_b"], "left").select("id", "n_shingles", F.coalesce("class_id", "id").alias("class_id"))
    unique = signed.where(usable).join(classes.select(F.col("class_id").alias("id")), "id", "left_semi")

    banded = unique.select("id", F.explode("bands").alias("band"))
    buckets = materialize(
        banded.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last").select("band", "b"), "buckets"
    )
    candidates = banded.join(buckets, "band").select(F.col("id").alias("a"), "b")
    clusters = materialize(connected_components(candidates), "clusters")

    links = _confirmed_links(docs, unique, clusters, threshold_percent)
    found = materialize(connected_components(links), "components").select(F.col("id").alias("class_id"), "component")
    component = F.coalesce("component", "class_id")
    return members.join(found, "class_id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _confirmed_links(docs: DataFrame, unique: DataFrame, clusters: DataFrame, threshold_percent: int) -> DataFrame:
    """Compare every cluster of candidates, block against block."""
    signed = materialize(unique.select("id", "signature", "n_shingles").join(clusters, "id"), "cluster-members")
    small = F.least(F.lit(SPREAD_BLOCKS), F.ceil(F.col("rows") / SMALL_BLOCK))
    needed = F.greatest(F.ceil(F.col("rows") / LARGE_BLOCK), F.ceil(F.col("shingles") / LARGE_BLOCK_SHINGLES))
    sizes = materialize(
        signed.groupBy("component")
        .agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles"))
        .select("component", F.greatest(small, needed).cast("int").alias("blocks")),
        "cluster-sizes",
    )
    placed = signed.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.select("id", "signature", "component", "blocks", "block")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # An id given to several rows with different texts stands for all of them.
    dealt = (
        docs.join(placed, "id")
        .withColumn("other", other)
        .select(
            "id",
            "text",
            "signature",
            "component",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            (F.col("block") > F.col("other")).cast("int").alias("side"),
        )
    )
    return dealt.groupBy("component", "low", "high").applyInPandas(_confirm(threshold_percent), "a long, b long")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), threshold_percent=85)
