"""Removing benchmark passages from training documents.

The windows of ten words of all benchmark items form a hash set that is sent to
every task. Documents are scanned for them window by window; each hit is
verified word for word. Documents can then be dropped, or the passages cut out.

A word is a run of digits, letters and characters beyond ASCII; A-Z count as
a-z. An item of fewer than ten words is one window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchange_analytics.llm.batches import ended_text_bytes, text_slices
from exchange_analytics.llm.word_hashes import hash_spans, mix

WINDOW_WORDS = 10
# Most bytes of benchmark text in one broadcast hash set; a larger benchmark takes several scans.
BLOCK_BYTES = 16_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


class Words:
    """The words of a batch of texts, end to end."""

    def __init__(self, texts: pa.Array):
        self.raw, self.text_at = ended_text_bytes(texts)
        edges = np.flatnonzero(np.diff(_WORD[self.raw], prepend=False, append=False))
        self.start, self.end = edges[::2], edges[1::2]
        self.offsets = np.searchsorted(self.start, self.text_at)
        self.hashes = hash_spans(self.raw, self.start, self.end)

    def windows(self, size: int) -> np.ndarray:
        """A hash for the ``size`` words from each word on."""
        found = np.full(max(len(self.hashes) - size + 1, 0), size, np.uint64)
        for i in range(size):
            found *= _STEP
            found += self.hashes[i : len(found) + i]
        return mix(found)

    def spelled(self, first: int, size: int) -> bytes:
        """The words from ``first`` on, in small letters with a space between."""
        spans = zip(self.start[first : first + size].tolist(), self.end[first : first + size].tolist())
        return b" ".join(_LOWER[self.raw[a:b]].tobytes() for a, b in spans)


class PassageSet:
    """Windows of benchmark items by their hash."""

    def __init__(self, items: list[str | None], texts: list[str | None], window: int):
        self.items: dict[bytes, set[str | None]] = {}
        hashes: dict[int, set[int]] = {}
        words = Words(pa.array(texts, pa.string()))
        counts = np.diff(words.offsets).tolist()
        sized = {size: words.windows(size) for size in {min(n, window) for n in counts if n}}
        for item, first, n in zip(items, words.offsets.tolist(), counts):
            size = min(n, window)
            for at in range(first, first + n - size + 1) if n else ():
                self.items.setdefault(words.spelled(at, size), set()).add(item)
                hashes.setdefault(size, set()).add(int(sized[size][at]))
        self.hashes = {size: np.array(sorted(found), np.uint64) for size, found in hashes.items()}

    def hits(self, words: Words) -> Iterator[tuple[int, int, set[str | None]]]:
        """``(first word, words, items)`` of every occurrence of a window inside one text."""
        for size, known in self.hashes.items():
            found = words.windows(size)
            near = np.minimum(np.searchsorted(known, found), len(known) - 1)
            at = np.flatnonzero(known[near] == found)
            inside = np.searchsorted(words.offsets, at, side="right") == np.searchsorted(words.offsets, at + size - 1, side="right")
            for first in at[inside].tolist():
                items = self.items.get(words.spelled(first, size))
                if items is not None:
                    yield first, size, items


HITS = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,stop:long>>"


def _scan(passages: PassageSet):
    """Adds one block's hits to what earlier blocks found."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = Words(batch.column("text"))
            hit = np.zeros(len(words.start) + 1, bool)
            items: list[set[str]] = [set(known or ()) for known in batch.column("items").to_pylist()]
            for text, spans in enumerate(batch.column("spans").to_pylist()):
                for span in spans or ():
                    a, b = np.searchsorted(words.start, words.text_at[text] + np.array([span["start"], span["stop"]]))
                    hit[a:b] = True
            for first, size, found in passages.hits(words):
                hit[first : first + size] = True
                items[int(np.searchsorted(words.offsets, first, side="right")) - 1].update(i for i in found if i is not None)
            # Runs of hit words; a text's last run ends with it.
            rows = np.searchsorted(words.offsets, np.flatnonzero(hit), side="right") - 1
            n_hit = np.bincount(rows, minlength=batch.num_rows)
            spans = [[] for _ in range(batch.num_rows)]
            for row in np.unique(rows).tolist():
                low, high = words.offsets[row], words.offsets[row + 1]
                edges = np.flatnonzero(np.diff(hit[low:high], prepend=False, append=False)) + low
                starts, stops = words.start[edges[::2]], words.end[edges[1::2] - 1]
                spans[row] = [{"start": a, "stop": b} for a, b in zip((starts - words.text_at[row]).tolist(), (stops - words.text_at[row]).tolist())]
            added = {
                "n_words": pa.array(np.diff(words.offsets), pa.int64()),
                "n_hit": pa.array(n_hit, pa.int64()),
                "items": pa.array([sorted(known) for known in items], pa.list_(pa.string())),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
            }
            yield pa.record_batch({"row": batch.column("row"), "text": batch.column("text"), **added})

    return scan


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int, most_bytes: int) -> Iterator[PassageSet]:
    """Hash sets over all items, each from about ``most_bytes`` of their texts."""
    rows = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text")).where("text <> ''")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // most_bytes) or 1
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield PassageSet([r.item for r in part], [r.text for r in part], window)


def benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``(row, text, n_words, n_hit, items, spans)`` for every document.

    ``row`` holds the document's other columns, ``items`` the sorted ids of the
    items with a window in the text, ``n_hit`` the number of words inside such
    windows, and ``spans`` their runs as byte positions, the end exclusive. A
    null text has no words. Items without words match nothing; one without an id
    counts as a hit but is not listed. Without items there are no hits.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c != text_col]
    row = F.struct(*others) if others else F.struct(F.lit(0).alias("none"))
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in (field.split(" ", 1) for field in HITS.split(", "))]
    found = documents.select(row.alias("row"), F.col(text_col).cast("string").alias("text"), *empty)
    for passages in _blocks(benchmark, item_id_col, item_text_col, window, block_bytes):
        found = found.mapInArrow(_scan(passages), found.schema)
    return found


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with their columns."""
    found = benchmark_passages(documents, benchmark, window, text_col).where("n_hit = 0")
    return found.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in documents.columns])


def without_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text_col: str = "text") -> DataFrame:
    """All documents with benchmark passages cut out of their texts."""
    found = benchmark_passages(documents, benchmark, window, text_col)
    raw, spans = F.col("text").cast("binary"), F.col("spans")
    # What lies between the end of one passage and the start of the next.
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s.stop))
    stops = F.concat(F.transform(spans, lambda s: s.start), F.array(F.octet_length("text").cast("long")))
    kept = F.zip_with(starts, stops, lambda a, b: F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    clean = F.when(F.col("n_hit") > 0, F.array_join(kept, "")).otherwise(F.col("text"))
    return found.select(*[clean.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in documents.columns])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the ``benchmark`` items in each of the ``documents``."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_passages(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
