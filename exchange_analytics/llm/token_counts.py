"""Token counts that follow edits without encoding whole texts again.

Every document keeps a segment tree: its leaves are runs of pre-tokens with
their numbers of characters and tokens, its inner nodes the sums below them.
An edit finds its leaves by character position; they and the characters just
beside the edit are encoded again, and the sums above them are updated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exchange_analytics.llm.batches import text_slices
from exchange_analytics.llm.tokens import BatchEncoder

LEAF_PIECES = 16


class CountTree:
    """Characters and tokens of a text's segments; node 1 is the root, leaves start at ``size``."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self.size = nodes.shape[1] // 2
        self.dirty: set[int] = set()

    @classmethod
    def build(cls, chars: np.ndarray, tokens: np.ndarray) -> CountTree:
        size = 1 << max(len(chars) - 1, 0).bit_length()
        nodes = np.zeros((2, 2 * size), np.int64)
        nodes[:, size : size + len(chars)] = chars, tokens
        level = size
        while level > 1:
            level //= 2
            nodes[:, level : 2 * level] = nodes[:, 2 * level : 4 * level : 2] + nodes[:, 2 * level + 1 : 4 * level : 2]
        return cls(nodes)

    @classmethod
    def load(cls, packed: bytes) -> CountTree:
        return cls(np.frombuffer(packed, "<u4").astype(np.int64).reshape(2, -1))

    def dump(self) -> bytes:
        return self.nodes.astype("<u4").tobytes()

    def leaf_at(self, position: int) -> int:
        """The leaf that holds a character position, or the last one with characters."""
        chars, node = self.nodes[0], 1
        position = max(0, min(position, int(chars[1]) - 1))
        while node < self.size:
            node *= 2
            if position >= chars[node]:
                position -= int(chars[node])
                node += 1
        return node - self.size

    def start_of(self, leaf: int) -> int:
        node, start = leaf + self.size, 0
        while node > 1:
            if node & 1:
                start += int(self.nodes[0, node - 1])
            node //= 2
        return start

    def set_leaf(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.size
        change = np.array([chars, tokens]) - self.nodes[:, node]
        while node:
            self.nodes[:, node] += change
            node //= 2

    def edit(self, at: int, removed: int, inserted: int) -> None:
        """Note that ``removed`` characters from ``at`` on gave way to ``inserted`` new ones."""
        first, last = self.leaf_at(at - 2), self.leaf_at(at + removed + 1)
        total = int(self.nodes[0, self.size + first : self.size + last + 1].sum())
        for leaf in range(first + 1, last + 1):
            self.set_leaf(leaf, 0, 0)
        self.set_leaf(first, total - removed + inserted, 0)
        self.dirty -= set(range(first, last + 1))
        self.dirty.add(first)


def _build(tokenizer: str):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder.shared(tokenizer)
        for batch in text_slices(batches, "text", 8_000_000):
            chars, tokens, offsets = encoder.piece_counts(batch.column("text"))
            trees, totals = [], []
            for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                leaves = np.arange(0, stop - start, LEAF_PIECES)
                tree = CountTree.build(*(np.add.reduceat(values[start:stop], leaves) for values in (chars, tokens)))
                trees.append(tree.dump())
                totals.append(int(tree.nodes[1, 1]))
            yield pa.record_batch({"doc_id": batch.column("id"), "n_tokens": pa.array(totals, pa.int64()), "tree": pa.array(trees, pa.binary())})

    return build


def count_tokens(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, tree)`` per document. A null or empty text has no tokens."""
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(_build(tokenizer), "doc_id long, n_tokens long, tree binary")


RECOUNTED = "doc_id long, text string, n_tokens long, tree binary, reencoded_chars long"


def _apply(tokenizer: str):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder.shared(tokenizer)
        for batch in text_slices(batches, "text"):
            texts, trees, regions, owners = [], [], [], []
            for text, packed, edits in zip(*(batch.column(c).to_pylist() for c in ("text", "tree", "edits"))):
                text, tree = text or "", CountTree.load(packed)
                for edit in edits or ():
                    at = max(0, min(edit["at"] or 0, len(text)))
                    removed = max(0, min(edit["removed"] or 0, len(text) - at))
                    inserted = edit["inserted"] or ""
                    text = text[:at] + inserted + text[at + removed :]
                    tree.edit(at, removed, len(inserted))
                for leaf in sorted(tree.dirty):
                    start = tree.start_of(leaf)
                    regions.append(text[start : start + int(tree.nodes[0, tree.size + leaf])])
                    owners.append((tree, leaf))
                texts.append(text)
                trees.append(tree)
            again = dict.fromkeys(map(id, trees), 0)
            for (tree, leaf), region, tokens in zip(owners, regions, encoder.count(regions)):
                tree.set_leaf(leaf, len(region), tokens)
                again[id(tree)] += len(region)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "text": pa.array(texts, pa.string()),
                    "n_tokens": pa.array([int(t.nodes[1, 1]) for t in trees], pa.int64()),
                    "tree": pa.array([t.dump() for t in trees], pa.binary()),
                    "reencoded_chars": pa.array([again[id(t)] for t in trees], pa.int64()),
                }
            )

    return apply


def recount_tokens(documents: DataFrame, counted: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """Apply edits to texts and their trees: ``(doc_id, text, n_tokens, tree, reencoded_chars)``.

    ``edits`` holds ``(doc_id, seq, at, removed, inserted)`` rows, applied per
    document in ascending ``seq``: from character ``at`` on, ``removed``
    characters give way to the text ``inserted``. Positions beyond the text mean
    its end; nulls mean 0 and nothing inserted. Documents without edits keep
    their counts. Ids must be unique here; rows without an id are left out.
    """
    steps = F.array_sort(F.collect_list(F.struct("seq", "at", "removed", "inserted"))).alias("edits")
    grouped = edits.select(
        "doc_id", "seq", F.col("at").cast("long"), F.col("removed").cast("long"), F.col("inserted").cast("string")
    ).groupBy("doc_id").agg(steps)
    joined = documents.select("doc_id", F.col("text").cast("string")).join(counted.select("doc_id", "tree"), "doc_id")
    return joined.join(grouped, "doc_id", "left").select("doc_id", "text", "tree", "edits").mapInArrow(_apply(tokenizer), RECOUNTED)
