"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad. A line is described by its own make-up
and that of the lines before and after it; links between neighbouring labels
carry evidence along the text. Forward-backward marginals, weighted by line
length, make the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchange_analytics.llm.batches import text_slices
from exchange_analytics.llm.word_hashes import hash_spans, word_spans

TRAINING_DOCUMENTS = 4000
GOOD_SCORE = 0.7

_CLASSES = {
    "upper": [*range(65, 91)],
    "lower": [*range(97, 123), *range(128, 256)],
    "digit": [*range(48, 58)],
    "space": [*range(9, 14), 32],
    "stop": [*map(ord, ".,;:?'\"()-")],
    "shout": [ord("!")],
    "symbol": [*map(ord, "#$%&*+/<=>@[\\]^_`{|}~")],
}
_CLASS_OF = np.zeros(256, np.uint8)
for _number, _bytes in enumerate(_CLASSES.values(), start=1):
    _CLASS_OF[_bytes] = _number
#: Shares above these levels are features of their own.
_LEVELS = (0.01, 0.05, 0.15, 0.4)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line, and the n + 1 offsets of lines by text.

    Every text has a line, if only an empty one.
    """
    raw, offsets, word_start, word_end, _ = word_spans(texts)
    breaks = np.flatnonzero(raw == 10)
    owner = np.searchsorted(offsets, breaks, side="right") - 1
    lines = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)) + 1)]).astype(np.int64)
    # A text's first line starts with the text; every other one after a break.
    starts = np.empty(lines[-1], np.int64)
    rest = np.ones(lines[-1], bool)
    rest[lines[:-1]] = False
    starts[lines[:-1]], starts[rest] = offsets[:-1], breaks + 1
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:] - rest[1:]
    ends[-1:] = len(raw)
    length = ends - starts
    kinds = _CLASS_OF[raw]
    shares = []
    for number in range(1, len(_CLASSES) + 1):
        counts = np.concatenate([[0], np.cumsum(kinds == number, dtype=np.int32)])
        shares.append((counts[ends] - counts[starts]) / np.maximum(length, 1))
    upper, lower, digit, space, stop, shout, symbol = shares
    word = (1 - space) / np.maximum(space, 0.02)
    # Words that repeat the one before them.
    words = hash_spans(raw, word_start, word_end)
    same = np.concatenate([[0], np.cumsum(words[1:] == words[:-1])]) if len(words) else np.zeros(1, np.int64)
    first, last = np.searchsorted(word_start, starts), np.searchsorted(word_start, ends)
    repeats = same[np.maximum(last - 1, 0)] - same[np.minimum(first, len(same) - 1)]
    repeated = np.where(last - first > 1, repeats / np.maximum(last - first - 1, 1), 0)
    own = [np.log1p(length) / 8, np.minimum(word, 20) / 10, upper, lower, digit, stop, shout, symbol, repeated, (length == 0)]
    own += [share > level for share in (upper, digit, stop, shout, symbol, repeated) for level in _LEVELS]
    own += [word < 3, word > 9, word > 14]
    features = np.stack(own, axis=1).astype(np.float32)
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[lines[:-1]], after[lines[1:] - 1] = 0, 0
    edge = np.zeros((len(features), 3), np.float32)
    edge[:, 0], edge[lines[:-1], 1], edge[lines[1:] - 1, 2] = 1, 1, 1
    return np.concatenate([features, before, after, edge], axis=1), length, lines


@dataclass
class LineField:
    """Weights of a line being good, and of the label pairs of neighbouring lines."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, features: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected number of every label pair."""
        counts = np.diff(lines)
        order = np.argsort(-counts, kind="stable")
        first = lines[:-1][order]
        alive = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
        good = np.zeros((len(features), 2))
        good[:, 1] = features @ self.weights
        # Log sums of all labellings up to, and from, each line.
        forward, backward = good.copy(), np.zeros_like(good)
        for step, n in enumerate(alive[1:].tolist(), start=1):
            at = first[:n] + step
            forward[at] += np.logaddexp(forward[at - 1, :1] + self.pairs[0], forward[at - 1, 1:] + self.pairs[1])
        expected = np.zeros((2, 2))
        whole = np.logaddexp(*forward[lines[1:] - 1].T)[order]
        for step in range(len(alive) - 1, 0, -1):
            n = alive[step]
            at = first[:n] + step
            ahead = good[at] + backward[at]
            both = forward[at - 1][:, :, None] + self.pairs + ahead[:, None, :]
            expected += np.exp(both - whole[:n, None, None]).sum(axis=0)
            backward[at - 1] = np.logaddexp(self.pairs[:, 0] + ahead[:, :1], self.pairs[:, 1] + ahead[:, 1:])
        total = forward + backward
        return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -500, 500))), expected

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Length-weighted mean of each text's marginals."""
        features, length, lines = line_features(texts)
        probability, _ = self.marginals(features, lines)
        weight = length + 1.0
        return np.clip(np.add.reduceat(probability * weight, lines[:-1]) / np.add.reduceat(weight, lines[:-1]), 0, 1)


def train(texts: pa.Array, labels: np.ndarray, steps: int = 120, rate: float = 0.1, decay: float = 1e-3) -> LineField:
    """Fit the field to texts whose lines all take their document's label."""
    # In slices, as the features of a line take far less room than the work on its bytes.
    parts = [line_features(part.column(0)) for part in text_slices([pa.record_batch([texts], ["text"])], "text", 1_000_000)]
    parts = parts or [line_features(texts)]
    features = np.concatenate([own for own, _, _ in parts])
    lines = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(own) for _, _, own in parts]))]).astype(np.int64)
    truth = np.repeat(labels.astype(float), np.diff(lines))
    model = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    pairs_seen = np.diff(lines) - 1.0
    observed = np.diag([pairs_seen[labels == 0].sum(), pairs_seen[labels == 1].sum()])
    n = max(len(features), 1)
    parameters = [model.weights, model.pairs]
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        probability, expected = model.marginals(features, lines)
        gradients = [(truth - probability) @ features / n - decay * model.weights, (observed - expected) / n - decay * model.pairs]
        for parameter, gradient, mean, square in zip(parameters, gradients, means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            parameter += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def held_out(id_column: str = "doc_id"):
    """Whether a document is kept from training: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineField:
    """Train on at most ``most`` labelled documents outside the held-out quarter.

    The training documents are those whose hashed ids come first, so every run
    picks the same ones. Without labels, every text is as likely good as bad.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    chosen = usable.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    ids = {row.doc_id: row.quality for row in chosen.collect()}
    # Not more ids than the bound above; the filter reaches the scan of the texts.
    rows = documents.where(F.col("doc_id").isin(list(ids))).select("doc_id", "text").toArrow().sort_by("doc_id")
    quality = np.array([ids[i] for i in rows.column("doc_id").to_pylist()], int)
    return train(rows.column("text").combine_chunks(), quality)


def score_documents(documents: DataFrame, model: LineField, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """Add ``score_col``, from 0 to 1, to every row, in place of any column of that name. A null text counts as empty."""
    plain = [c for c in documents.columns if c != score_col]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            columns = [*(batch.column(c) for c in plain), pa.array(model.scores(batch.column(text_col)), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*plain, score_col])

    schema = documents.select(*plain, F.lit(0.0).alias(score_col)).schema
    return documents.select(*plain).mapInArrow(score, schema)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every ``documents`` text, learnt from ``labels``."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_documents(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )
