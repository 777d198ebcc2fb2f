"""Packing documents into fixed windows beside their lexical neighbours.

Terms are weighed by BM25 with the statistics of the whole corpus. Documents are
ordered by their most telling terms, so that related ones lie together however
large the corpus is, and this order is cut into shards of bounded size. Each
shard has an inverted index. A window starts with a seed document, which retrieves
unused neighbours by all of its terms until the window is full. The last neighbour is cut where
the window ends and seeds the next window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchange_analytics.llm.batches import text_slices
from exchange_analytics.llm.staging import materialize
from exchange_analytics.llm.tokens import BatchEncoder, default_tokenizer, with_end_token

WINDOW = 2048
SHARD_TOKENS = 1_500_000
MOST_PARTITIONS = 10_000
KEY_TERMS = 4
K1, B = 1.2, 0.75


def term_counts(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(item, term, frequency)`` of every distinct term of every item, by item and term."""
    at = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    at += np.arange(len(at))
    keys = (np.repeat(np.arange(len(starts)), lengths) << 32) + ids[at]
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] >> 32, keys[first] & 0xFFFFFFFF, np.diff(first, append=len(keys))


@dataclass
class Corpus:
    """How many documents there are, how long they are on average, and how many hold each term."""

    documents: int
    mean_length: float
    holders: np.ndarray

    def weights(self, item: np.ndarray, term: np.ndarray, frequency: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """BM25 weight of each term in its item."""
        holders = self.holders[term]
        idf = np.log1p((self.documents - holders + 0.5) / (holders + 0.5))
        long = 1 - B + B * lengths[item] / max(self.mean_length, 1)
        return idf * frequency * (K1 + 1) / (frequency + K1 * long)


class Neighbours:
    """Inverted index of the remainders of one shard's documents, scored by BM25.

    A rare term's postings are a list of items and weights. A term that at least
    an eighth of the items hold has a weight for every item, so that the common
    terms of a seed are added up in one pass; these rows take at most eight times
    the room of the lists.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, corpus: Corpus):
        item, term, frequency = term_counts(ids, starts, lengths)
        weight = corpus.weights(item, term, frequency, lengths).astype(np.float32)
        self._items = len(starts)
        self._terms, self._of_item = term, np.searchsorted(item, np.arange(self._items + 1))
        order = np.argsort(term, kind="stable")
        self._holder, self._weight = item[order], weight[order]
        self._of_term = np.searchsorted(term[order], np.arange(len(corpus.holders) + 1))
        held = np.diff(self._of_term)
        common = np.flatnonzero(held * 8 >= max(self._items, 1))
        self._row = np.full(len(held), -1)
        self._row[common] = np.arange(len(common))
        self._rows = np.zeros((len(common), self._items), np.float32)
        at = self._row[term]
        self._rows[at[at >= 0], item[at >= 0]] = weight[at >= 0]

    def scores(self, item: int) -> np.ndarray:
        """The weight that each item's share of this item's terms has."""
        own = self._terms[self._of_item[item] : self._of_item[item + 1]]
        row = self._row[own]
        starts = self._of_term[own[row < 0]]
        sizes = self._of_term[own[row < 0] + 1] - starts
        listed = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        rare = np.bincount(self._holder[listed], self._weight[listed], self._items)
        return self._rows[row[row >= 0]].sum(axis=0) + rare

    def ranked(self, item: int, unused: np.ndarray, at_once: int = 64) -> Iterator[int]:
        """Unused items that share any of the item's terms, best first; they are sorted as far as they are asked for."""
        scores = self.scores(item)
        found = np.flatnonzero(unused & (scores > 0))
        while len(found):
            near = scores[found]
            least = np.partition(near, -at_once)[-at_once] if len(found) > at_once else 0
            best = found[near >= least]
            yield from best[np.argsort(-scores[best], kind="stable")].tolist()
            found = found[near < least]


def pack_shard(
    ids: np.ndarray, offsets: np.ndarray, corpus: Corpus, window: int = WINDOW
) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every id once."""
    counts = np.diff(offsets)
    pieces, sequence = [], 0
    for document, count in enumerate(counts.tolist()):
        for start in range(0, count - window + 1, window):
            pieces.append((document, start, window, sequence, 0))
            sequence += 1
    left = counts % window
    items = np.flatnonzero(left)
    rest = left[items].tolist()
    index = Neighbours(ids, offsets[1:][items] - left[items], left[items], corpus)
    unused = np.ones(len(items), bool)
    filled, seed, next_seed = 0, None, 0

    def place(item: int) -> bool:
        """Put what is left of an item, cut at the window's end; true if it opened a new window."""
        nonlocal filled, sequence
        document, opened = int(items[item]), False
        unused[item] = False
        while rest[item]:
            length = min(rest[item], window - filled)
            pieces.append((document, int(counts[document]) - rest[item], length, sequence, filled))
            rest[item] -= length
            filled += length
            if filled == window:
                filled, sequence, opened = 0, sequence + 1, True
        return opened

    while True:
        if seed is None:
            while next_seed < len(items) and not unused[next_seed]:
                next_seed += 1
            if next_seed == len(items):
                break
            seed = next_seed
            place(seed)
        ranked, seed = index.ranked(seed, unused), None
        for item in ranked:
            if place(item):
                seed = item if filled else None
                break
    return pieces


PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, token_ids binary"
)


def _read_ids(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all rows end to end, and the n + 1 offsets between them."""
    raw = b"".join(rows.column("ids").to_pylist())
    offsets = np.concatenate([[0], np.cumsum(rows.column("n_tokens").to_numpy())])
    return np.frombuffer(raw, f"<u{len(raw) // int(offsets[-1])}"), offsets


# What is counted of each document once: the distinct terms of what full windows leave of it.
TOKENS = "id long, ids binary, n_tokens long, terms binary, frequencies binary"


def _read_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(item, term, frequency)`` of the terms counted for each row."""
    frequency = np.frombuffer(b"".join(batch.column("frequencies").to_pylist()), "<u2")
    raw = b"".join(batch.column("terms").to_pylist())
    term = np.frombuffer(raw, f"<u{len(raw) // len(frequency)}") if len(frequency) else np.zeros(0, np.uint16)
    sizes = pc.binary_length(batch.column("frequencies")).to_numpy() // 2
    return np.repeat(np.arange(batch.num_rows), sizes), term.astype(np.int64), frequency.astype(np.int64)


def _corpus(tokens: DataFrame) -> Corpus:
    """Statistics over the remainders of all documents; as large as the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        BatchEncoder.release()
        holders = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_read_terms(batch)[1], minlength=len(holders))
            found[: len(holders)] += holders
            holders = found
        term = np.flatnonzero(holders)
        yield pa.record_batch({"term": pa.array(term, pa.int64()), "n": pa.array(holders[term], pa.int64())})

    left = F.col("n_tokens") % WINDOW
    n, length = tokens.where(left > 0).agg(F.count("*"), F.avg(left)).first()
    counted = tokens.select("terms", "frequencies").mapInArrow(count, "term long, n long")
    rows = counted.groupBy("term").agg(F.sum("n")).collect()
    holders = np.zeros(max((term for term, _ in rows), default=0) + 1, np.int64)
    for term, held in rows:
        holders[term] = held
    return Corpus(n, length or 0.0, holders)


def _heaviest_first(item: np.ndarray, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Items and their terms by item, descending weight and term, sorted as one number each."""
    light = (1 << 24) - 1 - np.minimum(weight * (1 << 17), (1 << 24) - 1).astype(np.int64)
    packed = (item << 44) | (light << 20) | term
    packed.sort()
    return packed >> 44, packed & ((1 << 20) - 1)


def _by_telling_terms(tokens: DataFrame, corpus: Corpus, shards: int) -> tuple[DataFrame, list[str]]:
    """Add the columns to order documents by, so that related ones come together.

    ``terms`` are a document's heaviest terms that others hold too. Few documents
    may share the first of them; such a group stands as a whole beside the
    documents of the common term that most of it holds.
    """
    common = corpus.documents / shards
    counted = ["terms", "frequencies"]

    def heaviest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        BatchEncoder.release()
        for batch in batches:
            item, term, frequency = _read_terms(batch)
            weight = corpus.weights(item, term, frequency, batch.column("n_tokens").to_numpy() % WINDOW)
            shared = corpus.holders[term] > 1
            item, term = _heaviest_first(item[shared], term[shared], weight[shared])
            bounds = np.searchsorted(item, np.arange(batch.num_rows + 1))
            terms = [term[a : min(a + KEY_TERMS, b)] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            often = np.flatnonzero(corpus.holders[term] >= common)
            holder, first = np.unique(item[often], return_index=True)
            beside = np.full(batch.num_rows, -1)
            beside[holder] = term[often[first]]
            kept = [name for name in batch.schema.names if name not in counted]
            columns = [*map(batch.column, kept), pa.array(terms, pa.list_(pa.int64())), pa.array(beside, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "terms", "beside"])

    def keyed(columns: list[str]) -> DataFrame:
        schema = tokens.select(*columns, F.array(F.lit(0).cast("long")).alias("terms"), F.lit(0).cast("long").alias("beside")).schema
        found = tokens.select(*columns, *counted).mapInArrow(heaviest, schema)
        return found.withColumn("first", F.coalesce(F.get("terms", F.lit(0)), F.lit(-1)))

    groups = keyed(["n_tokens"]).groupBy("first").agg(F.mode("beside", True).alias("place"))
    placed = keyed(["id", "ids", "n_tokens"]).join(F.broadcast(groups), "first")
    return placed, ["place", "first", "terms"]


def _shards(batches: Iterator[pa.RecordBatch], most_tokens: int) -> Iterator[pa.Table]:
    """Consecutive rows with about ``most_tokens`` tokens; a longer document is a shard of its own."""
    held, tokens = [], 0
    for batch in batches:
        start = 0
        for row, n in enumerate(batch.column("n_tokens").to_pylist()):
            if tokens and tokens + n > most_tokens:
                yield pa.Table.from_batches([*held, batch.slice(start, row - start)])
                held, tokens, start = [], 0, row
            tokens += n
        held.append(batch.slice(start))
    if tokens:
        yield pa.Table.from_batches(held)


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Pieces of documents, placed in sequences of at most ``WINDOW`` tokens.

    A null or empty text is its end token alone. Rows without an id, or that
    share one, are packed like any others. ``token_ids`` holds the piece's ids
    as little-endian unsigned 32-bit integers, unless ``with_ids`` is false. Only the last sequence of each
    shard can be short. An empty table gives no pieces.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder.shared(tokenizer)
        for batch in text_slices(batches, "text"):
            ids, offsets = with_end_token(*encoder.encode(batch.column("text")), end_id)
            raw = [ids[a:b].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            left = np.diff(offsets) % WINDOW
            item, term, frequency = term_counts(ids, offsets[1:] - left, left)
            bounds = np.searchsorted(item, np.arange(len(left) + 1)).tolist()
            columns = [batch.column("id"), pa.array(raw, pa.binary()), pa.array(np.diff(offsets), pa.int64())]
            for values in (term.astype(ids.dtype), frequency.astype("<u2")):
                columns.append(pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in TOKENS.split(", ")])

    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    tokens = materialize(docs.mapInArrow(encode, TOKENS), "packing-tokens")
    corpus = _corpus(tokens)
    pieces = PIECES if with_ids else PIECES.removesuffix(", token_ids binary")
    shards = -(-(tokens.agg(F.sum("n_tokens")).first()[0] or 0) // shard_tokens) or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        BatchEncoder.release()
        next_sequence = TaskContext.get().partitionId() << 32
        # Ranges differ in size; one of up to twice the mean stays whole.
        for rows in _shards(batches, 2 * shard_tokens):
            ids, offsets = _read_ids(rows)
            document, start, length, sequence, offset = np.array(pack_shard(ids, offsets, corpus), np.int64).T
            begin = (offsets[document] + start).tolist()
            raw = [ids[a : a + n].astype("<u4").tobytes() for a, n in zip(begin, length.tolist())]
            columns = [
                rows.column("id").combine_chunks().take(pa.array(document)),
                start,
                length,
                pa.array([zlib.crc32(r) for r in raw], pa.int64()),
                np.diff(offsets)[document],
                next_sequence + sequence,
                offset,
            ]
            if with_ids:
                columns.append(pa.array(raw, pa.binary()))
            names = [field.split()[0] for field in pieces.split(", ")]
            yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names=names)
            next_sequence += int(sequence.max()) + 1

    placed, order = _by_telling_terms(tokens, corpus, shards)
    # Equal keys are told apart by the ids, so that no group is too large for a range.
    order = [*order, F.xxhash64("id", "ids"), "id"]
    dealt = placed.repartitionByRange(min(shards, MOST_PARTITIONS), *order).sortWithinPartitions(*order)
    return dealt.select("id", "ids", "n_tokens").mapInArrow(pack, pieces)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The ``documents`` table packed into windows, one row per piece."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(documents, tokenizer or default_tokenizer(), with_ids=False)
