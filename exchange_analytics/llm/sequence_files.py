"""Token ids as Arrow files of equal-length sequences.

Every file holds two fixed-size-list columns, ``tokens`` and ``mask``, in the
Arrow file format: any sequence of a memory-mapped file is read in place,
without copying. Documents lie end to end in ascending id order; only a file's
last sequence is padded, and its mask is false there. Beside each file lies a
small Arrow file with its documents' ids and token counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchange_analytics.llm.batches import text_slices
from exchange_analytics.llm.staging import materialize
from exchange_analytics.llm.tokens import BatchEncoder, default_tokenizer, with_end_token
from exchange_analytics.session import new_workspace

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256

_DOCUMENTS = pa.schema([("id", pa.int64()), ("n_tokens", pa.int64())])


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


class SequenceWriter:
    """Appends token ids to one file, one full record batch at a time."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.length, self.dtype = length, dtype
        self.schema = pa.schema(
            [("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))]
        )
        self._writer = pa.ipc.new_file(sink, self.schema)
        self._waiting: list[np.ndarray] = []
        self._count = 0

    def append(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._count += len(ids)
        batch = self.length * SEQUENCES_PER_BATCH
        if self._count >= batch:
            joined = np.concatenate(self._waiting)
            whole = len(joined) // batch * batch
            for start in range(0, whole, batch):
                self._write(joined[start : start + batch])
            self._waiting, self._count = [joined[whole:].copy()], len(joined) - whole

    def _write(self, ids: np.ndarray) -> None:
        rows = -(-len(ids) // self.length)
        padded = np.zeros(rows * self.length, self.dtype)
        padded[: len(ids)] = ids
        mask = np.arange(len(padded)) < len(ids)
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length) for values in (padded, mask)]
        self._writer.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self._count:
            self._write(np.concatenate(self._waiting))
        self._writer.close()


class SequenceReader:
    """Random access to one file by token position or by sequence."""

    def __init__(self, source):
        self._reader = pa.ipc.open_file(source)
        self.length = self._reader.schema.field("tokens").type.list_size
        self._at, self._values = -1, None

    def _batch(self, number: int) -> np.ndarray:
        if number != self._at:
            self._values = self._reader.get_batch(number).column("tokens").flatten().to_numpy()
            self._at = number
        return self._values

    def pieces(self, start: int, count: int) -> Iterator[np.ndarray]:
        """The ids from position ``start`` on, as views of the file's own memory."""
        size = self.length * SEQUENCES_PER_BATCH
        while count:
            piece = self._batch(start // size)[start % size :][:count]
            yield piece
            start, count = start + len(piece), count - len(piece)

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """One sequence's ids and mask."""
        batch = self._reader.get_batch(number // SEQUENCES_PER_BATCH)
        row = number % SEQUENCES_PER_BATCH
        mask = batch.column("mask")[row].values.to_numpy(zero_copy_only=False)
        return batch.column("tokens")[row].values.to_numpy(), mask


def write_sequences(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 0,
    length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode whole texts into files under ``path``; returns ``(part, n_tokens)`` per file.

    A null or empty text is the end token alone; rows without an id come
    first and rows that share one lie together. An empty table writes no file.
    A task that runs again replaces its files with equal ones.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        part = task.partitionId()
        files, folder = _filesystem(path)
        encoder = BatchEncoder.shared(tokenizer)
        names = [f"{folder}/part-{part:06d}.arrow", f"{folder}/part-{part:06d}.documents.arrow"]
        drafts = [f"{name}.{task.taskAttemptId()}.draft" for name in names]
        writer, total = None, 0
        for batch in text_slices(batches, "text", 8_000_000):
            if writer is None:
                files.create_dir(folder, recursive=True)
                sinks = [files.open_output_stream(draft) for draft in drafts]
                writer = SequenceWriter(sinks[0], encoder.dtype, length)
                listing = pa.ipc.new_file(sinks[1], _DOCUMENTS)
            ids, offsets = with_end_token(*encoder.encode(batch.column("text")), end_id)
            writer.append(ids)
            listing.write_batch(pa.record_batch([batch.column("id"), pa.array(np.diff(offsets))], schema=_DOCUMENTS))
            total += len(ids)
        if writer is not None:
            writer.close()
            listing.close()
            for sink, draft, name in zip(sinks, drafts, names):
                sink.close()
                files.move(draft, name)
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "n_tokens": pa.array([total], pa.int64())})

    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = docs.repartitionByRange("id").sortWithinPartitions("id")
    return materialize(ordered.mapInArrow(write, "part int, n_tokens long"), "sequence-parts")


def read_documents(spark: SparkSession, path: str, parts: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read back from the files.

    ``start`` counts the ids of all documents before it. The checksum covers
    the ids as little-endian unsigned 32-bit integers. Only one total per file
    passes through the driver, to place the files one after another.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _filesystem(path)
        for batch in batches:
            for part, first in zip(batch.column("part").to_pylist(), batch.column("start").to_pylist()):
                name = f"{folder}/part-{part:06d}"
                local = isinstance(files, fs.LocalFileSystem)
                source = pa.memory_map(f"{name}.arrow") if local else files.open_input_file(f"{name}.arrow")
                with source, files.open_input_file(f"{name}.documents.arrow") as listed:
                    reader, listing, at = SequenceReader(source), pa.ipc.open_file(listed), 0
                    for number in range(listing.num_record_batches):
                        documents = listing.get_batch(number)
                        counts = documents.column("n_tokens").to_numpy()
                        starts = at + np.cumsum(counts) - counts
                        sums = []
                        for start, count in zip(starts.tolist(), counts.tolist()):
                            crc = 0
                            for piece in reader.pieces(start, count):
                                crc = zlib.crc32(piece.astype("<u4"), crc)
                            sums.append(crc)
                        at += int(counts.sum())
                        yield pa.record_batch(
                            {
                                "doc_id": documents.column("id"),
                                "start": pa.array(first + starts, pa.int64()),
                                "n_tokens": documents.column("n_tokens"),
                                "ids_crc32": pa.array(sums, pa.int64()),
                            }
                        )

    totals = sorted((r.part, r.n_tokens) for r in parts.collect())
    starts = accumulate((n for _, n in totals), initial=0)
    placed = spark.createDataFrame([(part, start) for (part, _), start in zip(totals, starts)], "part int, start long")
    return placed.repartition(max(1, len(totals)), "part").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ``documents`` table as sequence files and list its documents from them."""
    path = new_workspace(spark, "token-sequences")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    parts = write_sequences(documents, path, tokenizer or default_tokenizer())
    return read_documents(spark, path, parts)
