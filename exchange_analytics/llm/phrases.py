"""Phrases whose words stand together more often than chance, by dynamic itemset counting.

The corpus is cut into shards, which are scanned in turn, round and round. Words
are counted from the first scan on. A longer phrase becomes active as soon as
both phrases that remain without its last and its first word have reached the
least count, and is then counted in every shard once, whichever comes first. So
lengths are counted side by side, and rare phrases never.

Which phrases are active is told by tables of fixed size, one per length, sent to
every task: for the hash of a frequent phrase, the scan from which it counts. Two
phrases may share a cell; then more is counted than need be, and never less.

Counts leave a task as arrays, dealt to buckets by the phrases' hashes. Buckets
grow in number with the corpus, not in size.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from exchange_analytics.llm.batches import ended_text_bytes, text_slices
from exchange_analytics.llm.staging import materialize
from exchange_analytics.llm.word_hashes import hash_spans, mix
from exchange_analytics.plans.storage import remove_own_folder
from exchange_analytics.session import new_workspace

SHARDS = 2
CELLS = 1 << 23
NEVER = 255
# Bytes of text whose phrases are counted before they leave the task, and whose phrases make up a bucket.
SLICE_BYTES = 16_000_000
BUCKET_BYTES = 8_000_000

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_BETWEEN = _ENDS.copy()
_BETWEEN[[9, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)

# Phrases of one language, length and bucket: the low half of their hashes, their frequencies, and
# themselves, each before a line feed.
COUNTED = "lang string, words int, bucket int, tags binary, counts binary, total long, phrases binary"


def _cells(tags: np.ndarray, cells: int) -> np.ndarray:
    return tags.astype(np.uint32) & np.uint32(cells - 1)


def _phrases(lang: str, texts: pa.Array, active_from: np.ndarray, scan: int, shards: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Phrases of texts in one language that count in this scan and did not in the shard's last one."""
    raw, _ = ended_text_bytes(texts)
    edges = np.flatnonzero(np.diff(~_BETWEEN[raw], prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    piece = np.cumsum(_ENDS[raw], dtype=np.int32)[start]
    seed = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()))
    words = mix(hash_spans(raw, start, end) ^ seed)
    # All words in small letters, each with one space behind it.
    spelled = _LOWER[raw]
    spelled[end] = 32
    inside = ~_BETWEEN[raw]
    inside[end] = True
    spelled = spelled[inside]
    at = np.concatenate([[0], np.cumsum(end - start + 1)])

    keys, since = words, np.zeros(len(words), np.uint8)
    for size in range(1, min(len(active_from) + 1, len(words)) + 1):
        if size > 1:
            # A phrase counts from when both of its shorter ones do.
            shorter = np.maximum(since, active_from[size - 2][_cells(keys, active_from.shape[1])])
            since = np.maximum(shorter[:-1], shorter[1:])
            keys = mix(keys[:-1] * _STEP + words[size - 1 :])
            since[piece[: len(since)] != piece[size - 1 :]] = NEVER
        counting = np.flatnonzero((since <= scan) & (since.astype(np.int16) > scan - shards))
        found, first, n = np.unique(keys[counting], return_index=True, return_counts=True)
        first = counting[first]
        lengths = at[first + size] - at[first]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        text = spelled[np.repeat(at[first] - ends[:-1], lengths) + np.arange(ends[-1])]
        text[ends[1:] - 1] = 10
        # Hashes ascend, so a bucket is a run of them.
        bounds = np.searchsorted(found, np.array([(b << 64) // buckets for b in range(buckets)], np.uint64))
        runs = [(b, low, high) for b, (low, high) in enumerate(zip(bounds.tolist(), [*bounds[1:].tolist(), len(found)])) if low < high]
        tags, n = found.astype("<u4"), n.astype("<u4")
        rows = [
            (lang, size, b, tags[i:j].tobytes(), n[i:j].tobytes(), int(n[i:j].sum(dtype=np.int64)), text[ends[i] : ends[j]].tobytes())
            for b, i, j in runs
        ]
        if rows:
            types = [pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.binary()]
            names = [field.split()[0] for field in COUNTED.split(", ")]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4")


def _frequent_cells(least: int, cells: int):
    """Cells of the phrases of one length and bucket that have reached the least count."""

    def find(group: pa.Table) -> pa.Table:
        tags, counts = _numbers(group["tags"]), _numbers(group["counts"])
        order = np.argsort(tags)
        tags = tags[order]
        first = np.flatnonzero(np.diff(tags.astype(np.int64), prepend=-1))
        often = np.add.reduceat(counts[order].astype(np.int64), first) >= least
        found = np.unique(_cells(tags[first[often]], cells)).astype(np.int64)
        return pa.table({"words": pa.array(np.full(len(found), group["words"][0].as_py(), np.int32)), "cell": found})

    return find


def _packed(active_from: np.ndarray) -> bytes:
    """The tables as they are sent to tasks: most cells are alike, so they take little room."""
    return zlib.compress(active_from.tobytes(), 1)


def _unpacked(packed: bytes, lengths: int) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(lengths, -1)


def _without_rare(packed: bytes, longest: int):
    """Arrays of counted phrases, less those whose cells tell that they are rare."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = _unpacked(packed, longest)
        for batch in batches:
            phrases, counts = [], []
            for words, tags, n, spelled in zip(*(batch.column(c).to_pylist() for c in ("words", "tags", "counts", "phrases"))):
                often = frequent[words - 1][_cells(np.frombuffer(tags, "<u4"), frequent.shape[1])] != NEVER
                spelled = np.frombuffer(spelled, np.uint8)
                ends = np.flatnonzero(spelled == 10) + 1
                phrases.append(spelled[np.repeat(often, np.diff(ends, prepend=0))].tobytes())
                counts.append(np.frombuffer(n, "<u4")[often].tobytes())
            columns = [batch.column(c) for c in ("lang", "words", "bucket")]
            columns += [pa.array(counts, pa.binary()), pa.array(phrases, pa.binary())]
            yield pa.record_batch(columns, names=["lang", "words", "bucket", "counts", "phrases"])

    return keep


def _totals(least: int):
    """Frequent phrases of one bucket with their exact totals."""

    def add(group: pa.Table) -> pa.Table:
        counts = _numbers(group["counts"]).astype(np.int64)
        spelled = pa.array([b"".join(group["phrases"].to_pylist())[:-1]], pa.large_binary()).cast(pa.large_string())
        phrases = pc.split_pattern(spelled, "\n").flatten()[: len(counts)]
        sizes = pc.binary_length(group["counts"]).to_numpy() // 4
        rows = np.repeat(np.arange(len(sizes)), sizes)
        found = pa.table({"lang": group["lang"].take(rows), "phrase": phrases, "words": group["words"].take(rows), "n": counts})
        found = found.group_by(["lang", "phrase", "words"]).aggregate([("n", "sum")])
        found = found.filter(pc.greater_equal(found["n_sum"], least)).rename_columns(["lang", "phrase", "words", "n"])
        return found.cast(pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())]))

    return add


def _activate(active_from: np.ndarray, frequent: DataFrame, scan: int) -> bool:
    """Mark the cells of frequent phrases that have none yet; true if there are any.

    What comes to the driver is at most a bit per cell.
    """
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("cell").bitwiseAND(F.lit(63)).cast("int"))
    rows = frequent.groupBy("words", F.shiftright("cell", 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    bits = rows.column("bits").to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
    row, bit = np.nonzero(np.unpackbits(bits, axis=1, bitorder="little"))
    place = rows.column("words").to_numpy()[row] - 1, rows.column("at").to_numpy()[row] * 64 + bit
    new = active_from[place] == NEVER
    active_from[place[0][new], place[1][new]] = scan
    return bool(new.any())


def phrase_counts(
    documents: DataFrame,
    longest: int = 3,
    least: int = 10,
    shards: int = SHARDS,
    text_col: str = "text",
    lang_col: str = "lang",
    cells: int = CELLS,
) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases ``(lang, phrase, words, n)`` and the number of words per language ``(lang, n)``.

    Phrases have up to ``longest`` words, lie between punctuation marks and line
    ends, and occur at least ``least`` times in the language's texts. A null
    language is ``und``; null and empty texts have no words.
    """
    spark = documents.sparkSession
    lang, text = F.coalesce(F.col(lang_col).cast("string"), F.lit("und")), F.col(text_col).cast("string")
    folder = new_workspace(spark, "phrase-shards")
    docs = documents.select(lang.alias("lang"), text.alias("text")).where("text <> ''")
    sharded = docs.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int"))
    sharded.write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    sharded = spark.read.schema("lang string, text string, shard int").parquet(folder)
    buckets = (sharded.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1

    active_from = np.full((longest, cells), NEVER, np.uint8)
    tables = [spark.createDataFrame([], COUNTED)]

    def activate(lengths: Column) -> bool:
        """Let phrases count that rest on phrases of these lengths; true if there are new ones."""
        arrays = reduce(DataFrame.unionByName, tables).where(lengths).select("words", "bucket", "tags", "counts")
        frequent = arrays.groupBy("words", "bucket").applyInArrow(_frequent_cells(least, cells), "words int, cell long")
        return _activate(active_from, frequent, len(tables) - 1)

    scan, last_change = 0, 0
    # Every phrase has counted in all shards once none became active for a full round.
    while scan < last_change + shards:

        def count(batches: Iterator[pa.RecordBatch], scan: int = scan, packed: bytes = _packed(active_from)) -> Iterator[pa.RecordBatch]:
            known = _unpacked(packed, longest)[:-1]
            for batch in text_slices(batches, "text", SLICE_BYTES):
                for lang in batch.column("lang").unique():
                    texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                    yield from _phrases(lang.as_py(), texts, known, scan, shards, buckets)

        shard = sharded.where(F.col("shard") == scan % shards).select("lang", "text")
        tables.append(materialize(shard.mapInArrow(count, COUNTED), "phrase-counts"))
        scan += 1
        # Phrases of a length that all shards have counted cannot become frequent any more.
        open_lengths = (F.col("words") < longest) & (F.col("words") * shards >= scan)
        if not tables[-1].where(open_lengths).isEmpty() and activate(open_lengths):
            last_change = scan
    activate(F.col("words") == longest)
    remove_own_folder(spark, folder)

    counted = reduce(DataFrame.unionByName, tables)
    arrays = counted.select("lang", "words", "bucket", "tags", "counts", "phrases").mapInArrow(
        _without_rare(_packed(active_from), longest), "lang string, words int, bucket int, counts binary, phrases binary"
    )
    totals = arrays.groupBy("words", "bucket").applyInArrow(_totals(least), "lang string, phrase string, words int, n long")
    return materialize(totals, "frequent-phrases"), counted.where("words = 1").groupBy("lang").agg(F.sum("total").alias("n"))


def _part(first: Column | int, size: Column | int) -> Column:
    """``size`` words of the phrase, from word ``first`` on, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(
    documents: DataFrame,
    longest: int = 3,
    least: int = 10,
    most_inside_percent: int = 50,
    shards: int = SHARDS,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` for phrases of two words or more.

    A phrase that occurs ``a`` times is cut in two where its parts, which occur
    ``l`` and ``r`` times, explain it best: where ``floor(1000000 a a / (l r))``,
    its ``score``, is lowest. The first such cut counts. A phrase goes if a
    longer one around it occurs at least ``most_inside_percent`` hundredths as
    often. ``n`` is the number of the language's words.
    """
    counts, words = phrase_counts(documents, longest, least, shards, text_col, lang_col)
    candidates = counts.where("words > 1").withColumnRenamed("n", "a")
    known = counts.select("lang", "phrase", "n")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = candidates.withColumn("k", cut).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Exact beyond 64 bits; a part occurs at least as often as the phrase, so the quotient is small.
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r"))
    cuts = cuts.withColumn("top", (a * a).cast("decimal(30,0)") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("bottom", l * r)
    cuts = cuts.withColumn("score", F.expr("top div bottom"))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min_by(F.struct("score", "l", "r"), F.struct("score", "k")).alias("cut"))

    # The most frequent longer phrase around each phrase.
    sizes = F.explode(F.sequence(F.lit(2), F.col("words") - 1))
    around = candidates.where("words > 2").withColumn("size", sizes)
    around = around.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    around = around.select("lang", _part(F.col("first"), F.col("size")).alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    alone = lowest.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("around") < most_inside_percent * F.col("a"), F.lit(True))
    )
    return alone.join(words, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(spark: SparkSession, tables_dir: str, most: int = 2000) -> DataFrame:
    """The best-scored collocations of each language in ``documents``."""
    found = collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # The best of each part of a language first, so that no task sorts all its phrases.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= most)
    whole = Window.partitionBy("lang").orderBy(*order)
    ranked = best.withColumn("rank", F.row_number().over(whole).cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
