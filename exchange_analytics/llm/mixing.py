"""Mixing sources to target weights along a low-discrepancy schedule.

The mix is a row of slots of equally many words. Golden-ratio points, spread
evenly over [0, 1), pass through the sources' cumulative shares, so every
stretch of the mix holds each source in close to its share. Sources that the
points give fewer slots than their target fills get the missing ones, spread
over the mix. A source's slots take the blocks of its own documents in turn, shuffled and read round as often
as its target asks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchange_analytics.llm.staging import free_name, materialize

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 512

GOLDEN = 0.6180339887498949
# Fractional part of 2^20 times the golden ratio: keeps precision for long schedules.
GOLDEN_STRIDE = 648055.5904898336 % 1
CELLS = 1024
ROWS_PER_BUCKET = 256
SLOTS_PER_STRETCH = 4096

WORD = r"[^\x20\x09-\x0D]+"


def _fraction(value: Column) -> Column:
    return value - F.floor(value)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``number`` and ``target`` to ``(source, source_size, rows)``.

    Sources in code-point order, null last, weigh 3, 1, 2 and so on. Together
    they get 150 % of all words by weight; none gets more than twice its size,
    and what that leaves is shared again among the others.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    fullest_first = Window.orderBy("limit_ratio", "number")
    weighted = (
        sizes.withColumn("number", F.row_number().over(in_order))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("number") - 1) % len(WEIGHTS) + 1))
        .withColumn("most", F.col("source_size") * MOST_REPEATS)
        .withColumn("limit_ratio", F.col("most") / F.col("weight"))
    )
    # The level is what a weight of one gets when the sources before this one are full.
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    after = fullest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * TOTAL_SHARE
    levels = weighted.withColumn(
        "level", (total - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)
    )
    # Once a source is not full at its level, later ones only give lower levels.
    level = F.max(F.when(F.col("level") <= F.col("limit_ratio"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * level)).select(
        "number", "source", "source_size", "rows", "target"
    )


def _slots(spark: SparkSession, targets: DataFrame) -> DataFrame:
    """``(slot, number, block)``: which source each slot takes its next block from."""
    share = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("target").over(Window.partitionBy())
    bounds = (
        targets.where("target > 0")
        .withColumn("high", F.sum("target").over(share) / total)
        .withColumn("low", F.col("high") - F.col("target") / total)
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
        .select("number", "low", F.when(F.col("high") < 1 - 1e-12, F.col("high")).otherwise(2.0).alias("high"), "cell")
    )
    words = targets.agg(F.sum("target")).first()[0] or 0
    point = _fraction(
        _fraction(F.floor(F.col("id") / (1 << 20)) * GOLDEN_STRIDE) + _fraction((F.col("id") % (1 << 20)) * GOLDEN + 0.5)
    )
    scheduled = -int(-words // BLOCK_WORDS)
    points = spark.range(scheduled).withColumn("point", point)
    drawn = points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(bounds, "cell")
    drawn = drawn.where("point >= low and point < high").select(
        F.col("id").alias("slot"), "number", F.floor(F.col("id") / SLOTS_PER_STRETCH).alias("stretch")
    )
    drawn = materialize(drawn, "mix-slots")
    earlier = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = drawn.groupBy("number", "stretch").agg(F.count("*").alias("n"))
    counts = counts.select("number", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("number", "stretch").orderBy("slot"))
    ranked = drawn.withColumn("rank", rank).join(counts, ["number", "stretch"])
    ranked = ranked.select("slot", "number", (F.col("before") + F.col("rank") - 1).alias("block"), "stretch")
    return _with_missing_slots(ranked, drawn.groupBy("number").agg(F.count("*").alias("n")), targets, scheduled)


def _with_missing_slots(slots: DataFrame, counts: DataFrame, targets: DataFrame, scheduled: int) -> DataFrame:
    """Add slots, at the ends of stretches, until every source has one for each block of its target."""
    stretches = -(-scheduled // SLOTS_PER_STRETCH) or 1
    had, needed = F.coalesce("n", F.lit(0)), F.ceil(F.ceil("target") / BLOCK_WORDS)
    missing = targets.where("target > 0").join(counts, "number", "left").where(had < needed)
    missing = missing.select("number", F.explode(F.sequence(had, needed - 1)).alias("block"))
    missing = materialize(missing.withColumn("stretch", F.pmod(F.xxhash64("number", "block"), F.lit(stretches))), "mix-missing-slots")
    # Later stretches move up by what is added before them.
    added = slots.sparkSession.range(stretches).withColumnRenamed("id", "stretch")
    added = added.join(missing.groupBy("stretch").agg(F.count("*").alias("n")), "stretch", "left")
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    moved = added.select("stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("moved"))
    end = F.least((F.col("stretch") + 1) * SLOTS_PER_STRETCH, F.lit(scheduled))
    rank = F.row_number().over(Window.partitionBy("stretch").orderBy("number", "block"))
    every = slots.unionByName(missing.withColumn("slot", end + rank - 1)).join(F.broadcast(moved), "stretch")
    return every.select((F.col("slot") + F.col("moved")).alias("slot"), "number", "block")


def _shuffled(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """Each document's place, in words, in its source's shuffled row of documents."""
    # Compared as text with a mark, so that a null source finds its row too.
    key = F.concat_ws("", F.lit("="), "source"), F.col("source").isNull()
    numbered = targets.select("number", "rows", "source_size", "target", key[0].alias("name"), key[1].alias("unnamed"))
    placed = (
        documents.withColumn("name", key[0])
        .withColumn("unnamed", key[1])
        .join(numbered, ["name", "unnamed"])
        .withColumn("order", F.xxhash64("doc_id", "size"))
        .withColumn("bucket", F.pmod("order", F.ceil(F.col("rows") / ROWS_PER_BUCKET)))
        .select("number", "source_size", "target", "doc_id", "size", "order", "bucket")
    )
    placed = materialize(placed, "mix-documents")
    earlier = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("number", "bucket").agg(F.sum("size").alias("words"))
    sums = sums.select("number", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("number", "bucket").orderBy("order", "doc_id", "size")
    inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = placed.withColumn("end", F.sum("size").over(inside)).join(sums, ["number", "bucket"])
    return ends.withColumn("place", F.col("before") + F.col("end") - F.col("size")).drop("before", "end", "order", "bucket")


def mix_sources(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix, piece by piece, and every document that it leaves out.

    One row per piece: ``slot`` in the mix, the document's ``doc_id``, its
    ``size`` in words, its source's ``source_size`` and ``target``, the piece's
    ``first_word`` and number of ``words``. A document outside the mix has one
    row without a slot and with no words. ``number`` and ``place`` identify a
    row of the input even where ids are null or repeated. A null text has no
    words; a null source is a source of its own. An empty table gives no rows.
    """
    sized = documents.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sized = materialize(sized, "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = materialize(source_targets(sizes), "mix-targets")
    slots = _slots(documents.sparkSession, targets)

    begin = F.col("place") + F.col("round") * F.col("source_size")
    last = begin + F.greatest(F.col("size"), F.lit(1)) - 1
    pieces = (
        _shuffled(sized, targets)
        .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
        .withColumn("begin", begin)
        .withColumn("last", last)
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / BLOCK_WORDS), F.floor(F.col("last") / BLOCK_WORDS))))
    )
    stop = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS, F.ceil("target"))
    start = F.greatest("begin", F.col("block") * BLOCK_WORDS)
    words = F.when(F.col("slot").isNotNull(), F.greatest(stop - start, F.lit(0))).otherwise(0)
    return pieces.join(slots, ["number", "block"], "left").select(
        "number", "place", "doc_id", "size", "source_size", "target", "slot",
        (start - F.col("begin")).alias("first_word"), words.alias("words"),
    )


def words_taken(mix: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, first_slot)`` per document of a mix.

    ``first_slot`` tells where the mix first reads the document; it is null for one left out.
    """
    rows = mix.groupBy("number", "place", "size", "doc_id", "source_size", "target")
    # Equal rows without words share a place; count how often each came in.
    copies = F.when(F.col("size") == 0, F.count("*") / MOST_REPEATS).otherwise(1).cast("int")
    first = F.min(F.when(F.col("words") > 0, F.col("slot")))
    taken = rows.agg(F.sum("words").alias("taken"), first.alias("first_slot"), copies.alias("copies"))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id", "size", "source_size", "target", "taken", "first_slot"
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the ``documents`` table takes from each document."""
    return words_taken(mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet")))


def apply_mix(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as the mix reads it, in part or whole.

    Documents without words have no part in the shares and pass unchanged.
    """
    key, times = free_name(documents, "mixed_id"), free_name(documents, "times")
    taken = words_taken(mix_sources(documents)).select(
        F.col("doc_id").alias(key),
        F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.col("taken") / F.greatest("size", F.lit(1)))).alias(times),
    )
    # Rows that share an id are taken as often as the most used of them.
    taken = materialize(taken.groupBy(key).agg(F.max(times).cast("int").alias(times)).where(F.col(times) > 0), "mix-times")
    joined = documents.join(taken, F.col("doc_id").eqNullSafe(F.col(key)))
    return joined.withColumn(key, F.explode(F.sequence(F.lit(1), F.col(times)))).drop(key, times)
