"""Order-independent fingerprints that can be updated paragraph by paragraph.

A text is the multiset of its paragraphs. Each paragraph is hashed to a wide
vector of integers and a text's fingerprint is the sum of its paragraphs'
vectors, every entry modulo a power of two: the order of paragraphs does not
matter, and inserting or deleting one adds or subtracts its vector.

A vector has two parts. Its first entries are hashes of the whole paragraph
and tell texts apart. The others add up random bits of its word pairs, so the
distance of two sums estimates how many word pairs the texts do not share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTITY = 8
CONTENT = 64
MODULUS = 1 << 32
_LOW = MODULUS - 1


def paragraph_sums(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``vector``, the sum of the paragraph vectors of each row's text.

    The last entry counts the word pairs. Null, empty and blank texts have no
    paragraphs and a vector of zeros. Rows stay apart even if all columns agree.
    """
    others = [c for c in documents.columns if c != text_col]
    names = [f"kept_{i}" for i in range(len(others))]
    paragraphs = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), r"\n"), lambda p: F.length(F.trim(p)) > 0)
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), *[F.col(c).alias(n) for c, n in zip(others, names)], paragraphs.alias("paragraphs")
    )
    # Whole paragraphs, two 32-bit entries from each hash.
    def whole(seed: int, shift: int) -> Column:
        def add(total: Column, paragraph: Column) -> Column:
            part = F.shiftrightunsigned(F.xxhash64(F.lit(seed), paragraph), shift).bitwiseAND(F.lit(_LOW))
            return (total + part).bitwiseAND(F.lit(_LOW))

        return F.aggregate("paragraphs", F.lit(0).cast("long"), add)

    identity = F.array(*[whole(i // 2, 32 * (i % 2)) for i in range(IDENTITY)])
    rows = rows.withColumn("identity", identity)
    words = F.split(F.trim(F.col("paragraph")), r"[\x20\x09-\x0D]+")
    pairs = (
        rows.withColumn("paragraph", F.explode_outer("paragraphs"))
        .drop("paragraphs")
        .withColumn("words", words)
        .drop("paragraph")
        .withColumn("pair", F.explode_outer(F.arrays_zip(F.col("words"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("next"))))
        .drop("words")
        .withColumn("bits", F.when(F.col("pair").isNotNull(), F.xxhash64("pair")))
        .drop("pair")
    )
    # Two counters of random bits share each summed number.
    mask = F.lit(1 | 1 << 32)
    sums = [F.sum(F.shiftrightunsigned("bits", i).bitwiseAND(mask)).alias(f"s{i}") for i in range(CONTENT // 2)]
    keys = ["row", *names, "identity"]
    counted = pairs.groupBy(*keys).agg(F.count("bits").alias("pairs"), *sums)
    content = []
    for i in range(CONTENT // 2):
        total = F.coalesce(F.col(f"s{i}"), F.lit(0))
        content += [total.bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(total, 32)]
    vector = F.concat("identity", F.array(*content, F.col("pairs").bitwiseAND(F.lit(_LOW))))
    return counted.select(*[F.col(n).alias(c) for c, n in zip(others, names)], vector.alias("vector"))


def combine(one: Column, other: Column, sign: int = 1) -> Column:
    """The vector of both multisets together, or with ``sign=-1`` of one without the other."""
    return F.zip_with(one, other, lambda a, b: (a + sign * b).bitwiseAND(F.lit(_LOW)))


def fingerprint(vector: Column) -> Column:
    """The vector as a string of eight hexadecimal digits per entry."""
    return F.array_join(F.transform(vector, lambda v: F.lpad(F.lower(F.hex(v)), 8, "0")), "")


def _squares(vector: Column) -> Column:
    """Mean square of the signed counters: estimates the squared length of the word pair counts."""
    n = F.element_at(vector, -1)
    signed = F.transform(
        F.slice(vector, IDENTITY + 1, CONTENT), lambda v: F.pmod(2 * v - n + F.lit(MODULUS // 2), F.lit(MODULUS)) - MODULUS // 2
    )
    return F.aggregate(signed, F.lit(0.0), lambda total, v: total + v.cast("double") * v) / CONTENT


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of word pairs in common, from 0 to 1.

    It is 1 for equal multisets of paragraphs, two empty ones included.
    """
    apart = _squares(combine(one, other, -1))
    both = _squares(one) + _squares(other)
    return F.when(one == other, 1.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), 1 - apart / F.greatest(both, F.lit(1.0)))))
