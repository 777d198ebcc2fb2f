"""Fill-in-the-middle training texts, by regular expressions with counted quantifiers.

A text is a run of units: words of letters and single other characters. Two
cuts, drawn from a hash of the document's id, divide it into prefix, middle and
suffix. The numbers of units become quantifiers of a pattern built for the row;
they are possessive, so the one match never steps back and needs no more room
for a long text than for a short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _draws(seed: int, id_column: Column) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    documents: DataFrame,
    seed: int = 1,
    changed_percent: int = 90,
    suffix_first_percent: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, text, n, form, output)`` per row: the text and its training form.

    ``n`` counts units. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain``: the text as it is, for the rows that
    the draw leaves unchanged, empty and null texts, and texts that hold a
    marker. Rows of one id are cut by the same draw; rows without an id share one.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    first, second, change, order = _draws(seed, F.col(id_col))
    rows = documents.select(
        F.col(id_col).alias("doc_id"),
        text.alias("text"),
        F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n"),
        first.alias("first"),
        second.alias("second"),
        (change % 100).alias("change"),
        (order % 100).alias("order"),
    )
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(marker))
    plain = (F.col("n") == 0) | marked | (F.col("change") >= changed_percent)
    form = F.when(plain, "plain").when(F.col("order") < suffix_first_percent, "spm").otherwise("psm")

    one, other = F.col("first") % (F.col("n") + 1), F.col("second") % (F.col("n") + 1)
    # A run of letters is one unit however the text goes on, so it is possessive too.
    unit = "(?:[A-Za-z]++|[^A-Za-z])"
    pattern = F.concat(
        F.lit(rf"(?s)\A({unit}{{"),
        F.least(one, other).cast("string"),
        F.lit(rf"}}+)({unit}{{"),
        F.abs(one - other).cast("string"),
        F.lit(r"}+)(.*+)\z"),
    )
    arranged = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, arranged))
    return rows.withColumn("form", form).select("doc_id", "text", "n", "form", output.alias("output"))


def parts(output: Column, form: Column) -> Column:
    """``(prefix, middle, suffix)`` of a training text, taken from its markers; null if it is plain."""
    cut = F.split(output, "<[PSM]>")
    prefix, suffix = (F.when(form == "psm", F.get(cut, F.lit(a))).otherwise(F.get(cut, F.lit(b))) for a, b in ((1, 2), (2, 1)))
    found = F.struct(prefix.alias("prefix"), F.get(cut, F.lit(3)).alias("middle"), suffix.alias("suffix"))
    return F.when(form != "plain", found)


def restored(output: Column, form: Column) -> Column:
    """The exact text that a training text was made from."""
    found = parts(output, form)
    return F.coalesce(F.concat(found.prefix, found.middle, found.suffix), output)


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training forms of all ``documents`` texts: sizes of their parts, and digests of output and restored text."""
    rows = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    output, form = F.col("output"), F.col("form")
    found = parts(output, form)
    return rows.select(
        "doc_id",
        "n",
        "form",
        F.length(found.prefix).cast("long").alias("prefix_chars"),
        F.length(found.middle).cast("long").alias("middle_chars"),
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restored(output, form), 256).alias("restored_sha256"),
    )
