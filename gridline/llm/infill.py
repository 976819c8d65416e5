"""Fill-in-the-middle: documents cut at two random places, their middle moved to the end for a model to learn to fill gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm.common import table

#: A unit is a word with the white space before it, or white space that no word follows.
UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _draws(key: Column, seed: int) -> list[Column]:
    """Four integers below 2**32 that depend on the document and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def with_infill(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``docs`` with ``infill``: n (units of the text), form, output, prefix_chars and middle_chars.

    ``percent`` of the texts are cut between two units drawn at random and joined anew
    with a marker before each part: as suffix, prefix, middle (form spm) for
    ``suffix_first`` percent of them, else prefix, suffix, middle (psm). The others stay
    as they are (plain), as do empty texts and those that hold a marker already, so
    ``restored`` gives every text back exactly. Null counts as an empty text, and a
    null doc_id as an empty one. The choice depends on doc_id, so copies of a row agree.

    The text is matched once: counted possessive groups take the prefix and the middle
    without backtracking, so long texts need no deeper stack than short ones.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    first, second, cut, order = _draws(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), seed)
    n = F.regexp_count(text, F.lit(UNIT)).cast("long")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (cut % 100 >= percent), "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.withColumn("infill", F.struct(n.alias("n"), form.alias("form"), (first % (n + 1)).alias("x"), (second % (n + 1)).alias("y")))

    low, high = F.least("infill.x", "infill.y"), F.greatest("infill.x", "infill.y")
    pattern = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*)\z", low, high - low)
    joined = F.when(F.col("infill.form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    plain = F.col("infill.form") == "plain"
    rows = rows.withColumn("infill", F.struct("infill.n", "infill.form", F.when(plain, text).otherwise(F.regexp_replace(text, pattern, joined)).alias("output")))
    prefix, middle, _ = _parts(F.col("infill.output"), F.col("infill.form"))
    lengths = [F.when(~plain, F.length(part).cast("long")).alias(name) for part, name in ((prefix, "prefix_chars"), (middle, "middle_chars"))]
    return rows.withColumn("infill", F.struct("infill.*", *lengths))


def _parts(output: Column, form: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a text that was cut."""
    parts = F.split(output, "<[PSM]>")
    spm = form == "spm"
    return F.when(spm, F.get(parts, F.lit(2))).otherwise(F.get(parts, F.lit(1))), F.get(parts, F.lit(3)), F.when(spm, F.get(parts, F.lit(1))).otherwise(F.get(parts, F.lit(2)))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    return F.when(form == "plain", output).otherwise(F.concat(*_parts(output, form)))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """How is each document cut for infilling? Digests of the new text and of the text restored from it."""
    rows = with_infill(table(spark, root, "documents").select("doc_id", "text"))
    output, form = F.col("infill.output"), F.col("infill.form")
    return rows.select("doc_id", "infill.n", "infill.form", "infill.prefix_chars", "infill.middle_chars",
                       F.sha2(output, 256).alias("output_sha256"), F.sha2(restored(output, form), 256).alias("restored_sha256"))
