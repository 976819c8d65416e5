"""A corpus made ready for training: toxic documents and near-copies go, secrets are masked, sources mixed, texts packed.

STAGES lists the steps; each takes (spark, docs, tables folder) and returns a
DataFrame that is written before the next step reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm.common import saved, table
from gridline.llm.credentials import without_secrets
from gridline.llm.mixing import mixed
from gridline.llm.near_copies import near_copy_groups
from gridline.llm.packing import packed
from gridline.llm.toxicity import fit_toxicity, toxic_above, with_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, as far as the labels table teaches it.

    Four fifths of the labelled ids teach the scores. On the others the limit is
    set, so that nine of ten toxic documents go, with at most one clean one in fifty.
    """
    labels = table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    weights = fit_toxicity(docs, labels, ~held_out)
    known = labels.where(held_out & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    limit = toxic_above(with_toxicity(docs.select("doc_id", "text").join(known, "doc_id"), weights).select("toxicity.score", "toxic"))
    return with_toxicity(docs, weights).where(F.col("toxicity.score") <= limit).drop("toxicity")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies, whether ids are null, shared or repeated; a repeated row is a copy."""
    # Halved, so that no number meets those that stand for null ids.
    row = F.shiftright(F.xxhash64("doc_id", "text"), 1)
    kept = near_copy_groups(docs.select(row.alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", row).join(kept, "_row", "left_semi").drop("_row").dropDuplicates(["doc_id", "text"])


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by the secret's kind."""
    return _counted(without_secrets(docs))


def in_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out by their source's target, in the order training reads them."""
    return _counted(mixed(docs))


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 4096, as pieces of documents."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end=2)


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", without_toxic),
    ("near-copies", without_near_copies),
    ("secrets", masked),
    ("mixing", in_training_order),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
