"""Mixing sources to target weights over the course of training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gridline.llm.common import SPACES, running_total, saved, table, text_bytes, tidy


@F.arrow_udf(LongType())
@tidy
def word_count(texts: pa.Array) -> pa.Array:
    """Number of runs of anything but ASCII white space; 0 for null."""
    data, bounds = text_bytes(texts)
    gap = np.zeros(256, bool)
    gap[list(SPACES)] = True
    inside = ~gap[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    first[heads] = inside[heads]
    return pa.array(np.diff(np.searchsorted(np.flatnonzero(first), bounds)).astype(np.int64))


def source_targets(sizes: DataFrame, weights: list[float], most: float = 3.0) -> DataFrame:
    """How many words each source gives: source, source_size, weight, target.

    Sources by code point, null last, take the ``weights`` in turn. Together they
    give as many words as there are. No source gives more than ``most`` times its
    size; what it can't give goes to the others by weight.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.asc_nulls_last("source"))
    totals = totals.rdd.zipWithIndex().map(lambda x: (x[0][0], x[0][1], float(weights[x[1] % len(weights)])))
    totals = saved(spark.createDataFrame(totals, "source string, source_size long, weight double"), "sources")
    most_words, level, last = F.col("source_size") * most, 0.0, -1.0
    while level > last:
        # Sources that can't fill their share at this level give all they can; the level rises for the others.
        full, last = most_words < F.col("weight") * level, level
        left, open_weight = totals.select(F.sum("source_size") - F.sum(F.when(full, most_words).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        level = max(level, left / open_weight) if open_weight else level
    return totals.withColumn("target", F.least(most_words, F.col("weight") * level))


def mixing_plan(docs: DataFrame, weights: list[float] = (5.0, 2.0, 1.0), ramps: list[float] = (-0.5, 0.0, 0.5), most: float = 3.0) -> DataFrame:
    """Adds source_size, target and uses to rows of (source, size, doc_id).

    ``uses`` lists when a document is read in training and how many of its words:
    (position from 0 to 1, words). A source's weight runs linearly over the
    training, from (1 - ramp) to (1 + ramp) times its mean, with ``ramps`` in the
    same order as ``weights``. The integral of that weight is the source's
    cumulative demand; a document's place in its source is a demand, and the
    position is where the integral reaches it. Once a source is read through, it
    starts again, so documents repeat evenly; the one at the end of the demand
    is cut. Documents without words have no uses.
    """
    ramp = dict(zip(map(float, weights), map(float, ramps)))
    targets = source_targets(docs, weights, most).withColumnRenamed("source", "_source")
    placed = running_total(docs, ["source"], ["doc_id", "size"], F.col("size"), "_before")
    joined = placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    r = F.lit(0.0)
    for weight, value in ramp.items():
        r = F.when(F.col("weight") == weight, value).otherwise(r)
    joined = joined.withColumn("_ramp", r).withColumn("_demand", F.round("target").cast("long"))
    reached = "(_before + epoch * source_size) / _demand"
    position = f"if(_ramp = 0, {reached}, (sqrt(pow(1 - _ramp, 2) + 4 * _ramp * {reached}) - 1 + _ramp) / (2 * _ramp))"
    words = "least(size, _demand - _before - epoch * source_size)"
    uses = f"if(size = 0 OR _demand = 0, array(), transform(filter(sequence(0L, CAST(ceil({most}) AS LONG)), epoch -> {words} > 0), epoch -> struct({position} AS position, {words} AS words)))"
    return joined.withColumn("uses", F.expr(uses)).drop("_before", "_demand", "_ramp", "weight")


def mixed(docs: DataFrame, **settings: list[float] | float) -> DataFrame:
    """The rows of ``docs`` in training order: repeated, cut or left out as their source's target asks.

    All columns stay; ``text`` is cut after the last word taken. Rows without
    words are left out. Reruns give the same rows in the same order.
    """
    kept = saved(docs.withColumn("_row", F.monotonically_increasing_id()).withColumn("_size", word_count("text")), "mixing")
    plan = mixing_plan(kept.select(F.col("_row").alias("doc_id"), "source", F.col("_size").alias("size")), **settings)
    plan = plan.select(F.col("doc_id").alias("_row"), F.explode("uses").alias("_use"))
    cut = F.expr(r"""if(_use.words = _size, text, regexp_replace(substring(text, 1, length(text) - length(
        element_at(split(text, '(?<=[^ \\t\\n\\x0B\\f\\r])(?=[ \\t\\n\\x0B\\f\\r])', CAST(_use.words + 1 AS INT)), -1))), '[ \\t\\n\\x0B\\f\\r]+$', ''))""")
    rows = kept.join(plan, "_row").withColumn("text", cut)
    return rows.repartitionByRange(F.col("_use.position"), "_row").sortWithinPartitions("_use.position", "_row").select(docs.columns)


def mixing_amounts(spark: SparkSession, root: str) -> DataFrame:
    """How many words does training take from each document? Sources weigh 5, 2, 1 in turn; none repeats over 3 times."""
    docs = saved(table(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size")), "sizes")
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda s, u: s + u["words"])
    return mixing_plan(docs).select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.transform("uses", lambda u: u["position"]).alias("positions"))
