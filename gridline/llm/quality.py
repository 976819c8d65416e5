"""Quality rules per text and per host, in SQL functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm.common import saved, table

_GAP = r"[ \\t\\n\\x0B\\f\\r]"
_SYMBOLS = "#*$%&|<>"


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``value`` computed once and called ``name``."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _starts(first: int, step: int, length: int) -> str:
    """SQL for the hashes of the windows of ``length`` words that start at every ``step``-th word of _hashes."""
    return f"transform(sequence({first}, size(_hashes) - {length}, {step}), i -> xxhash64({', '.join(f'get(_hashes, i + {k})' for k in range(length))}))"


#: Whether 8-word windows may repeat. Two equal ones hold equal 4-word windows at the same offset, and
#: for some offset below five both of these start at word 0, 1 or 2 of a group of five; only such windows are compared.
_MAY_REPEAT = _let("some", f"concat({', '.join(_starts(k, 5, 4) for k in range(3))})", "size(array_distinct(some)) < size(some)")

#: 8-word windows of _hashes that occur twice or more, by where they start; each covers its words up to the next one's.
_REPEATED_WORDS = _let(
    "grams",
    _starts(0, 1, 8),
    _let(
        "ordered",
        "sort_array(transform(grams, (g, i) -> struct(g AS g, i AS i)))",
        _let(
            "found",
            "sort_array(transform(filter(ordered, (e, j) -> e.g <=> get(ordered, j - 1).g OR e.g <=> get(ordered, j + 1).g), e -> e.i))",
            "aggregate(transform(found, (at, j) -> least(8, coalesce(get(found, j + 1) - at, 8))), 0L, (sum, n) -> sum + n)",
        ),
    ),
)


def text_counts(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of ``text``; all are 0 for null and empty texts.

    Words are runs of anything but ASCII white space. n_dup_lines counts lines
    with a word that equal an earlier line; n_repeat_words counts words in
    8-word windows that the text holds more than once. Windows are compared by a
    64-bit hash.
    """
    text = "coalesce(text, '')"
    symbols = " + ".join(f"length({text}) - length(replace({text}, '{c}', ''))" for c in _SYMBOLS)
    return (
        docs.withColumn("_words", F.expr(f"filter(split({text}, '{_GAP}+'), w -> w <> '')"))
        .withColumn("_lines", F.expr(f"transform(filter(split({text}, '\\n'), l -> l RLIKE '[^ \\\\t\\\\x0B\\\\f\\\\r]'), l -> xxhash64(l))"))
        .withColumn("_hashes", F.expr("transform(_words, w -> xxhash64(w))"))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.expr(f"CAST({symbols} AS LONG)"),
            "n_dup_lines": F.expr("CAST(size(_lines) - size(array_distinct(_lines)) AS LONG)"),
            "n_repeat_words": F.expr(f"if(size(_hashes) >= 8 AND {_MAY_REPEAT}, {_REPEATED_WORDS}, 0L)"),
        })
        .drop("_words", "_lines", "_hashes")
    )


#: A text fails a rule where the condition holds.
RULES = {
    "short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words AND n_symbols > 20",
    "long_words": "word_chars > 15 * n_words",
    "repeated_lines": "n_dup_lines > 20",
}


def host_failure_rates(flags: DataFrame, rules: list[str]) -> DataFrame:
    """Per host and rule: texts, failures and the failure rate shrunk towards the usual rate of hosts.

    The prior is a beta distribution fitted to all hosts by moments, so a host
    with few texts stays near the mean and one with many keeps its own rate.
    Columns: host, rule, texts, failures, rate.
    """
    counts = flags.groupBy("host").agg(F.count("*").alias("texts"), *[F.sum(F.col(r).cast("long")).alias(r) for r in rules])
    tall = counts.select("host", "texts", F.expr("stack({}, {}) AS (rule, failures)".format(len(rules), ", ".join(f"'{r}', `{r}`" for r in rules))))
    share = F.col("failures") / F.col("texts")
    prior = tall.groupBy("rule").agg(
        (F.sum("failures") / F.sum("texts")).alias("mean"),
        F.coalesce(F.var_samp(share), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("texts")).alias("noise"),
    )
    # Variance between hosts is what remains after the binomial noise of counting; little of it means a strong prior.
    binomial = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("spread") - binomial * F.col("noise"), binomial / 1000)
    strength = F.when(binomial > 0, F.greatest(binomial / between - 1, F.lit(1.0))).otherwise(F.lit(1.0))
    prior = prior.select("rule", "mean", strength.alias("strength"))
    rate = (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("texts") + F.col("strength"))
    return tall.join(F.broadcast(prior), "rule").select("host", "rule", "texts", "failures", rate.alias("rate"))


def judge_hosts(docs: DataFrame, host: str = "source", limit: float = 0.5) -> DataFrame:
    """Text counts, base_failed and kept for each document, with the verdict on its host.

    A text fails on its own if it is short or repeats itself (base_failed). A
    host is rejected, with all its texts, if any rule's shrunk failure rate is
    over ``limit``. Null hosts count as one host. Returns doc_id, the counts,
    base_failed, host_rate (the worst rule's rate) and kept; other columns of
    ``docs`` are dropped. An empty table gives an empty table.
    """
    counted = text_counts(docs.select("doc_id", F.col(host).alias("host"), "text")).drop("text")
    counted = saved(counted, "quality")
    flags = counted.select("host", *[F.expr(rule).alias(name) for name, rule in RULES.items()])
    verdicts = host_failure_rates(flags, list(RULES)).groupBy("host").agg(F.max("rate").alias("host_rate"))
    base = F.expr(f"({RULES['short']}) OR ({RULES['repeated_words']})")
    joined = counted.join(verdicts.withColumnRenamed("host", "_host"), F.col("host").eqNullSafe(F.col("_host")), "left").drop("_host")
    return joined.withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= limit))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are fit for training? One row per document with its counts and verdicts."""
    return judge_hosts(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )
