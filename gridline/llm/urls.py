"""URL filter: host and path rules first, then a weighted vocabulary found by an Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm.common import table

#: (host and its subdomains, path prefix, verdict). The longest rule that fits decides.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: One of these words in an address is enough to reject it.
STRICT_TERMS = ["porn", "xxx", "hentai", "camgirl", "escorts", "warez", "keygen", "nudes"]

#: These words also occur in harmless addresses; several different ones together reject.
SOFT_TERMS = [
    "adult", "sex", "sexy", "nude", "casino", "poker", "betting", "slots", "jackpot", "viagra", "pills", "torrent",
    "crack", "serial", "download", "free", "cheap", "hot", "girls", "dating", "live", "cam", "gore", "loan",
]


def _automaton(strict: list[str], soft: list[str]) -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for terms, kind in ((soft, "soft"), (strict, "strict")):
        for term in terms:
            words.add_word(term.lower(), (term.lower(), kind))
    if len(words):
        words.make_automaton()
    return words


def vocabulary_hits(address: str, words: ahocorasick.Automaton) -> tuple[int, int]:
    """How many strict terms an address holds, and how many different soft ones.

    A term counts where no letter or digit touches it on either side, so that
    ``essex`` is not ``sex`` and ``/free-poker/`` holds two terms.
    """
    if not len(words):
        return 0, 0
    strict, soft, text = 0, set(), address.lower()
    for last, (term, kind) in words.iter(text):
        start = last - len(term) + 1
        if (start and text[start - 1].isalnum()) or text[last + 1 : last + 2].isalnum():
            continue
        if kind == "strict":
            strict += 1
        else:
            soft.add(term)
    return strict, len(soft)


def judge_urls(pages: DataFrame, url: str = "url", rules: list[tuple[str, str, str]] = SITE_RULES, strict: list[str] = STRICT_TERMS, soft: list[str] = SOFT_TERMS, soft_limit: int = 2) -> DataFrame:
    """Adds host, path, rule, strict_hits, soft_hits and verdict ('allow' or 'block') to each row.

    The host runs from ``://`` to the next ``/``, ``?``, ``#`` or the end, in
    lower case; the path follows up to ``?``, ``#`` or the end. Both are empty
    for null and for text without ``://``. Where no rule fits, the vocabulary
    decides over the whole address: one strict term or ``soft_limit`` different
    soft terms block it. Addresses that are null or empty are allowed.
    Columns of ``pages`` with one of the new names are replaced.
    """
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    words = (strict, soft)

    @F.pandas_udf("strict_hits int, soft_hits int")
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        found = _automaton(*words)
        for addresses in batches:
            yield pd.DataFrame([vocabulary_hits(a or "", found) for a in addresses], columns=["strict_hits", "soft_hits"])

    judged = pages.withColumn("_url", F.col(url)).withColumn("_host", host).withColumn("_path", path).withColumn("_hits", hits("_url"))
    rule, verdict = F.lit(None).cast("string"), None
    for site, prefix, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("_host") == site) | F.col("_host").endswith("." + site)) & F.col("_path").startswith(prefix)
        rule = F.when(fits, site + prefix).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    rejected = (F.col("_hits.strict_hits") >= 1) | (F.col("_hits.soft_hits") >= soft_limit)
    return (
        judged.withColumns({"host": F.col("_host"), "path": F.col("_path"), "rule": rule, "strict_hits": F.col("_hits.strict_hits"), "soft_hits": F.col("_hits.soft_hits")})
        .withColumn("verdict", F.coalesce(verdict, F.when(rejected, "block").otherwise("allow")) if verdict is not None else F.when(rejected, "block").otherwise("allow"))
        .drop("_url", "_host", "_path", "_hits")
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which addresses may be crawled? One row per page with its host, path, deciding rule and verdict."""
    pages = table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")
