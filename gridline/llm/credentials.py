"""Secrets in texts: a trigram index picks the texts that a rule can match, and its pattern then verifies them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm.common import table, text_bytes, tidy


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern (ASCII), and the least length of one of its groups (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
]
#: What stands between the lines of a key: white space, also escaped, and marks of quotes and comments.
_BREAK = r"(?:\\[nr]|[\s\"',;>|#*])"
#: A key takes its header fields, its long base64 lines, one last shorter line and its END line. Other text stays.
_KEY_BODY = (
    rf"(?:(?:\r?\n|\\n)[A-Za-z-]+:\x20[^\n\\]*)*{_BREAK}*[A-Za-z0-9+/=]{{16,}}(?:{_BREAK}+[A-Za-z0-9+/=]{{16,}})*"
    rf"(?:{_BREAK}+[A-Za-z0-9+/]+(?:==?|(?=\s*(?:\n|\Z)|{_BREAK}*-----)))?(?:{_BREAK}*-----END [A-Z ]*PRIVATE KEY-----)?"
)
MORE_RULES = [
    Rule("private_key", rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_KEY_BODY})?"),
    Rule("code_host", r"ghp_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login_url", r"(?<![a-z])[a-z]+://[^/\s:@]+:[^/\s:@]+@"),
]

#: A query is None (any text may match), three lower-case letters, or ("and" or "or", [queries]).
Query = None | str | tuple


def _joined(how: str, parts: list[Query]) -> Query:
    if how == "or" and (not parts or None in parts):
        return None
    parts = [p for p in dict.fromkeys(map(_frozen, parts)) if p is not None]
    return None if not parts else parts[0] if len(parts) == 1 else (how, tuple(parts))


def _frozen(q: Query) -> Query:
    return (q[0], tuple(q[1])) if isinstance(q, tuple) else q


def trigram_query(pattern: str) -> Query:
    """Which trigrams a text must hold, in lower case, for ``pattern`` to match it."""

    def needs(items: list) -> Query:
        parts: list[Query] = []
        run = ""

        def close() -> None:
            nonlocal run
            data = run.encode().decode("latin-1")
            parts.extend(data[i : i + 3] for i in range(len(data) - 2))
            run = ""

        for op, value in items:
            if op is ops.LITERAL:
                run += chr(value).lower() if value < 128 else chr(value)
                continue
            if op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] == value[1] == 1:
                op, value = ops.SUBPATTERN, (None, 0, 0, value[2])
            close()
            if op is ops.SUBPATTERN:
                parts.append(needs(value[3]))
            elif op is ops.BRANCH:
                parts.append(_joined("or", [needs(x) for x in value[1]]))
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] > 0:
                parts.append(needs([*value[2]] * min(value[0], 3)))
        close()
        return _joined("and", parts)

    return needs(list(parser.parse(pattern)))


def _leaves(q: Query) -> set[str]:
    return set() if q is None else {q} if isinstance(q, str) else set().union(*map(_leaves, q[1]))


def postings(texts: pa.Array, trigrams: list[str]) -> dict[str, np.ndarray]:
    """For each trigram, the places of the texts that hold it in any case (A-Z as a-z)."""
    data, bounds = text_bytes(texts)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    slots = np.zeros(1 << 24, np.uint8 if len(trigrams) < 256 else np.uint16)
    for k, t in enumerate(trigrams, 1):
        a, b, c = t.encode("latin-1")
        slots[a << 16 | b << 8 | c] = k
    hits, kinds = [], []
    for at in range(0, len(data), 1 << 22):
        part = lower[data[at : at + (1 << 22) + 2]].astype(np.uint32)
        found = slots[part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]]
        where = np.flatnonzero(found)
        hits.append(where + at)
        kinds.append(found[where])
    hits, kinds = (np.concatenate(x) if x else np.zeros(0, int) for x in (hits, kinds))
    docs = np.searchsorted(bounds, hits, "right") - 1
    inside = hits + 2 < bounds[docs + 1] if len(hits) else np.zeros(0, bool)
    return {t: np.unique(docs[inside & (kinds == k)]) for k, t in enumerate(trigrams, 1)}


def candidates(q: Query, index: dict[str, np.ndarray], n: int) -> np.ndarray:
    """The texts, of ``n``, that the query leaves."""
    if q is None:
        return np.arange(n)
    if isinstance(q, str):
        return index[q]
    found = [candidates(x, index, n) for x in q[1]]
    out = found[0]
    for x in found[1:]:
        out = np.intersect1d(out, x, assume_unique=True) if q[0] == "and" else np.union1d(out, x)
    return out


def with_secrets(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """Adds ``secrets``: an array of (kind, start, end) in code points, by start and then in the order of ``rules``.

    Matches of one rule are leftmost and do not overlap; those with too short a
    group are dropped. Each batch of texts is one segment of the index, so memory
    stays bounded at any size. Null and empty texts have no secrets. A column of
    the same name is replaced.
    """
    wanted = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted(set().union(*map(_leaves, wanted.values())))
    kind = "array<struct<kind:string,start:long,end:long>>"

    @F.arrow_udf(kind)
    @tidy
    def find(texts: pa.Array) -> pa.Array:
        index, found = postings(texts, trigrams), {}
        for k, rule in enumerate(rules):
            match = re.compile(rule.pattern, re.ASCII).finditer
            for i in candidates(wanted[rule.kind], index, len(texts)).tolist():
                for m in match(texts[i].as_py() or ""):
                    if len(m[rule.group]) >= rule.least:
                        found.setdefault(i, []).append((m.start(), k, m.end()))
        rows = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(found.get(i, []))] for i in range(len(texts))]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return docs.withColumn("secrets", find(text))


def without_secrets(docs: DataFrame, rules: list[Rule] | None = None, text: str = "text") -> DataFrame:
    """The same rows with each secret in ``text`` replaced by its kind in brackets; overlapping ones become one."""
    rules = rules or BASE_RULES + MORE_RULES

    @F.arrow_udf("string")
    @tidy
    def masked(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        out = texts.to_pylist()
        for i in np.flatnonzero(secrets.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist():
            spans: list[list] = []
            for s in secrets[i].as_py():
                if spans and s["start"] < spans[-1][2]:
                    spans[-1][2] = max(spans[-1][2], s["end"])
                else:
                    spans.append([s["kind"], s["start"], s["end"]])
            at, parts = 0, []
            for kind, start, end in spans:
                parts += [out[i][at:start], f"[{kind}]"]
                at = end
            out[i] = "".join([*parts, out[i][at:]])
        return pa.array(out, pa.string())

    return with_secrets(docs, rules, text).withColumn(text, masked(text, "secrets")).drop("secrets")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold credentials, and where? Counts, spans and a digest of the base rules' spans per document."""
    base = [r.kind for r in BASE_RULES]
    docs = with_secrets(table(spark, root, "documents").select("doc_id", "text"), BASE_RULES + MORE_RULES)
    counts = [F.size(F.expr(f"filter(secrets, s -> s.kind = '{k}')")).cast("long").alias(f"n_{k}") for k in base]
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return docs.select("doc_id", *counts, F.sha2(written(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
