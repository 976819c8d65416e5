"""Toxic documents and their sentences, learnt from document labels alone (multiple-instance learning)."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm.common import mixed, powers, table, tidy

_SLOTS = 1 << 20
_STOPS = ".!?\n\x85\u2028\u2029\u3002\uff01\uff1f\uff0e\uff61\u0964\u0965\u061f\u06d4\u0589\u1362\u1367\u104b\u17d4\u2026\u203c\u2047\u2048\u2049"
#: From here on, code points are mostly syllables and ideographs.
_DENSE = 0x2E80
#: A worker holds some hundred bytes for each character of a piece.
_PIECE_CHARS = 1 << 18


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: a random number, alike for both cases and 0 outside letters and their marks; whether a sentence ends."""
    values, ends = np.zeros(sys.maxunicode + 1, np.uint64), np.zeros(sys.maxunicode + 1, bool)
    known = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] in "LM"]
    values[known] = mixed(np.array([ord(chr(c).lower()[0]) for c in known], np.uint64) + np.uint64(1 << 32)) | np.uint64(1)
    ends[[ord(c) for c in _STOPS]] = True
    return values, ends


def pieces(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts in runs of about a quarter of a million characters, each with the place of its first text. Null is empty."""
    part, size, at = [], 0, 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= _PIECE_CHARS:
            yield at, part
            part, size, at = [], 0, at + len(part)
    if part:
        yield at, part


def sentences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slots of words and their parts; each sentence's first slot; its text; its first character within that text.

    A sentence ends with a full stop, question or exclamation mark of any script,
    or a line break. Words are runs of letters. Each has a slot, and so has every
    run of five letters in a longer word, so that inflected and compound forms
    share slots. Of syllables and ideographs, which are written without spaces,
    every two have a slot.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    edges = np.cumsum([0, *map(len, texts)])
    values, ends = _characters()
    letters = np.flatnonzero(values[codes])
    if not len(letters):
        return (np.zeros(0, np.int32), *(np.zeros(0, np.int64),) * 3)
    own, reach = values[codes[letters]], np.where(codes[letters] < _DENSE, 5, 2)
    text = np.searchsorted(edges, letters, "right") - 1
    new = np.ones(len(letters), bool)
    new[1:] = (np.diff(letters) > 1) | (np.diff(text) > 0) | (np.diff(reach) != 0)
    words = np.flatnonzero(new)
    lengths = np.diff(np.append(words, len(letters)))
    place = np.arange(len(letters)) - np.repeat(words, lengths)
    factors = powers(int(lengths.max()) + 5)[0]
    whole = np.add.reduceat(own * factors[place], words)
    long = np.repeat(lengths, lengths)
    parts = np.flatnonzero((long > reach) & (place + reach <= long))
    found = np.zeros(len(parts), np.uint64)
    for k in range(5):
        found += np.where(k < reach[parts], own[np.minimum(parts + k, len(own) - 1)] * factors[k], np.uint64(0))
    among = np.searchsorted(parts, words)
    slots, at = np.insert(found, among, whole), np.insert(parts, among, words)
    passed, text = np.cumsum(ends[codes], dtype=np.int64)[letters[at]], text[at]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(passed) > 0) | (np.diff(text) > 0)
    first = np.flatnonzero(new)
    return (mixed(slots) >> np.uint64(44)).astype(np.int32), first, text[first], letters[at[first]] - edges[text[first]]


def _fit(slots: np.ndarray, first: np.ndarray, text: np.ndarray, toxic: np.ndarray, rounds: int = 60, rate: float = 0.3, decay: float = 1e-5) -> np.ndarray:
    """Weights of words, and the bias last, by which a text is toxic if any sentence is (noisy-or).

    Adam on the log-likelihood of the labels; ``text`` numbers the texts of the
    sentences. Words of fewer than five texts keep weight 0.
    """
    # Sentences go in blocks of about a million words, cut between texts: only the slots themselves are held whole.
    lengths = np.diff(np.append(first, len(slots)))
    cuts = np.searchsorted(text, text[np.searchsorted(first, np.arange(0, len(slots), 1 << 20), "right") - 1])
    cuts = np.append(np.unique(cuts), len(first))
    places = np.append(first, len(slots))[cuts]
    blocks = [(slice(i, j), slice(a, b)) for i, j, a, b in zip(cuts, cuts[1:], places, places[1:])]
    texts = np.zeros(_SLOTS, np.int64)
    for own, words in blocks:
        pairs = np.unique(np.repeat(text[own], lengths[own]) * _SLOTS + slots[words])
        texts += np.bincount(pairs % _SLOTS, minlength=_SLOTS)
    known = np.flatnonzero(texts >= 5)
    number = np.full(_SLOTS, len(known), np.int32)
    number[known] = np.arange(len(known))
    slots = number[slots]
    weights = np.append(np.zeros(len(known)), -5.0)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    bad = toxic[text]
    for step in range(1, rounds + 1):
        of_word = np.append(weights[:-1], 0.0)
        total = np.concatenate([np.add.reduceat(of_word[slots[words]], first[own] - words.start) for own, words in blocks])
        p = 1 / (1 + np.exp(-np.clip(total + weights[-1], -30, 30)))
        clean = np.bincount(text, np.log1p(-np.minimum(p, 1 - 1e-12)), len(toxic))
        any_bad = np.maximum(-np.expm1(clean), 1e-12)
        slope = np.where(bad, -p * (1 - any_bad[text]) / any_bad[text], p) / len(toxic)
        gradient = np.append(decay * weights[:-1], slope.sum())
        for own, words in blocks:
            gradient[:-1] += np.bincount(slots[words], np.repeat(slope[own], lengths[own]), len(known) + 1)[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    out = np.zeros(_SLOTS + 1)
    out[np.append(known, _SLOTS)] = weights
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, learns: Column, most: int = 12_000) -> np.ndarray:
    """Word weights learnt from labelled documents for which ``learns`` holds.

    ``most`` bounds the labelled documents used, taken by a hash of their id, so
    that the fit is one task of known size. A document labelled twice counts as
    toxic if any label says so; null labels are ignored. Without both kinds of
    labels all scores are near 0.
    """
    chosen = labels.where(learns & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text")

    @tidy
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int8)
            for at, part in pieces(batch.column(1)):
                slots, first, text, _ = sentences(part)
                own = toxic[at : at + len(part)]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (slots, first, text, own)], ["slots", "first", "text", "toxic"])

    @tidy
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, words_before, texts_before = [], 0, 0
        for batch in batches:
            for r in batch.to_pylist():
                slots, first, text, own = (np.frombuffer(r[k], t) for k, t in (("slots", np.int32), ("first", np.int64), ("text", np.int64), ("toxic", np.int8)))
                parts.append((slots, first + words_before, text + texts_before, own > 0))
                words_before, texts_before = words_before + len(slots), texts_before + len(own)
        slots, first, text, toxic = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, int),) * 4
        parts.clear()
        weights = _fit(slots, first, text, toxic) if len(first) else np.append(np.zeros(_SLOTS), -5.0)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    features = texts.mapInArrow(words, "slots binary, first binary, text binary, toxic binary")
    found = features.repartition(1).mapInArrow(learn, "weights binary").first()
    return np.frombuffer(found[0]) if found else np.append(np.zeros(_SLOTS), -5.0)


def with_toxicity(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Adds ``toxicity``: (score, spans), the chance that any sentence is toxic, and those that are by themselves.

    Spans are (start, end) in code points, of sentences with a chance of one half
    or more. Texts without words, and null, score 0.
    """
    weights = weights.astype(np.float32)

    @F.arrow_udf("struct<score:double,spans:array<struct<start:long,end:long>>>")
    @tidy
    def judge(texts: pa.Array) -> pa.Array:
        score, spans = np.zeros(len(texts)), [[] for _ in range(len(texts))]
        for at, part in pieces(texts):
            slots, first, text, start = sentences(part)
            if not len(first):
                continue
            p = 1 / (1 + np.exp(-np.clip(np.add.reduceat(weights[slots], first) + weights[-1], -30, 30).astype(float)))
            score[at : at + len(part)] = -np.expm1(np.bincount(text, np.log1p(-np.minimum(p, 1 - 1e-12)), len(part)))
            for k in np.flatnonzero(p >= 0.5).tolist():
                own = part[text[k]]
                end = start[k + 1] if k + 1 < len(first) and text[k + 1] == text[k] else len(own)
                spans[at + text[k]].append({"start": start[k], "end": start[k] + len(own[start[k] : end].rstrip())})
        return pa.StructArray.from_arrays([pa.array(score), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["score", "spans"])

    return docs.withColumn("toxicity", judge(text))


def toxic_above(scored: DataFrame, recall: float = 0.9, wrong: float = 0.02) -> float:
    """The score above which documents count as toxic, from (score, toxic) of labelled documents that the fit has not seen.

    One half, or as much lower as it takes to find the share ``recall`` of the
    toxic ones, while no more than the share ``wrong`` of the others is above.
    """
    at = lambda toxic, share: F.percentile_approx(F.when((F.col("toxic") > 0) == F.lit(toxic), F.col("score")), share, 10_000)
    found, clean = scored.select(at(True, 1 - recall), at(False, 1 - wrong)).first()
    return 0.5 if found is None else min(0.5, max(found, clean or 0.0))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic is each document? Learnt from four fifths of the labelled ids; the others are marked as held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, fit_toxicity(docs, table(spark, root, "labels"), fold != 0))
    score = F.col("toxicity.score")
    return scored.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), F.col("toxicity.spans").alias("spans"))
