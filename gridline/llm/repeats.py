"""Passages that repeat anywhere in a corpus, found by sorted suffixes in a logarithmic family of indexes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm.common import byte_values, mixed, powers, saved, table

_PIECE = 1 << 21
_BLOCK_BYTES = 1 << 23
#: So much text fills one slice of the index, with up to eight bytes of suffixes for each byte.
_SLICE_BYTES = 1 << 22


def _fingerprints(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit fingerprint of the ``length`` bytes from each place on."""
    values, out = byte_values(), []
    values[65:91] = mixed(values[65:91])  # capitals differ from small letters here
    for at in range(0, len(data) - length + 1, _PIECE):
        part = data[at : at + _PIECE + length - 1]
        up, down = powers(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        out.append(mixed((sums[length:] - sums[:-length]) * down[: len(part) - length + 1]))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _sliding(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """Minimum or maximum of each ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        values = least(values[:-done], values[done:])
        done *= 2
    return least(values[: len(values) - width + done], values[width - done :]) if done < width else values


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes, the least fingerprint of its halves; and all places that are such a least one.

    Equal strings have the same least half, so a string can only repeat if that half does.
    """
    half = length // 2
    halves = _fingerprints(data, half)
    width = length - half + 1
    lows = _sliding(halves, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), lows, np.zeros(width - 1, np.uint64)])
    return lows, halves[halves == _sliding(padded, width, np.maximum)]


def merge_scan(batches: list[np.ndarray]) -> np.ndarray:
    """Which suffixes occur in more than one of the batches, each a sorted array of distinct suffixes.

    Every batch is scanned against the levels so far and then becomes one.
    Levels of like size are merged, so there are few of them, each at least twice
    as large as the next, and a suffix is merged a logarithmic number of times.
    """
    levels: list[np.ndarray] = []
    found = [np.zeros(0, np.uint64)]
    for batch in batches:
        for level in levels:
            at = np.minimum(np.searchsorted(level, batch), max(len(level) - 1, 0))
            if len(level):
                found.append(batch[level[at] == batch])
        levels.append(batch)
        while len(levels) > 1 and len(levels[-2]) < 2 * len(levels[-1]):
            levels[-2:] = [np.union1d(levels[-2], levels[-1])]
    return np.unique(np.concatenate(found))


def _suffixes(payload: bytes, length: int) -> tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray, np.ndarray]:
    """A block's texts, the places and prefixes of their suspect suffixes, and all of these sorted, with place and count."""
    texts = pa.ipc.open_stream(payload).read_next_batch()
    own = []
    for text, hot in zip(texts.column("text"), texts.column("hot")):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        lows, _ = _anchors(data, length)
        hot = np.sort(hot.values.to_numpy().view(np.uint64))
        suspect = np.flatnonzero(hot[np.minimum(np.searchsorted(hot, lows), len(hot) - 1)] == lows)
        own.append((suspect, _fingerprints(data, length)[suspect]))
    return texts, own, *np.unique(np.concatenate([x for _, x in own]), return_inverse=True, return_counts=True)


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each document without the bytes of any ``length``-byte string that starts at two or more places of the corpus.

    Returns doc_id, n_bytes, spans (start and end in bytes, of each removed run)
    and kept_sha256 of the other bytes joined. Strings are judged on the input,
    may overlap and never cross documents. Null texts are empty; repeated rows
    repeat each other. Strings and texts are compared by 64-bit fingerprints.

    Suffixes are ordered by the fingerprint of their first ``length`` bytes,
    which is all that equality to that depth needs. Only suffixes that can repeat
    are indexed: a string repeats only if the half of it with the least
    fingerprint does, and one half in a hundred places is such a half.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    known = saved(rows.select("doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")), "texts")
    copies = known.groupBy("key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found, twice = [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if len(data) >= length:
                    own, counts = np.unique(_anchors(data, length)[1], return_counts=True)
                    keys.append(np.full(len(own), key))
                    found.append(own.view(np.int64))
                    twice.append(counts > 1)
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (keys, found, twice)], ["key", "half", "twice"])

    anchors = saved(rows.select("key", "text").mapInArrow(halves, "key long, half long, twice boolean"), "halves")
    hot = anchors.groupBy("half").agg(F.min("key").alias("a"), F.max("key").alias("b"), F.max("twice").alias("twice")).where("a <> b OR twice").select("half")
    suspects = anchors.join(hot, "half").groupBy("key").agg(F.collect_set("half").alias("hot"))
    suspects = suspects.join(copies, "key").select("key", "first", "hot")
    chosen = rows.join(suspects, (rows["key"] == suspects["key"]) & rows["doc_id"].eqNullSafe(suspects["first"])).select(rows["key"], "text", "hot").dropDuplicates(["key"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sealed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            batch = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as out:
                out.write_batch(batch)
            return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["payload"])

        parts, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), 100):
                parts.append(batch.slice(at, 100))
                size += sum(len(x.as_buffer()) for x in parts[-1].column(1))
                if size > _BLOCK_BYTES:
                    yield sealed(parts)
                    parts, size = [], 0
        if parts:
            yield sealed(parts)

    blocks = chosen.hint("rebalance").mapInArrow(block, "payload binary").withColumn("block", F.expr("uuid()"))
    blocks = saved(blocks, "text-blocks")
    slices = 1 + (blocks.select(F.sum(F.length("payload"))).first()[0] or 0) // _SLICE_BYTES

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, name in zip(batch.column("payload"), batch.column("block").to_pylist()):
                _, _, suffixes, _, counts = _suffixes(payload.as_py(), length)
                part = (suffixes >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
                cuts = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1)))
                parts = [(int(part[a]), name, suffixes[a:b].tobytes(), np.packbits(counts[a:b] > 1).tobytes()) for a, b in zip(cuts, [*cuts[1:], len(part)])]
                if parts:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*parts), (pa.int64(), pa.string(), pa.binary(), pa.binary()))], ["slice", "block", "suffixes", "twice"])

    def scan(group: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        batches = [np.frombuffer(x, np.uint64) for x in group["suffixes"].to_pylist()]
        shared = merge_scan(batches)
        marks = [np.packbits(np.isin(b, shared, assume_unique=True) | np.unpackbits(np.frombuffer(t, np.uint8), count=len(b)).astype(bool)).tobytes() for b, t in zip(batches, group["twice"].to_pylist())]
        return pa.table({"slice": group["slice"], "block": group["block"], "n": pa.array([len(b) for b in batches], pa.int64()), "marks": pa.array(marks, pa.binary())})

    marks = blocks.mapInArrow(index, "slice long, block string, suffixes binary, twice binary").groupBy("slice").applyInArrow(scan, "slice long, block string, n long, marks binary")
    marks = marks.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("slice", "n", "marks"))).alias("marks"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, marks in zip(batch.column("payload"), batch.column("marks")):
                texts, own, _, order, _ = _suffixes(payload.as_py(), length)
                repeated = np.concatenate([np.unpackbits(np.frombuffer(m["marks"], np.uint8), count=m["n"]) for m in marks.as_py()]).astype(bool)[order]
                at, out = 0, []
                for key, text, (places, _) in zip(texts.column("key").to_pylist(), texts.column("text"), own):
                    data = np.frombuffer(text.as_buffer(), np.uint8)
                    found = places[repeated[at : at + len(places)]]
                    at += len(places)
                    steps = np.zeros(len(data) + 1, np.int64)
                    steps[found] += 1
                    np.subtract.at(steps, found + length, 1)
                    gone = np.cumsum(steps[:-1]) > 0
                    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                    out.append((key, [{"start": int(a), "end": int(b)} for a, b in edges], hashlib.sha256(data[~gone].tobytes()).hexdigest()))
                spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), spans, pa.string()))], ["key", "spans", "rest"])

    cut = blocks.join(marks, "block").select("payload", "marks").mapInArrow(remove, "key long, spans array<struct<start:long,end:long>>, rest string")
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    none = F.array().cast("array<struct<start:long,end:long>>")
    return (
        known.join(copies.select("key", "copies").join(cut, "key", "left"), "key")
        .select(
            "doc_id",
            "n_bytes",
            F.when(whole, F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))).otherwise(F.coalesce("spans", none)).alias("spans"),
            F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("rest", "sha")).alias("kept_sha256"),
        )
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats elsewhere in 400 bytes or more, and what is left without it?"""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(table(spark, root, "documents")).select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
