"""Shared pieces of the corpus operators: saved tables, word hashes over Arrow text, salted running totals."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import wraps
from inspect import isgeneratorfunction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridline.session import new_work_dir

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: So many keys, of some 24 bytes each, are broadcast at most.
_BROADCAST = 2_000_000
_ODD, _CHUNK = 0x9E3779B97F4A7C15, 1 << 19
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back: computed once, and safe when executors are lost.

    What the job shuffled is removed from the executors' disks as soon as the table is written.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, purpose)
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.unset(_CLEAN_UP) if before is None else spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def sought(keys: DataFrame) -> DataFrame:
    """``keys``, broadcast if they are few: then the larger table that they are sought in is not shuffled."""
    return F.broadcast(keys) if keys.count() <= _BROADCAST else keys


def give_back() -> None:
    """Hands memory that this process has freed back to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def tidy(work: Callable) -> Callable:
    """``work`` on Arrow data, after which its worker hands back the memory that it took.

    Spark keeps Python workers for later tasks. Several stand idle beside those at work, and
    all they hold counts as the executor's.
    """

    @wraps(work)
    def run(*columns):
        try:
            return work(*columns)
        finally:
            give_back()

    @wraps(work)
    def run_all(batches):
        try:
            yield from work(batches)
        finally:
            give_back()

    return run_all if isgeneratorfunction(work) else run


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and where each text starts (and the last one ends). Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers scrambled one to one, so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd number modulo 2**64, and their inverses."""
    global _powers
    if len(_powers[0]) < n:
        _powers = tuple(np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(n, x % 2**64, np.uint64))]) for x in (_ODD, pow(_ODD, -1, 2**64)))
    return _powers


def byte_values(ignored: bytes = b"") -> np.ndarray:
    """A random 64-bit number for each byte; the same for A-Z as for a-z, and 0 for ``ignored`` bytes."""
    values = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[list(ignored)] = 0
    return values


def word_hashes(texts: pa.Array, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts as 64-bit hashes (A-Z as a-z), each text's first place in them, and each word's first byte.

    Words are runs of bytes outside ``separators``; they never cross texts.
    """
    data, bounds = text_bytes(texts)
    gap = np.zeros(256, bool)
    gap[list(separators)] = True
    values = byte_values(separators)
    inside = ~gap[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    found, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + _CHUNK)))
        low, high = starts[at], starts[to] if to < len(starts) else len(data)
        up, down = powers(high - low)
        found[at:to] = np.add.reduceat(values[data[low:high]] * up[: high - low], starts[at:to] - low) * down[starts[at:to] - low]
        at = to
    return mixed(found), np.searchsorted(starts, bounds), starts


def running_total(df: DataFrame, group: list[str], order: list[str | Column], value: Column, name: str, parts: int = 200) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows that come before this one in its group.

    A group is dealt out over ``parts`` slices by a hash of the ``order``
    columns, so a group that holds a third of all rows still spreads over many
    tasks: slices are summed first, then rows within each slice. The order is by
    slice, then by ``order``; rows that tie in ``order`` must be alike.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int")).withColumn("_value", value.cast("long"))
    sums = sliced.groupBy(*group, "_slice").agg(F.sum("_value").alias("_sum"))
    ahead = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(ahead), F.lit(0))).drop("_sum")
    within = Window.partitionBy(*group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = sliced.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    on = [rows[c].eqNullSafe(sums[c]) for c in [*group, "_slice"]]
    return rows.join(sums, on).select(*[rows[c] for c in df.columns], (F.col("_within") + F.col("_before")).alias(name))
