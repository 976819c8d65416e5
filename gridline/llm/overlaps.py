"""Exact Jaccard links between documents by vertical partitioning: one order of all word runs, cut into fragments.

Each fragment holds a range of that order, from the rarest runs to the most
common, and a part of every document's set. How much two sets share is counted
in each fragment on its own and summed per pair, so no task holds whole sets of
long documents, and a set that many pairs name spreads over several tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm.common import mixed, saved, sought, table, text_bytes
from gridline.llm.near_copies import groups, joined_groups, shingle_sets

FRAGMENTS = 8
_SLOTS, _BLOCK = 1 << 20, 1 << 16
#: Classes of word runs in a set's parities: at least one for each of its runs, between these bounds.
_FEWEST, _MOST = 1 << 8, 1 << 15
#: Stands for a null doc_id, after all others.
_UNKNOWN = 2**63 - 1


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut into few rows, as arrays over all their word runs take many times the room of the texts."""
    return (batch.slice(at, 500) for batch in batches for at in range(0, len(batch), 500))


def _sets(words: int) -> Callable:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = list(shingle_sets(batch.column("text"), words))
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key", "data"])

    return make


def _runs(data: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All word runs of a column of sets, the set that each belongs to, and its slot."""
    found, bounds = text_bytes(data)
    found = found.view(np.uint64)
    return found, np.repeat(np.arange(len(data)), np.diff(bounds) // 8), (mixed(found) >> np.uint64(44)).astype(np.int64)


def _blocks(found: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array([x.tobytes() for x in found.values()], pa.binary())], ["block", "counts"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_SLOTS, np.int64)
    for batch in _slices(batches):
        total += np.bincount(_runs(batch.column("data"))[2], minlength=_SLOTS)
    yield _blocks(dict(enumerate(total.reshape(-1, _BLOCK))))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, x in zip(batch.column("block").to_pylist(), batch.column("counts")):
            found[block] = found.get(block, 0) + np.frombuffer(x.as_buffer(), np.int64)
    yield _blocks(found)


def global_order(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The rank of every slot of word runs, the rarest first, and the fragment that holds it.

    Runs fall into a fixed number of slots by their hash, counted over all sets; within
    a slot they follow each other by hash. Fragments hold about equal shares of all runs.
    """
    blocks = "block int, counts binary"
    counts = np.zeros(_SLOTS, np.int64)
    for row in sets.select("data").mapInArrow(_counted, blocks).repartition("block").mapInArrow(_summed, blocks).collect():
        counts[row["block"] * _BLOCK :][:_BLOCK] = np.frombuffer(row["counts"], np.int64)
    order = np.argsort(counts, kind="stable")
    rank, fragment = np.empty(_SLOTS, np.int32), np.empty(_SLOTS, np.int32)
    rank[order] = np.arange(_SLOTS)
    fragment[order] = (np.cumsum(counts[order]) - counts[order]) * FRAGMENTS // max(int(counts.sum()), 1)
    return rank, fragment


def _lists(values: np.ndarray, owners: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(n + 1)), pa.int32()), pa.array(values.view(np.int64)))


def _heads(rank: np.ndarray, percent: int) -> Callable:
    """Of each set the runs that come first in the order, one of which any like set must share, and whether the number of its runs in each class is odd."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            runs, owners, slots = _runs(batch.column("data"))
            order = np.lexsort((runs, rank[slots], owners))
            sizes = np.bincount(owners, minlength=len(batch))
            places = np.arange(len(runs)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = places < np.repeat(sizes - -(-percent * sizes // 100) + 1, sizes)
            classes = np.clip(1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64), _FEWEST, _MOST)
            ends = np.cumsum(classes)
            own = (runs & (classes[owners] - 1).astype(np.uint64)).astype(np.int64)
            odd = np.packbits((np.bincount((ends - classes)[owners] + own, minlength=ends[-1]) & 1).astype(bool))
            odd = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(np.append(0, ends // 8).astype(np.int32)), pa.py_buffer(odd)])
            columns = [batch.column("key"), pa.array(sizes), _lists(runs[order][first], owners[first], len(batch)), odd]
            yield pa.RecordBatch.from_arrays(columns, ["key", "size", "runs", "odd"])

    return pick


def _fragments(fragment: np.ndarray) -> Callable:
    """Each set cut into its fragments."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            runs, owners, slots = _runs(batch.column("data"))
            parts = owners * FRAGMENTS + fragment[slots]
            order = np.argsort(parts, kind="stable")
            held, where = np.unique(parts, return_inverse=True)
            columns = [batch.column("id").take(pa.array(held // FRAGMENTS)), pa.array(held % FRAGMENTS, pa.int32()), _lists(runs[order], where[order], len(held))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "fragment", "runs"])

    return cut


def _possible(percent: int) -> Column:
    """Whether sets x and y, which share a run at these places of the order, can be alike by their sizes and by what follows."""
    return F.expr(f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)"
                  f" AND {100 + percent} * least(x.size - x.place, y.size - y.place) >= {percent} * (x.size + y.size)")


def _apart(a: pa.Array, b: pa.Array) -> np.ndarray:
    """In how many classes the parities of two sets differ, row by row. Of two sets with more and fewer classes, the former's are joined."""
    widths = np.stack([pc.binary_length(x).to_numpy() for x in (a, b)], axis=1)
    apart = np.zeros(len(a), np.int64)
    for width in np.unique(widths, axis=0):
        rows = np.flatnonzero((widths == width).all(axis=1))
        x, y = sorted((np.frombuffer(b"".join(c.take(pa.array(rows)).to_pylist()), np.uint64).reshape(len(rows), -1) for c in (a, b)), key=np.size)
        while y.shape[1] > x.shape[1]:
            y = np.bitwise_xor(*np.hsplit(y, 2))
        apart[rows] = np.bitwise_count(x ^ y).sum(axis=1)
    return apart


def _near(percent: int) -> Callable:
    """Pairs of sets whose parities differ in no more classes than the runs of linked sets do."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            good = (100 + percent) * _apart(batch.column("a_odd"), batch.column("b_odd")) <= (100 - percent) * batch.column("sizes").to_numpy()
            yield batch.select(["a", "b", "sizes"]).filter(pa.array(good))

    return keep


def _linked(pairs: DataFrame, heads: DataFrame, sets: DataFrame, fragment: np.ndarray, percent: int) -> DataFrame:
    """The pairs (a, b) that share enough: overlaps are counted in each fragment and summed.

    Sets differ in at least as many runs as their parities differ in classes, which rules out most pairs before,
    of long documents too, as these have more classes.
    """
    parity = heads.select("id", "size", "odd")
    both = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = both.join(parity.alias("x"), F.col("a") == F.col("x.id")).join(parity.alias("y"), F.col("b") == F.col("y.id"))
    both = both.select("a", "b", (F.col("x.size") + F.col("y.size")).alias("sizes"), F.col("x.odd").alias("a_odd"), F.col("y.odd").alias("b_odd"))
    both = saved(both.mapInArrow(_near(percent), "a long, b long, sizes long"), "pairs")
    named = saved(both.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(heads.select("id", "key"), "id"), "paired")
    parts = saved(sets.join(sought(named), "key").select("id", "data").mapInArrow(_fragments(fragment), "id long, fragment int, runs array<long>").dropDuplicates(["id", "fragment"]), "fragments")
    left, right = (parts.select(F.col("id").alias(c), "fragment", F.col("runs").alias(f"{c}_runs")) for c in "ab")
    shared = both.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "sizes", F.size(F.array_intersect("a_runs", "b_runs")).alias("shared"))
    shared = shared.groupBy("a", "b", "sizes").agg(F.sum("shared").alias("shared"))
    return saved(shared.where(f"{100 + percent} * shared >= {percent} * sizes").select("a", "b"), "links")


def overlap_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of word runs overlap: doc_id, n_shingles and component_id.

    A set holds the distinct runs of ``words`` words (A-Z as a-z) of a text; a shorter
    text is one run. Documents with a Jaccard similarity of ``percent`` or more are
    linked, and component_id is the smallest doc_id that links reach, null if they reach
    none. Texts without words, and null, stand alone. Every link is found.

    Equal sets count once. Two like sets share a run among the first of both, so pairs
    meet at these runs. First each set meets only the one with most copies at each run,
    which joins large groups of near-copies without pairing their members; then those
    that are still in different groups meet. At a run that one group holds most of, the
    members of that group are only paired with the others.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_UNKNOWN)).alias("doc_id"), "text")
    # Sets take more room than their texts, so they are made anew where needed, and only their keys are kept.
    sets = rows.mapInArrow(_sets(words), "doc_id long, n_shingles long, key binary, data binary")
    known = saved(sets.drop("data"), "set-keys")
    rank, fragment = global_order(sets)
    names = known.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    schema = "key binary, size long, runs array<long>, odd binary"
    heads = sets.where("key IS NOT NULL").select("key", "data").mapInArrow(_heads(rank, percent), schema).dropDuplicates(["key"])
    heads = saved(heads.join(names, "key").withColumn("id", F.monotonically_increasing_id()), "heads")
    names = heads.select(F.col("id").alias("key"), "doc_id")

    spots = heads.select("id", F.col("size").cast("int").alias("size"), F.posexplode("runs").alias("place", "run"))
    # Most copies first, then any fixed order, so that a group of near-copies meets at the same set.
    weight = F.col("copies") + F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    hubs = heads.select("id", weight.alias("weight"), F.explode("runs").alias("run")).groupBy("run").agg(F.max_by("id", "weight").alias("hub"), F.count("*").alias("n"))
    spots = saved(spots.join(hubs.where("n > 1").drop("n"), "run"), "spots")
    stars = spots.alias("x").join(spots.where("id = hub").alias("y"), "run").where(F.expr("x.id <> y.id") & _possible(percent))
    links = _linked(stars.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")), heads, sets, fragment, percent)

    tops = groups(names, links)
    spots = spots.join(tops.select(F.col("key").alias("id"), F.col("top.key").alias("group")), "id", "left").withColumn("group", F.coalesce("group", "id"))
    held = spots.groupBy("run", "group").agg(F.count("*").alias("n")).groupBy("run").agg(F.max_by("group", "n").alias("main"), F.count("*").alias("n"))
    spots = saved(spots.join(held.where("n > 1").drop("n"), "run").select("run", "id", "size", "place", "group", (F.col("group") == F.col("main")).alias("main")), "spots")
    others = spots.where("NOT main").withColumn("main", F.explode(F.array(F.lit(True), F.lit(False))))
    meet = F.expr("x.run = y.run AND x.main = y.main AND x.group <> y.group AND (x.main OR x.id < y.id)")
    met = spots.alias("x").join(others.alias("y"), meet & _possible(percent)).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    more = _linked(met, heads, sets, fragment, percent)
    if not more.isEmpty():
        tops = joined_groups(names, tops, more)

    tops = names.join(tops, "key", "left").select(F.col("key").alias("id"), F.coalesce("top.doc_id", "doc_id").alias("top"))
    tops = heads.select("key", "id").join(tops, "id").drop("id")
    own, least = (F.nullif(c, F.lit(_UNKNOWN)) for c in (F.col("doc_id"), F.coalesce("top", "doc_id")))
    return known.join(tops, "key", "left").select(own.alias("doc_id"), "n_shingles", least.alias("component_id"))


def overlapping_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents share nearly all their three-word runs? Every link at a similarity of 0.9, as groups."""
    return overlap_groups(table(spark, root, "documents"), words=3, percent=90)
