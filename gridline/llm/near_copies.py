"""Near-copies by MinHash: an LSH forest proposes pairs, full shingle sets confirm them, links join documents into groups."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm.common import mixed, saved, sought, table, tidy, word_hashes

_TREES, _DEPTH = 16, 8
#: Two texts meet in a tree if their first so many of its hashes agree.
_LEAST = 4
#: How much less often than linked sets do, on average, the marks of two sets may agree: over three standard errors.
_SLACK = 0.09
#: Null ids are numbered from here on by their text, after all real ones.
_UNNAMED = 2**63 - 2**41


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text its distinct runs of ``words`` words as sorted 64-bit hashes; a shorter text is one run."""
    hashes, bounds, _ = word_hashes(texts)
    for start, end in zip(bounds[:-1], bounds[1:]):
        own = hashes[start:end]
        n = max(len(own) - words + 1, min(len(own), 1))
        runs = np.full(n, min(len(own), words), np.uint64)
        for k in range(min(words, len(own))):
            runs = mixed(runs * np.uint64(0x9E3779B97F4A7C15) + own[k : k + n])
        yield np.unique(runs)


def _signature(shingles: np.ndarray) -> bytes:
    """The least of each of 128 hash orders over the set, 16 bits of each; then one more bit of each, 16 bytes of marks."""
    factors = np.random.default_rng(11).integers(1, 2**31, _TREES * _DEPTH).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    low, high = (shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        orders = factors[:, None] * low[None, at : at + 4096]
        orders ^= high[None, at : at + 4096]
        orders *= np.uint32(0x85EBCA6B)
        np.minimum(least, orders.min(axis=1), out=least)
    least = mixed(least.astype(np.uint64))
    return (least >> np.uint64(48)).astype(">u2").tobytes() + np.packbits((least & np.uint64(1)).astype(bool)).tobytes()


def _sketches(words: int, signed: bool) -> callable:
    @tidy
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = list(shingle_sets(part.column(1), words))
                keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                last = [(_signature(s) if signed else s.tobytes()) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array(last, pa.binary())], ["doc_id", "n_shingles", "key", "data"])

    return sketch


def _alike(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether marks agree nearly as often as those of linked sets do, and sizes allow a link."""
    same = 1 - np.bitwise_count(a ^ b).sum(axis=1) / (_TREES * _DEPTH)
    return (same >= (1 + percent / 100) / 2 - _SLACK) & (100 * np.minimum(sizes_a, sizes_b) >= percent * np.maximum(sizes_a, sizes_b))


def _marks(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, _TREES * _DEPTH // 64)


def _neighbours(reach: int, percent: int) -> callable:
    """Pairs of rows at most ``reach`` apart in a tree's order, of different groups so far, with like first hashes and marks."""

    @tidy
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: pa.RecordBatch | None = None
        for batch in batches:
            rows = pa.Table.from_batches([before, batch] if before else [batch]).combine_chunks()
            new = len(before) if before else 0
            region, keys, groups = (rows[c].to_pylist() for c in ("place", "key", "group"))
            groups = np.unique(np.array([x.hex() for x in groups]), return_inverse=True)[1]
            region = np.unique(np.array([x[: 2 * _LEAST].hex() for x in region]), return_inverse=True)[1] * _TREES + rows["tree"].to_numpy()
            marks, sizes = _marks(rows["marks"]), rows["n_shingles"].to_numpy()
            found = set()
            for step in range(1, min(reach, len(rows) - 1) + 1):
                i = np.arange(max(0, new - step), len(rows) - step)
                i = i[(region[i] == region[i + step]) & (groups[i] != groups[i + step])]
                i = i[_alike(marks[i], marks[i + step], sizes[i], sizes[i + step], percent)]
                found.update((min(keys[x], keys[x + step]), max(keys[x], keys[x + step])) for x in i.tolist())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found)], ["a", "b"])
            before = rows.slice(max(0, len(rows) - reach)).combine_chunks().to_batches()[0]

    return pair


def _crowded(sets: DataFrame) -> DataFrame:
    """The trees in which a document's set may have neighbours, as ``trees``: most regions hold one set.

    Regions go by a hash here, so that little is shuffled of the many sets that stand alone.
    """
    region = F.xxhash64("tree", F.expr(f"substring(data, tree * {2 * _DEPTH} + 1, {2 * _LEAST})")).alias("region")
    spots = sets.select("doc_id", "data", F.explode(F.sequence(F.lit(0), F.lit(_TREES - 1))).alias("tree")).select("doc_id", "tree", region)
    shared = spots.groupBy("region").count().where("count > 1")
    return spots.join(shared, "region", "left_semi").groupBy("doc_id").agg(F.collect_set("tree").alias("trees"))


def _near_hub(percent: int) -> callable:
    @tidy
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = _alike(_marks(batch.column("marks")), _marks(batch.column("hub_marks")), batch.column("n_shingles").to_numpy(), batch.column("hub_size").to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    return keep


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share enough."""

    @tidy
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("a_set"), batch.column("b_set")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good))

    joined = pairs.join(sets.select(F.col("key").alias("a"), F.col("data").alias("a_set")), "a").join(sets.select(F.col("key").alias("b"), F.col("data").alias("b_set")), "b")
    return joined.select("a", "b", "a_set", "b_set").mapInArrow(check, "a binary, b binary")


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (mixed(shingles) >> np.uint64(44)).astype(np.int64)


def _frequencies(sets: DataFrame) -> np.ndarray:
    """About how many sets hold a shingle, by a slot of its hash: a fixed number of counts at any size."""

    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 20, np.int64)
        for batch in batches:
            for x in batch.column(0):
                np.add.at(total, _slots(np.frombuffer(x.as_buffer(), np.uint64)), 1)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["slot", "n"])

    found = sets.select("data").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << 20, np.int64)
    out[found["slot"].to_numpy()] = found["n"].to_numpy()
    return out


def _rarest(frequencies: np.ndarray, percent: int) -> callable:
    """Each set's rarest shingles, one of which any like set must share, with their places from the rarest on.

    ``short`` marks those that suffice where the set is the smaller of the two.
    """

    @tidy
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, rows, places, short = [], [], [], []
            for i, x in enumerate(batch.column("data")):
                own = np.frombuffer(x.as_buffer(), np.uint64)
                n = len(own)
                most = n + 1 - -(-percent * n // 100)
                few = n + 1 - -(-2 * percent * n // (100 + percent))
                tokens.append(own[np.lexsort((own, frequencies[_slots(own)]))[:most]])
                rows.append(np.full(len(tokens[-1]), i))
                places.append(np.arange(len(tokens[-1])))
                short.append(places[-1] < few)
            if tokens:
                rows = pa.array(np.concatenate(rows))
                columns = [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(places)), pa.array(np.concatenate(short))]
                yield pa.RecordBatch.from_arrays([*columns, *(batch.column(c).take(rows) for c in ("key", "group", "size"))], ["token", "place", "short", "key", "group", "size"])

    return pick


def _all_pairs(sets: DataFrame, tops: DataFrame, percent: int) -> DataFrame:
    """Every pair of sets from different groups so far that can be alike, by the rarest shingles they share."""
    known = sets.select("key", "data", (F.length("data") / 8).cast("long").alias("size")).join(tops.select("key", F.col("top.key").alias("group")), "key", "left")
    known = known.withColumn("group", F.coalesce("group", "key")).where("size > 0")
    spots = saved(known.mapInArrow(_rarest(_frequencies(sets), percent), "token long, place long, short boolean, key binary, group binary, size long"), "rarest")
    several = spots.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("token")
    spots = saved(spots.join(several, "token"), "rarest")
    less, more = spots.where("short").alias("x"), spots.alias("y")
    smaller = "(x.size < y.size OR x.size = y.size AND x.key < y.key)"
    enough = f"{100 + percent} * least(x.size - x.place, y.size - y.place) >= {percent} * (x.size + y.size)"
    pairs = less.join(more, F.expr(f"x.token = y.token AND x.group <> y.group AND {smaller} AND {enough}"))
    return pairs.select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()


def groups(names: DataFrame, links: DataFrame) -> DataFrame:
    """Each linked ``key`` with the least (doc_id, key) it is connected to, as ``top``.

    Labels spread along links and then jump to their label's label, so the
    number of rounds grows with the logarithm of a chain's length.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    own = F.struct("doc_id", "key")
    tops = saved(names.join(both.select(F.col("a").alias("key")).distinct(), "key").select("key", own.alias("top")), "groups")
    while True:
        heard = both.join(tops.select(F.col("key").alias("a"), "top"), "a").groupBy(F.col("b").alias("key")).agg(F.min("top").alias("heard"))
        spread = tops.join(heard, "key").select("key", F.col("top").alias("old"), F.least("top", "heard").alias("top"))
        above = tops.select(F.col("key").alias("at"), F.col("top").alias("next"))
        new = saved(spread.join(above, F.col("top.key") == F.col("at")).select("key", "old", F.least("top", "next").alias("top")), "groups")
        tops = new.select("key", "top")
        if new.where("old <> top").isEmpty():
            return tops


def joined_groups(names: DataFrame, tops: DataFrame, links: DataFrame) -> DataFrame:
    """``tops`` once ``links`` have joined more of its groups.

    Each group so far counts as one key, so few links take few rounds, whatever was linked before.
    """
    now, ends = tops.select("key", F.col("top.key").alias("now")), links.select("a", "b")
    for end in ("a", "b"):
        ends = ends.join(now.withColumnRenamed("key", end), end, "left").withColumn(end, F.coalesce("now", end)).drop("now")
    new = groups(names, saved(ends.where("a <> b").distinct(), "links")).select(F.col("key").alias("was"), F.col("top").alias("new"))
    moved = tops.join(new, F.col("top.key") == F.col("was"), "full_outer")
    return saved(moved.select(F.coalesce("key", "was").alias("key"), F.coalesce("new", "top").alias("top")), "groups")


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by like texts: doc_id, n_shingles, component_id and kept.

    Texts are compared as sets of distinct runs of ``words`` words (A-Z as a-z);
    those with a Jaccard similarity of ``percent`` or more are linked.
    component_id is the smallest doc_id that links reach, and kept marks that
    document. Texts without words, and null, stand alone. A document without an id
    links others as any does; component_id is null where links reach no id.

    Equal sets are joined first and count once. In each tree of the forest, sets
    sorted by signature meet those with the longest common prefix, however deep
    that is in their region, and the set with most copies in the region. While a
    round finds new links for more than one set in a hundred, the next one looks
    twice as far. The links that are then left between sets of the forest are found exactly, by the
    rarest shingles that like sets must share.
    """
    unnamed = F.lit(_UNNAMED) + F.pmod(F.xxhash64("text"), F.lit(2**40))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("doc_id"), "text")
    sketches = saved(rows.mapInArrow(_sketches(words, True), "doc_id long, n_shingles long, key binary, data binary"), "sketches")
    sets = sketches.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("data").alias("data"))
    names = saved(sets, "distinct-sets")
    marks = F.expr(f"substring(data, {2 * _TREES * _DEPTH + 1})").alias("marks")
    spots = names.join(_crowded(names), "doc_id").select("key", "doc_id", "copies", "n_shingles", marks, "data", F.explode("trees").alias("tree"))
    spots = spots.withColumn("place", F.expr(f"substring(data, tree * {2 * _DEPTH} + 1, {2 * _DEPTH})")).drop("data")
    region = F.expr(f"substring(place, 1, {2 * _LEAST})").alias("region")
    # Of each region the set with most copies; a region that holds one set has no neighbours.
    hubs = spots.groupBy("tree", region).agg(F.max(F.struct("copies", "key", "n_shingles", "marks")).alias("hub"), F.count("*").alias("n"))
    busy = saved(spots.withColumn("region", region).join(hubs.where("n > 1").drop("n"), ["tree", "region"]).drop("copies", "region"), "forest")

    near_hub = busy.where("key <> hub.key").select(F.least("key", "hub.key").alias("a"), F.greatest("key", "hub.key").alias("b"), "n_shingles", "marks", F.col("hub.n_shingles").alias("hub_size"), F.col("hub.marks").alias("hub_marks"))
    pairs = saved(near_hub.mapInArrow(_near_hub(percent), "a binary, b binary").distinct(), "pairs")

    met = saved(busy.select("doc_id").distinct(), "met")
    sets = rows.join(sought(met), "doc_id", "left_semi").mapInArrow(_sketches(words, False), "doc_id long, n_shingles long, key binary, data binary")
    sets = saved(sets.where("key IS NOT NULL").dropDuplicates(["key"]), "shingles")
    tops = groups(names, saved(_confirmed(pairs, sets, percent), "links"))
    ordered = busy.select("tree", "place", "key", "n_shingles", "marks")
    reach, seen, few = 4, pairs, sets.count() // 100
    while True:
        known = ordered.join(tops.select("key", F.col("top.key").alias("group")), "key", "left").withColumn("group", F.coalesce("group", "key"))
        known = known.repartitionByRange("tree", "place", "key").sortWithinPartitions("tree", "place", "key").select("tree", "place", "key", "group", "n_shingles", "marks")
        pairs = saved(known.mapInArrow(_neighbours(reach, percent), "a binary, b binary").distinct().join(seen, ["a", "b"], "left_anti"), "pairs")
        more = saved(_confirmed(pairs, sets, percent), "links")
        found = more.count()
        if found:
            tops = joined_groups(names, tops, more)
        if found <= few:
            break
        seen, reach = seen.union(pairs), 2 * reach

    more = saved(_confirmed(_all_pairs(sets, tops, percent), sets, percent), "links")
    if not more.isEmpty():
        tops = joined_groups(names, tops, more)

    tops = names.join(tops, "key", "left").select("key", F.coalesce("top.doc_id", "doc_id").alias("top"))
    own, least = (F.when(c < _UNNAMED, c) for c in (F.col("doc_id"), F.coalesce("top", "doc_id")))
    found = sketches.drop("data").join(tops, "key", "left").select(own.alias("doc_id"), "n_shingles", least.alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near-copies of each other? Three-word runs, similarity 0.85; one document of each group is kept."""
    return near_copy_groups(table(spark, root, "documents"), words=3, percent=85)
