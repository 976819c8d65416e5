"""Exact nearest vectors by integer inner product: score histograms locate each query's k-th score, then rows are filtered."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridline.llm.common import saved, table

_BLOCK = "dim int, ids binary, rows binary, vectors binary"
_BINS = 4096
_QUERIES, _VECTORS = 256, 1024


def _unpacked(block: bytes, dim: int, n: int) -> np.ndarray:
    """The ``n`` vectors of a block, which holds small numbers in two bytes each and others in eight."""
    return np.frombuffer(block, np.int16 if len(block) == 2 * dim * n else np.float64).reshape(n, dim).astype(np.float64)


def _packed(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns rows (id, row, vector) into blocks of up to ``size`` vectors of one length, scaled to integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, vectors = (batch.column(k) for k in range(3))
            lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
            ids, rows = ids.to_numpy(zero_copy_only=False), rows.to_numpy(zero_copy_only=False)
            out = []
            for dim in np.unique(lengths[lengths > 0]):
                own = np.flatnonzero(lengths == dim)
                values = flat[starts[own][:, None] + np.arange(dim)]
                whole = np.isfinite(values).all(axis=1)
                with np.errstate(over="ignore"):
                    own, values = own[whole], np.clip(np.floor(256 * values[whole]), -1e150, 1e150)
                for at in range(0, len(own), size):
                    some, block = own[at : at + size], values[at : at + size]
                    block = block.astype(np.int16) if np.abs(block).max() < 2**15 else block
                    out.append((int(dim), ids[some].astype(np.int64).tobytes(), rows[some].astype(np.int64).tobytes(), block.tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), [pa.int32()] + [pa.binary()] * 3)], ["dim", "ids", "rows", "vectors"])

    return pack


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each pair of a query block and a block of all vectors: queries' rows and limits, vectors' ids, and scores.

    A query's score with its own row is minus infinity.
    """
    for batch in batches:
        for r in batch.to_pylist():
            of, rows = np.frombuffer(r["q_rows"], np.int64), np.frombuffer(r["rows"], np.int64)
            queries, vectors = _unpacked(r["q_vectors"], r["dim"], len(of)), _unpacked(r["vectors"], r["dim"], len(rows))
            scores = np.clip(queries @ vectors.T, -(2.0**63), 2.0**63 - 1024)
            scores[of[:, None] == rows[None, :]] = -np.inf
            limits = {x["row"]: (x["low"], x["above"]) for x in r["limits"]}
            low, above = (np.array([limits[q][k] for q in of.tolist()], float) for k in range(2))
            yield r, of, low, above, np.frombuffer(r["ids"], np.int64), scores


def _histogram(width: int, span: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of scores per query and bin of ``width``, from the top of its range of ``span`` scores down to where this block alone has enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, of, low, above, _, scores in _pairs(batches):
            out = []
            for q, row, start, seen in zip(of.tolist(), scores, low, above):
                own = np.floor((row[(row >= start) & (row < start + span)] - start) / width)
                need = int(k - seen)
                if len(own) > need:
                    own = own[own >= np.partition(own, len(own) - need)[len(own) - need]]
                found, n = np.unique(own, return_counts=True)
                out += [(q, int(b), int(c)) for b, c in zip(found, n)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64()))], ["row", "bin", "n"])

    return count


def _reached(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows over each query's k-th score; of those that tie with it, the k smallest ids of each block."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r, of, low, _, ids, scores in _pairs(batches):
            names = np.frombuffer(r["q_ids"], np.int64)
            out = []
            for name, q, row, limit in zip(names.tolist(), of.tolist(), scores, low):
                over, ties = np.flatnonzero(row > limit), np.flatnonzero(row == limit)
                ties = ties[np.argsort(ids[ties], kind="stable")[:k]] if limit > -np.inf else ties
                out += [(q, name, int(ids[i]), int(row[i])) for i in [*over, *ties] if row[i] > -np.inf]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], ["row", "query_id", "vec_id", "score"])

    return keep


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best partners of each query row among all other rows: query_id, rank, vec_id, score.

    Components count as floor(256 * x); the score is their inner product, and
    ties go to the smaller id. Each pass scores every query against every row in
    blocks. The first passes only count scores per histogram bin, narrowing each
    query's range until one bin holds its k-th score; the last one keeps the rows
    that reach it. Rows with a null id, and vectors that are null, empty or hold
    null or non-finite components, take no part. Vectors of different lengths are
    not compared. A repeated row is a row of its own, and so a partner of its
    copies. Scores are exact below 2**53; those beyond a long count as its limits.

    Query blocks and vector blocks are dealt out over a grid of slices, so that no
    task meets all of either, and vectors of one length are no hot key.
    """
    size = F.size(vector)
    rows = vectors.where(F.col(id).isNotNull() & (size > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))))
    rows = saved(rows.select(F.col(id).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    blocks = saved(rows.select("id", "row", "vector").mapInArrow(_packed(_VECTORS), _BLOCK), "vector-blocks")
    asking = rows.where("asks").select("id", "row", "vector").hint("rebalance").mapInArrow(_packed(_QUERIES), _BLOCK)
    asking = saved(asking.select("dim", *[F.col(c).alias(f"q_{c}") for c in ("ids", "rows", "vectors")], F.expr("uuid()").alias("q_block")), "query-blocks")

    most = rows.select(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.pow(F.abs(256 * x.cast("double")) + 1, F.lit(2))))).where("true").first()[0]
    # Powers of two, so that bins have exact borders at any size of score.
    reach = 1 << int(min(most or 0, 2.0**62)).bit_length()
    n_queries, n_vectors = asking.count(), blocks.count()
    # 256 blocks of queries a slice; as many slices of vectors as make the copies of both sides take the same room.
    q_slices = -(-n_queries // 256) or 1
    slices = max(1, min(n_vectors, q_slices * n_vectors * _VECTORS // (max(n_queries, 1) * _QUERIES)))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                own = np.frombuffer(r["q_rows"], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([r["q_block"]] * len(own)), pa.array(own)], ["q_block", "row"])

    known = saved(asking.select("q_block", "q_rows").mapInArrow(unpack, "q_block string, row long"), "query-rows")
    state = known.select("q_block", "row", F.lit(float(-reach)).alias("low"), F.lit(0).cast("long").alias("above"))

    def crossed(state: DataFrame) -> DataFrame:
        limits = state.groupBy("q_block").agg(F.collect_list(F.struct("row", "low", "above")).alias("limits"))
        queries = asking.join(limits, "q_block").withColumn("q_slice", F.pmod(F.xxhash64("q_block"), F.lit(q_slices))).drop("q_block")
        queries = queries.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
        vectors = blocks.withColumn("slice", F.pmod(F.xxhash64("rows"), F.lit(slices)).cast("int"))
        vectors = vectors.withColumn("q_slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(q_slices - 1).cast("long"))))
        return queries.hint("merge").join(vectors, ["dim", "slice", "q_slice"])

    width = 2 * reach
    while width > 1:
        span, width = width, -(-width // _BINS)
        counts = crossed(state).mapInArrow(_histogram(width, span, k), "row long, bin int, n long").groupBy("row", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("row").orderBy(F.desc("bin"))
        counts = counts.withColumn("upto", F.sum("n").over(down))
        # The first bin from the top at which the count is reached; without one, all rows are wanted.
        found = counts.join(state.select("row", "above"), "row").where("above + upto >= {} AND above + upto - n < {}".format(k, k))
        found = found.select("row", "bin", (F.col("above") + F.col("upto") - F.col("n")).alias("now"))
        state = saved(
            state.join(found, "row", "left").select("q_block", "row", F.when(F.col("bin").isNotNull(), F.col("low") + F.col("bin") * F.lit(float(width))).otherwise(float("-inf")).alias("low"), F.coalesce("now", "above").alias("above")),
            "score-ranges",
        )
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    kept = crossed(state).mapInArrow(_reached(k), "row long, query_id long, vec_id long, score long")
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Which vectors are most like each 50th one? Its five highest scores over the whole table."""
    return top_scores(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
