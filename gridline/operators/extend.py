"""Merging further stores into a combined warehouse that is in use, so that the ids its users know never change.

Rows already held come first, in the order they entered, then those of the new
store. A new circuit, team or driver that matches a held one joins it and fills
its gaps; the others are added, as is every fact row. An added row keeps its id
unless the warehouse holds that id already.

Merging stores one after another gives the same rows as merging them at once:
beside each merged table the warehouse keeps the identity values with which its
rows entered, since values filled in later match nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.operators.merge import fill_missing, parents_first, remap_key, resolve_entities
from gridline.schema import TableSpec
from gridline.session import shared_dir
from gridline.sources.versions import publish, read_version

#: Tables kept beside the merged ones: the identity values with which rows entered, and what became of every id.
IDENTITY, IDS = "{}_identity", "row_ids"
_ENTRY = ("arrival", "season", "entered", "id")


def _bounds(held: Mapping[str, DataFrame], store: Mapping[str, DataFrame]) -> dict[str, tuple[int, int, int]]:
    """Per table: the largest held id, and the store's smallest and largest; one small job for all."""
    parts = [side[t].agg(F.min("id").alias("low"), F.max("id").alias("high")).select(F.lit(t).alias("t"), F.lit(k).alias("k"), "low", "high")
             for t in store for k, side in enumerate((held, store))]
    found = {(r["t"], r["k"]): (r["low"], r["high"]) for r in reduce(DataFrame.unionByName, parts).collect()}
    return {t: (found[t, 0][1] or 0, found[t, 1][0] or 0, found[t, 1][1] or 0) for t in store}


def _kept_or_new(ids: DataFrame, held: DataFrame, bounds: tuple[int, int, int]) -> DataFrame:
    """(old_id, id) for rows to add: their own id where it is free, else one beyond all ids of both sides."""
    top, low, high = bounds
    taken = held.where(F.col("id").between(low, high)).select(F.col("id").alias("old_id"), F.lit(True).alias("taken"))
    moved = F.col("old_id") + F.lit(max(top, high) + 1 - low)
    return ids.join(taken, "old_id", "left").select(*ids.columns, F.when(F.col("taken"), moved).otherwise(F.col("old_id")).alias("id"))


def _merge_entities(
    spec: TableSpec, held: DataFrame, identity: DataFrame, rows: DataFrame, arrival: int, bounds: tuple[int, int, int]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The merged table, its identity values, and per row of the store (old_id, id, added, filled)."""
    top, low, _ = bounds
    # While they are matched, the store's rows carry numbers above every held id.
    shift = top + 1 - low
    incoming = rows.withColumn("entered", F.col("id")).withColumn("id", F.col("id") + shift).withColumn("arrival", F.lit(arrival))
    keys = incoming.select(identity.columns)
    found = resolve_entities(identity.unionByName(keys), spec, _ENTRY).where(F.col("id") > top)
    added = found.where("id = survivor_id").select((F.col("id") - shift).alias("old_id"))
    final = _kept_or_new(added, held, bounds).select((F.col("old_id") + shift).alias("survivor_id"), F.col("id").alias("final"))
    found = found.join(final, "survivor_id", "left").select(
        "id", F.coalesce("final", "survivor_id").alias("survivor_id"), (F.col("id") == F.col("survivor_id")).alias("added")).persist()

    everyone = held.select(F.lit(-1).alias("arrival"), F.col("id").alias("entered"), "*").unionByName(incoming.select("arrival", "entered", *held.columns))
    to = held.select("id", F.col("id").alias("survivor_id")).unionByName(found.select("id", "survivor_id"))
    merged = fill_missing(everyone, to, _ENTRY).select(held.columns)

    values = [c for c in held.columns if c not in ("id", "season")]
    first = [F.min_by("id", F.when(F.col(c).isNotNull(), F.struct(*_ENTRY))).alias(f"_{c}") for c in values]
    givers = everyone.join(to, "id").groupBy("survivor_id").agg(*first)
    gave = F.concat_ws(",", *[F.when(F.col(f"_{c}") == F.col("id"), F.lit(c)) for c in values])
    ids = found.join(givers, "survivor_id", "left").select(
        (F.col("id") - shift).alias("old_id"), F.col("survivor_id").alias("id"), "added", F.when(F.col("added"), "").otherwise(gave).alias("filled"))
    entered = keys.join(found.where("added").select("id", "survivor_id"), "id").withColumn("id", F.col("survivor_id"))
    return merged, identity.unionByName(entered.select(identity.columns)), ids


def merge_into(
    spark: SparkSession, root: str, store: Mapping[str, DataFrame], specs: Sequence[TableSpec], reset: bool = False
) -> DataFrame:
    """Merge ``store`` into the warehouse published at ``root`` and publish the result as its next version.

    The first store, or any with ``reset``, starts the warehouse. A foreign key that
    names no row of the store becomes NULL. Held facts stay where they are; only the
    store's are written. The version also holds ``row_ids``: for every merge
    (``arrival``) and table the old and the final id of each row, whether it was added,
    the columns that it filled in the row it joined, and how many of its keys were lost.

    Returns one row per table: table_name, matched (rows that joined another), kept_ids
    and new_ids (added rows by whether their id stayed) and dangling (keys set to NULL).
    """
    shared_dir(spark)
    held = {} if reset else read_version(spark, root)
    arrival = 0 if not held else 1 + held[IDS].agg(F.max("arrival")).first()[0]
    ordered = parents_first([s for s in specs if s.name in store])
    before = {s.name: held.get(s.name, store[s.name].where("false")) for s in ordered}
    bounds = _bounds(before, {s.name: store[s.name] for s in ordered})
    whole, more, ids = {}, {}, {}
    for spec in ordered:
        name, rows, lost = spec.name, store[spec.name], F.lit(0)
        for fk in [fk for fk in spec.foreign_keys if fk.parent in ids]:
            to = ids[fk.parent].select(F.col("old_id").alias("id"), F.col("id").alias("survivor_id"))
            rows = remap_key(rows, fk.column, to, flag=f"_lost_{fk.column}")
            lost = lost + F.col(f"_lost_{fk.column}").cast("int")
        rows = rows.withColumn("_lost", lost)
        if spec.is_entity:
            keys = sorted({c for tier in spec.identity for c in tier})
            nobody = rows.where("false").select("id", "season", F.lit(0).alias("arrival"), F.col("id").alias("entered"), *keys)
            identity = held.get(IDENTITY.format(name), nobody)
            whole[name], whole[IDENTITY.format(name)], found = _merge_entities(
                spec, before[name], identity, rows.select(store[name].columns), arrival, bounds[name])
            found = found.join(rows.select(F.col("id").alias("old_id"), F.col("_lost").alias("lost")), "old_id")
        else:
            found = _kept_or_new(rows.select(F.col("id").alias("old_id"), F.col("_lost").alias("lost")), before[name], bounds[name])
            found = found.withColumn("added", F.lit(True)).withColumn("filled", F.lit(""))
        ids[name] = found.select(F.lit(name).alias("table_name"), F.lit(arrival).alias("arrival"), "old_id", "id", "added", "filled", "lost").persist()
        if not spec.is_entity:
            moved = ids[name].where("id <> old_id").select(F.col("old_id").alias("id"), F.col("id").alias("_id"))
            more[name] = rows.join(moved, "id", "left").withColumn("id", F.coalesce("_id", "id")).select(store[name].columns)
    more[IDS] = reduce(DataFrame.unionByName, ids.values())
    version = publish(spark, root, whole, more, 0 if reset else None)
    for df in ids.values():
        df.unpersist()
    rows = read_version(spark, root, version)[IDS].where(F.col("arrival") == arrival)
    same = F.col("id") == F.col("old_id")
    counts = rows.groupBy("table_name").agg(
        F.count_if(~F.col("added")).alias("matched"), F.count_if(F.col("added") & same).alias("kept_ids"),
        F.count_if(F.col("added") & ~same).alias("new_ids"), F.sum("lost").alias("dangling"))
    names = spark.createDataFrame([(s.name,) for s in ordered], "table_name string")
    return names.join(counts, "table_name", "left").fillna(0)
