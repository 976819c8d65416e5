"""Merging season stores into one warehouse.

Entity tables (circuits, teams, drivers) collapse repeated rows into one
survivor per group; fact tables are appended unchanged and only their
foreign keys are rewritten to survivors. Priority is (season, id) ascending:
earlier stores win.

Identity with one match tier is a plain group-by: the survivor is the first
row of each key. Identity with several tiers (drivers: abbreviation, else
name with car number) depends on order, because a row is compared with
survivors only and a row that joined adds no alias. It is settled in rounds:
each round decides every row whose earlier candidates are all decided, using
running window aggregates per key; the earliest undecided row is always
decided, and in practice a handful of rounds settle a whole table. Each
round's state is checkpointed to the shared folder to cut lineage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridline import functions as G
from gridline.schema import TableSpec
from gridline.session import shared_dir

ORDER = ("season", "id")


def _key_present(cols: Sequence[str], df_cols: Mapping[str, Column]) -> Column:
    cond = None
    for c in cols:
        cond = df_cols[c].isNotNull() if cond is None else cond & df_cols[c].isNotNull()
    return cond


def survivors_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = ORDER, null_safe: Sequence[str] = ()
) -> DataFrame:
    """(id, survivor_id): rows with equal ``key`` collapse to the first in ``order``.

    A NULL in a key column never matches, so such a row survives alone,
    except in ``null_safe`` columns, where NULL equals NULL.
    """
    prio = F.struct(*order)
    strict = [c for c in key if c not in null_safe]
    present = _key_present(strict, {c: F.col(c) for c in strict}) if strict else F.lit(True)
    keyed = df.where(present)
    first = keyed.groupBy(*key).agg(F.min_by("id", prio).alias("survivor_id"))
    f = first.select(*[F.col(c).alias(f"_f_{c}") for c in key], "survivor_id")
    cond = None
    for c in key:
        term = keyed[c].eqNullSafe(f[f"_f_{c}"]) if c in null_safe else keyed[c] == f[f"_f_{c}"]
        cond = term if cond is None else cond & term
    matched = keyed.join(f, cond, "inner").select("id", "survivor_id")
    alone = df.where(~present).select("id", F.col("id").alias("survivor_id"))
    return matched.unionByName(alone)


MAP_SCHEMA = "id long, survivor_id long"


def resolve_tiered(
    df: DataFrame,
    tiers: Sequence[Sequence[str]],
    order: Sequence[str] = ORDER,
) -> DataFrame:
    """(id, survivor_id) under ordered, tiered matching against survivors.

    Rows are taken in ``order``. A row joins the earliest survivor equal on the
    first tier whose key it has (non-NULL); failing any match on that tier it
    tries the next; with no match at all it becomes a survivor. Empty strings
    should be turned into NULL by the caller where they must not match.
    """
    spark = df.sparkSession
    shared_dir(spark)
    tier_cols = [[f"_k{t}_{i}" for i in range(len(cols))] for t, cols in enumerate(tiers)]
    base = df.select(
        "id", *[c for c in order if c != "id"],
        *[F.col(src).alias(dst) for cols, names in zip(tiers, tier_cols) for src, dst in zip(cols, names)],
    )
    prio = F.struct(*[F.col(c) for c in order])
    state = base.withColumn("_status", F.lit(None).cast("string")).withColumn(
        "survivor_id", F.lit(None).cast("long")
    ).checkpoint()
    windows = []
    for names in tier_cols:
        present = _key_present(names, {n: F.col(n) for n in names})
        # Rows without a key get a partition of their own instead of one shared NULL partition.
        part = [present] + [F.when(present, F.col(n)) for n in names] + [F.when(~present, F.col("id"))]
        windows.append((present, Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)))

    undecided = None
    while undecided != 0:
        status = F.col("_status")
        cols = []
        for t, (present, w) in enumerate(windows):
            cols.append(F.when(present, F.min(F.when(status == "S", prio)).over(w)).alias(f"_s{t}"))
            cols.append(F.when(present, F.min(F.when(status.isNull(), prio)).over(w)).alias(f"_u{t}"))
        scored = state.select("*", *cols)
        decision = F.lit("S")
        target = F.col("id")
        # Build from the last tier back so that earlier tiers take precedence.
        for t in reversed(range(len(windows))):
            s, u = F.col(f"_s{t}"), F.col(f"_u{t}")
            joins = s.isNotNull() & (u.isNull() | (u > s))
            waits = u.isNotNull()
            decision = F.when(joins, F.lit("J")).when(waits, F.lit(None).cast("string")).otherwise(decision)
            target = F.when(joins, s["id"]).when(waits, F.lit(None).cast("long")).otherwise(target)
        updated = scored.select(
            *base.columns,
            F.coalesce(status, decision).alias("_status"),
            F.coalesce(F.col("survivor_id"), target).alias("survivor_id"),
        )
        state = updated.checkpoint()
        before, undecided = undecided, state.where(F.col("_status").isNull()).count()
        if undecided and undecided == before:
            raise RuntimeError("entity resolution did not settle")
    return state.select("id", "survivor_id")


def resolve_entities(df: DataFrame, spec: TableSpec, order: Sequence[str] = ORDER) -> DataFrame:
    """(id, survivor_id) for an entity table by its identity tiers.

    When the spec says blanks do not match, '' in a key column is treated like NULL.
    """
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    used = sorted({c for tier in spec.identity for c in tier})
    cleaned = df.select("id", *[c for c in order if c != "id"],
                        *[G.blank_to_null(c).alias(c) if c in string_cols and not spec.blank_matches else F.col(c)
                          for c in used])
    if len(spec.identity) == 1:
        return survivors_by_key(cleaned, spec.identity[0], order, spec.null_safe)
    return resolve_tiered(cleaned, spec.identity, order)


def fill_missing(df: DataFrame, id_map: DataFrame, order: Sequence[str] = ORDER) -> DataFrame:
    """One row per survivor: its own values, NULLs filled from the first later duplicate with a value.

    The survivor is the earliest row of its group, so per column the result is
    the first non-NULL value in priority order; '' counts as a value.
    """
    prio = F.struct(*order)
    joined = df.join(id_map, "id", "inner")
    value_cols = [c for c in df.columns if c not in ("id",)]
    aggs = [
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), prio)).alias(c) for c in value_cols if c != "season"
    ]
    out = joined.groupBy("survivor_id").agg(F.min_by("season", prio).alias("season"), *aggs)
    return out.select(F.col("survivor_id").alias("id"), *[c for c in df.columns if c != "id"])


def remap_key(child: DataFrame, fk: str, id_map: DataFrame, flag: str | None = None) -> DataFrame:
    """Rewrite ``fk`` through ``id_map`` (id -> survivor_id).

    NULL stays NULL; a value that names no parent row becomes NULL, and when
    ``flag`` is given that column marks such dangling references.
    """
    m = id_map.select(F.col("id").alias("_old"), F.col("survivor_id").alias("_new"))
    joined = child.join(m, child[fk] == F.col("_old"), "left")
    cols = []
    for c in child.columns:
        cols.append(F.col("_new").alias(c) if c == fk else child[c])
    if flag is not None:
        cols.append((child[fk].isNotNull() & F.col("_new").isNull()).alias(flag))
    return joined.select(*cols)


def parents_first(specs: Sequence[TableSpec]) -> list[TableSpec]:
    """Specs ordered so that every parent precedes its children; a key cycle is an error."""
    by_name = {s.name: s for s in specs}
    done: list[TableSpec] = []
    seen: set[str] = set()
    visiting: set[str] = set()

    def visit(name: str) -> None:
        if name in seen:
            return
        if name in visiting:
            raise ValueError(f"foreign keys form a cycle through {name!r}")
        visiting.add(name)
        for fk in by_name[name].foreign_keys:
            if fk.parent in by_name and fk.parent != name:
                visit(fk.parent)
            elif fk.parent == name:
                raise ValueError(f"table {name!r} references itself")
        visiting.discard(name)
        seen.add(name)
        done.append(by_name[name])

    for s in specs:
        visit(s.name)
    return done


def merge_warehouses(
    wh: Mapping[str, DataFrame], specs: Sequence[TableSpec], out_root: str
) -> DataFrame:
    """Merge season stores into ``out_root``: one Parquet directory per table, plus id maps.

    Parents are resolved before children. Entity tables collapse to survivors
    with gaps filled; foreign keys naming an entity table are rewritten to
    survivors (dangling ones become NULL). Fact tables keep every row and id.
    Returns one row per table: table_name, rows (after the merge) and dangling
    (foreign-key values set to NULL).
    """
    spark = next(iter(wh.values())).sparkSession
    maps: dict[str, str] = {}
    report = []
    for spec in parents_first(specs):
        source = wh[spec.name]
        df = source
        remapped = [fk.column for fk in spec.foreign_keys if fk.parent in maps]
        for col in remapped:
            parent = next(fk.parent for fk in spec.foreign_keys if fk.column == col)
            df = remap_key(df, col, spark.read.schema(MAP_SCHEMA).parquet(maps[parent]))
        table_path = f"{out_root}/{spec.name}"
        if spec.is_entity:
            map_path = f"{out_root}/_id_maps/{spec.name}"
            resolve_entities(df, spec).write.mode("overwrite").parquet(map_path)
            maps[spec.name] = map_path
            df = fill_missing(df, spark.read.schema(MAP_SCHEMA).parquet(map_path))
        df.hint("rebalance", "season").write.mode("overwrite").partitionBy("season").parquet(table_path)
        written = spark.read.schema(df.schema).parquet(table_path)
        # A reference was nulled exactly when it was set before and is NULL after.
        before = [F.count(F.col(c)).alias(f"_b{i}") for i, c in enumerate(remapped)]
        after = [F.count(F.col(c)).alias(f"_a{i}") for i, c in enumerate(remapped)]
        name = F.lit(spec.name).alias("table_name")
        rows = written.agg(F.count(F.lit(1)).alias("rows"), *after).select(name, "*")
        if remapped:
            counts = rows.join(source.agg(*before).select(name, "*"), "table_name", "inner")
            dangling = sum((F.col(f"_b{i}") - F.col(f"_a{i}") for i in range(len(remapped))), F.lit(0))
        else:
            counts, dangling = rows, F.lit(0)
        report.append(counts.select(
            "table_name", F.col("rows").cast("bigint"), dangling.cast("bigint").alias("dangling")
        ))
    out = report[0]
    for part in report[1:]:
        out = out.unionByName(part)
    return out


def rekey_stores(
    wh: Mapping[str, DataFrame], specs: Sequence[TableSpec], store: str = "source_rank"
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Tables whose ids no longer collide between stores, and per table a map (``store``, old_id, id).

    Each store's ids of a table move as a block behind those of the stores before
    it, so keys are rewritten by an addition, without a join. A key outside its
    parent's block names no row and becomes NULL. The driver sees one row per
    store and table.
    """
    moves: dict[str, tuple[Column, Column, Column]] = {}
    for spec in specs:
        ranges = wh[spec.name].groupBy(store).agg(F.min("id").alias("low"), F.max("id").alias("high"))
        free, low, high, shift = 1, [], [], []
        for r in ranges.where(F.col("low").isNotNull() & F.col(store).isNotNull()).orderBy(store).collect():
            for pairs, value in ((low, r["low"]), (high, r["high"]), (shift, free - r["low"])):
                pairs += [F.lit(r[store]), F.lit(value).cast("long")]
            free += r["high"] - r["low"] + 1
        nothing = F.lit(None).cast("long")
        moves[spec.name] = tuple(F.create_map(*x)[F.col(store)] if x else nothing for x in (low, high, shift))

    def moved(column: str, table: str) -> Column:
        low, high, shift = moves[table]
        return F.when(F.col(column).between(low, high), F.col(column) + shift)

    tables, maps = {}, {}
    for spec in specs:
        parents = {"id": spec.name} | {fk.column: fk.parent for fk in spec.foreign_keys}
        df = wh[spec.name]
        tables[spec.name] = df.select(*[moved(c, parents[c]).alias(c) if c in parents else F.col(c)
                                        for c in df.columns if c != store or c == "season"])
        maps[spec.name] = df.select(F.col(store), F.col("id").alias("old_id"), moved("id", spec.name).alias("id"))
    return tables, maps


def merge_stores(
    wh: Mapping[str, DataFrame], specs: Sequence[TableSpec], out_root: str, store: str = "source_rank"
) -> DataFrame:
    """Merge stores whose ids were given independently; ``store`` orders them within a season.

    As ``merge_warehouses``, on new ids. Also writes ``_store_ids/<table>``, which
    maps each store's old ids to those of the merged rows; ``added`` marks rows that
    joined no earlier one.
    """
    tables, maps = rekey_stores(wh, specs, store)
    report = merge_warehouses(tables, specs, out_root)
    for spec in specs:
        ids = maps[spec.name].withColumn("added", F.lit(True))
        if spec.is_entity:
            survivors = ids.sparkSession.read.schema(MAP_SCHEMA).parquet(f"{out_root}/_id_maps/{spec.name}")
            ids = ids.join(survivors, "id").select(
                store, "old_id", F.col("survivor_id").alias("id"), (F.col("id") == F.col("survivor_id")).alias("added"))
        ids.write.mode("overwrite").parquet(f"{out_root}/_store_ids/{spec.name}")
    return report
