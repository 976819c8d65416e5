"""Completeness audit of a warehouse, per session and per season store.

Every child table is aggregated once by ``session_id`` and left-joined to the
sessions, so the audit is a handful of partial aggregations plus joins whose
sides are one row per session; no correlated subquery and no per-session loop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridline.schema import WAREHOUSE_TABLES, TableSpec

Warehouse = Mapping[str, DataFrame]

ERRORS = ("Missing Circuit", "No Results", "No Teams", "No Drivers", "No Weather", "No Laps")


def laps_with_telemetry(wh: Warehouse) -> DataFrame:
    """Distinct (session_id, driver_id) of laps that at least one telemetry sample names."""
    t = wh["telemetry"]
    named = t.where(t.lap_id.isNotNull()).select(t.lap_id.alias("_lap")).distinct()
    l = wh["laps"]
    return (
        l.join(named, l.id == F.col("_lap"), "left_semi")
        .select("session_id", "driver_id")
        .where(F.col("session_id").isNotNull() & F.col("driver_id").isNotNull())
        .distinct()
    )


def drivers_without_telemetry(wh: Warehouse) -> DataFrame:
    """Distinct result (session_id, driver_id) with no telemetry on any of their laps in that session."""
    r = wh["results"]
    pairs = r.select("session_id", "driver_id").where(
        F.col("session_id").isNotNull() & F.col("driver_id").isNotNull()
    ).distinct()
    return pairs.join(laps_with_telemetry(wh), ["session_id", "driver_id"], "left_anti")


def sessions_missing_circuit(wh: Warehouse) -> DataFrame:
    """Sessions whose circuit reference is NULL ('null') or names no circuit ('dangling')."""
    s, c = wh["sessions"], wh["circuits"]
    ids = c.select(F.col("id").alias("_cid")).distinct()
    dangling = s.where(s.circuit_id.isNotNull()).join(ids, s.circuit_id == F.col("_cid"), "left_anti")
    return (
        s.where(s.circuit_id.isNull()).select(s.id.alias("session_id"), "circuit_id", F.lit("null").alias("reason"))
        .unionByName(dangling.select(F.col("id").alias("session_id"), "circuit_id", F.lit("dangling").alias("reason")))
    )


def session_counts(wh: Warehouse) -> DataFrame:
    """Per session: circuit_exists, result, team, driver, weather and lap counts and missing telemetry."""
    s = wh["sessions"]
    circuits = wh["circuits"].select(F.col("id").alias("circuit_id"), F.lit(1).alias("circuit_exists")).distinct()
    r = wh["results"]
    results = r.where(r.session_id.isNotNull()).groupBy(r.session_id.alias("id")).agg(
        F.count(F.lit(1)).alias("result_count"),
        F.count_distinct(r.team_id).alias("team_count"),
        F.count_distinct(r.driver_id).alias("driver_count"),
    )
    w = wh["weather"]
    weather = w.where(w.session_id.isNotNull()).groupBy(w.session_id.alias("id")).agg(
        F.count(F.lit(1)).alias("weather_count")
    )
    l = wh["laps"]
    laps = l.where(l.session_id.isNotNull()).groupBy(l.session_id.alias("id")).agg(F.count(F.lit(1)).alias("lap_count"))
    missing = drivers_without_telemetry(wh).groupBy(F.col("session_id").alias("id")).agg(
        F.count(F.lit(1)).alias("missing_telemetry")
    )
    out = (
        s.select("id", "event_name", "session_name", "circuit_id")
        .join(circuits, "circuit_id", "left")
        .join(results, "id", "left")
        .join(weather, "id", "left")
        .join(laps, "id", "left")
        .join(missing, "id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        F.col("id").alias("session_id"),
        "event_name",
        "session_name",
        F.coalesce("circuit_exists", F.lit(0)).cast("int").alias("circuit_exists"),
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in
          ("result_count", "team_count", "driver_count", "weather_count", "lap_count", "missing_telemetry")],
    )


def audit(wh: Warehouse) -> DataFrame:
    """Session counts plus a status: 'OK' or 'FAIL (reason, ...)' with reasons in a fixed order."""
    counts = session_counts(wh)
    c = F.col
    errors = F.array_compact(F.array(
        F.when(c("circuit_exists") == 0, F.lit(ERRORS[0])),
        F.when(c("result_count") == 0, F.lit(ERRORS[1])),
        F.when(c("team_count") == 0, F.lit(ERRORS[2])),
        F.when(c("driver_count") == 0, F.lit(ERRORS[3])),
        F.when(c("weather_count") == 0, F.lit(ERRORS[4])),
        F.when(c("lap_count") == 0, F.lit(ERRORS[5])),
        F.when(c("result_count") > 0,
               F.when(c("missing_telemetry") == c("driver_count"), F.lit("No Telemetry"))
               .when(c("missing_telemetry") > 0,
                     F.format_string("Missing Telemetry (%d/%d drivers)", c("missing_telemetry"), c("driver_count")))),
    ))
    status = F.when(F.size(errors) == 0, F.lit("OK")).otherwise(
        F.concat(F.lit("FAIL ("), F.array_join(errors, ", "), F.lit(")"))
    )
    return counts.withColumn("status", status)


def verdict(report: DataFrame) -> DataFrame:
    """One row: passed only when every session is OK (no sessions passes), with counts."""
    failed = F.sum(F.when(F.col("status") != "OK", 1).otherwise(0))
    return report.agg(
        F.coalesce(failed, F.lit(0)).cast("bigint").alias("failed"),
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
    ).select((F.col("failed") == 0).alias("passed"), "sessions", "failed")


def audit_season_stores(wh: Warehouse, tables: tuple[str, ...] = WAREHOUSE_TABLES) -> DataFrame:
    """Per season store: its sessions, failed sessions, verdict and the warehouse tables it lacks."""
    present = None
    for t in tables:
        seasons = wh[t].select("season").where(F.col("season").isNotNull()).distinct().select(
            "season", F.lit(t).alias("table_name")
        )
        present = seasons if present is None else present.unionByName(seasons)
    expected = F.array(*[F.lit(t) for t in sorted(tables)])
    stores = present.groupBy("season").agg(F.collect_set("table_name").alias("_present"))
    report = audit(wh).select("session_id", "status")
    s = wh["sessions"].select(F.col("id").alias("session_id"), "season")
    per_season = s.join(report, "session_id", "left").groupBy("season").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.when(F.col("status") != "OK", 1).otherwise(0)).alias("failed"),
    )
    out = stores.join(per_season, "season", "left")
    return out.select(
        F.col("season").cast("int").alias("season"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        (F.coalesce("failed", F.lit(0)) == 0).alias("passed"),
        F.array_join(F.array_sort(F.array_except(expected, F.col("_present"))), ", ").alias("absent_tables"),
    )


def audit_sources(wh: Warehouse, specs: Sequence[TableSpec], store: str = "source_rank") -> DataFrame:
    """Per store its sessions and how many fail the audit, each store judged by its own rows only.

    Stores number their rows independently, so ids count as pairs of store and id.
    """
    apart = {}
    for spec in specs:
        keys = {fk.column: F.when(F.col(fk.column).isNotNull(), F.struct(store, fk.column)) for fk in spec.foreign_keys}
        apart[spec.name] = wh[spec.name].withColumns(keys | {"id": F.struct(store, "id")})
    return audit(apart).groupBy(F.col(f"session_id.{store}").alias(store)).agg(
        F.count("*").alias("sessions"), F.count_if(F.col("status") != "OK").alias("failed"))


def duplicate_session_loads(wh: Warehouse) -> DataFrame:
    """Sessions loaded more than once: same season, event, session name and date under different ids."""
    keys = ["season", "event_name", "session_name", "date"]
    s = wh["sessions"]
    cond = None
    for k in keys:
        cond = s[k].isNotNull() if cond is None else cond & s[k].isNotNull()
    return (
        s.where(cond)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.array_sort(F.collect_list("id")).alias("session_ids"),
        )
        .where(F.col("copies") >= 2)
    )


def lost_parents(wh: Warehouse, whole: Warehouse, specs: Sequence[TableSpec]) -> DataFrame:
    """Per table of ``wh`` its rows, and how many name a parent that exists in ``whole`` but not in ``wh``."""
    missing = {t: whole[t].select("id").join(wh[t].select("id"), "id", "left_anti") for t in {fk.parent for s in specs for fk in s.foreign_keys}}
    out = []
    for spec in specs:
        df = wh[spec.name]
        lost = [df.join(missing[fk.parent].withColumnRenamed("id", fk.column), fk.column, "left_semi").select("id") for fk in spec.foreign_keys]
        orphans = reduce(DataFrame.union, lost).distinct() if lost else df.where("false")
        out.append(df.agg(F.count("*").alias("rows")).join(orphans.agg(F.count("*").alias("lost_parents"))).select(
            F.lit(spec.name).alias("table_name"), "rows", "lost_parents"))
    return reduce(DataFrame.unionByName, out)
