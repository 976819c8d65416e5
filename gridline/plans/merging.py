"""Merging season stores: entity survivors, filled attributes, remapped keys, the whole merge."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.operators import audit, merge
from gridline.operators.load import FeedLoader
from gridline.schema import MARKER_SCHEMA, MARKER_TABLES, WAREHOUSE_SCHEMAS, WAREHOUSE_SPECS, WAREHOUSE_TABLES
from gridline.session import new_work_dir
from gridline.sources.versions import publish
from gridline.sources.warehouse import find_sources, read_feeds, read_sources, read_warehouse, resolve_layout, table_path

SPECS = {s.name: s for s in WAREHOUSE_SPECS}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_warehouse(spark, root, (name,))[name]


def _survivors(spark: SparkSession, root: str, name: str) -> DataFrame:
    return merge.resolve_entities(_table(spark, root, name), SPECS[name])


MERGE_CIRCUITS_SQL = """
SELECT c.id, CASE WHEN c.name IS NULL THEN c.id ELSE
  (SELECT c2.id FROM circuits c2 WHERE c2.name = c.name ORDER BY c2.season, c2.id LIMIT 1) END AS survivor_id
FROM circuits c
"""


def merge_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Every circuit row mapped to the survivor of its exact name."""
    return _survivors(spark, root, "circuits")


MERGE_TEAMS_SQL = MERGE_CIRCUITS_SQL.replace("circuits", "teams")


def merge_teams(spark: SparkSession, root: str) -> DataFrame:
    """Every team row mapped to the survivor of its exact name."""
    return _survivors(spark, root, "teams")


def merge_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Every driver row mapped to its survivor: abbreviation first, name with car number second."""
    return _survivors(spark, root, "drivers")


def merge_driver_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The merged drivers: each survivor with its gaps filled from later duplicates."""
    drivers = _table(spark, root, "drivers")
    id_map = merge.resolve_entities(drivers, SPECS["drivers"])
    return merge.fill_missing(drivers, id_map)


def remap_result_keys(spark: SparkSession, root: str) -> DataFrame:
    """Results with driver and team references rewritten to the merged survivors."""
    results = _table(spark, root, "results").select("id", "driver_id", "team_id")
    out = merge.remap_key(results, "driver_id", _survivors(spark, root, "drivers"))
    return merge.remap_key(out, "team_id", _survivors(spark, root, "teams"))


def remap_lap_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Laps with the driver reference rewritten to the merged survivors."""
    laps = _table(spark, root, "laps").select("id", "driver_id")
    return merge.remap_key(laps, "driver_id", _survivors(spark, root, "drivers"))


REMAP_SESSION_CIRCUITS_SQL = """
WITH m AS (""" + MERGE_CIRCUITS_SQL + """)
SELECT s.id, m.survivor_id AS circuit_id, (s.circuit_id IS NOT NULL AND m.survivor_id IS NULL) AS dangling
FROM sessions s LEFT JOIN m ON m.id = s.circuit_id
"""


def remap_session_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with the circuit reference rewritten to merged circuits; dangling references flagged."""
    sessions = _table(spark, root, "sessions").select("id", "circuit_id")
    return merge.remap_key(sessions, "circuit_id", _survivors(spark, root, "circuits"), flag="dangling")


def merge_season_stores(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Merge every season store into one warehouse written under ``out_root``.

    Writes the eight merged tables and the id maps; returns rows and dangling
    references per table. Without ``out_root`` a fresh folder under the
    session's shared checkpoint folder is used.
    """
    target = out_root or new_work_dir(spark, "merged")
    wh = read_warehouse(spark, root, WAREHOUSE_TABLES)
    return merge.merge_warehouses(wh, WAREHOUSE_SPECS, target)


MERGE_TRACK_MARKERS_SQL = """
WITH c AS (""" + MERGE_CIRCUITS_SQL + """),
m AS (SELECT t.*, c.survivor_id AS merged FROM track_markers t LEFT JOIN c ON c.id = t.circuit_id)
SELECT kind AS table_name, id, CASE WHEN merged IS NULL THEN id ELSE
  first_value(id) OVER (PARTITION BY kind, merged, number, letter ORDER BY season, id) END AS survivor_id, merged AS circuit_id
FROM m
"""


def merge_track_markers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Merge the corners, marshal lights and marshal sectors of all stores, by merged circuit, number and letter.

    Writes one table per kind, and ``missing_circuit`` with the markers that name no
    circuit. Returns each marker's survivor and merged circuit.
    """
    target = out_root or new_work_dir(spark, "merged-markers")
    markers = spark.read.parquet(table_path(root, "track_markers", resolve_layout(spark, root, "track_markers", None)))
    rows = merge.remap_key(markers, "circuit_id", _survivors(spark, root, "circuits")).persist()
    ids = merge.survivors_by_key(rows, ("kind", "circuit_id", "number", "letter"), null_safe=("kind", "number", "letter")).persist()
    kept = rows.join(ids.where("id = survivor_id").select("id"), "id", "left_semi")
    for kind in MARKER_TABLES:
        kept.where(F.col("kind") == kind).select(MARKER_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{target}/{kind}")
    rows.where("circuit_id IS NULL").write.mode("overwrite").parquet(f"{target}/missing_circuit")
    return rows.join(ids, "id").select(F.col("kind").alias("table_name"), "id", "survivor_id", "circuit_id")


def refresh_combined_warehouse(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load the landed sessions, merge all stores with them, and audit every session of the result.

    Writes the season stores' new rows under ``stores``, the merged tables under ``merged``
    and its dangling references per table under ``merge_report``. Rows that the load creates
    have ids above all stored ones, so in the merge they rank after the stored rows of their
    season. ``loaded`` marks the sessions of this run.
    """
    target = out_root or new_work_dir(spark, "refreshed")
    loader = FeedLoader(spark, read_feeds(spark, root), read_warehouse(spark, root, WAREHOUSE_TABLES), f"{target}/stores")
    loader.write()
    new = {t: spark.read.schema(WAREHOUSE_SCHEMAS[t]).parquet(loader.output_path(t)) for t in WAREHOUSE_TABLES}
    stores = {t: loader.wh[t].unionByName(new[t]) for t in WAREHOUSE_TABLES}
    merge.merge_warehouses(stores, WAREHOUSE_SPECS, f"{target}/merged").write.mode("overwrite").parquet(f"{target}/merge_report")
    merged = merged_tables(spark, f"{target}/merged")
    loaded = new["sessions"].select(F.col("id").alias("session_id"), F.lit(True).alias("loaded"))
    dates = merged["sessions"].select(F.col("id").alias("session_id"), "season", "date")
    return audit.audit(merged).join(dates, "session_id").join(loaded, "session_id", "left").select(
        "season", "event_name", "session_name", "date", F.coalesce("loaded", F.lit(False)).alias("loaded"), "circuit_exists",
        "result_count", "team_count", "driver_count", "weather_count", "lap_count", "missing_telemetry", "status")


def points_by_driver_merged(spark: SparkSession, root: str) -> DataFrame:
    """Who scored the most points over all seasons? One row per person, however their name is spelt."""
    drivers, results = _table(spark, root, "drivers"), _table(spark, root, "results")
    survivors = _survivors(spark, root, "drivers")
    circuits = _table(spark, root, "circuits").select(F.col("id").alias("circuit_id"))
    sessions = _table(spark, root, "sessions").join(circuits, "circuit_id", "left_semi").select(F.col("id").alias("session_id"))
    teams = _table(spark, root, "teams").select(F.col("id").alias("team_id"))
    known = results.join(sessions, "session_id", "left_semi").join(teams, "team_id", "left_semi")
    points = merge.remap_key(known.select("driver_id", "points"), "driver_id", survivors)
    points = points.groupBy("driver_id").agg(F.sum("points").cast("double").alias("points_scored"))
    names = drivers.select(F.col("id").alias("driver_id"), F.col("name").alias("driver"))
    return points.join(names, "driver_id").select("driver_id", "driver", "points_scored").orderBy(
        F.desc_nulls_last("points_scored"), "driver_id")


def merged_tables(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The tables a merge wrote under ``out_root``."""
    return {t: spark.read.schema(WAREHOUSE_SCHEMAS[t]).parquet(f"{out_root}/{t}") for t in WAREHOUSE_TABLES}


def merge_colliding_stores(spark: SparkSession, wh: Mapping[str, DataFrame], store: str, out_root: str | None = None) -> DataFrame:
    """Merge stores that number their rows independently, and show each result with what it refers to.

    ``wh`` holds the rows of all stores, told apart by the column ``store``. One row per
    result: its season and number in its store, its parents' names, and the laps and
    samples of its driver in its session, all read from the merged tables.
    """
    target = out_root or new_work_dir(spark, "merged")
    merge.merge_stores(wh, WAREHOUSE_SPECS, target, store)
    m = merged_tables(spark, target)
    numbers = spark.read.parquet(f"{target}/_store_ids/results").select("id", F.col("old_id").alias("result_number"))

    def named(table: str, key: str, **columns: str) -> DataFrame:
        return m[table].select(F.col("id").alias(key), *[F.col(c).alias(n) for n, c in columns.items()])

    samples = m["telemetry"].groupBy(F.col("lap_id").alias("id")).agg(F.count("*").alias("samples"))
    driven = m["laps"].join(samples, "id", "left").groupBy("session_id", "driver_id").agg(
        F.count("*").alias("laps"), F.sum("samples").alias("samples"))
    sessions = named("sessions", "session_id", event_name="event_name", session_name="session_name", date="date",
                     circuit_id="circuit_id")
    return (
        m["results"].drop("laps").join(numbers, "id")
        .join(named("drivers", "driver_id", driver="name"), "driver_id", "left")
        .join(named("teams", "team_id", team="name"), "team_id", "left")
        .join(sessions, "session_id", "left")
        .join(named("circuits", "circuit_id", circuit="name"), "circuit_id", "left")
        .join(driven, ["session_id", "driver_id"], "left")
        .select("season", "result_number", "driver", "team", "event_name", "session_name", "date", "circuit",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("laps", "samples")])
    )


def combine_source_folders(spark: SparkSession, root: str, combined: str = "combined") -> DataFrame:
    """Audit every store found in a folder under ``root`` and merge them all into the folder ``combined`` there.

    A table that a store lacks is reported and counts as empty. The merged tables are
    published as the next version of ``combined``, so a repeated run disturbs no reader.
    One row per store: its absent tables, sessions, sessions that fail the audit, and the
    circuits, teams and drivers that no earlier store had.
    """
    root = root.rstrip("/")
    found = find_sources(spark, root, apart=(combined,))
    absent = [(i, name, ", ".join(sorted(set(WAREHOUSE_TABLES) - set(held)))) for i, (name, held) in enumerate(found.items())]
    out = spark.createDataFrame(absent, "source_rank int, source string, absent_tables string")
    wh = read_sources(spark, [f"{root}/{name}" for name in found])
    out = out.join(audit.audit_sources(wh, WAREHOUSE_SPECS), "source_rank", "left")
    target = f"{root}/{combined}/_data/merge-{uuid.uuid4().hex}"
    merge.merge_stores(wh, WAREHOUSE_SPECS, target)
    publish(spark, f"{root}/{combined}", {}, base=0, written={t: f"{target}/{t}" for t in WAREHOUSE_TABLES})
    for table in ("circuits", "teams", "drivers"):
        ids = spark.read.parquet(f"{target}/_store_ids/{table}")
        out = out.join(ids.groupBy("source_rank").agg(F.count_if("added").alias(f"new_{table}")), "source_rank", "left")
    return out.drop("source_rank").fillna(0)
