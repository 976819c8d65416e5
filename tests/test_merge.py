"""Merging season stores: pairing of parents and children, driver identity, merge properties."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from gridline.operators import merge
from gridline.plans import merging, reports
from gridline.schema import MARKER_TABLES, ForeignKey, TableSpec
from oracle import assert_matches


def test_children_keep_their_own_parent(spark, scratch):
    # Made-up parent and child stores for the test.
    parent = spark.createDataFrame([(1, 1, "PARENT_A"), (1, 2, "PARENT_B")], "id long, season int, name string")
    # Two stores with colliding ids: the merged tables get distinct ids per store.
    parent = parent.withColumn("id", F.col("id") + (F.col("season") - 1) * 10)
    child = spark.createDataFrame([(1, 1, 1, "CHILD_A"), (11, 2, 11, "CHILD_B")],
                                  "id long, season int, parent_id long, val string")
    specs = (TableSpec("parent", identity=(("name",),)),
             TableSpec("child", foreign_keys=(ForeignKey("parent_id", "parent"),)))
    report = {r["table_name"]: (r["rows"], r["dangling"]) for r in
              merge.merge_warehouses({"parent": parent, "child": child}, specs, scratch).collect()}
    assert report == {"parent": (2, 0), "child": (2, 0)}
    p = spark.read.parquet(f"{scratch}/parent")
    c = spark.read.parquet(f"{scratch}/child")
    pairs = {r["val"]: r["name"] for r in c.join(p, c.parent_id == p.id).select("val", "name").collect()}
    assert pairs == {"CHILD_A": "PARENT_A", "CHILD_B": "PARENT_B"}


def test_key_cycle_is_an_error():
    specs = (TableSpec("a", foreign_keys=(ForeignKey("b_id", "b"),)), TableSpec("b", foreign_keys=(ForeignKey("a_id", "a"),)))
    try:
        merge.parents_first(specs)
    except ValueError:
        return
    raise AssertionError("cycle not detected")


def _brute_force_drivers(path: str) -> dict[int, int]:
    rows = duckdb.sql(
        f"SELECT id, name, driver_number, abbrevation FROM read_parquet('{path}') ORDER BY season, id").fetchall()
    survivors, out = [], {}
    for id_, name, num, abbr in rows:
        target = None
        if abbr:
            target = next((s[0] for s in survivors if s[3] == abbr), None)
        if target is None and name:
            target = next((s[0] for s in survivors if s[1] == name and s[2] == num), None)
        if target is None:
            survivors.append((id_, name, num, abbr))
            target = id_
        out[id_] = target
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_driver_identity_equals_sequential_rule(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    got = {r["id"]: r["survivor_id"] for r in merging.merge_drivers(spark, root).collect()}
    assert got == _brute_force_drivers(os.path.join(root, "drivers.parquet"))


def test_driver_attributes_first_non_null(spark, sf001):
    merged = merging.merge_driver_attributes(spark, sf001).toPandas().set_index("id")
    brute = _brute_force_drivers(os.path.join(sf001, "drivers.parquet"))
    raw = duckdb.sql(f"SELECT * FROM read_parquet('{sf001}/drivers.parquet') ORDER BY season, id").df()
    raw["survivor"] = raw["id"].map(brute)
    for survivor, group in raw.groupby("survivor", sort=False):
        for col in ("country", "broadcast_name", "first_name", "last_name"):
            values = [v for v in group[col] if v is not None and v == v]
            expected = values[0] if values else None
            got = merged.loc[survivor, col]
            assert (got if got == got else None) == expected, (survivor, col)


def test_merge_conserves_facts(spark, sf001, scratch):
    report = {r["table_name"]: r["rows"] for r in merging.merge_season_stores(spark, sf001, scratch).collect()}
    for table in ("sessions", "results", "weather", "laps", "telemetry"):
        assert report[table] == spark.read.parquet(f"{sf001}/{table}.parquet").count()
    merged_drivers = spark.read.parquet(f"{scratch}/drivers")
    assert report["drivers"] == merged_drivers.count() == len(set(_brute_force_drivers(f"{sf001}/drivers.parquet").values()))
    laps = spark.read.parquet(f"{scratch}/laps")
    orphans = laps.where(F.col("driver_id").isNotNull()).join(
        merged_drivers.select(F.col("id").alias("driver_id")), "driver_id", "left_anti").count()
    assert orphans == 0


def test_remaps_keep_every_row(spark, sf001):
    assert merging.remap_result_keys(spark, sf001).count() == spark.read.parquet(f"{sf001}/results.parquet").count()
    assert merging.remap_lap_drivers(spark, sf001).count() == spark.read.parquet(f"{sf001}/laps.parquet").count()


def test_children_keep_their_own_parents_when_ids_collide(spark, scratch):
    # Two made-up stores that both number their rows from 1, and a key that names no row.
    rows = {
        "drivers": [(1, 2020, "Ada Holt", 7, "HOL", "s1"), (1, 2021, "Ben Pike", 9, "PIK", "s2"), (2, 2021, "A. Holt", 7, "HOL", "s2")],
        "results": [(1, 2020, 1, "s1"), (1, 2021, 1, "s2"), (2, 2021, 2, "s2"), (2, 2020, 2, "s1")],
    }
    names = {"drivers": ["id", "season", "name", "driver_number", "abbrevation", "store"], "results": ["id", "season", "driver_id", "store"]}
    specs = [TableSpec("drivers", identity=(("abbrevation",), ("name", "driver_number"))),
             TableSpec("results", foreign_keys=(ForeignKey("driver_id", "drivers"),))]
    merge.merge_stores({t: spark.createDataFrame(r, names[t]) for t, r in rows.items()}, specs, scratch, "store")
    drivers, results = (spark.read.parquet(f"{scratch}/{t}") for t in ("drivers", "results"))
    ids = spark.read.parquet(f"{scratch}/_store_ids/results")
    found = results.join(ids, "id").join(drivers.selectExpr("id AS driver_id", "name"), "driver_id", "left")
    assert {(r["store"], r["old_id"]): r["name"] for r in found.collect()} == {
        ("s1", 1): "Ada Holt", ("s2", 1): "Ben Pike", ("s2", 2): "Ada Holt", ("s1", 2): None}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_markers_merge_on_the_merged_circuit(spark, data_dir, scratch, tables):
    root = os.path.join(data_dir, tables)
    merged = merging.merge_track_markers(spark, root, scratch)
    assert_matches(merged, merging.MERGE_TRACK_MARKERS_SQL, root)
    written = sum(spark.read.parquet(f"{scratch}/{kind}").count() for kind in MARKER_TABLES)
    assert 0 < written <= merged.where("id = survivor_id").count() < merged.count()


def test_merged_points_add_up(spark, sf001):
    merged, by_name = merging.points_by_driver_merged(spark, sf001), reports.points_by_driver(spark, sf001)
    assert by_name.count() < 100
    total = [df.groupBy().sum("points_scored").first()[0] for df in (merged, by_name)]
    assert abs(total[0] - total[1]) < 1e-6
