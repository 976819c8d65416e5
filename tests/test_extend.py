"""Merging stores into a warehouse in use, and publishing it as versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridline.operators.extend import IDS, merge_into
from gridline.operators.merge import merge_warehouses
from gridline.schema import ForeignKey, TableSpec
from gridline.sources import versions

SPECS = [
    TableSpec("drivers", identity=(("abbrevation",), ("name", "driver_number")), blank_matches=False),
    TableSpec("laps", foreign_keys=(ForeignKey("driver_id", "drivers"),)),
    TableSpec("samples", foreign_keys=(ForeignKey("lap_id", "laps"),)),
]
DRIVER = "id long, season int, name string, driver_number int, abbrevation string, country string"
LAP, SAMPLE = "id long, season int, driver_id long", "id long, season int, lap_id long"

# Three made-up stores. The second driver of 2021 joins the first by name, which fills the country but adds no alias.
STORES = {
    2020: ([(1, "Ada Holt", 7, "HOL", None), (2, "Ben Pike", 9, None, "GB")], [(1, 1), (2, 2), (3, 8)], [(1, 1), (2, 3)]),
    2021: ([(11, "Ada Holt", 7, "ADA", "SE"), (12, "Cy Rand", 3, "PIK", "")], [(11, 11), (12, 12), (13, None)], [(11, 12)]),
    2022: ([(21, "A. Holt", 8, "ADA", "NO"), (22, "Ben Pike", 9, "PIK", None)], [(21, 21), (22, 22)], [(21, 21), (22, 22)]),
}


def _store(spark, season: int, shift: int = 0) -> dict:
    drivers, laps, samples = STORES[season]
    up = lambda x: None if x is None else x + shift
    return {"drivers": spark.createDataFrame([(up(r[0]), season, *r[1:]) for r in drivers], DRIVER),
            "laps": spark.createDataFrame([(up(i), season, up(d)) for i, d in laps], LAP),
            "samples": spark.createDataFrame([(up(i), season, up(x)) for i, x in samples], SAMPLE)}


def test_one_after_another_equals_all_at_once(spark, scratch):
    reports = [merge_into(spark, f"{scratch}/w", _store(spark, season), SPECS).collect() for season in STORES]
    stores = [_store(spark, season) for season in STORES]
    whole = {t: stores[0][t].union(stores[1][t]).union(stores[2][t]) for t in stores[0]}
    merge_warehouses(whole, SPECS, f"{scratch}/once")
    held = versions.read_version(spark, f"{scratch}/w")
    for table in ("drivers", "laps", "samples"):
        once = spark.read.schema(held[table].schema).parquet(f"{scratch}/once/{table}").select(held[table].columns)
        assert sorted(map(str, once.collect())) == sorted(map(str, held[table].collect())), table
    assert [sum(r["dangling"] for r in report) for report in reports] == [1, 0, 0]
    filled = held[IDS].where("table_name = 'drivers' AND filled <> ''").select("old_id", "id", "filled").collect()
    assert [tuple(r) for r in filled] == [(11, 1, "country")]


def test_only_colliding_ids_change(spark, scratch):
    merge_into(spark, scratch, _store(spark, 2020), SPECS)
    before = versions.read_version(spark, scratch)
    # Driver 12 and laps 11 to 13 move down to 3 and 2 to 4: laps 2 and 3 are taken, 4 is free.
    report = {r["table_name"]: tuple(r)[1:] for r in merge_into(spark, scratch, _store(spark, 2021, -9), SPECS).collect()}
    assert report == {"drivers": (1, 1, 0, 0), "laps": (0, 1, 2, 0), "samples": (0, 0, 1, 0)}
    after = versions.read_version(spark, scratch)
    for table in ("laps", "samples"):
        assert before[table].exceptAll(after[table]).isEmpty()
        assert after[table].count() == after[table].select("id").distinct().count()
    named = after["laps"].where("season = 2021").join(after["drivers"].selectExpr("id AS driver_id", "name"), "driver_id", "left")
    assert {r["name"] for r in named.collect()} == {"Ada Holt", "Cy Rand", None}
    sample = after["samples"].where("season = 2021").selectExpr("lap_id AS id").join(after["laps"], "id").join(after["drivers"].selectExpr("id AS driver_id", "name"), "driver_id")
    assert [r["name"] for r in sample.collect()] == ["Cy Rand"]


def test_readers_see_whole_versions_only(spark, scratch):
    def tables(n: int) -> dict:
        return {t: spark.range(n).withColumn("table", F.lit(t)) for t in ("a", "b")}

    def stop(table: str) -> None:
        raise KeyboardInterrupt

    assert versions.read_version(spark, scratch) == {}
    assert versions.publish(spark, scratch, tables(1)) == 1
    reader = versions.read_version(spark, scratch)
    with pytest.raises(KeyboardInterrupt):
        versions.publish(spark, scratch, tables(2), on_written=stop)
    assert versions.latest_version(spark, scratch) == 1
    for n in range(3, 8):
        versions.publish(spark, scratch, {"a": tables(n)["a"]}, {"b": tables(1)["b"]})
    assert versions.latest_version(spark, scratch) == 6
    assert {t: df.count() for t, df in reader.items()} == {"a": 1, "b": 1}
    assert {t: df.count() for t, df in versions.read_version(spark, scratch).items()} == {"a": 7, "b": 6}
