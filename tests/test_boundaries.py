"""Hand-computed boundary cases for column functions and small operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridline import functions as G
from gridline.operators import audit, cube, rules, sampling, styles
from gridline.operators.merge import fill_missing, resolve_entities
from gridline.schema import WAREHOUSE_SCHEMAS, TableSpec


def test_clock_seconds(spark):
    df = spark.createDataFrame(
        [("0 days 00:01:32.123000",), ("0 days 00:01:32",), ("1 days 00:01:32.123000",), ("NaT",), (None,),
         ("-1 days +23:59:59",)], "t string")
    got = [r[0] for r in df.select(G.clock_seconds("t")).collect()]
    assert got == [92.123, 92.0, 86492.123, None, None, None]


def test_clock_to_iso(spark):
    df = spark.createDataFrame(
        [("0 days 00:01:04.500000",), ("0 days 00:50:00.000000",), ("2 days 13:05:09.120300",), (None,)], "t string")
    got = [r[0] for r in df.select(G.clock_to_iso("t")).collect()]
    assert got == ["P0DT0H1M4.5S", "P0DT0H50M0S", "P2DT13H5M9.1203S", None]


def test_lenient_casts(spark):
    df = spark.createDataFrame([("3",), ("3.0",), ("R",), ("",), ("NaN",), ("TRUE",), ("0",)], "v string")
    rows = df.select(G.to_int("v"), G.to_double("v"), G.to_bool("v")).collect()
    assert [r[0] for r in rows] == [3, 3, None, None, None, None, 0]
    assert [r[1] for r in rows] == [3.0, 3.0, None, None, None, None, 0.0]
    assert [r[2] for r in rows] == [None, None, None, None, None, True, False]


def test_bands_close_both_ends(spark):
    df = spark.createDataFrame([(4,), (5,), (15,), (16,), (None,)], "t int")
    got = [r[0] for r in df.select(G.band("t", 5, 15, rules.TYRE_LIFE_ITEMS)).collect()]
    assert got == ["Tyre_Life: < 5", "Tyre_Life: 5-15", "Tyre_Life: 5-15", "Tyre_Life: > 15", None]
    df = spark.createDataFrame([(24.9,), (25.0,), (40.0,), (40.1,)], "x double")
    got = [r[0] for r in df.select(G.band("x", 25, 40, rules.TRACK_TEMP_ITEMS)).collect()]
    assert got == ["Track_Temp: < 25C", "Track_Temp: 25-40C", "Track_Temp: 25-40C", "Track_Temp: > 40C"]


def test_segments_are_strict(spark):
    df = spark.createDataFrame([(199.0, 49.0), (200.0, 49.0), (251.0, 91.0), (251.0, 90.0), (None, 10.0)],
                               "speed double, throttle double")
    rows = df.select(styles.segment_filter("Corners"), styles.segment_filter("Straights")).collect()
    flags = [(bool(a), bool(b)) for a, b in rows]
    assert flags == [(True, False), (False, False), (False, True), (False, False), (False, False)]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-15,), (0,), (12,), (None,)], "g int")
    assert [r[0] for r in df.select(G.clip("g", -10, 10)).collect()] == [-10, 0, 10, None]


def test_advice_thresholds(spark):
    df = spark.createDataFrame([(0.3,), (0.31,), (0.7,), (0.71,)], "p double")
    got = [r[0] for r in df.select(G.advice("p")).collect()]
    assert got == ["STAY OUT", "MODERATE", "MODERATE", "HIGH CONFIDENCE"]


def test_timestamp_text(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-01 10:11:12' AS a, TIMESTAMP_NTZ'2024-03-01 10:11:12.000500' AS b")
    assert df.select(G.timestamp_text("a"), G.timestamp_text("b")).first() == (
        "2024-03-01T10:11:12", "2024-03-01T10:11:12.000500")


def _tiny_results_warehouse(spark, positions):
    # Made-up one-session warehouse for the test.
    wh = {
        "results": spark.createDataFrame(
            [(i + 1, 2020, 1, 1, 1, p, None, 5, None, None, None, None, "Finished", 1.0, 10)
             for i, p in enumerate(positions)], WAREHOUSE_SCHEMAS["results"]),
        "sessions": spark.sql("SELECT 1L AS id, 2020 AS season, 'GP' AS event_name, 'Race' AS session_name, "
                              "TIMESTAMP_NTZ'2020-05-01 12:00:00' AS date, 1L AS circuit_id"),
        "drivers": spark.createDataFrame([(1, 2020, "Ann", None, 1, "ANN", None, None, None)],
                                         WAREHOUSE_SCHEMAS["drivers"]),
        "teams": spark.createDataFrame([(1, 2020, "Team A", "#FFFFFF")], WAREHOUSE_SCHEMAS["teams"]),
        "circuits": spark.createDataFrame([(1, 2020, "Park", 0.0)], WAREHOUSE_SCHEMAS["circuits"]),
    }
    return wh


def test_podiums_count_null_as_zero(spark):
    wh = _tiny_results_warehouse(spark, [1, 3, 4, None])
    row = cube.podiums(wh, by="Team").first()
    assert row["podiums"] == 2
    assert row["avg_finish_position"] == pytest.approx(8 / 3)


def test_cube_rejects_bad_arguments(spark):
    wh = _tiny_results_warehouse(spark, [1])
    with pytest.raises(ValueError):
        cube.query(cube.RESULTS, wh, by="Driver", measure="rpm")
    with pytest.raises(ValueError):
        cube.query(cube.RESULTS, wh, by="Driver", measure="points_scored", agg="MEDIAN")
    with pytest.raises(ValueError):
        cube.query(cube.RESULTS, wh, by="Driver", measure="points_scored", pivot="Driver")


def test_cube_sums_add_up_to_fact_total(spark):
    wh = _tiny_results_warehouse(spark, [1, 2, 3, 4])
    out = cube.query(cube.RESULTS, wh, by="Driver", measure="points_scored", limit=None)
    assert out.agg(F.sum("points_scored")).first()[0] == 4.0
    assert cube.RESULTS.describe()["measures"][0] == "points_scored"


def test_itemsets_and_rules_small_baskets(spark):
    baskets = spark.createDataFrame(
        [(1, ["a", "b", "c"]), (2, ["a", "b", "c"]), (3, ["a", "b"]), (4, ["a", "c"]), (5, ["b", "c"])],
        "lap_id long, items array<string>")
    itemsets, n = rules.frequent_itemsets(baskets, 0.4)
    assert n == 5 and itemsets.count() == 7
    out = rules.association_rules(itemsets, n, 0.1).collect()
    assert len(out) == 12
    assert sum(1 for r in out if ", " in r["consequents"]) == 3
    ab_c = next(r for r in out if r["antecedents"] == "a, b" and r["consequents"] == "c")
    assert ab_c["support"] == pytest.approx(0.4)
    assert ab_c["confidence"] == pytest.approx(0.4 / 0.6)
    assert ab_c["lift"] == pytest.approx((0.4 / 0.6) / 0.8)


def test_itemset_exactly_on_threshold_is_kept(spark):
    rows = [(i, ["x"] if i < 7 else ["y"]) for i in range(100)]
    baskets = spark.createDataFrame(rows, "lap_id long, items array<string>")
    itemsets, _ = rules.frequent_itemsets(baskets, 0.07)
    assert {tuple(r["items"]) for r in itemsets.collect()} == {("x",), ("y",)}


def test_stride_keeps_multiples(spark):
    df = spark.createDataFrame([(i, 1, None) for i in range(7)], "id long, lap_id long, date timestamp_ntz")
    got = sorted(r["sample_index"] for r in sampling.stride_sample_telemetry(df, 3).collect())
    assert got == [0, 3, 6]


def test_driver_tiers_in_order(spark):
    # Made-up drivers for the test, in priority order.
    drivers = spark.createDataFrame(
        [(1, 2018, "Ann", 1, "AAA"), (2, 2019, "Ann", 1, "BBB"), (3, 2020, "Bo", 2, "BBB")],
        "id long, season int, name string, driver_number int, abbrevation string")
    spec = TableSpec("drivers", identity=(("abbrevation",), ("name", "driver_number")), blank_matches=False)
    got = dict(resolve_entities(drivers, spec).collect())
    assert got == {1: 1, 2: 1, 3: 3}


def test_blank_abbreviation_never_matches(spark):
    # Made-up drivers for the test, with blank abbreviations and one blank name.
    drivers = spark.createDataFrame(
        [(1, 2018, "Ann", 1, ""), (2, 2019, "Cy", 3, ""), (3, 2020, "", 3, "")],
        "id long, season int, name string, driver_number int, abbrevation string")
    spec = TableSpec("drivers", identity=(("abbrevation",), ("name", "driver_number")), blank_matches=False)
    assert dict(resolve_entities(drivers, spec).collect()) == {1: 1, 2: 2, 3: 3}


def test_fill_missing_takes_first_value(spark):
    df = spark.createDataFrame([(1, 2018, None), (2, 2019, "GB"), (3, 2020, "FR")],
                               "id long, season int, country string")
    id_map = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "id long, survivor_id long")
    assert fill_missing(df, id_map).collect()[0]["country"] == "GB"


def test_fill_missing_keeps_empty_string(spark):
    df = spark.createDataFrame([(1, 2018, ""), (2, 2019, "GB")], "id long, season int, first_name string")
    id_map = spark.createDataFrame([(1, 1), (2, 1)], "id long, survivor_id long")
    assert fill_missing(df, id_map).collect()[0]["first_name"] == ""


def test_audit_session_with_nothing(spark):
    empty = {t: spark.createDataFrame([], WAREHOUSE_SCHEMAS[t]) for t in ("results", "weather", "laps", "telemetry")}
    wh = {
        **empty,
        "sessions": spark.sql("SELECT 1L AS id, 2020 AS season, 'GP' AS event_name, 'Race' AS session_name, "
                              "TIMESTAMP_NTZ'2020-05-01 12:00:00' AS date, 1L AS circuit_id"),
        "circuits": spark.createDataFrame([(1, 2020, "Park", 0.0)], WAREHOUSE_SCHEMAS["circuits"]),
    }
    row = audit.audit(wh).first()
    assert row["status"] == "FAIL (No Results, No Teams, No Drivers, No Weather, No Laps)"
    verdict = audit.verdict(audit.audit(wh)).first()
    assert (verdict["passed"], verdict["sessions"], verdict["failed"]) == (False, 1, 1)


def test_verdict_of_no_sessions_passes(spark):
    report = spark.createDataFrame([], "session_id long, status string")
    assert audit.verdict(report).first()["passed"] is True


def test_markers_null_letter_equals_null_but_not_blank(spark):
    from gridline.schema import marker_spec

    markers = spark.createDataFrame(
        [(1, 2018, 5, 3, None), (2, 2019, 5, 3, None), (3, 2020, 5, 3, ""), (4, 2020, 5, 4, None)],
        "id long, season int, circuit_id long, number int, letter string")
    got = dict(resolve_entities(markers, marker_spec("corners")).collect())
    assert got == {1: 1, 2: 1, 3: 3, 4: 4}


def test_markers_merge_through_remapped_circuits(spark, scratch):
    from gridline.operators.merge import merge_warehouses
    from gridline.schema import MARKER_SCHEMA, WAREHOUSE_SCHEMAS, marker_spec

    circuits = spark.createDataFrame([(1, 2018, "Park", 0.0), (2, 2019, "Park", 0.0)], WAREHOUSE_SCHEMAS["circuits"])
    corners = spark.createDataFrame(
        [(10, 2018, 1, 0.0, 0.0, 1, "a", 0.0, 0.0), (20, 2019, 2, 0.0, 0.0, 1, "a", 0.0, 0.0)], MARKER_SCHEMA)
    specs = (TableSpec("circuits", identity=(("name",),)), marker_spec("corners"))
    report = dict((r["table_name"], r["rows"]) for r in
                  merge_warehouses({"circuits": circuits, "corners": corners}, specs, scratch).collect())
    assert report == {"circuits": 1, "corners": 1}
