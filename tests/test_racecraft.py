"""Small cases of lap weather and of every view of a cube."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridline.operators import racecraft
from gridline.plans import reports
from gridline.schema import WAREHOUSE_SCHEMAS


def test_a_lap_takes_the_last_sample_before_it_however_old(spark):
    def rows(table, values, *names):
        return spark.createDataFrame(values, ", ".join(f"{n} {WAREHOUSE_SCHEMAS[table][n].dataType.simpleString()}" for n in names))

    weather = rows("weather", [
        (1, 7, "P0DT0H1M0S", 20.0, 30.0, None), (3, 7, "P0DT0H2M0.5S", 21.0, 31.0, True), (2, 7, "P0DT0H2M0.5S", None, 32.0, False),
        (4, 8, "P0DT0H0M0S", 25.0, 35.0, True), (5, 7, None, 1.0, 1.0, True), (6, None, "P0DT0H0M0S", 1.0, 1.0, True),
    ], "id", "session_id", "timestamp", "air_temp", "track_temp", "rainfall")
    laps = rows("laps", [
        (1, 7, "P0DT0H0M59.9S"), (2, 7, "P0DT0H1M0S"), (3, 7, "P0DT0H2M0.5S"), (4, 7, "P1DT2H0M0S"), (5, 8, "P0DT0H30M0S"),
        (6, 7, None), (7, None, "P0DT0H30M0S"), (8, 9, "P0DT0H30M0S"), (9, 7, "half past two"),
    ], "id", "session_id", "lap_start_time")
    found = racecraft.weather_at_lap_start({"laps": laps, "weather": weather}).orderBy("lap_id").collect()
    assert [(r.lap_id, r.weather_id, r.age_seconds) for r in found] == [
        (1, None, None), (2, 1, 0.0), (3, 2, 0.0), (4, 2, 93479.5), (5, 4, 1800.0), (6, None, None), (7, None, None), (8, None, None), (9, None, None)]
    assert found[2].air_temp is None and found[2].rainfall is False


def test_totals_of_every_view_agree(spark, sf0001):
    views = reports.build_dashboard_cubes(spark, sf0001).groupBy("cube", "measure", "axis", "pivot").agg(F.sum("total").alias("total"))
    spread = views.groupBy("cube", "measure").agg((F.max("total") - F.min("total")).alias("apart"), F.max("total").alias("most"), F.count("*").alias("views"))
    assert {(r.cube, r.views) for r in spread.collect()} == {("results", 21), ("laps", 21), ("telemetry", 10)}
    assert spread.where("apart > 1e-9 * abs(most) + 1e-9").count() == 0
