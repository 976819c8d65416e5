"""How races are driven: weather at each lap, pit stops, team-mates and corners.

Repeated rows of a result or lap count once: the one with the smallest id.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridline import functions as G

Warehouse = Mapping[str, DataFrame]

#: Metres before and after a corner in which a car counts as being in it.
CORNER_REACH = 100
#: Laps and weather meet within such spans of session time, so a long session is no single task.
_SPAN_SECONDS = 600


def _first_rows(df: DataFrame, keys: list[str], **values: Column) -> DataFrame:
    """One row for each combination of non-null ``keys``: ``values`` of the row with the smallest id."""
    known = df.dropna(subset=keys)
    row = F.struct(*[v.alias(name) for name, v in values.items()])
    return known.groupBy(*keys).agg(F.min_by(row, "id").alias("_row")).select(*keys, "_row.*")


def weather_at_lap_start(wh: Warehouse) -> DataFrame:
    """Each lap with the latest weather sample of its session that is not after its start.

    Of samples at the same time the one with the smallest id counts. Laps
    without a readable start, or that began before the first sample, get NULL.

    Within a span of session time, laps take the last sample before them; where
    the span holds none yet, they take the last one of the spans before it. Only
    that one sample per span is carried through a whole session.
    """
    session, span = ["session_id"], ["session_id", "span"]
    laps = wh["laps"].select(F.col("id").alias("lap_id"), "session_id", G.iso_seconds("lap_start_time").alias("at"))
    sample = F.struct(F.col("id").alias("weather_id"), G.iso_seconds("timestamp").alias("taken"), "air_temp", "track_temp", "rainfall")
    weather = wh["weather"].select("session_id", G.iso_seconds("timestamp").alias("at"), sample.alias("sample"))
    placed = F.col("session_id").isNotNull() & F.col("at").isNotNull()
    events = weather.where(placed).unionByName(laps.where(placed), allowMissingColumns=True)
    events = events.withColumn("span", F.floor(F.col("at") / _SPAN_SECONDS))

    # Of equal times the smallest id comes last, and laps come after the samples.
    order = [F.col("at"), F.col("sample").isNull(), F.col("sample.weather_id").desc()]
    latest = F.max_by("sample", F.when(F.col("sample").isNotNull(), F.struct("at", -F.col("sample.weather_id"))))
    before = Window.partitionBy(*session).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*span).agg(latest.alias("sample")).select(*span, F.last("sample", True).over(before).alias("carried"))
    so_far = Window.partitionBy(*span).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("sample", F.last("sample", True).over(so_far)).where("lap_id IS NOT NULL")
    found = found.join(carried, span).withColumn("sample", F.coalesce("sample", "carried"))
    return found.unionByName(laps.where(~placed), allowMissingColumns=True).select(
        "lap_id", "sample.weather_id", (F.col("at") - F.col("sample.taken")).alias("age_seconds"),
        "sample.air_temp", "sample.track_temp", "sample.rainfall",
    )


def pit_stop_outcomes(laps: DataFrame) -> DataFrame:
    """Per pit stop: seconds lost, tyres changed, places before and after, and laps until the place was regained.

    The time lost is that of the lap into the pits and the next one, beyond two
    of the driver's mean free laps (not the first, not in or out of the pits).
    What a missing lap would tell is NULL.

    After repeated laps are dropped, a driver's session holds each lap number
    once, so it fits in one array.
    """
    free = (F.col("lap_number") > 1) & F.col("pit_in_time").isNull() & F.col("pit_out_time").isNull()
    single = _first_rows(
        laps, ["session_id", "driver_id", "lap_number"], lap_id=F.col("id"), seconds=G.clock_seconds("lap_time"),
        compound=F.col("compound"), position=F.col("position"), stop=F.col("pit_in_time").isNotNull(), free=free)
    driven = single.groupBy("session_id", "driver_id").agg(
        F.collect_list(F.struct("lap_number", "lap_id", "seconds", "compound", "position", "stop")).alias("laps"),
        F.avg(F.when(F.col("free"), F.col("seconds"))).alias("usual"))
    stops = driven.select("laps", "usual", F.explode(F.filter("laps", lambda lap: lap["stop"])).alias("this"))

    def lap(offset: int) -> Column:
        return F.get(F.filter("laps", lambda x: x["lap_number"] == F.col("this.lap_number") + offset), F.lit(0))

    stops = stops.withColumn("last", lap(-1)).withColumn("next", lap(1))
    regained = F.filter("laps", lambda x: (x["lap_number"] > F.col("this.lap_number")) & (x["position"] <= F.col("last.position")))
    return stops.select(
        "this.lap_id",
        (F.col("this.seconds") + F.col("next.seconds") - 2 * F.col("usual")).alias("time_lost"),
        F.col("this.compound").alias("old_compound"),
        F.col("next.compound").alias("new_compound"),
        F.col("last.position").alias("position_before"),
        F.col("next.position").alias("position_after"),
        (F.array_min(F.transform(regained, lambda x: x["lap_number"])) - F.col("this.lap_number")).alias("laps_to_recover"),
    )


def teammate_duels(wh: Warehouse) -> DataFrame:
    """Per team and pair of its drivers: sessions shared, who finished ahead how often, and the pace between them.

    A driver without a position is behind one who has one. Pace is compared on
    laps of equal number that both drove freely, and is NULL without any.
    """
    duel = ["team_id", "driver_a", "driver_b"]
    results = _first_rows(wh["results"], ["session_id", "driver_id"], team_id=F.col("team_id"), position=F.col("position"))

    def side(name: str) -> DataFrame:
        return results.select("session_id", "team_id", F.col("driver_id").alias(f"driver_{name}"), F.col("position").alias(name))

    pairs = side("a").join(side("b"), ["session_id", "team_id"]).where("driver_a < driver_b")
    standing = pairs.groupBy(*duel).agg(
        F.count("*").alias("sessions"),
        F.count_if(F.expr("a < b OR (a IS NOT NULL AND b IS NULL)")).alias("a_ahead"),
        F.count_if(F.expr("b < a OR (b IS NOT NULL AND a IS NULL)")).alias("b_ahead"))

    free = F.col("pit_in_time").isNull() & F.col("pit_out_time").isNull()
    laps = _first_rows(wh["laps"], ["session_id", "driver_id", "lap_number"], seconds=F.when(free, G.clock_seconds("lap_time")))
    laps = laps.where("seconds IS NOT NULL")
    first = laps.withColumnsRenamed({"driver_id": "driver_a", "seconds": "seconds_a"})
    second = laps.withColumnsRenamed({"driver_id": "driver_b", "seconds": "seconds_b"})
    pace = pairs.select("session_id", *duel).join(first, ["session_id", "driver_a"]).join(second, ["session_id", "driver_b", "lap_number"])
    pace = pace.groupBy(*duel).agg(F.count("*").alias("common_laps"), F.avg(F.col("seconds_a") - F.col("seconds_b")).alias("pace_gap"))
    return standing.join(pace, duel, "left").select(
        *duel, "sessions", "a_ahead", "b_ahead", F.coalesce("common_laps", F.lit(0).cast("long")).alias("common_laps"), "pace_gap")


def corner_speeds(wh: Warehouse, markers: DataFrame) -> DataFrame:
    """Per corner and driver: the mean over laps of the lowest speed near the corner, ranked within the corner.

    Samples and corners meet by stretches of track as long as a corner's reach,
    and are then held to the exact distance. Corners close together share samples.
    """
    t, l, s, d = wh["telemetry"], wh["laps"], wh["sessions"], wh["drivers"]
    stretch = F.floor(F.col("distance") / CORNER_REACH)
    corners = markers.where("kind = 'corners' AND distance IS NOT NULL AND NOT isnan(distance)").select(
        F.col("id").alias("corner_id"), "circuit_id", "number", "letter", F.col("distance").alias("place"),
        F.explode(F.sequence(stretch - 1, stretch + 1)).alias("stretch"))
    laps = (
        l.select(F.col("id").alias("lap_id"), "session_id", "driver_id")
        .join(s.select(F.col("id").alias("session_id"), "circuit_id"), "session_id")
        .join(d.select(F.col("id").alias("driver_id"), F.col("name").alias("driver")), "driver_id")
    )
    samples = t.where("speed IS NOT NULL AND NOT isnan(speed) AND distance IS NOT NULL AND NOT isnan(distance)")
    near = (
        samples.select("lap_id", "speed", "distance", stretch.alias("stretch")).join(laps, "lap_id")
        .join(corners, ["circuit_id", "stretch"]).where(F.abs(F.col("distance") - F.col("place")) <= CORNER_REACH)
    )
    corner = ["corner_id", "driver_id", "driver", "number", "letter"]
    lowest = near.groupBy("lap_id", *corner).agg(F.min("speed").alias("speed"))
    speeds = lowest.groupBy(*corner).agg(F.count("*").alias("laps"), F.round(F.avg("speed"), 6).alias("corner_speed"))
    fastest = Window.partitionBy("corner_id").orderBy(F.desc("corner_speed"))
    return speeds.select(*corner, "laps", "corner_speed", F.rank().over(fastest).alias("rank"))
