"""Normalising landed session feeds into warehouse rows.

All sessions are processed at once, per season store, as joins and
aggregations; nothing is looked up row by row. Conventions:

* A feed session is a distinct (season, round, session_num). It is selected
  when it is a race (session_num 5), not a testing event (round > 0) and not
  already loaded (no sessions row with the same season, event, session name
  and date).
* Feed rows that share ``seq`` are copies of one row and count once.
* "First" means lowest ``seq`` within the season.
* New ids are ``base + (seq - min_seq)`` where ``base`` is one past the
  largest id already in the table and ``seq`` is the row's own seq (or the
  seq of the feed row that created an entity). Distinct rows have distinct
  seq, so ids are unique without any global ordering, and the same input
  always yields the same ids, which makes reruns idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridline import functions as G

SESSION_KEY = ("season", "round", "session_num")
RACE_SESSION = 5
DEFAULT_LOCATION = "Unknown"
DEFAULT_COLOR = "#FFFFFF"


def distinct_rows(feed: DataFrame) -> DataFrame:
    """One row per ``seq``; copies delivered twice collapse."""
    return feed.dropDuplicates(["seq"])


def feed_sessions(result_feed: DataFrame) -> DataFrame:
    """Every feed session with the fields of its first row."""
    first = F.min_by(
        F.struct("EventName", "SessionName", "SessionDate", "Location", "Rotation"), F.col("seq")
    )
    return (
        distinct_rows(result_feed)
        .groupBy(*SESSION_KEY)
        .agg(first.alias("_f"), F.min("seq").alias("first_seq"))
        .select(
            *SESSION_KEY,
            F.col("_f.EventName").alias("event_name"),
            F.col("_f.SessionName").alias("session_name"),
            F.col("_f.SessionDate").alias("date"),
            F.coalesce(F.col("_f.Location"), F.lit(DEFAULT_LOCATION)).alias("location"),
            F.coalesce(G.nan_to_null(F.col("_f.Rotation")), F.lit(0.0)).alias("rotation"),
            "first_seq",
        )
    )


def session_actions(result_feed: DataFrame, sessions: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Every feed session with action 'not_selected', 'skipped_existing' or 'selected'.

    A session exists if ``sessions`` holds one of the same season, event, name and
    date, all known. In ``earlier``, the sessions that earlier loads took from
    feeds, a missing value also equals a missing one, so a repeated delivery adds nothing.
    """
    fs = feed_sessions(result_feed)
    names = ["season", "event_name", "session_name", "date"]
    existing = sessions.select(names).na.drop()
    if earlier is not None:
        existing = existing.union(earlier.select(names))
    existing = existing.distinct().select(*[F.col(c).alias(f"_{c}") for c in names], F.lit(True).alias("_exists"))
    cond = [fs[c].eqNullSafe(existing[f"_{c}"]) for c in names]
    joined = fs.join(existing, cond, "left")
    race = (F.col("session_num") == RACE_SESSION) & (F.col("round") > 0)
    action = (
        F.when(~race, F.lit("not_selected"))
        .when(F.col("_exists"), F.lit("skipped_existing"))
        .otherwise(F.lit("selected"))
    )
    return joined.select(*fs.columns, action.alias("action"))


def select_sessions(result_feed: DataFrame, sessions: DataFrame) -> DataFrame:
    """The feed sessions to load, with event, session name, date, location, rotation and first seq."""
    return session_actions(result_feed, sessions).where(F.col("action") == "selected").drop("action")


def in_sessions(feed: DataFrame, selected: DataFrame) -> DataFrame:
    """Feed rows (copies included) that belong to the selected sessions."""
    return feed.join(selected.select(*SESSION_KEY), list(SESSION_KEY), "left_semi")


def of_sessions(feed: DataFrame, selected: DataFrame) -> DataFrame:
    """Distinct feed rows that belong to the selected sessions."""
    return distinct_rows(in_sessions(feed, selected))


def new_circuits(selected: DataFrame, circuits: DataFrame) -> DataFrame:
    """Circuits to create: per (season, location) the earliest selected session sets rotation.

    Only locations with no circuit of that name in the season store are created.
    """
    per_location = selected.groupBy("season", F.col("location").alias("name")).agg(
        F.min_by("rotation", F.col("first_seq")).alias("rotation"), F.min("first_seq").alias("first_seq")
    )
    have = circuits.select("season", "name").distinct()
    return per_location.join(have, ["season", "name"], "left_anti")


def new_markers(marker_feed: DataFrame, selected: DataFrame, created: DataFrame) -> DataFrame:
    """Track markers of the circuits being created, with ``location``: those of the session that creates each.

    Later sessions at the same circuit add none, even if the first had none.
    """
    first = selected.join(created.select("season", "first_seq"), ["season", "first_seq"], "left_semi")
    rows = distinct_rows(marker_feed).join(first.select(*SESSION_KEY, "location"), list(SESSION_KEY))
    values = [F.col(c).alias(c.lower()) for c in ("Kind", "X", "Y", "Number", "Letter", "Angle", "Distance")]
    return rows.select(*SESSION_KEY, "seq", "location", *values)


def new_drivers(results_sel: DataFrame, drivers: DataFrame) -> DataFrame:
    """Drivers to create: one per (season, car number) absent from the store, from its first row."""
    rows = results_sel.withColumn("driver_number", G.to_int("DriverNumber")).where(
        F.col("driver_number").isNotNull()
    )
    first = F.min_by(
        F.struct("FullName", "BroadcastName", "Abbreviation", "CountryCode", "FirstName", "LastName"), F.col("seq")
    )
    per_car = rows.groupBy("season", "driver_number").agg(first.alias("_f"), F.min("seq").alias("first_seq"))
    have = drivers.select("season", "driver_number").distinct()
    return per_car.join(have, ["season", "driver_number"], "left_anti").select(
        "season", "driver_number",
        F.col("_f.FullName").alias("name"),
        F.col("_f.BroadcastName").alias("broadcast_name"),
        F.col("_f.Abbreviation").alias("abbrevation"),
        F.col("_f.CountryCode").alias("country"),
        F.col("_f.FirstName").alias("first_name"),
        F.col("_f.LastName").alias("last_name"),
        "first_seq",
    )


def new_teams(results_sel: DataFrame, teams: DataFrame) -> DataFrame:
    """Teams to create: one per (season, exact team name) absent from the store, colour from its first row."""
    rows = results_sel.where(F.col("TeamName").isNotNull())
    per_team = rows.groupBy("season", F.col("TeamName").alias("name")).agg(
        F.min_by("TeamColor", F.col("seq")).alias("_color"), F.min("seq").alias("first_seq")
    )
    have = teams.select("season", "name").distinct()
    return per_team.join(have, ["season", "name"], "left_anti").select(
        "season", "name", F.coalesce("_color", F.lit(DEFAULT_COLOR)).alias("color"), "first_seq"
    )


def known_drivers(drivers: DataFrame, created: DataFrame) -> DataFrame:
    """(season, driver_number, abbrevation) of the store's drivers plus the ones being created."""
    return drivers.select("season", "driver_number", "abbrevation").unionByName(
        created.select("season", "driver_number", "abbrevation")
    )


def result_rows(results_sel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept typed results, rejected rows). Rows without a team name are rejected."""
    kept = results_sel.where(F.col("TeamName").isNotNull()).select(
        *SESSION_KEY, "seq",
        G.to_int("DriverNumber").alias("driver_number"),
        F.col("TeamName").alias("team_name"),
        G.to_int(G.nan_to_null("Position")).alias("position"),
        F.col("ClassifiedPosition").alias("classified_position"),
        G.to_int(G.nan_to_null("GridPosition")).alias("grid_position"),
        F.col("Time").alias("time"),
        F.col("Status").alias("status"),
        F.coalesce(G.nan_to_null("Points"), F.lit(0.0)).alias("points"),
        G.to_int(G.nan_to_null("Laps")).alias("laps"),
        F.col("Q1").alias("q1"), F.col("Q2").alias("q2"), F.col("Q3").alias("q3"),
    )
    rejected = results_sel.where(F.col("TeamName").isNull()).select(
        *SESSION_KEY, F.lit("result_feed").alias("feed"), "seq", F.lit("unknown_team").alias("reason")
    )
    return kept, rejected


def weather_rows(weather_sel: DataFrame) -> DataFrame:
    """Typed weather samples: ISO session time, NaN as NULL, missing rainfall as false."""
    return weather_sel.select(
        *SESSION_KEY, "seq",
        G.clock_to_iso("Time").alias("timestamp"),
        G.nan_to_null("AirTemp").alias("air_temp"),
        G.nan_to_null("Humidity").alias("humidity"),
        G.nan_to_null("Pressure").alias("pressure"),
        F.coalesce(F.col("Rainfall"), F.lit(False)).alias("rainfall"),
        G.nan_to_null("TrackTemp").alias("track_temp"),
        F.col("WindDirection").alias("wind_direction"),
        G.nan_to_null("WindSpeed").alias("wind_speed"),
    )


def lap_rows(laps_sel: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept typed laps, rejected laps). Laps of a car number unknown to the season are rejected."""
    numbers = known.select("season", "driver_number").distinct()
    typed = laps_sel.withColumn("driver_number", G.to_int("DriverNumber"))
    kept = typed.join(numbers, ["season", "driver_number"], "left_semi").select(
        *SESSION_KEY, "seq", "driver_number",
        G.to_int(G.nan_to_null("LapNumber")).alias("lap_number"),
        F.col("LapTime").alias("lap_time"),
        F.col("Compound").alias("compound"),
        G.to_int(G.nan_to_null("TyreLife")).alias("tyre_life"),
        F.coalesce(F.col("IsPersonalBest"), F.lit(False)).alias("personal_best"),
        F.coalesce(F.col("FreshTyre"), F.lit(False)).alias("fresh_tyre"),
        G.to_int(G.nan_to_null("Position")).alias("position"),
        G.clock_to_iso("PitInTime").alias("pit_in_time"),
        G.clock_to_iso("PitOutTime").alias("pit_out_time"),
        F.col("LapStartDate").alias("lap_start_date"),
        G.clock_to_iso("Time").alias("timestamp"),
        G.to_int(G.nan_to_null("Stint")).alias("stint"),
        F.col("Sector1Time").alias("sector1_time"),
        F.col("Sector2Time").alias("sector2_time"),
        F.col("Sector3Time").alias("sector3_time"),
        G.clock_to_iso("Sector1SessionTime").alias("sector1_session_time"),
        G.clock_to_iso("Sector2SessionTime").alias("sector2_session_time"),
        G.clock_to_iso("Sector3SessionTime").alias("sector3_session_time"),
        G.nan_to_null("SpeedI1").alias("speed1"),
        G.nan_to_null("SpeedI2").alias("speed2"),
        G.nan_to_null("SpeedFL").alias("speedFL"),
        G.nan_to_null("SpeedST").alias("speedST"),
        G.clock_to_iso("LapStartTime").alias("lap_start_time"),
        F.col("TrackStatus").alias("track_status"),
    )
    rejected = typed.join(numbers, ["season", "driver_number"], "left_anti").select(
        *SESSION_KEY, F.lit("lap_feed").alias("feed"), "seq", F.lit("unknown_driver").alias("reason")
    )
    return kept, rejected


LAP_COLUMNS = (
    "season", "round", "session_num", "seq", "driver_number", "lap_number", "lap_time", "compound", "tyre_life",
    "personal_best", "fresh_tyre", "position", "pit_in_time", "pit_out_time", "lap_start_date",
)


def telemetry_rows(telemetry_sel: DataFrame, known: DataFrame, laps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept samples with the seq of their lap or NULL, rejected samples).

    A sample is kept when its driver abbreviation belongs to a driver of the
    season ('' never matches). Its lap is the first kept lap of the same
    session, car number and lap number.

    Copies of a sample share every column, so they are dropped after the lap
    join on (lap key, seq): that grouping reuses the join's partitioning, and
    the largest feed is shuffled once instead of twice. ``telemetry_sel`` may
    therefore still hold copies.
    """
    abbrevs = (
        known.where(F.col("abbrevation").isNotNull() & (F.col("abbrevation") != ""))
        .groupBy("season", F.col("abbrevation").alias("Driver"))
        .agg(F.min("driver_number").alias("_car"))
    )
    kept = telemetry_sel.join(abbrevs, ["season", "Driver"], "inner")
    first_lap = laps.groupBy(*SESSION_KEY, F.col("driver_number").alias("_car"), "lap_number").agg(
        F.min("seq").alias("lap_seq")
    )
    lap_key = [*SESSION_KEY, "_car", "LapNumber"]
    matched = kept.join(first_lap.withColumnRenamed("lap_number", "LapNumber"), lap_key, "left").dropDuplicates(
        [*lap_key, "seq"]
    )
    out = matched.select(
        *SESSION_KEY, "seq",
        F.col("Driver").alias("driver"),
        F.col("LapNumber").alias("lap_number"),
        "lap_seq",
        G.nan_to_null("Speed").alias("speed"),
        F.col("Throttle").alias("throttle"),
        F.col("Brake").alias("brake"),
        F.col("DRS").alias("drs"),
        G.to_int(G.blank_to_null("DriverAhead")).alias("driver_ahead"),
        F.col("Date").alias("date"),
        G.nan_to_null("DistanceToDriverAhead").alias("dist_to_driver_ahead"),
        G.clock_to_iso("Time").alias("time"),
        G.nan_to_null("RPM").alias("rpm"),
        F.col("nGear").alias("ngear"),
        G.nan_to_null("Distance").alias("distance"),
        G.nan_to_null("RelativeDistance").alias("rel_dist"),
        F.col("Status").alias("status"),
        G.nan_to_null("X").alias("X"), G.nan_to_null("Y").alias("Y"), G.nan_to_null("Z").alias("Z"),
    )
    rejected = distinct_rows(telemetry_sel.join(abbrevs, ["season", "Driver"], "left_anti")).select(
        *SESSION_KEY, F.lit("telemetry_feed").alias("feed"), "seq", F.lit("unknown_abbreviation").alias("reason")
    )
    return out, rejected


TELEMETRY_COLUMNS = (
    "season", "round", "session_num", "seq", "driver", "lap_number", "lap_seq", "speed", "throttle", "brake", "drs",
    "driver_ahead", "date",
)


@dataclass
class Staged:
    """Every table a load appends, before ids are assigned, plus rejects."""

    selected: DataFrame
    circuits: DataFrame
    drivers: DataFrame
    teams: DataFrame
    results: DataFrame
    weather: DataFrame
    laps: DataFrame
    telemetry: DataFrame
    rejected: DataFrame


def stage(feeds: Mapping[str, DataFrame], wh: Mapping[str, DataFrame], selected: DataFrame | None = None) -> Staged:
    """All typed rows of the selected sessions; ``selected`` may be given to pin the choice of sessions."""
    if selected is None:
        selected = select_sessions(feeds["result_feed"], wh["sessions"])
    results_sel = of_sessions(feeds["result_feed"], selected)
    circuits = new_circuits(selected, wh["circuits"])
    drivers = new_drivers(results_sel, wh["drivers"])
    teams = new_teams(results_sel, wh["teams"])
    known = known_drivers(wh["drivers"], drivers)
    results, rejected_results = result_rows(results_sel)
    weather = weather_rows(of_sessions(feeds["weather_feed"], selected))
    laps, rejected_laps = lap_rows(of_sessions(feeds["lap_feed"], selected), known)
    telemetry, rejected_samples = telemetry_rows(in_sessions(feeds["telemetry_feed"], selected), known, laps)
    rejected = rejected_results.unionByName(rejected_laps).unionByName(rejected_samples)
    return Staged(selected, circuits, drivers, teams, results, weather, laps, telemetry, rejected)
