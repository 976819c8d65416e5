"""The star layer: dimensions and facts derived lazily from warehouse tables.

Nothing here is materialised; each function returns a narrow projection that
Catalyst inlines into the query that uses it, so only referenced columns are
read from Parquet.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridline import functions as G

Warehouse = Mapping[str, DataFrame]


def dim_drivers(wh: Warehouse) -> DataFrame:
    d = wh["drivers"]
    return d.select(
        d.id.alias("driver_key"), d["name"], d.abbrevation, d.country,
    )


def dim_teams(wh: Warehouse) -> DataFrame:
    t = wh["teams"]
    return t.select(t.id.alias("team_key"), t["name"], t.color)


def dim_sessions(wh: Warehouse) -> DataFrame:
    """Sessions with year and circuit key; the key is kept even when it names no circuit."""
    s = wh["sessions"]
    return s.select(
        s.id.alias("session_key"),
        s.session_name,
        s.event_name,
        s.date,
        G.year_of(s.date).alias("year"),
        s.circuit_id.alias("circuit_key"),
    )


def dim_circuits(wh: Warehouse) -> DataFrame:
    c = wh["circuits"]
    return c.select(c.id.alias("circuit_key"), c["name"], c.rotation)


def dim_weather(wh: Warehouse) -> DataFrame:
    """Every weather sample; a session has many."""
    w = wh["weather"]
    return w.select(
        w.id.alias("weather_key"), w.air_temp, w.track_temp, w.rainfall, w.session_id.alias("session_key"),
    )


def fact_race_results(wh: Warehouse) -> DataFrame:
    """One row per result whose session exists, with the session's circuit key.

    ``classified_position`` is the numeric finishing position, not the text
    classification (which may hold letters).
    """
    r, s = wh["results"], wh["sessions"]
    return r.join(s.select(s.id.alias("_sid"), s.circuit_id), r.session_id == F.col("_sid"), "inner").select(
        r.id.alias("result_key"),
        r.driver_id.alias("driver_key"),
        r.team_id.alias("team_key"),
        r.session_id.alias("session_key"),
        F.col("circuit_id").alias("circuit_key"),
        r.points.alias("points_scored"),
        r.position.alias("classified_position"),
        (r.grid_position - r.position).alias("position_gain"),
        r.laps.alias("laps_completed"),
    )


def fact_laps(wh: Warehouse) -> DataFrame:
    """One row per lap with lap and sector times in seconds."""
    l = wh["laps"]
    return l.select(
        l.id.alias("lap_key"),
        l.driver_id.alias("driver_key"),
        l.session_id.alias("session_key"),
        l.compound,
        l.fresh_tyre,
        G.clock_seconds(l.lap_time).alias("lap_time_sec"),
        G.clock_seconds(l.sector1_time).alias("s1_time"),
        G.clock_seconds(l.sector2_time).alias("s2_time"),
        G.clock_seconds(l.sector3_time).alias("s3_time"),
        l.tyre_life,
        l.personal_best.alias("is_personal_best"),
        l.lap_number,
        l.position.alias("current_position"),
        l.pit_in_time,
    )


def fact_telemetry(wh: Warehouse) -> DataFrame:
    """One row per car sample, samples without a lap included."""
    t = wh["telemetry"]
    return t.select(
        t.id.alias("telemetry_key"),
        t.lap_id.alias("lap_key"),
        t.speed,
        t.rpm,
        t.throttle.alias("throttle_pct"),
        t.brake.alias("brake_applied"),
        t.ngear.alias("gear"),
        t.distance.alias("distance_in_lap"),
        t.drs.alias("drs_status"),
    )


def session_weather(wh: Warehouse) -> DataFrame:
    """Per session: 1 if any sample had rain (0 if none did, NULL if unknown) and mean track temperature.

    Aggregated before it is joined anywhere, so a lap never meets more than
    one summary row.
    """
    w = wh["weather"]
    return (
        w.where(w.session_id.isNotNull())
        .groupBy(w.session_id.alias("session_key"))
        .agg(
            F.max(w.rainfall.cast("int")).alias("rainfall"),
            F.avg(w.track_temp).alias("track_temp"),
        )
    )


def results_star(wh: Warehouse) -> DataFrame:
    """Results with their labels: every dimension joined inner, so orphans vanish.

    The dimensions are joined fact-first; Spark broadcasts them when their
    planned size is under the broadcast threshold and sort-merges otherwise.
    """
    r = wh["results"]
    s = wh["sessions"].select(
        F.col("id").alias("_sid"), "event_name", "session_name", G.year_of("date").alias("year"), "circuit_id"
    )
    d = wh["drivers"].select(F.col("id").alias("_did"), F.col("name").alias("driver"))
    t = wh["teams"].select(F.col("id").alias("_tid"), F.col("name").alias("team"))
    c = wh["circuits"].select(F.col("id").alias("_cid"), F.col("name").alias("circuit"))
    return (
        r.join(s, r.session_id == s._sid, "inner")
        .join(d, r.driver_id == d._did, "inner")
        .join(t, r.team_id == t._tid, "inner")
        .join(c, F.col("circuit_id") == c._cid, "inner")
        .select(
            "driver", "team", "circuit", F.col("event_name").alias("event"),
            F.col("session_name").alias("session"), "year",
            r.points, r.position, r.grid_position, r.laps,
            r.points.alias("points_scored"),
            (r.grid_position - r.position).alias("position_gain"),
            r.laps.alias("laps_completed"),
        )
    )


def laps_star(wh: Warehouse) -> DataFrame:
    """Laps with driver, session and year labels (inner joins)."""
    l = wh["laps"]
    s = wh["sessions"].select(
        F.col("id").alias("_sid"), F.col("session_name").alias("session"), G.year_of("date").alias("year")
    )
    d = wh["drivers"].select(F.col("id").alias("_did"), F.col("name").alias("driver"))
    return (
        l.join(d, l.driver_id == d._did, "inner")
        .join(s, l.session_id == s._sid, "inner")
        .select(
            "driver", "session", "year", l.compound, l.fresh_tyre, l.lap_number, l.tyre_life,
            G.clock_seconds(l.lap_time).alias("lap_time_sec"),
            G.clock_seconds(l.sector1_time).alias("s1_time"),
            G.clock_seconds(l.sector2_time).alias("s2_time"),
            G.clock_seconds(l.sector3_time).alias("s3_time"),
        )
    )


def lap_labels(wh: Warehouse) -> DataFrame:
    """Laps that have a driver and a session, with the labels telemetry queries group by."""
    l = wh["laps"]
    s = wh["sessions"].select(
        F.col("id").alias("_sid"), F.col("session_name").alias("session"), G.year_of("date").alias("year"), "season"
    )
    d = wh["drivers"].select(F.col("id").alias("_did"), F.col("name").alias("driver"))
    return (
        l.select(F.col("id").alias("lap_key"), "driver_id", "session_id")
        .join(d, F.col("driver_id") == d._did, "inner")
        .join(s, F.col("session_id") == s._sid, "inner")
        .select("lap_key", "driver", "session", "year", "season", "session_id", "driver_id")
    )


def slice_members(wh: Warehouse) -> dict[str, DataFrame]:
    """What a row can be sliced by, per key column it carries: rows of (key, dimension, member).

    Sessions give the dimensions Session, Event, Year and Circuit; drivers and
    teams give their names. A missing name gives no row.
    """
    s, c = wh["sessions"], wh["circuits"].select(F.col("id").alias("_cid"), F.col("name").alias("_circuit"))
    names = {"Session": F.col("session_name"), "Event": F.col("event_name"),
             "Year": G.year_of("date").cast("string"), "Circuit": F.col("_circuit")}
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), n.alias("member")) for d, n in names.items()])
    sessions = s.join(c, s.circuit_id == c._cid, "left").select(F.col("id").alias("key"), F.inline(pairs))

    def named(table: str, dimension: str) -> DataFrame:
        return wh[table].select(F.col("id").alias("key"), F.lit(dimension).alias("dimension"), F.col("name").alias("member"))

    found = {"session_id": sessions, "driver_id": named("drivers", "Driver"), "team_id": named("teams", "Team")}
    return {key: rows.where(F.col("member").isNotNull()) for key, rows in found.items()}
