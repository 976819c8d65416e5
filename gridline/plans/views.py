"""Materialisable star-layer views: the facts and dimensions analysts join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridline.operators import star
from gridline.sources.warehouse import read_warehouse

_CLOCK = "regexp_full_match({c}, '(\\d+) days (\\d{{1,2}}):(\\d{{2}}):(\\d{{2}})(\\.\\d{{1,9}})?')"


def _clock_seconds_sql(c: str) -> str:
    return (
        f"CASE WHEN {_CLOCK.format(c=c)} THEN CAST("
        f"CAST(regexp_extract({c}, '^(\\d+) days', 1) AS DECIMAL(24,9)) * 86400 + "
        f"CAST(regexp_extract({c}, ' (\\d{{1,2}}):', 1) AS DECIMAL(24,9)) * 3600 + "
        f"CAST(regexp_extract({c}, ':(\\d{{2}}):', 1) AS DECIMAL(24,9)) * 60 + "
        f"CAST(regexp_extract({c}, ':(\\d{{2}}(\\.\\d+)?)$', 1) AS DECIMAL(24,9)) AS DOUBLE) END"
    )


FACT_RACE_RESULTS_SQL = """
SELECT r.id AS result_key, r.driver_id AS driver_key, r.team_id AS team_key, r.session_id AS session_key,
       s.circuit_id AS circuit_key, r.points AS points_scored, r.position AS classified_position,
       r.grid_position - r.position AS position_gain, r.laps AS laps_completed
FROM results r JOIN sessions s ON r.session_id = s.id
"""


def fact_race_results(spark: SparkSession, root: str) -> DataFrame:
    """The race-results fact: keys, points, finishing position, places gained, laps."""
    return star.fact_race_results(read_warehouse(spark, root, ("results", "sessions")))


FACT_LAPS_SQL = f"""
SELECT id AS lap_key, driver_id AS driver_key, session_id AS session_key, compound, fresh_tyre,
       {_clock_seconds_sql('lap_time')} AS lap_time_sec,
       {_clock_seconds_sql('sector1_time')} AS s1_time,
       {_clock_seconds_sql('sector2_time')} AS s2_time,
       {_clock_seconds_sql('sector3_time')} AS s3_time,
       tyre_life, personal_best AS is_personal_best, lap_number, position AS current_position, pit_in_time
FROM laps
"""


def fact_laps(spark: SparkSession, root: str) -> DataFrame:
    """The lap fact with times in seconds."""
    return star.fact_laps(read_warehouse(spark, root, ("laps",)))


FACT_TELEMETRY_SQL = """
SELECT id AS telemetry_key, lap_id AS lap_key, speed, rpm, throttle AS throttle_pct, brake AS brake_applied,
       ngear AS gear, distance AS distance_in_lap, drs AS drs_status
FROM telemetry
"""


def fact_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """The telemetry fact, one row per car sample."""
    return star.fact_telemetry(read_warehouse(spark, root, ("telemetry",)))


DIM_SESSIONS_SQL = """
SELECT id AS session_key, session_name, event_name, date, CAST(year(date) AS INTEGER) AS year,
       circuit_id AS circuit_key
FROM sessions
"""


def dim_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The session dimension."""
    return star.dim_sessions(read_warehouse(spark, root, ("sessions",)))


DIM_WEATHER_SQL = """
SELECT id AS weather_key, air_temp, track_temp, rainfall, session_id AS session_key FROM weather
"""


def dim_weather(spark: SparkSession, root: str) -> DataFrame:
    """The weather dimension, every sample."""
    return star.dim_weather(read_warehouse(spark, root, ("weather",)))


SESSION_WEATHER_SUMMARY_SQL = """
SELECT session_id AS session_key, CAST(max(CAST(rainfall AS INTEGER)) AS INTEGER) AS rainfall,
       avg(track_temp) AS track_temp
FROM weather WHERE session_id IS NOT NULL GROUP BY session_id
"""


def session_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session: any rain, and mean track temperature."""
    return star.session_weather(read_warehouse(spark, root, ("weather",)))


DIM_DRIVERS_SQL = "SELECT id AS driver_key, name, abbrevation, country FROM drivers"


def dim_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The driver dimension, one row per season store."""
    return star.dim_drivers(read_warehouse(spark, root, ("drivers",)))


DIM_TEAMS_SQL = "SELECT id AS team_key, name, color FROM teams"


def dim_teams(spark: SparkSession, root: str) -> DataFrame:
    """The team dimension, one row per season store."""
    return star.dim_teams(read_warehouse(spark, root, ("teams",)))


DIM_CIRCUITS_SQL = "SELECT id AS circuit_key, name, rotation FROM circuits"


def dim_circuits(spark: SparkSession, root: str) -> DataFrame:
    """The circuit dimension, one row per season store."""
    return star.dim_circuits(read_warehouse(spark, root, ("circuits",)))
