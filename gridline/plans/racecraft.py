"""How races are driven: weather at each lap, pit stops, team-mates and corners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridline.operators import racecraft
from gridline.plans.views import _clock_seconds_sql
from gridline.sources.warehouse import read_warehouse, resolve_layout, table_path


def _iso_seconds_sql(c: str) -> str:
    parts = [f"CAST(regexp_extract({c}, '{p}', 1) AS DECIMAL(24,9)) * {n}"
             for p, n in (("P(\\d+)D", 86400), ("T(\\d+)H", 3600), ("H(\\d+)M", 60), ("M([\\d.]+)S", 1))]
    return f"CASE WHEN regexp_full_match({c}, 'P\\d+DT\\d+H\\d+M\\d+(\\.\\d+)?S') THEN CAST({' + '.join(parts)} AS DOUBLE) END"


# Of laps equal in session, driver and number the one with the smallest id.
_SINGLE_LAPS_SQL = f"""
single AS (
  SELECT *, {_clock_seconds_sql('lap_time')} AS seconds FROM laps
  WHERE session_id IS NOT NULL AND driver_id IS NOT NULL AND lap_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id, driver_id, lap_number ORDER BY id) = 1
)
"""

WEATHER_AT_LAP_START_SQL = f"""
WITH l AS (SELECT id, session_id, {_iso_seconds_sql('lap_start_time')} AS at FROM laps),
     w AS (SELECT *, {_iso_seconds_sql('timestamp')} AS taken FROM weather)
SELECT l.id AS lap_id, w.id AS weather_id, l.at - w.taken AS age_seconds, w.air_temp, w.track_temp, w.rainfall
FROM l LEFT JOIN w ON w.session_id = l.session_id AND w.taken <= l.at
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY w.taken DESC NULLS LAST, w.id) = 1
"""


def weather_at_lap_start(spark: SparkSession, root: str) -> DataFrame:
    """What was the weather when each lap began?"""
    return racecraft.weather_at_lap_start(read_warehouse(spark, root, ("laps", "weather")))


PIT_STOP_OUTCOMES_SQL = f"""
WITH {_SINGLE_LAPS_SQL},
usual AS (
  SELECT session_id, driver_id, avg(seconds) AS usual FROM single
  WHERE lap_number > 1 AND pit_in_time IS NULL AND pit_out_time IS NULL GROUP BY ALL
)
SELECT s.id AS lap_id, s.seconds + n.seconds - 2 * u.usual AS time_lost, s.compound AS old_compound,
       n.compound AS new_compound, p.position AS position_before, n.position AS position_after,
       (SELECT min(x.lap_number) FROM single x WHERE x.session_id = s.session_id AND x.driver_id = s.driver_id
        AND x.lap_number > s.lap_number AND x.position <= p.position) - s.lap_number AS laps_to_recover
FROM single s
LEFT JOIN single p ON p.session_id = s.session_id AND p.driver_id = s.driver_id AND p.lap_number = s.lap_number - 1
LEFT JOIN single n ON n.session_id = s.session_id AND n.driver_id = s.driver_id AND n.lap_number = s.lap_number + 1
LEFT JOIN usual u ON u.session_id = s.session_id AND u.driver_id = s.driver_id
WHERE s.pit_in_time IS NOT NULL
"""


def pit_stop_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What did each pit stop cost, and how soon was the place regained?"""
    return racecraft.pit_stop_outcomes(read_warehouse(spark, root, ("laps",))["laps"])


TEAMMATE_DUELS_SQL = f"""
WITH {_SINGLE_LAPS_SQL},
entry AS (
  SELECT session_id, driver_id, team_id, coalesce(position, 1000000) AS place FROM results
  WHERE session_id IS NOT NULL AND driver_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id, driver_id ORDER BY id) = 1
), pair AS (
  SELECT a.session_id, a.team_id, a.driver_id AS driver_a, b.driver_id AS driver_b, a.place AS pa, b.place AS pb
  FROM entry a JOIN entry b ON a.session_id = b.session_id AND a.team_id = b.team_id AND a.driver_id < b.driver_id
), free AS (
  SELECT * FROM single WHERE seconds IS NOT NULL AND pit_in_time IS NULL AND pit_out_time IS NULL
), both_drove AS (
  SELECT p.team_id, p.driver_a, p.driver_b, a.seconds - b.seconds AS gap
  FROM pair p JOIN free a ON a.session_id = p.session_id AND a.driver_id = p.driver_a
  JOIN free b ON b.session_id = p.session_id AND b.driver_id = p.driver_b AND b.lap_number = a.lap_number
)
SELECT team_id, driver_a, driver_b, count(*) AS sessions, count(*) FILTER (pa < pb) AS a_ahead,
       count(*) FILTER (pb < pa) AS b_ahead,
       (SELECT count(*) FROM both_drove x WHERE (x.team_id, x.driver_a, x.driver_b) = (p.team_id, p.driver_a, p.driver_b)),
       (SELECT avg(gap) FROM both_drove x WHERE (x.team_id, x.driver_a, x.driver_b) = (p.team_id, p.driver_a, p.driver_b))
FROM pair p GROUP BY team_id, driver_a, driver_b
"""


def teammate_duels(spark: SparkSession, root: str) -> DataFrame:
    """Which of two team-mates was ahead, how often and by what pace?"""
    return racecraft.teammate_duels(read_warehouse(spark, root, ("results", "laps")))


CORNER_SPEEDS_SQL = f"""
WITH lowest AS (
  SELECT m.id AS corner_id, d.id AS driver_id, d.name AS driver, m.number, m.letter, l.id AS lap_id, min(t.speed) AS speed
  FROM telemetry t JOIN laps l ON l.id = t.lap_id JOIN sessions s ON s.id = l.session_id
  JOIN drivers d ON d.id = l.driver_id
  JOIN track_markers m ON m.circuit_id = s.circuit_id AND m.kind = 'corners'
    AND abs(m.distance - t.distance) <= {racecraft.CORNER_REACH}
  WHERE NOT isnan(t.speed) AND NOT isnan(t.distance) GROUP BY ALL
), speeds AS (
  SELECT corner_id, driver_id, driver, number, letter, count(*) AS laps, round(avg(speed), 6) AS corner_speed
  FROM lowest GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY corner_id ORDER BY corner_speed DESC) AS rank FROM speeds
"""


def corner_speeds(spark: SparkSession, root: str) -> DataFrame:
    """How much speed does each driver carry through every corner?"""
    markers = spark.read.parquet(table_path(root, "track_markers", resolve_layout(spark, root, "track_markers", None)))
    return racecraft.corner_speeds(read_warehouse(spark, root, ("telemetry", "laps", "sessions", "drivers")), markers)
