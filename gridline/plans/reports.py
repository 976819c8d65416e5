"""Cube reports over a warehouse root: the questions analysts ask most.

Each job takes a SparkSession and the warehouse root, and returns a lazy
DataFrame. The ``*_SQL`` constants state the same result in plain SQL over
tables registered under their own names; the tests compare both.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridline.operators import cube, star
from gridline.plans.views import _clock_seconds_sql
from gridline.sources.warehouse import read_warehouse

RESULTS_TABLES = ("results", "sessions", "drivers", "teams", "circuits")
LAPS_TABLES = ("laps", "drivers", "sessions")
TELEMETRY_TABLES = ("telemetry", "laps", "drivers", "sessions")

_RESULTS_STAR_SQL = """
WITH star AS (
  SELECT d.name AS driver, t.name AS team, c.name AS circuit, s.event_name AS event,
         s.session_name AS session, CAST(year(s.date) AS INTEGER) AS year,
         r.points, r.position, r.grid_position, r.laps
  FROM results r
  JOIN sessions s ON r.session_id = s.id
  JOIN drivers d ON r.driver_id = d.id
  JOIN teams t ON r.team_id = t.id
  JOIN circuits c ON s.circuit_id = c.id
)
"""

_LAPS_STAR_SQL = """
WITH star AS (
  SELECT d.name AS driver, CAST(year(s.date) AS INTEGER) AS year, s.session_name AS session, l.*,
         CASE WHEN regexp_full_match(l.lap_time, '(\\d+) days (\\d{1,2}):(\\d{2}):(\\d{2})(\\.\\d{1,9})?')
              THEN CAST(CAST(regexp_extract(l.lap_time, '^(\\d+) days', 1) AS DECIMAL(24,9)) * 86400
                      + CAST(regexp_extract(l.lap_time, ' (\\d{1,2}):', 1) AS DECIMAL(24,9)) * 3600
                      + CAST(regexp_extract(l.lap_time, ':(\\d{2}):', 1) AS DECIMAL(24,9)) * 60
                      + CAST(regexp_extract(l.lap_time, ':(\\d{2}(\\.\\d+)?)$', 1) AS DECIMAL(24,9)) AS DOUBLE)
         END AS lap_time_sec
  FROM laps l
  JOIN drivers d ON l.driver_id = d.id
  JOIN sessions s ON l.session_id = s.id
)
"""

_TELEMETRY_STAR_SQL = """
WITH star AS (
  SELECT d.name AS driver, CAST(year(s.date) AS INTEGER) AS year, s.session_name, t.*
  FROM telemetry t
  JOIN laps l ON t.lap_id = l.id
  JOIN drivers d ON l.driver_id = d.id
  JOIN sessions s ON l.session_id = s.id
)
"""


def _wh(spark: SparkSession, root: str, tables: tuple[str, ...]):
    return read_warehouse(spark, root, tables)


POINTS_BY_DRIVER_SQL = _RESULTS_STAR_SQL + """
SELECT driver, CAST(sum(points) AS DOUBLE) AS points_scored FROM star GROUP BY driver
ORDER BY points_scored DESC NULLS LAST, driver ASC NULLS LAST LIMIT 100
"""


def points_by_driver(spark: SparkSession, root: str) -> DataFrame:
    """Total points per driver name, the 100 largest."""
    wh = _wh(spark, root, RESULTS_TABLES)
    return cube.query(cube.RESULTS, wh, by="Driver", measure="points_scored", agg="SUM")


PODIUMS_BY_TEAM_YEAR_SQL = _RESULTS_STAR_SQL + """
SELECT team, year, CAST(sum(CASE WHEN position <= 3 THEN 1 ELSE 0 END) AS BIGINT) AS podiums,
       avg(position) AS avg_finish_position
FROM star GROUP BY team, year
ORDER BY podiums DESC, avg_finish_position ASC NULLS LAST, team ASC NULLS LAST, year ASC NULLS LAST LIMIT 100
"""


def podiums_by_team_year(spark: SparkSession, root: str) -> DataFrame:
    """Podiums and mean finishing position per team and year, most podiums first."""
    wh = _wh(spark, root, RESULTS_TABLES)
    return cube.podiums(wh, by="Team", pivot="Year").select("team", "year", "podiums", "avg_finish_position")


LAP_TIME_BY_COMPOUND_YEAR_SQL = _LAPS_STAR_SQL + """
SELECT compound, year, avg(lap_time_sec) AS lap_time_sec FROM star GROUP BY compound, year
ORDER BY lap_time_sec DESC NULLS LAST, compound ASC NULLS LAST, year ASC NULLS LAST LIMIT 100
"""


def lap_time_by_compound_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean lap time in seconds per compound and year."""
    wh = _wh(spark, root, LAPS_TABLES)
    out = cube.query(cube.LAPS, wh, by="Compound", measure="lap_time_sec", agg="AVG", pivot="Year")
    return out.select("compound", "year", "lap_time_sec")


SPEED_BY_DRIVER_DRS_SQL = _TELEMETRY_STAR_SQL + """
SELECT driver, drs, avg(speed) AS speed FROM star GROUP BY driver, drs
ORDER BY speed DESC NULLS LAST, driver ASC NULLS LAST, drs ASC NULLS LAST LIMIT 100
"""


def speed_by_driver_drs(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed per driver name and DRS status, the 100 fastest cells."""
    wh = _wh(spark, root, TELEMETRY_TABLES)
    out = cube.query(cube.TELEMETRY, wh, by="Driver", measure="speed", agg="AVG", pivot="DRS Status")
    return out.select("driver", "drs", "speed")


POSITION_GAIN_BY_CIRCUIT_2020_2021_SQL = _RESULTS_STAR_SQL + """
SELECT circuit, avg(grid_position - position) AS position_gain FROM star WHERE year IN (2020, 2021)
GROUP BY circuit ORDER BY position_gain DESC NULLS LAST, circuit ASC NULLS LAST LIMIT 100
"""


def position_gain_by_circuit_2020_2021(spark: SparkSession, root: str) -> DataFrame:
    """Mean places gained per circuit over the 2020 and 2021 seasons."""
    wh = _wh(spark, root, RESULTS_TABLES)
    return cube.query(
        cube.RESULTS, wh, by="Circuit", measure="position_gain", agg="AVG", slice=("Year", "2020, 2021")
    ).select("circuit", F.col("position_gain").cast("double").alias("position_gain"))


MAX_TYRE_LIFE_BY_DRIVER_DRY_SQL = _LAPS_STAR_SQL + """
SELECT driver, max(tyre_life) AS tyre_life FROM star WHERE compound IN ('SOFT', 'MEDIUM', 'HARD')
GROUP BY driver ORDER BY tyre_life DESC NULLS LAST, driver ASC NULLS LAST LIMIT 100
"""


def max_tyre_life_by_driver_dry(spark: SparkSession, root: str) -> DataFrame:
    """Longest tyre life per driver on the dry compounds."""
    wh = _wh(spark, root, LAPS_TABLES)
    return cube.query(
        cube.LAPS, wh, by="Driver", measure="tyre_life", agg="MAX", slice=("Compound", ["SOFT", "MEDIUM", "HARD"])
    )


RPM_BY_YEAR_SESSION_SQL = _TELEMETRY_STAR_SQL + """
SELECT year, session_name, avg(rpm) AS rpm FROM star GROUP BY year, session_name
ORDER BY rpm DESC NULLS LAST, year ASC NULLS LAST, session_name ASC NULLS LAST LIMIT 100
"""


def rpm_by_year_session(spark: SparkSession, root: str) -> DataFrame:
    """Mean rpm per year, pivoted by session type and kept long."""
    wh = _wh(spark, root, TELEMETRY_TABLES)
    out = cube.query(cube.TELEMETRY, wh, by="Year", measure="rpm", agg="AVG", pivot="Session")
    return out.select("year", F.col("session").alias("session_name"), "rpm")


POINTS_SHARE_BY_TEAM_SQL = _RESULTS_STAR_SQL + """
, ranked AS (
  SELECT team, CAST(sum(points) AS DOUBLE) AS points_scored FROM star GROUP BY team
  ORDER BY points_scored DESC NULLS LAST, team ASC NULLS LAST LIMIT 100
)
SELECT team, points_scored,
       CASE WHEN sum(points_scored) OVER () <> 0 THEN points_scored / sum(points_scored) OVER () END AS share
FROM ranked
"""


def points_share_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Each team's share of the points in the team ranking."""
    wh = _wh(spark, root, RESULTS_TABLES)
    ranked = cube.query(cube.RESULTS, wh, by="Team", measure="points_scored", agg="SUM")
    return cube.share(ranked, "team", "points_scored")


LAPS_BY_TEAM_EVENT_TOP100_SQL = _RESULTS_STAR_SQL + """
SELECT team, event, CAST(sum(laps) AS BIGINT) AS laps_completed FROM star GROUP BY team, event
ORDER BY laps_completed DESC NULLS LAST, team ASC NULLS LAST, event ASC NULLS LAST LIMIT 100
"""


def laps_by_team_event_top100(spark: SparkSession, root: str) -> DataFrame:
    """Laps completed per team and event, the 100 largest cells."""
    wh = _wh(spark, root, RESULTS_TABLES)
    return cube.query(cube.RESULTS, wh, by="Team", measure="laps_completed", agg="SUM", pivot="Event").select(
        "team", "event", F.col("laps_completed").cast("bigint").alias("laps_completed")
    )


DRIVER_SEASON_STANDINGS_SQL = _RESULTS_STAR_SQL + """
, agg AS (
  SELECT year, driver, CAST(sum(points) AS DOUBLE) AS points,
         CAST(sum(CASE WHEN position = 1 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
         CAST(sum(CASE WHEN position <= 3 THEN 1 ELSE 0 END) AS BIGINT) AS podiums
  FROM star GROUP BY year, driver
)
SELECT year, driver, points, wins, podiums,
       CAST(rank() OVER (PARTITION BY year ORDER BY points DESC) AS INTEGER) AS rank
FROM agg
"""


def driver_season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Points, wins, podiums and standing per driver name and year (ties share a rank)."""
    wh = _wh(spark, root, RESULTS_TABLES)
    per_driver = star.results_star(wh).groupBy("year", "driver").agg(
        F.sum("points").alias("points"),
        F.sum(F.when(F.col("position") == 1, 1).otherwise(0)).cast("bigint").alias("wins"),
        F.sum(F.when(F.col("position") <= 3, 1).otherwise(0)).cast("bigint").alias("podiums"),
    )
    # A year holds one row per driver, so each window partition stays small.
    w = Window.partitionBy("year").orderBy(F.col("points").desc())
    return per_driver.select("year", "driver", "points", "wins", "podiums", F.rank().over(w).cast("int").alias("rank"))


def _all_views_sql(name: str, star: str, dims: dict[str, str], measures: dict[str, str]) -> str:
    stats = ", ".join(
        f"{{'measure': '{m}', 'total': CAST(sum({x}) AS DOUBLE), 'average': CAST(avg({x}) AS DOUBLE), 'largest': CAST(max({x}) AS DOUBLE)}}"
        for m, x in measures.items())
    views = [(a, "None") for a in dims] + list(combinations(dims, 2))
    selects = " UNION ALL ".join(
        f"SELECT '{a}' AS axis, CAST({dims[a]} AS VARCHAR) AS axis_value, '{p}' AS \"pivot\", "
        f"CAST({dims.get(p, 'NULL')} AS VARCHAR) AS pivot_value, unnest([{stats}]) AS m FROM star GROUP BY {', '.join([dims[x] for x in (a, p) if x in dims])}"
        for a, p in views)
    return f"SELECT '{name}' AS cube, axis, axis_value, \"pivot\", pivot_value, m.measure, m.total, m.average, m.largest FROM ({star} {selects})"


BUILD_DASHBOARD_CUBES_SQL = " UNION ALL ".join((
    _all_views_sql(
        "results", _RESULTS_STAR_SQL,
        {"Driver": "driver", "Team": "team", "Session": "session", "Event": "event", "Circuit": "circuit", "Year": "year"},
        {"points_scored": "points", "position_gain": "grid_position - position", "laps_completed": "laps"}),
    _all_views_sql(
        "laps", _LAPS_STAR_SQL,
        {"Driver": "driver", "Session": "session", "Compound": "compound", "Is Fresh Tyre": "fresh_tyre",
         "Lap Number": "lap_number", "Year": "year"},
        {"tyre_life": "tyre_life", "lap_time_sec": "lap_time_sec"} | {
            f"s{i}_time": _clock_seconds_sql(f"sector{i}_time") for i in (1, 2, 3)}),
    _all_views_sql(
        "telemetry", _TELEMETRY_STAR_SQL,
        {"Driver": "driver", "Session": "session_name", "DRS Status": "drs", "Year": "year"},
        {"speed": "speed", "rpm": "rpm", "throttle_pct": "throttle"}),
))


def build_dashboard_cubes(spark: SparkSession, root: str) -> DataFrame:
    """Every view of the three cubes: each measure by each dimension, and by each two."""
    wh = read_warehouse(spark, root, sorted({*RESULTS_TABLES, *LAPS_TABLES, *TELEMETRY_TABLES}))
    parts = [cube.all_views(c, wh) for c in cube.CUBES.values()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
