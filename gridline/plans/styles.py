"""Driving-style jobs: corner and straight profiles, style clusters, thinned telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridline.operators import sampling, styles
from gridline.sources.warehouse import read_warehouse

STYLE_TABLES = ("telemetry", "laps", "drivers", "sessions")
CLUSTERS = 3
STRIDE = 4

_PROFILE_STAR_SQL = """
WITH star AS (
  SELECT d.name AS driver_name, t.* FROM telemetry t
  JOIN laps l ON t.lap_id = l.id JOIN drivers d ON l.driver_id = d.id JOIN sessions s ON l.session_id = s.id
)
"""

CORNER_PROFILES_SQL = _PROFILE_STAR_SQL + """
SELECT driver_name, avg(CAST(brake AS INTEGER)) AS avg_brake, avg(ngear) AS avg_gear, avg(speed) AS avg_speed
FROM star WHERE speed < 200 AND throttle < 50 GROUP BY driver_name
"""

STRAIGHT_PROFILES_SQL = _PROFILE_STAR_SQL + """
SELECT driver_name, avg(ngear) AS avg_gear, avg(speed) AS avg_speed, avg(throttle) AS avg_throttle
FROM star WHERE speed > 250 AND throttle > 90 GROUP BY driver_name
"""


def corner_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per driver: braking share, mean gear and mean speed in slow, low-throttle samples."""
    return styles.style_profile(read_warehouse(spark, root, STYLE_TABLES), "Corners")


def straight_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per driver: mean gear, speed and throttle in fast, full-throttle samples."""
    return styles.style_profile(read_warehouse(spark, root, STYLE_TABLES), "Straights")


def cluster_corner_styles(spark: SparkSession, root: str) -> DataFrame:
    """Cornering styles: k-means (k = 3) over corner profiles."""
    profiles = corner_profiles(spark, root)
    return styles.cluster_styles(profiles, styles.profile_features("Corners"), k=CLUSTERS)


def cluster_straight_styles(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line styles: k-means (k = 3) over straight profiles."""
    profiles = straight_profiles(spark, root)
    return styles.cluster_styles(profiles, styles.profile_features("Straights"), k=CLUSTERS)


def cluster_corner_styles_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Whose cornering changes between seasons? K-means (k = 3) over one profile per driver and season."""
    profiles = styles.style_profile(read_warehouse(spark, root, STYLE_TABLES), "Corners", ("driver_name", "season"))
    return styles.cluster_styles(profiles, styles.profile_features("Corners"), k=CLUSTERS)


def straight_styles_by_slice(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line styles (k = 3) within every team, session type, event, circuit and year."""
    wh = read_warehouse(spark, root, (*STYLE_TABLES, "results", "teams", "circuits"))
    profiles = styles.style_profiles_by_slice(wh, "Straights")
    return styles.cluster_styles_by_slice(profiles, styles.profile_features("Straights"), k=CLUSTERS)


STRIDE_SAMPLE_TELEMETRY_SQL = f"""
SELECT id, lap_id, sample_index FROM (
  SELECT id, lap_id, CAST(row_number() OVER (PARTITION BY lap_id ORDER BY date ASC NULLS LAST, id) - 1 AS INTEGER)
         AS sample_index
  FROM telemetry WHERE lap_id IS NOT NULL
) WHERE sample_index % {STRIDE} = 0
"""


def stride_sample_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Every fourth sample of each lap."""
    return sampling.stride_sample_telemetry(read_warehouse(spark, root, ("telemetry",))["telemetry"], STRIDE)
