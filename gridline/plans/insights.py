"""Lap, stint and feed summaries for race engineers and for watching the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridline.operators import summaries
from gridline.plans.views import _clock_seconds_sql
from gridline.sources.warehouse import read_feeds, read_warehouse

TELEMETRY_LAP_SUMMARY_SQL = f"""
SELECT lap_id, count(*) AS samples, avg(speed) AS avg_speed, max(speed) AS max_speed,
       avg(CASE WHEN throttle IS NOT NULL THEN CAST(throttle >= {summaries.FULL_THROTTLE} AS INTEGER) END)
         AS full_throttle_share,
       avg(CAST(brake AS INTEGER)) AS brake_share, max(ngear) AS max_gear
FROM telemetry WHERE lap_id IS NOT NULL GROUP BY lap_id
"""


def telemetry_lap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per lap: sample count, mean and top speed, full-throttle and braking shares, top gear."""
    return summaries.telemetry_lap_summary(read_warehouse(spark, root, ("telemetry",))["telemetry"])


STINT_SUMMARY_SQL = f"""
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY session_id, driver_id, stint ORDER BY lap_number, id) AS rn
  FROM laps
  WHERE session_id IS NOT NULL AND driver_id IS NOT NULL AND stint IS NOT NULL AND lap_number IS NOT NULL
)
SELECT session_id, driver_id, stint, count(*) AS laps, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
       max(CASE WHEN rn = 1 THEN compound END) AS compound, min(tyre_life) AS min_tyre_life,
       max(tyre_life) AS max_tyre_life, avg({_clock_seconds_sql('lap_time')}) AS avg_lap_time_sec
FROM l GROUP BY session_id, driver_id, stint
"""


def stint_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session, driver and stint: laps, starting compound, tyre life range, mean lap time."""
    return summaries.stint_summary(read_warehouse(spark, root, ("laps",))["laps"])


FEED_REDELIVERY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, season, round, session_num, count(*) AS rows, count(DISTINCT seq) AS distinct_seq, "
    f"count(*) - count(DISTINCT seq) AS copies FROM {feed} GROUP BY season, round, session_num"
    for feed in ("result_feed", "weather_feed", "lap_feed", "telemetry_feed")
)


def feed_redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and feed session: rows delivered, distinct seq and copies."""
    return summaries.feed_redelivery(read_feeds(spark, root))


LAP_TIME_CONSISTENCY_SQL = f"""
WITH t AS (
  SELECT session_id, driver_id, {_clock_seconds_sql('lap_time')} AS t FROM laps
  WHERE session_id IS NOT NULL AND driver_id IS NOT NULL
)
SELECT session_id, driver_id, count(*) AS timed_laps, min(t) AS best_lap_sec, avg(t) AS mean_lap_sec,
       stddev_samp(t) AS stddev_lap_sec
FROM t WHERE t IS NOT NULL GROUP BY session_id, driver_id
"""


def lap_time_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per session and driver: timed laps, best and mean lap time and their spread."""
    return summaries.lap_time_consistency(read_warehouse(spark, root, ("laps",))["laps"])


TYRE_DEGRADATION_SQL = f"""
WITH used AS (
  SELECT c.name AS circuit, l.session_id, l.driver_id, l.stint, l.compound, l.tyre_life AS x,
         {_clock_seconds_sql('lap_time')} AS y
  FROM laps l JOIN sessions s ON s.id = l.session_id JOIN circuits c ON c.id = s.circuit_id
  WHERE l.driver_id IS NOT NULL AND l.stint IS NOT NULL AND l.tyre_life IS NOT NULL AND l.lap_number > 1
    AND l.compound <> 'UNKNOWN' AND l.pit_in_time IS NULL AND l.pit_out_time IS NULL
), centred AS (
  SELECT circuit, compound, session_id, driver_id, stint,
         x - avg(x) OVER w AS x, y - avg(y) OVER w AS y
  FROM used WHERE y IS NOT NULL WINDOW w AS (PARTITION BY session_id, driver_id, stint, compound)
)
SELECT circuit, compound, count(DISTINCT (session_id, driver_id, stint)) AS stints, count(*) AS laps,
       CASE WHEN sum(x * x) > 1e-9 THEN round(sum(x * y) / sum(x * x), 6) END AS loss_per_lap
FROM centred GROUP BY circuit, compound
"""


def tyre_degradation(spark: SparkSession, root: str) -> DataFrame:
    """How many seconds does a lap slow per lap of tyre age, per circuit and compound?"""
    return summaries.tyre_degradation(read_warehouse(spark, root, ("laps", "sessions", "circuits")))
