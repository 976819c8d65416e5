"""Loading landed feeds: session selection, typed rows per table, rejects and the full load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.operators import ingest
from gridline.operators.load import STORE_SCHEMAS, FeedLoader
from gridline.schema import WAREHOUSE_TABLES
from gridline.session import new_work_dir
from gridline.sources import markers
from gridline.sources.sinks import init_season_stores
from gridline.sources.warehouse import read_feed, read_feeds, read_warehouse


def _iso_sql(c: str) -> str:
    frac = f"rtrim(regexp_extract({c}, '\\.(\\d+)$', 1), '0')"
    return (
        f"CASE WHEN regexp_full_match({c}, '(\\d+) days (\\d{{1,2}}):(\\d{{2}}):(\\d{{2}})(\\.\\d{{1,9}})?') THEN "
        f"'P' || CAST(regexp_extract({c}, '^(\\d+) days', 1) AS BIGINT) || 'DT' || "
        f"CAST(regexp_extract({c}, ' (\\d{{1,2}}):', 1) AS BIGINT) || 'H' || "
        f"CAST(regexp_extract({c}, ':(\\d{{2}}):', 1) AS BIGINT) || 'M' || "
        f"CAST(regexp_extract({c}, ':(\\d{{2}})(\\.\\d+)?$', 1) AS BIGINT) || "
        f"CASE WHEN {frac} <> '' THEN '.' || {frac} ELSE '' END || 'S' END"
    )


def _int_sql(c: str) -> str:
    return f"CAST(CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE {c} END AS INTEGER)"


def _dbl_sql(c: str) -> str:
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE {c} END"


_SELECTION_SQL = """
WITH rf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS _c FROM result_feed) WHERE _c = 1),
fr AS (SELECT *, row_number() OVER (PARTITION BY season, round, session_num ORDER BY seq) AS _rn FROM rf),
fs AS (
  SELECT season, round, session_num, EventName AS event_name, SessionName AS session_name, SessionDate AS date,
         coalesce(Location, 'Unknown') AS location,
         CASE WHEN Rotation IS NULL OR lower(CAST(Rotation AS VARCHAR)) = 'nan' THEN 0.0 ELSE Rotation END AS rotation, seq AS first_seq
  FROM fr WHERE _rn = 1
),
sel AS (
  SELECT * FROM fs WHERE session_num = 5 AND round > 0 AND NOT EXISTS (
    SELECT 1 FROM sessions s WHERE s.season = fs.season AND s.event_name = fs.event_name
      AND s.session_name = fs.session_name AND s.date = fs.date)
),
rsel AS (SELECT rf.* FROM rf JOIN sel USING (season, round, session_num)),
dr_first AS (
  SELECT *, row_number() OVER (PARTITION BY season, TRY_CAST(DriverNumber AS INTEGER) ORDER BY seq) AS _rn
  FROM rsel WHERE TRY_CAST(DriverNumber AS INTEGER) IS NOT NULL
),
new_drivers AS (
  SELECT season, TRY_CAST(DriverNumber AS INTEGER) AS driver_number, FullName AS name, BroadcastName AS broadcast_name,
         Abbreviation AS abbrevation, CountryCode AS country, FirstName AS first_name, LastName AS last_name
  FROM dr_first d WHERE _rn = 1 AND NOT EXISTS (
    SELECT 1 FROM drivers x WHERE x.season = d.season AND x.driver_number = TRY_CAST(d.DriverNumber AS INTEGER))
),
known AS (
  SELECT season, driver_number, abbrevation FROM drivers
  UNION ALL SELECT season, driver_number, abbrevation FROM new_drivers
),
lsel AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS _c FROM lap_feed) l
  WHERE _c = 1 AND EXISTS (SELECT 1 FROM sel WHERE sel.season = l.season AND sel.round = l.round
                           AND sel.session_num = l.session_num)
),
kept_laps AS (
  SELECT * FROM lsel l WHERE EXISTS (
    SELECT 1 FROM known k WHERE k.season = l.season AND k.driver_number = TRY_CAST(l.DriverNumber AS INTEGER))
),
tsel AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS _c FROM telemetry_feed) t
  WHERE _c = 1 AND EXISTS (SELECT 1 FROM sel WHERE sel.season = t.season AND sel.round = t.round
                           AND sel.session_num = t.session_num)
),
abbr AS (
  SELECT season, abbrevation, min(driver_number) AS car FROM known
  WHERE abbrevation IS NOT NULL AND abbrevation <> '' GROUP BY season, abbrevation
),
first_lap AS (
  SELECT season, round, session_num, TRY_CAST(DriverNumber AS INTEGER) AS car, """ + _int_sql("LapNumber") + """ AS lap_number,
         min(seq) AS lap_seq
  FROM kept_laps GROUP BY ALL
),
kept_tel AS (
  SELECT t.*, f.lap_seq FROM tsel t JOIN abbr a ON a.season = t.season AND a.abbrevation = t.Driver
  LEFT JOIN first_lap f ON f.season = t.season AND f.round = t.round AND f.session_num = t.session_num
    AND f.car = a.car AND f.lap_number = t.LapNumber
),
wsel AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS _c FROM weather_feed) w
  WHERE _c = 1 AND EXISTS (SELECT 1 FROM sel WHERE sel.season = w.season AND sel.round = w.round
                           AND sel.session_num = w.session_num)
)
"""

SELECT_RACE_SESSIONS_SQL = _SELECTION_SQL + """
SELECT season, round, session_num, event_name, session_name, date FROM sel
"""

INGEST_CIRCUITS_SQL = _SELECTION_SQL + """
, per_loc AS (
  SELECT season, location AS name, arg_min(rotation, first_seq) AS rotation FROM sel GROUP BY season, location
)
SELECT season, name, rotation FROM per_loc p
WHERE NOT EXISTS (SELECT 1 FROM circuits c WHERE c.season = p.season AND c.name = p.name)
"""

INGEST_DRIVERS_SQL = _SELECTION_SQL + """
SELECT season, driver_number, name, broadcast_name, abbrevation, country, first_name, last_name FROM new_drivers
"""

INGEST_TEAMS_SQL = _SELECTION_SQL + """
, tf AS (SELECT *, row_number() OVER (PARTITION BY season, TeamName ORDER BY seq) AS _rn FROM rsel WHERE TeamName IS NOT NULL)
SELECT season, TeamName AS name, coalesce(TeamColor, '#FFFFFF') AS color FROM tf
WHERE _rn = 1 AND NOT EXISTS (SELECT 1 FROM teams t WHERE t.season = tf.season AND t.name = tf.TeamName)
"""

INGEST_SESSIONS_SQL = _SELECTION_SQL + """
SELECT season, round, session_num, event_name, session_name, date, location AS circuit_name FROM sel
"""

INGEST_RESULTS_SQL = _SELECTION_SQL + f"""
SELECT season, round, session_num, seq, TRY_CAST(DriverNumber AS INTEGER) AS driver_number, TeamName AS team_name,
       {_int_sql('Position')} AS position, ClassifiedPosition AS classified_position,
       {_int_sql('GridPosition')} AS grid_position, Time AS time, Status AS status,
       CASE WHEN Points IS NULL OR lower(CAST(Points AS VARCHAR)) = 'nan' THEN 0.0 ELSE Points END AS points, {_int_sql('Laps')} AS laps
FROM rsel WHERE TeamName IS NOT NULL
"""

INGEST_WEATHER_SQL = _SELECTION_SQL + f"""
SELECT season, round, session_num, seq, {_iso_sql('Time')} AS timestamp, {_dbl_sql('AirTemp')} AS air_temp,
       {_dbl_sql('Humidity')} AS humidity, {_dbl_sql('Pressure')} AS pressure, coalesce(Rainfall, false) AS rainfall,
       {_dbl_sql('TrackTemp')} AS track_temp, WindDirection AS wind_direction, {_dbl_sql('WindSpeed')} AS wind_speed
FROM wsel
"""

INGEST_LAPS_SQL = _SELECTION_SQL + f"""
SELECT season, round, session_num, seq, TRY_CAST(DriverNumber AS INTEGER) AS driver_number,
       {_int_sql('LapNumber')} AS lap_number, LapTime AS lap_time, Compound AS compound,
       {_int_sql('TyreLife')} AS tyre_life, coalesce(IsPersonalBest, false) AS personal_best,
       coalesce(FreshTyre, false) AS fresh_tyre, {_int_sql('Position')} AS position,
       {_iso_sql('PitInTime')} AS pit_in_time, {_iso_sql('PitOutTime')} AS pit_out_time, LapStartDate AS lap_start_date
FROM kept_laps
"""

INGEST_TELEMETRY_SQL = _SELECTION_SQL + f"""
SELECT season, round, session_num, seq, Driver AS driver, LapNumber AS lap_number, lap_seq,
       {_dbl_sql('Speed')} AS speed, Throttle AS throttle, Brake AS brake, DRS AS drs,
       TRY_CAST(CASE WHEN DriverAhead = '' THEN NULL ELSE DriverAhead END AS INTEGER) AS driver_ahead, Date AS date
FROM kept_tel
"""

REJECTED_FEED_ROWS_SQL = _SELECTION_SQL + """
SELECT 'result_feed' AS feed, seq, 'unknown_team' AS reason FROM rsel WHERE TeamName IS NULL
UNION ALL SELECT 'lap_feed', seq, 'unknown_driver' FROM lsel l WHERE NOT EXISTS (
  SELECT 1 FROM known k WHERE k.season = l.season AND k.driver_number = TRY_CAST(l.DriverNumber AS INTEGER))
UNION ALL SELECT 'telemetry_feed', seq, 'unknown_abbreviation' FROM tsel t WHERE NOT EXISTS (
  SELECT 1 FROM abbr a WHERE a.season = t.season AND a.abbrevation = t.Driver)
"""

LOAD_LANDED_SESSIONS_SQL = _SELECTION_SQL + """
SELECT s.season, s.round, s.session_num,
  CAST((SELECT count(DISTINCT seq) FROM rsel r WHERE r.season = s.season AND r.round = s.round
        AND r.session_num = s.session_num AND r.TeamName IS NOT NULL) AS BIGINT) AS results_loaded,
  CAST((SELECT count(DISTINCT seq) FROM rsel r WHERE r.season = s.season AND r.round = s.round
        AND r.session_num = s.session_num AND r.TeamName IS NULL) AS BIGINT) AS results_rejected,
  CAST((SELECT count(DISTINCT seq) FROM wsel w WHERE w.season = s.season AND w.round = s.round
        AND w.session_num = s.session_num) AS BIGINT) AS weather_rows,
  CAST((SELECT count(DISTINCT seq) FROM kept_laps l WHERE l.season = s.season AND l.round = s.round
        AND l.session_num = s.session_num) AS BIGINT) AS laps_loaded,
  CAST((SELECT count(DISTINCT seq) FROM lsel l WHERE l.season = s.season AND l.round = s.round
        AND l.session_num = s.session_num) AS BIGINT)
  - CAST((SELECT count(DISTINCT seq) FROM kept_laps l WHERE l.season = s.season AND l.round = s.round
        AND l.session_num = s.session_num) AS BIGINT) AS laps_rejected,
  CAST((SELECT count(DISTINCT seq) FROM kept_tel t WHERE t.season = s.season AND t.round = s.round
        AND t.session_num = s.session_num) AS BIGINT) AS telemetry_loaded,
  CAST((SELECT count(DISTINCT seq) FROM kept_tel t WHERE t.season = s.season AND t.round = s.round
        AND t.session_num = s.session_num AND t.lap_seq IS NULL) AS BIGINT) AS telemetry_unmatched
FROM sel s
"""

FEED_WAREHOUSE_TABLES = ("circuits", "drivers", "teams", "sessions")


def _staged(spark: SparkSession, root: str) -> ingest.Staged:
    return ingest.stage(read_feeds(spark, root), read_warehouse(spark, root, FEED_WAREHOUSE_TABLES))


#: Tables to append for each ingest: its parents, then itself.
_CHAINS = {
    "circuits": ("circuits",),
    "drivers": ("drivers",),
    "teams": ("teams",),
    "sessions": ("circuits", "sessions"),
    "results": ("circuits", "drivers", "teams", "sessions", "results"),
    "weather": ("circuits", "sessions", "weather"),
    "laps": ("circuits", "drivers", "sessions", "laps"),
    "telemetry": ("circuits", "drivers", "sessions", "laps", "telemetry"),
}
_REJECTING = {"results": "result_rejects", "laps": "lap_rejects", "telemetry": "telemetry_rejects"}


def _appended(spark: SparkSession, root: str, table: str, out_root: str | None) -> ingest.Staged:
    """Appends ``table`` and its parents under ``out_root`` (else a fresh folder), with rejected rows of its feed.

    Returns the rows of this load; a repeated one has none.
    """
    target = out_root or new_work_dir(spark, f"ingest-{table}")
    loader = FeedLoader(spark, read_feeds(spark, root), read_warehouse(spark, root, WAREHOUSE_TABLES), target)
    rejects = _REJECTING.get(table)
    loader.write(_CHAINS[table] + ((rejects,) if rejects else ()))
    return loader.staged


def select_race_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Landed race sessions to load: no testing events, nothing already loaded."""
    sel = ingest.select_sessions(read_feeds(spark, root)["result_feed"],
                                 read_warehouse(spark, root, ("sessions",))["sessions"])
    return sel.select("season", "round", "session_num", "event_name", "session_name", "date")


def ingest_circuits(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Circuits the selected sessions need and their season stores lack (fallback 'Unknown')."""
    return _appended(spark, root, "circuits", out_root).circuits.select("season", "name", "rotation")


def ingest_drivers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Drivers the selected sessions bring that their season stores lack, first row winning."""
    return _appended(spark, root, "drivers", out_root).drivers.drop("first_seq")


def ingest_teams(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Teams the selected sessions bring that their season stores lack, first row winning."""
    return _appended(spark, root, "teams", out_root).teams.select("season", "name", "color")


def ingest_sessions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """One new warehouse session per selected feed session, with its circuit's name."""
    sel = _appended(spark, root, "sessions", out_root).selected
    return sel.select("season", "round", "session_num", "event_name", "session_name", "date",
                      F.col("location").alias("circuit_name"))


def ingest_results(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Typed results of selected sessions; rows without a team are dropped."""
    return _appended(spark, root, "results", out_root).results.drop("q1", "q2", "q3")


def ingest_weather(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Typed weather samples of selected sessions."""
    return _appended(spark, root, "weather", out_root).weather


def ingest_laps(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Typed laps of selected sessions; laps of cars unknown to the season are dropped."""
    return _appended(spark, root, "laps", out_root).laps.select(*ingest.LAP_COLUMNS)


def ingest_telemetry(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Samples of known drivers attached to their laps; unmatched samples keep a NULL lap."""
    return _appended(spark, root, "telemetry", out_root).telemetry.select(*ingest.TELEMETRY_COLUMNS)


def rejected_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows of selected sessions that the load drops, with the reason."""
    return _staged(spark, root).rejected.select("feed", "seq", "reason")


def load_landed_sessions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load the selected feed sessions, appending every table under ``out_root``; one report row per session."""
    target = out_root or new_work_dir(spark, "load")
    loader = FeedLoader(spark, read_feeds(spark, root), read_warehouse(spark, root, WAREHOUSE_TABLES), target)
    return loader.run()


def season_stores(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All eleven tables of the season stores in the folder ``root``, told apart by ``season``."""
    return {t: spark.read.schema(schema).parquet(f"{root}/{t}") for t, schema in STORE_SCHEMAS.items()}


def build_season_stores(
    spark: SparkSession, root: str, out_root: str | None = None, seasons: range = range(2018, 2026), reset: bool = False
) -> DataFrame:
    """Build season stores from nothing: create their eleven tables, then load the landed races with their track markers.

    Existing stores are kept and take in only sessions that they lack. With ``reset`` new ones
    begin in the next ``stores-<n>`` folder, and the earlier ones stay until their owner removes them.
    Returns the rows of every season and table, 0 for empty ones.
    """
    target, n = (out_root or new_work_dir(spark, "season-stores")).rstrip("/"), 1
    while markers.exists(spark, f"{target}/stores-{n + 1}"):
        n += 1
    if reset and markers.exists(spark, f"{target}/stores-{n}"):
        n += 1
    target = f"{target}/stores-{n}"
    init_season_stores(spark, target, seasons, STORE_SCHEMAS)
    feeds = read_feeds(spark, root) | {"marker_feed": read_feed(spark, root, "marker_feed")}
    feeds = {f: df.where(F.col("season").isin(*seasons)) for f, df in feeds.items()}
    FeedLoader(spark, feeds, {t: spark.createDataFrame([], schema) for t, schema in STORE_SCHEMAS.items()}, target).write()
    counts = [df.groupBy("season").agg(F.count("*").alias("rows")).select("season", F.lit(t).alias("table_name"), "rows")
              for t, df in season_stores(spark, target).items()]
    every = spark.createDataFrame([(season, t) for season in seasons for t in STORE_SCHEMAS], "season int, table_name string")
    return every.join(reduce(DataFrame.unionByName, counts), ["season", "table_name"], "left").fillna(0)
