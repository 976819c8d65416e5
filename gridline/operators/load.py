"""A resumable load of landed feed sessions into a warehouse.

The load appends to ``out_root``: one Parquet directory per table holding a
``load=<run key>`` folder per load, partitioned by season inside. It never
rewrites existing store files.

Progress is durable and every step is idempotent:

1. The plan (which feed sessions are loaded or skipped, and the id bases) is
   written once and reused by every restart, so a session written by a
   stopped attempt is still loaded, not skipped as already present.
2. Each table step writes a 'started' marker for the attempt, overwrites
   its own ``load=<run key>`` output folder (never appends), then writes a
   'done' marker. Markers are created once and never rewritten. A restart skips done
   steps and redoes the rest; ids derive from ``seq`` and the pinned bases,
   so a redone step writes exactly the rows it would have written the first
   time.

The warehouse after the load is the input snapshot plus the appended folders.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridline.operators import ingest
from gridline.schema import MARKER_SCHEMA, MARKER_TABLES, WAREHOUSE_SCHEMAS
from gridline.sources import markers

#: Rejected rows are a step for each feed, so that ingests of single tables can share a folder.
REJECTS = {"result_rejects": "result_feed", "lap_rejects": "lap_feed", "telemetry_rejects": "telemetry_feed"}
STEPS = ("circuits", "drivers", "teams", "sessions", "results", "weather", "laps", "telemetry", *REJECTS)
ID_FEED = {
    "circuits": "result_feed", "drivers": "result_feed", "teams": "result_feed", "sessions": "result_feed",
    "results": "result_feed", "weather": "weather_feed", "laps": "lap_feed", "telemetry": "telemetry_feed",
}
#: Tables that are loaded as well where the feeds hold track markers.
MARKER_FEED = {t: "marker_feed" for t in MARKER_TABLES}
STORE_SCHEMAS = WAREHOUSE_SCHEMAS | {t: MARKER_SCHEMA for t in MARKER_TABLES}

StepHook = Callable[[str, str], None]


def id_bases(wh: Mapping[str, DataFrame], feeds: Mapping[str, DataFrame], id_feed: Mapping[str, str] = ID_FEED) -> dict:
    """Per appended table: one past its largest id, and the smallest seq of the feed its ids derive from.

    All the small aggregates run as one job.
    """
    parts = [wh[t].agg(F.max("id").cast("bigint").alias("v")).select(F.lit(f"id:{t}").alias("k"), "v")
             for t in id_feed]
    parts += [feeds[f].agg(F.min("seq").cast("bigint").alias("v")).select(F.lit(f"seq:{f}").alias("k"), "v")
              for f in sorted(set(id_feed.values()))]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    values = {r["k"]: r["v"] for r in union.collect()}
    return {
        t: {"base": (values[f"id:{t}"] + 1) if values[f"id:{t}"] is not None else 1,
            "min_seq": values[f"seq:{f}"] or 0}
        for t, f in id_feed.items()
    }


def _exists(spark: SparkSession, path: str) -> bool:
    return markers.exists(spark, path)


def _mark(spark: SparkSession, path: str, payload: dict) -> None:
    markers.write(spark, path, json.dumps(payload))


def _read_mark(spark: SparkSession, path: str) -> dict:
    return json.loads(markers.read(spark, path))


class FeedLoader:
    """Loads the selected feed sessions of ``feeds`` against the warehouse snapshot ``wh``.

    Loads into one ``out_root`` are numbered. An unfinished one is taken up
    again; after a finished one the next starts, with the sessions that are new.
    A load of some tables only stays open for the others until the feeds bring a
    session that its plan lacks. With a ``marker_feed``, created circuits get their
    track markers, and ``wh`` holds the marker tables too.
    """

    def __init__(
        self,
        spark: SparkSession,
        feeds: Mapping[str, DataFrame],
        wh: Mapping[str, DataFrame],
        out_root: str,
        run_key: str | None = None,
    ) -> None:
        self.spark = spark
        self.feeds = feeds
        self.out_root = out_root.rstrip("/")
        self.id_feed = ID_FEED | (MARKER_FEED if "marker_feed" in feeds else {})
        self.steps = STEPS + tuple(t for t in self.id_feed if t not in STEPS)
        finished = []
        if run_key is None:
            while self._finished(str(len(finished))) or self._superseded(str(len(finished))):
                finished.append(str(len(finished)))
        self.run_key = run_key or str(len(finished))
        self.state = f"{self.out_root}/_load_state/{self.run_key}"
        # What earlier loads appended here counts as loaded, and its ids are taken.
        self.wh = {t: df for t, df in wh.items()}
        self.earlier: DataFrame | None = None
        for key in finished:
            for t in [t for t in self.id_feed if self._done(key, t)]:
                rows = spark.read.schema(STORE_SCHEMAS[t]).parquet(f"{self.out_root}/{t}/load={key}")
                if t == "sessions":
                    self.earlier = rows if self.earlier is None else self.earlier.unionByName(rows)
                self.wh[t] = self.wh[t].unionByName(rows.select(self.wh[t].columns))
        self._held: list[DataFrame] = []
        self._schemas: dict[str, StructType] = {}

    def _done(self, key: str, step: str) -> bool:
        return _exists(self.spark, f"{self.out_root}/_load_state/{key}/steps/{step}.done")

    def _finished(self, key: str) -> bool:
        return all(self._done(key, s) for s in self.steps)

    def _superseded(self, key: str) -> bool:
        """True if all that load ``key`` was asked for is done, and the feeds hold a session it does not know."""
        state = f"{self.out_root}/_load_state/{key}"
        asked = [s for s in self.steps if _exists(self.spark, f"{state}/steps/{s}.asked")]
        if not asked or not all(self._done(key, s) for s in asked):
            return False
        planned = self.spark.read.parquet(f"{state}/actions").select(*ingest.SESSION_KEY)
        arrived = self.feeds["result_feed"].select(*ingest.SESSION_KEY).distinct()
        return not arrived.join(planned, list(ingest.SESSION_KEY), "left_anti").isEmpty()

    # Plan -----------------------------------------------------------------

    def _plan(self) -> tuple[DataFrame, dict]:
        spark = self.spark
        done = f"{self.state}/plan.done"
        actions_path = f"{self.state}/actions"
        if not _exists(spark, done):
            actions = ingest.session_actions(self.feeds["result_feed"], self.wh["sessions"], self.earlier)
            actions.write.mode("overwrite").parquet(actions_path)
            _mark(spark, done, id_bases(self.wh, self.feeds, self.id_feed))
        bases = _read_mark(spark, done)
        # A load planned before its track markers came; their tables are as they were then.
        late = {t: f for t, f in self.id_feed.items() if t not in bases}
        return spark.read.parquet(actions_path), bases | (id_bases(self.wh, self.feeds, late) if late else {})

    def actions(self) -> DataFrame:
        """Per feed session: 'not_selected', 'skipped_existing' or 'loaded'."""
        actions, _ = self._plan()
        return actions.select(
            *ingest.SESSION_KEY,
            F.when(F.col("action") == "selected", F.lit("loaded")).otherwise(F.col("action")).alias("action"),
        )

    # Rows with ids ------------------------------------------------------------

    def _id(self, bases: dict, table: str, seq_col: str) -> F.Column:
        b = bases[table]
        return (F.lit(b["base"]).cast("bigint") + F.col(seq_col) - F.lit(b["min_seq"])).cast("bigint")

    def tables(self) -> dict[str, DataFrame]:
        """Every appended table in warehouse schema, with ids and resolved keys."""
        actions, bases = self._plan()
        selected = actions.where(F.col("action") == "selected").drop("action")
        st = self.staged = ingest.stage(self.feeds, self.wh, selected)
        wh = self.wh
        # Reused by several steps: entity rows, and kept laps (laps step and the samples' lap lookup).
        for frame in (st.selected, st.drivers, st.teams, st.circuits):
            self._held.append(frame.persist())

        circuits = st.circuits.select(self._id(bases, "circuits", "first_seq").alias("id"), "season", "name", "rotation")
        drivers = st.drivers.select(self._id(bases, "drivers", "first_seq").alias("id"), *[
            c for c in WAREHOUSE_SCHEMAS["drivers"].fieldNames() if c != "id"])
        teams = st.teams.select(self._id(bases, "teams", "first_seq").alias("id"), "season", "name", "color")

        circuit_ids = wh["circuits"].groupBy("season", "name").agg(F.min("id").alias("circuit_id")).unionByName(
            circuits.select("season", "name", F.col("id").alias("circuit_id")))
        sessions = st.selected.join(
            circuit_ids.withColumnRenamed("name", "location"), ["season", "location"], "left"
        ).select(
            self._id(bases, "sessions", "first_seq").alias("id"), "season", "event_name", "session_name", "date",
            "circuit_id", *ingest.SESSION_KEY[1:],
        )
        session_ids = sessions.select(*ingest.SESSION_KEY, F.col("id").alias("session_id"))
        driver_ids = wh["drivers"].groupBy("season", "driver_number").agg(F.min("id").alias("driver_id")).unionByName(
            drivers.select("season", "driver_number", F.col("id").alias("driver_id")))
        team_ids = wh["teams"].groupBy("season", "name").agg(F.min("id").alias("team_id")).unionByName(
            teams.select("season", "name", F.col("id").alias("team_id")))

        results = (
            st.results.join(session_ids, list(ingest.SESSION_KEY), "inner")
            .join(driver_ids, ["season", "driver_number"], "left")
            .join(team_ids.withColumnRenamed("name", "team_name"), ["season", "team_name"], "left")
            .withColumn("id", self._id(bases, "results", "seq"))
        )
        weather = st.weather.join(session_ids, list(ingest.SESSION_KEY), "inner").withColumn(
            "id", self._id(bases, "weather", "seq"))
        laps = (
            st.laps.join(session_ids, list(ingest.SESSION_KEY), "inner")
            .join(driver_ids, ["season", "driver_number"], "left")
            .withColumn("id", self._id(bases, "laps", "seq"))
        )
        lap_base = bases["laps"]
        telemetry = st.telemetry.withColumn("id", self._id(bases, "telemetry", "seq")).withColumn(
            "lap_id",
            (F.lit(lap_base["base"]).cast("bigint") + F.col("lap_seq") - F.lit(lap_base["min_seq"])).cast("bigint"),
        )

        def shape(df: DataFrame, table: str, lineage: tuple[str, ...] = ()) -> DataFrame:
            """Warehouse columns of ``table`` in order, then the feed lineage columns."""
            schema = STORE_SCHEMAS[table]
            present = set(df.columns)
            return df.select(*[
                (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ], *lineage)

        feed_row = ("round", "session_num", "seq")
        out = {
            "circuits": shape(circuits, "circuits"),
            "drivers": shape(drivers, "drivers"),
            "teams": shape(teams, "teams"),
            "sessions": shape(sessions, "sessions", ("round", "session_num")),
            "results": shape(results, "results", feed_row),
            "weather": shape(weather, "weather", feed_row),
            "laps": shape(laps, "laps", feed_row),
            "telemetry": shape(telemetry, "telemetry", feed_row),
            **{step: st.rejected.where(F.col("feed") == feed) for step, feed in REJECTS.items()},
        }
        if "marker_feed" in self.feeds:
            places = circuits.select("season", F.col("name").alias("location"), F.col("id").alias("circuit_id"))
            found = ingest.new_markers(self.feeds["marker_feed"], st.selected, st.circuits).join(places, ["season", "location"])
            for kind in MARKER_TABLES:
                rows = found.where(F.col("kind") == kind).withColumn("id", self._id(bases, kind, "seq"))
                out[kind] = shape(rows, kind, feed_row)
        self._schemas = {name: df.schema for name, df in out.items()}
        return out

    # Running ------------------------------------------------------------------

    def output_path(self, step: str) -> str:
        if step in REJECTS:
            return f"{self.out_root}/rejected/load={self.run_key}/feed={REJECTS[step]}"
        return f"{self.out_root}/{step}/load={self.run_key}"

    def run(self, on_event: StepHook | None = None) -> DataFrame:
        """Run (or resume) the load; returns the per-session report.

        ``on_event(event, step)`` is called with 'started', 'written' and
        'done' around each table step, for progress reporting.
        """
        self.write(on_event=on_event)
        return self.report()

    def write(self, steps: Sequence[str] | None = None, on_event: StepHook | None = None) -> None:
        """Append the tables of ``steps``, by default all, parents first."""
        spark = self.spark
        steps = self.steps if steps is None else steps
        tables = self.tables()

        def notify(event: str, step: str) -> None:
            if on_event is not None:
                on_event(event, step)

        for step in steps:
            _mark(spark, f"{self.state}/steps/{step}.asked", {"step": step})
        for step in steps:
            done = f"{self.state}/steps/{step}.done"
            if _exists(spark, done):
                continue
            _mark(spark, f"{self.state}/steps/{step}.started.{uuid.uuid4().hex}", {"step": step})
            notify("started", step)
            df = tables[step].drop("feed")
            writer = df.write.mode("overwrite")
            # Few rows are rejected, often none; one file then still holds the columns.
            if step not in REJECTS:
                writer = writer.partitionBy("season")
            writer.parquet(self.output_path(step))
            notify("written", step)
            _mark(spark, done, {"step": step})
            notify("done", step)
        while self._held:
            self._held.pop().unpersist()

    def completed(self) -> bool:
        """True when every step of this load is marked done."""
        return self._finished(self.run_key)

    def report(self) -> DataFrame:
        """Per loaded session: rows kept and dropped per feed, counted by distinct seq from the written output."""
        spark = self.spark
        key = list(ingest.SESSION_KEY)
        actions, _ = self._plan()
        loaded = actions.where(F.col("action") == "selected").select(*key)

        if not self._schemas:
            self.tables()

        def count(table: str, name: str, cond: F.Column | None = None) -> DataFrame:
            df = spark.read.schema(self._schemas[table]).parquet(self.output_path(table))
            if cond is not None:
                df = df.where(cond)
            return df.groupBy(*key).agg(F.count_distinct("seq").alias(name))

        parts = [
            count("results", "results_loaded"),
            count("result_rejects", "results_rejected"),
            count("weather", "weather_rows"),
            count("laps", "laps_loaded"),
            count("lap_rejects", "laps_rejected"),
            count("telemetry", "telemetry_loaded"),
            count("telemetry", "telemetry_unmatched", F.col("lap_id").isNull()),
        ]
        out = loaded
        for p in parts:
            out = out.join(p, key, "left")
        names = ["results_loaded", "results_rejected", "weather_rows", "laps_loaded", "laps_rejected",
                 "telemetry_loaded", "telemetry_unmatched"]
        return out.select(*key, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def appended(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """All rows loads appended to ``table`` under ``out_root`` (partition columns ``load`` and ``season``).

    Appended fact rows also carry their feed lineage: ``round``, ``session_num`` and ``seq``.
    """
    return spark.read.parquet(f"{out_root.rstrip('/')}/{table}")
