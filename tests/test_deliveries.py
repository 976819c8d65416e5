"""Deliveries as they arrive in practice: feeds of many files, several loads into one folder, empty tables."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridline import functions as G
from gridline.operators import ingest, rules
from gridline.operators.load import FeedLoader
from gridline.operators.merge import merge_warehouses
from gridline.plans import loading, merging, streams
from gridline.plans.loading import build_season_stores, season_stores
from gridline.schema import MARKER_TABLES, WAREHOUSE_SCHEMAS
from gridline.sources.sinks import init_warehouse
from gridline.sources.warehouse import read_feeds, read_warehouse


def _split(spark, source: str, target: str, feed: str, parts: int = 4) -> None:
    """The tables of ``source`` under ``target``, with ``feed`` as a folder of part files."""
    for table in [*WAREHOUSE_SCHEMAS, "result_feed", "weather_feed", "lap_feed", "telemetry_feed"]:
        df = spark.read.parquet(f"{source}/{table}.parquet")
        df.repartition(parts if table == feed else 1).write.parquet(f"{target}/{table}.parquet")


@pytest.mark.parametrize("feed", ["lap_feed"])
def test_a_feed_of_many_files_streams_whole(spark, sf0001, scratch, feed):
    _split(spark, sf0001, scratch, feed)
    streamed = streams.stream_lap_load(spark, scratch, f"{scratch}/out")
    batch = loading.ingest_laps(spark, sf0001).select(streamed.columns)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).isEmpty()


def test_late_rows_with_low_seq_get_ids_of_their_own(spark, sf0001, scratch):
    _split(spark, sf0001, scratch, "telemetry_feed", 1)
    laps = spark.read.parquet(f"{sf0001}/lap_feed.parquet")
    middle = laps.approxQuantile("seq", [0.5], 0.0)[0]
    path = f"{scratch}/lap_feed.parquet"
    laps.where(F.col("seq") > middle).write.mode("overwrite").parquet(path)
    streams.stream_lap_load(spark, scratch, f"{scratch}/out")
    laps.where(F.col("seq") <= middle).write.mode("append").parquet(path)
    done = streams.stream_lap_load(spark, scratch, f"{scratch}/out")
    ids = spark.read.parquet(f"{scratch}/out/laps").select("id")
    assert done.count() == ids.count() == ids.distinct().count() == loading.ingest_laps(spark, sf0001).count()


def test_a_second_delivery_loads_its_new_sessions_only(spark, sf0001, scratch):
    feeds, wh = read_feeds(spark, sf0001), read_warehouse(spark, sf0001)
    key = list(ingest.SESSION_KEY)
    chosen = ingest.select_sessions(feeds["result_feed"], wh["sessions"]).select(key).orderBy(key).collect()
    assert len(chosen) > 1
    first = spark.createDataFrame(chosen[:1], feeds["result_feed"].select(key).schema)
    early = {name: df.join(first, key, "left_semi") for name, df in feeds.items()}
    one = FeedLoader(spark, early, wh, scratch).run().select(key).collect()
    two = FeedLoader(spark, feeds, wh, scratch).run().select(key).collect()
    assert one == chosen[:1]
    assert sorted(two) == chosen[1:]
    sessions = spark.read.parquet(f"{scratch}/sessions")
    assert sessions.count() == sessions.select("id").distinct().count() == len(chosen)


def test_ingests_and_a_full_load_share_a_folder(spark, sf0001, scratch):
    results, laps = loading.ingest_results(spark, sf0001, scratch).count(), loading.ingest_laps(spark, sf0001, scratch).count()
    loading.load_landed_sessions(spark, sf0001, scratch)
    for table, rows in (("results", results), ("laps", laps)):
        written = spark.read.parquet(f"{scratch}/{table}")
        assert written.count() == written.select("id").distinct().count() == rows > 0
    rejected, expected = spark.read.parquet(f"{scratch}/rejected").select("feed", "seq", "reason"), loading.rejected_feed_rows(spark, sf0001)
    assert expected.select("feed").distinct().count() > 1
    assert rejected.exceptAll(expected).isEmpty() and expected.exceptAll(rejected).isEmpty()


def test_an_ingest_appends_a_second_delivery(spark, sf0001, scratch):
    _split(spark, sf0001, f"{scratch}/one", "lap_feed", 1)
    key = list(ingest.SESSION_KEY)
    first = loading.select_race_sessions(spark, sf0001).select(key).orderBy(key).limit(1)
    feed = read_feeds(spark, sf0001)["result_feed"]
    feed.join(first, key, "left_semi").write.mode("overwrite").parquet(f"{scratch}/one/result_feed.parquet")
    early = loading.ingest_results(spark, f"{scratch}/one", f"{scratch}/out").count()
    late = loading.ingest_results(spark, sf0001, f"{scratch}/out").count()
    written = spark.read.parquet(f"{scratch}/out/results")
    assert early > 0 and late > 0
    assert written.count() == written.select("id").distinct().count() == early + late == loading.ingest_results(spark, sf0001).count()


def test_a_clean_feed_without_weather_loads(spark, sf0001, scratch):
    feeds, wh = dict(read_feeds(spark, sf0001)), read_warehouse(spark, sf0001)
    for name in ("weather_feed", "telemetry_feed", "lap_feed"):
        feeds[name] = feeds[name].where("false")
    report = FeedLoader(spark, feeds, wh, scratch).run().collect()
    assert report and all(r.weather_rows == r.laps_loaded == r.telemetry_loaded == 0 for r in report)


def test_empty_tables_are_read_and_merged(spark, scratch):
    init_warehouse(spark, scratch)
    wh = read_warehouse(spark, scratch)
    assert all(df.count() == 0 for df in wh.values())
    report = merge_warehouses(wh, merging.WAREHOUSE_SPECS, f"{scratch}/merged").collect()
    assert report and all(r["rows"] == 0 for r in report)


def test_rainfall_without_readings_is_unknown(spark):
    def rows(table: str, *values: dict):
        schema = WAREHOUSE_SCHEMAS[table]
        return spark.createDataFrame([tuple(v.get(c) for c in schema.fieldNames()) for v in values], schema)

    # Made up for the test: session 1 has weather without rain readings, session 2 has none, session 3 was dry.
    laps = [{"id": k, "season": 2020, "session_id": k, "driver_id": 1, "compound": "SOFT"} for k in (1, 2, 3)]
    weather = [{"id": 1, "session_id": 1, "track_temp": 20.0}, {"id": 2, "session_id": 3}, {"id": 3, "session_id": 3, "rainfall": False}]
    wh = {"laps": rows("laps", *laps), "sessions": rows("sessions", {"id": 1}, {"id": 2}, {"id": 3}), "results": rows("results"),
          "weather": rows("weather", *weather), "teams": rows("teams")}
    context = rules.lap_context(wh)
    assert {r.lap_id: r.rainfall for r in context.collect()} == {1: None, 2: None, 3: 0}
    assert {r.lap_id for r in rules.baskets(context).collect() if "Rainfall: No" in r["items"]} == {3}


def test_only_clock_text_is_a_duration(spark):
    texts = ["0 days 00:01:32.123000", "0 days 1:02:03", "0 days 00:01:32\n", "0 days 00:00:01.1234567", "1 days 00:00:00"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    assert [r[0] for r in df.orderBy("k").select(G.clock_seconds("t")).collect()] == [92.123, None, None, None, 86400.0]


def test_a_refresh_audits_stored_and_new_sessions(spark, sf0001, scratch):
    rows = merging.refresh_combined_warehouse(spark, sf0001, scratch).collect()
    stored, new = read_warehouse(spark, sf0001), loading.select_race_sessions(spark, sf0001).count()
    assert sum(r["loaded"] for r in rows) == new > 0
    assert sum(not r["loaded"] for r in rows) == stored["sessions"].count()
    for table, count in (("results", "result_count"), ("weather", "weather_count"), ("laps", "lap_count")):
        known = stored[table].join(stored["sessions"].selectExpr("id AS session_id"), "session_id", "left_semi").count()
        assert sum(r[count] for r in rows if not r["loaded"]) == known
        assert sum(r[count] for r in rows if r["loaded"]) > 0
    assert spark.read.parquet(f"{scratch}/merge_report").count() == 8


def test_season_stores_built_from_nothing(spark, sf0001, scratch):
    first = {(r["season"], r["table_name"]): r["rows"] for r in build_season_stores(spark, sf0001, scratch).collect()}
    assert len(first) == 88
    races = {}
    feed = pd.read_parquet(f"{sf0001}/result_feed.parquet").drop_duplicates("seq").sort_values("seq")
    for r in feed[(feed.session_num == 5) & (feed["round"] > 0)].itertuples():
        races.setdefault((r.season, r.Location or "Unknown"), (r.season, r.round, r.session_num))
    found = pd.read_parquet(f"{sf0001}/marker_feed.parquet").drop_duplicates("seq")
    found = found[[key in set(races.values()) for key in zip(found.season, found["round"], found.session_num)]]
    expected = found.groupby(["season", "Kind"]).size().to_dict()
    assert expected and {k: n for k, n in first.items() if k[1] in MARKER_TABLES and n} == expected
    stores = season_stores(spark, f"{scratch}/stores-1")
    for kind in MARKER_TABLES:
        assert stores[kind].where("number IS NULL OR x IS NULL").isEmpty()
        assert stores[kind].join(stores["circuits"].withColumnRenamed("id", "circuit_id"), ["season", "circuit_id"], "left_anti").isEmpty()
    again = build_season_stores(spark, sf0001, scratch)
    assert first == {(r["season"], r["table_name"]): r["rows"] for r in again.collect()}
