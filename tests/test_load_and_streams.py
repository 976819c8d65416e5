"""The resumable load, Parquet and catalog sinks, and the streaming loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridline.operators.load import STEPS, FeedLoader
from gridline.plans import loading, storage, streams
from gridline.schema import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from gridline.sources.sinks import to_text
from gridline.sources.warehouse import conform, read_feeds, read_warehouse
from oracle import assert_matches


class Stop(Exception):
    pass


def test_interrupted_load_equals_uninterrupted(spark, sf0001, scratch):
    feeds, wh = read_feeds(spark, sf0001), read_warehouse(spark, sf0001, WAREHOUSE_TABLES)

    def stop_at(at):
        def hook(event, step):
            if (event, step) == at:
                raise Stop()
        return hook

    for at in (("written", "results"), ("done", "laps")):
        with pytest.raises(Stop):
            FeedLoader(spark, feeds, wh, f"{scratch}/a").run(on_event=stop_at(at))
    resumed = FeedLoader(spark, feeds, wh, f"{scratch}/a")
    resumed.run()
    straight = FeedLoader(spark, feeds, wh, f"{scratch}/b")
    straight.run()
    for step in STEPS:
        x = spark.read.parquet(resumed.output_path(step))
        y = spark.read.parquet(straight.output_path(step))
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, step
    actions = {r["action"] for r in resumed.actions().collect()}
    assert "loaded" in actions


def test_new_ids_are_unique_across_store_and_load(spark, sf001, scratch):
    loader = FeedLoader(spark, read_feeds(spark, sf001), read_warehouse(spark, sf001, WAREHOUSE_TABLES), scratch)
    loader.run()
    for table in ("sessions", "results", "laps", "telemetry"):
        old = spark.read.parquet(f"{sf001}/{table}.parquet").select("id")
        new = spark.read.parquet(loader.output_path(table)).select("id")
        both = old.unionByName(new)
        assert both.count() == both.distinct().count(), table
    tel = spark.read.parquet(loader.output_path("telemetry"))
    laps = spark.read.parquet(loader.output_path("laps")).select(F.col("id").alias("lap_id"))
    assert tel.where(F.col("lap_id").isNotNull()).join(laps, "lap_id", "left_anti").count() == 0


def test_text_export_round_trips(spark, sf001, scratch):
    report = {r["table_name"]: r["rows_written"]
              for r in storage.export_warehouse_parquet(spark, sf001, scratch, as_text=True).collect()}
    for table in WAREHOUSE_TABLES:
        typed = read_warehouse(spark, sf001, (table,))[table]
        assert report[table] == typed.count()
        back = conform(spark.read.parquet(f"{scratch}/{table}"), WAREHOUSE_SCHEMAS[table])
        assert set(back.schema.fieldNames()) == set(typed.schema.fieldNames())
        back = back.select(*typed.columns)
        assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0, table
    assert all(f.dataType.simpleString() == "string" for f in spark.read.parquet(f"{scratch}/laps").schema.fields)


def test_text_columns_of_booleans(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    assert [r[0] for r in to_text(df).collect()] == ["1", "0", None]


def test_catalog_replaces_on_rerun(spark, sf0001):
    first = dict(storage.publish_warehouse_catalog(spark, sf0001, "racing_test").collect())
    second = dict(storage.publish_warehouse_catalog(spark, sf0001, "racing_test").collect())
    assert first == second
    assert second["laps"] == spark.read.parquet(f"{sf0001}/laps.parquet").count()


def test_lap_stream_restarts_without_duplicates(spark, sf001, scratch):
    first = streams.stream_lap_load(spark, sf001, scratch).count()
    again = streams.stream_lap_load(spark, sf001, scratch)
    assert again.count() == first
    assert_matches(again, loading.INGEST_LAPS_SQL, sf001)


def test_telemetry_stream_equals_batch_ingest(spark, sf001, scratch):
    out = streams.stream_telemetry_load(spark, sf001, scratch)
    assert_matches(out, loading.INGEST_TELEMETRY_SQL, sf001)


def test_live_advice_laws(spark, sf001, scratch):
    adv = streams.live_pit_advice(spark, sf001, scratch)
    rows = adv.collect()
    assert rows and len({r["seq"] for r in rows}) == len(rows)
    for r in rows:
        assert 0 <= r["p_pit"] <= 1
        expected = "HIGH CONFIDENCE" if r["p_pit"] > 0.7 else "MODERATE" if r["p_pit"] > 0.3 else "STAY OUT"
        assert r["advice"] == expected


def test_init_warehouse_creates_typed_empty_tables(spark, scratch):
    from gridline.sources.sinks import init_warehouse

    paths = init_warehouse(spark, scratch)
    for table, path in paths.items():
        df = spark.read.schema(WAREHOUSE_SCHEMAS[table]).parquet(path)
        assert df.count() == 0
        assert df.schema.fieldNames() == WAREHOUSE_SCHEMAS[table].fieldNames()


def test_read_sources_ranks_stores(spark, sf0001, sf001):
    from gridline.sources.warehouse import read_sources

    wh = read_sources(spark, [sf001, sf0001], ("drivers", "laps"))
    ranks = dict(wh["laps"].groupBy("source_rank").count().collect())
    assert ranks == {0: spark.read.parquet(f"{sf0001}/laps.parquet").count(),
                     1: spark.read.parquet(f"{sf001}/laps.parquet").count()}
