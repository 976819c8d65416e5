"""Continuous loads of landed feeds with Structured Streaming.

Each stream reads a feed with its declared schema, drops repeated ``seq``
with a stateful de-duplication (kept in the checkpointed state store, so a
restart never appends a row twice), and hands every micro-batch to
``foreachBatch``. There the batch is typed and linked with the same batch
operators the one-shot load uses. Each micro-batch writes to its own
``batch=<id>`` folder with overwrite, so a batch replayed after a failure
replaces its own output instead of duplicating it.

For long-running streams over many distinct keys, configure the RocksDB state
store provider; the de-duplication state holds one entry per seq.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridline import functions as G
from gridline.operators import ingest, strategy
from gridline.schema import FEED_SCHEMAS, WAREHOUSE_SCHEMAS
from gridline.sources import markers

BatchWriter = Callable[[DataFrame, int], None]


def read_feed_stream(spark: SparkSession, folder: str, feed: str, files: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed as a file stream of Parquet files in ``folder`` (``files`` is a glob filter on names)."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if files:
        reader = reader.option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Everything a stream wrote under ``path`` (one folder per micro-batch); no rows before its first batch."""
    return spark.read.schema(schema).parquet(path) if markers.exists(spark, path) else _empty(spark, schema)


def _pinned_sessions(feeds: Mapping[str, DataFrame], wh: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """The sessions a stream loads, settled when it first starts: a restart goes on with the same ones."""
    selected = ingest.select_sessions(feeds["result_feed"], wh["sessions"])
    path = f"{out_root}/_plan/sessions"
    if not markers.exists(selected.sparkSession, f"{path}/_SUCCESS"):
        selected.write.mode("overwrite").parquet(path)
    return selected.sparkSession.read.schema(selected.schema).parquet(path)


def _pinned_base(table: DataFrame, out_root: str, name: str) -> int:
    """The first free id of ``table`` when the stream first started; a row's id is this plus its seq."""
    path = f"{out_root}/_plan/{name}_base"
    if not markers.exists(table.sparkSession, path):
        markers.write(table.sparkSession, path, str(int(table.agg(F.max("id")).first()[0] or 0) + 1))
    return int(markers.read(table.sparkSession, path))


def run_stream(
    stream: DataFrame, write_batch: BatchWriter, checkpoint: str, available_now: bool = True
):
    """Start the stream; with ``available_now`` process what has arrived and stop.

    A seq that came before, in this run or an earlier one with the same checkpoint, is
    dropped: the seqs seen are keyed state of the stream, so what a batch costs does not
    depend on how much was loaded before it.
    """
    writer = stream.dropDuplicates(["seq"]).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


LAP_LINEAGE = ("round", "session_num", "seq", "driver_number")
TELEMETRY_LINEAGE = ("round", "session_num", "seq", "driver", "lap_number", "lap_seq")


def _with_ids(df: DataFrame, table: str, base: int, lineage: tuple[str, ...]) -> DataFrame:
    """Warehouse columns of ``table`` plus the feed lineage columns, id from seq."""
    with_id = df.withColumn("id", (F.lit(base) + F.col("seq")).cast("bigint"))
    present = set(with_id.columns)
    cols = [(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in WAREHOUSE_SCHEMAS[table].fields]
    return with_id.select(*cols, *lineage)


class LapStreamLoader:
    """Appends kept laps of selected sessions, and rejects, as lap_feed arrives."""

    def __init__(self, feeds: Mapping[str, DataFrame], wh: Mapping[str, DataFrame], out_root: str) -> None:
        self.out_root = out_root.rstrip("/")
        self.selected = _pinned_sessions(feeds, wh, self.out_root).cache()
        results_sel = ingest.of_sessions(feeds["result_feed"], self.selected)
        self.known = ingest.known_drivers(wh["drivers"], ingest.new_drivers(results_sel, wh["drivers"])).cache()
        self.session_ids = self.selected.select(*ingest.SESSION_KEY, "first_seq")
        self.base = _pinned_base(wh["laps"], self.out_root, "laps")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        laps_sel = batch.join(self.selected.select(*ingest.SESSION_KEY), list(ingest.SESSION_KEY), "left_semi")
        kept, rejected = ingest.lap_rows(laps_sel, self.known)
        _write(_with_ids(kept, "laps", self.base, LAP_LINEAGE), f"{self.out_root}/laps", batch_id)
        _write(rejected, f"{self.out_root}/rejected", batch_id)
        batch.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        """The loaded laps in the shape of the one-shot lap ingest."""
        schema = StructType(list(WAREHOUSE_SCHEMAS["laps"].fields))
        for name, dtype in (("round", "integer"), ("session_num", "integer"), ("seq", "long"), ("driver_number", "integer")):
            schema = schema.add(name, dtype)
        return read_batches(spark, f"{self.out_root}/laps", schema).select(*ingest.LAP_COLUMNS)


class TelemetryStreamLoader:
    """Appends kept samples attached to their laps as telemetry_feed arrives."""

    def __init__(self, feeds: Mapping[str, DataFrame], wh: Mapping[str, DataFrame], out_root: str) -> None:
        self.out_root = out_root.rstrip("/")
        selected = _pinned_sessions(feeds, wh, self.out_root)
        results_sel = ingest.of_sessions(feeds["result_feed"], selected)
        self.known = ingest.known_drivers(wh["drivers"], ingest.new_drivers(results_sel, wh["drivers"])).cache()
        laps, _ = ingest.lap_rows(ingest.of_sessions(feeds["lap_feed"], selected), self.known)
        self.laps = laps.select(*ingest.SESSION_KEY, "seq", "driver_number", "lap_number").cache()
        self.selected = selected.select(*ingest.SESSION_KEY).cache()
        self.base = _pinned_base(wh["telemetry"], self.out_root, "telemetry")
        self.lap_base = _pinned_base(wh["laps"], self.out_root, "laps")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sel = batch.join(self.selected, list(ingest.SESSION_KEY), "left_semi")
        samples, rejected = ingest.telemetry_rows(sel, self.known, self.laps)
        samples = samples.withColumn(
            "lap_id", (F.lit(self.lap_base) + F.col("lap_seq")).cast("bigint")
        )
        out = _with_ids(samples, "telemetry", self.base, TELEMETRY_LINEAGE)
        _write(out, f"{self.out_root}/telemetry", batch_id)
        _write(rejected, f"{self.out_root}/rejected", batch_id)
        batch.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        schema = StructType(list(WAREHOUSE_SCHEMAS["telemetry"].fields))
        for name, dtype in (("round", "integer"), ("session_num", "integer"), ("seq", "long"), ("driver", "string"),
                            ("lap_number", "integer"), ("lap_seq", "long")):
            schema = schema.add(name, dtype)
        return read_batches(spark, f"{self.out_root}/telemetry", schema).select(*ingest.TELEMETRY_COLUMNS)


class LiveAdvisor:
    """Scores every kept lap as lap_feed arrives with a saved pit model; never refits."""

    def __init__(self, feeds: Mapping[str, DataFrame], wh: Mapping[str, DataFrame], model: PipelineModel,
                 out_root: str) -> None:
        self.model = model
        self.out_root = out_root.rstrip("/")
        selected = _pinned_sessions(feeds, wh, self.out_root)
        results_sel = ingest.of_sessions(feeds["result_feed"], selected)
        self.known = ingest.known_drivers(wh["drivers"], ingest.new_drivers(results_sel, wh["drivers"])).cache()
        self.selected = selected.select(*ingest.SESSION_KEY).cache()
        results, _ = ingest.result_rows(results_sel)
        self.positions = (
            results.where(F.col("position").isNotNull())
            .groupBy(*ingest.SESSION_KEY, "driver_number")
            .agg(F.min_by("position", F.col("seq")).alias("final_position"))
            .cache()
        )
        w = ingest.of_sessions(feeds["weather_feed"], selected)
        self.weather = w.groupBy(*ingest.SESSION_KEY).agg(
            F.avg(G.nan_to_null("TrackTemp")).alias("track_temp"),
            F.coalesce(F.max(F.col("Rainfall").cast("int")), F.lit(0)).alias("rainfall"),
        ).cache()
        self.out_root = out_root.rstrip("/")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sel = batch.join(self.selected, list(ingest.SESSION_KEY), "left_semi")
        kept, _ = ingest.lap_rows(sel, self.known)
        states = (
            kept.where(F.col("tyre_life").isNotNull() & F.col("position").isNotNull())
            .join(self.weather, list(ingest.SESSION_KEY), "inner")
            .join(self.positions, [*ingest.SESSION_KEY, "driver_number"], "inner")
            .select(
                "seq", "lap_number", "tyre_life", "track_temp", "rainfall",
                G.one_hot("compound", "SOFT").alias("is_soft"),
                G.one_hot("compound", "MEDIUM").alias("is_medium"),
                G.one_hot("compound", "HARD").alias("is_hard"),
                (F.col("final_position") - F.col("position")).alias("position_delta"),
            )
        )
        _write(strategy.score(self.model, states, key="seq"), f"{self.out_root}/advice", batch_id)
        batch.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, f"{self.out_root}/advice", StructType().add("seq", "long").add(
            "p_pit", "double").add("advice", "string"))
