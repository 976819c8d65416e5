"""Following a race from car samples as they are relayed: what each driver did in every minute.

A sample may arrive twice, and some are held back. Those that arrive more than
ten minutes after they were sent are late: they are written aside and count for
nothing. Minutes are therefore settled eleven minutes after they began, by the
relay's clock, and the stream then forgets them and their samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridline import functions as G
from gridline.schema import FEED_SCHEMAS
from gridline.streaming.feeds import read_batches

#: A sample that arrives later than this after it was sent is late.
PATIENCE_MINUTES = 10

_KEYS = ["season", "round", "session_num", "driver", "minute"]
_MINUTES = "season int, round int, session_num int, driver string, minute timestamp_ntz, samples long, top_speed double, closest_gap double"


def _on_time() -> F.Column:
    patience = F.make_dt_interval(mins=F.lit(PATIENCE_MINUTES))
    return F.coalesce(F.col("ArrivedAt") <= F.col("SentAt") + patience, F.lit(False))


def driver_minutes(samples: DataFrame) -> DataFrame:
    """Per session, driver and minute: distinct samples that came on time, top speed and closest gap to the car ahead.

    On a stream, minutes that no sample on time can change any more are
    forgotten. This relies on rows being read in their order of arrival, save
    within one batch, where any order will do.

    A driver's samples of one minute are few, so their numbers are kept as a set.
    """
    rows = samples.where(_on_time()).select(
        "season", "round", "session_num", F.col("Driver").alias("driver"), F.date_trunc("minute", "SentAt").cast("timestamp_ntz").alias("minute"),
        "seq", G.nan_to_null("Speed").alias("speed"), G.nan_to_null("DistanceToDriverAhead").alias("gap"))
    # The stream's clock needs an instant; the wall-clock minute beside it tells hours apart when clocks change.
    rows = rows.withColumn("clock", F.col("minute").cast("timestamp")).withWatermark("clock", f"{PATIENCE_MINUTES + 1} minutes")
    return rows.groupBy("clock", *_KEYS).agg(
        F.size(F.collect_set("seq")).cast("long").alias("samples"), F.max("speed").alias("top_speed"), F.min("gap").alias("closest_gap"),
    ).drop("clock")


def follow(stream: DataFrame, out_root: str) -> list[StreamingQuery]:
    """Start following ``stream``: changed minutes go to ``minutes``, late rows to ``late`` under ``out_root``.

    Each batch has a folder of its own, which a repeated batch replaces. Both
    streams handle what has arrived and stop; started again, they go on from there.
    """
    def into(table: str):
        return lambda batch, n: batch.write.mode("overwrite").parquet(f"{out_root}/{table}/batch={n}")

    def start(rows: DataFrame, table: str, mode: str) -> StreamingQuery:
        writer = rows.writeStream.outputMode(mode).foreachBatch(into(table))
        return writer.option("checkpointLocation", f"{out_root}/_checkpoint/{table}").trigger(availableNow=True).start()

    return [start(driver_minutes(stream), "minutes", "update"), start(stream.where(~_on_time()), "late", "append")]


def minutes_so_far(spark: SparkSession, out_root: str) -> DataFrame:
    """Every minute as it was last written, those still open included."""
    schema = StructType.fromDDL(_MINUTES)
    written = read_batches(spark, f"{out_root}/minutes", schema.add("batch", "long"))
    values = [c for c in schema.names if c not in (*_KEYS, "batch")]
    return written.groupBy(*_KEYS).agg(F.max_by(F.struct(*values), "batch").alias("last")).select(*_KEYS, "last.*")


def late_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """The rows that came too late to count."""
    return read_batches(spark, f"{out_root}/late", FEED_SCHEMAS["live_feed"])
