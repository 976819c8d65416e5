"""Continuous jobs: lap and telemetry loads and live pit advice as feeds arrive.

Each job reads its feed as a file stream from the tables folder, processes
everything that has arrived (a restart with the same output folder resumes
from the checkpoint and appends nothing twice) and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridline.plans.strategy import saved_model
from gridline.session import new_work_dir
from gridline.sources.warehouse import read_feeds, read_warehouse
from gridline.streaming import live
from gridline.streaming.feeds import LapStreamLoader, LiveAdvisor, TelemetryStreamLoader, read_feed_stream, run_stream


def _feed_stream(spark: SparkSession, root: str, feed: str) -> DataFrame:
    # As a pattern the path may name one file or a folder of many; a plain path must be a folder.
    return read_feed_stream(spark, f"{root.rstrip('/')}/{feed}.parque[t]", feed)


def stream_lap_load(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load laps as lap_feed arrives; repeated seq appended once, across restarts too."""
    target = out_root or new_work_dir(spark, "lap-stream")
    loader = LapStreamLoader(read_feeds(spark, root), read_warehouse(spark, root, ("sessions", "drivers", "laps")),
                             target)
    run_stream(_feed_stream(spark, root, "lap_feed"), loader.write_batch, f"{target}/_checkpoint")
    return loader.result(spark)


def stream_telemetry_load(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load car samples as telemetry_feed arrives, attached to their laps."""
    target = out_root or new_work_dir(spark, "telemetry-stream")
    loader = TelemetryStreamLoader(
        read_feeds(spark, root), read_warehouse(spark, root, ("sessions", "drivers", "laps", "telemetry")), target
    )
    run_stream(_feed_stream(spark, root, "telemetry_feed"), loader.write_batch, f"{target}/_checkpoint")
    return loader.result(spark)


def live_pit_advice(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Score every landed lap with the saved pit model as it arrives; box, monitor or stay out."""
    target = out_root or new_work_dir(spark, "live-advice")
    model = saved_model(spark, root)
    advisor = LiveAdvisor(read_feeds(spark, root), read_warehouse(spark, root, ("sessions", "drivers")), model, target)
    run_stream(_feed_stream(spark, root, "lap_feed"), advisor.write_batch, f"{target}/_checkpoint")
    return advisor.result(spark)


LIVE_DRIVER_MINUTES_SQL = f"""
SELECT season, round, session_num, Driver AS driver, date_trunc('minute', SentAt) AS minute, count(DISTINCT seq) AS samples,
       max(Speed) FILTER (NOT isnan(Speed)) AS top_speed,
       min(DistanceToDriverAhead) FILTER (NOT isnan(DistanceToDriverAhead)) AS closest_gap
FROM live_feed WHERE ArrivedAt <= SentAt + INTERVAL {live.PATIENCE_MINUTES} MINUTE GROUP BY ALL
"""


def live_driver_minutes(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Follow each driver minute by minute as samples are relayed: top speed and closest gap to the car ahead."""
    target = out_root or new_work_dir(spark, "driver-minutes")
    for query in live.follow(_feed_stream(spark, root, "live_feed"), target):
        query.awaitTermination()
    return live.minutes_so_far(spark, target)
