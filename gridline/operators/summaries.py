"""Per-lap and per-stint summaries and a redelivery check of the landed feeds.

All are single aggregations keyed by the grain they report (lap, stint, feed
session), partial on the map side, so a car that logs at a higher rate only
adds rows to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridline import functions as G
from gridline.schema import FEED_TABLES

Warehouse = Mapping[str, DataFrame]

# Throttle at or above this percentage counts as full throttle.
FULL_THROTTLE = 98.0


def telemetry_lap_summary(telemetry: DataFrame) -> DataFrame:
    """Per lap: samples, mean and top speed, shares of full-throttle and braking samples, top gear."""
    t = telemetry.where(F.col("lap_id").isNotNull())
    return t.groupBy("lap_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.avg(F.when(F.col("throttle").isNotNull(), (F.col("throttle") >= FULL_THROTTLE).cast("int"))).alias(
            "full_throttle_share"),
        F.avg(F.col("brake").cast("int")).alias("brake_share"),
        F.max("ngear").alias("max_gear"),
    )


def stint_summary(laps: DataFrame) -> DataFrame:
    """Per (session, driver, stint): laps, starting compound, tyre life range and mean lap time in seconds."""
    l = laps.where(
        F.col("session_id").isNotNull() & F.col("driver_id").isNotNull() & F.col("stint").isNotNull()
        & F.col("lap_number").isNotNull()
    )
    return l.groupBy("session_id", "driver_id", "stint").agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("lap_number").alias("first_lap"),
        F.max("lap_number").alias("last_lap"),
        F.min_by("compound", F.struct("lap_number", "id")).alias("compound"),
        F.min("tyre_life").alias("min_tyre_life"),
        F.max("tyre_life").alias("max_tyre_life"),
        F.avg(G.clock_seconds("lap_time")).alias("avg_lap_time_sec"),
    )


def feed_redelivery(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed and feed session: rows delivered, distinct seq and the copies among them."""
    out = None
    for name in FEED_TABLES:
        part = feeds[name].groupBy("season", "round", "session_num").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("seq").alias("distinct_seq")
        ).select(F.lit(name).alias("feed"), "season", "round", "session_num", "rows", "distinct_seq",
                 (F.col("rows") - F.col("distinct_seq")).alias("copies"))
        out = part if out is None else out.unionByName(part)
    return out


def lap_time_consistency(laps: DataFrame) -> DataFrame:
    """Per (session, driver): timed laps, best and mean lap time, and their spread (sample standard deviation)."""
    timed = laps.where(F.col("session_id").isNotNull() & F.col("driver_id").isNotNull()).select(
        "session_id", "driver_id", G.clock_seconds("lap_time").alias("t")
    ).where(F.col("t").isNotNull())
    return timed.groupBy("session_id", "driver_id").agg(
        F.count(F.lit(1)).alias("timed_laps"),
        F.min("t").alias("best_lap_sec"),
        F.avg("t").alias("mean_lap_sec"),
        F.stddev_samp("t").alias("stddev_lap_sec"),
    )


def tyre_degradation(wh: Warehouse) -> DataFrame:
    """Per circuit and compound: seconds lost per lap of tyre age, with the stints and laps behind it.

    The slope of lap time over tyre life within stints: both count as their
    distance from the stint's mean, so a slow car or a full tank does not matter.
    First laps, laps in or out of the pits and laps without a known time, tyre
    age or compound are left out. NULL if no stint's tyre age varies.
    """
    l, s, c = wh["laps"], wh["sessions"], wh["circuits"]
    stint = ["session_id", "driver_id", "stint", "compound"]
    used = l.where(
        l.driver_id.isNotNull() & l.stint.isNotNull() & l.tyre_life.isNotNull() & (l.lap_number > 1)
        & (l.compound != "UNKNOWN") & l.pit_in_time.isNull() & l.pit_out_time.isNull()
    ).select(*stint, F.col("tyre_life").cast("double").alias("x"), G.clock_seconds("lap_time").alias("y"))
    stints = used.where(F.col("y").isNotNull()).groupBy(*stint).agg(
        F.count("*").alias("n"), F.covar_pop("x", "y").alias("xy"), F.var_pop("x").alias("xx"))
    places = s.join(c.select(F.col("id").alias("circuit_id"), F.col("name").alias("circuit")), "circuit_id")
    slope = F.try_divide(F.sum(F.col("xy") * F.col("n")), F.sum(F.col("xx") * F.col("n")))
    return stints.join(places.select(F.col("id").alias("session_id"), "circuit"), "session_id").groupBy(
        "circuit", "compound"
    ).agg(F.count("*").alias("stints"), F.sum("n").alias("laps"), F.round(slope, 6).alias("loss_per_lap"))
