"""Driving-style profiles from telemetry and k-means clusters over them.

Profiles aggregate the filtered samples per lap first (map-side partial
aggregation on ``lap_id``), so the join to laps carries one row per lap, and
only then roll the partial sums up to the driver label. A car that logs at a
higher rate therefore adds rows to the scan, not to the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridline.operators import star
from gridline.session import shared_dir

Warehouse = Mapping[str, DataFrame]

SEGMENTS = ("Corners", "Straights")


def segment_filter(segment: str) -> Column:
    """Corners: speed < 200 and throttle < 50. Straights: speed > 250 and throttle > 90. Strict; NULL fails."""
    speed, throttle = F.col("speed"), F.col("throttle")
    if segment == "Corners":
        return (speed < 200) & (throttle < 50)
    if segment == "Straights":
        return (speed > 250) & (throttle > 90)
    raise ValueError(f"segment must be one of {SEGMENTS}, not {segment!r}")


_MEASURES = {"brake": "CAST(brake AS INT)", "gear": "ngear", "speed": "speed", "throttle": "throttle"}


def _segment_sums(wh: Warehouse, segment: str) -> DataFrame:
    """Per labelled lap: sum and number of the values of each measure over the segment's samples."""
    t = wh["telemetry"].where(F.col("lap_id").isNotNull() & segment_filter(segment))
    partial = t.groupBy(F.col("lap_id").alias("lap_key")).agg(
        *[F.sum(F.expr(v)).alias(f"s_{k}") for k, v in _MEASURES.items()],
        *[F.count(F.expr(v)).alias(f"n_{k}") for k, v in _MEASURES.items()],
    )
    return partial.join(star.lap_labels(wh).withColumnRenamed("driver", "driver_name"), "lap_key", "inner")


def _rolled_up(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    return sums.groupBy(*by).agg(*[F.sum(f"{p}_{k}").alias(f"{p}_{k}") for p in "sn" for k in _MEASURES])


def _means(sums: DataFrame, segment: str, by: Sequence[str]) -> DataFrame:
    features = [F.try_divide(F.col(f"s_{k}").cast("double"), F.col(f"n_{k}")).alias(f"avg_{k}")
                for k in (f.removeprefix("avg_") for f in profile_features(segment))]
    return _rolled_up(sums, by).select(*by, *features)


def style_profile(wh: Warehouse, segment: str = "Corners", by: Sequence[str] = ("driver_name",)) -> DataFrame:
    """One row per driver name with at least one sample in the segment.

    Corners: avg_brake (share of non-NULL brake samples braking), avg_gear, avg_speed.
    Straights: avg_gear, avg_speed, avg_throttle. ``by`` may add ``season`` or
    ``session``, for one profile per driver and season or session type.
    """
    return _means(_segment_sums(wh, segment), segment, by)


def style_profiles_by_slice(wh: Warehouse, segment: str = "Corners") -> DataFrame:
    """Profiles made separately for each team, session type, event, circuit and year: dimension, member, driver_name, features.

    A sample's team is the one in its driver's result of the session; with
    several such results it counts once for each team name.
    """
    shared_dir(wh["telemetry"].sparkSession)
    sums = _rolled_up(_segment_sums(wh, segment), ("session_id", "driver_id", "driver_name")).checkpoint()
    members = star.slice_members(wh)
    by_session = sums.join(members["session_id"], F.col("session_id") == F.col("key")).drop("key")
    teams = wh["results"].join(members["team_id"], F.col("team_id") == F.col("key"))
    teams = teams.select("session_id", "driver_id", "dimension", "member").distinct()
    by_team = sums.join(teams, ["session_id", "driver_id"])
    return _means(by_session.unionByName(by_team), segment, ("dimension", "member", "driver_name"))


def profile_features(segment: str) -> list[str]:
    return ["avg_brake", "avg_gear", "avg_speed"] if segment == "Corners" else ["avg_gear", "avg_speed", "avg_throttle"]


def cluster_styles(
    profiles: DataFrame,
    features: list[str],
    k: int = 3,
    seed: int = 42,
    max_iter: int = 300,
    order_by: str = "avg_speed",
) -> DataFrame:
    """K-means over the unscaled features; clusters numbered by ascending centroid ``order_by``.

    Profiles with a NULL feature are dropped first. Refuses fewer profiles than k.
    """
    if not 2 <= k <= 10:
        raise ValueError("k must be between 2 and 10")
    shared_dir(profiles.sparkSession)
    complete = profiles.na.drop(subset=features).checkpoint()  # few rows; telemetry is read once for count, fit and result
    rows = complete.count()
    if rows < k:
        raise ValueError(f"need at least k={k} complete profiles to cluster, found {rows}")
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(complete)
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_features", predictionCol="_raw"
    ).fit(assembled)
    centers = model.clusterCenters()
    axis = features.index(order_by)
    order = sorted(range(len(centers)), key=lambda i: (centers[i][axis], i))
    relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    return model.transform(assembled).select(
        *profiles.columns, relabel[F.col("_raw")].cast("int").alias("cluster")
    )


def k_means(points: np.ndarray, k: int, starts: int = 10, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Labels and centroids of the tightest of several local optima.

    Every point is nearest to its own centroid, and each centroid is the mean of
    its points. Clusters stay empty only if there are fewer than ``k`` different points.
    """
    rng, best = np.random.default_rng(seed), None
    for _ in range(starts):
        centres = points[rng.integers(len(points))][None]
        while len(centres) < k:  # the next start is likelier the farther it lies from the others
            far = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            chosen = rng.choice(len(points), p=far / far.sum()) if far.sum() > 0 else 0
            centres = np.vstack([centres, points[chosen]])
        labels = None
        while True:
            gaps = ((points[:, None] - centres) ** 2).sum(axis=2)
            new = gaps.argmin(axis=1)
            if labels is not None and (new == labels).all():
                break
            labels = new
            centres = np.array([points[labels == c].mean(axis=0) if (labels == c).any() else centres[c] for c in range(k)])
        spread = gaps.min(axis=1).sum()
        if best is None or spread < best[0]:
            best = spread, labels, centres
    return best[1], best[2]


def cluster_styles_by_slice(profiles: DataFrame, features: list[str], k: int = 3, order_by: str = "avg_speed") -> DataFrame:
    """K-means within each (dimension, member), numbered there by ascending centroid ``order_by``.

    Profiles with a NULL feature are dropped; members with fewer than ``k`` others
    give no rows. A member's profiles, one per driver, are clustered in one task.
    """

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) < k:
            return rows.iloc[:0].assign(cluster=pd.Series(dtype="int32"))
        rows = rows.sort_values("driver_name", ignore_index=True)
        labels, centres = k_means(rows[features].to_numpy(float), k)
        place = np.argsort(np.argsort(centres[:, features.index(order_by)], kind="stable"))
        return rows.assign(cluster=place[labels].astype("int32"))

    complete = profiles.na.drop(subset=features)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in complete.schema.fields)
    return complete.groupBy("dimension", "member").applyInPandas(cluster, f"{fields}, cluster int")
